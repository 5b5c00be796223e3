"""Daily-active devices: each device's first session entry per UTC day.

A session entry is a page view whose ``last_page_id`` is null.  Per
(dt, mid) the entry with the smallest ``ts``, then page_id (nulls last), then
(log_partition, log_offset) wins.  The winner is found with a grouped ``min``
over a struct whose leading fields are the ordering, so Spark combines rows
inside each map task before shuffling: a device that sends a large share of
all traffic still moves one row per task and day.  Duplicated records cannot
change a minimum, so no separate re-delivery pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.timefmt import completed_years, utc_date_from_ms, utc_hour_from_ms
from emporia.operators.enrich import with_province, with_user

ENTRY_PAYLOAD = [
    "user_id", "province_id", "channel", "is_new", "model", "operate_system",
    "version_code", "page_item", "page_item_type", "during_time",
]
DAU_TYPES = {c: "string" for c in [
    "mid", "user_id", "province_id", "channel", "is_new", "model", "operate_system", "version_code", "page_id",
    "page_item", "page_item_type", "during_time", "user_gender", "user_age", "province_name", "province_iso_code",
    "province_3166_2", "province_area_code", "dt", "hr", "ts",
]} | {"during_time": "bigint", "user_age": "int", "dt": "date", "ts": "bigint"}
DAU_COLUMNS = list(DAU_TYPES)
PROVINCE_COLUMNS = {
    "name": "province_name",
    "iso_code": "province_iso_code",
    "iso_3166_2": "province_3166_2",
    "area_code": "province_area_code",
}
ENRICH_COLUMNS = ["user_gender", "user_age", *PROVINCE_COLUMNS.values()]
ORDER_FIELDS = ["ts", "_page_null", "page_id", "log_partition", "log_offset"]


def entry_candidates(entries: DataFrame) -> DataFrame:
    """Session entries that can count: non-null mid and ts, with dt and hr."""
    return entries.where(F.col("mid").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "dt", utc_date_from_ms(F.col("ts"))
    )


def first_entries(entries: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per (dt, mid): the earliest entry, with ``payload`` columns and ``hr``."""
    payload = ENTRY_PAYLOAD if payload is None else payload
    cand = entry_candidates(entries).withColumn("_page_null", F.col("page_id").isNull())
    best = cand.groupBy("dt", "mid").agg(
        F.min(F.struct(*ORDER_FIELDS, *payload)).alias("w")
    )
    return best.select(
        "dt", "mid", *[F.col(f"w.{c}").alias(c) for c in ["ts", "page_id", "log_partition",
                                                          "log_offset", *payload]],
    ).withColumn("hr", utc_hour_from_ms(F.col("ts")))


def enrich(first: DataFrame, provinces: DataFrame, users: DataFrame) -> DataFrame:
    """Add user gender and age (completed years at dt) and the province columns.

    The user key is ``user_id`` read as an integer; the province key is
    ``province_id`` read as an integer, surrounding white space ignored.
    Failed lookups leave nulls and keep the row.
    """
    out = with_user(first, users, "user_id", key_expr=F.expr("try_cast(user_id as bigint)"))
    out = out.withColumn("user_gender", F.col("_gender")).withColumn(
        "user_age", completed_years(F.col("_birthday"), F.col("dt"))
    ).drop("_gender", "_birthday")
    out = with_province(out, provinces, "province_id", PROVINCE_COLUMNS,
                        key_expr=F.expr("try_cast(trim(province_id) as bigint)"))
    return out


def dau_table(entries: DataFrame, provinces: DataFrame, users: DataFrame) -> DataFrame:
    """The 21-column daily-active table, one row per (dt, mid)."""
    return enrich(first_entries(entries), provinces, users).select(*DAU_COLUMNS)


def total_for_day(first: DataFrame, td) -> DataFrame:
    """One row (dt, total) for day ``td``; zero when the day has no rows.

    A global count always yields exactly one row, so no zero-filling join is needed.
    """
    return first.where(F.col("dt") == F.lit(td).cast("date")).agg(
        F.count("*").cast("bigint").alias("total")
    ).select(F.lit(td).cast("date").alias("dt"), "total")


def by_hour(first: DataFrame, td) -> DataFrame:
    """Devices of day ``td`` by the hour of their first entry; empty hours absent."""
    return first.where(F.col("dt") == F.lit(td).cast("date")).groupBy("hr").agg(
        F.count("*").alias("devices")
    )


def realtime(first: DataFrame, td) -> DataFrame:
    """24 rows: today's and yesterday's new devices per hour, plus today's total."""
    spark = first.sparkSession
    today = F.lit(td).cast("date")
    yesterday = F.date_sub(today, 1)
    counts = first.where(F.col("dt").isin(today, yesterday)).groupBy("hr").agg(
        F.count_if(F.col("dt") == today).alias("today"),
        F.count_if(F.col("dt") == yesterday).alias("yesterday"),
    )
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hr"))
    filled = hours.join(counts, "hr", "left").select(
        "hr",
        F.coalesce("today", F.lit(0)).cast("bigint").alias("today"),
        F.coalesce("yesterday", F.lit(0)).cast("bigint").alias("yesterday"),
    )
    # The frame holds exactly 24 rows, so a window over all of them is bounded.
    return filled.withColumn("today_total", F.sum("today").over(Window.partitionBy())).orderBy("hr")
