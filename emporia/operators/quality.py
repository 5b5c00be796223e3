"""Delivery-quality profiles of the topics: arrival lag and at-least-once effects.

Arrival lag sizes watermarks and reprocessing windows: per event day, how many
records arrive within seconds, minutes, hours or days of their event time, and
how many come from clocks running ahead.  Delivery duplicates measure replays
(the same partition and offset delivered again) and repeats (the same body
under a new offset, as producer retries make).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.timefmt import utc_date_from_ms

RECORD_KEY = ["log_partition", "log_offset"]
LAG_BUCKETS = [("seconds", 60_000), ("minutes", 3_600_000), ("hours", 86_400_000)]


def arrival_lag(event_ts: DataFrame) -> DataFrame:
    """(dt, bucket) -> records, max_lag_ms over distinct records with a numeric ts."""
    rows = event_ts.dropDuplicates(RECORD_KEY)
    lag = F.unix_micros(F.col("arrived_at")) / 1000 - F.col("ts").cast("double")
    lag = F.floor(lag).cast("bigint")
    bucket = F.when(F.col("lag") < 0, "ahead")
    for name, limit in LAG_BUCKETS:
        bucket = bucket.when(F.col("lag") <= limit, name)
    bucket = bucket.otherwise("days")
    with_lag = rows.select(utc_date_from_ms(F.col("ts")).alias("dt"), lag.alias("lag"))
    return with_lag.groupBy("dt", bucket.alias("bucket")).agg(
        F.count("*").cast("bigint").alias("records"),
        F.max("lag").cast("bigint").alias("max_lag_ms"),
    )


def delivery_duplicates(raw: DataFrame, source: str) -> DataFrame:
    """Per partition: rows, distinct offsets, replays and bodies repeated under new offsets.

    Bodies are compared through their SHA-256 digest and length, computed in the JVM, so
    the distinct count never carries whole bodies through the shuffle.
    """
    digest = F.when(F.col("value").isNull(), F.lit("<null>")).otherwise(
        F.concat(F.sha2(F.col("value"), 256), F.lit(":"), F.length("value").cast("string"))
    )
    per_offset = raw.groupBy("log_partition", "log_offset").agg(
        F.count("*").alias("n"), F.first(digest).alias("body")
    )
    return per_offset.groupBy("log_partition").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("offsets"),
        F.count_distinct("body").cast("bigint").alias("bodies"),
    ).select(
        F.lit(source).alias("source"), "log_partition", "rows", "offsets",
        (F.col("rows") - F.col("offsets")).alias("replays"),
        (F.col("offsets") - F.col("bodies")).alias("repeats"),
    )
