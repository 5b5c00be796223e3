"""Shared building blocks of the runnable queries: decoded topics and derived tables.

Every function takes the session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected.  Only ``stored_views`` runs at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.timefmt import parse_utc_datetime, utc_date_of
from emporia.operators import cdc, dau, logs, orders
from emporia.operators.enrich import users_from_snapshot
from emporia.session import work_dir
from emporia.sources import tables

# What sessions are made of.
VIEW_COLUMNS = [*logs.RECORD_KEY, "mid", "user_id", "channel", "is_new", "page_id", "last_page_id", "during_time", "ts"]


def decoded_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.decode(tables.app_log(spark, data_dir))


def page_rows(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return logs.page_rows(decoded_logs(spark, data_dir), dedupe=dedupe)


def stored_views(spark: SparkSession, data_dir: str, since_ms: int | None = None) -> DataFrame:
    """Page views with a device and a time, from ``since_ms`` on, as a table of their own.

    Sessions need the views twice, to cut them and to carry open sessions on; stored, they
    are decoded and freed of copies once.
    """
    timed = F.col("ts").isNotNull() if since_ms is None else F.col("ts") >= since_ms
    views = page_rows(spark, data_dir, dedupe=False).where(F.col("mid").isNotNull() & timed).select(*VIEW_COLUMNS)
    path = work_dir(spark, "views")
    views.dropDuplicates(logs.RECORD_KEY).write.parquet(path)
    return spark.read.schema(views.schema).parquet(path)


def session_entries(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Views that open a session; the others are left out before copies are dropped."""
    entries = logs.session_entries(page_rows(spark, data_dir, dedupe=False))
    return entries.dropDuplicates(logs.RECORD_KEY) if dedupe else entries


def first_entries(spark: SparkSession, data_dir: str, payload=None) -> DataFrame:
    """Earliest entry per (dt, mid); duplicates cannot change a minimum, so none are dropped."""
    return dau.first_entries(session_entries(spark, data_dir, dedupe=False), payload)


def changes(spark: SparkSession, data_dir: str, only: list[str] | None = None) -> DataFrame:
    """Row changes of the change log; ``only`` restricts them to some tables."""
    return cdc.row_changes(cdc.decode(tables.db_changes(spark, data_dir)), only)


def snapshot(spark: SparkSession, data_dir: str, keep_deleted: bool = False,
             only: list[str] | None = None) -> DataFrame:
    return cdc.dim_snapshot(changes(spark, data_dir, only), tables.cdc_routes(spark, data_dir),
                            keep_deleted=keep_deleted)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_from_snapshot(snapshot(spark, data_dir, only=["user_info"]))


def skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.dimension(snapshot(spark, data_dir, only=["sku_info"]), "sku_info", {
        "spu_name": "string", "tm_name": "string", "category_name": "string",
    })


def _created(rows: DataFrame, start, end, days_around: int = 0) -> DataFrame:
    """Rows created from ``start`` to ``end``, give or take some days; None leaves a side open."""
    day = utc_date_of(F.col("create_time"))
    if start is not None:
        rows = rows.where(day >= F.date_sub(F.lit(start).cast("date"), days_around))
    if end is not None:
        rows = rows.where(day <= F.date_add(F.lit(end).cast("date"), days_around))
    return rows


def enriched_headers(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return orders.enrich_headers(
        _created(orders.headers(changes(spark, data_dir, ["order_info"])), start, end),
        tables.base_province(spark, data_dir),
        users(spark, data_dir),
    )


def order_wide(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Wide rows of the orders created from ``start`` to ``end``.

    A line lies within 24 hours of its header, so lines are cut to these dates and
    one day around them before the join.
    """
    lines = _created(orders.lines(changes(spark, data_dir, ["order_detail"])), start, end, days_around=1)
    return orders.wide(lines, enriched_headers(spark, data_dir, start, end))


def dau_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dau.enrich(
        first_entries(spark, data_dir), tables.base_province(spark, data_dir), users(spark, data_dir)
    ).select(*dau.DAU_COLUMNS)


def registered_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the snapshot with their registration date (UTC date of create_time)."""
    return users(spark, data_dir).select(
        "id", utc_date_of(parse_utc_datetime(F.col("create_time"))).alias("reg_date")
    )
