"""Runnable sink queries: topic messages, and keyed against append-only writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import logs
from emporia.plans import inputs
from emporia.plans.cdcjobs import wide_table
from emporia.session import work_dir
from emporia.sources import sinks

DEFAULT_DAY = dt.date(2025, 3, 15)
PAGE_MESSAGE_COLUMNS = logs.COMMON_COLUMNS + logs.PAGE_COLUMNS + ["ts"]


def _page_messages(spark, data_dir, key_col):
    pages = inputs.page_rows(spark, data_dir).select(*PAGE_MESSAGE_COLUMNS)
    return sinks.to_messages(pages, key_col)


def sink_topic_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page rows as JSON messages, written to the page topic folder and read back."""
    path = work_dir(spark, "page_topic")
    sinks.write_topic_folder(_page_messages(spark, data_dir, None), path)
    return spark.read.schema("value string").parquet(path)


def sink_topic_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page rows as keyed JSON messages (device id as key), written and read back."""
    path = work_dir(spark, "page_topic_keyed")
    sinks.write_topic_folder(_page_messages(spark, data_dir, "mid"), path)
    return spark.read.schema("key string, value string").parquet(path)


def _day_rows(spark, data_dir, day):
    return inputs.order_wide(spark, data_dir, day, day)


def sink_upsert_replay(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Write one day of wide rows twice as the same batch; one stored row per key remains."""
    table = wide_table(work_dir(spark, "upsert_replay"))
    rows = _day_rows(spark, data_dir, day)
    table.write_batch(rows, 7)
    table.write_batch(rows, 7)
    return sinks.copies_per_key(table.stored(spark), "create_date", "detail_id")


def sink_append(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Append one day of wide rows twice without a key; both copies remain."""
    path = work_dir(spark, "append")
    rows = _day_rows(spark, data_dir, day)
    sinks.append(rows, path, "create_date")
    sinks.append(rows, path, "create_date")
    return sinks.copies_per_key(spark.read.schema(rows.schema).parquet(path), "create_date", "detail_id")
