"""Runnable delivery-quality profiles of the two topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import logs, quality
from emporia.sources import tables


def log_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and largest lag per event day and lag bucket."""
    return quality.arrival_lag(logs.event_ts(logs.decode(tables.app_log(spark, data_dir))))


def delivery_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays and repeated bodies per topic partition of both topics."""
    return quality.delivery_duplicates(tables.app_log(spark, data_dir), "app_log").unionByName(
        quality.delivery_duplicates(tables.db_changes(spark, data_dir), "db_changes")
    )
