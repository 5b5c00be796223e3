"""Runnable behaviour-log queries: the five-way split, its outputs and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import logs, sessions
from emporia.plans import inputs
from emporia.session import work_dir
from emporia.sources import sinks, tables


def log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view rows of the behaviour log."""
    return inputs.page_rows(spark, data_dir).select(*logs.PAGE_ROW_COLUMNS)


def log_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per action on a page record, with the action's own time."""
    return logs.action_rows(inputs.decoded_logs(spark, data_dir))


def log_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item displayed on a page record, with the record's time."""
    return logs.display_rows(inputs.decoded_logs(spark, data_dir))


def log_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-launch rows."""
    return logs.start_rows(inputs.decoded_logs(spark, data_dir))


def log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records, which go to no other output."""
    return logs.error_rows(inputs.decoded_logs(spark, data_dir))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records: malformed bodies and records without ``common``."""
    return logs.reject_rows(inputs.decoded_logs(spark, data_dir))


def session_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views that open a session."""
    return inputs.session_entries(spark, data_dir).select(*logs.PAGE_ROW_COLUMNS)


def sessions_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session with page count, duration and bounce flag."""
    return sessions.sessions(inputs.stored_views(spark, data_dir)).select(*sessions.SESSION_COLUMNS)


def page_sequences(spark: SparkSession, data_dir: str, min_percent: int = 1) -> DataFrame:
    """Page sequences that many sessions follow, of any length and with detours."""
    lists, path = sessions.page_lists(inputs.stored_views(spark, data_dir)), work_dir(spark, "page_lists")
    lists.write.parquet(path)
    return sessions.common_sequences(spark.read.schema(lists.schema).parquet(path), min_percent)


def run_log_split(raw: DataFrame, out_dir: str) -> DataFrame:
    """Split one input of behaviour records into six output tables under ``out_dir``.

    Every record is decoded once, and one write puts each output below its own partition
    (``output=page`` and so on).  All are replaced as a whole, so rerunning the same input
    gives the same tables.  Returns the rows of all outputs as stored.
    """
    rows = logs.all_rows(logs.decode(logs.distinct_records(raw)))
    sinks.overwrite(rows, out_dir, "output")
    return raw.sparkSession.read.schema(rows.schema).parquet(out_dir)


def output_counts(rows: DataFrame) -> DataFrame:
    """Rows held by each output, zero counts included."""
    counts = rows.agg(*[F.count_if(F.col("output") == name).alias(name) for name in logs.OUTPUTS])
    return counts.unpivot([], logs.OUTPUTS, "output", "rows")


def log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six outputs of the behaviour log and report the rows each holds."""
    return output_counts(run_log_split(tables.read_table(spark, data_dir, "app_log"), work_dir(spark, "log_split")))
