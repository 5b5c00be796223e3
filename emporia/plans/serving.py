"""Serving queries over the stored tables instead of the raw topics.

The dashboard reads the keyed daily-active and wide-order tables that the
batch or streaming jobs maintain.  Each query filters one or two dates, which
prunes the table scan to those date partitions, and then runs the same
operators as the queries over the raw topics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import dau, reports, search
from emporia.plans import inputs
from emporia.plans.cdcjobs import wide_table
from emporia.plans.daujobs import DEFAULT_DAY, dau_store
from emporia.session import work_dir
from emporia.sources import sinks


def _dau(spark: SparkSession, path: str, days) -> DataFrame:
    return dau_store(path).current(spark).where(F.col("dt").isin([F.lit(d).cast("date") for d in days]))


def dau_realtime(spark: SparkSession, dau_path: str, td) -> DataFrame:
    """Hourly new devices of ``td`` and the day before, from a stored daily-active table."""
    day = dt.date.fromisoformat(td) if isinstance(td, str) else td
    rows = _dau(spark, dau_path, [day, day - dt.timedelta(days=1)])
    return dau.realtime(rows.select("dt", "mid", "hr"), day)


def dau_total(spark: SparkSession, dau_path: str, td) -> DataFrame:
    """Daily-active devices of ``td`` from a stored table; a missing day counts zero."""
    return dau.total_for_day(_dau(spark, dau_path, [td]).select("dt", "mid"), td)


def _day_lines(spark: SparkSession, wide_path: str, day) -> DataFrame:
    table: sinks.KeyedTable = wide_table(wide_path)
    return table.current(spark, (day, day))


def hourly_trade(spark: SparkSession, wide_path: str, td) -> DataFrame:
    """Orders, buyers and spend per hour of ``td`` and the day before; missing days count zero."""
    day = dt.date.fromisoformat(td) if isinstance(td, str) else td
    rows = wide_table(wide_path).current(spark, (day - dt.timedelta(days=1), day))
    return reports.hourly_trade(rows, day)


def report_hourly_trade(spark: SparkSession, data_dir: str, td=DEFAULT_DAY) -> DataFrame:
    """Build and store the wide order table, then serve the hourly trade of ``td`` from it."""
    path = work_dir(spark, "order_wide")
    wide_table(path).write_batch(inputs.order_wide(spark, data_dir))
    return hourly_trade(spark, path, td)


def item_detail_page(spark: SparkSession, wide_path: str, day, keyword: str,
                     page_no: int | None = 1, page_size: int = 20) -> DataFrame:
    """One page of a day's matching lines from the stored wide table."""
    return search.detail_page(search.matching_lines(_day_lines(spark, wide_path, day), day, keyword),
                              page_no, page_size)


def item_stats(spark: SparkSession, wide_path: str, day, keyword: str, stat: str = "age") -> DataFrame:
    """Spend of a day's matching lines by age band (``age``) or gender label (``gender``)."""
    matches = search.matching_lines(_day_lines(spark, wide_path, day), day, keyword)
    if stat == "age":
        return search.stats_age(matches)
    if stat == "gender":
        return search.stats_gender(matches)
    raise ValueError(f"stat must be 'age' or 'gender', not {stat!r}")
