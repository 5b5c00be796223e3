"""Runnable dashboard reports: traffic, sessions, funnel, sales and daily KPIs.

Window reports take ``as_of`` (default 2025-03-31) and ``days`` (1, 7 or 30;
missing or below 1 means 7) and cover the dates ``as_of - days`` to
``as_of - 1``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.timefmt import MS_PER_DAY, report_window, utc_date_from_ms
from emporia.operators import audience, funnels, logs, reports, sessions
from emporia.plans import inputs
from emporia.session import work_dir
from emporia.sources import sinks

DEFAULT_AS_OF = dt.date(2025, 3, 31)


def _pages(spark, data_dir, as_of, days):
    start, end, n = report_window(as_of, days)
    # Copies are dropped after the window is cut, so that only its rows are shuffled.
    pages = reports.pages_in_window(inputs.page_rows(spark, data_dir, dedupe=False), start, end)
    return pages.dropDuplicates(logs.RECORD_KEY), start, end, n


def _sessions(spark, data_dir, as_of, days):
    start, end, _ = report_window(as_of, days)
    return reports.sessions_in_window(sessions.sessions(_views_from(spark, data_dir, start)), start, end)


def _views_from(spark, data_dir, start):
    """Views since ``start``; sessions that begin in the window hold no earlier ones."""
    first_ms = (start - dt.date(1970, 1, 1)).days * MS_PER_DAY
    return inputs.stored_views(spark, data_dir, first_ms)


def _orders(spark, data_dir, as_of, days):
    start, end, _ = report_window(as_of, days)
    return reports.orders_in_window(inputs.order_wide(spark, data_dir, start, end), start, end)


def report_pv_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    """Page views per day of the window, zero-filled."""
    pages, start, _, n = _pages(spark, data_dir, as_of, days)
    return reports.pv_daily(pages, start, n)


def report_uv_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    """Distinct visiting devices per day of the window, zero-filled."""
    pages, start, _, n = _pages(spark, data_dir, as_of, days)
    return reports.uv_daily(pages, start, n)


def report_uv_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visiting devices per day over all days."""
    return reports.uv_daily_approx(inputs.page_rows(spark, data_dir, dedupe=False))


def report_visit_total(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    """Window totals of page views, devices and new devices."""
    pages, *_ = _pages(spark, data_dir, as_of, days)
    return reports.visit_total(pages)


def report_channel_pv(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    """Page views per install channel."""
    pages, *_ = _pages(spark, data_dir, as_of, days)
    return reports.channel_pv(pages)


def report_funnel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    """Distinct users on the five funnel pages."""
    pages, *_ = _pages(spark, data_dir, as_of, days)
    return reports.funnel(pages)


def report_channel_bounce(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    """Single-view sessions over all sessions, per channel."""
    return reports.channel_bounce(_sessions(spark, data_dir, as_of, days))


def report_new_vs_returning(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            days=7) -> DataFrame:
    """New against returning visitors: views, visitors, bounce, duration, depth."""
    return reports.new_vs_returning(_sessions(spark, data_dir, as_of, days))


def report_page_path(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    """Page-to-page step counts inside the window's sessions."""
    start, end, _ = report_window(as_of, days)
    return sessions.page_steps(_views_from(spark, data_dir, start), start, end)


def report_order_total(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    """Window totals of orders, spend and buyers."""
    return reports.order_total(_orders(spark, data_dir, as_of, days))


def report_orders_by_area(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          days=7) -> DataFrame:
    """Distinct orders per province."""
    return reports.orders_by_area(_orders(spark, data_dir, as_of, days))


def report_category_share(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7,
                          num: int = 7) -> DataFrame:
    """Top categories by distinct orders with an 'other' slice."""
    named = reports.with_sku(_orders(spark, data_dir, as_of, days), inputs.skus(spark, data_dir),
                             "category_name")
    return reports.category_share(named, num)


def report_top_products(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7,
                        num: int = 7) -> DataFrame:
    """Top products (item families) by spend."""
    named = reports.with_sku(_orders(spark, data_dir, as_of, days), inputs.skus(spark, data_dir),
                             "spu_name")
    return reports.top_by_amount(named, num)


def report_top_brands(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7,
                      num: int = 7) -> DataFrame:
    """Top brands by spend."""
    named = reports.with_sku(_orders(spark, data_dir, as_of, days), inputs.skus(spark, data_dir),
                             "tm_name")
    return reports.top_by_amount(named, num)


def report_paying_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    """Registered users split into the window's buyers and the rest."""
    _, end, _ = report_window(as_of, days)
    return reports.paying_users(inputs.registered_users(spark, data_dir),
                                _orders(spark, data_dir, as_of, days), end)


def report_user_total(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    """Cumulative and new users and buyers, and spend per buyer."""
    start, end, _ = report_window(as_of, days)
    wide = inputs.order_wide(spark, data_dir, end=end)
    return reports.user_total(inputs.registered_users(spark, data_dir), wide, start, end)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day: page views, visitors, daily actives, orders, spend, buyers."""
    pages = inputs.page_rows(spark, data_dir).withColumn("dt", utc_date_from_ms(F.col("ts")))
    return reports.daily_kpis(pages, inputs.first_entries(spark, data_dir, payload=[]),
                              inputs.order_wide(spark, data_dir))


def report_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices of each first day are active again on later days."""
    return funnels.retention(inputs.first_entries(spark, data_dir, payload=[]))


def order_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and the orders of their users on the same day, per install channel."""
    return funnels.by_channel(sessions.sessions(inputs.stored_views(spark, data_dir)), inputs.order_wide(spark, data_dir))


def item_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item from display to sale per day."""
    return funnels.item_conversion(inputs.decoded_logs(spark, data_dir), inputs.order_wide(spark, data_dir))


def store_device_sketches(pages: DataFrame, path: str) -> None:
    """Store one summary of distinct devices per day; a day built again replaces its summary."""
    sinks.overwrite_partitions(reports.device_sketches(pages), path, "dt")


def report_uv_window_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated devices over 1, 7 and 30 days, from the stored daily summaries."""
    path = work_dir(spark, "device_sketches")
    store_device_sketches(inputs.page_rows(spark, data_dir, dedupe=False), path)
    return reports.uv_windows(spark.read.schema("devices binary, dt date").parquet(path))


def store_audience(pages: DataFrame, wide: DataFrame, path: str) -> None:
    """Store one summary of each user set per day; a day built again replaces its summaries."""
    sinks.overwrite_partitions(audience.daily_sketches(pages, wide), path, "dt")


def report_audience_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated visitors, buyers, their overlap and returning visitors over 1, 7 and 30 days."""
    path = work_dir(spark, "audience_sketches")
    store_audience(inputs.page_rows(spark, data_dir, dedupe=False), inputs.order_wide(spark, data_dir), path)
    return audience.windows(spark.read.schema(audience.SKETCHES).parquet(path))
