"""Retention, channel funnel, item conversion, hourly trade and device sketches on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporia.operators import funnels, logs, reports
from emporia.plans import reportjobs, serving
from emporia.plans.cdcjobs import wide_table
from helpers import common, ms, topic

DAY = dt.date(2025, 3, 15)
WIDE = ("detail_id long, order_id long, user_id long, sku_id long, create_date date, create_hour string, "
        "split_total_amount decimal(16,2), line_offset long, header_offset long")


def _day(n):
    return DAY + dt.timedelta(days=n)


def _line(i, order, user, sku=1, day=0, hour="09", amount="1.00"):
    return (i, order, user, sku, _day(day), hour, None if amount is None else Decimal(amount), i, i)


def test_retention_counts_from_the_first_day(spark):
    active = [(_day(0), "a"), (_day(0), "b"), (_day(2), "a"), (_day(1), "c"), (_day(2), "c"), (None, "d")]
    got = {tuple(r) for r in funnels.retention(spark.createDataFrame(active, "dt date, mid string")).collect()}
    assert got == {(_day(0), 0, 2, 2, 1.0), (_day(0), 2, 2, 1, 0.5), (_day(1), 0, 1, 1, 1.0), (_day(1), 1, 1, 1, 1.0)}


def test_order_counts_once_in_each_channel_of_its_user(spark):
    visits = spark.createDataFrame([
        (DAY, "web", "7"), (DAY, "web", "7"), (DAY, "app", "7"), (DAY, "app", None), (DAY, "web", "x"),
        (DAY, None, "7"), (_day(1), "web", "8"),
    ], "dt date, channel string, user_id string")
    wide = spark.createDataFrame([
        _line(1, 1, 7), _line(2, 1, 7, amount="2.50"), _line(3, 2, 7), _line(4, 3, 9), _line(5, 4, 8),
    ], WIDE)
    got = {tuple(r) for r in funnels.by_channel(visits, wide).collect()}
    assert got == {(DAY, "web", 3, 1, 2, Decimal("4.50")), (DAY, "app", 2, 1, 2, Decimal("4.50")),
                   (_day(1), "web", 1, 0, 0, Decimal("0.00"))}


def test_item_conversion_counts_every_step_by_its_own_time(spark):
    at = ms(2025, 3, 15, 23, 59)
    record = {
        "common": common(), "ts": at, "page": {"page_id": "good_detail", "item": " 5 ", "item_type": "sku_id"},
        "displays": [{"item": "5", "item_type": "sku_id"}, {"item": "6", "item_type": "sku_id"},
                     {"item": "5", "item_type": "activity_id"}, {"item": "odd", "item_type": "sku_id"}],
        "actions": [{"action_id": "cart_add", "item": "5", "item_type": "sku_id", "ts": at + 120_000}],
    }
    raw = topic(spark, [record])
    wide = spark.createDataFrame([_line(1, 1, 7, sku=9), _line(2, 1, 7, sku=9), _line(3, 2, 7, sku=None)], WIDE)
    got = {tuple(r) for r in funnels.item_conversion(logs.decode(raw.union(raw)), wide).collect()}
    zero = Decimal("0.00")
    assert got == {(DAY, 5, 1, 1, 0, 0, zero), (DAY, 6, 1, 0, 0, 0, zero), (_day(1), 5, 0, 0, 1, 0, zero),
                   (DAY, 9, 0, 0, 0, 1, Decimal("2.00"))}


def test_hourly_trade_reads_two_stored_days(spark, scratch):
    wide_table(f"{scratch}/wide").write_batch(spark.createDataFrame([
        _line(1, 1, 7), _line(2, 1, 7), _line(3, 2, None), _line(4, 3, 7, day=-1, hour="10", amount=None),
        _line(5, 4, 7, day=1),
    ], WIDE))
    rows = [tuple(r) for r in serving.hourly_trade(spark, f"{scratch}/wide", DAY).collect()]
    assert len(rows) == 24 and rows[9] == ("09", 2, 1, Decimal("3.00"), 0, Decimal("0.00"))
    assert rows[10] == ("10", 0, 0, Decimal("0.00"), 1, Decimal("0.00"))
    empty = serving.hourly_trade(spark, f"{scratch}/wide", _day(40))
    assert empty.agg(F.sum("orders")).first()[0] == 0


def test_device_windows_come_from_replaceable_daily_summaries(spark, scratch):
    def pages(rows):
        return spark.createDataFrame([(m, ms(2025, 3, d)) for m, d in rows], "mid string, ts long")

    def windows():
        stored = spark.read.schema("devices binary, dt date").parquet(scratch + "/s")
        return {(r["end_dt"].day, r["days"]): r["uv_estimate"] for r in reports.uv_windows(stored).collect()}

    reportjobs.store_device_sketches(pages([("a", 1), ("b", 1), ("a", 3), ("a", 3), (None, 2), ("c", 9)]), scratch + "/s")
    assert windows() == {(1, 1): 2, (1, 7): 2, (1, 30): 2, (3, 1): 1, (3, 7): 2, (3, 30): 2,
                         (9, 1): 1, (9, 7): 2, (9, 30): 3}
    reportjobs.store_device_sketches(pages([("z", 3), ("y", 3), ("x", 3)]), scratch + "/s")
    assert windows()[(3, 1)] == 3 and windows()[(3, 7)] == 5 and windows()[(1, 1)] == 2
