"""Incremental loads against full builds of the same records."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from emporia.plans import cdcjobs, daujobs, increments
from emporia.sources import tables


def _sizes(spark, folder):
    dau = Counter(r.dt for r in daujobs.dau_build(spark, folder).select("dt").collect())
    wide = Counter(r.create_date for r in cdcjobs.order_wide_build(spark, folder).select("create_date").collect())
    return {**{("dau", d): n for d, n in dau.items()}, **{("order_wide", d): n for d, n in wide.items()}}


def test_loads_equal_full_builds(spark, sf0001, scratch):
    early = F.col("arrived_at") < F.lit(increments.DEFAULT_CUT).cast("timestamp")
    for name in ("app_log", "db_changes"):
        getattr(tables, name)(spark, sf0001).where(early).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("base_province", "cdc_routes"):
        getattr(tables, name)(spark, sf0001).write.parquet(f"{scratch}/{name}.parquet")
    before, after = _sizes(spark, scratch), _sizes(spark, sf0001)
    found = {(r.table_name, r.dt): (r.rows_before, r.rows_after)
             for r in increments.tables_incremental(spark, sf0001).collect()}
    assert found == {key: (before.get(key, 0), after.get(key, 0)) for key in before | after}
    assert any(a != b for a, b in found.values())


def test_moved_and_removed_lines(spark):
    """A header sent again moves its line; one sent again too far from its line removes it."""
    from helpers import topic

    def change(table, **data):
        return {"database": "shop", "table": table, "type": "insert", "ts": 1742000000, "data": data}

    def header(order, day):
        return change("order_info", id=order, user_id=1, province_id=1, create_time=f"2025-03-{day} 10:00:00")

    def line(detail, order):
        return change("order_detail", id=detail, order_id=order, create_time="2025-03-15 10:00:00")

    old = topic(spark, [header(1, 15), line(11, 1), header(2, 15), line(21, 2), header(3, 15), line(31, 3)])
    new = topic(spark, [header(1, 16), header(2, 20)], start_offset=10)
    nothing = topic(spark, []), spark.createDataFrame([], tables.SCHEMAS["cdc_routes"])
    provinces = spark.createDataFrame([], tables.SCHEMAS["base_province"])
    users = increments.current_users(*nothing)
    held = increments.changed_lines(
        old, old, _no_rows(spark, old, provinces, users), provinces, users).drop(increments.REMOVED)
    assert {r.detail_id for r in held.collect()} == {11, 21, 31}
    changed = increments.changed_lines(new, old.union(new), held, provinces, users).collect()
    assert {(r.detail_id, r.create_date.day, r.removed) for r in changed} == {(11, 16, False), (21, 15, True)}


def _no_rows(spark, raw, provinces, users):
    from emporia.operators import cdc, orders

    changes = cdc.row_changes(cdc.decode(raw))
    rows = orders.wide(orders.lines(changes), orders.enrich_headers(orders.headers(changes), provinces, users))
    return spark.createDataFrame([], rows.schema)
