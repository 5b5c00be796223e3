"""Change routing, dimension snapshots and the wide order join on hand-made changes."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from emporia.operators import cdc, orders
from emporia.operators.enrich import users_from_snapshot
from emporia.sources.tables import SCHEMAS, TOPIC_SCHEMA

T0 = dt.datetime(2025, 3, 10, 0, 0, 0)


def changes_df(spark, envelopes, arrived=T0):
    rows = [(0, i, arrived, e if isinstance(e, str) else json.dumps(e)) for i, e in enumerate(envelopes)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def routes_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["cdc_routes"])


def env(table, type_, data):
    return {"database": "shop", "table": table, "type": type_, "ts": 1, "data": data}


def test_routing_types_lists_and_added_at(spark):
    routes = routes_df(spark, [
        (1, "order_info", "fact", None), (2, "user_info", "dim", None),
        (3, "sku_info", "dim", None), (4, "sku_info", "fact", T0 + dt.timedelta(days=1)),
        (5, "Comment_Info", "fact", None),
    ])
    raw = changes_df(spark, [
        env("order_info", "insert", {"id": 1}), env("order_info", "update", {"id": 1}),
        env("order_info", "table-alter", {}), env("user_info", "bootstrap-start", {}),
        env("comment_info", "insert", {"id": 3}), env("sku_info", "insert", {"id": 4}),
        env("user_info", "delete", {"id": 9}), "{broken",
    ])
    decoded = cdc.decode(raw)
    ch = cdc.row_changes(decoded)
    facts = sorted((r["topic"], r["id"]) for r in cdc.fact_rows(ch, routes).collect())
    assert facts == [("DWD_ORDER_INFO_I", 1), ("DWD_ORDER_INFO_U", 1)]
    dims = sorted((r["table_name"], r["id"]) for r in cdc.routed(ch, routes, "dim").collect())
    assert dims == [("sku_info", 4), ("user_info", 9)]
    assert cdc.rejects(decoded).count() == 1
    later = changes_df(spark, [env("sku_info", "insert", {"id": 4})], arrived=T0 + dt.timedelta(days=2))
    facts_later = cdc.fact_rows(cdc.row_changes(cdc.decode(later)), routes).collect()
    assert [r["topic"] for r in facts_later] == ["DWD_SKU_INFO_I"]


def test_snapshot_applies_deletes_in_offset_order(spark):
    routes = routes_df(spark, [(1, "user_info", "dim", None)])
    raw = changes_df(spark, [
        env("user_info", "insert", {"id": 1, "gender": "M"}),
        env("user_info", "update", {"id": 1, "gender": "F"}),
        env("user_info", "delete", {"id": 1, "gender": "F"}),
        env("user_info", "insert", {"id": 2, "gender": "M"}),
        env("user_info", "update", {"id": 2, "gender": "F"}),
    ])
    shuffled = raw.orderBy(F.rand(7))
    ch = cdc.row_changes(cdc.decode(shuffled))
    snap = {(r["id"], r["op"]) for r in cdc.dim_snapshot(ch, routes).collect()}
    assert snap == {(2, "U")}
    kept = {r["id"]: (r["op"], json.loads(r["data"])["gender"])
            for r in cdc.snapshot_rows(cdc.dim_snapshot(ch, routes, keep_deleted=True)).collect()}
    assert kept == {1: ("D", "F"), 2: ("U", "F")}


def _order(oid, ts, user=1, prov=1):
    return env("order_info", "insert", {"id": oid, "user_id": user, "province_id": prov,
                                        "total_amount": "10.50", "create_time": ts})


def _line(lid, oid, ts, amount="3.25"):
    return env("order_detail", "insert", {"id": lid, "order_id": oid, "sku_id": 5, "sku_name": "x",
                                          "order_price": "1.00", "sku_num": 2,
                                          "split_total_amount": amount, "create_time": ts})


def test_wide_join_bound_keys_and_times(spark):
    provinces = spark.createDataFrame([(1, "P", "1", "100", "I", None)], SCHEMAS["base_province"])
    routes = routes_df(spark, [(1, "user_info", "dim", None)])
    raw = changes_df(spark, [
        _order(2, "2025-03-10 23:59:59"),
        _line(1, 2, "2025-03-11 00:00:01"),        # joins order 2, not order 1
        _order(1, "2025-03-10 10:00:00"),
        _line(10, 1, "2025-03-11 10:00:00"),       # exactly 24 h later: joined
        _line(11, 1, "2025-03-11 10:00:01"),       # 24 h 1 s later: not joined
        _line(12, 1, "2025-03-09 10:00:00"),       # line 24 h before its header: joined
        _line(13, 99, "2025-03-10 10:00:00"),      # no header
        env("user_info", "insert", {"id": 1, "gender": "F", "birthday": "2004-02-29"}),
    ])
    ch = cdc.row_changes(cdc.decode(raw))
    users = users_from_snapshot(cdc.dim_snapshot(ch, routes))
    enriched = orders.enrich_headers(orders.headers(ch), provinces, users)
    wide = {r["detail_id"]: r for r in orders.wide(orders.lines(ch), enriched).collect()}
    assert sorted(wide) == [1, 10, 12]
    assert wide[1]["order_id"] == 2
    assert wide[1]["create_time"].strftime("%Y-%m-%d %H:%M:%S") == "2025-03-11 00:00:01"
    assert (str(wide[1]["create_date"]), wide[1]["create_hour"]) == ("2025-03-10", "23")
    assert wide[10]["user_gender"] == "F" and wide[10]["user_age"] == 21
    assert wide[10]["province_name"] == "P" and str(wide[10]["total_amount"]) == "10.50"


def test_match_status_uses_order_id(spark):
    raw = changes_df(spark, [_order(1, "2025-03-10 10:00:00"), _order(2, "2025-03-10 10:00:00"),
                             _line(1, 2, "2025-03-10 10:00:00"), _line(5, 77, "2025-03-10 10:00:00")])
    ch = cdc.row_changes(cdc.decode(raw))
    got = sorted((r["order_id"], r["detail_id"], r["status"])
                 for r in orders.match_status(orders.headers(ch), orders.lines(ch)).collect())
    assert got == [(1, None, "header_only"), (2, 1, "matched"), (77, 5, "line_only")]


def test_milestones_keep_the_first_change_of_each_status(spark):
    def change(type_, status, at):
        return env("order_info", type_, {"id": 1, "user_id": 4, "total_amount": "10.50", "order_status": status,
                                         "create_time": "2025-03-10 08:00:00", "operate_time": at})

    raw = changes_df(spark, [
        change("insert", "1001", None), change("update", "1002", "2025-03-10 09:00:00"),
        change("update", "1002", "2025-03-10 10:00:00"), change("update", "1004", "unreadable"),
        change("delete", "1005", "2025-03-10 11:00:00"),
    ])
    ch = cdc.row_changes(cdc.decode(raw.union(raw)))
    row = orders.milestones(ch).select("order_id", "user_id", F.col("paid_at").cast("string"), "cancelled_at",
                                       "finished_at", "refunding_at").collect()
    assert [tuple(r) for r in row] == [(1, 4, "2025-03-10 09:00:00", None, None, None)]
    status = orders.status_current(ch).first()
    assert (status["order_status"], status["deleted"], status["changes"]) == ("1005", True, 5)


def test_dimension_history_ranges_meet_and_end_at_deletes(spark):
    def at(ts, type_, id_=1, **data):
        return env("user_info", type_, {"id": id_, **data}) | {"ts": ts}

    t = 1741564800  # the arrival time of the test's records
    raw = changes_df(spark, [
        at(t + 10, "insert", v=1), at(str(t + 5), "update", v=2), at("?", "update", v=3), at(t + 30, "delete"),
        at(t + 40, "insert", v=4), at(t + 50, "insert", id_=2),
    ])
    routes = routes_df(spark, [(1, "user_info", "dim", None)])
    ch = cdc.row_changes(cdc.decode(raw.union(raw)))
    want = {(1, 0, 10, 10), (1, 1, 10, 10), (1, 2, 10, 30), (1, 4, 40, None), (2, 5, 50, None)}
    for block in (100_000, 2, 1):  # small blocks hand times on from one to the next
        hist = cdc.dim_history(ch, routes, block).select(
            "id", "log_offset", F.unix_seconds("valid_from") - t, F.unix_seconds("valid_to") - t)
        assert {tuple(r) for r in hist.collect()} == want
