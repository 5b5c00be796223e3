"""Inputs that real topics hold now and then: absurd times, wrong types, missing tables, many routes."""

import datetime as dt
import json

from pyspark.sql import functions as F

from emporia.functions.jsonpath import get
from emporia.functions.timefmt import utc_date_from_ms
from emporia.operators import cdc
from emporia.plans import cdcjobs
from emporia.sources import sinks, tables

ARRIVED = dt.datetime(2025, 3, 10, 12)


def change(offset, table, type_="insert", **data):
    return 0, offset, ARRIVED, json.dumps({"table": table, "type": type_, "data": {"id": offset, **data}})


def routes(spark, *rows):
    return spark.createDataFrame(list(rows), tables.SCHEMAS["cdc_routes"])


def test_event_time_out_of_range_has_no_date(spark):
    rows = spark.createDataFrame([(1_741_600_000_000,), (1_741_600_000_000_000_000,), (1_741_600_000_000_000,), (None,)],
                                 "ms bigint")
    assert [r[0] for r in rows.select(utc_date_from_ms(F.col("ms"))).collect()] == [dt.date(2025, 3, 10), None, None, None]


def test_only_numbers_and_digit_strings_are_numbers(spark):
    bodies = ['{"a": 812}', '{"a": "812"}', '{"a": true}', '{"a": " 812 "}', '{"a": "x"}', '{"a": null}', "{}"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(F.parse_json("body").alias("v"))
    assert [r[0] for r in rows.select(get(F.col("v"), "$.a", "bigint")).collect()] == [812, 812, None, None, None, None, None]


def test_more_than_ten_thousand_routes(spark):
    many = [(n, f"table_{n}", "fact", None) for n in range(12_000)]
    early = (12_000, "late", "fact", dt.datetime(2025, 3, 11)), (12_001, "early", "fact", dt.datetime(2025, 3, 9)), (
        12_002, "table_7", "fact", dt.datetime(2025, 3, 11))
    raw = spark.createDataFrame([change(1, "table_7"), change(2, "table_11999"), change(3, "other"), change(4, "late"),
                                 change(5, "early")], tables.TOPIC_SCHEMA)
    found = cdc.fact_rows(cdc.row_changes(cdc.decode(raw)), routes(spark, *many, *early))
    assert sorted(r.log_offset for r in found.collect()) == [1, 2, 5]


def test_routing_without_facts_and_topics_that_are_no_longer_routed(spark, tmp_path):
    raw = spark.createDataFrame([change(1, "order_info"), change(2, "order_detail")], tables.TOPIC_SCHEMA)
    both = routes(spark, (1, "order_info", "fact", None), (2, "order_detail", "fact", None))
    out = str(tmp_path / "out")
    assert cdcjobs.route_changes(spark, raw, both, out).count() == 2
    assert [r.topic for r in cdcjobs.route_changes(spark, raw, both.where("route_id = 1"), out).collect()] == ["DWD_ORDER_INFO_I"]
    assert cdcjobs.route_changes(spark, raw, routes(spark), str(tmp_path / "none")).count() == 0


def test_appending_a_day_without_rows(spark, tmp_path):
    rows = spark.createDataFrame([], "create_date date, detail_id bigint")
    sinks.append(rows, str(tmp_path / "t"), "create_date")
    assert spark.read.schema(rows.schema).parquet(str(tmp_path / "t")).count() == 0
