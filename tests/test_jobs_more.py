"""Routing store, live routing changes, watermarked dedup and approximate distinct counts."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from emporia.operators import reports
from emporia.plans import cdcjobs, inputs
from emporia.sources import tables
from emporia.sources.tables import SCHEMAS, TOPIC_SCHEMA
from emporia.streaming import jobs


def _json_bag(rows):
    return Counter((r[0], r[1], r[2], json.dumps(json.loads(r[3]), sort_keys=True)) for r in rows)


def test_routing_store_equals_snapshot(spark, sf001, scratch):
    cdcjobs.route_changes(spark, tables.read_table(spark, sf001, "db_changes"),
                          tables.cdc_routes(spark, sf001), scratch)
    store = cdcjobs.current_dimensions(cdcjobs.dim_store(f"{scratch}/dims"), spark)
    want = cdcjobs.dim_snapshot(spark, sf001)
    assert _json_bag(store.collect()) == _json_bag(want.collect())


def test_route_added_while_running_applies_to_later_batches(spark, scratch):
    t0 = dt.datetime(2025, 3, 10, 0, 0, 0)

    def change(i, table):
        return (0, i, t0 + dt.timedelta(hours=i),
                json.dumps({"table": table, "type": "insert", "data": {"id": i}}))

    routes_path = f"{scratch}/routes"
    spark.createDataFrame([(1, "order_info", "fact", None)], SCHEMAS["cdc_routes"]) \
        .write.mode("overwrite").parquet(routes_path)
    src = f"{scratch}/src"
    spark.createDataFrame([change(0, "order_info"), change(1, "payment_info")], TOPIC_SCHEMA) \
        .coalesce(1).write.parquet(f"{src}/part=1")

    def routes():
        return spark.read.schema(SCHEMAS["cdc_routes"]).parquet(routes_path)

    out, ck = f"{scratch}/out", f"{scratch}/ck"
    stream = jobs.topic_stream(spark, src)
    jobs.start(stream, jobs.cdc_route_batch(out, routes), ck, available_now=True).awaitTermination()
    spark.createDataFrame([(1, "order_info", "fact", None), (2, "payment_info", "fact", None)],
                          SCHEMAS["cdc_routes"]).write.mode("overwrite").parquet(routes_path)
    spark.createDataFrame([change(2, "payment_info")], TOPIC_SCHEMA) \
        .coalesce(1).write.parquet(f"{src}/part=2")
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    jobs.start(stream, jobs.cdc_route_batch(out, routes), ck, available_now=True).awaitTermination()
    got = sorted((r["topic"], r["id"]) for r in jobs.fact_topics(spark, out).collect())
    assert got == [("DWD_ORDER_INFO_I", 0), ("DWD_PAYMENT_INFO_I", 2)]


def test_watermarked_dedup_keeps_one_entry_per_device_and_day(spark, sf0001, scratch):
    deduped = jobs.dedup_entries_stream(jobs.topic_stream(spark, sf0001, "app_log.parquet"))
    q = (deduped.writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    keys = Counter((r["dt"], r["mid"]) for r in got.collect())
    want = {(r["dt"], r["mid"]) for r in inputs.first_entries(spark, sf0001, payload=[]).collect()}
    assert set(keys) == want and set(keys.values()) == {1}


def test_approximate_daily_devices_within_bounds(spark, sf001):
    pages = inputs.page_rows(spark, sf001, dedupe=False)
    est = {r["dt"]: r["uv_estimate"] for r in reports.uv_daily_approx(pages).collect()}
    exact = {r["dt"]: r["n"] for r in pages.where(F.col("mid").isNotNull()).withColumn(
        "dt", F.date_from_unix_date(F.floor(F.col("ts") / 86400000).cast("int"))
    ).where(F.col("dt").isNotNull()).groupBy("dt").agg(F.count_distinct("mid").alias("n")).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        if n < 100:
            assert est[d] == n
        else:
            assert abs(est[d] - n) <= 0.05 * n


def test_compaction_makes_the_rows_of_both_batches_once(spark, sf0001, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from emporia.plans import daujobs, inputs

    made = inputs.dau_rows
    # Each making of the rows would give every device another model.
    monkeypatch.setattr(inputs, "dau_rows", lambda *a: made(*a).withColumn("model", F.uuid()))
    monkeypatch.setattr(daujobs, "work_dir", lambda *a: scratch)
    daujobs.compact_keyed_tables(spark, sf0001)
    stored = daujobs.dau_store(f"{scratch}/dau").stored(spark)
    assert stored.count() > stored.select("dt", "mid").distinct().count() == stored.select("dt", "mid", "model").distinct().count()
