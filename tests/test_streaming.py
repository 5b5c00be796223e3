"""Streaming jobs equal the batch results across micro-batches and restarts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from collections import Counter
from pathlib import Path

from emporia.operators import dau, logs
from emporia.plans import cdcjobs, inputs
from emporia.sources import tables
from emporia.streaming import hourly, jobs
from helpers import common, ms, topic


def _write_chunks(df, folder, n, order_col):
    """Write ``df`` as ``n`` topic files, the rows cut by ``order_col`` ranks."""
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order_col)))
    for i in range(1, n + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _stream(spark, folder):
    return spark.readStream.schema(tables.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def test_log_split_stream_equals_batch_across_restart(spark, sf0001, scratch):
    raw = tables.read_table(spark, sf0001, "app_log")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    first, second = raw.where("log_partition < 2"), raw.where("log_partition >= 2")
    _write_chunks(first, f"{src}/a", 3, "log_offset")
    q = jobs.start(_stream(spark, src), jobs.log_split_batch(out), ck, available_now=True)
    q.awaitTermination()
    _write_chunks(second, f"{src}/b", 2, "log_offset")
    q = jobs.start(_stream(spark, src), jobs.log_split_batch(out), ck, available_now=True)
    q.awaitTermination()
    got = {r["output"]: r["rows"] for r in jobs.output_counts(jobs.log_split_outputs(spark, out)).collect()}
    batch = logs.split(logs.decode(raw))
    want = {name: df.count() for name, df in batch.items()}
    assert got == want
    stream_pages = jobs.log_split_outputs(spark, out)["page"]
    assert _bag(stream_pages) == _bag(batch["page"])


def test_dau_stream_accepts_late_entries(spark, sf0001, scratch):
    raw = tables.read_table(spark, sf0001, "app_log")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    # Newest records first, so earlier entries of a device arrive in later batches.
    _write_chunks(raw, src, 4, F.col("log_offset").desc())

    def provinces():
        return tables.base_province(spark, sf0001)

    def users():
        return inputs.users(spark, sf0001)

    q = jobs.start(_stream(spark, src), jobs.dau_late_batch(out, provinces, users), ck, available_now=True)
    q.awaitTermination()
    cols = [c for c in dau.DAU_COLUMNS if c not in ("user_gender", "user_age")]
    got = jobs.dau_stream_store(f"{out}/dau").current(spark).select(*cols)
    want = inputs.dau_rows(spark, sf0001).select(*cols)
    assert _bag(got) == _bag(want)


def test_hourly_counts_follow_moved_devices(spark, sf0001, scratch):
    raw = tables.read_table(spark, sf0001, "app_log")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _write_chunks(raw, src, 3, F.col("log_offset").desc())
    for _ in range(2):  # a restart finds nothing new
        q = jobs.start(hourly.corrections(_stream(spark, src)), hourly.corrections_batch(out), ck, available_now=True,
                       output_mode="update")
        q.awaitTermination()
    got = hourly.counts(spark, out)
    want = inputs.first_entries(spark, sf0001, payload=[]).groupBy("dt", "hr").agg(
        F.count("*").cast("bigint").alias("devices"))
    assert _bag(got) == _bag(want)


def test_order_stream_rows_are_batch_rows_and_backfill_completes(spark, sf0001, scratch):
    raw = tables.read_table(spark, sf0001, "db_changes")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _write_chunks(raw, src, 3, "arrived_at")

    def provinces():
        return tables.base_province(spark, sf0001)

    def users():
        return inputs.users(spark, sf0001)

    joined = jobs.order_join_stream(_stream(spark, src))
    q = jobs.start(joined, jobs.order_wide_batch(out, provinces, users), ck, available_now=True)
    q.awaitTermination()
    from emporia.operators import orders
    from emporia.plans import cdcjobs

    table = cdcjobs.wide_table(f"{out}/wide")
    streamed = _bag(table.current(spark).select(*orders.WIDE_COLUMNS))
    batch = _bag(inputs.order_wide(spark, sf0001).select(*orders.WIDE_COLUMNS))
    assert streamed and not (streamed - batch)
    have = table.current(spark).select("detail_id")
    missing = inputs.order_wide(spark, sf0001).join(have, "detail_id", "left_anti")
    table.write_batch(missing, 10_000)
    assert _bag(table.current(spark).select(*orders.WIDE_COLUMNS)) == batch


def test_stream_started_afresh_keeps_what_the_table_holds(spark, scratch):
    out = f"{scratch}/out"
    for run in (1, 2):
        record = {"common": common(), "page": {"page_id": "home"}, "ts": ms(2025, 3, 15)}
        topic(spark, [record], start_offset=run).write.parquet(f"{scratch}/src{run}")
        q = jobs.start(_stream(spark, f"{scratch}/src{run}"), jobs.log_split_batch(out), f"{scratch}/ck{run}",
                       available_now=True)
        q.awaitTermination()
    assert {r["log_offset"] for r in jobs.log_split_outputs(spark, out)["page"].collect()} == {1, 2}


def test_header_sent_again_moves_its_line_to_the_new_date(spark, sf0001, scratch):
    def change(table, **data):
        return {"table": table, "type": "insert", "ts": 1, "data": data}

    line = change("order_detail", id=5, order_id=1, create_time="2025-03-15 12:00:00")
    headers = [change("order_info", id=1, create_time=f"2025-03-{day} 13:00:00") for day in (15, 14)]
    topic(spark, [line, headers[0]]).coalesce(1).write.parquet(f"{scratch}/src/a")
    batch = jobs.order_wide_batch(f"{scratch}/out", lambda: tables.base_province(spark, sf0001),
                                  lambda: inputs.users(spark, sf0001))
    for _ in range(2):
        joined = jobs.order_join_stream(_stream(spark, f"{scratch}/src"))
        jobs.start(joined, batch, f"{scratch}/ck", available_now=True).awaitTermination()
        topic(spark, [headers[1]], start_offset=2).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/src/b")
    table = cdcjobs.wide_table(f"{scratch}/out/wide")
    assert table.stored(spark).count() == 2
    assert [str(r["create_date"]) for r in table.current(spark).collect()] == ["2025-03-14"]
    assert table.current(spark, ("2025-03-15", "2025-03-15")).count() == 0


def test_backfill_adds_only_what_the_stream_missed(spark, sf0001, scratch):
    wide = inputs.order_wide(spark, sf0001)
    table = cdcjobs.wide_table(f"{scratch}/wide")
    table.write_batch(wide.where("detail_id % 2 = 0"), 0, "stream")
    for _ in range(2):
        jobs.backfill_orders(table, wide)
    assert table.stored(spark).count() == wide.count()
    assert _bag(table.current(spark).select("detail_id")) == _bag(wide.select("detail_id"))


def test_an_earlier_entry_moves_its_device_to_another_hour(spark, scratch):
    def entry(mid, hour, minute=0):
        return {"common": common(mid), "page": {"page_id": "home"}, "ts": ms(2025, 3, 15, hour, minute)}

    steps = [([entry("a", 10), entry("b", 10), entry("a", 11)], {"10": 2}), ([entry("a", 9)], {"09": 1, "10": 1}),
             ([entry("a", 9, 30), entry("b", 12)], {"09": 1, "10": 1}), ([entry("b", 9, 59), entry("c", 9)], {"09": 3})]
    for number, (records, expected) in enumerate(steps):
        topic(spark, records, start_offset=10 * number).coalesce(1).write.parquet(f"{scratch}/src/part={number}")
        jobs.start(hourly.corrections(_stream(spark, f"{scratch}/src")), hourly.corrections_batch(f"{scratch}/out"),
                   f"{scratch}/ck", available_now=True, output_mode="update").awaitTermination()
        assert {r.hr: r.devices for r in hourly.counts(spark, f"{scratch}/out").collect()} == expected


def test_hourly_corrections_are_summed_by_many_tasks_and_stored_in_one_file(spark, scratch):
    entries = [{"common": common(f"mid_{i}"), "page": {"page_id": "home"}, "ts": ms(2025, 3, 15, i % 24)} for i in range(48)]
    topic(spark, entries).coalesce(1).write.parquet(f"{scratch}/src")
    query = jobs.start(hourly.corrections(_stream(spark, f"{scratch}/src")), hourly.corrections_batch(f"{scratch}/out"),
                       f"{scratch}/ck", available_now=True, output_mode="update")
    query.awaitTermination()
    status = spark.sparkContext.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(job).stageIds}
    # Once to follow the devices, once to add up their corrections.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [status.getStageInfo(s).numTasks for s in stages].count(partitions) == 2
    assert len(list(Path(scratch, "out").rglob("*.parquet"))) == 1
    assert {r.hr: r.devices for r in hourly.counts(spark, f"{scratch}/out").collect()} == {f"{h:02d}": 2 for h in range(24)}


def test_compaction_between_two_runs_of_a_stream(spark, sf0001, scratch):
    def entry(mid, day, hour):
        return {"common": common(mid), "page": {"page_id": "home"}, "ts": ms(2025, 3, day, hour)}

    batch = jobs.dau_late_batch(f"{scratch}/out", lambda: tables.base_province(spark, sf0001), lambda: inputs.users(spark, sf0001))
    table = jobs.dau_stream_store(f"{scratch}/out/dau")

    def deliver(number, records):
        topic(spark, records, start_offset=10 * number).coalesce(1).write.parquet(f"{scratch}/src/part={number}")
        jobs.start(_stream(spark, f"{scratch}/src"), batch, f"{scratch}/ck", available_now=True).awaitTermination()

    def hours():
        return sorted((str(r.dt), r.mid, r.hr) for r in table.current(spark).collect())

    deliver(1, [entry("a", 1, 9), entry("b", 1, 9), entry("a", 2, 9)])
    deliver(2, [entry("a", 1, 8), entry("b", 1, 10), entry("b", 2, 7)])
    before, stored = hours(), table.stored(spark).count()
    table.compact(spark, ("2025-03-01", "2025-03-01"))
    assert hours() == before
    assert table.live(spark).groupBy("dt").count().orderBy("dt").collect()[0]["count"] == 2
    assert table.stored(spark).count() == stored + 2  # replaced files stay
    deliver(3, [entry("b", 1, 6), entry("c", 1, 5), entry("a", 1, 23)])
    assert hours() == [("2025-03-01", "a", "08"), ("2025-03-01", "b", "06"), ("2025-03-01", "c", "05"),
                       ("2025-03-02", "a", "09"), ("2025-03-02", "b", "07")]
    table.compact(spark, ("2025-03-01", "2025-03-02"))
    assert len(hours()) == table.live(spark).count() == 5
    plan = table.live(spark)._jdf.queryExecution().executedPlan().toString()
    assert "try_element_at" in plan.split("PartitionFilters")[1].split("PushedFilters")[0] or "element_at" in plan


def test_split_writes_all_outputs_side_by_side(spark, scratch):
    own = spark.newSession()  # as every stream has one
    batch = topic(own, [{"common": common(), "page": {"page_id": "home"}, "start": {"entry": "icon"}, "ts": 1}, "cut off"])
    jobs.log_split_batch(scratch)(batch, 0)
    # With fewer open files, Spark would sort each task's rows by output.
    assert int(own.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= len(logs.OUTPUTS)
    assert {n: d.count() for n, d in jobs.log_split_outputs(spark, scratch).items() if d.count()} == {"page": 1, "start": 1, "reject": 1}
