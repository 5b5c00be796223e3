"""The chained streaming jobs: stops in the middle, either order of the inputs, rows sent again."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from emporia.operators import logs, orders
from emporia.plans import cdcjobs, inputs, reportjobs
from emporia.sources import tables
from emporia.streaming import jobs, topics
from emporia.streaming.warehouse import Warehouse
from helpers import topic


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _warehouse(spark, data_dir, folder):
    return Warehouse(folder, lambda: tables.cdc_routes(spark, data_dir), lambda: tables.base_province(spark, data_dir))


def test_figures_do_not_depend_on_stops_or_on_which_input_is_ahead(spark, sf0001, scratch):
    log, changes = tables.app_log(spark, sf0001), tables.db_changes(spark, sf0001)
    warehouse = _warehouse(spark, sf0001, f"{scratch}/warehouse")

    def deliver(rows, name, part):
        rows.coalesce(1).write.parquet(f"{scratch}/{name}/part={part}")

    def run(interrupted=False):
        queries = warehouse.start(jobs.topic_stream(spark, f"{scratch}/log"),
                                  jobs.topic_stream(spark, f"{scratch}/changes"), interval="1 second")
        if interrupted:  # the readers of topics are stopped before they have caught up
            queries[0].processAllAvailable()
            for query in queries:
                query.stop()
        else:
            jobs.run_to_end(queries)

    # Late changes come first and the log is behind; then both catch up, some records a second time.
    late = F.col("log_offset") % 3 == 0
    deliver(log.where("log_partition = 0"), "log", 1)
    deliver(changes.where(late), "changes", 1)
    run(interrupted=True)
    deliver(log, "log", 2)
    deliver(changes.where(~late), "changes", 2)
    run()
    run()
    assert _bag(warehouse.daily_figures(spark)) == _bag(reportjobs.daily_kpis(spark, sf0001))
    pages = topics.log_rows(topics.read(spark, warehouse.topics, "DWD_PAGE_LOG"), "page")
    assert _bag(pages.distinct()) == _bag(inputs.page_rows(spark, sf0001).select(*logs.PAGE_ROW_COLUMNS))
    wide = cdcjobs.wide_table(f"{warehouse.folder}/wide").current(spark)
    # Attributes of users and provinces are those of the time of the join.
    plain = [c for c in orders.WIDE_COLUMNS if c not in ("user_age", "user_gender")]
    assert _bag(wide.select(*plain)) == _bag(inputs.order_wide(spark, sf0001).select(*plain))


def test_images_sent_again_replace_earlier_ones(spark, sf0001, scratch):
    def change(table, **data):
        return {"table": table, "type": "insert", "ts": 1, "data": data}

    def line(id_, order_id):
        return change("order_detail", id=id_, order_id=order_id, create_time="2025-03-15 12:00:00", split_total_amount=1)

    def header(id_, day):
        return change("order_info", id=id_, user_id=id_, create_time=f"2025-03-{day} 13:00:00")

    warehouse = _warehouse(spark, sf0001, f"{scratch}/warehouse")
    topic(spark, []).write.parquet(f"{scratch}/log")
    steps = [
        ([line(5, 1), line(6, 1), line(7, 2)], set()),
        ([header(1, 15), header(2, 15)], {(5, 1), (6, 1), (7, 2)}),
        ([line(6, 3)], {(5, 1), (7, 2)}),  # the line now belongs to an order that is not there yet
        ([header(2, 20)], {(5, 1)}),  # too far from its line
        ([header(3, 15), header(2, 15)], {(5, 1), (6, 3), (7, 2)}),
    ]
    offset = 0
    for number, (records, expected) in enumerate(steps):
        topic(spark, records, start_offset=offset).coalesce(1).write.parquet(f"{scratch}/changes/part={number}")
        offset += len(records)
        jobs.run_to_end(warehouse.start(jobs.topic_stream(spark, f"{scratch}/log"),
                                        jobs.topic_stream(spark, f"{scratch}/changes"), interval="1 second"))
        rows = cdcjobs.wide_table(f"{warehouse.folder}/wide").current(spark).collect()
        assert {(r.detail_id, r.order_id) for r in rows} == expected, number
        assert len(rows) == len(expected)


def test_join_state_older_than_its_bound_is_gone(spark, scratch):
    def change(offset, table, day, **data):
        return {"table": table, "type": "insert", "data": {"id": offset, "create_time": f"2025-03-{day} 12:00:00", **data}}

    jobs.keep_state_on_disk(spark)
    found = []

    def run(values, number):
        topic(spark, values, start_offset=10 * number).coalesce(1).write.parquet(f"{scratch}/src/part={number}")
        joined = jobs.order_join_stream(jobs.topic_stream(spark, f"{scratch}/src"))
        jobs.start(joined, lambda batch, _: found.extend(r.id for r in batch.collect()), f"{scratch}/checkpoint",
                   available_now=True).awaitTermination()
        return {side: sorted(r.value[key] for r in jobs.join_state(spark, f"{scratch}/checkpoint", side).collect())
                for side, key in (("left", "id"), ("right", "h_id"))}

    assert run([change(1, "order_info", "01"), change(2, "order_detail", "01", order_id=3)], 0) == {"left": [2], "right": [1]}
    # Five days later neither can find a partner any more.
    run([change(3, "order_info", "06"), change(4, "order_detail", "06", order_id=3)], 1)
    assert run([change(5, "order_info", "06")], 2) == {"left": [4], "right": [3, 5]}
    assert found == [4]
