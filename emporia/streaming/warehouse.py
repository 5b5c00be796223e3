"""The whole warehouse as four streaming jobs, chained by topics.

* The log split publishes the page, action, display, launch and error topics.
* The change routing publishes fact topics and keeps the dimension store.
* The daily-active job reads the page topic.
* The order job reads the topics of new order headers and lines.

The jobs run side by side, start and stop on their own, and may be ahead of or behind each
other.  Every result is a keyed table whose winning version does not depend on the order of
arrival, and nothing is dropped for lateness.

An order line and its header may arrive any time apart, so the join between them keeps both
for good, in RocksDB on the executors' disks.  ``keep`` bounds it where memory of old orders
is not wanted; what then arrives later is left to the backfill.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporia.functions.timefmt import utc_date_from_ms, utc_date_of
from emporia.operators import cdc, logs, orders, reports
from emporia.plans import cdcjobs
from emporia.session import work_dir
from emporia.sources import sinks, tables
from emporia.streaming import jobs, topics


def order_versions(lines: DataFrame, headers: DataFrame, keep: str | None = None) -> DataFrame:
    """Every image of a line, alone and beside every image of its header.

    The line alone stands for "no header yet".  It also ends the row that an earlier image of the
    line had under another order.
    """
    headers = headers.select(*[F.col(c).alias(f"h_{c}") for c in headers.columns])
    alone = lines.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in headers.schema])
    if keep:
        lines, headers = lines.withWatermark("create_time", keep), headers.withWatermark("h_create_time", keep)
        near = F.col("create_time").between(F.col("h_create_time") - F.expr(f"INTERVAL {keep}"),
                                            F.col("h_create_time") + F.expr(f"INTERVAL {keep}"))
        pairs = lines.join(headers, (F.col("order_id") == F.col("h_id")) & near)
    else:
        pairs = lines.join(headers, F.col("order_id") == F.col("h_id"))
    return pairs.unionByName(alone)


def current_rows(versions: DataFrame, provinces: DataFrame, users: DataFrame,
                 bound_seconds: int = orders.JOIN_BOUND_SECONDS) -> DataFrame:
    """The wide row of each line's latest version; marked removed where no header fits it."""
    version = F.struct("log_offset", F.coalesce("h_log_offset", F.lit(-1)))
    apart = F.abs(F.unix_seconds("create_time") - F.unix_seconds("h_create_time"))
    latest = cdc.latest_per_key(versions.withColumn("version", version), ["id"], "version").withColumn(
        sinks.REMOVED_COL, F.coalesce(apart > bound_seconds, F.lit(True)))
    rows = jobs.wide_of_pairs(latest.drop("version"), provinces, users, [sinks.REMOVED_COL])
    # A removed row lies near the row that it ends, which has the date of an earlier header.
    return rows.withColumn("create_date", F.when(F.col(sinks.REMOVED_COL), utc_date_of(F.col("create_time")))
                           .otherwise(F.col("create_date")))


@dataclass(frozen=True)
class Warehouse:
    """Where the warehouse's topics and tables lie, and how its configuration is read in each micro-batch."""

    folder: str
    routes: Callable[[], DataFrame]
    provinces: Callable[[], DataFrame]

    @property
    def topics(self) -> str:
        return f"{self.folder}/topics"

    def _users(self, spark: SparkSession) -> DataFrame:
        return cdcjobs.store_users(cdcjobs.dim_store(f"{self.folder}/dims"), spark)

    def start(self, log: DataFrame, changes: DataFrame, interval: str = jobs.TRIGGER_INTERVAL,
              keep: str | None = None) -> list[StreamingQuery]:
        """Start all jobs over the two raw topics, or resume them; writers come before their readers."""
        spark = log.sparkSession
        topics.create(spark, self.topics)
        jobs.keep_state_on_disk(spark)

        def split(batch: DataFrame, batch_id: int) -> None:
            rows = logs.all_rows(logs.decode(logs.distinct_records(batch)))
            topics.publish(topics.log_messages(rows), self.topics, batch_id, jobs.writer_of(batch))

        def publish_facts(facts: DataFrame, batch_id: int, writer: str) -> None:
            topics.publish(topics.fact_messages(facts), self.topics, batch_id, writer)

        def keep_orders(batch: DataFrame, batch_id: int) -> None:
            rows = current_rows(batch, self.provinces(), self._users(batch.sparkSession))
            cdcjobs.wide_table(f"{self.folder}/wide").write_batch(rows, batch_id, jobs.writer_of(batch))

        images = lambda name: topics.images(topics.subscribe(spark, self.topics, name))
        versions = order_versions(orders.line_columns(images("DWD_ORDER_DETAIL_I")),
                                  orders.header_columns(images("DWD_ORDER_INFO_I")), keep)
        active = jobs.dau_late_batch(self.folder, self.provinces, lambda: self._users(spark),
                                     lambda batch: topics.log_rows(batch, "page"))
        run = lambda stream, batch, name: jobs.start(stream, batch, f"{self.folder}/checkpoints/{name}", interval=interval)
        return [run(log, split, "log_split"),
                run(changes, jobs.cdc_route_batch(self.folder, self.routes, publish_facts), "cdc_route"),
                run(topics.subscribe(spark, self.topics, "DWD_PAGE_LOG"), active, "daily_actives"),
                run(versions, keep_orders, "orders")]

    def daily_figures(self, spark: SparkSession) -> DataFrame:
        """Traffic and sales per day, from the page topic and the stored tables."""
        pages = topics.log_rows(topics.read(spark, self.topics, "DWD_PAGE_LOG"), "page").dropDuplicates(logs.RECORD_KEY)
        return reports.daily_kpis(pages.withColumn("dt", utc_date_from_ms(F.col("ts"))),
                                  jobs.dau_stream_store(f"{self.folder}/dau").current(spark),
                                  cdcjobs.wide_table(f"{self.folder}/wide").current(spark))


def stream_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse over both raw topics in 5-second micro-batches; traffic and sales per day."""
    warehouse = Warehouse(work_dir(spark, "warehouse"), lambda: tables.cdc_routes(spark, data_dir),
                          lambda: tables.base_province(spark, data_dir))
    jobs.run_to_end(warehouse.start(jobs.topic_stream(spark, data_dir, "app_log.parquet"),
                                    jobs.topic_stream(spark, data_dir, "db_changes.parquet")))
    return warehouse.daily_figures(spark)
