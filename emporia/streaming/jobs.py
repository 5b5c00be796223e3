"""Structured Streaming jobs: the log split, change routing, daily actives and wide orders.

Every job reads a topic as a stream of (log_partition, log_offset, arrived_at,
value) rows -- from Kafka on a cluster, or from a folder of topic files -- and
applies the batch operators to each micro-batch inside ``foreachBatch``.

Exactly-once results come from idempotent sinks, not from the source: each
micro-batch writes its own partition, named by the id in the stream's checkpoint
and by its number, so a batch replayed after a failure replaces what it wrote
before, a stream started afresh on an old table replaces nothing,
and Spark records the batch in the checkpoint only after the function
returns.  Readers pick one row per key, which also absorbs records delivered
twice in different batches.  Dimensions and routing are re-read inside each
batch, so changes made while a job runs take effect without a restart.

The registered queries (functions of ``(spark, data_dir)``) run a job over the
whole input with an ``availableNow`` trigger on a fresh checkpoint and return
the resulting table.  Jobs deployed for real use ``processingTime`` triggers
(5 seconds by default).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporia.functions.timefmt import utc_date_from_ms
from emporia.operators import cdc, dau, logs, orders
from emporia.plans import cdcjobs, inputs
from emporia.session import work_dir
from emporia.sources import sinks, tables

TRIGGER_INTERVAL = "5 seconds"


# ---------------------------------------------------------------- sources

def topic_stream(spark: SparkSession, folder: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic stored as Parquet, read as a stream: all files below ``folder``, or below its entry ``name``.

    The entry may be a single file or a folder of files.  Spark takes a path for a folder
    unless it is a pattern, so the last character is given as one.
    """
    reader = spark.readStream.schema(tables.TOPIC_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder if name is None else f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]")


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic as a stream of topic rows (needs the Spark Kafka connector).

    ``starting_offsets`` applies to a first start only; afterwards the
    checkpoint holds the positions, saved after each batch's outputs.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("value"),
    )


def start(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = False, interval: str = TRIGGER_INTERVAL,
          name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``batch_fn`` over ``stream`` with a checkpoint; every 5 s unless ``available_now``."""
    writer = stream.writeStream.foreachBatch(batch_fn).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()


# ---------------------------------------------------------------- sinks

def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold the state of streams started from now on in RocksDB, on local disks, not on executor heaps."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def join_state(spark: SparkSession, checkpoint: str, side: str) -> DataFrame:
    """What the join of a stopped stream still remembers of its ``left`` or ``right`` side: key and value."""
    return spark.read.format("statestore").option("joinSide", side).load(checkpoint).select("key", "value")


def writer_of(batch: DataFrame) -> str:
    """The running stream's id: kept in its checkpoint, so a restart has it too."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Let continuously running queries work off all input there is now, then stop them.

    Queries that read what others write come after these.
    """
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def write_batch_partition(df: DataFrame, path: str, batch_id: int, writer: str, by: str | None = None) -> None:
    """Write one micro-batch's rows under its own partition (below one of ``by``), replacing a replay."""
    (
        df.withColumn(sinks.WRITER_COL, F.lit(writer))
        .withColumn(sinks.BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*([by] if by else []), sinks.WRITER_COL, sinks.BATCH_COL)
        .parquet(path)
    )


def read_outputs(spark: SparkSession, path: str, schema, keys: list[str] | None) -> DataFrame:
    """One row per key of a batch-partitioned output, or all rows without keys (empty when nothing was written)."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    full = StructType([*schema.fields, StructField(sinks.WRITER_COL, StringType()),
                       StructField(sinks.BATCH_COL, LongType())])
    try:
        rows = spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    rows = rows.drop(sinks.WRITER_COL, sinks.BATCH_COL)
    return rows if keys is None else rows.dropDuplicates(keys)


def _empty_topic(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], tables.TOPIC_SCHEMA)


# ---------------------------------------------------------------- log split

def log_split_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch function writing the six outputs of the log split, each below its own partition.

    Every record is decoded once and all outputs are one write.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        rows = logs.all_rows(logs.decode(logs.distinct_records(batch)))
        # With a file open for each output, no task has to sort its rows by output first.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(len(logs.OUTPUTS)))
        write_batch_partition(rows, out_dir, batch_id, writer_of(batch), by="output")

    return run


def log_split_outputs(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    schema = logs.all_rows(logs.decode(_empty_topic(spark))).schema
    rows = read_outputs(spark, out_dir, schema, logs.OUTPUT_KEY)
    return {name: logs.output_rows(rows, name) for name in logs.OUTPUTS}


def output_counts(outputs: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count("*").cast("bigint").alias("rows")).select(F.lit(n).alias("output"), "rows")
        for n, df in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log split as a stream over the whole log; rows held by each output."""
    root = work_dir(spark, "stream_log_split")
    run_to_end([start(topic_stream(spark, data_dir, "app_log.parquet"), log_split_batch(f"{root}/out"),
                      f"{root}/checkpoint")])
    return output_counts(log_split_outputs(spark, f"{root}/out"))


# ---------------------------------------------------------------- change routing

def cdc_route_batch(out_dir: str, routes_fn: Callable[[], DataFrame],
                    write_facts=None) -> Callable[[DataFrame, int], None]:
    """Micro-batch function routing changes; the configuration is re-read every batch.

    ``write_facts`` (rows, batch id, writer) says where fact rows go, by default to a table.
    """
    store = cdcjobs.dim_store(f"{out_dir}/dims")

    def to_table(facts: DataFrame, batch_id: int, writer: str) -> None:
        write_batch_partition(facts, f"{out_dir}/facts", batch_id, writer)

    def run(batch: DataFrame, batch_id: int) -> None:
        routes, writer = routes_fn(), writer_of(batch)
        # Decoded once; the text of the row images takes no more room than the records.
        changes = cdc.all_rows(cdc.decode(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        dims = cdc.routed(changes, routes, "dim").dropDuplicates(cdc.RECORD_KEY)
        try:
            sinks.write_all({
                "facts": lambda: (write_facts or to_table)(cdc.fact_rows(changes, routes), batch_id, writer),
                "dims": lambda: store.write_batch(cdcjobs.store_rows(dims), batch_id, writer),
                "rejects": lambda: write_batch_partition(cdc.rejected(changes), f"{out_dir}/rejects", batch_id, writer),
            })
        finally:
            changes.unpersist()

    return run


def fact_topics(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = cdc.fact_rows(cdc.row_changes(cdc.decode(_empty_topic(spark))),
                           spark.createDataFrame([], tables.SCHEMAS["cdc_routes"])).schema
    return read_outputs(spark, f"{out_dir}/facts", schema, ["log_partition", "log_offset"])


def stream_cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route changes as a stream; the fact rows of all topics, none twice."""
    root = work_dir(spark, "stream_cdc_route")
    q = start(topic_stream(spark, data_dir, "db_changes.parquet"),
              cdc_route_batch(f"{root}/out", lambda: tables.cdc_routes(spark, data_dir)),
              f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return fact_topics(spark, f"{root}/out").select("topic", "log_partition", "log_offset", "id", "data")


# ---------------------------------------------------------------- daily actives

STORE_EXTRA = ["log_partition", "log_offset"]


def dau_stream_store(path: str) -> sinks.KeyedTable:
    """Daily-active rows written batch by batch; the earliest entry per (dt, mid) wins."""
    return sinks.KeyedTable(path, ["dt", "mid"], "dt", [
        F.col("ts").asc(), F.col("page_id").asc_nulls_last(),
        F.col("log_partition").asc(), F.col("log_offset").asc(), F.col(sinks.WRITTEN_COL).desc(),
    ], dau.DAU_TYPES | {"log_partition": "int", "log_offset": "bigint"})


def decoded_pages(batch: DataFrame) -> DataFrame:
    """Page rows of a batch of the behaviour log, re-deliveries included."""
    return logs.page_rows(logs.decode(batch), dedupe=False)


def dau_late_batch(out_dir: str, provinces_fn, users_fn, pages_of=decoded_pages) -> Callable[[DataFrame, int], None]:
    """Micro-batch function upserting each batch's first entries, enriched from fresh dimensions.

    ``pages_of`` makes page rows of a batch: by decoding the behaviour log, or from page messages.
    """
    store = dau_stream_store(f"{out_dir}/dau")

    def run(batch: DataFrame, batch_id: int) -> None:
        first = dau.first_entries(logs.session_entries(pages_of(batch)))
        rows = dau.enrich(first, provinces_fn(), users_fn()).select(*dau.DAU_COLUMNS, *STORE_EXTRA)
        store.write_batch(rows, batch_id, writer_of(batch))

    return run


def _dims(spark: SparkSession, data_dir: str, root: str):
    """Dimension readers for a job: provinces, and users from a routed dimension store.

    The change log is routed into a keyed dimension store first, as the
    routing job keeps it; every micro-batch then reads the current users from
    that store (only its user partition), so enrichment costs a dimension
    read per batch, not a pass over the change log.
    """
    store = cdcjobs.build_dim_store(spark, tables.db_changes(spark, data_dir),
                                    tables.cdc_routes(spark, data_dir), f"{root}/dimensions")

    def provinces():
        return tables.base_province(spark, data_dir)

    def users():
        return cdcjobs.store_users(store, spark)

    return provinces, users


def stream_dau_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily-active table from the log stream, late entries of any age accepted."""
    root = work_dir(spark, "stream_dau_late")
    provinces, users = _dims(spark, data_dir, root)
    q = start(topic_stream(spark, data_dir, "app_log.parquet"),
              dau_late_batch(f"{root}/out", provinces, users), f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return dau_stream_store(f"{root}/out/dau").current(spark).select(*dau.DAU_COLUMNS)


def dedup_entries_stream(stream: DataFrame, watermark: str = "24 hours") -> DataFrame:
    """Session entries deduplicated per (dt, mid) under an event-time watermark.

    Suited to append-only sinks: state for a device and day is dropped once
    the watermark passes, and entries behind the watermark are dropped.  Which
    entry of a day is kept depends on arrival order.
    """
    entries = logs.session_entries(logs.page_rows(logs.decode(stream), dedupe=False, also=["arrived_at"]))
    dt = utc_date_from_ms(F.col("ts"))
    # A device's clock may run ahead; its entries must not move the watermark past those of others.
    event_time = F.least(F.timestamp_millis(F.when(dt.isNotNull(), F.col("ts"))), "arrived_at")
    keyed = entries.where(F.col("mid").isNotNull() & dt.isNotNull()).select(
        *logs.PAGE_ROW_COLUMNS, dt.alias("dt"), event_time.alias("event_time"))
    return keyed.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["dt", "mid"])


def stream_dau_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session entries deduplicated per device and day on the stream, appended to a table."""
    root = work_dir(spark, "stream_dau_dedup")
    keep_state_on_disk(spark)
    deduped = dedup_entries_stream(topic_stream(spark, data_dir, "app_log.parquet"))
    q = (
        deduped.writeStream.format("parquet").option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint").partitionBy("dt")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.schema(deduped.schema).parquet(f"{root}/out").select(
        "dt", "mid", "ts", "page_id", "log_partition", "log_offset"
    )


# ---------------------------------------------------------------- wide orders

def order_join_stream(stream: DataFrame, bound_hours: int = 24) -> DataFrame:
    """Stream-stream inner join of order lines to headers within ``bound_hours``.

    Both sides carry a watermark of the same bound on their ``create_time``, so
    join state is dropped once no partner can arrive any more.  Either side may
    come first.
    """
    changes = cdc.row_changes(cdc.decode(stream), ["order_info", "order_detail"])
    hdr_raw = changes.where((F.col("table_name") == "order_info") & (F.col("op") == "I"))
    line_raw = changes.where((F.col("table_name") == "order_detail") & (F.col("op") == "I"))
    hdr = orders.header_columns(hdr_raw.select("id", "data", "log_offset"))
    hdr = hdr.select(*[F.col(c).alias(f"h_{c}") for c in hdr.columns]).where(
        F.col("h_create_time").isNotNull()
    ).withWatermark("h_create_time", f"{bound_hours} hours")
    lns = orders.line_columns(line_raw.select("id", "data", "log_offset")).where(
        F.col("create_time").isNotNull()
    ).withWatermark("create_time", f"{bound_hours} hours")
    bound = F.expr(f"INTERVAL {bound_hours} HOURS")
    cond = (F.col("order_id") == F.col("h_id")) & F.col("create_time").between(
        F.col("h_create_time") - bound, F.col("h_create_time") + bound
    )
    return lns.join(hdr, cond, "inner")


def order_wide_batch(out_dir: str, provinces_fn, users_fn) -> Callable[[DataFrame, int], None]:
    """Micro-batch function enriching joined pairs with fresh dimensions and upserting them.

    A line or header sent again gives a further pair; the table keeps that of the latest images.
    """
    table = cdcjobs.wide_table(f"{out_dir}/wide")

    def run(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(wide_of_pairs(batch, provinces_fn(), users_fn()), batch_id, writer_of(batch))

    return run


def wide_of_pairs(pairs: DataFrame, provinces: DataFrame, users: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Wide rows of joined lines and headers, the latter's columns prefixed ``h_``, and the columns ``also``."""
    header = [c for c in pairs.columns if c.startswith("h_")]
    rows = pairs.select(*[F.col(c).alias(c[2:]) for c in header],
                        F.struct(*orders.LINE_COLUMNS, "log_offset", *also).alias("line"))
    enriched = orders.enrich_headers(rows, provinces, users)
    return orders.wide_columns(enriched.select(
        *[F.col(c).alias(f"h_{c}") for c in enriched.columns if c != "line"], "line.*"), also)


def _run_order_stream(spark: SparkSession, data_dir: str, root: str) -> sinks.KeyedTable:
    provinces, users = _dims(spark, data_dir, root)
    keep_state_on_disk(spark)
    q = start(order_join_stream(topic_stream(spark, data_dir, "db_changes.parquet")),
              order_wide_batch(f"{root}/out", provinces, users), f"{root}/checkpoint",
              available_now=True)
    q.awaitTermination()
    return cdcjobs.wide_table(f"{root}/out/wide")


def stream_order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join headers and lines as streams within 24 hours and upsert enriched wide rows."""
    table = _run_order_stream(spark, data_dir, work_dir(spark, "stream_order_wide"))
    return table.current(spark).select(*orders.WIDE_COLUMNS)


def backfill_orders(table: sinks.KeyedTable, wide: DataFrame, batch_id: int = 0) -> None:
    """Add the rows of the batch join ``wide`` that the streamed ``table`` lacks.

    The stream keeps join state only within its watermark and misses lines or headers
    that arrive later.  Running the backfill again with the same batch id replaces it.
    """
    have = table.stored(wide.sparkSession).where(F.col(sinks.WRITER_COL) != "backfill")
    table.write_batch(wide.join(have.select("detail_id"), "detail_id", "left_anti"), batch_id, "backfill")


def order_wide_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order stream, backfill what it missed, and count rows by origin."""
    table = _run_order_stream(spark, data_dir, work_dir(spark, "order_wide_backfill"))
    backfill_orders(table, inputs.order_wide(spark, data_dir))
    late = F.col(sinks.WRITER_COL) == "backfill"
    counts = table.stored(spark).agg(F.count_if(~late).alias("stream"), F.count_if(late).alias("backfill"))
    current = table.current(spark).agg(F.count("*").alias("current"))
    return counts.unpivot([], ["stream", "backfill"], "stage", "rows").unionByName(
        current.unpivot([], ["current"], "stage", "rows"))
