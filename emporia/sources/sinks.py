"""Table sinks: keyed (idempotent) tables, append-only tables and topic folders.

Parquet has no ``MERGE``, so a keyed table stores every write under its own
``writer`` and ``batch_id`` partitions below the date partition, with dynamic
partition overwrite: replaying a batch replaces exactly what that batch wrote,
and a write costs only the batch's size.  A stream's writer is the id in its
checkpoint, so a stream started afresh on an old table, or a backfill, never
replaces rows of another writer.  Readers pick one row per key (earliest or
latest by a declared order); compaction replaces the versions of closed dates by
one current row per key while writers go on.

Append-only tables keep every copy.  Topic folders hold serialised messages,
one sub-folder per topic, and stand in for a message broker in tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporia.session import checkpoint_root

WRITER_COL = "writer"
BATCH_COL = "batch_id"
WRITTEN_COL = "written_at"
REMOVED_COL = "removed"
# Writer of the batches that replace others.
COMPACTED = "compacted"


class KeyedTable:
    """A Parquet table with a declared key, written batch by batch.

    ``winner`` orders the stored versions of one key; the first one wins.  For
    example ``[F.col("written_at").desc()]`` keeps the latest write.  Where the
    partition date is no part of the key, ``moves_days`` says how many days
    apart the dates of one key's versions can lie.

    ``types`` declares the columns of the rows, so that a table without any reads as empty;
    without it the first write or the files decide.  A winning version whose ``removed`` is
    true takes its key out of the table.
    """

    def __init__(self, path: str, keys: list[str], partition_col: str,
                 winner: list[Column], types: dict[str, str] | None = None, moves_days: int = 0):
        self.path = path
        self.keys = keys
        self.partition_col = partition_col
        self.winner = winner
        self.types = types
        self.schema = types and StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in (types | {
            REMOVED_COL: "boolean", WRITTEN_COL: "timestamp", WRITER_COL: "string", BATCH_COL: "bigint"}).items()))
        self.moves_days = moves_days

    def write_batch(self, df: DataFrame, batch_id: int = 0, writer: str = "batch") -> None:
        """Write one batch; the same writer writing the same batch id again replaces it.

        Rows are rebalanced by partition first: small dates get one file, large ones are split.
        """
        out = df.hint("rebalance", self.partition_col).withColumns({
            WRITTEN_COL: F.current_timestamp(),
            WRITER_COL: F.lit(writer),
            BATCH_COL: F.lit(int(batch_id)).cast("bigint"),
        })
        if self.schema is None:
            self.schema = out.schema
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_col, WRITER_COL, BATCH_COL)
            .parquet(self.path)
        )

    def stored(self, spark: SparkSession) -> DataFrame:
        """Every stored version, batch id included; empty when nothing was written yet."""
        try:
            if self.schema is None:
                return spark.read.parquet(self.path)
            return spark.read.schema(self.schema).parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) or self.schema is None:
                raise
            return spark.createDataFrame([], self.schema)

    def current(self, spark: SparkSession, dates: tuple | None = None) -> DataFrame:
        """One row per key: the winning version, without the columns of its write.

        ``dates`` (first, last) keeps the keys that now lie on these dates.  Only
        these partitions are read, and those near enough to hold other versions.
        """
        best = self._winners(spark, dates).drop(WRITER_COL, BATCH_COL, WRITTEN_COL)
        return best.where(~F.coalesce(REMOVED_COL, F.lit(False))).drop(REMOVED_COL) if self.types else best

    def _winners(self, spark: SparkSession, dates: tuple | None) -> DataFrame:
        rows, day = self.live(spark), F.col(self.partition_col)
        if dates is not None:
            first, last = (F.lit(d).cast("date") for d in dates)
            rows = rows.where(day.between(F.date_sub(first, self.moves_days),
                                          F.date_add(last, self.moves_days)))
        w = Window.partitionBy(*self.keys).orderBy(*self.winner)
        best = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        return best if dates is None else best.where(day.between(first, last))

    def live(self, spark: SparkSession) -> DataFrame:
        """The stored versions that no compaction has replaced; the others' partitions are not read."""
        rows = self.stored(spark)
        schema = f"day date, {WRITER_COL} string, {BATCH_COL} bigint"
        try:
            notes = spark.read.schema(schema).parquet(f"{self.path}_replaced")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return rows
        replaced = notes.groupBy("day", WRITER_COL).agg(F.max(BATCH_COL).alias("last")).collect()
        # One entry per compacted date and writer, compared with partition columns alone.
        name = lambda day, writer: F.concat_ws(" ", F.coalesce(day.cast("string"), F.lit("")), writer)
        last = F.create_map(*[x for r in replaced for x in (name(F.lit(r.day), F.lit(r[WRITER_COL])), F.lit(r.last))])
        held = F.try_element_at(last, name(F.col(self.partition_col), F.col(WRITER_COL)))
        return rows.where(F.coalesce(F.col(BATCH_COL) > held, F.lit(True)))

    def compact(self, spark: SparkSession, dates: tuple) -> None:
        """Replace the versions stored for ``dates`` (first, last) by one current row per key, in place.

        Meant for dates that are closed, while streams go on writing.  The current rows are
        written as one more batch; only then a note beside the table tells readers which
        batches they replace.  So a compaction that stops half-way changes nothing, and
        batches written later count as before.  Replaced files stay until the table's owner
        removes them.  Needs a table partitioned by date.
        """
        checkpoint_root(spark)
        day = F.col(self.partition_col)
        seen = self.live(spark).where(day.between(*[F.lit(d).cast("date") for d in dates])).groupBy(
            day.alias("day"), WRITER_COL).agg(F.max(BATCH_COL).alias(BATCH_COL)).checkpoint()
        number = 1 + (self.stored(spark).where(F.col(WRITER_COL) == COMPACTED).agg(F.max(BATCH_COL)).first()[0] or 0)
        # The new batch is made from the table it is written to; a checkpoint cuts that tie.
        self.write_batch(self._winners(spark, dates).drop(WRITER_COL, BATCH_COL, WRITTEN_COL).checkpoint(), number, COMPACTED)
        seen.write.mode("append").parquet(f"{self.path}_replaced")


def copies_per_key(stored: DataFrame, date_col: str, key: str) -> DataFrame:
    """Stored rows per key of a table: (date, key, copies)."""
    return stored.groupBy(date_col, key).agg(F.count("*").cast("bigint").alias("copies"))


def append(df: DataFrame, path: str, partition_col: str) -> None:
    """Append rows without a key; repeated writes keep every copy."""
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def overwrite(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Replace a whole output table; rerunning the same input gives the same table."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_all(writes: dict[str, Callable[[], None]], max_parallel: int = 8) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all of them.

    The scheduler interleaves their tasks, so the fixed cost of each small job
    overlaps the others instead of adding up.  The first failure is raised
    after every write has finished or failed.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(writes)))) as pool:
        futures = [pool.submit(fn) for fn in writes.values()]
    for fut in futures:
        fut.result()


def to_messages(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """Serialise rows to topic messages: JSON ``value`` (nulls omitted), optional ``key``."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    if key_col is None:
        return df.select(value.alias("value"))
    return df.select(F.col(key_col).cast("string").alias("key"), value.alias("value"))


def write_topic_folder(messages: DataFrame, path: str, topic_col: str | None = None) -> None:
    """Write messages to a folder standing in for a topic (one sub-folder per topic)."""
    overwrite(messages, path, topic_col)


def kafka_writer(messages: DataFrame, bootstrap_servers: str, topic: str | None = None):
    """A configured Kafka batch writer for ``key``/``value`` (and ``topic``) columns.

    Needs the Spark Kafka connector on the cluster; call ``.save()`` on it.
    """
    w = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        w = w.option("topic", topic)
    return w
