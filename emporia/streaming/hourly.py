"""Newly active devices per hour, kept up to date by corrections alone.

The stream remembers each device's first session entry of a day.  An entry that is earlier
than the one remembered moves the device: it counts one more in its new hour and one less in
the old.  A micro-batch stores only the sum of its corrections, so counts follow late entries
without any stored day being read again.  The memory lies in RocksDB on local disks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from emporia.functions.timefmt import utc_hour_from_ms
from emporia.operators import dau, logs
from emporia.session import work_dir
from emporia.streaming import jobs

ENTRY = "ts bigint, unnamed boolean, page_id string, log_partition int, log_offset bigint, hr string"
CORRECTIONS = "dt date, hr string, change bigint"


class FirstEntries(StatefulProcessor):
    """Remembers the first entry of a device and day, and tells how the counts change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", ENTRY)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        best = min((r.ts, r.page_id is None, r.page_id or "", r.log_partition, r.log_offset, r.hr) for r in rows)
        held = self.first.get() if self.first.exists() else None
        if held is not None and tuple(held) <= best:
            return
        self.first.update(best)
        if held is None or held[5] != best[5]:
            yield Row(dt=key[0], hr=best[5], change=1)
            if held is not None:
                yield Row(dt=key[0], hr=held[5], change=-1)

    def close(self) -> None:
        pass


def corrections(stream: DataFrame) -> DataFrame:
    """Changes of the hourly counts from a stream of the behaviour log: dt, hr, change."""
    jobs.keep_state_on_disk(stream.sparkSession)
    entries = dau.entry_candidates(logs.session_entries(jobs.decoded_pages(stream))).where(F.col("dt").isNotNull())
    entries = entries.select("dt", "mid", "ts", "page_id", *logs.RECORD_KEY, utc_hour_from_ms(F.col("ts")).alias("hr"))
    return entries.groupBy("dt", "mid").transformWithState(FirstEntries(), CORRECTIONS, "Update", "None")


def corrections_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch function storing one row per day and hour whose count changed."""
    def run(batch: DataFrame, batch_id: int) -> None:
        changed = batch.groupBy("dt", "hr").agg(F.sum("change").alias("change")).where("change <> 0")
        # One file, of at most 24 rows a day.  Sums are made before the rows are brought together: a task
        # that took over the summing of all partitions would need memory for each of them.
        jobs.write_batch_partition(changed.repartition(1), out_dir, batch_id, jobs.writer_of(batch))

    return run


def counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newly active devices per day and hour as of the last micro-batch."""
    changes = jobs.read_outputs(spark, out_dir, spark.createDataFrame([], CORRECTIONS).schema, None)
    return changes.groupBy("dt", "hr").agg(F.sum("change").alias("devices")).where("devices > 0")


def stream_dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly active devices per day and hour, updated every micro-batch."""
    root = work_dir(spark, "stream_dau_by_hour")
    stream = corrections(jobs.topic_stream(spark, data_dir, "app_log.parquet"))
    jobs.start(stream, corrections_batch(f"{root}/out"), f"{root}/checkpoint", output_mode="update",
               available_now=True).awaitTermination()
    return counts(spark, f"{root}/out")
