"""Typed topics between jobs: what one stream publishes, others read back as rows.

A message has a topic, a key and a JSON text, and the place of the record it came from,
which tells later images of a row from earlier ones.  Topics are stored as Parquet below
one folder, by topic and by the batch that published them.  A batch that runs again
replaces its messages, so a reader may see them twice but never misses one; the place
lets it count them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import cdc, logs
from emporia.sources.sinks import BATCH_COL, WRITER_COL
from emporia.streaming.jobs import write_batch_partition

MESSAGES = ("key string, value string, log_partition int, log_offset bigint, topic string, "
            f"{WRITER_COL} string, {BATCH_COL} bigint")
LOG_TOPICS = {"page": "DWD_PAGE_LOG", "action": "DWD_PAGE_ACTION", "display": "DWD_PAGE_DISPLAY",
              "start": "DWD_START_LOG", "error": "DWD_ERROR_INFO", "reject": "ODS_BASE_LOG_REJECTED"}


def create(spark: SparkSession, folder: str) -> None:
    """Make the folder of the topics, so that readers can start before anything is published."""
    spark.createDataFrame([], MESSAGES).write.mode("append").partitionBy("topic", WRITER_COL, BATCH_COL).parquet(folder)


def publish(messages: DataFrame, folder: str, batch_id: int, writer: str) -> None:
    write_batch_partition(messages.select("key", "value", *cdc.RECORD_KEY, "topic"), folder, batch_id, writer, by="topic")


def log_messages(rows: DataFrame) -> DataFrame:
    """Messages of the log outputs (``logs.all_rows``), keyed by device."""
    topic = F.create_map(*[F.lit(x) for pair in LOG_TOPICS.items() for x in pair])[F.col("output")]
    return rows.select(F.col("mid").alias("key"), F.to_json(F.struct(*logs.OUTPUT_TYPES)).alias("value"),
                       *logs.RECORD_KEY, topic.alias("topic"))


def fact_messages(facts: DataFrame) -> DataFrame:
    """Messages of routed fact changes, keyed by row id."""
    return facts.select(F.col("id").cast("string").alias("key"), F.col("data").alias("value"), *cdc.RECORD_KEY, "topic")


def subscribe(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """The messages of one topic as a stream; only its own files are opened."""
    stream = spark.readStream.schema(MESSAGES).option("ignoreMissingFiles", "true").parquet(folder)
    return stream.where(F.col("topic") == topic)


def read(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """The messages that one topic holds now."""
    return spark.read.schema(MESSAGES).parquet(folder).where(F.col("topic") == topic)


def log_rows(messages: DataFrame, output: str) -> DataFrame:
    """Messages of a log topic as the typed rows of ``output``."""
    schema = ", ".join(f"{c} {logs.OUTPUT_TYPES[c]}" for c in logs.OUTPUT_COLUMNS[output])
    return messages.select(F.from_json("value", schema).alias("row")).select("row.*")


def images(messages: DataFrame) -> DataFrame:
    """Messages of a fact topic as row images, from which ``operators.orders`` takes typed columns."""
    data: Column = F.try_parse_json("value")
    return messages.select(F.col("key").try_cast("bigint").alias("id"), data.alias("data"), "log_offset")
