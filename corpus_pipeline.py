"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Every stage takes (spark, docs, sf_dir) and works on all documents its predecessor kept.
``sf_dir`` holds the labels and the benchmark.  All but the last return the columns of
``docs``; extra columns pass through.  ``run`` writes each stage's result to the shared
folder, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import bpe, decontaminate, pii, simhash, toxicity
from emporia.llm.queries import WORD_VOCABULARY, held_out
from emporia.llm.texts import tokenizer_file
from emporia.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(docs.where(~held_out(F.col("doc_id"))), labels)
    mark = f"_toxicity_{model.key}"
    scored = docs.withColumn(mark, toxicity.toxicity(F.col("text"), model))
    return scored.where(F.col(mark)["score"] < toxicity.THRESHOLD).drop(mark)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id.

    Ids may repeat or be missing, so rows go by numbers of their own.  These are stored with
    the rows, because Spark may number them differently when it reads the input again.
    """
    stored, row = work_dir(spark, "numbered"), f"_row_{uuid.uuid4().hex}"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    found = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", row))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").drop(row)


def drop_leaked_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    clean = docs.withColumn("text", pii.redacted(F.col("text"), pii.train(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if (
        "n_chars" in docs.columns) else clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return docs.select("doc_id", bpe.encoded(F.col("text"), tokenizer_file(WORD_VOCABULARY)).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_benchmark),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
