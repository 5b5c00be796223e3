"""The operators applied to whole tables, with the parameters used in production.

Each function takes (spark, data_dir) and returns one row per input row, or per finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import (
    bpe, decontaminate, langid, packing, pii, simhash, tokencount, tokenfile, toxicity, vectors, warc,
)
from emporia.llm.texts import tokenizer_file
from emporia.session import work_dir

BYTE_VOCABULARY, WORD_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"
TOKEN_LIMIT = 512
DOCUMENT_END = 2
PACKED_DOCUMENT_END = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """One document in four is kept from training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as one token file and read it back: place, size and checksum of each."""
    out = work_dir(spark, "tokens")
    tokenfile.write_tokens(_table(spark, data_dir, "documents"), out, tokenizer_file(BYTE_VOCABULARY), DOCUMENT_END)
    stored = tokenfile.read_tokens(spark, out).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return tokenfile.with_starts(stored, out).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = langid.train(docs.where(~held_out(F.col("doc_id"))), tokenizer_file(PIECE_VOCABULARY))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), langid.language(F.col("text"), model))
    return found.select("doc_id", "held_out", "language.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model of labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs.where(~held_out(F.col("doc_id"))), _table(spark, data_dir, "labels"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model))
    return found.select("doc_id", "held_out", "toxicity.score",
                        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
                        "toxicity.n_passages")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed formats, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", pii.personal_data(F.col("text"), pii.train(docs)))
    return found.select("doc_id", *(f"personal.n_{kind}" for kind in pii.KINDS),
                        F.sha2(F.col("personal.base_spans").cast("binary"), 256).alias("base_sha256"), "personal.spans")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read the captures back."""
    out = work_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), out)
    found = warc.captures(warc.read_records(spark, out, content=False))
    return found.select("page_id", "response.payload_bytes", "response.payload_digest", "response.record_type",
                        "response.refers_to")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word vocabulary and decode it again; digests of both."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text"), tokenizer_file(WORD_VOCABULARY))).select(
        "doc_id", "digests.*")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with the same label."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context limit."""
    found = tokencount.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each of the items."""
    return decontaminate.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences: place, size and checksum of every piece."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY), PACKED_DOCUMENT_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
