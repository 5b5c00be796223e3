"""Token counts per document from counts per distinct pre-token, without making ids.

A document's token count is the sum of its pre-tokens' frequencies times the
number of pieces each pre-token has.  The second factor depends on the pre-token
alone, so it is computed once for every distinct pre-token of the corpus:

1. Blocks of documents become one row each: the block's distinct pre-tokens and,
   per document, the sparse frequencies that point into that list.  The rows are
   written to the shared folder.  Pre-tokens that the vocabulary holds whole are one
   piece each; they are only summed.
2. (pre-token, block, position) rows are partitioned by pre-token.  A block names a
   pre-token once, so the commonest one has no more rows than there are blocks.
   Each partition counts the pieces of every distinct pre-token it holds.
3. The piece counts return to their block and are joined to the frequencies.

A null text is empty and has no tokens; a repeated row is counted again.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.texts import Memo, load_tokenizer, segments, slices, special_pattern
from emporia.session import work_dir

#: The split pattern of byte-level vocabularies with ``use_regex``.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
BLOCK_CHARS = 40_000_000
BLOCK_SCHEMA = ("block bigint, doc_ids array<bigint>, n_bytes array<bigint>, pre_tokens array<string>, "
                "whole array<bigint>, doc_ends binary, positions binary, frequencies binary")


@lru_cache(maxsize=4)
def whole_pieces(tokenizer_path: str) -> frozenset[str]:
    """The pre-tokens that are a single piece, from the vocabulary alone."""
    tokenizer = load_tokenizer(tokenizer_path)
    words = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return frozenset(word for word, found in zip(words, encoded, strict=True) if len(found) == 1)


def _planes(numbers: list[np.ndarray]) -> bytes:
    """Numbers by byte, the lowest of all first, which compresses far better."""
    return np.concatenate(numbers).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def frequency_blocks(docs: DataFrame, tokenizer_path: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per block of documents: its pre-tokens and each document's frequencies of them."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_tokenizer(tokenizer_path)
        special = special_pattern(tokenizer_path)
        place: dict[str, int] = {}
        single = whole_pieces(tokenizer_path)
        names, sizes, whole, ends, positions, frequencies, chars = [], [], [], [], [], [], 0

        def block() -> pa.RecordBatch:
            row = {"block": uuid.uuid4().int >> 65, "doc_ids": names, "n_bytes": sizes, "pre_tokens": list(place),
                   "whole": whole, "doc_ends": np.array(ends, "<i8").tobytes(), "positions": _planes(positions),
                   "frequencies": _planes(frequencies)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        total = 0
        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text, found, n_whole = value.as_py() or "", Counter(), 0
                for segment in segments(text, tokenizer_path):
                    if special and special.fullmatch(segment):
                        n_whole += 1
                    else:
                        for part in slices(segment):
                            found.update(PRE_TOKEN.findall(part))
                rest = {word: times for word, times in found.items() if word not in single}
                whole.append(n_whole + found.total() - sum(rest.values()))
                positions.append(np.array([place.setdefault(w, len(place)) for w in rest], np.uint32))
                frequencies.append(np.array(list(rest.values()), np.uint32))
                total += len(rest)
                names.append(doc_id)
                sizes.append(len(text.encode()))
                ends.append(total)
                chars += len(text)
                if chars >= block_chars:
                    yield block()
                    place = {}
                    names, sizes, whole, ends, positions, frequencies, chars, total = [], [], [], [], [], [], 0, 0
        if names:
            yield block()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(build, BLOCK_SCHEMA)


_BLOCK_ARROW = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())),
    ("pre_tokens", pa.list_(pa.string())), ("whole", pa.list_(pa.int64())), ("doc_ends", pa.binary()), ("positions", pa.binary()),
    ("frequencies", pa.binary())])


@lru_cache(maxsize=4)
def piece_counter(tokenizer_path: str) -> Memo:
    """The number of pieces of a pre-token, kept for the pre-tokens a worker has just seen."""
    tokenizer = load_tokenizer(tokenizer_path)
    return Memo(lambda words: [len(x) for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def count_tokens(docs: DataFrame, tokenizer_path: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every text of ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    stored = work_dir(spark, "pre_token_blocks")
    frequency_blocks(docs, tokenizer_path, block_chars).write.option("compression", "zstd").parquet(stored)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(stored)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer_path)
        for batch in batches:
            counts = counter.values(batch["pre_token"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["position"], pa.array(counts, pa.int32())], names=["block", "position", "pieces"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k] for name in batch.schema.names}
                found = np.asarray(row["found"].values, np.int64)
                pieces_at = np.zeros(len(found), np.int64)
                pieces_at[found >> 32] = found & 0xFFFFFFFF
                amounts = pieces_at[_from_planes(row["positions"].as_py())] * _from_planes(row["frequencies"].as_py())
                running = np.concatenate([[0], np.cumsum(amounts)])
                ends = np.frombuffer(row["doc_ends"].as_py(), "<i8")
                n_tokens = np.diff(running[ends], prepend=0) + np.asarray(row["whole"].values)
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, row["n_bytes"].values, pa.array(n_tokens)],
                                                 names=["doc_id", "n_bytes", "n_tokens"])

    listed = blocks.select("block", F.posexplode("pre_tokens").alias("position", "pre_token"))
    counted = listed.repartition("pre_token").mapInArrow(pieces, "block bigint, position int, pieces int")
    # Position and count share one number, which keeps the gathered list as small as it can be.
    packed = F.shiftleft(F.col("position").cast("bigint"), 32) + F.col("pieces")
    per_block = counted.groupBy("block").agg(F.collect_list(packed).alias("found"))
    joined = blocks.drop("pre_tokens").join(per_block, "block", "left").withColumn(
        "found", F.coalesce("found", F.array().cast("array<bigint>")))
    return joined.mapInArrow(sums, "doc_id bigint, n_bytes bigint, n_tokens bigint")
