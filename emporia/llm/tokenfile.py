"""Token-id files: concatenated ids with Elias-Fano coded document boundaries.

The file format is a Parquet table whose rows are segments.  A segment holds the
ids of consecutive documents as one little-endian byte string (two bytes an id
when the vocabulary fits, else four) and the ends of its documents as a monotone
sequence in Elias-Fano form: the low bits of every end packed side by side, the
high bits in unary, and the bit position of every 64th document so that one end
can be selected without decoding the ones before it.  That costs about two bits a
document above the low bits instead of a 64-bit offset.

Because Spark's writer commits the files, lost or repeated tasks leave no partial
segments, and any store that Spark can write to will do.

Documents are ordered by (doc_id, text), null ids first; a null text is empty, and
a repeated row is stored again.  An empty table gives a file without segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.texts import UNIT, Memo, load_tokenizer, per_worker, segments, slices

SAMPLE_EVERY = 64
SEGMENT_TOKENS = 1 << 21
SEGMENT_SCHEMA = ("part int, segment int, n_tokens bigint, doc_ids array<bigint>, id_bytes int, ids binary, "
                  "low_width int, lows binary, highs binary, samples binary")
DOCUMENT_SCHEMA = "part int, segment int, doc_id bigint, start_in_segment bigint, n_tokens bigint, ids binary"


class EliasFano:
    """A non-decreasing sequence of integers with constant-time access to any element."""

    def __init__(self, count: int, low_width: int, lows: bytes, highs: bytes, samples: bytes):
        self.count, self.low_width = count, low_width
        self.lows, self.highs = np.frombuffer(lows, np.uint8), np.frombuffer(highs, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        universe = int(values[-1]) if len(values) else 0
        width = max(0, (universe // max(len(values), 1)).bit_length() - 1)
        ones = (values >> width) + np.arange(len(values))
        highs = np.zeros((universe >> width) + len(values) + 1, np.uint8)
        highs[ones] = 1
        lows = (values[:, None] >> np.arange(width)) & 1
        return cls(len(values), width, np.packbits(lows.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(highs, bitorder="little").tobytes(), ones[::SAMPLE_EVERY].astype("<u4").tobytes())

    def select(self, first: int, last: int | None = None) -> np.ndarray:
        """Elements ``first`` to ``last`` (exclusive; one element by default)."""
        last = min(first + 1 if last is None else last, self.count)
        if first >= last:
            return np.empty(0, np.int64)
        group = first // SAMPLE_EVERY
        begin = int(self.samples[group]) // 8
        following = (last - 1) // SAMPLE_EVERY + 1
        end = int(self.samples[following]) // 8 + 1 if following < len(self.samples) else len(self.highs)
        ones = np.flatnonzero(np.unpackbits(self.highs[begin:end], bitorder="little")) + begin * 8
        ones = ones[np.searchsorted(ones, int(self.samples[group])):]
        ones = ones[first - group * SAMPLE_EVERY:last - group * SAMPLE_EVERY]
        high = (ones - np.arange(first, last)) << self.low_width
        if not self.low_width:
            return high
        begin, stop = first * self.low_width, last * self.low_width
        bits = np.unpackbits(self.lows[begin // 8:-(-stop // 8)], bitorder="little")[begin % 8:][:stop - begin]
        return high + bits.reshape(-1, self.low_width) @ (1 << np.arange(self.low_width, dtype=np.int64))


def text_encoder(path: str, dtype: str):
    """A function from text to the bytes of its ids, which remembers the words it has seen."""
    tokenizer = load_tokenizer(path)
    vocabulary = tokenizer.get_vocab()
    after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encoded(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def compute(words: list[str]) -> list[bytes]:
        # Words behind a space are encoded as one text, which costs less than a call for each,
        # and cut apart at the ids that begin with a space.
        spaced = [w for w in words if w[0] == " " and not w.isspace()]
        found = {}
        if spaced:
            ids = encoded(["".join(spaced)])[0]
            cuts = [*np.flatnonzero(after_space[ids]).tolist(), len(ids)]
            if len(cuts) == len(spaced) + 1 and cuts[0] == 0:
                width, raw = ids.itemsize, ids.tobytes()
                found = {w: raw[a * width:b * width] for w, a, b in zip(spaced, cuts, cuts[1:])}
        others = [w for w in words if w not in found]
        found.update(zip(others, [ids.tobytes() for ids in encoded(others)], strict=True))
        return [found[w] for w in words]

    memo = Memo(compute, entries=1_000_000)

    def encode(text: str) -> bytes:
        return b"".join(b"".join(memo.values(UNIT.findall(part)))
                        for segment in segments(text, path) for part in slices(segment))

    return encode


def write_tokens(docs: DataFrame, out: str, tokenizer_path: str, end_id: int | None = None,
                 segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids to ``out`` in document order.

    ``end_id`` is appended to each document.  A document is never split, so a
    segment holds at least ``segment_tokens`` ids or ends with its partition.
    """
    wide = max(load_tokenizer(tokenizer_path).get_vocab_size(), (end_id or 0) + 1) > 1 << 16
    dtype = "<u4" if wide else "<u2"
    end = b"" if end_id is None else np.array([end_id], dtype).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = per_worker((tokenizer_path, dtype), lambda: text_encoder(tokenizer_path, dtype))
        part, width, number = TaskContext.get().partitionId(), int(dtype[-1]), 0
        ids, names, ends, total = [], [], [], 0

        def segment() -> pa.RecordBatch:
            ef = EliasFano.encode(np.array(ends))
            row = {"part": part, "segment": number, "n_tokens": total, "doc_ids": names, "id_bytes": width,
                   "ids": b"".join(ids), "low_width": ef.low_width, "lows": ef.lows.tobytes(),
                   "highs": ef.highs.tobytes(), "samples": ef.samples.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(to_ids(text.as_py() or "") + end)
                total += len(ids[-1]) // width
                names.append(doc_id)
                ends.append(total)
                if total >= segment_tokens:
                    yield segment()
                    number += 1
                    ids, names, ends, total = [], [], [], 0
        if names:
            yield segment()

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.mode("errorifexists").parquet(out)


SEGMENT_ARROW = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("id_bytes", pa.int32()), ("ids", pa.binary()), ("low_width", pa.int32()), ("lows", pa.binary()),
    ("highs", pa.binary()), ("samples", pa.binary())])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its place in its segment and its ids as unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                names = row["doc_ids"]
                ef = EliasFano(len(names), row["low_width"], row["lows"], row["highs"], row["samples"])
                ends = ef.select(0, len(names))
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(names), pa.int32()),
                    pa.array([row["segment"]] * len(names), pa.int32()),
                    pa.array(names, pa.int64()), pa.array(starts), pa.array(ends - starts),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends, strict=True)],
                             pa.binary()),
                ], names=["part", "segment", "doc_id", "start_in_segment", "n_tokens", "ids"])

    return spark.read.schema(SEGMENT_SCHEMA).parquet(path).mapInArrow(decode, DOCUMENT_SCHEMA)


def with_starts(documents: DataFrame, path: str) -> DataFrame:
    """Replace the place in the segment by ``start``, the number of ids before the document in the whole file.

    Only segment totals are summed.  Totals within a part are summed per part, and
    the one window over all parts sees a single row for each.
    """
    totals = documents.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(path).select("part", "segment", "n_tokens")
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)),
                                       F.lit(0))
    parts = totals.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    inside = totals.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("inside"))
    starts = inside.join(parts, "part").select("part", "segment", (F.col("inside") + F.col("part_start")).alias("base"))
    joined = documents.join(starts, ["part", "segment"])
    return joined.withColumn("start", F.col("base") + F.col("start_in_segment")).drop(
        "base", "start_in_segment", "part", "segment")
