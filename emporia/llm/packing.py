"""Packing of documents into training sequences of equal length, without padding.

Documents are encoded, each followed by an end id.  Full sequences are cut off a long
document first, so that only a remainder shorter than a sequence has to be packed.  The
remainders are packed by their lengths alone: a histogram of at most ``capacity`` lengths
is packed longest first, each length into the shortest packs that have room for it, where
equal packs are one entry with a count.  The size of this plan depends on ``capacity``,
not on the number of documents.  A document then finds its place from its rank among the
documents of equal length.

What is left open is filled up: the shortest packs are taken apart, and their documents
are cut to fit the gaps in all others.  The last tokens, fewer than a sequence, form
sequences whose lengths are powers of two.  So nothing needs padding.

A null text is empty and has only its end id.  Repeated rows and rows with equal or null
doc_id are documents of their own.  An empty table gives no pieces.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.texts import load_tokenizer, per_worker
from emporia.llm.tokenfile import text_encoder
from emporia.session import work_dir

CAPACITY = 2048
SEGMENT_TOKENS = 1 << 20
_SEGMENTS = ("part int, doc_ids array<bigint>, sizes array<bigint>, ranks array<bigint>, full_before bigint, "
             "id_bytes int, ids binary")
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> tuple[list[tuple], list[tuple]]:
    """Pack a histogram of lengths: placements and packs.

    A placement (length, first rank, count, first pack, offset) puts that many documents of
    a length into packs with consecutive numbers.  ``packs`` has (fill, first pack, count).
    """
    placements, shortest, packs, opened = [], [], defaultdict(list), 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if shortest and shortest[0] + length <= capacity:
                fill = shortest[0]
                first, count = packs[fill].pop()
                placed = min(count, left)
                if placed < count:
                    packs[fill].append((first + placed, count - placed))
                elif not packs[fill]:
                    heapq.heappop(shortest)
            else:
                fill, first, placed = 0, opened, left
                opened += left
            placements.append((length, rank, placed, first, fill))
            if not packs[fill + length]:
                heapq.heappush(shortest, fill + length)
            packs[fill + length].append((first, placed))
            rank, left = rank + placed, left - placed
    return placements, [(fill, first, count) for fill, same in packs.items() for first, count in same]


class PackingPlan:
    """Where the remainder of a document goes, by its length and its rank among equal lengths."""

    def __init__(self, histogram: dict[int, int], capacity: int = CAPACITY):
        placements, packs = shortest_pack_first(histogram, capacity)
        placements.sort()
        self.placed = np.array(placements, np.int64).reshape(-1, 5)
        self.key = (self.placed[:, 0] << 44) + self.placed[:, 1]
        total = sum(length * count for length, count in histogram.items())
        self.sequences = total // capacity
        # The fullest packs stay and are filled up with the tokens of the others.
        kept, taken, gaps, supply, slots, homes = 0, 0, 0, 0, [], []
        for fill, first, count in sorted(packs, reverse=True):
            stay = min(count, self.sequences - kept)
            if stay:
                homes.append((first, fill, kept, 1))
                if fill < capacity:
                    slots.append((gaps, capacity - fill, kept, fill))
                    gaps += (capacity - fill) * stay
                kept += stay
            if stay < count:
                homes.append((first + stay, fill, supply, 0))
                supply += fill * (count - stay)
        rest = total - self.sequences * capacity
        for bit in reversed(range(rest.bit_length())):
            if rest >> bit & 1:
                slots.append((gaps, 1 << bit, self.sequences, 0))
                gaps, self.sequences = gaps + (1 << bit), self.sequences + 1
        self.homes = np.array(sorted(homes), np.int64).reshape(-1, 4)
        self.slots = np.array(slots, np.int64).reshape(-1, 4)

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each remainder whether it stays whole, and its (sequence, offset) or (place in the supply, 0)."""
        row = self.placed[np.searchsorted(self.key, (lengths << 44) + ranks, "right") - 1]
        pack = row[:, 3] + ranks - row[:, 1]
        first, fill, start, whole = self.homes[np.searchsorted(self.homes[:, 0], pack, "right") - 1].T
        whole = whole == 1
        return whole, np.where(whole, start + pack - first, start + (pack - first) * fill + row[:, 4]), np.where(
            whole, row[:, 4], 0)

    def cuts(self, place: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """The pieces (start, length, sequence, offset) of a document that fills gaps."""
        start = 0
        while start < length:
            begin, size, sequence, offset = self.slots[np.searchsorted(self.slots[:, 0], place, "right") - 1].tolist()
            number, inside = divmod(place - begin, size)
            part = min(size - inside, length - start)
            yield start, part, sequence + number, offset + inside
            start, place = start + part, place + part


def write_segments(docs: DataFrame, out: str, tokenizer_path: str, end_id: int, capacity: int = CAPACITY,
                   segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode the documents and rank their remainders by length within each part of the input."""
    dtype = "<u4" if max(load_tokenizer(tokenizer_path).get_vocab_size(), end_id + 1) > 1 << 16 else "<u2"
    end = np.array([end_id], dtype).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = per_worker((tokenizer_path, dtype), lambda: text_encoder(tokenizer_path, dtype))
        part, width, seen, full = TaskContext.get().partitionId(), int(dtype[-1]), np.zeros(capacity, np.int64), 0
        names, sizes, ranks, ids, held, before = [], [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "doc_ids": names, "sizes": sizes, "ranks": ranks, "full_before": before,
                "id_bytes": width, "ids": b"".join(ids)}], schema=_SEGMENTS_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(to_ids(text.as_py() or "") + end)
                size = len(ids[-1]) // width
                names.append(doc_id)
                sizes.append(size)
                ranks.append(int(seen[size % capacity]))
                seen[size % capacity] += 1
                held, full = held + size, full + size // capacity
                if held >= segment_tokens:
                    yield segment()
                    names, sizes, ranks, ids, held, before = [], [], [], [], 0, full
        if names:
            yield segment()

    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(encode, _SEGMENTS).write.parquet(out)


_SEGMENTS_ARROW = pa.schema([
    ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("ranks", pa.list_(pa.int64())), ("full_before", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary())])


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY,
         segment_tokens: int = SEGMENT_TOKENS) -> DataFrame:
    """The pieces of all documents (doc_id, text) with their place in a sequence and their ids.

    ``ids`` are unsigned 32-bit integers, little-endian.
    """
    spark, out = docs.sparkSession, work_dir(docs.sparkSession, "packing")
    write_segments(docs, out, tokenizer_path, end_id, capacity, segment_tokens)
    segments = spark.read.schema(_SEGMENTS).parquet(out)

    # Remainder 0 stands for the full sequences cut off long documents.
    sizes = segments.select("part", F.explode("sizes").alias("size"))
    rest = (F.col("size") % capacity).alias("rest")
    counts = sizes.groupBy("part", rest).agg(F.count("*").alias("n"), F.sum(F.floor(F.col("size") / capacity)).alias("full"))
    full = counts.groupBy("part").agg(F.lit(0).cast("bigint").alias("rest"), F.sum("full").alias("n"))
    counts = counts.where("rest > 0").select("part", "rest", "n").unionByName(full)
    histogram = {row.rest: row.n for row in counts.groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    histogram.pop(0, None)
    plan = PackingPlan(histogram, capacity)
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).groupBy("part").agg(
        F.collect_list(F.struct("rest", "before")).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield _pieces(batch.slice(k, 1).to_pylist()[0], plan, capacity)

    return segments.join(before, "part").mapInArrow(place, PIECES)


def _pieces(segment: dict, plan: PackingPlan, capacity: int) -> pa.RecordBatch:
    ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}").astype("<u4").tobytes()
    sizes, base = np.array(segment["sizes"], np.int64), np.zeros(capacity, np.int64)
    for row in segment["before"]:
        base[row["rest"]] = row["before"]
    lengths = sizes % capacity
    packed = np.flatnonzero(lengths)
    whole, first, second = np.zeros(len(sizes), bool), np.zeros_like(sizes), np.zeros_like(sizes)
    ranks = np.array(segment["ranks"], np.int64)[packed] + base[lengths[packed]]
    whole[packed], first[packed], second[packed] = plan.places(lengths[packed], ranks)
    full, begin, rows = plan.sequences + int(base[0]) + segment["full_before"], 0, []
    for doc_id, size, length, stays, a, b in zip(segment["doc_ids"], sizes.tolist(), lengths.tolist(), whole.tolist(),
                                                 first.tolist(), second.tolist(), strict=True):
        cut = size - length
        pieces = [(start, capacity, full + k, 0) for k, start in enumerate(range(0, cut, capacity))]
        full += len(pieces)
        if stays:
            pieces.append((cut, length, a, b))
        elif length:
            pieces += [(cut + start, *piece) for start, *piece in plan.cuts(a, length)]
        rows += [(doc_id, start, count, size, sequence, offset, ids[4 * (begin + start):4 * (begin + start + count)])
                 for start, count, sequence, offset in pieces]
        begin += size
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
                                      names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def sequences(pieces: DataFrame) -> DataFrame:
    """The training sequences: the ids of each, its pieces joined in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(parts, F.lit(b"").cast("binary"), lambda held, part: F.concat(held, part["ids"])).alias("ids"))
