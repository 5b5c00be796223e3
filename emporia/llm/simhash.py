"""SimHash near-duplicates by bit-sliced comparison of fingerprints.

A fingerprint has a bit set where over half of a text's word shingles have it set in
their hash.  Texts whose fingerprints differ in at most ``radius`` bits are linked, and
linked texts form components.

Fingerprints are cut into ``radius + 2`` blocks of bits; two that are within the radius
agree on at least two blocks, so each pair of blocks is a key under which candidates
meet.  Within a group the fingerprints are stored as bit planes, one word for 64 of
them: comparing one fingerprint with all others XORs its bits with the planes and adds
the differences in carry-save counters, and stops as soon as all distances are
above the radius.  A group hands on one link per member, not one per pair.

Equal fingerprints are compared once.  A null text has no words and, like every text
without words, fingerprint zero; such texts are linked with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.grouping import by_block, comparison_blocks, connected_components
from emporia.session import work_dir

SHINGLE_WORDS, RADIUS, SEED, BITS = 3, 3, 42, 64
#: Members of a group that one task compares with each other.
CHUNK = 4096
_STEP = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text; words are split at ASCII white space and A-Z counts as a-z."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, number = np.zeros(BITS, np.int64), len(words) - width + 1
    for k in range(0, number, _STEP):
        part = words[k:k + _STEP + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > number, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a 64-bit integer (its bits, so it may be negative)."""
    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return prints(text)


class BitPlanes:
    """Fingerprints stored by bit: plane ``b`` holds bit ``b`` of all of them."""

    def __init__(self, prints: np.ndarray):
        self.count = len(prints)
        bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        padded = np.zeros((BITS, -(-self.count // 64) * 64), np.uint8)
        padded[:, :self.count] = bits.T
        self.planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def within(self, value: int, radius: int = RADIUS) -> np.ndarray:
        """Places of the fingerprints that differ from ``value`` in at most ``radius`` bits.

        Counter ``k`` holds bit ``k`` of all distances at once.  ``over`` marks those
        that have passed the radius.
        """
        limit = radius + 1
        # Counting starts so high that passing the radius overflows the counters.
        width = limit.bit_length() if limit & (limit - 1) else limit.bit_length() - 1
        start = (1 << width) - limit
        words = self.planes.shape[1]
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        counters = [np.full(words, full if start >> k & 1 else 0, np.uint64) for k in range(width)]
        over = np.zeros(words, np.uint64)
        for bit in range(BITS):
            carry = ~self.planes[bit] if value >> bit & 1 else self.planes[bit]
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if bit % 8 == 7 and (over == full).all():
                return np.empty(0, np.int64)
        near = np.unpackbits((~over).view(np.uint8), bitorder="little")[:self.count]
        return np.flatnonzero(near)


def first_links(prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For every fingerprint the place of one that it hangs on, so that linked ones are connected."""
    planes, root = BitPlanes(prints), np.full(len(prints), -1)
    for seed in range(len(prints)):
        if root[seed] >= 0:
            continue
        root[seed], waiting = seed, [seed]
        while waiting:
            near = planes.within(int(prints[waiting.pop()]), radius)
            new = near[root[near] < 0]
            root[new] = seed
            waiting.extend(new.tolist())
    return root


def block_keys(value: Column, radius: int = RADIUS) -> Column:
    """One (table, key) struct for each two of the ``radius + 2`` blocks of bits."""
    cuts = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [sum(1 << b for b in range(a, z)) for a, z in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return F.array(*(F.struct(F.lit(n).alias("table"), value.bitwiseAND(F.lit(signed(a | b))).alias("key"))
                     for n, (a, b) in enumerate(combinations(masks, 2))))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id, the smallest doc_id reachable, for ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    stored = work_dir(spark, "fingerprints")
    docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).write.parquet(stored)
    prints = spark.read.schema("doc_id bigint, fingerprint bigint").parquet(stored)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_block(batches):
            names = rows["first"].to_numpy()
            root = first_links(rows.fingerprint.to_numpy().view(np.uint64), radius)
            tied = root != np.arange(len(root))
            if tied.any():
                yield pa.RecordBatch.from_arrays([pa.array(names[tied]), pa.array(names[root[tied]])], names=["a", "b"])

    keyed = distinct.where("first is not null").select(
        "first", "fingerprint", F.explode(block_keys(F.col("fingerprint"), radius)).alias("at")).select("*", "at.*").drop("at")
    blocks = comparison_blocks(keyed, ["table", "key"], "fingerprint", CHUNK).select("block", "first", "fingerprint")
    # Comparing takes far longer than the few bytes of a block suggest, hence a fixed number of
    # partitions; and the links are stored, because the components are found by reading them often.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.repartition(spread, "block").sortWithinPartitions("block").mapInArrow(link, "a bigint, b bigint").write.parquet(
        f"{stored}_links")
    links = spark.read.schema("a bigint, b bigint").parquet(f"{stored}_links").distinct()
    components = connected_components(links).withColumnRenamed("node", "first")
    named = distinct.join(components, "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
