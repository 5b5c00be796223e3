"""Links to groups: blocks of bounded size for pair comparison, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.session import work_dir


def comparison_blocks(members: DataFrame, keys: list[str], member: str, chunk: int) -> DataFrame:
    """Deal the members of each group into ``block``s such that every pair of a group meets in one.

    Groups of one member are left out, and groups of up to ``chunk`` members are one
    block.  A larger group is dealt into chunks, and each two of its chunks form a
    block, so no task ever holds more than about two chunks.  ``side`` is 0 or 1 for
    the two chunks; a chunk meets itself in a block with side 0 only.
    """
    sizes = members.groupBy(*keys).count().where("count > 1").select(
        *keys, F.ceil(F.col("count") / chunk).cast("int").alias("_chunks"))
    dealt = members.join(sizes, keys).withColumn("_own", F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    return met.withColumn("block", F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other"))
                          ).withColumn("side", (F.col("_own") > F.col("_other")).cast("int")
                                       ).drop("_chunks", "_own", "_other")


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Whole blocks from batches that are sorted by ``block``; a block may span batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        rows = batch.to_pandas()
        if not len(rows):
            continue
        cuts = (rows.block.to_numpy()[1:] != rows.block.to_numpy()[:-1]).nonzero()[0] + 1
        starts = [0, *cuts, len(rows)]
        for first, end in zip(starts, starts[1:]):
            part = rows.iloc[first:end]
            if held and held[0].block.iloc[0] != part.block.iloc[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named after its smallest node.

    Large-star and small-star steps alternate: each node's neighbours are tied to
    the smallest of them, until every node hangs on its component's smallest.  The
    minima are aggregates, so the neighbours of a hub are never gathered.  Every
    round is written to the shared folder, which survives lost executors.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    before = None
    for step in range(200):
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        large = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        large = large.where("node <> low").distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(lowest, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("low")), F.struct(F.col("low").alias("node"), F.col("least").alias("low")),
        )).alias("edge")).select("edge.*").where("node <> low").distinct()
        small.write.parquet(f"{folder}/{step}")
        edges = spark.read.schema(small.schema).parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("components did not settle")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)
