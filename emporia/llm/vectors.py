"""Near-duplicate vectors by random-hyperplane hashing with exact verification.

The signs of a vector's products with random hyperplanes form a key, and vectors at a
small angle often share it; several tables make a miss unlikely.  Vectors that meet
under a key are verified by their exact cosine in double precision.  A pair that meets
in several tables counts only in the first, which both vectors' keys tell, so pairs are
neither written out nor made distinct: a block hands on one row per vector, its number
of new links and one link that keeps it connected.

Equal vectors are compared once and weighed by their number.  Vectors are compared only
within a label.  A null label, a null or zero vector, and one with null or non-finite
components link with nothing.  At the default 14 bits and 20 tables a pair at cosine 0.93
is found with probability 0.97, one at 0.97 with more than 0.999.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.grouping import by_block, comparison_blocks, connected_components
from emporia.session import work_dir

COSINE, KEY_BITS, TABLES, SEED = 0.93, 14, 20, 7
#: Members of a group that one task compares with each other.
CHUNK = 1024


@lru_cache(maxsize=4)
def hyperplanes(size: int, bits: int = KEY_BITS, tables: int = TABLES) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((size, tables * bits))


def sign_keys(vectors: np.ndarray, bits: int = KEY_BITS, tables: int = TABLES) -> np.ndarray:
    """The key of every vector in every table."""
    signs = (vectors @ hyperplanes(vectors.shape[1], bits, tables) > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits))


def table_keys(embedding: Column, bits: int = KEY_BITS, tables: int = TABLES) -> Column:
    """The keys of an embedding column (no nulls inside) as an array of one per table."""
    @F.pandas_udf("array<int>")
    def keys(values: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(values), dtype=object)
        for _, rows in values.groupby(values.map(len)):
            matrix = np.stack(rows.to_numpy()).astype(float)
            for place, row in zip(rows.index, sign_keys(matrix, bits, tables).astype(np.int32), strict=True):
                found[place] = row
        return found

    return keys(embedding)


def verified(rows: pd.DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Which members of a block link for the first time here, and which are linked at all.

    In a block of two chunks only pairs across them count.
    """
    matrix = np.stack(rows.embedding.to_numpy()).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    close = matrix @ matrix.T >= least
    side = rows.side.to_numpy()
    if side.any():
        close &= side[:, None] != side[None]
    np.fill_diagonal(close, False)
    left, right = np.nonzero(close)
    keys = np.stack(rows["keys"].to_numpy())
    new = np.ones(len(left), bool)
    for table in range(int(rows.table.iloc[0])):
        new &= keys[left, table] != keys[right, table]
    return np.stack([left[new], right[new]]), close


def spanning(close: np.ndarray) -> np.ndarray:
    """For every member the place of one in its component, the same for the whole component."""
    root = np.full(len(close), -1)
    for seed in range(len(close)):
        if root[seed] < 0:
            front = np.zeros(len(close), bool)
            front[seed] = True
            while front.any():
                root[front] = seed
                front = close[front].any(0) & (root < 0)
    return root


def near_vectors(vectors: DataFrame, least: float = COSINE, bits: int = KEY_BITS, tables: int = TABLES,
                 chunk: int = CHUNK) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label)."""
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", "label")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)
              & F.exists("embedding", lambda x: x != 0))
    # A null class stands for rows that link with nothing.
    classed = rows.withColumn("class", F.when(F.coalesce(usable, F.lit(False)), F.sha2(F.concat_ws(
        " ", F.col("label").cast("string"), F.to_json("embedding")), 256)))
    classes = classed.where("class is not null").groupBy("class").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"),
        F.any_value("embedding").alias("embedding"), F.any_value("label").alias("label"))
    stored = work_dir(spark, "vector_classes")
    classes.withColumn("keys", table_keys(F.col("embedding"), bits, tables)).write.parquet(f"{stored}/classes")
    classes = spark.read.parquet(f"{stored}/classes")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_block(batches):
            (left, right), close = verified(block, least)
            if not len(left):
                continue
            names, copies = block["first"].to_numpy(), block.copies.to_numpy()
            found = np.bincount(left, copies[right], len(names)).astype(np.int64)
            root = spanning(close)
            tied = (found > 0) | (root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(names[tied]), pa.array(names[root[tied]]), pa.array(found[tied])],
                                             names=["a", "b", "links"])

    keyed = classes.select("first", "copies", "embedding", "keys", "label", F.posexplode("keys").alias("table", "key")).withColumn("size", F.size("embedding"))
    blocks = comparison_blocks(keyed, ["label", "size", "table", "key"], "first", chunk)
    (blocks.select("block", "side", "table", "first", "copies", "embedding", "keys").repartition("block")
     .sortWithinPartitions("block").mapInArrow(link, "a bigint, b bigint, links bigint").write.parquet(f"{stored}/links"))
    links = spark.read.schema("a bigint, b bigint, links bigint").parquet(f"{stored}/links")
    components = connected_components(links.select("a", "b").distinct())
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    named = (classes.select("class", "first", "copies").join(counts.withColumnRenamed("a", "first"), "first", "left")
             .join(components.withColumnRenamed("node", "first"), "first", "left")
             .select("class", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    found = classed.select("vec_id", "class").join(named, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("bigint").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
