"""Hard negatives for contrastive training, by best-first search in cover trees.

An anchor's positives are the rows of its own label with the highest inner products.  Its
hard negatives are rows of other labels that score high too, but within a window below the
positive's score: rows above the window are probably unlabelled positives.

Vectors get one more component that gives all of them the same length, so that they lie on
a sphere, where a high inner product is a small angle and angles obey the triangle
inequality.  Each label's vectors are dealt into blocks, and every block is a cover tree:
a node covers its subtree within an angle, and its children cover it within half of that.
A search takes the most promising node first.  It leaves out nodes whose possible scores
lie outside all windows or below the best rows found, and scores all others exactly.

Scores are exact integers: components are rounded down to 1/``SCALE``.  Ties go to the
smaller vec_id.  Rows with a null vec_id, label or vector, or with a null or non-finite
component, take no part.  A repeated vec_id counts once, with its smallest row.  Only vectors of
equal length are compared.  Components should stay below 2**20, so that scores are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.grouping import by_block
from emporia.session import work_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
WINDOW = (30, 90)
#: Vectors in one tree, and anchors that search it together.
BLOCK, PACK = 4096, 4096
_TREE = ("size int, label long, tree int, ids binary, points binary, again binary, radii binary, first binary, "
         "children binary, longest double")
_SAME_PLACE = 1e-6


class CoverTree:
    """Nodes in breadth-first order: a point each, and a range of children within an angle of it.

    A node's first child may be its own point ``again``, covering less.
    """

    def __init__(self, ids, points, again, radii, first, children, longest):
        self.ids, self.points, self.again, self.radii = ids, points, again, radii
        self.first, self.children, self.longest = first, children, longest

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        longest = max(float(np.sqrt(lengths.max())), 1e-9)
        sphere = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))]) / longest
        angles = lambda point, rows: np.arccos(np.clip(sphere[rows] @ sphere[point], -1, 1))
        nodes, again, radii, first, children = [0], [False], [0.0], [0], [0]
        below = [np.arange(1, len(ids))]
        for node in range(2 * len(ids)):
            if node == len(nodes):
                break
            rest, below[node] = below[node], None
            if not len(rest):
                continue
            away = angles(nodes[node], rest)
            radii[node] = float(away.max())
            first[node] = len(nodes)
            if radii[node] <= _SAME_PLACE:
                groups = [(row, rest[:0]) for row in rest]
            else:
                centres, owner = [nodes[node]], np.zeros(len(rest), int)
                while away.max() > radii[node] / 2:
                    centre = rest[away.argmax()]
                    nearer = angles(centre, rest)
                    nearer[rest == centre] = -1
                    owner[nearer < away] = len(centres)
                    away = np.minimum(away, nearer)
                    centres.append(centre)
                order = np.argsort(owner, kind="stable")
                parts = np.split(rest[order], np.searchsorted(owner[order], np.arange(1, len(centres))))
                groups = [(centre, part[part != centre]) for centre, part in zip(centres, parts)]
                if not len(groups[0][1]):
                    groups = groups[1:]
            for centre, part in groups:
                nodes.append(centre)
                again.append(centre == nodes[node])
                radii.append(0.0)
                first.append(0)
                children.append(0)
                below.append(part)
            children[node] = len(groups)
        return cls(ids[nodes], vectors[nodes], np.array(again), np.array(radii), np.array(first),
                   np.array(children), longest)

    def search(self, query: np.ndarray, own_id: int, windows: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (low, high) the ``most`` best rows with a score inside: scores and ids."""
        low, high = windows[:, 0].astype(float), windows[:, 1]
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in windows]
        reach = max(float(np.linalg.norm(query)) * self.longest, 1e-9)
        slack = reach * 1e-6 + 1e-6
        heap: list[tuple[float, float, int]] = []

        def visit(first: int, end: int) -> None:
            scores, ids = self.points[first:end] @ query, self.ids[first:end]
            new = ~self.again[first:end] & (ids != own_id)
            for window in range(len(windows)):
                inside = np.flatnonzero(new & (scores >= low[window]) & (scores <= high[window]))
                if len(inside):
                    held = np.append(best[window][0], scores[inside]), np.append(best[window][1], ids[inside])
                    order = np.lexsort((held[1], -held[0]))[:most]
                    best[window] = held[0][order], held[1][order]
                    if len(order) == most:
                        low[window] = best[window][0][-1]
            inner = np.flatnonzero(self.children[first:end])
            angle, radius = np.arccos(np.clip(scores[inner] / reach, -1, 1)), self.radii[first + inner]
            upper = reach * np.cos(np.maximum(angle - radius, 0)) + slack
            lower = reach * np.cos(np.minimum(angle + radius, np.pi)) - slack
            useful = ((upper[:, None] >= low) & (lower[:, None] <= high)).any(1)
            for node in np.flatnonzero(useful):
                heapq.heappush(heap, (-upper[node], lower[node], first + int(inner[node])))

        visit(0, 1)
        while heap:
            upper, lower, node = heapq.heappop(heap)
            if -upper < low.min():
                break
            if ((-upper >= low) & (lower <= high)).any():
                visit(self.first[node], self.first[node] + self.children[node])
        return best

    def row(self) -> dict:
        return {"ids": self.ids.astype("<i8").tobytes(), "points": self.points.astype("<f8").tobytes(),
                "again": self.again.astype("u1").tobytes(), "radii": self.radii.astype("<f8").tobytes(),
                "first": self.first.astype("<i4").tobytes(), "children": self.children.astype("<i4").tobytes(),
                "longest": self.longest}

    @classmethod
    def from_row(cls, row: dict) -> CoverTree:
        ids = np.frombuffer(row["ids"], "<i8")
        return cls(ids, np.frombuffer(row["points"], "<f8").reshape(len(ids), row["size"]),
                   np.frombuffer(row["again"], "u1").astype(bool), np.frombuffer(row["radii"], "<f8"),
                   np.frombuffer(row["first"], "<i4"), np.frombuffer(row["children"], "<i4"), row["longest"])


def usable_rows(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows that take part, one for each vec_id, with integer components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite))
    once = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    whole = F.transform("row.embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return once.select("vec_id", "row.label", F.size("row.embedding").alias("size"), whole.alias("vector"))


def build_trees(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row for each tree; a label with many vectors has several."""
    trees = rows.groupBy("size", "label").agg(F.ceil(F.count("*") / block).alias("trees"))
    dealt = rows.join(trees, ["size", "label"]).withColumn("tree", F.pmod(F.xxhash64("vec_id"), "trees").cast("int"))
    dealt = dealt.withColumn("block", F.xxhash64("size", "label", "tree"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in by_block(batches):
            for (size, label, tree), part in whole.groupby(["size", "label", "tree"]):
                vectors = np.stack(part.vector.to_numpy()).reshape(len(part), size)
                found = CoverTree.build(part.vec_id.to_numpy(), vectors)
                yield pa.RecordBatch.from_pylist([found.row() | {"size": size, "label": label, "tree": tree}],
                                                 schema=_TREE_ARROW)

    return (dealt.select("block", "size", "label", "tree", "vec_id", "vector").repartition("block")
            .sortWithinPartitions("block", "vec_id").mapInArrow(build, _TREE))


_TREE_ARROW = pa.schema([
    ("size", pa.int32()), ("label", pa.int64()), ("tree", pa.int32()), *((name, pa.binary()) for name in (
        "ids", "points", "again", "radii", "first", "children")), ("longest", pa.float64())])


def _met(trees: DataFrame, anchors: DataFrame, keys: list[str], grid: tuple[int, int]) -> DataFrame:
    """Every tree beside every pack of anchors with equal ``keys``.

    Trees are dealt into rows and packs into columns of a grid, and each cell is one group
    of the join.  So neither side is copied once for every block of the other.
    """
    down, across = grid
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    packs = anchors.groupBy(*keys, F.pmod(F.xxhash64("vec_id"), F.lit(across * across)).alias("pack")).agg(
        F.collect_list(F.struct("vec_id", "label", "vector", "windows")).alias("anchors"))
    packs = packs.withColumn("across", F.pmod("pack", F.lit(across))).withColumn("down", every(down))
    placed = trees.withColumn("down", F.pmod(F.xxhash64("label", "tree"), F.lit(down))).withColumn("across", every(across))
    packs = packs.select(*(F.col(k).alias(f"_{k}") for k in (*keys, "down", "across")), "anchors")
    cell = [F.col(k) == F.col(f"_{k}") for k in (*keys, "down", "across")]
    spread = max(down * across, int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return placed.repartition(spread, *keys, "down", "across").join(packs.hint("merge"), cell)


def best_rows(trees: DataFrame, anchors: DataFrame, keys: list[str], most: int, grid: tuple[int, int],
              other_labels: bool) -> DataFrame:
    """For each anchor and window its ``most`` best rows, ranked from 1.

    ``anchors`` has vec_id, label, size, vector and windows, an array of (mark, low, high).
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                tree, columns = CoverTree.from_row(row), ([], [], [], [])
                for anchor in row["anchors"]:
                    if other_labels and anchor["label"] == row["label"]:
                        continue
                    windows = np.array([(w["low"], w["high"]) for w in anchor["windows"]], float)
                    found = tree.search(np.array(anchor["vector"], float), anchor["vec_id"], windows, most)
                    for window, (scores, ids) in zip(anchor["windows"], found, strict=True):
                        for column, values in zip(columns, (
                                [anchor["vec_id"]] * len(ids), [window["mark"]] * len(ids), ids, scores.astype(int))):
                            column.extend(values)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["anchor_id", "mark", "found_id", "score"])

    found = _met(trees, anchors, keys, grid).select("size", *(f.name for f in _TREE_ARROW if f.name != "size"), "anchors")
    found = found.mapInArrow(search, "anchor_id bigint, mark bigint, found_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "mark").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """The hard negatives of every anchor and positive, best first.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on vec_id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "hard_negatives")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    rows = stored(usable_rows(vectors, scale), "rows")
    trees = stored(build_trees(rows, block), "trees")
    anchors = rows.where(is_anchor)
    side = lambda count, size: max(1, int(np.ceil(np.sqrt(count / size))))
    grid = side(rows.count(), block), side(anchors.count(), PACK)
    bounds = lambda mark, low, high: F.struct(mark.cast("long").alias("mark"), low.cast("double").alias("low"),
                                              high.cast("double").alias("high"))
    anywhere = bounds(F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))
    near = stored(best_rows(trees, anchors.withColumn("windows", F.array(anywhere)), ["size", "label"], positives,
                            grid, other_labels=False), "positives")
    low, high = F.ceil(F.col("score") * window[0] / 100), F.floor(F.col("score") * window[1] / 100)
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(bounds(F.col("found_id"), low, high)).alias("windows"))
    hard = best_rows(trees, anchors.join(windows, "vec_id"), ["size"], negatives, grid, other_labels=True)
    scores = near.select("anchor_id", F.col("found_id").alias("mark"), F.col("score").alias("positive_score"))
    return hard.join(scores, ["anchor_id", "mark"]).select(
        "anchor_id", F.col("mark").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
