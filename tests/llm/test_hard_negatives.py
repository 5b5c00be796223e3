"""Hard negatives against all inner products."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm import hardneg

VECTORS = "vec_id bigint, embedding array<float>, label int, score string"


def by_all_products(rows, every=5, positives=5, negatives=10):
    seen = {}
    for row in rows:
        vec_id, values, label = row[:3]
        if None not in (vec_id, values, label) and all(v is not None and np.isfinite(v) for v in values):
            seen[vec_id] = min(seen.get(vec_id, (label, values)), (label, values))
    whole = {i: (label, np.floor(np.float32(values).astype(float) * 256)) for i, (label, values) in seen.items()}
    found = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-int(v @ vector), i, lab) for i, (lab, v) in whole.items()
                        if i != anchor and len(v) == len(vector))
        near = [(-s, i) for s, i, lab in scored if lab == label][:positives]
        for best, positive in near:
            inside = [(i, -s) for s, i, lab in scored if lab != label and 30 * best <= -100 * s <= 90 * best]
            found += [(anchor, positive, rank, i, best, s) for rank, (i, s) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [7, 4096])
def test_equals_all_inner_products(spark, block):
    chooser = random.Random(3)
    centres = [[chooser.gauss(0, 1) for _ in range(5)] for _ in range(4)]
    rows = []
    for n in range(260):
        near = [x + chooser.gauss(0, 0.3) for x in centres[n % 4]]
        rows.append((n, near, chooser.randrange(3), "clash"))
    rows += [(n, [0.5, 0.5, 0.5, 0.5, 0.5], n % 2, "same point") for n in range(300, 340)]
    rows += [(n, [0.0] * 5, 1, "zero") for n in range(340, 347)]
    rows += [(400, None, 1, ""), (405, [1.0] * 5, None, ""), (410, [1.0, None, 1.0, 1.0, 1.0], 1, ""),
             (415, [float("nan")] * 5, 1, ""), (420, [float("inf")] * 5, 1, ""), (None, [1.0] * 5, 1, ""),
             (425, [1.0, 2.0], 1, "short"), (426, [1.0, 1.0], 1, "short"), (427, [1.0, 0.2], 2, "short"),
             (430, [], 1, "empty"), (0, rows[0][1], rows[0][2], "repeated"), (5, [9.0] * 5, 2, "repeated id")]
    found = hardneg.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == by_all_products(rows)


def test_no_vectors(spark):
    assert hardneg.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
