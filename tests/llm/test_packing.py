"""Packed documents: every id once, in gapless sequences without padding."""

import random

import numpy as np
import pytest

from emporia.llm import packing
from emporia.llm.texts import load_tokenizer, tokenizer_file

BYTE = tokenizer_file("byte_bpe_50k.json")
DOCS = "doc_id bigint, text string, length string"


def is_full(size, capacity):
    return size == capacity or size & (size - 1) == 0


@pytest.mark.parametrize("capacity", [8, 64, 2048])
def test_plan_places_every_token_once(capacity):
    chooser = random.Random(capacity)
    for _ in range(20):
        lengths = chooser.sample(range(1, capacity), chooser.randint(0, min(capacity - 1, 200)))
        histogram = {length: chooser.randint(1, 20) for length in lengths}
        plan, held = packing.PackingPlan(histogram, capacity), {}
        for length, count in histogram.items():
            for stays, first, second in zip(*plan.places(np.full(count, length), np.arange(count)), strict=True):
                pieces = [(0, length, first, second)] if stays else list(plan.cuts(int(first), length))
                assert sum(size for _, size, *_ in pieces) == length
                for _, size, sequence, offset in pieces:
                    held.setdefault(int(sequence), []).append((int(offset), size))
        assert sorted(held) == list(range(plan.sequences))
        for parts in held.values():
            end = 0
            for offset, size in sorted(parts):
                assert offset == end
                end += size
            assert is_full(end, capacity)


def test_shortest_packs_come_first():
    placements, packs = packing.shortest_pack_first({6: 2, 3: 1, 2: 3}, 10)
    # 6 and 6 open two packs, 3 joins the first; of the 2s the other pack (6) takes one, then again (8), then the 3's (9) is too full
    assert placements == [(6, 0, 2, 0, 0), (3, 0, 1, 0, 6), (2, 0, 1, 1, 6), (2, 1, 1, 1, 8), (2, 2, 1, 2, 0)]
    assert sorted(packs) == [(2, 2, 1), (9, 0, 1), (10, 1, 1)]


def test_documents_come_back_whole(spark):
    chooser = random.Random(5)
    texts = [None, "", "one <|endoftext|> two", "long text " * 700, "same", "same"]
    texts += ["word " * chooser.randint(0, 90) for _ in range(300)]
    rows = [(n if n % 7 else None if n == 7 else n, text, "clash") for n, text in enumerate(texts)] + [(3, "repeated id", "")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    pieces = packing.pack(docs, BYTE, end_id=1, capacity=64, segment_tokens=500).cache()
    found = {}
    for row in pieces.orderBy("doc_tokens", "start").collect():
        assert len(row.ids) == 4 * row.length
        found.setdefault(row.doc_id, []).append(row)
    for doc_id, text, _ in rows:
        if doc_id not in (None, 3):
            ids = [*load_tokenizer(BYTE).encode(text or "", add_special_tokens=False).ids, 1]
            assert b"".join(bytes(r.ids) for r in found[doc_id]) == np.array(ids, "<u4").tobytes()
            assert {r.doc_tokens for r in found[doc_id]} == {len(ids)}
    whole = packing.sequences(pieces).collect()
    assert all(len(r.ids) == 4 * r.n_tokens and is_full(r.n_tokens, 64) for r in whole)
    assert sorted(r.sequence_id for r in whole) == list(range(len(whole)))
    total = sum(len(load_tokenizer(BYTE).encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    assert sum(r.n_tokens for r in whole) == total
    pieces.unpersist()


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], DOCS), BYTE, end_id=1).count() == 0
