"""Periodic runs against a walk over every period."""

import random

from pyspark.sql import functions as F

from emporia.llm import runs


def by_every_period(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q), q)
            i = end + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def collapsed(words, found):
    repeats = {k for start, length, q in found for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in repeats)


def test_equals_a_walk_over_every_period(spark):
    chooser, texts = random.Random(1), [None, "", "  \t\n", "é " * 6, "a b c d " * 5, "x", "a\x0bb\x1cc " * 9, "one two " * 40_000]
    for _ in range(1500):
        letters, words = "abcdefghijklmnopqrst"[:chooser.choice([1, 2, 3, 20])], []
        for _ in range(chooser.randint(0, 5)):
            part = chooser.choices(letters, k=chooser.randint(1, 9))
            words += (part * 9)[:chooser.randint(1, 60)]
        texts.append(" ".join(words))
    rows = spark.createDataFrame([(t, "clash") for t in texts + texts[-3:]], "text string, runs string")
    found = rows.select("text", runs.periodic_runs(F.col("text")).alias("found")).select(
        "text", "found.*", runs.strongest(F.col("found.runs")).alias("best")).collect()
    assert len(found) == len(texts) + 3
    for row in found:
        words = [w.decode() for w in (row.text or "").encode().split()]
        expected = by_every_period(words) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(r) for r in row.runs] == expected, row.text
        assert (row.n_words, row.collapsed) == (len(words), collapsed(words, expected))
        best = min(expected, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row.best and tuple(row.best)) == best


def test_no_texts(spark):
    assert spark.createDataFrame([], "text string").select(runs.periodic_runs(F.col("text"))).count() == 0
