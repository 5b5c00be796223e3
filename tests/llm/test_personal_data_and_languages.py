"""Masked personal data, time in proportion to the spans, and words of any length."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm import langid, pii
from emporia.llm.texts import tokenizer_file

PIECES = tokenizer_file("piece_bpe_32k.model")


def person(n):
    """Made up for the tests: text with an address, a phone, a card and an IP number."""
    chooser = random.Random(n)
    name = "".join(chooser.choices("abcdefghijklmnopqrstuvwxyz", k=chooser.randint(3, 10)))
    digits = "".join(chooser.choices("0123456789", k=15))
    card = next(digits + d for d in "0123456789" if pii.luhn(digits + d))
    domain = chooser.choice(["example.com", "mail.example.org", f"host{n}.example.net"])
    return (f"Contact {name}@{domain} or call +1 {chooser.randint(200, 999)} {chooser.randint(200, 999)} "
            f"{chooser.randint(1000, 9999)}; card {card}, host {chooser.randint(1, 255)}.{n % 256}.7.{chooser.randint(1, 255)} up.")


@pytest.fixture(scope="module")
def judge(spark):
    docs = spark.createDataFrame([(n, person(n)) for n in range(900)], "doc_id bigint, text string")
    return pii.train(docs)


def test_masked_and_regrouped_data_is_found(judge):
    found = lambda text: [(pii.KINDS[k], text[a:b]) for a, k, b in pii.find_spans(text, judge)[1]]
    assert found("write to jane (at) example (dot) com today") == [("email", "jane (at) example (dot) com")]
    assert found("please call 555-010-1234 today") == [("phone", "555-010-1234")]
    assert found("phone (415) 555-0134.") == [("phone", "(415) 555-0134")]
    assert found("12 apples @ 3.50 each, 2024-03-05 10:20, version 1.2, pages 100-200") == []


def test_precision_and_recall_of_the_added_spans(judge):
    caught = clean = 0
    for n in range(5000, 5300):
        spans = [(kind, person(n)[a:b]) for a, kind, b in pii.fixed_spans(person(n))]
        kind, span = spans[n % len(spans)]
        for text, wanted in zip(pii.relaid(span, kind, n), (True, False)):
            hit = bool(pii.find_spans(f"Contact {text} today", judge)[1])
            caught += wanted and hit
            clean += not wanted and not hit
    assert caught >= 0.75 * 300 and clean >= 0.95 * 300, (caught, clean)


def test_very_long_runs_of_digits_and_long_masked_addresses(judge):
    zeros = "0" * 5000 + ".1.2.3"
    assert pii.fixed_spans(zeros)[0] == (0, pii.IP, len(zeros))
    name = "n" * 300 + " (at) " + "d" * 400 + " (dot) com"
    assert pii.redact(f"x {name} y", judge) in (f"x {name} y", "x [EMAIL] y")


def test_time_grows_with_the_number_of_spans(judge):
    def seconds(count):
        text = " ".join(f"user{n}@host{n}.com and 555-0{n % 90 + 10}-{n % 9000 + 1000}" for n in range(count))
        begin = time.process_time()
        assert len(pii.find_spans(text, judge)[0]) == count
        return time.process_time() - begin

    seconds(500)
    assert seconds(16_000) < 16 * max(seconds(4000), 0.05)


def by_all_cuts(word, pieces, probs):
    """Summed probability of all segmentations, piece by piece."""
    ways = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            number = pieces.get(word[start:end])
            if not start:
                number = pieces.get(langid.MARK + word[:end], number)
            if number is None and end == start + 1:
                number = 0
            if number is not None:
                ways[end] += ways[start] * probs[number]
    return ways[-1]


def test_long_words_are_summed_whole():
    pieces, chooser = langid.load_pieces(PIECES), random.Random(3)
    probs = np.random.default_rng(1).random((len(pieces) + 1, 1))
    for size in (1, 5, 24, 25, 100):
        word = "".join(chooser.choices("etaoinshr", k=size))
        exact = by_all_cuts(word, pieces, probs[:, 0])
        assert langid.log_forward(word, pieces, np.log(probs))[-1, 0] == pytest.approx(np.log(exact))
        uses = np.zeros(len(pieces) + 2)
        langid.expected_in_long(word, pieces, np.log(probs), uses)
        padded = np.vstack([probs, [[0]]])
        table = langid.lattice([word], pieces)
        if size <= 25:
            assert langid.forward(table, size, padded)[-1, 0, 0] == pytest.approx(exact)
            expected = langid.expected_pieces([word], np.array([1.0]), pieces, padded)
            assert uses[:-1] == pytest.approx(expected, abs=1e-9)
        assert (uses[:-1] * [1, *map(lambda p: len(p.strip(langid.MARK)), pieces)]).sum() == pytest.approx(size)


def test_numbers_are_no_letters(spark):
    rows = [(n, " ".join(["the house and water"] * 3), "en") for n in range(8)] + [
        (8, "½ ² ⅷ 12", None), (9, "", None), (10, "the½house", None), (11, "a" * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = langid.train(docs, PIECES)
    found = [r[0].lang_pred for r in docs.orderBy("doc_id").select(langid.language(F.col("text"), model)).collect()]
    assert found[8:] == ["und", "und", "en", "en"]
    assert list(langid.words_of("The½house x²"))[0] == ["the", "house", "x"]
    assert re.fullmatch(r"\w", "½")
