"""Benchmark passages in training texts: BM25 search with block-max WAND, then overlap checks.

The test items are indexed, not the corpus: an inverted index with BM25 weights, divided
by the item's score against itself, so that one threshold holds for all.  Every passage
of every text is a query.  The largest weights of a term in fixed ranges of items bound
what a passage can score there; a passage below the threshold in every range, as nearly
all are, is passed over.  For the others block-max WAND skips postings whose block maxima
are too low and returns all items above the threshold.

A hit is confirmed when at least ``OVERLAP`` of the item's five-word shingles stand in the
text around it.  Where "answer:" marks an answer, question and answer must each reach that
share; otherwise the item counts as a whole, and both overlaps are those of its whole text.

Items are indexed in blocks of bounded size and each block is searched in its own pass,
so an index always fits in a worker.  In scripts without spaces every character counts as
a word.  Items with fewer than five words must stand in a text word for word; one that is
a common phrase is therefore found in every text that uses it.  Items without a word are
left out; equal items are each reported.  Null and empty texts have no passages.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.texts import per_worker, slices

#: White space and punctuation outside ASCII, in UTF-8: Latin-1 signs, general, ideographic and full-width punctuation.
WIDE_SIGNS = re.compile(rb"\xc2[\x80-\xbf]|\xe2\x80[\x80-\xbf]|\xe2\x81[\x80-\xaf]|\xe3\x80[\x80-\xbf]"
                        rb"|\xef\xbc[\x80-\x8f\x9a-\xa0\xbb-\xbf]|\xef\xbd[\x80\x9b-\xa5]")
#: Characters of scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile(r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                      r"\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
SIGNS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
SHINGLE_WORDS, OVERLAP = 5, 0.8
#: Share of an item's own BM25 score that a passage must reach.
LEAST_SCORE = 0.5
#: A passage is two steps long, and passages start a step apart.
STEP_WORDS = 64
K1, B = 1.2, 0.75
POSTING_BLOCK = 32
#: Ranges of items for which a term's largest weight is kept.
RANGES = 64
ITEMS_PER_INDEX = 10_000
HITS = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


def words_of(text: str) -> list[bytes]:
    """Lower-case words in UTF-8, split at white space and punctuation, and around unspaced characters."""
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    return WIDE_SIGNS.sub(b" ", text.lower().encode()).translate(SIGNS).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of both parts of an item; a short one, or one without a marked answer, is both as a whole."""
    words, marked = words_of(text), re.split(r"\banswer\s*:", text, maxsplit=1, flags=re.I)
    if len(words) >= SHINGLE_WORDS and len(marked) == 2 and words_of(marked[0]) and words_of(marked[1]):
        return words_of(marked[0]), words_of(marked[1])
    return words, words


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Five-word shingles; fewer words are one shingle."""
    width = min(SHINGLE_WORDS, len(words))
    return set(zip(*(words[k:] for k in range(width)))) if width else set()


class ItemIndex:
    """An inverted index of test items; long items have one entry for every ``STEP_WORDS`` words."""

    def __init__(self, items: list[tuple[int, str]], least: float = LEAST_SCORE):
        self.items = [(item, *question_and_answer(text)) for item, text in items]
        self.least, self.key = least, uuid.uuid4().hex
        entries = [(number, words[k:k + STEP_WORDS]) for number, (_, text) in enumerate(items)
                   for words in [words_of(text)] for k in range(0, len(words), STEP_WORDS)]
        self.owner = np.array([number for number, _ in entries], np.int64)
        usual = np.mean([len(words) for _, words in entries]) if entries else 1
        counts = [Counter(words) for _, words in entries]
        texts = Counter(term for found in counts for term in found)
        self.terms = {term: number for number, term in enumerate(texts)}
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for entry, found in enumerate(counts):
            norm = K1 * (1 - B + B * sum(found.values()) / usual)
            weights = {t: np.log1p((len(entries) - texts[t] + 0.5) / (texts[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                       for t, n in found.items()}
            whole = sum(weights.values())
            for term, weight in weights.items():
                postings[self.terms[term]].append((entry, weight / whole))
        self.postings = [(np.array([e for e, _ in p]), np.array([w for _, w in p])) for _, p in sorted(postings.items())]
        self.block_max = [np.maximum.reduceat(w, np.arange(0, len(w), POSTING_BLOCK)) for _, w in self.postings]
        self.term_max = np.array([w.max() for _, w in self.postings])
        self.range_max = np.zeros((len(self.postings), RANGES), np.float32)
        for term, (found, weights) in enumerate(self.postings):
            np.maximum.at(self.range_max[term], found * RANGES // len(entries), weights)

    def search(self, terms: list[int], first: int = 0, end: int | None = None) -> list[tuple[int, float]]:
        """All entries that score at least ``least`` against the distinct ``terms``, by block-max WAND.

        Only entries from ``first`` to ``end`` (exclusive) are looked at.
        """
        end = len(self.owner) if end is None else end
        hits, cursors = [], []  # entry, term, place
        for term in terms:
            entries = self.postings[term][0]
            place = int(entries.searchsorted(first)) if first else 0
            if place < len(entries) and entries[place] < end:
                cursors.append([int(entries[place]), term, place])
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (_, term, _) in enumerate(cursors):
                bound += self.term_max[term]
                if bound >= self.least:
                    pivot = k
                    break
            if pivot is None:
                break
            target = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == target:
                pivot += 1
            bound, skip_to = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
            places = []
            for _, term, place in cursors[:pivot + 1]:
                entries = self.postings[term][0]
                place += int(np.searchsorted(entries[place:], target))
                places.append(place)
                if place < len(entries):
                    block = place // POSTING_BLOCK
                    bound += self.block_max[term][block]
                    last = min((block + 1) * POSTING_BLOCK, len(entries)) - 1
                    skip_to = min(skip_to, int(entries[last]) + 1)
            if bound >= self.least:
                score = sum(self.postings[term][1][place] for (_, term, _), place in zip(cursors, places)
                            if place < len(self.postings[term][0]) and self.postings[term][0][place] == target)
                if score >= self.least:
                    hits.append((target, float(score)))
                skip_to = target + 1
            for cursor, place in zip(cursors[:pivot + 1], places):
                entries = self.postings[cursor[1]][0]
                place += int(np.searchsorted(entries[place:], max(skip_to, target + 1)))
                cursor[:] = [int(entries[place]) if place < len(entries) else -1, cursor[1], place]
            cursors = [c for c in cursors if 0 <= c[0] < end]
        return hits


class PassageSearcher:
    """Searches whole texts with an index."""

    def __init__(self, index: ItemIndex):
        self.index = index

    def passages(self, text: str) -> Iterator[tuple[int, list[int], int, int]]:
        """Passages that could reach the threshold: start in words, distinct terms, and the range of entries."""
        index, number = self.index, self.index.terms.get
        terms = np.concatenate([np.fromiter(map(number, words_of(part), repeat(-1)), np.int64) for part in slices(text)])
        known = np.flatnonzero(terms >= 0)
        size = len(index.terms)
        found = np.sort(known // STEP_WORDS * size + terms[known])
        found = found[np.diff(found, prepend=-1) > 0]
        steps, found = found // size, found % size
        least = index.least - 1e-5  # the bounds are sums of rounded numbers
        for first in range(0, len(terms) // STEP_WORDS + 1, 4096):  # a long text in parts
            begin, end = np.searchsorted(steps, [first, first + 4097])
            if begin == end:
                continue
            starts = np.flatnonzero(np.diff(steps[begin:end], prepend=-1))
            bounds = np.zeros((4098, RANGES), np.float32) if end - begin > 4096 else np.zeros(
                (int(steps[end - 1]) - first + 2, RANGES), np.float32)
            bounds[steps[begin:end][starts] - first] = np.add.reduceat(index.range_max[found[begin:end]], starts)
            for step in first + np.flatnonzero((bounds[:-1] + bounds[1:]).max(1)[:4096] >= least):
                inside = np.unique(found[np.searchsorted(steps, step):np.searchsorted(steps, step + 2)])
                for part in np.flatnonzero(index.range_max[inside].sum(0) >= least):
                    yield (int(step) * STEP_WORDS, inside[index.range_max[inside, part] > 0].tolist(),
                           *(-(-int(part + k) * len(index.owner) // RANGES) for k in (0, 1)))

    def hits(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """Confirmed items with their best score and both overlaps, by item."""
        index, found, words = self.index, {}, None
        if not text or not index.terms:
            return []
        for start, terms, first, end in self.passages(text):
            for entry, score in index.search(terms, first, end):
                number = int(index.owner[entry])
                if number in found and found[number][1] >= score:
                    continue
                words = words or [w for part in slices(text) for w in words_of(part)]
                item, question, answer = index.items[number]
                margin = len(question) + len(answer)
                near = shingles_by_width(words[max(0, start - margin):start + 2 * STEP_WORDS + margin])
                overlaps = [sum(s in near[len(s)] for s in own) / len(own) for own in map(shingles, (question, answer))]
                if min(overlaps) >= OVERLAP:
                    found[number] = (item, score, *overlaps)
        return sorted(found.values())


class shingles_by_width(dict):
    """Shingles of a text by their number of words, made when first asked for."""

    def __init__(self, words: list[bytes]):
        self.words = words

    def __missing__(self, width: int) -> set[tuple[bytes, ...]]:
        self[width] = set(zip(*(self.words[k:] for k in range(width))))
        return self[width]


def build_indexes(items: DataFrame, size: int = ITEMS_PER_INDEX) -> Iterator[ItemIndex]:
    """Indexes over ``items`` (item_id, text), each of at most ``size`` items."""
    held = []
    for row in items.where("text is not null and item_id is not null").select("item_id", "text").toLocalIterator():
        if words_of(row.text):
            held.append((row.item_id, row.text))
        if len(held) == size:
            yield ItemIndex(held)
            held = []
    if held:
        yield ItemIndex(held)


def leaked_items(text: Column, index: ItemIndex) -> Column:
    """The items of ``index`` that stand in a text, as an array of structs; empty for a clean text."""
    @F.pandas_udf(HITS)
    def hits(texts: pd.Series) -> pd.Series:
        searcher = per_worker(index.key, lambda: PassageSearcher(index))
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        return pd.Series([[dict(zip(names, hit)) for hit in searcher.hits(t)] for t in texts], dtype=object)

    return hits.asNondeterministic()(text)


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each item found in a text of ``docs`` (doc_id, text), with its score and overlaps."""
    found = None
    for index in build_indexes(items):
        part = docs.select("doc_id", F.explode(leaked_items(F.col("text"), index)).alias("hit")).select("doc_id", "hit.*")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.where("false").select("doc_id", F.explode(F.lit(None).cast(HITS)).alias("hit")).select("doc_id", "hit.*")
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds none of ``items``."""
    for index in build_indexes(items):
        hits = f"_hits_{index.key}"
        docs = docs.withColumn(hits, leaked_items(F.col("text"), index)).where(F.size(hits) == 0).drop(hits)
    return docs
