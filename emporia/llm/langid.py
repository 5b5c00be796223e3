"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A
word's probability in a language is the sum over all ways to cut it into pieces,
found by the forward algorithm; a text's is the product over its words.  The piece
probabilities come from expectation steps of the same lattice: the posterior
number of times each piece is used, over a bounded sample of labelled texts.

Tasks sum these expectations before the shuffle, so it carries at most
languages x vocabulary rows each, whatever the size of the corpus; the model has
the same bound.

A text that is null or has no letter is undetermined (``und``, score 0).  So is
every text when nothing is labelled.  Equal scores go to the first language by name.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.texts import MEMO_ENTRIES, per_worker, slices

UNDETERMINED = "und"
#: Stands before a word in sentencepiece vocabularies.
MARK = chr(0x2581)
WORD = re.compile(r"[^\W\d_]+")
LETTERS = regex.compile(r"\p{L}+")
#: Words up to this many characters are scored many at a time, longer ones one by one.
TOGETHER = 24
#: Labelled texts that the model is fitted to at most.
TRAINING_TEXTS = 20_000
#: Probability, before normalisation, of a piece that a language never used.
SMOOTHING = 0.1


@lru_cache(maxsize=4)
def load_pieces(path: str) -> dict[str, int]:
    """Letter pieces of a sentencepiece vocabulary; a leading mark stands for a word's start.

    Number 0 is any single character that the vocabulary lacks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    kept = sorted(n for n in names if n.strip(MARK).isalpha() and n.count(MARK) <= 1)
    return {name: number for number, name in enumerate(kept, 1)}


def spans_of(size: int) -> list[tuple[int, int]]:
    """Where pieces can lie in a word of ``size`` characters, by end."""
    return [(start, end) for end in range(1, size + 1) for start in range(end)]


def lattice(words: list[str], pieces: dict[str, int]) -> np.ndarray:
    """Piece numbers of every span of every word; all words have one length.

    A word-initial span takes the marked piece if the vocabulary has it.  Spans that
    are no piece get the number after the last, whose probability is zero.
    """
    none, spans = len(pieces) + 1, spans_of(len(words[0]))
    table = np.array([pieces.get(word[start:end], none) for word in words for start, end in spans], np.int32)
    table = table.reshape(len(words), len(spans))
    for k, (start, end) in enumerate(spans):
        if not start:
            marked = np.array([pieces.get(MARK + word[:end], none) for word in words], np.int32)
            table[:, k] = np.where(marked == none, table[:, k], marked)
        if end == start + 1:
            table[table[:, k] == none, k] = 0
    return table


def long_spans(word: str, end: int, pieces: dict[str, int], longest: int) -> tuple[list[int], list[int]]:
    """Starts and piece numbers of the spans of a long word that end at ``end``, as in ``lattice``."""
    starts, numbers = [], []
    for start in range(max(0, end - longest), end):
        number = pieces.get(word[start:end])
        if not start:
            number = pieces.get(MARK + word[:end], number)
        if number is None and end == start + 1:
            number = 0
        if number is not None:
            starts.append(start)
            numbers.append(number)
    return starts, numbers


def log_forward(word: str, pieces: dict[str, int], logs: np.ndarray) -> np.ndarray:
    """Log of the summed probability of every prefix of a word of any length: (length + 1, languages)."""
    total, longest = np.zeros((len(word) + 1, logs.shape[1])), max(map(len, pieces), default=1)
    for end in range(1, len(word) + 1):
        starts, numbers = long_spans(word, end, pieces, longest)
        total[end] = np.logaddexp.reduce(total[starts] + logs[numbers])
    return total


def expected_in_long(word: str, pieces: dict[str, int], logs: np.ndarray, total: np.ndarray) -> None:
    """Add the posterior uses of each piece in a long word to ``total``, for one language."""
    alpha, longest = log_forward(word, pieces, logs)[:, 0], max(map(len, pieces), default=1)
    beta = np.full(len(word) + 1, -np.inf)
    beta[-1] = -alpha[-1]
    for end in range(len(word), 0, -1):
        starts, numbers = long_spans(word, end, pieces, longest)
        used = logs[numbers, 0] + beta[end]
        beta[starts] = np.logaddexp(beta[starts], used)
        np.add.at(total, numbers, np.exp(alpha[starts] + used))


def forward(table: np.ndarray, size: int, probs: np.ndarray) -> np.ndarray:
    """Summed probability of every prefix of every word: (length + 1, words, languages)."""
    alpha = np.zeros((size + 1, len(table), probs.shape[1]))
    alpha[0] = 1
    for k, (start, end) in enumerate(spans_of(size)):
        rows = np.flatnonzero(table[:, k] < len(probs) - 1)  # most spans are no piece
        alpha[end, rows] += alpha[start, rows] * probs[table[rows, k]]
    return alpha


def expected_pieces(words: list[str], counts: np.ndarray, pieces: dict[str, int], probs: np.ndarray) -> np.ndarray:
    """Posterior uses of each piece in ``words``, weighted by ``counts``, for one language's ``probs``."""
    total = np.zeros(len(pieces) + 2)
    for rows, size, table in _by_length(words, pieces):
        alpha = forward(table, size, probs)[:, :, 0]
        beta = np.zeros_like(alpha)
        beta[-1] = counts[rows] / alpha[-1]
        for k, (start, end) in reversed(list(enumerate(spans_of(size)))):
            found = np.flatnonzero(table[:, k] < len(probs) - 1)
            used = probs[table[found, k], 0] * beta[end, found]
            beta[start, found] += used
            np.add.at(total, table[found, k], used * alpha[start, found])
    logs = np.log(probs[:-1])
    for word, count in zip(words, counts):
        if len(word) > TOGETHER:
            uses = np.zeros(len(total))
            expected_in_long(word, pieces, logs, uses)
            total += count * uses
    return total[:-1]


def _by_length(words: list[str], pieces: dict[str, int], block: int = 8192):
    """Rows, length and lattice of the words of up to ``TOGETHER`` characters, those of one length at a time."""
    groups = defaultdict(list)
    for row, word in enumerate(words):
        if len(word) <= TOGETHER:
            groups[len(word)].append(row)
    for size, rows in groups.items():
        for k in range(0, len(rows), block):
            part = rows[k:k + block]
            yield part, size, lattice([words[r] for r in part], pieces)


def words_of(text: str) -> Iterator[list[str]]:
    """Lower-case words of letters alone, in lists of bounded length."""
    for part in slices(text):
        words = WORD.findall(part.lower())
        if not all(map(str.isalpha, words)):  # numbers such as fractions count as parts of a word there
            words = [word for found in words for word in LETTERS.findall(found)]
        yield words


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities (pieces + 2 rows, the last all zero) and log priors, by language."""

    languages: list[str]
    probs: np.ndarray
    priors: np.ndarray
    vocabulary: str
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def train(labelled: DataFrame, vocabulary: str, steps: int = 2, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model to ``labelled`` (doc_id, text, lang), to rows whose text and lang are filled.

    At most ``texts`` of them are read, chosen by a hash of doc_id.  Each of the ``steps``
    reads them once; the first starts from equal pieces.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts).distinct()
    rows = rows.join(F.broadcast(sample), "doc_id").select("text", "lang")
    model = None
    for _ in range(steps):
        model = _step(rows, vocabulary, model)
    return model


def _step(rows: DataFrame, vocabulary: str, model: LanguageModel | None) -> LanguageModel:
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(vocabulary)
        equal = np.full((len(pieces) + 2, 1), 1 / (len(pieces) + 1))
        equal[-1] = 0
        seen, texts, totals = defaultdict(Counter), Counter(), {}

        def add(lang: str) -> None:
            words = seen.pop(lang)
            probs = equal if model is None else model.probs[:, [model.languages.index(lang)]]
            found = expected_pieces(list(words), np.array(list(words.values()), float), pieces, probs)
            totals[lang] = totals.get(lang, 0) + found

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                texts[lang] += 1
                for words in words_of(text.as_py()):
                    seen[lang].update(words)
                if len(seen[lang]) > 500_000:
                    add(lang)
        for lang in list(seen):
            add(lang)
        for lang, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1)), pa.array([-1, *used], pa.int32()),
                 pa.array([float(texts[lang]), *found[used]])], names=["lang", "piece", "amount"])

    found = (rows.mapInArrow(expect, "lang string, piece int, amount double")
             .groupBy("lang", "piece").agg(F.sum("amount").alias("amount")).toPandas())
    languages = sorted(found.lang.unique())
    amounts = np.full((len(load_pieces(vocabulary)) + 2, len(languages)), SMOOTHING)
    texts = found.piece == -1
    kept = found[~texts]
    amounts[kept.piece, np.searchsorted(languages, kept.lang)] += kept.amount
    amounts[-1] = 0
    shares = found[texts].set_index("lang").amount.reindex(languages).to_numpy(float)
    return LanguageModel(languages, amounts / amounts.sum(0), np.log(shares / shares.sum()), vocabulary)


class LanguageScorer:
    """Scores texts with a model, remembering the words it has scored."""

    def __init__(self, model: LanguageModel):
        self.model, self.pieces, self.logs = model, load_pieces(model.vocabulary), np.log(model.probs[:-1])
        self.rows: dict[str, int] = {}
        self.scores = np.empty((MEMO_ENTRIES, len(model.languages)), np.float32)

    def _learn(self, words: list[str]) -> None:
        if len(self.rows) + len(words) > len(self.scores):
            self.rows.clear()
            if len(words) > len(self.scores):
                self.scores = np.empty((len(words), self.scores.shape[1]), np.float32)
        first = len(self.rows)
        for rows, size, table in _by_length(words, self.pieces):
            self.scores[np.array(rows) + first] = np.log(forward(table, size, self.model.probs)[-1])
        for row, word in enumerate(words, first):
            if len(word) > TOGETHER:
                self.scores[row] = log_forward(word, self.pieces, self.logs)[-1]
        self.rows.update(zip(words, range(first, first + len(words)), strict=True))

    def add_up(self, texts: list[list[str]]) -> np.ndarray:
        """Log-probability of each list of words in each language."""
        distinct = set().union(*texts)
        missing = [w for w in distinct if w not in self.rows]
        if missing:
            self._learn(missing if len(self.rows) + len(missing) <= len(self.scores) else list(distinct))
        return np.array([self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(
            0, dtype=float) for words in texts])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and posterior probability of each text."""
        if not self.model.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        total, filled = np.tile(self.model.priors, (len(texts), 1)), np.zeros(len(texts), bool)
        held, owners, size = [], [], 0
        for row, text in enumerate([*texts, None]):
            for words in words_of(text or ""):
                if words:
                    held.append(words)
                    owners.append(row)
                    size += len(words)
            if size > 200_000 or row == len(texts) and held:
                np.add.at(total, owners, self.add_up(held))
                filled[owners] = True
                held, owners, size = [], [], 0
        odds = np.exp(total - total.max(1, keepdims=True))
        best = odds.argmax(1)
        share = odds.max(1) / odds.sum(1)
        return [(self.model.languages[b], float(s)) if f else (UNDETERMINED, 0.0)
                for b, s, f in zip(best, share, filled, strict=True)]


def language(text: Column, model: LanguageModel) -> Column:
    """The likeliest language of a text and its posterior probability, as a struct."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        scorer = per_worker(model.key, lambda: LanguageScorer(model))
        return pd.DataFrame(scorer.predict(list(texts)), columns=["lang_pred", "score"])

    return predict(text).alias("language")
