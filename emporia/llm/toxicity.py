"""Toxic passages by maximum-scoring segments, and a score per document.

Every word counts under its stems, the first four, five and six characters, once
for each text.  A stem's evidence is its log-odds between toxic and clean texts under a
Dirichlet prior shaped like the whole corpus, drawn towards zero by its own standard
deviation; a stem that no toxic text has is no evidence.  A small cost for every word makes the expected
score of clean text negative, and one linear pass (Ruzzo and Tompa) then finds all
maximal-scoring segments: the passages.

How high the best segment of a clean text gets by chance follows an extreme-value
law in its score and length.  The excess over that law, from all significant
passages, becomes a probability through a logistic fit on labelled texts, each
scored without its own words in the counts.

Stem counts live in a table of fixed size (hashed), so what tasks send and what the
model weighs do not grow with the corpus.  Copies of one labelled text count once.
A null text is empty; an empty text scores as low as any.  Without labelled toxic
texts every score is 0.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.texts import Memo, per_worker, slices

WORD = re.compile(r"[^\W_]+")
STEMS = (4, 5, 6)
BUCKETS = 1 << 20
#: Dirichlet prior: so much for every stem, and so much dealt out by their shares of the corpus.
PRIOR_STEM, PRIOR_SHARED = 0.5, 100.0
#: Evidence counts as far as it exceeds so many standard deviations.
DOUBT = 2.0
WORD_COST = 0.1
#: Labelled texts that the logistic fit reads at most; it has two parameters.
CALIBRATION_ROWS = 20_000
THRESHOLD = 0.3


def stem_buckets(words: list[str]) -> list[np.ndarray]:
    """The table rows of every word's stems; a short word repeats its last stem."""
    return [np.array([zlib.crc32(f"{n}{w[:n]}".encode()) % BUCKETS for n in STEMS], np.int32)
            for w in map(str.lower, words)]


def words_in(text: str | None) -> Iterator[list[str]]:
    for part in slices(text or ""):
        yield WORD.findall(part)


def segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments as (score, first, end), in linear time.

    Words without evidence only cost, so the scan steps from one scoring word to the next.
    """
    before = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int]] = []  # score before, score at the end, first, end
    for k in np.flatnonzero(scores > 0):
        left, right, first = before[k], before[k + 1], k
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= left:
                j -= 1
            if j < 0 or found[j][1] >= right:
                break
            left, first = found[j][0], found[j][2]
            del found[j:]
        found.append((left, right, first, k + 1))
    return [(right - left, int(first), int(end)) for left, right, first, end in found]


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by stem row; ``decay`` and ``scale`` of the extreme-value law; the logistic fit."""

    weights: np.ndarray
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 0.0
    offset: float = -np.inf
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def log_odds(toxic: np.ndarray, clean: np.ndarray, all_toxic: float, all_clean: float) -> np.ndarray:
    """Log-odds of stems under an informative Dirichlet prior, less what chance explains.

    The first two arrays hold how many texts have a stem, the totals are their sums over all stems.
    A stem without toxic texts weighs 0: where such texts are rare, its absence from them means nothing.
    """
    prior = PRIOR_STEM + PRIOR_SHARED * (toxic + clean) / max(all_toxic + all_clean, 1)
    odds = lambda found, total: np.log((found + prior) / np.maximum(total - found, 1))
    weight = odds(toxic, all_toxic) - odds(clean, all_clean)
    deviation = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    return np.where(toxic > 0, np.sign(weight) * np.maximum(0.0, np.abs(weight) - DOUBT * deviation), 0.0)


def strongest(weights: np.ndarray) -> np.ndarray:
    """The weight furthest from zero in each row, less the cost of a word."""
    return np.take_along_axis(weights, np.abs(weights).argmax(1)[:, None], 1)[:, 0] - WORD_COST


def excess(found: list[float], n_words: int, decay: float, scale: float) -> float:
    """How far the significant segments of a text lie above the best that chance allows in a clean one."""
    by_chance = np.log(max(scale * n_words, 1e-9))
    return float(np.log1p(sum(max(0.0, decay * score - by_chance) for score in found)))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Of texts that are equal, the first labelled one by doc_id counts.
    """
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"))
    once = (texts.join(marks, "doc_id").groupBy("text_hash")
            .agg(F.min_by(F.struct("doc_id", "toxic"), "doc_id").alias("first")).select("first.*"))
    labelled = docs.select("doc_id", "text").join(once, "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 1))
        stems = per_worker("stems", lambda: Memo(lambda words: [b.tobytes() for b in stem_buckets(words)]))
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                for words in words_in(text.as_py()):
                    if words:
                        own = np.unique(np.frombuffer(b"".join(stems.values(list(set(words)))), np.int32))
                        total[toxic, own] += 1
                        total[toxic, -1] += len(own)
        used = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[1, used]),
                                          pa.array(total[0, used])], names=["bucket", "toxic", "clean"])

    found = (labelled.mapInArrow(count, "bucket int, toxic double, clean double")
             .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas())
    toxic, clean = np.zeros((2, BUCKETS + 1))
    toxic[found.bucket], clean[found.bucket] = found.toxic, found.clean
    if not toxic[-1] or not clean[-1]:
        return ToxicityModel(np.zeros(BUCKETS, np.float32))

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments of labelled texts, each under the counts that all other texts give."""
        for batch in batches:
            rows = {"toxic": batch["toxic"].to_pylist(), "n_words": [], "found": []}
            for text, mark in zip(batch["text"], rows["toxic"], strict=True):
                words = [w for part in words_in(text.as_py()) for w in part]
                places = np.stack(stem_buckets(words)) if words else np.zeros((0, len(STEMS)), int)
                own = len(np.unique(places))
                weights = log_odds(np.maximum(toxic[places] - mark, 0), np.maximum(clean[places] - (1 - mark), 0),
                                   toxic[-1] - own * mark, clean[-1] - own * (1 - mark))
                rows["n_words"].append(len(words))
                rows["found"].append([s for s, _, _ in segments(strongest(weights))] if words else [])
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
                [("toxic", pa.int32()), ("n_words", pa.int32()), ("found", pa.list_(pa.float64()))]))

    sample = once.orderBy(F.xxhash64("doc_id")).limit(CALIBRATION_ROWS)
    fitted = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
              .select("text", F.col("toxic").cast("int").alias("toxic"))
              .mapInArrow(held_out, "toxic int, n_words int, found array<double>").toPandas())
    weights = log_odds(toxic[:-1], clean[:-1], toxic[-1], clean[-1]).astype(np.float32)
    decay, scale = extreme_value_law(fitted[fitted.toxic == 0])
    x = np.array([excess(f, n, decay, scale) for f, n in zip(fitted.found, fitted.n_words, strict=True)])
    return ToxicityModel(weights, decay, scale, *logistic(x, fitted.toxic.to_numpy(float)))


def extreme_value_law(clean: pd.DataFrame) -> tuple[float, float]:
    """Decay and scale of the Gumbel law of clean texts' best segments, from their mean and spread."""
    best = np.array([max(f, default=0.0) for f in clean.found])
    if not len(best):
        return 1.0, 1.0
    best = np.minimum(best, np.quantile(best, 0.99))  # a few mislabelled texts would flatten the law
    decay = np.pi / np.sqrt(6) / max(best.std(), 0.7)
    level = (decay * best - np.log(np.maximum(clean.n_words.to_numpy(float), 1))).mean()
    return float(decay), float(np.exp(level - np.euler_gamma))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic fit, by Newton's method."""
    design, at = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        at = at - np.clip(np.linalg.solve(hessian, design.T @ (p - y) + 0.05 * at), -2, 2)
    return float(at[0]), float(at[1])


class ToxicityScorer:
    """Finds passages and scores texts with a model, remembering the words it has weighed."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.words = Memo(lambda words: strongest(model.weights[np.stack(stem_buckets(words))]).tolist())

    def passages(self, text: str | None) -> tuple[list[tuple[float, int, int]], int]:
        """Maximal segments as (score, first word, end word), and the number of words."""
        scores = np.array([s for words in words_in(text) for s in self.words.values(words)])
        return segments(scores), len(scores)

    def score(self, text: str | None) -> tuple[float, int]:
        """Probability that the text is toxic, and how many passages are significant."""
        model = self.model
        found, n_words = self.passages(text)
        if not np.isfinite(model.offset):
            return 0.0, 0
        x = excess([s for s, _, _ in found], n_words, model.decay, model.scale)
        by_chance = np.log(max(model.scale * n_words, 1e-9))
        return (float(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30)))),
                sum(model.decay * s > by_chance for s, _, _ in found))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A text's probability of being toxic and its number of significant passages, as a struct."""
    @F.pandas_udf("score double, n_passages int")
    def score(texts: pd.Series) -> pd.DataFrame:
        scorer = per_worker(model.key, lambda: ToxicityScorer(model))
        return pd.DataFrame([scorer.score(t) for t in texts], columns=["score", "n_passages"])

    return score.asNondeterministic()(text).alias("toxicity")
