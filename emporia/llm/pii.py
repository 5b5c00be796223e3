"""Personal data in texts: fixed formats, and boosted trees over further candidates.

E-mail addresses, IP addresses, payment cards and phone numbers that match a fixed format
and its check (octets, Luhn digit, number of digits) are always found.  High-recall
generators then propose more, overlapping spans: masked addresses such as ``name (at)
host (dot) com`` and numbers in other layouts.  Boosted trees judge them by format and
context.  They learn from the corpus itself: spans that pass the fixed formats are
examples, as they stand and in another layout (masked, regrouped, without the country
code), and so are near misses of both.  Whether a span starts with the plus sign that the
phone format asks for is hidden from the trees.  For each kind the lowest score that keeps
precision on held-out examples is the threshold; candidates above it are added where no
better span lies.

All scans are linear in the text.  A null or empty text has no spans.  Without examples in
the corpus nothing is added to the fixed formats.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits that fails at its first digit fails at all others, hence the look-behind.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MASKED = re.compile(r"[ ]?(?:@|[\[({]\s?at\s?[\])}])[ ]?", re.I)
MASKED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.|[ ]?[\[({]\s?dot\s?[\])}][ ]?)[A-Za-z0-9-]+)+", re.I)
LAYOUT = re.compile(r"(?<![\w.+])[+(]{0,2}[0-9](?:[ ().\-/]{0,3}[0-9]){6,19}(?![\w])")
CONTEXT = re.compile(r"phone|call|tel|fax|mobile|mail|contact|card|visa|pay|\bip\b|host|server|addr", re.I)
NEARBY = 24
#: Examples of each kind that the trees are fitted and calibrated on at most.
EXAMPLES = 4000
LEAST_PRECISION = 0.98

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid(kind: int, span: str) -> bool:
    """The check that a match of a fixed format must pass."""
    if kind == IP:
        return all(len(short := part.lstrip("0")) <= 3 and int(short or 0) <= 255 for part in span.split("."))
    digits = re.sub(r"[^0-9]", "", span)
    if kind == CARD:
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == EMAIL or 10 <= len(digits) <= 15


def fixed_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each fixed format that pass its check, by start and kind."""
    found: list[Span] = []
    if "@" in text:
        free = 0
        for match in DOMAIN.finditer(text):
            start = match.start()
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < match.start():
                found.append((start, EMAIL, match.end()))
                free = match.end()
    for kind, pattern in ((IP, ADDRESS), (CARD, DIGITS), (PHONE, NUMBER)):
        if kind != PHONE or "+" in text:
            found.extend((m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(kind, m[0]))
    return sorted(found)


def candidates(text: str) -> list[Span]:
    """Spans that might be personal data; they may overlap, also with the fixed formats."""
    found: list[Span] = []
    if "@" in text or "at" in text:
        free = 0
        for match in MASKED.finditer(text):
            start = match.start()
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            free = match.end()
            if start < match.start() and (after := MASKED_DOMAIN.match(text, free)):
                found.append((start, EMAIL, after.end()))
    for match in LAYOUT.finditer(text):
        n_digits = sum(c.isdigit() for c in match[0])
        dotted = match[0].count(".") == 3  # as octets are, which is no layout of phone numbers
        kinds = [IP] * dotted + [CARD] * (n_digits >= 13) + [PHONE] * (8 <= n_digits <= 15 and not dotted)
        found.extend((match.start(), kind, match.end()) for kind in kinds)
    return found


def features(span: str, kind: int, before: str, after: str) -> list[float]:
    """Format and context of a candidate as numbers."""
    plain = re.sub(r"\s?[\[({]\s?(?:at)\s?[\])}]\s?", "@", re.sub(r"\s?[\[({]\s?(?:dot)\s?[\])}]\s?", ".", span, flags=re.I),
                   flags=re.I).replace(" @ ", "@").lstrip("+")
    groups = re.findall(r"[0-9]+", plain) if kind != EMAIL else []
    digits = "".join(groups) if kind != IP else ""  # an octet may have one to three
    domain = plain.partition("@")[2]
    return [kind, len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            float(len(digits) > 1 and luhn(digits)), max((min(int(g[:9]), 999) for g in groups), default=0),
            float(any(len(g) < 4 and int(g) > 255 for g in groups)), float(len(groups[0]) if groups else 0),
            len(plain) - len(digits), domain.count("."), len(domain.rpartition(".")[2]), len(plain.partition("@")[0]),
            float(domain.rpartition(".")[2].isalpha()),
            float(plain.count("(") == plain.count(")")), float(bool(CONTEXT.search(before))),
            float(before[-1:].isalnum()), float(after[:1].isalnum())]


def spoilt(span: str, kind: int) -> str:
    """A near miss: the span with one part that its check refuses."""
    if kind == EMAIL:
        return span.rpartition(".")[0].replace(".", "")
    if kind == IP:
        return re.sub(r"^[0-9]+", "999", span)
    if kind == CARD:
        return span[:-1] + str((int(span[-1]) + 1) % 10)
    return span[:len(span) // 2]


def relaid(span: str, kind: int, choice: int) -> tuple[str, str]:
    """The span in a layout that the fixed formats do not know, and a near miss in such a layout."""
    digits = re.sub(r"[^0-9]", "", span)
    pick = lambda *layouts: layouts[choice % len(layouts)]
    if kind == EMAIL:
        name = span.partition("@")[0]
        return pick(span.replace("@", " (at) ").replace(".", " (dot) "), span.replace("@", " [at] ").replace(".", " [dot] "),
                    span.replace("@", " (at) "), span.replace("@", " @ ")), f"{name} @ {choice % 90 + 1}.{choice % 7}0"
    if kind == IP:
        return span.replace(".", " . "), re.sub(r"[0-9]+$", "999", span).replace(".", " . ")
    if kind == CARD:
        grouped = lambda d: pick(".", "/", " - ").join(d[k:k + 4] for k in range(0, len(d), 4))
        return grouped(digits), grouped(spoilt(digits, CARD))
    a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
    return (pick(f"{a}-{b}-{c}", f"({a}) {b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"{a}/{b}-{c}"),
            pick(f"{c}-{a[:2]}-{b[:2]}", digits[-10:], f"{c}.{b}{a}", f"{c}-{a[:2]}-{b[:2]} {a[:2]}", f"{a[:1]} {b}{a} {c[:2]}"))


@dataclass(frozen=True)
class SpanJudge:
    """Boosted trees as nested (feature, threshold, left, right) tuples with leaf values, and thresholds by kind."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: tuple[float, ...] = (float("inf"),) * len(KINDS)

    def score(self, row: list[float]) -> float:
        total = 0.0
        for node, weight in zip(self.trees, self.weights, strict=True):
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += weight * node
        return total


def train(docs: DataFrame, examples: int = EXAMPLES) -> SpanJudge:
    """Fit the trees to spans of the fixed formats in ``docs`` (doc_id, text) and to their near misses.

    However often a span occurs, it gives one example and one near miss.  Of each kind at most
    ``examples`` are used, those of the spans whose hashes come first.
    """
    most = max(examples // 2, 1)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first spans of each kind by hash, each in the surroundings that come first by hash."""
        kept, last = [{} for _ in KINDS], [float("inf")] * len(KINDS)
        for batch in batches:
            for value in batch["text"]:
                text = value.as_py() or ""
                for start, kind, end in fixed_spans(text):
                    span, own = text[start:end], kept[kind]
                    place = xxhash.xxh32_intdigest(span.encode())
                    if place > last[kind]:
                        continue
                    before, after = text[max(0, start - NEARBY):start], text[end:end + NEARBY]
                    near = place, xxhash.xxh32_intdigest(f"{before} {after}".encode()), before, after
                    own[span] = min(own.get(span, near), near)
                    if len(own) > 2 * most:
                        kept[kind] = dict(sorted(own.items(), key=lambda item: (item[1][0], item[0]))[:most])
                        last[kind] = max(near[0] for near in kept[kind].values())
        rows = [(kind, span, *near) for kind, own in enumerate(kept) for span, near in own.items()]
        names = ("kind", "span", "place", "near", "before", "after")
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=pa.schema(
            [(name, pa.string() if name in ("span", "before", "after") else pa.int64()) for name in names]))

    found = docs.select("text").mapInArrow(
        collect, "kind bigint, span string, place bigint, near bigint, before string, after string")
    once = found.groupBy("kind", "span", "place").agg(F.min(F.struct("near", "before", "after")).alias("at"))
    ranked = once.withColumn("rank", F.row_number().over(Window.partitionBy("kind").orderBy("place", "span")))
    spans = ranked.where(F.col("rank") <= most).orderBy("kind", "rank").select(
        "kind", "span", "place", "at.before", "at.after")
    sample = pd.DataFrame(
        [(list(map(float, features(text, r.kind, r.before, r.after))), label, r.span)
         for r in spans.collect() for text, label in zip(
             (r.span, spoilt(r.span, r.kind), *relaid(r.span, r.kind, r.place)), (1.0, 0.0, 1.0, 0.0))],
        columns=["x", "label", "span"])
    held = sample.span.map(lambda s: hashlib.md5(s.encode()).digest()[0] % 4 == 0)
    if held.all() or not held.any():
        return SpanJudge()
    rows = docs.sparkSession.createDataFrame(sample[~held][["x", "label"]], "x array<double>, label double")
    model = GBTClassifier(maxIter=12, maxDepth=5, stepSize=0.3, seed=1).fit(
        rows.select(array_to_vector("x").alias("features"), "label").coalesce(1))

    def plain(node):
        if node.getClass().getSimpleName() == "LeafNode":
            return float(node.prediction())
        split = node.split()
        return split.featureIndex(), float(split.threshold()), plain(node.leftChild()), plain(node.rightChild())

    judge = SpanJudge([plain(tree._call_java("rootNode")) for tree in model.trees], list(model.treeWeights))
    scored = sample[held].assign(score=[judge.score(x) for x in sample[held].x], kind=[int(x[0]) for x in sample[held].x])
    return SpanJudge(judge.trees, judge.weights, tuple(
        _threshold(scored[scored.kind == kind]) for kind in range(len(KINDS))))


def _threshold(scored: pd.DataFrame) -> float:
    """The lowest positive score from which on the examples are as precise as they must be."""
    ranked = scored.sort_values("score", ascending=False)
    precision = ranked.label.cumsum() / np.arange(1, len(ranked) + 1)
    last = ~ranked.score.duplicated(keep="last")
    good = ranked.score[last & (precision >= LEAST_PRECISION) & (ranked.score > 0)]
    return float(good.min()) if len(good) else float("inf")


def find_spans(text: str | None, judge: SpanJudge) -> tuple[list[Span], list[Span]]:
    """The spans of the fixed formats, and all spans with those that the trees add."""
    text = text or ""
    fixed = fixed_spans(text)
    scored, taken = [], Stretches()
    for start, _, end in fixed:
        taken.join(start, end)
    for start, kind, end in candidates(text) if judge.trees else ():
        if taken.are_free(start, end):
            row = features(text[start:end], kind, text[max(0, start - NEARBY):start], text[end:end + NEARBY])
            score = judge.score(row)
            if score >= judge.thresholds[kind]:
                scored.append((-score, start, kind, end))
    added: list[Span] = []
    for _, start, kind, end in sorted(scored):
        if taken.are_free(start, end):
            taken.join(start, end)
            added.append((start, kind, end))
    return fixed, sorted([*fixed, *added])


class Stretches:
    """Stretches of a text that are taken, in order and apart from each other."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def are_free(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return not before or self.ends[before - 1] <= start

    def join(self, start: int, end: int) -> None:
        first, last = bisect_right(self.ends, start), bisect_left(self.starts, end)
        if first < last:
            start, end = min(start, self.starts[first]), max(end, self.ends[last - 1])
        self.starts[first:last], self.ends[first:last] = [start], [end]


def span_text(spans: list[Span]) -> str:
    """Spans as kind:start:end in code points, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(text: Column, judge: SpanJudge) -> Column:
    """Counts of the fixed formats by kind, their spans and all spans, as a struct."""
    names = [*(f"n_{kind}" for kind in KINDS), "base_spans", "spans"]

    @F.pandas_udf(", ".join([*(f"n_{kind} bigint" for kind in KINDS), "base_spans string", "spans string"]))
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            fixed, spans = find_spans(text, judge)
            rows.append([*(sum(k == kind for _, k, _ in fixed) for kind in range(len(KINDS))), span_text(fixed), span_text(spans)])
        return pd.DataFrame(rows, columns=names)

    return find(text).alias("personal")


def redact(text: str | None, judge: SpanJudge) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans share the first one's."""
    parts, place = [], 0
    for start, kind, end in find_spans(text, judge)[1]:
        if start >= place:
            parts += [text[place:start], f"[{KINDS[kind].upper()}]"]
        place = max(place, end)
    return text if not parts else "".join([*parts, text[place:]])


def redacted(text: Column, judge: SpanJudge) -> Column:
    """A text column without personal data; null stays null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, judge) for t in texts], dtype=object)

    return clean(text)
