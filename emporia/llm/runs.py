"""Periodic runs of words: menus, templates and loops that repeat many times in a row.

A run is a stretch of words with smallest period q (words q apart are equal) that no
neighbouring word extends.  It counts when it is at least ``EXPONENT`` periods and
``LEAST_WORDS`` words long.

Every such run of period q holds a multiple i of 2q from which words i to i + q equal the
ones q further on.  So only these places are tried, which are few for long periods.  How
far two places agree, forwards and backwards, is asked of a grammar made by recompression:
equal neighbours become one symbol, then pairs of different symbols do, and so on by turns.
Equal texts get equal symbols but for their borders, so that two places are compared
symbol by symbol on few levels instead of word by word.

Words are separated by ASCII white space.  Many texts are searched at once, each between
marks of its own.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

EXPONENT, LEAST_WORDS = 4, 6
#: Words searched at once; a longer text is searched alone.
BATCH_WORDS = 400_000
RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, n_words bigint, collapsed string"


class Grammar:
    """A sequence of numbers under alternating block and pair compression.

    ``names[k]`` are the symbols of level k.  ``up[k]`` leads from a symbol to the one on the
    next level that holds it, ``down[k]`` from there to its first symbol; ``blocks[k]`` tells
    whether equal neighbours were joined or pairs.
    """

    def __init__(self, names: list[np.ndarray], up: list[np.ndarray], down: list[np.ndarray], blocks: list[bool]):
        self.names, self.up, self.down, self.blocks = names, up, down, blocks

    @classmethod
    def build(cls, symbols: np.ndarray, smallest: int = 8) -> Grammar:
        """Compress until ``smallest`` symbols are left, or pairs become rare."""
        chance = np.random.default_rng(len(symbols))
        names, up, down, blocks = [symbols], [], [], []

        def joined(first: np.ndarray, content: np.ndarray, is_block: bool) -> None:
            down.append(np.append(np.flatnonzero(first), len(first)))
            up.append(np.cumsum(first) - 1)
            names.append(pd.factorize(content)[0])
            blocks.append(is_block)

        while len(names[-1]) > smallest and len(names) < 100:
            last = names[-1]
            first = np.append(True, last[1:] != last[:-1])
            if not first.all():
                starts = np.flatnonzero(first)
                sizes = np.diff(np.append(starts, len(last)))
                joined(first, last[starts].astype(np.int64) * (sizes.max() + 1) + sizes, True)
                last = names[-1]
            left = chance.random(int(last.max()) + 1) < 0.5
            second = np.append(False, left[last[:-1]] & ~left[last[1:]])
            partner = np.append(np.where(second[1:], last[1:].astype(np.int64) + 1, 0), 0)
            joined(~second, (last.astype(np.int64) * (int(last.max()) + 2) + partner)[~second], False)
        return cls(names, up, down, blocks)

    def mirrored(self) -> Grammar:
        """The same grammar read from the end."""
        sizes = [len(n) for n in self.names]
        return Grammar([n[::-1] for n in self.names], [size - 1 - u[::-1] for u, size in zip(self.up, sizes[1:])],
                       [size - d[::-1] for d, size in zip(self.down, sizes)], self.blocks)

    def agreement(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols from places ``one`` on equal those from ``other`` on.

        Two different places must meet a difference before the end of the sequence.
        """
        a, b, top = one.copy(), other.copy(), len(self.names) - 1
        differ_at, going = np.full(len(a), top), np.arange(len(a))
        for level in range(top):
            x, y = a[going], b[going]
            same = self.names[level][x] == self.names[level][y]
            differ_at[going[~same]] = level
            going, x, y = going[same], x[same], y[same]
            if not len(going):
                break
            up, down = self.up[level], self.down[level]
            above_x, above_y = up[x], up[y]
            begin = (x == down[above_x]) & (y == down[above_y])
            if self.blocks[level]:
                left_x, left_y = down[above_x + 1] - x, down[above_y + 1] - y
                even = left_x == left_y
                step = np.where(begin & even, 0, np.minimum(left_x, left_y))
            else:
                even, step = np.ones(len(x), bool), ~begin
            x, y = x + step, y + step
            a[going[~even]], b[going[~even]] = x[~even], y[~even]
            differ_at[going[~even]] = level
            going = going[even]
            a[going], b[going] = up[x[even]], up[y[even]]
        for level in range(top, -1, -1):
            moving = np.flatnonzero(differ_at > level) if level < top else np.flatnonzero(differ_at == top)
            if level < top:
                a[moving], b[moving] = self.down[level][a[moving]], self.down[level][b[moving]]
            names = self.names[level]
            while len(moving := moving[names[a[moving]] == names[b[moving]]]):
                step = 1
                if level < top and self.blocks[level]:
                    up, down = self.up[level], self.down[level]
                    step = np.minimum(down[up[a[moving]] + 1] - a[moving], down[up[b[moving]] + 1] - b[moving])
                a[moving] += step
                b[moving] += step
        return a - one


def _ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 3: owners 0 0 1 1 1 and numbers 0 1 0 1 2."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _candidates(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places i and periods q where the next words equal those q further on, sorted by q and i."""
    places, periods, low = [], [], 1
    longest = int(sizes.max(initial=0)) // EXPONENT
    while low <= longest:
        counts = np.clip(sizes // EXPONENT - low + 1, 0, low)
        text, period = _ranges(counts)
        period += low
        owner, number = _ranges(sizes[text] // (2 * period))
        q = period[owner]
        i = starts[text[owner]] + 2 * q * number
        for ahead in range(min(low, 4)):
            same = symbols[i + ahead] == symbols[i + ahead + q]
            i, q = i[same], q[same]
        places.append(i)
        periods.append(q)
        low *= 2
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    i, q = np.concatenate(places), np.concatenate(periods)
    order = np.lexsort((i, q))
    return i[order], q[order]


def find_runs(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) in texts at ``starts``, sorted; a mark of its own precedes and follows each text."""
    i, q = _candidates(symbols, starts, sizes)
    if not len(i):
        return np.empty((0, 3), np.int64)
    grammar = Grammar.build(symbols, 4 * len(starts) + 8)
    mirror, last = grammar.mirrored(), len(symbols) - 1
    found, rounds = [], 0
    while len(i):
        # Places in a row on one grid mostly lie in one run, so the first one stands for them.
        head = np.append(True, (q[1:] != q[:-1]) | (i[1:] - i[:-1] != 2 * q[1:])) if rounds < 8 else np.ones(len(i), bool)
        at, period = i[head], q[head]
        end = at + period + grammar.agreement(at, at + period)
        start = at - mirror.agreement(last - (at - 1), last - (at + period - 1))
        long = end - start >= np.maximum(EXPONENT * period, LEAST_WORDS)
        found.append(np.column_stack([start, end, period])[long])
        covered = i + 2 * q <= end[np.cumsum(head) - 1]
        keep = ~head & ~covered
        i, q, rounds = i[keep], q[keep], rounds + 1
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run is also found at multiples of its period; the smallest comes first.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))] if len(runs) else runs


def _batches(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    held, total = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if held and total + len(words) > BATCH_WORDS:
            yield held
            held, total = [], 0
        held.append(words)
        total += len(words)
    if held:
        yield held


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], int, bytes]]:
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    numbers: dict[bytes, int] = {}
    symbols = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    for words, start in zip(texts, starts.tolist()):
        symbols[start:start + len(words)] = [numbers.setdefault(w, len(numbers)) for w in words]
    marks = np.append(starts - 1, len(symbols) - 1)
    symbols[marks] = len(numbers) + np.arange(len(marks))
    runs = find_runs(symbols, starts, sizes)
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for number, (words, start) in enumerate(zip(texts, starts.tolist())):
        mine = runs[cuts[number]:cuts[number + 1]] - [start, start, 0]
        kept = words
        if len(mine):
            keep = np.ones(len(words), bool)
            for begin, end, period in mine.tolist():
                keep[begin + period:end] = False
            kept = [words[k] for k in np.flatnonzero(keep)]
        yield ([{"start": s, "length": e - s, "period": p} for s, e, p in sorted(mine.tolist(), key=lambda r: (r[0], r[2]))],
               len(words), b" ".join(kept))


def periodic_runs(text: Column) -> Column:
    """All runs of each text, its number of words, and its words without the repeats.

    Of every run only the first period is kept in ``collapsed``, whose words are joined by single spaces.
    """
    @F.pandas_udf(RUNS)
    def runs(texts: pd.Series) -> pd.DataFrame:
        rows = [(found, count, kept.decode()) for batch in _batches(texts) for found, count, kept in _searched(batch)]
        return pd.DataFrame(rows, columns=["runs", "n_words", "collapsed"])

    return runs(text)


def strongest(runs: Column) -> Column:
    """The run that repeats most often, by its exact length / period; the first of equal ones.  Null without runs."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
