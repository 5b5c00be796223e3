"""Exact byte-pair encoding by backtracking, and decoding from an offset table.

Merging pairs one after another costs more the longer a word is.  Here an
Aho-Corasick automaton finds the longest vocabulary token at every position, and
a word is covered left to right with the longest token that may follow the last
one.  Two tokens may be neighbours when undoing their merges never uncovers a
pair that would have merged across their border earlier; the answer is kept in a
table of pairs.  A position from which no cover exists is never tried again, so
the work stays linear in the word.  The result equals the merges' own result.

A null text is empty.  Special strings in a text become their own tokens.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from emporia.llm.texts import UNIT, Memo, load_tokenizer, per_worker, segments, slices

WORD_END = "</w>"
#: Added to the code of a word's last character, so that it is a symbol of its own.
_FINAL = 0x1000
#: Bytes of encoded words that a worker remembers.
MEMO_BYTES = 64 << 20


def _symbols(token: str) -> str:
    """A vocabulary entry with its end-of-word mark folded into the last character."""
    if token.endswith(WORD_END) and len(token) > len(WORD_END):
        return token[:-len(WORD_END) - 1] + chr(ord(token[-len(WORD_END) - 1]) + _FINAL)
    return token


class BacktrackingBpe:
    """Encodes one pre-token at a time with a vocabulary and its ranked merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = {_symbols(token): i for token, i in vocab.items()}
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[int, str, str]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = (_symbols(left) if right else left, _symbols(right))
            self.rank.setdefault(pair, rank)
            self.parts.setdefault(pair[0] + pair[1], (rank, *pair))
        self.may_follow: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            if len(token) == 1 or token in self.parts and self._whole(token):
                self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.shorter = {token: next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.automaton),
                                    None) for token in self.automaton.keys()}

    def _whole(self, token: str) -> bool:
        """Whether the merges really build this entry from its own symbols."""
        rank, left, right = self.parts[token]
        return self._separate_before(left, right, rank)

    def _separate_before(self, left: str, right: str, until: int) -> bool:
        """Whether no pair across the border merges before rank ``until``.

        ``lefts`` are the symbols that stood left of the border over time, each with
        the rank at which it was merged away; ``rights`` likewise.  A pair merges if
        both stand there at its turn.  Equal ranks merge from left to right.
        """
        lefts, gone = [], until
        while True:
            lefts.append((left, gone))
            if left not in self.parts:
                break
            gone, _, left = self.parts[left]
        rights, gone = [], until
        while True:
            rights.append((right, gone))
            if right not in self.parts:
                break
            gone, right, _ = self.parts[right]
        born = lambda token: self.parts[token][0] if token in self.parts else -1
        for a, a_gone in lefts:
            for b, b_gone in rights:
                rank = self.rank.get((a, b))
                if rank is None or rank < max(born(a), born(b)):
                    continue
                if rank < a_gone and (rank < b_gone or rank == b_gone != until):
                    return False
        return True

    def compatible(self, left: str, right: str) -> bool:
        pair = (left, right)
        known = self.may_follow.get(pair)
        if known is None:
            known = self.may_follow[pair] = self._separate_before(left, right, len(self.rank))
        return known

    def encode(self, word: str) -> list[int]:
        """Ids of one pre-token; its last character carries the end-of-word mark."""
        if len(self.may_follow) > 200_000:
            self.may_follow.clear()
        word = word[:-1] + chr(ord(word[-1]) + _FINAL)
        if word in self.automaton:
            return [self.ids[word]]
        size, known, shorter = len(word), self.may_follow, self.shorter
        longest: list[str | None] = [None] * size
        for end, token in self.automaton.iter(word):
            longest[end + 1 - len(token)] = token
        cover: list[str] = []
        place, dead, last, token = 0, set(), None, longest[0]
        while place < size:
            while token:
                end = place + len(token)
                if end not in dead:
                    if not last:
                        break
                    fits = known.get((last, token))
                    if self.compatible(last, token) if fits is None else fits:
                        break
                token = shorter[token]
            if token:
                cover.append(token)
                place, last = end, token
                token = longest[place] if place < size else None
            else:
                dead.add(place)
                token = cover.pop()
                place -= len(token)
                last, token = cover[-1] if cover else None, shorter[token]
        return [self.ids[t] for t in cover]


@lru_cache(maxsize=4)
def load_bpe(path: str) -> BacktrackingBpe:
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
    return BacktrackingBpe(model["vocab"], merges)


class TextCodec:
    """Whole texts to ids and back, with the normaliser and pre-tokeniser stored beside the vocabulary."""

    def __init__(self, path: str):
        self.path, self.tokenizer, self.bpe = path, load_tokenizer(path), load_bpe(path)
        self.specials = {t.content: np.array([i], "<u4").tobytes()
                         for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.units = Memo(self._encoded, size=MEMO_BYTES)
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        names = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            names[i] = token.encode() + b" "
        self.bytes = np.frombuffer(b"".join(names), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(n) for n in names])])

    def _encoded(self, units: list[str]) -> list[bytes]:
        """The ids of each unit: a word that may follow a space, or white space."""
        words = [unit[1:] if unit[0] == " " else unit for unit in units]
        others = [w for w in words if not (w.isascii() and w.isalpha()) and w and not w.isspace()]
        split = dict(zip(others, self._pre_tokens(others), strict=True))
        return [np.array([i for part in split.get(w) or ([w.lower()] if w.isalpha() else []) for i in self.bpe.encode(part)],
                         "<u4").tobytes() for w in words]

    def _pre_tokens(self, words: list[str]) -> list[list[str]]:
        """The normalised pre-tokens of each word; one call for all, which are cut apart at the spaces."""
        normalize, cut = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        normal = normalize(" ".join(words))
        ends = np.cumsum([len(part) + 1 for part in normal.split(" ")])
        if len(ends) != len(words):  # a word holds what the normaliser takes for a space
            return [[part for part, _ in cut(normalize(word))] for word in words]
        found = [[] for _ in words]
        pieces = cut(normal)
        for owner, (part, _) in zip(np.searchsorted(ends, [begin for _, (begin, _) in pieces], "right"), pieces):
            found[owner].append(part)
        return found

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join(self.specials.get(segment) or b"".join(
            b"".join(self.units.values(UNIT.findall(part))) for part in slices(segment))
            for segment in segments(text, self.path))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' own strings joined by single spaces, in UTF-8, as this vocabulary has no decoder."""
        return b"".join(self._decoded(np.frombuffer(ids, "<u4")))[:-1]

    def _decoded(self, ids: np.ndarray, step: int = 1 << 18) -> Iterator[bytes]:
        for k in range(0, len(ids), step):
            part = ids[k:k + step]
            starts, sizes = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            ends = np.cumsum(sizes)
            yield self.bytes[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


def codec(path: str) -> TextCodec:
    return per_worker(("codec", path), lambda: TextCodec(path))


def encoded(text: Column, tokenizer_path: str) -> Column:
    """The ids of a text column as an array.

    They go to Arrow as one run of numbers; as Python objects they would take many times the room.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        to = codec(tokenizer_path)
        found = [to.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(part) // 4 for part in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return ids(text)


def decoded(ids: Column, tokenizer_path: str) -> Column:
    """The text that an array of ids stands for; null for a null array."""
    @F.pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        to = codec(tokenizer_path)
        return pd.Series([None if a is None else to.decode(np.asarray(a, "<u4").tobytes()).decode() for a in arrays],
                         dtype=object)

    return text(ids)


def round_trip(text: Column, tokenizer_path: str) -> Column:
    """Encode and decode in one pass: number of ids, and SHA-256 of the ids and of the decoded text."""
    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        to, rows = codec(tokenizer_path), []
        for value in texts:
            ids = to.encode(value or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(to.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text).alias("digests")
