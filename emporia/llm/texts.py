"""Helpers shared by the text operators: tokenizer loading, slicing, memoised words.

Natural text repeats its words, so work that depends on one word at a time
(encoding, counting, scoring) is done once per distinct word and remembered in
the Python worker.  The memory is bounded: a full memo is emptied and refilled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

#: White space as the tokenizers' patterns see it (the Unicode White_Space property).
WHITE = "\t-\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: A word with the one space before it, or a run of white space.  These units never
#: straddle two pre-tokens of the byte-level pattern, so they encode independently.
UNIT = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
_CUT = re.compile(f"(?<=[^{WHITE}]) (?=[^{WHITE}])")

MEMO_ENTRIES = 600_000
LONG_WORD = 200
#: What Python needs for a word and its value beside their own characters.
ENTRY_BYTES = 180


def slices(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Cut a very long text before single spaces, so that no list of words grows with it."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class Memo:
    """Values per word (plain objects, not None or arrays), computed in batches and kept up to ``entries`` words.

    With ``size`` the values must have a length, and the memo is also emptied when it holds about that many bytes.
    """

    def __init__(self, compute: Callable[[list[str]], list], entries: int = MEMO_ENTRIES, size: int | None = None):
        self.compute, self.entries, self.known = compute, entries, {}
        self.size, self.held = size, 0

    def values(self, words: list[str]) -> list:
        known = self.known
        if len(known) > self.entries or self.size and self.held > self.size:
            known.clear()
            self.held = 0
        found = list(map(known.get, words))
        if None in found:
            missing = list({word for word, value in zip(words, found) if value is None})
            new = dict(zip(missing, self.compute(missing), strict=True))
            found = [new[word] if value is None else value for word, value in zip(words, found)]
            if self.size:
                self.held += sum(len(word) + len(value) + ENTRY_BYTES for word, value in new.items() if len(word) <= LONG_WORD)
            known.update(new if len(max(missing, key=len)) <= LONG_WORD else
                         {word: value for word, value in new.items() if len(word) <= LONG_WORD})
        return found


_KEPT: dict = {}


def per_worker(key, make: Callable):
    """What ``make`` builds for ``key``, kept for later tasks of the same Python worker until it needs another."""
    if key not in _KEPT:
        _KEPT.clear()  # a finished job's words would only take up memory
        _KEPT[key] = make()
    return _KEPT[key]


@lru_cache(maxsize=8)
def load_tokenizer(path: str):
    """The tokenizer stored at ``path`` without truncation or padding, one per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=8)
def special_pattern(path: str) -> re.Pattern | None:
    """Matches the special strings that the tokenizer recognises inside a text."""
    added = load_tokenizer(path).get_added_tokens_decoder().values()
    names = sorted((t.content for t in added), key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None


def segments(text: str, path: str) -> list[str]:
    """The text cut at special strings, which stay as segments of their own."""
    pattern = special_pattern(path)
    return [s for s in pattern.split(text) if s] if pattern else [text]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
