"""Word n-grams of a text as sorted, distinct 64-bit hashes."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

_NOT_WORD = re.compile(r"[\W_]+")
_NOT_WORD_IN_LINE = re.compile(r"[^\w\n]+|_+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that are hashed at once, unless a single word is longer.
BLOCK = 1 << 16


@lru_cache(maxsize=1)
def _powers(length: int) -> list[np.ndarray]:
    """The powers of the hash base and of its inverse modulo 2^64."""
    return [np.cumprod(np.append(np.uint64(1), np.full(length, b, np.uint64)), dtype=np.uint64) for b in (_BASE, _INVERSE)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str, by_line: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the text, and ``by_line`` the number of line ends before it.

    Words are runs of letters and digits in lower case.
    """
    plain = (_NOT_WORD_IN_LINE if by_line else _NOT_WORD).sub(" ", f"{text.lower()} ")
    data = np.frombuffer(plain.encode("utf-8", "replace"), np.uint8)
    gaps = np.flatnonzero((data == 32) | (data == 10))
    starts = np.append(0, gaps[:-1] + 1)
    lines = np.cumsum(data[gaps] == 10) - (data[gaps] == 10)
    held = gaps > starts
    starts, ends, lines = starts[held], gaps[held], lines[held]
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        part = data[starts[at] : ends[upto - 1]].astype(np.uint64) + np.uint64(1)
        power, inverse = _powers(BLOCK) if len(part) <= BLOCK else _powers.__wrapped__(len(part))
        sums = np.append(np.uint64(0), np.cumsum(part * power[: len(part)], dtype=np.uint64))
        first, last = starts[at:upto] - starts[at], ends[at:upto] - starts[at]
        hashes[at:upto] = mixed((sums[last] - sums[first]) * inverse[first])
        at = upto
    return hashes, lines


def runs(words: np.ndarray, length: int = 5) -> np.ndarray:
    """Hashes of the distinct runs of ``length`` words, ascending, from the hashes of a text's words in order."""
    if not len(words):
        return words
    length = min(length, len(words))
    found = words[: len(words) - length + 1]
    for step in range(1, length):
        found = found * np.uint64(_BASE) + words[step : len(words) - length + 1 + step]
    found = np.sort(mixed(found))
    return found[np.append(True, found[1:] != found[:-1])]


def shingle_hashes(text: str | None, words: int = 5) -> np.ndarray:
    """Hashes of the text's distinct runs of ``words`` words, ascending.

    A text with fewer words counts as one run of all its words; one without
    words has none.
    """
    return runs(word_hashes(text or "")[0], words)
