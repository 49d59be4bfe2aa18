"""Hashes of words and of runs of five words, for many texts at once.

A word is a run of letters A-Z (in either case), digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE = 5
BATCH_BYTES = 1 << 20
_CODE = np.array([0 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c + 32 * (65 <= c <= 90)
                  for c in range(256)], np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.cumprod(np.full(SHINGLE, _BASE))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers so that all bits of the result depend on all bits given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of the text that it stands in."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    code = _CODE[data]
    inside = np.concatenate([[False], code > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(sizes.max(), _BASE))
    words = mixed(np.add.reduceat(code[code > 0] * powers[place], first))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return words, np.searchsorted(ends, starts, side="right")


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of five words, and its text. A shorter text has one run, of all its words."""
    words, owner = word_hashes(texts)
    hashes = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        same = owner[k:] == owner[:len(owner) - k]
        hashes[:len(same)] += np.where(same, words[k:] * _FACTORS[k], np.uint64(0))
    whole = np.zeros(len(words), bool)
    whole[:len(same)] = same
    whole |= np.concatenate([[True], owner[1:] != owner[:-1]])[:len(words)]
    return mixed(hashes[whole]), owner[whole]


def batches(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as bytes, about ``BATCH_BYTES`` at a time, each time with the first one's number."""
    first, size, batch = 0, 0, []
    for text in texts:
        batch.append(text.encode())
        size += len(batch[-1])
        if size >= BATCH_BYTES:
            yield first, batch
            first, size, batch = first + len(batch), 0, []
    if batch:
        yield first, batch
