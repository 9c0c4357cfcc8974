"""Words of texts as 64-bit hashes, computed for a block of texts at once with numpy.

A word is a run of bytes that are not separators. Texts are handled in blocks of about a megabyte, so that memory stays
bounded however many texts an Arrow batch holds; only a single longer text makes a longer block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WORD_SQL = r"[^\x20\x09-\x0D]+"  # the same words, as a pattern for Spark's regular expressions

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Word hashes of a block of texts; text k has the words bounds[k] to bounds[k + 1], found at bytes starts to ends."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is several times faster here than the hashing of np.unique."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
                        for b in (_BASE, _INVERSE))
    return _powers


def hash_words(texts: list[bytes], fold_case: bool = False) -> Words:
    """Words of each text; fold_case lower-cases A to Z first."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if fold_case:
        data = _FOLD[data]
    apart = np.concatenate([[True], _SPACE[data]])
    edges = np.flatnonzero(apart[1:] != apart[:-1])
    starts, ends = edges[0::2], edges[1::2]
    power, inverse = _power_tables(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)])])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    firsts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return Words(hashes, np.searchsorted(starts, firsts), starts, ends, data)


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of n words inside one text, and the index of each run's first word."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _BASE + words.hashes[k:k + count]
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))[:count]
    first = np.flatnonzero(np.arange(count) + n <= last)
    return mix(total[first]), first


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null gives no bytes."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into blocks of about BLOCK_BYTES, each with the position of its first text."""
    first, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text) > BLOCK_BYTES:
            yield first, texts[first:k]
            first, held = k, 0
        held += len(text)
    if first < len(texts):
        yield first, texts[first:]
