"""Sets of hashed five-word shingles, computed for many texts at once.

A word's hash comes from running sums over the bytes of a whole batch, so cutting
and hashing words is a handful of array operations and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

WORDS = 5
#: Bytes of text hashed at once; one longer text is hashed by itself.
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: One odd factor for each word of a shingle.
FACTORS = [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values() -> np.ndarray:
    """A value for each byte; A-Z have those of a-z."""
    values = _mixed(np.arange(1, 257, dtype="uint64") * np.uint64(BASE))
    values[65:91] = values[97:123]
    return values


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, "uint64")
    powers[:1] = 1
    return np.cumprod(powers, dtype="uint64")


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words, 1 to 5, along the last axis of their hashes."""
    size = max(0, words.shape[-1] - n + 1)
    shingles = np.zeros((*words.shape[:-1], size), "uint64")
    for i, factor in enumerate(FACTORS[:n]):
        shingles += words[..., i : i + size] * np.uint64(factor)
    return _mixed(shingles)


class HashedWords(NamedTuple):
    """Words of several texts: their hashes, the bytes that hold them in ``data``, and each text's first word and byte."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray


class WordHasher:
    """Cuts texts into words at the bytes of ``gaps`` and hashes them; letters A-Z count as lower case."""

    def __init__(self, gaps: Iterable[int]) -> None:
        self.values = _byte_values()
        self.gap = np.isin(np.arange(256), list(gaps))
        self.up, self.down = _powers(BASE, 0), _powers(INVERSE, 0)

    def chunks(self, texts: Iterable[str | None]) -> Iterator[HashedWords]:
        """The words of all texts in order, about ``CHUNK_BYTES`` at once; a missing text is an empty one."""
        held: list[bytes] = []
        size = 0
        for text in texts:
            data = (text or "").encode()
            if held and size + len(data) > CHUNK_BYTES:
                yield self._hashed(held)
                held, size = [], 0
            held.append(data)
            size += len(data) + 1
        if held:
            yield self._hashed(held)

    def _hashed(self, texts: list[bytes]) -> HashedWords:
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", "u1")
        if len(self.up) < len(data):
            self.up, self.down = _powers(BASE, len(data)), _powers(INVERSE, len(data))
        gap = self.gap[data]
        starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
        sums = np.cumsum(self.values[data] * self.up[: len(data)], dtype="uint64")
        offsets = np.cumsum([0, *[len(t) + 1 for t in texts]])
        return HashedWords(_mixed((sums[ends] - sums[starts]) * self.down[starts]), starts, ends, data, np.searchsorted(starts, offsets), offsets)


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes.

    Letters A-Z count as lower case and words end at ASCII white space. A text of
    one to four words has one shingle, the whole sequence; without words it has none.
    """

    def __init__(self) -> None:
        self.hasher = WordHasher([9, 10, 11, 12, 13, 32])

    def sets(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """One array for each text, in order; a missing text is an empty one."""
        for chunk in self.hasher.chunks(texts):
            yield from self._sets(chunk.hashes, chunk.edges)

    def _sets(self, words: np.ndarray, edges: np.ndarray) -> Iterator[np.ndarray]:
        shingles = shingle_hashes(words, WORDS)
        for first, last in zip(edges[:-1], edges[1:]):
            n = last - first
            if n >= WORDS:
                yield np.unique(shingles[first : last - WORDS + 1])
            elif n:
                short = np.uint64(n) + (words[first:last] * np.array(FACTORS[:n], "uint64")).sum(dtype="uint64")
                yield _mixed(np.array([short], "uint64"))
            else:
                yield np.zeros(0, "uint64")
