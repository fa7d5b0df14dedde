"""Find and hash the words of many documents at once.

Works on the bytes of an Arrow column, so a batch costs a few array passes
instead of a Python step per word. Words are runs of ASCII letters, digits and
anything outside ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18  # bytes of text looked at together; a longer document is taken alone
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
ODD = 0x9E3779B97F4A7C15  # any odd factor has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, size), [[ODD], [pow(ODD, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """ODD ** i and its inverse, for i below ``size``."""
    return _powers(max(BLOCK, 1 << int(size).bit_length()))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all of its bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


@dataclass
class Text:
    """Some documents' bytes, one after another; document i is data[offsets[i]:offsets[i + 1]]."""

    first: int  # number of the first document in its batch
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    doc: np.ndarray  # document of each word, counted within the block
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    low: np.ndarray  # the block's bytes, lower-cased
    sums: np.ndarray  # running sums behind the hashes

    def prefix(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes."""
        end = np.minimum(self.start + size, self.end)
        return mixed((self.sums[end] - self.sums[self.start]) * powers(len(self.low) + 1)[1][self.start])


def blocks(column: pa.Array, size: int = BLOCK) -> Iterator[Text]:
    """A binary column without nulls in blocks of whole documents."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield Text(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def find_words(text: Text) -> Words:
    low = LOWER[text.data]
    inside = IN_WORD[low]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = text.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(low))]  # words don't run on into the next document
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = powers(len(low) + 1)
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * up[: len(low)], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * down[start])
    return Words(np.searchsorted(text.offsets, start, side="right") - 1, start, end, hashes, low, sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row within one document, and the number of the first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = np.full(n, size, np.uint64)
    for k in range(size):
        h = mixed(h * np.uint64(ODD) + words.hash[k : k + n])
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])
    return h[at], at
