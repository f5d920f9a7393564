"""Word and byte hashes of whole Arrow batches of texts, computed with numpy.

A task receives Arrow batches and works on blocks of their texts: all bytes of a block lie in one
array, and one cumulative polynomial sum gives the 64-bit hash of any stretch of bytes. No Python
code runs for a single word, so the cost is a few array passes over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are taken together up to this size; a longer text is a block of its own."""

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
WHITE_SPACE = np.zeros(256, dtype=bool)
"""Space, tab, line feed and 0x0B to 0x0D end a word."""
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.ones(256, dtype=bool)
"""All ASCII characters but letters and digits end a word."""
PUNCTUATION[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = False


def _byte_values(lower: bool) -> np.ndarray:
    """A fixed random odd 64-bit value for each byte; with ``lower``, A-Z count as a-z."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)


@lru_cache(maxsize=2)
def _powers_upto(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to n - 1 of the hash base, or of its inverse, modulo 2**64."""
    size = BLOCK_BYTES + 1
    while size < n:
        size *= 2
    return _powers_upto(size, pow(_BASE, -1, 1 << 64) if inverse else _BASE)[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    values ^= values >> np.uint64(32)
    values *= _MIX
    values ^= values >> np.uint64(32)
    return values


@dataclass
class Block:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch with the bytes of their texts.

    The text of row i of the block is ``data[offsets[i]:offsets[i + 1]]``; null texts are empty.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first:last + 1]
        yield Block(first, data[own[0]:own[-1]], own - own[0])
        first = last


class ByteHashes:
    """Hashes of any stretches of the bytes of a block, equal for equal bytes."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.n = len(data)
        self.sums = np.zeros(self.n + 1, dtype=np.uint64)
        terms = (_FOLDED if lower else _EXACT)[data]
        terms *= powers(self.n)
        np.cumsum(terms, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * powers(self.n + 1, inverse=True)[starts]

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position at which so many are left."""
        count = max(0, self.n - width + 1)
        found = self.sums[width:width + count] - self.sums[:count]
        found *= powers(count, inverse=True)
        return found


@dataclass
class Words:
    """The words of a block in order: byte positions, row in the block and 64-bit hash."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    """Position of each row's first word among all words, and at the end their number."""


def words(block: Block, lower: bool = True, ends_word: np.ndarray = WHITE_SPACE) -> Words:
    """Words are runs of bytes for which ``ends_word`` is false; A-Z count as a-z if ``lower``."""
    n = len(block.data)
    inside = ~ends_word[block.data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[block.offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (cut[:-1] | ~before))
    ends = np.flatnonzero(inside & (cut[1:] | ~after)) + 1
    firsts = np.searchsorted(starts, block.offsets)
    rows = np.repeat(np.arange(block.rows), np.diff(firsts))
    return Words(starts, ends, rows, mixed(ByteHashes(block.data, lower).of(starts, ends)), firsts)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the rows they belong to.

    A row with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    n = len(found.hashes)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    counts = np.diff(found.firsts)
    weights = powers(size + 1)
    count = max(0, n - size + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        rolled += found.hashes[i:i + count] * weights[size - i]
    whole = found.rows[:count] == found.rows[size - 1:size - 1 + count]
    rolled, rows = rolled[whole], found.rows[:count][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for i in range(size - 1):
            has = counts[short] > i
            extra[has] += found.hashes[found.firsts[short[has]] + i] * weights[size - i]
        extra += counts[short].astype(np.uint64)
        rolled, rows = np.concatenate([rolled, extra]), np.concatenate([rows, short])
        order = np.argsort(rows, kind="stable")
        rolled, rows = rolled[order], rows[order]
    return mixed(rolled), rows
