"""Words, lines and their hashes for many texts at once, with whole-array numpy operations.

An Arrow column of texts is one byte buffer; words are found and hashed there without making a
Python object per word. Texts are taken in blocks of about a megabyte, so memory stays flat
whatever the batch or text size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_random = np.random.default_rng(20_240_229)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = _random.integers(1, 1 << 63, 256, dtype=U64) * U64(2) + U64(1)
#: The same codes with A-Z standing for a-z.
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[65:91] = _CODES[97:123]

#: Bytes of white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LINE_END = np.zeros(256, bool)
LINE_END[0x0A] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``n``; grown by doubling and kept."""
    have = _powers.get(base)
    if have is None:
        have = np.ones(1, U64)
    while len(have) < n:
        have = np.concatenate([have, have * U64(pow(base, len(have), 1 << 64))])
    _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@dataclass
class Runs:
    """Maximal runs of non-separator bytes: where each begins and ends, its hash, and the index
    of every text's first run (one more entry than texts)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


@dataclass
class Block:
    """Texts ``at`` .. ``at + len(bounds) - 2`` of a column as one byte array."""

    at: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, separator: np.ndarray = WHITE, fold_case: bool = False) -> Runs:
        """Words (by default) or lines of every text. A run never crosses two texts."""
        codes = _FOLDED_CODES if fold_case else _CODES
        parts = [_piece(self.data[a:b], a, self.bounds, separator, codes)
                 for a, b in _cuts(self.data, self.bounds, separator)]
        start, end, hashes = (np.concatenate(x) for x in zip(*parts)) if parts else (
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, U64))
        return Runs(start, end, hashes, np.searchsorted(start, self.bounds))

    def count(self, table: np.ndarray) -> np.ndarray:
        """Bytes of every text for which the 256-entry ``table`` is true."""
        total = np.zeros(len(self), np.int64)
        for a in range(0, len(self.data), PIECE):
            at = np.flatnonzero(table[self.data[a:a + PIECE]]) + a
            total += np.diff(np.searchsorted(at, self.bounds))
        return total


PIECE = 1 << 20


def _cuts(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pieces of about ``PIECE`` bytes that end at a separator or at the end of a text."""
    a, n = 0, len(data)
    while a < n:
        b = min(n, a + PIECE)
        if b < n:
            stop = int(bounds[np.searchsorted(bounds, b)])
            while b < stop:
                near = np.flatnonzero(separator[data[b:min(stop, b + 4096)]])
                if len(near):
                    b += int(near[0])
                    break
                b = min(stop, b + 4096)
        yield a, b
        a = b


def _piece(b: np.ndarray, at: int, bounds: np.ndarray, separator: np.ndarray,
           codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    solid = ~separator[b]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    edge = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, at + len(b))] - at
    opens[edge] = solid[edge]
    edge = edge[edge > 0] - 1
    closes[edge] = solid[edge]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    # Polynomial hash from prefix sums: the sum over a run, moved back to position 0.
    sums = np.zeros(len(b) + 1, U64)
    np.cumsum(codes[b] * _power_table(_BASE, len(b)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(b))[start])
    return start + at, end + at, hashes


def blocks(texts: pa.Array, size: int = PIECE) -> Iterator[Block]:
    """The column in blocks of about ``size`` bytes (a longer text has a block of its own); a null
    text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
        b = min(b, len(texts), a + 20_000)
        yield Block(a, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        a = b


@dataclass
class Sets:
    """Sorted distinct 64-bit values of each text; text ``i`` has ``values[bounds[i]:bounds[i+1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


_WINDOW_CODES = _random.integers(1, 1 << 63, 64, dtype=U64) * U64(2) + U64(1)


def windows(words: Runs, width: int, short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``width`` words within a text, and the bounds by text.

    With ``short``, a text of fewer words has one window over all of them; else it has none.
    """
    n = len(words.hash)
    per_text = np.diff(words.first)
    stop = np.repeat(words.first[1:], per_text)
    at = np.arange(n)
    valid = at + width <= stop
    if short:
        valid |= at == np.repeat(words.first[:-1], per_text)
    total = np.zeros(n, U64)
    for j in range(width):
        part = words.hash[j:] * _WINDOW_CODES[j]
        inside = at[:n - j] + j < stop[:n - j] if short else slice(None)
        if short:
            part[~inside] = 0
        total[:n - j] += part
    first = np.flatnonzero(valid)
    return mix(total[first]), first, np.searchsorted(first, words.first)


def shingle_sets(block: Block, width: int) -> Sets:
    """Each text's set of ``width``-word shingles, A-Z as a-z; a shorter text is one shingle."""
    values, _, bounds = windows(block.runs(fold_case=True), width, short=True)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    kept = np.zeros(len(values) + 1, np.int64)
    np.cumsum(fresh, out=kept[1:])
    return Sets(values[fresh], kept[bounds])
