"""Binary-fuse filters: static approximate sets of 64-bit keys, about 9 bits for each key.

A key's fingerprint is the exclusive-or of three slots that lie in neighbouring segments. Every
key of the set is found again; a key outside it passes with a probability of 1 in 256.
"""

from __future__ import annotations

import math

import numpy as np

from flatbed.llm.textblocks import U64, mix


def _layout(n: int) -> tuple[int, int]:
    """Segment length (a power of two) and number of segments for ``n`` keys."""
    segment = 1 << min(18, max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 4)))
    return segment, max(1, math.ceil(n * factor / segment) - 2) + 2


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's three slots and its one-byte fingerprint."""
    h = mix(keys + U64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    start = ((h >> U64(32)) * U64(segments - 2) >> U64(32)).astype(np.int64)
    at = np.stack([(start + j) * segment + ((h >> U64(18 * j)) & U64(segment - 1)).astype(np.int64) for j in range(3)])
    return at, (mix(h) & U64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of distinct 64-bit ``keys``: seed, segment length, segment count, then the slots."""
    segment, segments = _layout(len(keys))
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += max(1, segments // 10)
        at, prints = _slots(keys, seed, segment, segments)
        order = _peel(at, segment * segments)
        if order is not None:
            break
    else:
        raise ValueError("no filter found: the keys are not distinct")
    slots = np.zeros(segment * segments, np.uint8)
    for key, own in reversed(order):
        three = at[:, key]
        slots[own] = prints[key] ^ slots[three[0]] ^ slots[three[1]] ^ slots[three[2]] ^ slots[own]
    return np.array([seed, segment, segments], np.int64).tobytes() + slots.tobytes()


def _peel(at: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slot that only this key uses), or None if some keys can't be told apart."""
    count = np.bincount(at.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)
    for row in at:
        np.bitwise_xor.at(owner, row, np.arange(at.shape[1]))
    rounds, left = [], at.shape[1]
    single = np.flatnonzero(count == 1)
    while len(single):
        keys, first = np.unique(owner[single], return_index=True)
        rounds.append((keys, single[first]))
        left -= len(keys)
        touched = at[:, keys]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(owner, touched.ravel(), np.tile(keys, 3))
        near = np.unique(touched)
        single = near[count[near] == 1]
    return None if left else rounds


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the filter's set."""
    seed, segment, segments = np.frombuffer(filter_bytes, np.int64, 3).tolist()
    slots = np.frombuffer(filter_bytes, np.uint8, offset=24)
    at, prints = _slots(keys, seed, segment, segments)
    return slots[at[0]] ^ slots[at[1]] ^ slots[at[2]] == prints
