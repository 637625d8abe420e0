"""Hashed word shingles and MinHash minima of texts, vectorised over a batch.

Words are runs of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased.  Five consecutive words make a shingle; a text of one to
four words is a single shingle.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
BATCH_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(1 << log_size, np.uint64)
    up, down = ones * _BASE, ones * _INVERSE
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _batch_sets(texts: list[bytes]) -> list[np.ndarray]:
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    gap = _SPACE[joined]
    edges = np.flatnonzero(np.diff(gap.astype(np.int8), prepend=1))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _powers(int(len(joined)).bit_length())
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[joined]] * up[: len(joined)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    rolled = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        rolled += words[k : k + len(rolled)] * np.uint64(2 * k + 3) + (words[k : k + len(rolled)] >> np.uint64(7 * k + 1))
    rolled = mix(rolled)
    out = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        n = high - low
        if n >= WORDS:
            out.append(np.unique(rolled[low : high - WORDS + 1]))
        elif n:
            whole = np.uint64(n)
            for word in words[low:high]:
                whole = mix(np.array([whole], np.uint64) * _BASE + word)[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; empty for null or wordless texts."""
    out: list[np.ndarray] = []
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1]) + 1
        if size >= BATCH_BYTES:
            out += _batch_sets(group)
            group, size = [], 0
    return out + (_batch_sets(group) if group else [])


@lru_cache(maxsize=4)
def _hash_family(count: int) -> tuple[np.ndarray, np.ndarray]:
    drawn = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * _BASE) >> np.uint64(32)
    drawn = drawn.astype(np.uint32)
    return (drawn[:count] | np.uint32(1))[:, None], drawn[count:][:, None]


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` minima of a non-empty set under universal hashes ``a * x + b mod 2**32``."""
    factor, offset = _hash_family(count)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 2048):
        np.minimum(least, (values[i : i + 2048] * factor + offset).min(axis=1), out=least)
    return least
