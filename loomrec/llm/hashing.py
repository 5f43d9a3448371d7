"""Rabin-Karp hashing of words and bytes in NumPy, for use inside Spark tasks.

A span of values v[i:j] hashes to ``sum(v[k] * BASE**(k - i)) mod 2**64``, finished by a bit mixer.
With prefix sums every span costs one subtraction and one multiplication, so all windows of all
texts of a chunk are hashed at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: spreads every input bit over all 64 output bits."""
    z = values.copy()
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _size(n: int) -> int:
    return max(1 << 16, 1 << int(n).bit_length())


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums of ``values[k] * BASE**k``, with a leading zero."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_size(len(values)), BASE)[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the spans [start, end) of the values behind ``sums``."""
    inverse = _powers(_size(len(sums) - 1), pow(BASE, -1, _WORD))
    return mix((sums[ends] - sums[starts]) * inverse[: len(sums)][starts])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """The hash of every window of ``size`` values; empty when there are fewer."""
    if len(values) < size:
        return np.zeros(0, dtype=np.uint64)
    return span_hashes(prefix_sums(values), slice(0, len(values) - size + 1), slice(size, None))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    if len(values) < size:
        return values[:0]
    out, width = values, 1
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out
