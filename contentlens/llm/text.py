"""Vectorised hashing of the words of a text, shared by the shingle operators."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# One fixed 64-bit value for each byte, so that a word's hash mixes all of its bits.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240331)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse (both modulo 2**64), grown as texts need them."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        up, down = np.full(size, _BASE), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        _powers = (np.cumprod(up), np.cumprod(down))
    return _powers


def word_hashes(data: bytes, separators: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words of ``data`` in order; ``separators`` flags the 256 byte values between words.

    Prefix sums give every word's polynomial hash at once: no loop over words.
    """
    raw = np.frombuffer(data, np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    gap = np.ones(len(raw) + 2, np.int8)
    gap[1:-1] = separators[raw]
    edge = np.diff(gap)
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(start):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * down[: len(raw)], out=sums[1:])
    return mix((sums[end] - sums[start]) * up[start] + (end - start).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter, non-empty text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, np.uint64(size))
    for i in range(size):
        total = total * np.uint64(0x2545F4914F6CDD1D) + words[i : i + n]
    return mix(total)


def byte_flags(values: bytes) -> np.ndarray:
    """Flags for the 256 byte values, set for ``values``."""
    flags = np.zeros(256, np.int8)
    flags[list(values)] = 1
    return flags


WHITE_SPACE = byte_flags(b" \t\n\x0b\x0c\r")
