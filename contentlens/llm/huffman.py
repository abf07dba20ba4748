"""Canonical length-limited Huffman codes over token ids, vectorised in both directions.

A block is one bit string, most significant bit first.  Its checkpoints hold the bit
offset of every ``STRIDE``-th id, so a reader decodes all stretches side by side with
one table look-up per id, and can start at any checkpoint.
"""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 18
#: Ids between two checkpoints.
STRIDE = 128

_ONE, _LAST = np.uint64(1), np.uint64(63)


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each symbol with no code over ``limit`` bits; 0 where the count is 0.

    Package-merge: on every level the lightest pairs of the level below join the symbols,
    and a symbol's length is the number of levels on which it is among the chosen items.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    packages, levels = np.zeros(0, np.int64), []
    for _ in range(limit):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        items = items[order]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        symbols = int(is_leaf[:chosen].sum())
        lengths[used[:symbols]] += 1
        chosen = 2 * (chosen - symbols)
    return lengths


def _canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols in canonical order (by length, then id) and the first ``MAX_BITS`` bits of each one's code."""
    symbols = np.flatnonzero(lengths)
    symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
    widths = np.left_shift(1, MAX_BITS - lengths[symbols].astype(np.int64))
    return symbols, np.cumsum(widths) - widths


class Encoder:
    """Encodes arrays of ids under the code with the given lengths."""

    def __init__(self, lengths: np.ndarray):
        symbols, starts = _canonical(lengths)
        self._lengths = lengths.astype(np.int64)
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[symbols] = starts.astype(np.uint64) << np.uint64(64 - MAX_BITS)  # left-aligned

    def __call__(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bit string and its checkpoints (little-endian unsigned 64-bit bit offsets)."""
        if not len(ids):
            return b"", b""
        size = self._lengths[ids]
        end = np.cumsum(size)
        start = end - size
        word, shift = start >> 6, (start & 63).astype(np.uint64)
        code = self._codes[ids]
        out = np.zeros((int(end[-1]) + 63) // 64 + 1, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(code >> shift, first)
        over = np.flatnonzero((start & 63) + size > 64)  # at most one code crosses into each word
        out[word[over] + 1] |= code[over] << (np.uint64(64) - shift[over])
        return out.astype(">u8").tobytes()[: (int(end[-1]) + 7) // 8], start[::STRIDE].astype("<u8").tobytes()


class Decoder:
    """Decodes blocks written by :class:`Encoder` with one table look-up per id."""

    def __init__(self, lengths: np.ndarray):
        symbols, starts = _canonical(lengths)
        widths = np.left_shift(1, MAX_BITS - lengths[symbols].astype(np.int64))
        self._ids = np.zeros(1 << MAX_BITS, np.uint32)
        self._sizes = np.ones(1 << MAX_BITS, np.int64)
        if len(symbols):
            covered = int(starts[-1] + widths[-1])
            self._ids[:covered] = np.repeat(symbols, widths)
            self._sizes[:covered] = np.repeat(lengths[symbols], widths)

    def __call__(self, data: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        """The ``count`` ids of one block."""
        if not count:
            return np.zeros(0, np.uint32)
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        # The last stretch may be short; it reads on into zeros and is cut below.
        padding = b"\0" * (-len(data) % 8 + 8 * (STRIDE * MAX_BITS // 64 + 2))
        words = np.frombuffer(data + padding, ">u8").astype(np.uint64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        for i in range(STRIDE):
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            seen = (words[word] << shift) | ((words[word + 1] >> _ONE) >> (_LAST - shift))
            entry = seen >> np.uint64(64 - MAX_BITS)
            out[i] = self._ids[entry]
            at = at + self._sizes[entry]
        return out.T.reshape(-1)[:count]
