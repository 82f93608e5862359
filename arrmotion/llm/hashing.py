"""Hashes of words and word sequences, computed with NumPy over whole buffers of text."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: bytes that separate words: space and tab to carriage return
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
STEP = np.uint64(0x9E3779B97F4A7C15)
PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64) * STEP)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0, 1, 2 ... of STEP and of its inverse modulo 2**64."""
    up = np.full(length, STEP)
    down = np.full(length, np.uint64(pow(int(STEP), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word in a byte array, and the word's hash.

    A word's hash is a difference of prefix sums, so no word is cut out. The
    sums are taken over pieces of about a megabyte to bound memory.
    """
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACE[data], [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), PIECE)), len(starts)))
    for first, last in zip(cuts[:-1], cuts[1:]):
        at, to = starts[first], ends[last - 1]
        up, down = _powers(1 << max(20, int(to - at).bit_length()))
        sums = np.zeros(to - at + 1, dtype=np.uint64)
        np.cumsum(BYTE[data[at:to]] * up[: to - at], out=sums[1:])
        s, e = starts[first:last] - at, ends[first:last] - at
        hashes[first:last] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
    return starts, hashes


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        out = out * STEP + hashes[i : i + count]
    return mix(out)


def cover(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``width`` from one of the starts."""
    marks = np.zeros(length + width + 1, dtype=np.int32)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + width, -1)
    return np.cumsum(marks)[:length] > 0
