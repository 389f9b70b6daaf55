"""Words, word windows and fingerprints of whole texts, as numpy arrays.

Words are hashed once with a strong 64-bit hash; a window of words is hashed
by combining the hashes of its words, so the cost of a window does not depend
on the length of its words.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers of the two window hashes, and of the final mixing step.
FIRST = 0x9E3779B97F4A7C15
SECOND = 0xC2B2AE3D27D4EB4F
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_MASK = (1 << 64) - 1


def split_words(text: str | None) -> list[bytes]:
    """Words between the ASCII white space characters, in UTF-8."""
    return text.encode("utf-8", "replace").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole value."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def window_hashes(hashes: np.ndarray, size: int, multiplier: int = FIRST) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; empty for shorter texts.

    Windows of 1, 2, 4, ... words are joined into one of ``size`` words.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    block, length, done = hashes, 1, 0
    while True:
        if size & length:
            shift = np.uint64(pow(multiplier, done, 1 << 64))
            total += block[done:done + count] * shift
            done += length
        if done == size:
            return mix(total)
        factor = np.uint64(pow(multiplier, length, 1 << 64))
        block = block[:-length] + block[length:] * factor
        length *= 2


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` grams, the position of its smallest one
    (the leftmost of equal ones).

    The choice depends on the run alone, so equal runs of two texts choose
    the same gram.  A shorter text counts as one run.
    """
    if not len(grams):
        return np.empty(0, np.int64)
    if len(grams) <= window:
        return np.array([int(grams.argmin())], np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, window)
    return runs.argmin(axis=1) + np.arange(len(runs))


def as_long(values: np.ndarray) -> np.ndarray:
    """The same bits as signed integers, Spark's long."""
    return values.astype(np.uint64, copy=False).view(np.int64)
