"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from metricfold.llm.tables import text_buffer

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte; 0 for white space, one for A and a."""
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = _byte_values()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and the bounds of each text in them."""
    data, bounds = text_buffer(texts)
    values = _VALUES[data]
    first = values != 0
    first[1:] &= values[:-1] == 0
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = values[heads] != 0
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    values = values[starts[0]:] * powers[np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], lengths)]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    runs = np.full(max(0, len(hashes) - words + 1), np.uint64(words))
    for k in range(words):
        runs = (runs + hashes[k:k + len(runs)]) * _STEP
    runs = mixed(runs)
    sets = []
    for a, n in zip(bounds[:-1], counts, strict=True):
        if n >= words:
            sets.append(np.unique(runs[a:a + n - words + 1]))
        elif n:
            h = np.full(1, np.uint64(n))
            for word in hashes[a:a + n]:
                h = (h + word) * _STEP
            sets.append(mixed(h))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
