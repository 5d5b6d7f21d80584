"""Words of many texts at once: runs of letters, digits and non-ASCII characters.

A to Z are lower-cased; other letters stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from metricfold.llm.tables import text_buffer


def _byte_values() -> np.ndarray:
    """The lower-cased byte for each byte of a word, 0 for all others."""
    values = np.zeros(256, np.uint8)
    for first, last in (("0", "9"), ("a", "z"), ("\x80", "\xff")):
        values[ord(first):ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()


@dataclass
class Words:
    """``distinct`` words, ``codes`` of all words in them, and the ``bounds`` of each text in the codes."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def runs(self, length: int) -> np.ndarray:
        """Whether ``length`` words of one text start at each word."""
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.codes))
        return left >= length


def split_words(texts: pa.Array) -> Words:
    """The words of ``texts``; a null or empty text has none."""
    data, bounds = text_buffer(texts)
    values = _VALUES[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(len(bounds), np.int64))
    ends = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(values[inside])).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, bounds))
