"""Token ids of whole texts, with each distinct word encoded once.

Both supported tokenizer families split a text before merging: no token spans
the border between a visible character and the white space behind it, or
between a letter and the punctuation behind it.  Texts are cut at those
borders, each distinct piece is encoded once per Python worker, and the ids
are put together again, which gives the ids of the whole text.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from metricfold.llm.tables import text_buffer

_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[33:127] = _MARK
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    kinds[48:58] = _DIGIT
    kinds[65:91] = kinds[97:123] = _LETTER
    return kinds


_KIND = _byte_classes()
#: A piece may start at a byte of the second class that follows one of the first.
_BORDER = np.zeros((8, 8), bool)
_BORDER[[_LETTER, _DIGIT, _MARK], _SPACE] = True
_BORDER[_LETTER, _MARK] = True
_BORDER = _BORDER.ravel()
_LATIN_LEAD = 0xC3  # first byte of the accented Latin letters
_GROUP = 64  # words that are encoded as one text
_AT_ONCE = 64 * _GROUP  # words whose encodings are held at a time; each takes some hundred bytes a token


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... for each range, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class WordEncoder:
    """Encodes batches of texts with one tokenizer file.

    Words are known by a 64-bit hash, so that a million of them with their ids
    take some 40 MB; two words in a worker share one about once in 10**7 runs.
    Up to ``remembered`` words are kept.  Frequent words come early, so later
    ones are encoded per batch and dropped; when many had to be, the texts have
    changed and the memory starts afresh.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.separator = "<|endoftext|>"
        self.separator_id = self.tokenizer.token_to_id(self.separator)
        self.tokenizer.encode_special_tokens = True
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)  # of each token, in bytes of the text it stands for
        for token, number in self.tokenizer.get_vocab().items():
            self.widths[number] = len(token)
        self.space_dropped = 2 - int(self.widths[self.tokenizer.encode(" a", add_special_tokens=False).ids].sum())
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # hashes of the known words, sorted
        self.slots = np.zeros(0, np.int32)  # where each one's ids stand
        self.passed = 0
        self.ids = np.zeros(1 << 16, np.uint32)
        self.bounds = np.zeros(1 << 14, np.int64)

    def _batch_ids(self, texts: list[str]) -> np.ndarray:
        """Ids of some texts end to end."""
        return np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _simple(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that are a space and letters, and how many each has.

        Such words need no separator: the lengths of the tokens tell where each ends.
        """
        ids = self._batch_ids(["".join(words[i:i + _GROUP]) for i in range(0, len(words), _GROUP)])
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) - self.space_dropped)
        reached = np.cumsum(self.widths[ids])
        at = np.searchsorted(reached, ends)
        if not len(ids) or reached[-1] != ends[-1] or (reached[at] != ends).any():
            return self._separated(words)
        return ids, np.diff(at, prepend=-1)

    def _separated(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without control strings, and how many each has."""
        groups = [self.separator.join(words[i:i + _GROUP]) + self.separator for i in range(0, len(words), _GROUP)]
        self.tokenizer.encode_special_tokens = False
        ids = self._batch_ids(groups)
        self.tokenizer.encode_special_tokens = True
        stops = ids == self.separator_id
        return ids[~stops], np.diff(np.flatnonzero(stops), prepend=-1) - 1

    def _alone(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that may hold a control string, which is plain text here, and how many each has."""
        own = [np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.uint32) for w in words]
        return np.concatenate(own), np.array(list(map(len, own)))

    def _learn(self, words: list[str], known: int) -> np.ndarray:
        """Encode words, some thousand at a time, store their ids behind ``known`` others', and return their slots."""
        kinds = np.array([0 if w[0] == " " and w.isascii() and w[1:].isalpha() else 2 if "<|" in w else 1 for w in words], np.uint8)
        order = np.argsort(kinds, kind="stable")
        parts, lengths = [], []
        for kind, encode in enumerate((self._simple, self._separated, self._alone)):
            own = order[kinds[order] == kind].tolist()
            for i in range(0, len(own), _AT_ONCE):
                ids, counts = encode([words[k] for k in own[i:i + _AT_ONCE]])
                parts.append(ids)
                lengths.append(counts)
        ends = self.bounds[known] + np.cumsum(np.concatenate(lengths))
        while len(self.bounds) <= known + len(ends):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.bounds[known]:ends[-1]] = np.concatenate(parts)
        self.bounds[known + 1:known + 1 + len(ends)] = ends
        slots = np.zeros(len(words), np.int32)
        slots[order] = np.arange(known, known + len(words))
        return slots

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Where the ids of each of the distinct words stand; new ones are encoded."""
        texts = words.to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))
        if self.passed > 8 * self.remembered:
            self._forget()
        order = np.argsort(hashes)  # sorted ones are found several times faster
        hashes = hashes[order]
        at = np.searchsorted(self.keys, hashes)
        found = at < len(self.keys)
        found[found] = self.keys[at[found]] == hashes[found]
        slots = np.zeros(len(texts), np.int32)
        slots[order[found]] = self.slots[at[found]]
        new = np.flatnonzero(~found)
        if len(new):
            unknown = np.sort(order[new])
            slots[unknown] = self._learn([texts[k] for k in unknown.tolist()], len(self.keys))
            if len(self.keys) < self.remembered:
                self.slots = np.insert(self.slots, at[new], slots[order[new]])
                self.keys = np.insert(self.keys, at[new], hashes[new])
            else:
                self.passed += len(new)
        return slots

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each text in them."""
        data, bounds = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        kinds = _KIND[data]
        first = np.zeros(len(data), bool)
        first[1:] = _BORDER[kinds[:-1] * 8 + kinds[1:]]
        first[2:] |= (kinds[2:] == _SPACE) & (kinds[1:-1] == _OTHER) & (data[:-2] == _LATIN_LEAD)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(first)
        offsets = np.append(starts, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        slots = self._slots_of(words.dictionary)[words.indices.to_numpy()]
        lengths = self.bounds[slots + 1] - self.bounds[slots]
        ids = self.ids[spread(self.bounds[slots], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[np.searchsorted(starts, bounds)]


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for one tokenizer file.

    Spark runs a task on every core already, so the library starts no threads.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
