"""Packing of tokenized documents into fixed windows with hardly any padding.

Every full window of a document is a sequence of its own.  What is left of
each document, its tail, is packed with others: combinations of two or three
tail lengths that fill a window are enumerated, non-negative least squares
finds how often to repeat each so that they use up the histogram of tail
lengths, the repeats are rounded, and the tails left over are laid end to end
and cut where a window ends.

Tails are packed in blocks of a fixed number within each task, so nothing is
shuffled, memory is bounded and a lost task is simply run again.  Only the last
sequence of a block holds padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from metricfold.llm.tables import text_blocks
from metricfold.llm.tokens import word_encoder

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")
_IDS_BITS = 33  # sequences one task can number
_PIECES = 1000  # of packed tails that are returned at a time


def combinations_filling(window: int, present: np.ndarray) -> np.ndarray:
    """Rows of two or three lengths, largest first, that add up to the window.

    ``present[n]`` tells whether length n occurs; pairs have 0 as third length.
    """
    lengths = np.flatnonzero(present[:window])
    lengths = lengths[lengths > 0]
    rows = []
    for largest in lengths[::-1]:
        rest = window - largest
        second = lengths[(lengths <= min(largest, rest)) & (lengths >= (rest + 1) // 2)]
        third = rest - second
        fits = (third == 0) | present[third]
        rows.append(np.stack([np.full(fits.sum(), largest), second[fits], third[fits]], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 3), np.int64)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 60) -> np.ndarray:
    """Non-negative x that brings the lengths used by x repeats near the histogram.

    Multiplicative updates of the least-squares problem; they keep x above zero.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0.0
    x = np.full(len(combos), wanted.sum() / max(3 * len(combos), 1))
    target = wanted[combos].sum(axis=1)
    for _ in range(steps):
        used = np.bincount(combos.ravel(), np.repeat(x, 3), len(wanted))
        used[0] = 0.0
        x *= target / np.maximum(used[combos].sum(axis=1), 1e-12)
    return x


def plan_windows(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (tail, first token in the tail, tokens), each tail used up once."""
    histogram = np.bincount(lengths, minlength=window)
    combos = combinations_filling(window, histogram > 0)
    x = np.cumsum(repeat_counts(combos, histogram))
    repeats = np.diff(np.floor(x + 0.5), prepend=0.0).astype(np.int64)  # rounding errors carry over
    order = np.argsort(lengths, kind="stable")
    stacks = {n: list(part) for n, part in zip(*_runs(lengths[order], order), strict=True)}
    sequences = []
    for k in np.flatnonzero(repeats):
        parts = [int(n) for n in combos[k] if n]
        possible = min(len(stacks[n]) // parts.count(n) for n in parts)
        for _ in range(min(int(repeats[k]), possible)):
            sequences.append([(int(stacks[n].pop()), 0, n) for n in parts])
    current, room = [], window
    for n in sorted(stacks, reverse=True):
        for tail in stacks[n]:
            done = 0
            while done < n:
                take = min(n - done, room)
                current.append((int(tail), done, take))
                done, room = done + take, room - take
                if not room:
                    sequences.append(current)
                    current, room = [], window
    return [*sequences, current] if current else sequences


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The distinct sorted keys and the values of each."""
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[firsts].tolist(), np.split(values, firsts[1:]) if len(firsts) else []


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0,
                   with_ids: bool = True, block: int = 10_000) -> DataFrame:
    """Pieces of the tokenized documents and their places in packed sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    document is its ids followed by ``end_id``, so a null or empty text is that
    one id; repeated rows are packed as often as they occur.  ``start`` and
    ``length`` place a piece in its document of ``doc_tokens`` ids, ``offset``
    in its sequence.  ``with_ids`` adds the ids as ``ids``, 32-bit little-endian.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << _IDS_BITS
        rows: list[tuple] = []
        tails: list[tuple] = []

        def piece(doc, start, ids, total, at, offset):
            data = ids.tobytes()
            row = (doc, start, len(ids), zlib.crc32(data), total, at, offset)
            rows.append((*row, data) if with_ids else row)

        def emit():
            columns = list(zip(*rows, strict=True))
            rows.clear()
            kinds = [pa.int64()] * 7 + [pa.binary()] * with_ids
            names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")] + ["ids"] * with_ids
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        def pack_tails():
            nonlocal sequence
            for parts in plan_windows(np.array([len(t[2]) for t in tails], np.int64), window):
                offset = 0
                for tail, first, count in parts:
                    doc, start, ids, total = tails[tail]
                    piece(doc, start + first, ids[first:first + count], total, sequence, offset)
                    offset += count
                sequence += 1
                if len(rows) >= _PIECES:
                    yield emit()
            tails.clear()

        for batch in text_blocks(batches, max_bytes=1 << 20):
            ids, bounds = encoder.encode(batch.column("text"))
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                full = len(own) - len(own) % window
                for start in range(0, full, window):
                    piece(doc, start, own[start:start + window], len(own), sequence, 0)
                    sequence += 1
                if full < len(own):
                    tails.append((doc, full, own[full:].copy(), len(own)))
                if len(tails) >= block:
                    yield from pack_tails()
            if rows:
                yield emit()
        yield from pack_tails()
        if rows:
            yield emit()

    schema = PIECE_SCHEMA + (", ids binary" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(pack, schema)
