"""In how many documents each feature occurs, counted in fragments of the hash order.

The hash order is cut into fragments.  A block of documents sends each fragment
one row with those features that fall into it, naming only the documents that have
some, so what is sent grows with the features and not with blocks times documents.
One task counts a fragment and sends the counts back in the order in which the
features came.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.llm.tables import text_blocks

_FRAGMENT = 1_000_000  # features that one fragment holds on average


def set_key(items: np.ndarray) -> int:
    """A 64-bit key that arrays share only if they are equal."""
    return int.from_bytes(hashlib.blake2b(items.tobytes(), digest_size=8).digest(), "little", signed=True)


def _first_equal(keys: np.ndarray) -> np.ndarray:
    """For each key, the place at which it occurs first."""
    _, first, number = np.unique(keys, return_index=True, return_inverse=True)
    return first[number]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def class_counts(docs: DataFrame, features: Callable[[pa.Array], tuple[list[np.ndarray], list[int]]],
                 least: Callable[[int], int], bytes_each: int) -> DataFrame:
    """(doc_id, n, class_key, counts) of every row of ``docs`` (doc_id, text).

    ``features`` gives, for each text, its sorted 64-bit feature hashes and a key
    that equal documents share.  ``counts`` tells for each of the n hashes in how
    many classes it occurs (255 stands for more); it is null for documents with
    fewer than ``least(n)`` hashes that occur in another class too.
    ``bytes_each`` is about how many bytes of text make a feature.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(8, size // bytes_each // _FRAGMENT)

    def scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(text_blocks(batches)):
            sets, keys = features(batch.column("text"))
            keys = np.array(keys, np.int64)
            # Equal documents of a block are counted once.
            own = np.unique(_first_equal(keys))
            hashes = np.concatenate([sets[k] for k in own])
            docs_of = np.repeat(own, [len(sets[k]) for k in own])
            fragment = ((hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.min_scalar_type(fragments))
            order = np.argsort(fragment, kind="stable")
            hashes, docs_of = hashes[order].astype(np.uint32), docs_of[order]
            cuts = np.searchsorted(fragment[order], np.arange(fragments + 1))
            home = (task + number) % fragments  # its row also lists the documents of the block
            rows = []
            for k in np.union1d(np.flatnonzero(np.diff(cuts)), home).tolist():
                found = docs_of[cuts[k]:cuts[k + 1]]
                heads = np.flatnonzero(np.diff(found, prepend=-1))
                rows.append({"fragment": k, "block": (task << 32) + number, "hashes": hashes[cuts[k]:cuts[k + 1]].tobytes(),
                             "keys": keys[found[heads]].astype(np.uint32).tobytes(),
                             "steps": np.diff(found[heads], prepend=0).astype(np.uint32).tobytes(),
                             "sizes": np.diff(heads, append=len(found)).astype(np.uint32).tobytes(),
                             "doc_ids": batch.column("doc_id").to_pylist() if k == home else [],
                             "class_keys": keys if k == home else []})
            yield pa.RecordBatch.from_pylist(rows, kinds)

    def count(table: pa.Table) -> pa.Table:
        both = _joined(table["hashes"], np.uint32).astype(np.uint64) << np.uint64(32)
        both |= np.repeat(_joined(table["keys"], np.uint32), _joined(table["sizes"], np.uint32))
        order = np.argsort(both)
        both = both[order]
        other = np.ones(len(both), bool)
        other[1:] = both[1:] != both[:-1]
        both >>= np.uint64(32)
        new = np.ones(len(both), bool)
        new[1:] = both[1:] != both[:-1]
        firsts = np.flatnonzero(new)
        classes = np.add.reduceat(other, firsts, dtype=np.int64) if len(order) else np.zeros(0, np.int64)
        counts = np.zeros(len(order), np.uint8)
        counts[order] = np.repeat(np.minimum(classes, 255).astype(np.uint8), np.diff(firsts, append=len(order)))
        ends = np.cumsum([0] + [len(x.as_py()) // 4 for x in table["hashes"]])
        parts = [counts[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        at = table.schema.get_field_index("hashes")
        return table.set_column(at, "counts", pa.array(parts, pa.binary())).drop_columns("keys")

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("fragment")
        ids, keys = ([x for row in table[name].to_pylist() for x in row] for name in ("doc_ids", "class_keys"))
        found = np.concatenate([np.cumsum(np.frombuffer(x.as_py(), np.uint32)) for x in table["steps"]]).astype(np.int64)
        docs_of = np.repeat(found, _joined(table["sizes"], np.uint32))
        counts = _joined(table["counts"], np.uint8)[np.argsort(docs_of, kind="stable")]
        n = np.bincount(docs_of, minlength=len(ids))
        ends, first = np.cumsum(n), _first_equal(np.array(keys, np.int64))
        out = []
        for end, size in zip(ends[first].tolist(), n[first].tolist(), strict=True):
            own = counts[end - size:end].tobytes()
            out.append(own if own and size - own.count(1) >= least(size) else None)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n": pa.array(n[first], pa.int64()),
                         "class_key": pa.array(keys, pa.int64()), "counts": pa.array(out, pa.binary())})

    longs = pa.list_(pa.int64())
    kinds = pa.schema([("fragment", pa.int32()), ("block", pa.int64()), ("hashes", pa.binary()), ("keys", pa.binary()),
                       ("steps", pa.binary()), ("sizes", pa.binary()), ("doc_ids", longs), ("class_keys", longs)])
    common = "steps binary, sizes binary, doc_ids array<long>, class_keys array<long>"
    return (docs.select("doc_id", "text")
            .mapInArrow(scatter, f"fragment int, block long, hashes binary, keys binary, {common}")
            .groupBy("fragment").applyInArrow(count, f"fragment int, block long, counts binary, {common}")
            .groupBy("block").applyInArrow(gather, "doc_id long, n long, class_key long, counts binary"))
