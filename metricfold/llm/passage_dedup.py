"""Removal of passages that an earlier document has too, by sorting suffixes.

A byte goes if it lies in a run of ``length`` bytes that also starts in a document
with a smaller id.  Of the suffixes of all texts only those can matter that
begin such a run, so they are found first: each run is assigned the smallest
hash of its short substrings, its anchor, and runs whose anchor occurs in one
text only are dropped.

The suffixes left are sorted deep-shallow: a multikey quicksort orders them by
their first bytes, eight at a time, and blind tries tell apart the groups that
still agree.  Suffixes are dealt to tasks by anchor, since equal runs share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.llm.fragments import class_counts
from metricfold.llm.shingles import mixed
from metricfold.llm.tables import staged, text_blocks, text_buffer
from metricfold.llm.tokens import spread

_GRAM = 24  # bytes of an anchor
_SHALLOW = 3  # words of eight bytes that the quicksort looks at
_BLOCK = 1 << 18  # bytes of text whose runs are found at once; each takes some dozens of bytes
_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    """values[i + by], and the last value beyond the end."""
    return np.concatenate([values[by:], np.full(min(by, len(values)), values[-1])])


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring run starts with one anchor, as (text, first start, starts, anchor hash).

    ``data`` holds the texts end to end; no run leaves its text.
    """
    valid = np.zeros(len(data), bool)
    room = np.maximum(np.diff(bounds) - length + 1, 0)
    valid[spread(bounds[:-1], room)] = True
    starts = np.flatnonzero(valid)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams, size, parts = data.astype(np.uint64) + np.uint64(1), 1, {}
    while size <= _GRAM:
        parts[size] = grams
        grams = grams * _PRIMES[size.bit_length() - 1] + _shifted(grams, size)
        size *= 2
    hashes, done = np.zeros(len(data), np.uint64), 0
    for size in sorted(parts, reverse=True):
        if _GRAM & size:
            hashes = hashes * _PRIMES[0] + _shifted(parts[size], done)
            done += size
    hashes = mixed(hashes)
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    reach, span = 1, length - _GRAM + 1
    while 2 * reach <= span:
        lowest, reach = np.minimum(lowest, _shifted(lowest, reach)), 2 * reach
    lowest = np.minimum(lowest, _shifted(lowest, span - reach))
    anchors = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    heads = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    firsts = starts[heads]
    return (np.searchsorted(bounds, firsts, side="right") - 1, firsts, np.diff(heads, append=len(starts)), hashes[anchors[heads]])


def blind_trie_classes(tails: list[bytes]) -> list[int]:
    """A number for each string, the same for equal ones.

    Inner nodes know only the position at which their strings differ.  A search
    looks at those positions alone and compares one whole string at the end.
    """
    leaves, root, found = [tails[0]], 0, [0]
    for tail in tails[1:]:
        node, path = root, []
        while isinstance(node, tuple):
            path.append(node)
            node = node[1].get(tail[node[0]], next(iter(node[1].values())))
        other = leaves[node]
        if other == tail:
            found.append(node)
            continue
        differ = next(i for i, (x, y) in enumerate(zip(tail, other, strict=True)) if x != y)
        found.append(len(leaves))
        leaves.append(tail)
        above = [n for n in path if n[0] < differ]
        below = path[len(above)] if len(above) < len(path) else node
        if isinstance(below, tuple) and below[0] == differ:
            below[1][tail[differ]] = found[-1]
            continue
        new = (differ, {other[differ]: below, tail[differ]: found[-1]})
        if above:
            above[-1][1][tail[above[-1][0]]] = new
        else:
            root = new
    return found


def equal_prefixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A class for each suffix start, the same where the next ``length`` bytes are equal."""
    text = data.tobytes()
    # Eight bytes from each place on, read where they stand.
    overlapping = np.ndarray(max(len(text) - 7, 0), ">u8", text, strides=1)
    words = lambda at: overlapping[at].astype(np.uint64)
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))  # places in order that agree with a neighbour so far
    for word in range(_SHALLOW):
        keys = words(starts[order[tied]] + 8 * word)
        by = np.lexsort((keys, group[tied]))
        order[tied], keys = order[tied][by], keys[by]
        new = np.ones(len(tied), bool)
        new[1:] = (np.diff(group[tied]) != 0) | (keys[1:] != keys[:-1])
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[~new | ~np.append(new[1:], True)]
    # Deep groups: those that agree to the end are done, blind tries part the others.
    rest = [*range(8 * _SHALLOW, length - 8, 8), length - 8]
    differs = np.zeros(len(tied), bool)
    for at in rest:
        differs |= words(starts[order[tied]] + at) != words(starts[order[group[tied]]] + at)
    mixed_groups = np.unique(group[tied[differs]])
    members = tied[np.isin(group[tied], mixed_groups)]
    cuts = np.flatnonzero(np.diff(group[members], prepend=-1))
    for own in np.split(members, cuts[1:]) if len(members) else []:
        at = starts[order[own]].tolist()
        group[own] = own[0] + np.array(blind_trie_classes([text[s + 8 * _SHALLOW:s + length] for s in at]))
    classes = np.empty(len(starts), np.int64)
    classes[order] = group
    return classes


def repeated_runs(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """(doc_id, start, n) from rows (doc_id, text, class_key, counts): ``n`` neighbouring runs that an earlier document has."""

    def scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, max_bytes=_BLOCK):
            data, bounds = text_buffer(batch.column("text"))
            text, firsts, sizes, keys = anchored_runs(data, bounds, length)
            order = np.lexsort((keys, text))
            own = [k for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))
                   if text_key(data[a:b]) == batch.column("class_key")[k].as_py()]
            order = order[np.isin(text[order], own)]
            counts = np.frombuffer(b"".join(batch.column("counts")[k].as_py() for k in own), np.uint8)
            chosen = order[counts > 1]
            part, ids = keys[chosen] % np.uint64(parts), batch.column("doc_id").to_numpy()
            for k in np.unique(part):
                at = chosen[part == k]
                yield pa.record_batch({
                    "part": pa.array([int(k)], pa.int32()), "ids": [ids[text[at]].tobytes()],
                    "starts": [(firsts[at] - bounds[text[at]]).tobytes()], "sizes": [sizes[at].tobytes()],
                    "bytes": [data[spread(firsts[at], sizes[at] + length - 1)].tobytes()]})

    def compare(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        ids, starts, sizes = (joined(name, np.int64) for name in ("ids", "starts", "sizes"))
        # Equal stretches of text need to be sorted once; only the distinct ones are kept.
        number, first = {}, np.zeros(len(ids), np.int64)
        kept, row = [], 0
        for chunk in (packed.as_py() for packed in table["bytes"]):
            at = 0
            while at < len(chunk):
                end = at + int(sizes[row]) + length - 1
                first[row] = number.setdefault(chunk[at:end], row)
                if first[row] == row:
                    kept.append(row)
                at, row = end, row + 1
        lowest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(lowest, first, ids)
        kept, data = np.array(kept, np.int64), np.frombuffer(b"".join(number), np.uint8)
        del number
        places = np.cumsum(sizes[kept] + length - 1) - (sizes[kept] + length - 1)
        classes = equal_prefixes(data, spread(places, sizes[kept]), length)
        earliest = np.full(len(classes), np.iinfo(np.int64).max)
        np.minimum.at(earliest, classes, np.repeat(lowest[kept], sizes[kept]))
        begins = np.zeros(len(ids), np.int64)
        begins[kept] = np.cumsum(sizes[kept]) - sizes[kept]
        again = np.flatnonzero(earliest[classes[spread(begins[first], sizes)]] < np.repeat(ids, sizes))
        stretch = np.repeat(np.arange(len(ids)), sizes)[again]
        heads = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (np.diff(stretch, prepend=-1) != 0))
        return pa.table({"doc_id": ids[stretch[heads]], "start": spread(starts, sizes)[again[heads]].astype(np.int32),
                         "n": np.diff(heads, append=len(again)).astype(np.int32)})

    return (docs.select("doc_id", "text", "class_key", "counts")
            .mapInArrow(scatter, "part int, ids binary, starts binary, sizes binary, bytes binary")
            .groupBy("part").applyInArrow(compare, "doc_id long, start int, n int"))


def text_key(data: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(data.tobytes(), digest_size=8).digest(), "little", signed=True)


def remove_repeats(docs: DataFrame, length: int = 50, with_text: bool = True) -> DataFrame:
    """What is left of every row of ``docs`` (doc_id, text) without earlier documents' passages.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches), kept_sha256
    and, if asked for, ``kept`` (bytes).  Passages of ``length`` bytes or more
    count; they are judged on the input.  A null text is empty.  A row without an id is
    kept whole and is no one's earlier document; rows that share an id are not
    each other's.
    """

    def features(texts: pa.Array) -> tuple[list[np.ndarray], list[int]]:
        anchors, names = [], []
        for block in text_blocks([pa.record_batch({"text": texts})], max_bytes=_BLOCK):
            data, bounds = text_buffer(block.column("text"))
            text, _, _, keys = anchored_runs(data, bounds, length)
            anchors += map(np.sort, np.split(keys, np.searchsorted(text, np.arange(1, block.num_rows))))
            names += [text_key(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return anchors, names

    docs = docs.select("doc_id", "text")
    counted = staged(class_counts(docs.filter("doc_id is not null"), features, lambda n: 1, bytes_each=14), "anchor-counts")
    firsts = counted.groupBy("class_key").agg(F.min("doc_id").alias("first_id"))
    judged = counted.join(firsts, "class_key").distinct()
    open_rows = judged.filter("counts is not null and doc_id = first_id").select("doc_id", "class_key", "counts")
    parts = max(8, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 16_000_000)
    runs = repeated_runs(docs.join(open_rows, "doc_id"), length, parts)
    runs = staged(runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs")), "repeated-runs")
    copies = judged.filter("doc_id > first_id").select("doc_id", F.col("class_key").alias("copy_key"))
    rows = docs.join(runs, "doc_id", "left").join(copies.groupBy("doc_id").agg(F.collect_set("copy_key").alias("copies")), "doc_id", "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, max_bytes=_BLOCK):
            data, bounds = text_buffer(batch.column("text"))
            out, runs = [], batch.column("runs")
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(runs), 0).to_numpy(zero_copy_only=False))])
            first, n = (runs.flatten().field(name).to_numpy().astype(np.int64) for name in ("start", "n"))
            for k, copies in enumerate(batch.column("copies").to_pylist()):
                own = data[bounds[k]:bounds[k + 1]]
                gone = np.zeros(len(own) + length, np.int32)
                if copies and len(own) >= length and text_key(own) in copies:
                    gone[[0, len(own)]] = 1, -1
                elif ends[k + 1] > ends[k]:
                    starts, stops = first[ends[k]:ends[k + 1]], (first + n)[ends[k]:ends[k + 1]] + length - 1
                    inside = starts + length <= len(own)
                    np.add.at(gone, starts[inside], 1)
                    np.add.at(gone, np.minimum(stops[inside], len(own)), -1)
                gone = np.cumsum(gone)[:len(own)] > 0
                kept = own[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(own), len(own) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out, strict=True))[:4 + with_text]
            kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, kinds, strict=False)]],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 + with_text])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return rows.select("doc_id", "text", "runs", "copies").mapInArrow(cut, schema)
