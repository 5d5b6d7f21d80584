"""Token-id files compressed with a pair grammar, readable at any document.

Each shard holds the ids of consecutive documents.  Re-Pair compression
replaces frequent pairs of neighbouring ids by new symbols, again and again;
the shard stores the pair behind each new symbol and how many ids it expands
to, so one document can be found and decoded without its neighbours.  Shards
are rows of a Parquet table, which every store that Spark reaches can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricfold.llm.tables import text_blocks
from metricfold.llm.tokens import spread, word_encoder

#: part and shard order the shards; before: ids in earlier shards of the part;
#: base: the first grammar symbol; pairs: two symbols for each rule; sizes: ids
#: that each rule expands to; symbols: the compressed ids; stops: end of each
#: document in symbols.  Numbers are little-endian, 32-bit but for doc_ids.
SHARD_SCHEMA = ("part long, shard long, before long, n_ids long, base long, pairs binary, sizes binary, "
                "symbols binary, wide boolean, stops binary, doc_ids array<long>")
_SLOTS = 18  # bits of the table that finds frequent pairs


def build_grammar(ids: np.ndarray, last: np.ndarray, base: int, per_round: int = 3000,
                  least: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compressed symbols, their document-end marks, and the pair behind each new symbol.

    Each round counts the neighbouring pairs within documents and replaces the
    most frequent ones, leftmost first where two overlap, until no pair occurs
    ``least`` times.  A pair only gets rarer while its symbols stay, so places of
    rare pairs are looked at again only once a new symbol stands there.
    """
    symbols, pairs = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    slots = lambda codes: (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).astype(np.int32)
    at = np.flatnonzero(~last[:-1])  # places of pairs that may be frequent
    while len(at):
        codes = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        ranked = np.sort(codes)
        firsts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        counts = np.diff(firsts, append=len(ranked))
        often = np.flatnonzero(counts >= least)
        if not len(often):
            break
        frequent, used = ranked[firsts[often]], np.ones(len(often), bool)
        if len(often) > per_round:
            used[np.argpartition(counts[often], -per_round)[:-per_round]] = False
        order, slot, found = np.arange(len(often), dtype=np.int32), slots(codes), slots(frequent)
        holders = np.zeros(1 << _SLOTS, np.int32)
        holders[found] = order
        rules = holders[slot]
        crowded = np.zeros(1 << _SLOTS, bool)  # few slots belong to several frequent pairs
        crowded[found[holders[found] != order]] = True
        shared = np.flatnonzero(crowded[slot])
        rules[shared] = np.minimum(np.searchsorted(frequent, codes[shared]), len(frequent) - 1)
        same = frequent[rules] == codes
        at, rules = at[same], rules[same]
        again = np.zeros(len(symbols), bool)
        again[at] = True
        at, rules = at[used[rules]], (np.cumsum(used) - 1)[rules[used[rules]]]
        heads = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        free = (np.arange(len(at)) - np.repeat(heads, np.diff(heads, append=len(at)))) % 2 == 0
        at, rules = at[free], rules[free]
        symbols[at] = base + len(pairs) + rules
        last = last.copy()
        last[at] = last[at + 1]
        again[at] = again[np.maximum(at - 1, 0)] = True
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last, again = symbols[keep], last[keep], again[keep]
        at = np.flatnonzero(again[:-1] & ~last[:-1])
        chosen = frequent[used]
        pairs = np.concatenate([pairs, np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)])
    return symbols, last, pairs


def rule_sizes(pairs: np.ndarray, base: int) -> np.ndarray:
    """Ids that each rule expands to; a rule uses only earlier ones."""
    sizes = np.zeros(len(pairs), np.int64)
    while not sizes.all():
        parts = np.where(pairs < base, 1, sizes[np.maximum(pairs.astype(np.int64) - base, 0)])
        sizes = np.where(parts.all(axis=1), parts.sum(axis=1), 0)
    return sizes


def expand(symbols: np.ndarray, pairs: np.ndarray, sizes: np.ndarray, base: int) -> np.ndarray:
    """The ids behind compressed symbols."""
    flat = np.zeros(sizes.sum(), np.uint32)
    starts = np.cumsum(sizes) - sizes
    for k in np.argsort(sizes, kind="stable"):  # parts are shorter than the whole
        at = starts[k]
        for part in pairs[k].tolist():
            if part < base:
                flat[at] = part
                at += 1
            else:
                n, source = sizes[part - base], starts[part - base]
                flat[at:at + n] = flat[source:source + n]
                at += n
    ruled = symbols >= base
    rules = np.where(ruled, symbols.astype(np.int64) - base, 0)
    source = np.concatenate([flat, symbols[~ruled]])
    begins = np.where(ruled, starts[rules] if len(pairs) else 0, len(flat) + np.cumsum(~ruled) - 1)
    return source[spread(begins, np.where(ruled, sizes[rules] if len(pairs) else 1, 1))]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1,
                      shard_ids: int = 2_000_000) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending doc_id order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text is only ``end_id``; rows with a null doc_id come first and
    rows that share one are ordered by text.
    """

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        base = encoder.tokenizer.get_vocab_size()
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        held: list[np.ndarray] = []
        marks: list[np.ndarray] = []

        def emit():
            nonlocal shard, before
            ids = np.concatenate(held)
            symbols, last, pairs = build_grammar(ids, np.concatenate(marks), base)
            wide = bool(len(symbols)) and int(symbols.max()) > 0xFFFF
            row = {"part": part, "shard": shard, "before": before, "n_ids": len(ids), "base": base,
                   "pairs": pairs.astype("<u4").tobytes(), "sizes": rule_sizes(pairs, base).astype("<u4").tobytes(),
                   "symbols": symbols.astype("<u4" if wide else "<u2").tobytes(), "wide": wide,
                   "stops": (np.flatnonzero(last) + 1).astype("<u4").tobytes(), "doc_ids": list(doc_ids)}
            shard, before = shard + 1, before + len(ids)
            doc_ids.clear(), held.clear(), marks.clear()
            kinds = {"pairs": pa.binary(), "sizes": pa.binary(), "symbols": pa.binary(), "stops": pa.binary(),
                     "wide": pa.bool_(), "doc_ids": pa.list_(pa.int64())}
            return pa.record_batch({k: pa.array([v], kinds.get(k, pa.int64())) for k, v in row.items()})

        for batch in text_blocks(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            held.append(np.insert(ids, bounds[1:], end_id))
            marks.append(np.zeros(len(held[-1]), bool))
            marks[-1][bounds[1:] + np.arange(batch.num_rows)] = True
            doc_ids += batch.column("doc_id").to_pylist()
            if sum(map(len, held)) >= shard_ids:
                yield emit()
        if doc_ids:
            yield emit()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def decoded(row: dict, chosen: set | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, ids before it in the shard, ids) of a shard's documents, or of the chosen ones.

    Only the symbols of the documents asked for are expanded.
    """
    number = lambda name, kind="<u4": np.frombuffer(row[name], kind)
    base, pairs, sizes = row["base"], number("pairs").reshape(-1, 2), number("sizes").astype(np.int64)
    symbols, stops = number("symbols", "<u4" if row["wide"] else "<u2"), number("stops").astype(np.int64)
    rules = np.maximum(symbols.astype(np.int64) - base, 0)
    lengths = np.where(symbols >= base, sizes[rules] if len(sizes) else 1, 1)
    places = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], stops])]
    if chosen is None:
        ids = expand(symbols, pairs, sizes, base)
        for doc, a, b in zip(row["doc_ids"], places[:-1], places[1:], strict=True):
            yield doc, int(a), ids[a:b]
        return
    for k, doc in enumerate(row["doc_ids"]):
        if doc in chosen:
            yield doc, int(places[k]), expand(symbols[stops[k - 1] if k else 0:stops[k]], pairs, sizes, base)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None,
                     with_ids: bool = True) -> DataFrame:
    """Documents of the files at ``path``, or only those of a short list of ids.

    Returns doc_id, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the 32-bit little-endian ids) and, if asked for, ``ids``.
    """
    chosen = None if doc_ids is None else set(doc_ids)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", earlier.alias("earlier"))
    if chosen is not None:
        shards = shards.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, chosen))))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                found = [(row["part"], doc, row["before"] + at, len(ids), ids.astype("<u4").tobytes())
                         for doc, at, ids in decoded(row, chosen)]
                columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(4)]
                columns.append(pa.array([zlib.crc32(f[4]) for f in found], pa.int64()))
                columns += [pa.array([f[4] for f in found], pa.binary())] * with_ids
                yield pa.record_batch(columns, ["part", "doc_id", "at", "n_tokens", "ids_crc32"] + ["ids"] * with_ids)

    schema = "part long, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    found = shards.mapInArrow(decode, schema).join(parts, "part")
    return found.select("doc_id", (F.col("earlier") + F.col("at")).alias("start"), "n_tokens", "ids_crc32",
                        *["ids"] * with_ids)
