"""Exact top-k search by inner product over an impact-ordered index.

Integer vectors are indexed in blocks.  A block's postings say, for each
dimension, which vectors have a component there; they are grouped into segments
by how large the components are, their impact.  A search adds up segment after
segment from the largest impacts down.  What is still to come is bounded by the
lengths of the remaining parts.  The search stops once the bounds prove so many
vectors to be no members that scoring the others exactly takes less than going on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricfold.llm.tables import staged
from metricfold.llm.vectors import matrix

_TOGETHER = 128  # queries whose running scores stay in a processor's cache
_CUTS = np.array([1 / 2, 1 / 4, 1 / 8, 1 / 16, 1 / 32, 0.0])  # least impact of each segment, of the block's largest


def posting_segments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all non-zero components by segment and dimension, and how many each of these has."""
    size, width = np.abs(vectors), vectors.shape[1]
    segment = (size[:, :, None] < _CUTS * size.max(initial=0)).sum(axis=2)
    row, dimension = np.nonzero(vectors)
    place = segment[row, dimension] * width + dimension
    return row[np.argsort(place, kind="stable")], np.bincount(place, minlength=len(_CUTS) * width)


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 postings: np.ndarray, lengths: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's k best in the block, ties to smaller ids.

    Scores are exact 64-bit integers; a vector with the query's id is left out.
    """
    asked, width = queries.T.astype(np.float32), vectors.shape[1]
    query_lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    own = ids[:, None] == query_ids
    scores, members = np.zeros((len(ids), len(query_ids)), np.float32), ~own
    left = (vectors.astype(float) ** 2).sum(axis=1)  # squared length of what isn't added up yet
    rounding = np.sqrt(left) * (width + 1) * 2.0 ** -22  # bounds the error of sums in single precision
    k_th, ahead = min(k, len(ids)) - 1, len(postings)
    for place, rows in enumerate(np.split(postings, np.cumsum(lengths)[:-1])):
        values = vectors[rows, place % width]
        scores[rows] += values.astype(np.float32)[:, None] * asked[place % width]
        left[rows] -= values.astype(float) ** 2
        ahead -= len(rows)
        if place % width == width - 1:  # a segment ends
            slack = (np.sqrt(np.maximum(left, 0)) + rounding)[:, None] * query_lengths
            sure = np.where(own, -np.inf, scores - slack)
            least = -np.partition(-sure, k_th, axis=0)[k_th]
            members = ~own & (scores + slack >= least)
            if members.sum() * width <= ahead * len(query_ids):  # scoring them exactly takes less than going on
                break
    for query, query_id, column in zip(queries, query_ids, members.T, strict=True):
        at = np.flatnonzero(column)
        exact = vectors[at] @ query
        best = np.lexsort((ids[at], -exact))[:k]
        for i in best:
            yield int(query_id), int(ids[at[i]]), int(exact[i])


def _blocks(vectors: DataFrame, number: int, name: str) -> DataFrame:
    """Vectors of one length dealt into blocks, each a row with its ``name`` and ``width``."""
    return (vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias(name), F.size("vector").alias("width"))
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias(f"{name}_rows")))


def index_vectors(vectors: DataFrame, block: int = 8192) -> DataFrame:
    """The index: a row for each block of about ``block`` vectors, with its vectors and postings."""
    def add_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                found = posting_segments(matrix(batch.column("block_rows")[n].values.field("vector"), np.int64))
                row = batch.slice(n, 1)
                for name, values in zip(("postings", "lengths"), found, strict=True):
                    row = row.append_column(name, pa.array([values.astype(np.int32)], pa.list_(pa.int32())))
                yield row

    packed = _blocks(vectors, max(1, -(-vectors.count() // block)), "block")
    return packed.mapInArrow(add_postings, "block long, width int, block_rows array<struct<vec_id: long, vector: array<long>>>, "
                                           "postings array<int>, lengths array<int>")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 8192,
                query_block: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k highest inner products of each query.

    Both tables hold ``vec_id`` and ``vector``, an array of longs; vectors are
    compared with those of their length.  Rows without an id are left out, and
    of queries with one id one is kept.  The index is written once; every block of
    queries meets every block of it in a task of its own, and only k rows of each go on.
    """
    keyed = lambda df: df.filter("vec_id is not null and vector is not null")
    queries = keyed(queries).dropDuplicates(["vec_id"])
    index = staged(index_vectors(keyed(vectors), block), "vector-index")
    query_blocks = max(1, -(-queries.count() // query_block))
    pairs = (index.withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
             .join(_blocks(queries, query_blocks, "query"), ["query", "width"])
             .select("block_rows", "postings", "lengths", "query_rows"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                rows, asked = (batch.column(c)[n].values for c in ("block_rows", "query_rows"))
                postings, lengths = (batch.column(c)[n].values.to_numpy() for c in ("postings", "lengths"))
                queries, query_ids = matrix(asked.field("vector"), np.int64), asked.field("vec_id").to_numpy()
                vectors, ids = matrix(rows.field("vector"), np.int64), rows.field("vec_id").to_numpy()
                found = [f for q in range(0, len(queries), _TOGETHER)
                         for f in search_block(queries[q:q + _TOGETHER], query_ids[q:q + _TOGETHER], vectors, ids, postings, lengths, k)]
                yield pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])

    found = pairs.repartition(index.count() * query_blocks).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
