"""Draw the documents that look most like a target collection, at random by importance.

Each run of one to three words is a feature, counted in hashed buckets over
the whole collection and over the target.  A bucket's gain is the scaled log
ratio of its smoothed shares; a document's weight is the sum of the gains of its
features.  Random noise that follows the Gumbel law turns the highest scores into
a sample without replacement in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.llm.plain_words import split_words
from metricfold.llm.radix_sort import radix_ranks
from metricfold.llm.tables import staged, text_blocks

BUCKETS = 10_000
LONGEST_RUN = 3  # words of a feature
_SCALE = 1000  # weights and scores are whole thousandths


def _shift_tables() -> np.ndarray:
    """What 1, 2, 4, ... zero bytes behind it make of a CRC-32, for each of its four bytes."""
    table = np.zeros((32, 4, 256), np.uint32)
    ones = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        ones = (ones >> 1) ^ np.where(ones & 1, np.uint32(0xEDB88320), np.uint32(0))
    table[0, 0] = ones
    for k in range(1, 4):  # a higher byte only moves down
        table[0, k] = np.arange(256, dtype=np.uint32) << np.uint32(8 * (k - 1))
    for power in range(1, 32):
        for k in range(4):
            table[power, k] = _apply(table[power - 1], table[power - 1, k])
    return table


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = table[0][crc & 255]
    for k in range(1, 4):
        out ^= table[k][(crc >> np.uint32(8 * k)) & 255]
    return out


_SHIFTS = _shift_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts end to end, from those of both parts and the right one's bytes."""
    out = left.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        moved = np.flatnonzero((length >> power) & 1)
        out[moved] = _apply(_SHIFTS[power], out[moved])
    return out ^ right


def feature_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of all features, an array for each run length, and the bounds of each text's words.

    The run that starts at word k has its bucket at place k; where no run of that
    length starts, the bucket is ``BUCKETS``.
    """
    words = split_words(texts)
    distinct = [w.encode() for w in words.distinct.to_pylist()]
    alone = np.array([zlib.crc32(w) for w in distinct], np.uint32)
    spaced = np.array([zlib.crc32(b" " + w) for w in distinct], np.uint32)
    length = np.array([len(w) + 1 for w in distinct], np.int64)
    crc, buckets = alone[words.codes], []
    for n in range(1, LONGEST_RUN + 1):
        if n > 1:
            following = words.codes[n - 1:]
            crc = joined_crc(crc[:len(following)], spaced[following], length[following])
        found = np.full(len(words.codes), BUCKETS)
        found[:len(crc)] = crc % BUCKETS
        found[~words.runs(n)] = BUCKETS
        buckets.append(found)
    return buckets, words.bounds


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket.

    Tasks count their own texts first, so that a row for each bucket and task is
    shuffled, and the driver gets one row for each bucket.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in text_blocks(batches):
            for found in feature_buckets(batch.column("text"))[0]:
                total += np.bincount(found, minlength=BUCKETS + 1)
        yield pa.record_batch({"bucket": pa.array(range(BUCKETS), pa.int32()), "n": pa.array(total[:BUCKETS])})

    totals = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in totals.collect():
        out[bucket] = n
    return out


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log ratio of each bucket's share in the target to that in the collection, rounded down."""
    all_counts, all_target = float(counts.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(_SCALE * math.log((t + 1) * all_counts / ((s + 1) * all_target)))
                     for s, t in zip(counts.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; texts without words weigh 0."""
    padded = np.append(gains, 0)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            buckets, bounds = feature_buckets(batch.column("text"))
            n = np.diff(bounds)
            total = np.concatenate([[0], np.cumsum(sum(padded[found] for found in buckets))])
            features = sum(np.maximum(n - k, 0) for k in range(LONGEST_RUN))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(n), "n_features": pa.array(features),
                                   "weight": pa.array((total[bounds[1:]] - total[bounds[:-1]]).astype(np.int64))})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, n_words long, n_features long, weight long"))


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Scaled noise of the Gumbel law that depends on the id and seed alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id.cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-_SCALE * F.log(-F.log((h + 0.5) / 2.0 ** 32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    ``percent`` of the documents with at least ``least_words`` words are drawn:
    those with the highest scores, equal ones by ascending id.  ``rank`` counts
    them from 1 and is null for all others.  A null text is an empty one; a null
    id comes before all others; repeated rows are drawn one by one.  Only
    ``text`` is read of ``target``; an empty one gives each bucket the same share.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "weights")
    eligible = scored.filter(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    ranks = radix_ranks(eligible.select("row", "score", "doc_id"), [("score", False), ("doc_id", True)])
    ranks = ranks.filter(F.col("rank") <= drawn).select("row", "rank")
    return scored.join(ranks, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")
