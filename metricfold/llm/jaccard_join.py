"""Documents linked by the Jaccard similarity of their word shingles.

The global order of shingle hashes is cut into fragments.  Each fragment holds
its part of every document's set, so it alone can count in how many different
texts each of its shingles occurs.  Put together again, the counts drop every
document of which too many shingles occur nowhere else, and order the shingles
of the rest from rare to common.  Two similar sets share one of their rarest
shingles, so only documents that do are compared, again fragment by fragment:
partial overlaps are counted separately and summed for each pair.

Documents with equal sets form one class and are compared once.  Each is first
compared with one leader, the set among its possible partners whose shingles are
the most common: in a group of edited copies that is the text they were made
from.  Sets that this joins need no comparison with each other, and what two
sets have in common with their leader bounds what they can share, which leaves
few pairs to compare.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.llm.components import connected_components
from metricfold.llm.fragments import class_counts, set_key
from metricfold.llm.shingles import shingle_sets
from metricfold.llm.tables import staged, text_blocks

_SEGMENTS = 8  # fragments in which pairs are compared


def _kept(n, percent: int):
    """The least overlap of a set of n with a similar one."""
    return -(-n * percent // 100)


def rare_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, n, known, centre, segments, rare) from rows with node, text and counts.

    ``node`` is the key of the text's class; a row whose text is of another
    class, as repeated ids can bring in, is left out.  ``known`` shingles occur in other
    sets too, ``centre`` is the mean count of all; ``segments`` are the shingles by
    fragment, ``rare`` those of the rarest that any similar set must share one of.
    """

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // _SEGMENTS for k in range(1, _SEGMENTS)], np.uint64)
        for batch in text_blocks(batches):
            rows = []
            for node, own, counts in zip(batch.column("node").to_pylist(), shingle_sets(batch.column("text"), words),
                                         batch.column("counts").to_pylist(), strict=True):
                if set_key(own) != node:
                    continue
                counts = np.frombuffer(counts, np.uint8)
                first = np.argsort(counts, kind="stable")[:len(own) - _kept(len(own), percent) + 1]
                rows.append({"node": node, "n": len(own), "known": int((counts > 1).sum()), "centre": float(counts.mean()),
                             "segments": [s.view(np.int64) for s in np.split(own, np.searchsorted(own, edges))],
                             "rare": own[first[counts[first] > 1]].view(np.int64)})
            yield pa.RecordBatch.from_pylist(rows, kinds)

    longs = pa.list_(pa.int64())
    kinds = pa.schema([("node", pa.int64()), ("n", pa.int64()), ("known", pa.int64()), ("centre", pa.float64()),
                       ("segments", pa.list_(longs)), ("rare", longs)])
    return docs.select("node", "text", "counts").mapInArrow(
        rank, "node long, n long, known long, centre double, segments array<array<long>>, rare array<long>")


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``shared`` shingles and the set sizes n_a and n_b.

    ``missing`` marks for each fragment which of a's shingles b lacks, hashed to 64 bits.
    """
    parts = sets.select("node", "n", F.posexplode("segments").alias("part", "shingles"))
    left = parts.withColumnsRenamed({"node": "a", "n": "n_a", "shingles": "s_a"})
    right = parts.withColumnsRenamed({"node": "b", "n": "n_b", "shingles": "s_b"})
    partial = pairs.join(left, "a").join(right, ["b", "part"])
    lacked = F.expr("aggregate(array_except(s_a, s_b), 0L, (m, s) -> m | shiftleft(1L, cast(s & 63 as int)))")
    return partial.groupBy("a", "b", "n_a", "n_b").agg(
        F.sum(F.size(F.array_intersect("s_a", "s_b"))).alias("shared"),
        F.array(*[F.max(F.when(F.col("part") == k, lacked)) for k in range(_SEGMENTS)]).alias("missing"))


def similar(percent: int) -> Column:
    return 100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))


def links_between(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all similar sets into their components."""
    rare = sets.select("node", "n", "known", "centre", F.explode("rare").alias("shingle"))
    tops = (rare.groupBy("shingle").agg(F.max(F.struct("centre", "node")).alias("top"), F.count("*").alias("holders"))
            .filter("holders > 1").drop("holders"))
    held = staged(rare.join(tops, "shingle"), "holders")
    leaders = held.groupBy("node").agg(F.max("top")["node"].alias("leader"))
    pairs = leaders.filter("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    led = staged(overlaps(pairs, sets), "overlaps")
    links = led.filter(similar(percent)).select("a", "b")
    parts = connected_components(links)
    members = (held.join(led.select(F.col("a").alias("leader"), F.col("b").alias("node"), F.col("n_a").alias("leader_n"), "shared", "missing"), "node", "left")
               .join(parts, "node", "left")
               .select("shingle", "node", "n", "known", F.coalesce("leader", "node").alias("leader"),
                       F.coalesce("leader_n", "n").alias("leader_n"), F.coalesce("shared", "n").alias("shared"),
                       F.coalesce("missing", F.array(*[F.lit(0).cast("long")] * _SEGMENTS)).alias("missing"),
                       F.coalesce("component", "node").alias("part")))
    members = staged(members, "members")
    unjoined = members.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    members = members.join(unjoined.select("shingle"), "shingle")
    x, y = members.alias("x"), members.alias("y")
    least = lambda f: F.least(f("x"), f("y"))
    # Of what two sets share, part lies in the common leader, but for what either
    # lacks of it, and part outside.
    lacked = sum(F.bit_count(F.col("x.missing")[k].bitwiseOR(F.col("y.missing")[k])) for k in range(_SEGMENTS))
    inside = F.least("x.shared", "y.shared", F.col("x.leader_n") - lacked)
    outside = F.greatest(least(lambda s: F.col(f"{s}.known") - F.col(f"{s}.shared")), F.lit(0))
    most = F.when(F.col("x.leader") == F.col("y.leader"), inside + outside).otherwise(least(lambda s: F.col(f"{s}.known")))
    possible = 100 * most >= percent * (F.col("x.n") + F.col("y.n") - most)
    rest = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node"))
                   & (F.col("x.part") != F.col("y.part")) & possible)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    return links.unionByName(overlaps(rest, sets).filter(similar(percent)).select("a", "b"))


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Texts link when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest doc_id
    reachable by links.  A text without words has no shingles and no links.
    Repeated rows are returned as often as they occur.
    """

    def features(texts: pa.Array) -> tuple[list[np.ndarray], list[int]]:
        sets = shingle_sets(texts, words)
        return sets, [set_key(s) for s in sets]

    counted = class_counts(docs, features, lambda n: _kept(n, percent), bytes_each=6)
    all_docs = staged(counted, "shingle-counts")
    classes = (all_docs.filter("n > 0").groupBy(F.col("class_key").alias("node"))
               .agg(F.min("doc_id").alias("first_id"), F.first("counts").alias("counts")))
    # One text for each class that may have a similar one.
    texts = (docs.select(F.col("doc_id").alias("first_id"), "text")
             .join(classes.filter("counts is not null and first_id is not null"), "first_id"))
    sets = staged(rare_shingles(texts, words, percent).dropDuplicates(["node"]), "shingle-sets")
    components = connected_components(links_between(sets, percent))
    classes = classes.select("node", "first_id").join(components, "node", "left")
    classes = classes.withColumn("component", F.coalesce("component", "node"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = classes.join(smallest, "component").select(F.col("node").alias("class_key"), "component_id")
    return (all_docs.join(found, "class_key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
