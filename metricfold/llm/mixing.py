"""Mixing sources to target weights with exact quotas.

The documents of a source are put in a fixed random order, and its target is
taken from that order: once through, and again from the start where the target
exceeds what the source has.  What is taken is counted in blocks of words.  A
splitting tree hands the blocks to output shards: at each node the quota of
every source is divided between the two halves by a multivariate hypergeometric
draw, so each shard gets a random mix while every quota is kept exactly.  Blocks
are assigned in permuted order and documents are shuffled inside their shard.

Built-in expressions only; rows that share a source are spread over buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS = 1024  # parts of a source's random order that are summed separately


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_no, source_size, target) with targets in words.

    The sources, by code point and null last, take the weights in turn.  They
    share ``share`` times all words by weight, but none more than ``most``
    times its own; what that cuts off is shared among the others by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    totals = totals.select("source", "source_size", F.row_number().over(by_name).alias("source_no"),
                           F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
                           (F.col("source_size") * most).alias("cap"))
    # Fill from the source that is capped first: the level reached is the
    # highest one at which earlier caps and the remaining weights use all words.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everyone = Window.partitionBy(F.lit(1))
    capped = F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * share - F.coalesce(capped, F.lit(0.0))) / left
    return (totals.withColumn("level", level).withColumn("level", F.max("level").over(everyone))
            .select("source", "source_no", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def take_words(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
               most: float = 2.0, seed: int = 17, slack: float = 0.0) -> DataFrame:
    """``sized`` with the words that the mix takes of each document.

    Needs ``doc_id``, ``source`` and ``size``.  Adds source_no, source_size,
    target, and ``copies``: for each time the document is taken, the words taken
    (all but for the last one of a source) and the place in the source's quota.
    The same rows give the same result on every run; repeated rows each count.

    The last one is taken or left whole, whichever is nearer to the target, if
    that misses the target by at most ``slack`` times the target.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = sized.withColumn("_order", order).withColumn("_bucket", F.pmod(F.shiftright("_order", 20), F.lit(_BUCKETS)))
    sums = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "_bucket", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    starts = sums.join(source_targets(sized, weights, share, most).withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    starts = starts.withColumnsRenamed({"source": "_source", "_bucket": "_start_bucket"})
    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("_place", F.sum("size").over(within) - F.col("size"))
              .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_start_bucket")))
              .withColumn("_place", F.col("_place") + F.col("_before")))
    quota = F.round("target").cast("long")

    def nearest(words: Column) -> Column:
        rest = F.col("size") - words
        whole = (words > 0) & (F.least(words, rest) <= slack * F.col("target"))
        return F.when(whole, F.when(words >= rest, F.col("size")).otherwise(0)).otherwise(words)

    copies = F.transform(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)), lambda n: F.struct(
        (n * F.col("source_size") + F.col("_place")).alias("place"),
        nearest(F.least(F.col("size"), quota - n * F.col("source_size") - F.col("_place"))).alias("words")))
    return (placed.withColumn("copies", F.filter(copies, lambda c: c["words"] > 0))
            .drop("_order", "_bucket", "_place", "_before", "_source", "_start_bucket"))


def split_quotas(blocks: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """(shard, source_no, quota): the blocks of each source that each shard gets.

    ``blocks`` has one row per source with ``source_no`` and ``quota``.  A node
    fills the places of its left half from one source after the other.  How many
    a source gets follows the hypergeometric distribution given what is left,
    so together the counts are multivariate hypergeometric.

    A count is drawn among all values within eight standard deviations of the
    mean, by the ratios of neighbouring probabilities; the work for a source thus
    grows with the root of its quota.  From 1,024 nodes on, a level is spread over tasks.
    """
    root = blocks.filter("quota > 0").agg(F.array_sort(F.collect_list(F.struct("source_no", "quota"))).alias("quotas"))
    nodes = root.select(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("leaves"), "quotas")
    total = "aggregate(quotas, 0L, (s, q) -> s + q.quota)"
    # s.rest blocks are left, q.quota of them this source's, for s.open places.
    mean = "(s.open * q.quota / s.rest)"
    reach = f"(8 + 8 * sqrt({mean} * (1 - q.quota / s.rest) * (1 - s.open / s.rest)))"
    least = f"greatest(0L, s.open + q.quota - s.rest, cast(floor({mean} - {reach}) as bigint))"
    most = f"least(s.open, q.quota, cast(ceil({mean} + {reach}) as bigint))"
    ratio = "(q.quota - k + 1D) * (s.open - k + 1D) / (k * (s.rest - q.quota - s.open + k + 0D))"
    chance = f"pmod(xxhash64({seed}L, first, leaves, q.source_no, k), 1000000007L) / 1000000007D"
    count = f"""
      aggregate(sequence({least}, {most}), named_struct('weight', 0D, 'sum', 0D, 'n', 0L),
        (t, k) -> transform(array(if(t.sum = 0, 1D, t.weight * {ratio})), w -> named_struct(
          'weight', w, 'sum', t.sum + w, 'n', if({chance} * (t.sum + w) < w, k, t.n)))[0],
        t -> t.n)"""
    draw = f"""
      aggregate(quotas,
        named_struct('open', {total} * (leaves div 2) div leaves, 'rest', {total}, 'left', cast(array() as array<bigint>)),
        (s, q) -> transform(array({count}), n -> named_struct(
          'open', s.open - n, 'rest', s.rest - q.quota, 'left', array_append(s.left, n)))[0],
        s -> s.left)"""
    for level in range((shards - 1).bit_length()):
        if level == 10:
            nodes = nodes.repartition("first")
        halves = nodes.withColumn("left", F.expr(f"if(leaves > 1, {draw}, null)"))
        nodes = halves.select(F.explode(F.expr("""
          if(leaves = 1, array(named_struct('first', first, 'leaves', leaves, 'quotas', quotas)), array(
            named_struct('first', first, 'leaves', leaves div 2, 'quotas', filter(
              transform(quotas, (q, i) -> named_struct('source_no', q.source_no, 'quota', left[i])), q -> q.quota > 0)),
            named_struct('first', first + leaves div 2, 'leaves', leaves - leaves div 2, 'quotas', filter(
              transform(quotas, (q, i) -> named_struct('source_no', q.source_no, 'quota', q.quota - left[i])), q -> q.quota > 0))))
        """)).alias("node")).select("node.*")
    return nodes.select(F.col("first").alias("shard"), F.inline("quotas"))


def mix_sources(taken: DataFrame, block_words: int = 65_536, shard_blocks: int = 64, seed: int = 17) -> DataFrame:
    """The mixed collection: a row for each time a document of ``take_words`` is taken.

    Adds ``words`` (taken of it), ``shard`` and ``shard_order``, its random
    place in the shard.  A block holds the documents that start in its words.
    """
    quota = F.ceil(F.round("target") / block_words).cast("long")
    blocks = taken.groupBy("source_no").agg(F.max(quota).alias("quota"))
    total = blocks.agg(F.sum("quota")).first()[0] or 0
    shards = split_quotas(blocks, max(1, -(-total // shard_blocks)), seed)
    before = F.coalesce(F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slots = (shards.withColumn("_first", before).filter("quota > 0")
             .select("shard", F.col("source_no").alias("_no"), F.explode(F.sequence("_first", F.col("_first") + F.col("quota") - 1)).alias("_slot")))
    copy = taken.select("*", F.posexplode("copies").alias("_copy", "_taken")).drop("copies")
    block = F.floor(F.col("_taken.place") / block_words)
    # A prime step visits every block of a source once, in scattered order.
    slot = F.pmod(block * 1_000_003 + seed, quota)
    return (copy.withColumn("_at", slot)
            .join(slots, (F.col("source_no") == F.col("_no")) & (F.col("_at") == F.col("_slot")))
            .withColumn("words", F.col("_taken.words"))
            .withColumn("shard_order", F.xxhash64(F.lit(seed), "doc_id", "size", "_copy"))
            .drop("_no", "_at", "_slot", "_copy", "_taken"))
