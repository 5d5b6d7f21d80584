"""Exact nearest-rank percentiles per group without sorting whole groups.

The nearest-rank ``q`` percentile of ``n`` values is the value at 1-based
rank ``ceil(q * n)`` in ascending order.  Sorting a whole group in one task
does not survive a group that holds a third of the data, so the work is done
in three distributed passes:

1. a Greenwald-Khanna sketch per group (``percentile_approx``) brackets the
   target rank between two of the group's values;
2. one scan counts the values below the bracket and keeps the few values
   inside it (about ``6 n / accuracy`` of them);
3. only those candidates are ranked, per group and percentile.

Groups smaller than ``10 * accuracy`` skip the bracket and rank all values,
which is where the sketch's guarantee is weakest and sorting is cheap.

The ``(group, value)`` projection is read by every pass, so it is
checkpointed once to the shared checkpoint folder: the upstream work (for
example decoding raw records) runs once, and the lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricfold.session import shared_dir


def nearest_rank(df: DataFrame, group_cols: list[str], value_col: str,
                 percentiles: dict[str, float], accuracy: int = 10000,
                 materialize: bool = True) -> DataFrame:
    """One row per group: ``group_cols``, ``n`` and one column per percentile."""
    names = list(percentiles)
    g = F.struct(*[F.col(c) for c in group_cols])
    data = df.select(g.alias("_g"), F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    if materialize:
        shared_dir(df.sparkSession)
        data = data.checkpoint(eager=True)
    probs = []
    for name in names:
        q = percentiles[name]
        probs += [max(0.0, q - 3.0 / accuracy), min(1.0, q + 3.0 / accuracy)]
    sk = data.groupBy("_g").agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx("_v", probs, accuracy).alias("_s"))
    bounds = sk.select("_g", "n", *[
        c for i, name in enumerate(names) for c in (
            F.when(F.lit(percentiles[name] - 3.0 / accuracy) <= 0, F.lit(None))
             .otherwise(F.col("_s")[2 * i]).alias(f"_lo_{name}"),
            F.when(F.lit(percentiles[name] + 3.0 / accuracy) >= 1, F.lit(None))
             .otherwise(F.col("_s")[2 * i + 1]).alias(f"_hi_{name}"),
            F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(percentiles[name]))).alias(f"_r_{name}"))])

    joined = data.join(bounds, "_g")
    below = joined.groupBy("_g").agg(*[
        F.sum(F.when(F.col("_v") < F.col(f"_lo_{name}"), 1).otherwise(0)).alias(f"_b_{name}")
        for name in names])

    cands = None
    for name in names:
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        inside = (lo.isNull() | (F.col("_v") >= lo)) & (hi.isNull() | (F.col("_v") <= hi))
        part = joined.where(inside).select("_g", F.lit(name).alias("_q"), "_v",
                                           F.col(f"_r_{name}").alias("_r"))
        cands = part if cands is None else cands.unionByName(part)
    ranked = cands.withColumn("_i", F.row_number().over(
        Window.partitionBy("_g", "_q").orderBy("_v")))
    picked = ranked.join(below, "_g").where(
        F.col("_i") == F.col("_r") - F.coalesce(
            F.element_at(F.create_map(*[x for name in names for x in (F.lit(name), F.col(f"_b_{name}"))]),
                         F.col("_q")), F.lit(0)))
    wide = picked.groupBy("_g").pivot("_q", names).agg(F.first("_v"))
    out = bounds.select("_g", "n").join(wide, "_g", "left")
    missed = F.raise_error(F.lit("a percentile lies outside its bracket"))
    return out.select(*[F.col(f"_g.{c}").alias(c) for c in group_cols], "n",
                      *[F.coalesce(F.col(q), missed.cast(wide.schema[q].dataType)).alias(q) for q in names])
