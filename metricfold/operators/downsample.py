"""Per-series, per-window statistics: the core aggregation.

Six statistics are kept per series and window:

* ``count`` -- points, duplicates included
* ``sum``   -- plain double sum
* ``max``, ``min`` -- extremes; NaN ranks above every number, so a NaN makes
  ``max`` NaN, and ``min`` ignores NaN unless every value is NaN
* ``last``  -- the value of the point that arrived last (highest order key)
* ``avg``   -- ``sum / count``

``semantics="literal"`` reproduces what the live job publishes instead:
``max`` starts at 0.0 and never wins against NaN, so it is the largest of 0.0
and the non-NaN values, and ``min`` always equals ``last``.

The aggregation is one ``groupBy`` with partial (map-side) aggregation, so a
hot series costs one partial row per map task, not one row per point, and only
partial rows cross the single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.functions.series import tags_json
from metricfold.functions.timecols import window_start_ms

SEMANTICS = ("intended", "literal")


def literal_max(value: Column) -> Column:
    """Largest of 0.0 and the non-NaN values, as the published ``max``."""
    return F.greatest(F.lit(0.0), F.max(F.when(~F.isnan(value), value)))


def stat_aggs(value: Column, order: Column, semantics: str = "intended") -> list[Column]:
    """Aggregate expressions for count, sum, max, min and last."""
    if semantics not in SEMANTICS:
        raise ValueError(f"semantics must be one of {SEMANTICS}")
    last = F.max_by(value, order)
    if semantics == "literal":
        return [F.count(F.lit(1)).alias("count"), F.sum(value).alias("sum"),
                literal_max(value).alias("max"), last.alias("min"), last.alias("last")]
    return [F.count(F.lit(1)).alias("count"), F.sum(value).alias("sum"),
            F.max(value).alias("max"), F.min(value).alias("min"), last.alias("last")]


def with_avg(df: DataFrame) -> DataFrame:
    return df.withColumn("avg", F.col("sum") / F.col("count"))


def window_stats(points: DataFrame, size_s: int = 10, order_col: str | Column = "seq",
                 semantics: str = "intended", value_col: str = "value") -> DataFrame:
    """Statistics per ``(metric, tag_entries)`` and ``size_s``-second window.

    ``points`` needs ``metric``, ``tag_entries``, ``timestamp`` (epoch
    seconds), the value column and the arrival-order column(s).  Returns
    ``metric, tag_entries, start_ms, end_ms, count, sum, max, min, last, avg``.
    """
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    value = F.col(value_col).cast("double")
    keyed = points.withColumn("start_ms", window_start_ms(F.col("timestamp"), size_s))
    out = keyed.groupBy("metric", "tag_entries", "start_ms").agg(*stat_aggs(value, order, semantics))
    out = out.withColumn("end_ms", F.col("start_ms") + F.lit(size_s * 1000))
    return with_avg(out).select("metric", "tag_entries", "start_ms", "end_ms",
                                "count", "sum", "max", "min", "last", "avg")


def series_stats(points: DataFrame, order_col: str = "seq") -> DataFrame:
    """All-time statistics per series, plus the first and last event time."""
    value = F.col("value")
    out = points.groupBy("metric", "tag_entries").agg(
        *stat_aggs(value, F.col(order_col)),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return with_avg(out)


def flatten(df: DataFrame) -> DataFrame:
    """Replace ``tag_entries`` with its compact JSON text, keeping column order."""
    cols = [tags_json(F.col("tag_entries")).alias("tags_json") if c == "tag_entries" else F.col(c)
            for c in df.columns]
    return df.select(*cols)
