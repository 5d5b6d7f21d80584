"""Bounded-memory estimates: distinct series, value quantiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricfold.functions.series import tags_json
from metricfold.session import shared_dir


def series_cardinality(points: DataFrame, group_cols: list, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct series per group.

    The hashed struct carries a null flag: a plain ``approx_count_distinct``
    would skip absent tags, and a null and an empty tag list hash alike.
    """
    ident = F.struct(F.col("tag_entries").isNull().alias("absent"), F.col("tag_entries"))
    return points.groupBy(*group_cols).agg(
        F.approx_count_distinct(ident, rsd).cast("double").alias("series_est"))


def value_quantiles(points: DataFrame, group_cols: list, quantiles=(0.5, 0.9, 0.99),
                    accuracy: int = 1000) -> DataFrame:
    """Greenwald-Khanna quantiles per group; rank error at most ``1/accuracy``.

    NaN values are left out; every returned value is one of the group's values.
    """
    vals = points.where(~F.isnan("value"))
    q = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select(*group_cols, "points", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Each counter undercounts its item by at most ``n / (capacity + 1)`` where
    ``n`` is the partition's row count; memory stays at ``capacity`` counters
    plus one Arrow batch.  The last row of the output carries ``n`` itself,
    flagged by ``is_total``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            total += len(pdf)
            batch = pdf.groupby(["metric", "tags_json"], dropna=False, sort=False).size()
            for key, n in batch.items():
                key = tuple(None if isinstance(x, float) else x for x in key)
                counters[key] = counters.get(key, 0) + int(n)
            if len(counters) > capacity:
                # The Misra-Gries decrement: subtract the (capacity+1)-th
                # largest count from every counter and drop those at zero.
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        rows = [(m, t, c, False) for (m, t), c in counters.items()]
        rows.append((None, None, total, True))
        yield pd.DataFrame(rows, columns=["metric", "tags_json", "count", "is_total"])
    return run


SUMMARY = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("tags_json", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("is_total", T.BooleanType()),
])


def heavy_hitters(points: DataFrame, report_share: float = 0.01, ignore_share: float = 0.005,
                  capacity: int = 1000) -> DataFrame:
    """Series holding more than ``report_share`` of all rows, in one pass.

    Every partition keeps a Misra-Gries summary of ``capacity`` counters; the
    summaries are summed per series, so at most ``capacity + 1`` rows per
    partition cross the shuffle.  Summed counters undercount by at most
    ``N / (capacity + 1)``.  A series is reported when its counter exceeds the
    midpoint of the two shares: with ``capacity = 1000`` every series above
    1% of ``N`` has a counter above 0.9% and none below 0.5% reaches 0.75%.
    ``points_est`` adds half the error bound back, so it is within
    ``N / (2 (capacity + 1))`` of the exact count.
    """
    if (capacity + 1) * (report_share - ignore_share) < 2:
        raise ValueError("capacity too small to separate the two shares")
    flat = points.select("metric", tags_json(F.col("tag_entries")).alias("tags_json"))
    summaries = flat.mapInPandas(_misra_gries(capacity), SUMMARY)
    merged = summaries.groupBy("is_total", "metric", "tags_json").agg(F.sum("count").alias("count"))
    # The total and the report both read the few merged counters: compute them once.
    shared_dir(points.sparkSession)
    merged = merged.checkpoint()
    n = merged.where("is_total").select(F.sum("count")).scalar()
    cut = n * F.lit((report_share + ignore_share) / 2)
    half_err = n / F.lit(2 * (capacity + 1))
    hot = merged.where(~F.col("is_total") & (F.col("count") > cut))
    return hot.select("metric", "tags_json",
                      F.round(F.col("count") + half_err).cast("bigint").alias("points_est"))
