"""Series compared with each other and with their own past.

Points carry ``metric``, ``tag_entries``, ``timestamp`` and ``value``.
"""

from __future__ import annotations

import json
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.functions.series import tags_json
from metricfold.operators.fleet import SERIES, minute_means
from metricfold.operators.running import running_aggregates

_RANGES = 64  # ranges of a series' values that are summed separately


def value_shifts(points: DataFrame, change_s: int, span_s: int) -> DataFrame:
    """How the values of each series differ between the ``span_s`` before and after ``change_s``.

    ``shift`` is the largest difference between the shares of points at or below
    any value (the two-sample Kolmogorov-Smirnov distance): 0 for equal
    distributions, 1 for values that don't overlap.  Series without points in
    either period are left out.  Equal values are counted before they are ordered, and
    a series' values are ordered in ranges, so a busy series takes many tasks.
    """
    near = points.where(F.col("timestamp").between(change_s - span_s, change_s + span_s - 1))
    after = F.col("timestamp") >= change_s
    series = F.struct(*SERIES).alias("series")
    values = near.groupBy(series, "value").agg(F.count_if(~after).alias("before"), F.count_if(after).alias("after"))
    totals = near.groupBy(series).agg(
        F.count_if(~after).alias("points_before"), F.count_if(after).alias("points_after"),
        F.avg(F.when(~after, F.col("value"))).alias("mean_before"), F.avg(F.when(after, F.col("value"))).alias("mean_after"),
        F.min("value").alias("low"), F.max("value").alias("high")).where("points_before > 0 and points_after > 0")
    # Halves, since the distance of two doubles may exceed the largest one.
    place = F.try_divide(F.col("value") / 2 - F.col("low") / 2, F.col("high") / 2 - F.col("low") / 2)
    ordered = running_aggregates(values.join(totals, "series"), ["series"], ["value"], F.floor(F.coalesce(place, F.lit(0.0)) * _RANGES),
                                 {"before_sum": ("sum", F.col("before")), "after_sum": ("sum", F.col("after"))})
    apart = F.abs(F.col("before_sum") / F.col("points_before") - F.col("after_sum") / F.col("points_after"))
    measures = ["points_before", "points_after", "mean_before", "mean_after"]
    return ordered.groupBy("series", *measures).agg(F.max(apart).alias("shift")).select("series.*", *measures, "shift")


def host_correlations(points: DataFrame, least: int = 10, tag: str = "host") -> DataFrame:
    """Pearson correlation of the minute means of every two series that share a host.

    Pairs with fewer than ``least`` common minutes are left out.  The correlation is
    null where either series is constant but for rounding.  Series meet minute by
    minute, so a host with many points is spread over many tasks.
    """
    host = F.try_element_at(F.map_from_entries("tag_entries"), F.lit(tag))
    means = (minute_means(points).withColumn("host", host).where("host is not null")
             .withColumn("id", F.xxhash64(F.to_json(F.struct(*SERIES)))))
    names = means.select("host", "id", *SERIES).distinct().select(
        "host", "id", F.struct("metric", tags_json(F.col("tag_entries")).alias("tags")).alias("name"))
    side = lambda s: means.select("host", "start_ms", F.col("id").alias(f"id_{s}"), F.col("mean").alias(s))
    # Null for a constant series, and with it the correlation.
    deviation = lambda s: F.when(F.stddev_samp(s) > 1e-9 * F.abs(F.avg(s)), F.stddev_samp(s))
    pairs = (side("x").join(side("y"), ["host", "start_ms"]).where("id_x < id_y").groupBy("host", "id_x", "id_y")
             .agg(F.count("*").alias("minutes"), (F.covar_samp("x", "y") / deviation("x") / deviation("y")).alias("correlation"))
             .where(F.col("minutes") >= least))
    for s in "xy":
        pairs = pairs.join(names.withColumnsRenamed({"id": f"id_{s}", "name": f"name_{s}"}), ["host", f"id_{s}"])
    a, b = F.least("name_x", "name_y"), F.greatest("name_x", "name_y")
    return pairs.select("host", a["metric"].alias("metric_a"), a["tags"].alias("tags_a"), b["metric"].alias("metric_b"),
                        b["tags"].alias("tags_b"), "minutes", "correlation")


def folded(text: str | None) -> str | None:
    """``text`` without differences of case, Unicode form and outer white space."""
    return None if text is None else unicodedata.normalize("NFC", text.lower()).strip()


def folded_series(metric: Column, tags: Column) -> Column:
    """A text that series share if they differ only in case, Unicode form and outer white space."""

    @F.pandas_udf("string")
    def fold(metrics: pd.Series, tags: pd.Series) -> pd.Series:
        pairs = [None if t is None else sorted({(folded(k), folded(v)) for k, v in json.loads(t).items()}) for t in tags]
        return pd.Series([json.dumps([folded(m), p]) for m, p in zip(metrics, pairs, strict=True)], dtype=object)

    return fold(metric, tags)


def split_series(points: DataFrame) -> DataFrame:
    """Series written in several ways, each with the way that has the most points.

    Ties go to the smallest metric, then tags.  Only one row for each series is folded.
    """
    series = (points.groupBy(*SERIES).agg(F.count("*").alias("points"))
              .select("metric", tags_json(F.col("tag_entries")).alias("tags_json"), "points"))
    series = series.withColumn("folded", folded_series(F.col("metric"), F.col("tags_json")))
    mains = (series.groupBy("folded").agg(F.count("*").alias("ways"), F.min(F.struct(-F.col("points"), "metric", "tags_json")).alias("main"))
             .where("ways > 1"))
    return series.join(mains, "folded").select("metric", "tags_json", "points", F.col("main.metric").alias("main_metric"),
                                               F.col("main.tags_json").alias("main_tags_json"))
