"""What stands out among series: their own recent past, their limits, and their group's sum.

Points carry ``metric``, ``tag_entries``, ``timestamp`` and a finite ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.functions.timecols import window_start_ms
from metricfold.operators.running import running_aggregates

SERIES = ("metric", "tag_entries")


def finite(value: Column) -> Column:
    """Neither NaN nor infinite; NaN ranks above every number."""
    return F.abs(value) < float("inf")


def minute_means(points: DataFrame, size_s: int = 60) -> DataFrame:
    """Mean and number of points per series and minute."""
    return points.groupBy(*SERIES, window_start_ms(F.col("timestamp"), size_s).alias("start_ms")).agg(
        F.avg("value").alias("mean"), F.count("*").alias("points"))


def sharp_departures(points: DataFrame, baseline: int = 30, least: int = 10, deviations: float = 3.0,
                     size_s: int = 60) -> DataFrame:
    """Minutes whose mean lies far from the series' own ``baseline`` minutes before.

    The baseline are the means of those of these minutes that have data, at
    least ``least`` of them.  A minute is listed when it departs from their average by more than
    ``deviations`` sample standard deviations.  Deviations below a billionth of the average are
    rounding noise and count as none, so a constant series reports any change.

    Windows run over minutes, not points, so a series that reports often isn't slower.
    """
    size_ms = size_s * 1000
    before = Window.partitionBy(*SERIES).orderBy("start_ms").rangeBetween(-baseline * size_ms, -size_ms)
    means = minute_means(points, size_s).select(
        *SERIES, "start_ms", "mean", F.count("*").over(before).alias("minutes"),
        F.avg("mean").over(before).alias("baseline_mean"), F.stddev_samp("mean").over(before).alias("baseline_sd"))
    noise = F.col("baseline_sd") < 1e-9 * F.abs("baseline_mean")
    means = means.withColumn("baseline_sd", F.when(noise, 0.0).otherwise(F.col("baseline_sd")))
    far = F.abs(F.col("mean") - F.col("baseline_mean")) > deviations * F.col("baseline_sd")
    return means.where((F.col("minutes") >= least) & far).drop("minutes")


def rollup_by_tag(points: DataFrame, tag: str, size_s: int = 60) -> DataFrame:
    """All series of a metric that share a value of ``tag``, combined per minute.

    Each series counts with its mean of the minute, however often it reports.
    Series without the tag form a group of their own, as do those without a metric.
    """
    value = F.try_element_at(F.map_from_entries("tag_entries"), F.lit(tag))
    return minute_means(points, size_s).groupBy("metric", value.alias("tag_value"), "start_ms").agg(
        F.count("*").alias("series"), F.sum("points").alias("points"), F.sum("mean").alias("total"),
        F.avg("mean").alias("mean"), F.max("mean").alias("max"), F.min("mean").alias("min"))


def one_per_time(points: DataFrame) -> DataFrame:
    """Of a series' points with equal event times, the one that arrived last."""
    return points.groupBy(*SERIES, "timestamp").agg(F.max_by("value", "seq").alias("value"))


def held_hours(points: DataFrame, hold_s: int = 300, chunk_s: int = 3600) -> DataFrame:
    """Totals per series and hour that weigh each value by how long it held.

    A value holds until the series' next point, but for ``hold_s`` at most.
    ``covered_s`` are the seconds in which any value held, ``total`` is in value
    times seconds, and ``mean`` their quotient.

    The next point is found chunk by chunk of time, so that a series with a large part
    of all points is shared among tasks.
    """
    back = one_per_time(points).withColumn("_back", -F.col("timestamp"))
    after = running_aggregates(back, list(SERIES), ["_back"], F.floor(F.col("_back") / chunk_s),
                               {"_next": ("max", F.col("_back"))}, include_current=False)
    limit = F.col("timestamp") + hold_s
    until = F.least(limit, F.coalesce(-F.col("_next"), limit))
    hour = lambda t: F.floor(t / 3600)
    held = after.withColumn("_until", until).withColumn("_hour", F.explode(F.sequence(hour(F.col("timestamp")), hour(F.col("_until") - 1))))
    seconds = F.least(F.col("_until"), (F.col("_hour") + 1) * 3600) - F.greatest(F.col("timestamp"), F.col("_hour") * 3600)
    out = held.withColumn("_s", seconds).groupBy(*SERIES, (F.col("_hour") * 3_600_000).alias("hour_ms")).agg(
        F.sum("_s").alias("covered_s"), F.sum(F.col("value") * F.col("_s")).alias("total"))
    return out.withColumn("mean", F.col("total") / F.col("covered_s"))


def episodes_above(points: DataFrame, limits: dict[str, float], hold_s: int = 300, chunk_s: int = 3600) -> DataFrame:
    """When each series stayed above its metric's limit for at least ``hold_s`` seconds.

    An episode is a longest run of successive points that are all above the
    limit, none more than ``hold_s`` after the one before.  Metrics without a
    limit are left out.  Runs are numbered chunk by chunk of time, so that no task holds a
    whole series.
    """
    limit = F.coalesce(*[F.when(F.col("metric") == name, F.lit(float(most))) for name, most in limits.items()])
    points = one_per_time(points.where(F.col("metric").isin(*limits))).withColumn("_above", F.col("value") > limit)
    ts, chunk = F.col("timestamp"), F.floor(F.col("timestamp") / chunk_s)
    before = running_aggregates(points, list(SERIES), ["timestamp"], chunk, {
        "_last": ("max", ts), "_last_below": ("max", F.when(~F.col("_above"), ts))}, include_current=False)
    goes_on = (ts - F.col("_last") <= hold_s) & ~F.coalesce(F.col("_last_below") == F.col("_last"), F.lit(False))
    above = before.where("_above").withColumn("_start", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(ts))
    above = above.select(*SERIES, "timestamp", "value", "_start")
    numbered = running_aggregates(above, list(SERIES), ["timestamp"], chunk, {"start_s": ("max", F.col("_start"))})
    found = numbered.groupBy(*SERIES, "start_s").agg(
        F.max("timestamp").alias("end_s"), F.count("*").alias("points"), F.max("value").alias("peak"))
    return found.where(F.col("end_s") - F.col("start_s") >= hold_s)
