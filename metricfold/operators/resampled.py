"""Series on other time grids: aligned to common instants, in overlapping
windows, and at a resolution that depends on age.

Points carry ``metric``, ``tag_entries``, ``timestamp`` (epoch seconds), ``seq``
(arrival order) and ``value``.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.functions.timecols import window_start_s
from metricfold.operators.downsample import stat_aggs, with_avg
from metricfold.sources.tables import spread

SERIES = ("metric", "tag_entries")


def distinct_points(points: DataFrame) -> DataFrame:
    """Archived points with copies of a row counted once.

    All columns are grouping keys, so that the work is a hash aggregation.  Points
    are dealt by ``seq``, so no single series or time is a bottleneck.
    """
    return spread(points.select(*SERIES, "timestamp", "seq", "value"), "seq").distinct()


def newest(timestamp: Column, seq: Column) -> Column:
    """Order of points by event time, then arrival, as one number.

    Aggregates ordered by a number are hashed; ordered by a struct they are sorted.
    """
    return timestamp.cast("decimal(13,0)") * F.lit(Decimal(10 ** 19)) + seq.cast("decimal(19,0)")


def align_series(points: DataFrame, from_s: int, to_s: int, step_s: int = 60, hold_s: int = 300) -> DataFrame:
    """Every series' current value at ``from_s``, ``from_s + step_s``, ... up to ``to_s``.

    The current value is that of the newest point so far, if it is less than
    ``hold_s`` old; a series has no row where it was silent for longer.  Copies
    of a point don't matter.

    Only the newest point between two instants can be current at the later one,
    so the others go in the first, partial aggregation.  Each that is left is
    sent to the instants from then until the next one takes over or it is too old.
    """
    ts = F.col("timestamp")
    near = points.where((ts > from_s - hold_s) & (ts <= to_s))
    first = F.greatest(F.lit(0), F.ceil((ts - from_s) / step_s))
    last = near.groupBy(*SERIES, first.alias("first")).agg(
        F.max("timestamp").alias("timestamp"), F.max_by("value", newest(ts, F.col("seq"))).alias("value"))
    following = F.lead("first").over(Window.partitionBy(*SERIES).orderBy("first"))
    until = F.least(F.lit((to_s - from_s) // step_s), F.floor((ts + hold_s - 1 - from_s) / step_s), following - 1)
    held = last.withColumn("until", until).where("until >= first")
    at = held.select(*SERIES, "timestamp", "value", F.explode(F.sequence("first", "until")).alias("k"))
    at = at.withColumn("at_s", F.lit(from_s).cast("long") + F.col("k") * step_s)
    return at.select(*SERIES, "at_s", "value", (F.col("at_s") - ts).alias("age_s"))


def sliding_stats(points: DataFrame, size_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Six statistics per series and window of ``size_s`` seconds, one starting every ``slide_s``.

    Points are aggregated once, in panes that no window boundary cuts; each
    window then merges its panes' statistics, so a point is never copied.  Rows
    that are copies count each.
    """
    pane_s = math.gcd(size_s, slide_s)
    panes = (points.withColumn("pane", window_start_s(F.col("timestamp"), pane_s)).groupBy(*SERIES, "pane")
             .agg(*stat_aggs(F.col("value"), F.col("seq")), F.max("seq").alias("newest")))
    latest = window_start_s(F.col("pane"), slide_s)
    starts = F.transform(F.sequence(F.lit(0), F.lit(-(-size_s // slide_s) - 1)), lambda k: latest - k * slide_s)
    starts = F.filter(starts, lambda start: start > F.col("pane") - size_s)
    windows = panes.withColumn("start", F.explode(starts)).groupBy(*SERIES, "start").agg(
        F.sum("count").alias("count"), F.sum("sum").alias("sum"), F.max("max").alias("max"), F.min("min").alias("min"),
        F.max_by("last", "newest").alias("last"))
    windows = windows.withColumns({"start_ms": F.col("start") * 1000, "end_ms": (F.col("start") + size_s) * 1000})
    return with_avg(windows).select(*SERIES, "start_ms", "end_ms", "count", "sum", "max", "min", "last", "avg")


def tiered_stats(points: DataFrame, as_of_s: int, tiers: tuple = ((3600, 10), (14400, 60), (None, 3600))) -> DataFrame:
    """Six statistics per series and window, with longer windows for older points.

    ``tiers`` are pairs of an age in seconds and the window length up to that
    age, youngest first; the last age is open.  An age must end where a window of
    the next tier does, so that no two windows overlap.  Points after ``as_of_s``
    belong to the first tier.
    """
    ts = F.col("timestamp")
    resolution = F.lit(tiers[-1][1])
    for (age, length), (_, coarser) in reversed(list(zip(tiers[:-1], tiers[1:], strict=True))):
        if (as_of_s - age) % coarser or coarser % length:
            raise ValueError(f"{as_of_s} less {age} s cuts a window of {coarser} s")
        resolution = F.when(ts >= as_of_s - age, F.lit(length)).otherwise(resolution)
    keyed = points.withColumn("resolution_s", resolution.cast("long"))
    keyed = keyed.withColumn("start_ms", (ts - F.pmod(ts, F.col("resolution_s"))) * 1000)
    stats = keyed.groupBy(*SERIES, "resolution_s", "start_ms").agg(*stat_aggs(F.col("value"), F.col("seq")))
    stats = stats.withColumn("end_ms", F.col("start_ms") + F.col("resolution_s") * 1000)
    return with_avg(stats).select(*SERIES, "resolution_s", "start_ms", "end_ms", "count", "sum", "max", "min", "last", "avg")
