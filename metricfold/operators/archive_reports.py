"""Reports over keyed points: series inventory, coverage, gaps, staleness,
state sizing and lateness.

All inputs carry ``metric`` and ``tag_entries`` (see ``functions.series``)
plus ``seq``, ``timestamp`` and ``value``.  Distinct counts of a series use a
struct of both key columns, because ``count(DISTINCT a, b)`` would skip a
series whose metric or tags are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricfold.functions.series import tags_json
from metricfold.functions.timecols import valid_time, window_start_ms
from metricfold.operators.running import DEFAULT_CHUNK_WIDTH, range_chunk, running_aggregates
from metricfold.schemas import DEFAULT_RETENTION_SECONDS, DEFAULT_WINDOW_SECONDS
from metricfold.sources.tables import spread


def _series() -> F.Column:
    return F.struct(F.col("metric"), F.col("tag_entries"))


def _flat_series(df: DataFrame) -> list[F.Column]:
    return [F.col("metric"), tags_json(F.col("tag_entries")).alias("tags_json")]


def series_catalog(points: DataFrame) -> DataFrame:
    """One row per series: rows, distinct points, valid time range, bad-time rows."""
    ok = valid_time(F.col("timestamp"))
    rows = spread(points.select("metric", "tag_entries", "seq", "timestamp"), "seq")
    per_seq = rows.groupBy("metric", "tag_entries", "seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(ok, F.col("timestamp"))).alias("lo"),
        F.max(F.when(ok, F.col("timestamp"))).alias("hi"),
        F.sum(F.when(ok, 0).otherwise(1)).alias("bad"))
    out = per_seq.groupBy("metric", "tag_entries").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("points"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"),
        F.sum("bad").alias("bad_time_rows"))
    return out.select(*_flat_series(out), F.col("rows").cast("bigint"), "points",
                      "first_ts", "last_ts", F.col("bad_time_rows").cast("bigint"))


def hot_series(points: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` series with most rows, with their share of all rows.

    Counting is a partial aggregation; ``limit`` after ``orderBy`` plans as a
    top-k per partition, so only ``k`` rows per task reach the driver side.
    The total is a scalar subquery, not a join.
    """
    total = points.select(F.count(F.lit(1))).scalar()
    counts = points.groupBy("metric", "tag_entries").agg(F.count(F.lit(1)).alias("points"))
    flat = counts.select(*_flat_series(counts), "points")
    order = [F.col("points").desc(), F.col("metric").asc_nulls_first(),
             F.col("tags_json").asc_nulls_first()]
    top = flat.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "metric", "tags_json", "points",
                         (F.col("points") / total).alias("share"))


def stale_series(points: DataFrame, as_of_s: int, silence_s: int = 600) -> DataFrame:
    """Series whose last event time at or before ``as_of_s`` is over ``silence_s`` old."""
    ts = F.col("timestamp")
    kept = points.where((ts > 0) & (ts <= as_of_s))
    last = kept.groupBy("metric", "tag_entries").agg(F.max("timestamp").alias("last_ts"))
    stale = last.where(F.col("last_ts") < F.lit(as_of_s - silence_s))
    return stale.select(*_flat_series(stale), "last_ts",
                        (F.lit(as_of_s) - F.col("last_ts")).alias("silent_s"))


def _in_range(points: DataFrame, from_s: int, to_s: int) -> DataFrame:
    ts = F.col("timestamp")
    return points.where((ts >= from_s) & (ts < to_s))


def window_completeness(points: DataFrame, from_s: int, to_s: int,
                        size_s: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per series: windows with data in ``[from_s, to_s)``, expected windows, coverage."""
    expected = (to_s - from_s) // size_s
    per_window = (_in_range(points, from_s, to_s)
                  .withColumn("start_ms", window_start_ms(F.col("timestamp"), size_s))
                  .groupBy("metric", "tag_entries", "start_ms")
                  .agg(F.count(F.lit(1)).alias("n")))
    out = per_window.groupBy("metric", "tag_entries").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("n").alias("points"))
    return out.select(*_flat_series(out), "windows", F.lit(expected).cast("bigint").alias("expected"),
                      (F.col("windows") / F.lit(expected)).alias("coverage"),
                      F.col("points").cast("bigint"))


def missing_windows(points: DataFrame, from_s: int, to_s: int,
                    size_s: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Empty windows strictly between each series' first and last window in range.

    Works on distinct windows only, so a window partition per series holds at
    most ``(to_s - from_s) / size_s`` rows whatever the point rate.
    """
    size_ms = size_s * 1000
    windows = (_in_range(points, from_s, to_s)
               .select("metric", "tag_entries",
                       window_start_ms(F.col("timestamp"), size_s).alias("start_ms"))
               .distinct())
    w = Window.partitionBy("metric", "tag_entries").orderBy("start_ms")
    gaps = (windows.withColumn("prev_ms", F.lag("start_ms").over(w))
            .where(F.col("start_ms") - F.col("prev_ms") > size_ms)
            .withColumn("gap_windows", ((F.col("start_ms") - F.col("prev_ms")) / size_ms - 1).cast("bigint")))
    exploded = gaps.select(
        "metric", "tag_entries", "gap_windows",
        F.explode(F.sequence(F.col("prev_ms") + size_ms, F.col("start_ms") - size_ms,
                             F.lit(size_ms).cast("bigint"))).alias("start_ms"))
    return exploded.select(*_flat_series(exploded), "start_ms", "gap_windows")


def state_size_estimate(points: DataFrame, from_s: int, to_s: int, step_s: int = 3600,
                        size_s: int = DEFAULT_WINDOW_SECONDS,
                        retention_s: int = DEFAULT_RETENTION_SECONDS) -> DataFrame:
    """Series-window states a downsampler holds at each checkpoint time ``T``.

    A window is held at ``T`` when its end lies in ``(T - retention_s, T]``.
    Each distinct window is sent only to the few checkpoint times that hold it
    (``retention_s / step_s + 1`` at most), never paired with every time.
    """
    steps = (to_s - from_s) // step_s
    windows = (_in_range(points, from_s, to_s)
               .select("metric", "tag_entries",
                       (window_start_ms(F.col("timestamp"), size_s) / 1000 + size_s)
                       .cast("bigint").alias("end_s"))
               .distinct())
    lo = F.greatest(F.lit(0), F.ceil((F.col("end_s") - from_s) / step_s)).cast("int")
    hi = F.least(F.lit(steps), F.floor((F.col("end_s") + retention_s - 1 - from_s) / step_s)).cast("int")
    held = (windows.where(lo <= hi)
            .select("metric", "tag_entries", F.explode(F.sequence(lo, hi)).alias("k")))
    counts = held.groupBy("k").agg(
        F.count(F.lit(1)).alias("windows"),
        F.countDistinct(F.struct("metric", "tag_entries")).alias("series"))
    spark = points.sparkSession
    grid = spark.range(0, steps + 1).select(F.col("id").cast("int").alias("k"))
    out = grid.join(counts, "k", "left")
    return out.select((F.lit(from_s) + F.col("k").cast("bigint") * step_s).alias("at_s"),
                      F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
                      F.coalesce("series", F.lit(0)).cast("bigint").alias("series"))


def late_points(points: DataFrame, retention_s: int = DEFAULT_RETENTION_SECONDS,
                size_s: int = DEFAULT_WINDOW_SECONDS,
                chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Points a ``retention_s`` lateness allowance would discard, in arrival order.

    ``max_seen`` is the largest event time among rows that arrived earlier
    (smaller ``seq``), over all series: a running maximum computed chunk by
    chunk of ``seq`` so it stays parallel.  A point is late when its window
    end is at most ``max_seen - retention_s``.
    """
    seen = running_aggregates(points, [], ["seq"], range_chunk(F.col("seq"), chunk_width),
                              {"max_seen": ("max", F.col("timestamp"))}, include_current=False)
    window_end = (window_start_ms(F.col("timestamp"), size_s) / 1000 + size_s).cast("bigint")
    late = seen.where(window_end <= F.col("max_seen") - retention_s).dropDuplicates(["seq"])
    return late.select("seq", *_flat_series(late), "timestamp", "max_seen",
                       (F.col("max_seen") - F.col("timestamp")).alias("lateness_s"))


def tag_key_inventory(points: DataFrame) -> DataFrame:
    """Per metric and tag key: series, distinct values and points carrying it.

    A point belongs to one series, so points are counted once per series, and
    only series are taken apart into their tags.
    """
    distinct = spread(points.select("metric", "tag_entries", "seq"), "seq").distinct()
    series = distinct.groupBy("metric", "tag_entries").agg(F.count(F.lit(1)).alias("points"))
    entries = series.select("metric", "points", F.explode("tag_entries").alias("e"))
    out = entries.groupBy("metric", F.col("e.key").alias("tag_key")).agg(
        F.count(F.lit(1)).alias("series"),
        F.countDistinct(F.col("e.value")).alias("distinct_values"),
        F.sum("points").alias("points"))
    return out.select("metric", "tag_key", "series", "distinct_values", "points")


def window_stat_differences(stats: DataFrame) -> DataFrame:
    """Rows where published (literal) and true (intended) max or min differ.

    ``stats`` carries ``i_max, i_min, l_max, l_min`` per window.  Two NaNs
    count as equal, as Spark's equality already treats them.
    """
    pairs = F.expr("stack(2, 'max', i_max, l_max, 'min', i_min, l_min) as (stat, intended, literal)")
    long = stats.select("metric", "tag_entries", "start_ms", pairs)
    diff = long.where(~F.col("intended").eqNullSafe(F.col("literal")))
    return diff.select(*_flat_series(diff), "start_ms", "stat", "intended", "literal")
