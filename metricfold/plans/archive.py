"""Jobs over the point archive: downsampling, revisions and archive reports.

The archive holds decoded points, one row per point as it arrived; ``seq``
gives arrival order and rows equal in ``seq`` are exact copies.  Jobs that
count points keep copies (each is a delivered point); jobs that list points
keep one row per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.functions.series import series_json, tags_json, window_key_json, with_series
from metricfold.functions.timecols import event_time, valid_time, window_start_ms
from metricfold.operators import archive_reports as reports
from metricfold.operators import sketches
from metricfold.operators.downsample import flatten, literal_max, series_stats, window_stats
from metricfold.operators.running import DEFAULT_CHUNK_WIDTH, range_chunk, running_aggregates
from metricfold.sources.tables import point_archive, spread

# Reporting range used by the coverage, gap and state-size reports:
# 2026-06-01 00:00 to 08:00 UTC, in epoch seconds.
REPORT_FROM_S = 1780272000
REPORT_TO_S = 1780300800


def archive_points(spark: SparkSession, data_dir: str, valid_only: bool = True) -> DataFrame:
    """Archived points with their series key; optionally only valid event times."""
    df = point_archive(spark, data_dir)
    if valid_only:
        df = df.where(valid_time(F.col("timestamp")))
    return with_series(df)


def downsample(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Six statistics per series and ``size_s``-second window over all archived points."""
    return flatten(window_stats(archive_points(spark, data_dir), size_s=size_s))


def downsample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return downsample(spark, data_dir, 3600)


def downsample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return downsample(spark, data_dir, 86400)


def literal_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics as the live job publishes them, quirks included.

    ``max`` is floored at 0 and ignores NaN, ``min`` equals ``last``; the
    published point carries value 0.0 and the window start in seconds.
    """
    stats = flatten(window_stats(archive_points(spark, data_dir), semantics="literal"))
    return stats.select(*stats.columns, F.lit(0.0).alias("point_value"),
                        (F.col("start_ms") / 1000).cast("bigint").alias("point_timestamp"))


def compare_literal_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose published max or min differ from the true ones."""
    pts = archive_points(spark, data_dir).withColumn(
        "start_ms", window_start_ms(F.col("timestamp"), 10))
    last = F.max_by("value", "seq")
    stats = pts.groupBy("metric", "tag_entries", "start_ms").agg(
        F.max("value").alias("i_max"), F.min("value").alias("i_min"),
        literal_max(F.col("value")).alias("l_max"), last.alias("l_min"))
    return reports.window_stat_differences(stats)


def series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time statistics per series, with first and last event time."""
    out = flatten(series_stats(archive_points(spark, data_dir)))
    return out.select("metric", "tags_json", "count", "sum", "max", "min", "last", "avg",
                      "first_ts", "last_ts")


def per_point_revisions(spark: SparkSession, data_dir: str, size_s: int = 10,
                        chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Running statistics after each point, within its series and window.

    This is what a per-record changelog of the live job holds: one revision
    per arriving point.  The two copies of a repeated row are taken one after
    the other.  Groups are cut into ``seq`` chunks, so a hot window is
    scanned by several tasks (see ``operators.running``).
    """
    pts = archive_points(spark, data_dir).withColumn(
        "start_ms", window_start_ms(F.col("timestamp"), size_s))
    value = F.col("value")
    run = running_aggregates(
        pts, ["metric", "tag_entries", "start_ms"], ["seq"], range_chunk(F.col("seq"), chunk_width),
        {"count": ("count", None), "sum": ("sum", value), "max": ("max", value), "min": ("min", value)})
    return run.select("seq", "metric", tags_json(F.col("tag_entries")).alias("tags_json"),
                      "start_ms", (F.col("start_ms") + size_s * 1000).alias("end_ms"),
                      "count", "sum", "max", "min", F.col("value").alias("last"),
                      (F.col("sum") / F.col("count")).alias("avg"))


def valid_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived rows with an event time from 1970 to the end of 9999, unchanged."""
    df = point_archive(spark, data_dir)
    return df.where(valid_time(F.col("timestamp"))).select("seq", "metric", "tags", "timestamp", "value")


def event_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's event time as epoch milliseconds and as a timestamp."""
    df = point_archive(spark, data_dir).select("seq", "timestamp").dropDuplicates(["seq"])
    return df.select("seq", "timestamp",
                     F.try_multiply(F.col("timestamp"), F.lit(1000).cast("bigint")).alias("event_ms"),
                     event_time(F.col("timestamp")).alias("event_time"))


def series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's canonical series identity as compact JSON."""
    df = archive_points(spark, data_dir, valid_only=False).select("seq", "metric", "tag_entries")
    df = spread(df, "seq").dropDuplicates(["seq"])
    return df.select("seq", "metric", series_json(F.col("metric"), F.col("tag_entries")).alias("series_json"))


def windowed_keys(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Each point's upsert key of both outputs: series plus window bounds."""
    df = archive_points(spark, data_dir).select("seq", "metric", "tag_entries", "timestamp")
    df = spread(df, "seq").dropDuplicates(["seq"]).withColumn("start_ms", window_start_ms(F.col("timestamp"), size_s))
    df = df.withColumn("end_ms", F.col("start_ms") + size_s * 1000)
    return df.select("seq", "start_ms", "end_ms",
                     window_key_json(F.col("metric"), F.col("tag_entries"),
                                     F.col("start_ms"), F.col("end_ms")).alias("key_json"))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.series_catalog(archive_points(spark, data_dir, valid_only=False))


def tag_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_key_inventory(archive_points(spark, data_dir, valid_only=False))


def hot_series_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.hot_series(archive_points(spark, data_dir, valid_only=False), k)


def stale_series(spark: SparkSession, data_dir: str, as_of_s: int = REPORT_TO_S) -> DataFrame:
    return reports.stale_series(archive_points(spark, data_dir, valid_only=False), as_of_s)


def window_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.window_completeness(archive_points(spark, data_dir, valid_only=False),
                                       REPORT_FROM_S, REPORT_TO_S)


def missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_windows(archive_points(spark, data_dir, valid_only=False),
                                   REPORT_FROM_S, REPORT_TO_S)


def state_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_size_estimate(archive_points(spark, data_dir, valid_only=False),
                                       REPORT_FROM_S, REPORT_TO_S)


def late_points_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_points(archive_points(spark, data_dir))


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = archive_points(spark, data_dir).withColumn(
        "hour_ms", window_start_ms(F.col("timestamp"), 3600))
    return sketches.series_cardinality(pts, ["metric", "hour_ms"])


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = archive_points(spark, data_dir).withColumn(
        "hour_ms", window_start_ms(F.col("timestamp"), 3600))
    q = sketches.value_quantiles(pts, ["metric", "tag_entries", "hour_ms"])
    return flatten(q)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the archive jobs, used by the tests as an
# independent statement of each result over the ``point_archive`` view.

# Canonical tag text in DuckDB: null-valued tags dropped, keys sorted.
TAGS_JSON_SQL = ("CASE WHEN tags IS NULL THEN NULL ELSE to_json(map_from_entries(list_sort("
                 "list_filter(map_entries(tags), lambda e: e.value IS NOT NULL))))::VARCHAR END")
VALID_TIME_SQL = "timestamp BETWEEN 0 AND 253402300799"
# NaN test by text: DuckDB's isnan() can be folded away by pushed filters.
NOT_NAN_SQL = "value::VARCHAR NOT IN ('nan', '-nan')"


def window_stats_sql(size_s: int) -> str:
    """Six statistics per series and ``size_s``-second window."""
    return f"""
WITH p AS (
  SELECT metric, {TAGS_JSON_SQL} AS tags_json, timestamp, value, seq
  FROM point_archive WHERE {VALID_TIME_SQL})
SELECT metric, tags_json, (timestamp // {size_s}) * {size_s} * 1000 AS start_ms,
       (timestamp // {size_s}) * {size_s} * 1000 + {size_s * 1000} AS end_ms,
       count(*) AS count, sum(value) AS sum, max(value) AS max, min(value) AS min,
       arg_max(value, seq) AS last, sum(value) / count(*) AS avg
FROM p GROUP BY ALL"""


LITERAL_WINDOW_STATS_SQL = f"""
WITH p AS (
  SELECT metric, {TAGS_JSON_SQL} AS tags_json, timestamp, value, seq
  FROM point_archive WHERE {VALID_TIME_SQL})
SELECT metric, tags_json, (timestamp // 10) * 10000 AS start_ms,
       (timestamp // 10) * 10000 + 10000 AS end_ms,
       count(*) AS count, sum(value) AS sum,
       greatest(0.0, coalesce(max(value) FILTER (WHERE {NOT_NAN_SQL}), 0.0)) AS max,
       arg_max(value, seq) AS min, arg_max(value, seq) AS last, sum(value) / count(*) AS avg,
       0.0 AS point_value, (timestamp // 10) * 10 AS point_timestamp
FROM p GROUP BY metric, tags_json, timestamp // 10"""

LITERAL_INTENDED_DIFF_SQL = f"""
WITH p AS (
  SELECT metric, {TAGS_JSON_SQL} AS tags_json, timestamp, value, seq
  FROM point_archive WHERE {VALID_TIME_SQL}),
w AS (
  SELECT metric, tags_json, (timestamp // 10) * 10000 AS start_ms,
         max(value) AS i_max, min(value) AS i_min,
         greatest(0.0, coalesce(max(value) FILTER (WHERE {NOT_NAN_SQL}), 0.0)) AS l_max,
         arg_max(value, seq) AS l_min
  FROM p GROUP BY ALL),
l AS (
  SELECT metric, tags_json, start_ms, 'max' AS stat, i_max AS intended, l_max AS literal FROM w
  UNION ALL
  SELECT metric, tags_json, start_ms, 'min', i_min, l_min FROM w)
SELECT * FROM l
WHERE NOT ((intended::VARCHAR IN ('nan', '-nan') AND literal::VARCHAR IN ('nan', '-nan'))
           OR intended = literal)"""

SERIES_TOTALS_SQL = f"""
WITH p AS (
  SELECT metric, {TAGS_JSON_SQL} AS tags_json, timestamp, value, seq
  FROM point_archive WHERE {VALID_TIME_SQL})
SELECT metric, tags_json, count(*) AS count, sum(value) AS sum, max(value) AS max,
       min(value) AS min, arg_max(value, seq) AS last, sum(value) / count(*) AS avg,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM p GROUP BY ALL"""

RUNNING_WINDOW_STATS_SQL = f"""
WITH p AS (
  SELECT seq, metric, {TAGS_JSON_SQL} AS tags_json, (timestamp // 10) * 10000 AS start_ms, value
  FROM point_archive WHERE {VALID_TIME_SQL})
SELECT seq, metric, tags_json, start_ms, start_ms + 10000 AS end_ms,
       count(*) OVER w AS count, sum(value) OVER w AS sum, max(value) OVER w AS max,
       min(value) OVER w AS min, value AS last,
       (sum(value) OVER w) / (count(*) OVER w) AS avg
FROM p
WINDOW w AS (PARTITION BY metric, tags_json, start_ms ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

VALID_TIME_POINTS_SQL = f"SELECT seq, metric, tags, timestamp, value FROM point_archive WHERE {VALID_TIME_SQL}"

EVENT_TIME_SQL = f"""
SELECT DISTINCT seq, timestamp, timestamp * 1000 AS event_ms,
       CASE WHEN {VALID_TIME_SQL} THEN make_timestamp(timestamp * 1000000) END AS event_time
FROM point_archive"""

SERIES_CATALOG_SQL = f"""
SELECT metric, {TAGS_JSON_SQL} AS tags_json, count(*) AS rows, count(DISTINCT seq) AS points,
       min(timestamp) FILTER (WHERE {VALID_TIME_SQL}) AS first_ts,
       max(timestamp) FILTER (WHERE {VALID_TIME_SQL}) AS last_ts,
       count(*) FILTER (WHERE NOT ({VALID_TIME_SQL})) AS bad_time_rows
FROM point_archive GROUP BY ALL"""

HOT_SERIES_SQL = f"""
WITH c AS (
  SELECT metric, {TAGS_JSON_SQL} AS tags_json, count(*) AS points FROM point_archive GROUP BY ALL),
r AS (
  SELECT row_number() OVER (ORDER BY points DESC, metric ASC NULLS FIRST,
                                     tags_json ASC NULLS FIRST)::INTEGER AS rank,
         metric, tags_json, points, points / (SELECT count(*) FROM point_archive) AS share
  FROM c)
SELECT * FROM r WHERE rank <= 10"""

STALE_SERIES_SQL = f"""
WITH l AS (
  SELECT metric, {TAGS_JSON_SQL} AS tags_json, max(timestamp) AS last_ts
  FROM point_archive WHERE timestamp > 0 AND timestamp <= {REPORT_TO_S} GROUP BY ALL)
SELECT metric, tags_json, last_ts, {REPORT_TO_S} - last_ts AS silent_s
FROM l WHERE last_ts < {REPORT_TO_S - 600}"""

WINDOW_COMPLETENESS_SQL = f"""
WITH p AS (
  SELECT metric, {TAGS_JSON_SQL} AS tags_json, timestamp // 10 AS w
  FROM point_archive WHERE timestamp >= {REPORT_FROM_S} AND timestamp < {REPORT_TO_S})
SELECT metric, tags_json, count(DISTINCT w) AS windows,
       {(REPORT_TO_S - REPORT_FROM_S) // 10} AS expected,
       count(DISTINCT w) / {(REPORT_TO_S - REPORT_FROM_S) // 10} AS coverage, count(*) AS points
FROM p GROUP BY ALL"""

MISSING_WINDOWS_SQL = f"""
WITH w AS (
  SELECT DISTINCT metric, {TAGS_JSON_SQL} AS tags_json, (timestamp // 10) * 10000 AS start_ms
  FROM point_archive WHERE timestamp >= {REPORT_FROM_S} AND timestamp < {REPORT_TO_S}),
g AS (
  SELECT metric, tags_json, start_ms,
         lag(start_ms) OVER (PARTITION BY metric, tags_json ORDER BY start_ms) AS prev_ms
  FROM w)
SELECT metric, tags_json, unnest(generate_series(prev_ms + 10000, start_ms - 10000, 10000)) AS start_ms,
       (start_ms - prev_ms) // 10000 - 1 AS gap_windows
FROM g WHERE start_ms - prev_ms > 10000"""

STATE_SIZE_SQL = f"""
WITH w AS (
  SELECT DISTINCT metric, {TAGS_JSON_SQL} AS tags_json, (timestamp // 10) * 10 + 10 AS end_s
  FROM point_archive WHERE timestamp >= {REPORT_FROM_S} AND timestamp < {REPORT_TO_S}),
t AS (SELECT {REPORT_FROM_S} + 3600 * k AS at_s
      FROM range(0, {(REPORT_TO_S - REPORT_FROM_S) // 3600 + 1}) r(k))
SELECT at_s, count(w.end_s) AS windows,
       count(DISTINCT CASE WHEN w.end_s IS NOT NULL THEN coalesce(w.metric, '<null>') || '|'
             || coalesce(w.tags_json, '<null>') END) AS series
FROM t LEFT JOIN w ON w.end_s > t.at_s - 5000 AND w.end_s <= t.at_s
GROUP BY at_s"""

LATE_POINTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT seq, metric, {TAGS_JSON_SQL} AS tags_json, timestamp
  FROM point_archive WHERE {VALID_TIME_SQL}),
m AS (
  SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS max_seen
  FROM d)
SELECT seq, metric, tags_json, timestamp, max_seen, max_seen - timestamp AS lateness_s
FROM m WHERE (timestamp // 10) * 10 + 10 <= max_seen - 5000"""

TAG_KEY_INVENTORY_SQL = f"""
WITH p AS (
  SELECT seq, metric, {TAGS_JSON_SQL} AS tags_json, unnest(map_entries(tags)) AS e
  FROM point_archive WHERE tags IS NOT NULL)
SELECT metric, e.key AS tag_key,
       count(DISTINCT coalesce(tags_json, '')) AS series,
       count(DISTINCT e.value) AS distinct_values, count(DISTINCT seq) AS points
FROM p WHERE e.value IS NOT NULL GROUP BY ALL"""
