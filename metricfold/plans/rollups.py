"""Jobs over the output topics' records and the backfill of the stats table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.operators import rollups as ops
from metricfold.operators.downsample import window_stats
from metricfold.plans.archive import archive_points
from metricfold.schemas import STATS_FIELDS
from metricfold.session import new_work_dir
from metricfold.sources import table_store
from metricfold.sources.rollup_topic import point_records, stats_records
from metricfold.sources.tables import rollup_records


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_records(rollup_records(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_records(rollup_records(spark, data_dir))


def upsert_stats_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stats topic into a table of the latest revision per key."""
    table = ops.flat_stats(ops.latest_stats(_stats(spark, data_dir)))
    path = table_store.write_version(table.repartitionByRange("metric", "tags_json", "start_ms"),
                                     new_work_dir(spark, "stats-table"),
                                     ("metric", "tags_json", "start_ms"))
    return spark.read.parquet(path)


def upsert_point_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the point topic into a table of the latest point per key."""
    latest = ops.latest_points(_points(spark, data_dir))
    table = latest.select(F.col("metric"), ops._flat(latest)[1], "start_ms", "end_ms",
                          "value", "timestamp", "has_stats")
    path = table_store.write_version(table.repartitionByRange("metric", "tags_json", "start_ms"),
                                     new_work_dir(spark, "point-table"),
                                     ("metric", "tags_json", "start_ms"))
    return spark.read.parquet(path)


def rollup_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_rollup(ops.latest_stats(_stats(spark, data_dir)))


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reconcile(_stats(spark, data_dir), _points(spark, data_dir))


def restarted_windows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.restarted_windows(_stats(spark, data_dir))


def stats_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revision_history(_stats(spark, data_dir))


def backfill_downsample(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Recompute 10-second statistics from the archive and upsert them into the stats table.

    The table lives in ``table_dir``, by default a new folder.  If it is empty, it
    starts as the compacted stats topic (origin ``topic``); archive windows
    replace or add rows (origin ``archive``).  Each run writes a new version
    of the table; with the same archive it equals the one before.
    """
    table_dir = table_dir or new_work_dir(spark, "backfill-stats")
    if table_store.current_version(spark, table_dir) is None:
        existing = ops.latest_stats(_stats(spark, data_dir)).withColumn("origin", F.lit("topic"))
        table_store.write_version(existing, table_dir)
    archive = window_stats(archive_points(spark, data_dir)).withColumn("origin", F.lit("archive"))
    merged = ops.upsert_window_stats(table_store.read_current(spark, table_dir), archive)
    path = table_store.write_version(merged, table_dir)
    out = spark.read.parquet(path)
    return out.select(*ops._flat(out), "start_ms", "end_ms", *STATS_FIELDS, "origin")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``rollup_records`` view.

_KEY_TYPE = ('{"metric":"VARCHAR","tags":"MAP(VARCHAR, VARCHAR)",'
             '"window":{"endMs":"BIGINT","startMs":"BIGINT"}}')
_STATS_TYPE = ('{"count":"BIGINT","sum":"DOUBLE","max":"DOUBLE","min":"DOUBLE",'
               '"last":"DOUBLE","avg":"DOUBLE"}')
_POINT_TYPE = '{"value":"DOUBLE","timestamp":"BIGINT"}'
_TAGS_SQL = ("CASE WHEN k.tags IS NULL THEN NULL ELSE to_json(map_from_entries(list_sort("
             "list_filter(map_entries(k.tags), lambda e: e.value IS NOT NULL))))::VARCHAR END")

# Stats-topic records with parsed key and statistics, one per distinct record.
_STATS_CTE = f"""
s AS (
  SELECT DISTINCT partition, "offset", broker_time, value AS raw_value,
         k.metric AS metric, {_TAGS_SQL} AS tags_json, k.window.startMs AS start_ms,
         k.window.endMs AS end_ms, v.*
  FROM (SELECT *, from_json(decode(key), '{_KEY_TYPE}') AS k,
               from_json(decode(value), '{_STATS_TYPE}') AS v
        FROM rollup_records WHERE topic = 'rollup-stats'))"""

LATEST_STATS_SQL = f"""
WITH {_STATS_CTE}
SELECT metric, tags_json, start_ms, l.end_ms, l.count, l.sum, l.max, l.min, l.last, l.avg
FROM (SELECT metric, tags_json, start_ms,
             arg_max({{'end_ms': end_ms, 'count': count, 'sum': sum, 'max': max, 'min': min,
                       'last': last, 'avg': avg}}, "offset") AS l
      FROM s GROUP BY metric, tags_json, start_ms)"""

HOURLY_ROLLUP_SQL = f"""
WITH l AS ({LATEST_STATS_SQL})
SELECT metric, tags_json, (start_ms // 3600000) * 3600000 AS hour_ms, count(*) AS windows,
       sum(count) AS count, sum(sum) AS sum, max(max) AS max, min(min) AS min,
       arg_max({{'last': last}}, start_ms).last AS last,
       CASE WHEN sum(count) <> 0 THEN sum(sum) / sum(count) END AS avg
FROM l GROUP BY ALL"""

REVISION_HISTORY_SQL = f"""
WITH {_STATS_CTE},
r AS (
  SELECT *, row_number() OVER w AS rev, lag(raw_value) OVER w AS prev_value
  FROM s WINDOW w AS (PARTITION BY metric, tags_json, start_ms ORDER BY "offset", partition))
SELECT metric, tags_json, start_ms, end_ms, "offset", rev::INTEGER AS rev, count, sum, max, min,
       last, avg, coalesce(raw_value = prev_value, false) AS redelivered
FROM r"""

RESTARTED_WINDOWS_SQL = f"""
WITH {_STATS_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY metric, tags_json, start_ms
                               ORDER BY "offset" DESC, partition DESC) AS pos
  FROM s)
SELECT metric, tags_json, start_ms, max(count) AS max_count,
       max(count) FILTER (WHERE pos = 1) AS latest_count, count(*) AS revisions,
       (epoch_us(max(broker_time) FILTER (WHERE pos = 1))
        - epoch_us(max(broker_time) FILTER (WHERE pos = 2))) / 1e6 AS gap_s
FROM r GROUP BY ALL
HAVING max(count) FILTER (WHERE pos = 1) < max(count)"""

RECONCILE_SQL = f"""
WITH p AS (
  SELECT k.metric AS metric, {_TAGS_SQL} AS tags_json, k.window.startMs AS start_ms,
         arg_max({{'ts': v.timestamp}}, "offset").ts AS ts
  FROM (SELECT *, from_json(decode(key), '{_KEY_TYPE}') AS k,
               from_json(decode(value), '{_POINT_TYPE}') AS v
        FROM rollup_records WHERE topic = 'rollup-points')
  GROUP BY ALL),
s AS (
  SELECT DISTINCT k.metric AS metric, {_TAGS_SQL} AS tags_json, k.window.startMs AS start_ms
  FROM (SELECT from_json(decode(key), '{_KEY_TYPE}') AS k
        FROM rollup_records WHERE topic = 'rollup-stats'))
SELECT coalesce(s.metric, p.metric) AS metric, coalesce(s.tags_json, p.tags_json) AS tags_json,
       coalesce(s.start_ms, p.start_ms) AS start_ms,
       CASE WHEN p.start_ms IS NULL THEN 'missing_point'
            WHEN s.start_ms IS NULL THEN 'missing_stats'
            ELSE 'bad_timestamp' END AS issue
FROM s FULL OUTER JOIN p
  ON s.metric IS NOT DISTINCT FROM p.metric AND s.tags_json IS NOT DISTINCT FROM p.tags_json
     AND s.start_ms = p.start_ms
WHERE p.start_ms IS NULL OR s.start_ms IS NULL OR p.ts IS DISTINCT FROM s.start_ms // 1000
      OR s.start_ms % 1000 <> 0"""
