"""Jobs over the point archive that feed dashboards and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.operators import comparisons, fleet, resampled
from metricfold.operators.downsample import flatten
from metricfold.plans.archive import REPORT_FROM_S, REPORT_TO_S, archive_points
from metricfold.session import new_work_dir

# Values above which a series of the metric is in alert.
ALERT_LIMITS = {"cpu.user_pct": 90, "queue.lag_s": 600, "http.server.duration_ms": 1000}

ROLLOUT_S = 1780286400  # when the release that rollout_impact looks at went out


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' value at each full minute, held for up to five minutes."""
    return flatten(resampled.align_series(archive_points(spark, data_dir, valid_only=False), REPORT_FROM_S, REPORT_TO_S))


def sliding_window_stats(spark: SparkSession, data_dir: str, size_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Six statistics per series over the last five minutes, each minute."""
    return flatten(resampled.sliding_stats(archive_points(spark, data_dir), size_s, slide_s))


def anomalous_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which a series departs sharply from its own last half hour."""
    return flatten(fleet.sharp_departures(finite_points(spark, data_dir)))


def rollup_by_tag(spark: SparkSession, data_dir: str, tag: str = "dc") -> DataFrame:
    """All series of a metric and data centre combined per minute."""
    return fleet.rollup_by_tag(finite_points(spark, data_dir), tag)


def hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals and means of every series, each value weighed by how long it held."""
    return flatten(fleet.held_hours(finite_rows(spark, data_dir)))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each series stayed above its metric's limit for at least five minutes."""
    return flatten(fleet.episodes_above(finite_rows(spark, data_dir), ALERT_LIMITS))


def finite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived rows with a valid event time and a finite value, copies included."""
    return archive_points(spark, data_dir).where(fleet.finite(F.col("value")))


def finite_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct archived points with a valid event time and a finite value."""
    return resampled.distinct_points(finite_rows(spark, data_dir))


def tiered_archive(spark: SparkSession, data_dir: str, as_of_s: int = REPORT_TO_S) -> DataFrame:
    """Write the archive as one table of statistics whose windows grow with age, and return it.

    The table is partitioned by window length, so that a query on recent data
    reads only the short windows.
    """
    points = resampled.distinct_points(archive_points(spark, data_dir))
    stats = flatten(resampled.tiered_stats(points, as_of_s))
    path = new_work_dir(spark, "tiered-archive")
    stats.write.partitionBy("resolution_s").parquet(path)
    return spark.read.schema(stats.schema).parquet(path).select(stats.columns)


def rollout_impact(spark: SparkSession, data_dir: str, change_s: int = ROLLOUT_S, span_s: int = 7200) -> DataFrame:
    """How far the values of each series shifted in the two hours after a release."""
    return flatten(comparisons.value_shifts(finite_points(spark, data_dir), change_s, span_s))


def host_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely every two series of a host move together."""
    return comparisons.host_correlations(finite_points(spark, data_dir))


def unify_split_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table that maps series split by spelling to their main series, and return it."""
    points = resampled.distinct_points(archive_points(spark, data_dir, valid_only=False))
    path = new_work_dir(spark, "main-series")
    mapping = comparisons.split_series(points)
    mapping.write.parquet(path)
    return spark.read.schema(mapping.schema).parquet(path)
