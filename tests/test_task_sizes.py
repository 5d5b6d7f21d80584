"""Jobs that look at each point alone share them among more tasks as a table grows."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from metricfold.operators import resampled
from metricfold.plans import archive, topic

FILES = 24  # read in more tasks than the session's shuffle partitions


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """Tables of a few made-up points in many files."""
    root = str(tmp_path_factory.mktemp("many-files"))
    n = spark.range(2 * FILES, numPartitions=FILES).withColumnRenamed("id", "seq")
    tags = F.create_map(F.lit("host"), F.concat(F.lit("h"), F.col("seq") % 3))
    n.select("seq", F.lit("cpu").alias("metric"), tags.alias("tags"), F.col("seq").alias("timestamp"),
             F.lit(1.0).alias("value")).write.parquet(f"{root}/point_archive.parquet")
    record = [F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.timestamp_seconds("seq").alias("broker_time"),
              F.lit(b"{}").alias("key"), F.lit(b'{"metric":"cpu","timestamp":1,"value":1}').alias("value")]
    n.select(*record).write.parquet(f"{root}/point_messages.parquet")
    n.select(F.lit("rollup-stats").alias("topic"), *record).write.parquet(f"{root}/rollup_records.parquet")
    return root


@pytest.mark.parametrize("job", [
    topic.topic_points,
    topic.audit_published_stats,
    archive.series_keys,
    archive.windowed_keys,
    archive.tag_key_inventory,
    archive.series_catalog,
    lambda spark, data_dir: resampled.distinct_points(archive.archive_points(spark, data_dir, valid_only=False)),
    lambda spark, data_dir: resampled.distinct_points(archive.archive_points(spark, data_dir)),
])
def test_points_are_dealt_to_as_many_tasks_as_read_them(spark, many_files, job):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        job(spark, many_files).explain()
    dealt = re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", plan.getvalue())
    assert dealt and min(map(int, dealt)) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_parts(df):
    """Parts of every shuffle that a grouping needs, as planned."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return [int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), ENSURE_REQUIREMENTS", plan.getvalue())]


def test_archive_windows_are_grouped_in_as_many_tasks_as_read_the_points(spark, many_files):
    points = resampled.distinct_points(archive.archive_points(spark, many_files))
    parts = shuffle_parts(resampled.tiered_stats(points, archive.REPORT_TO_S))
    assert parts and min(parts) >= FILES


def test_published_windows_are_compared_in_as_many_tasks_as_read_the_records(spark, many_files):
    parts = shuffle_parts(topic.audit_published_stats(spark, many_files))
    assert parts and min(parts) >= FILES


def test_a_large_file_of_points_is_read_in_several_tasks(spark, tmp_path, monkeypatch):
    n = spark.range(1_000_000, numPartitions=1).withColumnRenamed("id", "seq")
    n.select("seq", F.lit("cpu").alias("metric"), F.create_map(F.lit("host"), F.lit("h")).alias("tags"),
             F.col("seq").alias("timestamp"), F.rand(5).alias("value")).write.parquet(f"{tmp_path}/point_archive.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # or a few cores would share any small file
    try:
        assert archive.point_archive(spark, str(tmp_path)).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
