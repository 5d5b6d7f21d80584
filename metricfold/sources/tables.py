"""Readers for the standard tables.

Each reader takes the folder that holds ``<name>.parquet`` and returns a
DataFrame with only the columns a job asks for, so Parquet column pruning and
filter pushdown apply.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# What a task reads at most of a file, and of a shuffle where small parts are joined.
TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
TASK_MB = 4  # of points as stored, some 300 thousand; a task may hold each in several tables of 300 bytes a row
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"  # before small ones are joined


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_points(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of points or their records, read in tasks of about ``TASK_MB``.

    Names and tags repeat, so stored points are far smaller than their rows in
    memory, and tasks of the usual size would fill it.  Shuffles start with as many
    parts as the table is read in, so that those after a grouping don't grow with it
    either.  All this is set for the session, unless it has smaller tasks.
    """
    for size in TASK_SIZES:
        number, unit = re.fullmatch(r"(\d+)\s*([a-z]?).*", spark.conf.get(size).lower()).groups()
        if int(number) * 1024 ** "bkmgtp".index(unit or "b") > TASK_MB * 1024 ** 2:
            spark.conf.set(size, f"{TASK_MB}m")
    table = read_table(spark, data_dir, name)
    parts = spark.conf.get(SHUFFLE_PARTS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if table.rdd.getNumPartitions() > int(parts):
        spark.conf.set(SHUFFLE_PARTS, str(table.rdd.getNumPartitions()))
    return table


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` of a table dealt by ``keys`` to at least as many partitions as they are read in.

    Where nearly every row has a key of its own, grouping before the shuffle only
    fills memory.  Grouping by ``keys`` afterwards takes no other shuffle, and a
    task's share stays the same however large the table is.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, rows.rdd.getNumPartitions()), *keys)


def point_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded points kept for backfill: seq, metric, tags, timestamp, value."""
    return read_points(spark, data_dir, "point_archive")


def point_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw input-topic records: partition, offset, broker_time, key, value."""
    return read_points(spark, data_dir, "point_messages")


def rollup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw output-topic records: topic, partition, offset, broker_time, key, value."""
    return read_points(spark, data_dir, "rollup_records")


def user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested profile documents."""
    return read_table(spark, data_dir, "user_docs")
