"""Versioned Parquet tables in a shared folder.

Spark cannot overwrite a Parquet folder it is reading, so an upserted table is
written as a new version folder ``v<N>`` next to the previous ones; readers
take the highest complete version (one with a ``_SUCCESS`` marker).
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession


def complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` whose write has ended."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    folders = [status.getPath() for status in fs.listStatus(path) if status.isDirectory()]
    return [f.getName() for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(int(name[1:]) for name in complete_folders(spark, table_dir) if re.fullmatch(r"v\d+", name))


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = _versions(spark, table_dir)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(os.path.join(table_dir, f"v{version}"))


def write_version(df: DataFrame, table_dir: str, sort_cols=()) -> str:
    """Write ``df`` as the next version and return its path."""
    version = current_version(df.sparkSession, table_dir)
    path = os.path.join(table_dir, f"v{0 if version is None else version + 1}")
    out = df.sortWithinPartitions(*sort_cols) if sort_cols else df
    out.write.mode("errorifexists").parquet(path)
    return path
