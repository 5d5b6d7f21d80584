"""A table with one row per key, into which a stream merges its batches.

Each batch is first reduced to its newest row per key and written as a run of
its own.  Every ``fan`` runs of one size are merged into a larger one, so a batch
rewrites little, a row is rewritten about once for each power of ``fan``, and a
reader has few runs to reduce.  No state is kept between batches.

A run is named after the first and last batch that it covers.  A batch that is
repeated after a failure writes its own run again, so nothing counts twice.
Runs that a larger one replaces are left for readers that still use them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.sources.table_store import complete_folders


class MergedTable:
    """The table in the folder ``root``.

    Of rows with equal ``keys``, the one that is largest by ``order`` is kept,
    whichever batch it came in.
    """

    def __init__(self, root: str, keys: Sequence[str], order: Sequence[str], fan: int = 10):
        self.root, self.keys, self.order, self.fan = root, list(keys), list(order), fan

    def newest(self, rows: DataFrame) -> DataFrame:
        order = F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)
        others = [c for c in rows.columns if c not in self.keys]
        return rows.groupBy(*self.keys).agg(*[F.max_by(c, order).alias(c) for c in others]).select(rows.columns)

    def _runs(self, spark: SparkSession, first: int = 0, last: int | None = None) -> list[str]:
        """The fewest runs that cover the batches from ``first`` to ``last``."""
        found = []
        for name in complete_folders(spark, self.root):
            if run := re.fullmatch(r"run-(\d+)-(\d+)", name):
                found.append((int(run[1]), int(run[2]), name))
        chosen, covered = [], first - 1
        for start, end, name in sorted(found, key=lambda r: (r[0], -r[1])):
            if start > covered and (last is None or end <= last):
                chosen.append(f"{self.root}/{name}")
                covered = end
        return chosen

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        self.newest(rows).write.mode("overwrite").parquet(f"{self.root}/run-{batch_id}-{batch_id}")
        size = self.fan
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            merged = self.newest(spark.read.schema(rows.schema).parquet(*self._runs(spark, first, batch_id)))
            merged.write.mode("overwrite").parquet(f"{self.root}/run-{first}-{batch_id}")
            size *= self.fan

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The newest row of every key; None before the first batch."""
        runs = self._runs(spark)
        return self.newest(spark.read.parquet(*runs)) if runs else None
