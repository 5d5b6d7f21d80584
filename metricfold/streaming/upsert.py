"""Streaming consumer of the stats topic keeping the latest revision per key.

Each batch is merged into a stored table by key; a revision with a lower offset
never replaces a stored one, whatever batch it arrives in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metricfold.operators.downsample import flatten
from metricfold.schemas import STATS_FIELDS
from metricfold.sources.merged_table import MergedTable
from metricfold.sources.rollup_topic import KEY_COLS, stats_records


class StatsUpsert:
    def __init__(self, records: DataFrame, root: str, checkpoint: str):
        self.records, self.checkpoint = records, checkpoint
        self.merged = MergedTable(root, KEY_COLS, ["offset"])

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        self.merged.merge(stats_records(batch).select(*KEY_COLS, "offset", *STATS_FIELDS), batch_id)

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        return (self.records.writeStream.foreachBatch(self._merge).option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())

    def run_available(self) -> None:
        self.start({"availableNow": True}).awaitTermination()

    def table(self, spark: SparkSession) -> DataFrame:
        return flatten(self.merged.read(spark).select(*KEY_COLS, *STATS_FIELDS))
