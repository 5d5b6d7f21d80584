"""The newest value of every series, for status boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metricfold.operators.downsample import flatten
from metricfold.operators.topic_reports import ARRIVAL_ORDER
from metricfold.sources.merged_table import MergedTable
from metricfold.streaming.guarded import guarded_records


class LatestValues:
    """Keeps a table with the newest point of every series, by event time and then arrival.

    Points more than ``max_ahead_s`` after their broker time are ignored: their
    clock is wrong, and they would hide all later values of their series.
    """

    def __init__(self, records: DataFrame, root: str, checkpoint: str, max_ahead_s: int = 3600):
        self.records, self.checkpoint, self.max_ahead_s = records, checkpoint, max_ahead_s
        self.merged = MergedTable(root, ["metric", "tag_entries"], ["timestamp", *ARRIVAL_ORDER])

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        points = guarded_records(batch, self.max_ahead_s).where("accepted")
        self.merged.merge(points.select("metric", "tag_entries", "timestamp", "value", *ARRIVAL_ORDER), batch_id)

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        return (self.records.writeStream.foreachBatch(self._merge).option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())

    def run_available(self) -> None:
        self.start({"availableNow": True}).awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        return flatten(self.merged.read(spark))
