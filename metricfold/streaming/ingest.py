"""Streaming ingest: raw topic records into a typed points table and a
quarantine table.

Each micro-batch is decoded once; accepted points and rejected records are
written to their tables under ``batch_id=<n>`` folders that a replayed batch
overwrites.  A record that is delivered again is written once: the range of
offsets that each batch held of each partition is kept, and a batch is compared
with those earlier ones alone whose ranges it touches.  A topic that delivers each
offset once touches none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricfold.operators.topic_reports import flat_points
from metricfold.sources.decode import accepted_points, decode_payloads, distinct_records, rejected_records
from metricfold.sources.merged_table import MergedTable

RECORD = ["partition", "offset"]


class StreamIngest:
    def __init__(self, records: DataFrame, root: str, checkpoint: str):
        self.records, self.root, self.checkpoint = records, root, checkpoint
        self.ranges = MergedTable(f"{root}/ranges", ["partition", "batch_id"], ["high"])

    def _earlier(self, ranges: DataFrame, batch_id: int) -> DataFrame | None:
        """The records of earlier batches whose ranges of offsets overlap ``ranges``."""
        spark = ranges.sparkSession
        stored = self.ranges.read(spark)
        if stored is None:
            return None
        own = ranges.select("partition", F.col("low").alias("_low"), F.col("high").alias("_high"))
        touched = stored.where(F.col("batch_id") != batch_id).join(own, "partition").where("low <= _high AND _low <= high")
        batches = [r.batch_id for r in touched.select("batch_id").distinct().collect()]
        if not batches:
            return None
        paths = [f"{self.root}/{table}/batch_id={n}" for n in batches for table in ("points", "quarantine")]
        return spark.read.schema("partition int, offset long").parquet(*paths)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        decoded = distinct_records(decode_payloads(batch), RECORD).persist()
        try:
            ranges = decoded.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
            ranges = ranges.withColumn("batch_id", F.lit(batch_id))
            earlier = self._earlier(ranges, batch_id)
            new = decoded if earlier is None else decoded.join(earlier, RECORD, "left_anti")
            flat_points(accepted_points(new)).write.mode("overwrite").parquet(f"{self.root}/points/batch_id={batch_id}")
            (rejected_records(new).select(*RECORD, "broker_time", "key", "payload", "reason")
             .write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}"))
            self.ranges.merge(ranges, batch_id)
        finally:
            decoded.unpersist()

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        writer = (self.records.writeStream.foreachBatch(self._write)
                  .option("checkpointLocation", self.checkpoint)
                  .trigger(**(trigger or {"processingTime": "10 seconds"})))
        return writer.start()

    def run_available(self) -> None:
        self.start({"availableNow": True}).awaitTermination()

    def points(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/points").drop("batch_id")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/quarantine").drop("batch_id")
