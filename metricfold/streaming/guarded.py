"""The live job for dirty input: what can't be used is set aside, with a reason.

Two streaming queries work one behind the other.  The first decodes each record
once and appends it to a table, parted in accepted and rejected records.  A point
whose event time lies too far after the time at which the broker received it
is rejected as well: its clock is wrong, and it would make the points of all
other series late.  The second query reads the accepted points, keeps the
window statistics and publishes every revision.

Both resume from their checkpoints.  The table has a log of complete batches,
so the second query never sees a record twice, nor half a batch.
"""

from __future__ import annotations

import signal
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metricfold.schemas import TAG_ENTRIES
from metricfold.sources.decode import decode_payloads, distinct_records
from metricfold.sources.streams import TopicSink
from metricfold.streaming.live import LiveDownsampler, stream_point_stats

AHEAD_OF_BROKER = "ahead_of_broker"

_DECODED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("reason", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("tag_entries", TAG_ENTRIES),
    T.StructField("timestamp", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("accepted", T.BooleanType()),
])


def guarded_records(records: DataFrame, max_ahead_s: int, on_error: str = "skip") -> DataFrame:
    """Decoded records with ``accepted``; rejected ones keep their payload and have a reason.

    ``on_error="fail"`` stops at the first record that can't be decoded.  A
    point with a wrong clock can be decoded, so it is only set aside.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error is 'skip' or 'fail', not {on_error!r}")
    decoded = decode_payloads(records)
    reason = F.col("reason")
    if on_error == "fail":
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("undecodable record: "), reason)).cast("string"))
    ahead = F.col("timestamp") > F.floor(F.unix_micros("broker_time") / 1_000_000) + max_ahead_s
    decoded = decoded.withColumn("reason", F.coalesce(reason, F.when(ahead, AHEAD_OF_BROKER)))
    decoded = decoded.withColumn("accepted", F.col("reason").isNull())
    rejected = ~F.col("accepted")
    return decoded.withColumns({"key": F.when(rejected, F.col("key")), "payload": F.when(rejected, F.col("payload"))}).select(
        *[f.name for f in _DECODED])


class GuardedDownsampler(LiveDownsampler):
    """Start, run and stop the guarded job.

    ``table`` is the folder of the decoded records and ``checkpoint`` that of
    both queries' progress; a job that is started again with the same folders
    goes on where it stopped.
    """

    def __init__(self, records: DataFrame, sink: TopicSink, table: str, checkpoint: str,
                 max_ahead_s: int = 3600, **options):
        super().__init__(records, sink, f"{checkpoint}/statistics", **options)
        self.table, self.decoding, self.max_ahead_s = table, f"{checkpoint}/decoding", max_ahead_s

    def stats(self) -> DataFrame:
        spark = self.records.sparkSession
        points = spark.readStream.schema(_DECODED).parquet(self.table).where("accepted")
        # Columns taken straight from a file stream change their ids in each batch,
        # and a batch can't be cached when it is sorted by one of them.
        points = points.select(F.inline(F.array(F.struct(*points.columns))))
        return stream_point_stats(points, self.size_s, self.retention_s, self.semantics, self.repeats)

    def start_decoding(self, trigger: dict | None = None) -> StreamingQuery:
        decoded = guarded_records(self.records, self.max_ahead_s, self.on_error)
        return (decoded.writeStream.format("parquet").partitionBy("accepted").option("path", self.table)
                .option("checkpointLocation", self.decoding)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())

    def run_available(self) -> None:
        """Process everything available now, then stop; the error of a failed query is raised."""
        self.start_decoding({"availableNow": True}).awaitTermination()
        super().run_available()

    def run_forever(self) -> None:
        """Run until SIGINT or SIGTERM.  If either query fails, both stop and its error is raised."""
        stop = threading.Event()
        for name in (signal.SIGINT, signal.SIGTERM):
            signal.signal(name, lambda signum, frame: stop.set())
        running = [self.start_decoding()]
        try:
            while not stop.is_set():
                for query in running:
                    if not query.isActive:
                        query.awaitTermination()
                        return
                # The table exists once the first batch is complete.
                if len(running) == 1 and any(p.numInputRows for p in running[0].recentProgress):
                    running.append(self.start())
                stop.wait(1.0)
        finally:
            for query in running:
                query.stop()

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Every record set aside so far, once, with its reason, key and payload."""
        rejected = spark.read.schema(_DECODED).parquet(self.table).where("NOT accepted")
        return distinct_records(rejected.select("partition", "offset", "broker_time", "key", "payload", "reason"))
