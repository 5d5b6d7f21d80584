"""Jobs over the raw input topic: decoding, quarantine, quality reports and
batch downsampling of topic records.

A record is identified by ``(partition, offset)``; exact repeated rows are one
record.  Producer retries (same key and payload at a new offset) are separate
records unless a job says otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.functions.records import point_record, stats_record, to_json_text
from metricfold.functions.series import window_key_json
from metricfold.functions.timecols import window_start_ms
from metricfold.operators import sketches
from metricfold.operators import topic_reports as reports
from metricfold.operators.downsample import flatten, literal_max, stat_aggs, window_stats, with_avg
from metricfold.operators.rollups import published_differences
from metricfold.session import new_work_dir
from metricfold.sources.decode import accepted_points, decode_payloads, distinct_records, rejected_records
from metricfold.sources.rollup_topic import latest_per_key, stats_records
from metricfold.sources.tables import point_messages, rollup_records, spread


def once_each(records: DataFrame) -> DataFrame:
    """Records of a topic table without exact repeats."""
    return distinct_records(spread(records, "partition", "offset"))


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct topic record, decoded, with its reject reason or null."""
    return once_each(decode_payloads(point_messages(spark, data_dir)))


def topic_points(spark: SparkSession, data_dir: str, on_error: str = "skip") -> DataFrame:
    """Accepted points of distinct records, with record coordinates and payload.

    Repeats go after decoding, so only the columns that a job uses are shuffled.
    ``on_error="fail"`` stops the job on the first rejected record.
    """
    return once_each(accepted_points(decode_payloads(point_messages(spark, data_dir)), on_error))


def decode_messages(spark: SparkSession, data_dir: str, on_error: str = "skip") -> DataFrame:
    """Write typed points decoded from the topic, one per accepted record, and return the table."""
    points = reports.flat_points(topic_points(spark, data_dir, on_error))
    table = new_work_dir(spark, "points")
    points.write.parquet(table)
    return spark.read.schema(points.schema).parquet(table)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table: every rejected record with its reason and its bytes unchanged."""
    rejected = once_each(rejected_records(decode_payloads(point_messages(spark, data_dir))))
    rejected = rejected.select("partition", "offset", "broker_time", "key", "payload", "reason")
    table = new_work_dir(spark, "quarantine")
    rejected.write.parquet(table)
    return spark.read.schema(rejected.schema).parquet(table)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reject_summary(decoded_records(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.redeliveries(once_each(point_messages(spark, data_dir)))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    records = point_messages(spark, data_dir).select("partition", "offset", "key", F.length("value").alias("value_bytes"))
    return reports.partition_balance(once_each(records))


def broker_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.broker_lag(topic_points(spark, data_dir))


def metric_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metric_throughput(topic_points(spark, data_dir))


def topic_window_stats(points: DataFrame, size_s: int = 10, semantics: str = "intended") -> DataFrame:
    """Window statistics of decoded topic points, ``last`` by arrival order."""
    return window_stats(points, size_s=size_s, order_col=reports.arrival_order(), semantics=semantics)


def downsample_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second statistics counting each producer retry once."""
    firsts = reports.first_deliveries(topic_points(spark, data_dir))
    return flatten(topic_window_stats(firsts))


def approx_hot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(topic_points(spark, data_dir))


def json_rollup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch JSON-to-JSON downsampling of the input topic.

    Each window yields its stats record and its point record in one pass;
    they are written as two outputs (``topic=stats`` and ``topic=point``)
    by a single job, and what was written is returned.
    """
    stats = topic_window_stats(topic_points(spark, data_dir))
    m, e, s, t = F.col("metric"), F.col("tag_entries"), F.col("start_ms"), F.col("end_ms")
    key = window_key_json(m, e, s, t)
    both = F.array(
        F.struct(F.lit("stats").alias("topic"), to_json_text(stats_record(m, e, s, t)).alias("value")),
        F.struct(F.lit("point").alias("topic"), to_json_text(point_record(m, e, s)).alias("value")))
    records = stats.select(key.alias("key"), F.explode(both).alias("r")).select(
        "key", F.col("r.topic").alias("topic"), F.col("r.value").alias("value"))
    out = new_work_dir(spark, "json-rollup")
    records.write.partitionBy("topic").parquet(out)
    written = spark.read.parquet(out)
    return written.select("topic", F.col("key").alias("key_json"), F.col("value").alias("value_json"))


def late_messages_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points that a lateness allowance of 5000 s would discard, in the order in which they arrived."""
    return reports.late_messages(topic_points(spark, data_dir))


@dataclass
class Repairs:
    """Where a repair run keeps its tables: all ``decoded`` records, the ``repaired`` points, those still in ``quarantine``."""

    root: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.root}/{name}")


def repair_records(spark: SparkSession, data_dir: str) -> Repairs:
    """Decode all records, and rejected ones again with repairs, into tables in a new folder.

    Each payload is decoded once, and that of a rejected record once more.
    """
    out = Repairs(new_work_dir(spark, "repairs"))
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    decoded = decoded_records(spark, data_dir)
    decoded.select(*[payload if c == "payload" else c for c in decoded.columns]).write.parquet(f"{out.root}/decoded")
    rejected = rejected_records(out.table(spark, "decoded"))
    again = decode_payloads(rejected.select("partition", "offset", "broker_time", "key", "payload"), "payload", repair=True)
    points = accepted_points(again).select("partition", "offset", "broker_time", "metric", "tag_entries", "timestamp", "value")
    points.write.parquet(f"{out.root}/repaired")
    rejected_records(again).select("partition", "offset", "broker_time", "key", "payload", "reason").write.parquet(f"{out.root}/quarantine")
    return out


def repair_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected 10-second statistics of the windows that repaired records belong to."""
    repairs = repair_records(spark, data_dir)
    return flatten(reports.repaired_windows(accepted_points(repairs.table(spark, "decoded")), repairs.table(spark, "repaired")))


def downsample_semantics_switch(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """True and published forms of max and min side by side, per window of the input topic."""
    value = F.col("value")
    points = topic_points(spark, data_dir).withColumn("start_ms", window_start_ms(F.col("timestamp"), size_s))
    stats = points.groupBy("metric", "tag_entries", "start_ms").agg(
        *stat_aggs(value, reports.arrival_order()), literal_max(value).alias("max_literal"))
    stats = with_avg(stats.withColumn("end_ms", F.col("start_ms") + size_s * 1000))
    return flatten(stats.select("metric", "tag_entries", "start_ms", "end_ms", "count", "sum", "last", "avg",
                                F.col("max").alias("max_intended"), "max_literal",
                                F.col("min").alias("min_intended"), F.col("last").alias("min_literal")))


def audit_published_stats(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Windows in which the published statistics don't follow from the input topic."""
    value = F.col("value")
    points = topic_points(spark, data_dir).withColumn("start_ms", window_start_ms(F.col("timestamp"), size_s))
    recomputed = points.groupBy("metric", "tag_entries", "start_ms").agg(
        F.count("*").alias("count"), F.sum(value).alias("sum"), literal_max(value).alias("max"), F.sum(F.abs(value)).alias("magnitude"))
    published = stats_records(rollup_records(spark, data_dir)).withColumn("empty", F.col("value").isNull())
    latest = latest_per_key(published, ("empty", "count", "sum", "max")).where("NOT empty")
    return published_differences(recomputed, latest)
