"""Reports over raw input-topic records and their decoded points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricfold.functions.series import tags_json
from metricfold.functions.timecols import window_start_ms, window_start_s
from metricfold.operators.downsample import stat_aggs, with_avg
from metricfold.operators.quantiles import nearest_rank
from metricfold.operators.running import running_aggregates
from metricfold.schemas import DEFAULT_RETENTION_SECONDS, DEFAULT_WINDOW_SECONDS
from metricfold.session import shared_dir

ARRIVAL_ORDER = ("broker_time", "partition", "offset")

_HOUR_US = 3_600_000_000  # UTC hours, whatever the session's time zone


def arrival_order() -> F.Column:
    """Arrival order of topic records: broker time, then partition and offset."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def partition_balance(records: DataFrame) -> DataFrame:
    """Per partition: records, null keys, payload bytes, share and heaviest key.

    ``records`` has one row per record: partition, key and value_bytes.
    """
    per_key = records.groupBy("partition", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("value_bytes", F.lit(0))).alias("bytes"))
    keyed = F.col("key").isNotNull()
    # Most records first, then the smallest key bytes.
    top = F.min(F.when(keyed, F.struct((-F.col("n")).alias("neg"), F.col("key"))))
    per_part = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"), F.sum(F.when(keyed, 0).otherwise(F.col("n"))).alias("null_key"),
        F.sum("bytes").cast("bigint").alias("payload_bytes"), top.alias("t"))
    # One row per topic partition is left, so the total is a small window.
    share = F.col("records") / F.sum("records").over(Window.partitionBy(F.lit(0)))
    return per_part.select("partition", "records", "null_key", "payload_bytes", share.alias("share"),
                           F.col("t.key").alias("top_key"), (-F.col("t.neg")).alias("top_key_records"))


def redeliveries(records: DataFrame) -> DataFrame:
    """Payloads delivered more than once: identical key and payload bytes."""
    with_payload = records.where(F.col("value").isNotNull())
    groups = with_payload.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_time").alias("first_time"), F.max("broker_time").alias("last_time"),
        F.countDistinct("partition").alias("partitions"))
    return groups.where(F.col("copies") >= 2).select(
        "key", F.col("value").alias("payload"), "copies", "first_time", "last_time", "partitions")


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Rejected records per reason and broker hour, with their share of the hour."""
    hourly = (decoded.withColumn("hour_start", F.timestamp_micros(F.floor(F.unix_micros("broker_time") / _HOUR_US) * _HOUR_US))
              .groupBy("hour_start", "reason").agg(F.count(F.lit(1)).alias("records")))
    # At most (hours x 6) rows: the per-hour total is a small window.
    share = F.col("records") / F.sum("records").over(Window.partitionBy("hour_start"))
    return (hourly.withColumn("share", share).where(F.col("reason").isNotNull())
            .select("hour_start", "reason", "records", "share"))


def metric_throughput(points: DataFrame) -> DataFrame:
    """Accepted points and distinct series per metric and broker minute."""
    per_min = points.withColumn("minute_start", F.date_trunc("minute", "broker_time"))
    return per_min.groupBy("minute_start", "metric").agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct(F.struct("tag_entries")).alias("series"))


def broker_lag(points: DataFrame, retention_s: int = DEFAULT_RETENTION_SECONDS) -> DataFrame:
    """How far broker time trails event time, per partition.

    Percentiles are exact nearest-rank values (see ``operators.quantiles``).
    """
    lag = (F.unix_micros("broker_time") - F.col("timestamp") * F.lit(1000000)) / F.lit(1e6)
    # Every pass below reads the lags: decode once and cut the lineage.
    shared_dir(points.sparkSession)
    lagged = points.select("partition", lag.alias("lag_s")).checkpoint(eager=True)
    summary = lagged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.max("lag_s").alias("max_lag_s"),
        F.sum(F.when(F.col("lag_s") > retention_s, 1).otherwise(0)).cast("bigint").alias("over_retention"),
        F.sum(F.when(F.col("lag_s") < 0, 1).otherwise(0)).cast("bigint").alias("negative"))
    pct = nearest_rank(lagged, ["partition"], "lag_s", {"p50_lag_s": 0.5, "p99_lag_s": 0.99},
                       materialize=False)
    out = summary.join(pct.drop("n"), "partition")
    return out.select("partition", "records", "p50_lag_s", "p99_lag_s", "max_lag_s",
                      "over_retention", "negative")


def first_deliveries(points: DataFrame) -> DataFrame:
    """Keep only the earliest delivery of each (key bytes, payload bytes) pair.

    Producer retries resend the same key and payload at a later offset; the
    earliest by arrival order counts.  Null keys match null keys.
    """
    cols = [c for c in points.columns if c not in ("key", "payload")]
    ordered = F.struct(*[F.col(c) for c in ARRIVAL_ORDER],
                       *[F.col(c) for c in cols if c not in ARRIVAL_ORDER])
    first = points.groupBy("key", "payload").agg(F.min(ordered).alias("_f"))
    return first.select("key", "payload", *[F.col(f"_f.{c}").alias(c) for c in cols])


def flat_points(points: DataFrame) -> DataFrame:
    """Decoded points with tags as JSON text, as the decoder's typed output."""
    return points.select("partition", "offset", "broker_time", "metric",
                         tags_json(F.col("tag_entries")).alias("tags_json"), "timestamp", "value")


def late_messages(points: DataFrame, retention_s: int = DEFAULT_RETENTION_SECONDS,
                  size_s: int = DEFAULT_WINDOW_SECONDS, chunk_s: int = 60) -> DataFrame:
    """Points whose window a ``retention_s`` lateness allowance has closed when they arrive.

    ``max_seen`` is the largest event time among the points that arrived before,
    over all series and partitions.  The running maximum takes the point
    itself in, which changes nothing for a late one.  It is computed for each
    ``chunk_s`` seconds of broker time and carried over between them.
    """
    chunk = F.floor(F.unix_micros("broker_time") / F.lit(chunk_s * 1_000_000))
    seen = running_aggregates(points, [], ARRIVAL_ORDER, chunk, {"max_seen": ("max", F.col("timestamp"))})
    late = seen.where(window_start_s(F.col("timestamp"), size_s) + size_s <= F.col("max_seen") - retention_s)
    return late.select("partition", "offset", "broker_time", "metric", tags_json(F.col("tag_entries")).alias("tags_json"),
                       "timestamp", "max_seen", (F.col("max_seen") - F.col("timestamp")).alias("lateness_s"))


def repaired_windows(accepted: DataFrame, repaired: DataFrame, size_s: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Statistics of the windows that repaired points belong to, over accepted and repaired ones together.

    All points take part in one aggregation, which reduces them before they are
    shuffled; looking up the touched windows first would shuffle every point.
    """
    columns = ["metric", "tag_entries", "timestamp", "value", *ARRIVAL_ORDER]
    points = accepted.select(*columns, F.lit(0).alias("repaired")).unionByName(repaired.select(*columns, F.lit(1).alias("repaired")))
    points = points.withColumn("start_ms", window_start_ms(F.col("timestamp"), size_s))
    stats = points.groupBy("metric", "tag_entries", "start_ms").agg(
        F.sum("repaired").alias("repaired"), *stat_aggs(F.col("value"), arrival_order())).where("repaired > 0")
    stats = with_avg(stats.withColumn("end_ms", F.col("start_ms") + size_s * 1000))
    return stats.select("metric", "tag_entries", "start_ms", "end_ms", "repaired", "count", "sum", "max", "min", "last", "avg")
