"""A copy of the points clustered by series.

Every series is assigned one of ``buckets`` buckets by a hash of its
identity; the copy is written with one folder per bucket and, inside it,
rows ordered by series and then arrival (``seq``), so series-local jobs can
read one bucket and stream each series in order.

The write is range-partitioned on ``(bucket, series, seq)``: a bucket that
holds a hot series is split across several tasks by sampled range
boundaries, each task writing an ordered slice, instead of one task writing
the whole bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def series_bucket(metric: F.Column, tags_text: F.Column, buckets: int) -> F.Column:
    """Bucket of a series: depends on metric and canonical tag text only."""
    ident = F.concat(F.coalesce(metric, F.lit("")), F.lit("\u0000"),
                     F.when(metric.isNull(), "n").otherwise("m"),
                     F.coalesce(tags_text, F.lit("")), F.when(tags_text.isNull(), "n").otherwise("t"))
    return F.pmod(F.xxhash64(ident), F.lit(buckets)).cast("int")


def write_clustered(points: DataFrame, path: str, buckets: int = 200,
                    tasks: int | None = None) -> None:
    """Write ``points`` (with ``tags_json``) clustered by series under ``path``."""
    keyed = points.withColumn("bucket", series_bucket(F.col("metric"), F.col("tags_json"), buckets))
    order = ["bucket", "metric", "tags_json", "seq"]
    n = tasks or int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged.write.mode("errorifexists").partitionBy("bucket").parquet(path)
