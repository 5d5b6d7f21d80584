"""Export jobs: nested profile documents and the series-clustered archive copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.functions.series import tags_json
from metricfold.operators.cluster import write_clustered
from metricfold.operators.documents import pretty_documents, write_documents
from metricfold.plans.archive import archive_points
from metricfold.session import new_work_dir
from metricfold.sources.tables import user_docs


def export_user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each profile as deterministic indented JSON; return the documents."""
    docs = pretty_documents(user_docs(spark, data_dir), "user_id")
    write_documents(docs, new_work_dir(spark, "user-documents"))
    return docs


def series_clustered_copy(spark: SparkSession, data_dir: str, buckets: int = 200) -> DataFrame:
    """Write the archive clustered by series into ``buckets`` buckets; return the copy."""
    pts = archive_points(spark, data_dir)
    flat = pts.select("seq", "metric", tags_json(F.col("tag_entries")).alias("tags_json"),
                      "timestamp", "value")
    path = new_work_dir(spark, "series-clustered")
    write_clustered(flat, path, buckets)
    return spark.read.parquet(path).select("seq", "metric", "tags_json", "timestamp", "value",
                                           F.col("bucket").cast("int"))
