"""Session and scratch-location helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "metricfold",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI.

    On a cluster, pass ``master=None`` and let ``spark-submit`` decide; which also sizes
    ``spark.sql.shuffle.partitions`` to the data (roughly input bytes / 128 MB)
    and let AQE coalesce small partitions and split skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        **({"spark.sql.shuffle.partitions": str(shuffle_partitions)} if master else {}),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Decoding is CPU-heavy per byte: keep coalesced partitions small
        # enough that a small shuffle still feeds every core.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session with
    no such setting gets a fresh temporary folder, which is then registered as
    its checkpoint directory; a cluster session without it is an error,
    because a machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (HDFS, S3, ...) for this cluster")
    path = tempfile.mkdtemp(prefix="metricfold-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path under the shared folder for one run.

    The folder is not created: writers create it, and refuse to write into
    one that already exists.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
