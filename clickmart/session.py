"""Session settings and the shared working folder.

``build_session`` is a convenience for scripts and tests; the library itself
works with any session a caller passes in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution sizes shuffle partitions
# and join strategies from runtime statistics, splits skewed join partitions
# (even when that costs an extra exchange) and coalesces small partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "clickmart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, for written tables and state.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder (and uses it as its checkpoint folder);
    a cluster session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickmart-"))
    return spark.sparkContext.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_dir(spark)}/clickmart/{job}/{uuid.uuid4().hex}"
