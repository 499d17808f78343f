"""Session settings and scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "seqdex", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC dates, AQE with skew handling)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh temporary
    folder of its own; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running seqdex jobs")
    base = tempfile.mkdtemp(prefix="seqdex-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", base)
    sc.setCheckpointDir(base)
    return base


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint base for one job's outputs."""
    return f"{checkpoint_base(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path, rather than for another reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
