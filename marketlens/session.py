"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for dates and labels, adaptive
# execution for runtime re-planning (partition coalescing, skew splitting,
# broadcast of sides measured small at runtime).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session.

    A session in local mode without a checkpoint folder gets a fresh one
    under the machine's temporary folder; on a cluster the folder must be
    configured on shared storage, and ``checkpoint_dir`` says so.
    """
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Jobs that cut lineage or publish snapshots write under this folder, so it
    must be on storage every executor can reach. It is read from the session
    (the SparkContext's checkpoint directory, else ``spark.checkpoint.dir``).
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    value = jdir.get() if jdir.isDefined() else spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that checkpoint or publish"
        )
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")
