"""Session settings and shared storage locations for claims jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every claims job relies on: UTC time zone (birth dates and
# service times are UTC instants) and adaptive execution with skew-join
# splitting, since one patient may hold a large share of the rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "claimlens", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings claims jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    Jobs that cut lineage or write intermediate tables put them under
    ``spark.checkpoint.dir``; a machine-local folder would be lost with its
    executor.  Raises when the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Spark Connect sessions have no SparkContext.
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; claims jobs need a shared folder "
            "for checkpoints and intermediate tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD/DataFrame checkpoints at ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    try:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    except Exception:
        pass
    return root


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of ``job_name`` under the shared root."""
    return f"{checkpoint_root(spark)}/claimlens/{job_name}-{uuid.uuid4().hex}"
