"""Session settings and shared storage locations.

All times in this library are UTC. Jobs that write tables or streaming checkpoints
put them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``);
this module reads that setting from the session and never falls back to a
machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which every job in the library assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: on a cluster this must be a shared,
    fault-tolerant file system, so the caller has to name it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state and tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/streamtally/{job}/run-{uuid.uuid4().hex}"
