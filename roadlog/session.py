"""Session settings and scratch locations shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Every time in the feed is interpreted and reported in UTC.
SESSION_TIME_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs rely on.

    Calendar fields (year, month label, weekday, hour) are defined in UTC, so
    the session zone is fixed here rather than trusted from the environment.
    Adaptive execution stays on so that joins against small derived tables
    become broadcasts only after their real size is measured, and skewed
    shuffle partitions (one hot file, address or run date) are split.
    Parsing a line makes much generated code. The JVM never compiles a method
    of over 8,000 bytes, so Spark is told to split the code before that.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be configured (it has to be visible to every
    executor). Only a local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="roadlog-checkpoints-")
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job.

    Jobs that write layers (refined snapshots, validation history, warehouse
    table, stream checkpoints) write under it when the caller gives no root.
    """
    base = checkpoint_root(spark)
    return f"{base.rstrip('/')}/roadlog-work/{name}-{uuid.uuid4().hex[:12]}"
