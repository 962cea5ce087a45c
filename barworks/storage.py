"""Where jobs keep the tables they write.

Jobs write under the session's checkpoint folder, which on a cluster must
be a shared file system that every executor and the Spark driver can reach.
Each run takes a fresh sub-folder, so runs never overwrite each other and
nothing has to be removed between runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own, since
    on one machine a local folder is shared by all tasks. A cluster session
    without the setting is an error: a machine-local folder would lose data
    when an executor goes away.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder on a shared file system")
    folder = tempfile.mkdtemp(prefix="barworks-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def mark_finished(spark: SparkSession, step: str) -> None:
    """Record that the files of ``step``, a path, are complete."""
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{step}-finished")


def is_finished(spark: SparkSession, step: str) -> bool:
    """Whether an earlier attempt completed the files of ``step``."""
    try:
        return spark.read.schema("id long").parquet(f"{step}-finished").count() == 1
    except AnalysisException:
        return False
