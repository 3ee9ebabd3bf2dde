"""Where jobs keep checkpoints and the tables they store.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; jobs
never fall back to a machine-local temporary folder there. Only a local-mode
session with no checkpoint folder configured gets a fresh temporary one.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session lacks one."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="reelstats-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/reelstats/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    The plan behind it is cut there: later steps neither repeat its work nor
    depend on executors that may be lost.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
