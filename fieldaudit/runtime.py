"""Session helpers: the shared work folder, run folders and table loading."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, written tables and streaming state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a fresh private
    folder, so tests and single-machine runs work out of the box; a cluster
    session without it is an error, because executors cannot share a
    machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if root.startswith("file:"):
            root = "/" + root[len("file:"):].lstrip("/")
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="fieldaudit-")
    spark.sparkContext.setCheckpointDir(root)
    log.warning("%s was unset; using local folder %s", CHECKPOINT_CONF, root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of one job."""
    return os.path.join(work_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back.

    Writing cuts the lineage (later stages re-read the table instead of
    recomputing it) and survives executor loss, unlike a local checkpoint.
    """
    df.write.mode("error").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)
