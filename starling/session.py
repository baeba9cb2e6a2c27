"""Session settings every job relies on, and the shared work area for its outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that change results or plan quality; applied to whatever session a job is handed.
JOB_SETTINGS = {
    # Epoch values and calendar parts are always interpreted in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: skew splitting, partition coalescing, broadcast by measured size.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to ``spark`` and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local session without one gets a fresh temporary folder of its own; on a
    cluster a missing setting is an error, because executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return str(sc.getCheckpointDir() or root)
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="starling-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return str(sc.getCheckpointDir())


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/starling/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back, so that later steps never compute it again."""
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
