"""Shared checkpoint storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.storage import join_path, unique_name

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, initializing it if needed. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenkeel-"))
        return sc.getCheckpointDir()
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"evenkeel-{unique_name()}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that every later use sees the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
