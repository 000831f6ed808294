"""Spark configuration presets. They affect how a job executes, never its results.

Spark reads settings when an action runs, so the same DataFrame can be run under different presets::

    with tuned(spark, skew_split()):
        sales.join(customers, "customer_id", "left").write.parquet(path)

Each join preset starts from ``untuned()`` and enables one optimization, so its effect can be measured in isolation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from evenkeel.jvm import clone_session
from evenkeel.plans.shuffle import TASK_BYTES, ShufflePlan
from evenkeel.plans.sizes import JOIN_BROADCAST_LIMIT
from evenkeel.sources.literals import create_local_dataframe

Settings = Mapping[str, str | int | bool]


@contextmanager
def tuned(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Apply settings to the actions inside the block and restore the previous values on exit.

    Other threads sharing the session also see them, so use this around whole jobs. No operator or table method uses it.
    """
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_with(
    spark: SparkSession,
    settings: Settings | None,
    load: Callable[[DataFrameReader], DataFrame],
) -> DataFrame:
    """Create a file scan partitioned according to ``settings``, without modifying the caller's session."""
    if not settings:
        return load(spark.read)
    scan_session = clone_session(spark)
    for name, value in settings.items():
        scan_session.conf.set(name, value)
    scan_df = load(scan_session.read)
    # A scan uses the config of the session that created it. The empty union runs later steps in the caller's session.
    return create_local_dataframe(spark, [], scan_df.schema).union(scan_df)


def untuned() -> Settings:
    """Return baseline sort-merge join settings: no broadcast, skew splitting or partition coalescing."""
    return {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.adaptive.skewJoin.enabled": False,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    }


def skew_split(task_bytes: int = TASK_BYTES) -> Settings:
    """Return settings that let AQE split skewed shuffle partitions into tasks of about ``task_bytes``.

    AQE can only split at map output boundaries, and never splits the null-supplying side of an outer join.
    ``operators.joins.skew_join`` has neither limitation.
    """
    return {
        **untuned(),
        "spark.sql.adaptive.skewJoin.enabled": True,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": task_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }


def planned_broadcast(limit: int = JOIN_BROADCAST_LIMIT) -> Settings:
    """Return settings that broadcast a join side whose files are smaller than ``limit``, avoiding a shuffle."""
    return {**untuned(), "spark.sql.autoBroadcastJoinThreshold": limit}


def runtime_broadcast(limit: int = JOIN_BROADCAST_LIMIT) -> Settings:
    """Return settings that let AQE switch to a broadcast join when a shuffled side is smaller than ``limit``."""
    return {**untuned(), "spark.sql.adaptive.autoBroadcastJoinThreshold": limit}


def hash_joins() -> Settings:
    """Return settings to add to another preset to enable shuffled hash joins, which build on the smaller side.

    Partitioning is unchanged, but the larger side is streamed without sorting, so a hot key needs no extra memory.
    Spark still broadcasts where allowed, and uses a sort-merge join if both sides have a partition above 128 MB.
    """
    return {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": TASK_BYTES,
        # Spark ignores the threshold if it is below the advisory partition size.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }


def adaptive_partitions(plan: ShufflePlan) -> Settings:
    """Return settings that over-partition shuffles and let AQE coalesce by actual size, up to 128 MB per task.

    AQE sees compressed sizes, which are a poor proxy for sort memory, so the plan's partition count is the minimum.
    """
    return {
        **untuned(),
        **initial_partitions(plan.generous_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": True,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": plan.partitions,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }


def fixed_partitions(partitions: int) -> Settings:
    """Return settings that fix the partition count of every shuffle, typically to that of a ``ShufflePlan``."""
    return {
        **untuned(),
        **initial_partitions(partitions),
        "spark.sql.shuffle.partitions": partitions,
    }


def initial_partitions(partitions: int) -> Settings:
    """Return settings for the initial shuffle partition count, before AQE coalesces small partitions."""
    return {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": partitions}


def scan_partitions(task_bytes: int, *, combine: bool) -> Settings:
    """Return settings that cap scan partitions at ``task_bytes``. With ``combine``, one may hold multiple files."""
    return {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": 0 if combine else task_bytes,
        "spark.sql.files.minPartitionNum": 1,
    }
