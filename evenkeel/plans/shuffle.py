"""Size shuffles so that no task spills and no core is idle in the last wave."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.arithmetic import ceil_div
from evenkeel.functions.rows import FIXED_WIDTHS, row_bytes
from evenkeel.plans.sizes import (
    JOIN_BROADCAST_LIMIT,
    MB,
    Size,
    SizedFrame,
    measure_size,
)

TASK_BYTES = 128 * MB
# Approximate memory a task needs to sort TASK_BYTES of typical rows.
SORT_BYTES = 512 * MB
SPILL_THRESHOLD_SETTING = "spark.shuffle.spill.numElementsForceSpillThreshold"

# Row overhead and compression can make a shuffle larger or smaller than its raw data by this factor.
_SAFETY_FACTOR = 4
# Above this partition count, tracking partitions costs more than some spilling does.
_MAX_INITIAL_PARTITIONS = 65_536

# Heap memory that Spark reserves for internal use.
_RESERVED_HEAP = 300 * MB
# In a sort, a row takes one word per column and one for its null bitmap, excluding string data. The per-row overhead
# is a length field plus a 32-byte sort array entry, counted three times to cover the peak while the array doubles.
_SORT_WORD_BYTES = 8
_SORTED_ROW_OVERHEAD = 100
# Target memory utilization of the average task, leaving headroom for uneven partitions.
_TARGET_LOAD_FACTOR = 0.75


@dataclass(frozen=True)
class ShufflePlan:
    """A shuffle sized in full task waves across all cores. ``total_bytes`` comes from the data or a previous run."""

    total_bytes: int
    cores: int
    task_bytes: int = TASK_BYTES

    @property
    def waves(self) -> int:
        return max(1, -(-self.total_bytes // (self.task_bytes * self.cores)))

    @property
    def partitions(self) -> int:
        return self.waves * self.cores

    @property
    def generous_partitions(self) -> int:
        """An overprovisioned initial partition count, since AQE coalescing can only reduce it."""
        return _SAFETY_FACTOR * self.partitions


@dataclass(frozen=True)
class Workload:
    """The inputs of one join or upsert: any number of large tables and one broadcast candidate."""

    name: str
    large_side: Sequence[DataFrame]
    small_side: DataFrame
    broadcast_limit: int = JOIN_BROADCAST_LIMIT


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a shuffle is distributed across in this session."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def plan_shuffle(*sides: DataFrame | SizedFrame) -> ShufflePlan:
    """Plan a shuffle and sort of the inputs across the session's cores without spilling.

    Each task gets 128 MB of raw data, or less if that would exceed its memory or Spark's row count spill threshold.
    """
    sized_sides = [
        side if isinstance(side, SizedFrame) else SizedFrame(side, measure_size(side))
        for side in sides
    ]
    spark = sized_sides[0].rows.sparkSession
    total_bytes = sum(side.size.bytes for side in sized_sides)
    total_rows = sum(side.size.rows for side in sized_sides)
    min_tasks = (
        max(
            sum(map(_estimate_sort_bytes, sized_sides)) / get_task_memory(spark),
            total_rows / _get_spill_threshold(spark),
        )
        / _TARGET_LOAD_FACTOR
    )
    task_bytes = (
        min(TASK_BYTES, max(1, int(total_bytes / min_tasks)))
        if min_tasks
        else TASK_BYTES
    )
    return ShufflePlan(total_bytes, spark.sparkContext.defaultParallelism, task_bytes)


def get_task_memory(spark: SparkSession) -> int:
    """Return the heap bytes available to a task for sorting when all cores of its executor are busy."""
    sc = spark.sparkContext
    conf = spark.sparkContext.getConf()
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        heap_size = conf.get("spark.driver.memory", "1g")
        cores = sc.defaultParallelism
    else:
        heap_size = conf.get("spark.executor.memory", "1g")
        cores = int(conf.get("spark.executor.cores", "1"))
    amount, unit = re.fullmatch(
        r"(\d+)([bkmgt]?)b?", heap_size.strip().lower()
    ).groups()
    usable_bytes = int(amount) * 1024 ** "bkmgt".index(unit or "m") - _RESERVED_HEAP
    task_slots = max(1, cores // int(conf.get("spark.task.cpus", "1")))
    return int(
        usable_bytes * float(conf.get("spark.memory.fraction", "0.6")) / task_slots
    )


def max_sortable_rows(side: SizedFrame) -> int:
    """Return how many rows of this size a task can sort within ``SORT_BYTES`` and Spark's spill threshold."""
    max_rows_in_memory = (
        SORT_BYTES * side.size.rows // max(_estimate_sort_bytes(side), 1)
    )
    return max(1, min(max_rows_in_memory, _get_spill_threshold(side.rows.sparkSession)))


def needs_hash_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a ``left`` shuffle partition is too large to sort while every ``right`` one fits in memory.

    Unlike a sort, a hash table cannot spill, so an oversized ``right`` side falls back to a sort-merge join.
    """
    max_left_size = _max_partition_size(left, keys)
    if max_left_size.rows <= max_sortable_rows(SizedFrame(left, max_left_size)):
        return False
    return _max_partition_size(right, keys).fits(
        min(TASK_BYTES, get_task_memory(left.sparkSession) // 2)
    )


def _max_partition_size(df: DataFrame, keys: Sequence[str]) -> Size:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    aggregates = F.expr("count(*) AS rows"), F.sum(row_bytes(df.schema)).alias("bytes")
    partition_sizes_df = df.groupBy(F.pmod(F.hash(*keys), F.lit(num_partitions))).agg(
        *aggregates
    )
    return Size(
        *partition_sizes_df.selectExpr(
            "coalesce(max(rows), 0)", "coalesce(max(bytes), 0)"
        ).first()
    )


def _get_spill_threshold(spark: SparkSession) -> int:
    return int(
        spark.sparkContext.getConf().get(SPILL_THRESHOLD_SETTING, str(2**31 - 1))
    )


def _estimate_sort_bytes(side: SizedFrame) -> int:
    schema = side.rows.schema
    variable_bytes = side.size.bytes - side.size.rows * sum(
        FIXED_WIDTHS.get(field.dataType.typeName(), 0) for field in schema
    )
    return variable_bytes + side.size.rows * (
        _SORT_WORD_BYTES * (len(schema) + 1) + _SORTED_ROW_OVERHEAD
    )


def estimate_initial_partitions(spark: SparkSession, file_bytes: int) -> int:
    """Estimate an initial AQE partition count for any shuffle of tables that total ``file_bytes`` on disk."""
    plan = ShufflePlan(
        _SAFETY_FACTOR * file_bytes, spark.sparkContext.defaultParallelism
    )
    return max(
        get_shuffle_parallelism(spark), min(plan.partitions, _MAX_INITIAL_PARTITIONS)
    )


def balanced_task_bytes(df: DataFrame) -> int:
    """Return the target shuffle bytes per task: 128 MB, or less if needed to give every task some rows."""
    return max(
        1,
        min(
            TASK_BYTES,
            measure_size(df).bytes
            // (_SAFETY_FACTOR * get_shuffle_parallelism(df.sparkSession)),
        ),
    )


def plan_workloads(
    workloads: Sequence[Workload], growth_factors: Sequence[int], cores: int
) -> DataFrame:
    """Compute the ``ShufflePlan`` values for each workload and growth factor, measuring all tables in one pass.

    Byte counts are exact decimals, because a large table times a large growth factor overflows a bigint.
    """
    size_dfs = [
        df.agg(F.sum(row_bytes(df.schema)).alias("bytes")).withColumns(
            {
                "workload": F.lit(workload.name),
                "small": F.lit(is_small_side),
                "allowed": F.lit(workload.broadcast_limit),
            }
        )
        for workload in workloads
        for df, is_small_side in [
            *((large_df, False) for large_df in workload.large_side),
            (workload.small_side, True),
        ]
    ]
    waves = F.greatest(ceil_div(F.col("total_bytes"), TASK_BYTES * cores), F.lit(1))
    return (
        reduce(DataFrame.unionByName, size_dfs)
        .withColumn("growth", F.explode(F.lit(list(growth_factors))))
        .groupBy("workload", "growth", "allowed")
        .agg(
            F.expr(
                "growth * CAST(coalesce(sum(bytes), 0) AS decimal(20)) AS total_bytes"
            ),
            F.expr(
                "growth * CAST(coalesce(sum(bytes) FILTER (WHERE small), 0) AS decimal(20)) AS small_side_bytes"
            ),
        )
        .withColumns(
            {"small_side_fits": F.expr("small_side_bytes <= allowed"), "waves": waves}
        )
        .withColumn("partitions", F.col("waves") * cores)
        .drop("allowed")
    )
