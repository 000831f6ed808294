"""Assign keys to groups with nearly equal row counts."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.arrays import constant_array
from evenkeel.plans.shuffle import get_shuffle_parallelism

# A key is never split if its row count is at most the target group size divided by this value.
_SPLIT_THRESHOLD_DIVISOR = 10
# One row count per bucket is collected to the driver.
_MAX_BUCKETS = 16_384


def assign_balanced(df: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Return one row per key and assigned group, with ``group_no``, ``row_count`` and ``key_rows``.

    The cumulative row count over all keys is divided into equal ranges. Large keys are split at range boundaries.
    A small key goes entirely to the group it starts in, so no group exceeds its target size by more than 10% plus one
    row. Keys are ordered by hash bucket first, so each bucket's running total can be computed in a separate task.
    """
    num_buckets = min(4 * get_shuffle_parallelism(df.sparkSession), _MAX_BUCKETS)
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int").alias("_bucket")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    offsets = list(
        accumulate(
            (bucket_counts.get(bucket_id, 0) for bucket_id in range(num_buckets)),
            initial=0,
        )
    )
    total_rows = max(1, offsets[-1])

    window = Window.partitionBy("_bucket").orderBy(key)
    start = (
        F.get(constant_array(offsets, "bigint"), "_bucket")
        + F.sum("key_rows").over(window)
        - F.col("key_rows")
    )
    is_small_key = f"key_rows * {num_groups * _SPLIT_THRESHOLD_DIVISOR} <= {total_rows}"
    last_row = f"if({is_small_key}, _start, _start + key_rows - 1)"

    def group_start_sql(group_no: str) -> str:
        return f"(({group_no}) * {total_rows} + {num_groups - 1}) div {num_groups}"

    spanned_groups = f"sequence(_start * {num_groups} div {total_rows}, {last_row} * {num_groups} div {total_rows})"
    overlap = f"least(_start + key_rows, {group_start_sql('group_no + 1')}) - greatest(_start, {group_start_sql('group_no')})"
    return (
        df.groupBy(key)
        .agg(F.expr("count(*) AS key_rows"))
        .select("*", bucket)
        .withColumn("_start", start)
        .withColumn("group_no", F.expr(f"explode({spanned_groups})"))
        .withColumn("row_count", F.expr(f"if({is_small_key}, key_rows, {overlap})"))
        .filter("row_count > 0")
        .select(key, F.col("group_no").cast("int"), "row_count", "key_rows")
    )
