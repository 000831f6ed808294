"""Tables partitioned into fixed key ranges. Rows never move between ranges, and each range has its own files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.feeds import union_labelled
from evenkeel.operators.layout import TARGET_FILE_SIZE, Layout
from evenkeel.operators.ranges import collect_bounds, quantile_bounds, with_range_index
from evenkeel.tables.table import Table
from evenkeel.tables.versions import Version

RANGE = "range_no"


def create_range_partitioned(
    table: Table, df: DataFrame, key: str, num_ranges: int
) -> Version:
    """Create the table with an added ``RANGE`` column that partitions the rows into equally sized key ranges."""
    (bounds,) = quantile_bounds(df, [key], num_ranges)
    layout = Layout(
        cluster_by=(key,), split_by=RANGE, target_file_size=TARGET_FILE_SIZE
    )
    return table.create(with_range_index(df, key, bounds, RANGE), layout)


def assign_existing_ranges(table: Table, df: DataFrame) -> DataFrame:
    """Assign each row the ``RANGE`` of the greatest table key at or below its own key, or 0 if there is none.

    The minimum key of each range comes from the file statistics, so no table data is scanned.
    """
    version = table.version()
    key = version.layout.cluster_by[0]
    min_keys = (
        table.files(version)
        .groupBy(F.col(f"min_{RANGE}").alias(RANGE))
        .agg(F.min(f"min_{key}").alias("first"))
    )
    # Repeat a range's minimum key for each empty range directly before it. The window has only one row per range.
    steps_df = min_keys.selectExpr(
        "first", f"{RANGE} - lag({RANGE}, 1, 0) OVER (ORDER BY {RANGE}) AS step"
    )
    (lower_bounds,) = collect_bounds(
        steps_df.selectExpr("explode(array_repeat(first, step))")
    )
    return with_range_index(df, key, lower_bounds, RANGE, inclusive=True)


def diff_ranges(table: Table, before: int, after: int) -> DataFrame:
    """Compare the files of two versions, returning ``rows_before``, ``rows_after`` and ``rewritten`` per range."""
    return (
        union_labelled({False: table.files(before), True: table.files(after)}, "later")
        .groupBy("file", F.col(f"min_{RANGE}").alias(RANGE))
        .agg(
            F.expr("sum(if(later, 0, row_count)) AS before"),
            F.expr("sum(if(later, row_count, 0)) AS after"),
        )
        .groupBy(RANGE)
        .agg(
            F.expr("sum(before) AS rows_before"),
            F.expr("sum(after) AS rows_after"),
            F.expr("any(before != after) AS rewritten"),
        )
    )
