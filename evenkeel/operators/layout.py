"""Partition and sort rows so that output files have a target size and each covers a narrow key range."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.functions.arithmetic import interleave_bits
from evenkeel.functions.rows import row_salt
from evenkeel.operators.joins import join_records
from evenkeel.operators.ordering import sort_globally
from evenkeel.operators.ranges import quantile_bounds, with_range_index
from evenkeel.plans.sizes import MB

TARGET_FILE_SIZE = 64 * MB
# Acceptable file sizes lie between these multiples of the target size.
SMALL_FILE_RATIO = 0.5
OVERSIZED_FILE_RATIO = 2.0

# Shuffles scale poorly beyond this many partitions. If more files are needed, each task writes several.
MOST_WRITING_TASKS = 32_768

Z_VALUE = "z_value"


@dataclass(frozen=True)
class Layout:
    """The file layout of a table.

    ``cluster_by``: columns to cluster files by, in lexicographic order or, with ``z_order``, in Z-order.
    ``split_by``: column with one value per file, such as a date. Limited to ``MOST_WRITING_TASKS`` distinct values.
    ``skip_by``: additional columns that correlate with the layout, so their min/max statistics help data skipping.
    ``target_file_size``: bytes per file. Defaults to 64 MiB.
    """

    cluster_by: tuple[str, ...] = ()
    z_order: bool = False
    split_by: str | None = None
    skip_by: tuple[str, ...] = ()
    target_file_size: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "cluster_by", tuple(self.cluster_by))
        object.__setattr__(self, "skip_by", tuple(self.skip_by))
        if self.z_order and (self.split_by or not self.cluster_by):
            raise ValueError(
                "Z-order needs cluster_by and cannot be combined with split_by"
            )
        if self.target_file_size is not None and self.target_file_size <= 0:
            raise ValueError("the target file size must be positive")

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns with a narrow value range per file. Tables record their min/max for data skipping."""
        cluster_columns = self.cluster_by if self.z_order else self.cluster_by[:1]
        return tuple(
            dict.fromkeys(
                filter(None, [*cluster_columns, self.split_by, *self.skip_by])
            )
        )

    @property
    def is_sorted(self) -> bool:
        """Whether rows are globally sorted across files."""
        return bool(self.cluster_by) and not self.z_order and not self.split_by

    @property
    def file_size(self) -> int:
        return self.target_file_size or TARGET_FILE_SIZE


def target_file_count(total: float, per_file: float) -> int:
    """Return the file count that comes closest to ``per_file`` rows or bytes per file."""
    return max(1, math.floor(total / per_file + 0.5))


@dataclass(frozen=True)
class FilePlan:
    """The distribution of rows across output files and write tasks."""

    row_count: int
    rows_per_file: int

    @property
    def files(self) -> int:
        return target_file_count(self.row_count, self.rows_per_file)

    @property
    def files_per_task(self) -> int:
        return math.ceil(self.files / MOST_WRITING_TASKS)

    @property
    def tasks(self) -> int:
        return math.ceil(self.files / self.files_per_task)

    @property
    def row_limit(self) -> int:
        """The maximum rows per file, or 0 (unlimited) if each task writes a single file."""
        return self.rows_per_file if self.files_per_task > 1 else 0

    def within(self, max_rows: int) -> FilePlan:
        """Return this plan, or one with more files if it would exceed ``max_rows`` per file."""
        min_files = math.ceil(self.row_count / max_rows)
        return (
            self
            if min_files <= self.files
            else FilePlan(self.row_count, self.row_count // min_files)
        )


def apply_layout(df: DataFrame, layout: Layout, plan: FilePlan) -> DataFrame:
    """Partition and sort rows so that writing them with the plan's ``row_limit`` produces the given layout."""
    if layout.split_by:
        partitioned = _partition_by_value(
            df, layout.split_by, plan.rows_per_file * plan.files_per_task
        )
        return (
            partitioned.sortWithinPartitions(*layout.cluster_by)
            if layout.cluster_by
            else partitioned
        )
    if layout.z_order and len(layout.cluster_by) > 1:
        rank_columns = [f"_cell_{i}" for i in range(len(layout.cluster_by))]
        # Aim for a few dozen grid cells per file, capped by the limit on range bounds and the width of a bigint.
        bits = min(
            12,
            63 // len(rank_columns),
            math.ceil((plan.files.bit_length() + 5) / len(rank_columns)),
        )
        z_indexed = with_z_order(
            df,
            dict(zip(layout.cluster_by, rank_columns, strict=True)),
            bits,
            "_z",
            plan.row_count,
        )
        return sort_globally(z_indexed, ["_z", *layout.cluster_by], plan.tasks).drop(
            *rank_columns, "_z"
        )
    return sort_globally(df, layout.cluster_by, plan.tasks) if layout.cluster_by else df


def with_z_order(
    df: DataFrame,
    rank_columns: dict[str, str],
    bits: int = 8,
    output_col: str = Z_VALUE,
    row_count: int | None = None,
) -> DataFrame:
    """Add a rank column for each source column, and the Z-value of their interleaved bits as ``output_col``.

    ``rank_columns`` maps each source column to the name of its rank column. Ranks are scaled to ``bits`` bits and
    fill the grid evenly, however sparse or skewed the raw values are.
    """
    column_bounds = quantile_bounds(df, list(rank_columns), 2**bits, row_count)
    for (column, rank_column), bounds in zip(
        rank_columns.items(), column_bounds, strict=True
    ):
        df = with_range_index(df, column, bounds, rank_column)
    return df.withColumn(output_col, interleave_bits(list(rank_columns.values()), bits))


def _partition_by_value(df: DataFrame, column: str, rows_per_task: int) -> DataFrame:
    """Assign each distinct value dedicated partitions, in proportion to its row count."""
    salted = df.withColumns({"_value": F.struct(column), "_scatter": row_salt(df)})
    counts = (
        salted.groupBy("_value")
        .count()
        .limit(MOST_WRITING_TASKS + 1)
        .toArrow()
        .to_pylist()
    )
    if len(counts) > MOST_WRITING_TASKS:
        raise ValueError(
            f"{column} has over {MOST_WRITING_TASKS} values, too many to split by; cluster by it instead"
        )
    partition_counts = [
        target_file_count(row["count"], rows_per_task) for row in counts
    ]
    assignments = zip(
        (row["_value"] for row in counts),
        accumulate(partition_counts, initial=0),
        partition_counts,
    )
    schema = (
        StructType([salted.schema["_value"]])
        .add("_first", "integer")
        .add("_files", "integer")
    )
    partition_id = F.col("_first") + F.pmod("_scatter", "_files").cast("int")
    assigned = join_records(salted, assignments, schema).select(
        *df.columns, partition_id.alias("_file_no")
    )
    return assigned.repartitionById(max(1, sum(partition_counts)), "_file_no").drop(
        "_file_no"
    )


def key_bounds(columns: Sequence[str]) -> list[str]:
    """Return SQL aggregates for the min, max and null count of each column."""
    return [
        aggregate
        for column in columns
        for aggregate in (
            f"min(`{column}`) AS `min_{column}`",
            f"max(`{column}`) AS `max_{column}`",
            f"count_if(`{column}` IS NULL) AS `null_{column}`",
        )
    ]
