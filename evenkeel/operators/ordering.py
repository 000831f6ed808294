"""Global sorting and consecutive row numbering, without sending all rows, or all rows of a key, to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.rows import row_salt
from evenkeel.operators.joins import join
from evenkeel.plans.sizes import materialize_with_size
from evenkeel.sources.workspace import new_checkpoint_path

# Spark data file names contain the writing task's partition ID and a per-task file counter.
_FILE_NAME_PATTERN = r"part-(\d+)-.*[-.]c(\d+)\."


def sort_globally(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort ascending across and within partitions, nulls first. Ties may span several partitions."""
    partition_args = [num_partitions] if num_partitions else []
    partitioned = df.withColumn("_tie", row_salt(df)).repartitionByRange(
        *partition_args, *order_by, "_tie"
    )
    return partitioned.drop("_tie").sortWithinPartitions(*order_by)


def with_row_numbers_from_files(
    scan: DataFrame, output_col: str = "position"
) -> DataFrame:
    """Add 1-based row numbers, in write order, to a scan of the output of a single Parquet write.

    The cumulative sum runs only over per-file row counts; the row index within each file comes from Parquet.
    """
    indexed = scan.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    # This window has one row per file. Sorting file names lexicographically would fail beyond 99,999 tasks.
    write_order = Window.orderBy(
        *(
            F.regexp_extract("_file", _FILE_NAME_PATTERN, group).cast("int")
            for group in (1, 2)
        )
    )
    first_row_number = F.sum("count").over(write_order) - F.col("count") + 1
    offsets = materialize_with_size(
        indexed.groupBy("_file")
        .count()
        .select("_file", first_row_number.alias("_start"))
    )
    joined = join(indexed, offsets.rows, ["_file"], "inner", right_size=offsets.size)
    return joined.select(*scan.columns, F.expr("_start + _index").alias(output_col))


def with_global_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a global ``row_number()`` by writing the sorted rows to the shared checkpoint directory."""
    path = new_checkpoint_path(df.sparkSession)
    sort_globally(df, order_by).write.parquet(path)
    return with_row_numbers_from_files(
        df.sparkSession.read.schema(df.schema).parquet(path), output_col
    )
