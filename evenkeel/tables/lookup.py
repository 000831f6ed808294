"""Key lookups that use file-level statistics to prune the files scanned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from evenkeel.functions.rows import any_null
from evenkeel.operators.joins import join
from evenkeel.operators.ranges import ranges_containing_keys
from evenkeel.plans.sizes import materialize_with_size
from evenkeel.tables.file_sets import FileSet
from evenkeel.tables.table import Table
from evenkeel.tables.versions import Version

# Maximum number of keys pushed down to the Parquet reader as an IN list. Larger key sets use a semi join.
MAX_IN_LIST_KEYS = 10_000


def lookup(
    table: Table, keys_df: DataFrame, keys: Sequence[str], version: int | None = None
) -> DataFrame:
    """Return the table rows whose key appears in ``keys_df``, preserving any duplicates in the table.

    Files are pruned by their min/max bounds. A small set of integer keys is pushed down as a filter, which lets
    Parquet also skip row groups and pages within the remaining files.
    """
    version = table.version(version)
    distinct_keys = materialize_with_size(
        keys_df.select(*keys).filter(~any_null(keys)).distinct()
    )
    df = table.read(
        version, find_candidate_files(table, version, distinct_keys.rows, keys)
    )
    is_integer_key = len(keys) == 1 and isinstance(
        distinct_keys.rows.schema[0].dataType, IntegralType
    )
    if is_integer_key and 0 < distinct_keys.size.rows <= MAX_IN_LIST_KEYS:
        in_list = ", ".join(f"{key:d}" for (key,) in distinct_keys.rows.collect())
        return df.filter(f"`{keys[0]}` IN ({in_list})")
    return join(
        df, distinct_keys.rows, keys, "left_semi", right_size=distinct_keys.size
    ).select(*df.columns)


def read_null_key_rows(table: Table, key: str, version: int | None = None) -> DataFrame:
    """Return the rows with a null key, pruning files by null count when statistics are available."""
    version = table.version(version)
    has_stats = key in version.layout.columns
    files = (
        FileSet.of(_files_with_nulls(table.files(version), key))
        if has_stats
        else version.files
    )
    return table.read(version, files).filter(F.col(key).isNull())


def find_candidate_files(
    table: Table,
    version: Version,
    keys_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> FileSet:
    """Return the files whose min/max bounds contain a key from ``keys_df``. Scales to any number of keys and files.

    Returns all files if none of the key columns is part of the table's layout.
    """
    column = next((column for column in version.layout.columns if column in keys), None)
    if column is None or not version.folders:
        return version.files
    stats_df = table.files(version)
    bounds_df = stats_df.selectExpr(
        "file", f"`min_{column}` AS low", f"`max_{column}` AS high"
    )
    candidates_df = ranges_containing_keys(
        keys_df.select(column), bounds_df, version.file_count
    ).select("file")
    return FileSet.of(
        candidates_df.union(_files_with_nulls(stats_df, column))
        if nulls_match
        else candidates_df
    )


def _files_with_nulls(stats_df: DataFrame, column: str) -> DataFrame:
    return stats_df.filter(F.col(f"null_{column}") > 0).select("file")
