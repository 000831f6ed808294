"""Compaction and clustering operations that rewrite a table's files without changing its data."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.layout import (
    OVERSIZED_FILE_RATIO,
    SMALL_FILE_RATIO,
    FilePlan,
    Layout,
    target_file_count,
)
from evenkeel.plans.tuning import scan_partitions
from evenkeel.tables.file_sets import FileSet
from evenkeel.tables.recluster import file_health, recluster
from evenkeel.tables.table import Table
from evenkeel.tables.versions import Change, Version


class FileSizeError(RuntimeError):
    """Raised when compaction does not converge on the target file size. The table's data is unaffected."""


def cluster(table: Table, *columns: str) -> Version:
    """Rewrite the whole table to colocate nearby keys, sorting by a single column or Z-ordering by several."""
    base = table.version()
    layout = Layout(
        cluster_by=columns,
        z_order=len(columns) > 1,
        target_file_size=base.layout.target_file_size,
    )
    clustered_base = replace(base, layout=layout)
    written = table.write_arranged(table.read(base), clustered_base.emptied())
    table.publish(clustered_base.successor(Change("CLUSTER"), written, base.files))
    return compact_until_stable(table)


def compact_until_stable(table: Table, corrections: int = 4) -> Version:
    """Run compaction until no files need rewriting. No version is published if the table is already compacted.

    File sizes are only known after writing, so one pass may not be enough. Raises ``FileSizeError`` if files still
    need compaction after ``corrections`` passes.
    """
    version = table.version()
    for _ in range(corrections):
        previous, version = version, compact(table)
        if version.number == previous.number:
            return version
    if candidates := _find_compaction_candidates(table, version):
        raise FileSizeError(
            f"{len(candidates)} files of {table.path} do not settle near {version.file_size} bytes"
        )
    return version


def compact(table: Table) -> Version:
    """Combine small files and split oversized ones, preserving the table's layout. Other files are left untouched."""
    base = table.version()
    if (
        base.file_count <= 1
        and sum(folder.bytes for folder in base.folders)
        <= OVERSIZED_FILE_RATIO * base.file_size
    ):
        return base
    if base.layout.is_sorted:
        return recluster(table)
    return (
        _compact_with_layout(table, base)
        if base.layout.columns
        else _bin_pack_files(table, base)
    )


def _find_compaction_candidates(table: Table, base: Version) -> FileSet:
    """Return the files that would trigger a rewrite in ``compact``."""
    if base.layout.is_sorted:
        return FileSet.of(file_health(table, base).filter("at_fault"))
    if base.layout.columns:
        return FileSet.of(_find_missized_files(table, base))
    small, oversized = _find_small_and_oversized_files(table, base)
    return small | oversized


def _bin_pack_files(table: Table, base: Version) -> Version:
    """Compact a table with no layout. Small files need no shuffle, as each task reads enough for one output file."""
    small, oversized = _find_small_and_oversized_files(table, base)
    if not small and not oversized:
        return base
    df = table.read(base, small, scan_partitions(base.file_size, combine=True))
    if oversized:
        (oversized_bytes,) = (
            oversized.keep(table.file_sizes(base)).agg(F.sum("file_bytes")).first()
        )
        df = df.union(
            table.read(base, oversized).repartition(
                target_file_count(oversized_bytes, base.file_size)
            )
        )
    return table.publish(
        base.successor(Change("COMPACT"), table.write(df, base), small | oversized)
    )


def _find_small_and_oversized_files(
    table: Table, base: Version
) -> tuple[FileSet, FileSet]:
    """Return the small and the oversized files. A single small file is ignored, as it has nothing to merge with."""
    sizes_df = table.file_sizes(base)
    small = FileSet.of(
        sizes_df.filter(F.col("file_bytes") < SMALL_FILE_RATIO * base.file_size)
    )
    remaining = base.files - small
    oversized = remaining and FileSet.of(
        sizes_df.filter(F.col("file_bytes") > OVERSIZED_FILE_RATIO * base.file_size)
    )
    return small if len(small) > 1 else FileSet(), oversized


def _compact_with_layout(table: Table, base: Version) -> Version:
    candidates_df = _find_missized_files(table, base)
    files = FileSet.of(candidates_df)
    if not files:
        return base
    row_count, total_bytes = candidates_df.agg(
        F.sum("row_count"), F.sum("file_bytes")
    ).first()
    plan = FilePlan(row_count, math.ceil(row_count * base.file_size / total_bytes))
    written = table.write_arranged(table.read(base, files), base, plan)
    return table.publish(base.successor(Change("COMPACT"), written, files))


def _find_missized_files(table: Table, base: Version) -> DataFrame:
    """For a table with a layout, return the oversized files and any small files that can be merged with another."""
    window_spec = (
        f"PARTITION BY `min_{base.layout.split_by}`" if base.layout.split_by else ""
    )
    is_missized = F.expr(
        f"oversized OR (small AND count_if(small) OVER ({window_spec}) > 1)"
    )
    return (
        table.files(base)
        .selectExpr("*", *base.size_flags)
        .withColumn("wrong", is_missized)
        .filter("wrong")
    )
