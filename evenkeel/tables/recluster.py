"""Incrementally recluster a sorted table to restore its sort order and file sizes after upserts.

Files that are small or overlap the next file are removed. The remaining files divide the key space into consecutive
ranges (the ``stretch`` column), and each row from a removed file is reassigned to the range containing its key.
Only the affected ranges are rewritten. For example, a file of inserts holding the lowest and the highest keys causes
two files to be rewritten, not every file in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.operators.joins import join
from evenkeel.operators.ordering import with_global_row_numbers
from evenkeel.operators.ranges import range_join
from evenkeel.plans.sizes import SizedFrame, materialize_with_size
from evenkeel.sources.workspace import materialize
from evenkeel.tables.file_sets import FileSet
from evenkeel.tables.table import FILE_ID, Table
from evenkeel.tables.versions import Change, Version


def file_health(table: Table, version: Version | int | None = None) -> DataFrame:
    """Return the file statistics of a sorted table with ``small``, ``oversized`` and ``overlapping`` flags.

    A shared boundary key does not count as overlap, since a hot key must span several files. Files that are neither
    small nor overlapping get a 1-based key range index in ``stretch``. ``at_fault`` is true if any flag is set, except
    that ``small`` is ignored when the table has only one file.
    """
    version = table.version(version)
    if not version.layout.is_sorted:
        raise ValueError(f"{table.path} is not stored in one sort order")
    key = version.layout.cluster_by[0]
    # Wrap the bounds in structs so that nulls compare lowest, matching the sort order.
    bounds_df = table.files(version).selectExpr(
        "*",
        f"named_struct('key', if(`null_{key}` > 0, NULL, `min_{key}`)) AS low",
        f"named_struct('key', `max_{key}`) AS high",
        *version.size_flags,
    )
    # This window stays small: it has one row per file, not per data row.
    window = Window.partitionBy("small").orderBy("low", "high", "file")
    overlaps_next = F.coalesce(F.col("high") > F.lead("low").over(window), F.lit(False))
    has_range = F.expr("NOT small AND NOT overlapping")
    flagged_df = bounds_df.withColumn("overlapping", ~F.col("small") & overlaps_next)
    unhealthy = F.expr("oversized OR overlapping OR (small AND count(*) OVER () > 1)")
    return flagged_df.withColumns(
        {
            "stretch": F.when(has_range, F.count_if(has_range).over(window)),
            "at_fault": unhealthy,
        }
    )


def recluster(table: Table) -> Version:
    """Redistribute rows from small and overlapping files, rewriting key ranges that gain rows or are oversized."""
    base = table.version()
    health_df = materialize(file_health(table, base))
    if health_df.filter("at_fault").isEmpty():
        return base

    source_files = FileSet.of(health_df.filter("stretch IS NULL"))
    source_df = _assign_key_range(
        _scan_with_file_id(table, base, source_files), health_df, base
    )
    plan = materialize_with_size(_plan_rewrites(source_df, health_df, base))
    target_files_df = plan.rows.filter("file IS NOT NULL")
    target_files = FileSet.of(target_files_df)
    ranges_df = target_files_df.selectExpr("file AS _file", "_stretch")
    target_df = join(
        _scan_with_file_id(table, base, target_files),
        ranges_df,
        ["_file"],
        "inner",
        right_size=plan.size,
    )
    written = table.write(
        _sort_by_key_range(target_df.unionByName(source_df).drop("_file"), plan, base),
        base,
    )
    return table.publish(
        base.successor(Change("RECLUSTER"), written, source_files | target_files)
    )


def repair_report(table: Table, before: Version, after: Version) -> DataFrame:
    """List every file in either version with its ``action``: 'kept', 'written', or 'replaced' with a ``reason``."""
    old_df = file_health(table, before)
    new_df = table.files(after)
    reason_expr = """
        CASE WHEN live THEN NULL WHEN small THEN 'small' WHEN oversized THEN 'oversized'
             WHEN overlapping THEN 'overlapping' ELSE 'took in rows' END AS reason
    """
    existing_df = old_df.join(
        new_df.selectExpr("file", "true AS live"), "file", "left"
    ).selectExpr("if(live, 'kept', 'replaced') AS action", reason_expr, *new_df.columns)
    written_df = new_df.join(old_df, "file", "left_anti").withColumn(
        "action", F.lit("written")
    )
    return existing_df.unionByName(written_df, allowMissingColumns=True)


def _scan_with_file_id(table: Table, base: Version, files: FileSet) -> DataFrame:
    return table.scan(base, files).selectExpr("* EXCEPT (_path)", f"{FILE_ID} AS _file")


def _assign_key_range(
    source_df: DataFrame, health_df: DataFrame, base: Version
) -> DataFrame:
    """Add ``_stretch``: the last key range starting at or before the row's key, defaulting to the first range."""
    window = Window.orderBy("_stretch")
    max_key = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranges_df = (
        health_df.groupBy(F.expr("coalesce(stretch, 1) AS _stretch"))
        .agg(F.expr("min(low) AS _from"), F.expr("max(high) AS high"))
        .withColumn("_next", F.lead("_from").over(window))
        .select("_stretch", "_from", "_next", F.coalesce("_next", max_key).alias("_to"))
    )
    keyed_df = source_df.withColumn(
        "_key", F.expr(f"named_struct('key', `{base.layout.cluster_by[0]}`)")
    )
    joined_df = range_join(
        keyed_df, "_key", materialize(ranges_df), "_from", "_to", base.file_count
    )
    return joined_df.filter("_next IS NULL OR _key < _next").select(
        *source_df.columns, "_stretch"
    )


def _plan_rewrites(
    source_df: DataFrame, health_df: DataFrame, base: Version
) -> DataFrame:
    """Return each key range to rewrite, with its ``file`` (if any) and its output row and file counts and offsets."""
    incoming_df = (
        source_df.groupBy("_file", "_stretch")
        .count()
        .join(health_df, F.expr("_file = file"))
        .withColumn("file_bytes", F.expr("file_bytes * count / row_count"))
        .selectExpr("_stretch AS stretch", "count AS row_count", "file_bytes")
    )
    return (
        health_df.filter("stretch IS NOT NULL")
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("stretch")
        .agg(
            F.expr("max(file) AS file"),
            F.expr("sum(row_count) AS rows"),
            F.expr("sum(file_bytes) AS bytes"),
            F.expr("any(file IS NULL OR oversized) AS needed"),
        )
        .filter("needed")
        .withColumn(
            "files",
            F.expr(
                f"least(rows, greatest(1, bigint(round(bytes / {base.file_size}))))"
            ),
        )
        .selectExpr(
            "file",
            "stretch AS _stretch",
            "rows AS _rows",
            "files AS _files",
            "sum(rows) OVER (ORDER BY stretch) - rows + 1 AS _first_row",
            "int(sum(files) OVER (ORDER BY stretch) - files) AS _file_no",
        )
    )


def _sort_by_key_range(df: DataFrame, plan: SizedFrame, base: Version) -> DataFrame:
    """Repartition and sort all planned key ranges in a single job.

    Each output file holds rows from only one range; otherwise it would overlap the files in between.
    """
    sort_cols = base.layout.cluster_by
    num_files, max_files_per_range = plan.rows.agg(
        F.sum("_files"), F.max("_files")
    ).first()
    df = join(df, plan.rows.drop("file"), ["_stretch"], "inner", right_size=plan.size)
    if max_files_per_range > 1:
        numbered_df = with_global_row_numbers(df, ["_stretch", *sort_cols], "_position")
        df = numbered_df.withColumn(
            "_file_no",
            F.expr("_file_no + int((_position - _first_row) * _files div _rows)"),
        )
    return (
        df.repartitionById(num_files, "_file_no")
        .select(*base.schema.names)
        .sortWithinPartitions(*sort_cols)
    )
