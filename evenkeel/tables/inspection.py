"""Table inspection reports: metadata, file layout and diffs between versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.rows import row_hash
from evenkeel.operators.joins import join
from evenkeel.plans.sizes import materialize_with_size
from evenkeel.sources.literals import create_local_dataframe
from evenkeel.tables.file_sets import FileSet
from evenkeel.tables.table import Table
from evenkeel.tables.versions import Version


def describe(table: Table, statistics: dict[str, str] | None = None) -> DataFrame:
    """Return the schema, properties and row count as rows of ``section``, ``name``, ``position`` and ``value``.

    ``statistics`` adds named SQL aggregates, all computed in one pass.
    """
    version = table.version()
    layout = version.layout
    properties = {
        "target_file_size": layout.target_file_size,
        "z_order_by" if layout.z_order else "cluster_by": ",".join(layout.cluster_by),
        "split_by": layout.split_by,
    }
    columns = enumerate(version.schema, 1)
    metadata_rows = [
        *(
            ("column", field.name, position, field.dataType.simpleString())
            for position, field in columns
        ),
        *(
            ("property", name, None, str(value))
            for name, value in properties.items()
            if value
        ),
        ("statistic", "row_count", None, str(version.total_rows)),
    ]
    metadata_df = create_local_dataframe(
        table.spark,
        metadata_rows,
        "section string, name string, position int, value string",
    )
    if not statistics:
        return metadata_df
    stats_df = table.read(version).agg(
        *(F.expr(sql).cast("string").alias(name) for name, sql in statistics.items())
    )
    unpivoted_df = stats_df.unpivot([], list(statistics), "name", "value").withColumn(
        "section", F.lit("statistic")
    )
    return metadata_df.unionByName(unpivoted_df, allowMissingColumns=True)


def file_report(table: Table, key: str, version: int | None = None) -> DataFrame:
    """List the table's files in order of their min/max values for ``key``, to show how well it is clustered."""
    min_col = f"min_{key}"
    max_col = f"max_{key}"
    null_count_col = f"null_{key}"
    # An unpartitioned window is safe here: it has one row per file, not per data row.
    window = Window.orderBy(F.col(null_count_col) == 0, min_col, max_col, "file")
    return table.files(version, key).select(
        (F.row_number().over(window) - 1).alias("file_no"),
        "row_count",
        F.col(null_count_col).alias("null_key_rows"),
        min_col,
        max_col,
        "file_bytes",
    )


def version_diff(
    table: Table, from_version: int, to_version: int, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct row whose count differs between two versions, with ``rows_before`` and ``rows_after``.

    Added and removed files are first aggregated to a 63-bit checksum per value of ``keys``, ideally the merge key
    of the intervening upserts. Only rows for keys with mismatched checksums are then shuffled and compared.
    """
    old = table.version(from_version)
    new = table.version(to_version)
    if old.schema != new.schema:
        raise ValueError(
            f"versions {from_version} and {to_version} of {table.path} have different columns"
        )
    columns = new.schema.names

    def read_tagged_rows(
        version: Version, files: FileSet, rows_before: int, rows_after: int
    ) -> DataFrame:
        tag_columns = {
            "_key": F.struct(*keys),
            "rows_before": F.lit(rows_before),
            "rows_after": F.lit(rows_after),
        }
        return table.read(version, files).withColumns(tag_columns)

    added_or_removed_df = read_tagged_rows(old, old.files - new.files, 1, 0).union(
        read_tagged_rows(new, new.files - old.files, 0, 1)
    )
    # Sum the hash in three 21-bit chunks to avoid overflow, even with trillions of rows.
    mismatch_exprs = (
        f"sum((rows_after - rows_before) * (shiftright(_hash, {shift}) & {2**21 - 1})) != 0"
        for shift in (0, 21, 42)
    )
    hashes_by_key = added_or_removed_df.withColumn("_hash", row_hash(columns)).groupBy(
        "_key"
    )
    changed_keys = materialize_with_size(
        hashes_by_key.agg(F.expr(" OR ".join(mismatch_exprs)).alias("differs")).filter(
            "differs"
        )
    )
    all_rows_df = added_or_removed_df.union(
        read_tagged_rows(new, old.files & new.files, 1, 1)
    )
    return (
        join(
            all_rows_df,
            changed_keys.rows,
            ["_key"],
            "left_semi",
            right_size=changed_keys.size,
        )
        .groupBy(*columns)
        .agg(
            F.expr("sum(rows_before) AS rows_before"),
            F.expr("sum(rows_after) AS rows_after"),
        )
        .filter("rows_before != rows_after")
    )
