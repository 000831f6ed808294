"""Tests for versioned tables: writes, reads, history, restores and diffs."""

import shutil
from pathlib import Path

import pytest

from evenkeel.operators.layout import Layout
from evenkeel.tables.file_sets import FileSet
from evenkeel.tables.inspection import describe, version_diff
from evenkeel.tables.merge import MergeRule, merge_into
from evenkeel.tables.table import Table, UnknownVersionError, VersionConflictError
from evenkeel.tables.versions import BatchId
from tests.support import to_multiset, executed_plan, collect_rows

SCHEMA = "k bigint, v string"
ROWS = [(1, "a"), (1, "a"), (2, ""), (None, None)]


def test_table_can_be_overwritten_from_itself(table, frame):
    table.create(frame(ROWS, SCHEMA))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.distinct())
    assert to_multiset(table.read()) == to_multiset(set(ROWS))
    assert to_multiset(table.read(0)) == to_multiset(snapshot_df) == to_multiset(ROWS)


def test_each_version_keeps_its_own_schema(spark, table, frame):
    table.create(frame(ROWS, SCHEMA))
    nested_df = spark.range(1).selectExpr(
        "1.50 AS price",
        "array(1, NULL) AS list",
        "named_struct('a', X'00ff') AS part",
        "INTERVAL 2 DAYS AS gap",
    )
    table.overwrite(nested_df, Layout(cluster_by=["price"]))
    assert table.read().collect() == nested_df.collect()
    assert table.read(0).columns == ["k", "v"]


@pytest.mark.parametrize("number", [-1, 1, 99])
def test_reading_unknown_version_raises(table, frame, number):
    table.create(frame(ROWS, SCHEMA))
    with pytest.raises(UnknownVersionError):
        table.read(number)


def test_reading_missing_table_or_creating_existing_table_raises(table, frame):
    with pytest.raises(UnknownVersionError):
        table.read()
    table.create(frame(ROWS, SCHEMA))
    with pytest.raises(VersionConflictError):
        table.create(frame(ROWS, SCHEMA))


def test_failed_write_leaves_table_unchanged(spark, table, frame):
    table.create(frame(ROWS, SCHEMA))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id AS k", "if(id = 99, raise_error('lost'), 'x') AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert table.version().number == 0
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_history_lists_every_operation(table, frame):
    table.create(frame(ROWS, SCHEMA))
    table.append(frame([(3, "c")], SCHEMA), BatchId("shop", 4))
    table.append(frame([(3, "c")], SCHEMA), BatchId("shop", 4))
    table.set_target_file_size(1000)
    merge_into(table, frame([(1, "z"), (4, "d")], SCHEMA), MergeRule(["k"]))
    table.restore(0)
    history_df = table.history().orderBy("published_at")
    metrics_df = history_df.select(
        "version",
        "operation",
        "batch_no",
        "updated_rows",
        "inserted_rows",
        "total_rows",
    )
    assert collect_rows(metrics_df) == [
        (0, "WRITE", None, 0, 4, 4),
        (1, "APPEND", 4, 0, 1, 5),
        (2, "SET PROPERTIES", None, 0, 0, 5),
        (3, "MERGE", None, 2, 1, 6),
        (4, "RESTORE", None, 0, 0, 4),
    ]
    assert history_df.filter("published_at IS NULL").isEmpty()


def test_rolled_back_batch_can_be_reapplied(table, frame):
    table.create(frame(ROWS, SCHEMA))
    merge_into(
        table, frame([(1, "wrong")], SCHEMA), MergeRule(["k"]), BatchId("shop", 1)
    )
    table.restore(0)
    assert to_multiset(table.read()) == to_multiset(ROWS)
    assert table.read(1).filter("v = 'wrong'").count() == 2
    merge_into(
        table, frame([(1, "right")], SCHEMA), MergeRule(["k"]), BatchId("shop", 1)
    )
    assert table.read().filter("v = 'right'").count() == 2


def test_copy_shares_no_files_with_source(table, frame, tmp_path):
    table.create(frame(ROWS, SCHEMA))
    table.overwrite(frame([], SCHEMA))
    copy = table.copy_to(str(tmp_path / "independent"), version=0)
    assert to_multiset(copy.read()) == to_multiset(ROWS)
    assert all("/independent/" in file for file in copy.read().inputFiles())


def test_table_is_readable_after_relocation(spark, table, frame, tmp_path):
    table.create(frame(ROWS, SCHEMA))
    merge_into(table, frame([(2, "b")], SCHEMA), MergeRule(["k"]))
    relocated_table = Table(
        spark, Path(shutil.copytree(table.path, tmp_path / "elsewhere")).as_uri()
    )
    assert to_multiset(relocated_table.read()) == to_multiset(table.read())


def test_read_opens_only_requested_files(spark, table, frame):
    initial_version = table.create(
        spark.range(0, 40, 1, 40).selectExpr("id AS k", "'a' AS v")
    )
    merged_version = merge_into(table, frame([(7, "b")], SCHEMA), MergeRule(["k"]))
    # Corrupt the replaced file so that any attempt to read it fails.
    Path(
        table.path, "data", *(initial_version.files - merged_version.files)
    ).write_bytes(b"made up for the test")
    assert table.read().filter("v = 'a'").count() == 39
    assert (
        FileSet.of(table.file_sizes()) == merged_version.files
        and table.read(files=merged_version.files).count() == 40
    )


def test_read_supports_column_pruning(table, frame):
    table.create(frame(ROWS, SCHEMA))
    assert "ReadSchema: struct<k:bigint>" in executed_plan(table.read().select("k"))


def test_overwrite_preserves_table_properties(spark, table, frame):
    table.create(frame(ROWS, SCHEMA), Layout(cluster_by=["k"]))
    table.set_target_file_size(4096)
    table.overwrite(table.read())
    assert to_multiset(
        describe(Table(spark, table.path), {"last": "max(v)"})
    ) == to_multiset(
        [
            ("column", "k", 1, "bigint"),
            ("column", "v", 2, "string"),
            ("property", "target_file_size", None, "4096"),
            ("property", "cluster_by", None, "k"),
            ("statistic", "row_count", None, "4"),
            ("statistic", "last", None, "a"),
        ]
    )


def test_diff_counts_duplicates_in_files_shared_by_both_versions(table, frame):
    table.create(frame([(None, None), (2, "b")], SCHEMA))
    table.append(frame([(1, "a"), (1, "z"), (3, "c")], SCHEMA).coalesce(1))
    merge_into(table, frame([(1, "z"), (None, None)], SCHEMA), MergeRule(["k"]))
    assert to_multiset(version_diff(table, 1, 2, ["k"])) == to_multiset(
        [(1, "a", 1, 0), (1, "z", 1, 2), (None, None, 1, 2)]
    )
    assert version_diff(table, 2, 2, ["k"]).isEmpty()


def test_diff_detects_value_and_null_swapped_between_columns(table, frame):
    table.create(frame([(1, 5, None), (2, 0, 0)], "k int, a int, b int"))
    table.overwrite(frame([(2, 0, 0), (1, None, 5)], "k int, a int, b int"))
    assert to_multiset(version_diff(table, 0, 1, ["k"])) == to_multiset(
        [(1, 5, None, 1, 0), (1, None, 5, 0, 1)]
    )
