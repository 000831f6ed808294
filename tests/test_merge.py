"""Tests that upserts match SQL MERGE for every join strategy and read and rewrite only the necessary files."""

import itertools
from pathlib import Path

import duckdb
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from evenkeel.jobs.upserts import clustered_ledger_upsert, partial_rewrite_upsert
from evenkeel.operators.dedup import deduplicate_by_key
from evenkeel.operators.layout import Layout
from evenkeel.operators.upsert import INSERTED, UPDATED, MergeConflictError, upsert
from evenkeel.plans.tuning import tuned
from evenkeel.tables.merge import MergeRule, merge_into, write_merge
from evenkeel.tables.table import Table, VersionConflictError
from evenkeel.tables.versions import BatchId, LateBatchError
from tests.support import to_multiset, executed_plan, collect_rows

SCHEMA = "k bigint, v int"
TARGET = [(1, 10), (1, 11), (2, 20), (3, 30), (None, 40)]
BATCH = [(1, 100), (2, None), (9, 900), (None, 400)]
UPDATES = [(1, 100), (1, 100), (2, None), (3, 30), (None, 40)]
INSERTS = [(9, 900), (None, 400)]
BY_KEY = MergeRule(["k"])

_table_numbers = itertools.count()


@pytest.fixture(params=["broadcast", "shuffle"])
def either_path(request, spark):
    with tuned(
        spark,
        (
            {"spark.sql.autoBroadcastJoinThreshold": -1}
            if request.param == "shuffle"
            else {}
        ),
    ):
        yield


def reference_merge(target, batch):
    with duckdb.connect() as connection:
        for name, rows in (("target", target), ("batch", batch)):
            connection.execute(f"CREATE TABLE {name} (k BIGINT, v INTEGER)")
            for row in rows:
                connection.execute(f"INSERT INTO {name} VALUES (?, ?)", row)
        connection.execute("""
            MERGE INTO target USING batch ON target.k = batch.k
            WHEN MATCHED THEN UPDATE SET v = batch.v WHEN NOT MATCHED THEN INSERT VALUES (batch.k, batch.v)
            """)
        return connection.execute("SELECT * FROM target").fetchall()


_row_strategy = st.tuples(st.none() | st.integers(0, 6), st.none() | st.integers(0, 3))


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(_row_strategy, max_size=12),
    st.lists(_row_strategy, max_size=6, unique_by=lambda row: row[0]),
    st.booleans(),
)
@example(TARGET, BATCH, False)
@example(TARGET, BATCH, True)
@example(TARGET, [], True)
@example([], BATCH, False)
def test_merge_matches_sql_reference(
    spark, frame, tmp_path, either_path, target, batch, clustered
):
    table = Table(spark, tmp_path / str(next(_table_numbers)))
    table.create(frame(target, SCHEMA), Layout(cluster_by=["k"] if clustered else []))
    version = merge_into(table, frame(batch, SCHEMA), BY_KEY)
    expected = reference_merge(target, batch)
    assert to_multiset(table.read()) == to_multiset(expected)
    assert (version.number, version.total_rows) == (1, len(expected))
    assert to_multiset(table.read(0)) == to_multiset(target)


def test_dataframe_upsert_flags_inserted_and_updated_rows(frame, either_path):
    result = upsert(frame(TARGET, SCHEMA), frame(BATCH, SCHEMA), ["k"])
    assert to_multiset(result.select("k", "v")) == to_multiset(UPDATES + INSERTS)
    assert to_multiset(result.filter(INSERTED).select("k", "v")) == to_multiset(INSERTS)
    assert result.filter(UPDATED).count() == 3
    with pytest.raises(MergeConflictError):
        upsert(frame(TARGET, SCHEMA), frame(BATCH * 2, SCHEMA), ["k"])


def test_small_batch_upsert_avoids_sort_merge_join(spark, frame):
    target_df = spark.range(10**9).selectExpr("id % 100 AS k", "int(id) AS v")
    assert "SortMergeJoin" not in executed_plan(
        upsert(target_df, frame(BATCH, SCHEMA), ["k"])
    )


@pytest.mark.parametrize(
    ("rule", "expected", "counts"),
    [
        (BY_KEY, UPDATES + INSERTS, (3, 2)),
        (MergeRule(["k"], insert=False), UPDATES, (3, 0)),
        (MergeRule(["k"], update=False), TARGET + INSERTS, (0, 2)),
        (MergeRule(["k"], nulls_match=True), UPDATES[:-1] + INSERTS, (4, 1)),
        (MergeRule(["k"], rewrite_all=True), UPDATES + INSERTS, (3, 2)),
        (
            MergeRule(["k"], condition="nullif(v, 20) > 10"),
            [(1, 10), *TARGET[2:], *BATCH],
            (1, 3),
        ),
    ],
    ids=[
        "upsert",
        "update only",
        "insert only",
        "nulls match",
        "rewrite all",
        "condition",
    ],
)
def test_merge_clauses_produce_expected_rows_and_metrics(
    table, frame, either_path, rule, expected, counts
):
    table.create(frame(TARGET, SCHEMA))
    metrics = merge_into(table, frame(BATCH, SCHEMA), rule).change
    assert to_multiset(table.read()) == to_multiset(expected)
    assert (metrics.source_rows, metrics.updated_rows, metrics.inserted_rows) == (
        4,
        *counts,
    )


def test_merge_rejects_multiple_source_matches_without_committing(
    table, frame, either_path
):
    table.create(frame(TARGET, SCHEMA))
    with pytest.raises(MergeConflictError) as exc_info:
        merge_into(
            table,
            frame(
                [(1, 5), (1, 5), (2, 6), (9, 7), (9, 8), (None, 1), (None, 2)], SCHEMA
            ),
            BY_KEY,
        )
    assert collect_rows(exc_info.value.conflicts) == [(1, 2, 2)]
    assert table.version().number == 0


def test_merge_inserts_all_unmatched_duplicates(table, frame, either_path):
    unmatched_rows = [(9, 7), (9, 7), (None, 1), (None, 2)]
    table.create(frame(TARGET, SCHEMA))
    merge_into(table, frame(unmatched_rows, SCHEMA), BY_KEY)
    assert to_multiset(table.read()) == to_multiset(TARGET + unmatched_rows)


def test_batch_columns_are_matched_by_name(table, frame):
    table.create(frame(TARGET, SCHEMA))
    reordered_df = frame([(7, "late", 3), (8, "early", 3)], "v int, note string, k int")
    merge_into(table, reordered_df, MergeRule(["k"], prefer=["note"]))
    assert collect_rows(table.read().filter("k = 3")) == [(3, 7)]
    with pytest.raises(ValueError, match="lack the columns v"):
        merge_into(table, frame([(3,)], "k bigint"), BY_KEY)


def test_deduplicate_keeps_entire_max_row_per_key(frame):
    nan, infinity = float("nan"), float("inf")
    rows = [
        (1, 5, None),
        (1, None, 9.0),
        (None, 2, nan),
        (None, 2, infinity),
        (3, None, None),
    ]
    df = frame(rows, "k int, a int, b float")
    deduplicated_df = deduplicate_by_key(df, ["k"], count_as="n")
    assert to_multiset(deduplicated_df) == to_multiset(
        [(1, 5, None, 2), (None, 2, nan, 2), (3, None, None, 1)]
    )
    assert to_multiset(deduplicate_by_key(df, ["k"], ["b"])) == to_multiset(
        [(1, None, 9.0), (None, 2, nan), (3, None, None)]
    )


def test_batch_is_applied_exactly_once_after_uncommitted_attempt(table, frame):
    batch_df = frame(BATCH, SCHEMA)
    batch_id = BatchId("shop", 0)
    initial_version = table.create(frame(TARGET, SCHEMA))
    uncommitted_version = write_merge(
        table, initial_version, batch_df, BY_KEY, batch_id
    )
    assert to_multiset(table.read(uncommitted_version)) == to_multiset(
        UPDATES + INSERTS
    )
    assert to_multiset(table.read()) == to_multiset(TARGET)

    assert merge_into(table, batch_df, BY_KEY, batch_id).number == 1
    assert merge_into(table, batch_df, BY_KEY, batch_id).number == 1
    assert to_multiset(table.read()) == to_multiset(UPDATES + INSERTS)
    with pytest.raises(VersionConflictError):
        table.publish(uncommitted_version)
    assert merge_into(table, batch_df, BY_KEY, BatchId("another shop", 0)).number == 2


def test_merge_rewrites_only_files_with_matching_keys(spark, table, frame, either_path):
    df = spark.range(100_000).selectExpr("id % 1000 AS k", "hash(id) AS v")
    initial_version = table.create(
        df, Layout(cluster_by=["k"], target_file_size=30_000)
    )
    metrics = merge_into(
        table, frame([(3, 0), (500, 0), (-1, 0), (5000, 0)], SCHEMA), BY_KEY
    ).change
    assert initial_version.file_count >= 15
    assert 2 <= metrics.files_replaced <= 3
    assert (metrics.updated_rows, metrics.inserted_rows) == (200, 2)
    assert to_multiset(table.read()) == to_multiset(
        [
            *collect_rows(df.selectExpr("k", "if(k IN (3, 500), 0, v)")),
            (-1, 0),
            (5000, 0),
        ]
    )


def test_rewritten_files_preserve_key_ranges(spark, table):
    df = spark.range(100_000).selectExpr("id AS k", "hash(id) AS v")
    table.create(df, Layout(cluster_by=["k"], target_file_size=15_000))
    merge_into(
        table, spark.range(0, 100_000, 200).selectExpr("id AS k", "0 AS v"), BY_KEY
    )
    before, after = (
        to_multiset(table.files(version).select("min_k", "max_k", "row_count"))
        for version in (0, 1)
    )
    assert len(before) >= 40
    assert after == before
    assert table.read().filter("v = 0").count() == 500


def test_updating_split_column_moves_row_to_another_file(table, frame, either_path):
    table.create(frame([(k, k % 2) for k in range(10)], SCHEMA), Layout(split_by="v"))
    merge_into(table, frame([(0, 1), (1, 7), (99, None)], SCHEMA), BY_KEY)
    assert (
        table.files().filter("min_v != max_v OR null_v NOT IN (0, row_count)").isEmpty()
    )
    assert table.read().count() == 11


def test_merge_supports_different_source_and_target_key_names(table, frame):
    table.create(frame(TARGET, SCHEMA), Layout(cluster_by=["k"]))
    merge_into(
        table,
        frame([*BATCH, (1, 5)], "theirs bigint, v int"),
        MergeRule({"k": "theirs"}, prefer=["v"]),
    )
    assert to_multiset(table.read()) == to_multiset(UPDATES + INSERTS)


def test_late_batch_raises_instead_of_being_skipped(table, frame):
    table.create(frame(TARGET, SCHEMA))
    for batch_no in (1, 3, 4, 1, 3):
        version = table.append(frame([], SCHEMA), BatchId("shop", batch_no))
    assert (version.number, version.applied) == (3, {"shop": [[1, 1], [3, 4]]})
    with pytest.raises(LateBatchError, match="batch 2 of shop comes after batch 3"):
        merge_into(table, frame(BATCH, SCHEMA), BY_KEY, BatchId("shop", 2))


def test_large_batch_does_not_rewrite_unmatched_files(spark, table, either_path):
    table.create(spark.range(0, 400_000, 1, 4).selectExpr("id AS k", "0 AS v"))
    metrics = merge_into(
        table, spark.range(150_000).selectExpr("id AS k", "1 AS v"), BY_KEY
    ).change
    assert (metrics.files_replaced, metrics.rows_written, metrics.updated_rows) == (
        2,
        200_000,
        150_000,
    )


def test_upsert_prunes_files_outside_batch_key_range(spark, table, frame):
    df = spark.range(3000).selectExpr("id AS k", "hash(id) AS v")
    table.create(df, Layout(cluster_by=["k"], target_file_size=4000))
    out_of_range_files = collect_rows(table.files().filter("min_k > 5").select("file"))
    for (file,) in out_of_range_files:
        # Corrupt these files so that any attempt to read them fails.
        Path(table.path, "data", file).write_bytes(b"made up for the test")
    original_conf = spark.conf.getAll
    assert (
        len(out_of_range_files) > 3
        and merge_into(table, frame([(5, 0)], SCHEMA), BY_KEY).change.updated_rows == 1
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (clustered_ledger_upsert, {"target_file_size": 4000}),
        (partial_rewrite_upsert, {}),
    ],
)
def test_upsert_jobs_prune_files_even_for_small_ledger(
    spark, small_dir, monkeypatch, job, options
):
    original_scan, scanned_fractions = Table.scan, []

    def scan_spy(table, version=None, files=None):
        if files is not None:
            scanned_fractions.append(len(files) / version.file_count)
        return original_scan(table, version, files)

    monkeypatch.setattr(Table, "scan", scan_spy)
    job(spark, small_dir, **options)
    assert 0 < scanned_fractions[-1] < 0.5
