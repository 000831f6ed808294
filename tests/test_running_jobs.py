"""Operational tests for jobs: CLI usage, reruns, recovery, and shared checkpoint directories on a cluster."""

from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenkeel import cli
from evenkeel.jobs import (
    enrichment,
    enrichment_sql,
    upserts,
    versioning,
    versioning_sql,
)
from evenkeel.sources.workspace import new_checkpoint_path, get_checkpoint_dir
from evenkeel.tables.table import Table, UnknownVersionError, VersionConflictError
from evenkeel.tables.versions import LateBatchError
from tests.support import assert_matches_sql, to_multiset, collect_rows, write_input


def test_cli_writes_job_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "sales_preview",
            "--input",
            small_dir,
            "--result",
            str(tmp_path),
            "--rows",
            "3",
        ]
    )
    assert Table(spark, tmp_path).read().count() == 3


def test_cli_writes_tables_to_output_dir_and_prints_rows(
    spark, small_dir, tmp_path, capsys
):
    cli.main(["ledger_description", "--input", small_dir, "--output", str(tmp_path)])
    assert "target_file_size" in capsys.readouterr().out
    assert Table(spark, tmp_path / "ledger").version().number == 1


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)


@pytest.mark.parametrize("name", ["skewed_sales_enrichment", "bulk_sales_enrichment"])
def test_enrichment_rerun_does_not_duplicate_rows(spark, odd_dir, tmp_path, name):
    job = getattr(enrichment, name)
    job(spark, odd_dir, tmp_path)
    assert_matches_sql(
        job(spark, odd_dir, tmp_path), getattr(enrichment_sql, name.upper()), odd_dir
    )
    assert Table(spark, tmp_path / "sales").version().number == 1
    (report_path,) = (tmp_path / "reports").iterdir()
    assert not Table(spark, report_path).read().isEmpty()


def test_union_of_accepted_and_quarantined_sales_equals_input(spark, odd_dir, tmp_path):
    quarantined_df = enrichment.orphan_sales_quarantine(spark, odd_dir, tmp_path).drop(
        "reason"
    )
    accepted_df = Table(spark, tmp_path / "accepted").read()
    assert_matches_sql(
        quarantined_df.union(accepted_df), "SELECT * FROM retail_sales", odd_dir
    )


def test_feed_missing_amount_column_is_rejected(spark, tmp_path):
    write_input(tmp_path, "retail_sales", [])
    write_input(tmp_path, "key_account_sales", [])
    incomplete_feed = pa.table(
        {"customer_id": [1], "transaction_id": [1], "order_id": [1]}
    )
    pq.write_table(incomplete_feed, tmp_path / "bulk_sales.parquet")
    with pytest.raises(ValueError, match="bulk_sales lacks the columns amount"):
        enrichment.sales_feed_consolidation(spark, tmp_path)


def test_one_off_upsert_fails_if_ledger_exists(spark, odd_dir, tmp_path):
    upserts.sales_ledger_upsert(spark, odd_dir, tmp_path)
    with pytest.raises(VersionConflictError):
        upserts.sales_ledger_upsert(spark, odd_dir, tmp_path)


def test_clustered_copy_matches_unclustered_ledger_after_upsert(
    spark, odd_dir, tmp_path
):
    clustered_df = upserts.clustered_ledger_upsert(spark, odd_dir, tmp_path)
    assert to_multiset(clustered_df) == to_multiset(
        Table(spark, tmp_path / "ledger").read()
    )
    operations_df = (
        Table(spark, tmp_path / "clustered_ledger")
        .history()
        .orderBy("version")
        .select("operation")
    )
    assert collect_rows(operations_df) == [
        ("WRITE",),
        ("SET PROPERTIES",),
        ("CLUSTER",),
        ("MERGE",),
    ]
    assert {report.name for report in (tmp_path / "reports").iterdir()} == {
        "history",
        "description",
        "files",
    }


def test_batch_without_conflicts_is_committed(spark, tmp_path):
    write_input(tmp_path, "sales_ledger", [(1, 1, 1, 1.0)])
    write_input(
        tmp_path, "sales_batch", [(1, 2, 2, 2.0), (5, 3, 3, 3.0), (5, 3, 3, 3.0)]
    )
    assert upserts.merge_conflict_check(spark, tmp_path, tmp_path / "out").isEmpty()
    assert_matches_sql(
        Table(spark, tmp_path / "out" / "ledger").read(1),
        "SELECT * FROM sales_batch",
        tmp_path,
    )


def test_replay_resumes_from_first_uncommitted_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_publish = Table.publish

    def fail_on_version_3(table, version):
        if version.number == 3:
            raise RuntimeError("stopped for the test")
        return original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(Table, "publish", fail_on_version_3)
        versioning.change_batch_replay(spark, odd_dir, tmp_path)
    resumed_df = versioning.change_batch_replay(spark, odd_dir, tmp_path)
    assert_matches_sql(resumed_df, versioning_sql.CHANGE_BATCH_REPLAY, odd_dir)
    assert_matches_sql(
        versioning.ledger_history(spark, odd_dir, tmp_path),
        versioning_sql.LEDGER_HISTORY,
        odd_dir,
    )
    with pytest.raises(UnknownVersionError):
        versioning.ledger_version_read(spark, odd_dir, tmp_path, version=99)


def test_late_batch_blocks_replay_until_ledger_is_restored(spark, tmp_path):
    def write_batch(batch_no, *customer_ids):
        changes = [
            (
                9 * batch_no + customer_id,
                batch_no,
                datetime(2025, 3, 3),
                customer_id,
                batch_no,
                None,
                None,
            )
            for customer_id in customer_ids
        ]
        write_input(tmp_path, "sales_changes", changes, f"batch-{batch_no}")

    write_input(tmp_path, "sales_ledger", [(1, 0, None, None)])
    write_batch(1, 1)
    write_batch(3, 1)
    versioning.change_batch_replay(spark, tmp_path, tmp_path / "out")
    write_batch(2, 1, 2)
    with pytest.raises(LateBatchError, match="batch 2"):
        versioning.change_batch_replay(spark, tmp_path, tmp_path / "out")
    Table(spark, tmp_path / "out" / "ledger").restore(1)
    replayed_df = versioning.change_batch_replay(spark, tmp_path, tmp_path / "out")
    assert to_multiset(replayed_df) == to_multiset(
        [(1, 3, None, None), (2, 2, None, None)]
    )


def test_checkpoint_paths_are_unique_and_under_session_checkpoint_dir(spark):
    assert new_checkpoint_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_checkpoint_path(spark) != new_checkpoint_path(spark)


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
