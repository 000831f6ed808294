"""Tests for jobs that operate on a ledger or summary table created by an earlier run."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenkeel import cli
from evenkeel.jobs import existing
from evenkeel.jobs.ledger import initialize_ledger
from evenkeel.jobs.outputs import OutputTables
from evenkeel.jobs.summaries import customer_summary_refresh
from evenkeel.jobs.summaries_sql import CUSTOMER_SUMMARY_REFRESH
from evenkeel.jobs.upserts_sql import SALES_LEDGER_UPSERT
from evenkeel.sources.inputs import SCHEMAS
from evenkeel.tables.table import Table, UnknownVersionError
from tests.support import assert_matches_sql, to_multiset, collect_rows, write_input


def test_maintenance_appends_to_history_and_is_safe_to_rerun(spark, odd_dir, tmp_path):
    ledger = initialize_ledger(OutputTables(spark, tmp_path), odd_dir)
    for _ in range(2):
        result_df = existing.maintain_ledger(
            spark, odd_dir, ledger.path, tmp_path, batch_no=1
        )
        assert_matches_sql(result_df, SALES_LEDGER_UPSERT, odd_dir)
    history_df = (
        Table(spark, tmp_path / "reports" / "history").read().orderBy("version")
    )
    # The second run only reclusters the small file of rows inserted by the first run.
    expected_operations = ["WRITE", "SET PROPERTIES", "CLUSTER", "MERGE", "RECLUSTER"]
    assert [row["operation"] for row in history_df.collect()] == expected_operations
    assert_matches_sql(ledger.read(0), "SELECT * FROM sales_ledger", odd_dir)
    assert ("property", "target_file_size", None, "67108864") in collect_rows(
        existing.describe_ledger(spark, ledger.path)
    )


@pytest.mark.parametrize(
    "job",
    ["describe_ledger", "cluster_ledger", "upsert_into_ledger", "maintain_ledger"],
)
def test_rejects_path_without_table(odd_dir, tmp_path, job):
    input_args = (
        ["--input", odd_dir] if job in ("upsert_into_ledger", "maintain_ledger") else []
    )
    with pytest.raises(UnknownVersionError):
        cli.main([job, "--table", str(tmp_path), *input_args])
    assert not list(tmp_path.iterdir())


def test_cli_upserts_with_custom_batch_key_and_condition(table, frame, tmp_path):
    table.create(
        frame(
            [(1, 10, None, 1.0), (1, 11, 5, 1.0), (2, 12, 6, 1.0)],
            SCHEMAS["sales_ledger"],
        )
    )
    batch = {
        "buyer_id": [1, 2],
        "transaction_id": [20, 21],
        "order_id": [7, 8],
        "amount": [2.0, 3.0],
    }
    pq.write_table(pa.table(batch), tmp_path / "sales_batch.parquet")
    options = ["--batch-key", "buyer_id", "--condition", "order_id IS NULL"]
    cli.main(
        [
            "upsert_into_ledger",
            "--input",
            str(tmp_path),
            "--table",
            table.path,
            *options,
        ]
    )
    assert to_multiset(table.read(1)) == to_multiset(
        [(1, 20, 7, 2.0), (1, 11, 5, 1.0), (2, 12, 6, 1.0), (2, 21, 8, 3.0)]
    )


def test_summary_refresh_resumes_after_failure_and_recomputes_only_batch_customers(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    timestamp = datetime(2025, 3, 3)
    original_publish = Table.publish
    write_input(tmp_path, "customer_profiles", [(7, *[None] * 5, "civic")])
    write_input(
        tmp_path,
        "sales_ledger",
        [
            (7, 0, 0, float("nan")),
            *((customer_id, 0, 0, 1.0) for customer_id in range(4000)),
        ],
    )
    changes = [
        (1, 10, timestamp, 7, 1, 1, 5.0),
        (2, 10, timestamp, None, 1, 1, 2.0),
        (3, 20, timestamp, 3999, 1, 1, None),
    ]
    write_input(tmp_path, "sales_changes", changes)

    def fail_on_first_refresh(table, version):
        if table.path.endswith("customer_summary") and version.number == 1:
            raise RuntimeError("stopped for the test")
        return original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(Table, "publish", fail_on_first_refresh)
        customer_summary_refresh(spark, tmp_path, output_dir, target_file_size=4000)
    assert Table(spark, output_dir / "ledger").version().number == 1
    summary_df = customer_summary_refresh(spark, tmp_path, output_dir)
    assert_matches_sql(summary_df, CUSTOMER_SUMMARY_REFRESH, tmp_path)
    recomputed_rows = [
        (7, "civic", 2, 10.0, 1),
        (None, None, 1, 2.0, 1),
        (3999, None, 1, None, 2),
    ]
    assert to_multiset(summary_df.filter("last_version > 0")) == to_multiset(
        recomputed_rows
    )
    latest = Table(spark, output_dir / "customer_summary").version()
    assert (latest.number, latest.change.source_rows, latest.change.files_replaced) == (
        2,
        1,
        1,
    ) and latest.file_count > 3

    Table(spark, output_dir / "ledger").restore(0)
    with pytest.raises(ValueError, match="build the summary anew"):
        customer_summary_refresh(spark, tmp_path, output_dir)
