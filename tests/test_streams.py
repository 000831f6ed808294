"""Tests that streaming jobs produce the same table regardless of input batching or failure point."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from evenkeel.jobs import streams, streams_sql
from evenkeel.sources.inputs import stream_input
from evenkeel.streaming.monitor import maintain_running_totals
from evenkeel.tables.table import Table
from tests.odd_inputs import edge_case_tables
from tests.support import assert_matches_sql, write_input

STREAM_JOB_INPUTS = {
    "stream_sales_enrichment": ["retail_sales"],
    "stream_sales_landing": ["retail_sales"],
    "stream_ledger_upsert": ["sales_changes"],
    "stream_customer_counts": ["retail_sales", "key_account_sales"],
    "stream_daily_hot_keys": ["retail_sales"],
}


@pytest.mark.parametrize("name", STREAM_JOB_INPUTS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, name
):
    job = getattr(streams, name)
    sql = getattr(streams_sql, name.upper())
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    tables = edge_case_tables()
    for static_table in tables.keys() - STREAM_JOB_INPUTS[name]:
        write_input(input_dir, static_table, tables[static_table])

    def write_batch(batch_no):
        for streaming_table in STREAM_JOB_INPUTS[name]:
            write_input(
                input_dir,
                streaming_table,
                tables[streaming_table][batch_no::3],
                f"delivery-{batch_no}",
            )

    def run_with_failure(*, after_commit):
        original_publish = Table.publish

        def failing_publish(table, version):
            if after_commit:
                original_publish(table, version)
            raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(Table, "publish", failing_publish)
            job(spark, input_dir, output_dir)

    write_batch(0)
    assert_matches_sql(job(spark, input_dir, output_dir), sql, input_dir)
    write_batch(1)
    run_with_failure(after_commit=False)
    run_with_failure(after_commit=True)
    write_batch(2)
    assert_matches_sql(job(spark, input_dir, output_dir), sql, input_dir)
    assert_matches_sql(job(spark, input_dir, output_dir), sql, input_dir)


def test_redelivered_sales_are_deduplicated(spark, tmp_path):
    sales = edge_case_tables()["retail_sales"]
    for batch_name in ("first", "again"):
        write_input(tmp_path / "in", "retail_sales", sales, batch_name)
        streams.stream_sales_landing(spark, tmp_path / "in", tmp_path / "out")
    version = Table(spark, tmp_path / "out" / "sales").version()
    assert (version.number, version.change.rows_written) == (2, 0)


def test_incremental_update_rewrites_only_files_with_matching_keys(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    sale = edge_case_tables()["retail_sales"][0]
    write_input(input_dir, "key_account_sales", [])
    for batch_name, customers in (("all", range(20_000)), ("few", range(7000, 7025))):
        write_input(
            input_dir,
            "retail_sales",
            [(1, customer, *sale[2:]) for customer in customers],
            batch_name,
        )
        totals_df = streams.stream_customer_counts(
            spark, input_dir, output_dir, target_file_size=8000
        )
    assert_matches_sql(totals_df, streams_sql.STREAM_CUSTOMER_COUNTS, input_dir)
    version = Table(spark, output_dir / "customer_counts").version()
    assert (
        version.change.updated_rows == 25
        and version.change.files_replaced <= 2
        and version.file_count >= 10
    )


def test_daily_counts_are_sorted_in_parallel_even_if_they_fit_one_file(
    spark, tmp_path, small_sorts
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    days = [datetime(2025, 3, day) for day in (3, 4)]
    for batch_name, customers in (
        ("first", [*range(20_000), *[7] * 1500]),
        ("late", [*range(30_000), *[None] * 4000]),
    ):
        sales = [
            (1, customer, 1, 1.0, day, day.date(), None)
            for day in days
            for customer in customers
        ]
        write_input(input_dir, "retail_sales", sales, batch_name)
        hot_keys_df = streams.stream_daily_hot_keys(spark, input_dir, output_dir)
        assert_matches_sql(hot_keys_df, streams_sql.STREAM_DAILY_HOT_KEYS, input_dir)
        assert hot_keys_df.count() == 2
        # Partition bounds come from a sample, so row counts per task are slightly uneven.
        assert (
            Table(spark, output_dir / "daily_counts")
            .files()
            .agg(F.max("row_count"))
            .first()[0]
            < 14_000
        )


def test_long_running_stream_processes_new_files(spark, tmp_path, table):
    sales = edge_case_tables()["retail_sales"]
    write_input(tmp_path, "retail_sales", sales[:50], "first")
    stream = stream_input(spark, str(tmp_path), "retail_sales")
    query = maintain_running_totals(
        stream,
        ["order_id"],
        [F.expr("count(*) AS sales")],
        table,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_input(tmp_path, "retail_sales", sales[50:], "_incoming")
        (tmp_path / "retail_sales.parquet/_incoming.parquet").rename(
            tmp_path / "retail_sales.parquet/second.parquet"
        )
        # Wait twice: the first call may return based on a listing taken just before the file appeared.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        table.read(),
        "SELECT order_id, count(*) AS sales FROM retail_sales GROUP BY 1",
        tmp_path,
    )
