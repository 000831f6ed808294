"""Tests that run jobs on small tables and compare the output with hand-computed results."""

from datetime import date, datetime

from evenkeel.jobs.conditional import enrich_where, upsert_where
from evenkeel.jobs.layout import file_skipping_report
from evenkeel.jobs.profiling import join_size_forecast
from evenkeel.jobs.streams import stream_daily_hot_keys
from evenkeel.jobs.upserts import upsert_impact_preview
from evenkeel.sources.inputs import SCHEMAS
from tests.support import to_multiset, write_input

NAN = float("nan")


def make_retail_row(customer_id, day=None):
    return (
        1,
        customer_id,
        None,
        None,
        day and datetime(2025, 3, day, 12),
        date(2025, 3, 9),
        None,
    )


def test_file_skipping(spark, tmp_path):
    write_input(
        tmp_path,
        "sales_ledger",
        [(key, txn_id, None, None) for txn_id, key in enumerate([10, 40, 20, 30])],
    )
    write_input(
        tmp_path,
        "sales_batch",
        [(key, 0, None, None) for key in (10, 10, 15, 25, 99, None)],
    )
    assert to_multiset(file_skipping_report(spark, tmp_path, blocks=2)) == to_multiset(
        [
            ("transaction_id", 0, 2, 10, 40, 3, True),
            ("transaction_id", 1, 2, 20, 30, 1, True),
            ("customer_id", 0, 2, 10, 20, 2, True),
            ("customer_id", 1, 2, 30, 40, 0, False),
        ]
    )


def test_join_sizes(spark, tmp_path):
    write_input(
        tmp_path,
        "retail_sales",
        [make_retail_row(key) for key in (1, 1, 1, 2, 2, 3, None)],
    )
    write_input(tmp_path, "customer_profiles", [(2, *[None] * 6)])
    write_input(
        tmp_path,
        "sales_ledger",
        [(key, 0, None, None) for key in (1, 1, 2, 2, 2, None)],
    )
    write_input(tmp_path, "bulk_sales", [(5, 0, None, None)])
    write_input(tmp_path, "bulk_customers", [(6, None, None)])
    assert to_multiset(join_size_forecast(spark, tmp_path)) == to_multiset(
        [
            ("retail_sales", "customer_profiles", 7, 5, 7, 2, 2),
            ("bulk_sales", "bulk_customers", 1, 1, 1, None, None),
            ("retail_sales", "sales_ledger", 7, 2, 14, 1, 6),
        ]
    )


def test_upsert_impact(spark, tmp_path):
    write_input(
        tmp_path,
        "sales_ledger",
        [(1, 5, None, NAN), (1, 5, 7, NAN), (2, 6, 6, 1.0), (None, 1, 1, 1.0)],
    )
    write_input(
        tmp_path,
        "sales_batch",
        [(1, 5, None, NAN), (1, 4, 9, 9.0), (3, 0, 0, 0.0), (None, 1, 1, 1.0)],
    )
    expected = [(1, "update", 2, 1), (3, "insert", 0, 0), (None, "insert", 0, 0)]
    assert to_multiset(upsert_impact_preview(spark, tmp_path)) == to_multiset(expected)


def test_daily_hot_key_is_dropped_when_late_data_lowers_its_share(spark, tmp_path):
    def process_batch(batch_name, sales):
        write_input(tmp_path, "retail_sales", sales, batch_name)
        return to_multiset(
            stream_daily_hot_keys(spark, tmp_path, tmp_path / "out", one_in=2)
        )

    other_day_row = (date(2025, 3, 4), None, 1, 1)
    first_batch = [
        make_retail_row(1, 3),
        make_retail_row(1, 3),
        make_retail_row(2, 3),
        make_retail_row(None, 4),
        make_retail_row(9),
    ]
    assert process_batch("first", first_batch) == to_multiset(
        [(date(2025, 3, 3), 1, 2, 3), other_day_row]
    )
    assert process_batch("late", [make_retail_row(3, 3)]) == to_multiset(
        [other_day_row]
    )


def test_profile_is_joined_only_when_amount_is_within_credit_limit(frame):
    amounts = [
        (1, 10.0),
        (1, 10.5),
        (1, None),
        (1, NAN),
        (2, NAN),
        (3, 0.0),
        (None, 0.0),
    ]
    sales_df = frame(
        [(key, txn_id, None, amount) for txn_id, (key, amount) in enumerate(amounts)],
        SCHEMAS["sales_ledger"],
    )
    profiles_df = frame(
        [(1, 10.0, "a"), (2, NAN, "b"), (3, None, "c")],
        "account_id bigint, c_0 float, segment string",
    )
    enriched_df = enrich_where(sales_df, profiles_df, {"customer_id": "account_id"})
    assert to_multiset(
        enriched_df.select("transaction_id", "account_id")
    ) == to_multiset(enumerate([1, None, None, None, 2, None, None]))


def test_conditional_upsert_does_not_overwrite_booked_rows(frame):
    booked_rows = [(1, 11, 5, 1.0), (2, 12, 6, 1.0)]
    ledger_df = frame(
        [(1, 10, None, 1.0), (1, 10, None, 1.0), *booked_rows], SCHEMAS["sales_ledger"]
    )
    batch_df = frame(
        [(1, 20, 7, None), (1, 19, 7, 9.0), (2, 21, None, 3.0)], SCHEMAS["sales_batch"]
    )
    merged_df = upsert_where(
        ledger_df,
        batch_df.withColumnRenamed("customer_id", "buyer_id"),
        {"customer_id": "buyer_id"},
    )
    assert to_multiset(merged_df) == to_multiset(
        [(1, 20, 7, None), (1, 20, 7, None), *booked_rows, (2, 21, None, 3.0)]
    )
