"""Approximate jobs for routine checks, which accept a small, bounded error to run in a single cheap pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.jobs.outputs import OutputTables
from evenkeel.operators.key_filter import apply_key_filter, build_key_filter
from evenkeel.operators.sketches import (
    estimate_distinct_counts,
    find_frequent_keys,
    estimate_join_cardinality,
    estimate_range_boundaries,
)
from evenkeel.sources.inputs import ID_COLUMNS, read_input, read_sales


def approx_key_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct customers, orders and transactions per load date; the null-date row covers all dates."""
    aliases = {
        "customer_id": "customers",
        "order_id": "orders",
        "transaction_id": "transactions",
    }
    return estimate_distinct_counts(
        read_input(spark, input_dir, "retail_sales"), "load_date", aliases
    )


def approx_hot_keys(
    spark: SparkSession, input_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find customers with more than ``share`` of the sales rows, without keeping a count for every customer."""
    return find_frequent_keys(read_sales(spark, input_dir), "customer_id", share)


def approx_join_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the join cardinality of the retail sales and the ledger on each ID column."""
    sales, ledger = (
        read_input(spark, input_dir, name) for name in ("retail_sales", "sales_ledger")
    )
    return estimate_join_cardinality(sales, ledger, ID_COLUMNS)


def approx_range_bounds(
    spark: SparkSession, input_dir: str, *, ranges: int = 100
) -> DataFrame:
    """Estimate the customer ID boundaries that split the ledger into ranges with similar row counts."""
    return estimate_range_boundaries(
        read_input(spark, input_dir, "sales_ledger"), "customer_id", ranges
    )


def approx_batch_key_filter(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the batch keys to ``key_filter``, and count ledger rows per customer that passes it."""
    bloom_filter = build_key_filter(
        read_input(spark, input_dir, "sales_batch"), "customer_id"
    )
    key_filter = OutputTables(spark, output_dir).store("key_filter", bloom_filter)
    customers = read_input(spark, input_dir, "sales_ledger").select("customer_id")
    candidates = apply_key_filter(customers, "customer_id", key_filter)
    return candidates.groupBy("customer_id").agg(F.expr("count(*) AS ledger_rows"))
