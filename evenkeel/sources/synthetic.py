"""Synthetic sales and customer tables for reproducing skew, spill and slow upserts at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.generator import (
    constant,
    cycle,
    generate,
    discrete_uniform,
    repeat_column,
)

# The value ranges shared by the skewed sales and the upsert inputs.
_TRANSACTION = cycle("transaction_id", "int", 1, 2_000_000)
_ORDER = cycle("order_id", "int", 1, 2_000_000)
_AMOUNT = cycle("amount", "float", 1, 500_000)


def uniform_sales(
    spark: SparkSession, num_rows: int, num_customers: int = 2_000
) -> DataFrame:
    """Generate sales distributed uniformly across customers."""
    return generate(
        spark,
        num_rows,
        [_TRANSACTION, cycle("customer_id", "int", 1, num_customers), _ORDER, _AMOUNT],
    )


def hot_key_sales(
    spark: SparkSession, num_rows: int, customer_id: int = 1
) -> DataFrame:
    """Generate sales for a single customer, with the same columns as ``uniform_sales``."""
    return generate(
        spark,
        num_rows,
        [_TRANSACTION, constant("customer_id", "int", customer_id), _ORDER, _AMOUNT],
    )


def customer_profiles(
    spark: SparkSession, num_customers: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate one row per customer, with five independent random attributes."""
    attribute = discrete_uniform("c", "float", count=350, step=90_000, seed=seed)
    return generate(
        spark,
        num_customers,
        [
            cycle("customer_id", "int", 1, max(num_customers, 1)),
            *repeat_column(attribute, 5),
        ],
    )


def bulk_sales(
    spark: SparkSession, num_rows: int, num_customers: int = 10_000
) -> DataFrame:
    """Generate unskewed sales with four integer columns, to cause shuffle spill through volume alone."""
    specs = [
        cycle("customer_id", "int", 1, num_customers),
        cycle("transaction_id", "int", 10_000_001, 20_000_000),
        cycle("order_id", "int", 20_000_001, 30_000_000),
        cycle("amount", "int", 30_000_001, 40_000_000),
    ]
    return generate(spark, num_rows, specs)


def bulk_customers(spark: SparkSession, num_customers: int = 10_000) -> DataFrame:
    """Generate one row per customer in ``bulk_sales``, with two attributes."""
    attribute = cycle("c", "int", 40_000_000, 50_000_000)
    return generate(
        spark,
        num_customers,
        [cycle("customer_id", "int", 1, num_customers), *repeat_column(attribute, 2)],
    )


def ledger(
    spark: SparkSession, num_rows: int, num_customers: int = 100_000
) -> DataFrame:
    """Generate an unclustered upsert target, with each customer's rows spread throughout the table."""
    return generate(
        spark,
        num_rows,
        [cycle("customer_id", "int", 1, num_customers), _TRANSACTION, _ORDER, _AMOUNT],
    )


def batch(spark: SparkSession, num_customers: int = 1_000) -> DataFrame:
    """Generate an upsert batch for ``ledger``, with one row for each of its first ``num_customers`` customers."""
    return ledger(spark, num_customers, num_customers)
