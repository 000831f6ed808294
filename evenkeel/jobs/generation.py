"""Jobs that generate data for performance tuning: full-scale synthetic tables, modeled datasets and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.jobs.outputs import OutputTables
from evenkeel.models.lookalike import describe_sales, generate_synthetic_sales
from evenkeel.operators.feeds import union_labelled
from evenkeel.operators.joins import join
from evenkeel.operators.sampling import sample_per_key
from evenkeel.operators.skew import count_rows_per_key
from evenkeel.sources import synthetic
from evenkeel.sources.inputs import CUSTOMER_KEY, read_input, read_sales


def generate_skewed_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write as many sales for one hot customer as the retail feed has rows, plus a tenth as many with uniform keys."""
    outputs = OutputTables(spark, output_dir)
    row_count = read_input(spark, input_dir, "retail_sales").count()
    uniform_sales = synthetic.uniform_sales(spark, row_count // 10)
    hot_sales = synthetic.hot_key_sales(spark, row_count)
    counts = count_rows_per_key(
        {"even_rows": uniform_sales, "hot_rows": hot_sales}, "customer_id"
    )
    outputs.report("rows_per_customer", counts.orderBy("customer_id"))
    return outputs.store("sales", uniform_sales.union(hot_sales))


def generate_customer_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Write as many synthetic customers as there are profiles, each with five random attributes."""
    row_count = read_input(spark, input_dir, "customer_profiles").count()
    return OutputTables(spark, output_dir).store(
        "customers", synthetic.customer_profiles(spark, row_count, seed)
    )


def generate_bulk_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write uniformly distributed sales matching the wholesale row count, and their customers; return their join."""
    outputs = OutputTables(spark, output_dir)
    sales = outputs.store(
        "sales",
        synthetic.bulk_sales(spark, read_input(spark, input_dir, "bulk_sales").count()),
    )
    return join(
        sales, outputs.store("customers", synthetic.bulk_customers(spark)), CUSTOMER_KEY
    )


def generate_upsert_inputs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an upsert target as large as the ledger; return its union with a small batch, labeled by ``dataset``."""
    row_count = read_input(spark, input_dir, "sales_ledger").count()
    target = OutputTables(spark, output_dir).store(
        "target", synthetic.ledger(spark, row_count)
    )
    return union_labelled(
        {"target": target, "batch": synthetic.batch(spark)}, "dataset"
    )


def lookalike_sales_generation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Write retail sales summary statistics to ``description``, and synthetic ``sales`` generated from them alone."""
    outputs = OutputTables(spark, output_dir)
    sales_stats = outputs.store(
        "description", describe_sales(read_input(spark, input_dir, "retail_sales"))
    )
    return outputs.store("sales", generate_synthetic_sales(sales_stats, seed))


def skew_preserving_sample(
    spark: SparkSession, input_dir: str, *, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of both sales feeds that preserves each customer's share to within one row."""
    sales = read_sales(spark, input_dir).select(
        "transaction_id", "customer_id", "order_id", "amount"
    )
    return sample_per_key(sales, "customer_id", one_in, seed)
