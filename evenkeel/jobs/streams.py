"""Streaming jobs that read the input tables as file sources.

Each job processes all available files and returns the resulting table. A rerun with the same ``output_dir``
processes only new files, even after a crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.jobs.ledger import customer_clustered_layout, initialize_ledger
from evenkeel.jobs.outputs import OutputTables
from evenkeel.operators.layout import TARGET_FILE_SIZE
from evenkeel.sources.inputs import CUSTOMER_KEY, SALES_FEEDS, read_input, stream_input
from evenkeel.streaming.ingest import (
    append_enriched,
    append_deduplicated,
    upsert_latest,
)
from evenkeel.streaming.monitor import flag_dominant_keys, maintain_running_totals


def stream_sales_enrichment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join streaming retail sales to customer profiles and append the result to a table."""
    table = OutputTables(spark, output_dir).table("enriched_sales")
    profiles = read_input(spark, input_dir, "customer_profiles")
    append_enriched(
        stream_input(spark, input_dir, "retail_sales"), profiles, CUSTOMER_KEY, table
    ).awaitTermination()
    return table.read()


def stream_sales_landing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest retail sales into a table, deduplicating by ``transaction_id`` across load dates."""
    table = OutputTables(spark, output_dir).table("sales")
    sales = stream_input(spark, input_dir, "retail_sales").drop("load_date")
    append_deduplicated(sales, "transaction_id", table).awaitTermination()
    return table.read()


def stream_ledger_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streaming changes into the ledger, keeping each customer's latest change by event time."""
    ledger = initialize_ledger(
        OutputTables(spark, output_dir),
        input_dir,
        customer_clustered_layout(),
        resume=True,
    )
    changes = stream_input(spark, input_dir, "sales_changes").drop("batch_no")
    upsert_latest(
        changes, CUSTOMER_KEY, "changed_at", "change_id", ledger
    ).awaitTermination()
    return ledger.read()


def stream_customer_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    target_file_size: int = TARGET_FILE_SIZE,
) -> DataFrame:
    """Maintain each customer's row count, revenue and last sale time across both feeds to monitor skew."""
    table = OutputTables(spark, output_dir).table("customer_counts")
    retail, key_account = (stream_input(spark, input_dir, name) for name in SALES_FEEDS)
    agg_exprs = [
        "count(*) AS row_count",
        "sum(amount) AS total_amount",
        "max(sold_at) AS last_sold_at",
    ]
    sales = retail.unionByName(key_account)
    aggregates = [F.expr(sql) for sql in agg_exprs]
    maintain_running_totals(
        sales, CUSTOMER_KEY, aggregates, table, target_file_size=target_file_size
    ).awaitTermination()
    return table.read()


def stream_daily_hot_keys(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    one_in: int = 20,
) -> DataFrame:
    """Track hot keys per sale date: customers with more than ``1 / one_in`` of that day's retail rows."""
    outputs = OutputTables(spark, output_dir)
    counts = outputs.table("daily_counts")
    hot_keys = outputs.table("daily_hot_keys")
    sales = stream_input(spark, input_dir, "retail_sales").selectExpr(
        "date(sold_at) AS sale_day", "customer_id"
    )
    flag_dominant_keys(
        sales, "sale_day", "customer_id", one_in, counts, hot_keys
    ).awaitTermination()
    return hot_keys.read().withColumnRenamed("period_rows", "day_rows")
