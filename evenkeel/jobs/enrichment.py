"""Skew-tolerant jobs that join sales to customers, the ledger or sales aggregates.

Duplicate rows are preserved, and null join keys never match. Enrichment jobs keep unmatched sales with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.jobs.customers import feed_key_counts, with_customer_segment
from evenkeel.jobs.outputs import OutputTables
from evenkeel.operators.feeds import consolidate
from evenkeel.operators.joins import join, skew_join
from evenkeel.plans.shuffle import plan_shuffle
from evenkeel.plans.sizes import (
    SizedFrame,
    can_broadcast,
    measure_size,
    materialize_with_size,
)
from evenkeel.sources.inputs import (
    CUSTOMER_KEY,
    SALES_FEEDS,
    input_path,
    read_input,
    read_sales,
)
from evenkeel.sources.literals import create_local_dataframe
from evenkeel.sources.sinks import write_noop
from evenkeel.sources.workspace import materialize

_SALE = ("transaction_id", "customer_id", "order_id", "amount")


def skewed_sales_enrichment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both sales feeds to one table and left join it to the customer profiles.

    Also reports row counts per customer to show the join key skew.
    """
    outputs = OutputTables(spark, output_dir)
    outputs.report(
        "rows_per_customer", feed_key_counts(spark, input_dir).orderBy("customer_id")
    )
    sales = outputs.store("sales", read_sales(spark, input_dir))
    profiles = outputs.store(
        "customers", read_input(spark, input_dir, "customer_profiles")
    )
    attributes = profiles.selectExpr(
        "customer_id", "customer_id AS matched_customer_id", "* EXCEPT (customer_id)"
    )
    return join(sales, attributes, CUSTOMER_KEY).select(
        *sales.columns, *attributes.columns[1:]
    )


def bulk_sales_enrichment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wholesale sales and customers, and left join each sale to every matching customer record.

    Reports the partition count needed to shuffle this volume without spilling, and uses it if the join shuffles.
    """
    outputs = OutputTables(spark, output_dir)
    sales = outputs.store("sales", read_input(spark, input_dir, "bulk_sales"))
    customers = outputs.store(
        "customers", read_input(spark, input_dir, "bulk_customers")
    )
    customers_size = measure_size(customers)
    plan = plan_shuffle(sales, SizedFrame(customers, customers_size))
    plan_rows = [(plan.total_bytes, plan.cores, plan.waves, plan.partitions)]
    outputs.report(
        "task_plan",
        create_local_dataframe(
            spark, plan_rows, "total_bytes bigint, cores int, waves int, tasks int"
        ),
    )
    return join(
        sales,
        customers,
        CUSTOMER_KEY,
        right_size=customers_size,
        partitions=plan.partitions,
    )


def join_dry_run_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the full wholesale enrichment against a no-op sink and return the observed metrics."""
    customers = read_input(spark, input_dir, "bulk_customers").selectExpr(
        "*", "true AS matched"
    )
    enriched = join(read_input(spark, input_dir, "bulk_sales"), customers, CUSTOMER_KEY)
    metrics = {
        "output_rows": "count(*)",
        "matched_rows": "count(matched)",
        "order_rows": "count(order_id)",
        "max_transaction_id": "max(transaction_id)",
        "amount_sum": "sum(amount)",
        "c_0_sum": "sum(c_0)",
        "c_1_sum": "sum(c_1)",
    }
    totals = write_noop(
        enriched, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    return create_local_dataframe(
        spark,
        [[totals[name] for name in metrics]],
        ", ".join(f"{name} bigint" for name in metrics),
    )


def segment_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the sale count, customer count and revenue per customer segment across both feeds.

    Sales are pre-aggregated by customer to eliminate skew before the join.
    """
    sales = read_sales(spark, input_dir)
    per_customer = sales.groupBy("customer_id").agg(
        F.expr("count(*) AS rows"), F.expr("sum(amount) AS amount")
    )
    return (
        with_customer_segment(
            per_customer, read_input(spark, input_dir, "customer_profiles")
        )
        .groupBy("segment")
        .agg(
            F.expr("sum(rows) AS sale_rows"),
            F.expr("count(customer_id) AS customers"),
            F.expr("sum(amount) AS total_amount"),
        )
    )


def sales_feed_consolidation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the retail, key-account and wholesale sales to one table, with amounts widened to double."""
    # Infer each feed's schema, since an explicit schema would silently fill missing columns with nulls.
    feeds = {
        name: spark.read.parquet(input_path(input_dir, name))
        for name in (*SALES_FEEDS, "bulk_sales")
    }
    column_types = {
        "customer_id": "bigint",
        "transaction_id": "bigint",
        "order_id": "bigint",
        "amount": "double",
    }
    return OutputTables(spark, output_dir).store(
        "sales", consolidate(feeds, column_types)
    )


def customers_with_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join every customer profile to its sales. Customers without sales appear once, with null sale columns."""
    profiles = read_input(spark, input_dir, "customer_profiles").select(
        "customer_id", "segment"
    )
    joined = join(
        read_sales(spark, input_dir).select(*_SALE), profiles, CUSTOMER_KEY, "right"
    )
    return joined.select(
        "customer_id", "segment", "transaction_id", "order_id", "amount"
    )


def two_dimension_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich retail sales with profiles and, independently, with every matching wholesale customer record.

    The two dimension tables are joined first, so that the sales go through one join instead of two.
    """
    sales = read_input(spark, input_dir, "retail_sales").select(*_SALE)
    profiles = read_input(spark, input_dir, "customer_profiles").selectExpr(
        "customer_id", "segment", "c_0 AS profile_c_0", "c_1 AS profile_c_1"
    )
    wholesale = read_input(spark, input_dir, "bulk_customers").toDF(
        "customer_id", "bulk_c_0", "bulk_c_1"
    )
    customers = materialize_with_size(
        skew_join(wholesale, profiles, CUSTOMER_KEY, "full", right_unique=True)
    )
    enriched = join(sales, customers.rows, CUSTOMER_KEY, right_size=customers.size)
    return enriched.select(*_SALE, *profiles.columns[1:], *wholesale.columns[1:])


def selected_segment_sales(
    spark: SparkSession, input_dir: str, *, segment: str = "civic"
) -> DataFrame:
    """Return one segment's sales with customer attributes. The size of the profiles is measured after filtering."""
    profiles = (
        read_input(spark, input_dir, "customer_profiles")
        .filter(F.col("segment") == segment)
        .drop("segment")
    )
    sales = read_sales(spark, input_dir).select(*_SALE)
    return join(sales, profiles, CUSTOMER_KEY, "inner").select(
        *_SALE, *profiles.columns[1:]
    )


def sales_ledger_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile retail sales with the ledger by transaction ID, labeling rows 'equal', 'different' or 'unbooked'."""
    sales = read_input(spark, input_dir, "retail_sales").select(
        "transaction_id", "customer_id", "amount"
    )
    ledger = read_input(spark, input_dir, "sales_ledger").selectExpr(
        "transaction_id",
        "customer_id AS ledger_customer_id",
        "amount AS ledger_amount",
        "true AS booked",
    )
    status = """
        CASE WHEN booked IS NULL THEN 'unbooked'
             WHEN customer_id <=> ledger_customer_id AND amount <=> ledger_amount THEN 'equal'
             ELSE 'different' END AS status
    """
    return skew_join(sales, ledger, ["transaction_id"]).selectExpr(
        "* EXCEPT (booked)", status
    )


def order_total_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich retail sales with their order's row count and total amount from the ledger.

    There are nearly as many orders as sales, so this uses a shuffle join. Sales with a null ``order_id`` are
    distributed across partitions.
    """
    sales = read_input(spark, input_dir, "retail_sales").select(
        "transaction_id", "order_id", "amount"
    )
    order_totals = (
        read_input(spark, input_dir, "sales_ledger")
        .groupBy("order_id")
        .agg(F.expr("count(*) AS booked_rows"), F.expr("sum(amount) AS booked_amount"))
    )
    enriched = skew_join(sales, order_totals, ["order_id"], right_unique=True)
    return enriched.select(
        *sales.columns,
        F.expr("coalesce(booked_rows, 0) AS booked_rows"),
        "booked_amount",
    )


def sales_with_customer_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich every sale with its customer's row count and revenue.

    The totals are aggregated and joined back, because a window would put all the hot customer's rows in one partition.
    """
    sales = read_sales(spark, input_dir).select(
        "transaction_id", "customer_id", "amount"
    )
    totals = materialize_with_size(
        sales.groupBy("customer_id").agg(
            F.expr("count(*) AS customer_rows"),
            F.expr("sum(amount) AS customer_amount"),
        )
    )
    enriched = join(sales, totals.rows, CUSTOMER_KEY, right_size=totals.size)
    return enriched.select(*sales.columns, "customer_rows", "customer_amount")


def orphan_sales_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split retail sales into ``accepted`` and ``quarantine`` tables by whether their customer has a profile.

    Returns the quarantined rows with the rejection reason. Sales are joined to the unknown customers, which are
    usually few enough to broadcast even when the profiles are not.
    """
    outputs = OutputTables(spark, output_dir)
    sales = read_input(spark, input_dir, "retail_sales")
    profiles = read_input(spark, input_dir, "customer_profiles")
    distinct_customers = sales.selectExpr(
        "customer_id", "'unknown_customer' AS reason"
    ).distinct()
    unknown_customers = materialize_with_size(
        distinct_customers.join(profiles, "customer_id", "left_anti")
    )
    flagged_sales = join(
        sales, unknown_customers.rows, CUSTOMER_KEY, right_size=unknown_customers.size
    ).select(
        *sales.columns,
        F.expr("if(customer_id IS NULL, 'null_customer', reason) AS reason"),
    )
    if not can_broadcast(spark, unknown_customers.size):
        flagged_sales = materialize(flagged_sales)
    outputs.store("accepted", flagged_sales.filter("reason IS NULL").drop("reason"))
    return outputs.store("quarantine", flagged_sales.filter("reason IS NOT NULL"))
