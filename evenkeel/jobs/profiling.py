"""Jobs that profile exact key distributions and data volumes. Run them before tuning a join or an upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.jobs.customers import feed_key_counts
from evenkeel.models.load_forecast import PRIOR_KEYS, forecast_load
from evenkeel.operators.balance import assign_balanced
from evenkeel.operators.ordering import with_global_row_numbers
from evenkeel.operators.skew import (
    find_hot_keys,
    compute_join_sizes,
    find_duplicate_keys,
    summarize_skew,
)
from evenkeel.plans.shuffle import Workload, plan_workloads
from evenkeel.plans.sizes import UPSERT_BROADCAST_LIMIT
from evenkeel.sources.inputs import (
    CUSTOMER_KEY,
    ID_COLUMNS,
    SALES_FEEDS,
    read_input,
    read_sales,
)

# Default cluster size assumed by the reports.
PLANNED_CORES = 128


def sales_preview(spark: SparkSession, input_dir: str, *, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` arbitrary ledger rows. Spark stops scanning once it reaches the limit."""
    return read_input(spark, input_dir, "sales_ledger").limit(rows)


def customer_key_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows per customer, by sales feed and in total, with each customer's ``position`` in key order."""
    return with_global_row_numbers(feed_key_counts(spark, input_dir), CUSTOMER_KEY)


def key_skew_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the skew of every ID column in each sales table, to help choose join and clustering keys."""
    table_names = (*SALES_FEEDS, "bulk_sales", "sales_ledger")
    return summarize_skew(
        {name: read_input(spark, input_dir, name) for name in table_names}, ID_COLUMNS
    )


def hot_key_report(
    spark: SparkSession, input_dir: str, *, cores: int = PLANNED_CORES
) -> DataFrame:
    """Report customers that exceed one core's share of the sales rows, and the number of splits each needs."""
    return find_hot_keys(read_sales(spark, input_dir), "customer_id", cores)


def balanced_key_assignment(
    spark: SparkSession, input_dir: str, *, groups: int = PLANNED_CORES
) -> DataFrame:
    """Assign customers to groups with nearly equal sales row counts, splitting only hot keys."""
    return assign_balanced(read_sales(spark, input_dir), "customer_id", groups)


def dimension_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate keys in the wholesale customer table and the extra rows they would add to an enrichment join."""
    customers, sales = (
        read_input(spark, input_dir, name) for name in ("bulk_customers", "bulk_sales")
    )
    return find_duplicate_keys(customers, sales, "customer_id").withColumnRenamed(
        "fact_rows", "sale_rows"
    )


def join_size_forecast(
    spark: SparkSession, input_dir: str, *, decimals: bool = False
) -> DataFrame:
    """Compute the exact output row counts of three joins on ``customer_id`` without running them.

    A count that overflows bigint raises an error. Set ``decimals`` to return the counts as exact decimals instead.
    """
    table_pairs = [
        ("retail_sales", "customer_profiles"),
        ("bulk_sales", "bulk_customers"),
        ("retail_sales", "sales_ledger"),
    ]
    joins = {
        pair: tuple(read_input(spark, input_dir, name) for name in pair)
        for pair in table_pairs
    }
    sizes = compute_join_sizes(joins, "customer_id")
    return sizes if decimals else _as_bigints(sizes, "output_rows", "top_key_rows")


def shuffle_partition_plan(
    spark: SparkSession,
    input_dir: str,
    *,
    cores: int = PLANNED_CORES,
    growth: int = 100_000,
    decimals: bool = False,
) -> DataFrame:
    """Compute data volume, task waves and shuffle partitions for three workloads at 1x, 1,000x and ``growth`` scale.

    A volume that overflows bigint raises an error. Set ``decimals`` to return the volumes as exact decimals instead.
    """

    def read_table(name: str) -> DataFrame:
        return read_input(spark, input_dir, name)

    workloads = [
        Workload(
            "skew", [read_sales(spark, input_dir)], read_table("customer_profiles")
        ),
        Workload("bulk", [read_table("bulk_sales")], read_table("bulk_customers")),
        Workload(
            "upsert",
            [read_table("sales_ledger")],
            read_table("sales_batch"),
            UPSERT_BROADCAST_LIMIT,
        ),
    ]
    plans = plan_workloads(workloads, sorted({1, 1_000, growth}), cores)
    return plans if decimals else _as_bigints(plans, "total_bytes", "small_side_bytes")


def customer_load_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    period_days: int = 14,
    prior_keys: int = PRIOR_KEYS,
) -> DataFrame:
    """Forecast each customer's retail row count for the last period from earlier data, alongside the actual count."""
    sales = read_input(spark, input_dir, "retail_sales")
    day_expr = "bigint(unix_date(load_date))"
    first_day, last_day = sales.selectExpr(
        f"coalesce(min({day_expr}), 0)", f"coalesce(max({day_expr}), 0)"
    ).first()
    cutoff = last_day - period_days
    is_history = F.expr(f"load_date <= date_from_unix_date({cutoff})")
    segments = read_input(spark, input_dir, "customer_profiles").selectExpr(
        "customer_id", "lower(trim(segment))"
    )
    history = sales.filter(is_history).selectExpr("customer_id", day_expr)
    forecast = forecast_load(
        history, segments, first_day, cutoff, period_days, prior_keys
    )
    with_actuals = forecast.join(
        sales.filter(~is_history).groupBy("customer_id").count(), "customer_id", "left"
    )
    return with_actuals.selectExpr(
        "customer_id",
        "history_rows",
        "coalesce(count, 0) AS actual_rows",
        "predicted_rows",
    )


def _as_bigints(df: DataFrame, *columns: str) -> DataFrame:
    def cast_or_raise(column: str) -> Column:
        error_message = F.format_string(
            f"{column} is %s, too large for a bigint; ask for decimals", column
        )
        return F.when(
            F.col(column) > 2**63 - 1, F.raise_error(error_message)
        ).otherwise(F.col(column).cast("bigint"))

    return df.withColumns({column: cast_or_raise(column) for column in columns})
