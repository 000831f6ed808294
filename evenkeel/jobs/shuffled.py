"""Shuffle-join enrichment jobs for customer tables too large to broadcast, each using one tuning strategy.

Spark settings take effect when an action runs, so each enrichment is written to a table and then read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.jobs.outputs import OutputTables
from evenkeel.jobs.profiling import PLANNED_CORES
from evenkeel.operators.joins import skew_join
from evenkeel.plans.shuffle import ShufflePlan, plan_shuffle
from evenkeel.plans.sizes import MB
from evenkeel.plans.tuning import adaptive_partitions, fixed_partitions, tuned, untuned
from evenkeel.sources.inputs import CUSTOMER_KEY, read_input, read_sales
from evenkeel.sources.literals import create_local_dataframe
from evenkeel.trials.runs import Trial


def shuffled_sales_enrichment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join both sales feeds to customer profiles, broadcasting only hot-key profiles and shuffling the rest."""
    profiles = read_input(spark, input_dir, "customer_profiles")
    enriched = skew_join(
        read_sales(spark, input_dir), profiles, CUSTOMER_KEY, right_unique=True
    )
    return OutputTables(spark, output_dir).store("enriched_sales", enriched)


def sized_shuffle_enrichment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join wholesale sales to customers, using enough full task waves for each partition to sort in memory."""
    sales, customers = (
        read_input(spark, input_dir, name) for name in ("bulk_sales", "bulk_customers")
    )
    with tuned(spark, fixed_partitions(plan_shuffle(sales, customers).partitions)):
        return OutputTables(spark, output_dir).store(
            "enriched_sales", skew_join(sales, customers, CUSTOMER_KEY)
        )


def adaptive_shuffle_enrichment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join wholesale sales to customers, starting with many shuffle partitions that AQE coalesces by actual size."""
    sales, customers = (
        read_input(spark, input_dir, name) for name in ("bulk_sales", "bulk_customers")
    )
    with tuned(spark, adaptive_partitions(plan_shuffle(sales, customers))):
        return OutputTables(spark, output_dir).store(
            "enriched_sales", skew_join(sales, customers, CUSTOMER_KEY)
        )


def measured_shuffle_sizing(
    spark: SparkSession,
    input_dir: str,
    *,
    cores: int = PLANNED_CORES,
    task_mb: int = 128,
) -> DataFrame:
    """Run the wholesale enrichment, then rerun it with a partition count derived from the measured shuffle size.

    Both runs evaluate every row and column but write no output. Returns the shuffle bytes, plan and rerun row counts.
    """
    sales = read_input(spark, input_dir, "bulk_sales")
    customers = read_input(spark, input_dir, "bulk_customers").selectExpr(
        "*", "true AS matched"
    )

    def enrich() -> DataFrame:
        return skew_join(sales, customers, CUSTOMER_KEY)

    plan = ShufflePlan(
        Trial("measuring", untuned(), enrich).run(spark).shuffled_bytes,
        cores,
        task_mb * MB,
    )
    totals = (
        Trial("sized", fixed_partitions(plan.partitions), enrich)
        .run(spark, "matched")
        .totals
    )
    metrics = [
        (
            plan.total_bytes,
            plan.waves,
            plan.partitions,
            totals["row_count"],
            totals["matched"],
        )
    ]
    columns = ("measured_bytes", "waves", "partitions", "output_rows", "matched_rows")
    return create_local_dataframe(
        spark, metrics, ", ".join(f"{column} bigint" for column in columns)
    )
