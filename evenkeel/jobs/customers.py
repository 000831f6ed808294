"""Per-customer transformations shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators.skew import count_rows_per_key
from evenkeel.sources.inputs import SALES_FEEDS, read_input


def feed_key_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows per customer in the retail feed, the key-account feed and both combined."""
    retail, key_account = (read_input(spark, input_dir, name) for name in SALES_FEEDS)
    return count_rows_per_key(
        {"retail_rows": retail, "key_account_rows": key_account}, "customer_id"
    )


def with_customer_segment(per_customer: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``segment`` to per-customer rows, defaulting to 'UNKNOWN' if the profile or its segment is missing."""
    segmented = per_customer.join(
        profiles.select("customer_id", "segment"), "customer_id", "left"
    )
    return segmented.fillna({"segment": "UNKNOWN"})
