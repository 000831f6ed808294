"""Jobs that prepare a batch, preview its impact, and upsert it into the sales ledger.

Unless noted otherwise, the batch is first deduplicated to the highest-precedence row per customer. That row updates
every matching ledger row without collapsing duplicates, or is inserted if there is no match. A row with a null
customer never matches and is inserted.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.jobs.customers import with_customer_segment
from evenkeel.jobs.ledger import (
    BATCH_PRECEDENCE,
    BATCH_RULE,
    CHANGE_PRECEDENCE,
    customer_clustered_layout,
    initialize_ledger,
)
from evenkeel.jobs.outputs import OutputTables
from evenkeel.operators.dedup import deduplicate_by_key
from evenkeel.operators.feeds import union_labelled
from evenkeel.operators.joins import join
from evenkeel.operators.layout import TARGET_FILE_SIZE
from evenkeel.operators.upsert import MergeConflictError, compute_upsert_impact
from evenkeel.plans.sizes import materialize_with_size
from evenkeel.sources.inputs import CUSTOMER_KEY, LEDGER_COLUMNS, read_input
from evenkeel.sources.literals import create_local_dataframe
from evenkeel.tables.inspection import describe, file_report
from evenkeel.tables.lookup import lookup
from evenkeel.tables.maintenance import cluster
from evenkeel.tables.merge import MergeRule, merge_into
from evenkeel.tables.ranged import (
    RANGE,
    create_range_partitioned,
    diff_ranges,
    assign_existing_ranges,
)


def batch_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the batch by customer, with each customer's original row count in ``copies``."""
    return deduplicate_by_key(
        read_input(spark, input_dir, "sales_batch"), CUSTOMER_KEY, count_as="copies"
    )


def batch_key_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the batch's customer keys in one row: count, min, max and a human-readable quoted list.

    The list is a single string, so use this only for small batches. Upserts and lookups do not depend on it.
    """
    quoted_keys_expr = 'transform(sort_array(collect_list(customer_id)), key -> concat("\'", key, "\'"))'
    return (
        read_input(spark, input_dir, "sales_batch")
        .groupBy("customer_id")
        .count()
        .selectExpr(
            "count(customer_id) AS key_count",
            "min(customer_id) AS min_key",
            "max(customer_id) AS max_key",
            f"nullif(array_join({quoted_keys_expr}, ','), '') AS key_list",
            "coalesce(sum(count) FILTER (WHERE customer_id IS NULL), 0) AS null_key_rows",
        )
    )


def batch_key_lookup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    target_file_size: int = TARGET_FILE_SIZE,
) -> DataFrame:
    """Write the ledger clustered by customer, then look up the batch's customers using file pruning."""
    ledger = initialize_ledger(
        OutputTables(spark, output_dir),
        input_dir,
        customer_clustered_layout(target_file_size),
    )
    return lookup(ledger, read_input(spark, input_dir, "sales_batch"), CUSTOMER_KEY)


def upsert_impact_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each customer in the batch, count the ledger rows an upsert would match and those it would change."""
    batch = deduplicate_by_key(
        read_input(spark, input_dir, "sales_batch"), CUSTOMER_KEY, BATCH_PRECEDENCE
    )
    return compute_upsert_impact(
        read_input(spark, input_dir, "sales_ledger"),
        materialize_with_size(batch),
        CUSTOMER_KEY,
    )


def sales_ledger_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger as version 0 of a new table, upsert the batch by customer, and return version 1."""
    ledger = initialize_ledger(OutputTables(spark, output_dir), input_dir)
    return ledger.read(
        merge_into(ledger, read_input(spark, input_dir, "sales_batch"), BATCH_RULE)
    )


def clustered_ledger_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    target_file_size: int = TARGET_FILE_SIZE,
) -> DataFrame:
    """Upsert into the unclustered ledger, then into a copy of its version 0 clustered by customer.

    Both end up with the same rows, but clustering co-locates the batch's customers in a few files. Returns the copy.
    """
    outputs = OutputTables(spark, output_dir)
    batch = read_input(spark, input_dir, "sales_batch")
    ledger = initialize_ledger(outputs, input_dir)
    merge_into(ledger, batch, BATCH_RULE)
    outputs.report("history", ledger.history())

    clustered_ledger = ledger.copy_to(outputs.table("clustered_ledger").path, version=0)
    clustered_ledger.set_target_file_size(target_file_size)
    outputs.report("description", describe(clustered_ledger))
    cluster(clustered_ledger, "customer_id")
    outputs.report("files", file_report(clustered_ledger, "customer_id"))
    return clustered_ledger.read(merge_into(clustered_ledger, batch, BATCH_RULE))


def update_only_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ledger rows that match the batch's customers, without inserting; ``updated`` flags those rows."""
    batch = read_input(spark, input_dir, "sales_batch")
    ledger = initialize_ledger(OutputTables(spark, output_dir), input_dir)
    merged = ledger.read(merge_into(ledger, batch, replace(BATCH_RULE, insert=False)))
    batch_keys = batch.selectExpr("customer_id", "true AS updated").distinct()
    return join(merged, batch_keys, CUSTOMER_KEY).fillna({"updated": False})


def insert_only_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the batch's unmatched customers without rewriting any files, and return the inserted rows."""
    ledger = initialize_ledger(OutputTables(spark, output_dir), input_dir)
    version = merge_into(
        ledger,
        read_input(spark, input_dir, "sales_batch"),
        replace(BATCH_RULE, update=False),
    )
    return ledger.read_written(version)


def merge_conflict_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the raw batch unless multiple source rows match one ledger row; return any conflicting customers."""
    ledger = initialize_ledger(OutputTables(spark, output_dir), input_dir)
    try:
        merge_into(
            ledger, read_input(spark, input_dir, "sales_batch"), MergeRule(CUSTOMER_KEY)
        )
    except MergeConflictError as error:
        return error.conflicts.withColumnRenamed("target_rows", "ledger_rows")
    return create_local_dataframe(
        spark, [], "customer_id bigint, batch_rows bigint, ledger_rows bigint"
    )


def composite_key_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct individual sales by upserting the latest change per ``(customer_id, transaction_id)``."""
    ledger = initialize_ledger(OutputTables(spark, output_dir), input_dir)
    rule = MergeRule(("customer_id", "transaction_id"), prefer=CHANGE_PRECEDENCE)
    return ledger.read(
        merge_into(ledger, read_input(spark, input_dir, "sales_changes"), rule)
    )


def transaction_backfill_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest loaded row per transaction from the full retail feed, a source as large as the target."""
    ledger = initialize_ledger(OutputTables(spark, output_dir), input_dir)
    feed = read_input(spark, input_dir, "retail_sales").select(
        "load_date", *LEDGER_COLUMNS
    )
    rule = MergeRule(
        ("transaction_id",),
        prefer=("load_date", "customer_id", "order_id", "amount"),
        rewrite_all=True,
    )
    return ledger.read(merge_into(ledger, feed, rule))


def partial_rewrite_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    ranges: int = 100,
) -> DataFrame:
    """Range-partition the ledger by customer, upsert into only the affected partitions, and report on each range."""
    ledger = OutputTables(spark, output_dir).table("ledger")
    create_range_partitioned(
        ledger, read_input(spark, input_dir, "sales_ledger"), "customer_id", ranges
    )
    batch = read_input(spark, input_dir, "sales_batch")
    merge_into(
        ledger,
        assign_existing_ranges(ledger, batch),
        replace(BATCH_RULE, keys=("customer_id", RANGE)),
    )
    update_counts = (
        join(
            ledger.read(0).select("customer_id", RANGE),
            batch,
            CUSTOMER_KEY,
            "left_semi",
        )
        .groupBy(RANGE)
        .count()
    )
    return (
        diff_ranges(ledger, 0, 1)
        .join(update_counts, RANGE, "left")
        .selectExpr(
            RANGE,
            "rows_before",
            "coalesce(count, 0) AS updated_rows",
            "rows_after - rows_before AS inserted_rows",
            "rows_after",
            "rewritten",
        )
    )


def upserted_segment_revenue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the batch, and compare the ledger's row count and revenue per customer segment before and after."""
    ledger = initialize_ledger(OutputTables(spark, output_dir), input_dir)
    merged_version = merge_into(
        ledger, read_input(spark, input_dir, "sales_batch"), BATCH_RULE
    )
    agg_exprs = {
        "rows_before": "count_if(NOT later)",
        "rows_after": "count_if(later)",
        "amount_before": "sum(amount) FILTER (WHERE NOT later)",
        "amount_after": "sum(amount) FILTER (WHERE later)",
    }
    snapshots = union_labelled(
        {False: ledger.read(0), True: ledger.read(merged_version)}, "later"
    )
    per_customer = snapshots.groupBy("customer_id").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    segmented = with_customer_segment(
        per_customer, read_input(spark, input_dir, "customer_profiles")
    )
    return segmented.groupBy("segment").agg(
        *(F.sum(name).alias(name) for name in agg_exprs)
    )
