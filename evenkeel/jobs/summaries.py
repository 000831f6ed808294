"""Incrementally maintained per-customer ledger summary that recomputes only changed customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.jobs.ledger import (
    CHANGE_FEED,
    apply_change_batch,
    batch_numbers,
    customer_clustered_layout,
    initialize_ledger,
)
from evenkeel.jobs.outputs import OutputTables
from evenkeel.operators.joins import join
from evenkeel.operators.layout import TARGET_FILE_SIZE
from evenkeel.plans.sizes import materialize_with_size
from evenkeel.sources.inputs import CUSTOMER_KEY, read_input
from evenkeel.tables.lookup import read_null_key_rows, lookup
from evenkeel.tables.merge import MergeRule, merge_into
from evenkeel.tables.table import Table
from evenkeel.tables.versions import BatchId, Version

_LEDGER = "ledger"
_KEEPING_ALL_ROWS = ("SET PROPERTIES", "CLUSTER", "RECLUSTER", "COMPACT")


def customer_summary_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    target_file_size: int = TARGET_FILE_SIZE,
) -> DataFrame:
    """Replay changes into the ledger, refreshing only the affected customers' summary rows after each batch.

    The ``customer_summary`` table holds each customer's segment, row count and revenue, and the last ledger version
    whose batch included them. Sales with a null customer are aggregated into one row. The table tracks processed
    ledger versions, so a run interrupted between an upsert and its refresh catches up on restart.
    """
    outputs = OutputTables(spark, output_dir)
    layout = customer_clustered_layout(target_file_size)
    changes, profiles = (
        read_input(spark, input_dir, name)
        for name in ("sales_changes", "customer_profiles")
    )
    ledger = initialize_ledger(outputs, input_dir, layout, resume=True)
    summary = outputs.table("customer_summary")
    if not summary.exists():
        initial_summary = materialize_with_size(
            _summarise_sales(ledger.read(0), profiles, 0)
        )
        summary.overwrite(initial_summary.rows, layout, initial_summary.size)

    def process_pending_versions() -> None:
        for version_no in range(
            (summary.version().last_batch(_LEDGER) or 0) + 1,
            ledger.version().number + 1,
        ):
            _refresh_summary(
                summary, ledger, ledger.version(version_no), changes, profiles
            )

    process_pending_versions()
    for batch_no in batch_numbers(changes):
        apply_change_batch(ledger, changes, batch_no)
        process_pending_versions()
    return summary.read()


def _refresh_summary(
    summary: Table,
    ledger: Table,
    version: Version,
    changes: DataFrame,
    profiles: DataFrame,
) -> None:
    """Recompute changed customers' totals from the ledger, since an overwritten NaN cannot be subtracted from a sum."""
    if version.change.operation in _KEEPING_ALL_ROWS:
        return
    batch_no = version.change.batch_no
    previous_version = ledger.version(version.number - 1)
    if batch_no is None or version.last_batch(
        CHANGE_FEED
    ) == previous_version.last_batch(CHANGE_FEED):
        raise ValueError(
            f"version {version.number} of {ledger.path} is no batch of changes; build the summary anew"
        )
    changed_keys = changes.filter(F.col("batch_no") == batch_no).select("customer_id")
    sales = lookup(ledger, changed_keys, CUSTOMER_KEY, version.number)
    if not changed_keys.filter("customer_id IS NULL").isEmpty():
        sales = sales.union(read_null_key_rows(ledger, "customer_id", version.number))
    updates = _summarise_sales(
        sales, join(profiles, changed_keys, CUSTOMER_KEY, "left_semi"), version.number
    )
    merge_into(
        summary,
        updates,
        MergeRule(CUSTOMER_KEY, nulls_match=True),
        BatchId(_LEDGER, version.number),
    )


def _summarise_sales(sales: DataFrame, profiles: DataFrame, version: int) -> DataFrame:
    totals = sales.groupBy("customer_id").agg(
        F.expr("count(*) AS row_count"), F.expr("sum(amount) AS total_amount")
    )
    return totals.join(profiles, "customer_id", "left").selectExpr(
        "customer_id",
        "segment",
        "row_count",
        "total_amount",
        f"{version} AS last_version",
    )
