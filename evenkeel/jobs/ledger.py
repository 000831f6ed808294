"""Storage layout and merge logic shared by the sales ledger jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from evenkeel.jobs.outputs import OutputTables
from evenkeel.operators.layout import Layout
from evenkeel.sources.inputs import CUSTOMER_KEY, read_input
from evenkeel.tables.merge import MergeRule, merge_into
from evenkeel.tables.table import Table
from evenkeel.tables.versions import BatchId

# Deduplication keeps the row per key that sorts highest on these columns; for changes, that is the latest.
BATCH_PRECEDENCE = ("transaction_id", "order_id", "amount")
CHANGE_PRECEDENCE = ("changed_at", "change_id")

BATCH_RULE = MergeRule(CUSTOMER_KEY, prefer=BATCH_PRECEDENCE)
CHANGE_RULE = MergeRule(CUSTOMER_KEY, prefer=CHANGE_PRECEDENCE)

CHANGE_FEED = "sales_changes"


def customer_clustered_layout(target_file_size: int | None = None) -> Layout:
    return Layout(cluster_by=CUSTOMER_KEY, target_file_size=target_file_size)


def initialize_ledger(
    outputs: OutputTables,
    input_dir: str,
    layout: Layout | None = None,
    *,
    resume: bool = False,
) -> Table:
    """Write the input ledger as version 0 of the ``ledger`` table.

    Fails if the table already exists, unless ``resume`` is set, in which case the existing table is reused.
    """
    table = outputs.table("ledger")
    if not (resume and table.exists()):
        table.create(read_input(outputs.spark, input_dir, "sales_ledger"), layout)
    return table


def replay_changes(table: Table, changes: DataFrame) -> None:
    """Upsert each unapplied batch in ascending ``batch_no`` order, committing one version per batch.

    A batch that arrives after a later one was committed raises ``LateBatchError`` rather than being skipped.
    """
    for batch_no in batch_numbers(changes):
        apply_change_batch(table, changes, batch_no)


def batch_numbers(changes: DataFrame) -> list[int]:
    return sorted(
        batch_no for (batch_no,) in changes.select("batch_no").distinct().collect()
    )


def apply_change_batch(table: Table, changes: DataFrame, batch_no: int) -> None:
    merge_into(
        table,
        changes.filter(f"batch_no = {batch_no}"),
        CHANGE_RULE,
        BatchId(CHANGE_FEED, batch_no),
    )
