"""Jobs built on table versioning: replay, time travel, diff, rollback and restart.

A replay applies the ``sales_changes`` batches in ``batch_no`` order, each deduplicated to its latest change per
customer. A later batch therefore wins even if its change is older; ``stream_ledger_upsert`` uses event time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.jobs.ledger import (
    BATCH_RULE,
    customer_clustered_layout,
    initialize_ledger,
    replay_changes,
)
from evenkeel.jobs.outputs import OutputTables
from evenkeel.operators.feeds import union_labelled
from evenkeel.operators.layout import TARGET_FILE_SIZE
from evenkeel.sources.inputs import CUSTOMER_KEY, read_input
from evenkeel.tables.inspection import describe, version_diff
from evenkeel.tables.merge import merge_into, write_merge
from evenkeel.tables.table import Table
from evenkeel.tables.versions import BatchId


def table_overwrite(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the retail sales to a table, then overwrite it with its own distinct rows."""
    sales = OutputTables(spark, output_dir).table("sales")
    initial_version = sales.create(read_input(spark, input_dir, "retail_sales"))
    return sales.read(sales.overwrite(sales.read(initial_version).distinct()))


def change_batch_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all change batches to the ledger, one version per batch. Reruns resume after the last committed batch."""
    return _build_replayed_ledger(spark, input_dir, output_dir).read()


def ledger_version_read(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    version: int | None = None,
) -> DataFrame:
    """Replay all changes, then read the ledger as of an earlier version.

    Fails if ``version`` does not exist. Defaults to version 3, or the latest version if there are fewer batches.
    """
    ledger = _build_replayed_ledger(spark, input_dir, output_dir)
    return _read_with_version(
        ledger, min(3, ledger.version().number) if version is None else version
    )


def ledger_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all changes, then list the ledger's versions with their updated and inserted row counts."""
    metrics = ("source_rows", "updated_rows", "inserted_rows", "total_rows")
    return (
        _build_replayed_ledger(spark, input_dir, output_dir)
        .history()
        .select("version", "operation", "batch_no", *metrics)
    )


def ledger_version_diff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the batch, then list every ledger row whose occurrence count changed."""
    return version_diff(
        _build_upserted_ledger(spark, input_dir, output_dir), 0, 1, CUSTOMER_KEY
    )


def ledger_snapshot_copy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the batch, then copy the pre-upsert ledger to the independent ``snapshot`` table."""
    outputs = OutputTables(spark, output_dir)
    ledger = _build_upserted_ledger(spark, input_dir, outputs.folder)
    return ledger.copy_to(outputs.table("snapshot").path, version=0).read()


def ledger_rollback(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the batch, then roll back by restoring version 0 as a new version. The upsert stays in the history."""
    ledger = _build_upserted_ledger(spark, input_dir, output_dir)
    return _read_with_version(ledger, ledger.restore(0).number)


def interrupted_upsert_restart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: report what a reader sees after an upsert is interrupted, retried, then redelivered."""
    ledger = initialize_ledger(OutputTables(spark, output_dir), input_dir)
    batch = read_input(spark, input_dir, "sales_batch")
    batch_id = BatchId("sales_batch", 1)

    write_merge(ledger, ledger.version(), batch, BATCH_RULE, batch_id)
    stage_summaries = {"stopped": _summarise_current_version(Table(spark, ledger.path))}
    for stage in ("restarted", "repeated"):
        merge_into(Table(spark, ledger.path), batch, BATCH_RULE, batch_id)
        stage_summaries[stage] = _summarise_current_version(Table(spark, ledger.path))
    return union_labelled(stage_summaries, "stage")


def ledger_description(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger, set its target file size, and list its columns, properties and customer statistics."""
    ledger = initialize_ledger(OutputTables(spark, output_dir), input_dir)
    ledger.set_target_file_size(TARGET_FILE_SIZE)
    statistics = {
        "null_customer_rows": "count_if(customer_id IS NULL)",
        "min_customer_id": "min(customer_id)",
        "max_customer_id": "max(customer_id)",
    }
    return describe(Table(spark, ledger.path), statistics)


def _build_upserted_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> Table:
    ledger = initialize_ledger(OutputTables(spark, output_dir), input_dir)
    merge_into(ledger, read_input(spark, input_dir, "sales_batch"), BATCH_RULE)
    return ledger


def _build_replayed_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> Table:
    """Replay changes into a ledger clustered on initial load, as one shuffle is cheaper than a full rewrite per batch."""
    ledger = initialize_ledger(
        OutputTables(spark, output_dir),
        input_dir,
        customer_clustered_layout(),
        resume=True,
    )
    replay_changes(ledger, read_input(spark, input_dir, "sales_changes"))
    return ledger


def _read_with_version(table: Table, version: int) -> DataFrame:
    return table.read(version).select(F.lit(version).alias("version"), "*")


def _summarise_current_version(table: Table) -> DataFrame:
    current_version = table.version()
    return table.read(current_version).selectExpr(
        f"{current_version.number} AS version",
        "count(*) AS row_count",
        "count_if(customer_id IS NULL) AS null_key_rows",
        "sum(amount) AS total_amount",
    )
