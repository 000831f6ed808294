"""Jobs that operate on an existing ledger table, extending its version history without recreating it.

They raise ``UnknownVersionError`` if no table exists at the given path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.jobs.ledger import BATCH_PRECEDENCE
from evenkeel.jobs.outputs import OutputTables
from evenkeel.operators.layout import TARGET_FILE_SIZE
from evenkeel.sources.inputs import input_path
from evenkeel.tables.inspection import describe, file_report
from evenkeel.tables.maintenance import cluster, compact_until_stable
from evenkeel.tables.merge import MergeRule, merge_into
from evenkeel.tables.table import Table
from evenkeel.tables.versions import BatchId


def describe_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the columns, properties and row count of an existing ledger."""
    return describe(Table(spark, table_path))


def cluster_ledger(
    spark: SparkSession, table_path: str, *, target_file_size: int = TARGET_FILE_SIZE
) -> DataFrame:
    """Set the target file size, cluster an existing ledger by customer in place, and list its files.

    If the ledger is already clustered, only files whose layout was degraded by upserts are rewritten.
    """
    ledger = Table(spark, table_path)
    layout = ledger.version().layout
    if layout.target_file_size != target_file_size:
        ledger.set_target_file_size(target_file_size)
    if layout.is_sorted and layout.cluster_by[0] == "customer_id":
        compact_until_stable(ledger)
    else:
        cluster(ledger, "customer_id")
    return file_report(ledger, "customer_id")


def upsert_into_ledger(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    *,
    batch_key: str = "customer_id",
    condition: str = "",
    batch_no: int | None = None,
) -> DataFrame:
    """Upsert ``sales_batch`` into an existing ledger as its next version, and return that version's rows.

    ``batch_key`` is the batch's customer ID column. Only ledger rows that satisfy the SQL ``condition`` can be
    updated. Passing ``batch_no`` makes the job idempotent: rerunning it with the same number is a no-op.
    """
    ledger = Table(spark, table_path)
    batch = spark.read.parquet(input_path(input_dir, "sales_batch"))
    rule = MergeRule(
        {"customer_id": batch_key}, prefer=BATCH_PRECEDENCE, condition=condition or None
    )
    return ledger.read(
        merge_into(
            ledger,
            batch,
            rule,
            None if batch_no is None else BatchId("sales_batch", batch_no),
        )
    )


def maintain_ledger(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    output_dir: str | None = None,
    *,
    target_file_size: int = TARGET_FILE_SIZE,
    batch_no: int | None = None,
) -> DataFrame:
    """Cluster an existing ledger, upsert ``sales_batch`` into it, and report its history, description and files."""
    cluster_ledger(spark, table_path, target_file_size=target_file_size)
    upsert_into_ledger(spark, input_dir, table_path, batch_no=batch_no)
    ledger = Table(spark, table_path)
    outputs = OutputTables(spark, output_dir)
    outputs.report("history", ledger.history())
    outputs.report("description", describe(ledger))
    outputs.report("files", file_report(ledger, "customer_id"))
    return ledger.read()
