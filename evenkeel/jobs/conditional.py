"""Conditional enrichment and upsert for external tables whose join keys have different column names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from evenkeel.jobs.ledger import BATCH_PRECEDENCE
from evenkeel.jobs.outputs import OutputTables
from evenkeel.operators.joins import join_on
from evenkeel.tables.merge import MergeRule, merge_into

WITHIN_CREDIT_LIMIT = "amount <= c_0"
NOT_YET_BOOKED = "order_id IS NULL"


def enrich_where(
    sales: DataFrame,
    profiles: DataFrame,
    key_mapping: Mapping[str, str],
    condition: str = WITHIN_CREDIT_LIMIT,
) -> DataFrame:
    """Left join sales to profiles on the keys and SQL ``condition``, adding the profile key, credit limit and segment.

    ``key_mapping`` maps each sales join key to its column name in the profiles. Unmatched sales are kept with nulls.
    The hot customer's sales are never shuffled to a single task, regardless of the size of the profiles table.
    """
    projected_sales = sales.select(
        "transaction_id", "customer_id", "order_id", "amount"
    )
    return join_on(
        projected_sales,
        profiles.select(*key_mapping.values(), "c_0", "segment"),
        key_mapping,
        condition=condition,
    )


def upsert_where(
    ledger: DataFrame,
    batch: DataFrame,
    key_mapping: Mapping[str, str],
    condition: str = NOT_YET_BOOKED,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ledger, upsert the batch into the rows that satisfy the SQL ``condition``, and return version 1.

    ``key_mapping`` maps each ledger merge key to its column name in the batch. A batch row is inserted if its customer
    has no ledger row that satisfies the condition.
    """
    table = OutputTables(ledger.sparkSession, output_dir).table("ledger")
    table.create(ledger)
    return table.read(
        merge_into(
            table,
            batch,
            MergeRule(key_mapping, prefer=BATCH_PRECEDENCE, condition=condition),
        )
    )
