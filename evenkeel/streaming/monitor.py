"""Streaming queries that maintain key skew metrics. Each function returns its running query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenkeel.operators.joins import join
from evenkeel.operators.layout import Layout
from evenkeel.plans.sizes import materialize_with_size
from evenkeel.streaming.runner import start_stream
from evenkeel.tables.lookup import lookup
from evenkeel.tables.merge import MergeRule, merge_into
from evenkeel.tables.table import Table
from evenkeel.tables.versions import BatchId


def maintain_running_totals(
    stream_df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    table: Table,
    every: str | None = None,
    target_file_size: int | None = None,
) -> StreamingQuery:
    """Maintain running aggregates per key in a table. Partial aggregation prevents hot keys from causing skew.

    The table is clustered by the keys, so a micro-batch rewrites only the files whose totals it changes.
    """
    totals_df = stream_df.groupBy(*keys).agg(*aggregates)
    table.declare(
        totals_df.schema, Layout(cluster_by=keys, target_file_size=target_file_size)
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_into(table, batch_df, MergeRule(keys, nulls_match=True), batch_id)

    return start_stream(
        totals_df, table, "totals", write_batch, stateful=True, every=every
    )


def flag_dominant_keys(
    stream_df: DataFrame,
    period_col: str,
    key: str,
    share_denominator: int,
    counts_table: Table,
    flags_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``flags_table`` with the keys that account for more than ``1 / share_denominator`` of a period's rows.

    ``counts_table`` holds the row count per period and key. Any new row can push another key below the threshold,
    so flags are recomputed from those counts for every period that a micro-batch affects.
    """
    counts_df = (
        stream_df.filter(F.col(period_col).isNotNull())
        .groupBy(period_col, key)
        .agg(F.expr("count(*) AS row_count"))
    )
    counts_table.declare(counts_df.schema, Layout(cluster_by=(period_col,)))
    flags_table.declare(counts_df.selectExpr("*", "row_count AS period_rows").schema)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_into(
            counts_table,
            batch_df,
            MergeRule([period_col, key], nulls_match=True),
            batch_id,
        )
        affected_df = lookup(counts_table, batch_df, [period_col])
        period_totals = materialize_with_size(
            affected_df.groupBy(period_col).agg(F.expr("sum(row_count) AS period_rows"))
        )
        candidates_df = join(
            affected_df,
            period_totals.rows,
            [period_col],
            "inner",
            right_size=period_totals.size,
        )
        unaffected_df = join(
            flags_table.read(),
            period_totals.rows,
            [period_col],
            "left_anti",
            right_size=period_totals.size,
        )
        flags_table.overwrite(
            unaffected_df.unionByName(
                candidates_df.filter(f"row_count * {share_denominator} > period_rows")
            )
        )

    return start_stream(
        counts_df, counts_table, "counts", write_batch, stateful=True, every=every
    )
