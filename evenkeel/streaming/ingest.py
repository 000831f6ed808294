"""Streaming appends and upserts into a table. Each function returns its running query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from evenkeel.functions.rows import any_null
from evenkeel.operators.dedup import deduplicate_by_key
from evenkeel.operators.joins import join
from evenkeel.operators.layout import Layout
from evenkeel.plans.sizes import measure_size
from evenkeel.streaming.runner import start_stream
from evenkeel.tables.merge import MergeRule, merge_into
from evenkeel.tables.table import Table
from evenkeel.tables.versions import BatchId


def append_enriched(
    stream_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Left join the stream to a static dimension and append it to the table. Unmatched keys get null attributes."""
    table.declare(StructType([*stream_df.schema, *dimension_df.drop(*keys).schema]))
    dimension_size = measure_size(dimension_df)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append(
            join(batch_df, dimension_df, keys, right_size=dimension_size), batch_id
        )

    return start_stream(stream_df, table, "enrichment", write_batch, every=every)


def append_deduplicated(
    stream_df: DataFrame, cluster_by: str, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append each distinct row to the table once, no matter how late its duplicates arrive.

    Rows are deduplicated against the table itself, because streaming state would have to hold a full copy of it.
    Clustering on an ID column lets each micro-batch skip files that cannot contain its rows.
    """
    table.declare(stream_df.schema, Layout(cluster_by=(cluster_by,)))
    rule = MergeRule(stream_df.columns, update=False, nulls_match=True)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_into(table, batch_df.distinct(), rule, batch_id)

    return start_stream(stream_df, table, "landing", write_batch, every=every)


def upsert_latest(
    changes_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    change_id_col: str,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest change for each key into an existing table, regardless of arrival order.

    Streaming state holds the latest change per key. Changes with a null key never match, so they are deduplicated
    by change ID, placed in separate groups and inserted.
    """
    has_null_key = any_null(keys)
    candidates_df = changes_df.filter(~has_null_key).unionByName(
        changes_df.filter(has_null_key).dropDuplicates([change_id_col])
    )
    keyed_df = candidates_df.withColumn(
        "_alone", F.when(has_null_key, F.col(change_id_col))
    )
    latest_df = deduplicate_by_key(
        keyed_df, [*keys, "_alone"], [timestamp_col, change_id_col]
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_into(table, batch_df, MergeRule(keys), batch_id)

    return start_stream(
        latest_df, table, "changes", write_batch, stateful=True, every=every
    )
