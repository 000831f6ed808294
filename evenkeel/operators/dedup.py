"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key, with nulls sorting lowest and NaN highest.

    Null keys form one group. By default rows are compared on all non-key columns, so the result is independent of
    input order. As an aggregation, this reduces to one row per key in each task before the shuffle and supports
    streaming. ``count_as`` names an extra column with each key's row count before deduplication.
    """
    value_columns = [column for column in df.columns if column not in keys]
    if order_by is None:
        max_row = F.max(F.struct(*value_columns))
    else:
        max_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    deduped_df = df.groupBy(*keys).agg(
        max_row.alias("_winner"), F.expr("count(*) AS _copies")
    )
    count_columns = [F.col("_copies").alias(count_as)] if count_as else []
    return deduped_df.select(
        *(column if column in keys else f"_winner.{column}" for column in df.columns),
        *count_columns,
    )
