"""Compare candidate layouts by simulating data skipping for a batch, without writing any of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.feeds import union_labelled
from evenkeel.operators.ranges import (
    collect_bounds,
    quantile_bounds,
    range_join,
    with_range_index,
)
from evenkeel.sources.workspace import materialize


def simulate_data_skipping(
    df: DataFrame, layouts: Sequence[str], num_blocks: int, batch: DataFrame, key: str
) -> DataFrame:
    """Split rows into equal-sized blocks by each column in ``layouts`` and count the batch keys in each block's range.

    Returns ``layout``, ``block_no``, ``row_count``, the min and max key, ``batch_keys`` and ``must_read``.
    """
    min_col, max_col = f"min_{key}", f"max_{key}"
    blocks_by_layout = {
        column: with_range_index(df, column, bounds, "block_no").select("block_no", key)
        for column, bounds in zip(
            layouts, quantile_bounds(df, layouts, num_blocks), strict=True
        )
    }
    block_stats = materialize(
        union_labelled(blocks_by_layout, "layout")
        .groupBy("layout", "block_no")
        .agg(
            F.expr("count(*) AS row_count"),
            F.min(key).alias(min_col),
            F.max(key).alias(max_col),
        )
    )
    # Keys not separated by a block boundary match the same blocks, so join one representative with their count.
    (endpoints,) = collect_bounds(
        block_stats.select(F.explode(F.array(min_col, max_col)))
    )
    keys = with_range_index(
        with_range_index(batch.select(key).distinct(), key, endpoints, "_below"),
        key,
        endpoints,
        "_at",
        inclusive=True,
    )
    key_groups = keys.groupBy("_below", "_at").agg(
        F.min(key).alias(key), F.count(key).alias("_keys")
    )
    matches = range_join(
        key_groups, key, block_stats, min_col, max_col, num_blocks * len(layouts)
    )
    return (
        matches.unionByName(block_stats, allowMissingColumns=True)
        .groupBy(*block_stats.columns)
        .agg(F.expr("coalesce(sum(_keys), 0) AS batch_keys"))
        .withColumn("must_read", F.expr("batch_keys > 0"))
    )
