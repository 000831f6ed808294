"""Approximate statistics from fixed-size sketches. Each task sketches its own rows, so no input rows are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.feeds import union_labelled
from evenkeel.sources.literals import create_local_dataframe

# 2**15 HyperLogLog registers: a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# The size parameter of the KLL quantile sketch: a rank error of about 0.04%.
_KLL_SIZE = 8192
# Count-min sketch dimensions: the number of hash rows and the counters per row.
_DEPTH, _WIDTH = 5, 2**14
# Per-task sketches are merged in this many batches before the final merge.
_MERGE_BATCHES = 512


def _aggregate_sketches(
    df: DataFrame, aggregates: dict[str, tuple[str, str]], group_by: str | None = None
) -> DataFrame:
    """Aggregate sketches per group or globally. ``aggregates`` maps output names to (build SQL, merge SQL) pairs.

    Sketches are merged in two stages so that no single task has to read the sketches of all other tasks.
    """
    build_exprs, merge_exprs = (
        [F.expr(sql[stage]).alias(name) for name, sql in aggregates.items()]
        for stage in (0, 1)
    )
    # Without a grouping key, an empty partition would emit an empty sketch, which cannot be merged.
    group_key = group_by or F.lit(True)
    batch_id = (F.spark_partition_id() % _MERGE_BATCHES).alias("_batch")
    return (
        df.groupBy(group_key, batch_id)
        .agg(*build_exprs)
        .groupBy(group_key)
        .agg(*merge_exprs)
    )


def estimate_distinct_counts(
    df: DataFrame, group_by: str, columns: dict[str, str]
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts per group, plus a total row with a null group.

    ``columns`` maps each input column to its output name. The total row merges the per-group sketches.
    """
    aggregates = {"row_count": ("count(*)", "coalesce(sum(row_count), 0)")} | {
        name: (
            f"hll_sketch_agg(`{column}`, {_HLL_LOG_REGISTERS})",
            f"hll_union_agg(`{name}`, true)",
        )
        for column, name in columns.items()
    }
    sketches = _aggregate_sketches(df.select(group_by, *columns), aggregates, group_by)
    total = sketches.agg(
        *(F.expr(merge_sql).alias(name) for name, (_, merge_sql) in aggregates.items())
    )
    combined = sketches.unionByName(total, allowMissingColumns=True)
    return combined.withColumns(
        {name: F.hll_sketch_estimate(name) for name in columns.values()}
    )


def find_frequent_keys(df: DataFrame, key: str, support: float) -> DataFrame:
    """Find, in one pass, every key with a relative frequency above ``support`` and none below half of that.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the row count, regardless of
    input order. It is sized to keep this below ``support / 8``. Null is treated as a key.
    """
    num_counters = math.ceil(32 / support)
    aggregates = {
        "sketch": (
            f"approx_top_k_accumulate(`{key}`, {num_counters})",
            f"approx_top_k_combine(sketch, {num_counters})",
        ),
        "total_rows": ("count(*)", "sum(total_rows)"),
    }
    return (
        _aggregate_sketches(df.select(key), aggregates)
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / support)}))",
            "total_rows",
        )
        .filter(F.col("count") >= F.col("total_rows") * (0.75 * support))
        .selectExpr(f"item AS `{key}`", "count AS estimated_rows", "total_rows")
    )


def estimate_range_boundaries(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Estimate bounds for ``num_ranges`` equal-frequency ranges of an integer key, as ``cut_no`` and ``bound``.

    The sketch stores keys as 64-bit integers; ``percentile_approx`` would lose precision for IDs beyond 2**53.
    """
    probabilities = ", ".join(f"{i / num_ranges!r}D" for i in range(1, num_ranges))
    sketch_sql = (
        f"kll_sketch_agg_bigint(`{key}`, {_KLL_SIZE})",
        f"kll_merge_agg_bigint(sketch, {_KLL_SIZE})",
    )
    return (
        _aggregate_sketches(df.select(key).dropna(), {"sketch": sketch_sql})
        .selectExpr(
            f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({probabilities})))"
        )
        .selectExpr("pos + 1 AS cut_no", "col AS bound")
    )


def estimate_join_cardinality(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each integer column, return its non-null count on both sides and the estimated size of a join on it.

    The dot product of two count-min sketches is the join size plus hash collisions. After subtracting the expected
    collisions, the standard error is about 1% of the geometric mean of the two self-join sizes (Deng and Rafiei,
    "New Estimation Algorithms for Streaming Data: Count-min Can Do More", 2007). Taking the median over the sketch's
    hash rows guards against two hot keys sharing a counter.
    """
    sketches = union_labelled(
        {
            0: _build_count_min_sketches(left, columns),
            1: _build_count_min_sketches(right, columns),
        },
        "side",
    )
    counters = sketches.groupBy("counter").agg(
        F.expr("sum(if(side = 0, count, 0)) AS ours"),
        F.expr("sum(if(side = 1, count, 0)) AS theirs"),
    )
    dot_products = counters.groupBy(F.expr(f"counter div {_WIDTH} AS line")).agg(
        F.expr("sum(ours) AS ours"),
        F.expr("sum(theirs) AS theirs"),
        F.expr("sum(double(ours) * theirs) AS product"),
    )
    estimates = dot_products.groupBy(F.expr(f"line div {_DEPTH} AS place")).agg(
        F.expr("max(ours) AS left_rows"),
        F.expr("max(theirs) AS right_rows"),
        F.expr(
            f"greatest(median({_WIDTH} * product - double(ours) * theirs) / {_WIDTH - 1}, 0) AS estimated_pairs"
        ),
    )
    column_names = create_local_dataframe(
        left.sparkSession, enumerate(columns), "place bigint, column_name string"
    )
    return column_names.join(estimates, "place", "left").drop("place").fillna(0)


def _build_count_min_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build count-min sketches for all columns in one grouped count, indexed by column, hash row and bucket."""
    counter_exprs = (
        f"nvl2(`{column}`, {hash_row * _WIDTH} + pmod(xxhash64({hash_row}, bigint(`{column}`)), {_WIDTH}), NULL)"
        for i, column in enumerate(columns)
        for hash_row in range(i * _DEPTH, (i + 1) * _DEPTH)
    )
    return (
        df.selectExpr(f"explode(array({', '.join(counter_exprs)})) AS counter")
        .dropna()
        .groupBy("counter")
        .count()
    )
