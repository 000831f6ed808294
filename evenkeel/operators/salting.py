"""Detect hot join keys and distribute each across tasks using a two-dimensional grid of salt buckets.

Each left row of a hot key is assigned to one grid row and replicated across it. Each right row is assigned to one
grid column and replicated across that. Every pair therefore joins in exactly one bucket, whichever side is skewed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from evenkeel.functions.rows import any_null, row_salt
from evenkeel.operators.feeds import union_labelled
from evenkeel.sources.literals import create_local_dataframe

SALT_COLUMNS = ("_left_piece", "_right_piece")

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
# Fewer sampled occurrences than this are not enough to estimate a key's frequency.
_MIN_SAMPLE_OCCURRENCES = 5
# Salt buckets are smaller than one task's share of the work, so several can hash to the same task without skewing it.
_SALT_BUCKETS_PER_TASK = 4
# Keys ranked beyond this limit are too small to cause stragglers and are joined without salting.
_MAX_HOT_KEYS = 4096


@dataclass(frozen=True)
class HotKey:
    """A hot key, its share of the join cost, and the number of salt values for each side."""

    values: tuple
    share: float
    left_pieces: int
    right_pieces: int

    @property
    def is_null(self) -> bool:
        return any(value is None for value in self.values)


def find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_tasks: int
) -> list[HotKey]:
    """Find keys that would skew a join across ``num_tasks`` tasks. A key's cost is its rows plus its matched pairs."""
    total_buckets = _SALT_BUCKETS_PER_TASK * num_tasks
    samples = {
        side: df.select(*keys).sample(_SAMPLE_FRACTION, seed=side)
        for side, df in enumerate([left, right])
    }
    pair_count = F.when(any_null(keys), 0.0).otherwise(
        F.expr(f"_left / {_SAMPLE_FRACTION}D * _right")
    )
    observation = Observation()
    top_keys = (
        union_labelled(samples, "_side")
        .groupBy(*keys)
        .agg(
            F.expr("count_if(_side = 0) AS _left"),
            F.expr("count_if(_side = 1) AS _right"),
        )
        .withColumn("_work", F.expr("_left + _right") + pair_count)
        .observe(observation, F.expr("sum(_work) AS work"))
        .filter(f"_left + _right >= {_MIN_SAMPLE_OCCURRENCES}")
        .orderBy(F.desc("_work"))
        .limit(min(total_buckets, _MAX_HOT_KEYS))
        .toArrow()
        .to_pylist()
    )
    total_cost = observation.get["work"] if top_keys else 0
    hot_keys = []
    for row in top_keys:
        share = row["_work"] / total_cost
        if (num_buckets := math.ceil(share * total_buckets)) > 1:
            shape = _compute_grid_shape(num_buckets, row["_left"], row["_right"])
            hot_keys.append(HotKey(tuple(row[name] for name in keys), share, *shape))
    return hot_keys


def build_hot_key_table(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: Sequence[HotKey]
) -> DataFrame:
    """Build a broadcast lookup table of hot keys and their grid shapes that can be joined to either side."""
    combined_keys = left.select(*keys).union(right.select(*keys))
    schema = combined_keys.selectExpr(
        "*", "1 AS _left_pieces", "1 AS _right_pieces"
    ).schema
    records = [(*key.values, key.left_pieces, key.right_pieces) for key in hot_keys]
    return F.broadcast(create_local_dataframe(left.sparkSession, records, schema))


def salt(
    df: DataFrame, side: str, keys: Sequence[str], hot_key_table: DataFrame
) -> DataFrame:
    """Add ``SALT_COLUMNS`` to the "left" or "right" join side, replicating rows for each salt of the other side."""
    other_side = "right" if side == "left" else "left"
    num_salts, num_replicas = (
        f"coalesce(_{name}_pieces, 1)" for name in (side, other_side)
    )
    salted = df.withColumn("_scatter", row_salt(df))
    return salted.join(hot_key_table, list(keys), "left").select(
        *df.columns,
        F.pmod("_scatter", F.expr(num_salts)).cast("int").alias(f"_{side}_piece"),
        F.expr(f"explode(sequence(0, {num_replicas} - 1)) AS _{other_side}_piece"),
        F.expr(f"{num_replicas} > 1 AS _{side}_copied"),
    )


def unsalt(joined: DataFrame, *, outer: bool) -> DataFrame:
    """Remove the helper columns and unmatched replicas that salting added to a join result."""
    if outer:
        # A row is replicated only if its key was seen on the other side. An unmatched replica can therefore be
        # dropped: another replica of the same row matched in a different salt bucket.
        is_matched = "_left_copied IS NOT NULL AND _right_copied IS NOT NULL"
        joined = joined.filter(
            f"({is_matched}) OR NOT coalesce(_left_copied, _right_copied)"
        )
    return joined.drop(*SALT_COLUMNS, "_left_copied", "_right_copied")


def _compute_grid_shape(
    num_buckets: int, left_rows: int, right_rows: int
) -> tuple[int, int]:
    """Return the salt counts per side that minimize row replication. An empty side is never split."""
    if not right_rows:
        return num_buckets, 1
    left_salts = min(
        num_buckets, max(1, int(math.sqrt(num_buckets * left_rows / right_rows)))
    )
    return left_salts, math.ceil(num_buckets / left_salts)
