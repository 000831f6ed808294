"""Bin-pack indivisible groups of rows into shards using best fit decreasing.

Spark computes a histogram of group sizes. The packing plan is built from that histogram and maps rank ranges within
each size to shards. Spark then ranks the groups and joins them to the plan, so no group is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.best_fit import best_fit_decreasing, pack_into_bins
from evenkeel.llm.grouping import BROADCAST_LIMIT, join_on_rank_ranges, with_rank
from evenkeel.operators.joins import join
from evenkeel.plans.sizes import materialize_with_size
from evenkeel.sources.workspace import materialize

# Sizes are rounded up to this many significant bits, which adds under 0.1% and leaves under 56,000 distinct values.
_SIZE_BITS = 11


def assign_shards(
    rows: DataFrame,
    group_key: Column,
    size: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign every row to a shard, keeping rows with the same ``group_key`` together.

    With ``capacity``, uses as few shards of that size as best fit decreasing can. With ``shards``, uses the smallest
    capacity that needs at most that many shards, which balances their sizes. A group larger than the capacity gets its
    own shard. Null keys form one group, a null or negative size counts as 0, and duplicate rows are each counted.
    All columns are materialized and shuffled, so drop any that the shards do not need.

    Returns ``row`` (the input row as a struct), ``shard`` (zero-based), and ``slot`` (the row's position in its shard,
    contiguous from 0).
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keyed_rows = materialize(
        rows.select(
            F.struct("*").alias("row"),
            F.unhex(F.md5(F.to_json(F.array(group_key)))).alias("group"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        )
    )
    group_sizes = materialize(
        keyed_rows.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
    )
    histogram = dict(group_sizes.groupBy("size").count().collect())
    rank_ranges = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_into_bins(histogram, shards)
    )

    assigned_groups = join_on_rank_ranges(
        with_rank(group_sizes, "size", ["group"], "rank"),
        rank_ranges,
        "size long, first_rank long, end_rank long, shard int",
    )
    shard_lookup = materialize_with_size(assigned_groups.select("group", "shard"))
    joined = join(
        keyed_rows,
        shard_lookup.rows,
        ["group"],
        "inner",
        right_size=shard_lookup.size,
        broadcast_limit=BROADCAST_LIMIT,
    )
    sharded_rows = materialize(
        joined.select("row", "shard", F.xxhash64(F.to_json("row")).alias("identity"))
    )
    return with_rank(sharded_rows, "shard", ["identity"], "slot").select(
        "row", "shard", "slot"
    )


def write_shards(sharded_rows: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new directory, with one ``shard=N`` partition per shard.

    A large shard is written by several tasks; reading its files in name order yields the rows in slot order. Input
    columns named ``shard`` or ``slot`` are overwritten. Empty input produces no partitions.
    """
    rows = sharded_rows.select(
        F.col("row")
        .withField("slot", F.col("slot"))
        .withField("shard", F.col("shard"))
        .alias("row")
    )
    sorted_rows = (
        rows.select("row.*")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _round_up_size(size: Column) -> Column:
    size = F.greatest(size, F.lit(1))
    excess_bits = F.greatest(F.length(F.bin(size)) - _SIZE_BITS, F.lit(0))
    return size + F.pmod(-size, F.pow(F.lit(2), excess_bits).cast("long"))
