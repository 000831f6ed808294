"""Generate synthetic sales with the key skew, nulls and amounts of real data, for tuning where it is not allowed.

The data profile contains no customer IDs or individual sales, only a histogram of rows per customer and amount
quantiles. It is a single small row regardless of table size.
"""

from __future__ import annotations

import json
import math
import random
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from evenkeel.functions.arrays import constant_array
from evenkeel.operators.ranges import (
    Bounds,
    exact_cuts,
    unpivot_axes,
    with_buckets,
    with_range_index,
)
from evenkeel.sources.generator import expression, generate

# Log base for bucketing customers into tiers by row count. Gives fewer than 4,400 tiers for any bigint count.
_TIER_WIDTH = 1.01
_QUANTILES = 500


def describe_sales(sales: DataFrame) -> DataFrame:
    """Return a single-row profile of the sales data.

    Contains ``row_count``, ``amount_rows``, ``amount_quantiles`` and ``tiers`` (by rows per customer, descending).
    """
    tiers = (
        sales.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .count()
        .groupBy(F.floor(F.log(_TIER_WIDTH, "count")).alias("tier"))
        .agg(F.expr("count(*) AS customers"), F.expr("sum(count) AS rows"))
        .agg(F.expr("sort_array(collect_list(struct(tier, customers, rows)), false)"))
    )
    amounts = sales.selectExpr(
        "if(abs(amount) < double('inf'), double(amount), NULL) AS amount"
    )
    # Use exact quantiles at each bin's midpoint. Approximate quantiles would depend on the input partitioning.
    row_count = sales.count()
    cut_points = exact_cuts(
        unpivot_axes(with_buckets(amounts, ["amount"], row_count), ["amount"]),
        row_count,
        2 * _QUANTILES,
    )
    quantiles = cut_points.filter("cut_no % 2 = 1").agg(
        F.expr("sort_array(collect_list(value))")
    )
    counts = amounts.selectExpr("count(*) AS row_count", "count(amount) AS amount_rows")
    return counts.withColumns(
        {"amount_quantiles": quantiles.scalar(), "tiers": tiers.scalar()}
    )


def generate_synthetic_sales(profile_df: DataFrame, seed: int = 0) -> DataFrame:
    """Generate the profiled number of sales from the profile alone, without a shuffle.

    Customers and amounts are each assigned to row positions in order, then reordered by two different
    permutations. This reproduces proportions exactly, whereas independent sampling would only approximate them.
    """
    profile = profile_df.first()
    row_count = profile["row_count"]
    tiers = profile["tiers"]
    rng = random.Random(seed)
    rules = [
        expression("transaction_id", "bigint", "id + 1"),
        expression("customer_place", "bigint", _permutation_sql(row_count, rng)),
        expression("amount_place", "bigint", _permutation_sql(row_count, rng)),
    ]
    df = generate(profile_df.sparkSession, row_count, rules)

    tier_bounds = Bounds(
        json.dumps(list(accumulate(tier["rows"] for tier in tiers))),
        LongType(),
        len(tiers),
    )
    tiered_df = with_range_index(
        df, "customer_place", tier_bounds, "tier", inclusive=True
    )

    def lookup_by_tier(values) -> Column:
        return F.get(constant_array(values, "bigint"), "tier")

    # Positions past the last tier have no lookup entry, so those sales get a null customer ID.
    tier_sizes = [tier["customers"] for tier in tiers]
    customer_id = lookup_by_tier(accumulate(tier_sizes, initial=1)) + F.col(
        "customer_place"
    ) % lookup_by_tier(tier_sizes)
    amount = _interpolate_amount(profile["amount_rows"], profile["amount_quantiles"])
    return tiered_df.select(
        "transaction_id",
        customer_id.alias("customer_id"),
        amount.cast("float").alias("amount"),
    )


def _permutation_sql(size: int, rng: random.Random) -> str:
    """Build a SQL expression that permutes row indices in ``[0, size)``, using a stride that cannot overflow."""
    size = max(size, 1)
    stride = math.ceil(min(size, 2**62 // size) * rng.uniform(0.2, 0.8))
    while math.gcd(stride, size) != 1:
        stride += 1
    return f"(id * {stride} + {rng.randrange(size)}) % {size}"


def _interpolate_amount(amount_rows: int, quantiles: list[float] | None) -> Column:
    """Interpolate the amount at rank ``amount_place`` between adjacent quantiles; null for ranks >= ``amount_rows``."""
    if not amount_rows:
        return F.lit(None)
    quantile_array = constant_array(quantiles, "double")
    position = F.col("amount_place") / amount_rows * (len(quantiles) - 1)
    lower_index = F.floor(position).cast("int")
    low = F.get(quantile_array, lower_index)
    high = F.get(quantile_array, lower_index + 1)
    return F.when(
        F.col("amount_place") < amount_rows,
        low + (high - low) * (position - lower_index),
    )
