"""Range bucketing: compute sampled or exact boundaries for a column and assign each row to a range."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from evenkeel.operators.joins import join
from evenkeel.plans.sizes import materialize_with_size

# Bounds are embedded in the query plan, so their number is limited regardless of table size.
MAX_BOUNDS = 8191
# Each bucket is sorted by a single task. Buckets with more rows than this are subdivided first.
MAX_SORTED_ROWS = 10_000_000

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Bounds:
    """Ascending range boundaries of any sortable type, stored as JSON that Spark folds into one array literal."""

    json: str
    data_type: DataType
    count: int

    def array(self) -> Column:
        return F.from_json(
            F.lit(self.json), ArrayType(self.data_type), _JSON_TIMESTAMP_OPTIONS
        )


def collect_bounds(df: DataFrame) -> list[Bounds]:
    """Collect each column's non-null values to the driver as ``Bounds``. The DataFrame must be small."""
    arrays = [F.sort_array(F.collect_list(column)) for column in df.columns]
    row = df.agg(
        *(
            F.struct(F.to_json(values, _JSON_TIMESTAMP_OPTIONS), F.size(values))
            for values in arrays
        )
    ).first()
    return [
        Bounds(json_str, field.dataType, count)
        for (json_str, count), field in zip(row, df.schema, strict=True)
    ]


def with_range_index(
    df: DataFrame,
    column: str,
    bounds: Bounds,
    output_col: str,
    *,
    inclusive: bool = False,
) -> DataFrame:
    """Add the number of bounds below the column's value (at or below it if ``inclusive``). Nulls map to 0.

    Uses a binary search with one projection per step, which avoids a join and stays in whole-stage codegen.
    """
    operator = "<=" if inclusive else "<"
    search = df.withColumns({"_bounds": bounds.array(), "_passed": F.lit(0)})
    for power in reversed(range(bounds.count.bit_length())):
        step = 2**power
        increment = (
            f"if(get(_bounds, _passed + {step - 1}) {operator} `{column}`, {step}, 0)"
        )
        search = search.withColumn("_passed", F.expr(f"_passed + {increment}"))
    # The generator blocks predicate pushdown. A filter pushed through the search would double in size at each step.
    return search.withColumn(output_col, F.expr("explode(array(_passed))")).drop(
        "_bounds", "_passed"
    )


def with_buckets(df: DataFrame, columns: Sequence[str], row_count: int) -> DataFrame:
    """Add an order-preserving bucket ID for each column, as required by ``exact_cuts``.

    The bounds are a random sample of about ``sqrt(row_count)`` values, which gives buckets of similar size.
    """
    for axis, bounds in enumerate(
        collect_bounds(
            df.select(*columns).sample(1 / _rows_per_bucket(row_count), seed=0)
        )
    ):
        df = with_range_index(df, columns[axis], bounds, f"_bucket_{axis}")
    return df


def _rows_per_bucket(row_count: int) -> float:
    return max(1.0, math.sqrt(row_count), row_count / MAX_BOUNDS)


def unpivot_axes(
    bucketed: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot bucketed columns of the same type into ``axis`` (the column index), ``bucket`` and ``value``."""
    stack_args = ", ".join(
        f"{axis}, _bucket_{axis}, `{column}`" for axis, column in enumerate(columns)
    )
    return bucketed.select(
        *id_columns,
        F.expr(f"stack({len(columns)}, {stack_args}) AS (axis, bucket, value)"),
    )


def exact_cuts(
    unpivoted: DataFrame,
    row_count: int,
    num_ranges: int,
    group_by: Sequence[str] = (),
    weight: str | None = None,
    most_sorted: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compute exact quantiles for each unpivoted axis of ``row_count`` rows.

    Cut point ``c`` of ``n`` values is the value at rank ``ceil(c * n / num_ranges)``.

    The first pass counts rows per bucket, and the second keeps only buckets that contain a cut point. These are
    broadcast, one row per cut point, so ``group_by`` must have low cardinality. Buckets above ``most_sorted`` rows
    are subdivided and pruned again until a single task can sort each. Nulls are ignored, and each row counts
    ``weight`` times.

    Returns the group columns, ``axis``, ``cut_no``, ``value`` and ``rows_above`` (rows with a greater value).
    """
    group_keys = [*group_by, "axis"]
    first_cut = f"before * {num_ranges} div total + 1"
    last_cut = f"least((before + count) * {num_ranges} div total, {num_ranges - 1})"

    def locate_cut_points(candidates: DataFrame, column: str) -> DataFrame:
        """Return the buckets or values that contain a cut point, with their row offset as ``before``.

        Each parent range is identified by its own row offset, ``ahead``.
        """
        counts = candidates.groupBy(*group_keys, "ahead", "total", column).agg(
            F.sum("count").alias("count")
        )
        window = Window.partitionBy(*group_keys, "ahead")
        offset = F.expr("ahead - count") + F.sum("count").over(window.orderBy(column))
        offsets = counts.withColumns(
            {
                "before": offset,
                "total": F.coalesce("total", F.sum("count").over(window)),
            }
        )
        return offsets.filter(f"{first_cut} <= {last_cut}")

    def prune_buckets(candidates: DataFrame) -> DataFrame:
        buckets = F.broadcast(locate_cut_points(candidates, "bucket").drop("count"))
        matched = candidates.drop("total").join(
            buckets, [*group_keys, "ahead", "bucket"]
        )
        return matched.selectExpr(
            *group_keys, "before AS ahead", "total", "value", "count"
        )

    initial_columns = {
        "ahead": F.lit(0),
        "total": F.lit(None).cast("bigint"),
        "count": F.expr(weight or "1"),
    }
    candidates = prune_buckets(
        unpivoted.filter("value IS NOT NULL").withColumns(initial_columns)
    )
    while _rows_per_bucket(row_count) > most_sorted:
        distinct = materialize_with_size(
            candidates.groupBy(*group_keys, "ahead", "total", "value").agg(
                F.sum("count").alias("count")
            )
        )
        rebucketed = with_buckets(distinct.rows, ["value"], distinct.size.rows)
        candidates = prune_buckets(rebucketed.withColumnRenamed("_bucket_0", "bucket"))
        row_count = min(distinct.size.rows, row_count // 2)
    cut_points = locate_cut_points(candidates, "value").withColumn(
        "cut_no", F.expr(f"explode(sequence({first_cut}, {last_cut}))")
    )
    return cut_points.select(
        *group_keys, "cut_no", "value", F.expr("total - before - count AS rows_above")
    )


def quantile_bounds(
    df: DataFrame, columns: Sequence[str], num_ranges: int, row_count: int | None = None
) -> list[Bounds]:
    """Return the exact bounds that split each column into ``num_ranges`` equal-frequency ranges.

    With these bounds, ``with_range_index`` gives ``num_ranges * (rows with a smaller value) div (non-null rows)``.
    Equal values share a range, so the ranges immediately after a hot value are empty.
    """
    row_count = df.count() if row_count is None else row_count
    if len({df.schema[column].dataType for column in columns}) > 1:
        return [
            quantile_bounds(df, [column], num_ranges, row_count)[0]
            for column in columns
        ]
    cut_points = exact_cuts(
        unpivot_axes(with_buckets(df.select(*columns), columns, row_count), columns),
        row_count,
        num_ranges,
    )
    pivot_exprs = (
        f"if(axis = {axis}, value, NULL) AS `{column}`"
        for axis, column in enumerate(columns)
    )
    return collect_bounds(cut_points.selectExpr(*pivot_exprs))


def range_join(
    df: DataFrame, column: str, ranges: DataFrame, low: str, high: str, num_ranges: int
) -> DataFrame:
    """Join each row to every range where ``low <= column <= high``. ``num_ranges`` may be an estimate.

    Both sides are bucketed and joined on the bucket, so a row is compared only with ranges that overlap its bucket.
    """
    ranges = ranges.filter(F.col(low).isNotNull())
    (bounds,) = collect_bounds(
        ranges.select(low).sample(min(1.0, MAX_BOUNDS / max(num_ranges, 1)), seed=0)
    )
    bucketed_ranges = with_range_index(
        with_range_index(ranges, low, bounds, "_first"), high, bounds, "_last"
    ).selectExpr(
        "* EXCEPT (_first, _last)", "explode(sequence(_first, _last)) AS _bucket"
    )
    bucketed_rows = with_range_index(
        df.filter(F.col(column).isNotNull()), column, bounds, "_bucket"
    )
    candidates = join(bucketed_rows, bucketed_ranges, ["_bucket"], "inner").drop(
        "_bucket"
    )
    return candidates.filter(F.col(column).between(F.col(low), F.col(high)))


def ranges_containing_keys(
    keys: DataFrame, ranges: DataFrame, num_ranges: int, max_buckets: int = MAX_BOUNDS
) -> DataFrame:
    """Filter about ``num_ranges`` ranges ``[low, high]`` to those containing a value of the single-column ``keys``.

    Keys are bucketed by the ranges' lower bounds and reduced to a min and max per bucket before any shuffle. This
    resolves every range except those strictly between a bucket's min and max, which only occur when there are more
    ranges than buckets. Only those ranges are joined to the distinct keys of their single bucket, so wide or
    overlapping ranges cause no join fan-out.
    """
    keys = keys.toDF("_key").filter("_key IS NOT NULL")
    ranges = ranges.filter("low IS NOT NULL")
    (lower_bounds,) = collect_bounds(
        ranges.select("low").sample(min(1.0, max_buckets / max(num_ranges, 1)), seed=0)
    )
    buckets = with_range_index(
        keys, "_key", lower_bounds, "_bucket", inclusive=True
    ).groupBy("_bucket")
    (endpoints,) = collect_bounds(
        buckets.agg(F.expr("array(min(_key), max(_key)) AS ends")).selectExpr(
            "explode(ends)"
        )
    )
    indexed = with_range_index(
        with_range_index(ranges, "low", endpoints, "_before"),
        "high",
        endpoints,
        "_reached",
        inclusive=True,
    )
    matched = indexed.filter("_reached > _before").select(*ranges.columns)
    if num_ranges <= max_buckets:
        return matched
    unresolved = indexed.filter("_reached = _before AND _before % 2 = 1").select(
        *ranges.columns
    )
    bucketed_keys = with_range_index(
        keys.distinct(), "_key", lower_bounds, "_bucket", inclusive=True
    )
    candidates = join(
        bucketed_keys,
        with_range_index(unresolved, "low", lower_bounds, "_bucket", inclusive=True),
        ["_bucket"],
        "inner",
    )
    return matched.union(
        candidates.filter("_key BETWEEN low AND high")
        .select(*ranges.columns)
        .distinct()
    )
