"""Tests for ranges, exact quantiles, global row numbers and recursive bisection against brute-force references."""

import random
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from evenkeel.functions.arithmetic import interleave_bits
from evenkeel.jobs.layout import recursive_layout_split, sorted_sales_export
from evenkeel.operators.halving import plan_cells, weighted_points, with_cell
from evenkeel.operators.ordering import sort_globally, with_global_row_numbers
from evenkeel.operators.ranges import (
    collect_bounds,
    exact_cuts,
    quantile_bounds,
    range_join,
    ranges_containing_keys,
    unpivot_axes,
    with_buckets,
    with_range_index,
)
from evenkeel.plans.tuning import tuned, untuned
from tests.support import (
    to_multiset,
    executed_plan,
    query,
    collect_rows,
    rows_per_task,
    sort_key,
)


def reference_bisect(points, limit, path="r"):
    """Recursively split key pairs at the median and return each leaf cell's points, keyed by path."""
    if len(points) > limit:
        for axis in (0, 1) if len(path) % 2 else (1, 0):
            values = sorted(point[axis] for point in points if point[axis] is not None)
            if values and values[-1] > (median := values[(len(values) - 1) // 2]):
                high = [
                    point
                    for point in points
                    if point[axis] is not None and point[axis] > median
                ]
                low = [
                    point
                    for point in points
                    if point[axis] is None or point[axis] <= median
                ]
                return reference_bisect(low, limit, path + "0") | reference_bisect(
                    high, limit, path + "1"
                )
    return {path: points} if points else {}


@pytest.mark.parametrize(
    "bounds", [[], [5], [1, 1, 1, 4], [0, 2, 3, 3, 6, 7, 7, 8], list(range(-3, 30))]
)
def test_range_index_matches_bisect(frame, bounds):
    (range_bounds,) = collect_bounds(
        frame([(bound,) for bound in reversed(bounds)], "bound bigint")
    )
    df = frame([(None,), *((value,) for value in range(-1, 10))], "value bigint")
    indexed_df = with_range_index(
        with_range_index(df, "value", range_bounds, "below"),
        "value",
        range_bounds,
        "reached",
        inclusive=True,
    )
    expected = [
        (value, bisect_left(bounds, value), bisect_right(bounds, value))
        for value in range(-1, 10)
    ]
    assert to_multiset(indexed_df) == to_multiset([(None, 0, 0), *expected])


@pytest.mark.parametrize(
    "size", [7, 300_000], ids=["fewer rows than parts", "more buckets than parts"]
)
def test_quantile_ranges_are_exact(spark, size):
    value_expr = f"CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN {2**60} WHEN 2 THEN {2**60} ELSE {2**60} + hash(id) % 90000 END"
    df = spark.range(size).selectExpr(f"{value_expr} AS value")
    sorted_values = sorted(value for (value,) in collect_rows(df) if value is not None)
    (bounds,) = quantile_bounds(df, ["value"], 100)
    actual = dict(
        collect_rows(with_range_index(df, "value", bounds, "part").distinct())
    )
    assert actual == {None: 0} | {
        value: 100 * bisect_left(sorted_values, value) // len(sorted_values)
        for value in sorted_values
    }


def test_exact_cuts_subdivides_buckets_too_large_to_sort(spark):
    df = spark.range(40_000).selectExpr("if(id % 3 = 0, 0, hash(id)) AS value")
    sorted_values = sorted(value for (value,) in collect_rows(df))
    cuts_df = exact_cuts(
        unpivot_axes(with_buckets(df, ["value"], 40_000), ["value"]),
        40_000,
        8,
        most_sorted=20,
    )
    assert to_multiset(cuts_df.select("cut_no", "value")) == to_multiset(
        (cut_no, sorted_values[5000 * cut_no - 1]) for cut_no in range(1, 8)
    )
    assert "Range" not in executed_plan(cuts_df).replace("RangeFrame", "")


def test_quantile_ranges_are_consistent_across_column_types(spark):
    df = spark.range(1000).selectExpr("id", "format_string('%04d', id) AS label")
    for column, bounds in zip(df.columns, quantile_bounds(df, df.columns, 10)):
        assert (
            with_range_index(df, column, bounds, "part")
            .filter("part != id div 100")
            .isEmpty()
        )


def test_range_join_finds_all_matches_using_equi_join(frame):
    rng = random.Random(3)
    ranges = [
        (low, low + rng.choice([0, 3, 80]))
        for low in (rng.randrange(100) for _ in range(30))
    ]
    keys = [rng.randrange(-10, 200) for _ in range(150)]
    keys_df = frame([(key,) for key in [*keys, None]], "key int")
    joined_df = range_join(
        keys_df,
        "key",
        frame([*ranges, (None, None)], "low int, high int"),
        "low",
        "high",
        31,
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, low, high) for key in keys for low, high in ranges if low <= key <= high
    )
    assert "NestedLoop" not in executed_plan(joined_df)


@pytest.mark.parametrize(
    "buckets", [8, 1000], ids=["more spans than buckets", "a bucket for each span"]
)
def test_ranges_containing_keys_returns_each_matching_range_once(frame, buckets):
    rng = random.Random(5)
    ranges = list(
        {
            (low, low + rng.choice([0, 2, 9, 900]))
            for low in rng.choices(range(1000), k=300)
        }
    )
    keys = rng.choices(range(-10, 800), k=60) * 3
    keys_df = frame([(key,) for key in [*keys, None]], "key int")
    matched_df = ranges_containing_keys(
        keys_df,
        frame([*ranges, (None, None)], "low int, high int"),
        len(ranges),
        buckets,
    )
    assert to_multiset(matched_df) == to_multiset(
        (low, high) for low, high in ranges if any(low <= key <= high for key in keys)
    )
    assert ("Join" in executed_plan(matched_df)) == (buckets < len(ranges))


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 20_000, 1, 10).selectExpr(
        "if(id % 2 = 0, 500, nullif(id % 1001, 7)) AS key"
    )
    with tuned(spark, untuned()):
        numbered_rows = sorted(
            collect_rows(with_global_row_numbers(df, ["key"]).select("position", "key"))
        )
    assert [position for position, _ in numbered_rows] == list(range(1, 20_001))
    assert [key for _, key in numbered_rows] == sorted(
        (key for (key,) in collect_rows(df)), key=sort_key
    )


def test_global_sort_spreads_duplicate_rows_across_tasks(spark):
    df = spark.range(0, 80_000, 1, 32).selectExpr("if(id % 4 = 0, id, 7) AS key")
    assert max(rows_per_task(sort_globally(df, ["key"], 8))) < 15_000


def test_global_sort_spreads_duplicate_rows_from_single_file_across_tasks(
    spark, one_file
):
    df = one_file(spark.range(80_000).selectExpr("7 AS key"))
    assert max(rows_per_task(sort_globally(df, ["key"], 8))) < 15_000


def test_export_is_sorted_when_read_in_file_name_order(spark, medium_dir, tmp_path):
    numbered_df = sorted_sales_export(
        spark, medium_dir, tmp_path, target_file_size=100_000
    )
    files = sorted(tmp_path.glob("sales/data/*/*.parquet"))
    assert len(files) > 1
    exported_rows = [row for file in files for row in collect_rows(pq.read_table(file))]
    assert exported_rows == collect_rows(
        numbered_df.orderBy("position").drop("position")
    )


def test_interleave_bits_treats_first_column_as_most_significant(frame):
    df = frame([(0b11, 0b00, 0b01)], "a int, b int, c int")
    z_values_df = df.select(
        interleave_bits(["a", "b"], 2), interleave_bits(["a", "b", "c"], 2)
    )
    assert z_values_df.first() == (0b1010, 0b100101)
    with pytest.raises(ValueError, match="do not fit"):
        interleave_bits(["a", "b"], 32)


def test_recursive_layout_split_matches_brute_force_reference(spark, any_dir):
    points = collect_rows(
        query("SELECT customer_id, order_id FROM sales_ledger", any_dir)
    )
    expected = []
    for path, cell_points in reference_bisect(points, len(points) / 100).items():
        axes = [
            [value for value in axis if value is not None] for axis in zip(*cell_points)
        ]
        expected.append(
            (
                path,
                len(cell_points),
                *(agg(axis, default=None) for axis in axes for agg in (min, max)),
            )
        )
    assert to_multiset(recursive_layout_split(spark, any_dir)) == to_multiset(expected)


def test_bisection_is_exact_with_many_values_per_bucket(spark):
    df = spark.range(260_000).selectExpr(
        "if(id % 3 = 0, 500, nullif(id % 997, 3)) AS a",
        "if(id % 50 = 0, NULL, hash(id)) AS b",
    )
    assigned_df = with_cell(
        df, ["a", "b"], plan_cells(weighted_points(df, ["a", "b"]), ["a", "b"], 10)
    )
    expected = {
        path: len(cell)
        for path, cell in reference_bisect(collect_rows(df), 26_000).items()
    }
    assert dict(assigned_df.groupBy("path").count().collect()) == expected
