"""Tests that estimates stay within their documented error bounds."""

import bisect
import math
from collections import Counter

import pytest

from evenkeel.jobs import estimates
from evenkeel.jobs.enrichment_sql import BOTH_FEEDS
from evenkeel.operators.key_filter import apply_key_filter, build_key_filter
from evenkeel.operators.sketches import find_frequent_keys, estimate_range_boundaries
from evenkeel.plans.tuning import tuned, untuned
from evenkeel.sources.inputs import ID_COLUMNS
from evenkeel.tables.table import Table
from tests.support import query, collect_rows


@pytest.fixture(params=["large", "odd_dir", "empty_dir"])
def input_dir(request, data_dir):
    """Return an input directory. The large tables exceed every sketch's capacity, forcing estimation mode."""
    return (
        str(data_dir / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def counts(column, table, input_dir) -> Counter:
    return Counter(
        dict(
            collect_rows(
                query(f"SELECT {column}, count(*) FROM {table} GROUP BY 1", input_dir)
            )
        )
    )


def test_distinct_counts(spark, input_dir):
    sql = """
        SELECT load_date, count(*), count(DISTINCT customer_id), count(DISTINCT order_id),
               count(DISTINCT transaction_id)
        FROM retail_sales GROUP BY ROLLUP (load_date)
    """
    exact = {
        load_date: stats for load_date, *stats in collect_rows(query(sql, input_dir))
    }
    estimated = collect_rows(estimates.approx_key_cardinality(spark, input_dir))
    assert len(estimated) == len(exact)
    for load_date, row_count, *distinct_counts in estimated:
        assert row_count == exact[load_date][0]
        assert distinct_counts == pytest.approx(exact[load_date][1:], rel=0.03)


def test_hot_keys(spark, input_dir):
    exact = counts("customer_id", BOTH_FEEDS, input_dir)
    total = exact.total()
    estimated = collect_rows(estimates.approx_hot_keys(spark, input_dir))
    assert {key for key, count in exact.items() if count > total / 100} <= {
        key for key, *_ in estimated
    }
    for key, estimate, total_rows in estimated:
        assert (
            exact[key] >= total / 200
            and abs(estimate - exact[key]) <= total / 400
            and total_rows == total
        )


@pytest.mark.parametrize(
    "hot",
    ["id < 4100", "id >= 395900", "id % 97 = 0"],
    ids=["first", "last", "thinly spread"],
)
def test_detects_hot_key_near_threshold_regardless_of_position(spark, hot):
    df = spark.range(0, 400_000, 1, 20).selectExpr(
        f"CASE WHEN {hot} THEN -1 WHEN id % 89 != 1 THEN id END AS key"
    )
    assert {key for key, *_ in collect_rows(find_frequent_keys(df, "key", 0.01))} == {
        -1,
        None,
    }


def test_all_null_column_has_one_hot_key(spark):
    assert collect_rows(
        find_frequent_keys(
            spark.range(50).selectExpr("nullif(id, id) AS key"), "key", 0.01
        )
    ) == [(None, 50, 50)]


def test_sketches_merge_with_empty_partitions(spark):
    df = spark.range(0, 3, 1, 12)
    with tuned(spark, untuned()):
        assert sorted(collect_rows(find_frequent_keys(df, "id", 0.1))) == [
            (0, 1, 3),
            (1, 1, 3),
            (2, 1, 3),
        ]
        assert collect_rows(estimate_range_boundaries(df, "id", 2)) == [(1, 1)]


def test_join_sizes(spark, input_dir):
    estimated = {
        name: stats
        for name, *stats in collect_rows(estimates.approx_join_size(spark, input_dir))
    }
    assert set(estimated) == set(ID_COLUMNS)
    for column, (left_rows, right_rows, estimate) in estimated.items():
        left, right = (
            counts(column, table, input_dir)
            for table in ("retail_sales", "sales_ledger")
        )
        del left[None], right[None]
        error_scale = math.sqrt(
            math.prod(
                sum(count**2 for count in side.values()) for side in (left, right)
            )
        )
        assert (left_rows, right_rows) == (left.total(), right.total())
        assert (
            abs(estimate - sum(count * right[key] for key, count in left.items()))
            <= 0.05 * error_scale
        )


def test_range_bounds(spark, input_dir):
    keys = sorted(
        key
        for key in counts("customer_id", "sales_ledger", input_dir).elements()
        if key is not None
    )
    boundaries = sorted(collect_rows(estimates.approx_range_bounds(spark, input_dir)))
    assert [percentile for percentile, _ in boundaries] == (
        list(range(1, 100)) if keys else []
    )
    for percentile, bound in boundaries:
        target_rank = len(keys) * percentile / 100
        tolerance = len(keys) / 500 + 1
        low_rank = bisect.bisect_left(keys, bound)
        high_rank = bisect.bisect_right(keys, bound)
        assert (
            low_rank < high_rank
            and low_rank <= target_rank + tolerance
            and high_rank >= target_rank - tolerance
        )


def test_batch_key_filter_has_no_false_negatives(spark, input_dir, tmp_path):
    ledger, batch = (
        counts("customer_id", table, input_dir)
        for table in ("sales_ledger", "sales_batch")
    )
    del ledger[None]
    matches = dict(
        collect_rows(estimates.approx_batch_key_filter(spark, input_dir, tmp_path))
    )
    assert matches.items() <= ledger.items()
    assert ledger.keys() & batch.keys() <= matches.keys()
    assert (
        len(matches.keys() - batch.keys())
        <= 0.02 * len(ledger.keys() - batch.keys()) + 5
    )
    assert Table(spark, tmp_path / "key_filter").exists()


def test_large_key_filter_is_compact_with_few_false_positives(spark):
    key_filter = build_key_filter(spark.range(0, 400_000, 2), "id")
    filtered_df = apply_key_filter(spark.range(400_000), "id", key_filter)
    match_counts = dict(
        filtered_df.selectExpr("id % 2 AS absent").groupBy("absent").count().collect()
    )
    assert key_filter.count() < 60_000
    assert match_counts[0] == 200_000 and match_counts[1] < 2_000
