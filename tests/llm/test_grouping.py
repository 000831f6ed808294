"""Test that group aggregates and ranks are correct and that hot keys are spread across tasks."""

import pytest
from pyspark.sql import functions as F

from evenkeel.llm.grouping import (
    bounded_sample,
    join_on_rank_ranges,
    with_group_aggregates,
    with_rank,
)
from evenkeel.plans.tuning import tuned, untuned
from tests.support import collect_rows, rows_per_task


@pytest.fixture
def rows(spark):
    with tuned(spark, untuned()):
        yield spark.range(30_000).selectExpr(
            "id", "if(id % 3 > 0, -1, id % 300) AS key"
        )


def test_group_aggregates_cover_hot_key_without_task_skew(rows):
    result_df = with_group_aggregates(
        rows, ["key"], [F.min("id").alias("least")], ["id"], having=F.col("least") > 0
    )
    assert result_df.filter("least != abs(key)").isEmpty()
    task_row_counts = rows_per_task(result_df)
    assert sum(task_row_counts) == 29_900 and max(task_row_counts) < 9000


def test_ranks_are_contiguous_for_hot_key(rows):
    ranked_df = with_rank(rows, "key", ["id"], "rank")
    is_contiguous = F.expr(
        "min(rank) = 0 AND max(rank) = count(*) - 1 AND count(DISTINCT rank) = count(*)"
    )
    assert set(
        collect_rows(ranked_df.groupBy("key").agg(is_contiguous).drop("key"))
    ) == {(True,)}
    assert max(rows_per_task(ranked_df)) < 12_000


def test_sample_is_bounded_and_independent_of_partitioning(rows):
    sample = collect_rows(bounded_sample(rows, ["id"], 40))
    assert len(sample) == 40 and sample == collect_rows(
        bounded_sample(rows.repartition(3), ["id"], 40)
    )


def test_range_join_scales_to_many_ranges_per_key(spark):
    # Joining each row to every range for its key would take sixty billion comparisons here.
    rank_ranges = [
        (0, 30 * range_id, 30 * (range_id + 1), range_id) for range_id in range(30_000)
    ]
    rank_ranges += [(0, 900_000, 2_000_000, 30_000), (1, 0, 1, -1)]
    ranked_df = spark.range(-1, 2_000_000).selectExpr(
        "bigint(id < 0) AS key", "greatest(id, 0) AS rank"
    )
    joined_df = join_on_rank_ranges(
        ranked_df, rank_ranges, "key long, first_rank long, end_rank long, run int"
    )
    correct_count_expr = "count_if(run = if(key = 1, -1, least(rank DIV 30, 30000)))"
    assert tuple(joined_df.selectExpr("count(*)", correct_count_expr).first()) == (
        2_000_001,
        2_000_001,
    )
