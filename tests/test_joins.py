"""Tests that every join strategy matches Spark's native join and that hot keys are spread across tasks."""

import pytest
from pyspark.sql import functions as F

from evenkeel.functions.rows import row_salt
from evenkeel.operators import joins
from evenkeel.operators.joins import JOIN_TYPES, join, join_on, skew_join
from evenkeel.plans.sizes import Size
from evenkeel.plans.tuning import tuned, untuned
from tests.support import to_multiset, executed_plan, rows_per_task


@pytest.fixture(scope="module")
def left(spark):
    """Return the left input. Key 1 is hot on the left, 2 on the right and 3 on both; key 4 is hot and unmatched."""
    key_expr = """
        CASE WHEN id < 6000 THEN 1 WHEN id < 6002 THEN 2 WHEN id < 6302 THEN 3 WHEN id < 14000 THEN 4
             WHEN id < 22000 THEN NULL ELSE id END
    """
    return spark.range(0, 23_000, 1, 6).selectExpr(f"{key_expr} AS k", "id % 50 AS a")


@pytest.fixture(scope="module")
def right(spark):
    key_expr = """
        CASE WHEN id < 2 THEN 1 WHEN id < 6000 THEN 2 WHEN id < 6300 THEN 3 WHEN id < 14000 THEN 5
             WHEN id < 21500 THEN NULL ELSE id END
    """
    return spark.range(0, 22_500, 1, 5).selectExpr("id % 3 AS b", f"{key_expr} AS k")


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_every_strategy_matches_native_join(left, right, how, monkeypatch):
    monkeypatch.setattr(joins, "_WORTH_A_SECOND_SCAN", 0)
    native_df = left.join(right, "k", how)
    expected = to_multiset(native_df.groupBy(*native_df.columns).count())
    salted_df = skew_join(left, right, ["k"], how, broadcast_limit=-1)
    assert "_left_piece" in executed_plan(salted_df)
    for joined_df in (
        join(left, right, ["k"], how),
        skew_join(left, right, ["k"], how),
        salted_df,
    ):
        assert joined_df.columns == native_df.columns
        assert to_multiset(joined_df.groupBy(*native_df.columns).count()) == expected


def test_skew_join_on_mixed_type_composite_keys(spark):
    fact_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "if(id % 3 = 0, string(id % 40), 'hot') AS name",
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE 0D END AS score",
        "timestamp'2025-03-09 02:30:00.000001' AS moment",
        "map('id', id) AS payload",
    )
    join_keys = ["name", "score", "moment"]
    dim_df = fact_df.select(*join_keys).distinct().withColumn("found", F.lit(True))
    expected = to_multiset(
        fact_df.join(dim_df, join_keys, "full").selectExpr(
            *join_keys, "payload.id", "found"
        )
    )
    for limit, expect_salting in ((0, True), (2**20, False)):
        joined_df = skew_join(fact_df, dim_df, join_keys, "full", broadcast_limit=limit)
        assert ("_left_piece" in executed_plan(joined_df)) == expect_salting
        assert (
            to_multiset(joined_df.selectExpr(*join_keys, "payload.id", "found"))
            == expected
        )


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["distinct rows", "identical rows"]
)
def test_salting_reduces_partition_skew(spark, hot_key, payload):
    fact_df = spark.range(0, 200_000, 1, 40).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 5000) AS k", f"{payload} AS a"
    )
    dim_df = spark.range(5000).selectExpr("id AS k", "id AS b")
    with tuned(spark, untuned()):
        assert max(rows_per_task(fact_df.join(dim_df, "k", "left"))) > 100_000
        assert max(rows_per_task(join(fact_df, dim_df, ["k"]))) < 50_000


def test_salting_distributes_duplicate_rows_from_single_file(spark, one_file):
    fact_df = one_file(
        spark.range(200_000).selectExpr("if(id % 2 = 0, 1, id % 5000) AS k", "0 AS a")
    )
    with tuned(spark, untuned()):
        assert (
            max(rows_per_task(join(fact_df, spark.range(5000).toDF("k"), ["k"])))
            < 50_000
        )
    assert "row_index" not in str(row_salt(fact_df.distinct()))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_with_key_mapping_and_condition_matches_native_join(left, right, how):
    renamed_df = right.withColumnRenamed("k", "other")
    native_df = left.join(renamed_df, F.expr("k = other AND a % 4 < b"), how)
    expected = to_multiset(native_df.groupBy(*native_df.columns).count())
    for limit in (2**30, 2**20, -1):
        joined_df = join_on(
            left,
            renamed_df,
            {"k": "other"},
            how,
            condition="a % 4 < b",
            broadcast_limit=limit,
        )
        assert joined_df.columns == native_df.columns
        assert to_multiset(joined_df.groupBy(*native_df.columns).count()) == expected
    with pytest.raises(ValueError, match="takes no condition"):
        join_on(left, renamed_df, {"k": "other"}, "full", condition="a < b")


def test_salt_is_stable_when_task_retry_reorders_rows(left):
    original_df, retried_df = (
        left.sortWithinPartitions(order) for order in (F.asc("a"), F.desc("a"))
    )
    assert to_multiset(original_df.select("*", row_salt(original_df))) == to_multiset(
        retried_df.select("*", row_salt(retried_df))
    )


def test_broadcasts_small_side_without_shuffle(left, right):
    plan = executed_plan(join(left, right, ["k"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_uses_sort_merge_join_above_broadcast_limit(left, right):
    assert "SortMergeJoin" in executed_plan(
        join(left, right, ["k"], broadcast_limit=1000)
    )
    assert "SortMergeJoin" in executed_plan(
        join(left, right, ["k"], right_size=Size(10**9, 10**10))
    )


def test_broadcast_limit_applies_to_uncompressed_size(spark, left, tmp_path):
    spark.range(2000).selectExpr("id AS k", "repeat('x', 1000) AS text").write.parquet(
        str(tmp_path / "wide")
    )
    compressible_df = spark.read.parquet(str(tmp_path / "wide"))
    assert "SortMergeJoin" in executed_plan(
        join(left, compressible_df, ["k"], broadcast_limit=2**20)
    )


def test_shuffle_uses_requested_partition_count(spark):
    fact_df = spark.range(50_000).selectExpr("id % 10000 AS k")
    joined_df = join(
        fact_df,
        spark.range(10_000).selectExpr("id AS k", "id AS b"),
        ["k"],
        broadcast_limit=0,
        partitions=24,
    )
    assert len(rows_per_task(joined_df)) == 24


def test_rejects_unknown_join_type(left, right):
    with pytest.raises(ValueError, match="sideways"):
        join(left, right, ["k"], "sideways")
