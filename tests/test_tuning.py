"""Tests for shuffle planning and scoped settings, verifying that each optimization applies without changing results."""

import time

import pytest
from pyspark.sql import functions as F
from evenkeel.jobs.enrichment_sql import JOIN_DRY_RUN_TOTALS
from evenkeel.jobs.shuffled import (
    adaptive_shuffle_enrichment,
    measured_shuffle_sizing,
    sized_shuffle_enrichment,
)
from evenkeel.plans.shuffle import (
    SPILL_THRESHOLD_SETTING,
    ShufflePlan,
    Workload,
    needs_hash_join,
    plan_shuffle,
    plan_workloads,
    get_shuffle_parallelism,
    get_task_memory,
    estimate_initial_partitions,
)
from evenkeel.plans.sizes import (
    MB,
    Size,
    SizedFrame,
    measure_size,
    materialize_with_size,
)
from evenkeel.plans.tuning import scan_partitions, fixed_partitions, read_with, tuned
from evenkeel.sources import synthetic
from evenkeel.sources.inputs import read_input
from evenkeel.sources.sinks import write_noop
from tests.support import to_multiset, rows_per_task


def index_by_variant(report_df):
    rows = {row["variant"]: row for row in report_df.collect()}
    assert len({(row["row_count"], row["checksum"]) for row in rows.values()}) == 1
    return rows


@pytest.mark.parametrize(
    ("megabytes", "waves"), [(0, 1), (128 * 128, 1), (128 * 128 + 1, 2), (167_000, 11)]
)
def test_partition_count_is_a_multiple_of_core_count(spark, megabytes, waves):
    plan = ShufflePlan(megabytes * MB, cores=128)
    assert (plan.waves, plan.partitions) == (waves, 128 * waves)
    one_mb_workload = Workload("sales", [spark.range(MB // 8)], spark.range(0))
    plan_row = plan_workloads([one_mb_workload], [megabytes], cores=128).first()
    assert (plan_row["waves"], plan_row["partitions"]) == (waves, 128 * waves)


def test_initial_partition_count_scales_with_input_size_up_to_limit(spark):
    partition_counts = [
        estimate_initial_partitions(spark, size) for size in (0, 2**40, 100 * 2**40)
    ]
    assert partition_counts == pytest.approx(
        [get_shuffle_parallelism(spark), 32_768, 65_536], rel=0.01
    )


def test_plan_is_exact_for_sizes_exceeding_bigint(spark):
    plan_row = plan_workloads(
        [Workload("sales", [spark.range(2**17)], spark.range(0))], [2**50], cores=128
    ).first()
    assert (plan_row["total_bytes"], plan_row["waves"]) == (2**70, 2**36)


def test_size_counts_strings_in_bytes_and_null_numerics_at_full_width(frame):
    df = frame([(1, "é", [1, 2]), (None, None, None)], "a int, b string, c array<int>")
    assert (
        measure_size(df)
        == materialize_with_size(df).size
        == Size(2, 4 + 2 + len("[1,2]") + 4)
    )
    assert (
        measure_size(df.limit(0))
        == materialize_with_size(df.limit(0)).size
        == Size(0, 0)
    )


def test_materialized_rows_are_stable_across_actions(spark):
    materialized = materialize_with_size(
        spark.range(20).selectExpr("reflect('java.lang.Math', 'random') AS drawn")
    )
    assert to_multiset(materialized.rows.select("drawn")) == to_multiset(
        materialized.rows.filter("drawn IS NOT NULL")
    )


def test_noop_write_evaluates_columns_that_count_would_prune(spark):
    assert write_noop(spark.range(5), F.sum("id").alias("total")) == {
        "rows": 5,
        "total": 10,
    }
    with pytest.raises(Exception, match="computed"):
        write_noop(spark.range(5).selectExpr("if(id = 4, raise_error('computed'), id)"))


def test_settings_are_restored_after_an_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), tuned(spark, fixed_partitions(1408)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1408"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


@pytest.fixture
def cramped_dir(spark, tmp_path):
    """Yield a directory of bulk tables, with the sort spill threshold set to one eighth of the sales rows per core."""
    sales_df = synthetic.bulk_sales(
        spark, 80_000 * spark.sparkContext.defaultParallelism
    )
    sales_df.write.parquet(str(tmp_path / "bulk_sales.parquet"))
    synthetic.bulk_customers(spark).write.parquet(
        str(tmp_path / "bulk_customers.parquet")
    )
    jvm_conf = spark.sparkContext._conf._jconf
    jvm_conf.set(SPILL_THRESHOLD_SETTING, "10000")
    yield str(tmp_path)
    jvm_conf.remove(SPILL_THRESHOLD_SETTING)


def test_shuffle_enrichments_use_planned_partition_count(spark, cramped_dir):
    plan = plan_shuffle(
        *(
            read_input(spark, cramped_dir, name)
            for name in ("bulk_sales", "bulk_customers")
        )
    )
    assert plan.waves > 8
    assert (
        len(sized_shuffle_enrichment(spark, cramped_dir).inputFiles())
        == plan.partitions
    )
    assert (
        plan.partitions
        <= len(adaptive_shuffle_enrichment(spark, cramped_dir).inputFiles())
        < 2 * plan.partitions
    )


def test_plan_uses_sort_memory_footprint_for_narrow_rows(spark):
    row_count = 10**10
    plan = plan_shuffle(
        SizedFrame(synthetic.bulk_sales(spark, 0), Size(row_count, 16 * row_count))
    )
    assert 0.6 < 140 * row_count / plan.partitions / get_task_memory(spark) < 0.8
    assert plan.partitions > 2 * ShufflePlan(plan.total_bytes, plan.cores).partitions


def test_wave_count_scales_with_measured_bytes(spark, data_dir):
    plan_row = measured_shuffle_sizing(
        spark, data_dir / "sf0.1", cores=2, task_mb=1
    ).first()
    assert (
        plan_row["waves"]
        == -(-plan_row["measured_bytes"] // (2 * MB))
        == plan_row["partitions"] / 2
        > 1
    )


def test_hash_join_requires_hot_key_and_small_build_side(spark, small_sorts):
    hot_key_df, small_df, large_df = (
        spark.range(n).selectExpr("1L AS key", "id") for n in (20_000, 10, 3_000_000)
    )
    assert needs_hash_join(hot_key_df, small_df, ["key"])
    assert not needs_hash_join(hot_key_df, large_df, ["key"]) and not needs_hash_join(
        small_df, small_df, ["key"]
    )


def test_scan_partition_settings_apply_per_read_without_changing_session(
    spark, tmp_path
):
    path = str(tmp_path / "rows")
    original_conf = spark.conf.getAll
    spark.range(0, 30, 1, 30).write.parquet(path)
    per_file_df, combined_df = (
        read_with(
            spark,
            scan_partitions(MB, combine=combine),
            lambda reader: reader.parquet(path),
        )
        for combine in (False, True)
    )
    assert spark.conf.getAll == original_conf and per_file_df.sparkSession is spark
    assert (len(rows_per_task(per_file_df)), len(rows_per_task(combined_df))) == (30, 1)
