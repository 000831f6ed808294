"""Tests that generated tables, synthetic sales and samples have the expected schemas and distributions."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from evenkeel.jobs.enrichment_sql import BOTH_FEEDS
from evenkeel.jobs.generation import (
    generate_customer_profiles,
    lookalike_sales_generation,
    skew_preserving_sample,
)
from evenkeel.models.lookalike import describe_sales, generate_synthetic_sales
from evenkeel.operators.sampling import sample_per_key
from evenkeel.sources import synthetic
from evenkeel.sources.generator import (
    constant,
    cycle,
    expression,
    generate,
    discrete_uniform,
    repeat_column,
)
from evenkeel.sources.inputs import SALES_FEEDS, read_input
from tests.support import to_multiset, query, collect_rows, rows_per_task


def test_generates_columns_from_rules(spark):
    derived_rules = repeat_column(expression("c", "float", "a * 10 + id"), 2)
    df = generate(
        spark,
        4,
        [cycle("a", "int", 5, 7), constant("b", "string", "x"), *derived_rules],
    )
    assert df.dtypes == [
        ("a", "int"),
        ("b", "string"),
        ("c_0", "float"),
        ("c_1", "float"),
    ]
    assert collect_rows(df) == [
        (5, "x", 50, 50),
        (6, "x", 61, 61),
        (7, "x", 72, 72),
        (5, "x", 53, 53),
    ]


def test_repeated_random_columns_differ(spark):
    df = generate(spark, 200, repeat_column(expression("c", "double", "rand()"), 2))
    assert df.filter("c_0 = c_1").isEmpty()


def test_generated_rows_are_independent_of_partition_count(spark):
    rules = [cycle("a", "int", 1, 7), discrete_uniform("b", "int", 1000)]
    assert to_multiset(generate(spark, 500, rules, partitions=1)) == to_multiset(
        generate(spark, 500, rules, partitions=7)
    )


def test_supports_row_counts_beyond_32_bits(spark):
    rules = [
        cycle("customer_id", "int", 1, 10_000),
        cycle("order_id", "int", 20_000_001, 30_000_000),
    ]
    assert generate(spark, 10**10 + 3, rules, partitions=50_000).tail(1) == [
        (3, 20_000_003)
    ]
    assert synthetic.bulk_sales(spark, 10**10).rdd.getNumPartitions() > 1000


def test_rejects_empty_range():
    with pytest.raises(ValueError, match="empty range"):
        cycle("a", "int", 2, 1)


def test_profile_attributes_are_uniform_and_independent(spark, medium_dir):
    rows = np.array(sorted(collect_rows(generate_customer_profiles(spark, medium_dir))))
    row_count = query("SELECT * FROM customer_profiles", medium_dir).num_rows
    attributes = rows[:, 1:] / 90_000
    assert rows[:, 0].tolist() == list(range(1, row_count + 1))
    assert set(attributes.flat) <= set(range(350)) and len(set(attributes.flat)) > 340
    assert np.abs(attributes.mean(axis=0) - 174.5).max() < 400 / math.sqrt(row_count)
    assert np.abs(np.corrcoef(attributes.T) - np.eye(5)).max() < 4 / math.sqrt(
        row_count
    )


def test_synthetic_sales_match_source_distributions(spark, any_dir):
    source_rows = collect_rows(
        query(
            "SELECT customer_id, CASE WHEN isfinite(amount) THEN amount END FROM retail_sales",
            any_dir,
        )
    )
    synthetic_rows = collect_rows(lookalike_sales_generation(spark, any_dir))
    assert sorted(row[0] for row in synthetic_rows) == list(
        range(1, len(source_rows) + 1)
    )

    source_counts = Counter(row[0] for row in source_rows)
    synthetic_counts = Counter(row[1] for row in synthetic_rows)
    assert synthetic_counts.pop(None, 0) == source_counts.pop(None, 0)
    assert sorted(synthetic_counts) == list(range(1, len(source_counts) + 1))
    assert sorted(synthetic_counts.values()) == pytest.approx(
        sorted(source_counts.values()), rel=0.02
    )

    source_amounts, synthetic_amounts = (
        np.sort([row[-1] for row in rows if row[-1] is not None])
        for rows in (source_rows, synthetic_rows)
    )
    assert (
        len(synthetic_amounts) == len(source_amounts)
        and np.isfinite(synthetic_amounts).all()
    )
    thresholds = np.concatenate([source_amounts, synthetic_amounts])
    rank_diffs = np.searchsorted(source_amounts, thresholds, "right") - np.searchsorted(
        synthetic_amounts, thresholds, "right"
    )
    assert np.all(np.abs(rank_diffs) <= 0.01 * len(source_rows))


def test_synthetic_sales_are_deterministic_per_seed(spark, small_dir):
    sales_stats = describe_sales(read_input(spark, small_dir, "retail_sales"))
    baseline, same_seed, other_seed = (
        to_multiset(generate_synthetic_sales(sales_stats, seed)) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


@pytest.mark.parametrize("job", [lookalike_sales_generation, skew_preserving_sample])
def test_seeded_jobs_are_independent_of_file_layout_and_partitioning(
    spark, medium_dir, tmp_path, job
):
    for name in SALES_FEEDS:
        feed = pq.read_table(f"{medium_dir}/{name}.parquet")
        (tmp_path / f"{name}.parquet").mkdir()
        for part in range(7):
            reversed_rows = feed.take(np.arange(part, len(feed), 7)[::-1])
            pq.write_table(
                reversed_rows, tmp_path / f"{name}.parquet" / f"other-{part}.parquet"
            )
    assert len(rows_per_task(read_input(spark, tmp_path, "retail_sales"))) > 1
    assert to_multiset(job(spark, tmp_path)) == to_multiset(job(spark, medium_dir))


def assert_proportional(
    sample: Counter, population: Counter, key_index: int, interval: int
):
    assert sample <= population
    sample_counts, population_counts = (
        Counter(row[key_index] for row in rows.elements())
        for rows in (sample, population)
    )
    assert all(
        count // interval <= sample_counts[key] <= -(-count // interval)
        for key, count in population_counts.items()
    )
    assert (
        abs(sample.total() - population.total() / interval)
        <= 4 * math.sqrt(population.total() / interval) + 1
    )


def test_sample_preserves_customer_proportions(spark, any_dir):
    population = to_multiset(
        collect_rows(
            query(
                f"SELECT transaction_id, customer_id, order_id, amount FROM {BOTH_FEEDS}",
                any_dir,
            )
        )
    )
    assert_proportional(
        to_multiset(skew_preserving_sample(spark, any_dir)), population, 1, 100
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(30_000).selectExpr("if(id % 2 = 0, NULL, id % 701) AS key", "id")
    sample = to_multiset(sample_per_key(df, "key", 10, seed=1, identity=["id"]))
    assert_proportional(sample, to_multiset(df), 0, 10)
    assert sample == to_multiset(
        sample_per_key(df.repartition(3), "key", 10, seed=1, identity=["id"])
    )
    assert (
        sample & to_multiset(sample_per_key(df, "key", 10, seed=2, identity=["id"]))
    ).total() < 0.2 * sample.total()


def test_duplicate_rows_in_files_are_sampled_individually(spark, tmp_path):
    spark.range(60_000).selectExpr(
        "1 AS key", "if(id % 3 = 0, 0, id) AS value"
    ).write.parquet(str(tmp_path / "rows"))
    sample = to_multiset(
        sample_per_key(spark.read.parquet(str(tmp_path / "rows")), "key", 10)
    )
    assert sample.total() == 6000
    assert sample[(1, 0)] == pytest.approx(2000, abs=200)


def test_sampling_many_duplicates_preserves_proportions_and_signed_zeros(spark):
    df = spark.range(400_000).selectExpr(
        "1 AS key", "0F * float(0.5 - id % 4) AS value"
    )
    sign_counts = to_multiset(
        sample_per_key(df, "key", 100).selectExpr("string(value)")
    )
    assert sign_counts.total() == 4000 and sign_counts[("-0.0",)] == pytest.approx(
        3000, abs=150
    )


def test_rejects_non_unique_row_identity(spark):
    with pytest.raises(Exception, match="must tell all rows apart"):
        sample_per_key(
            spark.range(60_000).selectExpr("1 AS key"), "key", 10, identity=[]
        ).collect()


def test_singleton_and_hot_keys_have_equal_sampling_rates(spark):
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    sample_df = sample_per_key(df, "key", 10, identity=["id"])
    counts_df = (
        sample_df.selectExpr("key = 0 AS hot", "id < 20000 AS early")
        .groupBy("hot", "early")
        .count()
    )
    assert [count for *_, count in counts_df.collect()] == pytest.approx(
        [1000] * 4, abs=120
    )
