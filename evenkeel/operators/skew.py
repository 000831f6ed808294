"""Exact key skew metrics. Each counts rows per key first, so partial aggregation leaves one row per key and task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.arithmetic import ceil_div
from evenkeel.functions.arrays import constant_array
from evenkeel.operators.feeds import union_labelled
from evenkeel.sources.literals import create_local_dataframe


def count_rows_per_key(feeds: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per key, including null, with one column per feed (named as in ``feeds``) and ``total_rows``."""
    keys = union_labelled(
        {i: df.select(key) for i, df in enumerate(feeds.values())}, "_feed"
    )
    feed_counts = [
        F.expr(f"count_if(_feed = {i})").alias(name) for i, name in enumerate(feeds)
    ]
    return keys.groupBy(key).agg(*feed_counts, F.expr("count(*) AS total_rows"))


def find_hot_keys(
    df: DataFrame, key: str, num_cores: int, row_count: int | None = None
) -> DataFrame:
    """Find the keys with more than one core's share of the rows. There are always fewer than ``num_cores``.

    ``pieces`` is the key's row count divided by the rows per core, rounded up.
    """
    total_rows = max(1, df.count() if row_count is None else row_count)
    return (
        df.groupBy(key)
        .agg(F.expr("count(*) AS row_count"))
        .filter(f"row_count * {num_cores} > {total_rows}")
        .withColumn("share", F.col("row_count") / total_rows)
        .withColumn(
            "pieces", ceil_div(F.col("row_count") * num_cores, total_rows).cast("int")
        )
    )


def summarize_skew(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Report the null count, distinct count, most frequent key and median rows per key for each table and column.

    Keys are grouped by frequency. ``n`` rows have fewer than ``sqrt(2n)`` distinct frequencies, so the exact
    median comes from a small histogram, without sorting the keys. The columns must have a common type.
    """
    spark = next(iter(tables.values())).sparkSession
    table_columns = [(name, column) for name in tables for column in columns]
    keys = {
        i: tables[name].select(column).toDF("key")
        for i, (name, column) in enumerate(table_columns)
    }
    histogram = (
        union_labelled(keys, "subject")
        .groupBy("subject", "key")
        .count()
        .groupBy("subject", F.expr("if(key IS NULL, NULL, count) AS weight"))
        .agg(
            F.expr("sum(count) AS rows"),
            F.expr("count(key) AS keys"),
            F.expr("min(key) AS least_key"),
        )
    )
    # Zero-count placeholder rows ensure that empty tables still appear in the report.
    placeholders = create_local_dataframe(
        spark, [(i, 0, 0) for i in keys], "subject int, rows bigint, keys bigint"
    )
    window = Window.partitionBy("subject")
    is_upper_half = 2 * F.sum("keys").over(window.orderBy("weight")) >= F.sum(
        "keys"
    ).over(window)
    return (
        histogram.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("upper_half", is_upper_half)
        .groupBy("subject")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(rows) FILTER (WHERE weight IS NULL) AS null_rows"),
            F.expr("sum(keys) AS distinct_keys"),
            F.expr("max_by(least_key, weight) AS top_key"),
            F.expr("max(weight) AS top_rows"),
            F.expr("min(weight) FILTER (WHERE upper_half) AS median_rows"),
            F.expr("try_divide(max(weight), sum(rows)) AS top_share"),
        )
        .select(
            F.get(
                constant_array((name for name, _ in table_columns), "string"), "subject"
            ).alias("table_name"),
            F.get(
                constant_array((column for _, column in table_columns), "string"),
                "subject",
            ).alias("column_name"),
            "*",
        )
        .drop("subject")
    )


def compute_join_sizes(
    joins: Mapping[tuple[str, str], tuple[DataFrame, DataFrame]], key: str
) -> DataFrame:
    """Compute the exact size of each left join from per-key row counts, without executing the join.

    ``joins`` maps pairs of table names to their DataFrames. Matched pairs are counted as decimals, since a key
    that is hot on both sides can overflow a bigint.
    """
    pair_count = f"if(`{key}` IS NULL, 0, CAST(left_rows AS decimal(18)) * CAST(right_rows AS decimal(18)))"
    sizes = [
        count_rows_per_key({"left_rows": left, "right_rows": right}, key)
        .withColumn("pairs", F.expr(pair_count))
        .agg(
            F.expr("coalesce(sum(left_rows), 0) AS left_rows"),
            F.expr(
                "coalesce(sum(left_rows) FILTER (WHERE pairs = 0), 0) AS unmatched_rows"
            ),
            F.expr("coalesce(sum(greatest(pairs, left_rows)), 0) AS output_rows"),
            F.expr(
                f"min(struct(-pairs AS rank, `{key}` AS key, pairs)) FILTER (WHERE pairs > 0) AS top"
            ),
        )
        .select(
            F.lit(left_name).alias("left_table"),
            F.lit(right_name).alias("right_table"),
            "*",
        )
        for (left_name, right_name), (left, right) in joins.items()
    ]
    report = reduce(DataFrame.union, sizes)
    return report.selectExpr(
        "* EXCEPT (top)", "top.key AS top_key", "top.pairs AS top_key_rows"
    )


def find_duplicate_keys(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Find duplicate keys in a dimension table and the ``extra_rows`` they would add when joined to the fact table."""
    duplicates = (
        dimension.filter(F.col(key).isNotNull())
        .groupBy(*dimension.columns)
        .agg(F.expr("count(*) AS _copies"))
        .groupBy(key)
        .agg(F.expr("sum(_copies) AS copies"), F.expr("count(*) AS variants"))
        .filter("copies > 1")
    )
    return duplicates.join(facts.groupBy(key).count(), key, "left").selectExpr(
        "* EXCEPT (count)",
        "coalesce(count, 0) AS fact_rows",
        "coalesce(count, 0) * (copies - 1) AS extra_rows",
    )
