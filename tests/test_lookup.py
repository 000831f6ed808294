"""Tests that lookups return all matching rows and skip files that cannot contain the keys."""

import pytest

from evenkeel.operators.layout import Layout
from evenkeel.tables.lookup import MAX_IN_LIST_KEYS, find_candidate_files, lookup
from evenkeel.tables.maintenance import cluster
from tests.support import to_multiset, executed_plan


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.range(120_000).selectExpr(
        "if(id % 50 = 0, NULL, id % 60000) AS k", "abs(hash(id)) % 60000 AS other"
    )


def test_small_key_set_pushes_down_filter_and_skips_files(table, ledger, frame):
    table.create(ledger, Layout(cluster_by=["k"], target_file_size=36_000))
    result_df = lookup(
        table, frame([(7,), (7,), (59_001,), (-5,), (None,)], "k bigint"), ["k"]
    )
    assert to_multiset(result_df) == to_multiset(ledger.filter("k IN (7, 59001)"))
    assert table.version().file_count >= 20 and len(result_df.inputFiles()) == 2
    assert "PushedFilters: [In(k" in executed_plan(result_df)


@pytest.mark.parametrize(
    "keys", [MAX_IN_LIST_KEYS, MAX_IN_LIST_KEYS + 1], ids=["listed", "joined"]
)
def test_large_key_set_still_skips_files(spark, table, ledger, keys):
    table.create(ledger, Layout(cluster_by=["k"], target_file_size=36_000))
    keys_df = spark.range(keys).selectExpr("if(id = 0, 59999, id) AS k")
    result_df = lookup(table, keys_df, ["k"])
    assert to_multiset(result_df) == to_multiset(ledger.join(keys_df, "k", "left_semi"))
    assert len(result_df.inputFiles()) <= 6


def test_lookup_on_unclustered_table_returns_matching_rows(table, ledger, frame):
    table.create(ledger)
    assert to_multiset(lookup(table, frame([(7,)], "k bigint"), ["k"])) == to_multiset(
        ledger.filter("k = 7")
    )
    assert lookup(table, frame([], "k bigint"), ["k"]).isEmpty()


def test_z_order_skips_files_on_either_key(table, ledger, frame):
    table.create(ledger, Layout(target_file_size=16_000))
    version = cluster(table, "k", "other")
    assert to_multiset(table.read()) == to_multiset(ledger)
    for key in ("k", "other"):
        candidates = find_candidate_files(
            table, version, frame([(20_001,)], f"{key} bigint"), [key]
        )
        assert 0 < len(candidates) < version.file_count / 3


@pytest.mark.parametrize(
    "key",
    [
        "concat('é', id)",
        "timestamp_micros(id)",
        "date_from_unix_date(int(id))",
        "id / 7",
    ],
)
def test_lookup_supports_non_integer_keys(spark, table, key):
    df = spark.range(6000).selectExpr(f"{key} AS k", "id")
    table.create(df, Layout(cluster_by=["k"], target_file_size=6000))
    result_df = lookup(table, df.filter("id IN (0, 5999)"), ["k"])
    assert to_multiset(result_df.select("id")) == to_multiset([(0,), (5999,)])
    assert len(result_df.inputFiles()) == 2
