"""Tests that shards are balanced, colocate duplicate texts, and match per-item best-fit decreasing packing."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenkeel.llm.best_fit import best_fit_decreasing, pack_into_bins
from evenkeel.llm.jobs import document_sharding
from evenkeel.llm.sharding import assign_shards, write_shards
from evenkeel.plans.tuning import tuned
from tests.support import to_multiset, collect_rows


def compute_shard_loads(runs):
    loads = Counter()
    for run in runs:
        loads[run.bin] += run.size * (run.end_rank - run.first_rank)
    return [loads[shard] for shard in range(len(loads))]


def test_assigns_unique_slots_and_colocates_duplicate_texts(spark, corpus, texts):
    assignments = collect_rows(document_sharding(spark, corpus))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    ]
    assert to_multiset((*row[:4], row[6]) for row in assignments) == to_multiset(
        expected
    )
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for _, size, crc, _, shard, slot, _ in assignments:
        slots_by_shard[shard].append(slot)
        shards_by_text[size, crc].add(shard)
    assert all(
        0 <= shard < 16 and sorted(slots) == list(range(len(slots)))
        for shard, slots in slots_by_shard.items()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_sixteen_shards_are_balanced(spark, medium_dir):
    loads = [
        size
        for _, size in document_sharding(spark, medium_dir)
        .groupBy("shard")
        .sum("size")
        .collect()
    ]
    assert len(loads) == 16 and max(loads) < 1.005 * min(loads)


def test_respects_capacity_except_for_oversized_group(spark, without_broadcasts):
    df = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id DIV 4) AS group", "nullif(id % 50, 7) AS size"
    )
    df = df.selectExpr("*", "'extra' AS shard", "'extra' AS row")
    sharded_df = assign_shards(
        df, F.col("group"), F.col("size"), capacity=10_000
    ).selectExpr("row.id", "shard", "slot")
    loads_df = (
        df.select("id", "size").join(sharded_df, "id").groupBy("shard").sum("size")
    )
    hot_load, *other_loads = (size for _, size in sorted(loads_df.collect()))
    assert (
        hot_load > 40_000
        and max(other_loads) <= 10_000
        and len(other_loads) == -(-sum(other_loads) // 10_000)
    )
    resharded_df = assign_shards(
        df.repartition(3), F.col("group"), F.col("size"), capacity=10_000
    )
    assert to_multiset(
        resharded_df.selectExpr("row.id", "shard", "slot")
    ) == to_multiset(sharded_df)


def test_shard_files_contain_all_rows_in_slot_order(spark, docs_of, tmp_path):
    texts = [
        (doc_id, "a hot text" if doc_id % 3 == 0 else f"text {doc_id}")
        for doc_id in range(900)
    ]
    texts += [(None, None), (1, ""), (1, "")]
    sharded_df = assign_shards(
        docs_of(texts), F.col("text"), F.octet_length("text"), shards=4
    )
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(sharded_df, str(tmp_path / "shards"))
    shard_files = [
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in range(4)
    ]
    shards = [
        [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
        for files in shard_files
    ]
    assert len(shard_files[0]) > 1 and all(
        [row["slot"] for row in rows] == list(range(len(rows))) for rows in shards
    )
    written_rows = [
        (row["doc_id"], row["text"], row["row"], row["odd.name"])
        for rows in shards
        for row in rows
    ]
    assert to_multiset(written_rows) == to_multiset((*row, "extra", 1) for row in texts)

    write_shards(sharded_df.limit(0), str(tmp_path / "empty"))
    assert not list(tmp_path.glob("empty/shard=*"))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 25), max_size=60), st.integers(1, 40))
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in loads if load + size <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    assert compute_shard_loads(best_fit_decreasing(Counter(sizes), capacity)) == loads
    assert (
        len(compute_shard_loads(pack_into_bins(Counter(sizes), capacity))) <= capacity
    )


def test_packing_scales_to_billions_of_groups_and_thousands_of_bins():
    rng = random.Random(0)
    histogram = {size: rng.randrange(10**7) for size in range(1, 3000)}
    total = sum(size * count for size, count in histogram.items())
    assert (
        len(compute_shard_loads(best_fit_decreasing(histogram, total // 5000 + 3000)))
        == 5000
    )
    hot_load, *other_loads = compute_shard_loads(
        pack_into_bins({**histogram, total // 2: 1}, 16)
    )
    assert (
        hot_load == total // 2
        and len(other_loads) == 15
        and max(other_loads) < 1.005 * min(other_loads)
    )


@pytest.mark.parametrize("limits", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError, match="either"):
        assign_shards(spark.range(1), F.col("id"), F.col("id"), **limits)
