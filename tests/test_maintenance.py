"""Tests that compaction and clustering preserve rows, meet the target file size, and skip healthy files."""

from itertools import pairwise

import pytest

from evenkeel.jobs.layout import (
    clustered_file_report,
    daily_load_compaction,
    recluster_after_upserts,
    two_key_zorder,
)
from evenkeel.jobs.upserts import partial_rewrite_upsert
from evenkeel.jobs.versioning_sql import CHANGE_BATCH_REPLAY
from evenkeel.operators.layout import FilePlan, Layout, apply_layout
from evenkeel.plans.sizes import measure_size
from evenkeel.tables.inspection import file_report
from evenkeel.tables.maintenance import (
    FileSizeError,
    cluster,
    compact,
    compact_until_stable,
)
from evenkeel.tables.recluster import file_health, recluster
from evenkeel.tables.sizing import plan_files
from evenkeel.tables.table import Table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    query,
    collect_rows,
    rows_per_task,
)

TARGET = 50_000
BY_KEY = Layout(cluster_by=["k"], target_file_size=TARGET)


def make_random_rows(spark, start, end, step=1, partitions=4, key="id"):
    """Generate rows that take about 12 bytes each on disk."""
    return spark.range(start, end, step, partitions).selectExpr(
        f"{key} AS k", "xxhash64(id) AS v"
    )


def file_names(table, version=None):
    return {file for file, _ in table.file_sizes(version).collect()}


def assert_well_clustered(report, key, target_size):
    files = report.orderBy("file_no").collect()
    assert [file["file_no"] for file in files] == list(range(len(files)))
    assert all(file["file_bytes"] <= 2 * target_size for file in files)
    assert (
        len(files) < 2
        or sum(file["file_bytes"] for file in files) / len(files) >= target_size / 4
    )
    files_with_keys = [file for file in files if file[f"min_{key}"] is not None]
    for current_file, next_file in pairwise(files_with_keys):
        assert (
            current_file[f"max_{key}"] <= next_file[f"min_{key}"]
            and not next_file["null_key_rows"]
        )


def test_compaction_combines_small_files_and_skips_healthy_files(spark, table):
    table.create(
        make_random_rows(spark, 0, 4000, partitions=1), Layout(target_file_size=TARGET)
    )
    healthy_files = file_names(table)
    table.append(make_random_rows(spark, 4000, 16_000, partitions=40))
    compacted = compact(table)
    assert compacted.file_count <= 6
    assert healthy_files < file_names(table)
    assert to_multiset(table.read()) == to_multiset(make_random_rows(spark, 0, 16_000))
    assert compact(table) == compacted


@pytest.mark.parametrize(
    "layout",
    [
        Layout(),
        Layout(cluster_by=["k"]),
        Layout(cluster_by=["k", "v"], z_order=True),
        Layout(split_by="k"),
    ],
    ids=["no layout", "sorted", "z-order", "split"],
)
def test_compaction_applies_new_target_file_size(spark, table, layout):
    df = make_random_rows(spark, 0, 60_000, partitions=1, key="id % 2")
    table.create(df, layout)
    for target_size in (20_000, 250_000):
        table.set_target_file_size(target_size)
        compact_until_stable(table)
        sizes = [size for _, size in table.file_sizes().collect()]
        assert max(sizes) <= 2 * target_size
        assert sum(sizes) / len(sizes) >= target_size / 2
    assert to_multiset(table.read()) == to_multiset(df)


@pytest.mark.parametrize(
    "hot_value", ["xxhash64(id)", "0"], ids=["distinct rows", "identical rows"]
)
def test_clustering_splits_hot_key_across_files(spark, table, hot_value):
    df = spark.range(0, 90_000, 1, 30).selectExpr(
        "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN id WHEN 2 THEN id ELSE 40000 END AS k",
        f"if(id % 9 < 3, xxhash64(id), {hot_value}) AS v",
    )
    table.create(df, Layout(target_file_size=TARGET))
    cluster(table, "k")
    assert_well_clustered(file_report(table, "k"), "k", TARGET)
    assert table.files().filter("min_k = 40000 AND max_k = 40000").count() >= 3
    assert to_multiset(table.read()) == to_multiset(df)


@pytest.mark.parametrize("split_by", [None, "v"])
def test_tasks_write_multiple_files_when_file_count_exceeds_task_limit(
    spark, table, monkeypatch, split_by
):
    monkeypatch.setattr("evenkeel.operators.layout.MOST_WRITING_TASKS", 3)
    df = spark.range(60_000).selectExpr("xxhash64(id) AS k", "0L AS v")
    table.create(
        df, Layout(cluster_by=["k"], split_by=split_by, target_file_size=20_000)
    )
    assert len({name.split("-")[1] for name in file_names(table)}) == 3
    assert table.files().filter("file_bytes BETWEEN 16000 AND 24000").count() >= 21
    assert to_multiset(table.read()) == to_multiset(df)


def test_target_size_determines_file_count_for_highly_compressible_rows(
    spark, table, tmp_path
):
    constant_columns = (
        "1L AS customer_id",
        "2L AS transaction_id",
        "3L AS order_id",
        "4F AS amount",
    )
    spark.range(300_000).selectExpr(*constant_columns).write.parquet(
        str(tmp_path / "sales_ledger.parquet")
    )
    report = clustered_file_report(spark, tmp_path, target_file_size=TARGET)
    assert collect_rows(report.select("row_count")) == [(300_000,)]
    df = spark.range(50_000_000).selectExpr(*constant_columns)
    assert (
        plan_files(
            df, table.declare(df.schema, Layout(["customer_id"])), measure_size(df)
        ).files
        == 1
    )


@pytest.mark.parametrize("job", [clustered_file_report, two_key_zorder])
def test_compressible_rows_meet_target_size_without_rewrite(spark, tmp_path, job):
    columns = (
        "id % 5 AS customer_id",
        "xxhash64(id) & 255 AS transaction_id",
        "id % 3 AS order_id",
        "1F AS amount",
    )
    spark.range(0, 600_000, 1, 1).selectExpr(*columns).write.parquet(
        str(tmp_path / "sales_ledger.parquet")
    )
    job(spark, tmp_path, tmp_path / "out", target_file_size=TARGET)
    ledger = Table(spark, tmp_path / "out" / "ledger")
    sizes = [size for _, size in ledger.file_sizes().collect()]
    assert ledger.version().number == 0
    assert len(sizes) > 10 and TARGET / 2 <= min(sizes) <= max(sizes) <= 2 * TARGET


def test_files_meet_target_size_when_values_repeat_only_within_key(spark, table):
    table.create(
        spark.range(600_000).selectExpr("id % 20000 AS k", "xxhash64(id % 20000) AS v"),
        BY_KEY,
    )
    assert (
        file_health(table)
        .filter(f"file_bytes NOT BETWEEN {TARGET / 2} AND {2 * TARGET}")
        .isEmpty()
    )


def test_compaction_raises_when_file_sizes_remain_out_of_range(spark, table):
    table.create(
        make_random_rows(spark, 0, 60_000, partitions=1),
        Layout(target_file_size=TARGET),
    )
    with pytest.raises(FileSizeError, match="1 files"):
        compact_until_stable(table, corrections=0)
    assert compact_until_stable(table, corrections=1).number == 1


def test_default_file_size_is_independent_of_table_size(spark, table):
    assert (
        table.create(
            make_random_rows(spark, 0, 200_000), Layout(cluster_by=["k"])
        ).file_count
        == 1
    )
    assert table.version().file_size == 64 * 2**20


def test_split_by_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many to split by"):
        apply_layout(spark.range(40_000), Layout(split_by="id"), FilePlan(40_000, 1000))


def test_recluster_rewrites_only_files_that_receive_appended_rows(spark, table, frame):
    table.create(make_random_rows(spark, 0, 120_000, step=2), BY_KEY)
    healthy_files = file_names(table, compact_until_stable(table))
    table.append(
        frame([(None, 0), (-5, 0), (60_001, 0), (999_999, 0)], "k bigint, v bigint")
    )
    before = table.version()
    reclustered = recluster(table)
    assert len(healthy_files - file_names(table)) == 3
    assert file_health(table).filter("small OR oversized OR overlapping").isEmpty()
    assert_well_clustered(file_report(table, "k"), "k", TARGET)
    assert to_multiset(table.read()) == to_multiset(table.read(before))
    assert recluster(table) == reclustered


def test_reclustering_full_file_with_extreme_keys_rewrites_only_boundary_files(
    spark, table
):
    table.create(make_random_rows(spark, 0, 60_000), BY_KEY)
    healthy_files = file_names(table, compact_until_stable(table))
    before = table.append(
        make_random_rows(spark, 100_000, 104_000, key="nullif(id, 100000)")
    )
    assert file_health(table).filter("overlapping").count() == 1
    recluster(table)
    assert len(healthy_files - file_names(table)) == 2
    assert_well_clustered(file_report(table, "k"), "k", TARGET)
    assert to_multiset(table.read()) == to_multiset(table.read(before))


def test_recluster_sorts_overlapping_files_together(spark, table):
    table.create(make_random_rows(spark, 0, 200_000, step=2), BY_KEY)
    healthy_files = file_names(table, compact_until_stable(table))
    table.append(make_random_rows(spark, 20_001, 36_001, step=2))
    before = table.append(make_random_rows(spark, 150_001, 166_001, step=2))
    assert file_health(table).filter("overlapping").count() >= 4
    recluster(table)
    # Each append overlaps three of the 25 files, whose rows are then merged with the preceding file.
    assert len(healthy_files) == 25 and len(healthy_files - file_names(table)) <= 8
    assert_well_clustered(file_report(table, "k"), "k", TARGET)
    assert to_multiset(table.read()) == to_multiset(table.read(before))


def test_file_report_shows_overlapping_key_ranges_before_clustering(spark, table):
    table.create(make_random_rows(spark, 0, 4000, key="nullif(id % 100, 0)"))
    assert collect_rows(file_report(table, "k").drop("file_bytes")) == [
        (file_no, 1000, 10, 1, 99) for file_no in range(4)
    ]


def test_split_by_spreads_hot_key_across_dedicated_partitions(spark):
    df = spark.range(0, 10_000, 1, 4).selectExpr(
        "CASE WHEN id < 8000 THEN 0 WHEN id < 9000 THEN 1 END AS day", "id"
    )
    split_df = apply_layout(df, Layout(split_by="day"), FilePlan(10_000, 1000))
    assert (
        len(rows_per_task(split_df))
        == split_df.selectExpr("spark_partition_id()", "day").distinct().count()
        == 10
    )
    assert max(rows_per_task(split_df)) < 1200


@pytest.mark.parametrize("target", [64 * 2**20, 4000])
def test_file_report_statistics_match_ledger(spark, any_dir, target):
    report = clustered_file_report(spark, any_dir, target_file_size=target)
    assert_well_clustered(report, "customer_id", target)
    keys = query("SELECT customer_id FROM sales_ledger", any_dir)[
        "customer_id"
    ].to_pylist()
    files = collect_rows(
        report.select(
            "row_count", "null_key_rows", "min_customer_id", "max_customer_id"
        )
    )
    assert sum(file[0] for file in files) == len(keys)
    assert sum(file[1] for file in files) == keys.count(None)
    assert {bound for file in files for bound in file[2:]} <= {*keys, None}


def test_z_ordered_files_have_non_overlapping_z_value_ranges(
    spark, medium_dir, tmp_path
):
    two_key_zorder(spark, medium_dir, tmp_path, target_file_size=30_000)
    ledger = Table(spark, tmp_path / "ledger")
    assert ledger.version().file_count > 8
    assert_well_clustered(file_report(ledger, "z_value"), "z_value", 30_000)


def test_daily_load_files_are_compacted_into_one(spark, odd_dir, tmp_path):
    daily_load_compaction(spark, odd_dir, tmp_path)
    num_days = query("SELECT DISTINCT load_date FROM retail_sales", odd_dir).num_rows
    file_dates_df = (
        Table(spark, tmp_path / "sales").scan(0).select("_path", "load_date").distinct()
    )
    assert (
        file_dates_df.count()
        == file_dates_df.select("_path").distinct().count()
        == num_days
    )
    report = Table(spark, tmp_path / "reports" / "files").read()
    assert to_multiset(report.select("stage", "files")) == to_multiset(
        [("before", num_days), ("after", 1)]
    )


def test_upsert_does_not_rewrite_files_in_unchanged_ranges(spark, small_dir, tmp_path):
    report = partial_rewrite_upsert(spark, small_dir, tmp_path, ranges=20)
    unchanged = [
        range_no
        for (range_no,) in report.filter("updated_rows + inserted_rows = 0")
        .select("range_no")
        .collect()
    ]
    ledger = Table(spark, tmp_path / "ledger")
    before, after = (
        ledger.scan(version).select("range_no", "_path").distinct().collect()
        for version in (0, 1)
    )
    assert len(unchanged) > 10
    assert {file for file in before if file[0] in unchanged} == {
        file for file in after if file[0] in unchanged
    }
    assert len({path for _, path in after}) == len(after)


def test_recluster_after_upserts_rewrites_only_affected_files(
    spark, data_dir, tmp_path
):
    report = recluster_after_upserts(
        spark, data_dir / "sf0.1", tmp_path, target_file_size=300_000
    )
    rows_by_action = dict(report.groupBy("action").sum("row_count").collect())
    assert (
        rows_by_action["replaced"] == rows_by_action["written"]
        and rows_by_action["kept"] > 0
    )
    assert report.filter("(action = 'replaced') != (reason IS NOT NULL)").isEmpty()
    ledger = Table(spark, tmp_path / "ledger")
    assert_well_clustered(
        file_report(ledger, "customer_id"), "customer_id", ledger.version().file_size
    )
    assert_matches_sql(ledger.read(), CHANGE_BATCH_REPLAY, data_dir / "sf0.1")


def test_empty_ledger_needs_no_reclustering(spark, empty_dir):
    assert recluster_after_upserts(spark, empty_dir).isEmpty()
