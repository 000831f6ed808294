"""Tests that every job expressible in SQL returns the same result as its reference query."""

import pytest

from evenkeel.cli import JOBS
from evenkeel.jobs import (
    enrichment_sql,
    generation_sql,
    layout_sql,
    profiling_sql,
    shuffled_sql,
    streams_sql,
    summaries_sql,
    upserts_sql,
    versioning_sql,
)
from evenkeel.plans.tuning import tuned
from tests.support import assert_matches_sql

SQL_MODULES = [
    enrichment_sql,
    generation_sql,
    layout_sql,
    profiling_sql,
    shuffled_sql,
    streams_sql,
    summaries_sql,
    upserts_sql,
    versioning_sql,
]

STATEMENTS = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.isupper() and name.lower() in JOBS
}

JOINING_JOBS = [
    "skewed_sales_enrichment",
    "bulk_sales_enrichment",
    "customers_with_sales",
    "two_dimension_enrichment",
    "sales_with_customer_totals",
    "orphan_sales_quarantine",
    "sales_ledger_upsert",
    "update_only_merge",
    "insert_only_merge",
    "upsert_impact_preview",
    "merge_conflict_check",
    "transaction_backfill_upsert",
    "partial_rewrite_upsert",
    "stream_ledger_upsert",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, any_dir, name):
    assert_matches_sql(JOBS[name](spark, any_dir), STATEMENTS[name], any_dir)


@pytest.mark.parametrize("name", JOINING_JOBS)
def test_job_matches_reference_sql_with_broadcast_disabled(spark, medium_dir, name):
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(JOBS[name](spark, medium_dir), STATEMENTS[name], medium_dir)
