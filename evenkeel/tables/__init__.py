"""Versioned Parquet tables, with Spark jobs for upserts, lookups, diffs and maintenance."""
