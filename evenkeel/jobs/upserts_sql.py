"""DuckDB reference queries for the upsert jobs, run against views named after the input tables."""

_COLUMNS = ("customer_id", "transaction_id", "order_id", "amount")


def greatest_per_key_sql(source: str, keys: str, *order_columns: str) -> str:
    """Build a subquery that selects the top row per key, sorted by ``order_columns`` descending."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order_columns)
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def upsert_sql(batch: str, *keys: str) -> str:
    """Build a query that returns the ledger after upserting a conflict-free batch."""
    join_condition = " AND ".join(f"l.{key} = b.{key}" for key in keys)
    select_list = ", ".join(
        f"CASE WHEN b.{keys[0]} IS NULL THEN l.{name} ELSE b.{name} END AS {name}"
        for name in _COLUMNS
    )
    return f"""
    SELECT {select_list} FROM sales_ledger l LEFT JOIN {batch} b ON {join_condition}
    UNION ALL
    SELECT {", ".join(_COLUMNS)} FROM {batch} b WHERE NOT EXISTS (SELECT 1 FROM sales_ledger l WHERE {join_condition})
    """


def scaled_rank_sql(column: str, num_buckets: int) -> str:
    """Build a window expression for the fraction of rows with a smaller value, scaled to ``num_buckets``; 0 if null."""
    zero_based_rank = f"(rank() OVER (ORDER BY {column} NULLS LAST) - 1)"
    return f"(CASE WHEN {column} IS NULL THEN 0 ELSE {num_buckets} * {zero_based_rank} // count({column}) OVER () END)::INTEGER"


_KEPT = greatest_per_key_sql(
    "sales_batch", "customer_id", "transaction_id", "order_id", "amount"
)

SALES_LEDGER_UPSERT = upsert_sql(_KEPT, "customer_id")

# Clustering does not affect the result.
CLUSTERED_LEDGER_UPSERT = SALES_LEDGER_UPSERT

COMPOSITE_KEY_UPSERT = upsert_sql(
    greatest_per_key_sql(
        "sales_changes", "customer_id, transaction_id", "changed_at", "change_id"
    ),
    "customer_id",
    "transaction_id",
)

TRANSACTION_BACKFILL_UPSERT = upsert_sql(
    greatest_per_key_sql(
        "retail_sales",
        "transaction_id",
        "load_date",
        "customer_id",
        "order_id",
        "amount",
    ),
    "transaction_id",
)

BATCH_DEDUP = f"""
SELECT customer_id, transaction_id, order_id, amount,
       (SELECT count(*) FROM sales_batch s WHERE s.customer_id IS NOT DISTINCT FROM b.customer_id) AS copies
FROM {_KEPT} b
"""

BATCH_KEY_LIST = """
SELECT count(*) AS key_count, min(customer_id) AS min_key, max(customer_id) AS max_key,
       string_agg('''' || customer_id || '''', ',' ORDER BY customer_id) AS key_list,
       (SELECT count(*) FROM sales_batch WHERE customer_id IS NULL) AS null_key_rows
FROM (SELECT DISTINCT customer_id FROM sales_batch WHERE customer_id IS NOT NULL)
"""

BATCH_KEY_LOOKUP = """
SELECT customer_id, transaction_id, order_id, amount
FROM sales_ledger
WHERE customer_id IN (SELECT customer_id FROM sales_batch)
"""

UPSERT_IMPACT_PREVIEW = f"""
SELECT b.customer_id, CASE WHEN count(l.customer_id) > 0 THEN 'update' ELSE 'insert' END AS action,
       count(l.customer_id) AS matched_rows,
       count(l.customer_id) FILTER (
           l.transaction_id IS DISTINCT FROM b.transaction_id OR l.order_id IS DISTINCT FROM b.order_id
           OR l.amount IS DISTINCT FROM b.amount
       ) AS changed_rows
FROM {_KEPT} b LEFT JOIN sales_ledger l ON l.customer_id = b.customer_id
GROUP BY b.customer_id
"""

UPDATE_ONLY_MERGE = f"""
SELECT b.customer_id, b.transaction_id, b.order_id, b.amount, true AS updated
FROM sales_ledger l JOIN {_KEPT} b ON l.customer_id = b.customer_id
UNION ALL
SELECT customer_id, transaction_id, order_id, amount, false
FROM sales_ledger l WHERE NOT EXISTS (SELECT 1 FROM sales_batch b WHERE l.customer_id = b.customer_id)
"""

INSERT_ONLY_MERGE = f"""
SELECT customer_id, transaction_id, order_id, amount
FROM {_KEPT} b WHERE NOT EXISTS (SELECT 1 FROM sales_ledger l WHERE l.customer_id = b.customer_id)
"""

MERGE_CONFLICT_CHECK = """
SELECT customer_id, batch_rows, ledger_rows
FROM (SELECT customer_id, count(*) AS batch_rows FROM sales_batch GROUP BY 1)
JOIN (SELECT customer_id, count(*) AS ledger_rows FROM sales_ledger GROUP BY 1) USING (customer_id)
WHERE batch_rows > 1
"""

PARTIAL_REWRITE_UPSERT = f"""
WITH ranged AS (SELECT customer_id, {scaled_rank_sql("customer_id", 100)} AS range_no FROM sales_ledger),
afterwards AS (
    SELECT range_no, false AS inserted,
           EXISTS (SELECT 1 FROM sales_batch b WHERE b.customer_id = r.customer_id) AS updated
    FROM ranged r
    UNION ALL
    SELECT (SELECT coalesce(max(range_no), 0) FROM ranged r WHERE r.customer_id < b.customer_id), true, false
    FROM ({INSERT_ONLY_MERGE}) b
)
SELECT range_no, count(*) FILTER (NOT inserted) AS rows_before, count(*) FILTER (updated) AS updated_rows,
       count(*) FILTER (inserted) AS inserted_rows, count(*) AS rows_after, bool_or(updated OR inserted) AS rewritten
FROM afterwards
GROUP BY range_no
"""

BOTH_VERSIONS = f"""(
    SELECT customer_id, transaction_id, order_id, amount, false AS later FROM sales_ledger
    UNION ALL
    SELECT *, true FROM ({SALES_LEDGER_UPSERT})
)"""

UPSERTED_SEGMENT_REVENUE = f"""
SELECT coalesce(p.segment, 'UNKNOWN') AS segment,
       count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after,
       sum(amount::DOUBLE) FILTER (NOT later) AS amount_before, sum(amount::DOUBLE) FILTER (later) AS amount_after
FROM {BOTH_VERSIONS} v LEFT JOIN customer_profiles p ON v.customer_id = p.customer_id
GROUP BY 1
"""
