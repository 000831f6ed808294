"""DuckDB reference queries for the profiling jobs, run against views named after the input tables."""

from evenkeel.jobs.enrichment_sql import BOTH_FEEDS

CUSTOMER_KEY_COUNTS = """
SELECT customer_id, count(*) FILTER (retail) AS retail_rows, count(*) FILTER (NOT retail) AS key_account_rows,
       count(*) AS total_rows, row_number() OVER (ORDER BY customer_id NULLS FIRST) AS position
FROM (SELECT customer_id, true AS retail FROM retail_sales UNION ALL SELECT customer_id, false FROM key_account_sales)
GROUP BY customer_id
"""

_SKEW_OF_COLUMN = """(
WITH counts AS (SELECT {column} AS id, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1)
SELECT '{table}' AS table_name, '{column}' AS column_name,
       (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table} WHERE {column} IS NULL) AS null_rows,
       count(*) AS distinct_keys, first(id ORDER BY n DESC, id) AS top_key, max(n) AS top_rows,
       quantile_disc(n, 0.5) AS median_rows, max(n) / (SELECT count(*) FROM {table}) AS top_share
FROM counts
)"""

KEY_SKEW_SUMMARY = " UNION ALL ".join(
    _SKEW_OF_COLUMN.format(table=table, column=column)
    for table in ("retail_sales", "key_account_sales", "bulk_sales", "sales_ledger")
    for column in ("customer_id", "transaction_id", "order_id")
)

HOT_KEY_REPORT = f"""
SELECT customer_id, n AS row_count, n / total AS share, ((128 * n + total - 1) // total)::INTEGER AS pieces
FROM (SELECT customer_id, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total FROM {BOTH_FEEDS} GROUP BY 1)
WHERE 128 * n > total
"""

DIMENSION_KEY_AUDIT = """
SELECT customer_id, count(*) AS copies, count(DISTINCT (c_0, c_1)) AS variants,
       (SELECT count(*) FROM bulk_sales s WHERE s.customer_id = c.customer_id) AS sale_rows,
       (SELECT count(*) FROM bulk_sales s WHERE s.customer_id = c.customer_id) * (count(*) - 1) AS extra_rows
FROM bulk_customers c
GROUP BY customer_id
HAVING count(*) > 1
"""

_SIZE_OF_JOIN = """(
SELECT '{left}' AS left_table, '{right}' AS right_table, coalesce(sum(l.n), 0)::BIGINT AS left_rows,
       coalesce(sum(l.n) FILTER (r.n IS NULL), 0)::BIGINT AS unmatched_rows,
       coalesce(sum(l.n * coalesce(r.n, 1)), 0)::BIGINT AS output_rows,
       first(l.customer_id ORDER BY l.n * r.n DESC, l.customer_id) FILTER (r.n IS NOT NULL) AS top_key,
       max(l.n * r.n) AS top_key_rows
FROM (SELECT customer_id, count(*) AS n FROM {left} GROUP BY 1) l
LEFT JOIN (SELECT customer_id, count(*) AS n FROM {right} GROUP BY 1) r ON l.customer_id = r.customer_id
)"""

JOIN_SIZE_FORECAST = " UNION ALL ".join(
    _SIZE_OF_JOIN.format(left=left, right=right)
    for left, right in (
        ("retail_sales", "customer_profiles"),
        ("bulk_sales", "bulk_customers"),
        ("retail_sales", "sales_ledger"),
    )
)

SHUFFLE_PARTITION_PLAN = f"""
WITH weights AS (
    SELECT 'skew' AS workload, false AS small, sum(40 + coalesce(strlen(memo), 0)) AS bytes FROM {BOTH_FEEDS}
    UNION ALL SELECT 'skew', true, sum(28 + coalesce(strlen(segment), 0)) FROM customer_profiles
    UNION ALL SELECT 'bulk', false, 28 * count(*) FROM bulk_sales
    UNION ALL SELECT 'bulk', true, 16 * count(*) FROM bulk_customers
    UNION ALL SELECT 'upsert', false, 28 * count(*) FROM sales_ledger
    UNION ALL SELECT 'upsert', true, 28 * count(*) FROM sales_batch
),
grown AS (
    SELECT workload, growth, (growth * coalesce(sum(bytes), 0))::BIGINT AS total_bytes,
           (growth * coalesce(sum(bytes) FILTER (small), 0))::BIGINT AS small_side_bytes
    FROM (SELECT *, unnest([1, 1000, 100000]) AS growth FROM weights)
    GROUP BY workload, growth
)
SELECT *, small_side_bytes <= 1048576 * CASE workload WHEN 'upsert' THEN 200 ELSE 100 END AS small_side_fits,
       greatest(1, ceil(total_bytes / 1048576 / 128 / 128))::BIGINT AS waves, 128 * waves AS partitions
FROM grown
"""
