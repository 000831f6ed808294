"""DuckDB reference query for the summary job, run against views named after the input tables."""

from evenkeel.jobs.versioning_sql import CHANGE_BATCH_REPLAY

CUSTOMER_SUMMARY_REFRESH = f"""
WITH totals AS (
    SELECT customer_id, count(*) AS row_count, sum(amount::DOUBLE) AS total_amount
    FROM ({CHANGE_BATCH_REPLAY}) GROUP BY customer_id
),
touched AS (
    SELECT customer_id, max(version) AS version
    FROM (SELECT customer_id, dense_rank() OVER (ORDER BY batch_no) AS version FROM sales_changes) GROUP BY customer_id
)
SELECT t.customer_id, p.segment, row_count, total_amount, coalesce(version, 0)::INTEGER AS last_version
FROM totals t
LEFT JOIN customer_profiles p ON t.customer_id = p.customer_id
LEFT JOIN touched v ON t.customer_id IS NOT DISTINCT FROM v.customer_id
"""
