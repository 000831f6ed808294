"""DuckDB reference queries for the streaming jobs' final output, run against views named after the input tables."""

from evenkeel.jobs.enrichment_sql import BOTH_FEEDS
from evenkeel.jobs.upserts_sql import greatest_per_key_sql, upsert_sql

STREAM_SALES_ENRICHMENT = """
SELECT s.transaction_id, s.customer_id, s.order_id, s.amount, s.sold_at, s.load_date, s.memo,
       p.c_0, p.c_1, p.c_2, p.c_3, p.c_4, p.segment
FROM retail_sales s LEFT JOIN customer_profiles p ON s.customer_id = p.customer_id
"""

STREAM_SALES_LANDING = """
SELECT DISTINCT transaction_id, customer_id, order_id, amount, sold_at, memo FROM retail_sales
"""

STREAM_LEDGER_UPSERT = upsert_sql(
    greatest_per_key_sql(
        "sales_changes",
        "customer_id, CASE WHEN customer_id IS NULL THEN change_id END",
        "changed_at",
        "change_id",
    ),
    "customer_id",
)

STREAM_CUSTOMER_COUNTS = f"""
SELECT customer_id, count(*) AS row_count, sum(amount::DOUBLE) AS total_amount, max(sold_at) AS last_sold_at
FROM {BOTH_FEEDS}
GROUP BY customer_id
"""

STREAM_DAILY_HOT_KEYS = """
SELECT sale_day, customer_id, count(*) AS row_count, (sum(count(*)) OVER (PARTITION BY sale_day))::BIGINT AS day_rows
FROM (SELECT sold_at::DATE AS sale_day, customer_id FROM retail_sales WHERE sold_at IS NOT NULL)
GROUP BY sale_day, customer_id
QUALIFY 20 * row_count > day_rows
"""
