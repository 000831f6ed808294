"""DuckDB reference queries for the layout jobs, run against views named after the input tables."""

from evenkeel.jobs.enrichment_sql import BOTH_FEEDS
from evenkeel.jobs.upserts_sql import scaled_rank_sql

DAILY_LOAD_COMPACTION = """
SELECT transaction_id, customer_id, order_id, amount, sold_at, load_date, memo FROM retail_sales
"""

_INTERLEAVED = " + ".join(
    f"(order_cell // {2**bit} % 2 + 2 * (customer_cell // {2**bit} % 2)) * {4**bit}"
    for bit in range(8)
)

TWO_KEY_ZORDER = f"""
SELECT *, ({_INTERLEAVED})::INTEGER AS z_value
FROM (
    SELECT customer_id, transaction_id, order_id, amount,
           {scaled_rank_sql("customer_id", 256)} AS customer_cell, {scaled_rank_sql("order_id", 256)} AS order_cell
    FROM sales_ledger
)
"""

FILE_SKIPPING_REPORT = f"""
WITH placed AS (
    SELECT 'transaction_id' AS layout, {scaled_rank_sql("transaction_id", 100)} AS block_no, customer_id FROM sales_ledger
    UNION ALL
    SELECT 'customer_id', {scaled_rank_sql("customer_id", 100)}, customer_id FROM sales_ledger
),
blocks AS (
    SELECT layout, block_no, count(*) AS row_count,
           min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id
    FROM placed GROUP BY layout, block_no
)
SELECT blocks.*, count(DISTINCT b.customer_id) AS batch_keys, count(b.customer_id) > 0 AS must_read
FROM blocks LEFT JOIN sales_batch b ON b.customer_id BETWEEN min_customer_id AND max_customer_id
GROUP BY ALL
"""

SORTED_SALES_EXPORT = f"""
SELECT row_number() OVER (
           ORDER BY customer_id NULLS FIRST, transaction_id NULLS FIRST, order_id NULLS FIRST, amount NULLS FIRST
       ) AS position,
       customer_id, transaction_id, order_id, amount
FROM {BOTH_FEEDS}
"""
