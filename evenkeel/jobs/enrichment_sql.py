"""DuckDB reference queries for the enrichment jobs, run against views named after the input tables."""

BOTH_FEEDS = (
    "(SELECT * FROM retail_sales UNION ALL BY NAME SELECT * FROM key_account_sales)"
)

SKEWED_SALES_ENRICHMENT = f"""
SELECT s.transaction_id, s.customer_id, s.order_id, s.amount, s.sold_at, s.load_date, s.memo,
       p.customer_id AS matched_customer_id, p.c_0, p.c_1, p.c_2, p.c_3, p.c_4, p.segment
FROM {BOTH_FEEDS} s LEFT JOIN customer_profiles p ON s.customer_id = p.customer_id
"""

BULK_SALES_ENRICHMENT = """
SELECT s.customer_id, s.transaction_id, s.order_id, s.amount, c.c_0, c.c_1
FROM bulk_sales s LEFT JOIN bulk_customers c ON s.customer_id = c.customer_id
"""

JOIN_DRY_RUN_TOTALS = """
SELECT count(*) AS output_rows, count(c.customer_id) AS matched_rows, count(s.order_id) AS order_rows,
       max(s.transaction_id) AS max_transaction_id, sum(s.amount)::BIGINT AS amount_sum,
       sum(c.c_0)::BIGINT AS c_0_sum, sum(c.c_1)::BIGINT AS c_1_sum
FROM bulk_sales s LEFT JOIN bulk_customers c ON s.customer_id = c.customer_id
"""

SEGMENT_REVENUE = f"""
SELECT coalesce(p.segment, 'UNKNOWN') AS segment, count(*) AS sale_rows,
       count(DISTINCT s.customer_id) AS customers, sum(s.amount::DOUBLE) AS total_amount
FROM {BOTH_FEEDS} s LEFT JOIN customer_profiles p ON s.customer_id = p.customer_id
GROUP BY 1
"""

SALES_FEED_CONSOLIDATION = """
SELECT 'retail_sales' AS source, customer_id, transaction_id, order_id, amount::DOUBLE AS amount FROM retail_sales
UNION ALL
SELECT 'key_account_sales', customer_id, transaction_id, order_id, amount::DOUBLE FROM key_account_sales
UNION ALL
SELECT 'bulk_sales', customer_id, transaction_id, order_id, amount::DOUBLE FROM bulk_sales
"""

CUSTOMERS_WITH_SALES = f"""
SELECT p.customer_id, p.segment, s.transaction_id, s.order_id, s.amount
FROM customer_profiles p LEFT JOIN {BOTH_FEEDS} s ON s.customer_id = p.customer_id
"""

TWO_DIMENSION_ENRICHMENT = """
SELECT s.transaction_id, s.customer_id, s.order_id, s.amount, p.segment,
       p.c_0 AS profile_c_0, p.c_1 AS profile_c_1, b.c_0 AS bulk_c_0, b.c_1 AS bulk_c_1
FROM retail_sales s
LEFT JOIN customer_profiles p ON s.customer_id = p.customer_id
LEFT JOIN bulk_customers b ON s.customer_id = b.customer_id
"""

SELECTED_SEGMENT_SALES = f"""
SELECT s.transaction_id, s.customer_id, s.order_id, s.amount, p.c_0, p.c_1, p.c_2, p.c_3, p.c_4
FROM {BOTH_FEEDS} s JOIN customer_profiles p ON s.customer_id = p.customer_id
WHERE p.segment = 'civic'
"""

SALES_LEDGER_RECONCILIATION = """
SELECT s.transaction_id, s.customer_id, s.amount, l.customer_id AS ledger_customer_id, l.amount AS ledger_amount,
       CASE WHEN l.transaction_id IS NULL THEN 'unbooked'
            WHEN s.customer_id IS NOT DISTINCT FROM l.customer_id AND s.amount IS NOT DISTINCT FROM l.amount
            THEN 'equal'
            ELSE 'different' END AS status
FROM retail_sales s LEFT JOIN sales_ledger l ON s.transaction_id = l.transaction_id
"""

ORDER_TOTAL_ENRICHMENT = """
WITH orders_booked AS (
    SELECT order_id, count(*) AS booked_rows, sum(amount::DOUBLE) AS booked_amount FROM sales_ledger GROUP BY 1
)
SELECT s.transaction_id, s.order_id, s.amount, coalesce(o.booked_rows, 0) AS booked_rows, o.booked_amount
FROM retail_sales s LEFT JOIN orders_booked o ON s.order_id = o.order_id
"""

SALES_WITH_CUSTOMER_TOTALS = f"""
SELECT transaction_id, customer_id, amount,
       CASE WHEN customer_id IS NOT NULL THEN count(*) OVER same_customer END AS customer_rows,
       CASE WHEN customer_id IS NOT NULL THEN sum(amount::DOUBLE) OVER same_customer END AS customer_amount
FROM {BOTH_FEEDS}
WINDOW same_customer AS (PARTITION BY customer_id)
"""

ORPHAN_SALES_QUARANTINE = """
SELECT transaction_id, customer_id, order_id, amount, sold_at, load_date, memo,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM retail_sales s
WHERE NOT EXISTS (SELECT 1 FROM customer_profiles p WHERE p.customer_id = s.customer_id)
"""
