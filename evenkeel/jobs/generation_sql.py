"""DuckDB reference queries for the deterministic generation jobs, run against views named after the input tables."""

GENERATE_SKEWED_SALES = """
WITH hot AS (SELECT row_number() OVER () - 1 AS i FROM retail_sales),
blocks AS (
    SELECT i, 1 + i % 2000 AS customer_id FROM hot WHERE i < (SELECT count(*) // 10 FROM retail_sales)
    UNION ALL
    SELECT i, 1 FROM hot
)
SELECT (1 + i % 2000000)::INTEGER AS transaction_id, customer_id::INTEGER AS customer_id,
       (1 + i % 2000000)::INTEGER AS order_id, (1 + i % 500000)::FLOAT AS amount
FROM blocks
"""

GENERATE_BULK_SALES = """
SELECT (1 + i % 10000)::INTEGER AS customer_id, (10000001 + i % 10000000)::INTEGER AS transaction_id,
       (20000001 + i % 10000000)::INTEGER AS order_id, (30000001 + i % 10000000)::INTEGER AS amount,
       (40000000 + i % 10000)::INTEGER AS c_0, (40000000 + i % 10000)::INTEGER AS c_1
FROM (SELECT row_number() OVER () - 1 AS i FROM bulk_sales)
"""

GENERATE_UPSERT_INPUTS = """
WITH indexes AS (
    SELECT 'target' AS dataset, row_number() OVER () - 1 AS i FROM sales_ledger
    UNION ALL
    SELECT 'batch', range FROM range(1000)
)
SELECT dataset, (1 + i % 100000)::INTEGER AS customer_id, (1 + i % 2000000)::INTEGER AS transaction_id,
       (1 + i % 2000000)::INTEGER AS order_id, (1 + i % 500000)::FLOAT AS amount
FROM indexes
"""
