"""Expected results of the versioning jobs, as DuckDB SQL over views named after the input tables."""

from evenkeel.jobs.upserts_sql import (
    BOTH_VERSIONS,
    SALES_LEDGER_UPSERT,
    greatest_per_key_sql,
    upsert_sql,
)

_KEPT_CHANGES = f"""(
    SELECT *, dense_rank() OVER (ORDER BY batch_no)::INTEGER AS version
    FROM {greatest_per_key_sql("sales_changes", "batch_no, customer_id", "changed_at", "change_id")}
)"""

# Successive upserts keep the latest batch's row per customer. Null keys never match, so every batch inserts its own.
_NET_CHANGES = f"""(
    SELECT * FROM {_KEPT_CHANGES} WHERE {{applied}}
    QUALIFY customer_id IS NULL OR version = max(version) OVER (PARTITION BY customer_id)
)"""

CHANGE_BATCH_REPLAY = upsert_sql(_NET_CHANGES.format(applied="true"), "customer_id")

LEDGER_VERSION_READ = f"""
SELECT (SELECT least(3, count(DISTINCT batch_no)) FROM sales_changes)::INTEGER AS version, *
FROM ({upsert_sql(_NET_CHANGES.format(applied="version <= 3"), "customer_id")})
"""

LEDGER_HISTORY = f"""
WITH matches AS (
    SELECT version, batch_no,
           CASE WHEN c.customer_id IS NULL THEN 0
                WHEN l.n IS NOT NULL THEN l.n
                WHEN version > min(version) OVER (PARTITION BY c.customer_id) THEN 1
                ELSE 0 END AS matched
    FROM {_KEPT_CHANGES} c
    LEFT JOIN (SELECT customer_id, count(*) AS n FROM sales_ledger GROUP BY 1) l ON c.customer_id = l.customer_id
),
versions AS (
    SELECT version, 'MERGE' AS operation, batch_no, count(*) AS source_rows, sum(matched)::BIGINT AS updated_rows,
           count(*) FILTER (matched = 0) AS inserted_rows
    FROM matches GROUP BY version, batch_no
    UNION ALL
    SELECT 0, 'WRITE', NULL, count(*), 0, count(*) FROM sales_ledger
)
SELECT *, (sum(inserted_rows) OVER (ORDER BY version))::BIGINT AS total_rows FROM versions
"""

TABLE_OVERWRITE = """
SELECT DISTINCT transaction_id, customer_id, order_id, amount, sold_at, load_date, memo FROM retail_sales
"""

LEDGER_VERSION_DIFF = f"""
SELECT customer_id, transaction_id, order_id, amount,
       count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after
FROM {BOTH_VERSIONS}
GROUP BY customer_id, transaction_id, order_id, amount
HAVING rows_before != rows_after
"""

LEDGER_SNAPSHOT_COPY = """
SELECT customer_id, transaction_id, order_id, amount FROM sales_ledger
"""

LEDGER_ROLLBACK = """
SELECT 2 AS version, customer_id, transaction_id, order_id, amount FROM sales_ledger
"""

_READER_VIEW = """
SELECT '{stage}' AS stage, {version} AS version, count(*) AS row_count,
       count(*) - count(customer_id) AS null_key_rows, sum(amount::DOUBLE) AS total_amount
FROM ({rows})
"""

INTERRUPTED_UPSERT_RESTART = " UNION ALL ".join(
    [
        _READER_VIEW.format(
            stage="stopped", version=0, rows="SELECT * FROM sales_ledger"
        ),
        _READER_VIEW.format(stage="restarted", version=1, rows=SALES_LEDGER_UPSERT),
        _READER_VIEW.format(stage="repeated", version=1, rows=SALES_LEDGER_UPSERT),
    ]
)

LEDGER_DESCRIPTION = """
SELECT * FROM (
    VALUES ('column', 'customer_id', 1, 'bigint'),
           ('column', 'transaction_id', 2, 'bigint'),
           ('column', 'order_id', 3, 'bigint'),
           ('column', 'amount', 4, 'float'),
           ('property', 'target_file_size', NULL, '67108864')
) AS fixed(section, name, position, value)
UNION ALL SELECT 'statistic', 'row_count', NULL, count(*)::VARCHAR FROM sales_ledger
UNION ALL SELECT 'statistic', 'null_customer_rows', NULL, (count(*) - count(customer_id))::VARCHAR FROM sales_ledger
UNION ALL SELECT 'statistic', 'min_customer_id', NULL, min(customer_id)::VARCHAR FROM sales_ledger
UNION ALL SELECT 'statistic', 'max_customer_id', NULL, max(customer_id)::VARCHAR FROM sales_ledger
"""
