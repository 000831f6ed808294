"""DuckDB reference queries for the shuffle-join enrichments, run against views named after the input tables."""

from evenkeel.jobs.enrichment_sql import BOTH_FEEDS, BULK_SALES_ENRICHMENT

SHUFFLED_SALES_ENRICHMENT = f"""
SELECT s.customer_id, s.transaction_id, s.order_id, s.amount, s.sold_at, s.load_date, s.memo,
       p.c_0, p.c_1, p.c_2, p.c_3, p.c_4, p.segment
FROM {BOTH_FEEDS} s LEFT JOIN customer_profiles p ON s.customer_id = p.customer_id
"""

# The partition count does not affect the result.
SIZED_SHUFFLE_ENRICHMENT = BULK_SALES_ENRICHMENT
ADAPTIVE_SHUFFLE_ENRICHMENT = BULK_SALES_ENRICHMENT
