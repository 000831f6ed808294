"""Small input tables of edge-case values. All rows, including the malformed memos, are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

HOT_KEY = 2**53 + 1
NAN, INFINITY = float("nan"), float("inf")

# Includes the bigint min and max, and adjacent integers that collide when cast to double.
_CUSTOMERS = [
    -(2**63),
    -7,
    0,
    7,
    12,
    2**53,
    HOT_KEY + 1,
    2**63 - 1,
    *range(100, 160, 3),
]
_AMOUNTS = [None, 0.0, -0.0, 0.1, -19.99, 250.0, 1e-30, 1e6]
# The first timestamp falls in the North American daylight saving time gap.
_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 3, 23, 59, 59, 999999),
    datetime(1969, 12, 31, 23),
    None,
]
_MEMOS = [
    None,
    None,
    "",
    " ",
    "café",
    "café",
    'it\'s "quoted"\n\ttwice',
    "\x00",
    "🧾" * 2000,
]
_SEGMENTS = [None, "", "UNKNOWN", "civic", "civic", "Civic", "civic ", "café", "café"]


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)

    def pick_customer_id() -> int | None:
        return rng.choices([HOT_KEY, None, rng.choice(_CUSTOMERS)], [35, 10, 55])[0]

    def make_sale(customer_id: int | None) -> tuple:
        non_finite = {7: [NAN], 12: [INFINITY], -7: [-INFINITY, NAN]}.get(
            customer_id, []
        )
        amount = (
            None
            if customer_id == 100
            else rng.choice([*_AMOUNTS, *non_finite * 3, float(rng.randrange(500))])
        )
        transaction_id = rng.choice(
            [1, 2**63 - 1, *(rng.randrange(150) for _ in range(10))]
        )
        return (
            customer_id,
            transaction_id,
            rng.choice([None, -(2**63), rng.randrange(60), rng.randrange(60)]),
            amount,
        )

    def make_feed_row(customer_id: int | None) -> tuple:
        _, transaction_id, order_id, amount = make_sale(customer_id)
        load_date = date(2025, 3, 3) + timedelta(days=7 * rng.randrange(8))
        return (
            transaction_id,
            customer_id,
            order_id,
            amount,
            rng.choice(_TIMESTAMPS),
            load_date,
            rng.choice(_MEMOS),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            rows + rows[::5] + rows[:1] * 6, len(rows) + len(rows[::5]) + 6
        )

    retail = [make_feed_row(pick_customer_id()) for _ in range(300)]
    retail += [(*row[:5], row[5] + timedelta(days=7), row[6]) for row in retail[:40]]
    ledger = [make_sale(pick_customer_id()) for _ in range(200)] + [
        (row[1], row[0], row[2], row[3]) for row in retail[:100]
    ]
    new_customer_ids = [-9, 101, 2**62]
    batch = [
        make_sale(customer_id)
        for customer_id in [
            HOT_KEY,
            12,
            12,
            103,
            -(2**63),
            None,
            None,
            *new_customer_ids,
            101,
        ]
    ]
    batch += [
        (7, 5, 1, NAN),
        (7, 5, 1, INFINITY),
        (7, 5, None, 3.0),
        next(row for row in ledger if row[0] == 106),
    ]
    changes = [
        (
            index,
            rng.choice([-1, 2, 5, 9]),
            datetime(2025, 3, rng.randrange(3, 6)),
            *make_sale(customer_id),
        )
        for index, customer_id in enumerate(
            [pick_customer_id() for _ in range(40)] + new_customer_ids * 4
        )
    ]
    attribute_values = [None, NAN, 0.5, -3.0]
    int_values = [None, 0, 2**31 - 1, 2**31 - 1, -(2**31)]
    return {
        "retail_sales": with_duplicates(retail),
        "key_account_sales": with_duplicates(
            [make_feed_row(HOT_KEY) for _ in range(100)]
            + [row for row in retail[:30] if row[1]]
        ),
        "customer_profiles": [
            (
                customer_id,
                *rng.choices(attribute_values, k=5),
                _SEGMENTS[index % len(_SEGMENTS)],
            )
            for index, customer_id in enumerate(
                [*_CUSTOMERS[:-4], 999, 998, 997, 996, 995, 994, HOT_KEY]
            )
        ],
        "bulk_sales": with_duplicates(
            [
                (*make_sale(pick_customer_id())[:3], rng.choice(int_values))
                for _ in range(200)
            ]
        ),
        "bulk_customers": with_duplicates(
            [
                (customer_id, *rng.choices(int_values, k=2))
                for customer_id in [HOT_KEY, 999, 999, *_CUSTOMERS[:12], 7]
            ]
        ),
        "sales_ledger": with_duplicates(ledger),
        "sales_batch": with_duplicates(batch),
        "sales_changes": with_duplicates(changes),
    }
