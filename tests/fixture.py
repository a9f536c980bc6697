"""A seven-sale hand-checkable fixture with its six source tables (made-up rows).

Covers an exact copy, a conflicting copy, a null key, null customer/time/payment, a sale
at an unknown franchise, an unknown customer, a null total and a wrong total.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from crumbline.sources.files import SOURCE_SCHEMAS


def ts(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


SALES = [
    (1, 10, 100, ts(2024, 5, 1, 10), "bun", 2, Decimal("3.00"), Decimal("6.00"), "card", 1111),
    (1, 10, 100, ts(2024, 5, 1, 10), "bun", 2, Decimal("3.00"), Decimal("6.00"), "card", 1111),
    (2, 11, 101, ts(2024, 12, 30, 9), "pie", 1, Decimal("5.00"), Decimal("5.00"), "cash", 2222),
    (2, 11, 101, ts(2024, 12, 30, 9), "pie", 1, Decimal("5.00"), Decimal("5.00"), "cash", 9999),
    (3, None, 102, None, "bun", 3, Decimal("3.00"), Decimal("10.00"), None, 3333),
    (4, 99, 100, ts(2024, 5, 2, 11), "pie", 1, Decimal("5.00"), None, "card", 4444),
    (None, 10, 100, ts(2024, 5, 3, 12), "bun", 1, Decimal("3.00"), Decimal("3.00"), "card", 5555),
]
CUSTOMERS = [(10,) + (None,) * 11, (11,) + (None,) * 11]
SUPPLIERS = [(1, "Mill") + (None,) * 8]
FRANCHISES = [(100, "Corner") + (None,) * 7 + (1,), (101, "Corner") + (None,) * 7 + (2,)]
REVIEWS = [(1, 100, None, "good\nbread"), (2, 100, None, "slow"), (3, 102, None, "lost"),
           (None, 101, None, "no id")]
CHUNKS = [("a", 100, ts(2024, 1, 2), "x", "u1"), ("b", 100, ts(2024, 1, 2), "y", "u1")]

ROWS = {
    "sales_transactions": SALES, "sales_customers": CUSTOMERS, "sales_suppliers": SUPPLIERS,
    "sales_franchises": FRANCHISES, "media_customer_reviews": REVIEWS,
    "media_gold_reviews_chunked": CHUNKS,
}


def write_fixture(spark, folder: str) -> str:
    """Write the six tables as Parquet into ``folder`` and return it."""
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder


def frames(spark):
    return {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in ROWS.items()}
