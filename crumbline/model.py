"""Entity descriptions shared by every read, clean and write.

Table-specific facts (own key, casts, renames, whether exact copies are removed, the
silver table name) are data, so the cleaning operators work on any table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
QUALITY_LAYER = "quality"   # quality reports and quarantined rows
LAYERS = (BRONZE, SILVER, GOLD)

# Columns renamed with a supplier_ or franchise_ prefix so the joins do not clash.
CLASHING_COLUMNS = ("name", "size", "city", "latitude", "longitude", "country", "district", "continent")


@dataclass(frozen=True)
class Entity:
    source: str                      # raw source table name (also its bronze name)
    key: str                         # the table's own key
    silver: str                      # silver table name
    drop_copies: bool                # remove rows equal in every column
    casts: dict[str, str] = field(default_factory=dict)
    renames: dict[str, str] = field(default_factory=dict)
    prefix: str | None = None        # prefix for CLASHING_COLUMNS
    keep_ingestion_date: bool = False


TRANSACTIONS = Entity(
    source="sales_transactions", key="transactionID", silver="sales_transactions",
    drop_copies=True, casts={"unitprice": "double", "totalprice": "double"},
    keep_ingestion_date=True)
CUSTOMERS = Entity(
    source="sales_customers", key="customerID", silver="df_customers",
    drop_copies=True, casts={"postal_zip_code": "string"})
SUPPLIERS = Entity(
    source="sales_suppliers", key="supplierID", silver="df_suppliers",
    drop_copies=True, prefix="supplier_")
FRANCHISES = Entity(
    source="sales_franchises", key="franchiseID", silver="df_franchises",
    drop_copies=True, prefix="franchise_")
REVIEWS = Entity(
    source="media_customer_reviews", key="new_id", silver="df_customer_reviews",
    drop_copies=False, casts={"new_id": "bigint"},
    renames={"review_date": "customer_review_date"})
CHUNKS = Entity(
    source="media_gold_reviews_chunked", key="chunk_id", silver="df_gold_reviews",
    drop_copies=False, casts={"franchiseID": "bigint"},
    renames={"review_date": "gold_review_date"})

ENTITIES = (TRANSACTIONS, CUSTOMERS, SUPPLIERS, FRANCHISES, REVIEWS, CHUNKS)
BY_SOURCE = {e.source: e for e in ENTITIES}

WIDE_TABLE = "df_final"
KPI_SUMS = "kpi_sums"       # gold: orders, units and cents per block, from which the KPIs are added up

# Partition column of tables that grow with the sales: the block of transaction ids a row belongs to.
BLOCK = "sale_block"

# Source columns of the sales feed, in order; a sale's identity for copy detection.
SALE_COLUMNS = ("transactionID", "customerID", "franchiseID", "dateTime", "product", "quantity",
                "unitprice", "totalprice", "paymentMethod", "cardNumber")
