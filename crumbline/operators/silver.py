"""Silver entities: each raw source cleaned by its entity description."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from crumbline.model import CHUNKS, CUSTOMERS, FRANCHISES, REVIEWS, SUPPLIERS, TRANSACTIONS
from crumbline.operators.cleaning import clean_entity, stamp_ingestion


def silver_transactions(raw: DataFrame, at: _dt.datetime | None = None,
                        lenient_casts: bool = False, drop_card_numbers: bool = False) -> DataFrame:
    """Sales without exact copies or null ids, prices as double, stamped with a load time.

    A bronze input keeps its own ``ingestion_date``; a raw input gets one now (or ``at``).
    Rows sharing an id but differing in any column are all kept. ``drop_card_numbers``
    removes card numbers already here (they never reach the wide table either way).
    """
    out = clean_entity(raw, TRANSACTIONS, lenient_casts)
    if drop_card_numbers:
        out = out.drop("cardNumber")
    if "ingestion_date" not in out.columns:
        out = stamp_ingestion(out, at)
    return out


def silver_customers(raw: DataFrame, lenient_casts: bool = False) -> DataFrame:
    """Customers without exact copies or null ids; postal codes as text (no padding)."""
    return clean_entity(raw, CUSTOMERS, lenient_casts)


def silver_suppliers(raw: DataFrame) -> DataFrame:
    """Suppliers without exact copies or null ids; approval read as boolean; clashing names prefixed."""
    return clean_entity(raw, SUPPLIERS)


def silver_franchises(raw: DataFrame) -> DataFrame:
    """Franchises without exact copies or null ids; clashing names prefixed with franchise_."""
    return clean_entity(raw, FRANCHISES)


def silver_customer_reviews(raw: DataFrame) -> DataFrame:
    """Reviews without null ids (copies kept); id widened; review date renamed."""
    return clean_entity(raw, REVIEWS)


def silver_review_chunks(raw: DataFrame) -> DataFrame:
    """Chunks without null ids (copies kept); franchise id widened; review date renamed."""
    return clean_entity(raw, CHUNKS)


CLEANERS = {
    TRANSACTIONS.source: silver_transactions,
    CUSTOMERS.source: silver_customers,
    SUPPLIERS.source: silver_suppliers,
    FRANCHISES.source: silver_franchises,
    REVIEWS.source: silver_customer_reviews,
    CHUNKS.source: silver_review_chunks,
}


def silver_entities(raw: dict[str, DataFrame], at: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six silver entities, keyed by source name."""
    out = {}
    for name, clean in CLEANERS.items():
        out[name] = clean(raw[name], at) if name == TRANSACTIONS.source else clean(raw[name])
    return out
