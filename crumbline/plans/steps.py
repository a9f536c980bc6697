"""Single building blocks applied to a source folder, one job each.

These expose the individual steps of the layer jobs (scan, stamp, clean, rename, fill,
join, dedupe, derive) so each can be run and inspected on its own over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.functions.columns import calendar_parts, flatten_newlines
from crumbline.functions.fill import auto_fill_nulls, fill_nulls
from crumbline.model import BRONZE, CHUNKS, ENTITIES, GOLD, SUPPLIERS, TRANSACTIONS
from crumbline.operators import enrich, kpis, quality
from crumbline.operators.cleaning import (
    cast_columns, drop_copies, drop_null_keys, frequent_keys, prefix_columns, rename_columns,
    stamp_ingestion,
)
from crumbline.operators.sales import one_sale_per_id
from crumbline.operators.silver import silver_entities, silver_franchises, silver_suppliers
from crumbline.plans import reporting
from crumbline.session import use_utc
from crumbline.sources.files import read_source, read_sources
from crumbline.sources.lakehouse import Lakehouse


def _txn(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, source_dir, "sales_transactions")


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source read whole: table name, rows and columns."""
    use_utc(spark)
    frames = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                     F.lit(len(df.columns)).alias("columns"))
              for name, df in read_sources(spark, source_dir).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def layer_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales feed in bronze, then read it back from the catalog by layer and name."""
    lake = Lakehouse(spark)
    lake.write(stamp_ingestion(_txn(spark, source_dir)), BRONZE, TRANSACTIONS.source)
    return lake.read(BRONZE, TRANSACTIONS.source)


def overwrite_replace_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store franchise names, then replace the table by names with revenue: the new schema wins."""
    lake = Lakehouse(spark)
    revenue = reporting.revenue_by_franchise_name(spark, source_dir)
    lake.write(revenue.select("franchise_name"), GOLD, "franchise_revenue_reshaped")
    return lake.write(revenue, GOLD, "franchise_revenue_reshaped")


def overwrite_keep_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace average order value only over a stored table of the same schema."""
    return reporting.avg_order_value(spark, source_dir)


def stamp_ingestion_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales feed with its load time."""
    return stamp_ingestion(_txn(spark, source_dir))


def cast_columns_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with prices cast to double (the silver casts)."""
    return cast_columns(_txn(spark, source_dir), TRANSACTIONS.casts)


def rename_columns_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chunks with the review date renamed (absent names are skipped)."""
    chunks = read_source(spark, source_dir, CHUNKS.source)
    return rename_columns(chunks, CHUNKS.renames)


def prefix_columns_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers with clashing names prefixed supplier_."""
    return prefix_columns(read_source(spark, source_dir, SUPPLIERS.source), "supplier_")


def drop_columns_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chunks without the columns the wide table never carries."""
    return read_source(spark, source_dir, CHUNKS.source).drop(*enrich.WIDE_DROPPED)


def drop_sensitive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales without the card number."""
    return _txn(spark, source_dir).drop("cardNumber")


def drop_nulls_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales without rows whose own key is null."""
    return drop_null_keys(_txn(spark, source_dir), [TRANSACTIONS.key])


def fill_nulls_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with null payment methods and products filled from a map."""
    return fill_nulls(_txn(spark, source_dir), {"paymentMethod": "Unknown", "product": "Unknown"})


def auto_fill_nulls_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver franchises with every null replaced by its type's default."""
    return auto_fill_nulls(silver_franchises(read_source(spark, source_dir, "sales_franchises")))


def dedupe_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with exact copies kept once."""
    return drop_copies(_txn(spark, source_dir))


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sales row per transaction id (the same survivor every job keeps)."""
    txn = _txn(spark, source_dir)
    return one_sale_per_id(txn, [c for c in txn.columns if c != "transactionID"])


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sale times of the wide table."""
    return reporting.distinct_sale_times(spark, source_dir)


def count_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales with the number of rows sharing their transaction id."""
    ents = silver_entities(read_sources(spark, source_dir))
    return quality.count_per_key(ents["sales_transactions"], "transactionID")


def duplicate_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales ids still shared by differing rows after exact copies are removed."""
    return quality.conflicting_versions(_txn(spark, source_dir))


def distinct_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct keys (null counted as one value) per source."""
    use_utc(spark)
    raw = read_sources(spark, source_dir)
    frames = [quality.key_profile(raw[e.source], e.source, e.key) for e in ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def join_franchise_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver franchises with their supplier rows."""
    return enrich.join_franchise_supplier(
        silver_franchises(read_source(spark, source_dir, "sales_franchises")),
        silver_suppliers(read_source(spark, source_dir, "sales_suppliers")))


def join_franchise_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver franchises (with suppliers) and their customer reviews, one row per pair."""
    ents = silver_entities(read_sources(spark, source_dir))
    profile = enrich.join_franchise_supplier(ents["sales_franchises"], ents["sales_suppliers"])
    return enrich.join_franchise_reviews(profile, ents["media_customer_reviews"])


def join_transaction_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales with their customer rows."""
    ents = silver_entities(read_sources(spark, source_dir))
    hot = frequent_keys(_txn(spark, source_dir), ["customerID"])
    return enrich.join_transaction_customer(ents["sales_transactions"], ents["sales_customers"], hot["customerID"])


def join_transaction_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with one franchise profile row each (franchise, supplier, one review and chunk)."""
    ents = silver_entities(read_sources(spark, source_dir))
    profile = enrich.franchise_profile(ents["sales_franchises"], ents["sales_suppliers"],
                                       ents["media_customer_reviews"], ents["media_gold_reviews_chunked"])
    hot = frequent_keys(_txn(spark, source_dir), ["franchiseID"])
    return enrich.join_transaction_franchise(ents["sales_transactions"], profile, hot["franchiseID"])


def customers_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer spending sorted biggest first, ties by customer id."""
    view = reporting.kpi_view(spark, source_dir, ["transactionID", "customerID", "total_price"])
    return kpis.customers_by_spend(kpis.customer_spending(view))


def payments_by_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment method usage sorted most used first, ties by method."""
    return kpis.payments_by_usage(reporting.payments_by_method(spark, source_dir))


def flatten_newlines_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer reviews and chunk texts with line feeds turned into spaces."""
    ents = silver_entities(read_sources(spark, source_dir))
    reviews = ents["media_customer_reviews"].select("franchiseID", flatten_newlines("review").alias("text"))
    chunks = ents["media_gold_reviews_chunked"].select("franchiseID",
                                                       flatten_newlines("chunked_text").alias("text"))
    return reviews.unionByName(chunks)


def calendar_parts_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with year, month, day and ISO week of their time (null time as 1900-01-01)."""
    view = reporting.kpi_view(spark, source_dir, ["transactionID", "dateTime"])
    return view.withColumns(calendar_parts("dateTime"))


def silver_entity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each cleaned silver entity (computed, not stored)."""
    ents = silver_entities(read_sources(spark, source_dir))
    frames = [ents[e.source].agg(F.lit(e.silver).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for e in ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out



def join_franchise_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The franchise profile the wide table joins: per store its supplier, one review and one
    chunk. The plain join's reviews x chunks rows per store are never materialised."""
    ents = silver_entities(read_sources(spark, source_dir))
    return enrich.franchise_profile(ents["sales_franchises"], ents["sales_suppliers"],
                                    ents["media_customer_reviews"], ents["media_gold_reviews_chunked"])


def collect_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale, its store's reviews repeated as the plain joins would give them, built from
    per-key counts and one review list per store."""
    ents = silver_entities(read_sources(spark, source_dir))
    return enrich.sale_review_arrays(*[ents[k] for k in (
        "sales_transactions", "sales_customers", "sales_franchises", "sales_suppliers",
        "media_customer_reviews", "media_gold_reviews_chunked")])


# ---------------------------------------------------------------- expected results as DuckDB SQL
# What each job of the same name returns, over views named after the source tables.
SOURCE_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {n} AS columns FROM {t}"
    for t, n in (("sales_transactions", 10), ("sales_customers", 12), ("sales_suppliers", 10),
                 ("sales_franchises", 10), ("media_customer_reviews", 4), ("media_gold_reviews_chunked", 5)))

CAST_COLUMNS_STEP_SQL = """SELECT * REPLACE (unitprice::DOUBLE AS unitprice, totalprice::DOUBLE AS totalprice)
FROM sales_transactions"""

RENAME_COLUMNS_STEP_SQL = """SELECT chunk_id, franchiseID, review_date AS gold_review_date, chunked_text, review_uri
FROM media_gold_reviews_chunked"""

PREFIX_COLUMNS_STEP_SQL = """SELECT supplierID, name AS supplier_name, ingredient, continent AS supplier_continent,
       city AS supplier_city, district AS supplier_district, size AS supplier_size,
       longitude AS supplier_longitude, latitude AS supplier_latitude, approved
FROM sales_suppliers"""

DROP_COLUMNS_STEP_SQL = "SELECT franchiseID, review_date, chunked_text FROM media_gold_reviews_chunked"

DROP_SENSITIVE_SQL = "SELECT * EXCLUDE (cardNumber) FROM sales_transactions"

DROP_NULLS_STEP_SQL = "SELECT * FROM sales_transactions WHERE transactionID IS NOT NULL"

FILL_NULLS_STEP_SQL = """SELECT * REPLACE (coalesce(product, 'Unknown') AS product,
                  coalesce(paymentMethod, 'Unknown') AS paymentMethod)
FROM sales_transactions"""

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM sales_transactions"

DISTINCT_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS row_count,
       count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS distinct_keys FROM {t}"""
    for t, k in (("sales_transactions", "transactionID"), ("sales_customers", "customerID"),
                 ("sales_suppliers", "supplierID"), ("sales_franchises", "franchiseID"),
                 ("media_customer_reviews", "new_id"), ("media_gold_reviews_chunked", "chunk_id")))

_SALES = """sales AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transactionID
  ORDER BY cardNumber NULLS FIRST) AS rn FROM sales_transactions WHERE transactionID IS NOT NULL) WHERE rn = 1)"""

CUSTOMERS_BY_SPEND_SQL = f"""WITH {_SALES}
SELECT coalesce(customerID, 0) AS customerID, round(sum(coalesce(totalprice, 0)), 2)::DOUBLE AS total_spent
FROM sales GROUP BY 1"""

PAYMENTS_BY_USAGE_SQL = f"""WITH {_SALES}
SELECT coalesce(paymentMethod, 'Unknown') AS paymentMethod, count(*)::BIGINT AS usage_count FROM sales GROUP BY 1"""

SILVER_ENTITY_COUNTS_SQL = """SELECT 'sales_transactions' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_transactions WHERE transactionID IS NOT NULL)) AS row_count
UNION ALL SELECT 'df_customers', (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_customers WHERE customerID IS NOT NULL))
UNION ALL SELECT 'df_suppliers', (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_suppliers WHERE supplierID IS NOT NULL))
UNION ALL SELECT 'df_franchises', (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_franchises WHERE franchiseID IS NOT NULL))
UNION ALL SELECT 'df_customer_reviews', (SELECT count(*) FROM media_customer_reviews WHERE new_id IS NOT NULL)
UNION ALL SELECT 'df_gold_reviews', (SELECT count(*) FROM media_gold_reviews_chunked WHERE chunk_id IS NOT NULL)"""
