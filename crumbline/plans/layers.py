"""The three layer jobs and the full refresh.

* bronze: each source copied unchanged with a load time, then rows and distinct keys reported;
* silver: six cleaned entities, the wide per-sale table built from the stored entities, the
  quality reports (stored under the ``quality`` layer, never stopping the run);
* gold: sums from one scan of the stored wide table, and the nine KPIs added up from them.

Sales and the wide table are stored in blocks of consecutive transaction ids, so that a later
delivery (``plans.upkeep``) renews only the blocks it touches.

Each table is written through ``Lakehouse``: a new version folder, then the catalog swap, so
a failed or interrupted run keeps the previous tables and a rerun replaces them. Reading the
stored tables back between layers cuts the lineage, so a lost executor recomputes one
layer's work, not the whole chain.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.model import BLOCK, BRONZE, ENTITIES, GOLD, KPI_SUMS, QUALITY_LAYER, SILVER, TRANSACTIONS, WIDE_TABLE
from crumbline.operators import quality
from crumbline.operators.enrich import wide_sales_table
from crumbline.operators.kpis import GOLD_TABLES, gold_kpis, kpi_sums
from crumbline.operators.cleaning import frequent_keys, stamp_ingestion
from crumbline.operators.silver import CLEANERS
from crumbline.session import use_utc
from crumbline.sources.files import read_source, read_sources
from crumbline.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

QUALITY = QUALITY_LAYER
_TABLE_REPORT = "layer string, table_name string, row_count bigint"


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, _TABLE_REPORT)


def _row_count(df: DataFrame) -> int:
    return df.count()


# ---------------------------------------------------------------- bronze
def run_bronze(lake: Lakehouse, sources: dict[str, DataFrame],
               at: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """Store each source as ``bronze.<source>`` with an ``ingestion_date`` taken at load."""
    stored = {}
    for entity in ENTITIES:
        stamp = at or _dt.datetime.now(_dt.timezone.utc)
        stored[entity.source] = lake.write(stamp_ingestion(sources[entity.source], stamp),
                                           BRONZE, entity.source)
    return stored


def bronze_key_report(stored: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct keys (null counted as one value) of each bronze table."""
    frames = [quality.key_profile(stored[e.source], e.source, e.key) for e in ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the six sources into bronze and report rows and distinct keys per source."""
    use_utc(spark)
    stored = run_bronze(Lakehouse(spark), read_sources(spark, source_dir))
    return bronze_key_report(stored)


# ---------------------------------------------------------------- silver
IDS_PER_BLOCK = 5_000_000


def with_block(sales: DataFrame, ids_per_block: int) -> DataFrame:
    """Add the block of each sale, named ``<ids per block>_<number>``: the name tells later runs the block size."""
    number = F.floor(F.col("transactionID") / ids_per_block)
    return sales.withColumn(BLOCK, F.format_string("%d_%d", F.lit(ids_per_block), number))


def gathered(sales: DataFrame, blocks: int) -> DataFrame:
    """Bring the rows of each block together, so that every block gets few and large files.

    For short rows; ``wide_sales_table`` does the same before it attaches the reviews.
    """
    return sales.hint("rebalance", BLOCK) if blocks > 1 else sales


def silver_quality_reports(entities: dict[str, DataFrame], raw: dict[str, DataFrame],
                           wide: DataFrame, hot: dict[str, list]) -> dict[str, DataFrame]:
    """The quality reports of the silver job, by name; ``hot`` holds the frequent keys of the sales."""
    keys = {e.source: e.key for e in ENTITIES}
    return {
        "conflicting_transaction_versions": quality.conflicting_versions(raw["sales_transactions"]),
        "null_key_rows": quality.null_key_rows(raw, keys),
        "join_fanout": quality.join_fanout(
            entities["sales_transactions"], entities["sales_customers"], entities["sales_franchises"],
            entities["sales_suppliers"], entities["media_customer_reviews"],
            entities["media_gold_reviews_chunked"], hot),
        "price_mismatch_count": quality.price_mismatches(wide),
        "unknown_supplier_count": quality.unknown_suppliers(wide),
        "null_profile": quality.null_profile(raw),
        "wide_null_profile": quality.null_counts_wide(wide),
    }


def run_silver(lake: Lakehouse, raw: dict[str, DataFrame], write_reports: bool = True,
               at: _dt.datetime | None = None, ids_per_block: int = IDS_PER_BLOCK) -> dict[str, DataFrame]:
    """Clean and store the six entities, then build and store the wide table from them."""
    first, last = raw[TRANSACTIONS.source].agg(F.min("transactionID"), F.max("transactionID")).first()
    blocks = 1 + (last or 0) // ids_per_block - (first or 0) // ids_per_block
    stored = {}
    for entity in ENTITIES:
        clean = CLEANERS[entity.source]
        if entity is TRANSACTIONS:
            df = gathered(with_block(clean(raw[entity.source], at), ids_per_block), blocks)
        else:
            df = clean(raw[entity.source])
        stored[entity.source] = lake.write(df, SILVER, entity.silver).drop(BLOCK)
    hot = frequent_keys(stored[TRANSACTIONS.source], ["customerID", "franchiseID"])
    wide = wide_sales_table(stored, hot=hot, ids_per_block=ids_per_block if blocks > 1 else None)
    wide = lake.write(with_block(wide, ids_per_block), SILVER, WIDE_TABLE).drop(BLOCK)
    result = {entity.silver: stored[entity.source] for entity in ENTITIES}
    result[WIDE_TABLE] = wide
    reports = silver_quality_reports(stored, raw, wide, hot) if write_reports else {}
    for name, report in reports.items():
        try:
            lake.write(report, QUALITY, name)
        except Exception as exc:  # reports never stop the load
            log.warning("quality report %s failed: %s", name, exc)
    return result


def silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the six sources into silver, build the wide table; rows per silver table."""
    use_utc(spark)
    tables = run_silver(Lakehouse(spark), read_sources(spark, source_dir))
    return _report(spark, [(SILVER, name, _row_count(df)) for name, df in tables.items()]).drop("layer")


# ---------------------------------------------------------------- gold
def run_gold(lake: Lakehouse) -> dict[str, DataFrame]:
    """Add up the stored wide table once and store the sums, then the nine KPIs from them."""
    wide = lake.read(SILVER, WIDE_TABLE)
    return store_kpis(lake, lake.write(kpi_sums(wide, BLOCK), GOLD, KPI_SUMS))


def store_kpis(lake: Lakehouse, sums: DataFrame) -> dict[str, DataFrame]:
    """Store the nine KPIs from their sums; average order value keeps its schema."""
    return {name: lake.write(df, GOLD, name, keep_schema=(name == "avg_order_value"))
            for name, df in gold_kpis(sums).items()}


def gold_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the wide table, then the nine gold tables from it; rows per gold table."""
    use_utc(spark)
    lake = Lakehouse(spark)
    run_silver(lake, read_sources(spark, source_dir), write_reports=False)
    tables = run_gold(lake)
    return _report(spark, [(GOLD, name, _row_count(df)) for name, df in tables.items()]).drop("layer")


# ---------------------------------------------------------------- all layers
REFRESHED_TABLES = ([(BRONZE, e.source) for e in ENTITIES]
                    + [(SILVER, name) for name in (*(e.silver for e in ENTITIES), WIDE_TABLE)]
                    + [(GOLD, name) for name in GOLD_TABLES])


def refresh(lake: Lakehouse, sources: dict[str, DataFrame], write_reports: bool = True,
            ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Bronze, then silver from the bronze tables, then gold from the stored wide table.

    Returns one row per table written (22): layer, table_name, row_count.
    """
    use_utc(lake.spark)
    bronze = run_bronze(lake, sources)
    run_silver(lake, bronze, write_reports, ids_per_block=ids_per_block)
    run_gold(lake)
    return _report(lake.spark, [(layer, name, _row_count(lake.read(layer, name)))
                                for layer, name in REFRESHED_TABLES])


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """All three layers from the sources, under the session's layer names: rows per table written."""
    return refresh(Lakehouse(spark), read_sources(spark, source_dir))


def layer_scan(spark: SparkSession, layer: str, table: str) -> DataFrame:
    """Read a stored layer table by name."""
    return Lakehouse(spark).read(layer, table)


# ---------------------------------------------------------------- single silver entities
def _silver_entity(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    use_utc(spark)
    entity = next(e for e in ENTITIES if e.source == source)
    cleaned = CLEANERS[source](read_source(spark, source_dir, source))
    return Lakehouse(spark).write(cleaned, SILVER, entity.silver)


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the sales feed and store it as ``silver.sales_transactions``."""
    return _silver_entity(spark, source_dir, "sales_transactions")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers and store them as ``silver.df_customers``."""
    return _silver_entity(spark, source_dir, "sales_customers")


def silver_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean suppliers and store them as ``silver.df_suppliers``."""
    return _silver_entity(spark, source_dir, "sales_suppliers")


def silver_franchises(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean franchises and store them as ``silver.df_franchises``."""
    return _silver_entity(spark, source_dir, "sales_franchises")


def silver_customer_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customer reviews and store them as ``silver.df_customer_reviews``."""
    return _silver_entity(spark, source_dir, "media_customer_reviews")


def silver_review_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean review chunks and store them as ``silver.df_gold_reviews``."""
    return _silver_entity(spark, source_dir, "media_gold_reviews_chunked")


# ---------------------------------------------------------------- expected results as DuckDB SQL
# What each job of the same name returns, over views named after the source tables.
SILVER_CUSTOMERS_SQL = """SELECT * REPLACE (postal_zip_code::VARCHAR AS postal_zip_code)
FROM (SELECT DISTINCT * FROM sales_customers WHERE customerID IS NOT NULL)"""

SILVER_SUPPLIERS_SQL = """SELECT supplierID, name AS supplier_name, ingredient, continent AS supplier_continent,
       city AS supplier_city, district AS supplier_district, size AS supplier_size,
       longitude AS supplier_longitude, latitude AS supplier_latitude,
       CASE WHEN lower(regexp_replace(approved, '^\\s+|\\s+$', '', 'g')) IN ('y', 'yes', 't', 'true', '1') THEN true
            WHEN lower(regexp_replace(approved, '^\\s+|\\s+$', '', 'g')) IN ('n', 'no', 'f', 'false', '0') THEN false
       END AS approved
FROM (SELECT DISTINCT * FROM sales_suppliers WHERE supplierID IS NOT NULL)"""

SILVER_FRANCHISES_SQL = """SELECT franchiseID, name AS franchise_name, city AS franchise_city,
       district AS franchise_district, zipcode, country AS franchise_country, size AS franchise_size,
       longitude AS franchise_longitude, latitude AS franchise_latitude, supplierID
FROM (SELECT DISTINCT * FROM sales_franchises WHERE franchiseID IS NOT NULL)"""

SILVER_CUSTOMER_REVIEWS_SQL = """SELECT new_id::BIGINT AS new_id, franchiseID, review_date AS customer_review_date, review
FROM media_customer_reviews WHERE new_id IS NOT NULL"""

SILVER_REVIEW_CHUNKS_SQL = """SELECT chunk_id, franchiseID::BIGINT AS franchiseID, review_date AS gold_review_date,
       chunked_text, review_uri
FROM media_gold_reviews_chunked WHERE chunk_id IS NOT NULL"""

_KEYS = (("sales_transactions", "transactionID"), ("sales_customers", "customerID"),
         ("sales_suppliers", "supplierID"), ("sales_franchises", "franchiseID"),
         ("media_customer_reviews", "new_id"), ("media_gold_reviews_chunked", "chunk_id"))

BRONZE_INGEST_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS row_count,
       count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS distinct_keys FROM {t}"""
    for t, k in _KEYS)

_SILVER_COUNTS = """SELECT 'sales_transactions' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_transactions WHERE transactionID IS NOT NULL)) AS row_count
UNION ALL SELECT 'df_customers', (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_customers WHERE customerID IS NOT NULL))
UNION ALL SELECT 'df_suppliers', (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_suppliers WHERE supplierID IS NOT NULL))
UNION ALL SELECT 'df_franchises', (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_franchises WHERE franchiseID IS NOT NULL))
UNION ALL SELECT 'df_customer_reviews', (SELECT count(*) FROM media_customer_reviews WHERE new_id IS NOT NULL)
UNION ALL SELECT 'df_gold_reviews', (SELECT count(*) FROM media_gold_reviews_chunked WHERE chunk_id IS NOT NULL)
UNION ALL SELECT 'df_final', (SELECT count(DISTINCT transactionID) FROM sales_transactions)"""

SILVER_LAYER_SQL = _SILVER_COUNTS

_ORDERS = "(SELECT count(DISTINCT transactionID) FROM sales_transactions)"
_SALES = """sales AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transactionID
  ORDER BY cardNumber NULLS FIRST) AS rn FROM sales_transactions WHERE transactionID IS NOT NULL) WHERE rn = 1)"""
_NAMES = """(SELECT count(DISTINCT coalesce(n.name, 'Unknown')) FROM sales LEFT JOIN
  (SELECT franchiseID, any_value(name) AS name FROM sales_franchises WHERE franchiseID IS NOT NULL GROUP BY 1) n
  USING (franchiseID))"""
_GOLD_COUNTS = f"""SELECT 'total_revenue' AS table_name, 1::BIGINT AS row_count
UNION ALL SELECT 'franchise_revenue', {_NAMES}
UNION ALL SELECT 'monthly_revenue', (SELECT count(DISTINCT (year(coalesce(dateTime, TIMESTAMPTZ '1900-01-01 00:00:00+00')),
    month(coalesce(dateTime, TIMESTAMPTZ '1900-01-01 00:00:00+00')))) FROM sales)
UNION ALL SELECT 'customer_spending', (SELECT count(DISTINCT coalesce(customerID, 0)) FROM sales)
UNION ALL SELECT 'payment_method', (SELECT count(DISTINCT coalesce(paymentMethod, 'Unknown')) FROM sales)
UNION ALL SELECT 'avg_order_value', 1
UNION ALL SELECT 'product_orders', (SELECT count(DISTINCT coalesce(product, 'Unknown')) FROM sales)
UNION ALL SELECT 'product_performance', (SELECT count(DISTINCT coalesce(product, 'Unknown')) FROM sales)
UNION ALL SELECT 'total_orders', 1"""

GOLD_LAYER_SQL = f"WITH {_SALES} {_GOLD_COUNTS}"

FULL_REFRESH_SQL = f"""WITH {_SALES}
SELECT 'bronze' AS layer, table_name, row_count FROM (
  SELECT 'sales_transactions' AS table_name, (SELECT count(*) FROM sales_transactions) AS row_count
  UNION ALL SELECT 'sales_customers', (SELECT count(*) FROM sales_customers)
  UNION ALL SELECT 'sales_suppliers', (SELECT count(*) FROM sales_suppliers)
  UNION ALL SELECT 'sales_franchises', (SELECT count(*) FROM sales_franchises)
  UNION ALL SELECT 'media_customer_reviews', (SELECT count(*) FROM media_customer_reviews)
  UNION ALL SELECT 'media_gold_reviews_chunked', (SELECT count(*) FROM media_gold_reviews_chunked))
UNION ALL SELECT 'silver', table_name, row_count FROM ({_SILVER_COUNTS})
UNION ALL SELECT 'gold', table_name, row_count FROM ({_GOLD_COUNTS})"""
