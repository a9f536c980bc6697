"""Report jobs over the raw sources: the wide table, its reporting view and the gold KPIs.

Each job takes ``(spark, source_dir)``: the folder holding the six source tables. KPI jobs
build only the part of the wide table they need (the same survivor per sale, the same
lookups and defaults), compute the KPI and store it as its gold table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.model import GOLD, SILVER, WIDE_TABLE
from crumbline.operators import kpis
from crumbline.operators.cleaning import one_row_per_key
from crumbline.operators.enrich import reporting_view, wide_sales_table
from crumbline.operators.sales import sales_raw, sales_view
from crumbline.operators.silver import silver_entities, silver_franchises
from crumbline.session import use_utc
from crumbline.sources.files import read_source, read_sources
from crumbline.sources.lakehouse import Lakehouse


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, source_dir, "sales_transactions")


def franchise_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """One franchise name per franchise id (the wide table's choice of row)."""
    fr = silver_franchises(read_source(spark, source_dir, "sales_franchises"))
    return one_row_per_key(fr, "franchiseID").select("franchiseID", "franchise_name")


def kpi_view(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    """The reporting view restricted to ``columns``; joins franchises only if needed."""
    lookups = []
    if "franchise_name" in columns:
        lookups.append((franchise_names(spark, source_dir), "franchiseID"))
    return sales_view(_sales(spark, source_dir), columns, lookups)


def kpi_by_text(spark: SparkSession, source_dir: str, text: str, columns: list[str],
                kpi: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A KPI per value of a text column, which is a 64-bit code until the few groups get their texts back.

    Spark can choose a sale's row by hashing only if all kept values have a fixed width; with
    texts it would sort all sales.
    """
    sales, filled = _sales(spark, source_dir), F.coalesce(text, F.lit("Unknown"))
    view = sales_view(sales.withColumn(text, F.xxhash64(filled)), ["transactionID", text, *columns])
    texts = (sales.where(F.col("transactionID").isNotNull()).select(filled.alias(text)).distinct()
             .select(F.xxhash64(text).alias("_code"), text))
    groups = kpi(view)
    return groups.withColumnRenamed(text, "_code").join(texts, "_code").select(*groups.columns)


def _store(spark: SparkSession, df: DataFrame, table: str, keep_schema: bool = False) -> DataFrame:
    return Lakehouse(spark).write(df, GOLD, table, keep_schema=keep_schema)


# ---------------------------------------------------------------- wide table
def wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide per-sale table built from the raw sources (not stored)."""
    use_utc(spark)
    return wide_sales_table(silver_entities(read_sources(spark, source_dir)))


def wide_sales_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the wide per-sale table and store it as ``silver.df_final``."""
    return Lakehouse(spark).write(wide_table(spark, source_dir), SILVER, WIDE_TABLE)


def sales_reporting_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty reporting columns of the wide table."""
    return reporting_view(wide_table(spark, source_dir))


def preview_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty wide-table rows with the smallest transaction ids."""
    view = kpi_view(spark, source_dir, ["transactionID", "dateTime", "franchise_name", "product",
                                        "quantity", "total_price"])
    return kpis.preview_rows(view, 20)


# ---------------------------------------------------------------- gold KPIs
def revenue_by_franchise_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per franchise name, added up per store before names are joined."""
    stores = sales_raw(_sales(spark, source_dir), ["totalprice", "franchiseID"])
    return kpis.franchise_revenue_by_store(stores, franchise_names(spark, source_dir))


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue over all sales; stored as gold total_revenue."""
    view = kpi_view(spark, source_dir, ["transactionID", "total_price"])
    return _store(spark, kpis.total_revenue(view), "total_revenue")


def franchise_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per franchise name; stored as gold franchise_revenue."""
    return _store(spark, revenue_by_franchise_name(spark, source_dir), "franchise_revenue")


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month of sale; stored as gold monthly_revenue."""
    view = kpi_view(spark, source_dir, ["transactionID", "year", "month", "total_price"])
    return _store(spark, kpis.monthly_revenue(view), "monthly_revenue")


def customer_spending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per customer id; stored as gold customer_spending."""
    view = kpi_view(spark, source_dir, ["transactionID", "customerID", "total_price"])
    return _store(spark, kpis.customer_spending(view), "customer_spending")


def payment_method_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per payment method string; stored as gold payment_method."""
    return _store(spark, payments_by_method(spark, source_dir), "payment_method")


def payments_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per payment method string (not stored)."""
    return kpi_by_text(spark, source_dir, "paymentMethod", [], kpis.payment_method_usage)


def avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order value, stored only if the stored table keeps the same schema."""
    view = kpi_view(spark, source_dir, ["transactionID", "total_price"])
    return _store(spark, kpis.avg_order_value(view), "avg_order_value", keep_schema=True)


def product_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product string; stored as gold product_orders."""
    return _store(spark, kpi_by_text(spark, source_dir, "product", [], kpis.product_orders), "product_orders")


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per product string; stored as gold product_performance."""
    table = kpi_by_text(spark, source_dir, "product", ["quantity", "total_price"], kpis.product_performance)
    return _store(spark, table, "product_performance")


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of sales; stored as gold total_orders."""
    view = kpi_view(spark, source_dir, ["transactionID"])
    return _store(spark, kpis.total_orders(view), "total_orders")


# ---------------------------------------------------------------- ranked and ordered
def franchise_revenue_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Franchise revenue with each name's rank (ties share a rank)."""
    return kpis.franchise_revenue_ranked(revenue_by_franchise_name(spark, source_dir))


def customer_spend_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer spending with each customer's rank (ties share a rank)."""
    view = kpi_view(spark, source_dir, ["transactionID", "customerID", "total_price"])
    return kpis.customer_spend_ranked(kpis.customer_spending(view))


def payment_method_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment usage with each method's rank (ties share a rank)."""
    return kpis.payment_method_ranked(payments_by_method(spark, source_dir))


def franchises_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Franchise revenue sorted highest first (ties by name)."""
    return kpis.franchises_by_revenue(revenue_by_franchise_name(spark, source_dir))


def distinct_sale_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sale timestamps of the wide table (null time as 1900-01-01)."""
    return kpi_view(spark, source_dir, ["transactionID", "dateTime"]).select("dateTime").distinct()


def guarded_avg_order_value_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write average order value only over a table of the same schema; else fail and keep it."""
    return avg_order_value(spark, source_dir)


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Each constant states what the job of the same name returns, over views named after the
# source tables, in a DuckDB session with TimeZone 'UTC'. Tests compare the two.
SALES_CTE = """sales AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transactionID ORDER BY cardNumber NULLS FIRST) AS rn
    FROM sales_transactions WHERE transactionID IS NOT NULL) WHERE rn = 1)"""
FRANCHISE_NAMES_CTE = """names AS (
  SELECT franchiseID, any_value(name) AS franchise_name
  FROM sales_franchises WHERE franchiseID IS NOT NULL GROUP BY franchiseID)"""
SALE_TIME = "coalesce(dateTime, TIMESTAMPTZ '1900-01-01 00:00:00+00')"
REVENUE = "round(sum(coalesce(totalprice, 0)), 2)::DOUBLE"

TOTAL_REVENUE_SQL = f"WITH {SALES_CTE} SELECT {REVENUE} AS total_revenue FROM sales"

FRANCHISE_REVENUE_SQL = f"""WITH {SALES_CTE}, {FRANCHISE_NAMES_CTE}
SELECT coalesce(franchise_name, 'Unknown') AS franchise_name, {REVENUE} AS franchise_revenue
FROM sales LEFT JOIN names USING (franchiseID) GROUP BY 1"""

MONTHLY_REVENUE_SQL = f"""WITH {SALES_CTE}
SELECT year({SALE_TIME})::INT AS year, month({SALE_TIME})::INT AS month, {REVENUE} AS monthly_revenue
FROM sales GROUP BY 1, 2"""

CUSTOMER_SPENDING_SQL = f"""WITH {SALES_CTE}
SELECT coalesce(customerID, 0) AS customerID, {REVENUE} AS total_spent FROM sales GROUP BY 1"""

PAYMENT_METHOD_USAGE_SQL = f"""WITH {SALES_CTE}
SELECT coalesce(paymentMethod, 'Unknown') AS paymentMethod, count(*)::BIGINT AS usage_count
FROM sales GROUP BY 1"""

AVG_ORDER_VALUE_SQL = f"""WITH {SALES_CTE}, t AS (
  SELECT sum(coalesce(totalprice, 0) * 100)::BIGINT AS c, count(*)::BIGINT AS n FROM sales)
SELECT CASE WHEN n = 0 THEN NULL
            ELSE (sign(c) * ((2 * abs(c) + n) // (2 * n)))::DOUBLE / 100 END AS avg_order_value
FROM t"""

PRODUCT_ORDERS_SQL = f"""WITH {SALES_CTE}
SELECT coalesce(product, 'Unknown') AS product, count(*)::BIGINT AS total_orders FROM sales GROUP BY 1"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {SALES_CTE}
SELECT coalesce(product, 'Unknown') AS product, sum(coalesce(quantity, 0))::BIGINT AS total_quantity,
       {REVENUE} AS total_revenue
FROM sales GROUP BY 1"""

TOTAL_ORDERS_SQL = f"WITH {SALES_CTE} SELECT count(*)::BIGINT AS total_orders FROM sales"

FRANCHISE_REVENUE_RANKED_SQL = f"""WITH r AS ({FRANCHISE_REVENUE_SQL})
SELECT *, (rank() OVER (ORDER BY franchise_revenue DESC))::INT AS revenue_rank FROM r"""

CUSTOMER_SPEND_RANKED_SQL = f"""WITH r AS ({CUSTOMER_SPENDING_SQL})
SELECT *, (rank() OVER (ORDER BY total_spent DESC))::INT AS spend_rank FROM r"""

PAYMENT_METHOD_RANKED_SQL = f"""WITH r AS ({PAYMENT_METHOD_USAGE_SQL})
SELECT *, (rank() OVER (ORDER BY usage_count DESC))::INT AS usage_rank FROM r"""

PREVIEW_SALES_SQL = f"""WITH {SALES_CTE}, {FRANCHISE_NAMES_CTE}
SELECT transactionID, {SALE_TIME} AS dateTime, coalesce(franchise_name, 'Unknown') AS franchise_name,
       coalesce(product, 'Unknown') AS product, coalesce(quantity, 0) AS quantity,
       coalesce(totalprice::DOUBLE, 0.0) AS total_price
FROM sales LEFT JOIN names USING (franchiseID) ORDER BY transactionID LIMIT 20"""

DISTINCT_SALE_TIMES_SQL = f"WITH {SALES_CTE} SELECT DISTINCT {SALE_TIME} AS dateTime FROM sales"

FRANCHISES_BY_REVENUE_SQL = f"""{FRANCHISE_REVENUE_SQL}
ORDER BY franchise_revenue DESC, franchise_name"""
