"""Analytics jobs over the raw sources of one folder: calendar, customers, products,
suppliers, reviews, identity and sketches. Each is ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crumbline.functions.columns import card_last4
from crumbline.functions.fill import fill_nulls
from crumbline.operators import analytics as A
from crumbline.operators import approx, identity, models, reviews
from crumbline.operators.cleaning import cast_columns, drop_null_keys, one_row_per_key
from crumbline.model import SALE_COLUMNS, TRANSACTIONS
from crumbline.operators.sales import first_sale_per_id, one_sale_per_id
from crumbline.operators.silver import (
    silver_customer_reviews, silver_customers, silver_franchises, silver_review_chunks,
    silver_suppliers, silver_transactions,
)
from crumbline.session import checkpoint_root, use_utc
from crumbline.sources.files import read_source


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, source_dir, table)


def sales(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    """One row per sale with raw source values (``columns`` default: all)."""
    cols = [c for c in (columns or SALE_COLUMNS) if c != "transactionID"]
    return one_sale_per_id(_read(spark, source_dir, "sales_transactions"), cols)


def _franchises(spark, source_dir):
    return silver_franchises(_read(spark, source_dir, "sales_franchises"))


def _suppliers(spark, source_dir):
    return silver_suppliers(_read(spark, source_dir, "sales_suppliers"))


def _reviews(spark, source_dir):
    return silver_customer_reviews(_read(spark, source_dir, "media_customer_reviews"))


def _chunks(spark, source_dir):
    return silver_review_chunks(_read(spark, source_dir, "media_gold_reviews_chunked"))


# ---------------------------------------------------------------- calendar
def daily_franchise_sales(spark, source_dir):
    """Orders, units and revenue per franchise and UTC day (sales without franchise or time left out)."""
    return A.daily_franchise_sales(sales(spark, source_dir, ["franchiseID", "dateTime", "quantity", "totalprice"]))


def weekly_revenue_iso(spark, source_dir):
    """Orders and revenue per ISO-8601 week-numbering year and week."""
    return A.weekly_revenue_iso(sales(spark, source_dir, ["dateTime", "totalprice"]))


def hourly_sales_profile(spark, source_dir):
    """Orders, revenue and average sale by ISO weekday (1 = Monday) and hour of day."""
    return A.hourly_sales_profile(sales(spark, source_dir, ["dateTime", "totalprice"]))


def franchise_monthly_growth(spark, source_dir):
    """Monthly revenue per franchise with the previous calendar month's revenue and the growth."""
    return A.franchise_monthly_growth(sales(spark, source_dir, ["franchiseID", "dateTime", "totalprice"]))


def franchise_running_revenue(spark, source_dir):
    """Daily and cumulative revenue per franchise."""
    return A.franchise_running_revenue(sales(spark, source_dir, ["franchiseID", "dateTime", "totalprice"]))


def rolling_7day_franchise_revenue(spark, source_dir):
    """Seven-day revenue per franchise in windows starting at every UTC midnight."""
    return A.rolling_7day_franchise_revenue(sales(spark, source_dir, ["franchiseID", "dateTime", "totalprice"]))


def returns_summary(spark, source_dir):
    """Returned lines, units and refunded value per franchise and month (negative quantities)."""
    return A.returns_summary(sales(spark, source_dir, ["franchiseID", "dateTime", "quantity", "totalprice"]))


def unit_price_changes(spark, source_dir):
    """Each sale whose unit price differs from the previous sale of the product at the franchise."""
    return A.unit_price_changes(sales(spark, source_dir, ["franchiseID", "dateTime", "product", "unitprice"]))


def backdated_sales(spark, source_dir):
    """Sales timed more than a day before the latest sale with a smaller id."""
    return A.backdated_sales(sales(spark, source_dir, ["franchiseID", "dateTime"]))


def customer_sessions(spark, source_dir):
    """Visits per customer: runs of sales at most thirty minutes apart."""
    return A.customer_sessions(sales(spark, source_dir, ["customerID", "franchiseID", "dateTime", "totalprice"]))


# ---------------------------------------------------------------- customers
def customer_rfm(spark, source_dir):
    """Recency, frequency and monetary value per customer, as of the latest sale."""
    return A.customer_rfm(sales(spark, source_dir, ["customerID", "dateTime", "totalprice"]))


def customer_cohort_retention(spark, source_dir):
    """Active customers per first-purchase month and months since."""
    return A.customer_cohort_retention(sales(spark, source_dir, ["customerID", "dateTime"]))


def repeat_customer_rate(spark, source_dir):
    """Per franchise, the share of its customers who bought there at least twice."""
    return A.repeat_customer_rate(sales(spark, source_dir, ["customerID", "franchiseID"]))


def customer_home_franchise(spark, source_dir):
    """Each customer's most visited franchise (ties kept) and its share of visits."""
    return A.customer_home_franchise(sales(spark, source_dir, ["customerID", "franchiseID"]))


def customer_email_duplicates(spark, source_dir):
    """Customer ids sharing a normalised e-mail address."""
    return identity.customer_email_duplicates(silver_customers(_read(spark, source_dir, "sales_customers")))


def fill_customer_gaps(spark, source_dir, values=None):
    """Silver customers with nulls of the mapped columns filled (default: a placeholder map)."""
    mapping = values or {"city": "Unknown", "state": "Unknown", "gender": "Unknown", "phone_number": ""}
    return fill_nulls(silver_customers(_read(spark, source_dir, "sales_customers")), mapping)


def card_identity_clusters(spark, source_dir):
    """Customer ids linked, transitively, by shared payment cards."""
    checkpoint_root(spark)
    return identity.card_identity_clusters(_read(spark, source_dir, "sales_transactions"))


def masked_card_numbers(spark, source_dir):
    """Silver sales with the card number cut to its last four digits."""
    silver = silver_transactions(_read(spark, source_dir, "sales_transactions"))
    return silver.select("transactionID", "customerID", "franchiseID", "dateTime", "product", "quantity",
                         "unitprice", "totalprice", "paymentMethod",
                         card_last4("cardNumber").alias("card_last4"))


# ---------------------------------------------------------------- products and payments
def normalized_product_revenue(spark, source_dir):
    """Orders, units and revenue per product name reconciled across spellings."""
    return A.normalized_product_revenue(sales(spark, source_dir, ["product", "quantity", "totalprice"]))


def normalized_payment_usage(spark, source_dir):
    """Orders and revenue per payment method reconciled across spellings."""
    return A.normalized_payment_usage(sales(spark, source_dir, ["paymentMethod", "totalprice"]))


def product_payment_cube(spark, source_dir):
    """Orders and revenue for every product and payment method combination, with subtotals."""
    return A.product_payment_cube(sales(spark, source_dir, ["product", "paymentMethod", "totalprice"]))


def product_quarter_pivot(spark, source_dir):
    """Revenue per product and year, one column per calendar quarter."""
    return A.product_quarter_pivot(sales(spark, source_dir, ["product", "dateTime", "totalprice"]))


def top_products_per_franchise(spark, source_dir):
    """The three best-selling products by revenue in each franchise, ties kept."""
    return A.top_products_per_franchise(sales(spark, source_dir, ["franchiseID", "product", "totalprice"]))


def product_revenue_share(spark, source_dir):
    """Each product's share of its franchise's revenue."""
    return A.product_revenue_share(sales(spark, source_dir, ["franchiseID", "product", "totalprice"]))


def product_pair_affinity(spark, source_dir):
    """Products bought together by a customer on one day: counts, support, confidence, lift."""
    return A.product_pair_affinity(sales(spark, source_dir, ["customerID", "dateTime", "product"]))


def revenue_geo_rollup(spark, source_dir):
    """Revenue by customer country and state with country subtotals and a grand total."""
    customers = one_row_per_key(silver_customers(_read(spark, source_dir, "sales_customers")), "customerID")
    return A.revenue_geo_rollup(sales(spark, source_dir, ["customerID", "totalprice"]), customers)


# ---------------------------------------------------------------- suppliers and franchises
def supplier_revenue_exposure(spark, source_dir):
    """Revenue of the franchises each supplier supplies."""
    fr = _franchises(spark, source_dir)
    return A.supplier_revenue_exposure(
        sales(spark, source_dir, ["franchiseID", "totalprice"]),
        one_row_per_key(fr, "franchiseID"),
        one_row_per_key(_suppliers(spark, source_dir), "supplierID"), fr)


def ingredient_revenue(spark, source_dir):
    """Revenue per main ingredient of the selling franchise's supplier."""
    return A.ingredient_revenue(
        sales(spark, source_dir, ["franchiseID", "totalprice"]),
        one_row_per_key(_franchises(spark, source_dir), "franchiseID"),
        one_row_per_key(_suppliers(spark, source_dir), "supplierID"))


def franchise_supplier_distance(spark, source_dir):
    """Great-circle distance from each franchise to its main supplier."""
    return A.franchise_supplier_distance(_franchises(spark, source_dir), _suppliers(spark, source_dir))


def namesake_franchises(spark, source_dir):
    """Store names used by more than one franchise id."""
    return A.namesake_franchises(_franchises(spark, source_dir))


# ---------------------------------------------------------------- reviews
def franchise_review_lists(spark, source_dir):
    """Each franchise's review texts listed once, with review and chunk row counts."""
    return reviews.franchise_review_lists(_franchises(spark, source_dir), _reviews(spark, source_dir),
                                          _chunks(spark, source_dir))


def franchise_review_summary(spark, source_dir):
    """Per franchise: review and chunk volume, text share, first and last review."""
    return reviews.franchise_review_summary(_franchises(spark, source_dir), _reviews(spark, source_dir),
                                            _chunks(spark, source_dir))


def review_monthly_volume(spark, source_dir):
    """Customer reviews per franchise and month."""
    return reviews.review_monthly_volume(_reviews(spark, source_dir))


def review_word_frequency(spark, source_dir):
    """The ten most frequent words of each franchise's reviews, ties kept."""
    return reviews.review_word_frequency(_reviews(spark, source_dir))


def review_document_stats(spark, source_dir):
    """Per curated review document: franchise, chunks and total length."""
    return reviews.review_document_stats(_chunks(spark, source_dir))


def franchise_reviews_vs_revenue(spark, source_dir):
    """Each franchise's orders and revenue against its review volume."""
    return reviews.franchise_reviews_vs_revenue(_franchises(spark, source_dir),
                                                sales(spark, source_dir, ["franchiseID", "totalprice"]),
                                                _reviews(spark, source_dir))


def review_near_duplicates(spark, source_dir):
    """Pairs of distinct reviews whose texts are near copies (shingle Jaccard)."""
    return reviews.review_near_duplicates(_reviews(spark, source_dir))


# ---------------------------------------------------------------- sketches and samples
def approx_distinct_customers_per_franchise(spark, source_dir):
    """Approximate distinct customers per franchise (HLL sketch)."""
    return approx.approx_distinct_customers_per_franchise(_read(spark, source_dir, "sales_transactions"))


def approx_monthly_active_customers(spark, source_dir):
    """Approximate distinct active customers per month (HLL sketch)."""
    return approx.approx_monthly_active_customers(_read(spark, source_dir, "sales_transactions"))


def approx_order_value_quantiles(spark, source_dir):
    """Approximate median, 90th and 99th percentile of sale totals per franchise."""
    return approx.approx_order_value_quantiles(sales(spark, source_dir, ["franchiseID", "totalprice"]))


def stratified_transaction_sample(spark, source_dir):
    """A repeatable one-percent sample of sales, drawn per sale so every franchise is represented."""
    return approx.stratified_sample(_read(spark, source_dir, "sales_transactions"))


def approx_heavy_customers(spark, source_dir):
    """Customers holding at least 0.1% of sales rows, found in one pass."""
    return approx.approx_heavy_customers(_read(spark, source_dir, "sales_transactions"))


# ---------------------------------------------------------------- people, repairs and alerts
def _first_sales(spark, source_dir, columns):
    return first_sale_per_id(_read(spark, source_dir, "sales_transactions"), columns)


def customer_master(spark, source_dir):
    """One row per person: ids linked by e-mail address, with their combined sales."""
    checkpoint_root(spark)
    customers = silver_customers(_read(spark, source_dir, "sales_customers"))
    return identity.customer_master(customers, _first_sales(spark, source_dir, ["customerID", "totalprice"]))


def repaired_sales(spark, source_dir):
    """Cleaned sales with missing prices and totals reconstructed."""
    txn = _read(spark, source_dir, "sales_transactions")
    priced = cast_columns(drop_null_keys(txn, [TRANSACTIONS.key]), TRANSACTIONS.casts)
    return A.repaired_sales(silver_transactions(txn), priced)


def card_travel_alerts(spark, source_dir):
    """Cards used in two stores too far apart for the time between the sales."""
    return A.card_travel_alerts(_read(spark, source_dir, "sales_transactions"), _franchises(spark, source_dir))


def franchise_sales_anomalies(spark, source_dir):
    """Days on which a store's revenue departs strongly from its last 28 days."""
    return A.franchise_sales_anomalies(
        _first_sales(spark, source_dir, ["franchiseID", "dateTime", "totalprice"]))


def review_sentiment_by_month(spark, source_dir):
    """Shares of praise and complaints among each franchise's reviews per month."""
    return reviews.review_sentiment_by_month(_reviews(spark, source_dir))


QUESTIONS = ("slow service", "dry croissant", "friendly staff")


def review_search(spark, source_dir, questions=QUESTIONS):
    """The review passages that best match each question."""
    return reviews.review_search(_chunks(spark, source_dir), questions)


# ---------------------------------------------------------------- expected results as DuckDB SQL
# What each job of the same name returns, over views named after the source tables, in a
# DuckDB session with TimeZone 'UTC'.
_SALES = """sales AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transactionID ORDER BY cardNumber NULLS FIRST) AS rn
    FROM sales_transactions WHERE transactionID IS NOT NULL) WHERE rn = 1)"""
_LOCATED = "located AS (SELECT * FROM sales WHERE franchiseID IS NOT NULL AND dateTime IS NOT NULL)"
_REV = "round(sum(coalesce(totalprice, 0)), 2)::DOUBLE"
_CENTS = "sum(coalesce(totalprice, 0) * 100)::BIGINT"
_PRODUCT_KEY = "coalesce(lower(regexp_replace(trim(regexp_replace(product, '\\s', ' ', 'g')), ' +', ' ', 'g')), 'unknown')"

DAILY_FRANCHISE_SALES_SQL = f"""WITH {_SALES}, {_LOCATED}
SELECT franchiseID, dateTime::DATE AS sale_date, count(*) AS orders,
       sum(coalesce(quantity, 0))::BIGINT AS units, {_REV} AS revenue
FROM located GROUP BY 1, 2"""

WEEKLY_REVENUE_ISO_SQL = f"""WITH {_SALES}
SELECT isoyear(dateTime)::INT AS iso_year, week(dateTime)::INT AS iso_week, count(*) AS orders,
       {_REV} AS revenue
FROM sales WHERE dateTime IS NOT NULL GROUP BY 1, 2"""

HOURLY_SALES_PROFILE_SQL = f"""WITH {_SALES}, h AS (
  SELECT isodow(dateTime)::INT AS day_of_week, hour(dateTime)::INT AS hour, count(*) AS orders,
         {_CENTS} AS c
  FROM sales WHERE dateTime IS NOT NULL GROUP BY 1, 2)
SELECT day_of_week, hour, orders, c::DOUBLE / 100 AS revenue,
       (sign(c) * ((2 * abs(c) + orders) // (2 * orders)))::DOUBLE / 100 AS avg_sale
FROM h"""

FRANCHISE_MONTHLY_GROWTH_SQL = f"""WITH {_SALES}, {_LOCATED}, m AS (
  SELECT franchiseID, year(dateTime)::INT AS year, month(dateTime)::INT AS month, {_CENTS} AS c
  FROM located GROUP BY 1, 2, 3)
SELECT m.franchiseID, m.year, m.month, m.c::DOUBLE / 100 AS revenue, p.c::DOUBLE / 100 AS prev_revenue,
       CASE WHEN p.c IS NULL OR p.c = 0 THEN NULL ELSE (m.c - p.c)::DOUBLE / p.c END AS growth
FROM m LEFT JOIN m p ON p.franchiseID = m.franchiseID
  AND p.year * 12 + p.month = m.year * 12 + m.month - 1"""

FRANCHISE_RUNNING_REVENUE_SQL = f"""WITH {_SALES}, {_LOCATED}, d AS (
  SELECT franchiseID, dateTime::DATE AS sale_date, {_CENTS} AS c FROM located GROUP BY 1, 2)
SELECT franchiseID, sale_date, c::DOUBLE / 100 AS day_revenue,
       (sum(c) OVER (PARTITION BY franchiseID ORDER BY sale_date))::DOUBLE / 100 AS running_revenue
FROM d"""

ROLLING_7DAY_FRANCHISE_REVENUE_SQL = f"""WITH {_SALES}, {_LOCATED}, d AS (
  SELECT franchiseID, dateTime::DATE AS day, count(*) AS o, {_CENTS} AS c FROM located GROUP BY 1, 2),
w AS (SELECT franchiseID, (day - s::INT)::TIMESTAMP AS window_start, o, c
      FROM d, range(0, 7) r(s))
SELECT franchiseID, window_start, window_start + INTERVAL 7 DAYS AS window_end,
       sum(o)::BIGINT AS orders, sum(c)::DOUBLE / 100 AS revenue
FROM w GROUP BY 1, 2"""

RETURNS_SUMMARY_SQL = f"""WITH {_SALES}, {_LOCATED}
SELECT franchiseID, year(dateTime)::INT AS year, month(dateTime)::INT AS month, count(*) AS return_lines,
       (-sum(quantity))::BIGINT AS units_returned, (-sum(coalesce(totalprice, 0)))::DOUBLE AS refund_value
FROM located WHERE quantity < 0 GROUP BY 1, 2, 3"""

UNIT_PRICE_CHANGES_SQL = f"""WITH {_SALES}, p AS (
  SELECT franchiseID, {_PRODUCT_KEY} AS product_key, transactionID, dateTime, unitprice,
         lag(unitprice) OVER (PARTITION BY franchiseID, {_PRODUCT_KEY} ORDER BY dateTime, transactionID) AS prev
  FROM sales WHERE franchiseID IS NOT NULL AND dateTime IS NOT NULL AND unitprice IS NOT NULL)
SELECT franchiseID, product_key, transactionID, dateTime AS changed_at, prev::DOUBLE AS old_price,
       unitprice::DOUBLE AS new_price
FROM p WHERE prev IS NOT NULL AND prev <> unitprice"""

BACKDATED_SALES_SQL = f"""WITH {_SALES}, p AS (
  SELECT transactionID, franchiseID, dateTime,
         max(dateTime) OVER (ORDER BY transactionID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM sales WHERE dateTime IS NOT NULL)
SELECT transactionID, franchiseID, dateTime, prior_max,
       (epoch_us(prior_max) - epoch_us(dateTime)) / 3600000000.0 AS lag_hours
FROM p WHERE epoch_us(prior_max) - epoch_us(dateTime) > 24 * 3600000000"""

CUSTOMER_SESSIONS_SQL = f"""WITH {_SALES}, o AS (
  SELECT *, lag(dateTime) OVER (PARTITION BY customerID ORDER BY dateTime, transactionID) AS prev
  FROM sales WHERE customerID IS NOT NULL AND dateTime IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(dateTime) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY customerID ORDER BY dateTime, transactionID ROWS UNBOUNDED PRECEDING) AS s FROM o)
SELECT customerID, min(dateTime) AS session_start, max(dateTime) AS session_end, count(*) AS sales,
       count(DISTINCT franchiseID) AS franchises, {_REV} AS revenue
FROM n GROUP BY customerID, s"""

CUSTOMER_RFM_SQL = f"""WITH {_SALES}, a AS (SELECT max(dateTime) AS as_of FROM sales)
SELECT customerID, max(dateTime) AS last_purchase,
       floor((epoch_us(any_value(as_of)) - epoch_us(max(dateTime))) / 86400000000)::INT AS recency_days,
       count(*) AS frequency, {_REV} AS monetary
FROM sales, a WHERE customerID IS NOT NULL GROUP BY customerID"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {_SALES}, act AS (
  SELECT DISTINCT customerID, year(dateTime) * 12 + month(dateTime) - 1 AS ym
  FROM sales WHERE customerID IS NOT NULL AND dateTime IS NOT NULL),
first AS (SELECT customerID, min(ym) AS cohort FROM act GROUP BY 1),
size AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT (cohort // 12)::INT AS cohort_year, (cohort % 12 + 1)::INT AS cohort_month,
       (ym - cohort)::INT AS months_since, count(*) AS active_customers, any_value(cohort_size) AS cohort_size
FROM act JOIN first USING (customerID) JOIN size USING (cohort) GROUP BY cohort, ym"""

REPEAT_CUSTOMER_RATE_SQL = f"""WITH {_SALES}, p AS (
  SELECT franchiseID, customerID, count(*) AS n FROM sales
  WHERE customerID IS NOT NULL AND franchiseID IS NOT NULL GROUP BY 1, 2)
SELECT franchiseID, count(*) AS customers, count_if(n >= 2) AS repeat_customers,
       count_if(n >= 2) / count(*) AS repeat_rate
FROM p GROUP BY 1"""

CUSTOMER_HOME_FRANCHISE_SQL = f"""WITH {_SALES}, p AS (
  SELECT customerID, franchiseID, count(*) AS visits FROM sales
  WHERE customerID IS NOT NULL AND franchiseID IS NOT NULL GROUP BY 1, 2),
t AS (SELECT customerID, max(visits) AS best, sum(visits) AS total FROM p GROUP BY 1)
SELECT customerID, franchiseID, visits, visits / total AS share
FROM p JOIN t USING (customerID) WHERE visits = best"""

CUSTOMER_EMAIL_DUPLICATES_SQL = """WITH c AS (SELECT DISTINCT * FROM sales_customers WHERE customerID IS NOT NULL),
e AS (SELECT DISTINCT lower(regexp_replace(email_address, '^\\s+|\\s+$', '', 'g')) AS email_key, customerID FROM c),
k AS (SELECT * FROM e WHERE email_key IS NOT NULL AND email_key <> '')
SELECT email_key, list_sort(list(customerID)) AS customer_ids, count(*) AS n_customers
FROM k GROUP BY 1 HAVING count(*) >= 2"""

FILL_CUSTOMER_GAPS_SQL = """SELECT customerID, first_name, last_name, email_address,
       coalesce(phone_number, '') AS phone_number, address, coalesce(city, 'Unknown') AS city,
       coalesce(state, 'Unknown') AS state, country, continent, postal_zip_code::VARCHAR AS postal_zip_code,
       coalesce(gender, 'Unknown') AS gender
FROM (SELECT DISTINCT * FROM sales_customers WHERE customerID IS NOT NULL)"""

MASKED_CARD_NUMBERS_SQL = """SELECT transactionID, customerID, franchiseID, dateTime, product, quantity,
       unitprice::DOUBLE AS unitprice, totalprice::DOUBLE AS totalprice, paymentMethod,
       lpad((abs(cardNumber) % 10000)::VARCHAR, 4, '0') AS card_last4
FROM (SELECT DISTINCT * FROM sales_transactions WHERE transactionID IS NOT NULL)"""

NORMALIZED_PRODUCT_REVENUE_SQL = f"""WITH {_SALES}
SELECT {_PRODUCT_KEY} AS product_key, count(*) AS orders, sum(coalesce(quantity, 0))::BIGINT AS units,
       {_REV} AS revenue
FROM sales GROUP BY 1"""

NORMALIZED_PAYMENT_USAGE_SQL = f"""WITH {_SALES}
SELECT coalesce(lower(regexp_replace(paymentMethod, '\\s', '', 'g')), 'unknown') AS method_key,
       count(*) AS orders, {_REV} AS revenue
FROM sales GROUP BY 1"""

PRODUCT_PAYMENT_CUBE_SQL = f"""WITH {_SALES}, s AS (
  SELECT coalesce(product, 'Unknown') AS product, coalesce(paymentMethod, 'Unknown') AS paymentMethod,
         totalprice FROM sales)
SELECT product, paymentMethod, grouping(product) = 1 AS all_products,
       grouping(paymentMethod) = 1 AS all_methods, count(*) AS orders, {_REV} AS revenue
FROM s GROUP BY CUBE (product, paymentMethod)"""

PRODUCT_QUARTER_PIVOT_SQL = f"""WITH {_SALES}, q AS (
  SELECT product, year(dateTime)::INT AS year, quarter(dateTime) AS q, totalprice
  FROM sales WHERE dateTime IS NOT NULL)
SELECT product, year,
       (sum(coalesce(totalprice, 0)) FILTER (WHERE q = 1))::DOUBLE AS q1_revenue,
       (sum(coalesce(totalprice, 0)) FILTER (WHERE q = 2))::DOUBLE AS q2_revenue,
       (sum(coalesce(totalprice, 0)) FILTER (WHERE q = 3))::DOUBLE AS q3_revenue,
       (sum(coalesce(totalprice, 0)) FILTER (WHERE q = 4))::DOUBLE AS q4_revenue
FROM q GROUP BY 1, 2"""

TOP_PRODUCTS_PER_FRANCHISE_SQL = f"""WITH {_SALES}, p AS (
  SELECT franchiseID, product, {_CENTS} AS c FROM sales WHERE franchiseID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY franchiseID ORDER BY c DESC) AS product_rank FROM p)
SELECT franchiseID, product, c::DOUBLE / 100 AS revenue, product_rank::INT AS product_rank
FROM r WHERE product_rank <= 3"""

PRODUCT_REVENUE_SHARE_SQL = f"""WITH {_SALES}, p AS (
  SELECT franchiseID, product, {_CENTS} AS c FROM sales WHERE franchiseID IS NOT NULL GROUP BY 1, 2)
SELECT franchiseID, product, c::DOUBLE / 100 AS revenue,
       CASE WHEN sum(c) OVER (PARTITION BY franchiseID) = 0 THEN NULL
            ELSE c / sum(c) OVER (PARTITION BY franchiseID) END AS share
FROM p"""

_ONE_FRANCHISE = """fo AS (SELECT franchiseID, any_value(supplierID) AS supplierID FROM sales_franchises
       WHERE franchiseID IS NOT NULL GROUP BY 1)"""
_ONE_SUPPLIER = """so AS (SELECT supplierID, any_value(name) AS supplier_name, any_value(ingredient) AS ingredient
       FROM sales_suppliers WHERE supplierID IS NOT NULL GROUP BY 1)"""

SUPPLIER_REVENUE_EXPOSURE_SQL = f"""WITH {_SALES}, {_ONE_FRANCHISE}, {_ONE_SUPPLIER},
named AS (SELECT supplierID, count(DISTINCT franchiseID) AS franchises FROM sales_franchises
          WHERE franchiseID IS NOT NULL AND supplierID IS NOT NULL GROUP BY 1),
rev AS (SELECT fo.supplierID, count(*) AS o, {_CENTS} AS c FROM sales JOIN fo USING (franchiseID)
        WHERE fo.supplierID IS NOT NULL GROUP BY 1)
SELECT named.supplierID, so.supplier_name, named.franchises, coalesce(rev.o, 0) AS orders,
       coalesce(rev.c, 0)::DOUBLE / 100 AS revenue
FROM named LEFT JOIN rev USING (supplierID) LEFT JOIN so USING (supplierID)"""

INGREDIENT_REVENUE_SQL = f"""WITH {_SALES}, {_ONE_FRANCHISE}, {_ONE_SUPPLIER}
SELECT coalesce(ingredient, 'Unknown') AS ingredient, count(*) AS orders, {_REV} AS revenue
FROM sales LEFT JOIN fo USING (franchiseID) LEFT JOIN so USING (supplierID) GROUP BY 1"""

NAMESAKE_FRANCHISES_SQL = """WITH f AS (SELECT DISTINCT name, franchiseID FROM sales_franchises
                                WHERE franchiseID IS NOT NULL AND name IS NOT NULL)
SELECT name AS franchise_name, list_sort(list(franchiseID)) AS franchise_ids, count(*) AS n_franchises
FROM f GROUP BY 1 HAVING count(*) >= 2"""

FRANCHISE_REVIEW_LISTS_SQL = """WITH ids AS (SELECT DISTINCT franchiseID FROM sales_franchises WHERE franchiseID IS NOT NULL),
r AS (SELECT franchiseID, list_sort(list(review) FILTER (WHERE review IS NOT NULL)) AS reviews,
             count(*) AS review_rows
      FROM media_customer_reviews WHERE new_id IS NOT NULL AND franchiseID IS NOT NULL GROUP BY 1),
k AS (SELECT franchiseID, count(*) AS chunk_rows FROM media_gold_reviews_chunked
      WHERE chunk_id IS NOT NULL AND franchiseID IS NOT NULL GROUP BY 1)
SELECT ids.franchiseID, coalesce(r.reviews, []) AS reviews, coalesce(r.review_rows, 0) AS review_rows,
       coalesce(k.chunk_rows, 0) AS chunk_rows
FROM ids LEFT JOIN r USING (franchiseID) LEFT JOIN k USING (franchiseID)"""

FRANCHISE_REVIEW_SUMMARY_SQL = """WITH ids AS (SELECT DISTINCT franchiseID FROM sales_franchises WHERE franchiseID IS NOT NULL),
r AS (SELECT franchiseID, count(*) AS review_rows,
             count_if(regexp_matches(coalesce(review, ''), '\\S')) AS reviews_with_text,
             min(review_date) AS first_review, max(review_date) AS last_review
      FROM media_customer_reviews WHERE new_id IS NOT NULL AND franchiseID IS NOT NULL GROUP BY 1),
k AS (SELECT franchiseID, count(*) AS chunk_rows, count(DISTINCT review_uri) AS documents
      FROM media_gold_reviews_chunked WHERE chunk_id IS NOT NULL AND franchiseID IS NOT NULL GROUP BY 1)
SELECT ids.franchiseID, coalesce(review_rows, 0) AS review_rows, coalesce(reviews_with_text, 0) AS reviews_with_text,
       first_review, last_review, coalesce(chunk_rows, 0) AS chunk_rows, coalesce(documents, 0) AS documents
FROM ids LEFT JOIN r USING (franchiseID) LEFT JOIN k USING (franchiseID)"""

REVIEW_MONTHLY_VOLUME_SQL = """SELECT franchiseID, year(review_date)::INT AS year, month(review_date)::INT AS month,
       count(*) AS reviews
FROM media_customer_reviews
WHERE new_id IS NOT NULL AND franchiseID IS NOT NULL AND review_date IS NOT NULL GROUP BY 1, 2, 3"""

REVIEW_DOCUMENT_STATS_SQL = """WITH k AS (SELECT DISTINCT * FROM media_gold_reviews_chunked WHERE chunk_id IS NOT NULL)
SELECT review_uri, min(franchiseID)::BIGINT AS franchiseID, count(DISTINCT chunk_id) AS chunks,
       coalesce(sum(length(chunked_text)), 0)::BIGINT AS characters, min(review_date) AS gold_review_date
FROM k GROUP BY 1"""

FRANCHISE_REVIEWS_VS_REVENUE_SQL = f"""WITH {_SALES},
ids AS (SELECT DISTINCT franchiseID FROM sales_franchises WHERE franchiseID IS NOT NULL),
s AS (SELECT franchiseID, count(*) AS orders, {_REV} AS revenue FROM sales GROUP BY 1),
r AS (SELECT franchiseID, count(*) AS review_rows FROM media_customer_reviews
      WHERE new_id IS NOT NULL GROUP BY 1)
SELECT ids.franchiseID, coalesce(orders, 0) AS orders, coalesce(revenue, 0.0) AS revenue,
       coalesce(review_rows, 0) AS review_rows,
       CASE WHEN coalesce(review_rows, 0) = 0 THEN NULL ELSE coalesce(orders, 0) / review_rows END
         AS orders_per_review
FROM ids LEFT JOIN s USING (franchiseID) LEFT JOIN r USING (franchiseID)"""

REVIEW_WORD_FREQUENCY_SQL = """WITH w AS (
  SELECT franchiseID, unnest(regexp_extract_all(lower(review), '\\p{L}+')) AS word
  FROM media_customer_reviews WHERE new_id IS NOT NULL AND franchiseID IS NOT NULL AND review IS NOT NULL),
c AS (SELECT franchiseID, word, count(*) AS occurrences FROM w GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY franchiseID ORDER BY occurrences DESC) AS word_rank FROM c)
SELECT franchiseID, word, occurrences, word_rank::INT AS word_rank FROM r WHERE word_rank <= 10"""

FRANCHISE_SUPPLIER_DISTANCE_SQL = """WITH f AS (
  SELECT DISTINCT franchiseID, latitude AS flat, longitude AS flon, supplierID FROM sales_franchises
  WHERE franchiseID IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
s AS (SELECT DISTINCT supplierID, latitude AS slat, longitude AS slon FROM sales_suppliers
      WHERE supplierID IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT franchiseID, flat AS franchise_latitude, flon AS franchise_longitude, supplierID,
       min(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(slat - flat) / 2), 2)
           + cos(radians(flat)) * cos(radians(slat)) * pow(sin(radians(slon - flon) / 2), 2))))) AS distance_km
FROM f JOIN s USING (supplierID) GROUP BY 1, 2, 3, 4"""

_FIRST_SALES = """sales AS (
  SELECT * FROM sales_transactions WHERE transactionID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transactionID ORDER BY customerID NULLS LAST,
    franchiseID NULLS LAST, dateTime NULLS LAST, product NULLS LAST, quantity NULLS LAST,
    unitprice NULLS LAST, totalprice NULLS LAST, paymentMethod NULLS LAST, cardNumber NULLS LAST) = 1)"""

# Without names and addresses, which may come from any of a person's rows.
CUSTOMER_MASTER_TOTALS_SQL = f"""WITH RECURSIVE {_FIRST_SALES}, c AS (
  SELECT DISTINCT customerID, nullif(lower(regexp_replace(email_address, '^\\s+|\\s+$', '', 'g')), '') AS k
  FROM sales_customers WHERE customerID IS NOT NULL),
link AS (SELECT DISTINCT a.customerID AS a, b.customerID AS b FROM c a JOIN c b USING (k)),
reach(a, b) AS (SELECT customerID, customerID FROM c UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
person AS (SELECT a AS customerID, min(b) AS master_id FROM reach GROUP BY 1)
SELECT master_id, list_sort(list(DISTINCT person.customerID)) AS customer_ids, count(transactionID) AS orders,
       round(coalesce(sum(coalesce(totalprice, 0)), 0), 2)::DOUBLE AS revenue
FROM person LEFT JOIN sales USING (customerID) GROUP BY 1"""

REPAIRED_SALES_SQL = f"""WITH t AS (
  SELECT *, {_PRODUCT_KEY} AS k FROM (SELECT DISTINCT * FROM sales_transactions WHERE transactionID IS NOT NULL)),
known AS (SELECT franchiseID, k, dateTime, max(unitprice) AS p FROM t
          WHERE unitprice IS NOT NULL AND dateTime IS NOT NULL AND franchiseID IS NOT NULL GROUP BY 1, 2, 3),
priced AS (
  SELECT t.*, coalesce(t.unitprice, CASE WHEN quantity <> 0 AND totalprice IS NOT NULL THEN
      sign(totalprice) * sign(quantity) * ((2 * abs(totalprice * 100)::HUGEINT + abs(quantity)) // (2 * abs(quantity))) / 100.0
    ELSE known.p END) AS price
  FROM t ASOF LEFT JOIN known ON t.franchiseID = known.franchiseID AND t.k = known.k AND t.dateTime >= known.dateTime),
r AS (SELECT *, coalesce(totalprice, price * quantity) AS total FROM priced)
SELECT transactionID, customerID, franchiseID, dateTime, product, quantity, price::DOUBLE AS unitprice,
       total::DOUBLE AS totalprice, paymentMethod, cardNumber,
       CASE WHEN unitprice IS NULL AND price IS NOT NULL AND totalprice IS NULL AND total IS NOT NULL THEN 'both'
            WHEN unitprice IS NULL AND price IS NOT NULL THEN 'unitprice'
            WHEN totalprice IS NULL AND total IS NOT NULL THEN 'totalprice' ELSE 'none' END AS repair
FROM r"""

CARD_TRAVEL_ALERTS_SQL = """WITH place AS (
  SELECT DISTINCT franchiseID, latitude AS lat, longitude AS lon FROM sales_franchises
  WHERE franchiseID IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
u AS (SELECT DISTINCT cardNumber, dateTime, transactionID, franchiseID FROM sales_transactions
      WHERE cardNumber IS NOT NULL AND dateTime IS NOT NULL AND transactionID IS NOT NULL
        AND franchiseID IN (SELECT franchiseID FROM place)),
p AS (SELECT *, lag(transactionID) OVER w AS pt, lag(franchiseID) OVER w AS pf,
             (epoch_us(dateTime) - epoch_us(lag(dateTime) OVER w)) / 3.6e9 AS hours
      FROM u WINDOW w AS (PARTITION BY cardNumber ORDER BY dateTime, transactionID, franchiseID)),
d AS (SELECT a.franchiseID AS pf, b.franchiseID AS franchiseID,
             CASE WHEN a.franchiseID = b.franchiseID THEN 0 ELSE
             min(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) END AS km
      FROM place a, place b GROUP BY 1, 2)
SELECT lpad((abs(cardNumber) % 10000)::VARCHAR, 4, '0') AS card_last4, pt AS previous_transactionID,
       pf AS previous_franchiseID, transactionID, franchiseID, dateTime, hours, km AS distance_km
FROM p JOIN d USING (pf, franchiseID) WHERE km > 900 * hours"""

FRANCHISE_SALES_ANOMALIES_SQL = f"""WITH {_FIRST_SALES}, {_LOCATED}, d AS (
  SELECT franchiseID, dateTime::DATE AS sale_date, count(*) AS orders, {_CENTS} AS c FROM located GROUP BY 1, 2),
cal AS (SELECT franchiseID, unnest(generate_series(min(sale_date), (SELECT max(sale_date) FROM d), INTERVAL 1 DAY))::DATE AS sale_date
        FROM d GROUP BY 1),
l AS (SELECT franchiseID, sale_date, coalesce(orders, 0) AS orders, coalesce(c, 0)::HUGEINT AS c
      FROM cal LEFT JOIN d USING (franchiseID, sale_date)),
w AS (SELECT *, count(*) OVER w AS n, sum(c) OVER w AS s, sum(c * c) OVER w AS q FROM l
      WINDOW w AS (PARTITION BY franchiseID ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
r AS (SELECT franchiseID, sale_date, orders, c::DOUBLE / 100 AS revenue, s::DOUBLE / 2800 AS expected,
             (28 * c - s)::DOUBLE / nullif(sqrt((28 * q - s * s)::DOUBLE), 0) AS deviation
      FROM w WHERE n = 28)
SELECT * FROM r WHERE abs(deviation) >= 3 OR (deviation IS NULL AND abs(revenue - expected) > 0.0001)"""

REVIEW_SENTIMENT_BY_MONTH_SQL = """WITH w AS (
  SELECT franchiseID, year(review_date)::INT AS year, month(review_date)::INT AS month,
         regexp_extract_all(lower(coalesce(review, '')), '\\p{L}+') AS ws
  FROM media_customer_reviews WHERE new_id IS NOT NULL AND franchiseID IS NOT NULL AND review_date IS NOT NULL),
b AS (SELECT *, len(list_filter(ws, lambda x: x IN ('good', 'great', 'excellent', 'delicious', 'tasty', 'lovely',
                      'friendly', 'fresh', 'warm', 'clean', 'pleasant')))
              - len(list_filter(ws, lambda x: x IN ('bad', 'awful', 'stale', 'dry', 'hard', 'burnt', 'slow',
                      'dirty', 'rude', 'waited', 'steep'))) AS balance FROM w)
SELECT franchiseID, year, month, count(*) AS reviews, count(*) FILTER (balance > 0) AS praise,
       count(*) FILTER (balance < 0) AS complaints, count(*) FILTER (balance > 0) / count(*) AS praise_share,
       count(*) FILTER (balance < 0) / count(*) AS complaint_share
FROM b GROUP BY 1, 2, 3"""

REVIEW_SEARCH_SQL = """WITH p AS (
  SELECT row_number() OVER () AS id, *, regexp_extract_all(lower(chunked_text), '\\p{L}+') AS ws
  FROM (SELECT DISTINCT * FROM media_gold_reviews_chunked WHERE chunk_id IS NOT NULL)),
s AS (SELECT count(*) AS n_all, avg(len(ws)) AS mean FROM p),
q AS (SELECT question, unnest(string_split(question, ' ')) AS word
      FROM (VALUES ('slow service'), ('dry croissant'), ('friendly staff')) v(question)),
f AS (SELECT id, word, count(*) AS f FROM (SELECT id, unnest(ws) AS word FROM p) GROUP BY 1, 2),
n AS (SELECT word, count(*) AS n FROM f GROUP BY 1),
r AS (SELECT question, id, round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f
                                     / (f + 1.2 * (0.25 + 0.75 * len(ws) / mean))), 6) AS score
      FROM q JOIN f USING (word) JOIN n USING (word) JOIN p USING (id), s GROUP BY 1, 2),
k AS (SELECT *, rank() OVER (PARTITION BY question ORDER BY score DESC)::INT AS position FROM r)
SELECT question, position, score, chunk_id, franchiseID::BIGINT AS franchiseID, review_date AS gold_review_date,
       chunked_text, review_uri
FROM k JOIN p USING (id) WHERE position <= 10"""


# ---------------------------------------------------------------- models
def customer_kmeans_segments(spark, source_dir):
    """Customer segments from k-means on recency, frequency and spend."""
    return models.customer_kmeans_segments(sales(spark, source_dir, ["customerID", "dateTime", "totalprice"]))


def daily_demand_forecast(spark, source_dir):
    """Units per franchise and product for each of the next fourteen days."""
    return models.daily_demand_forecast(sales(spark, source_dir, ["franchiseID", "dateTime", "product", "quantity"]))


def customer_churn_scores(spark, source_dir):
    """Each customer's probability of no purchase in the next ninety days."""
    return models.customer_churn_scores(sales(spark, source_dir, ["customerID", "dateTime", "totalprice"]),
                                        silver_customers(_read(spark, source_dir, "sales_customers")))


def product_recommendations(spark, source_dir):
    """Top products per customer from implicit-feedback ALS."""
    return models.product_recommendations(sales(spark, source_dir, ["customerID", "product"]))


def review_topic_clusters(spark, source_dir):
    """Topics of reviews and chunks per franchise, labelled praise, complaint or mixed."""
    return models.review_topic_clusters(_reviews(spark, source_dir), _chunks(spark, source_dir))

PRODUCT_PAIR_AFFINITY_SQL = f"""WITH {_SALES},
b AS (SELECT DISTINCT customerID, dateTime::DATE AS day, {_PRODUCT_KEY} AS product_key
      FROM sales WHERE customerID IS NOT NULL AND dateTime IS NOT NULL),
nb AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT customerID, day FROM b)),
single AS (SELECT product_key, count(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.product_key AS a, y.product_key AS c, count(*) AS k
          FROM b x JOIN b y ON x.customerID = y.customerID AND x.day = y.day AND x.product_key < y.product_key
          GROUP BY 1, 2)
SELECT a AS product_a, c AS product_b, k AS "both", k / baskets AS support, k / sa.n AS confidence_a_b,
       k / sc.n AS confidence_b_a, (k / baskets) / ((sa.n / baskets) * (sc.n / baskets)) AS lift
FROM pairs CROSS JOIN nb JOIN single sa ON sa.product_key = a JOIN single sc ON sc.product_key = c"""
