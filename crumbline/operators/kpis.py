"""Gold KPIs over the reporting view of the wide table (one row per sale, nulls filled).

Money is summed exactly in cents and returned as a double rounded half up to 2 decimals,
so results do not depend on how the rows are partitioned. Every aggregate runs as a
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.functions.columns import cents_to_money, money_avg, money_sum, sum_cents
from crumbline.operators.cleaning import lookup
from crumbline.operators.ranking import rank_desc

GOLD_TABLES = ("total_revenue", "franchise_revenue", "monthly_revenue", "customer_spending",
               "payment_method", "avg_order_value", "product_orders", "product_performance",
               "total_orders")


def total_revenue(view: DataFrame) -> DataFrame:
    """Revenue over all sales; null when there are none."""
    return view.agg(money_sum("total_price").alias("total_revenue"))


def franchise_revenue(view: DataFrame) -> DataFrame:
    """Revenue per franchise name; stores sharing a name are merged."""
    return view.groupBy("franchise_name").agg(money_sum("total_price").alias("franchise_revenue"))


def franchise_revenue_by_store(sales: DataFrame, names: DataFrame) -> DataFrame:
    """``franchise_revenue`` from raw sales and one name per store id.

    Sales are added up per store first, so the join handles one row a store and no hot store's sales.
    """
    stores = sales.groupBy("franchiseID").agg(sum_cents("totalprice").alias("cents"))
    return (lookup(stores, names, "franchiseID")
            .groupBy(F.coalesce("franchise_name", F.lit("Unknown")).alias("franchise_name"))
            .agg(cents_to_money(F.sum("cents")).alias("franchise_revenue")))


def monthly_revenue(view: DataFrame) -> DataFrame:
    """Revenue per calendar (year, month) that has sales."""
    return view.groupBy("year", "month").agg(money_sum("total_price").alias("monthly_revenue"))


def customer_spending(view: DataFrame) -> DataFrame:
    """Spend per customer id with sales (filled ids merge into customer 0)."""
    return view.groupBy("customerID").agg(money_sum("total_price").alias("total_spent"))


def payment_method_usage(view: DataFrame) -> DataFrame:
    """Number of sales per payment method string, exactly as stored."""
    return view.groupBy("paymentMethod").agg(F.count("transactionID").alias("usage_count"))


def avg_order_value(view: DataFrame) -> DataFrame:
    """Revenue in cents over the number of sales, rounded half up exactly; null without sales."""
    return view.agg(money_avg(sum_cents("total_price"), F.count("transactionID"))
                    .alias("avg_order_value"))


def product_orders(view: DataFrame) -> DataFrame:
    """Number of sales per product string."""
    return view.groupBy("product").agg(F.count("transactionID").alias("total_orders"))


def product_performance(view: DataFrame) -> DataFrame:
    """Units and revenue per product string."""
    return view.groupBy("product").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        money_sum("total_price").alias("total_revenue"))


def total_orders(view: DataFrame) -> DataFrame:
    """Number of sales (non-null transaction ids)."""
    return view.agg(F.count("transactionID").alias("total_orders"))


# ---------------------------------------------------------------- all nine from one scan
# What the nine KPIs group sales by; every sale counts once in each of these groupings.
GROUPINGS = {"all": (), "franchise": ("franchise_name",), "month": ("year", "month"), "customer": ("customerID",),
             "payment": ("paymentMethod",), "product": ("product",)}


def kpi_sums(view: DataFrame, by: str) -> DataFrame:
    """Orders, units and cents of the sales in ``view`` for each grouping and each value of column ``by``.

    One pass over the sales (grouping sets). Columns: ``grouped_by``, the groupings' columns (null where a row isn't
    grouped by them), ``orders, units, cents``, ``by``. Sums of different parts of the sales can be added up.
    """
    columns = [c for keys in GROUPINGS.values() for c in keys]
    # A column outside a row's grouping has grouping() = 1; the first column of each grouping tells them apart.
    name = F.coalesce(*[F.when(F.grouping(keys[0]) == 0, F.lit(name)) for name, keys in GROUPINGS.items() if keys], F.lit("all"))
    sets = [[F.col(by), *map(F.col, keys)] for keys in GROUPINGS.values()]
    sums = view.groupingSets(sets, by, *columns).agg(
        name.alias("grouped_by"), F.count("transactionID").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"), sum_cents("total_price").alias("cents"))
    return sums.select("grouped_by", *columns, "orders", "units", "cents", by)


def gold_kpis(sums: DataFrame) -> dict[str, DataFrame]:
    """The nine gold tables by name, added up from ``kpi_sums``."""
    def added(grouping: str, **values: Column) -> DataFrame:
        return (sums.where(F.col("grouped_by") == grouping).groupBy(*GROUPINGS[grouping])
                .agg(*[value.alias(name) for name, value in values.items()]))

    orders, units, cents = F.sum("orders"), F.sum("units"), F.sum("cents")
    return {
        "total_revenue": added("all", total_revenue=cents_to_money(cents)),
        "franchise_revenue": added("franchise", franchise_revenue=cents_to_money(cents)),
        "monthly_revenue": added("month", monthly_revenue=cents_to_money(cents)),
        "customer_spending": added("customer", total_spent=cents_to_money(cents)),
        "payment_method": added("payment", usage_count=orders),
        "avg_order_value": added("all", avg_order_value=money_avg(cents, orders)),
        "product_orders": added("product", total_orders=orders),
        "product_performance": added("product", total_quantity=units, total_revenue=cents_to_money(cents)),
        "total_orders": added("all", total_orders=F.coalesce(orders, F.lit(0))),
    }


# ---------------------------------------------------------------- ordered reports
def franchises_by_revenue(revenue: DataFrame) -> DataFrame:
    """Franchise revenue, highest first, ties broken by name."""
    return revenue.orderBy(F.desc("franchise_revenue"), F.asc("franchise_name"))


def customers_by_spend(spending: DataFrame) -> DataFrame:
    return spending.orderBy(F.desc("total_spent"), F.asc("customerID"))


def payments_by_usage(usage: DataFrame) -> DataFrame:
    return usage.orderBy(F.desc("usage_count"), F.asc("paymentMethod"))


def franchise_revenue_ranked(revenue: DataFrame) -> DataFrame:
    return rank_desc(revenue, "franchise_revenue", "revenue_rank")


def customer_spend_ranked(spending: DataFrame) -> DataFrame:
    return rank_desc(spending, "total_spent", "spend_rank")


def payment_method_ranked(usage: DataFrame) -> DataFrame:
    return rank_desc(usage, "usage_count", "usage_rank")


def preview_rows(df: DataFrame, n: int = 20, order_by: str = "transactionID") -> DataFrame:
    """The first ``n`` rows by a key: a repeatable preview (top-k, not a full sort)."""
    return df.orderBy(order_by).limit(n)
