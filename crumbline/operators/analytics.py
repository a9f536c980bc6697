"""Sales analytics over ``sales`` frames: one row per sale with raw source values.

Revenue is always ``totalprice`` with null as 0, summed exactly in cents and rounded half up
to 2 decimals only at the end. Aggregate first, then window over the (small) aggregates;
where an ordered scan runs over sale rows it goes through ``ordered`` so a hot franchise or
customer is split into chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions.columns import (
    card_last4, cents, cents_to_money, half_up_quotient, haversine_km, iso_day_of_week, iso_year,
    money_avg, money_sum, product_key, method_key, sum_cents,
)
from crumbline.model import SALE_COLUMNS
from crumbline.operators.cleaning import lookup
from crumbline.operators.ordered import latest_value, prior_max, previous_value, sessions

UNKNOWN = "Unknown"


def _orders_revenue():
    return [F.count(F.lit(1)).alias("orders"), money_sum("totalprice").alias("revenue")]


def _units():
    return F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("dateTime").isNotNull())


def _located(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("franchiseID").isNotNull() & F.col("dateTime").isNotNull())


# ---------------------------------------------------------------- calendar
def daily_franchise_sales(sales: DataFrame) -> DataFrame:
    return (_located(sales).groupBy("franchiseID", F.to_date("dateTime").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("orders"), _units(), money_sum("totalprice").alias("revenue")))


def weekly_revenue_iso(sales: DataFrame) -> DataFrame:
    return (_dated(sales).groupBy(iso_year("dateTime").alias("iso_year"),
                                  F.weekofyear("dateTime").alias("iso_week"))
            .agg(*_orders_revenue()))


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    return (_dated(sales).groupBy(iso_day_of_week("dateTime").alias("day_of_week"),
                                  F.hour("dateTime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), sum_cents("totalprice").alias("_c"))
            .select("day_of_week", "hour", "orders", cents_to_money(F.col("_c")).alias("revenue"),
                    money_avg(F.col("_c"), F.col("orders")).alias("avg_sale")))


def franchise_monthly_growth(sales: DataFrame) -> DataFrame:
    """Revenue per franchise and month, the previous calendar month's revenue and the growth."""
    monthly = (_located(sales)
               .groupBy("franchiseID", F.year("dateTime").alias("year"), F.month("dateTime").alias("month"))
               .agg(sum_cents("totalprice").alias("_c")))
    monthly = monthly.withColumn("_ym", F.col("year") * 12 + F.col("month") - 1)
    prev = monthly.select("franchiseID", (F.col("_ym") + 1).alias("_ym"), F.col("_c").alias("_pc"))
    out = monthly.join(prev, ["franchiseID", "_ym"], "left")
    return out.select(
        "franchiseID", "year", "month",
        cents_to_money(F.col("_c")).alias("revenue"),
        cents_to_money(F.col("_pc")).alias("prev_revenue"),
        F.when(F.col("_pc").isNull() | (F.col("_pc") == 0), F.lit(None).cast("double"))
        .otherwise((F.col("_c") - F.col("_pc")).cast("double") / F.col("_pc")).alias("growth"))


def franchise_running_revenue(sales: DataFrame) -> DataFrame:
    daily = (_located(sales).groupBy("franchiseID", F.to_date("dateTime").alias("sale_date"))
             .agg(sum_cents("totalprice").alias("_c")))
    upto = Window.partitionBy("franchiseID").orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return daily.select("franchiseID", "sale_date", cents_to_money(F.col("_c")).alias("day_revenue"),
                        cents_to_money(F.sum("_c").over(upto)).alias("running_revenue"))


def rolling_7day_franchise_revenue(sales: DataFrame) -> DataFrame:
    """Seven-day windows starting at every midnight; a sale counts in the seven that hold it."""
    daily = (_located(sales).groupBy("franchiseID", F.to_date("dateTime").alias("_d"))
             .agg(F.count(F.lit(1)).alias("_o"), sum_cents("totalprice").alias("_c")))
    starts = daily.withColumn("_start", F.explode(F.sequence(F.date_sub("_d", 6), F.col("_d"))))
    agg = starts.groupBy("franchiseID", "_start").agg(F.sum("_o").alias("orders"),
                                                      F.sum("_c").alias("_c"))
    start_ts = F.col("_start").cast("timestamp")
    return agg.select("franchiseID", start_ts.alias("window_start"),
                      (start_ts + F.expr("INTERVAL 7 DAYS")).alias("window_end"),
                      F.col("orders").cast("long"), cents_to_money(F.col("_c")).alias("revenue"))


def returns_summary(sales: DataFrame) -> DataFrame:
    returns = _located(sales).where(F.col("quantity") < 0)
    return (returns.groupBy("franchiseID", F.year("dateTime").alias("year"),
                            F.month("dateTime").alias("month"))
            .agg(F.count(F.lit(1)).alias("return_lines"),
                 (-F.sum("quantity")).cast("long").alias("units_returned"),
                 (-sum_cents("totalprice")).alias("_c"))
            .select("franchiseID", "year", "month", "return_lines", "units_returned",
                    cents_to_money(F.col("_c")).alias("refund_value")))


def unit_price_changes(sales: DataFrame) -> DataFrame:
    """Sales whose unit price differs from the previous sale of the product at the franchise."""
    rows = (sales.where(F.col("franchiseID").isNotNull() & F.col("dateTime").isNotNull()
                        & F.col("unitprice").isNotNull())
            .withColumn("product_key", product_key("product")))
    rows = previous_value(rows, ["franchiseID", "product_key"], ["dateTime", "transactionID"],
                          F.date_trunc("hour", "dateTime"), "unitprice", "old_price")
    return (rows.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("unitprice")))
            .select("franchiseID", "product_key", "transactionID", F.col("dateTime").alias("changed_at"),
                    F.col("old_price").cast("double"), F.col("unitprice").cast("double").alias("new_price")))


def backdated_sales(sales: DataFrame, hours: int = 24) -> DataFrame:
    """Sales timed more than ``hours`` before the latest sale numbered earlier."""
    rows = prior_max(_dated(sales).select("transactionID", "franchiseID", "dateTime"),
                     "transactionID", "dateTime", "prior_max")
    lag_hours = (F.unix_micros("prior_max") - F.unix_micros("dateTime")) / F.lit(3_600_000_000.0)
    return (rows.where(F.col("prior_max").isNotNull()
                       & ((F.unix_micros("prior_max") - F.unix_micros("dateTime"))
                          > hours * 3_600_000_000))
            .select("transactionID", "franchiseID", "dateTime", "prior_max",
                    lag_hours.alias("lag_hours")))


def customer_sessions(sales: DataFrame, gap_minutes: int = 30) -> DataFrame:
    rows = sales.where(F.col("customerID").isNotNull() & F.col("dateTime").isNotNull())
    rows = sessions(rows, "customerID", "dateTime", "transactionID", gap_minutes * 60)
    return (rows.groupBy("customerID", "session_no")
            .agg(F.min("dateTime").alias("session_start"), F.max("dateTime").alias("session_end"),
                 F.count(F.lit(1)).alias("sales"),
                 F.count_distinct("franchiseID").alias("franchises"),
                 money_sum("totalprice").alias("revenue"))
            .drop("session_no"))


# ---------------------------------------------------------------- customers
def customer_rfm(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("customerID").isNotNull())
    as_of = sales.agg(F.max("dateTime")).scalar()
    per = rows.groupBy("customerID").agg(F.max("dateTime").alias("last_purchase"),
                                         F.count(F.lit(1)).alias("frequency"),
                                         money_sum("totalprice").alias("monetary"))
    days = F.floor((F.unix_micros(as_of) - F.unix_micros("last_purchase")) / F.lit(86_400_000_000))
    return per.select("customerID", "last_purchase", days.cast("int").alias("recency_days"),
                      "frequency", "monetary")


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("customerID").isNotNull() & F.col("dateTime").isNotNull())
    active = rows.select("customerID", (F.year("dateTime") * 12 + F.month("dateTime") - 1)
                         .alias("_ym")).distinct()
    first = active.groupBy("customerID").agg(F.min("_ym").alias("_cohort"))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(first, "customerID")
            .groupBy("_cohort", (F.col("_ym") - F.col("_cohort")).alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "_cohort")
            .select((F.floor(F.col("_cohort") / 12)).cast("int").alias("cohort_year"),
                    (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int"), "active_customers", "cohort_size"))


def repeat_customer_rate(sales: DataFrame) -> DataFrame:
    per = (sales.where(F.col("customerID").isNotNull() & F.col("franchiseID").isNotNull())
           .groupBy("franchiseID", "customerID").agg(F.count(F.lit(1)).alias("_n")))
    return (per.groupBy("franchiseID")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("_n") >= 2).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def customer_home_franchise(sales: DataFrame) -> DataFrame:
    per = (sales.where(F.col("customerID").isNotNull() & F.col("franchiseID").isNotNull())
           .groupBy("customerID", "franchiseID").agg(F.count(F.lit(1)).alias("visits")))
    totals = per.groupBy("customerID").agg(F.max("visits").alias("_best"), F.sum("visits").alias("_all"))
    return (per.join(totals, "customerID").where(F.col("visits") == F.col("_best"))
            .select("customerID", "franchiseID", "visits",
                    (F.col("visits") / F.col("_all")).alias("share")))


# ---------------------------------------------------------------- products and payments
def normalized_product_revenue(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(product_key("product").alias("product_key"))
            .agg(F.count(F.lit(1)).alias("orders"), _units(), money_sum("totalprice").alias("revenue")))


def normalized_payment_usage(sales: DataFrame) -> DataFrame:
    return sales.groupBy(method_key("paymentMethod").alias("method_key")).agg(*_orders_revenue())


def product_payment_cube(sales: DataFrame) -> DataFrame:
    rows = sales.select(F.coalesce("product", F.lit(UNKNOWN)).alias("product"),
                        F.coalesce("paymentMethod", F.lit(UNKNOWN)).alias("paymentMethod"), "totalprice")
    return (rows.cube("product", "paymentMethod")
            .agg(F.grouping("product").cast("boolean").alias("all_products"),
                 F.grouping("paymentMethod").cast("boolean").alias("all_methods"),
                 *_orders_revenue())
            .select("product", "paymentMethod", "all_products", "all_methods", "orders", "revenue"))


def product_quarter_pivot(sales: DataFrame) -> DataFrame:
    rows = _dated(sales).select("product", F.year("dateTime").alias("year"),
                                F.quarter("dateTime").alias("_q"), "totalprice")
    pivot = rows.groupBy("product", "year").pivot("_q", [1, 2, 3, 4]).agg(sum_cents("totalprice"))
    return pivot.select("product", "year", *[cents_to_money(F.col(str(q))).alias(f"q{q}_revenue")
                                             for q in (1, 2, 3, 4)])


def top_products_per_franchise(sales: DataFrame, k: int = 3) -> DataFrame:
    per = (sales.where(F.col("franchiseID").isNotNull())
           .groupBy("franchiseID", "product").agg(sum_cents("totalprice").alias("_c")))
    w = Window.partitionBy("franchiseID").orderBy(F.desc("_c"))
    return (per.withColumn("product_rank", F.rank().over(w)).where(F.col("product_rank") <= k)
            .select("franchiseID", "product", cents_to_money(F.col("_c")).alias("revenue"),
                    F.col("product_rank").cast("int")))


def product_revenue_share(sales: DataFrame) -> DataFrame:
    per = (sales.where(F.col("franchiseID").isNotNull())
           .groupBy("franchiseID", "product").agg(sum_cents("totalprice").alias("_c")))
    totals = per.groupBy("franchiseID").agg(F.sum("_c").alias("_t"))
    return (per.join(totals, "franchiseID")
            .select("franchiseID", "product", cents_to_money(F.col("_c")).alias("revenue"),
                    F.when(F.col("_t") == 0, F.lit(None).cast("double"))
                    .otherwise(F.col("_c").cast("double") / F.col("_t")).alias("share")))


def revenue_geo_rollup(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue by customer country and state, with country subtotals and a grand total."""
    geo = customers.select("customerID", "country", "state")
    rows = (lookup(sales, geo, "customerID")
            .select(F.coalesce("country", F.lit(UNKNOWN)).alias("country"),
                    F.coalesce("state", F.lit(UNKNOWN)).alias("state"), "totalprice"))
    agg = rows.rollup("country", "state").agg(F.grouping_id().alias("_g"), *_orders_revenue())
    level = (F.when(F.col("_g") == 0, F.lit("state")).when(F.col("_g") == 1, F.lit("country"))
             .otherwise(F.lit("total")))
    return agg.select(level.alias("level"), "country", "state", "orders", "revenue")


def product_pair_affinity(sales: DataFrame) -> DataFrame:
    """Products bought together by a customer on one day: pair counts, confidence and lift.

    Baskets are first reduced to their distinct product sets and counted by set, so each
    distinct set (not each basket) lists its pairs; a set's pairs come from its own sorted
    array, never from a join of a group with itself.
    """
    baskets = (sales.where(F.col("customerID").isNotNull() & F.col("dateTime").isNotNull())
               .groupBy("customerID", F.to_date("dateTime").alias("_day"))
               .agg(F.array_sort(F.collect_set(product_key("product"))).alias("_set")))
    sets = baskets.groupBy("_set").agg(F.count(F.lit(1)).alias("_n"))
    total = sets.agg(F.sum("_n")).scalar()
    singles = (sets.select(F.explode("_set").alias("product"), "_n")
               .groupBy("product").agg(F.sum("_n").alias("_with")))
    pairs = sets.select(
        F.explode(F.flatten(F.transform(
            "_set", lambda a, i: F.transform(F.slice("_set", i + 2, F.size("_set")),
                                             lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("_p"),
        "_n")
    both = pairs.groupBy(F.col("_p.a").alias("product_a"), F.col("_p.b").alias("product_b")).agg(
        F.sum("_n").alias("both"))
    a = singles.select(F.col("product").alias("product_a"), F.col("_with").alias("_wa"))
    b = singles.select(F.col("product").alias("product_b"), F.col("_with").alias("_wb"))
    out = both.join(a, "product_a").join(b, "product_b")
    support = F.col("both") / total
    return out.select(
        "product_a", "product_b", F.col("both").cast("long"), support.alias("support"),
        (F.col("both") / F.col("_wa")).alias("confidence_a_b"),
        (F.col("both") / F.col("_wb")).alias("confidence_b_a"),
        (support / ((F.col("_wa") / total) * (F.col("_wb") / total))).alias("lift"))


# ---------------------------------------------------------------- suppliers and franchises
def supplier_revenue_exposure(sales: DataFrame, franchises_one: DataFrame, suppliers_one: DataFrame,
                              franchises: DataFrame) -> DataFrame:
    """Revenue of the franchises each supplier supplies (any one franchise row per id)."""
    per_franchise = (sales.where(F.col("franchiseID").isNotNull())
                     .groupBy("franchiseID").agg(F.count(F.lit(1)).alias("_o"),
                                                 sum_cents("totalprice").alias("_c")))
    supplied = franchises_one.select("franchiseID", "supplierID").where(F.col("supplierID").isNotNull())
    revenue = (supplied.join(per_franchise, "franchiseID")
               .groupBy("supplierID").agg(F.sum("_o").alias("_o"), F.sum("_c").alias("_c")))
    named = (franchises.where(F.col("supplierID").isNotNull())
             .groupBy("supplierID").agg(F.count_distinct("franchiseID").alias("franchises")))
    return (named.join(revenue, "supplierID", "left")
            .join(suppliers_one.select("supplierID", "supplier_name"), "supplierID", "left")
            .select("supplierID", "supplier_name", "franchises",
                    F.coalesce("_o", F.lit(0)).cast("long").alias("orders"),
                    cents_to_money(F.coalesce("_c", F.lit(0))).alias("revenue")))


def ingredient_revenue(sales: DataFrame, franchises_one: DataFrame, suppliers_one: DataFrame) -> DataFrame:
    ingredient = (franchises_one.select("franchiseID", "supplierID")
                  .join(suppliers_one.select("supplierID", "ingredient"), "supplierID", "left")
                  .select("franchiseID", "ingredient"))
    stores = sales.groupBy("franchiseID").agg(F.count(F.lit(1)).alias("_o"), sum_cents("totalprice").alias("_c"))
    return (lookup(stores, ingredient, "franchiseID")
            .groupBy(F.coalesce("ingredient", F.lit(UNKNOWN)).alias("ingredient"))
            .agg(F.sum("_o").alias("orders"), cents_to_money(F.sum("_c")).alias("revenue")))


def franchise_supplier_distance(franchises: DataFrame, suppliers: DataFrame) -> DataFrame:
    f = (franchises.select("franchiseID", "franchise_latitude", "franchise_longitude", "supplierID")
         .where(F.col("franchise_latitude").isNotNull() & F.col("franchise_longitude").isNotNull())
         .distinct())
    s = (suppliers.select("supplierID", "supplier_latitude", "supplier_longitude")
         .where(F.col("supplier_latitude").isNotNull() & F.col("supplier_longitude").isNotNull())
         .distinct())
    d = haversine_km(F.col("franchise_latitude"), F.col("franchise_longitude"),
                     F.col("supplier_latitude"), F.col("supplier_longitude"))
    return (f.join(s, "supplierID")
            .groupBy("franchiseID", "franchise_latitude", "franchise_longitude", "supplierID")
            .agg(F.min(d).alias("distance_km")))


def namesake_franchises(franchises: DataFrame) -> DataFrame:
    ids = (franchises.where(F.col("franchise_name").isNotNull())
           .select("franchise_name", "franchiseID").distinct())
    return (ids.groupBy("franchise_name")
            .agg(F.array_sort(F.collect_list("franchiseID")).alias("franchise_ids"),
                 F.count(F.lit(1)).alias("n_franchises"))
            .where(F.col("n_franchises") >= 2))


# ---------------------------------------------------------------- watch and repair
def franchise_sales_anomalies(sales: DataFrame, days: int = 28, limit: float = 3.0) -> DataFrame:
    """Days on which a store's revenue lies ``limit`` standard deviations off its last ``days`` days.

    A store's calendar runs from its first sale to the latest sale of any store; days without
    sales count as zero. Sums are exact in cents, so a constant level has a spread of exactly 0.
    """
    daily = (_located(sales).groupBy("franchiseID", F.to_date("dateTime").alias("sale_date"))
             .agg(F.count(F.lit(1)).alias("orders"), sum_cents("totalprice").alias("_cents")))
    latest = daily.agg(F.max("sale_date")).scalar()
    calendar = (daily.groupBy("franchiseID").agg(F.min("sale_date").alias("_from"))
                .select("franchiseID", F.explode(F.sequence("_from", latest)).alias("sale_date")))
    level = calendar.join(daily, ["franchiseID", "sale_date"], "left").select(
        "franchiseID", "sale_date", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("_cents", F.lit(0)).cast("decimal(18,0)").alias("_c"))
    before = Window.partitionBy("franchiseID").orderBy("sale_date").rowsBetween(-days, -1)
    level = level.select("*", F.count(F.lit(1)).over(before).alias("_n"), F.sum("_c").over(before).alias("_sum"),
                         F.sum(F.col("_c") * F.col("_c")).over(before).alias("_squares"))
    # days * (revenue - expected) and days * spread, both in cents
    off = (F.col("_c") * days - F.col("_sum")).cast("double")
    spread = F.sqrt((F.col("_squares") * days - F.col("_sum") * F.col("_sum")).cast("double"))
    return (level.where(F.col("_n") == days)
            .select("franchiseID", "sale_date", "orders", cents_to_money(F.col("_c")).alias("revenue"),
                    (F.col("_sum").cast("double") / (100.0 * days)).alias("expected"),
                    (off / F.nullif(spread, F.lit(0.0))).alias("deviation"), off.alias("_off"))
            .where((F.abs("deviation") >= limit) | (F.col("deviation").isNull() & (F.col("_off") != 0)))
            .drop("_off"))


def repaired_sales(txn: DataFrame, priced: DataFrame | None = None) -> DataFrame:
    """Cleaned sales with missing prices and totals filled, and ``repair`` naming what was filled.

    A missing price comes from total and quantity, else from the store's last price of the product
    by then; a missing total from price and quantity. Present values never change. ``priced`` may give
    the same sales with their copies, which spares removing these again to find prices.
    """
    keys = ["franchiseID", "_product", "dateTime"]
    quantity = F.col("quantity")
    own = cents_to_money(half_up_quotient(cents("totalprice") * F.signum(quantity).cast("long"), F.abs(quantity)))
    rows = txn.withColumns({"_product": product_key("product"), "_price": F.coalesce("unitprice", own)})
    placed = F.col("franchiseID").isNotNull() & F.col("dateTime").isNotNull()
    open_ = placed & F.col("_price").isNull()
    known = (txn if priced is None else priced).withColumn("_product", product_key("product"))
    last = latest_value(known.where(placed & F.col("unitprice").isNotNull()), rows.where(open_),
                        ["franchiseID", "_product"], "dateTime", "unitprice")
    # Only sales without a price of their own meet the last known ones; the others aren't moved.
    looked_up = (rows.where(open_).join(last.withColumnRenamed("unitprice", "_last_price"), keys, "left")
                 .unionByName(rows.where(~open_), allowMissingColumns=True))
    price = F.coalesce("_price", "_last_price")
    total = F.coalesce("totalprice", cents_to_money(cents(price) * quantity))
    new_price = F.col("unitprice").isNull() & price.isNotNull()
    new_total = F.col("totalprice").isNull() & total.isNotNull()
    repair = (F.when(new_price & new_total, "both").when(new_price, "unitprice")
              .when(new_total, "totalprice").otherwise("none"))
    filled = {"unitprice": price, "totalprice": total}
    return looked_up.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in SALE_COLUMNS],
                            repair.alias("repair"))


FASTEST_KMH = 900
_FARTHEST_KM = 20_016  # half the way round the earth


def card_travel_alerts(txn: DataFrame, franchises: DataFrame) -> DataFrame:
    """Uses of a card too far from its previous use for the time between them.

    A store with several positions counts with the closest. Pairs so long apart that any distance
    can be covered, and pairs in one store, leave before distances are computed.
    """
    places = (franchises.where(F.col("franchise_latitude").isNotNull() & F.col("franchise_longitude").isNotNull())
              .groupBy("franchiseID")
              .agg(F.collect_set(F.struct(F.col("franchise_latitude").alias("lat"),
                                          F.col("franchise_longitude").alias("lon"))).alias("_places")))
    use = ["cardNumber", "dateTime", "transactionID", "franchiseID"]
    uses = (txn.select(*use).dropna().distinct().join(places.select("franchiseID"), "franchiseID", "left_semi")
            .withColumn("_use", F.struct("dateTime", "transactionID", "franchiseID")))
    pairs = previous_value(uses, ["cardNumber"], use[1:], F.to_date("dateTime"), "_use", "_before")
    hours = (F.unix_micros("dateTime") - F.unix_micros("_before.dateTime")) / F.lit(3.6e9)
    near = (pairs.withColumn("hours", hours)
            .where((F.col("_before.franchiseID") != F.col("franchiseID"))
                   & (F.col("hours") * FASTEST_KMH < _FARTHEST_KM))
            .select(card_last4("cardNumber").alias("card_last4"),
                    F.col("_before.transactionID").alias("previous_transactionID"),
                    F.col("_before.franchiseID").alias("previous_franchiseID"),
                    "transactionID", "franchiseID", "dateTime", "hours"))
    there = places.select(F.col("franchiseID").alias("previous_franchiseID"), F.col("_places").alias("_from"))
    distance = F.array_min(F.flatten(F.transform("_from", lambda a: F.transform(
        "_places", lambda b: haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])))))
    return (near.join(places, "franchiseID").join(there, "previous_franchiseID")
            .withColumn("distance_km", distance)
            .where(F.col("distance_km") > F.col("hours") * FASTEST_KMH)
            .select("card_last4", "previous_transactionID", "previous_franchiseID", "transactionID",
                    "franchiseID", "dateTime", "hours", "distance_km"))
