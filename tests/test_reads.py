"""Reports that need the sales several times compute them once or twice, and move no more of them than needed."""

from __future__ import annotations

import datetime as dt

from crumbline.operators import analytics

SALES = "transactionID long, customerID long, franchiseID long, dateTime timestamp, product string, quantity long, totalprice double"
START = dt.datetime(2024, 1, 1, 12)


def counted_sales(spark, n=300):
    """Made-up sales, and a counter of how many of them Spark computed."""
    computed = spark.sparkContext.accumulator(0)

    def sale(i: int) -> tuple:
        computed.add(1)
        return i, i % 30, i % 3, START + dt.timedelta(hours=i * (10 + i % 7)), "abc"[i % 3], 1, float(i % 11)

    return spark.createDataFrame(spark.sparkContext.parallelize(range(n), 2).map(sale), SALES), computed


def test_prices_to_look_up_may_come_with_copies(spark):
    """Made-up sales: the second has no price and takes the last one known by then, however often its sale is there."""
    rows = [(1, 1, 1, START, "Rye", 2, 3.0, 6.0, "cash", 1), (2, 1, 1, START + dt.timedelta(days=2), "Rye", 2, None, None, "cash", 1)]
    sales = spark.createDataFrame(rows, "transactionID long, customerID long, franchiseID long, dateTime timestamp, product string, "
                                        "quantity long, unitprice double, totalprice double, paymentMethod string, cardNumber long")
    got = analytics.repaired_sales(sales, sales.union(sales)).orderBy("transactionID").collect()
    assert [(r.unitprice, r.totalprice, r.repair) for r in got] == [(3.0, 6.0, "none"), (3.0, 6.0, "both")]


def test_sessions_compute_the_sales_twice(spark):
    sales, computed = counted_sales(spark)
    assert sum(r.sales for r in analytics.customer_sessions(sales).collect()) == 300
    assert computed.value <= 600
