"""Model jobs against their purpose, on small made-up sales."""

from __future__ import annotations

import datetime as dt

from crumbline.operators import enrich

SALES = "transactionID long, customerID long, franchiseID long, dateTime timestamp, product string, quantity long, totalprice double"
START = dt.datetime(2024, 1, 1, 12)


def test_sales_of_stores_without_reviews_have_an_empty_list(spark):
    sales = spark.createDataFrame([(1, 1, 10), (2, None, 11), (3, 1, None)], "transactionID long, customerID long, franchiseID long")
    customers = spark.createDataFrame([(1,)], "customerID long")
    stores = spark.createDataFrame([(10, 5), (11, None)], "franchiseID long, supplierID long")
    suppliers = spark.createDataFrame([(5,)], "supplierID long")
    reviews = spark.createDataFrame([(10, "good"), (10, "fine")], "franchiseID long, review string")
    chunks = spark.createDataFrame([(10,), (10,)], "franchiseID long")
    got = enrich.sale_review_arrays(sales, customers, stores, suppliers, reviews, chunks).collect()
    assert {r.transactionID: r.reviews for r in got} == {1: ["fine", "fine", "good", "good"], 2: [], 3: []}
