"""The compact wide-table build against the plain fan-out joins, row by row."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from crumbline.operators import enrich
from crumbline.operators.silver import silver_entities
from crumbline.sources.files import read_sources

WIDE_COLUMNS = [
    "transactionID", "customerID", "franchiseID", "dateTime", "product", "quantity", "unit_price",
    "total_price", "paymentMethod", "ingestion_date", "first_name", "last_name", "email_address",
    "phone_number", "address", "city", "state", "country", "continent", "postal_zip_code", "gender",
    "franchise_name", "franchise_city", "franchise_district", "zipcode", "franchise_country",
    "franchise_size", "franchise_longitude", "franchise_latitude", "supplierID", "supplier_name",
    "ingredient", "supplier_continent", "supplier_city", "supplier_district", "supplier_size",
    "supplier_longitude", "supplier_latitude", "approved", "customer_review_date", "review",
    "gold_review_date", "chunked_text", "reviews", "year", "month", "day", "week",
]


def _fanout_reviews(ents):
    profile = enrich.join_franchise_chunks(
        enrich.join_franchise_reviews(
            enrich.join_franchise_supplier(ents["sales_franchises"], ents["sales_suppliers"]),
            ents["media_customer_reviews"]),
        ents["media_gold_reviews_chunked"].drop("review_uri"))
    joined = enrich.join_transaction_franchise(
        enrich.join_transaction_customer(ents["sales_transactions"], ents["sales_customers"]), profile)
    return (enrich.collect_per_key(joined, "transactionID", "review", "reviews")
            .select("transactionID", F.array_sort("reviews").alias("reviews")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reviews_match_fanout(spark, scale):
    ents = silver_entities(read_sources(spark, data_dir(scale)))
    wide = enrich.wide_sales_table(ents)
    assert wide.columns == WIDE_COLUMNS
    ours = wide.select("transactionID", "reviews")
    theirs = _fanout_reviews(ents)
    assert ours.count() == theirs.count()
    mismatched = ours.join(theirs.withColumnRenamed("reviews", "_r"), "transactionID", "full")
    bad = mismatched.where(~F.coalesce(F.col("reviews") == F.col("_r"), F.lit(False)))
    assert bad.count() == 0, bad.limit(3).collect()


def test_one_row_per_sale_and_no_nulls(spark):
    ents = silver_entities(read_sources(spark, data_dir("odd")))
    wide = enrich.wide_sales_table(ents)
    assert wide.count() == wide.select("transactionID").distinct().count()
    fillable = [f.name for f in wide.schema.fields
                if f.dataType.simpleString() in ("string", "bigint", "int", "double", "boolean", "timestamp")]
    nulls = wide.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in fillable]).first()
    assert all(v == 0 for v in nulls), {c: v for c, v in nulls.asDict().items() if v}


def _arrays(ents):
    return enrich.sale_review_arrays(*ents.values())


def _view(ents):
    return enrich.wide_sales_table(ents).select("transactionID", "franchise_name", "reviews")


def test_sales_with_profiles_take_the_space_of_the_profiles_texts(spark):
    """Made-up profiles with a long random text each, as above."""
    letters, stores, sales = random.Random(1), 64, 3200
    profile = spark.createDataFrame([(s, "".join(letters.choices("abcdefghijklmnop", k=40_000))) for s in range(stores)],
                                    "franchiseID long, review string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    profile.write.parquet(f"{folder}/profiles")  # Spark knows the size of stored tables and broadcasts small ones
    profile = spark.read.parquet(f"{folder}/profiles")
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = spark.range(sales).selectExpr("id AS transactionID", f"id % {stores} AS franchiseID")
        enrich.join_transaction_franchise(rows, profile).write.parquet(f"{folder}/sales")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert spark.read.parquet(f"{folder}/sales").where("length(review) = 40000").count() == sales
    assert sum(f.stat().st_size for f in Path(folder).rglob("*.parquet")) < sales * 40_000 / 4
