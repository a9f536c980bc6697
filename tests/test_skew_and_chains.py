"""Frequent and null keys spread over tasks, long chains of ids end fast, and KPI plans don't sort sales."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from conftest import data_dir
from crumbline.operators import kpis, quality
from crumbline.operators.cleaning import frequent_keys, lookup
from crumbline.operators.identity import smallest_linked_id
from crumbline.plans import reporting, steps


@pytest.fixture()
def shuffled_joins(spark):
    """Joins that shuffle, without runtime splitting, so that only the operator itself spreads keys."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_a_store_with_a_third_of_all_sales_spreads_over_tasks(spark, shuffled_joins):
    keys = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, None).otherwise(F.col("id") % 1000 + 100)
    sales = spark.range(30_000).select("id", keys.cast("long").alias("store"))
    stores = spark.range(2000).select(F.col("id").alias("store"), (F.col("id") * 2).alias("size"))
    hot = frequent_keys(sales, ["store"])
    assert hot == {"store": [7]}
    joined = lookup(sales, stores, "store", hot["store"]).withColumn("task", F.spark_partition_id()).persist()
    assert joined.count() == 30_000
    assert joined.where("size is distinct from store * 2").count() == 0
    assert joined.groupBy("task").count().agg(F.max("count")).first()[0] < 30_000 / 16 * 2


def test_frequent_keys_of_nothing(spark):
    assert frequent_keys(spark.createDataFrame([], "a long, b string"), ["a", "b"]) == {"a": [], "b": []}


def test_a_chain_of_ids_ends_in_few_rounds(spark, monkeypatch):
    """1,000 ids in random order, each linked to the next, and a few pairs beside them."""
    ids = list(range(1, 1001))
    random.Random(4).shuffle(ids)
    edges = [(a, f"link {i}") for i, pair in enumerate(zip(ids, ids[1:])) for a in pair]
    edges += [(n, f"pair {n // 2}") for n in range(2000, 2010)]
    table = spark.createDataFrame(edges, "person long, card string")
    rounds, checkpoint = [], type(table).checkpoint
    monkeypatch.setattr(type(table), "checkpoint", lambda df, *args: rounds.append(1) or checkpoint(df, *args))
    labels = {r.person: r.label for r in smallest_linked_id(table, "person", "card").collect()}
    assert labels == {n: 1 if n <= 1000 else n - n % 2 for n, _ in edges}
    assert len(rounds) <= 12


@pytest.mark.parametrize("text,columns,kpi", [
    ("product", [], kpis.product_orders), ("product", ["quantity", "total_price"], kpis.product_performance),
    ("paymentMethod", [], kpis.payment_method_usage)])
def test_kpis_by_text_hash_and_match_the_plain_ones(spark, text, columns, kpi):
    source = data_dir("sf0.01")
    table = reporting.kpi_by_text(spark, source, text, columns, kpi)
    plain = kpi(reporting.kpi_view(spark, source, ["transactionID", text, *columns]))
    assert "SortAggregate" not in table._jdf.queryExecution().executedPlan().toString()
    assert table.dtypes == plain.dtypes and sorted(rows_of_spark(table)) == sorted(rows_of_spark(plain))


def test_rows_per_key(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "k long, v string")
    counted = quality.count_per_key(rows, "k")
    assert {(r.k, r.v): r["count"] for r in counted.collect()} == {
        (1, "a"): 2, (1, "b"): 2, (2, "c"): 1, (None, "d"): 0, (None, "e"): 0}


@pytest.mark.parametrize("job,value,name", [
    (reporting.franchises_by_revenue, "franchise_revenue", "franchise_name"),
    (steps.customers_by_spend, "total_spent", "customerID"), (steps.payments_by_usage, "usage_count", "paymentMethod")])
def test_sorted_reports_are_in_order(spark, job, value, name):
    rows = [(-r[value], r[name]) for r in job(spark, data_dir("sf0.01")).collect()]
    assert len(rows) > 3 and rows == sorted(rows)
