"""Streams over a feed split into several files, stopped and restarted part way, end with
the same result as the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from conftest import data_dir
from crumbline.operators.silver import silver_transactions
from crumbline.plans import insights
from crumbline.streaming import feeds

PARTS = 4


@pytest.fixture(scope="module")
def feed_dirs(spark):
    """A folder with the sales and review tables cut into parts; returns (folder, parts)."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = data_dir("sf0.01")
    staged = os.path.join(root, "staged")
    for table in ("sales_transactions", "media_customer_reviews"):
        df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
        df = df.withColumn("_part", (F.monotonically_increasing_id() % PARTS).cast("int"))
        for p in range(PARTS):
            out = os.path.join(staged, f"{table}-{p}")
            df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
    live = os.path.join(root, "live")
    os.makedirs(live)
    return staged, live


def _publish(staged, live, upto):
    for table in ("sales_transactions", "media_customer_reviews"):
        for p in range(upto):
            src = os.path.join(staged, f"{table}-{p}")
            part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
            dst = os.path.join(live, f"{table}.part{p}.parquet")
            if not os.path.exists(dst):
                shutil.copy(os.path.join(src, part), dst)


def test_streams_resume_and_match_batch(spark, feed_dirs):
    staged, live = feed_dirs
    _publish(staged, live, 2)
    feeds.stream_silver_transactions(spark, live, files_per_batch=1)
    feeds.stream_daily_review_counts(spark, live, files_per_batch=1)
    feeds.stream_bronze_transactions(spark, live, files_per_batch=1)
    _publish(staged, live, PARTS)
    silver = feeds.stream_silver_transactions(spark, live, files_per_batch=1)
    reviews = feeds.stream_daily_review_counts(spark, live, files_per_batch=1)
    bronze = feeds.stream_bronze_transactions(spark, live, files_per_batch=1)

    source = spark.read.parquet(os.path.join(data_dir("sf0.01"), "sales_transactions.parquet"))
    assert bronze.count() == source.count()
    assert bronze.drop("ingestion_date").exceptAll(source).count() == 0

    expected = silver_transactions(source).drop("ingestion_date")
    assert not diff(rows_of_spark(silver.drop("ingestion_date")), rows_of_spark(expected))

    raw_reviews = spark.read.parquet(os.path.join(data_dir("sf0.01"), "media_customer_reviews.parquet"))
    batch_counts = (raw_reviews.where("new_id is not null and franchiseID is not null and review_date is not null")
                    .groupBy("franchiseID", F.to_date("review_date").alias("review_day")).count())
    got = reviews.select("franchiseID", "review_day", "reviews")
    assert not diff(rows_of_spark(got), rows_of_spark(batch_counts))


def test_hourly_revenue_matches_batch(spark):
    src = data_dir("sf0.01")
    got = feeds.stream_hourly_franchise_revenue(spark, src)
    sales = insights.sales(spark, src, ["franchiseID", "dateTime", "totalprice"])
    want = (sales.where("franchiseID is not null and dateTime is not null")
            .groupBy("franchiseID", F.date_trunc("hour", "dateTime").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.round(F.sum(F.coalesce("totalprice", F.lit(0))), 2).cast("double").alias("revenue")))
    assert not diff(rows_of_spark(got.select("franchiseID", "window_start", "orders", "revenue")),
                    rows_of_spark(want))


def test_rolling_week_stream_matches_batch(spark):
    src = data_dir("sf0.01")
    got = feeds.stream_rolling_7day_franchise_revenue(spark, src)
    want = insights.rolling_7day_franchise_revenue(spark, src)
    assert not diff(rows_of_spark(got), rows_of_spark(want))


def test_session_stream_with_restart_matches_batch(spark, feed_dirs):
    staged, _ = feed_dirs
    live = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _publish(staged, live, 2)
    feeds.stream_customer_sessions(spark, live, files_per_batch=1)
    _publish(staged, live, PARTS)
    got = feeds.stream_customer_sessions(spark, live, files_per_batch=1)
    want = insights.customer_sessions(spark, data_dir("sf0.01"))
    assert not diff(rows_of_spark(got), rows_of_spark(want))


def test_hourly_revenue_over_ordered_batches_keeps_late_sales(spark):
    """The feed arrives in id order (ids grow with arrival), four files, one per batch; late
    sales inside the 45-day lateness still count."""
    src = data_dir("sf0.01")
    raw = spark.read.parquet(os.path.join(src, "sales_transactions.parquet"))
    bounds = raw.where("transactionID is not null").approxQuantile("transactionID", [0.25, 0.5, 0.75], 0.0)
    live = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    edges = [None, *bounds, None]
    for p in range(4):
        cond = F.lit(True)
        if edges[p] is not None:
            cond = cond & (F.col("transactionID") > edges[p])
        if edges[p + 1] is not None:
            cond = cond & (F.col("transactionID") <= edges[p + 1])
        part = raw.where(cond | (F.col("transactionID").isNull() & F.lit(p == 0)))
        part.coalesce(1).write.parquet(os.path.join(live, f"stage{p}"))
        name = next(f for f in os.listdir(os.path.join(live, f"stage{p}")) if f.endswith(".parquet"))
        shutil.copy(os.path.join(live, f"stage{p}", name), os.path.join(live, f"sales_transactions.part{p}.parquet"))
    got = feeds.stream_hourly_franchise_revenue(spark, live, files_per_batch=1)
    sales = insights.sales(spark, src, ["franchiseID", "dateTime", "totalprice"])
    want = (sales.where("franchiseID is not null and dateTime is not null")
            .groupBy("franchiseID", F.date_trunc("hour", "dateTime").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.round(F.sum(F.coalesce("totalprice", F.lit(0))), 2).cast("double").alias("revenue")))
    assert not diff(rows_of_spark(got.select("franchiseID", "window_start", "orders", "revenue")),
                    rows_of_spark(want))
