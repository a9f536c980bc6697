"""Structured Streaming over the sales and review feeds.

Every stream reads the source folder with a declared schema, keeps its progress in a
checkpoint under the shared checkpoint folder, and writes with exactly-once semantics:
either Spark's file sink (its own commit log) or ``foreachBatch`` writes that overwrite a
folder named by the batch id, so a batch replayed after a failure replaces its own output
instead of adding to it. A stopped stream resumes from its checkpoint without loss or
double counting.

The streams run with ``availableNow`` (consume what is there, then stop) so a scheduler can
run them as incremental batch jobs; the same queries run continuously with another trigger.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from crumbline.functions.columns import has_text, sum_cents, cents_to_money
from crumbline.model import BRONZE, SALE_COLUMNS, SILVER
from crumbline.operators.analytics import customer_sessions
from crumbline.operators.ordered import prior_max
from crumbline.session import stream_checkpoint_root, use_utc, warehouse_root
from crumbline.sources.files import SOURCE_SCHEMAS
from crumbline.sources.lakehouse import Lakehouse

STREAM_LAYER = "streams"


def _stream_id(name: str, source_dir: str) -> str:
    """The stream's name and a digest of its source, the same from every working directory."""
    absolute = source_dir if re.match(r"[A-Za-z][\w+.-]*:", source_dir) else os.path.abspath(source_dir)
    digest = hashlib.sha1(absolute.rstrip("/").encode()).hexdigest()[:12]
    return f"{name}-{digest}"


class FeedPaths:
    """Checkpoint and output folders of one stream over one source folder."""

    def __init__(self, spark: SparkSession, name: str, source_dir: str):
        sid = _stream_id(name, source_dir)
        self.checkpoint = os.path.join(stream_checkpoint_root(spark), sid)
        self.output = os.path.join(warehouse_root(spark), "crumbline", STREAM_LAYER, sid)


def read_feed(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The source table's files as a stream, with the declared schema.

    The feed is ``<table>.parquet`` and any ``<table>.<part>.parquet`` or ``<table>-<part>.parquet``.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(source_dir, f"{table}{{,[-.]*}}.parquet"))


def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold streaming state in RocksDB: weeks of sale ids would not fit the executors' heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _run(writer, timeout_s: int | None = None) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(path: str, body: Callable[[DataFrame, int], DataFrame | None]):
    """foreachBatch function writing each batch's result to ``path/batch=<id>``, replacing it
    when the batch is replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = body(batch, batch_id)
        if out is not None:
            out.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch outputs written under ``path`` so far (empty before the first batch)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch int")


# ---------------------------------------------------------------- bronze landing
def stream_bronze_transactions(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Land the sales feed unchanged plus the batch's load time; returns the landed table."""
    use_utc(spark)
    paths = FeedPaths(spark, "bronze_transactions", source_dir)
    feed = read_feed(spark, source_dir, "sales_transactions", files_per_batch)
    writer = (feed.withColumn("ingestion_date", F.current_timestamp())
              .writeStream.format("parquet")
              .option("checkpointLocation", paths.checkpoint)
              .option("path", paths.output))
    _run(writer)
    return Lakehouse(spark).register(BRONZE, "sales_transactions_feed", paths.output)


# ---------------------------------------------------------------- silver cleaning
_SALE_SCHEMA = ("transactionID bigint, customerID bigint, franchiseID bigint, dateTime timestamp, "
                "product string, quantity bigint, unitprice double, totalprice double, "
                "paymentMethod string, cardNumber bigint, ingestion_date timestamp")


def stream_silver_transactions(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Clean the sales feed incrementally: drop null ids, keep each distinct row once.

    Rows already stored by earlier batches are found with a semi-join of the stored table
    against this batch's ids, so the stored table itself is the memory of what was seen,
    however far apart copies arrive; nothing grows in streaming state. The read is bounded
    by the batch's id range: ids follow arrival, so Parquet statistics skip older history.
    The result is registered as silver ``sales_transactions_feed``.
    """
    use_utc(spark)
    paths = FeedPaths(spark, "silver_transactions", source_dir)
    key = list(SALE_COLUMNS)

    def clean(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = (batch.where(F.col("transactionID").isNotNull()).dropDuplicates()
                .withColumns({"unitprice": F.col("unitprice").cast("double"),
                              "totalprice": F.col("totalprice").cast("double")}))
        stored = _read_batches(spark, paths.output, _SALE_SCHEMA)
        low, high = batch.agg(F.min("transactionID"), F.max("transactionID")).first()
        stored = stored.where((F.col("batch") != batch_id) & F.col("transactionID").between(low, high)).select(*key)
        ids = rows.select("transactionID").distinct()
        seen = stored.join(ids, "transactionID", "left_semi")
        cond = [rows[c].eqNullSafe(seen[c]) for c in key]
        fresh = rows.join(seen, cond, "left_anti")
        return fresh.withColumn("ingestion_date", F.current_timestamp())

    feed = read_feed(spark, source_dir, "sales_transactions", files_per_batch)
    writer = (feed.writeStream.foreachBatch(_batch_writer(paths.output, clean))
              .option("checkpointLocation", paths.checkpoint))
    _run(writer)
    return Lakehouse(spark).register(SILVER, "sales_transactions_feed", paths.output).drop("batch")


# ---------------------------------------------------------------- hourly revenue
_HOURLY_SCHEMA = "franchiseID bigint, window_start timestamp, window_end timestamp, orders bigint, cents bigint"


def stream_hourly_franchise_revenue(spark: SparkSession, source_dir: str, lateness: str = "45 days",
                                    files_per_batch: int | None = None) -> DataFrame:
    """Revenue per franchise and hour of sale time, updated as sales arrive.

    A watermark of ``lateness`` bounds the state: a sale up to that late still updates its
    hour; copies of a sale within that horizon count once. Each batch writes the hours it
    changed (update mode); the current result is the latest row per hour.
    """
    use_utc(spark)
    keep_state_on_disk(spark)
    paths = FeedPaths(spark, "hourly_franchise_revenue", source_dir)
    feed = read_feed(spark, source_dir, "sales_transactions", files_per_batch)
    sales = (feed.where(F.col("transactionID").isNotNull() & F.col("franchiseID").isNotNull()
                        & F.col("dateTime").isNotNull())
             .withWatermark("dateTime", lateness)
             .dropDuplicatesWithinWatermark(["transactionID"]))
    hourly = (sales.groupBy("franchiseID", F.window("dateTime", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("orders"), sum_cents("totalprice").alias("cents"))
              .select("franchiseID", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "orders", "cents"))

    writer = (hourly.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(paths.output, lambda df, _: df))
              .option("checkpointLocation", paths.checkpoint))
    _run(writer)
    return latest_hourly_revenue(spark, paths.output)


def latest_hourly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """The newest row per (franchise, hour) across the batches written so far."""
    return latest_window_rows(spark, path, _HOURLY_SCHEMA)


# ---------------------------------------------------------------- rolling seven days
_ROLLING_SCHEMA = "franchiseID bigint, window_start timestamp, window_end timestamp, orders bigint, cents bigint"


def stream_rolling_7day_franchise_revenue(spark: SparkSession, source_dir: str, lateness: str = "45 days",
                                          files_per_batch: int | None = None) -> DataFrame:
    """Seven-day revenue per franchise in windows starting at every UTC midnight, updated as
    sales arrive (late sales within ``lateness`` included); the latest row per window wins."""
    use_utc(spark)
    keep_state_on_disk(spark)
    paths = FeedPaths(spark, "rolling_7day_franchise_revenue", source_dir)
    feed = read_feed(spark, source_dir, "sales_transactions", files_per_batch)
    sales = (feed.where(F.col("transactionID").isNotNull() & F.col("franchiseID").isNotNull()
                        & F.col("dateTime").isNotNull())
             .withWatermark("dateTime", lateness)
             .dropDuplicatesWithinWatermark(["transactionID"]))
    rolling = (sales.groupBy("franchiseID", F.window("dateTime", "7 days", "1 day").alias("w"))
               .agg(F.count(F.lit(1)).alias("orders"), sum_cents("totalprice").alias("cents"))
               .select("franchiseID", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "orders", "cents"))
    writer = (rolling.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(paths.output, lambda df, _: df))
              .option("checkpointLocation", paths.checkpoint))
    _run(writer)
    return latest_window_rows(spark, paths.output, _ROLLING_SCHEMA)


def latest_window_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest row per (franchise, window start) across the batches written so far."""
    updates = _read_batches(spark, path, schema)
    latest = (updates.groupBy("franchiseID", "window_start")
              .agg(F.max_by(F.struct("window_end", "orders", "cents"), "batch").alias("_v")))
    return latest.select("franchiseID", "window_start", "_v.window_end", "_v.orders",
                         cents_to_money(F.col("_v.cents")).alias("revenue"))


# ---------------------------------------------------------------- customer sessions
_SESSION_SALES = ("transactionID bigint, customerID bigint, franchiseID bigint, dateTime timestamp, "
                  "totalprice decimal(14,2)")
_SESSIONS = ("customerID bigint, session_start timestamp, session_end timestamp, sales bigint, "
             "franchises bigint, revenue double")


def stream_customer_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30,
                             files_per_batch: int | None = None) -> DataFrame:
    """Customer visits kept up to date from the sales stream, late sales included.

    Each batch stores its new sales (one per transaction id, ids already stored skipped)
    and re-derives the sessions of the customers it touched from their stored sales, so a
    late sale that joins or splits visits is handled exactly. The result takes each
    customer's sessions from the latest batch that touched the customer.
    """
    use_utc(spark)
    paths = FeedPaths(spark, "customer_sessions", source_dir)
    sales_path = os.path.join(paths.output, "sales")
    sessions_path = os.path.join(paths.output, "sessions")

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.col("transactionID").isNotNull() & F.col("customerID").isNotNull()
                            & F.col("dateTime").isNotNull())
                .select("transactionID", "customerID", "franchiseID", "dateTime", "totalprice")
                .dropDuplicates(["transactionID"]))
        low, high = rows.agg(F.min("transactionID"), F.max("transactionID")).first()
        stored = _read_batches(spark, sales_path, _SESSION_SALES).where(
            (F.col("batch") != batch_id) & F.col("transactionID").between(low, high))
        fresh = rows.join(stored.select("transactionID"), "transactionID", "left_anti")
        fresh.write.mode("overwrite").parquet(os.path.join(sales_path, f"batch={batch_id}"))
        touched = fresh.select("customerID").distinct()
        history = (_read_batches(spark, sales_path, _SESSION_SALES).drop("batch")
                   .join(touched, "customerID", "left_semi"))
        (customer_sessions(history, gap_minutes).write.mode("overwrite")
         .parquet(os.path.join(sessions_path, f"batch={batch_id}")))

    feed = read_feed(spark, source_dir, "sales_transactions", files_per_batch)
    writer = (feed.writeStream.foreachBatch(update)
              .option("checkpointLocation", paths.checkpoint))
    _run(writer)
    sessions = _read_batches(spark, sessions_path, _SESSIONS)
    latest = sessions.groupBy("customerID").agg(F.max("batch").alias("batch"))
    return sessions.join(latest, ["customerID", "batch"]).drop("batch")


# ---------------------------------------------------------------- review counts
_REVIEW_SCHEMA = "franchiseID bigint, review_day date, reviews bigint, with_text bigint"


def stream_daily_review_counts(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """New customer reviews per franchise and day; each batch adds its counts.

    Counts are additive, so each batch stores only its own partial counts (replaced if the
    batch is replayed) and the result sums them: no streaming state at all.
    """
    use_utc(spark)
    paths = FeedPaths(spark, "daily_review_counts", source_dir)

    def count(batch: DataFrame, _: int) -> DataFrame:
        rows = batch.where(F.col("new_id").isNotNull() & F.col("franchiseID").isNotNull()
                           & F.col("review_date").isNotNull())
        return (rows.groupBy("franchiseID", F.to_date("review_date").alias("review_day"))
                .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(has_text("review")).alias("with_text")))

    feed = read_feed(spark, source_dir, "media_customer_reviews", files_per_batch)
    writer = (feed.writeStream.foreachBatch(_batch_writer(paths.output, count))
              .option("checkpointLocation", paths.checkpoint))
    _run(writer)
    parts = _read_batches(spark, paths.output, _REVIEW_SCHEMA)
    return (parts.groupBy("franchiseID", "review_day")
            .agg(F.sum("reviews").cast("long").alias("reviews"),
                 F.sum("with_text").cast("long").alias("with_text")))


# ---------------------------------------------------------------- late sales
_MONITOR_SCHEMA = ("batch_rows bigint, late_rows bigint, max_event_time timestamp, "
                   "watermark timestamp")


def stream_late_sale_monitor(spark: SparkSession, source_dir: str, lateness_hours: int = 72,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per batch of the sales feed: rows, late rows, event-time progress and watermark after it.

    A row is late if its sale time lies more than the allowed lateness behind the latest time
    that arrived before it, in earlier batches or in its own. Sale ids number the arrivals; rows without one are counted, but not as late."""
    use_utc(spark)
    paths = FeedPaths(spark, "late_sale_monitor", source_dir)

    def monitor(batch: DataFrame, batch_id: int) -> DataFrame:
        before = _read_batches(spark, paths.output, _MONITOR_SCHEMA).where(F.col("batch") < batch_id)
        progress = before.agg(F.max("max_event_time")).first()[0]
        lateness = F.expr(f"INTERVAL {lateness_hours} HOURS")
        totals = batch.agg(F.count(F.lit(1)).alias("rows"), F.max("dateTime").alias("latest")).first()
        numbered = batch.where(F.col("transactionID").isNotNull()).select("transactionID", "dateTime")
        arrived = prior_max(numbered, "transactionID", "dateTime", "seen")
        seen = F.greatest("seen", F.lit(progress).cast("timestamp"))
        latest = F.greatest(F.lit(progress).cast("timestamp"), F.lit(totals["latest"]).cast("timestamp"))
        return arrived.agg(F.count_if(F.col("dateTime") < seen - lateness).alias("late_rows")).select(
            F.lit(totals["rows"]).cast("long").alias("batch_rows"), "late_rows", latest.alias("max_event_time"),
            (latest - lateness).alias("watermark"))

    feed = read_feed(spark, source_dir, "sales_transactions", files_per_batch)
    writer = (feed.writeStream.foreachBatch(_batch_writer(paths.output, monitor))
              .option("checkpointLocation", paths.checkpoint))
    _run(writer)
    return _read_batches(spark, paths.output, _MONITOR_SCHEMA).withColumnRenamed("batch", "batch_id")
