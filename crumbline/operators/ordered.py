"""Ordered scans (previous value, running max, sessions) that never put a whole group in one task.

A window partitioned by a hot key (one franchise or customer holding a large share of the
sales) sorts that whole key in a single task. These helpers cut each group into chunks
(an hour of sale time, a range of ids), run the window inside each chunk, and stitch chunk
boundaries from one-row-per-chunk summaries, whose windows are small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbline.session import checkpoint_root


def previous_value(df: DataFrame, groups: Sequence[str], order: Sequence[str], chunk: Column,
                   value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in the group by ``order`` (null for the first).

    ``chunk`` must be non-decreasing along ``order`` within a group (e.g. the month of a
    timestamp that leads the order).
    """
    g = list(groups)
    o = [F.col(c) for c in order]
    rows = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*g, "_chunk").orderBy(*o)
    rows = rows.withColumn("_prev", F.lag(value).over(within)).withColumn(
        "_first", F.row_number().over(within) == 1)
    tails = (rows.groupBy(*g, "_chunk")
             .agg(F.max_by(F.col(value), F.struct(*o)).alias("_tail")))
    tails = tails.withColumn("_prev_tail",
                             F.lag("_tail").over(Window.partitionBy(*g).orderBy("_chunk")))
    return (rows.join(tails.select(*g, "_chunk", "_prev_tail"), [*g, "_chunk"])
            .withColumn(out, F.when(F.col("_first"), F.col("_prev_tail")).otherwise(F.col("_prev")))
            .drop("_chunk", "_prev", "_first", "_prev_tail"))


def latest_value(known: DataFrame, wanted: DataFrame, groups: Sequence[str], ts: str,
                 value: str) -> DataFrame:
    """Each distinct (``groups``, ``ts``) of ``wanted`` with the latest ``value`` known by then.

    ``known`` holds the same columns and ``value``; at equal times the highest value counts. No
    column may be null. Rows with nothing known yet get null. Each group is scanned day by day.
    """
    g, day = list(groups), F.to_date(ts).alias("_day")
    wanted = wanted.select(*g, day, ts).distinct()
    asked = wanted.select(*g, "_day").distinct()
    known = known.select(*g, day, ts, value)
    days = (known.groupBy(*g, "_day").agg(F.max_by(value, F.struct(ts, value)).alias("_last"))
            .join(asked, [*g, "_day"], "full"))
    earlier = Window.partitionBy(*g).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*g, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    # One shuffle brings each day's prices and questions together, for the grouping, the scan and the join.
    events = (known.withColumn("_wanted", F.lit(False))
              .unionByName(wanted.withColumn("_wanted", F.lit(True)), allowMissingColumns=True)
              .repartition(*g, "_day").groupBy(*g, "_day", ts)
              .agg(F.max(value).alias(value), F.max("_wanted").alias("_wanted")))
    so_far = (Window.partitionBy(*g, "_day").orderBy(ts)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("_now", F.last(value, ignorenulls=True).over(so_far)).where("_wanted")
            .join(days, [*g, "_day"])
            .select(*g, ts, F.coalesce("_now", "_before").alias(value)))


def range_buckets(df: DataFrame, order: Column, buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: consecutive ranges of ``order``, numbered from 0 in that order.

    Range partitioning samples the column for boundaries and places each row by binary
    search, so the number of ranges can grow with the data; it defaults to the session's
    shuffle partition count. The assignment is checkpointed to the shared checkpoint
    folder, so every later use (and every recomputation after a lost executor) sees the
    same buckets; results never depend on where the boundaries fall.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, order).withColumn("_bucket", F.spark_partition_id()).checkpoint()


def prior_max(df: DataFrame, order: str, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a strictly smaller ``order``.

    The rows are cut into ranges of ``order``; inside a range a running max, across ranges
    the max of all earlier ranges (one row per range).
    """
    rows = range_buckets(df, F.col(order).asc(), buckets)
    within = Window.partitionBy("_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inner", F.max(value).over(within))
    per_bucket = rows.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_before"))
    return (rows.join(per_bucket, "_bucket")
            .withColumn(out, F.greatest("_inner", "_before"))
            .drop("_bucket", "_inner", "_before"))


def sessions(df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int) -> DataFrame:
    """Add ``session_no``: per ``key``, a new session when ``ts`` is more than the gap after
    the previous row (a gap of exactly the limit continues the session).

    Rows of one key within a slot of the gap's length always share a session. So only the slots are
    put in order, one row each, and the rows take their slot's number. ``tiebreak`` orders rows of
    equal time, which share a session too.
    """
    gap, time = gap_seconds * 1_000_000, F.unix_micros(ts)
    rows = df.withColumn("_slot", time - F.pmod(time, F.lit(max(gap, 1))))
    slots = rows.groupBy(key, "_slot").agg(F.min(ts).alias("_from"), F.max(ts).alias("_to"))
    order = Window.partitionBy(key).orderBy("_slot")
    before = F.lag("_to").over(order)
    slots = slots.withColumn("_start", (before.isNull() | (F.unix_micros("_from") - F.unix_micros(before) > gap)).cast("long"))
    numbers = slots.select(key, "_slot", F.sum("_start").over(order).alias("session_no"))
    return rows.join(numbers, [key, "_slot"]).drop("_slot")
