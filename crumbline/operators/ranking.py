"""Rank over a whole table without moving it into one task.

``rank = 1 + number of rows with a strictly greater value`` (ties share a rank). A window
without a partition would gather every row in one task. Instead the rows are reduced to
distinct values with their multiplicity (a hot value becomes one row), the values are cut
into consecutive ranges by range partitioning, and each row's rank is the rows in higher buckets
plus the rows above it inside its own bucket. Only the bucket totals (one row per bucket)
are ever combined in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.operators.ordered import range_buckets

def rank_desc(df: DataFrame, value: str, rank_col: str, buckets: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows whose ``value`` is strictly greater.

    Rows with a null value get a null rank.
    """
    values = (df.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.count(F.lit(1)).alias("_n")))
    # Bucket 0 holds the highest values.
    values = range_buckets(values, F.col(value).desc(), buckets)
    per_bucket = values.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    above = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_bucket",
                                F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (values.withColumn("_inner", F.coalesce(F.sum("_n").over(within), F.lit(0)))
              .join(offsets, "_bucket")
              .select(value, (F.col("_offset") + F.col("_inner") + 1).cast("int").alias(rank_col)))
    return df.join(ranked, value, "left").select(*df.columns, rank_col)
