"""Reading the corpus tables, id-keyed splits and shared folders for intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.session import broadcast_if_small, stored


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the corpus folder, whole."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def id_remainder(key: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text: a stable way to split rows into folds."""
    return F.crc32(F.col(key).cast("string")) % divisor


def partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, which is sized to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, bool]:
    """``doc, row``: every row of ``docs`` with a number of its own, and whether that differs from its key.

    Numbers sort like the keys; rows that share a key are in the order of a hash of their text.
    Keys that never repeat are the numbers themselves. Rows with a null key get none.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.struct("*").alias("row"))
    known = rows.where(F.col("doc").isNotNull())
    if (known.groupBy("doc").count().agg(F.max("count")).first()[0] or 0) <= 1:
        return rows, False
    order = ["doc", F.xxhash64(F.col("row")[text])]
    ranges = rows.repartitionByRange(partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    return stored(ranges.select(
        F.when(F.col("doc").isNotNull(), F.monotonically_increasing_id()).alias("doc"), "row")), True
