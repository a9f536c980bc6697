"""Reading the raw sources: one Parquet dataset per table inside a source folder, or catalog tables.

Wherever a job takes a source folder, ``catalog:<schema>`` (or ``catalog:<catalog>.<schema>``)
names a catalog schema that holds the six tables instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crumbline.model import ENTITIES

# Declared schemas of the six sources, used for streaming reads and the schema check.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "sales_transactions": T.StructType([
        T.StructField("transactionID", T.LongType()),
        T.StructField("customerID", T.LongType()),
        T.StructField("franchiseID", T.LongType()),
        T.StructField("dateTime", T.TimestampType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unitprice", T.DecimalType(12, 2)),
        T.StructField("totalprice", T.DecimalType(14, 2)),
        T.StructField("paymentMethod", T.StringType()),
        T.StructField("cardNumber", T.LongType()),
    ]),
    "sales_customers": T.StructType([
        T.StructField("customerID", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("postal_zip_code", T.LongType()),
        T.StructField("gender", T.StringType()),
    ]),
    "sales_suppliers": T.StructType([
        T.StructField("supplierID", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("ingredient", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("approved", T.StringType()),
    ]),
    "sales_franchises": T.StructType([
        T.StructField("franchiseID", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("supplierID", T.LongType()),
    ]),
    "media_customer_reviews": T.StructType([
        T.StructField("new_id", T.LongType()),
        T.StructField("franchiseID", T.LongType()),
        T.StructField("review_date", T.TimestampType()),
        T.StructField("review", T.StringType()),
    ]),
    "media_gold_reviews_chunked": T.StructType([
        T.StructField("chunk_id", T.StringType()),
        T.StructField("franchiseID", T.IntegerType()),
        T.StructField("review_date", T.TimestampType()),
        T.StructField("chunked_text", T.StringType()),
        T.StructField("review_uri", T.StringType()),
    ]),
}


CATALOG_PREFIX = "catalog:"


def source_table(source: str, table: str) -> str | None:
    """Quoted catalog name of a source table, or None when ``source`` is a folder."""
    if not source.startswith(CATALOG_PREFIX):
        return None
    return ".".join(f"`{part}`" for part in [*source[len(CATALOG_PREFIX):].split("."), table])


def source_path(source_dir: str, table: str) -> str:
    """Location of one source table: ``<dir>/<table>.parquet`` (a file or a folder of parts)."""
    return os.path.join(source_dir, f"{table}.parquet")


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source table whole, with its stored schema."""
    name = source_table(source_dir, table)
    if name:
        return spark.table(name)
    return spark.read.parquet(source_path(source_dir, table))


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six sources by name."""
    return {e.source: read_source(spark, source_dir, e.source) for e in ENTITIES}
