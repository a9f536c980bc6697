"""The wide per-sale table: each sale with its customer, franchise, supplier and reviews.

The straightforward plan joins sales to customers and to a franchise profile that is
franchises x suppliers x reviews x chunks, then collapses the fanned-out rows per sale.
That join multiplies every sale by R reviews x C chunks of its franchise. Here nothing
fans out: each side is reduced to one row per key first, and the ``reviews`` array is
rebuilt from per-franchise review lists and counts, repeating each review exactly as
often as the fan-out would have:

    copies of the sale x max(1, customer rows) x franchise-supplier rows x max(1, chunks)

summed over the sale's silver rows. All other columns come from one row per key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.functions.columns import calendar_parts, flatten_newlines
from crumbline.functions.fill import auto_fill_nulls
from crumbline.model import CHUNKS, CUSTOMERS, FRANCHISES, REVIEWS, SUPPLIERS, TRANSACTIONS
from crumbline.operators.cleaning import HOT_KEY_PARTS, NULL_KEY_SPREAD, lookup, one_row_per_key
from crumbline.operators.sales import one_sale_per_id

# Columns the wide table never carries.
WIDE_DROPPED = ("cardNumber", "new_id", "chunk_id", "review_uri")
WIDE_RENAMES = {"unitprice": "unit_price", "totalprice": "total_price"}
# Tasks that share the sales of a store with reviews, at least.
STORE_PARTS = 8


def franchise_supplier_rows(franchises: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per franchise id, how many franchise x supplier rows the plain left join gives."""
    per_supplier = suppliers.groupBy("supplierID").agg(F.count(F.lit(1)).alias("_nsup"))
    return (franchises.select("franchiseID", "supplierID")
            .join(per_supplier, "supplierID", "left")
            .groupBy("franchiseID")
            .agg(F.sum(F.greatest(F.coalesce("_nsup", F.lit(0)), F.lit(1))).alias("supplier_rows")))


def review_lists(reviews: DataFrame) -> DataFrame:
    """Per franchise id: the non-null review texts (one entry per row, sorted) and the row count."""
    return (reviews.where(F.col("franchiseID").isNotNull())
            .groupBy("franchiseID")
            .agg(F.array_sort(F.collect_list("review")).alias("review_list"),
                 F.count(F.lit(1)).alias("review_rows")))


def chunk_counts(chunks: DataFrame) -> DataFrame:
    return (chunks.where(F.col("franchiseID").isNotNull())
            .groupBy("franchiseID").agg(F.count(F.lit(1)).alias("chunk_rows")))


def franchise_profile(franchises: DataFrame, suppliers: DataFrame, reviews: DataFrame,
                      chunks: DataFrame) -> DataFrame:
    """One row per franchise id: the franchise, its supplier, one review and one chunk.

    Review and chunk scalars come from the review and chunk with the smallest row digest.
    """
    fr = one_row_per_key(franchises, "franchiseID")
    sup = one_row_per_key(suppliers, "supplierID")
    rv_cols = [c for c in reviews.columns if c not in ("franchiseID",)]
    ch_cols = [c for c in chunks.columns if c not in ("franchiseID",)]
    one_review = one_row_per_key(reviews, "franchiseID").select("franchiseID", *rv_cols)
    one_chunk = one_row_per_key(chunks, "franchiseID").select("franchiseID", *ch_cols)
    return (fr.join(sup, "supplierID", "left")
            .select("franchiseID", *[c for c in fr.columns if c != "franchiseID"],
                    *[c for c in sup.columns if c != "supplierID"])
            .join(one_review, "franchiseID", "left")
            .join(one_chunk, "franchiseID", "left"))


def sale_review_weights(transactions: DataFrame, customers: DataFrame, franchises: DataFrame,
                        suppliers: DataFrame, reviews: DataFrame, chunks: DataFrame,
                        hot: Mapping[str, Iterable] = MappingProxyType({})) -> DataFrame:
    """(transactionID, franchiseID, reps) for sales whose franchise has review rows: each
    review of that franchise appears ``reps`` times in the sale's array. Narrow rows only;
    the review texts are attached later, once per sale."""
    cust_rows = customers.groupBy("customerID").agg(F.count(F.lit(1)).alias("_ncust"))
    review_rows = (reviews.where(F.col("franchiseID").isNotNull())
                   .groupBy("franchiseID").agg(F.count(F.lit(1)).alias("_nrev")))
    per_franchise = (franchise_supplier_rows(franchises, suppliers)
                     .join(review_rows, "franchiseID")
                     .join(chunk_counts(chunks), "franchiseID", "left")
                     .select("franchiseID",
                             (F.col("supplier_rows") * F.greatest(F.coalesce("chunk_rows", F.lit(0)), F.lit(1)))
                             .alias("_per_row")))
    per_sale = (transactions.where(F.col("transactionID").isNotNull())
                .select("transactionID", "customerID", "franchiseID")
                .transform(lookup, cust_rows, "customerID", hot.get("customerID", ()))
                .groupBy("transactionID", "franchiseID")
                .agg(F.sum(F.greatest(F.coalesce("_ncust", F.lit(0)), F.lit(1))).alias("_w")))
    return (lookup(per_sale, per_franchise, "franchiseID", hot.get("franchiseID", ())).where(F.col("_per_row").isNotNull())
            .select("transactionID", "franchiseID", (F.col("_w") * F.col("_per_row")).cast("int").alias("reps")))


def repeat_each(review_list, reps) -> Column:
    """Each entry of a (sorted) list repeated ``reps`` times, keeping the order."""
    return F.flatten(F.transform(review_list, lambda r: F.array_repeat(r, reps)))


def sale_review_parts(transactions: DataFrame, customers: DataFrame, franchises: DataFrame,
                      suppliers: DataFrame, reviews: DataFrame, chunks: DataFrame,
                      repeat: bool = True, hot: Mapping[str, Iterable] = MappingProxyType({})) -> DataFrame:
    """(transactionID, review_store, review_reps, merged_reviews): what a sale's review array is made of.

    Narrow rows: the array is ``review_store``'s list with each entry ``review_reps`` times.
    Only sales whose copies point to several stores (rare) carry their merged array itself.
    """
    weights = sale_review_weights(transactions, customers, franchises, suppliers, reviews, chunks, hot)
    if not repeat:
        weights = weights.withColumn("reps", F.lit(1))
    per_sale = (weights.groupBy("transactionID")
                .agg(F.count(F.lit(1)).alias("_parts"), F.min("franchiseID").alias("review_store"),
                     F.min("reps").alias("review_reps")))
    lists = review_lists(reviews).select(F.col("franchiseID").alias("_f"), "review_list")
    several = (weights.join(per_sale.where(F.col("_parts") > 1).select("transactionID"), "transactionID")
               .join(lists, F.col("franchiseID") == F.col("_f"))
               .select("transactionID", repeat_each(F.col("review_list"), F.col("reps")).alias("_part"))
               .groupBy("transactionID")
               .agg(F.array_sort(F.flatten(F.collect_list("_part"))).alias("merged_reviews")))
    return per_sale.drop("_parts").join(several, "transactionID", "left")


def by_store(sales: DataFrame, store: str, ids_per_block: int | None = None) -> DataFrame:
    """``sales`` dealt so that each file written from them holds the reviews of few stores.

    Parquet then keeps each text once, however often it repeats. Dealt at random, a file meets the texts of all
    stores, too many for Parquet's dictionary, and has them in full for every sale. A store's sales go to
    several tasks, more if each review repeats often; those without reviews go to all.
    With ``ids_per_block``, a task also has the sales of only one or two blocks of that many transaction ids.
    """
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, so that Spark doesn't merge them
    spread = F.coalesce(F.least(F.greatest("review_reps", F.lit(STORE_PARTS)), F.lit(HOT_KEY_PARTS)), F.lit(NULL_KEY_SPREAD))
    part = [F.col(store), F.pmod(F.xxhash64("transactionID"), spread)]
    if ids_per_block is None:
        return sales.repartition(tasks, *part)
    return sales.repartitionByRange(tasks, F.floor(F.col("transactionID") / ids_per_block), F.xxhash64(*part))


def attach_reviews(sales: DataFrame, reviews: DataFrame, hot: Iterable = ()) -> DataFrame:
    """``sales`` with ``reviews`` in place of the parts; the store's list joins last and is expanded in the projection.

    Nothing above this join shuffles, so the long arrays never travel. Without reviews the array is empty.
    """
    lists = review_lists(reviews).select(F.col("franchiseID").alias("review_store"), "review_list")
    array = F.coalesce("merged_reviews", repeat_each(F.col("review_list"), F.col("review_reps")),
                       F.array().cast("array<string>"))
    return lookup(sales, lists, "review_store", hot).withColumn("reviews", array).drop(
        "review_store", "review_reps", "merged_reviews", "review_list")


def sale_review_arrays(transactions: DataFrame, customers: DataFrame, franchises: DataFrame,
                       suppliers: DataFrame, reviews: DataFrame, chunks: DataFrame,
                       repeat: bool = True) -> DataFrame:
    """(transactionID, reviews) for every sale, with exact repeats; empty for stores without reviews."""
    parts = sale_review_parts(transactions, customers, franchises, suppliers, reviews, chunks, repeat)
    sales = transactions.where(F.col("transactionID").isNotNull()).select("transactionID").distinct()
    return attach_reviews(by_store(sales.join(parts, "transactionID", "left"), "review_store"), reviews)


def wide_sales_table(entities: dict[str, DataFrame], repeat_reviews: bool = True,
                     hot: Mapping[str, Iterable] = MappingProxyType({}), ids_per_block: int | None = None) -> DataFrame:
    """One enriched row per distinct non-null transactionID, from the six silver entities.

    ``repeat_reviews=False`` lists each review of the franchise once instead of repeating it
    as the plain joins would; the array then no longer grows with the franchise's chunks,
    which matters when stores carry many reviews and chunks. ``hot`` names frequent ``customerID``
    and ``franchiseID`` values, whose sales are then spread over many tasks. ``ids_per_block`` brings the
    sales of each block together (see ``by_store``); the finished rows are too long to be moved for that.

    Columns: the sale (prices renamed unit_price/total_price, no cardNumber), the customer,
    the franchise and its supplier, one review and one chunk of the franchise (line feeds
    flattened), ``reviews`` (sorted), every null filled with its type's default, then
    year, month, day and ISO week of ``dateTime``.
    """
    txn = entities[TRANSACTIONS.source]
    cust = entities[CUSTOMERS.source]
    sup = entities[SUPPLIERS.source]
    fr = entities[FRANCHISES.source]
    rv = entities[REVIEWS.source]
    ch = entities[CHUNKS.source]

    sale_cols = [c for c in txn.columns if c != "transactionID"]
    sales = one_sale_per_id(txn, sale_cols)
    cust_one = one_row_per_key(cust, "customerID")
    profile = franchise_profile(fr, sup, rv, ch)
    parts = sale_review_parts(txn, cust, fr, sup, rv, ch, repeat=repeat_reviews, hot=hot)

    stores = hot.get("franchiseID", ())
    joined = lookup(sales.join(parts, "transactionID", "left"), cust_one, "customerID", hot.get("customerID", ()))
    joined = attach_reviews(lookup(by_store(joined, "franchiseID", ids_per_block), profile, "franchiseID", stores), rv, stores)
    order = (["transactionID"] + sale_cols
             + [c for c in cust_one.columns if c != "customerID"]
             + [c for c in profile.columns if c != "franchiseID"])
    order = [c for c in order if c not in WIDE_DROPPED]
    wide = joined.select(*order, "reviews")
    wide = wide.withColumnsRenamed({k: v for k, v in WIDE_RENAMES.items() if k in wide.columns})
    texts = {c: flatten_newlines(c) for c in ("review", "chunked_text") if c in wide.columns}
    wide = wide.withColumns(texts)
    wide = auto_fill_nulls(wide)
    return wide.withColumns(calendar_parts("dateTime"))


REPORTING_COLUMNS = (
    "transactionID", "customerID", "franchiseID", "product", "quantity", "unit_price",
    "total_price", "paymentMethod", "year", "month", "week", "city", "state", "country",
    "franchise_name", "franchise_city", "franchise_country", "supplier_name", "ingredient",
    "reviews",
)


def reporting_view(wide: DataFrame) -> DataFrame:
    """The twenty reporting columns the gold KPIs read."""
    return wide.select(*REPORTING_COLUMNS)


# ---------------------------------------------------------------- plain left joins
# The straightforward joins, kept as operators for small inputs and for checking the
# compact build: each is a left equi-join on one shared column that appears once. The
# franchise-reviews-chunks join multiplies rows (R x C per franchise); use it only where
# that product is known to be small.
def join_franchise_supplier(franchises: DataFrame, suppliers: DataFrame) -> DataFrame:
    return franchises.join(suppliers, "supplierID", "left")


def join_franchise_reviews(profile: DataFrame, reviews: DataFrame) -> DataFrame:
    return profile.join(reviews, "franchiseID", "left")


def join_franchise_chunks(profile: DataFrame, chunks: DataFrame) -> DataFrame:
    return profile.join(chunks, "franchiseID", "left")


def join_transaction_customer(transactions: DataFrame, customers: DataFrame, hot: Iterable = ()) -> DataFrame:
    """Sales with their customers; sales without one, and those of ``hot`` customers, spread over tasks."""
    return key_first(lookup(transactions, customers, "customerID", hot), "customerID")


def join_transaction_franchise(sales: DataFrame, profile: DataFrame, hot: Iterable = ()) -> DataFrame:
    """Sales with their store's profile; sales without a store, and those of ``hot`` stores, spread over tasks.

    The sales of a store meet in one task, also when the profiles could be broadcast: files written from
    them then hold the texts of few stores, and Parquet keeps each text once.
    """
    return key_first(lookup(sales, profile.hint("shuffle_hash"), "franchiseID", hot), "franchiseID")


def key_first(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, *[c for c in df.columns if c != key])


def collect_per_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per key: all non-null ``value`` entries of its rows (with repeats), one row per key."""
    return df.groupBy(key).agg(F.collect_list(value).alias(out))
