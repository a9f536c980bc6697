"""Data-quality reports. They only report: nothing here stops a load.

Every report is an aggregation (partial before the shuffle) or a join against key sets;
no report gathers a table or a key group into a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.functions.columns import FALSE_WORDS, TRUE_WORDS, flag_word
from crumbline.operators.cleaning import drop_copies, drop_null_keys, lookup


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- keys and copies
def count_per_key(df: DataFrame, key: str) -> DataFrame:
    """``count``: rows sharing the row's key (0 for a null key), via an aggregate and a join."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return (df.join(counts, key, "left")
            .select(*df.columns, F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def key_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: table_name, row_count, distinct_keys (a null key counts as one value)."""
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        (F.count_distinct(F.col(key))
         + F.coalesce(F.max(F.col(key).isNull().cast("long")), F.lit(0))).alias("distinct_keys"))


def exact_copy_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal) and rows that copy another row."""
    frames = []
    for name, df in tables.items():
        frames.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                      .join(df.distinct().agg(F.lit(name).alias("table_name"),
                                              F.count(F.lit(1)).alias("distinct_rows")),
                            "table_name"))
    return _union(frames).select("table_name", "row_count", "distinct_rows",
                                 (F.col("row_count") - F.col("distinct_rows")).alias("copy_rows"))


def null_key_rows(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Per table: its own key column and the rows where that key is null."""
    frames = [df.agg(F.lit(name).alias("table_name"), F.lit(keys[name]).alias("key_column"),
                     F.count_if(F.col(keys[name]).isNull()).alias("null_key_rows"))
              for name, df in tables.items()]
    return _union(frames)


def conflicting_versions(txn: DataFrame, key: str = "transactionID") -> DataFrame:
    """Rows left after removing exact copies whose non-null key is shared by another row."""
    rows = drop_null_keys(drop_copies(txn), [key])
    shared = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
              .where(F.col("count") > 1))
    return rows.join(shared, key).select(*rows.columns, F.col("count").cast("long"))


# ---------------------------------------------------------------- profiles
def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): null count (NaN, empty and blank text are values) and row count."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                          for i, c in enumerate(df.columns)])
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("row_count"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                                for i, c in enumerate(df.columns)])).alias("_c"))
        frames.append(stacked.select("table_name", "_c.column_name", "_c.null_count", "row_count"))
    return _union(frames)


def null_counts_wide(df: DataFrame) -> DataFrame:
    """One row with each column's null count under the column's own name (empty input: nulls)."""
    return df.select(*[F.sum(F.col(f"`{c}`").isNull().cast("int")).alias(c) for c in df.columns])


# ---------------------------------------------------------------- wide-table checks
def price_mismatches(view: DataFrame) -> DataFrame:
    """Sales whose total differs from quantity x unit price, as doubles and beyond half a cent."""
    diff = F.col("total_price") - F.col("quantity").cast("double") * F.col("unit_price")
    return view.agg(
        F.count_if(F.col("total_price") != F.col("quantity").cast("double") * F.col("unit_price"))
        .alias("mismatches"),
        F.count_if(F.abs(diff) > 0.005).alias("mismatches_over_half_cent"))


def unknown_suppliers(view: DataFrame) -> DataFrame:
    """Sales whose supplier_name is exactly 'Unknown'."""
    return view.agg(F.count_if(F.col("supplier_name") == "Unknown").alias("unknown_suppliers"))


# ---------------------------------------------------------------- relations
def join_fanout(txn: DataFrame, customers: DataFrame, franchises: DataFrame, suppliers: DataFrame,
                reviews: DataFrame, chunks: DataFrame,
                hot: Mapping[str, Iterable] = MappingProxyType({})) -> DataFrame:
    """transactionID and the rows the plain left joins would give it, where more than one.

    Counted from per-key row counts, so the joins are never materialised:
    P(f) = sum over franchise rows of max(1, suppliers) x max(1, reviews) x max(1, chunks),
    and each sale row contributes max(1, customer rows) x P(franchise). Sales of the ``hot``
    ``customerID`` and ``franchiseID`` values are spread over many tasks.
    """
    n_sup = suppliers.groupBy("supplierID").agg(F.count(F.lit(1)).alias("_s"))
    n_rev = reviews.where(F.col("franchiseID").isNotNull()).groupBy("franchiseID").agg(
        F.count(F.lit(1)).alias("_r"))
    n_chk = chunks.where(F.col("franchiseID").isNotNull()).groupBy("franchiseID").agg(
        F.count(F.lit(1)).alias("_c"))
    one = F.lit(1)
    per_franchise = (franchises.select("franchiseID", "supplierID")
                     .join(n_sup, "supplierID", "left")
                     .join(n_rev, "franchiseID", "left")
                     .join(n_chk, "franchiseID", "left")
                     .groupBy("franchiseID")
                     .agg(F.sum(F.greatest(F.coalesce("_s", F.lit(0)), one)
                                * F.greatest(F.coalesce("_r", F.lit(0)), one)
                                * F.greatest(F.coalesce("_c", F.lit(0)), one)).alias("_p")))
    n_cust = customers.groupBy("customerID").agg(F.count(F.lit(1)).alias("_k"))
    rows = (txn.where(F.col("transactionID").isNotNull())
            .groupBy("transactionID", "customerID", "franchiseID")
            .agg(F.count(F.lit(1)).alias("_copies")))
    weighted = (rows.transform(lookup, n_cust, "customerID", hot.get("customerID", ()))
                .transform(lookup, per_franchise, "franchiseID", hot.get("franchiseID", ()))
                .select("transactionID",
                        (F.col("_copies") * F.greatest(F.coalesce("_k", F.lit(0)), one)
                         * F.coalesce("_p", one)).alias("_rows")))
    return (weighted.groupBy("transactionID").agg(F.sum("_rows").cast("long").alias("count"))
            .where(F.col("count") > 1))


def orphan_report(relation: str, child: DataFrame, ref: str, parent: DataFrame, key: str) -> DataFrame:
    """One row, from the child rows counted per reference: child rows, null references, orphan references and distinct orphan keys."""
    parent_keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("_ref"), F.col(key).alias("_pk")).distinct()
    references = child.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    flagged = (references.join(parent_keys, "_ref", "left")
               .select("_n", "_ref", (F.col("_ref").isNotNull() & F.col("_pk").isNull()).alias("_orphan")))
    return flagged.agg(
        F.lit(relation).alias("relation"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in (
            ("child_rows", F.col("_n")), ("null_refs", F.when(F.col("_ref").isNull(), F.col("_n"))),
            ("orphan_refs", F.when(F.col("_orphan"), F.col("_n"))))],
        F.count_if("_orphan").alias("distinct_orphan_keys"))


def referential_integrity(entities: Mapping[str, DataFrame]) -> DataFrame:
    """Null and dangling references for the five foreign-key relations of the silver entities."""
    t = entities["sales_transactions"]
    c = entities["sales_customers"]
    f = entities["sales_franchises"]
    s = entities["sales_suppliers"]
    r = entities["media_customer_reviews"]
    k = entities["media_gold_reviews_chunked"]
    return _union([
        orphan_report("sales.customerID", t, "customerID", c, "customerID"),
        orphan_report("sales.franchiseID", t, "franchiseID", f, "franchiseID"),
        orphan_report("franchises.supplierID", f, "supplierID", s, "supplierID"),
        orphan_report("reviews.franchiseID", r, "franchiseID", f, "franchiseID"),
        orphan_report("chunks.franchiseID", k, "franchiseID", f, "franchiseID"),
    ])


# ---------------------------------------------------------------- validation
QUARANTINE_RULES = ("conflicting_copy", "null_key", "null_price", "null_quantity", "null_time",
                    "total_mismatch", "unknown_customer", "unknown_franchise")


def quarantine(txn: DataFrame, customers: DataFrame, franchises: DataFrame) -> DataFrame:
    """Every distinct sale row with ``reasons`` (sorted rule names it breaks) and ``valid``.

    Rules: null_key, conflicting_copy (its id has another differing row), null_time,
    null_quantity, null_price, total_mismatch (more than half a cent off), unknown_franchise
    (null or unmatched), unknown_customer (non-null and unmatched). Amounts are compared
    as exact decimals.
    """
    rows = drop_copies(txn)
    shared = (rows.where(F.col("transactionID").isNotNull()).groupBy("transactionID")
              .agg(F.count(F.lit(1)).alias("_versions")).where(F.col("_versions") > 1))
    cust_keys = customers.select("customerID", F.col("customerID").alias("_ck")).distinct()
    fr_keys = franchises.select("franchiseID", F.col("franchiseID").alias("_fk")).distinct()
    checked = (rows.join(shared, "transactionID", "left")
               .transform(lookup, cust_keys, "customerID").transform(lookup, fr_keys, "franchiseID"))
    mismatch = (F.col("unitprice").isNotNull() & F.col("totalprice").isNotNull()
                & F.col("quantity").isNotNull()
                & (F.abs(F.col("totalprice") - F.col("quantity") * F.col("unitprice")) > F.lit(0.005)))
    rules = {
        "conflicting_copy": F.col("_versions").isNotNull(),
        "null_key": F.col("transactionID").isNull(),
        "null_price": F.col("unitprice").isNull() | F.col("totalprice").isNull(),
        "null_quantity": F.col("quantity").isNull(),
        "null_time": F.col("dateTime").isNull(),
        "total_mismatch": F.coalesce(mismatch, F.lit(False)),
        "unknown_customer": F.col("customerID").isNotNull() & F.col("_ck").isNull(),
        "unknown_franchise": F.col("_fk").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(rules[name], F.lit(name)) for name in QUARANTINE_RULES]),
                       lambda x: x.isNotNull())
    return (checked.select(*rows.columns, reasons.alias("reasons"))
            .withColumn("valid", F.size("reasons") == 0))


def cast_failures(suppliers: DataFrame, column: str = "approved") -> DataFrame:
    """Distinct non-null approval values that read as neither true nor false, with row counts."""
    rows = drop_null_keys(drop_copies(suppliers), ["supplierID"])
    bad = rows.where(F.col(column).isNotNull() & ~flag_word(column).isin(*TRUE_WORDS, *FALSE_WORDS))
    return bad.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- schema
def schema_check(tables: Mapping[str, DataFrame], expected: Mapping[str, T.StructType]) -> DataFrame:
    """Per (table, column) in either schema: expected and actual type names and a status.

    status: 'ok', 'missing' (only expected), 'extra' (only present) or 'type differs'.
    Names compare ignoring case. Built from the schemas alone, no data is read.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name in sorted(set(tables) | set(expected)):
        actual = {f.name.lower(): (f.name, f.dataType.simpleString())
                  for f in (tables[name].schema.fields if name in tables else [])}
        wanted = {f.name.lower(): (f.name, f.dataType.simpleString())
                  for f in (expected[name].fields if name in expected else [])}
        for low in list(wanted) + [c for c in actual if c not in wanted]:
            e, a = wanted.get(low), actual.get(low)
            status = ("missing" if a is None else "extra" if e is None
                      else "ok" if e[1] == a[1] else "type differs")
            rows.append((name, (e or a)[0], e[1] if e else None, a[1] if a else None, status))
    schema = "table_name string, column_name string, expected_type string, actual_type string, status string"
    return spark.createDataFrame(rows, schema)
