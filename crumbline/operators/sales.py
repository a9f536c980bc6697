"""Sales: one row per distinct non-null transaction id, as every report counts them.

Exact copies of a sale count once. When one id still has rows that differ, any one row
counts; the choice is made by an ordering computed from the rows' values:

* its high bits hash the sale's total (as a two-decimal amount), so every report keeps a
  row with the same total for a given id and revenue adds up across reports;
* its low bits hash the columns the report keeps, so the choice is repeatable.

A report therefore reads only its own columns plus the total, and the pick is one
``min_by`` per kept column over a single long, with partial aggregation, which collapses
copies map-side even when one id repeats many times. It is a hash aggregate as long as the kept
columns have a fixed width; text columns make Spark sort. ``min_by`` keeps the first of equal
orderings in every column alike, so all kept values come from one row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.functions.columns import calendar_parts, row_digest
from crumbline.functions.fill import auto_fill_nulls
from crumbline.model import SALE_COLUMNS
from crumbline.operators.cleaning import lookup

WIDE_RENAMES = {"unitprice": "unit_price", "totalprice": "total_price"}
_PRICE_TYPES = {"unitprice": T.DecimalType(12, 2), "totalprice": T.DecimalType(14, 2),
                "unit_price": T.DecimalType(12, 2), "total_price": T.DecimalType(14, 2)}
_LOW_BITS = (1 << 20) - 1


def _canonical(df: DataFrame, cols: Iterable[str]) -> list[Column]:
    """The columns as raw-source values (prices as two-decimal amounts)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in cols:
        if c in _PRICE_TYPES and types.get(c) != _PRICE_TYPES[c]:
            out.append(F.col(c).cast(_PRICE_TYPES[c]))
        else:
            out.append(F.col(c))
    return out


def survivor_order(df: DataFrame, keep: Iterable[str]) -> Column:
    """Ordering that picks a sale's surviving row: total first, then the kept columns."""
    total = next(c for c in ("totalprice", "total_price") if c in df.columns)
    high = row_digest(_canonical(df, [total])).bitwiseAND(F.lit(~_LOW_BITS))
    low = row_digest(_canonical(df, ["transactionID", *keep])).bitwiseAND(F.lit(_LOW_BITS))
    return high.bitwiseOR(low)


def one_sale_per_id(txn: DataFrame, keep: Iterable[str]) -> DataFrame:
    """transactionID plus the ``keep`` columns of each sale's surviving row."""
    keep = [c for c in keep if c != "transactionID"]
    if not keep:
        return txn.where(F.col("transactionID").isNotNull()).select("transactionID").distinct()
    rows = (txn.where(F.col("transactionID").isNotNull())
            .withColumn("_order", survivor_order(txn, keep)))
    return rows.groupBy("transactionID").agg(*[F.min_by(c, "_order").alias(c) for c in keep])


def first_sale_per_id(txn: DataFrame, keep: Iterable[str]) -> DataFrame:
    """transactionID plus the ``keep`` columns of each sale's first row by its other columns.

    Rows compare column by column in table order, ascending, nulls last, text by code point. For
    reports that name the row that counts among an id's differing rows; the others use the cheaper
    ``one_sale_per_id``.
    """
    keep = [c for c in keep if c != "transactionID"]
    order = [part for c in SALE_COLUMNS if c != "transactionID"
             for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = (txn.where(F.col("transactionID").isNotNull())
             .groupBy("transactionID").agg(F.min(F.struct(*order)).alias("_first")))
    return first.select("transactionID", *[F.col(f"_first.{c}").alias(c) for c in keep])


def sales_view(txn: DataFrame, columns: Iterable[str],
               lookups: Iterable[tuple[DataFrame, str]] = ()) -> DataFrame:
    """Sales in the wide table's terms, for just the requested columns.

    Prices become ``unit_price`` / ``total_price`` doubles; each ``(table, key)`` lookup is
    left-joined on the raw key (a null key never matches), then nulls take the wide
    table's defaults by type (0, 0.0, 'Unknown', false, 1900-01-01) and year, month, day and
    week come from the filled ``dateTime``. Reports that need a few columns read and
    shuffle only those.
    """
    wanted = list(columns)
    lookups = list(lookups)
    calendar = [c for c in wanted if c in ("year", "month", "day", "week")]
    lookup_cols = {c for table, key in lookups for c in table.columns if c != key}
    back = {v: k for k, v in WIDE_RENAMES.items()}
    needed = []
    for c in wanted + [key for _, key in lookups] + (["dateTime"] if calendar else []):
        s = back.get(c, c)
        if c in calendar or c in lookup_cols or s == "transactionID" or s in needed:
            continue
        needed.append(s)
    out = one_sale_per_id(txn, needed)
    out = out.withColumns({c: F.col(c).cast("double") for c in WIDE_RENAMES if c in needed})
    out = out.withColumnsRenamed({k: v for k, v in WIDE_RENAMES.items() if k in needed})
    for table, key in lookups:
        out = lookup(out, table, key)
    out = auto_fill_nulls(out)
    if calendar:
        parts = calendar_parts("dateTime")
        out = out.withColumns({c: parts[c] for c in calendar})
    return out.select(*wanted)


def sales_raw(txn: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Sales with the requested source columns as stored (no defaults), prices as double."""
    cols = list(columns)
    s = one_sale_per_id(txn, cols)
    return s.withColumns({c: F.col(c).cast("double") for c in ("unitprice", "totalprice") if c in cols})
