"""Cleaning operators: stamp, remove copies, drop null keys, cast, rename, pick one row per key.

Each takes and returns a DataFrame so they compose with ``DataFrame.transform``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.functions.columns import parse_flag, row_digest
from crumbline.model import CLASHING_COLUMNS, Entity


def stamp_ingestion(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_date``, one load timestamp for the whole table."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("ingestion_date", stamp)


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep rows that are equal in every column (nulls equal to nulls) once."""
    return df.dropDuplicates()


def drop_null_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is null (or NaN for floating columns).

    Written as ``isNotNull`` filters so the predicate reaches the Parquet scan.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond: Column | None = None
    for c in cols:
        test = F.col(c).isNotNull()
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            test = test & ~F.isnan(F.col(c))
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def cast_columns(df: DataFrame, casts: Mapping[str, str], lenient: bool = False) -> DataFrame:
    """Cast the listed columns that exist; ``lenient`` turns unreadable values into null."""
    present = {c: t for c, t in casts.items() if c in df.columns}
    if not present:
        return df
    make = (lambda c, t: F.try_cast(F.col(c), t)) if lenient else (lambda c, t: F.col(c).cast(t))
    return df.withColumns({c: make(c, t) for c, t in present.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent are skipped."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def prefix_columns(df: DataFrame, prefix: str, cols: Iterable[str] = CLASHING_COLUMNS) -> DataFrame:
    """Prefix the listed columns that exist, so later joins do not clash."""
    return rename_columns(df, {c: prefix + c for c in cols})


def read_flag(df: DataFrame, col: str) -> DataFrame:
    """Read a yes/no text column as boolean (see ``parse_flag``)."""
    return df.withColumn(col, parse_flag(col)) if col in df.columns else df


def one_row_per_key(df: DataFrame, key: str, digest_cols: Iterable[str] | None = None) -> DataFrame:
    """One row per non-null key value; among differing rows, the one with the smallest row digest.

    The digest depends only on the row's values, so every job that applies this rule to the
    same rows keeps the same survivor, whatever the partitioning. Partial aggregation runs
    before the shuffle, so a key holding a large share of the rows is reduced map-side.
    """
    others = [c for c in df.columns if c != key]
    digest = row_digest(list(digest_cols) if digest_cols is not None else df.columns)
    rows = df.where(F.col(key).isNotNull()).withColumn("_digest", digest)
    if not others:
        return rows.select(key).distinct()
    # One min_by per column over the same digest takes every column from the same row.
    picked = rows.groupBy(key).agg(*[F.min_by(c, "_digest").alias(c) for c in others])
    return picked.select(*df.columns)


def clean_entity(df: DataFrame, entity: Entity, lenient_casts: bool = False) -> DataFrame:
    """The silver cleaning of one source: copies, null keys, casts, renames, prefixes."""
    out = df
    if entity.drop_copies:
        out = drop_copies(out)
    out = drop_null_keys(out, [entity.key])
    out = cast_columns(out, entity.casts, lenient=lenient_casts)
    if entity.prefix == "supplier_":
        out = read_flag(out, "approved")
    if not entity.keep_ingestion_date and "ingestion_date" in out.columns:
        out = out.drop("ingestion_date")
    out = rename_columns(out, entity.renames)
    if entity.prefix:
        out = prefix_columns(out, entity.prefix)
    return out


NULL_KEY_SPREAD = 1 << 12
HOT_KEY_PARTS = 64


def frequent_keys(df: DataFrame, columns: Iterable[str], share: float = 0.01) -> dict[str, list]:
    """For each column, the values that hold at least ``share`` of the rows: at most ``1 / share`` or so.

    One pass with a frequent-items sketch per column, which misses none and overcounts slightly.
    """
    columns, most = list(columns), int(2 / share)
    sketches = [F.call_function("approx_top_k", F.col(c), F.lit(most), F.lit(20 * most)).alias(c) for c in columns]
    found = df.agg(F.count(F.lit(1)).alias("rows"), *sketches).first()
    return {c: [x["item"] for x in found[c] or () if x["item"] is not None and x["count"] >= share * found["rows"]]
            for c in columns}


def lookup(left: DataFrame, right: DataFrame, key: str, hot: Iterable = ()) -> DataFrame:
    """Left join on one key that spreads null keys, and frequent ones, over many tasks.

    In a shuffled join all rows of a key meet in one task. Null keys never match but would pile up
    there too, so the join runs on (key or a salt, key is null): null-key rows get one of
    ``NULL_KEY_SPREAD`` salt values drawn from their contents and a flag no right-side row carries. The left rows
    of the ``hot`` keys (see ``frequent_keys``) are dealt to ``HOT_KEY_PARTS`` parts, and each part
    meets its own copy of the key's right-side rows. Output: the left columns, then the right ones.
    """
    hot, key_type = list(hot), dict(left.dtypes)[key]
    content = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    on = ["_jk", "_jnull"]
    keyed = left.withColumns({"_jk": F.coalesce(F.col(key), F.pmod(content, F.lit(NULL_KEY_SPREAD)).cast(key_type)),
                              "_jnull": F.col(key).isNull()})
    other = right.withColumnRenamed(key, "_jk").withColumn("_jnull", F.lit(False))
    if hot:
        on.append("_jpart")
        parts, single = F.sequence(F.lit(0), F.lit(HOT_KEY_PARTS - 1)), F.array(F.lit(0))
        keyed = keyed.withColumn("_jpart", F.when(F.col(key).isin(hot), F.pmod(content, F.lit(HOT_KEY_PARTS)).cast("int"))
                                 .otherwise(0))
        other = other.withColumn("_jpart", F.explode(F.when(F.col("_jk").isin(hot), parts).otherwise(single)))
    joined = keyed.join(other, on, "left")
    return joined.select(*[F.col(f"`{c}`") for c in left.columns],
                         *[F.col(f"`{c}`") for c in right.columns if c != key])
