"""Null filling: from an explicit column-to-value map, or by each column's type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.functions.columns import null_time


def type_default(data_type: T.DataType):
    """Default for a null of the given type, or None when the type is left alone.

    string -> 'Unknown', int/long -> 0, double -> 0.0, boolean -> false,
    timestamp (with time zone) -> 1900-01-01 00:00:00. Other types are passed through.
    """
    if isinstance(data_type, T.StringType):
        return F.lit("Unknown")
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, T.DoubleType):
        return F.lit(0.0)
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if type(data_type) is T.TimestampType:
        return null_time()
    return None


def _fill(c: str, data_type: T.DataType, default):
    col = F.col(f"`{c}`")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # NaN is filled like null.
        col = F.when(F.isnan(col), F.lit(None).cast(data_type)).otherwise(col)
    return F.coalesce(col, default).alias(c)


def auto_fill_nulls(df: DataFrame) -> DataFrame:
    """Fill every top-level column with its type's default in one projection."""
    out = []
    for field in df.schema.fields:
        default = type_default(field.dataType)
        out.append(_fill(field.name, field.dataType, default) if default is not None
                   else F.col(f"`{field.name}`"))
    return df.select(*out)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls of the listed columns with the given values; unknown names are ignored."""
    lowered = {k.lower(): v for k, v in values.items()}
    out = []
    for field in df.schema.fields:
        key = field.name.lower()
        if key in lowered:
            out.append(_fill(field.name, field.dataType, F.lit(lowered[key]).cast(field.dataType)))
        else:
            out.append(F.col(f"`{field.name}`"))
    return df.select(*out)
