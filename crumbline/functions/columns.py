"""Column expressions used across the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none of them is a Python UDF."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default that replaces a null timestamp in the wide table.
NULL_TIME = _dt.datetime(1900, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Approval flag spellings, compared after trimming blanks and folding case.
TRUE_WORDS = ("y", "yes", "t", "true", "1")
FALSE_WORDS = ("n", "no", "f", "false", "0")

# Java regular expressions with Unicode classes: white space, letters.
_WS = r"(?U)\s"
_EDGE_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"
_NOT_LETTER = r"[^\p{L}]+"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- money
def cents(c: str | Column) -> Column:
    """Amount in whole cents as a long: exact for decimal(…,2) and for doubles holding cents."""
    return F.round(col_(c) * F.lit(100)).cast("long")


def cents_or_zero(c: str | Column) -> Column:
    return F.coalesce(cents(c), F.lit(0).cast("long"))


def sum_cents(c: str | Column) -> Column:
    """Exact sum of an amount in cents, a null amount counting as 0."""
    return F.sum(cents_or_zero(c))


def cents_to_money(c: Column) -> Column:
    """Cents back to a double; the division is correctly rounded, so this is the
    double nearest to the exact two-decimal value (rounding half up is a no-op)."""
    return (c.cast("double") / F.lit(100.0)).cast("double")


def money_sum(c: str | Column) -> Column:
    """Sum of an amount, null as 0, exact to the cent and independent of partitioning."""
    return cents_to_money(sum_cents(c))


def half_up_quotient(num: Column, den: Column) -> Column:
    """round_half_up(num / den) for longs, exactly (half away from zero), null if den is 0."""
    a = F.abs(num)
    q = F.call_function("div", a * 2 + den, F.nullif(den * 2, F.lit(0)))
    return F.signum(num).cast("long") * q


def money_avg(cents_total: Column, n: Column) -> Column:
    """Average amount rounded half up to the cent, computed from exact cents."""
    return cents_to_money(half_up_quotient(cents_total, n))


def round2(c: Column) -> Column:
    return F.round(c, 2)


# ---------------------------------------------------------------- time
def null_time() -> Column:
    return F.lit(NULL_TIME).cast("timestamp")


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """year, month, day and ISO week of a timestamp (session time zone; jobs run in UTC)."""
    t = col_(ts)
    return {"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "week": F.weekofyear(t)}


def iso_year(ts: str | Column) -> Column:
    """ISO-8601 week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), col_(ts)).cast("int")


def iso_day_of_week(ts: str | Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(col_(ts)) + 1).cast("int")


# ---------------------------------------------------------------- text
def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def product_key(c: str | Column = "product") -> Column:
    """Product name reconciled across spellings: trimmed, inner blanks collapsed, lower case."""
    k = F.lower(F.regexp_replace(strip_ws(c), _INNER_WS, " "))
    return F.coalesce(k, F.lit("unknown"))


def method_key(c: str | Column = "paymentMethod") -> Column:
    """Payment method reconciled across spellings: all white space removed, lower case."""
    return F.coalesce(F.lower(F.regexp_replace(col_(c), _WS, "")), F.lit("unknown"))


def email_key(c: str | Column = "email_address") -> Column:
    """E-mail address trimmed and lower-cased; empty becomes null."""
    k = F.lower(strip_ws(c))
    return F.when(k == "", F.lit(None).cast("string")).otherwise(k)


def flag_word(c: str | Column) -> Column:
    return F.lower(strip_ws(c))


def parse_flag(c: str | Column) -> Column:
    """Lenient boolean: y/yes/t/true/1 and n/no/f/false/0, any case and blanks; else null."""
    w = flag_word(c)
    return (F.when(w.isin(*TRUE_WORDS), F.lit(True))
            .when(w.isin(*FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def flatten_newlines(c: str | Column) -> Column:
    """Each line feed becomes one space; carriage returns and edges are left alone."""
    return F.regexp_replace(col_(c), "\n", " ")


def has_text(c: str | Column) -> Column:
    """True when the text holds a character other than white space."""
    return F.coalesce(col_(c).rlike(r"(?U)\S"), F.lit(False))


def words(c: str | Column) -> Column:
    """Array of words, lower-cased after splitting: maximal runs of Unicode letters.

    Lower case can turn one letter into a letter and a mark, which would split a word.
    """
    return F.transform(F.filter(F.split(col_(c), _NOT_LETTER), lambda w: w != ""), F.lower)


def card_last4(c: str | Column = "cardNumber") -> Column:
    """Last four decimal digits of a card number as text with leading zeros."""
    return F.lpad((F.abs(col_(c)) % 10000).cast("string"), 4, "0")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def row_digest(cols: Iterable[str | Column]) -> Column:
    """64-bit hash of a row's values; equal rows give equal digests."""
    return F.xxhash64(*[col_(c) for c in cols])
