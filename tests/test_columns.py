"""Column expressions and cleaning operators on small made-up rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from crumbline.functions import columns
from crumbline.functions.columns import (
    card_last4, email_key, half_up_quotient, method_key, money_sum, parse_flag, product_key, words,
)
from crumbline.functions.fill import auto_fill_nulls, fill_nulls
from crumbline.operators.cleaning import (
    cast_columns, drop_copies, drop_null_keys, one_row_per_key, prefix_columns, rename_columns,
)


def test_half_up_quotient_is_exact(spark):
    rows = [(5, 2), (-5, 2), (7, 3), (1, 0), (2_000_000_000_001, 2)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(half_up_quotient(F.col("n"), F.col("d"))).collect()]
    assert got == [3, -3, 2, None, 1_000_000_000_001]


def test_money_sum_is_exact_in_cents(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,), (1.01,)], "x double")
    assert df.agg(money_sum("x")).first()[0] == 1.31


def test_flags(spark):
    values = ["Y", "y", " yes ", "TRUE", "t", "1", "N", "No", "f", "0", "pending", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_flag("v")).collect()]
    assert got == [True] * 6 + [False] * 4 + [None, None, None]


def test_text_keys(spark):
    df = spark.createDataFrame([("  Harbor  Rye\tLoaf ", " Gift Card", " A@B.com ", 42)],
                               "p string, m string, e string, c long")
    r = df.select(product_key("p"), method_key("m"), email_key("e"), card_last4("c"), words("p")).first()
    assert tuple(r[:4]) == ("harbor rye loaf", "giftcard", "a@b.com", "0042")
    assert r[4] == ["harbor", "rye", "loaf"]


def test_auto_fill_by_type(spark):
    df = spark.createDataFrame([(None, None, None, float("nan"), None, None, [None])],
                               "s string, i int, l long, d double, b boolean, t timestamp, a array<string>")
    r = auto_fill_nulls(df).first()
    assert (r.s, r.i, r.l, r.d, r.b) == ("Unknown", 0, 0, 0.0, False)
    assert r.t.year == 1900 and r.a == [None]


def test_fill_map_ignores_absent_columns(spark):
    df = spark.createDataFrame([(None, "x"), ("a", None)], "city string, state string")
    got = fill_nulls(df, {"city": "Unknown", "nosuch": 1}).collect()
    assert [tuple(r) for r in got] == [("Unknown", "x"), ("a", None)]


def test_cleaning_chain(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (1, "b", 2.0), (None, "c", 3.0),
                                (2, "d", float("nan"))], "k long, name string, v double")
    assert drop_copies(df).count() == 4
    assert drop_null_keys(df, ["k"]).count() == 4
    assert drop_null_keys(df, ["k", "v"]).count() == 3
    renamed = prefix_columns(rename_columns(df, {"v": "value", "absent": "x"}), "supplier_", ["name", "size"])
    assert renamed.columns == ["k", "supplier_name", "value"]
    assert dict(cast_columns(df, {"k": "string", "missing": "int"}).dtypes)["k"] == "string"
    one = one_row_per_key(df, "k").collect()
    assert sorted(r.k for r in one) == [1, 2]
    assert math.isnan(next(r.v for r in one if r.k == 2))


def test_lookup_spreads_null_keys_but_matches_like_a_left_join(spark):
    from crumbline.operators.cleaning import NULL_KEY_SPREAD, lookup

    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (None, "d"), (7, "e")], "k long, v string")
    # Right-side keys cover every possible salt value, so a null key could only stay
    # unmatched through the null flag.
    right = spark.range(NULL_KEY_SPREAD).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    got = sorted(((r.k, r.v, r.w) for r in lookup(left, right, "k").collect()), key=repr)
    want = sorted(((r.k, r.v, r.w) for r in left.join(right, "k", "left").collect()), key=repr)
    assert got == want
    assert lookup(left, right, "k").columns == ["k", "v", "w"]


def test_words_are_split_before_they_are_lower_cased(spark):
    row = spark.sql("SELECT 'İstanbul, ÇAY' AS t").select(columns.words("t")).first()[0]
    assert row == ["İstanbul".lower(), "çay"]


def test_quotients_of_large_amounts_are_exact(spark):
    df = spark.sql("SELECT 27021597764222979L AS a, 3L AS b UNION ALL SELECT -5L, 2L UNION ALL SELECT 1L, 0L")
    got = [r[0] for r in df.select(columns.half_up_quotient(F.col("a"), F.col("b"))).collect()]
    assert got == [9007199254740993, -3, None]
