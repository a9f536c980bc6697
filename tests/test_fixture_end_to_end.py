"""The wide table, KPIs and checks on the hand-checkable fixture."""

from __future__ import annotations

import datetime as dt

import pytest

from crumbline.operators import kpis, quality
from crumbline.operators.enrich import reporting_view, wide_sales_table
from crumbline.operators.silver import silver_entities
from fixture import frames


@pytest.fixture(scope="module")
def wide(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return wide_sales_table(silver_entities(frames(spark))).cache()


def _pairs(df):
    return {tuple(r[:-1]) if len(r) > 2 else r[0]: r[-1] for r in df.collect()}


def test_one_row_per_sale(wide):
    assert sorted(r.transactionID for r in wide.collect()) == [1, 2, 3, 4]


def test_review_arrays_repeat_like_the_join(wide):
    got = {r.transactionID: r.reviews for r in wide.select("transactionID", "reviews").collect()}
    both = ["good\nbread", "good\nbread", "slow", "slow"]
    assert got == {1: both, 2: [], 3: [], 4: both}


def test_calendar_after_fill(wide):
    got = {r.transactionID: (r.year, r.month, r.day, r.week) for r in wide.collect()}
    assert got == {1: (2024, 5, 1, 18), 2: (2024, 12, 30, 1), 3: (1900, 1, 1, 1), 4: (2024, 5, 2, 18)}
    assert {r.transactionID: r.dateTime for r in wide.collect()}[3] == dt.datetime(1900, 1, 1)


def test_defaults_and_flattened_text(wide):
    row = {r.transactionID: r for r in wide.collect()}
    assert row[3].customerID == 0 and row[3].paymentMethod == "Unknown"
    assert row[4].total_price == 0.0
    assert row[1].review in ("good bread", "slow")
    assert row[2].supplier_name == "Unknown" and row[1].supplier_name == "Mill"
    assert "cardNumber" not in wide.columns


def test_kpis(wide):
    view = reporting_view(wide)
    assert kpis.total_revenue(view).first()[0] == 21.0
    assert kpis.total_orders(view).first()[0] == 4
    assert kpis.avg_order_value(view).first()[0] == 5.25
    assert _pairs(kpis.franchise_revenue(view)) == {"Corner": 11.0, "Unknown": 10.0}
    assert _pairs(kpis.monthly_revenue(view)) == {(1900, 1): 10.0, (2024, 5): 6.0, (2024, 12): 5.0}
    assert _pairs(kpis.customer_spending(view)) == {0: 10.0, 10: 6.0, 11: 5.0, 99: 0.0}
    assert _pairs(kpis.payment_method_usage(view)) == {"card": 2, "cash": 1, "Unknown": 1}
    assert _pairs(kpis.product_orders(view)) == {"bun": 2, "pie": 2}
    perf = {r.product: (r.total_quantity, r.total_revenue) for r in kpis.product_performance(view).collect()}
    assert perf == {"bun": (5, 16.0), "pie": (2, 5.0)}


def test_checks(spark, wide):
    ents = silver_entities(frames(spark))
    fan = quality.join_fanout(ents["sales_transactions"], ents["sales_customers"], ents["sales_franchises"],
                              ents["sales_suppliers"], ents["media_customer_reviews"],
                              ents["media_gold_reviews_chunked"])
    assert _pairs(fan) == {1: 4, 2: 2, 4: 4}
    assert tuple(quality.price_mismatches(wide).first()) == (2, 2)
    assert quality.unknown_suppliers(wide).first()[0] == 2
    conflicts = quality.conflicting_versions(frames(spark)["sales_transactions"]).collect()
    assert sorted((r.transactionID, r.cardNumber, r["count"]) for r in conflicts) == [(2, 2222, 2), (2, 9999, 2)]


def test_empty_input_gives_null_revenue_and_zero_orders(spark, wide):
    empty = reporting_view(wide).where("false")
    assert kpis.total_revenue(empty).first()[0] is None
    assert kpis.avg_order_value(empty).first()[0] is None
    assert kpis.total_orders(empty).first()[0] == 0
