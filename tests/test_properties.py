"""Property tests on generated sales (made-up rows): cleaning is idempotent, and results
do not depend on row order or partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crumbline.operators import kpis
from crumbline.operators.sales import sales_view
from crumbline.operators.silver import silver_transactions
from crumbline.sources.files import SOURCE_SCHEMAS

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

sale = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(100, 102)),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2024, 12, 31),
                                      timezones=st.just(dt.timezone.utc))),
    st.sampled_from(["bun", "Bun ", "pie", None]),
    st.one_of(st.none(), st.integers(-2, 5)),
    st.one_of(st.none(), st.decimals(min_value=0, max_value=50, places=2)),
    st.one_of(st.none(), st.decimals(min_value=-20, max_value=200, places=2)),
    st.sampled_from(["visa", " visa", "cash", None]),
    st.one_of(st.none(), st.integers(1, 3)),
)
PROPS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["sales_transactions"])


@PROPS
@given(st.lists(sale, max_size=25))
def test_silver_cleaning_is_idempotent(spark, rows):
    once = silver_transactions(_frame(spark, rows), at=AT)
    twice = silver_transactions(once, at=AT)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@PROPS
@given(st.lists(sale, max_size=25), st.randoms())
def test_kpis_ignore_row_order_and_partitioning(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    cols = ["transactionID", "customerID", "total_price", "year", "month"]
    a = sales_view(_frame(spark, rows).coalesce(1), cols)
    b = sales_view(_frame(spark, shuffled).repartition(3), cols)
    for report in (kpis.total_revenue, kpis.customer_spending, kpis.monthly_revenue, kpis.avg_order_value):
        assert sorted(map(tuple, report(a).collect()), key=repr) == \
            sorted(map(tuple, report(b).collect()), key=repr)


def test_decimal_totals_are_exact(spark):
    rows = [(i, None, None, None, "bun", 1, Decimal("0.10"), Decimal("0.10"), None, None) for i in range(1, 11)]
    view = sales_view(_frame(spark, rows), ["transactionID", "total_price"])
    assert kpis.total_revenue(view).first()[0] == 1.0
