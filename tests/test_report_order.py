"""Order of the sorted reports: largest value first, ties by name or id."""

import pytest

from crumbline.operators.kpis import customers_by_spend, franchises_by_revenue, payments_by_usage


@pytest.mark.parametrize("sort, name, value", [
    (franchises_by_revenue, "franchise_name", "franchise_revenue"),
    (customers_by_spend, "customerID", "total_spent"),
    (payments_by_usage, "paymentMethod", "usage_count"),
])
def test_largest_first_and_ties_by_name(spark, sort, name, value):
    rows = spark.createDataFrame([("c", 5), ("b", 9), ("a", 5), ("d", 10), ("e", 1)], [name, value])
    assert [r[0] for r in sort(rows.repartition(3)).collect()] == ["d", "b", "a", "c", "e"]
