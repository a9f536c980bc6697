"""Physical plans: pruned scans, pushed filters, no Python in KPI plans, no fan-out join;
and the laws between reports on the odd tables (nulls, copies, conflicting ids)."""

from __future__ import annotations

import pytest

from conftest import data_dir
from crumbline.operators import kpis
from crumbline.operators.enrich import franchise_profile, sale_review_arrays, wide_sales_table
from crumbline.operators.silver import silver_entities
from crumbline.plans import reporting
from crumbline.sources.files import read_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_scan_reads_only_needed_columns(spark):
    view = reporting.kpi_view(spark, data_dir("sf0.01"), ["transactionID", "total_price"])
    plan = _plan(kpis.total_revenue(view))
    assert "ReadSchema: struct<transactionID:bigint,totalprice:decimal(14,2)>" in plan
    assert "IsNotNull(transactionID)" in plan
    assert "SortAggregate" not in plan
    assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_franchise_revenue_joins_names_to_stores_not_sales(spark):
    plan = reporting.revenue_by_franchise_name(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan()
    lines = plan.toString().split("\n")
    join = next(i for i, line in enumerate(lines) if "Join LeftOuter" in line)
    below = next(line for line in lines[join + 1:] if "Aggregate" in line)
    assert "Aggregate [franchiseID" in below


def test_wide_table_joins_do_not_fan_out(spark):
    ents = silver_entities(read_sources(spark, data_dir("sf0.01")))
    parts = sale_review_arrays(*[ents[k] for k in ("sales_transactions", "sales_customers", "sales_franchises",
                                                  "sales_suppliers", "media_customer_reviews",
                                                  "media_gold_reviews_chunked")])
    assert parts.count() == parts.select("transactionID").distinct().count()
    profile = franchise_profile(ents["sales_franchises"], ents["sales_suppliers"],
                                ents["media_customer_reviews"], ents["media_gold_reviews_chunked"])
    assert profile.count() == ents["sales_franchises"].select("franchiseID").distinct().count()
    assert "EvalPython" not in _plan(wide_sales_table(ents))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reports_add_up(spark, scale):
    src = data_dir(scale)

    def total(df, col):
        return round(sum(r[col] for r in df.collect()), 2)

    def view(cols):
        return reporting.kpi_view(spark, src, ["transactionID", *cols])

    revenue = kpis.total_revenue(view(["total_price"])).first()[0]
    orders = kpis.total_orders(view([])).first()[0]
    assert abs(total(kpis.customer_spending(view(["customerID", "total_price"])), "total_spent") - revenue) < 0.01
    assert abs(total(kpis.franchise_revenue(view(["franchise_name", "total_price"])), "franchise_revenue")
               - revenue) < 0.01
    assert abs(total(kpis.monthly_revenue(view(["year", "month", "total_price"])), "monthly_revenue")
               - revenue) < 0.01
    assert total(kpis.payment_method_usage(view(["paymentMethod"])), "usage_count") == orders
    assert total(kpis.product_orders(view(["product"])), "total_orders") == orders
    wide = wide_sales_table(silver_entities(read_sources(spark, src)))
    assert wide.count() == orders
    gold = kpis.total_revenue(wide.select("transactionID", "total_price")).first()[0]
    assert abs(gold - revenue) < 0.01
