"""Deliveries of new sales renew only the blocks they touch; the KPIs come from one scan and stored sums."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from conftest import data_dir
from crumbline.model import BLOCK, SILVER, WIDE_TABLE
from crumbline.operators import kpis
from crumbline.plans.layers import refresh, run_silver, with_block
from crumbline.sources.files import read_sources
from crumbline.sources.lakehouse import Lakehouse

LAYERS = {layer: f"delivered_{layer}" for layer in ("bronze", "silver", "gold", "quality")}


@pytest.fixture(scope="module")
def sources(spark):
    return read_sources(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def lake(spark, sources):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), schemas=LAYERS)
    early = sources["sales_transactions"].where("transactionID < 5500")
    refresh(lake, sources | {"sales_transactions": early}, write_reports=False, ids_per_block=1000)
    return lake


def files(lake, layer, table):
    found = defaultdict(set)
    for path in lake.read(layer, table).inputFiles():
        found[path.split("/")[-2]].add(path)
    return found


def test_old_versions_with_current_blocks_stay(lake):
    want = lake.read(SILVER, WIDE_TABLE).count()
    lake.write(lake.read(SILVER, WIDE_TABLE), SILVER, "blocks_copy")
    one = lake.read(SILVER, WIDE_TABLE).where(F.col(BLOCK) == "1000_2")
    for _ in range(2):
        lake.replace_blocks(one, SILVER, "blocks_copy")
    lake.drop_superseded(SILVER, "blocks_copy")
    assert len(lake.versions(SILVER, "blocks_copy")) == 2 and lake.read(SILVER, "blocks_copy").count() == want


def test_sums_of_one_scan_give_every_kpi(lake):
    wide = lake.read(SILVER, WIDE_TABLE)
    sums = kpis.kpi_sums(wide, BLOCK)
    assert sums._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    direct = {"total_revenue": kpis.total_revenue, "franchise_revenue": kpis.franchise_revenue,
              "monthly_revenue": kpis.monthly_revenue, "customer_spending": kpis.customer_spending,
              "payment_method": kpis.payment_method_usage, "avg_order_value": kpis.avg_order_value,
              "product_orders": kpis.product_orders, "product_performance": kpis.product_performance,
              "total_orders": kpis.total_orders}
    for view in (wide, wide.limit(0)):
        tables = kpis.gold_kpis(kpis.kpi_sums(view, BLOCK))
        assert tables.keys() == direct.keys()
        for name, table in tables.items():
            want = direct[name](view)
            assert table.dtypes == want.dtypes and diff(rows_of_spark(table), rows_of_spark(want)) == []


def test_block_names_hold_their_size(spark):
    rows = with_block(spark.createDataFrame([(0,), (999,), (1000,), (-1,)], "transactionID long"), 1000).collect()
    assert [r[BLOCK] for r in rows] == ["1000_0", "1000_0", "1000_1", "1000_-1"]


def test_blocks_are_brought_together_before_reviews_are_attached(spark, sources, monkeypatch):
    written = {}
    monkeypatch.setattr(Lakehouse, "write", lambda self, df, layer, table: written.setdefault(table, df))
    run_silver(Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")), sources, write_reports=False, ids_per_block=1000)
    plan = written[WIDE_TABLE]._jdf.queryExecution().optimizedPlan().toString()
    finished = plan[:plan.index("Join")]  # what happens to rows that have their reviews
    assert "Repartition" not in finished and "Rebalance" not in finished
    assert "floor" in plan[plan.index("RepartitionByExpression"):].splitlines()[0].lower()
