"""The layered store: replace on rerun, refuse a schema change, keep the old table on failure."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import TABLES, data_dir
from crumbline.plans.layers import full_refresh
from crumbline.sources.lakehouse import Lakehouse, SchemaMismatch
from crumbline.streaming.feeds import _stream_id


@pytest.fixture()
def lake(spark):
    return Lakehouse(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_rerun_replaces(spark, lake):
    lake.write(spark.range(3), "gold", "t_replace")
    lake.write(spark.range(5), "gold", "t_replace")
    assert lake.read("gold", "t_replace").count() == 5


def test_schema_change_replaces_unless_kept(spark, lake):
    lake.write(spark.range(2).withColumn("x", F.lit(1.0)), "gold", "t_schema")
    out = lake.write(spark.range(2).withColumn("y", F.lit("a")), "gold", "t_schema")
    assert out.columns == ["id", "y"]
    with pytest.raises(SchemaMismatch):
        lake.write(spark.range(7), "gold", "t_schema", keep_schema=True)
    assert lake.read("gold", "t_schema").count() == 2


def test_failed_write_keeps_previous_table(spark, lake):
    lake.write(spark.range(4), "silver", "t_fail")
    boom = spark.range(10).withColumn("x", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        lake.write(boom, "silver", "t_fail")
    assert lake.read("silver", "t_fail").count() == 4


def test_versions_are_separate_folders(spark, lake):
    lake.write(spark.range(1), "bronze", "t_versions")
    lake.write(spark.range(1), "bronze", "t_versions")
    folders = os.listdir(os.path.join(lake.root, "bronze", "t_versions"))
    assert len(folders) == 2


def test_stop_inside_a_schema_change_leaves_a_readable_table(spark, lake, monkeypatch):
    lake.write(spark.range(2), "gold", "t_stop")
    run = spark.sql

    def stop_after_drop(statement, *args):
        run(statement, *args)
        if statement.startswith("DROP TABLE `"):
            raise KeyboardInterrupt

    monkeypatch.setattr(spark, "sql", stop_after_drop)
    with pytest.raises(KeyboardInterrupt):
        lake.write(spark.range(5).withColumn("x", F.lit(1)), "gold", "t_stop")
    monkeypatch.undo()
    assert not spark.catalog.tableExists("gold.t_stop")
    assert lake.read("gold", "t_stop").count() == 5
    assert spark.catalog.tableExists("gold.t_stop")


def test_refresh_from_catalog_tables_into_renamed_layers(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS bakery_raw")
    for table in TABLES:
        path = os.path.join(data_dir("sf0.001"), f"{table}.parquet")
        spark.read.parquet(path).write.mode("overwrite").saveAsTable(f"bakery_raw.{table}")
    layers_ = ("bronze", "silver", "gold", "quality")
    for layer in layers_:
        spark.conf.set(f"crumbline.layer.{layer}", f"dev_{layer}")
    try:
        report = {(r.layer, r.table_name): r.row_count for r in full_refresh(spark, "catalog:bakery_raw").collect()}
        assert len(report) == 22
        assert spark.table("dev_bronze.sales_transactions").count() == report["bronze", "sales_transactions"]
        assert spark.table("dev_gold.total_orders").count() == 1
    finally:
        for layer in layers_:
            spark.conf.unset(f"crumbline.layer.{layer}")


def test_stream_id_of_a_store_path_ignores_the_working_directory(monkeypatch):
    before = _stream_id("sales", "s3a://bakery/raw"), _stream_id("sales", "raw")
    monkeypatch.chdir("/")
    assert _stream_id("sales", "s3a://bakery/raw/") == before[0]
    assert _stream_id("sales", "raw") != before[1]
