"""Loading, registering, previewing and copying the source tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from procurelens.sources import tables

from conftest import data_dir


def test_register_and_list(spark):
    db = tables.register_database(spark, data_dir("sf0.001"), database="purchasing_test")
    listed = {r.table_name: r.column_count for r in tables.list_tables(spark, db).collect()}
    assert listed == {"vendor_invoice": 11, "purchases": 16, "purchase_prices": 9, "begin_inventory": 9, "end_inventory": 9}
    spark.sql("CREATE TABLE IF NOT EXISTS purchasing_test.other (x INT) USING parquet")
    assert "other" not in {r.table_name for r in tables.list_tables(spark, db).collect()}


def test_preview_orders_and_reports_types(spark):
    purchases = tables.load_table(spark, data_dir("odd"), "purchases")
    preview, dtypes = tables.preview_table(purchases, tables.purchases_preview_order(), 10)
    got = [(r.PONumber, r.InventoryId) for r in preview.collect()]
    expected = [
        (r.PONumber, r.InventoryId)
        for r in purchases.orderBy(F.col("PONumber").asc_nulls_last(), F.col("InventoryId").asc_nulls_last()).limit(10).collect()
    ]
    assert got == expected
    assert ("Dollars", "decimal(18,2)") in dtypes


def test_copy_replaces_and_counts(spark):
    target = tempfile.mkdtemp(prefix="copy-")
    first = {r.table_name: r.rows_written for r in tables.copy_tables(spark, data_dir("sf0.001"), target).collect()}
    second = {r.table_name: r.rows_written for r in tables.copy_tables(spark, data_dir("sf0.001"), target).collect()}
    assert first == second
    assert first["purchases"] == tables.load_table(spark, data_dir("sf0.001"), "purchases").count()


def test_jdbc_round_trip_in_process(spark):
    # Embedded in-memory Derby: a database only this JVM sees; no server or port.
    url = "jdbc:derby:memory:procurelens_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    counts = {r.table_name: r.rows_written for r in tables.copy_tables_to_jdbc(spark, data_dir("sf0.001"), url, props).collect()}
    assert counts["vendor_invoice"] == tables.load_table(spark, data_dir("sf0.001"), "vendor_invoice").count()
    back = tables.load_jdbc_table(spark, url, "purchases", props, "PONumber", 0, 100000, 4)
    assert back.count() == counts["purchases"]


def test_recommended_settings_scale_with_input():
    from procurelens.session import recommended_conf

    small = recommended_conf(10 * 1024 * 1024, 8)
    big = recommended_conf(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 819200
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_runs_a_job(spark, capsys, tmp_path):
    from procurelens.__main__ import job_names, main

    assert "top_vendors" in job_names() and "invoice_risk_labels" in job_names()
    out = str(tmp_path / "top_vendors")
    main(["top_vendors", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 10
