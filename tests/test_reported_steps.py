"""Figures that jobs report beside their result, missing input, and runs at the same time."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from procurelens import jobs
from procurelens.functions.numeric import percentage
from procurelens.operators import features, models
from procurelens.plans import freight as fr
from procurelens.sources import tables
from procurelens.sources.schemas import SOURCE_TABLES


@pytest.fixture
def root():
    return data_dir("odd")


def test_percentages_are_rounded_once(spark):
    rows = [("49999.99", "1000000000.00", 0.0), ("50000.00", "1000000000.00", 0.01), ("-1.00", "3.00", -33.33), ("1.00", "0.00", None)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b), c) for a, b, c in rows], "a decimal(18,2), b decimal(18,2), want double")
    for row in df.select(percentage(F.col("a"), F.col("b")).alias("got"), "want").collect():
        assert row.got == row.want


def test_jobs_report_what_they_removed(spark, root, caplog):
    caplog.set_level(logging.INFO, logger="procurelens.jobs")
    invoices, lines = tables.load_table(spark, root, "vendor_invoice"), tables.load_table(spark, root, "purchases")
    jobs.drop_duplicate_invoices(spark, root)
    assert f"removed: {invoices.count() - invoices.distinct().count()}" in caplog.messages[-1]
    kept = jobs.positive_freight(spark, root).count()
    assert f"removed: {invoices.count() - kept}" in caplog.messages[-1]
    kept = jobs.drop_incomplete_purchases(spark, root).count()
    assert f"removed: {lines.count() - kept}" in caplog.messages[-1]
    jobs.parse_purchase_dates(spark, root)
    assert "failed to parse" in caplog.messages[-1]
    sizes = {r["order_size"]: r["count"] for r in jobs.order_size(spark, root).groupBy("order_size").count().collect()}
    assert all(f"'{size}': {count}" in caplog.messages[-1] for size, count in sizes.items())


def test_bulk_discount_without_rows(spark, root):
    empty = features.freight_per_unit(tables.load_table(spark, root, "vendor_invoice").limit(0))
    row = features.bulk_discount_row(empty, *fr.quantity_quartiles(empty)).first()
    assert (row.q25, row.low_qty_fpu, row.discount_pct) == (None, None, 0.0)


def test_stored_columns_are_checked_and_counted(spark, root, tmp_path):
    for name in SOURCE_TABLES:
        tables.load_table(spark, root, name).withColumn("extra", F.lit(1)).write.parquet(str(tmp_path / "more" / f"{name}.parquet"))
    counts = {r.table_name: r.column_count for r in jobs.list_tables(spark, str(tmp_path / "more")).collect()}
    assert counts["purchase_prices"] == len(tables.load_table(spark, root, "purchase_prices").columns) + 1
    less = tables.load_table(spark, root, "purchase_prices").drop("Price")
    less.write.parquet(str(tmp_path / "less" / "purchase_prices.parquet"))
    with pytest.raises(tables.MissingColumnError):
        tables.load_table(spark, str(tmp_path / "less"), "purchase_prices")


def test_scoring_jobs_run_at_the_same_time(spark, root):
    jobs.freight_linear(spark, root)
    names = [jobs.score_freight, jobs.freight_quote, jobs.freight_scale_curve] * 2
    with ThreadPoolExecutor(len(names)) as pool:
        assert all(pool.map(lambda job: job(spark, root).count() > 0, names))


def test_evaluation_needs_a_saved_model(spark, root, tmp_path):
    with pytest.raises(models.ModelNotFoundError):
        fr.evaluate_freight(spark, spark.range(1), str(tmp_path / "none"))
