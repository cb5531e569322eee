"""Streaming jobs fed in several landing batches equal the batch results, also after a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from procurelens.operators import features as feat
from procurelens.operators import reports
from procurelens.sources.tables import load_table
from procurelens.streaming import invoices as streams

from conftest import data_dir


def _land_in_batches(df, folder, key, batches=3):
    # Rows of one table split into landing files; the same PO lands in several files.
    for i in range(batches):
        df.where(F.pmod(F.coalesce(key, F.lit(0)), F.lit(batches)) == i).coalesce(1).write.parquet(os.path.join(folder, f"batch={i}"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_po_rollup_stream_in_batches(spark):
    purchases = load_table(spark, data_dir("odd"), "purchases")
    scratch = tempfile.mkdtemp(prefix="stream-po-")
    landing = os.path.join(scratch, "landing")
    ordered = purchases.withColumn("__i", F.monotonically_increasing_id())
    for i in range(3):
        ordered.where(F.pmod(F.col("__i"), F.lit(3)) == i).drop("__i").coalesce(1).write.parquet(
            os.path.join(landing, f"batch={i}")
        )
        got = streams.stream_po_rollup(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ck"), po_block=50)
    expected = feat.po_rollup(purchases)
    assert rows(got) == rows(expected)
    again = streams.stream_po_rollup(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ck"), po_block=50)
    assert rows(again) == rows(expected)


def test_vendor_freight_share_stream_with_late_batches(spark):
    invoices = load_table(spark, data_dir("odd"), "vendor_invoice")
    scratch = tempfile.mkdtemp(prefix="stream-vfs-")
    landing = os.path.join(scratch, "landing")
    _land_in_batches(invoices, landing, F.month("loaded_at"))
    got = streams.stream_vendor_freight_share(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert rows(got.select(*sorted(got.columns))) == rows(
        reports.vendor_freight_share(invoices).select(*sorted(got.columns))
    )


def test_daily_totals_count_every_row_once(spark):
    invoices = load_table(spark, data_dir("odd"), "vendor_invoice")
    scratch = tempfile.mkdtemp(prefix="stream-day-")
    landing = os.path.join(scratch, "landing")
    _land_in_batches(invoices, landing, F.dayofmonth("loaded_at"))
    args = (spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    streams.stream_daily_invoice_totals(*args)
    got = streams.stream_daily_invoice_totals(*args)
    total = got.agg(F.sum("invoices")).first()[0]
    assert total == invoices.count()


def test_stream_jobs_read_tables_stored_as_folders(spark):
    from procurelens import jobs

    # A copy of the tables written by Spark, so each table is a folder of part files.
    root = tempfile.mkdtemp(prefix="folders-")
    for name in ("vendor_invoice", "purchases", "purchase_prices", "begin_inventory", "end_inventory"):
        load_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    flags = jobs.stream_invoice_risk_flags(spark, root)
    assert flags.count() == load_table(spark, root, "vendor_invoice").count()
    assert rows(jobs.stream_po_rollup(spark, root)) == rows(feat.po_rollup(load_table(spark, root, "purchases")))
