"""Refresh of the purchasing dashboard's tables.

Computes the four dashboard tables and their two summaries from the source
tables and writes each one (overwriting) under an output folder, so the
dashboard reads small precomputed tables instead of scanning purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from procurelens.operators import reports

REFRESH_SCHEMA = StructType([StructField("table_name", StringType(), False), StructField("rows", LongType(), False)])


def dashboard_tables(purchases: DataFrame, invoices: DataFrame, begin: DataFrame, end: DataFrame) -> dict[str, DataFrame]:
    change = reports.inventory_change_by_store(begin, end)
    freight_page = reports.vendor_freight_share_page(invoices)
    return {
        "top_vendors": reports.top_vendors(purchases),
        "top_products": reports.top_products(purchases),
        "vendor_freight_share": freight_page,
        "freight_share_summary": reports.freight_share_summary(freight_page),
        "inventory_change": reports.inventory_change_top(change),
        "inventory_change_summary": reports.inventory_change_summary(change),
    }


def refresh_dashboard(
    spark: SparkSession, purchases: DataFrame, invoices: DataFrame, begin: DataFrame, end: DataFrame, output_dir: str
) -> DataFrame:
    """Write every dashboard table under ``output_dir``; one row per table with its row count."""
    rows = []
    for name, table in dashboard_tables(purchases, invoices, begin, end).items():
        path = f"{output_dir}/{name}"
        table.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
