"""Small tables, made up for the tests, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from procurelens.operators import features, invoices, stock, vendors
from procurelens.sources.schemas import PURCHASES, VENDOR_INVOICE


def table(spark, schema, *rows):
    """Rows given as dicts; columns that a row leaves out are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def result(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=lambda r: [(v is None, v) for v in r])


@pytest.fixture
def lines(spark):
    order = {"VendorNumber": 7, "PONumber": 1, "PODate": "2024-01-01"}
    return table(
        spark,
        PURCHASES,
        order | {"Brand": 10, "Description": "Ale", "ReceivingDate": "2024-01-05", "Quantity": 3, "Dollars": D("30.00")},
        order | {"Brand": 10, "Description": "Ale", "ReceivingDate": "TBD", "Dollars": D("20.00")},
        order | {"Brand": 11, "Description": "Gin", "ReceivingDate": "2024-01-09", "Quantity": 2},
        {"VendorNumber": 8, "PONumber": 2, "PODate": "N/A", "ReceivingDate": "2024-02-01", "Quantity": 1, "Dollars": D("5.00")},
        {"VendorNumber": 8, "Brand": 12, "Description": "Rum", "Quantity": 1, "Dollars": D("9.00")},
    )


@pytest.fixture
def billed(spark):
    dates = {"InvoiceDate": "2024-01-11", "PODate": "2024-01-01", "PayDate": "2024-02-10"}
    return table(
        spark,
        VENDOR_INVOICE,
        dates | {"VendorNumber": 7, "PONumber": 1, "Quantity": 5, "Dollars": D("55.00"), "Freight": D("1.10")},
        dates | {"VendorNumber": 7, "PONumber": 3, "InvoiceDate": "2024-02-30", "Quantity": 1, "Dollars": D("45.00")},
        {"VendorNumber": 8, "PONumber": 2, "InvoiceDate": "2024-02-03", "PODate": "2024-01-31", "Dollars": D("10.01"), "Freight": D("0.50")},
    )


def test_order_totals(lines):
    assert result(features.po_rollup(lines)) == [(1, 2, 5, D("50.00"), 6.0), (2, 0, 1, D("5.00"), None)]


def test_invoices_matched_to_their_orders(lines, billed):
    found = features.invoice_features(billed, features.po_rollup(lines))
    columns = ["PONumber", "days_po_to_invoice", "days_to_pay", "total_brands", "total_item_dollars", "avg_receiving_delay"]
    assert result(found, *columns) == [
        (1, 10, 30, 2, D("50.00"), 6.0),
        (2, 3, None, 0, D("5.00"), None),
        (3, None, None, None, None, None),
    ]


def test_vendor_scorecard(lines, billed):
    # A gap of exactly 5.00 is no risk, one of 5.01 is.
    assert result(invoices.vendor_scorecard(lines, billed, features.po_rollup(lines))) == [
        (7, D("50.00"), 2, 2, D("100.00"), D("1.10"), 1.1, 0, 0.0),
        (8, D("14.00"), 1, 1, D("10.01"), D("0.50"), 5.0, 1, 1.0),
    ]


def test_stock_ledger_counts_copies_once_and_carries_the_balance(spark):
    begin = spark.createDataFrame([("A", 5), ("B", 1)], "InventoryId string, onHand long")
    receipt = {"InventoryId": "A", "ReceivingDate": "2024-01-05", "Quantity": 3}
    sold = [("A", "2024-01-05", 4), ("A", "2024-01-08", 6), ("A", "N/A", 1)]
    sold = spark.createDataFrame(sold, "InventoryId string, SalesDate string, SalesQuantity long")
    ledger, undated = stock.stock_ledger(begin, table(spark, PURCHASES, receipt, receipt), sold, "2024-01-01", "2024-12-31")
    assert result(ledger) == [("A", date(2024, 1, 5), 3, 4, 4, 3), ("A", date(2024, 1, 8), 0, 6, -2, 359)]
    assert undated.first()[0] == 1


def test_reorder_plan(spark):
    end = spark.createDataFrame([("A", 10), ("B", None)], "InventoryId string, onHand long")
    arrived = {"InventoryId": "A", "PODate": "2024-12-01", "ReceivingDate": "2024-12-11", "Quantity": 7}
    coming = {"InventoryId": "A", "PODate": "2024-12-20", "ReceivingDate": "", "Quantity": 5}
    sold = [("A", "2024-10-02", 900), ("A", "2024-10-03", 180), ("C", "2024-12-01", 1)]
    sold = spark.createDataFrame(sold, "InventoryId string, SalesDate string, SalesQuantity long")
    plan = stock.reorder_plan(end, table(spark, PURCHASES, arrived, coming), sold, "2024-12-31")
    assert result(plan) == [("A", 10, 5, 2.0, 10.0, 7.5, 5.0), ("B", None, 0, 0.0, None, None, None)]


def test_vendor_master_joins_spellings_and_counts_namesakes(spark):
    names = [(1, "Acme"), (1, "Acme"), (1, "ACME "), (2, " acme"), (3, "Bolt"), (3, "acme  "), (4, None), (5, "\t"), (None, "Acme")]
    source = spark.createDataFrame(names, "VendorNumber long, VendorName string")
    want = [(1, "Acme", 2, 1, 2), (2, " acme", 1, 1, 2), (3, "Bolt", 2, 2, 2), (4, None, 0, 0, 0), (5, None, 0, 0, 0)]
    some, others = source.where("VendorNumber <= 2"), source.where("VendorNumber > 2 OR VendorNumber IS NULL")
    assert result(vendors.vendor_master(some, others)) == want


def test_double_billing_within_thirty_days(spark):
    invoice = lambda po, day, landed=1: {
        "VendorNumber": 1, "PONumber": po, "InvoiceDate": day, "Dollars": D("10.00"), "loaded_at": datetime(2024, 3, landed)
    }
    sent = [invoice(1, "2024-01-01"), invoice(1, "2024-01-01", 2), invoice(2, "2024-01-31"), invoice(3, "2024-02-01"), invoice(4, "TBD")]
    found = vendors.double_billing(table(spark, VENDOR_INVOICE, *sent))
    assert result(found, "first_po", "second_po") == [(1, 2), (2, 3)]
