"""Declared schemas of the five landed purchasing tables.

Dates land as ``YYYY-MM-DD`` text and are parsed later (see
``procurelens.functions.dates``); money is exact ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PURCHASES = _schema(
    ("InventoryId", StringType()),
    ("Store", IntegerType()),
    ("Brand", LongType()),
    ("Description", StringType()),
    ("Size", StringType()),
    ("VendorNumber", LongType()),
    ("VendorName", StringType()),
    ("PONumber", LongType()),
    ("PODate", StringType()),
    ("ReceivingDate", StringType()),
    ("InvoiceDate", StringType()),
    ("PayDate", StringType()),
    ("PurchasePrice", MONEY),
    ("Quantity", LongType()),
    ("Dollars", MONEY),
    ("Classification", IntegerType()),
)

VENDOR_INVOICE = _schema(
    ("VendorNumber", LongType()),
    ("VendorName", StringType()),
    ("InvoiceDate", StringType()),
    ("PONumber", LongType()),
    ("PODate", StringType()),
    ("PayDate", StringType()),
    ("Quantity", LongType()),
    ("Dollars", MONEY),
    ("Freight", MONEY),
    ("Approval", StringType()),
    ("loaded_at", TimestampType()),
)

PURCHASE_PRICES = _schema(
    ("Brand", LongType()),
    ("Description", StringType()),
    ("Price", MONEY),
    ("Size", StringType()),
    ("Volume", StringType()),
    ("Classification", IntegerType()),
    ("PurchasePrice", MONEY),
    ("VendorNumber", LongType()),
    ("VendorName", StringType()),
)

BEGIN_INVENTORY = _schema(
    ("InventoryId", StringType()),
    ("Store", IntegerType()),
    ("City", StringType()),
    ("Brand", LongType()),
    ("Description", StringType()),
    ("Size", StringType()),
    ("onHand", LongType()),
    ("Price", MONEY),
    ("startDate", StringType()),
)

END_INVENTORY = _schema(
    ("InventoryId", StringType()),
    ("Store", IntegerType()),
    ("City", StringType()),
    ("Brand", LongType()),
    ("Description", StringType()),
    ("Size", StringType()),
    ("onHand", LongType()),
    ("Price", MONEY),
    ("endDate", StringType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "vendor_invoice": VENDOR_INVOICE,
    "purchases": PURCHASES,
    "purchase_prices": PURCHASE_PRICES,
    "begin_inventory": BEGIN_INVENTORY,
    "end_inventory": END_INVENTORY,
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Date columns held as text in each landed table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "vendor_invoice": ("InvoiceDate", "PODate", "PayDate"),
    "purchases": ("PODate", "ReceivingDate", "InvoiceDate", "PayDate"),
    "begin_inventory": ("startDate",),
    "end_inventory": ("endDate",),
    "purchase_prices": (),
}
