"""Stock planning, invoice history, freight claims and backtests on small rows made up for the tests."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from procurelens import jobs
from procurelens.operators import forecasts, freight_lines, invoices, stock
from procurelens.plans import invoice_risk
from procurelens.sources.schemas import END_INVENTORY, PURCHASES, VENDOR_INVOICE
from procurelens.sources.tables import load_table

DAY = datetime.date(2024, 1, 1)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def test_transfers_equal_serving_one_need_after_the_other(spark):
    rnd = random.Random(8)
    plan, end = [], []
    for i in range(300):
        item, short = f"{i:03}", rnd.choice([0.0, 0.0, rnd.random() * 40, None, 7.0000004])
        plan.append((item, rnd.choice([None, *range(-5, 400, 7)]), rnd.choice([0.0, 1.0, 0.5]), short))
        end.append({"InventoryId": item, "Brand": rnd.choice([None, *range(12)]), "onHand": 1})
    df = spark.createDataFrame(plan, "InventoryId string, on_hand long, daily_sales double, units_short double")
    moves, short = stock.stock_transfers(df, table(spark, END_INVENTORY, end))

    expected, left = {}, {}
    for brand in range(12):
        items = [p for p, e in zip(plan, end) if e["Brand"] == brand]
        needs = {p[0]: int(-(-p[3] // 1)) if abs((p[3] or 0) - 7) > 1e-6 else 7 for p in items if p[3]}
        spares = {p[0]: int((p[1] - 90 * p[2]) // 1) for p in items if not p[3] and p[1] is not None and p[1] > 90 * p[2]}
        givers = sorted(spares, key=lambda i: (-spares[i], i))
        for taker in sorted(needs, key=lambda i: (-needs[i], i)):
            while needs[taker] and givers:
                units = min(needs[taker], spares[givers[0]])
                if units:
                    expected[givers[0], taker] = units
                needs[taker] -= units
                spares[givers[0]] -= units
                if not spares[givers[0]]:
                    givers.pop(0)
        if sum(needs.values()):
            left[brand] = sum(needs.values())
    assert {(r.from_item, r.to_item): r.units for r in moves.collect()} == expected and len(expected) > 20
    assert {r.Brand: r.units_short for r in short.collect()} == left


def test_closing_stock_takes_the_latest_receipts(spark):
    lines = [("a", "2024-03-01", 5, "2.00"), ("a", "2024-06-01", 4, "3.00"), ("a", "2024-06-01", 1, "9.00"), ("a", "2025-01-02", 9, "7.00"), ("a", "N/A", 9, "8.00")]
    bought = table(spark, PURCHASES, [dict(InventoryId=i, ReceivingDate=d, Quantity=q, PurchasePrice=Decimal(p)) for i, d, q, p in lines])
    end = table(spark, END_INVENTORY, [{"InventoryId": i, "onHand": n} for i, n in (("a", 7), ("b", 3), ("c", None), ("d", -2))])
    found = {r.InventoryId: tuple(r)[1:] for r in stock.closing_stock_at_cost(end, bought, "2024-12-31").collect()}
    assert found == {"a": (7, 7, Decimal("25.00")), "b": (3, 0, Decimal("0.00")), "c": (None, None, None), "d": (-2, 0, Decimal("0.00"))}


def test_history_is_the_same_in_any_batches(spark, tmp_path):
    landed = load_table(spark, data_dir("sf0.001"), "vendor_invoice")
    whole, _ = invoices.merge_invoice_history(spark, landed, str(tmp_path / "whole"))
    for part in (landed.where("loaded_at >= '2024-08-01'"), landed.where("loaded_at < '2024-08-01'"), landed.limit(40), landed.where("PONumber IS NULL")):
        pieces, _ = invoices.merge_invoice_history(spark, part, str(tmp_path / "pieces"))
    assert sorted(map(str, whole.collect())) == sorted(map(str, pieces.collect()))
    then = "2024-09-15"
    known = whole.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    keys = ["VendorNumber", "PONumber", "Dollars", "Freight"]
    current = invoices.latest_versions(landed.where(F.col("loaded_at") <= then))
    assert sorted(map(str, known.select(keys).collect())) == sorted(map(str, current.select(keys).collect()))


def test_freight_far_above_the_vendors_line(spark):
    rows = [dict(VendorNumber=1, PONumber=i, Dollars=Decimal(100 * i), Freight=Decimal(5 + i), PODate="2024-01-03") for i in range(1, 41)]
    rows[20]["Freight"] += 60
    rows += [dict(VendorNumber=2, PONumber=i, Dollars=Decimal(50), Freight=Decimal(i), PODate="2024-01-03") for i in range(1, 9)]
    current = table(spark, VENDOR_INVOICE, rows)
    (found,) = freight_lines.freight_outliers(current).collect()
    assert (found.VendorNumber, found.PONumber) == (1, 21) and 55 < found.excess_freight < 60
    (week,) = freight_lines.order_consolidation(current.where("PONumber < 20 OR VendorNumber = 2")).collect()
    assert (week.VendorNumber, week.week_start, week.orders) == (1, datetime.date(2024, 1, 1), 19)
    assert week.saving == pytest.approx(18 * 5)


def test_forecast_uses_earlier_weeks_only_and_beats_repeating_the_last(spark):
    rnd = random.Random(5)
    weeks = [(b, DAY + datetime.timedelta(7 * w), rnd.randrange(20) + b) for b in range(30) for w in range(40) if rnd.random() < 0.8]
    weekly = spark.createDataFrame(weeks, "Brand long, week_start date, units_sold long")
    found = forecasts.sales_forecast(weekly, "2024-07-01", 13)
    changed = forecasts.sales_forecast(weekly.where("week_start < '2024-07-01'"), "2024-07-01", 13)
    keys = ["Brand", "week_start", "forecast"]
    assert sorted(found.select(keys).collect()) == sorted(changed.select(keys).collect())
    assert found.count() == 30 * 13
    error = found.agg(F.avg(F.pow(F.col("units_sold") - F.col("forecast"), 2))).first()[0]
    assert error < forecasts.squared_errors(weekly, "2024-07-01", 13)[1]


def test_given_tables_are_forecast_better_than_by_the_last_week(spark, caplog):
    caplog.set_level("INFO", logger="procurelens.jobs")
    root = data_dir("sf0.001")
    assert jobs.sales_forecast(spark, root).groupBy("Brand").count().where("count != 13").isEmpty()
    error, naive = (float(part.split(": ")[1]) for part in caplog.messages[-1].split("; "))
    assert error < naive


def test_later_invoices_never_change_earlier_months(spark):
    rnd = random.Random(6)
    names = ["invoice_quantity", "Freight", "days_po_to_invoice", "days_to_pay", "total_brands", "total_item_quantity"]
    rows = [(DAY + datetime.timedelta(rnd.randrange(200)), *(float(rnd.randrange(50)) for _ in names)) for _ in range(900)]
    rows = [(*r, int(r[1] + r[2] > 60)) for r in rows]
    dated = spark.createDataFrame(rows, "date date, " + ", ".join(f"{n} double" for n in names) + ", flag_invoice int")
    full = {(str(r.month), r.model): tuple(r)[2:] for r in invoice_risk.backtest(dated, "2024-04-01").collect()}
    part = {(str(r.month), r.model): tuple(r)[2:] for r in invoice_risk.backtest(dated.where("date < '2024-06-01'"), "2024-04-01").collect()}
    assert len(full) == 8 and len(part) == 4 and part.items() <= full.items()
    assert full["2024-04-01", "fixed"] == full["2024-04-01", "retrained"]
    assert all(f1 > 0.6 for *_, f1 in full.values())
