"""Hand-computed cases for the rules that differ from a naive reading.

Every row in these tests is made up for the test; names such as vendor "A" are placeholders.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurelens.plans import freight as fr
from procurelens.functions.dates import parse_ymd
from procurelens.operators import features as feat
from procurelens.operators import metrics, quality, reports
from procurelens.operators.sampling import standardizer
from procurelens.sources.schemas import BEGIN_INVENTORY, END_INVENTORY, PURCHASES, PURCHASE_PRICES, VENDOR_INVOICE


def rows_of(spark, schema, dicts):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(d.get(n) for n in names) for d in dicts], schema)


def test_risk_flag_is_strict_and_null_tolerant(spark):
    data = [
        (Decimal("105.00"), Decimal("100.00"), 10.0),
        (Decimal("105.01"), Decimal("100.00"), 0.0),
        (Decimal("94.99"), Decimal("100.00"), 0.0),
        (Decimal("100.00"), Decimal("100.00"), 10.5),
        (Decimal("100.00"), None, None),
        (Decimal("100.00"), None, 11.0),
    ]
    df = spark.createDataFrame(
        data, "invoice_dollars decimal(18,2), total_item_dollars decimal(28,2), avg_receiving_delay double"
    )
    flags = [r.f for r in feat.dollar_gap(df).select(feat.risk_flag().alias("f")).collect()]
    assert flags == [0, 1, 1, 1, 0, 1]


def _stock(spark):
    begin = rows_of(
        spark,
        BEGIN_INVENTORY,
        [
            {"InventoryId": "A", "Description": "X", "Store": 1, "onHand": 10},
            {"InventoryId": "B", "Description": "Y", "Store": 1, "onHand": 5},
            {"InventoryId": "C", "Description": "Z", "Store": 2, "onHand": 7},
        ],
    )
    end = rows_of(spark, END_INVENTORY, [{"InventoryId": "A", "onHand": 4}, {"InventoryId": "B", "onHand": 5}])
    purchases = rows_of(spark, PURCHASES, [{"InventoryId": "A", "Quantity": 3}, {"InventoryId": "A", "Quantity": 2}])
    return begin, end, purchases


def test_estimated_sales_counts_stock_per_matching_line(spark):
    begin, end, purchases = _stock(spark)
    got = {r.Description: tuple(r)[1:] for r in reports.estimated_sales(begin, end, purchases).collect()}
    assert got == {"X": (20, 8, 5, 17), "Y": (5, 5, None, None)}


def test_estimated_sales_per_item_counts_stock_once(spark):
    begin, end, purchases = _stock(spark)
    got = {r.Description: tuple(r)[1:] for r in reports.estimated_sales_per_item(begin, end, purchases).collect()}
    assert got == {"X": (10, 4, 5, 11), "Y": (5, 5, 0, 0)}


def test_order_size_and_bulk_discount(spark):
    df = spark.createDataFrame(
        [(q, Decimal(f)) for q, f in [(1, 10), (2, 10), (3, 9), (4, 8), (5, 5)]], "Quantity long, Freight decimal(18,2)"
    )
    from procurelens.operators.quantiles import quantiles_of

    q25, q75 = quantiles_of(df, "Quantity", [0.25, 0.75])
    assert (q25, q75) == (2.0, 4.0)
    sizes = [r.s for r in df.orderBy("Quantity").select(feat.order_size_class(F.col("Quantity"), q25, q75).alias("s")).collect()]
    assert sizes == ["low", "low", "medium", "medium", "high"]
    row = feat.bulk_discount_row(feat.freight_per_unit(df), q25, q75).first()
    assert row.low_qty_fpu == pytest.approx(7.5)
    assert row.high_qty_fpu == pytest.approx(1.5)
    assert row.discount_pct == pytest.approx(80.0)


def test_product_rank_has_gaps_across_buckets(spark):
    # Made-up purchase lines; several spend buckets are forced to exercise the offsets.
    lines = [{"Description": f"P{i}", "Dollars": Decimal(v)} for i, v in enumerate([100, 100, 50, 50, 20, 10, 10, 5])]
    lines.append({"Description": None, "Dollars": None})
    df = rows_of(spark, PURCHASES, lines)
    got = {r.Description: r.product_rank for r in reports.product_rank(df, ranges=3).collect()}
    assert got == {"P0": 1, "P1": 1, "P2": 3, "P3": 3, "P4": 5, "P5": 6, "P6": 6, "P7": 8, None: 9}


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)], "actual double, predicted double")
    r = metrics.regression_metrics(df).first()
    assert (r.n, r.R2, r.MAE, r.RMSE, r.MAPE) == (4, 0.2, 0.5, 1.0, 12.5)


def test_roc_and_pr_areas(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.4), (0, 0.1)], "label int, score double")
    assert metrics.roc_auc(df, "label", "score").first().auc == pytest.approx(0.625)
    assert metrics.pr_auc(df, "label", "score").first().pr_auc == pytest.approx(0.6667, abs=1e-4)
    roc = metrics.roc_curve(df, "label", "score", ranges=5).orderBy(F.col("threshold").desc_nulls_first()).collect()
    assert [(r.fpr, r.tpr) for r in roc] == [(0.0, 0.0), (0.5, 0.5), (0.5, 1.0), (1.0, 1.0)]
    pr = metrics.pr_curve(df, "label", "score").orderBy(F.col("threshold").desc_nulls_first()).collect()
    assert [(r.recall, r.precision) for r in pr] == [(0.0, 1.0), (0.5, 0.5), (1.0, 2 / 3), (1.0, 0.5)]


def test_standardize_uses_training_rows_only(spark):
    train = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    test = spark.createDataFrame([(5.0,)], "x double")
    scaler, params = standardizer(train, ["x"])
    assert params["x"] == (2.0, 1.0)
    assert [r.x__z for r in scaler.transform(train).collect()] == [-1.0, 1.0]
    assert scaler.transform(test).first().x__z == 3.0


def test_clean_freight_steps(spark):
    base = {"VendorNumber": 1, "PONumber": 7}
    rows = [
        {**base, "Quantity": 1, "Dollars": Decimal(10), "Freight": Decimal(2)},
        {**base, "Quantity": 1, "Dollars": Decimal(10), "Freight": Decimal(2)},
        {**base, "Quantity": 1, "Dollars": Decimal(10), "Freight": Decimal(0)},
        {**base, "Quantity": 1, "Dollars": Decimal(10), "Freight": None},
        {**base, "Quantity": None, "Dollars": Decimal(10), "Freight": Decimal(2)},
        {**base, "Quantity": 0, "Dollars": Decimal(10), "Freight": Decimal(2)},
    ]
    df = rows_of(spark, VENDOR_INVOICE, rows)
    steps = fr.freight_steps_report(fr.distinct_with_copies(df))["steps"]
    assert steps == {"input": 6, "deduplicated": 5, "positive_freight": 3, "complete": 2}
    cleaned = feat.freight_per_unit(quality.clean_freight(df))
    assert sorted((r.Quantity, r.freight_per_unit) for r in cleaned.collect()) == [(0, None), (1, 2.0)]


def test_parse_dates_is_strict(spark):
    texts = ["2024-01-05", "junk", None, "2024-02-30", "0000-00-00", "2024-1-5", " 2024-01-05", "", "N/A", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_ymd("s").alias("d")).collect()]
    assert got == [datetime.date(2024, 1, 5), None, None, None, None, None, None, None, None, datetime.date(2024, 2, 29)]
    out, failures = quality.parse_dates(df.withColumnRenamed("s", "PODate"), ["PODate"])
    assert out.where(out.PODate.isNotNull()).count() == 2
    assert failures.get["PODate"] == 7


def test_freight_share_zero_value_vendor(spark):
    rows = [
        {"VendorName": "A", "Dollars": Decimal("100.00"), "Freight": Decimal("3.00")},
        {"VendorName": "Z", "Dollars": Decimal("5.00"), "Freight": Decimal("1.00")},
        {"VendorName": "Z", "Dollars": Decimal("-5.00"), "Freight": Decimal("1.00")},
    ]
    df = rows_of(spark, VENDOR_INVOICE, rows)
    share = {r.VendorName: r.freight_percentage for r in reports.vendor_freight_share(df).collect()}
    assert share == {"A": 3.0, "Z": None}
    page = [r.VendorName for r in reports.vendor_freight_share_page(df).collect()]
    assert page == ["A"]


def test_percentage_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00"))], "f decimal(28,2), d decimal(28,2)")
    from procurelens.functions.numeric import percentage

    assert [r.p for r in df.select(percentage(F.col("f"), F.col("d")).alias("p")).collect()] == [12.5, -12.5]
    df = spark.createDataFrame([(Decimal("0.01"), Decimal("800.00"))], "f decimal(28,2), d decimal(28,2)")
    assert df.select(percentage(F.col("f"), F.col("d")).alias("p")).first().p == 0.0
    df = spark.createDataFrame([(Decimal("0.01"), Decimal("0.08"))], "f decimal(28,2), d decimal(28,2)")
    assert df.select(percentage(F.col("f"), F.col("d")).alias("p")).first().p == 12.5


def test_top_margins_keeps_repeats(spark):
    purchases = rows_of(
        spark, PURCHASES, [{"Description": "X", "PurchasePrice": Decimal(4)}, {"Description": "X", "PurchasePrice": Decimal(4)}]
    )
    prices = rows_of(
        spark, PURCHASE_PRICES, [{"Description": "X", "Price": Decimal(9)}, {"Description": "X", "Price": Decimal(10)}]
    )
    got = [r.potential_profit for r in reports.top_margins(purchases, prices).collect()]
    assert got == [Decimal(6), Decimal(6), Decimal(5), Decimal(5)]
    distinct = [r.potential_profit for r in reports.top_margins(purchases, prices, distinct=True).collect()]
    assert distinct == [Decimal(6), Decimal(5)]


def test_label_balance_warns_below_a_fifth(spark):
    df = spark.createDataFrame([(1,)] * 1 + [(0,)] * 9, "flag_invoice int")
    got = {r.flag_invoice: (r["count"], r.share, r.ratio, r.warning) for r in feat.label_balance(df).collect()}
    assert got == {0: (9, 0.9, 1 / 9, True), 1: (1, 0.1, 1 / 9, True)}
    single = feat.label_balance(spark.createDataFrame([(0,)] * 3, "flag_invoice int")).collect()
    assert [(r.ratio, r.warning) for r in single] == [(None, False)]


def test_rank_of_many_products_with_the_same_spend(spark):
    # Made-up purchase lines: most products cost the same.
    lines = [{"Description": f"P{i}", "Dollars": Decimal(7 if i % 50 else i)} for i in range(4000)]
    ranks = reports.product_rank(rows_of(spark, PURCHASES, lines), ranges=9).collect()
    above = sum(line["Dollars"] > 7 for line in lines)
    assert len(ranks) == 4000
    assert {r.product_rank for r in ranks if r.total_value == 7} == {above + 1}
    assert {r.product_rank for r in ranks if r.total_value == 0} == {4000}
