"""Jobs that count equal rows once compare them by a digest instead of moving whole rows."""

from __future__ import annotations

import pytest
from conftest import data_dir

from procurelens.operators import costs, stock
from procurelens.operators.distinct import digested, distinct_rows
from procurelens.sources.tables import load_table, table_path

YEAR = ("2024-01-01", "2024-12-31")
RESULTS = {
    "stock_shrinkage": lambda t: costs.stock_shrinkage(t("begin_inventory"), t("end_inventory"), t("purchases"), t("items_sold"), *YEAR)[0],
    "stock_ledger": lambda t: stock.stock_ledger(t("begin_inventory"), t("purchases"), t("items_sold"), *YEAR)[0],
    "landed_cost": lambda t: costs.landed_cost(t("purchases"), t("vendor_invoice"))[0],
    "product_profit": lambda t: costs.product_profit(t("items_sold"), costs.landed_cost(t("purchases"), t("vendor_invoice"))[0]),
    "month_end_accruals": lambda t: costs.month_end_accruals(t("purchases"), t("vendor_invoice"), 2024)[0],
    "lost_sales": lambda t: stock.lost_sales(stock.stock_ledger(t("begin_inventory"), t("purchases"), t("items_sold"), *YEAR)[0], t("items_sold")),
    "reorder_plan": lambda t: stock.reorder_plan(t("end_inventory"), t("purchases"), t("items_sold"), YEAR[1]),
    "stock_transfers": lambda t: stock.stock_transfers(stock.reorder_plan(t("end_inventory"), t("purchases"), t("items_sold"), YEAR[1]), t("end_inventory"))[0],
    "closing_stock_at_cost": lambda t: stock.closing_stock_at_cost(t("end_inventory"), t("purchases"), YEAR[1]),
}


@pytest.mark.parametrize("name", RESULTS)
def test_no_whole_rows_are_grouped(spark, name):
    def table(source):
        root = data_dir("sf0.001")
        return spark.read.parquet(table_path(root, source)) if source == "items_sold" else load_table(spark, root, source)

    plan = RESULTS[name](table)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    # columns that no result needs: they could only be there to compare whole rows
    assert not [line for line in grouped if "Description#" in line or "SalesPrice#" in line]


def test_rows_that_differ_only_in_where_a_null_stands_both_count(spark):
    rows = spark.createDataFrame([("x", "a", None), ("x", None, "a"), ("x", "a", None), ("y", None, None)], "k string, p string, q string")
    for key in (None, "k"):
        found = distinct_rows([digested(rows, k=rows["k"])], key)
        assert sorted(r.k for r in found.collect()) == ["x", "x", "y"]


@pytest.mark.parametrize("name", ["reorder_plan", "closing_stock_at_cost"])
def test_item_rows_carry_one_digest_and_old_sales_stay_where_they_are(spark, name):
    root = data_dir("sf0.001")
    plan = RESULTS[name](lambda t: spark.read.parquet(table_path(root, t)) if t == "items_sold" else load_table(spark, root, t))
    lines = plan._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in lines if "__digest2#" in line]
    assert name != "reorder_plan" or [line for line in lines if "Filter " in line and "SalesDate#" in line]
