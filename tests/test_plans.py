"""Physical-plan checks: work stays in the JVM, scans read only what they need."""

from __future__ import annotations

import pytest

from procurelens import jobs

from conftest import data_dir

JVM_ONLY = [
    "top_vendors",
    "inventory_change_by_store",
    "top_margins",
    "estimated_sales",
    "invoice_risk_labels",
    "vendor_scorecard",
    "product_rank",
    "pareto_share",
    "stratified_split",
    "roc_auc",
    "box_stats",
    "welch_ttest",
    "merge_invoice_updates",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation_in_plan(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, f"{name} runs Python rows: {marker}"


def test_report_scan_is_pruned(spark):
    df = jobs.top_vendors(spark, data_dir("sf0.001"))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = [line for line in formatted.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<VendorName:string,Quantity:bigint,Dollars:decimal(18,2)>"]


def test_null_filters_reach_the_scan(spark):
    df = jobs.po_rollup(spark, data_dir("sf0.001"))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(PONumber)]" in formatted


def test_order_totals_are_not_broadcast(spark):
    matched = jobs.invoice_features(spark, data_dir("sf0.001"))
    assert matched.collect()
    assert "SortMergeJoin" in plan_text(matched) and "Broadcast" not in plan_text(matched)
