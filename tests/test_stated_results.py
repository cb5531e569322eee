"""Each query against its SQL statement of the result, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from procurelens import jobs
from procurelens.operators import features as feat
from procurelens.operators import quality, reports
from procurelens.plans import freight as fr
from procurelens.plans import invoice_risk as ir

from conftest import compare_with_sql, data_dir

CASES = {
    "top_vendors": (jobs.top_vendors, reports.TOP_VENDORS_SQL),
    "top_products": (jobs.top_products, reports.TOP_PRODUCTS_SQL),
    "product_spend": (jobs.product_spend, reports.PRODUCT_SPEND_SQL),
    "vendor_dependency": (jobs.vendor_dependency, reports.VENDOR_DEPENDENCY_SQL),
    "product_rank": (jobs.product_rank, reports.PRODUCT_RANK_SQL),
    "pareto_share": (jobs.pareto_share, reports.PARETO_SHARE_SQL),
    "abc_classes": (jobs.abc_classes, reports.ABC_CLASSES_SQL),
    "vendor_freight_share": (jobs.vendor_freight_share, reports.VENDOR_FREIGHT_SHARE_SQL),
    "vendor_freight_share_page": (jobs.vendor_freight_share_page, reports.VENDOR_FREIGHT_SHARE_PAGE_SQL),
    "freight_share_summary": (jobs.freight_share_summary, reports.FREIGHT_SHARE_SUMMARY_SQL),
    "top_margins": (jobs.top_margins, reports.TOP_MARGINS_SQL),
    "top_margins_distinct": (jobs.top_margins_distinct, reports.TOP_MARGINS_DISTINCT_SQL),
    "inventory_change_by_store": (jobs.inventory_change_by_store, reports.INVENTORY_CHANGE_BY_STORE_SQL),
    "inventory_change_summary": (jobs.inventory_change_summary, reports.INVENTORY_CHANGE_SUMMARY_SQL),
    "inventory_turnover": (jobs.inventory_turnover, reports.INVENTORY_TURNOVER_SQL),
    "estimated_sales": (jobs.estimated_sales, reports.ESTIMATED_SALES_SQL),
    "estimated_sales_per_item": (jobs.estimated_sales_per_item, reports.ESTIMATED_SALES_PER_ITEM_SQL),
    "describe_numeric": (jobs.describe_invoices, quality.DESCRIBE_INVOICES_SQL),
    "missing_report": (jobs.missing_purchases, quality.MISSING_PURCHASES_SQL),
    "drop_duplicate_rows": (jobs.drop_duplicate_invoices, quality.DROP_DUPLICATE_INVOICES_SQL),
    "positive_freight": (jobs.positive_freight, quality.POSITIVE_FREIGHT_SQL),
    "drop_incomplete": (jobs.drop_incomplete_purchases, quality.DROP_INCOMPLETE_PURCHASES_SQL),
    "parse_dates": (jobs.parse_purchase_dates, quality.PARSE_PURCHASE_DATES_SQL),
    "clean_freight": (jobs.clean_freight, quality.CLEAN_FREIGHT_STEPS_SQL),
    "quarantine_purchase_lines": (jobs.quarantine_purchase_lines, quality.QUARANTINE_PURCHASE_LINES_SQL),
    "freight_per_unit": (jobs.freight_per_unit, feat.FREIGHT_PER_UNIT_SQL),
    "po_rollup": (jobs.po_rollup, feat.PO_ROLLUP_SQL),
    "invoice_features": (jobs.invoice_features, feat.INVOICE_FEATURES_SQL),
    "invoice_risk_labels": (jobs.invoice_risk_labels, feat.INVOICE_RISK_LABELS_SQL),
    "invoice_match_exceptions": (jobs.invoice_match_exceptions, feat.INVOICE_MATCH_EXCEPTIONS_SQL),
    "orphan_invoices": (jobs.orphan_invoices, feat.ORPHAN_INVOICES_SQL),
    "order_size": (jobs.order_size, fr.ORDER_SIZE_SQL),
    "bulk_discount": (jobs.bulk_discount, fr.BULK_DISCOUNT_SQL),
    "freight_by_order_size": (jobs.freight_by_order_size, fr.FREIGHT_BY_ORDER_SIZE_SQL),
    "scatter_points": (jobs.scatter_points, fr.SCATTER_POINTS_SQL),
    "prepare_freight": (jobs.prepare_freight, fr.PREPARE_FREIGHT_SQL),
    "regression_metrics": (jobs.regression_metrics, fr.REGRESSION_METRICS_STANDIN_SQL),
    "prepare_invoices": (jobs.prepare_invoices, ir.PREPARE_INVOICES_SQL),
    "stratified_split": (jobs.stratified_split, ir.STRATIFIED_SPLIT_SQL),
    "label_balance": (jobs.label_balance, ir.LABEL_BALANCE_SQL),
    "balanced_weights": (jobs.balanced_weights_job, ir.BALANCED_WEIGHTS_SQL),
    "correlation_matrix": (jobs.correlation_matrix, ir.CORRELATION_SQL),
    "histogram": (jobs.histogram, ir.HISTOGRAM_FREIGHT_SQL),
    "box_stats": (jobs.box_stats, ir.BOX_STATS_SQL),
    "confusion_matrix": (jobs.confusion_matrix, ir.CLASSIFICATION_STANDIN_SQL["confusion"]),
    "classifier_metrics": (jobs.classifier_metrics, ir.CLASSIFICATION_STANDIN_SQL["metrics"]),
    "classification_report": (jobs.classification_report, ir.CLASSIFICATION_STANDIN_SQL["report"]),
    "roc_curve": (jobs.roc_curve, ir.CURVES_STANDIN_SQL["roc_curve"]),
    "roc_auc": (jobs.roc_auc, ir.CURVES_STANDIN_SQL["roc_auc"]),
    "pr_curve": (jobs.pr_curve, ir.CURVES_STANDIN_SQL["pr_curve"]),
    "pr_auc": (jobs.pr_auc, ir.CURVES_STANDIN_SQL["pr_auc"]),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, dataset):
    job, sql = CASES[name]
    root = data_dir(dataset)
    compare_with_sql(job(spark, root), sql, root, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_least_squares_matches_closed_form(spark, dataset):
    root = data_dir(dataset)
    compare_with_sql(jobs.freight_linear(spark, root), fr.FREIGHT_LINEAR_SQL, root, rel=1e-6, abs_=1e-8)
