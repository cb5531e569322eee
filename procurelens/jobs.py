"""One function per named query: ``(spark, root) -> DataFrame``.

``root`` is the folder holding the five source tables.  Each function reads
the whole tables it needs, runs the operators and returns the result lazily
where possible; jobs that fit models or write tables do so in the store (see
``procurelens.storage``) under a tag of ``root``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.dates import parse_ymd
from procurelens.operators import costs, forecasts
from procurelens.operators import features as feat
from procurelens.operators import metrics, models, quality, reports, stats, stock, vendors
from procurelens.operators.sampling import assign_folds, balanced_weights, standardize_long
from procurelens.plans import freight as fr
from procurelens.plans import invoice_risk as ir
from procurelens.sources import tables
from procurelens.sources.tables import load_table
from procurelens.storage import ensure_checkpoint_dir, is_directory, source_key, store_path


log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def _out(spark: SparkSession, root: str, *parts: str) -> str:
    return store_path(spark, *parts, source_key(root))


# ------------------------------------------------------------------ sources


def load_purchase_prices(spark, root):
    """Every row of the price list as stored, read with its declared schema."""
    return _t(spark, root, "purchase_prices")


def run_sql_example(spark, root):
    """Lines and spend per vendor through SQL over the five tables registered as views."""
    return tables.run_sql(
        spark,
        root,
        "SELECT VendorName, COUNT(*) AS lines, SUM(Dollars) AS spend FROM purchases GROUP BY VendorName",
    )


def list_tables(spark, root):
    """The five source tables registered in the purchasing database, with their column counts."""
    db = tables.register_database(spark, root)
    return tables.list_tables(spark, db)


def preview_purchases(spark, root):
    """The first 10 purchase lines by PO number, item and dollars; logs the column types."""
    preview, dtypes = tables.preview_table(_t(spark, root, "purchases"), tables.purchases_preview_order(), 10)
    log.info("purchases columns and types: %s", dtypes)
    return preview


def copy_tables(spark, root):
    """Copy the five tables into the store, replacing earlier copies; rows written per table."""
    return tables.copy_tables(spark, root, _out(spark, root, "copies"))


# ------------------------------------------------------------------ reports


def top_vendors(spark, root):
    """The 10 vendors with the largest purchase spend, with spend and units."""
    return reports.top_vendors(_t(spark, root, "purchases"))


def top_products(spark, root):
    """The 10 descriptions bought in the largest quantity, with quantity and cost."""
    return reports.top_products(_t(spark, root, "purchases"))


def product_spend(spark, root):
    """Purchase spend per description, largest first (the input to an ABC review)."""
    return reports.product_spend(_t(spark, root, "purchases"))


def vendor_dependency(spark, root):
    """Per vendor: distinct descriptions supplied and total spend."""
    return reports.vendor_dependency(_t(spark, root, "purchases"))


def product_rank(spark, root):
    """Every description ranked by spend, rank with gaps."""
    return reports.product_rank(_t(spark, root, "purchases"))


def pareto_share(spark, root):
    """Descriptions by spend with each share and the running cumulative share."""
    return reports.pareto_share(_t(spark, root, "purchases"))


def abc_classes(spark, root):
    """ABC class per description: A to 80% of spend, B to 95%, C for the rest."""
    return reports.abc_classes(reports.pareto_share(_t(spark, root, "purchases")))


def vendor_freight_share(spark, root):
    """Per vendor: invoiced value, freight and freight as a percentage of value."""
    return reports.vendor_freight_share(_t(spark, root, "vendor_invoice"))


def dashboard_summary_all(spark, root):
    """Freight share and stock change summaries over every vendor and store; writes both tables."""
    shares = _out(spark, root, "dashboard", "all_vendor_freight_share")
    changes = _out(spark, root, "dashboard", "all_inventory_change")
    reports.vendor_freight_share_page(_t(spark, root, "vendor_invoice"), k=None).write.mode("overwrite").parquet(shares)
    reports.inventory_change_top(inventory_change_by_store(spark, root), k=None).write.mode("overwrite").parquet(changes)
    return reports.dashboard_summary_all(spark.read.parquet(shares), spark.read.parquet(changes))


def landed_cost(spark, root):
    """Unit cost of every product with its share of the freight billed on its purchase orders."""
    table, unallocated = costs.landed_cost(_t(spark, root, "purchases"), _t(spark, root, "vendor_invoice"))
    path = _out(spark, root, "reports", "landed_cost")
    table.write.mode("overwrite").parquet(path)
    log.info("freight not allocated to any purchase line: %s", unallocated.first()[0])
    return spark.read.parquet(path)


def payables_aging(spark, root):
    """Unpaid invoice value per vendor and month end of 2024, split by age."""
    table, undated = costs.payables_aging(_t(spark, root, "vendor_invoice"), 2024)
    log.info("invoices without a valid invoice date: %d", undated.first()[0])
    return table


def stock_shrinkage(spark, root):
    """Items whose closing stock falls short of opening stock plus receipts less sales in 2024; writes store totals."""
    names = ("begin_inventory", "end_inventory", "purchases")
    sold = spark.read.parquet(tables.table_path(root, "items_sold"))
    short, unknown = costs.stock_shrinkage(*[_t(spark, root, n) for n in names], sold, "2024-01-01", "2024-12-31")
    totals = short.groupBy("Store").agg(F.count("*").alias("short_items"), F.sum("missing_units").alias("missing_units"))
    totals.write.mode("overwrite").parquet(_out(spark, root, "reports", "stock_shrinkage"))
    log.info("items left out because their stock is unknown: %d", unknown.first()[0])
    return short


def _sold(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(root, "items_sold"))


def month_end_accruals(spark, root):
    """Goods received but not yet invoiced, per vendor and month end of 2024."""
    table, unmatched = costs.month_end_accruals(_t(spark, root, "purchases"), _t(spark, root, "vendor_invoice"), 2024)
    log.info("received lines without a purchase order number (left out): %d", unmatched.first()[0])
    return table


def product_profit(spark, root):
    """Gross profit and margin of every product sold, from actual sales and landed cost."""
    landed, _ = costs.landed_cost(_t(spark, root, "purchases"), _t(spark, root, "vendor_invoice"))
    table = costs.product_profit(_sold(spark, root), landed)
    path = _out(spark, root, "reports", "product_profit")
    table.write.mode("overwrite").parquet(path)
    profit = spark.read.parquet(path)
    log.info("revenue of products without a landed cost: %s", profit.where("landed_unit_cost IS NULL").agg(F.sum("revenue")).first()[0] or 0)
    return profit


def stock_ledger(spark, root):
    """Receipts, sales and running balance of every store item per day of 2024 on which it moved."""
    ledger, undated = _ledger(spark, root)
    path = _out(spark, root, "reports", "stock_ledger")
    ledger.write.mode("overwrite").parquet(path)
    log.info("stock movements without a valid date (left out): %d", undated.first()[0])
    return spark.read.parquet(path)


def _ledger(spark, root):
    names = ("begin_inventory", "purchases")
    return stock.stock_ledger(*[_t(spark, root, n) for n in names], _sold(spark, root), "2024-01-01", "2024-12-31")


def reorder_plan(spark, root):
    """Days of cover, supply time and units short of every item stocked at the end of 2024."""
    return stock.reorder_plan(_t(spark, root, "end_inventory"), _t(spark, root, "purchases"), _sold(spark, root), "2024-12-31")


def lost_sales(spark, root):
    """Revenue probably lost on every store item while it was out of stock in 2024."""
    return stock.lost_sales(_ledger(spark, root)[0], _sold(spark, root))


def closing_stock_at_cost(spark, root):
    """Year-end stock of every store item valued at the prices last paid for it."""
    valued = _reusable(spark, stock.closing_stock_at_cost(_t(spark, root, "end_inventory"), _t(spark, root, "purchases"), "2024-12-31"))
    uncosted = F.sum(F.greatest("on_hand", F.lit(0)) - F.col("costed_units"))
    log.info("closing stock at cost %s; units without a known cost %s", *valued.agg(F.sum("stock_value"), uncosted).first())
    return valued


def stock_transfers(spark, root):
    """Units to move between stores so that surplus stock fills shortages; writes what stays short."""
    plan = _reusable(spark, reorder_plan(spark, root))
    moves, short = stock.stock_transfers(plan, _t(spark, root, "end_inventory"))
    short.write.mode("overwrite").parquet(_out(spark, root, "reports", "short_after_transfers"))
    short = spark.read.parquet(_out(spark, root, "reports", "short_after_transfers"))
    log.info("products still short after all transfers: %d, units: %s", *short.agg(F.count("*"), F.sum("units_short")).first())
    return moves


def sales_forecast(spark, root):
    """Weekly sales of every product forecast for the last 13 weeks of 2024, beside what was sold; writes the next 13."""
    weekly = _reusable(spark, forecasts.weekly_sales(_sold(spark, root)))
    ahead = forecasts.sales_forecast(weekly, "2024-12-30").select("Brand", "week_start", "forecast")
    ahead.write.mode("overwrite").parquet(_out(spark, root, "reports", "sales_forecast"))
    tested = _reusable(spark, forecasts.sales_forecast(weekly, "2024-09-30"))
    error = tested.agg(F.avg(F.pow(F.col("units_sold") - F.col("forecast"), 2))).first()[0]
    naive = forecasts.squared_errors(weekly, "2024-09-30", 13)[1]
    log.info("mean squared error of the forecast: %s; of repeating the last week: %s", error, naive)
    return tested


def vendor_master(spark, root):
    """One record per vendor number: usual name, stray spellings and numbers with the same name."""
    path = _out(spark, root, "reports", "vendor_master")
    sources = ("purchases", "vendor_invoice", "purchase_prices")
    vendors.vendor_master(*[_t(spark, root, n) for n in sources]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def double_billing(spark, root):
    """Pairs of a vendor's invoices for the same amount on different orders within thirty days."""
    return vendors.double_billing(_t(spark, root, "vendor_invoice"))


def vendor_freight_share_page(spark, root):
    """The dashboard's 15 vendors with positive value and the highest freight share."""
    return reports.vendor_freight_share_page(_t(spark, root, "vendor_invoice"))


def freight_share_summary(spark, root):
    """Median, mean, count above median and worst vendor of the dashboard freight table."""
    return reports.freight_share_summary(reports.vendor_freight_share_page(_t(spark, root, "vendor_invoice")))


def top_margins(spark, root):
    """The 10 line/list-price pairs of equal description with the largest price gap."""
    return reports.top_margins(_t(spark, root, "purchases"), _t(spark, root, "purchase_prices"))


def top_margins_distinct(spark, root):
    """The 10 distinct description/price pairs with the largest price gap."""
    return reports.top_margins(_t(spark, root, "purchases"), _t(spark, root, "purchase_prices"), distinct=True)


def inventory_change_by_store(spark, root):
    """Per store: opening and closing stock of items in both snapshots and the change."""
    return reports.inventory_change_by_store(_t(spark, root, "begin_inventory"), _t(spark, root, "end_inventory"))


def inventory_change_summary(spark, root):
    """Of the 15 stores with the largest change: how many gained, lost, and the largest change."""
    return reports.inventory_change_summary(inventory_change_by_store(spark, root))


def inventory_turnover(spark, root):
    """Per description: opening and closing stock of matched items and the stock used."""
    return reports.inventory_turnover(_t(spark, root, "begin_inventory"), _t(spark, root, "end_inventory"))


def estimated_sales(spark, root):
    """Top 10 estimated sales (opening + purchased - closing), summed as the row-level join counts."""
    return reports.estimated_sales(
        _t(spark, root, "begin_inventory"), _t(spark, root, "end_inventory"), _t(spark, root, "purchases")
    )


def estimated_sales_per_item(spark, root):
    """Top 10 estimated sales with each stock pair counted once and no purchases as 0."""
    return reports.estimated_sales_per_item(
        _t(spark, root, "begin_inventory"), _t(spark, root, "end_inventory"), _t(spark, root, "purchases")
    )


# ------------------------------------------------------- profiling/cleaning


def describe_invoices(spark, root):
    """Count, mean, std, min, quartiles and max of each numeric invoice column."""
    return quality.describe_numeric(_t(spark, root, "vendor_invoice"), quality.INVOICE_NUMERIC_COLUMNS)


def missing_purchases(spark, root):
    """Null count and percentage for every purchases column."""
    return quality.missing_report(_t(spark, root, "purchases"))


def drop_duplicate_invoices(spark, root):
    """Invoice rows with exact repeats removed."""
    invoices = _t(spark, root, "vendor_invoice")
    distinct = _reusable(spark, invoices.dropDuplicates())  # counted and returned from one shuffle
    log.info("repeated invoice rows removed: %d", invoices.count() - distinct.count())
    return distinct


def positive_freight(spark, root):
    """Invoices with positive freight and the four columns the freight model needs."""
    kept, counts = quality.counted(_t(spark, root, "vendor_invoice"), quality.positive_freight)
    log.info("invoice rows without positive freight removed: %d", counts.get["rows_removed"])
    return kept.select("VendorNumber", "Quantity", "Dollars", "Freight")


def drop_incomplete_purchases(spark, root):
    """Purchase lines with PO number, quantity, dollars and description all present."""
    kept, counts = quality.counted(
        _t(spark, root, "purchases"),
        lambda df: quality.drop_incomplete(df, quality.PURCHASE_REQUIRED_COLUMNS),
    )
    log.info("incomplete purchase lines removed: %d", counts.get["rows_removed"])
    return kept


def parse_purchase_dates(spark, root):
    """Purchase-line dates parsed strictly; bad text becomes NULL."""
    out, failures = quality.parse_dates(_t(spark, root, "purchases"), quality.PURCHASE_DATE_COLUMNS, keep=("PONumber", "InventoryId"))
    log.info("purchase-line date texts that failed to parse: %s", failures.get)
    return out


def clean_freight(spark, root):
    """Rows left after each freight cleaning step; writes the cleaned rows."""
    # One de-duplicating shuffle feeds the cleaned rows, the null report and the step counts.
    distinct = fr.distinct_with_copies(_t(spark, root, "vendor_invoice")).persist()
    try:
        report = fr.freight_steps_report(distinct)
        log.info("freight rows after de-duplication with nulls: %s", report["nulls_after_dedup"])
        cleaned = quality.drop_incomplete(quality.positive_freight(distinct.drop("__copies")), quality.FREIGHT_REQUIRED)
        cleaned.write.mode("overwrite").parquet(_out(spark, root, "cleaned", "freight"))
    finally:
        distinct.unpersist()
    steps = report["steps"]
    names = ["input", "deduplicated", "positive_freight", "complete"]
    return spark.createDataFrame(
        [(n, i, int(steps[n])) for i, n in enumerate(names, 1)], "step string, step_order int, rows_after bigint"
    )


def clean_invoices(spark, root):
    """Rows left after each matched-invoice cleaning step and those without PO lines; writes the cleaned rows."""
    # Matched and de-duplicated once, for the counts and the cleaned rows.
    distinct = _distinct_matched(spark, root).persist()
    try:
        report = ir.matched_steps_report(distinct)
        log.info("matched invoice columns with nulls: %s", report["nulls"])
        cleaned = quality.drop_incomplete(distinct.drop("__copies"), feat.RISK_FEATURES)
        cleaned.write.mode("overwrite").parquet(_out(spark, root, "cleaned", "invoices"))
    finally:
        distinct.unpersist()
    names = ["no_po_lines", "input", "deduplicated", "complete"]
    return spark.createDataFrame(
        [(n, i, int(report["steps"][n])) for i, n in enumerate(names)], "step string, step_order int, rows_after bigint"
    )


def _distinct_matched(spark, root):
    matched = ir.matched_invoices(_t(spark, root, "vendor_invoice"), _t(spark, root, "purchases"))
    return matched.groupBy(*matched.columns).agg(F.count(F.lit(1)).alias("__copies"))


def quarantine_purchase_lines(spark, root):
    """Purchase lines unusable for matching with their first failed check; writes both parts."""
    clean, held = quality.split_quarantine(_t(spark, root, "purchases"))
    clean.write.mode("overwrite").parquet(_out(spark, root, "quarantine", "clean_lines"))
    held_path = _out(spark, root, "quarantine", "held_lines")
    held.write.mode("overwrite").parquet(held_path)
    held = spark.read.parquet(held_path)
    log.info("quarantined lines per reason: %s", {r["reason"]: r["n"] for r in held.groupBy("reason").agg(F.count("*").alias("n")).collect()})
    return held


# ------------------------------------------------------------------ features


def freight_per_unit(spark, root):
    """Freight per unit for every invoice."""
    return feat.freight_per_unit(_t(spark, root, "vendor_invoice")).select("PONumber", "Quantity", "Freight", "freight_per_unit")


def _cleaned_freight(spark, root, reuse=False):
    cleaned = quality.clean_freight(_t(spark, root, "vendor_invoice"))
    return _reusable(spark, cleaned) if reuse else cleaned


def order_size(spark, root):
    """Low/medium/high order class of each freight-bearing invoice by the quantity quartiles."""
    cleaned = _cleaned_freight(spark, root, reuse=True)
    q25, q75 = fr.quantity_quartiles(cleaned)
    classed = cleaned.select(
        "PONumber",
        "Quantity",
        feat.order_size_class(F.col("Quantity"), q25, q75).alias("order_size"),
        F.lit(q25).cast("double").alias("q25"),
        F.lit(q75).cast("double").alias("q75"),
    )
    log.info("invoices per order size: %s", {r["order_size"]: r["count"] for r in classed.groupBy("order_size").count().collect()})
    return classed


def bulk_discount(spark, root):
    """Mean freight per unit of small and large orders and the implied bulk discount."""
    cleaned = feat.freight_per_unit(_cleaned_freight(spark, root, reuse=True))
    q25, q75 = fr.quantity_quartiles(cleaned)
    return feat.bulk_discount_row(cleaned, q25, q75)


def freight_by_order_size(spark, root):
    """Invoices, total freight and mean freight per unit per order-size class."""
    return fr.freight_by_order_size(_prepared_freight(spark, root))


def scatter_points(spark, root):
    """Quantity, dollars and freight of every cleaned freight invoice, for scatter charts."""
    return _cleaned_freight(spark, root).select(
        "PONumber", *[F.col(c).cast("double").alias(c) for c in ("Quantity", "Dollars", "Freight")]
    )


def po_rollup(spark, root):
    """Per PO: distinct brands, units, dollars and mean receiving delay of its lines."""
    return feat.po_rollup(_t(spark, root, "purchases"))


def invoice_features(spark, root):
    """Every invoice matched to its PO totals, with days to invoice and to pay."""
    return ir.matched_invoices(_t(spark, root, "vendor_invoice"), _t(spark, root, "purchases"))


def invoice_risk_labels(spark, root):
    """Dollar gap, receiving delay and the 0/1 risk flag of every matched invoice."""
    return feat.invoice_risk_labels(invoice_features(spark, root))


def invoice_match_exceptions(spark, root):
    """Every risky invoice with its dollar gap, delay and the rule that fired."""
    return feat.invoice_match_exceptions(invoice_features(spark, root))


def orphan_invoices(spark, root):
    """Invoices whose PO number is missing or matches no purchase line."""
    return feat.orphan_invoices(_t(spark, root, "vendor_invoice"), _t(spark, root, "purchases"))


# ------------------------------------------------------- prepared tables


def _reusable(spark, df):
    # Read more than once (model fits, several statistics): checkpoint into
    # the session's shared checkpoint folder so every pass reads the same
    # materialised rows and a lost executor recomputes from there.
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def _labelled_invoices(spark, root):
    # Complete matched invoices with their label, for jobs that don't need the split.
    matched = ir.matched_invoices(_t(spark, root, "vendor_invoice"), _t(spark, root, "purchases"))
    return ir.labelled_invoices(matched.dropDuplicates())


def _prepared_invoices(spark, root):
    # Matched and de-duplicated once; finding the split and later passes read the stored rows.
    matched = ir.matched_invoices(_t(spark, root, "vendor_invoice"), _t(spark, root, "purchases"))
    return ir.prepare_from_distinct(_reusable(spark, matched.dropDuplicates()))


def _prepared_freight(spark, root):
    return fr.prepare_from_distinct(_cleaned_freight(spark, root, reuse=True))


def _split_freight(spark, root):
    # The rows that models are fitted and tested on, without order sizes.
    return fr.split_freight(_cleaned_freight(spark, root, reuse=True))


def prepare_freight(spark, root):
    """The cleaned freight modelling table with order size and split; writes it and logs its checks."""
    # One de-duplicating shuffle feeds both the step report and the prepared table.
    distinct = fr.distinct_with_copies(_t(spark, root, "vendor_invoice")).persist()
    try:
        log.info("freight preparation: %s", fr.freight_steps_report(distinct))
        prepared = fr.write_prepared(
            spark, fr.prepare_from_distinct(distinct.drop("__copies")), _out(spark, root, "prepared", "freight")
        )
    finally:
        distinct.unpersist()
    summary = quality.describe_numeric(prepared, ["Quantity", "Dollars", "Freight", "freight_per_unit"]).collect()
    log.info("cleaned freight table profile: %s", [tuple(r) for r in summary])
    return prepared


def prepare_invoices(spark, root):
    """The matched, cleaned, labelled and split invoice table; writes it and logs its checks."""
    # The PO rollup join and the de-duplicating shuffle run once for the report and the table.
    distinct = _distinct_matched(spark, root).persist()
    try:
        report = ir.matched_steps_report(distinct)
        log.info("invoice preparation steps (no_po_lines = matched rows without PO lines): %s", report["steps"])
        log.info("matched invoice columns with nulls: %s", report["nulls"])
        prepared = ir.write_prepared(
            spark, ir.prepare_from_distinct(distinct.drop("__copies")), _out(spark, root, "prepared", "invoices")
        )
    finally:
        distinct.unpersist()
    balance = feat.label_balance(prepared).collect()
    if any(r["warning"] for r in balance):
        log.warning("risk labels are imbalanced: %s", [tuple(r) for r in balance])
    return prepared


def invoice_scatter_by_label(spark, root):
    """Dollars and freight of every prepared invoice with its risk label, for a coloured scatter chart."""
    flag = F.col("flag_invoice")
    return _labelled_invoices(spark, root).select(
        "PONumber",
        F.col("invoice_dollars").cast("double").alias("invoice_dollars"),
        F.col("Freight").cast("double").alias("Freight"),
        "flag_invoice",
        F.when(flag == 1, "Risky").otherwise("Normal").alias("label"),
    )


def label_balance(spark, root):
    """Normal and risky invoice counts, shares, their ratio and an imbalance warning."""
    return feat.label_balance(_labelled_invoices(spark, root))


def correlation_matrix(spark, root):
    """Pearson correlations between the six risk features and the label."""
    return stats.correlation_matrix(_labelled_invoices(spark, root), [*feat.RISK_FEATURES, "flag_invoice"])


def welch_ttest(spark, root):
    """Welch t-test of risky against normal invoices for each risk feature."""
    return stats.welch_ttest(_labelled_invoices(spark, root), feat.RISK_FEATURES)


def significant_features(spark, root):
    """The risk features whose means differ significantly, and how many."""
    return stats.significant_features(welch_ttest(spark, root))


def histogram(spark, root):
    """40-bin histogram of freight on the labelled invoices."""
    return stats.histogram(_reusable(spark, _labelled_invoices(spark, root)), "Freight", 40)


def box_stats(spark, root):
    """Quartiles, whiskers and outliers of receiving delay for normal and risky invoices."""
    return stats.box_stats(_reusable(spark, _labelled_invoices(spark, root)), "avg_receiving_delay", "flag_invoice")


def train_test_split(spark, root):
    """Seeded, exact 80/20 split of the cleaned freight rows."""
    return _split_freight(spark, root).select("PONumber", "Quantity", "Dollars", "Freight", "split")


def stratified_split(spark, root):
    """Seeded 80/20 split of labelled invoices, exact within each label."""
    return _prepared_invoices(spark, root).select("PONumber", "flag_invoice", "split")


def standardize(spark, root):
    """Z-scores of the six risk features fitted on training rows, one row per value."""
    return standardize_long(_prepared_invoices(spark, root), feat.RISK_FEATURES)


def balanced_weights_job(spark, root):
    """Per-class training weights that balance normal and risky invoices."""
    return balanced_weights(ir.train_rows(_prepared_invoices(spark, root)), "flag_invoice")


def cross_validation_folds(spark, root):
    """Five stratified, reproducible folds of the training invoices."""
    folded = assign_folds(ir.train_rows(_prepared_invoices(spark, root)), ir.split_keys_prepared(), "flag_invoice")
    return folded.select("PONumber", "flag_invoice", "fold")


# -------------------------------------------------------------- evaluation


def _standin_predictions(spark, root):
    test = ir.test_rows(_prepared_invoices(spark, root))
    return test.select(
        "PONumber",
        "flag_invoice",
        F.when(F.col("days_to_pay") > 45, 1).otherwise(0).alias("prediction"),
        (F.col("days_to_pay").cast("double") / 100).alias("score"),
    )


def classifier_metrics(spark, root):
    """Accuracy and F1 of a fixed days-to-pay rule on the test invoices."""
    return metrics.classifier_metrics(_standin_predictions(spark, root), "flag_invoice", "prediction")


def classification_report(spark, root):
    """Per-class precision, recall, F1 and support of the days-to-pay rule."""
    return metrics.classification_report(_standin_predictions(spark, root), "flag_invoice", "prediction")


def confusion_matrix(spark, root):
    """Confusion counts of the days-to-pay rule, all four cells."""
    return metrics.confusion_matrix(_standin_predictions(spark, root), "flag_invoice", "prediction")


def roc_curve(spark, root):
    """ROC points of a days-to-pay score against the risk label."""
    return metrics.roc_curve(_standin_predictions(spark, root), "flag_invoice", "score")


def roc_auc(spark, root):
    """Area under the ROC curve of the days-to-pay score."""
    return metrics.roc_auc(_standin_predictions(spark, root), "flag_invoice", "score")


def pr_curve(spark, root):
    """Precision-recall points of the days-to-pay score."""
    return metrics.pr_curve(_standin_predictions(spark, root), "flag_invoice", "score")


def pr_auc(spark, root):
    """Trapezoid area under the precision-recall curve of the days-to-pay score."""
    return metrics.pr_auc(_standin_predictions(spark, root), "flag_invoice", "score")


def regression_metrics(spark, root):
    """R2, MAE, RMSE and MAPE of a 1%-of-value freight rule on the test invoices."""
    test = _split_freight(spark, root).where(F.col("split") == "test")
    scored = test.select(F.col("Freight").cast("double").alias("actual"), (F.col("Dollars").cast("double") * 0.01).alias("predicted"))
    return metrics.regression_metrics(scored, "actual", "predicted")


# ------------------------------------------------------------ freight models


def _fitted_freight(spark, root, name):
    prepared = _split_freight(spark, root)
    return prepared, models.fit_freight(prepared.where(F.col("split") == "train"), name)


def _published(spark, root, name):
    return models.load_published(spark, _out(spark, root, "models", name))


def freight_linear(spark, root):
    """Least-squares freight coefficients on quantity and dollars; publishes the model for quotes."""
    _, model = _fitted_freight(spark, root, "linear")
    models.publish_model(spark, model, _out(spark, root, "models", "freight_linear"))
    return spark.createDataFrame(models.linear_terms(model), "term string, coefficient double")


def _freight_test_predictions(spark, root, name):
    prepared, model = _fitted_freight(spark, root, name)
    return models.predict(model, prepared.where(F.col("split") == "test"), ["PONumber", "Freight"])


def freight_tree(spark, root):
    """Depth-5 regression tree predictions of freight on the test invoices."""
    return _freight_test_predictions(spark, root, "tree")


def freight_forest(spark, root):
    """100-tree forest predictions of freight on the test invoices."""
    return _freight_test_predictions(spark, root, "forest")


def compare_regressors(spark, root):
    """Test R2, MAE and RMSE of the three freight models."""
    prepared = _split_freight(spark, root)
    return fr.compare_regressors(prepared, fr.fit_all(prepared))


def select_best_model(spark, root):
    """The freight model with the best test R2; publishes it."""
    prepared = _split_freight(spark, root)
    fitted = fr.fit_all(prepared)
    compared = spark.createDataFrame(fr.compare_regressors(prepared, fitted).collect(), fr.COMPARE_SCHEMA)
    best = fr.select_best(compared, "R2")
    models.publish_model(spark, fitted[best.first()["model"]], _out(spark, root, "models", "freight_best"))
    return best


def train_freight(spark, root):
    """Fits the three freight models, selects by R2 and publishes the best."""
    table, _ = fr.train_freight(spark, _split_freight(spark, root), _out(spark, root, "models", "freight"))
    return table


def evaluate_freight(spark, root):
    """Test metrics of the freight model that train_freight published; writes diagnostic tables."""
    model, reports = _out(spark, root, "models", "freight"), _out(spark, root, "reports", "freight")
    return fr.evaluate_freight(spark, _reusable(spark, _prepared_freight(spark, root)), model, output_dir=reports)


def actual_vs_predicted(spark, root):
    """Order value, actual freight and the published model's prediction for every test invoice, by value."""
    test = _split_freight(spark, root).where(F.col("split") == "test")
    actual = F.col("Freight").cast("double").alias("actual")
    scored = models.predict(_published(spark, root, "freight"), test, ["PONumber", "Dollars", actual])
    return scored.orderBy(F.col("Dollars").asc_nulls_last(), "PONumber")


def residuals(spark, root):
    """45-bin histogram of least-squares freight residuals on the test invoices."""
    prepared, model = _fitted_freight(spark, root, "linear")
    return fr.residual_histogram(prepared, model)


def score_freight(spark, root):
    """Predicted freight for every invoice from the published least-squares model."""
    invoices = _t(spark, root, "vendor_invoice").where(F.col("Quantity").isNotNull() & F.col("Dollars").isNotNull())
    scored = models.predict(_published(spark, root, "freight_linear"), invoices, ["PONumber", "Quantity", "Dollars"])
    return scored.withColumn("predicted_freight", F.round("predicted", 4)).drop("predicted")


def freight_quote(spark, root):
    """Predicted freight as a share of value and per unit, beside a 1% rule of thumb."""
    scored = score_freight(spark, root)
    pf = F.col("predicted_freight")
    return scored.select(
        "PONumber",
        "predicted_freight",
        F.when(F.col("Dollars") > 0, pf / F.col("Dollars").cast("double") * 100).otherwise(0.0).alias("pct_of_value"),
        F.when(F.col("Quantity") > 0, pf / F.col("Quantity")).otherwise(0.0).alias("per_unit"),
        (F.col("Dollars").cast("double") * 0.01 / F.greatest(F.col("Quantity"), F.lit(1))).alias("rule_of_thumb_per_unit"),
    )


def freight_scale_curve(spark, root):
    """Predicted freight per unit at 200 quantities for every freight-bearing invoice."""
    rows = _cleaned_freight(spark, root).select("PONumber", "Dollars")
    grid = rows.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(199)))).withColumn(
        "Quantity", (F.lit(10) + F.col("i") * 10).cast("int")
    )
    linear = _published(spark, root, "freight_linear")
    scored = models.predict(linear, grid, ["PONumber", "Dollars", F.col("Quantity").alias("quantity")])
    return scored.select("PONumber", "Dollars", "quantity", "predicted", (F.col("predicted") / F.col("quantity")).alias("per_unit"))


def model_roundtrip(spark, root):
    """Predictions of a freight model before publishing and after loading it back."""
    prepared, model = _fitted_freight(spark, root, "linear")
    version = models.publish_model(spark, model, _out(spark, root, "models", "freight_roundtrip"))
    loaded = models.load_model(spark, _out(spark, root, "models", "freight_roundtrip") + f"/versions/{version}")
    test = prepared.where(F.col("split") == "test").select("PONumber", "Quantity", "Dollars")
    before = models.predict(model, test, ["PONumber", "Quantity", "Dollars"], "predicted_before")
    return models.predict(loaded, before, ["PONumber", "Quantity", "Dollars", "predicted_before"], "predicted_after")


# --------------------------------------------------------------- risk models


def _risk_rows(spark, root):
    # Models read their rows many times.
    return _reusable(spark, _prepared_invoices(spark, root))


def _risk_test(spark, root, name):
    prepared = _risk_rows(spark, root)
    model = models.fit_risk(ir.train_rows(prepared), name)
    return ir.test_predictions(model, prepared).select("PONumber", "flag_invoice", "risk_proba", "prediction")


def risk_logistic(spark, root):
    """Class-weighted logistic regression risk scores on the test invoices."""
    return _risk_test(spark, root, "logistic")


def risk_tree(spark, root):
    """Class-weighted depth-5 tree risk scores on the test invoices."""
    return _risk_test(spark, root, "tree")


def risk_forest(spark, root):
    """Class-weighted 100-tree forest risk scores on the test invoices."""
    return _risk_test(spark, root, "forest")


def compare_classifiers(spark, root):
    """Test accuracy and F1 of the three risk models."""
    prepared = _risk_rows(spark, root)
    return ir.compare_classifiers(prepared, ir.fit_baselines(prepared))


def tune_risk_tree(spark, root):
    """Depth, minimum split and minimum leaf of the risk tree by 5-fold risky-class F1; publishes the refit tree."""
    prepared = _risk_rows(spark, root)
    _, chosen, refit = ir.tune_tree(prepared)
    models.publish_model(spark, refit, _out(spark, root, "models", "risk_tuned"))
    log.info("refit tuned tree, test metrics: %s", ir.metrics_row("tuned_tree", refit, prepared).first())
    return chosen


def risk_tree_cv_grid(spark, root):
    """Per-fold precision, recall and F1 of every tree setting searched."""
    grid, _, _ = ir.tune_tree(_risk_rows(spark, root))
    return grid


def feature_importance(spark, root):
    """Importance of each risk feature in the tree that tune_risk_tree published."""
    tuned = _published(spark, root, "risk_tuned")
    return spark.createDataFrame(models.feature_importances(tuned), models.IMPORTANCE_SCHEMA)


def train_invoice_risk(spark, root):
    """Fits the risk models and a tuned tree, reports test metrics, publishes the tuned tree."""
    return ir.train_invoice_risk(spark, _risk_rows(spark, root), _out(spark, root, "models", "risk"))


def train_risk_unweighted(spark, root):
    """Per-class test scores of unweighted risk models on nine features, with a plain split."""
    return ir.train_unweighted(_prepared_invoices(spark, root))


def risk_backtest(spark, root):
    """How well the risk tree finds risky invoices from April 2024 on, trained once or anew each month."""
    rollup = feat.po_rollup(_t(spark, root, "purchases"))
    matched = feat.invoice_features(_t(spark, root, "vendor_invoice"), rollup, extra=("InvoiceDate",))
    keys = [c for c in matched.columns if c != "InvoiceDate"]
    dated = matched.groupBy(*keys).agg(F.min(parse_ymd("InvoiceDate")).alias("date"))
    return ir.backtest(_reusable(spark, ir.labelled_invoices(dated)), "2024-04-01")


def evaluate_invoice_risk(spark, root):
    """Per-class test metrics of the tree that train_invoice_risk published; writes diagnostic tables."""
    model, reports = _out(spark, root, "models", "risk"), _out(spark, root, "reports", "risk")
    return ir.evaluate_invoice_risk(spark, _risk_rows(spark, root), model, output_dir=reports)


def score_invoice_risk(spark, root):
    """Predicted class, label and risk probability of every matched invoice, from the published tree."""
    model = _published(spark, root, "risk")
    features = invoice_features(spark, root)
    matched = features.dropna(subset=list(feat.RISK_FEATURES))
    missing = None
    for c in feat.RISK_FEATURES:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    log.info("invoice rows not scored for missing features: %d", features.agg(F.count_if(missing)).first()[0])
    return ir.labelled_scores(models.risk_scores(model, matched, ["PONumber"]))


# ------------------------------------------------------------------- ingest


def ingest_vendor_invoice(spark, root):
    """Landed invoice files typed with parsed dates, written to the store."""
    from procurelens.sources.ingest import ingest_vendor_invoice as ingest

    return ingest(spark, tables.table_path(root, "vendor_invoice"), _out(spark, root, "typed", "vendor_invoice"))


def ingest_purchases(spark, root):
    """Landed purchase-line files typed with parsed dates, written to the store."""
    from procurelens.sources.ingest import ingest_purchases as ingest

    return ingest(spark, tables.table_path(root, "purchases"), _out(spark, root, "typed", "purchases"))


def ingest_inventory_snapshots(spark, root):
    """Both stock snapshots in one typed table tagged by snapshot."""
    from procurelens.sources.ingest import ingest_inventory_snapshots as ingest

    return ingest(
        spark,
        tables.table_path(root, "begin_inventory"),
        tables.table_path(root, "end_inventory"),
        _out(spark, root, "typed", "stock"),
    )


# ---------------------------------------------------------------- streaming


def _landing(spark, root, table):
    # A table stored as a folder of files is itself the landing folder; a
    # single-file table lands in ``root`` and is picked out by its file name.
    path = tables.table_path(root, table)
    if is_directory(spark, path):
        return path, None
    return root, f"{table}.parquet"


def _stream_paths(spark, root, name):
    return _out(spark, root, "streams", name, "table"), _out(spark, root, "streams", name, "checkpoint")


def stream_invoice_risk_flags(spark, root):
    """Risk flags of landing invoices, appended exactly once across restarts."""
    from procurelens.streaming import invoices as streams

    out, ck = _stream_paths(spark, root, "invoice_risk_flags")
    landing, glob = _landing(spark, root, "vendor_invoice")
    return streams.stream_invoice_risk_flags(spark, landing, _t(spark, root, "purchases"), out, ck, glob=glob)


def stream_vendor_freight_share(spark, root):
    """Per-vendor freight share kept current as invoices land."""
    from procurelens.streaming import invoices as streams

    out, ck = _stream_paths(spark, root, "vendor_freight_share")
    landing, glob = _landing(spark, root, "vendor_invoice")
    return streams.stream_vendor_freight_share(spark, landing, out, ck, glob=glob)


def stream_daily_invoice_totals(spark, root):
    """Daily invoice counts, value and freight kept current, late arrivals included."""
    from procurelens.streaming import invoices as streams

    out, ck = _stream_paths(spark, root, "daily_invoice_totals")
    landing, glob = _landing(spark, root, "vendor_invoice")
    return streams.stream_daily_invoice_totals(spark, landing, out, ck, glob=glob)


def stream_po_rollup(spark, root):
    """Per-PO line totals kept current as purchase lines land."""
    from procurelens.streaming import invoices as streams

    out, ck = _stream_paths(spark, root, "po_rollup")
    landing, glob = _landing(spark, root, "purchases")
    return streams.stream_po_rollup(spark, landing, out, ck, glob=glob)


# ------------------------------------------------------------------- approx


def approx_quantity_quartiles(spark, root):
    """Approximate quartiles of line quantity and dollars."""
    from procurelens.operators.approx import approx_quantiles

    return approx_quantiles(_t(spark, root, "purchases"), ["Quantity", "Dollars"])


def approx_vendor_product_count(spark, root):
    """Approximate distinct products per vendor."""
    from procurelens.operators.approx import approx_distinct_per_group

    return approx_distinct_per_group(_t(spark, root, "purchases"), "VendorName", "Description", "approx_products")


def approx_order_size(spark, root):
    """Order-size classes from approximate quantity quartiles."""
    from procurelens.operators.approx import approx_order_size as classify

    return classify(_cleaned_freight(spark, root))


# ---------------------------------------------------------- invoice upkeep


def merge_invoice_updates(spark, root):
    """Upserts the landed invoices into the current-invoice table, latest version winning."""
    from procurelens.operators.invoices import merge_invoice_updates as merge

    table, null_keys = merge(spark, _t(spark, root, "vendor_invoice"), _out(spark, root, "current", "vendor_invoice"))
    log.info("landed invoice rows with a null vendor or PO number (not merged): %d", null_keys)
    return table


def invoice_history(spark, root):
    """Every version of every invoice with the period in which it applied; adds the landed ones to the history table."""
    from procurelens.operators.invoices import merge_invoice_history

    table, unkeyed = merge_invoice_history(spark, _t(spark, root, "vendor_invoice"), _out(spark, root, "history", "vendor_invoice"))
    log.info("landed invoice rows without a key or load time (not in the history): %d", unkeyed)
    return table


def freight_outliers(spark, root):
    """Invoices charged far more freight than their vendor usually charges for that order value."""
    from procurelens.operators import freight_lines, invoices

    current = _reusable(spark, invoices.latest_versions(_t(spark, root, "vendor_invoice")))
    charged = freight_lines.charged(current)
    left_out = charged.select("VendorNumber").distinct().count() - freight_lines.vendor_lines(charged).count()
    log.info("vendors with a single order value, left out: %d", left_out)
    return freight_lines.freight_outliers(current)


def order_consolidation(spark, root):
    """Freight saved if each vendor's orders of one week were placed as a single order."""
    from procurelens.operators import freight_lines, invoices

    return freight_lines.order_consolidation(_reusable(spark, invoices.latest_versions(_t(spark, root, "vendor_invoice"))))


def resent_invoices(spark, root):
    """Vendor/PO pairs invoiced with different amounts."""
    from procurelens.operators.invoices import resent_invoices as resent

    return resent(_t(spark, root, "vendor_invoice"))


def vendor_scorecard(spark, root):
    """Per vendor number: spend, products, invoices, freight share and risky-invoice share."""
    from procurelens.operators.invoices import vendor_scorecard as scorecard

    purchases = _t(spark, root, "purchases")
    return scorecard(purchases, _t(spark, root, "vendor_invoice"), feat.po_rollup(purchases))


def vendor_receiving_delay(spark, root):
    """Per vendor number: mean receiving delay and share of slow POs."""
    from procurelens.operators.invoices import vendor_receiving_delay as delays

    purchases = _t(spark, root, "purchases")
    return delays(purchases, feat.po_rollup(purchases))


def dashboard_refresh(spark, root):
    """Writes the dashboard's tables and summaries; rows per table."""
    from procurelens.plans.dashboard import refresh_dashboard

    return refresh_dashboard(
        spark,
        _t(spark, root, "purchases"),
        _t(spark, root, "vendor_invoice"),
        _t(spark, root, "begin_inventory"),
        _t(spark, root, "end_inventory"),
        _out(spark, root, "dashboard"),
    )


def vendor_payment_timeliness(spark, root):
    """Per vendor number: mean days to pay and share paid after 30 days."""
    from procurelens.operators.invoices import vendor_payment_timeliness as timeliness

    return timeliness(_t(spark, root, "vendor_invoice"))


def price_variance(spark, root):
    """Per vendor number: line costs against the price list's list cost, and dollars paid above it."""
    from procurelens.operators.invoices import price_variance as variance

    return variance(_t(spark, root, "purchases"), _t(spark, root, "purchase_prices"))


def stock_value_by_store(spark, root):
    """Per snapshot and store: stock rows, units, shelf value and items below zero."""
    return reports.stock_value_by_store(_t(spark, root, "begin_inventory"), _t(spark, root, "end_inventory"))
