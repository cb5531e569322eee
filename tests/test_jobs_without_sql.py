"""Jobs whose result no SQL statement fixes, checked against brute-force versions and invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelens import jobs
from procurelens.operators import features as feat
from procurelens.operators import models
from procurelens.sources.tables import load_table

from conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


def test_approx_quartiles_have_bounded_rank_error(spark, root):
    purchases = load_table(spark, root, "purchases")
    got = jobs.approx_quantity_quartiles(spark, root).collect()
    assert len(got) == 6
    for col in ("Quantity", "Dollars"):
        values = np.sort(np.array([float(r[0]) for r in purchases.select(col).dropna().collect()]))
        n = len(values)
        picked = [r.value for r in got if r.column == col]
        assert picked == sorted(picked)
        for r in (r for r in got if r.column == col):
            assert r.value in set(values.tolist())
            below = np.searchsorted(values, r.value, side="left")
            upto = np.searchsorted(values, r.value, side="right")
            target = r.p * n
            assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_approx_distinct_products_within_five_percent(spark, root):
    purchases = load_table(spark, root, "purchases")
    exact = {r.VendorName: r.n for r in purchases.groupBy("VendorName").agg(F.count_distinct("Description").alias("n")).collect()}
    got = {r.VendorName: r.approx_products for r in jobs.approx_vendor_product_count(spark, root).collect()}
    assert set(got) == set(exact)
    for vendor, n in exact.items():
        assert abs(got[vendor] - n) <= 0.05 * n
        assert (got[vendor] == 0) == (n == 0)


def test_approx_order_size_differs_only_between_cut_points(spark, root):
    approx = sorted((r.PONumber or -1, r.Quantity, r.order_size) for r in jobs.approx_order_size(spark, root).collect())
    exact_rows = jobs.order_size(spark, root).collect()
    exact = sorted((r.PONumber or -1, r.Quantity, r.order_size) for r in exact_rows)
    assert len(approx) == len(exact)
    q25, q75 = exact_rows[0].q25, exact_rows[0].q75
    values = sorted(r.Quantity for r in exact_rows)
    n = len(values)

    def band(p, q):
        # every value an approximate quantile within 1% rank error may take, widened to the exact cut
        lo = values[max(0, math.floor((p - 0.01) * n) - 1)]
        hi = values[min(n - 1, math.ceil((p + 0.01) * n))]
        return min(lo, q), max(hi, q)

    bands = [band(0.25, q25), band(0.75, q75)]
    exact_by_row = {}
    for row in exact:
        exact_by_row.setdefault(row[:2], []).append(row[2])
    for po, quantity, size in approx:
        if size not in exact_by_row[(po, quantity)]:
            assert any(lo <= quantity <= hi for lo, hi in bands), (po, quantity, size)


def test_significant_features_follow_the_ttest(spark, root):
    ttest = {r.Feature: r for r in jobs.welch_ttest(spark, root).collect()}
    sig = jobs.significant_features(spark, root).collect()
    assert {r.Feature for r in sig} == {f for f, r in ttest.items() if r.Significant}
    assert all(r.n_significant == len(sig) for r in sig)


def test_standardized_training_values(spark, root):
    z = jobs.standardize(spark, root)
    stats = z.where(F.col("split") == "train").groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s"))
    rows = stats.collect()
    assert {r.feature for r in rows} == set(feat.RISK_FEATURES)
    for r in rows:
        assert r.m == pytest.approx(0.0, abs=1e-9)
        assert r.s == pytest.approx(1.0, abs=1e-9) or r.s == pytest.approx(0.0, abs=1e-12)


def test_freight_scoring_follows_the_linear_terms(spark, root):
    terms = {r.term: r.coefficient for r in jobs.freight_linear(spark, root).collect()}
    scored = jobs.score_freight(spark, root).collect()
    invoices = load_table(spark, root, "vendor_invoice")
    assert len(scored) == invoices.where(F.col("Quantity").isNotNull() & F.col("Dollars").isNotNull()).count()
    for r in scored[:200]:
        expected = terms["intercept"] + terms["Quantity"] * r.Quantity + terms["Dollars"] * float(r.Dollars)
        assert r.predicted_freight == pytest.approx(round(expected, 4), abs=2e-4)
    quote = jobs.freight_quote(spark, root).collect()
    for q, s in zip(sorted(quote, key=lambda r: (r.PONumber or 0, r.predicted_freight)), sorted(scored, key=lambda r: (r.PONumber or 0, r.predicted_freight))):
        assert q.predicted_freight == s.predicted_freight
        expected_pct = s.predicted_freight / float(s.Dollars) * 100 if s.Dollars > 0 else 0.0
        assert q.pct_of_value == pytest.approx(expected_pct)
        assert q.rule_of_thumb_per_unit == pytest.approx(0.01 * float(s.Dollars) / max(s.Quantity, 1))


def test_scale_curve_has_200_points_per_invoice(spark, root):
    jobs.freight_linear(spark, root)
    curve = jobs.freight_scale_curve(spark, root)
    per_invoice = curve.groupBy("PONumber", "Dollars").agg(F.count("*").alias("n"), F.min("quantity").alias("lo"), F.max("quantity").alias("hi"))
    assert per_invoice.where((F.col("n") % 200 != 0) | (F.col("lo") != 10) | (F.col("hi") != 2000)).count() == 0
    assert curve.where(F.abs(F.col("per_unit") - F.col("predicted") / F.col("quantity")) > 1e-9).count() == 0


def test_model_roundtrip_and_selection(spark, root):
    rt = jobs.model_roundtrip(spark, root)
    assert rt.where(F.col("predicted_before") != F.col("predicted_after")).count() == 0
    compared = {r.model: r.R2 for r in jobs.compare_regressors(spark, root).collect()}
    best = jobs.select_best_model(spark, root).first()
    assert best.score == max(compared.values())
    assert best.model == [m for m in ("linear", "tree", "forest") if compared[m] == best.score][0]
    trained = {r.model: r for r in jobs.train_freight(spark, root).collect()}
    assert sum(r.selected for r in trained.values()) == 1
    selected = [r for r in trained.values() if r.selected][0]
    evaluated = jobs.evaluate_freight(spark, root).first()
    assert evaluated.R2 == pytest.approx(selected.R2, abs=1e-4)
    listed = jobs.actual_vs_predicted(spark, root).collect()
    assert [r.Dollars for r in listed] == sorted(r.Dollars for r in listed)
    errors = [r.actual - r.predicted for r in listed]
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) == pytest.approx(selected.RMSE, abs=1e-4)


def test_residual_bins_hold_every_test_invoice(spark, root):
    terms = {r.term: r.coefficient for r in jobs.freight_linear(spark, root).collect()}
    test = jobs.prepare_freight(spark, root).where("split = 'test'").collect()
    left = [float(r.Freight) - terms["intercept"] - terms["Quantity"] * r.Quantity - terms["Dollars"] * float(r.Dollars) for r in test]
    bins = jobs.residuals(spark, root).collect()
    assert len(bins) == 45 and sum(r["count"] for r in bins) == len(test)
    assert (bins[0].lower, bins[-1].upper) == (pytest.approx(min(left)), pytest.approx(max(left)))
    counts, _ = np.histogram(left, bins=45)
    assert sum(abs(r["count"] - c) for r, c in zip(bins, counts)) <= 2  # values at an edge


def test_compared_classifiers_equal_scores_of_their_predictions(spark, root):
    compared = {r.model: r for r in jobs.compare_classifiers(spark, root).collect()}
    assert list(compared) == ["logistic", "tree", "forest"]
    rows = jobs.risk_tree(spark, root).collect()
    tp, wrong = sum(r.flag_invoice == r.prediction == 1 for r in rows), sum(r.flag_invoice != r.prediction for r in rows)
    assert compared["tree"].Accuracy == pytest.approx(1 - wrong / len(rows), abs=1e-4)
    assert compared["tree"].F1_risky == pytest.approx(2 * tp / (2 * tp + wrong) if tp else 0, abs=1e-4)


def test_risk_evaluation_agrees_with_confusion_counts(spark, root):
    trained = {r.model: r for r in jobs.train_invoice_risk(spark, root).collect()}
    assert list(trained) == ["logistic", "tree", "forest", "tuned_tree"]
    report = {r.row: r for r in jobs.evaluate_invoice_risk(spark, root).collect()}
    n = report["accuracy"].support
    assert report["0"].support + report["1"].support == n
    assert report["accuracy"].precision is None
    assert report["accuracy"].f1 == trained["tuned_tree"].Accuracy and report["1"].f1 == trained["tuned_tree"].F1_risky
    jobs.tune_risk_tree(spark, root)
    importances = jobs.feature_importance(spark, root).collect()
    total = sum(r.importance for r in importances)
    assert total == pytest.approx(1.0) or total == 0
    assert [r.importance for r in importances] == sorted((r.importance for r in importances), reverse=True)


def test_dashboard_refresh_writes_every_table(spark, root):
    got = {r.table_name: r.rows for r in jobs.dashboard_refresh(spark, root).collect()}
    assert got["top_vendors"] <= 10 and got["vendor_freight_share"] <= 15
    assert got["freight_share_summary"] == 1 and got["inventory_change_summary"] == 1


def test_run_sql_reads_the_views(spark, root):
    total = jobs.run_sql_example(spark, root).agg(F.sum("lines")).first()[0]
    assert total == load_table(spark, root, "purchases").count()


def test_ceil_share_is_exact(spark):
    from procurelens.operators.sampling import assign_split

    for n in (1, 5, 34, 35, 36, 99):
        df = spark.range(n).select(F.col("id").alias("a"))
        test_rows = assign_split(df, [F.col("a")], test_share=0.2, seed=3).where(F.col("split") == "test").count()
        assert test_rows == math.ceil(n / 5)
