"""Models, persistence, upserts and streams: properties that hold whatever the fitted values."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelens import jobs
from procurelens.operators import models
from procurelens.operators.invoices import merge_invoice_updates
from procurelens.plans import freight as fr
from procurelens.plans import invoice_risk as ir
from procurelens.sources.tables import MissingTableError, load_table
from procurelens.streaming import invoices as streams

from conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def freight_prepared(spark, root):
    return fr.prepare_freight(load_table(spark, root, "vendor_invoice")).persist()


@pytest.fixture(scope="module")
def invoices_prepared(spark, root):
    return ir.prepare_invoices(load_table(spark, root, "vendor_invoice"), load_table(spark, root, "purchases")).persist()


def test_linear_model_solves_normal_equations(spark, freight_prepared):
    train = freight_prepared.where(F.col("split") == "train")
    model = models.fit_freight(train, "linear")
    terms = dict(models.linear_terms(model))
    pdf = train.select(F.col("Quantity").cast("double"), F.col("Dollars").cast("double"), F.col("Freight").cast("double")).toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.Quantity, pdf.Dollars])
    beta, *_ = np.linalg.lstsq(x, pdf.Freight.to_numpy(), rcond=None)
    assert [terms["intercept"], terms["Quantity"], terms["Dollars"]] == pytest.approx(list(beta), rel=1e-6, abs=1e-6)


def test_saved_model_scores_like_the_fitted_one(spark, freight_prepared):
    model = models.fit_freight(freight_prepared.where(F.col("split") == "train"), "linear")
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "linear")
    models.save_model(model, path)
    loaded = models.load_model(spark, path)
    test = freight_prepared.where(F.col("split") == "test")
    a = [r.predicted for r in models.predict(model, test, ["PONumber"]).orderBy("PONumber").collect()]
    b = [r.predicted for r in models.predict(loaded, test, ["PONumber"]).orderBy("PONumber").collect()]
    assert a == b
    with pytest.raises(models.ModelNotFoundError):
        models.load_model(spark, os.path.join(tempfile.mkdtemp(prefix="empty-"), "nothing"))


def test_freight_models_beat_the_mean(spark, freight_prepared):
    fitted = fr.fit_all(freight_prepared)
    table = {r.model: r.R2 for r in fr.compare_regressors(freight_prepared, fitted).collect()}
    assert set(table) == {"linear", "tree", "forest"}
    assert all(v > 0 for v in table.values())
    tree_preds = models.predict(fitted["tree"], freight_prepared.where(F.col("split") == "test"), ["PONumber"])
    assert tree_preds.select("predicted").distinct().count() <= 32


def test_risk_models_give_probabilities(spark, invoices_prepared):
    for name in models.RISK_MODELS:
        model = models.fit_risk(ir.train_rows(invoices_prepared), name)
        scored = ir.test_predictions(model, invoices_prepared)
        bad = scored.where((F.col("risk_proba") < 0) | (F.col("risk_proba") > 1) | F.col("risk_proba").isNull()).count()
        assert bad == 0
        mismatched = scored.where((F.col("risk_proba") > 0.5) != (F.col("prediction") == 1)).count()
        assert mismatched == 0


def test_tuning_grid_and_importances(spark, invoices_prepared):
    grid, chosen, refit = ir.tune_tree(invoices_prepared, depths=(3, None), min_leaves=(1, 4), min_splits=(2,))
    assert grid.count() == 2 * 2 * 5
    rows = chosen.collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: r.mean_f1)
    assert [r for r in rows if r.chosen][0].mean_f1 == best.mean_f1
    importances = models.feature_importances(refit)
    assert len(importances) == 6 and all(v >= 0 for _, v in importances)
    assert sum(v for _, v in importances) == pytest.approx(1.0) or sum(v for _, v in importances) == 0


def test_missing_table_is_an_error(spark):
    with pytest.raises(MissingTableError):
        load_table(spark, tempfile.mkdtemp(prefix="empty-"), "purchases")
    with pytest.raises(MissingTableError):
        load_table(spark, data_dir("sf0.001"), "no_such_table")


def test_merge_is_idempotent_across_batches(spark, root):
    invoices = load_table(spark, root, "vendor_invoice")
    whole_path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "current")
    whole, _ = merge_invoice_updates(spark, invoices, whole_path)
    expected = sorted(tuple(r) for r in whole.collect())
    batched_path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "current")
    late_first = invoices.where(F.col("loaded_at") >= "2024-07-01")
    early = invoices.where((F.col("loaded_at") < "2024-07-01") | F.col("loaded_at").isNull())
    merge_invoice_updates(spark, late_first, batched_path)
    merge_invoice_updates(spark, early, batched_path)
    again, _ = merge_invoice_updates(spark, invoices, batched_path)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_stream_restart_emits_each_row_once(spark, root):
    scratch = tempfile.mkdtemp(prefix="stream-")
    purchases = load_table(spark, root, "purchases")
    args = (spark, root, purchases, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    first = streams.stream_invoice_risk_flags(*args, glob="vendor_invoice.parquet").count()
    second = streams.stream_invoice_risk_flags(*args, glob="vendor_invoice.parquet").count()
    assert first == second == load_table(spark, root, "vendor_invoice").count()


def test_cut_trees_predict_like_trees_grown_with_the_settings(spark, invoices_prepared):
    labelled = models.with_risk_label(models.class_weighted(ir.train_rows(invoices_prepared)))
    deep = models.risk_estimator("tree", labelled, max_depth=None, min_leaf=2).fit(labelled)
    settings = [(1, 2), (3, 2), (5, 2), (7, 2), (None, 2)]
    predicted = models.leaf_predictions(models.saved_tree(spark, deep)[1].orderBy("id").collect(), settings)
    deep.stages[-1].setLeafCol("leaf")
    test = deep.transform(ir.test_rows(invoices_prepared)).withColumnRenamed("prediction", "deep").drop("features", "rawPrediction", "probability")
    for i, (depth, _) in enumerate(settings):
        shallow = models.risk_estimator("tree", labelled, max_depth=depth, min_leaf=2).fit(labelled)
        rows = shallow.transform(test.drop(*[c for c in test.columns if c.endswith("__x")])).select("leaf", "prediction").collect()
        assert rows and all(predicted[int(r.leaf)][i] == r.prediction for r in rows), depth


def grown(rows, min_split, min_leaf, depth=30):
    """A greedy Gini tree by trying every split: a function from a row to its class."""
    ones = sum(y for *_, y in rows)
    majority = float(2 * ones > len(rows))

    def impurity(part):
        share = sum(y for *_, y in part) / len(part)
        return 2 * share * (1 - share) * len(part)

    best = (1e-9, None, None)
    if depth and len(rows) >= min_split:
        for feature in range(len(rows[0]) - 1):
            values = sorted({r[feature] for r in rows})
            for low, high in zip(values, values[1:]):
                sides = [r for r in rows if r[feature] <= low], [r for r in rows if r[feature] > low]
                if min(map(len, sides)) >= min_leaf:
                    best = max(best, (impurity(rows) - sum(map(impurity, sides)), feature, (low + high) / 2), key=lambda b: b[0])
    gain, feature, cut = best
    if feature is None:
        return lambda row: majority
    low, high = (grown([r for r in rows if (r[feature] > cut) == side], min_split, min_leaf, depth - 1) for side in (False, True))
    return lambda row: high(row) if row[feature] > cut else low(row)


def test_minimum_split_equals_a_tree_grown_by_trying_every_split(spark):
    rnd = random.Random(4)
    rows = [(float(rnd.randrange(40)) ** 1.5, float(rnd.randrange(37)), rnd.random()) for _ in range(230)]
    rows = [(a, b, int(a + 5 * b + 90 * noise > 240)) for a, b, noise in rows]
    df = spark.createDataFrame(rows, "a double, b double, flag_invoice int").coalesce(1)
    for min_leaf, min_split in ((1, 2), (1, 10), (2, 25), (4, 5), (1, 500)):
        fitted = models.fit_risk(df, "tree", ["a", "b"], balanced=False, max_depth=None, min_leaf=min_leaf)
        cut = models.with_min_split(spark, fitted, min_split)
        expected = grown(rows, min_split, min_leaf)
        got = models.risk_scores(cut, df, ["a", "b"]).collect()
        different = sum(expected((r.a, r.b)) != r.prediction for r in got)
        assert different == 0, (min_leaf, min_split, different)
        assert sum(models.feature_importances(cut, ["a", "b"])[i][1] for i in (0, 1)) == pytest.approx(float(min_split < 500))


def test_unlimited_trees_equal_a_tree_grown_by_trying_every_split(spark, monkeypatch):
    monkeypatch.setattr(models, "TOP_DEPTH", 2)
    rnd = random.Random(4)
    rows = [(float(rnd.randrange(40)) ** 1.5, float(rnd.randrange(37)), rnd.random()) for _ in range(400)]
    rows = [(a, b, int(a + 5 * b + 90 * noise > 240)) for a, b, noise in rows]
    df = spark.createDataFrame(rows, "a double, b double, flag_invoice int").coalesce(1)
    for min_leaf, min_split in ((1, 2), (1, 10), (4, 5), (1, 500)):
        fitted = models.fit_unlimited(df, ["a", "b"], balanced=False, min_leaf=min_leaf, min_split=min_split)
        expected = grown(rows, min_split, min_leaf)
        assert all(expected((r.a, r.b)) == r.prediction for r in models.risk_scores(fitted, df, ["a", "b"]).collect())
        assert fitted.stages[-1].depth > 2 or min_split == 500


def test_published_unlimited_trees_keep_their_lower_nodes_in_a_table(spark, monkeypatch):
    monkeypatch.setattr(models, "TOP_DEPTH", 2)
    monkeypatch.setattr(models.deep_trees, "ROWS_SCORED", 30)
    rnd = random.Random(5)
    rows = [(float(rnd.randrange(40)), float(rnd.randrange(37)), rnd.randrange(2), i if i % 3 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, flag_invoice int, PONumber long").coalesce(1)
    path = os.path.join(tempfile.mkdtemp(prefix="deep-"), "model")
    fitted = models.fit_unlimited(df, ["a", "b"], balanced=False)
    models.publish_model(spark, fitted, path)
    loaded = models.load_published(spark, path)
    tree = loaded.stages[-1]
    assert tree.top.numNodes <= 7 < tree.nodes.count() and tree.depth == fitted.stages[-1].depth > 2
    expected = grown([r[:3] for r in rows], 2, 1)
    scored = models.risk_scores(loaded, df, ["a", "b", "PONumber"]).collect()
    assert sorted(str(r.PONumber) for r in scored) == sorted(str(r[3]) for r in rows)
    assert all(expected((r.a, r.b)) == r.prediction == int(r.risk_proba > 0.5) for r in scored)
    assert sum(share for _, share in models.feature_importances(loaded, ["a", "b"])) == pytest.approx(1)


def test_tree_search_keeps_only_the_top_of_unlimited_trees_on_the_driver(spark, invoices_prepared, monkeypatch):
    seen, cut = [], models.leaf_predictions
    monkeypatch.setattr(models, "leaf_predictions", lambda nodes, settings: seen.append(len(nodes)) or cut(nodes, settings))
    monkeypatch.setattr(models, "TOP_DEPTH", 3)
    _, chosen, _ = ir.tune_tree(invoices_prepared, depths=(3, None), min_leaves=(1,), min_splits=(2,))
    scores = {r.max_depth: r.mean_f1 for r in chosen.collect()}
    assert len(seen) == 5 and max(seen) <= 2**4 - 1
    assert scores[3] != scores[None]


def test_minimum_splits_up_to_twice_the_leaf_change_nothing(spark, invoices_prepared):
    grid, chosen, _ = ir.tune_tree(invoices_prepared, min_leaves=(4,))
    scores = {(r.max_depth, r.min_split): r.mean_f1 for r in chosen.collect()}
    assert len(scores) == 15 and grid.count() == 75
    assert all(scores[depth, 2] == scores[depth, 5] for depth in (3, 5, 7, 10, None))


def test_tuning_takes_only_as_many_rows_as_asked(spark, invoices_prepared):
    _, _, tree = ir.tune_tree(invoices_prepared, most_rows=50, depths=(3,), min_leaves=(1,), min_splits=(2,))
    assert models.saved_tree(spark, tree)[1].where("id = 0").first().rawCount == 50


def test_unweighted_models_report_each_class(spark, invoices_prepared):
    found = ir.train_unweighted(invoices_prepared, depths=(3, None), min_leaves=(1,)).collect()
    complete = invoices_prepared.dropna(subset=list(ir.EXPLORED_FEATURES)).count()
    assert {(r.model, r.flag_invoice) for r in found} == {(m, c) for m in ("logistic", "tree", "forest", "tuned_tree") for c in (0, 1)}
    for model in ("logistic", "tree", "forest", "tuned_tree"):
        assert sum(r.support for r in found if r.model == model) == -(-complete // 5)
    assert all(0 <= v <= 1 for r in found for v in (r.precision, r.recall, r.f1))


def test_scoring_uses_the_latest_published_model_and_needs_one(spark, freight_prepared, tmp_path):
    path, rows = str(tmp_path / "freight"), freight_prepared.where("Quantity is not null").limit(3)
    with pytest.raises(models.ModelNotFoundError):
        models.load_published(spark, path)
    for factor in (1, 2):
        scaled = freight_prepared.withColumn("Freight", F.col("Freight") * factor)
        model = models.fit_freight(scaled, "linear")
        models.publish_model(spark, model, path)
        latest = models.load_published(spark, path)
        assert models.linear_terms(latest) == models.linear_terms(model)
    assert models.predict(latest, rows, ["PONumber"]).count() == 3


def test_class_follows_the_unrounded_probability(spark):
    scored = spark.createDataFrame([(1, 0.50004, 1), (2, 0.49996, 0), (3, 0.9, 1)], "PONumber long, risk_proba double, prediction int")
    found = [tuple(r) for r in ir.labelled_scores(scored).orderBy("PONumber").collect()]
    assert found == [(1, 1, "RISKY", 0.5), (2, 0, "NORMAL", 0.5), (3, 1, "RISKY", 0.9)]


def test_scored_invoices_agree_with_the_published_tree(spark, root):
    jobs.train_invoice_risk(spark, root)
    scored = jobs.score_invoice_risk(spark, root)
    wrong = scored.where(
        ((F.col("label") == "RISKY") != (F.col("prediction") == 1))
        | (F.col("risk_proba") > 0.5) & (F.col("prediction") == 0)
        | (F.col("risk_proba") < 0.5) & (F.col("prediction") == 1)
    ).count()
    assert wrong == 0
