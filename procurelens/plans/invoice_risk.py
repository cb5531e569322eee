"""Invoice-risk modelling: match, label, split, train, tune, evaluate, score.

``prepare_invoices`` matches each invoice to its PO's rollup, cleans the
matched rows, labels them by rule and splits them 80/20 within each label by
a seeded hash.  Training fits class-weighted logistic, tree and forest
models and tunes a tree over its depth and the rows it needs for a split and in a
leaf, with five stratified folds; the tuned tree is the published model.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from procurelens.operators import features as feat
from procurelens.operators import metrics, models, quality, stats
from procurelens.operators.ordering import seeded_hash
from procurelens.operators.sampling import SEED, TEST_SHARE, assign_folds, assign_split, first_hashes, split_sql
from procurelens.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

PREPARED_COLUMNS = (
    "VendorNumber",
    "PONumber",
    "invoice_quantity",
    "invoice_dollars",
    "Freight",
    "days_po_to_invoice",
    "days_to_pay",
    "total_brands",
    "total_item_quantity",
    "total_item_dollars",
    "avg_receiving_delay",
    "flag_invoice",
    "split",
)

SPLIT_KEY_NAMES = (
    "VendorNumber",
    "VendorName",
    "PONumber",
    "invoice_quantity",
    "invoice_dollars",
    "Freight",
    "days_po_to_invoice",
    "days_to_pay",
)


def split_keys() -> list:
    """Columns that identify a matched invoice row (the rollup columns follow from PONumber)."""
    return [F.col(c) for c in SPLIT_KEY_NAMES]


def matched_invoices(invoices: DataFrame, purchases: DataFrame) -> DataFrame:
    return feat.invoice_features(invoices, feat.po_rollup(purchases))


def prepare_invoices(
    invoices: DataFrame, purchases: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE
) -> DataFrame:
    """Matched, cleaned, labelled invoices with a stratified split column."""
    return prepare_from_distinct(matched_invoices(invoices, purchases).dropDuplicates(), seed, test_share)


def labelled_invoices(distinct: DataFrame) -> DataFrame:
    """Complete matched rows with their risk label, from de-duplicated ones; not yet split."""
    cleaned = quality.drop_incomplete(distinct, feat.RISK_FEATURES)
    return feat.dollar_gap(cleaned).withColumn("flag_invoice", feat.risk_flag()).drop("dollar_gap")


def prepare_from_distinct(distinct: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """``prepare_invoices`` for matched invoice rows that are already de-duplicated."""
    labelled = labelled_invoices(distinct)
    split = assign_split(labelled, split_keys(), test_share=test_share, seed=seed, strata=["flag_invoice"])
    return split.select(*PREPARED_COLUMNS)


def write_prepared(spark: SparkSession, prepared: DataFrame, path: str) -> DataFrame:
    prepared.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def matched_steps_report(distinct: DataFrame) -> dict:
    """Cleaning steps and null counts of the matched rows from their distinct rows with copies.

    ``distinct`` is ``matched.groupBy(all columns).agg(count as __copies)``;
    one aggregate gives every figure.
    """
    columns = [c for c in distinct.columns if c != "__copies"]
    complete = None
    for c in feat.RISK_FEATURES:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    copies = F.col("__copies")
    row = distinct.agg(
        F.sum(F.when(F.col("total_item_dollars").isNull(), copies).otherwise(0)).alias("no_po_lines"),
        F.sum(copies).alias("input"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(complete).alias("complete"),
        *[F.sum(F.when(F.col(c).isNull(), copies).otherwise(0)).alias(f"null:{c}") for c in columns],
    ).first()
    return {
        "steps": {k: row[k] or 0 for k in ("no_po_lines", "input", "deduplicated", "complete")},
        "nulls": {c: row[f"null:{c}"] for c in columns if row[f"null:{c}"]},
    }


# ------------------------------------------------------------ stated results

MATCHED_SQL = feat.INVOICE_FEATURES_SQL
_HASH_COLS, _SPLIT_EXPR = split_sql(SPLIT_KEY_NAMES, strata="flag_invoice")

PREPARE_INVOICES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM ({MATCHED_SQL})),
c AS (SELECT * FROM m WHERE invoice_quantity IS NOT NULL AND Freight IS NOT NULL AND days_po_to_invoice IS NOT NULL
      AND days_to_pay IS NOT NULL AND total_brands IS NOT NULL AND total_item_quantity IS NOT NULL),
l AS (SELECT *, CAST(CASE WHEN COALESCE(ABS(invoice_dollars - total_item_dollars) > 5.00, FALSE)
                            OR COALESCE(avg_receiving_delay > 10, FALSE) THEN 1 ELSE 0 END AS INTEGER) AS flag_invoice
      FROM c),
h AS (SELECT l.*, {_HASH_COLS} FROM l)
SELECT VendorNumber, PONumber, invoice_quantity, invoice_dollars, Freight, days_po_to_invoice, days_to_pay,
       total_brands, total_item_quantity, total_item_dollars, avg_receiving_delay, flag_invoice,
       {_SPLIT_EXPR} AS split
FROM h
"""

_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in feat.RISK_FEATURES)
CLEAN_INVOICES_STEPS_SQL = f"""
WITH m AS ({MATCHED_SQL}), d AS (SELECT DISTINCT * FROM m)
SELECT 'no_po_lines' AS step, 0 AS step_order,
       (SELECT COUNT(*) FROM m WHERE PONumber IS NULL OR PONumber NOT IN (SELECT PONumber FROM purchases WHERE PONumber IS NOT NULL))
         AS rows_after
UNION ALL SELECT 'input', 1, (SELECT COUNT(*) FROM m)
UNION ALL SELECT 'deduplicated', 2, (SELECT COUNT(*) FROM d)
UNION ALL SELECT 'complete', 3, (SELECT COUNT(*) FROM d WHERE {_COMPLETE_SQL})
"""

INVOICE_SCATTER_SQL = f"""
SELECT PONumber, CAST(invoice_dollars AS DOUBLE) AS invoice_dollars, CAST(Freight AS DOUBLE) AS Freight, flag_invoice,
       CASE WHEN flag_invoice = 1 THEN 'Risky' ELSE 'Normal' END AS label
FROM ({PREPARE_INVOICES_SQL})
"""

PREPARED_TEST_SQL = f"SELECT * FROM ({PREPARE_INVOICES_SQL}) WHERE split = 'test'"

STANDIN_PREDICTION_SQL = (
    f"SELECT flag_invoice, CASE WHEN days_to_pay > 45 THEN 1 ELSE 0 END AS prediction FROM ({PREPARED_TEST_SQL})"
)
STANDIN_SCORE_SQL = f"SELECT flag_invoice, CAST(days_to_pay AS DOUBLE) / 100 AS score FROM ({PREPARED_TEST_SQL})"

CLASSIFICATION_STANDIN_SQL = metrics.classification_sql(STANDIN_PREDICTION_SQL, "flag_invoice", "prediction")
CURVES_STANDIN_SQL = metrics.curve_sql(STANDIN_SCORE_SQL, "flag_invoice", "score")

LABEL_BALANCE_SQL = f"""
WITH c AS (SELECT flag_invoice, COUNT(*) AS n FROM ({PREPARE_INVOICES_SQL}) GROUP BY flag_invoice)
SELECT CAST(flag_invoice AS INTEGER) AS flag_invoice, CAST(n AS BIGINT) AS count,
       CAST(n AS DOUBLE) / SUM(n) OVER () AS share,
       CASE WHEN COUNT(*) OVER () >= 2 THEN CAST(MIN(n) OVER () AS DOUBLE) / MAX(n) OVER () END AS ratio,
       COALESCE(CASE WHEN COUNT(*) OVER () >= 2 THEN CAST(MIN(n) OVER () AS DOUBLE) / MAX(n) OVER () END < 0.2, FALSE)
         AS warning
FROM c
"""

CORRELATION_SQL = stats.correlation_sql(PREPARE_INVOICES_SQL, [*feat.RISK_FEATURES, "flag_invoice"])
HISTOGRAM_FREIGHT_SQL = stats.histogram_sql(PREPARE_INVOICES_SQL, "Freight", 40)
BOX_STATS_SQL = stats.box_stats_sql(PREPARE_INVOICES_SQL, "avg_receiving_delay", "flag_invoice")

STRATIFIED_SPLIT_SQL = f"SELECT PONumber, flag_invoice, split FROM ({PREPARE_INVOICES_SQL})"

_FOLD_TEXT = "concat_ws('|', '43', " + ", ".join(
    f"coalesce(CAST({k} AS VARCHAR), '')" for k in SPLIT_KEY_NAMES if k != "VendorName"
) + ")"
CROSS_VALIDATION_FOLDS_SQL = f"""
SELECT PONumber, flag_invoice,
       CAST((ROW_NUMBER() OVER (PARTITION BY flag_invoice ORDER BY md5({_FOLD_TEXT}), {_FOLD_TEXT}) - 1) % 5 AS INTEGER) AS fold
FROM ({PREPARE_INVOICES_SQL}) WHERE split = 'train'
"""

BALANCED_WEIGHTS_SQL = f"""
WITH c AS (SELECT flag_invoice, COUNT(*) AS n_c FROM ({PREPARE_INVOICES_SQL}) WHERE split = 'train' GROUP BY 1)
SELECT CAST(flag_invoice AS INTEGER) AS flag_invoice, CAST(n_c AS BIGINT) AS n_c,
       CAST(SUM(n_c) OVER () AS DOUBLE) / (COUNT(*) OVER () * n_c) AS weight
FROM c
"""

# ---------------------------------------------------------------- training

METRICS_SCHEMA = StructType(
    [
        StructField("model", StringType(), False),
        StructField("Accuracy", DoubleType(), True),
        StructField("F1_weighted", DoubleType(), True),
        StructField("F1_risky", DoubleType(), True),
    ]
)


def train_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("split") == "train")


def test_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("split") == "test")


def test_predictions(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    return models.risk_scores(model, test_rows(prepared), ["PONumber", "flag_invoice"])


def labelled_scores(scored: DataFrame) -> DataFrame:
    """Scores for output: the class follows the unrounded probability, which is then rounded to 4 places."""
    label = F.when(F.col("prediction") == 1, "RISKY").otherwise("NORMAL").alias("label")
    return scored.select("PONumber", "prediction", label, F.round("risk_proba", 4).alias("risk_proba"))


def fit_baselines(prepared: DataFrame, names=models.RISK_MODELS) -> dict[str, PipelineModel]:
    train = train_rows(prepared)
    return {name: models.fit_risk(train, name) for name in names}


def metrics_row(name: str, model: PipelineModel, prepared: DataFrame) -> DataFrame:
    scored = test_predictions(model, prepared)
    return metrics.classifier_metrics(scored, "flag_invoice", "prediction").select(F.lit(name).alias("model"), "*")


def compare_classifiers(prepared: DataFrame, fitted: dict[str, PipelineModel]) -> DataFrame:
    out = None
    for name, model in fitted.items():
        row = metrics_row(name, model, prepared)
        out = row if out is None else out.unionByName(row)
    return out


def split_keys_prepared() -> list:
    # The prepared table no longer carries VendorName; the remaining identifying columns suffice.
    return [F.col(c) for c in SPLIT_KEY_NAMES if c != "VendorName"]


CHOSEN_SCHEMA = "max_depth int, min_split int, min_leaf int, mean_f1 double, chosen boolean"
CLASS_SCHEMA = "model string, flag_invoice int, precision double, recall double, f1 double, support bigint"


def tune_tree(
    prepared: DataFrame,
    most_rows: int | None = None,
    features: Sequence[str] = feat.RISK_FEATURES,
    balanced: bool = True,
    **grid,
) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """Grid table (per fold), the chosen-setting table, and the tree refit with that setting.

    Search and refit use all training rows, or the ``most_rows`` that come first in the seeded
    order.
    """
    spark, train = prepared.sparkSession, train_rows(prepared)
    if most_rows is not None:
        first, _ = first_hashes(train, seeded_hash(split_keys_prepared(), SEED), lambda n: F.least(n, F.lit(most_rows)))
        train = train.where(first)
    ensure_checkpoint_dir(spark)
    train = train.checkpoint()
    folded = assign_folds(train, split_keys_prepared(), "flag_invoice", seed=SEED)
    per_fold = models.tree_grid_scores(folded, features=features, balanced=balanced, **grid)
    chosen = spark.createDataFrame(models.choose_setting(per_fold).collect(), CHOSEN_SCHEMA)  # one row per setting
    best = chosen.where("chosen").first()
    if best["max_depth"] is None:
        return per_fold, chosen, models.fit_unlimited(train, features, balanced, best["min_leaf"], best["min_split"])
    fitted = models.fit_risk(train, "tree", features, balanced, max_depth=best["max_depth"], min_leaf=best["min_leaf"])
    return per_fold, chosen, models.with_min_split(spark, fitted, best["min_split"])


def train_invoice_risk(spark: SparkSession, prepared: DataFrame, model_path: str) -> DataFrame:
    """Fit the three baselines and the tuned tree, report test metrics, publish the tuned tree."""
    fitted = fit_baselines(prepared)
    _, _, tuned = tune_tree(prepared, min_splits=(2,))
    fitted["tuned_tree"] = tuned
    models.publish_model(spark, tuned, model_path)
    importances = models.feature_importances(tuned)
    log.info("tuned risk tree published at %s; importances %s", model_path, importances)
    sample = spark.createDataFrame(
        [(20, 120.0, 5, 10, 3, 200)],
        "invoice_quantity long, Freight double, days_po_to_invoice int, days_to_pay int, total_brands long, "
        "total_item_quantity long",
    )
    log.info("sample invoice score: %s", models.risk_scores(tuned, sample, []).first())
    rows = compare_classifiers(prepared, fitted).collect()  # four rows
    return spark.createDataFrame(rows, METRICS_SCHEMA)


#: Features of the first, exploratory models; some of them also define the label.
EXPLORED_FEATURES = (
    "invoice_quantity",
    "invoice_dollars",
    "Freight",
    "days_po_to_invoice",
    "days_to_pay",
    "total_brands",
    "total_item_quantity",
    "total_item_dollars",
    "avg_receiving_delay",
)


def train_unweighted(prepared: DataFrame, **grid) -> DataFrame:
    """How well unweighted models on all nine features find normal and risky invoices.

    One row per model and class with precision, recall, F1 and support on the test rows, a
    fifth of the complete rows whatever their label.
    """
    complete = quality.drop_incomplete(prepared.drop("split"), EXPLORED_FEATURES)
    ensure_checkpoint_dir(prepared.sparkSession)
    split = assign_split(complete.checkpoint(), split_keys_prepared()).checkpoint()
    train, test = train_rows(split), test_rows(split)
    options = {"features": EXPLORED_FEATURES, "balanced": False}
    fitted = {name: models.fit_risk(train, name, forest_features=3, **options) for name in models.RISK_MODELS}
    _, chosen, fitted["tuned_tree"] = tune_tree(split, **options, **grid)
    log.info("importances of the tree of depth five: %s", models.feature_importances(fitted["tree"], EXPLORED_FEATURES))
    log.info("chosen tree setting: %s", chosen.where("chosen").first())

    reports = []
    for name, model in fitted.items():
        scored = models.risk_scores(model, test, ["PONumber", "flag_invoice"])
        counts = {tuple(r)[:2]: r["n"] for r in scored.groupBy("flag_invoice", "prediction").agg(F.count("*").alias("n")).collect()}
        if name == "tuned_tree":
            log.info("tuned tree, test invoices by label and prediction: %s; one score: %s", counts, scored.first())
        for label in (0, 1):
            right, found = counts.get((label, label), 0), sum(n for (_, p), n in counts.items() if p == label)
            support = sum(n for (y, _), n in counts.items() if y == label)
            precision, recall = right / found if found else 0.0, right / support if support else 0.0
            f1 = 2 * precision * recall / (precision + recall) if right else 0.0
            reports.append((name, label, precision, recall, f1, support))
    return prepared.sparkSession.createDataFrame(reports, CLASS_SCHEMA)


BACKTEST_SCHEMA = "month date, model string, invoices bigint, risky bigint, precision double, recall double, f1 double"


def backtest(dated: DataFrame, first_month: str, parallelism: int = 4) -> DataFrame:
    """How well a tree finds risky invoices month by month, trained once or anew each month.

    ``dated`` are labelled invoices with their ``date``.  Each model learns only from invoices
    dated before the month it is tested on, so later invoices never change a month's scores.
    """
    spark = dated.sparkSession
    month = F.trunc("date", "month")
    held = dated.where(month >= F.lit(first_month)).groupBy(month.alias("month")).agg(F.count("*").alias("n"), F.sum("flag_invoice").alias("risky"))
    months = held.orderBy("month").collect()  # one row per calendar month

    def trained(before) -> PipelineModel | None:
        rows = dated.where(F.col("date") < F.lit(str(before)))
        return None if rows.isEmpty() else models.fit_risk(rows, "tree", max_depth=5)

    def scores(model: PipelineModel | None, row) -> tuple:
        tally = {}
        if model:
            found = models.risk_scores(model, dated.where(month == F.lit(row["month"])), ["flag_invoice"])
            tally = {tuple(r)[:2]: r["n"] for r in found.groupBy("flag_invoice", "prediction").agg(F.count("*").alias("n")).collect()}
        right, wrong = tally.get((1, 1), 0), tally.get((0, 1), 0)
        precision, recall = right / (right + wrong) if right else 0.0, right / row["risky"] if right else 0.0
        return precision, recall, 2 * precision * recall / (precision + recall) if right else 0.0

    fixed = trained(first_month)

    def test(row) -> list[tuple]:
        anew = fixed if str(row["month"]) == first_month else trained(row["month"])
        return [(row["month"], name, row["n"], row["risky"], *scores(model, row)) for name, model in (("fixed", fixed), ("retrained", anew))]

    with ThreadPoolExecutor(parallelism) as pool:
        return spark.createDataFrame([r for rows in pool.map(test, months) for r in rows], BACKTEST_SCHEMA)


def evaluate_invoice_risk(
    spark: SparkSession, prepared: DataFrame, model_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load the published model and report per-class precision, recall, F1 and support on test rows."""
    model = models.load_published(spark, model_path)
    scored = test_predictions(model, prepared)
    if output_dir:
        scored = scored.persist()
        metrics.confusion_matrix(scored, "flag_invoice", "prediction").write.mode("overwrite").parquet(
            f"{output_dir}/confusion"
        )
        metrics.roc_curve(scored, "flag_invoice", "risk_proba").write.mode("overwrite").parquet(f"{output_dir}/roc")
        metrics.pr_curve(scored, "flag_invoice", "risk_proba").write.mode("overwrite").parquet(f"{output_dir}/pr")
        stats.welch_ttest(prepared, feat.RISK_FEATURES).write.mode("overwrite").parquet(f"{output_dir}/welch")
        stats.correlation_matrix(prepared, [*feat.RISK_FEATURES, "flag_invoice"]).write.mode("overwrite").parquet(
            f"{output_dir}/correlations"
        )
        spark.createDataFrame(models.feature_importances(model), models.IMPORTANCE_SCHEMA).write.mode(
            "overwrite"
        ).parquet(f"{output_dir}/importances")
        feat.label_balance(prepared).write.mode("overwrite").parquet(f"{output_dir}/label_balance")
    return metrics.classification_report(scored, "flag_invoice", "prediction")


