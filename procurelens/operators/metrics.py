"""Model evaluation from tables of predictions.

Every evaluator takes a DataFrame of (actual, predicted) or (label, score)
rows, not a model, so the same code scores MLlib output, a rule or a stand-in.
Each returns a small DataFrame computed with one or two aggregate passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from procurelens.operators.ordering import in_ranges, with_positions

# ---------------------------------------------------------------- regression


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, R2, MAE, RMSE (4 places) and MAPE in percent over non-zero actuals (2 places)."""
    a = F.col(actual).cast("double")
    p = F.col(predicted).cast("double")
    err = a - p
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(a) * F.count(a)).alias("sst"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.avg(F.when(a != 0, F.abs(err) / F.abs(a))).alias("mape"),
    )
    return stats.select(
        F.col("n").cast("long"),
        F.round(F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")), 4).alias("R2"),
        F.round("mae", 4).alias("MAE"),
        F.round(F.sqrt("mse"), 4).alias("RMSE"),
        F.round(F.col("mape") * 100, 2).alias("MAPE"),
    )


def regression_metrics_sql(table_sql: str, actual: str = "actual", predicted: str = "predicted") -> str:
    from procurelens.functions.numeric import round_sql

    a, p = f"CAST({actual} AS DOUBLE)", f"CAST({predicted} AS DOUBLE)"
    return f"""
SELECT CAST(COUNT(*) AS BIGINT) AS n,
       CASE WHEN VAR_POP({a}) * COUNT({a}) > 0
            THEN {round_sql(f'1 - SUM(({a} - {p}) * ({a} - {p})) / (VAR_POP({a}) * COUNT({a}))', 4)} END AS R2,
       {round_sql(f'AVG(ABS({a} - {p}))', 4)} AS MAE,
       {round_sql(f'SQRT(AVG(({a} - {p}) * ({a} - {p})))', 4)} AS RMSE,
       {round_sql(f'AVG(ABS({a} - {p}) / ABS({a})) FILTER (WHERE {a} <> 0) * 100', 2)} AS MAPE
FROM ({table_sql})
"""


# ------------------------------------------------------------ classification

CELL_SCHEMA = StructType([StructField("actual", IntegerType(), False), StructField("predicted", IntegerType(), False)])


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts per (actual, predicted) in {0,1} x {0,1}; empty cells are 0."""
    spark: SparkSession = df.sparkSession
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], CELL_SCHEMA)
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def _class_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def _safe(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _per_class(tp: str, fp: str, fn: str) -> tuple[F.Column, F.Column, F.Column]:
    precision = _safe(F.col(tp).cast("double"), F.col(tp) + F.col(fp))
    recall = _safe(F.col(tp).cast("double"), F.col(tp) + F.col(fn))
    f1 = _safe(2 * precision * recall, precision + recall)
    return precision, recall, f1


def classifier_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, support-weighted F1 and class-1 F1 (0 when undefined), 4 places."""
    counts = _class_counts(df, label, prediction)
    _, _, f1_1 = _per_class("tp", "fp", "fn")
    _, _, f1_0 = _per_class("tn", "fn", "fp")
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    return counts.select(
        F.round(_safe((F.col("tp") + F.col("tn")).cast("double"), n), 4).alias("Accuracy"),
        F.round(_safe(f1_1 * s1 + f1_0 * s0, n), 4).alias("F1_weighted"),
        F.round(f1_1, 4).alias("F1_risky"),
    )


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted rows."""
    counts = _class_counts(df, label, prediction)
    p1, r1, f1 = _per_class("tp", "fp", "fn")
    p0, r0, f0 = _per_class("tn", "fn", "fp")
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    acc = _safe((F.col("tp") + F.col("tn")).cast("double"), n)

    def row(name, precision, recall, f1_, support):
        return F.struct(
            F.lit(name).alias("row"),
            (F.round(precision, 4) if precision is not None else F.lit(None).cast("double")).alias("precision"),
            (F.round(recall, 4) if recall is not None else F.lit(None).cast("double")).alias("recall"),
            F.round(f1_, 4).alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = [
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", None, None, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _safe(p0 * s0 + p1 * s1, n), _safe(r0 * s0 + r1 * s1, n), _safe(f0 * s0 + f1 * s1, n), n),
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def classification_sql(table_sql: str, label: str, prediction: str) -> dict[str, str]:
    """DuckDB statements for the confusion matrix, classifier metrics and report over a subquery."""
    from procurelens.functions.numeric import round_sql

    counts = f"""(SELECT COUNT(*) FILTER (WHERE {label} = 1 AND {prediction} = 1) AS tp,
        COUNT(*) FILTER (WHERE {label} = 0 AND {prediction} = 1) AS fp,
        COUNT(*) FILTER (WHERE {label} = 1 AND {prediction} = 0) AS fn,
        COUNT(*) FILTER (WHERE {label} = 0 AND {prediction} = 0) AS tn FROM ({table_sql}))"""

    def safe(a, b):
        return f"(CASE WHEN ({b}) > 0 THEN CAST({a} AS DOUBLE) / ({b}) ELSE 0.0 END)"

    p1, r1 = safe("tp", "tp + fp"), safe("tp", "tp + fn")
    p0, r0 = safe("tn", "tn + fn"), safe("tn", "tn + fp")
    f1 = safe(f"2 * {p1} * {r1}", f"{p1} + {r1}")
    f0 = safe(f"2 * {p0} * {r0}", f"{p0} + {r0}")
    n = "(tp + fp + fn + tn)"
    acc = safe("tp + tn", n)
    confusion = f"""
SELECT CAST(a AS INTEGER) AS actual, CAST(p AS INTEGER) AS predicted, CAST(COALESCE(c, 0) AS BIGINT) AS count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(a, p)
LEFT JOIN (SELECT {label} AS la, {prediction} AS pr, COUNT(*) AS c FROM ({table_sql}) GROUP BY ALL) x
  ON x.la = g.a AND x.pr = g.p
"""
    metrics = f"""
SELECT {round_sql(acc, 4)} AS Accuracy,
       {round_sql(safe(f'{f1} * (tp + fn) + {f0} * (tn + fp)', n), 4)} AS F1_weighted,
       {round_sql(f1, 4)} AS F1_risky
FROM {counts}
"""
    report = f"""
SELECT '0' AS "row", {round_sql(p0, 4)} AS precision, {round_sql(r0, 4)} AS recall, {round_sql(f0, 4)} AS f1,
       CAST(tn + fp AS BIGINT) AS support FROM {counts}
UNION ALL SELECT '1', {round_sql(p1, 4)}, {round_sql(r1, 4)}, {round_sql(f1, 4)}, CAST(tp + fn AS BIGINT) FROM {counts}
UNION ALL SELECT 'accuracy', NULL, NULL, {round_sql(acc, 4)}, CAST({n} AS BIGINT) FROM {counts}
UNION ALL SELECT 'macro avg', {round_sql(f'({p0} + {p1}) / 2', 4)}, {round_sql(f'({r0} + {r1}) / 2', 4)},
       {round_sql(f'({f0} + {f1}) / 2', 4)}, CAST({n} AS BIGINT) FROM {counts}
UNION ALL SELECT 'weighted avg', {round_sql(safe(f'{p0} * (tn + fp) + {p1} * (tp + fn)', n), 4)},
       {round_sql(safe(f'{r0} * (tn + fp) + {r1} * (tp + fn)', n), 4)},
       {round_sql(safe(f'{f0} * (tn + fp) + {f1} * (tp + fn)', n), 4)}, CAST({n} AS BIGINT) FROM {counts}
"""
    return {"confusion": confusion, "metrics": metrics, "report": report}


# ---------------------------------------------------------------- ROC and PR


def _score_steps(df: DataFrame, label: str, score: str, ranges: int | None) -> DataFrame:
    """Per distinct score, falling: positives, negatives and their running totals."""
    y = F.col(label).cast("int")
    per_score = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    order = [F.col("threshold").desc()]
    per_score = in_ranges(per_score, order, ranges)
    steps = with_positions(per_score, order=order, bucket="__b", running=["pos", "neg"])
    # class totals are two numbers
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    return steps.withColumns({"P": F.lit(totals["P"] or 0).cast("bigint"), "N": F.lit(totals["N"] or 0).cast("bigint")}).drop("__b")


def roc_curve(df: DataFrame, label: str, score: str, ranges: int | None = None) -> DataFrame:
    """(threshold, fpr, tpr): a start point (NULL, 0, 0) and one point per distinct score."""
    steps = _score_steps(df, label, score, ranges)
    points = steps.select(
        "threshold",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("cum_pos") / F.col("P")).alias("tpr"),
    )
    start = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(points)


def roc_auc(df: DataFrame, label: str, score: str, ranges: int | None = None) -> DataFrame:
    """Trapezoid area under the ROC curve; NULL when a class is missing.

    Each distinct score adds neg/N times the mean of the true-positive rates
    before and after it, so the sum needs only the running totals.  The number of pairs is
    a double: it outgrows an integer long before the rows do.
    """
    steps = _score_steps(df, label, score, ranges)
    contrib = F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)
    area = steps.agg(F.sum(contrib).alias("s"), F.first("P").alias("P"), F.first("N").alias("N"))
    return area.select(F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("s") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def pr_curve(df: DataFrame, label: str, score: str, ranges: int | None = None) -> DataFrame:
    """(threshold, recall, precision): anchor (NULL, 0, 1), then one point per distinct score."""
    steps = _score_steps(df, label, score, ranges)
    points = steps.select(
        "threshold",
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
    )
    start = df.sparkSession.createDataFrame([(None, 0.0, 1.0)], "threshold double, recall double, precision double")
    return start.unionByName(points)


def pr_auc(df: DataFrame, label: str, score: str, ranges: int | None = None) -> DataFrame:
    """Trapezoid area under the PR curve from (recall 0, precision 1), not average precision."""
    steps = _score_steps(df, label, score, ranges)
    seen = F.col("cum_pos") + F.col("cum_neg")
    before = seen - F.col("pos") - F.col("neg")
    prec = F.col("cum_pos") / seen
    prec_before = F.when(before > 0, (F.col("cum_pos") - F.col("pos")) / before).otherwise(F.lit(1.0))
    contrib = F.col("pos") * (prec + prec_before) / 2.0
    area = steps.agg(F.sum(contrib).alias("s"), F.first("P").alias("P"))
    return area.select(F.when(F.col("P") > 0, F.col("s") / F.col("P")).alias("pr_auc"))


def curve_sql(table_sql: str, label: str, score: str) -> dict[str, str]:
    """DuckDB statements for roc_curve, roc_auc, pr_curve and pr_auc over a subquery."""
    steps = f"""
WITH s AS (SELECT CAST({score} AS DOUBLE) AS threshold, COUNT(*) FILTER (WHERE {label} = 1) AS pos,
                  COUNT(*) FILTER (WHERE {label} = 0) AS neg
           FROM ({table_sql}) WHERE {score} IS NOT NULL GROUP BY 1),
c AS (SELECT *, SUM(pos) OVER (ORDER BY threshold DESC) AS cum_pos, SUM(neg) OVER (ORDER BY threshold DESC) AS cum_neg,
             SUM(pos) OVER () AS P, SUM(neg) OVER () AS N FROM s)"""
    roc = f"""{steps}
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT threshold, CASE WHEN P > 0 AND N > 0 THEN CAST(cum_neg AS DOUBLE) / N END,
       CASE WHEN P > 0 AND N > 0 THEN CAST(cum_pos AS DOUBLE) / P END FROM c"""
    auc = f"""{steps}
SELECT CASE WHEN MAX(P) > 0 AND MAX(N) > 0
            THEN SUM(neg * (cum_pos - pos / 2.0)) / (CAST(MAX(P) AS DOUBLE) * MAX(N)) END AS auc FROM c"""
    pr = f"""{steps}
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0::DOUBLE AS recall, 1.0::DOUBLE AS precision
UNION ALL
SELECT threshold, CASE WHEN P > 0 THEN CAST(cum_pos AS DOUBLE) / P END,
       CAST(cum_pos AS DOUBLE) / (cum_pos + cum_neg) FROM c"""
    prauc = f"""{steps}
SELECT CASE WHEN MAX(P) > 0 THEN SUM(pos * (CAST(cum_pos AS DOUBLE) / (cum_pos + cum_neg)
         + CASE WHEN cum_pos + cum_neg - pos - neg > 0
                THEN CAST(cum_pos - pos AS DOUBLE) / (cum_pos + cum_neg - pos - neg) ELSE 1.0 END) / 2.0)
       / MAX(P) END AS pr_auc FROM c"""
    return {"roc_curve": roc, "roc_auc": auc, "pr_curve": pr, "pr_auc": prauc}
