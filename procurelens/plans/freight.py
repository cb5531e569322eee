"""Freight-cost modelling: prepare, train, select, save, evaluate, score.

``prepare_freight`` builds one lazy plan from the raw invoices: de-duplicate,
keep positive freight, drop incomplete rows, add freight per unit and the
order-size class, and split 80/20 by a seeded hash.  ``write_prepared``
materialises it in the store so that training and evaluation read the same
rows without recomputing the de-duplication, quartiles and split (and so
that a lost executor recomputes from the written table, not from the raw
scan).
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from procurelens.operators import features as feat
from procurelens.operators import metrics, models, quality, stats
from procurelens.operators.quantiles import quantiles_of
from procurelens.operators.sampling import SEED, TEST_SHARE, assign_split, split_sql

log = logging.getLogger(__name__)

PREPARED_COLUMNS = (
    "VendorNumber",
    "PONumber",
    "Quantity",
    "Dollars",
    "Freight",
    "freight_per_unit",
    "order_size",
    "split",
)


def split_keys() -> list:
    """Columns that identify an invoice row's values, for the seeded split."""
    return [
        F.col("VendorNumber"),
        F.col("VendorName"),
        F.col("InvoiceDate"),
        F.col("PONumber"),
        F.col("PODate"),
        F.col("PayDate"),
        F.col("Quantity"),
        F.col("Dollars"),
        F.col("Freight"),
        F.col("Approval"),
        F.unix_micros(F.col("loaded_at")),
    ]


SPLIT_KEYS_SQL = (
    "VendorNumber",
    "VendorName",
    "InvoiceDate",
    "PONumber",
    "PODate",
    "PayDate",
    "Quantity",
    "Dollars",
    "Freight",
    "Approval",
    "epoch_us(loaded_at)",
)


def quantity_quartiles(cleaned: DataFrame) -> tuple[float, float]:
    """Exact Q25 and Q75 of Quantity (linear interpolation)."""
    q25, q75 = quantiles_of(cleaned, "Quantity", [0.25, 0.75])
    return q25, q75


def prepare_freight(invoices: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """The cleaned freight modelling table with per-unit freight, order size and split."""
    return prepare_from_distinct(invoices.dropDuplicates(), seed, test_share)


def split_freight(cleaned: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Cleaned invoice rows split for training and testing; all that the models need."""
    return assign_split(cleaned, split_keys(), test_share=test_share, seed=seed)


def prepare_from_distinct(distinct: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """``prepare_freight`` for invoice rows that are already de-duplicated."""
    cleaned = quality.drop_incomplete(quality.positive_freight(distinct), quality.FREIGHT_REQUIRED)
    q25, q75 = quantity_quartiles(cleaned)
    return feat.freight_per_unit(split_freight(cleaned, seed, test_share)).select(
        "VendorNumber",
        "PONumber",
        "Quantity",
        "Dollars",
        "Freight",
        "freight_per_unit",
        feat.order_size_class(F.col("Quantity"), q25, q75).alias("order_size"),
        "split",
    )


_HASH_COLS, _SPLIT_EXPR = split_sql(SPLIT_KEYS_SQL)

CLEAN_FREIGHT_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM vendor_invoice)
WHERE Freight > 0 AND Quantity IS NOT NULL AND Dollars IS NOT NULL AND Freight IS NOT NULL
"""

PREPARE_FREIGHT_SQL = f"""
WITH c AS ({CLEAN_FREIGHT_SQL}),
q AS (SELECT QUANTILE_CONT(Quantity, 0.25) AS q25, QUANTILE_CONT(Quantity, 0.75) AS q75 FROM c),
h AS (SELECT c.*, {_HASH_COLS} FROM c)
SELECT VendorNumber, PONumber, Quantity, Dollars, Freight,
       CASE WHEN Quantity <> 0 THEN CAST(Freight AS DOUBLE) / CAST(Quantity AS DOUBLE) END AS freight_per_unit,
       CASE WHEN Quantity <= q.q25 THEN 'low' WHEN Quantity <= q.q75 THEN 'medium' ELSE 'high' END AS order_size,
       {_SPLIT_EXPR} AS split
FROM h, q
"""


def write_prepared(spark: SparkSession, prepared: DataFrame, path: str) -> DataFrame:
    """Write the prepared table (overwriting) and return it read back."""
    prepared.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def distinct_with_copies(invoices: DataFrame) -> DataFrame:
    """Each distinct invoice row once with its number of copies (one shuffle)."""
    return invoices.groupBy(*invoices.columns).agg(F.count(F.lit(1)).alias("__copies"))


def freight_steps_report(distinct: DataFrame) -> dict:
    """Rows per cleaning step, duplicates, non-positive freight and nulls after de-duplication.

    ``distinct`` comes from ``distinct_with_copies``; everything is one aggregate over it.
    """
    columns = [c for c in distinct.columns if c != "__copies"]
    positive = F.col("Freight") > 0
    complete = positive & F.col("Quantity").isNotNull() & F.col("Dollars").isNotNull()
    row = distinct.agg(
        F.sum("__copies").alias("input"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(positive).alias("positive_freight"),
        F.count_if(complete).alias("complete"),
        *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in columns],
    ).first()
    steps = {k: row[k] or 0 for k in ("input", "deduplicated", "positive_freight", "complete")}
    return {
        "steps": steps,
        "duplicates": steps["input"] - steps["deduplicated"],
        "non_positive_or_null_freight": steps["deduplicated"] - steps["positive_freight"],
        "nulls_after_dedup": {c: row[f"null:{c}"] for c in columns if row[f"null:{c}"]},
    }


# ----------------------------------------------------------------- training

COMPARE_SCHEMA = StructType(
    [
        StructField("model", StringType(), False),
        StructField("R2", DoubleType(), True),
        StructField("MAE", DoubleType(), True),
        StructField("RMSE", DoubleType(), True),
    ]
)


def test_metrics(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    test = prepared.where(F.col("split") == "test")
    scored = models.predict(model, test, ["Freight"]).withColumn("actual", F.col("Freight").cast("double"))
    return metrics.regression_metrics(scored, "actual", "predicted")


def fit_all(prepared: DataFrame, names=models.FREIGHT_MODELS) -> dict[str, PipelineModel]:
    train = prepared.where(F.col("split") == "train")
    return {name: models.fit_freight(train, name) for name in names}


def compare_regressors(prepared: DataFrame, fitted: dict[str, PipelineModel]) -> DataFrame:
    """Test R2, MAE, RMSE per model, one row each, in candidate order."""
    frames = [test_metrics(m, prepared).select(F.lit(name).alias("model"), "R2", "MAE", "RMSE") for name, m in fitted.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


HIGHER_IS_BETTER = {"R2": True, "MAE": False, "RMSE": False}


def select_best(compared: DataFrame, criterion: str = "R2", order=models.FREIGHT_MODELS) -> DataFrame:
    """The best model on ``criterion`` (rounded score), ties to the earlier candidate."""
    position = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    score = F.col(criterion)
    key = score.desc_nulls_last() if HIGHER_IS_BETTER[criterion] else score.asc_nulls_last()
    return compared.orderBy(key, position.asc()).limit(1).select(
        "model", F.lit(criterion).alias("criterion"), score.alias("score")
    )


TRAIN_SCHEMA = StructType([*COMPARE_SCHEMA.fields, StructField("selected", BooleanType(), False)])


def train_freight(spark: SparkSession, prepared: DataFrame, model_path: str) -> tuple[DataFrame, str]:
    """Fit the three regressors, score them on test rows, publish the best by R2.

    Returns the comparison table (with ``selected``) and the chosen model name.
    """
    fitted = fit_all(prepared)
    compared = compare_regressors(prepared, fitted).collect()  # three rows
    best = select_best(spark.createDataFrame(compared, COMPARE_SCHEMA)).first()["model"]
    models.publish_model(spark, fitted[best], model_path)
    sample = spark.createDataFrame([(500, 12000.0)], "Quantity long, Dollars double")
    pred = models.predict(fitted[best], sample, ["Quantity", "Dollars"]).first()["predicted"]
    log.info("freight model %s published at %s; sample prediction for 500 units, $12000: %.4f", best, model_path, pred)
    rows = [(r["model"], r["R2"], r["MAE"], r["RMSE"], r["model"] == best) for r in compared]
    return spark.createDataFrame(rows, TRAIN_SCHEMA), best


def evaluate_freight(spark: SparkSession, prepared: DataFrame, model_path: str, output_dir: str | None = None) -> DataFrame:
    """Load the published model and report its test metrics; optionally write the diagnostic tables."""
    model = models.load_published(spark, model_path)
    test = prepared.where(F.col("split") == "test")
    scored = models.predict(model, test, ["PONumber", "Dollars", "Quantity", "Freight"]).withColumn(
        "actual", F.col("Freight").cast("double")
    )
    if output_dir:
        scored.select("PONumber", "Dollars", "actual", "predicted").orderBy("Dollars").write.mode("overwrite").parquet(
            f"{output_dir}/actual_vs_predicted"
        )
        residual = scored.withColumn("residual", F.col("actual") - F.col("predicted"))
        stats.histogram(residual, "residual", 45).write.mode("overwrite").parquet(f"{output_dir}/residuals")
        stats.correlation_matrix(prepared, ["Quantity", "Dollars", "Freight"]).write.mode("overwrite").parquet(
            f"{output_dir}/correlations"
        )
        bulk_discount(prepared).write.mode("overwrite").parquet(f"{output_dir}/bulk_discount")
    return metrics.regression_metrics(scored, "actual", "predicted")


def bulk_discount(prepared: DataFrame) -> DataFrame:
    q25, q75 = quantity_quartiles(prepared)
    return feat.bulk_discount_row(prepared, q25, q75)


def residual_histogram(prepared: DataFrame, linear: PipelineModel, bins: int = 45) -> DataFrame:
    test = prepared.where(F.col("split") == "test")
    scored = models.predict(linear, test, ["Freight"])
    return stats.histogram(scored.withColumn("residual", F.col("Freight").cast("double") - F.col("predicted")), "residual", bins)


# ----------------------------------------------------------- stated results

PREPARED_TEST_SQL = f"SELECT * FROM ({PREPARE_FREIGHT_SQL}) WHERE split = 'test'"

TRAIN_TEST_SPLIT_SQL = f"SELECT PONumber, Quantity, Dollars, Freight, split FROM ({PREPARE_FREIGHT_SQL})"

# Least squares on two regressors in closed form from centred moments; equal
# to the fitted coefficients up to floating-point rounding.
FREIGHT_LINEAR_SQL = f"""
WITH t AS (SELECT CAST(Quantity AS DOUBLE) AS q, CAST(Dollars AS DOUBLE) AS d, CAST(Freight AS DOUBLE) AS f
           FROM ({PREPARE_FREIGHT_SQL}) WHERE split = 'train'),
s AS (SELECT COVAR_POP(q, q) AS cqq, COVAR_POP(d, d) AS cdd, COVAR_POP(q, d) AS cqd,
             COVAR_POP(q, f) AS cqf, COVAR_POP(d, f) AS cdf, AVG(q) AS mq, AVG(d) AS md, AVG(f) AS mf FROM t),
b AS (SELECT (cqf * cdd - cdf * cqd) / (cqq * cdd - cqd * cqd) AS b1,
             (cdf * cqq - cqf * cqd) / (cqq * cdd - cqd * cqd) AS b2, mq, md, mf FROM s)
SELECT 'intercept' AS term, mf - b1 * mq - b2 * md AS coefficient FROM b
UNION ALL SELECT 'Quantity', b1 FROM b
UNION ALL SELECT 'Dollars', b2 FROM b
"""

REGRESSION_METRICS_STANDIN_SQL = metrics.regression_metrics_sql(
    f"SELECT CAST(Freight AS DOUBLE) AS actual, 0.01 * CAST(Dollars AS DOUBLE) AS predicted FROM ({PREPARED_TEST_SQL})"
)

ORDER_SIZE_SQL = f"""
WITH c AS ({CLEAN_FREIGHT_SQL}),
q AS (SELECT QUANTILE_CONT(Quantity, 0.25) AS q25, QUANTILE_CONT(Quantity, 0.75) AS q75 FROM c)
SELECT PONumber, Quantity,
       CASE WHEN Quantity <= q25 THEN 'low' WHEN Quantity <= q75 THEN 'medium' ELSE 'high' END AS order_size,
       q25, q75
FROM c, q
"""

BULK_DISCOUNT_SQL = f"""
WITH c AS ({CLEAN_FREIGHT_SQL}),
q AS (SELECT QUANTILE_CONT(Quantity, 0.25) AS q25, QUANTILE_CONT(Quantity, 0.75) AS q75 FROM c),
f AS (SELECT Quantity, CASE WHEN Quantity <> 0 THEN CAST(Freight AS DOUBLE) / Quantity END AS fpu FROM c),
m AS (SELECT q25, q75, AVG(fpu) FILTER (WHERE Quantity <= q25) AS low_qty_fpu,
             AVG(fpu) FILTER (WHERE Quantity >= q75) AS high_qty_fpu FROM f, q GROUP BY q25, q75)
SELECT q25, q75, low_qty_fpu, high_qty_fpu,
       CASE WHEN low_qty_fpu IS NULL OR low_qty_fpu = 0 THEN 0.0
            ELSE (low_qty_fpu - high_qty_fpu) / low_qty_fpu * 100 END AS discount_pct
FROM m
"""

FREIGHT_BY_ORDER_SIZE_SQL = f"""
WITH c AS ({CLEAN_FREIGHT_SQL}),
q AS (SELECT QUANTILE_CONT(Quantity, 0.25) AS q25, QUANTILE_CONT(Quantity, 0.75) AS q75 FROM c)
SELECT CASE WHEN Quantity <= q25 THEN 'low' WHEN Quantity <= q75 THEN 'medium' ELSE 'high' END AS order_size,
       CAST(COUNT(*) AS BIGINT) AS invoices, CAST(SUM(Freight) AS DECIMAL(28,2)) AS total_freight,
       AVG(CASE WHEN Quantity <> 0 THEN CAST(Freight AS DOUBLE) / Quantity END) AS mean_freight_per_unit
FROM c, q GROUP BY 1
"""

SCATTER_POINTS_SQL = f"""
SELECT PONumber, CAST(Quantity AS DOUBLE) AS Quantity, CAST(Dollars AS DOUBLE) AS Dollars,
       CAST(Freight AS DOUBLE) AS Freight
FROM ({CLEAN_FREIGHT_SQL})
"""


def freight_by_order_size(prepared: DataFrame) -> DataFrame:
    """Invoices, total freight and mean freight per unit per order-size class."""
    return prepared.groupBy("order_size").agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.sum("Freight").alias("total_freight"),
        F.avg("freight_per_unit").alias("mean_freight_per_unit"),
    )

