"""Freight-cost regressors and invoice-risk classifiers on MLlib.

Models are ``PipelineModel``s: casting, (for logistic regression) the fitted
standardisation and the feature vector are stages of the saved model, so a
reloaded model scores raw feature columns bound by name.

Training runs on Spark executors (MLlib's distributed least squares, tree
induction over binned features, L-BFGS); the driver only holds the fitted
parameters.  The tuning grid fits one tree per (setting, fold) from a
thread pool, the way ``CrossValidator(parallelism=...)`` does, so that the
per-fold scores can be reported too; the depths of the grid share one fit.
Trees without a depth limit are fitted to ``TOP_DEPTH`` only; ``deep_trees``
grows the rest in tasks.
"""

from __future__ import annotations

import itertools
import time
import uuid
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from procurelens.operators import deep_trees
from procurelens.operators.features import RISK_FEATURES
from procurelens.operators.sampling import SEED, standardizer
from procurelens.storage import create_marker, ensure_checkpoint_dir, names_in, path_exists

FREIGHT_FEATURES = ("Quantity", "Dollars")
FREIGHT_MODELS = ("linear", "tree", "forest")
RISK_MODELS = ("logistic", "tree", "forest")
MAX_BINS = 64
UNLIMITED_DEPTH = 30  # MLlib's deepest tree stands in for "no depth limit"
TOP_DEPTH = 10  # levels of a tuned tree without a depth limit that MLlib grows
TUNE_DEPTHS = (3, 5, 7, 10, None)
TUNE_MIN_LEAF = (1, 2, 4)
TUNE_MIN_SPLIT = (2, 5, 10)


class ModelNotFoundError(FileNotFoundError):
    """Raised when a saved model is asked for at a path where none was saved."""


def _vector_stages(columns: Sequence[str], output: str = "features") -> list:
    cast = SQLTransformer(
        statement="SELECT *, " + ", ".join(f"CAST(`{c}` AS DOUBLE) AS `{c}__x`" for c in columns) + " FROM __THIS__"
    )
    return [cast, VectorAssembler(inputCols=[f"{c}__x" for c in columns], outputCol=output)]


# ------------------------------------------------------------------ freight


def freight_estimator(name: str, features: Sequence[str] = FREIGHT_FEATURES, seed: int = SEED) -> Pipeline:
    """Unfitted pipeline for 'linear', 'tree' or 'forest' predicting ``label``."""
    if name == "linear":
        est = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False)
    elif name == "tree":
        est = DecisionTreeRegressor(maxDepth=5, seed=seed, maxBins=MAX_BINS)
    elif name == "forest":
        est = RandomForestRegressor(
            numTrees=100, maxDepth=6, featureSubsetStrategy="all", seed=seed, maxBins=MAX_BINS, subsamplingRate=1.0
        )
    else:
        raise ValueError(f"unknown freight model {name!r}")
    return Pipeline(stages=[*_vector_stages(features), est])


def with_freight_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("Freight").cast("double"))


def fit_freight(train: DataFrame, name: str, features: Sequence[str] = FREIGHT_FEATURES) -> PipelineModel:
    return freight_estimator(name, features).fit(with_freight_label(train))


def linear_terms(model: PipelineModel, features: Sequence[str] = FREIGHT_FEATURES) -> list[tuple[str, float]]:
    """(term, coefficient) of a fitted least-squares pipeline, intercept first."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str], output: str = "predicted") -> DataFrame:
    """Score ``df`` and keep ``keep`` columns plus the prediction."""
    return model.transform(df).select(*keep, F.col("prediction").alias(output))


# --------------------------------------------------------------------- risk


def risk_estimator(
    name: str,
    train: DataFrame,
    features: Sequence[str] = RISK_FEATURES,
    seed: int = SEED,
    max_depth: int | None = 5,
    min_leaf: int = 1,
    forest_features: int = 2,
    cache_node_ids: bool | None = None,
) -> Pipeline:
    """Unfitted weighted pipeline ('logistic', 'tree' or 'forest') on ``features``.

    ``train`` must carry a ``weight`` column; logistic regression standardises
    with training statistics and uses an L2 penalty equivalent to C = 1 on
    the weighted loss (MLlib averages the loss, so regParam = 1 / sum(weights)).
    """
    if name == "logistic":
        scaler, _ = standardizer(train, features, suffix="__z")
        total_weight = train.agg(F.sum("weight")).first()[0]
        assembler = VectorAssembler(inputCols=[f"{c}__z" for c in features], outputCol="features")
        est = LogisticRegression(
            maxIter=1000,
            regParam=1.0 / total_weight,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            weightCol="weight",
            tol=1e-10,
        )
        return Pipeline(stages=[scaler, assembler, est])
    if name == "tree":
        depth = UNLIMITED_DEPTH if max_depth is None else max_depth
        # Deep trees keep each row's node id between levels instead of re-walking
        # the tree, checkpointing that cache every 10 levels to the session's
        # checkpoint folder so its lineage stays short.
        est = DecisionTreeClassifier(
            maxDepth=depth,
            minInstancesPerNode=min_leaf,
            seed=seed,
            weightCol="weight",
            impurity="gini",
            maxBins=MAX_BINS,
            cacheNodeIds=depth >= 10 if cache_node_ids is None else cache_node_ids,
            checkpointInterval=10,
        )
    elif name == "forest":
        est = RandomForestClassifier(
            numTrees=100,
            maxDepth=6,
            featureSubsetStrategy=str(forest_features),
            seed=seed,
            weightCol="weight",
            impurity="gini",
            maxBins=MAX_BINS,
        )
    else:
        raise ValueError(f"unknown risk model {name!r}")
    return Pipeline(stages=[*_vector_stages(features), est])


def with_risk_label(df: DataFrame, label: str = "flag_invoice") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def _balanced(counts: dict[int, int]) -> dict[int, float]:
    """The weight n / (classes x class count) of a row of each class."""
    return {c: sum(counts.values()) / (len(counts) * n) for c, n in counts.items()}


def _weight(weights: dict[int, float], label: str) -> F.Column:
    column = F.lit(None).cast("double")
    for c, weight in weights.items():
        column = F.when(F.col(label) == c, F.lit(weight)).otherwise(column)
    return column


def class_weights(train: DataFrame, label: str = "flag_invoice") -> dict[int, float]:
    """Balanced weight of a row of each class, computed on these rows."""
    return _balanced({r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()})


def class_weighted(train: DataFrame, label: str = "flag_invoice") -> DataFrame:
    """Training rows with weight n / (classes x class count), computed on these rows."""
    # one count per class reaches the driver; the weight is a literal per class
    return train.withColumn("weight", _weight(class_weights(train, label), label))


def fit_risk(
    train: DataFrame, name: str, features: Sequence[str] = RISK_FEATURES, balanced: bool = True, **params
) -> PipelineModel:
    """Fit one classifier; ``balanced`` gives both classes the same total weight, else all rows count alike."""
    weighted = with_risk_label(class_weighted(train) if balanced else train.withColumn("weight", F.lit(1.0)))
    return risk_estimator(name, weighted, features, **params).fit(weighted)


def risk_scores(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` plus risk_proba (class-1 probability) and prediction (risk_proba > 0.5)."""
    scored = model.transform(df)
    proba = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        *keep, proba.alias("risk_proba"), F.when(proba > 0.5, 1).otherwise(0).cast("int").alias("prediction")
    )


# ------------------------------------------------------------------ tuning

GRID_SCHEMA = "max_depth int, min_split int, min_leaf int, fold int, precision double, recall double, f1 double"

#: Partitions of the tuning rows.  Split points are sampled per partition, so a fixed
#: number gives the same scores on every cluster.
TREE_PARTITIONS = 8


def _fold_weights(data: DataFrame, folds: int, label: str, balanced: bool) -> dict[int, dict[int, float]]:
    # Class weights of each fold's training part (all other folds), from one aggregate
    # of the (fold, class) counts; all 1 unless balanced.
    if not balanced:
        return {k: {0: 1.0, 1: 1.0} for k in range(folds)}
    counts = {(r["fold"], r[label]): r["n"] for r in data.groupBy("fold", label).agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = {}
    for k in range(folds):
        per_class = Counter()
        for (fold, c), n in sorted(counts.items()):
            if fold != k:
                per_class[c] += n
        weights[k] = _balanced(per_class)
    return weights


def saved_tree(spark: SparkSession, model: PipelineModel) -> tuple[str, DataFrame]:
    """Save a pipeline that ends in a tree beside the checkpoints; its folder and the tree's nodes as a table.

    Nodes are numbered from the root, left branches first, and know the rows that reached
    them in training (``rawCount``, unweighted).
    """
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/tree-{uuid.uuid4()}"
    model.save(folder)
    last = len(model.stages) - 1
    return folder, spark.read.parquet(f"{folder}/stages/{last}_{model.stages[-1].uid}/data")


def is_cut(node, level: int, max_depth: int | None, min_split: int) -> bool:
    """Whether a tree grown with these settings would end at a node of a larger tree."""
    return node["leftChild"] < 0 or level == max_depth or node["rawCount"] < min_split


def leaf_predictions(nodes: Sequence, settings: Sequence[tuple[int | None, int]]) -> list[list[float]]:
    """For each leaf, left to right, what the tree cut to each (max_depth, min_split) predicts there.

    How a node is split depends on its rows alone, not on these settings, and a node
    predicts the majority of its training rows.  So a tree cut where the settings would
    have stopped it is the tree that they grow.
    """
    found, ahead = [], [(0, 0, [None] * len(settings))]
    while ahead:
        number, level, above = ahead.pop()
        node = nodes[number]
        here = [
            node["prediction"] if known is None and is_cut(node, level, *setting) else known
            for known, setting in zip(above, settings)
        ]
        if node["leftChild"] < 0:
            found.append(here)
        else:
            ahead += [(node["rightChild"], level + 1, here), (node["leftChild"], level + 1, here)]
    return found


def with_min_split(spark: SparkSession, model: PipelineModel, min_split: int) -> PipelineModel:
    """The tree that a minimum of ``min_split`` training rows for a split would have grown.

    MLlib has no such setting.  The fitted tree's saved nodes are cut where they have too
    few rows, numbered anew and loaded again.
    """
    folder, table = saved_tree(spark, model)
    nodes, kept, ahead = table.orderBy("id").collect(), [], [(0, None, None)]
    leaf = next(node for node in nodes if node["leftChild"] < 0).asDict()
    no_split = {name: leaf[name] for name in ("gain", "leftChild", "rightChild", "split")}
    while ahead:
        number, parent, side = ahead.pop()
        node = nodes[number].asDict() | {"id": len(kept)}
        if parent is not None:
            kept[parent][side] = len(kept)
        if is_cut(nodes[number], 0, None, min_split):
            node |= no_split
        else:
            ahead += [(node["rightChild"], len(kept), "rightChild"), (node["leftChild"], len(kept), "leftChild")]
        kept.append(node)
    if len(kept) == len(nodes):
        return model
    rows = [tuple(node[name] for name in table.columns) for node in kept]
    tree = f"{folder}/stages/{len(model.stages) - 1}_{model.stages[-1].uid}/data"
    spark.createDataFrame(rows, table.schema).coalesce(1).write.mode("overwrite").parquet(tree)
    return PipelineModel.load(folder)


def open_leaves(nodes: Sequence, min_split: int = 2) -> dict[int, int]:
    """Training rows of the leaves, numbered left to right, that a deeper tree may split.

    These are all that hold both classes: MLlib also takes back splits whose sides predict alike.
    """
    leaves, ahead = [], [0]
    while ahead:
        node = nodes[ahead.pop()]
        if node["leftChild"] < 0:
            leaves.append(node)
        else:
            ahead += [node["rightChild"], node["leftChild"]]
    return {i: leaf["rawCount"] for i, leaf in enumerate(leaves) if leaf["impurity"] > 0 and leaf["rawCount"] >= min_split}


def fit_top(rows: DataFrame, features: Sequence[str], depth: int, min_leaf: int, unlimited: bool) -> tuple[PipelineModel, list]:
    """The first levels of a tree and its nodes.

    A tree that is to be ``unlimited`` gets more than ``depth`` levels if a leaf would else keep too
    many rows for one task.
    """
    while True:
        model = risk_estimator("tree", rows, features, max_depth=depth, min_leaf=min_leaf).fit(rows)
        table = saved_tree(rows.sparkSession, model)[1].orderBy("id")
        nodes = table.select("leftChild", "rightChild", "prediction", "impurity", "rawCount").collect()
        if not unlimited or depth >= UNLIMITED_DEPTH or max(open_leaves(nodes).values(), default=0) <= deep_trees.LARGEST_LEAF:
            return model, nodes
        depth = min(depth + 5, UNLIMITED_DEPTH)


def rows_below(model: PipelineModel, df: DataFrame, leaves: dict[int, int], features: Sequence[str], label: str, *keep: F.Column) -> DataFrame:
    """The rows that reach the given leaves of a tree, as ``deep_trees`` takes them."""
    model.stages[-1].setLeafCol("leaf")
    reached = model.transform(df).where(F.col("leaf").isin(list(leaves)))
    values = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]
    return reached.select(F.col("leaf").cast("long").alias("leaf"), F.col(label).cast("int").alias("label"), *keep, *values)


def fit_unlimited(
    train: DataFrame, features: Sequence[str] = RISK_FEATURES, balanced: bool = True, min_leaf: int = 1, min_split: int = 2
) -> PipelineModel:
    """A tree without a depth limit, fitted on all rows; the driver holds its first levels only."""
    spark, label = train.sparkSession, "flag_invoice"
    weights = class_weights(train) if balanced else {0: 1.0, 1: 1.0}
    rows = with_risk_label(train.withColumn("weight", _weight(weights, label)))
    top, _ = fit_top(rows, features, TOP_DEPTH, min_leaf, True)
    top = with_min_split(spark, top, min_split)
    nodes = saved_tree(spark, top)[1].orderBy("id").collect()
    leaves = open_leaves(nodes, min_split)
    if not leaves:
        return top
    pair = [weights.get(c, 1.0) for c in (0, 1)]
    below = deep_trees.lower_nodes(rows_below(top, train, leaves, features, label), leaves, len(features), pair, min_leaf, min_split)
    below = below.checkpoint()

    depths = {r["leaf"]: r["level"] for r in below.groupBy("leaf").agg(F.max("level").alias("level")).collect()}
    zeros, ones = (F.col("n") - F.col("ones")) * pair[0], F.col("ones") * pair[1]
    decrease = F.sum(F.col("gain") * (zeros + ones)).alias("decrease")
    gains = [0.0] * len(features)
    for row in below.where("left >= 0").groupBy("feature").agg(decrease).collect():
        gains[row["feature"]] += row["decrease"]
    closed, levels, leaf, ahead = [], 0, 0, [(0, 0)]
    while ahead:
        number, level = ahead.pop()
        node = nodes[number]
        if node["leftChild"] >= 0:
            gains[node["split"]["featureIndex"]] += node["gain"] * sum(node["impurityStats"])
            ahead += [(node["rightChild"], level + 1), (node["leftChild"], level + 1)]
            continue
        levels = max(levels, level + depths.get(leaf, 0))
        if leaf not in leaves:
            closed.append((leaf, 0, -1, 0.0, -1, -1, node["rawCount"], node["impurityStats"][1] / sum(node["impurityStats"])))
        leaf += 1
    lower = below.select("leaf", "id", "feature", "threshold", "left", "right", "n", (ones / (zeros + ones)).alias("share"))
    tree = deep_trees.DeepTreeModel(top.stages[-1], lower.unionByName(spark.createDataFrame(closed, lower.schema)))
    return PipelineModel([*top.stages[:-1], tree._set(levels=levels, gains=gains)])


def tree_grid_scores(
    train_with_folds: DataFrame,
    depths: Sequence[int | None] = TUNE_DEPTHS,
    min_leaves: Sequence[int] = TUNE_MIN_LEAF,
    min_splits: Sequence[int] = TUNE_MIN_SPLIT,
    folds: int = 5,
    label: str = "flag_invoice",
    features: Sequence[str] = RISK_FEATURES,
    parallelism: int = 8,
    partitions: int = TREE_PARTITIONS,
    balanced: bool = True,
) -> DataFrame:
    """Class-1 precision, recall and F1 on each held-out fold for every grid setting.

    Each (minimum leaf, fold) pair fits one tree of the largest depth on the
    other folds, with class weights balanced on those rows, as a
    class-weighted estimator inside a cross-validation would.  Shallower trees and
    larger minimum splits are that tree cut short (see ``leaf_predictions``), so
    the held-out rows are counted once per leaf and class, and every setting's scores
    follow from these counts.  Without a depth limit, the rows below the fitted levels are
    counted where the tree is grown further, and its nodes stay there.  Fits run concurrently
    from a thread pool over one persisted input.
    """
    spark: SparkSession = train_with_folds.sparkSession
    data = train_with_folds.repartition(partitions).persist()
    fold_weights = _fold_weights(data, folds, label, balanced)
    unlimited = None in depths
    deepest = max([d for d in depths if d is not None] + [TOP_DEPTH] * unlimited)
    settings = list(itertools.product(depths, min_splits))

    def run(task):
        leaf, fold = task
        held_out, weights = F.col("fold") == fold, fold_weights[fold]
        part = with_risk_label(data.where(~held_out).withColumn("weight", _weight(weights, label)), label)
        model, nodes = fit_top(part, features, deepest, leaf, unlimited)
        below = open_leaves(nodes) if unlimited else {}
        predicted = leaf_predictions(nodes, settings)
        model.stages[-1].setLeafCol("leaf")
        reached = model.transform(data.where(held_out)).groupBy("leaf", label).agg(F.count("*").alias("n")).collect()
        deeper = []
        if below:
            rows = rows_below(model, data, below, features, label, held_out.alias("held_out"))
            pair = [weights.get(c, 1.0) for c in (0, 1)]
            deeper = deep_trees.held_out_counts(rows, below, len(features), pair, leaf, min_splits).collect()
        out = []
        for i, (depth, split) in enumerate(settings):
            # A leaf with fewer rows than a split needs is final.
            grown = {number for number, n in below.items() if depth is None and n >= split}
            tally = Counter()
            for row in reached:
                if row["leaf"] not in grown:
                    tally[row[label], predicted[int(row["leaf"])][i]] += row["n"]
            for row in deeper:
                if row["leaf"] in grown and row["min_split"] == split:
                    tally[row["label"], row["prediction"]] += row["n"]
            tp, fp, fn = tally[1, 1], tally[0, 1], tally[1, 0]
            precision = tp / (tp + fp) if tp + fp else 0.0
            recall = tp / (tp + fn) if tp + fn else 0.0
            f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
            out.append((depth, split, leaf, fold, precision, recall, f1))
        return out

    tasks = list(itertools.product(min_leaves, range(folds)))
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            rows = [r for rs in pool.map(run, tasks) for r in rs]
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, GRID_SCHEMA)


def choose_setting(grid: DataFrame) -> DataFrame:
    """Mean F1 per setting and the one chosen: best mean, ties to the smaller depth, then leaf, then split."""
    setting = ["max_depth", "min_split", "min_leaf"]
    means = grid.groupBy(*setting).agg(F.avg("f1").alias("mean_f1"))
    # the grid has one row per setting: a bounded, unpartitioned window
    order = [F.col("mean_f1").desc(), F.col("max_depth").asc_nulls_last(), "min_leaf", "min_split"]
    return means.withColumn("chosen", F.row_number().over(Window.orderBy(*order)) == 1)


def feature_importances(model: PipelineModel, features: Sequence[str] = RISK_FEATURES) -> list[tuple[str, float]]:
    """(feature, importance) of the pipeline's final tree model, largest first."""
    values = model.stages[-1].featureImportances.toArray()
    pairs = [(f, float(v)) for f, v in zip(features, values)]
    return sorted(pairs, key=lambda fv: (-fv[1], fv[0]))


IMPORTANCE_SCHEMA = StructType([StructField("feature", StringType(), False), StructField("importance", DoubleType(), False)])

# ------------------------------------------------------------ persistence


def save_model(model: PipelineModel, path: str) -> str:
    """Save (overwriting) a fitted pipeline to ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline; a path with no saved model is an error."""
    if not path_exists(spark, f"{path.rstrip('/')}/metadata"):
        raise ModelNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(path)


def publish_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save a new version of the model kept at ``path`` and make it the one that scoring uses.

    A version is complete before its name appears under ``published``, and creating that
    name is a single step, so readers find either the version before or the new one.
    Earlier versions stay for runs that still use them.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4()}"
    save_model(model, f"{path}/versions/{version}")
    create_marker(spark, f"{path}/published/{version}")
    return version


def load_published(spark: SparkSession, path: str) -> PipelineModel:
    """The latest published version of the model kept at ``path``; having none is an error."""
    versions = names_in(spark, f"{path}/published")
    if not versions:
        raise ModelNotFoundError(f"no model has been published at {path}")
    return load_model(spark, f"{path}/versions/{max(versions)}")
