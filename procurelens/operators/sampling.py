"""Reproducible splits, stratified folds, class weights and standardisation.

Splits and folds are fixed by a seed and the row values alone: rows are
ordered by ``md5(seed | values)`` and the first ``ceil(share * n)`` of each
class are the test rows.  Unlike ``randomSplit`` the result does not depend
on partitioning, and the sizes are exact.  A split needs no order of all rows:
``first_hashes`` counts hashes by their first digits until it knows the digits
that part the first k rows from the rest, and each row is compared with these.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.operators.ordering import seeded_hash, seeded_positions, with_positions

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5


#: Digits by which hashes are counted at a time.
DIGITS = 4


def _ceil_share(count: Column, share: float) -> Column:
    # ceil(share * n) in integer arithmetic: 0.2 * 35 is 7.000000000000001 in floating point.
    frac = Fraction(str(share))
    return F.floor((count * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator))


def _stratum(strata: Sequence[str]) -> Column:
    return F.to_json(F.struct(*strata)) if strata else F.lit("")


def first_hashes(
    df: DataFrame, digest: Column, wanted: Callable[[Column], Column], strata: Sequence[str] = ()
) -> tuple[Column, list[tuple[str, str, int]]]:
    """A condition for the ``wanted(n)`` rows with the smallest digests among the n rows of each stratum.

    Each pass counts the rows that are still undecided by the next digits of their hex
    digests.  With fewer rows than such digits one or two passes do.  ``strata`` are columns of few
    values, such as a label: one boundary for each reaches the driver.

    If a boundary falls between rows with equal digests, none of them meets the condition.
    They are listed as (stratum, digest, rows still to take).
    """
    hashed = df.select(_stratum(strata).alias("stratum"), digest.alias("h"))
    inside, left = F.lit(True), wanted(F.sum("n").over(Window.partitionBy("stratum")))
    chosen, tied, length = F.lit(False), [], 0
    while True:
        length += DIGITS
        counts = hashed.where(inside).groupBy("stratum", F.substring("h", 1, length).alias("digits")).agg(F.count("*").alias("n"))
        # at most 16 ** DIGITS rows in each stratum
        before = F.coalesce(F.sum("n").over(Window.partitionBy("stratum").orderBy("digits").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        placed = counts.select("stratum", "digits", "n", (left - before).cast("bigint").alias("more"), (before + F.col("n") >= left).alias("reached"))
        undecided = []
        for stratum, digits, n, more, _ in placed.where("reached and more > 0").collect():
            here, at = _stratum(strata) == stratum, F.substring(digest, 1, length)
            chosen = chosen | (here & (at <= digits if more == n else at < digits))
            if more < n:
                (undecided if length < 32 else tied).append((stratum, digits, more))
        if not undecided:
            return chosen, tied
        inside, left = F.lit(False), F.lit(None).cast("bigint")
        for stratum, digits, more in undecided:
            here = (F.col("stratum") == stratum) & F.col("h").startswith(digits)
            inside, left = inside | here, F.when(F.col("stratum") == stratum, F.lit(more)).otherwise(left)


def assign_split(
    df: DataFrame,
    key_columns: Sequence[Column],
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    strata: Sequence[str] = (),
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` = 'test' for exactly ``ceil(test_share * n)`` rows of each stratum, else 'train'.

    ``key_columns`` must identify a row's values (equal keys mean
    interchangeable rows); doubles should be left out because their text form
    differs between engines.  ``df`` is read once or twice to find the split, so it should
    be stored where it is costly to compute.
    """
    digest = seeded_hash(key_columns, seed)
    first, tied = first_hashes(df, digest, lambda n: _ceil_share(n, test_share), strata)
    split = df.withColumn(split_col, F.when(first, "test").otherwise("train"))
    if not tied:
        return split
    # The boundary runs through rows that are all alike: number these to take as many as are missing.
    place, more = F.concat(_stratum(strata), F.lit(" "), digest), F.lit(0)
    for stratum, digits, left in tied:
        more = F.when(place == f"{stratum} {digits}", left).otherwise(more)
    alike = df.withColumn("__more", more).where(F.col("__more") > 0).withColumn("__place", place)
    alike = alike.withColumn("__row", F.monotonically_increasing_id()).withColumn("__b", F.shiftright("__row", 33).cast("int"))
    numbered = with_positions(alike, [F.col("__row")], "__b", partition_by=["__place"], position_col="__pos")
    parted = numbered.withColumn(split_col, F.when(F.col("__pos") <= F.col("__more"), "test").otherwise("train"))
    return split.where(more == 0).unionByName(parted.select(*split.columns))


def assign_folds(
    df: DataFrame, key_columns: Sequence[Column], label: str, folds: int = FOLDS, seed: int = SEED, fold_col: str = "fold"
) -> DataFrame:
    """Fold 0..folds-1 by seeded order within each label class; fold sizes differ by at most one."""
    ranked = seeded_positions(df, key_columns, seed + 1, strata=[label], position_col="__pos")
    return ranked.withColumn(fold_col, ((F.col("__pos") - 1) % folds).cast("int")).drop("__pos")


def split_sql(key_sql: Sequence[str], seed: int = SEED, share: float = TEST_SHARE, strata: str | None = None) -> tuple[str, str]:
    """SQL (DuckDB) select-list items computing the same split: (hash/text columns, split expression).

    The caller selects ``__h`` and ``__t`` from the first string in a
    subquery, then the second string gives the split column.
    """
    text = "concat_ws('|', '" + str(seed) + "', " + ", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key_sql) + ")"
    frac = Fraction(str(share))
    part = f"PARTITION BY {strata}" if strata else ""
    split = (
        f"CASE WHEN ROW_NUMBER() OVER ({part} ORDER BY __h, __t) <= "
        f"(COUNT(*) OVER ({part}) * {frac.numerator} + {frac.denominator - 1}) // {frac.denominator} "
        "THEN 'test' ELSE 'train' END"
    )
    return f"md5({text}) AS __h, {text} AS __t", split


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """Per class: n_c and weight = n / (k * n_c), so every class has total weight n / k."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    # one row per class: the unpartitioned window spans only those rows
    everything = Window.partitionBy()
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("n_c").cast("long"),
        (F.sum("n_c").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n_c"))).alias("weight"),
    )


def standardizer(train: DataFrame, features: Sequence[str], suffix: str = "__z") -> tuple[SQLTransformer, dict]:
    """Fit z-scores on training rows (mean, population std; a zero std scales by 1).

    Returns a ``SQLTransformer`` that adds ``<feature><suffix>`` columns with the
    fitted constants written into its statement, so it can sit inside a saved
    ``PipelineModel``, and the constants themselves.
    """
    aggs = []
    for c in features:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__m"), F.stddev_pop(v).alias(f"{c}__s")]
    row = train.agg(*aggs).first()
    params = {}
    exprs = []
    for c in features:
        m = row[f"{c}__m"] or 0.0
        s = row[f"{c}__s"]
        s = 1.0 if not s else s
        params[c] = (m, s)
        exprs.append(f"(CAST(`{c}` AS DOUBLE) - CAST('{m!r}' AS DOUBLE)) / CAST('{s!r}' AS DOUBLE) AS `{c}{suffix}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"), params


def standardize_long(df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ("PONumber", "split")) -> DataFrame:
    """One row per (row, feature) with the z-score fitted on the 'train' rows."""
    transformer, _ = standardizer(df.where(F.col("split") == "train"), features, suffix="__z")
    scored = transformer.transform(df)
    stack = ", ".join(f"'{c}', `{c}__z`" for c in features)
    return scored.selectExpr(*[f"`{c}`" for c in id_cols], f"stack({len(features)}, {stack}) AS (feature, value)")
