"""Exact quantiles of any number of groups, as a table.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory,
which does not hold for money or ids over a large history.  Here a sketch per group
first says between which two values each quantile lies.  Only the values between
them are counted and ordered, a few thousandths of a large group; all values below are
one count.  So a group that holds a third of all rows still spreads over all tasks, and
no value passes through the driver.

Quantiles interpolate linearly between order statistics, as pandas' ``quantile`` and
SQL's ``quantile_cont`` do.  NULL values are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups with fewer rows are ordered whole; larger ones are narrowed first.
ORDERED_ROWS = 2000


def grouped_quantiles(
    df: DataFrame, value: Column | str, probs: Sequence[float], group: Sequence[str] = (), ordered_rows: int = ORDERED_ROWS
) -> DataFrame:
    """One row per group with ``n`` non-null values: the group's columns, ``n`` and ``quantiles`` in the order of ``probs``.

    A NULL in a group column is a group of its own.  Without ``group`` the table is one group.
    """
    value = F.col(value) if isinstance(value, str) else value
    key = F.struct(*group) if group else F.lit(0)
    data = df.select(key.alias("g"), value.cast("double").alias("v")).where(F.col("v").isNotNull())
    # The sketch is off by n / ordered_rows ranks at most.  Twice that beyond it covers both order
    # statistics that a quantile lies between, in every group that is narrowed.
    margin = 3 / ordered_rows
    cuts = [max(p - margin, 0.0) for p in probs] + [min(p + margin, 1.0) for p in probs]
    sketch = data.groupBy("g").agg(F.count("*").alias("n"), F.percentile_approx("v", cuts, ordered_rows).alias("cuts"))
    whole = F.col("n") < ordered_rows
    wanted = []
    for i, p in enumerate(probs):
        place = (F.col("n") - 1) * F.lit(float(p))
        low = F.lit(float("-inf")) if p <= margin else F.when(whole, float("-inf")).otherwise(F.col("cuts")[i])
        high = F.lit(float("inf")) if p >= 1 - margin else F.when(whole, float("inf")).otherwise(F.col("cuts")[len(probs) + i])
        parts = {"i": F.lit(i), "low": low, "high": high, "rank": F.floor(place), "between": place - F.floor(place)}
        wanted.append(F.struct(*[column.alias(name) for name, column in parts.items()]))
    sketch = sketch.select("g", "n", F.array(*wanted).alias("wanted"))

    near = data.join(sketch, "g").select("g", "n", "v", F.explode("wanted").alias("w")).where("isnan(v) or v <= w.high")
    counted = near.groupBy("g", "n", "w", F.when(F.col("v") >= F.col("w.low"), F.col("v")).alias("v")).agg(F.count("*").alias("c"))
    inside = Window.partitionBy("g", "n", "w").orderBy(F.col("v").asc_nulls_first())
    ordered = counted.withColumn("upto", F.sum("c").over(inside.rowsBetween(Window.unboundedPreceding, 0)))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("c") <= rank) & (rank < F.col("upto")), F.col("v")))

    found = ordered.groupBy("g", "n", "w").agg(at(F.col("w.rank")).alias("below"), at(F.col("w.rank") + 1).alias("above"))
    exact = F.when(F.col("w.between") == 0, F.col("below")).otherwise(
        F.col("below") + F.col("w.between") * (F.col("above") - F.col("below"))
    )
    # one entry per quantile
    listed = found.groupBy("g", "n").agg(F.array_sort(F.collect_list(F.struct("w.i", exact.alias("q")))).alias("q"))
    return listed.select(*[F.col("g")[name].alias(name) for name in group], "n", F.col("q")["q"].alias("quantiles"))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], group: str | None = None, rows_per_bucket: int = ORDERED_ROWS
) -> dict[tuple[str, object], dict[float, float | None]]:
    """Quantiles of several columns in one pass, for use on the driver: ``{(column, group_value): {p: value}}``.

    For few groups only; ``grouped_quantiles`` takes any number.  A column with no
    non-null values maps each p to None.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    stacked = df.select(*([group] if group else []), F.explode(values).alias("stacked")).select(*([group] if group else []), "stacked.*")
    keys = ["column", *([group] if group else [])]
    result = {} if group else {(c, None): dict.fromkeys(probs) for c in columns}
    for row in grouped_quantiles(stacked, "value", probs, keys, rows_per_bucket).collect():
        result[(row["column"], row[group] if group else None)] = dict(zip(probs, row["quantiles"]))
    return result


def quantiles_of(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of one column over the whole table."""
    q = exact_quantiles(df, [column], probs)
    return [q[(column, None)][p] for p in probs]
