"""Bounded-error summaries for histories too large for exact ones.

``percentile_approx`` (Greenwald-Khanna summaries merged across partitions)
returns values present in the column whose rank is within ``n / accuracy`` of
the target; ``approx_count_distinct`` is HyperLogLog++.  Both aggregate
partially on every partition, so a hot vendor never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.features import order_size_class

QUARTILES = (0.25, 0.5, 0.75)
ACCURACY = 10_000  # rank error at most n / 10000, well inside 1% of n
DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES, accuracy: int = ACCURACY) -> DataFrame:
    """One row per (column, p) with an approximate quantile; all columns in one pass."""
    wide = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in columns]
    )
    rows = [
        F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("p"), F.col(c).getItem(i).alias("value"))
        for c in columns
        for i, p in enumerate(probs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_distinct_per_group(df: DataFrame, group: str, column: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of the distinct non-null values of ``column``."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).cast("long").alias(out))


def approx_order_size(df: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Order-size classes against approximate quartiles of Quantity (one shared pair of cut points)."""
    cuts = df.agg(F.percentile_approx(F.col("Quantity").cast("double"), [0.25, 0.75], accuracy).alias("q")).first()["q"]
    q25, q75 = (cuts[0], cuts[1]) if cuts else (None, None)
    return df.select("PONumber", "Quantity", order_size_class(F.col("Quantity"), q25, q75).alias("order_size"))
