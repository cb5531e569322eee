"""Global positions and running totals without a single-partition window.

A window with no ``PARTITION BY`` moves the whole table into one task.  The
helpers here give the same result in parallel:

1. Every row gets a *bucket*: an integer that never decreases along the
   requested order (a hash prefix for seeded orders, or the range of the order that
   Spark's range partitioning puts it in).  There are as many ranges as shuffle
   partitions, so they stay small however large the table is.
2. A small per-bucket table of row counts and partial sums is built and its
   exclusive running totals computed.  Its size is bounded by the number of
   buckets, so it is safe to broadcast.
3. A window partitioned by bucket numbers rows and accumulates sums inside
   each bucket; adding the bucket offsets gives the global values.

Used for stratified folds, Pareto shares, ranks, ROC and PR curves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.storage import ensure_checkpoint_dir

HASH_BUCKET_DIGITS = 4  # 16**4 = 65536 buckets for seeded orders


def seeded_hash(columns: Sequence[Column], seed: int) -> Column:
    """Hex digest that orders rows pseudo-randomly, fixed by ``seed`` and row values.

    The canonical text joins the seed and each value (cast to string, NULL as
    empty) with ``|`` and takes its MD5, so the order is the same in every
    run and every partitioning, and can be recomputed by any SQL engine.
    """
    return F.md5(canonical_text(columns, seed))


def canonical_text(columns: Sequence[Column], seed: int) -> Column:
    return F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])


def hash_bucket(hash_col: Column, digits: int = HASH_BUCKET_DIGITS) -> Column:
    """Integer prefix of a hex digest; non-decreasing in the digest's text order."""
    return F.conv(F.substring(hash_col, 1, digits), 16, 10).cast("int")


def in_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None = None, bucket: str = "__b") -> DataFrame:
    """``df`` with the number of the range of ``order`` that each row lies in, for ``with_positions``.

    Rows equal in ``order`` share a range, so it should tell most rows apart.  The result is
    stored beside the checkpoints, since ranges are drawn anew each time a plan runs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parted = df.repartitionByRange(*([ranges] if ranges else []), *order)
    return parted.withColumn(bucket, F.spark_partition_id()).checkpoint()


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(F.broadcast(renamed), on=cond, how="inner")
    return joined.drop(*[f"__r_{k}" for k in keys])


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    bucket: str,
    partition_by: Sequence[str] = (),
    running: Sequence[str] = (),
    rank_order: Sequence[Column] | None = None,
    position_col: str = "position",
    rank_col: str = "rank",
    running_prefix: str = "cum_",
) -> DataFrame:
    """Add 1-based ``position`` along ``order`` within each ``partition_by`` group.

    ``bucket`` names an integer column that never decreases along ``order``.
    ``running`` names numeric columns whose inclusive running sums are added
    as ``cum_<name>``.  When ``rank_order`` is given, ``rank`` is the rank with
    gaps on those keys; tied keys must share a bucket.
    """
    parts = list(partition_by)
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.sum(c).alias(f"__s_{c}") for c in running]
    stats = df.groupBy(*parts, bucket).agg(*aggs)
    before = Window.partitionBy(*parts).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *parts,
        bucket,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_before"),
        *[F.sum(f"__s_{c}").over(before).alias(f"__s_before_{c}") for c in running],
    )
    placed = _null_safe_join(df, offsets, [*parts, bucket])
    inside = Window.partitionBy(*parts, bucket).orderBy(*order)
    inside_running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [(F.col("__n_before") + F.row_number().over(inside)).alias(position_col)]
    if rank_order is not None:
        rank_window = Window.partitionBy(*parts, bucket).orderBy(*rank_order)
        cols.append((F.col("__n_before") + F.rank().over(rank_window)).alias(rank_col))
    for c in running:
        local = F.sum(c).over(inside_running)
        cols.append(
            F.when(F.col(f"__s_before_{c}").isNull(), local)
            .otherwise(F.col(f"__s_before_{c}") + F.coalesce(local, F.lit(0)))
            .alias(f"{running_prefix}{c}")
        )
    return placed.select(*df.columns, *cols)


def seeded_positions(
    df: DataFrame, key_columns: Sequence[Column], seed: int, strata: Sequence[str] = (), position_col: str = "position"
) -> DataFrame:
    """1-based position of each row within its stratum in seeded-hash order."""
    with_hash = df.withColumn("__h", seeded_hash(key_columns, seed)).withColumn(
        "__t", canonical_text(key_columns, seed)
    )
    with_hash = with_hash.withColumn("__b", hash_bucket(F.col("__h")))
    ranked = with_positions(
        with_hash, [F.col("__h"), F.col("__t")], "__b", partition_by=strata, position_col=position_col
    )
    return ranked.drop("__h", "__t", "__b")
