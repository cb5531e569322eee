"""Rows that are equal in every column, counted once without moving whole rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST = ("__digest", "__digest2")


def digested(table: DataFrame, **columns: Column) -> DataFrame:
    """The given columns of every row beside a 128-bit digest of the whole row.

    Rows equal in every column have the same digest, and with 128 bits different rows are not
    expected to share one.  Nulls are told to the hash, which would skip them and take
    (null, 'a') for ('a', null).
    """
    row = [part for c in table.columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    digest = [F.xxhash64(*row).alias(DIGEST[0]), F.xxhash64(F.lit(1), *row).alias(DIGEST[1])]
    return table.select(*[c.alias(name) for name, c in columns.items()], *digest)


def distinct_rows(parts: Sequence[DataFrame], key: str | None = None) -> DataFrame:
    """The stacked rows of ``digested`` tables, rows that were equal in every column once.

    Each part needs a column that the others lack, or rows of different tables could be taken
    for copies.  With a ``key`` all rows of one key lie in one partition afterwards, so grouping by
    it moves nothing again; it should have no nulls and few rows for each value.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Dealt out before they are compared: almost all rows differ, so comparing them where they are
    # read would fill memory and remove next to nothing.
    return stacked.repartition(F.col(key or DIGEST[0])).dropDuplicates().drop(*DIGEST)
