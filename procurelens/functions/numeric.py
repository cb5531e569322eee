"""Arithmetic helpers with the null and rounding rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` of two-place money, rounded once to 2 places, half away from zero.

    Works in whole cents: a decimal quotient would be rounded to its own scale first.
    NULL when either input is NULL or ``whole`` is 0; never raises under ANSI.
    """
    cents = lambda amount: F.abs((amount * 100).cast("decimal(30,0)"))
    numerator, denominator = cents(part) * 20000 + cents(whole), F.nullif(cents(whole), F.lit(0)) * 2
    hundredths = (numerator - numerator % denominator) / denominator
    return F.signum(part) * F.signum(whole) * hundredths.cast("double") / 100


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as double; NULL when ``whole`` is 0 or either is NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def null_if_no_values(total: Column, non_null_count: Column) -> Column:
    """Keep a pre-aggregated sum only when at least one non-null value went into it."""
    return F.when(non_null_count > 0, total)


# SQL (DuckDB dialect) twins of the rounding rules above, used by the
# statements that state expected results.


def round_sql(expr: str, places: int) -> str:
    """Round a DOUBLE half away from zero on its shortest decimal text, as Spark's ``round`` does."""
    return f"CAST(ROUND(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {places}) AS DOUBLE)"


def percentage_sql(part: str, whole: str) -> str:
    """Exact ``part / whole * 100`` of two-place money, rounded to 2 places half away from zero."""
    p = f"CAST(ROUND(({part}) * 100) AS HUGEINT)"
    w = f"CAST(ROUND(({whole}) * 100) AS HUGEINT)"
    return (
        f"CASE WHEN ({whole}) <> 0 THEN CAST(SIGN({p}) * SIGN({w}) * "
        f"((ABS({p}) * 20000 + ABS({w})) // (2 * ABS({w}))) AS DOUBLE) / 100 END"
    )
