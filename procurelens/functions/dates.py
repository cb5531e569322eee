"""Strict date parsing and day arithmetic.

Landed dates are text.  Only a valid calendar date written exactly
``YYYY-MM-DD`` parses; blanks, ``N/A``, ``TBD``, ``0000-00-00``, impossible
days such as ``2024-02-30`` and other layouts become NULL and never fail the
job (``try_cast`` is used, so ANSI mode does not raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_ymd(col: Column | str) -> Column:
    """Date from ``YYYY-MM-DD`` text, NULL for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def unparsed(col: Column | str) -> Column:
    """True where a non-null text failed to parse as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_ymd(c).isNull()


def days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.datediff(later, earlier)


# DuckDB twin of parse_ymd, used by the SQL statements that state results.
PARSE_YMD_SQL = (
    "CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN TRY_CAST(TRY_STRPTIME(CAST({c} AS VARCHAR), '%Y-%m-%d') AS DATE) END"
)


def parse_ymd_sql(column: str) -> str:
    """SQL text (DuckDB dialect) that parses ``column`` the way ``parse_ymd`` does."""
    return PARSE_YMD_SQL.format(c=column)
