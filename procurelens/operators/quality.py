"""Profiling and cleaning: numeric profile, null report, de-duplication, filters.

Counts that a step reports are small aggregates run only when read, so a
caller that does not need them pays nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from procurelens.functions.dates import parse_ymd, parse_ymd_sql, unparsed
from procurelens.functions.numeric import round_sql
from procurelens.operators.quantiles import exact_quantiles
from procurelens.sources.schemas import PURCHASES

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- profiling

DESCRIBE_SCHEMA = StructType(
    [
        StructField("column", StringType(), False),
        StructField("count", LongType(), False),
        *[StructField(n, DoubleType(), True) for n in ("mean", "std", "min", "q25", "median", "q75", "max")],
    ]
)


def _r2(x: float | None) -> float | None:
    # Half away from zero on the shortest decimal text, matching Spark's round().
    if x is None:
        return None
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, quartiles, max, to 2 places.

    Count/mean/std/min/max come from one aggregate pass; the quartiles are
    exact (linear interpolation) from ``exact_quantiles``.  The result has one
    row per column, so building it on the driver is bounded.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs).first()
    quart = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        n = row[f"{c}__n"]
        q = quart[(c, None)]
        std = row[f"{c}__std"] if n >= 2 else None
        rows.append(
            (
                c,
                int(n),
                _r2(row[f"{c}__mean"]),
                _r2(std),
                _r2(row[f"{c}__min"]),
                _r2(q[0.25]),
                _r2(q[0.5]),
                _r2(q[0.75]),
                _r2(row[f"{c}__max"]),
            )
        )
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


INVOICE_NUMERIC_COLUMNS = ("VendorNumber", "PONumber", "Quantity", "Dollars", "Freight")


def _describe_sql(table: str, columns: Sequence[str]) -> str:
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"""SELECT '{c}' AS "column", CAST(COUNT({v}) AS BIGINT) AS "count",
       {round_sql(f'AVG({v})', 2)} AS mean,
       CASE WHEN COUNT({v}) >= 2 THEN {round_sql(f'STDDEV_SAMP({v})', 2)} END AS std,
       {round_sql(f'MIN({v})', 2)} AS min,
       {round_sql(f'QUANTILE_CONT({v}, 0.25)', 2)} AS q25,
       {round_sql(f'QUANTILE_CONT({v}, 0.5)', 2)} AS median,
       {round_sql(f'QUANTILE_CONT({v}, 0.75)', 2)} AS q75,
       {round_sql(f'MAX({v})', 2)} AS max
FROM {table}"""
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_INVOICES_SQL = _describe_sql("vendor_invoice", INVOICE_NUMERIC_COLUMNS)


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and null percentage (2 places) for every column, in one pass."""
    total = F.count(F.lit(1))
    wide = df.agg(total.alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    long = wide.selectExpr("__rows", f"stack({len(df.columns)}, {stack}) AS (`column`, null_count)")
    return long.select(
        "column",
        F.col("null_count").cast("long"),
        F.when(
            F.col("__rows") > 0, F.round((F.col("null_count") * 100).cast("double") / F.col("__rows"), 2)
        ).alias("null_percentage"),
    )


def _missing_sql(table: str, columns: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", CAST(COUNT(*) - COUNT("{c}") AS BIGINT) AS null_count,
       {round_sql(f'(COUNT(*) - COUNT("{c}")) * 100.0 / COUNT(*)', 2)} AS null_percentage FROM {table}"""
        for c in columns
    )


MISSING_PURCHASES_SQL = _missing_sql("purchases", [f.name for f in PURCHASES.fields])

# ------------------------------------------------------------- de-duplication


class StepCounts:
    """Row counts of a cleaning step, computed when first read.

    ``get`` returns ``rows_in``, ``rows_out`` and ``rows_removed``.  The
    counts are two small jobs, run only when a caller asks for them.
    """

    def __init__(self, before: DataFrame, after: DataFrame):
        self._before, self._after = before, after
        self._value: dict | None = None

    @property
    def get(self) -> dict:
        if self._value is None:
            rows_in, rows_out = self._before.count(), self._after.count()
            self._value = {"rows_in": rows_in, "rows_out": rows_out, "rows_removed": rows_in - rows_out}
        return self._value


def counted(df: DataFrame, step) -> tuple[DataFrame, StepCounts]:
    """Apply ``step`` (DataFrame -> DataFrame) and return the result with its row counts."""
    out = step(df)
    return out, StepCounts(df, out)


DROP_DUPLICATE_INVOICES_SQL = "SELECT DISTINCT * FROM vendor_invoice"

# ------------------------------------------------------------------ filters


def positive_freight(df: DataFrame) -> DataFrame:
    """Rows with Freight > 0 (NULL and zero freight go)."""
    return df.where(F.col("Freight") > 0)


POSITIVE_FREIGHT_SQL = "SELECT VendorNumber, Quantity, Dollars, Freight FROM vendor_invoice WHERE Freight > 0"


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with no NULL in any required column (empty or junk text is not NULL)."""
    return df.dropna(how="any", subset=list(required))


PURCHASE_REQUIRED_COLUMNS = ("PONumber", "Quantity", "Dollars", "Description")

DROP_INCOMPLETE_PURCHASES_SQL = """
SELECT * FROM purchases
WHERE PONumber IS NOT NULL AND Quantity IS NOT NULL AND Dollars IS NOT NULL AND Description IS NOT NULL
"""


class LazyRow:
    """A one-row aggregate read as a dict the first time ``get`` is used."""

    def __init__(self, aggregate: DataFrame):
        self._aggregate = aggregate
        self._value: dict | None = None

    @property
    def get(self) -> dict:
        if self._value is None:
            self._value = self._aggregate.first().asDict()
        return self._value


def date_failures(df: DataFrame, columns: Sequence[str]) -> LazyRow:
    """Per column, how many non-null texts failed to parse as a date (one aggregate)."""
    return LazyRow(df.agg(*[F.count_if(unparsed(c)).alias(c) for c in columns]))


def parse_dates(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> tuple[DataFrame, LazyRow]:
    """Parse date texts (strict ``YYYY-MM-DD``); also returns the failure counts per column."""
    out = df.select(*keep, *[parse_ymd(c).alias(c) for c in columns])
    return out, date_failures(df, columns)


PURCHASE_DATE_COLUMNS = ("PODate", "ReceivingDate", "InvoiceDate", "PayDate")

PARSE_PURCHASE_DATES_SQL = f"""
SELECT PONumber, InventoryId,
       {parse_ymd_sql('PODate')} AS PODate,
       {parse_ymd_sql('ReceivingDate')} AS ReceivingDate,
       {parse_ymd_sql('InvoiceDate')} AS InvoiceDate,
       {parse_ymd_sql('PayDate')} AS PayDate
FROM purchases
"""

# ------------------------------------------------------------ cleaning chains

FREIGHT_REQUIRED = ("Quantity", "Dollars", "Freight")


def clean_freight(invoices: DataFrame) -> DataFrame:
    """Freight cleaning: de-duplicate, keep Freight > 0, drop rows missing quantity, dollars or freight."""
    return drop_incomplete(positive_freight(invoices.dropDuplicates()), FREIGHT_REQUIRED)


CLEAN_FREIGHT_STEPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM vendor_invoice)
SELECT 'input' AS step, 1 AS step_order, CAST((SELECT COUNT(*) FROM vendor_invoice) AS BIGINT) AS rows_after
UNION ALL SELECT 'deduplicated', 2, CAST((SELECT COUNT(*) FROM d) AS BIGINT)
UNION ALL SELECT 'positive_freight', 3, CAST((SELECT COUNT(*) FROM d WHERE Freight > 0) AS BIGINT)
UNION ALL SELECT 'complete', 4, CAST((SELECT COUNT(*) FROM d WHERE Freight > 0 AND Quantity IS NOT NULL
                                      AND Dollars IS NOT NULL AND Freight IS NOT NULL) AS BIGINT)
"""


# -------------------------------------------------------------- quarantine

def quarantine_reason() -> F.Column:
    """The first failed check of a purchase line, or NULL when it passes all of them."""
    return (
        F.when(F.col("PONumber").isNull(), "null_po")
        .when(F.col("Quantity").isNull(), "null_quantity")
        .when(F.col("Dollars").isNull(), "null_dollars")
        .when(unparsed("PODate"), "bad_po_date")
        .when(unparsed("ReceivingDate"), "bad_receiving_date")
    )


def split_quarantine(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines with reason); together they are the input."""
    tagged = purchases.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    held = tagged.where(F.col("reason").isNotNull()).select(
        "PONumber", "InventoryId", "PODate", "ReceivingDate", "reason"
    )
    return clean, held


QUARANTINE_PURCHASE_LINES_SQL = f"""
SELECT PONumber, InventoryId, PODate, ReceivingDate,
       CASE WHEN PONumber IS NULL THEN 'null_po'
            WHEN Quantity IS NULL THEN 'null_quantity'
            WHEN Dollars IS NULL THEN 'null_dollars'
            WHEN PODate IS NOT NULL AND ({parse_ymd_sql('PODate')}) IS NULL THEN 'bad_po_date'
            WHEN ReceivingDate IS NOT NULL AND ({parse_ymd_sql('ReceivingDate')}) IS NULL THEN 'bad_receiving_date'
       END AS reason
FROM purchases
WHERE PONumber IS NULL OR Quantity IS NULL OR Dollars IS NULL
   OR (PODate IS NOT NULL AND ({parse_ymd_sql('PODate')}) IS NULL)
   OR (ReceivingDate IS NOT NULL AND ({parse_ymd_sql('ReceivingDate')}) IS NULL)
"""
