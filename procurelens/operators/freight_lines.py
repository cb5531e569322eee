"""What each vendor usually charges for freight, and what departs from it.

A vendor's usual charge is the least-squares line of freight on order value.  Its
intercept is what an order costs whatever its value, which is what fewer, larger orders
would save; invoices far above the line are worth a claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.dates import parse_ymd, parse_ymd_sql
from procurelens.operators.invoices import LATEST_VERSIONS_SQL
from procurelens.operators.quantiles import grouped_quantiles

#: Excess freight up to this much above the limit is rounding.
LEAST_EXCESS = 0.01
#: Intercepts below this are rounding too.
LEAST_CHARGE = 0.000001


def charged(current: DataFrame) -> DataFrame:
    """Current invoices with a positive freight charge and a known value."""
    return current.where((F.col("Freight") > 0) & F.col("Dollars").isNotNull())


def vendor_lines(invoices: DataFrame) -> DataFrame:
    """Per vendor, ``intercept`` and ``slope`` of freight on dollars; none for vendors with a single order value."""
    freight, dollars = F.col("Freight").cast("double"), F.col("Dollars").cast("double")
    lines = invoices.groupBy("VendorNumber").agg(
        F.regr_slope(freight, dollars).alias("slope"),
        F.avg(freight).alias("mean_freight"),
        F.avg(dollars).alias("mean_dollars"),
        (F.min("Dollars") < F.max("Dollars")).alias("sloped"),
    )
    intercept = F.col("mean_freight") - F.col("slope") * F.col("mean_dollars")
    return lines.where("sloped").select("VendorNumber", "slope", intercept.alias("intercept"))


def freight_outliers(current: DataFrame) -> DataFrame:
    """Invoices whose freight is far above the vendor's line, with the excess.

    ``current`` holds each invoice once.  Far above is beyond the upper quartile of the
    vendor's excesses by 1.5 times their interquartile range.
    """
    invoices = charged(current)
    expected = F.col("intercept") + F.col("slope") * F.col("Dollars").cast("double")
    excess = (
        invoices.join(vendor_lines(invoices), "VendorNumber")
        .withColumn("expected_freight", expected)
        .withColumn("excess_freight", F.col("Freight").cast("double") - F.col("expected_freight"))
    )
    q1, q3 = F.col("quantiles")[0], F.col("quantiles")[1]
    limits = grouped_quantiles(excess, "excess_freight", [0.25, 0.75], ["VendorNumber"]).select(
        "VendorNumber", (q3 + 1.5 * (q3 - q1)).alias("upper_limit")
    )
    return (
        excess.join(limits, "VendorNumber")
        .where(F.col("excess_freight") > F.col("upper_limit") + LEAST_EXCESS)
        .select("VendorNumber", "PONumber", "Dollars", "Freight", "expected_freight", "excess_freight", "upper_limit")
    )


def order_consolidation(current: DataFrame) -> DataFrame:
    """Per vendor and week with several orders, the freight that a single order would save."""
    dated = charged(current).withColumn("__ordered", parse_ymd("PODate")).where(F.col("__ordered").isNotNull())
    week = F.date_trunc("week", F.col("__ordered")).cast("date")
    weeks = dated.groupBy("VendorNumber", week.alias("week_start")).agg(
        F.count("*").alias("orders"),
        F.sum("Dollars").cast("decimal(28,2)").alias("dollars"),
        F.sum("Freight").cast("decimal(28,2)").alias("freight"),
    )
    charge = F.when(F.col("intercept") < LEAST_CHARGE, 0.0).otherwise(F.col("intercept"))
    saving = (F.col("orders") - 1) * F.col("charge_per_order")
    return (
        weeks.where("orders > 1")
        .join(vendor_lines(dated).select("VendorNumber", charge.alias("charge_per_order")), "VendorNumber")
        .select("VendorNumber", "week_start", "orders", "dollars", "freight", "charge_per_order", saving.alias("saving"))
    )


_CHARGED_SQL = f"SELECT * FROM ({LATEST_VERSIONS_SQL}) WHERE Freight > 0 AND Dollars IS NOT NULL"
_LINE_SQL = """SELECT VendorNumber, REGR_SLOPE(CAST(Freight AS DOUBLE), CAST(Dollars AS DOUBLE)) AS slope,
              REGR_INTERCEPT(CAST(Freight AS DOUBLE), CAST(Dollars AS DOUBLE)) AS intercept
       FROM c GROUP BY VendorNumber HAVING MIN(Dollars) < MAX(Dollars)"""

FREIGHT_OUTLIERS_SQL = f"""
WITH c AS ({_CHARGED_SQL}),
l AS ({_LINE_SQL}),
e AS (SELECT c.*, intercept + slope * CAST(Dollars AS DOUBLE) AS expected_freight,
             CAST(Freight AS DOUBLE) - (intercept + slope * CAST(Dollars AS DOUBLE)) AS excess_freight
      FROM c JOIN l USING (VendorNumber)),
q AS (SELECT VendorNumber, QUANTILE_CONT(excess_freight, 0.25) AS q1, QUANTILE_CONT(excess_freight, 0.75) AS q3
      FROM e GROUP BY VendorNumber)
SELECT VendorNumber, PONumber, Dollars, Freight, expected_freight, excess_freight,
       q3 + 1.5 * (q3 - q1) AS upper_limit
FROM e JOIN q USING (VendorNumber) WHERE excess_freight > q3 + 1.5 * (q3 - q1) + 0.01
"""

ORDER_CONSOLIDATION_SQL = f"""
WITH c AS (SELECT *, {parse_ymd_sql('PODate')} AS ordered FROM ({_CHARGED_SQL}) WHERE {parse_ymd_sql('PODate')} IS NOT NULL),
l AS ({_LINE_SQL})
SELECT VendorNumber, CAST(DATE_TRUNC('week', ordered) AS DATE) AS week_start, COUNT(*) AS orders,
       CAST(SUM(Dollars) AS DECIMAL(28,2)) AS dollars, CAST(SUM(Freight) AS DECIMAL(28,2)) AS freight,
       CASE WHEN ANY_VALUE(intercept) < 0.000001 THEN 0.0 ELSE ANY_VALUE(intercept) END AS charge_per_order,
       (COUNT(*) - 1) * CASE WHEN ANY_VALUE(intercept) < 0.000001 THEN 0.0 ELSE ANY_VALUE(intercept) END AS saving
FROM c JOIN l USING (VendorNumber) GROUP BY VendorNumber, week_start HAVING COUNT(*) > 1
"""
