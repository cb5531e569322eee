"""Invoice matching, timing features, risk labels and freight features.

The invoice side is matched to its purchase order by first rolling the PO
lines up to one row per ``PONumber`` and then left-joining the invoices to
that rollup: the aggregate-before-join shape keeps the join key unique on
the build side, so a hot PO with thousands of lines adds one row to the
shuffle, not thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.dates import days_between, parse_ymd, parse_ymd_sql
from procurelens.functions.numeric import ratio

AMOUNT_TOLERANCE = 5.00  # dollars an invoice may miss its PO lines by
DELAY_LIMIT_DAYS = 10  # mean days from order to receipt before a PO counts as slow

# The six invoice features the risk models use, in model order.
RISK_FEATURES = (
    "invoice_quantity",
    "Freight",
    "days_po_to_invoice",
    "days_to_pay",
    "total_brands",
    "total_item_quantity",
)

# ---------------------------------------------------------------- PO rollup


def po_rollup(purchases: DataFrame) -> DataFrame:
    """Per non-null PONumber: distinct brands, units, dollars and mean receiving delay.

    Sums are 0 (not NULL) when every value is NULL; the delay averages only
    lines with both dates valid.
    """
    lines = purchases.where(F.col("PONumber").isNotNull()).select(
        "PONumber",
        "Brand",
        "Quantity",
        "Dollars",
        days_between(parse_ymd("ReceivingDate"), parse_ymd("PODate")).alias("delay"),
    )
    return lines.groupBy("PONumber").agg(
        F.count_distinct("Brand").alias("total_brands"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("total_item_quantity"),
        F.coalesce(F.sum("Dollars"), F.lit(0)).cast("decimal(28,2)").alias("total_item_dollars"),
        F.avg("delay").alias("avg_receiving_delay"),
    )


PO_ROLLUP_SQL = f"""
SELECT PONumber,
       CAST(COUNT(DISTINCT Brand) AS BIGINT) AS total_brands,
       CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS total_item_quantity,
       CAST(COALESCE(SUM(Dollars), 0) AS DECIMAL(28,2)) AS total_item_dollars,
       AVG(CAST(({parse_ymd_sql('ReceivingDate')}) - ({parse_ymd_sql('PODate')}) AS DOUBLE)) AS avg_receiving_delay
FROM purchases
WHERE PONumber IS NOT NULL
GROUP BY PONumber
"""

# --------------------------------------------------------- invoice features

INVOICE_FEATURE_COLUMNS = (
    "VendorNumber",
    "VendorName",
    "PONumber",
    "invoice_quantity",
    "invoice_dollars",
    "Freight",
    "days_po_to_invoice",
    "days_to_pay",
    "total_brands",
    "total_item_quantity",
    "total_item_dollars",
    "avg_receiving_delay",
)


def invoice_features(invoices: DataFrame, rollup: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every invoice row left-matched to its PO's rollup, with timing in days.

    ``extra`` names further invoice columns to carry along (e.g. ``loaded_at``).
    """
    inv = invoices.select(
        "VendorNumber",
        "VendorName",
        "PONumber",
        F.col("Quantity").alias("invoice_quantity"),
        F.col("Dollars").alias("invoice_dollars"),
        "Freight",
        days_between(parse_ymd("InvoiceDate"), parse_ymd("PODate")).alias("days_po_to_invoice"),
        days_between(parse_ymd("PayDate"), parse_ymd("InvoiceDate")).alias("days_to_pay"),
        *extra,
    )
    # Invoices without a PO number cannot match; they bypass the join so that
    # they do not all hash to one shuffle partition.
    # The rollup grows with the orders.  Files that compress well look small enough to broadcast,
    # and its rows would then all pass through the driver's memory, so the join is a merge join.
    keyed = inv.where(F.col("PONumber").isNotNull()).join(rollup.hint("merge"), "PONumber", "left")
    unkeyed = inv.where(F.col("PONumber").isNull()).select(
        *inv.columns, *[F.lit(None).cast(rollup.schema[c].dataType).alias(c) for c in rollup.columns if c != "PONumber"]
    )
    return keyed.unionByName(unkeyed).select(*INVOICE_FEATURE_COLUMNS, *extra)


INVOICE_FEATURES_SQL = f"""
SELECT i.VendorNumber, i.VendorName, i.PONumber,
       i.Quantity AS invoice_quantity, i.Dollars AS invoice_dollars, i.Freight,
       CAST(({parse_ymd_sql('i.InvoiceDate')}) - ({parse_ymd_sql('i.PODate')}) AS INTEGER) AS days_po_to_invoice,
       CAST(({parse_ymd_sql('i.PayDate')}) - ({parse_ymd_sql('i.InvoiceDate')}) AS INTEGER) AS days_to_pay,
       r.total_brands, r.total_item_quantity, r.total_item_dollars, r.avg_receiving_delay
FROM vendor_invoice i LEFT JOIN ({PO_ROLLUP_SQL}) r ON i.PONumber = r.PONumber
"""

# -------------------------------------------------------------- risk labels


def dollar_gap(features: DataFrame) -> DataFrame:
    return features.withColumn("dollar_gap", F.col("invoice_dollars") - F.col("total_item_dollars"))


def risk_flag(
    gap: str = "dollar_gap",
    delay: str = "avg_receiving_delay",
    tolerance: float = AMOUNT_TOLERANCE,
    delay_limit: float = DELAY_LIMIT_DAYS,
) -> F.Column:
    """1 when |gap| > tolerance or delay > limit (both strict); a NULL test is false."""
    amount = F.coalesce(F.abs(F.col(gap)) > F.lit(tolerance).cast("decimal(10,2)"), F.lit(False))
    slow = F.coalesce(F.col(delay) > F.lit(float(delay_limit)), F.lit(False))
    return F.when(amount | slow, 1).otherwise(0).cast("int")


def invoice_risk_labels(features: DataFrame, tolerance: float = AMOUNT_TOLERANCE, delay_limit: float = DELAY_LIMIT_DAYS) -> DataFrame:
    """PONumber, dollar gap, receiving delay and the 0/1 risk flag for each matched invoice."""
    return dollar_gap(features).select(
        "PONumber",
        "dollar_gap",
        "avg_receiving_delay",
        risk_flag(tolerance=tolerance, delay_limit=delay_limit).alias("flag_invoice"),
    )


INVOICE_RISK_LABELS_SQL = f"""
SELECT PONumber,
       CAST(invoice_dollars - total_item_dollars AS DECIMAL(29,2)) AS dollar_gap,
       avg_receiving_delay,
       CAST(CASE WHEN COALESCE(ABS(invoice_dollars - total_item_dollars) > 5.00, FALSE)
                   OR COALESCE(avg_receiving_delay > 10, FALSE) THEN 1 ELSE 0 END AS INTEGER) AS flag_invoice
FROM ({INVOICE_FEATURES_SQL})
"""


STREAM_RISK_FLAGS_SQL = f"""
SELECT i.PONumber, i.loaded_at,
       CAST(i.Dollars - r.total_item_dollars AS DECIMAL(29,2)) AS dollar_gap,
       r.avg_receiving_delay,
       CAST(CASE WHEN COALESCE(ABS(i.Dollars - r.total_item_dollars) > 5.00, FALSE)
                   OR COALESCE(r.avg_receiving_delay > 10, FALSE) THEN 1 ELSE 0 END AS INTEGER) AS flag_invoice
FROM vendor_invoice i LEFT JOIN ({PO_ROLLUP_SQL}) r ON i.PONumber = r.PONumber
"""

DAILY_INVOICE_TOTALS_SQL = f"""
SELECT {parse_ymd_sql('InvoiceDate')} AS invoice_day,
       CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(SUM(Dollars) AS DECIMAL(28,2)) AS dollars,
       CAST(SUM(Freight) AS DECIMAL(28,2)) AS freight,
       CAST(COUNT(*) FILTER (WHERE epoch(loaded_at) >=
            (CAST(({parse_ymd_sql('InvoiceDate')}) - DATE '1970-01-01' AS BIGINT) + 30) * 86400) AS BIGINT) AS late_rows
FROM vendor_invoice
GROUP BY 1
"""


def match_reason(tolerance: float = AMOUNT_TOLERANCE, delay_limit: float = DELAY_LIMIT_DAYS) -> F.Column:
    amount = F.coalesce(F.abs(F.col("dollar_gap")) > F.lit(tolerance).cast("decimal(10,2)"), F.lit(False))
    slow = F.coalesce(F.col("avg_receiving_delay") > F.lit(float(delay_limit)), F.lit(False))
    return F.when(amount & slow, "both").when(amount, "amount").when(slow, "delay")


def invoice_match_exceptions(features: DataFrame) -> DataFrame:
    """Accounts-payable exception list: every risky invoice and which rule fired."""
    gapped = dollar_gap(features).withColumn("reason", match_reason())
    return gapped.where(F.col("reason").isNotNull()).select(
        "VendorNumber",
        "PONumber",
        "invoice_dollars",
        "total_item_dollars",
        "dollar_gap",
        "avg_receiving_delay",
        "reason",
    )


INVOICE_MATCH_EXCEPTIONS_SQL = f"""
SELECT VendorNumber, PONumber, invoice_dollars, total_item_dollars,
       CAST(invoice_dollars - total_item_dollars AS DECIMAL(29,2)) AS dollar_gap, avg_receiving_delay,
       CASE WHEN ABS(invoice_dollars - total_item_dollars) > 5.00 AND avg_receiving_delay > 10 THEN 'both'
            WHEN ABS(invoice_dollars - total_item_dollars) > 5.00 THEN 'amount' ELSE 'delay' END AS reason
FROM ({INVOICE_FEATURES_SQL})
WHERE COALESCE(ABS(invoice_dollars - total_item_dollars) > 5.00, FALSE)
   OR COALESCE(avg_receiving_delay > 10, FALSE)
"""


def orphan_invoices(invoices: DataFrame, purchases: DataFrame) -> DataFrame:
    """Invoice rows whose PONumber is NULL or matches no purchase line."""
    po_keys = purchases.where(F.col("PONumber").isNotNull()).select("PONumber").distinct()
    columns = ["VendorNumber", "VendorName", "PONumber", "Dollars", "Freight", "loaded_at"]
    # NULL PO numbers never match; they skip the anti join instead of piling into one partition
    keyed = invoices.where(F.col("PONumber").isNotNull()).join(po_keys, "PONumber", "left_anti").select(*columns)
    return keyed.unionByName(invoices.where(F.col("PONumber").isNull()).select(*columns))


ORPHAN_INVOICES_SQL = """
SELECT VendorNumber, VendorName, PONumber, Dollars, Freight, loaded_at
FROM vendor_invoice i
WHERE i.PONumber IS NULL
   OR NOT EXISTS (SELECT 1 FROM purchases p WHERE p.PONumber = i.PONumber)
"""

# ----------------------------------------------------------- freight features


def freight_per_unit(df: DataFrame) -> DataFrame:
    """Adds Freight / Quantity as double; NULL when Quantity is 0 or NULL or Freight is NULL."""
    return df.withColumn("freight_per_unit", ratio(F.col("Freight"), F.col("Quantity")))


FREIGHT_PER_UNIT_SQL = """
SELECT PONumber, Quantity, Freight,
       CASE WHEN Quantity <> 0 THEN CAST(Freight AS DOUBLE) / CAST(Quantity AS DOUBLE) END AS freight_per_unit
FROM vendor_invoice
"""


def order_size_class(quantity: F.Column, q25: float, q75: float) -> F.Column:
    """'low' up to Q25, 'medium' up to Q75, else 'high' (edges closed on the right)."""
    return F.when(quantity <= F.lit(q25), "low").when(quantity <= F.lit(q75), "medium").when(
        quantity.isNotNull(), "high"
    )


def bulk_discount_row(df: DataFrame, q25: float | None, q75: float | None) -> DataFrame:
    """Mean freight per unit of small (<= Q25) and large (>= Q75) orders and the discount.

    Without rows the quartiles are None and the discount is 0.
    """
    fpu = F.col("freight_per_unit")
    q = F.col("Quantity")
    stats = df.agg(
        F.avg(F.when(q <= F.lit(q25), fpu)).alias("low_qty_fpu"),
        F.avg(F.when(q >= F.lit(q75), fpu)).alias("high_qty_fpu"),
    )
    low, high = F.col("low_qty_fpu"), F.col("high_qty_fpu")
    return stats.select(
        F.lit(q25).cast("double").alias("q25"),
        F.lit(q75).cast("double").alias("q75"),
        low,
        high,
        F.when((low.isNull()) | (low == 0), F.lit(0.0)).otherwise((low - high) / low * 100).alias("discount_pct"),
    )


def label_balance(labelled: DataFrame, warn_below: float = 0.2) -> DataFrame:
    """Rows per class, their share, the minority/majority ratio and an imbalance warning."""
    counts = labelled.groupBy("flag_invoice").agg(F.count(F.lit(1)).alias("count"))
    # One row per class: the unpartitioned window spans only those few rows.
    classes = Window.partitionBy()
    ratio_col = F.when(F.count(F.lit(1)).over(classes) >= 2, F.min("count").over(classes) / F.max("count").over(classes))
    return counts.select(
        F.col("flag_invoice").cast("int"),
        F.col("count").cast("long"),
        (F.col("count") / F.sum("count").over(classes)).alias("share"),
        ratio_col.alias("ratio"),
        F.coalesce(ratio_col < F.lit(warn_below), F.lit(False)).alias("warning"),
    )
