"""Invoice upkeep: current-invoice upserts, re-sent invoices, vendor scorecards and delays.

The upsert keeps one row per (VendorNumber, PONumber) with a single
``max(struct(...))`` aggregate: the winner is the latest ``loaded_at``, then
the larger Dollars, then the larger Freight (NULLs lowest).  A hash
aggregate with partial aggregation handles a hot key without a window that
would pull all its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.functions.dates import days_between, parse_ymd, parse_ymd_sql
from procurelens.functions.numeric import percentage, percentage_sql
from procurelens.operators import features as feat
from procurelens.sources.schemas import VENDOR_INVOICE
from procurelens.storage import ensure_checkpoint_dir, path_exists

INVOICE_KEY = ("VendorNumber", "PONumber")
CURRENT_COLUMNS = (
    "VendorNumber",
    "PONumber",
    "VendorName",
    "InvoiceDate",
    "PODate",
    "PayDate",
    "Quantity",
    "Dollars",
    "Freight",
    "Approval",
    "loaded_at",
)


def latest_versions(invoices: DataFrame) -> DataFrame:
    """One row per non-null (VendorNumber, PONumber): the latest landed version."""
    keyed = invoices.where(F.col("VendorNumber").isNotNull() & F.col("PONumber").isNotNull())
    others = [c for c in CURRENT_COLUMNS if c not in (*INVOICE_KEY, "loaded_at", "Dollars", "Freight")]
    winner = F.max(
        F.struct(
            F.col("loaded_at").alias("loaded_at"),
            F.col("Dollars").alias("Dollars"),
            F.col("Freight").alias("Freight"),
            *[F.col(c).alias(c) for c in others],
        )
    ).alias("w")
    return keyed.groupBy(*INVOICE_KEY).agg(winner).select(*INVOICE_KEY, *[F.col(f"w.{c}").alias(c) for c in CURRENT_COLUMNS[2:]])


LATEST_VERSIONS_SQL = """
SELECT VendorNumber, PONumber, VendorName, InvoiceDate, PODate, PayDate, Quantity, Dollars, Freight, Approval, loaded_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY VendorNumber, PONumber
                                   ORDER BY loaded_at DESC NULLS LAST, Dollars DESC NULLS LAST, Freight DESC NULLS LAST,
                                            VendorName DESC NULLS LAST, InvoiceDate DESC NULLS LAST, PODate DESC NULLS LAST,
                                            PayDate DESC NULLS LAST, Quantity DESC NULLS LAST, Approval DESC NULLS LAST) AS rn
      FROM vendor_invoice WHERE VendorNumber IS NOT NULL AND PONumber IS NOT NULL)
WHERE rn = 1
"""


PO_BLOCK = 100_000  # PO numbers per partition of the current-invoice table


def merge_invoice_updates(
    spark: SparkSession, landed: DataFrame, table_path: str, po_block: int = PO_BLOCK
) -> tuple[DataFrame, int]:
    """Upsert ``landed`` into the current-invoice table at ``table_path``.

    The table is partitioned by ``po_block`` = PONumber div ``po_block``, a
    function of the key, so every version of an invoice lives in one
    partition.  PO numbers grow over time, so a landed batch touches few
    blocks: only those partitions are read (partition pruning on the batch's
    block ids), reduced with the batch, checkpointed
    into the session's checkpoint folder (the write must not read the files
    it replaces) and overwritten with dynamic partition overwrite.  Applying
    the same rows again, or in other batches, gives the same table.

    Returns the whole table read back and the number of landed rows with a
    NULL key part (they are not merged).
    """
    null_keys = landed.where(F.col("VendorNumber").isNull() | F.col("PONumber").isNull()).count()
    block = F.floor(F.col("PONumber") / F.lit(po_block)).cast("long")
    incoming = landed.where(F.col("VendorNumber").isNotNull() & F.col("PONumber").isNotNull()).select(*CURRENT_COLUMNS)
    if path_exists(spark, table_path):
        current = spark.read.schema(_current_schema(with_block=True)).parquet(table_path)
        # Only partitions of blocks that the batch touches are read and rewritten.
        current = current.join(incoming.select(block.alias("po_block")).distinct(), "po_block", "left_semi")
        incoming = current.select(*CURRENT_COLUMNS).unionByName(incoming)
    ensure_checkpoint_dir(spark)
    merged = latest_versions(incoming).withColumn("po_block", block).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("po_block")
        .parquet(table_path)
    )
    return spark.read.schema(_current_schema(with_block=True)).parquet(table_path).select(*CURRENT_COLUMNS), null_keys


def _current_schema(with_block: bool = False):
    from pyspark.sql.types import LongType, StructField, StructType

    fields = {f.name: f for f in VENDOR_INVOICE.fields}
    extra = [StructField("po_block", LongType(), True)] if with_block else []
    return StructType([fields[c] for c in CURRENT_COLUMNS] + extra)


HISTORY_COLUMNS = ("VendorNumber", "PONumber", "loaded_at", "InvoiceDate", "PayDate", "Quantity", "Dollars", "Freight")


def invoice_versions(invoices: DataFrame) -> DataFrame:
    """Every version of every invoice, numbered, with the period in which it applied.

    A version is what landed for a vendor and order at one time.  Of several rows that
    landed together, the one with the larger dollars, freight, quantity and dates counts.
    """
    ranked = ("Dollars", "Freight", "Quantity", "InvoiceDate", "PayDate")
    landed = invoices.dropna(subset=[*INVOICE_KEY, "loaded_at"]).groupBy(*INVOICE_KEY, "loaded_at")
    versions = landed.agg(F.max(F.struct(*ranked)).alias("w")).select(*INVOICE_KEY, "loaded_at", "w.*")
    order = Window.partitionBy(*INVOICE_KEY).orderBy("loaded_at")
    return versions.select(
        *INVOICE_KEY,
        F.row_number().over(order).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(order).alias("valid_to"),
        "InvoiceDate",
        "PayDate",
        "Quantity",
        "Dollars",
        "Freight",
    )


INVOICE_HISTORY_SQL = """
WITH v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY VendorNumber, PONumber, loaded_at
                                        ORDER BY Dollars DESC NULLS LAST, Freight DESC NULLS LAST, Quantity DESC NULLS LAST,
                                                 InvoiceDate DESC NULLS LAST, PayDate DESC NULLS LAST) AS rn
           FROM vendor_invoice WHERE VendorNumber IS NOT NULL AND PONumber IS NOT NULL AND loaded_at IS NOT NULL)
SELECT VendorNumber, PONumber, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
       LEAD(loaded_at) OVER w AS valid_to, InvoiceDate, PayDate, Quantity, Dollars, Freight
FROM v WHERE rn = 1 WINDOW w AS (PARTITION BY VendorNumber, PONumber ORDER BY loaded_at)
"""


def merge_invoice_history(spark: SparkSession, landed: DataFrame, table_path: str, po_block: int = PO_BLOCK) -> tuple[DataFrame, int]:
    """Add ``landed`` to the history table at ``table_path``; the table and the rows without a key or load time.

    Rows may come late, again or in any batches: the versions of the orders in a batch are
    numbered anew from all that is known, so the table is always that of all rows at once.
    Only partitions of those orders are read and replaced, as in ``merge_invoice_updates``.
    """
    unkeyed = landed.where(F.isnull("VendorNumber") | F.isnull("PONumber") | F.isnull("loaded_at")).count()
    block = F.floor(F.col("PONumber") / F.lit(po_block)).cast("long")
    incoming = landed.dropna(subset=[*INVOICE_KEY, "loaded_at"]).select(*HISTORY_COLUMNS)
    if path_exists(spark, table_path):
        stored = spark.read.parquet(table_path)
        stored = stored.join(incoming.select(block.alias("po_block")).distinct(), "po_block", "left_semi")
        incoming = stored.withColumnRenamed("valid_from", "loaded_at").select(*HISTORY_COLUMNS).unionByName(incoming)
    ensure_checkpoint_dir(spark)
    merged = invoice_versions(incoming).withColumn("po_block", block).checkpoint()
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("po_block").parquet(table_path)
    return spark.read.schema(merged.schema).parquet(table_path).drop("po_block"), unkeyed


def resent_invoices(invoices: DataFrame) -> DataFrame:
    """(VendorNumber, PONumber) groups invoiced with two or more different amounts."""
    keyed = invoices.where(F.col("VendorNumber").isNotNull() & F.col("PONumber").isNotNull())
    amounts = F.struct("Dollars", "Freight", "Quantity")
    full_row = F.struct(*[F.col(c) for c in invoices.columns])
    grouped = keyed.groupBy(*INVOICE_KEY).agg(
        F.count_distinct(amounts).alias("__amounts"),
        F.count_distinct(full_row).cast("long").alias("versions"),
        F.min("Dollars").alias("min_dollars"),
        F.max("Dollars").alias("max_dollars"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return grouped.where(F.col("__amounts") >= 2).drop("__amounts")


RESENT_INVOICES_SQL = """
SELECT VendorNumber, PONumber, CAST(COUNT(DISTINCT (VendorName, InvoiceDate, PODate, PayDate, Quantity, Dollars,
       Freight, Approval, loaded_at)) AS BIGINT) AS versions,
       MIN(Dollars) AS min_dollars, MAX(Dollars) AS max_dollars,
       MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded
FROM vendor_invoice
WHERE VendorNumber IS NOT NULL AND PONumber IS NOT NULL
GROUP BY VendorNumber, PONumber
HAVING COUNT(DISTINCT (Dollars, Freight, Quantity)) >= 2
"""


def vendor_scorecard(purchases: DataFrame, invoices: DataFrame, purchases_rollup: DataFrame) -> DataFrame:
    """One row per VendorNumber: spend, products, invoices, freight share and risky-invoice share."""
    bought = (
        purchases.where(F.col("VendorNumber").isNotNull())
        .groupBy("VendorNumber")
        .agg(F.sum("Dollars").alias("purchase_spend"), F.count_distinct("Description").alias("products"))
    )
    labelled = feat.dollar_gap(feat.invoice_features(invoices, purchases_rollup)).withColumn("__risky", feat.risk_flag())
    billed = (
        labelled.where(F.col("VendorNumber").isNotNull())
        .groupBy("VendorNumber")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("invoice_dollars").alias("invoice_value"),
            F.sum("Freight").alias("freight_cost"),
            F.sum("__risky").alias("risky_invoices"),
        )
    )
    joined = bought.join(billed, "VendorNumber", "full")
    invoices_n = F.coalesce(F.col("invoices"), F.lit(0))
    return joined.select(
        "VendorNumber",
        "purchase_spend",
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
        invoices_n.cast("long").alias("invoices"),
        "invoice_value",
        "freight_cost",
        percentage(F.col("freight_cost"), F.col("invoice_value")).alias("freight_percentage"),
        F.coalesce(F.col("risky_invoices"), F.lit(0)).cast("long").alias("risky_invoices"),
        F.when(invoices_n > 0, F.col("risky_invoices") / invoices_n).alias("risk_rate"),
    )


VENDOR_SCORECARD_SQL = f"""
WITH b AS (SELECT VendorNumber, SUM(Dollars) AS purchase_spend, COUNT(DISTINCT Description) AS products
           FROM purchases WHERE VendorNumber IS NOT NULL GROUP BY 1),
l AS (SELECT f.VendorNumber, f.invoice_dollars, f.Freight,
             CASE WHEN COALESCE(ABS(f.invoice_dollars - f.total_item_dollars) > 5.00, FALSE)
                    OR COALESCE(f.avg_receiving_delay > 10, FALSE) THEN 1 ELSE 0 END AS risky
      FROM ({feat.INVOICE_FEATURES_SQL}) f),
v AS (SELECT VendorNumber, COUNT(*) AS invoices, SUM(invoice_dollars) AS invoice_value, SUM(Freight) AS freight_cost,
             SUM(risky) AS risky_invoices FROM l WHERE VendorNumber IS NOT NULL GROUP BY 1)
SELECT COALESCE(b.VendorNumber, v.VendorNumber) AS VendorNumber,
       CAST(b.purchase_spend AS DECIMAL(28,2)) AS purchase_spend,
       CAST(COALESCE(b.products, 0) AS BIGINT) AS products,
       CAST(COALESCE(v.invoices, 0) AS BIGINT) AS invoices,
       CAST(v.invoice_value AS DECIMAL(28,2)) AS invoice_value,
       CAST(v.freight_cost AS DECIMAL(28,2)) AS freight_cost,
       {percentage_sql('v.freight_cost', 'v.invoice_value')} AS freight_percentage,
       CAST(COALESCE(v.risky_invoices, 0) AS BIGINT) AS risky_invoices,
       CASE WHEN COALESCE(v.invoices, 0) > 0 THEN CAST(v.risky_invoices AS DOUBLE) / v.invoices END AS risk_rate
FROM b FULL OUTER JOIN v ON b.VendorNumber = v.VendorNumber
"""


def vendor_receiving_delay(purchases: DataFrame, rollup: DataFrame, delay_limit: float = feat.DELAY_LIMIT_DAYS) -> DataFrame:
    """Per VendorNumber: dated lines, mean receiving delay, POs with dated lines and the slow share."""
    lines = purchases.where(F.col("VendorNumber").isNotNull()).select(
        "VendorNumber", "PONumber", days_between(parse_ymd("ReceivingDate"), parse_ymd("PODate")).alias("delay")
    )
    dated = lines.where(F.col("delay").isNotNull())
    per_vendor = lines.groupBy("VendorNumber").agg(
        F.count("delay").alias("lines_dated"), F.avg("delay").alias("mean_delay")
    )
    vendor_pos = dated.where(F.col("PONumber").isNotNull()).select("VendorNumber", "PONumber").distinct()
    slow = vendor_pos.join(rollup.select("PONumber", "avg_receiving_delay"), "PONumber", "left")
    po_counts = slow.groupBy("VendorNumber").agg(
        F.count(F.lit(1)).alias("pos"),
        F.count_if(F.col("avg_receiving_delay") > F.lit(float(delay_limit))).alias("slow_pos"),
    )
    joined = per_vendor.join(po_counts, "VendorNumber", "left")
    pos = F.coalesce(F.col("pos"), F.lit(0))
    return joined.select(
        "VendorNumber",
        F.col("lines_dated").cast("long"),
        "mean_delay",
        pos.cast("long").alias("pos"),
        F.coalesce(F.col("slow_pos"), F.lit(0)).cast("long").alias("slow_pos"),
        F.when(pos > 0, F.col("slow_pos") / pos).alias("slow_share"),
    )


VENDOR_RECEIVING_DELAY_SQL = f"""
WITH l AS (SELECT VendorNumber, PONumber,
                  CAST(({parse_ymd_sql('ReceivingDate')}) - ({parse_ymd_sql('PODate')}) AS DOUBLE) AS delay
           FROM purchases WHERE VendorNumber IS NOT NULL),
r AS ({feat.PO_ROLLUP_SQL}),
p AS (SELECT DISTINCT l.VendorNumber, l.PONumber FROM l WHERE l.delay IS NOT NULL AND l.PONumber IS NOT NULL),
s AS (SELECT p.VendorNumber, COUNT(*) AS pos, COUNT(*) FILTER (WHERE r.avg_receiving_delay > 10) AS slow_pos
      FROM p LEFT JOIN r ON p.PONumber = r.PONumber GROUP BY 1),
v AS (SELECT VendorNumber, COUNT(delay) AS lines_dated, AVG(delay) AS mean_delay FROM l GROUP BY 1)
SELECT v.VendorNumber, CAST(v.lines_dated AS BIGINT) AS lines_dated, v.mean_delay,
       CAST(COALESCE(s.pos, 0) AS BIGINT) AS pos, CAST(COALESCE(s.slow_pos, 0) AS BIGINT) AS slow_pos,
       CASE WHEN COALESCE(s.pos, 0) > 0 THEN CAST(s.slow_pos AS DOUBLE) / s.pos END AS slow_share
FROM v LEFT JOIN s ON v.VendorNumber = s.VendorNumber
"""


PAYMENT_TERMS_DAYS = 30  # days from invoice to payment after which a payment counts as late


def vendor_payment_timeliness(invoices: DataFrame, terms_days: int = PAYMENT_TERMS_DAYS) -> DataFrame:
    """Per VendorNumber: invoices, paid invoices, mean days to pay and the share paid late.

    Days to pay run from the invoice date to the payment date (both strictly
    parsed); an invoice with either date missing or invalid counts as unpaid.
    """
    days = days_between(parse_ymd("PayDate"), parse_ymd("InvoiceDate"))
    per_vendor = (
        invoices.where(F.col("VendorNumber").isNotNull())
        .groupBy("VendorNumber")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count(days).alias("paid"),
            F.avg(days).alias("mean_days_to_pay"),
            F.count_if(days > F.lit(terms_days)).alias("paid_late"),
        )
    )
    return per_vendor.select(
        "VendorNumber",
        F.col("invoices").cast("long"),
        F.col("paid").cast("long"),
        "mean_days_to_pay",
        F.col("paid_late").cast("long"),
        F.when(F.col("paid") > 0, F.col("paid_late") / F.col("paid")).alias("late_share"),
    )


VENDOR_PAYMENT_TIMELINESS_SQL = f"""
WITH d AS (SELECT VendorNumber,
                  ({parse_ymd_sql('PayDate')}) - ({parse_ymd_sql('InvoiceDate')}) AS days
           FROM vendor_invoice WHERE VendorNumber IS NOT NULL)
SELECT VendorNumber, CAST(COUNT(*) AS BIGINT) AS invoices, CAST(COUNT(days) AS BIGINT) AS paid,
       AVG(CAST(days AS DOUBLE)) AS mean_days_to_pay,
       CAST(COUNT(*) FILTER (WHERE days > 30) AS BIGINT) AS paid_late,
       CASE WHEN COUNT(days) > 0 THEN CAST(COUNT(*) FILTER (WHERE days > 30) AS DOUBLE) / COUNT(days) END AS late_share
FROM d GROUP BY VendorNumber
"""


def price_variance(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Per VendorNumber: purchase lines priced against the list cost of their brand.

    The list cost of a brand is the lowest PurchasePrice the price list gives
    for it.  ``variance_dollars`` sums (line cost - list cost) x quantity;
    ``overpaid_dollars`` sums only the lines bought above list cost.  The price
    list is reduced to one row per brand before the join.
    """
    list_cost = (
        prices.where(F.col("Brand").isNotNull() & F.col("PurchasePrice").isNotNull())
        .groupBy("Brand")
        .agg(F.min("PurchasePrice").alias("list_cost"))
    )
    lines = purchases.where(
        F.col("VendorNumber").isNotNull() & F.col("PurchasePrice").isNotNull() & F.col("Quantity").isNotNull()
    ).join(list_cost, "Brand")
    gap = F.col("PurchasePrice") - F.col("list_cost")
    return lines.groupBy("VendorNumber").agg(
        F.count(F.lit(1)).cast("long").alias("lines_matched"),
        F.count_if(gap > 0).cast("long").alias("lines_above_list"),
        F.sum(gap * F.col("Quantity")).cast("decimal(38,2)").alias("variance_dollars"),
        F.coalesce(F.sum(F.when(gap > 0, gap * F.col("Quantity"))), F.lit(0)).cast("decimal(38,2)").alias(
            "overpaid_dollars"
        ),
    )


PRICE_VARIANCE_SQL = """
WITH l AS (SELECT Brand, MIN(PurchasePrice) AS list_cost FROM purchase_prices
           WHERE Brand IS NOT NULL AND PurchasePrice IS NOT NULL GROUP BY Brand),
m AS (SELECT p.VendorNumber, p.PurchasePrice - l.list_cost AS gap, p.Quantity
      FROM purchases p JOIN l ON p.Brand = l.Brand
      WHERE p.VendorNumber IS NOT NULL AND p.PurchasePrice IS NOT NULL AND p.Quantity IS NOT NULL)
SELECT VendorNumber, CAST(COUNT(*) AS BIGINT) AS lines_matched,
       CAST(COUNT(*) FILTER (WHERE gap > 0) AS BIGINT) AS lines_above_list,
       CAST(SUM(gap * Quantity) AS DECIMAL(38,2)) AS variance_dollars,
       CAST(COALESCE(SUM(gap * Quantity) FILTER (WHERE gap > 0), 0) AS DECIMAL(38,2)) AS overpaid_dollars
FROM m GROUP BY VendorNumber
"""
