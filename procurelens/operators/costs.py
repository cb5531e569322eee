"""What products cost with freight, what is still to pay, and what stock went missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.dates import parse_ymd
from procurelens.operators.distinct import digested, distinct_rows
from procurelens.operators.invoices import LATEST_VERSIONS_SQL, latest_versions
from procurelens.storage import ensure_checkpoint_dir


def _keyed(invoices: DataFrame) -> DataFrame:
    return invoices.where("VendorNumber IS NOT NULL AND PONumber IS NOT NULL")


def _total(column: str, kind: str = "decimal(28,2)") -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def landed_cost(purchases: DataFrame, invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Units, goods cost, freight and landed unit cost per brand, and the freight left unallocated.

    A purchase order's freight, from the latest version of its invoices, is shared
    over its lines by their value.  The freight of each order is stacked with the lines, so that
    one pass over the lines by order settles both results; they are stored per brand.
    """
    columns = {"Brand": F.col("Brand"), "units": F.coalesce("Quantity", F.lit(0)), "goods": F.coalesce("Dollars", F.lit(0))}
    ordered = digested(purchases.where("PONumber IS NOT NULL"), PONumber=F.col("PONumber"), **columns)
    billed = latest_versions(_keyed(invoices)).groupBy("PONumber").agg(_total("Freight").alias("freight"))
    billed = digested(billed, PONumber=F.col("PONumber"), freight=F.col("freight"), bill=F.lit(True))
    order = Window.partitionBy("PONumber")
    rows = distinct_rows([ordered, billed], "PONumber")
    rows = rows.withColumns({"order_value": F.sum("goods").over(order), "freight_due": F.sum("freight").over(order)})
    rate = F.col("freight_due").cast("double") / F.nullif(F.col("order_value").cast("double"), F.lit(0.0))
    known = rows.select("Brand", "units", "goods", "bill", F.when(rate.isNull(), F.col("freight")).alias("unallocated"), rate.alias("rate"))
    loose = distinct_rows([digested(purchases.where("PONumber IS NULL"), **columns)])
    sums = known.unionByName(loose, allowMissingColumns=True).groupBy("Brand", "bill").agg(
        _total("units", "bigint").alias("units"),
        _total("goods").alias("goods_cost"),
        F.coalesce(F.sum(F.col("goods").cast("double") * F.col("rate")), F.lit(0.0)).alias("freight_cost"),
        _total("unallocated").alias("unallocated"),
    )
    ensure_checkpoint_dir(purchases.sparkSession)
    sums = sums.checkpoint()
    unit = (F.col("goods_cost").cast("double") + F.col("freight_cost")) / F.nullif(F.col("units"), F.lit(0))
    per_brand = sums.where("bill IS NULL").drop("bill", "unallocated").withColumn("landed_unit_cost", unit)
    return per_brand, sums.agg(_total("unallocated").alias("unallocated"))


LANDED_COST_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM purchases),
o AS (SELECT PONumber, SUM(COALESCE(Dollars, 0)) AS v FROM l GROUP BY PONumber),
f AS (SELECT PONumber, SUM(COALESCE(Freight, 0)) AS f FROM ({LATEST_VERSIONS_SQL}) GROUP BY PONumber),
x AS (SELECT l.Brand, COALESCE(l.Quantity, 0) AS q, COALESCE(l.Dollars, 0) AS d,
             CASE WHEN o.v <> 0 THEN CAST(f.f AS DOUBLE) * COALESCE(l.Dollars, 0) / CAST(o.v AS DOUBLE) END AS freight
      FROM l LEFT JOIN o ON l.PONumber = o.PONumber LEFT JOIN f ON l.PONumber = f.PONumber)
SELECT Brand, CAST(SUM(q) AS BIGINT) AS units, CAST(SUM(d) AS DECIMAL(28,2)) AS goods_cost,
       COALESCE(SUM(freight), 0) AS freight_cost,
       CASE WHEN SUM(q) <> 0 THEN (CAST(SUM(d) AS DOUBLE) + COALESCE(SUM(freight), 0)) / SUM(q) END AS landed_unit_cost
FROM x GROUP BY Brand
"""

AGES = {"days_0_30": (0, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "days_over_90": (91, 10**6)}


def payables_aging(invoices: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Open invoices per month end and vendor by age, and how many invoices have no valid date.

    An invoice is repeated only for the month ends at which it is open, at most twelve.
    """
    columns = ["VendorNumber", "InvoiceDate", "PayDate", "Dollars"]
    unkeyed = invoices.where("VendorNumber IS NULL OR PONumber IS NULL").dropDuplicates()
    every = latest_versions(_keyed(invoices)).select(columns).unionByName(unkeyed.select(columns))
    dated = every.withColumns({"invoiced": parse_ymd("InvoiceDate"), "paid": parse_ymd("PayDate")})
    ends = F.array(*[F.last_day(F.lit(f"{year}-{month:02}-01").cast("date")) for month in range(1, 13)])
    is_open = lambda end: (F.col("invoiced") <= end) & (F.col("paid").isNull() | (F.col("paid") > end))
    rows = dated.where("invoiced IS NOT NULL").withColumn("month_end", F.explode(F.filter(ends, is_open)))
    age, dollars = F.datediff("month_end", "invoiced"), F.coalesce("Dollars", F.lit(0))
    parts = [F.sum(F.when(age.between(*days), dollars).otherwise(0)).cast("decimal(28,2)").alias(name) for name, days in AGES.items()]
    total = F.sum(dollars).cast("decimal(28,2)").alias("total_open")
    table = rows.groupBy("month_end", "VendorNumber").agg(F.count("*").alias("invoices"), *parts, total)
    return table, dated.agg(F.count_if(F.col("invoiced").isNull()).alias("undated"))


_DAY = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({0} AS DATE) END"

PAYABLES_AGING_SQL = f"""
WITH i AS (SELECT VendorNumber, InvoiceDate, PayDate, Dollars FROM ({LATEST_VERSIONS_SQL})
           UNION ALL SELECT VendorNumber, InvoiceDate, PayDate, Dollars
           FROM (SELECT DISTINCT * FROM vendor_invoice WHERE VendorNumber IS NULL OR PONumber IS NULL)),
d AS (SELECT VendorNumber, COALESCE(Dollars, 0) AS v, {_DAY.format('InvoiceDate')} AS a, {_DAY.format('PayDate')} AS p FROM i),
m AS (SELECT LAST_DAY(MAKE_DATE(2024, CAST(n AS INTEGER), 1)) AS month_end FROM RANGE(1, 13) t(n)),
o AS (SELECT month_end, VendorNumber, v, month_end - a AS age FROM d, m WHERE a <= month_end AND (p IS NULL OR p > month_end))
SELECT month_end, VendorNumber, COUNT(*) AS invoices,
       CAST(COALESCE(SUM(v) FILTER (age <= 30), 0) AS DECIMAL(28,2)) AS days_0_30,
       CAST(COALESCE(SUM(v) FILTER (age BETWEEN 31 AND 60), 0) AS DECIMAL(28,2)) AS days_31_60,
       CAST(COALESCE(SUM(v) FILTER (age BETWEEN 61 AND 90), 0) AS DECIMAL(28,2)) AS days_61_90,
       CAST(COALESCE(SUM(v) FILTER (age > 90), 0) AS DECIMAL(28,2)) AS days_over_90,
       CAST(SUM(v) AS DECIMAL(28,2)) AS total_open
FROM o GROUP BY month_end, VendorNumber
"""


def stock_shrinkage(
    begin: DataFrame, end: DataFrame, purchases: DataFrame, sold: DataFrame, first_day: str, last_day: str, tolerance: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Items missing more than ``tolerance`` units, and how many items have unknown stock.

    The four tables become quantities in one stream of rows, so one shuffle by item settles
    the balance.  Only items that are short or unknown are stored.
    """
    received = parse_ymd("ReceivingDate").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    parts = {
        "opening_stock": (begin, F.col("onHand"), F.col("onHand").isNull()),
        "received": (purchases, F.when(received, F.col("Quantity")), F.lit(False)),
        "sold": (sold, F.col("SalesQuantity"), F.lit(False)),
        "closing_stock": (end, F.col("onHand"), F.col("onHand").isNull()),
    }
    rows = []
    for name, (table, units, unknown) in parts.items():
        columns = {"Store": F.col("Store"), "part": F.lit(name), "units": units.cast("bigint"), "unknown": unknown}
        rows.append(digested(table.where("InventoryId IS NOT NULL"), InventoryId=F.col("InventoryId"), **columns))
    sums = [F.coalesce(F.sum(F.when(F.col("part") == name, F.col("units"))), F.lit(0)).alias(name) for name in parts]
    items = distinct_rows(rows, "InventoryId").groupBy("InventoryId").agg(F.min("Store").alias("Store"), F.max("unknown").alias("unknown"), *sums)
    missing = F.col("opening_stock") + F.col("received") - F.col("sold") - F.col("closing_stock")
    ensure_checkpoint_dir(begin.sparkSession)
    found = items.withColumn("missing_units", missing).where(F.col("unknown") | (F.col("missing_units") > tolerance)).checkpoint()
    short = found.where(~F.col("unknown")).select("Store", "InventoryId", *parts, "missing_units")
    return short, found.agg(F.count_if("unknown").alias("unknown"))


STOCK_SHRINKAGE_SQL = f"""
WITH r AS (
  SELECT InventoryId, Store, onHand AS o, 0 AS r, 0 AS s, 0 AS c, onHand IS NULL AS u FROM (SELECT DISTINCT * FROM begin_inventory)
  UNION ALL SELECT InventoryId, Store, 0, 0, 0, onHand, onHand IS NULL FROM (SELECT DISTINCT * FROM end_inventory)
  UNION ALL SELECT InventoryId, Store, 0,
         CASE WHEN {_DAY.format('ReceivingDate')} BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' THEN Quantity END, 0, 0, FALSE
         FROM (SELECT DISTINCT * FROM purchases)
  UNION ALL SELECT InventoryId, Store, 0, 0, SalesQuantity, 0, FALSE FROM (SELECT DISTINCT * FROM items_sold)),
i AS (SELECT MIN(Store) AS Store, InventoryId, CAST(COALESCE(SUM(o), 0) AS BIGINT) AS opening_stock,
             CAST(COALESCE(SUM(r), 0) AS BIGINT) AS received, CAST(COALESCE(SUM(s), 0) AS BIGINT) AS sold,
             CAST(COALESCE(SUM(c), 0) AS BIGINT) AS closing_stock
      FROM r WHERE InventoryId IS NOT NULL GROUP BY InventoryId HAVING NOT BOOL_OR(u))
SELECT *, opening_stock + received - sold - closing_stock AS missing_units FROM i
WHERE opening_stock + received - sold - closing_stock > 5
"""


def month_end_accruals(purchases: DataFrame, invoices: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Goods received but not invoiced per month end and vendor, and the received lines without an order number.

    Lines meet once by order.  They are summed per order, vendor and month end from which they
    count before they are repeated for the month ends at which they are open.
    """
    ends = F.array(*[F.last_day(F.lit(f"{year}-{month:02}-01").cast("date")) for month in range(1, 13)])
    since = F.greatest(F.last_day(parse_ymd("ReceivingDate")), F.element_at(ends, 1))
    received = purchases.where(parse_ymd("ReceivingDate").isNotNull())
    columns = {"PONumber": F.col("PONumber"), "VendorNumber": F.col("VendorNumber"), "since": since, "Dollars": F.col("Dollars")}
    lines = distinct_rows([digested(received.where("PONumber IS NOT NULL"), **columns)], "PONumber")
    orders = lines.groupBy("PONumber", "VendorNumber", "since").agg(_total("Dollars").alias("dollars"))
    billed = invoices.where("PONumber IS NOT NULL").groupBy("PONumber").agg(F.min(parse_ymd("InvoiceDate")).alias("billed"))
    is_open = lambda end: (F.col("since") <= end) & (F.col("billed").isNull() | (F.col("billed") > end))
    rows = orders.join(billed, "PONumber", "left").withColumn("month_end", F.explode(F.filter(ends, is_open)))
    per_order = rows.groupBy("month_end", "VendorNumber", "PONumber").agg(F.sum("dollars").alias("dollars"))
    table = per_order.groupBy("month_end", "VendorNumber").agg(F.count("*").alias("open_pos"), _total("dollars").alias("accrued_dollars"))
    unmatched = distinct_rows([digested(received.where("PONumber IS NULL"))])
    return table, unmatched.agg(F.count("*").alias("unmatched"))


MONTH_END_ACCRUALS_SQL = f"""
WITH l AS (SELECT PONumber, VendorNumber, COALESCE(Dollars, 0) AS v, {_DAY.format('ReceivingDate')} AS r
           FROM (SELECT DISTINCT * FROM purchases) WHERE PONumber IS NOT NULL),
b AS (SELECT PONumber, MIN({_DAY.format('InvoiceDate')}) AS billed FROM vendor_invoice GROUP BY PONumber),
m AS (SELECT LAST_DAY(MAKE_DATE(2024, CAST(n AS INTEGER), 1)) AS month_end FROM RANGE(1, 13) t(n))
SELECT month_end, VendorNumber, COUNT(DISTINCT l.PONumber) AS open_pos, CAST(SUM(v) AS DECIMAL(28,2)) AS accrued_dollars
FROM l LEFT JOIN b ON l.PONumber = b.PONumber, m WHERE r <= month_end AND (billed IS NULL OR billed > month_end)
GROUP BY month_end, VendorNumber
"""


def product_profit(sold: DataFrame, landed: DataFrame) -> DataFrame:
    """Units, revenue, landed cost, gross profit and margin of every product sold; ``landed`` comes from ``landed_cost``."""
    columns = {c: F.col(c) for c in ("Brand", "SalesQuantity", "SalesDollars")}
    sales = distinct_rows([digested(sold.where("Brand IS NOT NULL"), **columns)]).groupBy("Brand")
    sales = sales.agg(_total("SalesQuantity", "bigint").alias("units_sold"), _total("SalesDollars").alias("revenue"))
    revenue = F.col("revenue").cast("double")
    profit = sales.join(landed.select("Brand", "landed_unit_cost"), "Brand", "left")
    profit = profit.withColumn("gross_profit", revenue - F.col("units_sold") * F.col("landed_unit_cost"))
    return profit.withColumn("margin_pct", F.col("gross_profit") / F.nullif(revenue, F.lit(0.0)) * 100)


PRODUCT_PROFIT_SQL = f"""
WITH s AS (SELECT Brand, CAST(COALESCE(SUM(SalesQuantity), 0) AS BIGINT) AS units_sold, CAST(COALESCE(SUM(SalesDollars), 0) AS DECIMAL(28,2)) AS revenue
           FROM (SELECT DISTINCT * FROM items_sold) WHERE Brand IS NOT NULL GROUP BY Brand),
p AS (SELECT s.*, landed_unit_cost, CAST(revenue AS DOUBLE) - units_sold * landed_unit_cost AS gross_profit
      FROM s LEFT JOIN ({LANDED_COST_SQL}) c ON s.Brand = c.Brand)
SELECT *, CASE WHEN revenue <> 0 THEN gross_profit / CAST(revenue AS DOUBLE) * 100 END AS margin_pct FROM p
"""
