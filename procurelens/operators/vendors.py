"""One record per vendor number, and invoices that may bill the same delivery twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.dates import parse_ymd, parse_ymd_sql
from procurelens.operators.invoices import LATEST_VERSIONS_SQL, latest_versions


def vendor_master(*sources: DataFrame) -> DataFrame:
    """Usual name, spellings, names and namesakes of every vendor number in the given tables.

    Spellings that differ in case or white space alone are one name.  Namesakes are
    counted between groups of numbers with the same names, so a name that many numbers
    carry never pairs them one by one.
    """
    rows = [s.select("VendorNumber", "VendorName").where("VendorNumber IS NOT NULL") for s in sources]
    counted = [r.groupBy("VendorNumber", "VendorName").count() for r in rows]
    every = counted[0]
    for other in counted[1:]:
        every = every.unionByName(other)
    name = F.lower(F.trim(F.regexp_replace("VendorName", r"[ \t\r\n]+", " ")))
    spelled = every.groupBy("VendorNumber", "VendorName").agg(F.sum("count").alias("n")).withColumn("name", F.nullif(name, F.lit("")))
    known = F.col("name").isNotNull()
    most = F.min(F.when(known, F.struct(-F.col("n"), F.col("VendorName").alias("spelling"))))
    vendors = spelled.groupBy("VendorNumber").agg(
        most["spelling"].alias("vendor_name"), F.count("name").alias("spellings"), F.sort_array(F.collect_set("name")).alias("_names")
    )
    alike = vendors.groupBy("_names").agg(F.count("*").alias("members"))
    named = alike.select("_names", "members", F.explode("_names").alias("name"))
    others = named.select(F.col("_names").alias("_other"), F.col("members").alias("_members"), "name")
    met = named.join(others, "name").select("_names", "_other", "_members").distinct()
    namesakes = met.groupBy("_names").agg((F.sum("_members") - 1).alias("same"))
    joined = vendors.join(namesakes, "_names", "left")
    names = F.size("_names").cast("bigint").alias("names")
    return joined.select("VendorNumber", "vendor_name", "spellings", names, F.coalesce("same", F.lit(0)).alias("same_name_numbers"))


VENDOR_MASTER_SQL = r"""
WITH r AS (SELECT VendorNumber, VendorName FROM purchases UNION ALL SELECT VendorNumber, VendorName FROM vendor_invoice
           UNION ALL SELECT VendorNumber, VendorName FROM purchase_prices),
s AS (SELECT VendorNumber, VendorName, NULLIF(LOWER(TRIM(REGEXP_REPLACE(VendorName, '[ \t\r\n]+', ' ', 'g'))), '') AS name, COUNT(*) AS n
      FROM r WHERE VendorNumber IS NOT NULL GROUP BY ALL),
p AS (SELECT a.VendorNumber, COUNT(DISTINCT b.VendorNumber) AS same FROM s a JOIN s b ON a.name = b.name AND a.VendorNumber <> b.VendorNumber GROUP BY ALL)
SELECT s.VendorNumber, FIRST(VendorName ORDER BY n DESC, VendorName) FILTER (name IS NOT NULL) AS vendor_name,
       COUNT(name) AS spellings, COUNT(DISTINCT name) AS names, COALESCE(ANY_VALUE(same), 0) AS same_name_numbers
FROM s LEFT JOIN p ON s.VendorNumber = p.VendorNumber GROUP BY s.VendorNumber
"""


def double_billing(invoices: DataFrame, days: int = 30) -> DataFrame:
    """Pairs of a vendor's invoices for one amount on different orders, at most ``days`` days apart.

    Invoices meet by vendor, amount and block of days, so an amount that a vendor bills
    all year is compared only with its own weeks.
    """
    dated = latest_versions(invoices).where("Dollars > 0").withColumn("date", parse_ymd("InvoiceDate")).where("date IS NOT NULL")
    block = F.floor(F.unix_date("date") / (days + 1))
    keys = ["VendorNumber", "Dollars"]
    first = dated.select(*keys, F.col("PONumber").alias("first_po"), F.col("date").alias("first_date"), block.alias("block"))
    second = dated.select(*keys, F.col("PONumber").alias("second_po"), F.col("date").alias("second_date"), F.explode(F.array(block, block - 1)).alias("block"))
    later = F.struct("first_date", "first_po") < F.struct("second_date", "second_po")
    pairs = first.join(second, [*keys, "block"]).where(later & (F.datediff("second_date", "first_date") <= days))
    return pairs.select(*keys, "first_po", "first_date", "second_po", "second_date")


DOUBLE_BILLING_SQL = f"""
WITH i AS (SELECT VendorNumber, PONumber, Dollars, {parse_ymd_sql('InvoiceDate')} AS d FROM ({LATEST_VERSIONS_SQL}) WHERE Dollars > 0)
SELECT a.VendorNumber, a.Dollars, a.PONumber AS first_po, a.d AS first_date, b.PONumber AS second_po, b.d AS second_date
FROM i a JOIN i b ON a.VendorNumber = b.VendorNumber AND a.Dollars = b.Dollars
WHERE b.d - a.d BETWEEN 0 AND 30 AND (a.d < b.d OR a.PONumber < b.PONumber)
"""
