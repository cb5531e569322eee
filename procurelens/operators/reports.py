"""Spend, margin and stock reports over the source tables.

Each report is a DataFrame-to-DataFrame function.  Group keys are compared
exactly (case, blanks and accents all count; a NULL key forms its own
group), sums skip NULLs and are NULL when every value is NULL, and repeated
rows count each time.  Top-k reports break ties explicitly so that their
output is fully determined.

Joins that pair rows many-to-many (stock snapshots, prices) are rewritten to
aggregate each side to one row per key *before* joining and to multiply the
partial sums by the partner counts afterwards.  The result equals summing
over all pairs, but the shuffle carries one row per key, a hot key cannot
blow up quadratically, and the join has unique keys on both sides.

Each ``*_SQL`` constant states the same result in plain SQL over the source
tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import null_if_no_values, percentage, percentage_sql
from procurelens.operators.ordering import in_ranges, with_positions
from procurelens.operators.quantiles import quantiles_of
from procurelens.storage import ensure_checkpoint_dir

# --------------------------------------------------------------------------
# Purchases by vendor and product
# --------------------------------------------------------------------------


def vendor_spend(purchases: DataFrame) -> DataFrame:
    """Per VendorName: total spend and units bought (every vendor)."""
    return purchases.groupBy("VendorName").agg(
        F.sum("Dollars").alias("total_purchase_value"),
        F.sum("Quantity").alias("total_items_purchased"),
    )


def top_vendors(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the largest spend; ties to the smaller name, NULL name last."""
    return (
        vendor_spend(purchases)
        .orderBy(F.col("total_purchase_value").desc_nulls_last(), F.col("VendorName").asc_nulls_last())
        .limit(k)
    )


TOP_VENDORS_SQL = """
SELECT VendorName,
       CAST(SUM(Dollars) AS DECIMAL(28,2)) AS total_purchase_value,
       CAST(SUM(Quantity) AS BIGINT) AS total_items_purchased
FROM purchases
GROUP BY VendorName
ORDER BY total_purchase_value DESC NULLS LAST, VendorName ASC NULLS LAST
LIMIT 10
"""


def top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` descriptions bought in the largest quantity, with their cost."""
    return (
        purchases.groupBy("Description")
        .agg(
            F.sum("Quantity").alias("total_quantity_purchased"),
            F.sum("Dollars").alias("total_purchase_cost"),
        )
        .orderBy(F.col("total_quantity_purchased").desc_nulls_last(), F.col("Description").asc_nulls_last())
        .limit(k)
    )


TOP_PRODUCTS_SQL = """
SELECT Description,
       CAST(SUM(Quantity) AS BIGINT) AS total_quantity_purchased,
       CAST(SUM(Dollars) AS DECIMAL(28,2)) AS total_purchase_cost
FROM purchases
GROUP BY Description
ORDER BY total_quantity_purchased DESC NULLS LAST, Description ASC NULLS LAST
LIMIT 10
"""


def product_spend(purchases: DataFrame) -> DataFrame:
    """Total spend per description, largest first: the input to an ABC review."""
    return (
        purchases.groupBy("Description")
        .agg(F.sum("Dollars").alias("total_purchase_value"))
        .orderBy(F.col("total_purchase_value").desc_nulls_last(), F.col("Description").asc_nulls_last())
    )


PRODUCT_SPEND_SQL = """
SELECT Description, CAST(SUM(Dollars) AS DECIMAL(28,2)) AS total_purchase_value
FROM purchases
GROUP BY Description
"""


def vendor_dependency(purchases: DataFrame) -> DataFrame:
    """Per vendor: distinct non-null descriptions supplied and total spend."""
    return (
        purchases.groupBy("VendorName")
        .agg(
            F.count_distinct("Description").alias("number_of_products"),
            F.sum("Dollars").alias("total_purchase_value"),
        )
        .orderBy(F.col("total_purchase_value").desc_nulls_last(), F.col("VendorName").asc_nulls_last())
    )


VENDOR_DEPENDENCY_SQL = """
SELECT VendorName,
       CAST(COUNT(DISTINCT Description) AS BIGINT) AS number_of_products,
       CAST(SUM(Dollars) AS DECIMAL(28,2)) AS total_purchase_value
FROM purchases
GROUP BY VendorName
"""


def _spend_by_description(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("Description").agg(F.sum("Dollars").alias("total_value"))


def product_rank(purchases: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every description ranked by spend, rank with gaps; NULL totals share the last rank.

    Only the distinct totals are ranked, each with its number of descriptions, and then
    joined back.  So descriptions with equal spend never have to meet in one task.
    """
    ensure_checkpoint_dir(purchases.sparkSession)
    spend = _spend_by_description(purchases).checkpoint()  # one row per description, read twice
    order = [F.col("total_value").desc_nulls_last()]
    totals = in_ranges(spend.groupBy("total_value").agg(F.count("*").alias("n")), order, ranges)
    placed = with_positions(totals, order, "__b", running=["n"])
    ranks = placed.select(F.col("total_value").alias("__total"), (F.col("cum_n") - F.col("n") + 1).cast("int").alias("product_rank"))
    ranked = spend.join(ranks, F.col("total_value").eqNullSafe(F.col("__total")))
    return ranked.select("Description", "total_value", "product_rank")


PRODUCT_RANK_SQL = """
SELECT Description, total_value,
       CAST(RANK() OVER (ORDER BY total_value DESC NULLS LAST) AS INTEGER) AS product_rank
FROM (SELECT Description, CAST(SUM(Dollars) AS DECIMAL(28,2)) AS total_value
      FROM purchases GROUP BY Description)
"""


def pareto_share(purchases: DataFrame, ranges: int | None = None) -> DataFrame:
    """Descriptions by spend with each one's share and the running cumulative share.

    Groups with a NULL total are left out.  Position follows spend descending,
    ties by description.  The running sum is exact (decimal) and computed
    per range of the order in parallel.
    """
    order = [F.col("total_value").desc(), F.col("Description").asc_nulls_last()]
    totals = in_ranges(_spend_by_description(purchases).where(F.col("total_value").isNotNull()), order, ranges)
    positioned = with_positions(totals, order=order, bucket="__b", running=["total_value"])
    # the grand total is one number
    grand_total = totals.agg(F.sum("total_value")).first()[0]
    joined = positioned.withColumn("grand", F.lit(grand_total).cast("decimal(38,2)"))
    return joined.select(
        "Description",
        "total_value",
        F.col("position").cast("long").alias("position"),
        F.try_divide(F.col("total_value").cast("double"), F.col("grand").cast("double")).alias("share"),
        F.try_divide(F.col("cum_total_value").cast("double"), F.col("grand").cast("double")).alias(
            "cumulative_share"
        ),
    )


PARETO_SHARE_SQL = """
WITH t AS (
  SELECT Description, CAST(SUM(Dollars) AS DECIMAL(28,2)) AS total_value
  FROM purchases GROUP BY Description HAVING SUM(Dollars) IS NOT NULL
), g AS (SELECT SUM(total_value) AS grand FROM t)
SELECT Description, total_value,
       CAST(ROW_NUMBER() OVER (ORDER BY total_value DESC, Description ASC NULLS LAST) AS BIGINT) AS position,
       CASE WHEN grand <> 0 THEN CAST(total_value AS DOUBLE) / CAST(grand AS DOUBLE) END AS share,
       CASE WHEN grand <> 0 THEN CAST(SUM(total_value) OVER (ORDER BY total_value DESC, Description ASC NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / CAST(grand AS DOUBLE) END AS cumulative_share
FROM t, g
"""


def abc_classes(pareto: DataFrame, a: float = 0.80, b: float = 0.95) -> DataFrame:
    """ABC class from the spend share of the products ranked ahead of each one.

    'A' while the share before it is under ``a`` (so the top product is always
    A), 'B' while under ``b``, else 'C'.
    """
    before = F.col("cumulative_share") - F.col("share")
    return pareto.select(
        "Description",
        "total_value",
        "cumulative_share",
        F.when(before < a, "A").when(before < b, "B").otherwise("C").alias("abc_class"),
    )


ABC_CLASSES_SQL = f"""
SELECT Description, total_value, cumulative_share,
       CASE WHEN cumulative_share - share < 0.8 THEN 'A'
            WHEN cumulative_share - share < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ({PARETO_SHARE_SQL})
"""

# --------------------------------------------------------------------------
# Freight share by vendor
# --------------------------------------------------------------------------


def vendor_freight_share(invoices: DataFrame) -> DataFrame:
    """Per VendorName: invoiced value, freight and freight as a percentage of value."""
    return (
        invoices.groupBy("VendorName")
        .agg(F.sum("Dollars").alias("total_invoice_value"), F.sum("Freight").alias("total_freight_cost"))
        .withColumn("freight_percentage", percentage(F.col("total_freight_cost"), F.col("total_invoice_value")))
    )


VENDOR_FREIGHT_SHARE_SQL = f"""
SELECT VendorName,
       CAST(SUM(Dollars) AS DECIMAL(28,2)) AS total_invoice_value,
       CAST(SUM(Freight) AS DECIMAL(28,2)) AS total_freight_cost,
       {percentage_sql('SUM(Freight)', 'SUM(Dollars)')} AS freight_percentage
FROM vendor_invoice
GROUP BY VendorName
"""


def vendor_freight_share_page(invoices: DataFrame, k: int | None = 15) -> DataFrame:
    """The dashboard table: ``k`` vendors (None: all) with positive value and the highest freight share."""
    page = (
        vendor_freight_share(invoices)
        .where(F.col("total_invoice_value") > 0)
        .orderBy(F.col("freight_percentage").desc_nulls_last(), F.col("VendorName").asc_nulls_last())
    )
    return page if k is None else page.limit(k)


VENDOR_FREIGHT_SHARE_PAGE_SQL = f"""
SELECT * FROM ({VENDOR_FREIGHT_SHARE_SQL})
WHERE total_invoice_value > 0
ORDER BY freight_percentage DESC NULLS LAST, VendorName ASC NULLS LAST
LIMIT 15
"""


def freight_share_summary(page: DataFrame) -> DataFrame:
    """One-row summary of the dashboard freight table.

    ``page`` holds at most k rows (the top-k vendors), so the exact median
    over an unpartitioned window touches only those rows.
    """
    pct = F.col("freight_percentage")
    with_median = page.withColumn("__m", F.median(pct).over(Window.partitionBy()))
    # worst vendor: largest percentage, ties to the smaller name, a missing name last
    name = F.col("VendorName")
    worst_key = F.when(pct.isNotNull(), F.struct((-pct).alias("neg_pct"), name.isNull().alias("nameless"), name.alias("name")))
    return with_median.agg(
        F.count(F.lit(1)).cast("long").alias("vendors"),
        F.max("__m").alias("median_percentage"),
        F.count_if(pct > F.col("__m")).cast("long").alias("above_median"),
        F.avg(pct).alias("mean_percentage"),
        F.min_by("VendorName", worst_key).alias("worst_vendor"),
        F.min_by(pct, worst_key).alias("worst_percentage"),
    )


FREIGHT_SHARE_SUMMARY_SQL = f"""
WITH page AS ({VENDOR_FREIGHT_SHARE_PAGE_SQL}),
s AS (SELECT CAST(COUNT(*) AS BIGINT) AS vendors,
             MEDIAN(freight_percentage) AS median_percentage,
             AVG(freight_percentage) AS mean_percentage FROM page),
w AS (SELECT VendorName AS worst_vendor, freight_percentage AS worst_percentage FROM page
      WHERE freight_percentage IS NOT NULL
      ORDER BY freight_percentage DESC, VendorName ASC NULLS LAST LIMIT 1)
SELECT s.vendors, s.median_percentage,
       CAST((SELECT COUNT(*) FROM page WHERE freight_percentage > s.median_percentage) AS BIGINT) AS above_median,
       s.mean_percentage, w.worst_vendor, w.worst_percentage
FROM s LEFT JOIN w ON TRUE
"""

# --------------------------------------------------------------------------
# Margins against the price list
# --------------------------------------------------------------------------


def _margin_candidates(purchases: DataFrame, prices: DataFrame, k: int, distinct: bool) -> DataFrame:
    # Collapse both sides to distinct (Description, price) values with their
    # multiplicities, keep the k best of each side per description (a pair's
    # rank can only improve with a cheaper line or a dearer list price), and
    # pair what is left.  The shuffle carries distinct prices, not lines.
    lines = (
        purchases.where(F.col("Description").isNotNull())
        .groupBy("Description", "PurchasePrice")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    listed = (
        prices.where(F.col("Description").isNotNull())
        .groupBy("Description", F.col("Price").alias("retail_price"))
        .agg(F.count(F.lit(1)).alias("n_prices"))
    )
    by_line = Window.partitionBy("Description").orderBy(F.col("PurchasePrice").asc_nulls_last())
    by_price = Window.partitionBy("Description").orderBy(F.col("retail_price").desc_nulls_last())
    lines = lines.withColumn("__r", F.row_number().over(by_line)).where(F.col("__r") <= k).drop("__r")
    listed = listed.withColumn("__r", F.row_number().over(by_price)).where(F.col("__r") <= k).drop("__r")
    pairs = lines.join(listed, "Description").select(
        "Description",
        "PurchasePrice",
        "retail_price",
        (F.col("retail_price") - F.col("PurchasePrice")).alias("potential_profit"),
        (F.lit(1) if distinct else F.col("n_lines") * F.col("n_prices")).cast("long").alias("copies"),
    )
    return pairs


def _margin_order() -> list:
    return [
        F.col("potential_profit").desc_nulls_last(),
        F.col("Description").asc_nulls_last(),
        F.col("PurchasePrice").asc_nulls_last(),
        F.col("retail_price").desc_nulls_last(),
    ]


def top_margins(purchases: DataFrame, prices: DataFrame, k: int = 10, distinct: bool = False) -> DataFrame:
    """The ``k`` (line, list price) pairs of equal description with the largest price gap.

    With ``distinct=False`` every pair counts, so repeated lines and repeated
    list rows multiply and one product may fill the list.  ``distinct=True``
    returns distinct (Description, PurchasePrice, retail_price) rows instead.
    """
    pairs = _margin_candidates(purchases, prices, k, distinct)
    best = pairs.orderBy(*_margin_order()).limit(k)
    expanded = best.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.least(F.col("copies"), F.lit(k)))))
    return expanded.orderBy(*_margin_order()).limit(k).select(
        "Description", "PurchasePrice", "retail_price", "potential_profit"
    )


TOP_MARGINS_SQL = """
SELECT p.Description, p.PurchasePrice, pp.Price AS retail_price,
       CAST(pp.Price - p.PurchasePrice AS DECIMAL(19,2)) AS potential_profit
FROM purchases p JOIN purchase_prices pp ON p.Description = pp.Description
ORDER BY potential_profit DESC NULLS LAST, p.Description ASC NULLS LAST,
         p.PurchasePrice ASC NULLS LAST, retail_price DESC NULLS LAST
LIMIT 10
"""

TOP_MARGINS_DISTINCT_SQL = """
SELECT DISTINCT p.Description, p.PurchasePrice, pp.Price AS retail_price,
       CAST(pp.Price - p.PurchasePrice AS DECIMAL(19,2)) AS potential_profit
FROM purchases p JOIN purchase_prices pp ON p.Description = pp.Description
ORDER BY potential_profit DESC NULLS LAST, p.Description ASC NULLS LAST,
         p.PurchasePrice ASC NULLS LAST, retail_price DESC NULLS LAST
LIMIT 10
"""

# --------------------------------------------------------------------------
# Stock snapshots
# --------------------------------------------------------------------------


def _closing_by_item(end: DataFrame) -> DataFrame:
    return (
        end.where(F.col("InventoryId").isNotNull())
        .groupBy("InventoryId")
        .agg(
            F.count(F.lit(1)).alias("e_rows"),
            F.sum("onHand").alias("e_sum"),
            F.count("onHand").alias("e_nn"),
        )
    )


def _opening_by_item(begin: DataFrame, group: str) -> DataFrame:
    return (
        begin.where(F.col("InventoryId").isNotNull())
        .groupBy("InventoryId", group)
        .agg(
            F.count(F.lit(1)).alias("b_rows"),
            F.sum("onHand").alias("b_sum"),
            F.count("onHand").alias("b_nn"),
        )
    )


def _stock_pairs(begin: DataFrame, end: DataFrame, group: str) -> DataFrame:
    """Per ``group`` of the opening row: stock sums over all (opening, closing) pairs of equal id."""
    joined = _opening_by_item(begin, group).join(_closing_by_item(end), "InventoryId")
    return joined.groupBy(group).agg(
        null_if_no_values(F.sum(F.col("b_sum") * F.col("e_rows")), F.sum(F.col("b_nn") * F.col("e_rows"))).alias(
            "beginning_inventory"
        ),
        null_if_no_values(F.sum(F.col("e_sum") * F.col("b_rows")), F.sum(F.col("e_nn") * F.col("b_rows"))).alias(
            "ending_inventory"
        ),
    )


def inventory_change_by_store(begin: DataFrame, end: DataFrame) -> DataFrame:
    """Per opening Store: opening and closing stock over items in both snapshots, and the change."""
    return (
        _stock_pairs(begin, end, "Store")
        .withColumn("inventory_change", F.col("ending_inventory") - F.col("beginning_inventory"))
        .select(
            "Store",
            F.col("beginning_inventory").cast("long"),
            F.col("ending_inventory").cast("long"),
            F.col("inventory_change").cast("long"),
        )
    )


INVENTORY_CHANGE_BY_STORE_SQL = """
SELECT b.Store,
       CAST(SUM(b.onHand) AS BIGINT) AS beginning_inventory,
       CAST(SUM(e.onHand) AS BIGINT) AS ending_inventory,
       CAST(SUM(e.onHand) - SUM(b.onHand) AS BIGINT) AS inventory_change
FROM begin_inventory b JOIN end_inventory e ON b.InventoryId = e.InventoryId
GROUP BY b.Store
"""


def inventory_change_top(change: DataFrame, k: int | None = 15) -> DataFrame:
    ordered = change.orderBy(F.col("inventory_change").desc_nulls_last(), F.col("Store").asc_nulls_last())
    return ordered if k is None else ordered.limit(k)


def inventory_change_summary(change: DataFrame, k: int = 15) -> DataFrame:
    """Over the ``k`` stores with the largest change: count, gaining, losing, largest change."""
    top = inventory_change_top(change, k)
    ch = F.col("inventory_change")
    return top.agg(
        F.count(F.lit(1)).cast("long").alias("stores"),
        F.count_if(ch > 0).cast("long").alias("stores_gaining"),
        F.count_if(ch < 0).cast("long").alias("stores_losing"),
        F.max(ch).cast("long").alias("largest_change"),
    )


INVENTORY_CHANGE_SUMMARY_SQL = f"""
WITH top AS (SELECT * FROM ({INVENTORY_CHANGE_BY_STORE_SQL})
             ORDER BY inventory_change DESC NULLS LAST, Store ASC NULLS LAST LIMIT 15)
SELECT CAST(COUNT(*) AS BIGINT) AS stores,
       CAST(COUNT(*) FILTER (WHERE inventory_change > 0) AS BIGINT) AS stores_gaining,
       CAST(COUNT(*) FILTER (WHERE inventory_change < 0) AS BIGINT) AS stores_losing,
       CAST(MAX(inventory_change) AS BIGINT) AS largest_change
FROM top
"""


def inventory_turnover(begin: DataFrame, end: DataFrame) -> DataFrame:
    """Per opening Description: opening and closing stock over matched items, and the stock used."""
    return (
        _stock_pairs(begin, end, "Description")
        .withColumn("inventory_used", F.col("beginning_inventory") - F.col("ending_inventory"))
        .select(
            "Description",
            F.col("beginning_inventory").cast("long"),
            F.col("ending_inventory").cast("long"),
            F.col("inventory_used").cast("long"),
        )
    )


INVENTORY_TURNOVER_SQL = """
SELECT b.Description,
       CAST(SUM(b.onHand) AS BIGINT) AS beginning_inventory,
       CAST(SUM(e.onHand) AS BIGINT) AS ending_inventory,
       CAST(SUM(b.onHand) - SUM(e.onHand) AS BIGINT) AS inventory_used
FROM begin_inventory b JOIN end_inventory e ON b.InventoryId = e.InventoryId
GROUP BY b.Description
"""


def _purchases_by_item(purchases: DataFrame) -> DataFrame:
    return (
        purchases.where(F.col("InventoryId").isNotNull())
        .groupBy("InventoryId")
        .agg(
            F.count(F.lit(1)).alias("p_rows"),
            F.sum("Quantity").alias("p_sum"),
            F.count("Quantity").alias("p_nn"),
        )
    )


def estimated_sales(begin: DataFrame, end: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` descriptions by opening + purchased - closing, summed as the row-level join does.

    Joining every purchase line to every (opening, closing) pair counts each
    stock figure once per matching line; this reproduces those sums from
    per-item aggregates (stock times line count, quantity times pair count)
    without materialising the fan-out.
    """
    items = (
        _opening_by_item(begin, "Description")
        .join(_closing_by_item(end), "InventoryId")
        .join(_purchases_by_item(purchases), "InventoryId", "left")
    )
    lines = F.greatest(F.coalesce(F.col("p_rows"), F.lit(0)), F.lit(1))
    pairs = F.col("b_rows") * F.col("e_rows")
    agg = items.groupBy("Description").agg(
        null_if_no_values(F.sum(F.col("b_sum") * F.col("e_rows") * lines), F.sum(F.col("b_nn") * F.col("e_rows") * lines)).alias(
            "beginning_inventory"
        ),
        null_if_no_values(F.sum(F.col("e_sum") * F.col("b_rows") * lines), F.sum(F.col("e_nn") * F.col("b_rows") * lines)).alias(
            "ending_inventory"
        ),
        null_if_no_values(F.sum(F.col("p_sum") * pairs), F.sum(F.coalesce(F.col("p_nn"), F.lit(0)) * pairs)).alias(
            "total_purchased"
        ),
    )
    result = agg.withColumn(
        "estimated_sales", F.col("beginning_inventory") + F.col("total_purchased") - F.col("ending_inventory")
    )
    return (
        result.select(
            "Description",
            *[F.col(c).cast("long").alias(c) for c in ("beginning_inventory", "ending_inventory", "total_purchased", "estimated_sales")],
        )
        .orderBy(F.col("estimated_sales").desc_nulls_last(), F.col("Description").asc_nulls_last())
        .limit(k)
    )


ESTIMATED_SALES_SQL = """
SELECT b.Description,
       CAST(SUM(b.onHand) AS BIGINT) AS beginning_inventory,
       CAST(SUM(e.onHand) AS BIGINT) AS ending_inventory,
       CAST(SUM(p.Quantity) AS BIGINT) AS total_purchased,
       CAST(SUM(b.onHand) + SUM(p.Quantity) - SUM(e.onHand) AS BIGINT) AS estimated_sales
FROM begin_inventory b
JOIN end_inventory e ON b.InventoryId = e.InventoryId
LEFT JOIN purchases p ON b.InventoryId = p.InventoryId
GROUP BY b.Description
ORDER BY estimated_sales DESC NULLS LAST, b.Description ASC NULLS LAST
LIMIT 10
"""


def estimated_sales_per_item(begin: DataFrame, end: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` descriptions by estimated sales with each stock pair counted once.

    Each (opening, closing) pair of equal id adds its item's purchased units
    (0 when the item was never bought); all-NULL sums count as 0.
    """
    items = (
        _opening_by_item(begin, "Description")
        .join(_closing_by_item(end), "InventoryId")
        .join(_purchases_by_item(purchases), "InventoryId", "left")
    )
    pairs = F.col("b_rows") * F.col("e_rows")
    agg = items.groupBy("Description").agg(
        F.coalesce(F.sum(F.col("b_sum") * F.col("e_rows")), F.lit(0)).alias("beginning_inventory"),
        F.coalesce(F.sum(F.col("e_sum") * F.col("b_rows")), F.lit(0)).alias("ending_inventory"),
        F.coalesce(F.sum(F.coalesce(F.col("p_sum"), F.lit(0)) * pairs), F.lit(0)).alias("total_purchased"),
    )
    result = agg.withColumn(
        "estimated_sales", F.col("beginning_inventory") + F.col("total_purchased") - F.col("ending_inventory")
    )
    return (
        result.select(
            "Description",
            *[F.col(c).cast("long").alias(c) for c in ("beginning_inventory", "ending_inventory", "total_purchased", "estimated_sales")],
        )
        .orderBy(F.col("estimated_sales").desc_nulls_last(), F.col("Description").asc_nulls_last())
        .limit(k)
    )


ESTIMATED_SALES_PER_ITEM_SQL = """
WITH p AS (SELECT InventoryId, SUM(Quantity) AS purchased FROM purchases
           WHERE InventoryId IS NOT NULL GROUP BY InventoryId),
pairs AS (
  SELECT b.Description, b.onHand AS b_on, e.onHand AS e_on, COALESCE(p.purchased, 0) AS purchased
  FROM begin_inventory b JOIN end_inventory e ON b.InventoryId = e.InventoryId
  LEFT JOIN p ON b.InventoryId = p.InventoryId)
SELECT Description,
       CAST(COALESCE(SUM(b_on), 0) AS BIGINT) AS beginning_inventory,
       CAST(COALESCE(SUM(e_on), 0) AS BIGINT) AS ending_inventory,
       CAST(COALESCE(SUM(purchased), 0) AS BIGINT) AS total_purchased,
       CAST(COALESCE(SUM(b_on), 0) + COALESCE(SUM(purchased), 0) - COALESCE(SUM(e_on), 0) AS BIGINT) AS estimated_sales
FROM pairs
GROUP BY Description
ORDER BY estimated_sales DESC NULLS LAST, Description ASC NULLS LAST
LIMIT 10
"""


def stock_value_by_store(begin: DataFrame, end: DataFrame) -> DataFrame:
    """Per snapshot and Store: stock rows, units, shelf value, and items held below zero.

    ``stock_value`` sums onHand x Price (NULL when no row has both); items
    below zero flag shrinkage or counting errors.  Both snapshots are read in
    one union and aggregated in one pass.
    """
    cols = ["Store", "onHand", "Price"]
    stock = begin.select(F.lit("begin").alias("snapshot"), *cols).unionByName(
        end.select(F.lit("end").alias("snapshot"), *cols)
    )
    return stock.groupBy("snapshot", "Store").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.sum("onHand").cast("long").alias("units"),
        F.sum(F.col("onHand") * F.col("Price")).cast("decimal(38,2)").alias("stock_value"),
        F.count_if(F.col("onHand") < 0).cast("long").alias("items_below_zero"),
    )


STOCK_VALUE_BY_STORE_SQL = """
WITH s AS (SELECT 'begin' AS snapshot, Store, onHand, Price FROM begin_inventory
           UNION ALL SELECT 'end', Store, onHand, Price FROM end_inventory)
SELECT snapshot, Store, CAST(COUNT(*) AS BIGINT) AS items, CAST(SUM(onHand) AS BIGINT) AS units,
       CAST(SUM(onHand * Price) AS DECIMAL(38,2)) AS stock_value,
       CAST(COUNT(*) FILTER (WHERE onHand < 0) AS BIGINT) AS items_below_zero
FROM s GROUP BY snapshot, Store
"""


def dashboard_summary_all(shares: DataFrame, changes: DataFrame) -> DataFrame:
    """One row over all vendors with a freight percentage and all stores with a stock change."""
    percentage_, change = F.col("freight_percentage"), F.col("inventory_change")
    shares = shares.where(percentage_.isNotNull())
    median = quantiles_of(shares, "freight_percentage", [0.5])[0]
    worst = F.struct((-percentage_).alias("p"), F.col("VendorName").isNull().alias("unnamed"), F.col("VendorName").alias("name"))
    vendors = shares.agg(
        F.count("*").alias("vendors"),
        F.lit(median).cast("double").alias("median_percentage"),
        F.count_if(percentage_ > F.lit(median)).alias("above_median"),
        F.avg(percentage_).alias("mean_percentage"),
        F.min(worst)["name"].alias("worst_vendor"),
        F.max(percentage_).alias("worst_percentage"),
    )
    stores = changes.where(change.isNotNull()).agg(
        F.count("*").alias("stores"),
        F.count_if(change > 0).alias("stores_gaining"),
        F.count_if(change < 0).alias("stores_losing"),
        F.max(change).cast("bigint").alias("largest_change"),
        F.min(change).cast("bigint").alias("smallest_change"),
    )
    return vendors.join(stores)  # one row each


DASHBOARD_SUMMARY_ALL_SQL = f"""
WITH v AS (SELECT * FROM ({VENDOR_FREIGHT_SHARE_SQL}) WHERE total_invoice_value > 0 AND freight_percentage IS NOT NULL),
m AS (SELECT MEDIAN(freight_percentage) AS median FROM v),
s AS (SELECT * FROM ({INVENTORY_CHANGE_BY_STORE_SQL}) WHERE inventory_change IS NOT NULL)
SELECT (SELECT COUNT(*) FROM v) AS vendors, (SELECT median FROM m) AS median_percentage,
       (SELECT COUNT(*) FROM v, m WHERE freight_percentage > median) AS above_median,
       (SELECT AVG(freight_percentage) FROM v) AS mean_percentage,
       (SELECT VendorName FROM v ORDER BY freight_percentage DESC, VendorName NULLS LAST LIMIT 1) AS worst_vendor,
       (SELECT MAX(freight_percentage) FROM v) AS worst_percentage,
       COUNT(*) AS stores, COUNT(*) FILTER (inventory_change > 0) AS stores_gaining,
       COUNT(*) FILTER (inventory_change < 0) AS stores_losing,
       CAST(MAX(inventory_change) AS BIGINT) AS largest_change, CAST(MIN(inventory_change) AS BIGINT) AS smallest_change
FROM s
"""
