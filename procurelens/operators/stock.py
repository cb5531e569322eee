"""Running stock of store items: what to reorder or move, what stock-outs cost, and what is left at cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.dates import parse_ymd, parse_ymd_sql
from procurelens.operators.distinct import DIGEST, digested, distinct_rows


def _day(text: str) -> Column:
    return F.lit(text).cast("date")


def _item_rows(table: DataFrame, **columns: Column) -> DataFrame:
    """Rows of known items with the given columns beside the item, for ``_by_item``."""
    return digested(table.where("InventoryId IS NOT NULL"), InventoryId=F.col("InventoryId"), **columns)


def _by_item(*parts: DataFrame) -> DataFrame:
    """The parts' rows, exact copies once, each item's in one partition.

    Copies are of one item, which has few rows, so half of the digest tells its rows apart.
    """
    return distinct_rows([part.withColumn("part", F.lit(i)).drop(DIGEST[1]) for i, part in enumerate(parts)], "InventoryId").drop("part")


def _sum(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def stock_ledger(begin: DataFrame, purchases: DataFrame, sold: DataFrame, first_day: str, last_day: str) -> tuple[DataFrame, DataFrame]:
    """Receipts, sales and balance per item and day of movement, and how many movements have no valid date.

    Opening stock is a row before an item's first day, so it needs no join, and rows are
    moved once.  Movements are summed per day first: the running total then meets one row a
    day and item, however often an item moves.
    """
    moves = (
        _item_rows(purchases, movement_date=parse_ymd("ReceivingDate"), received=F.col("Quantity")),
        _item_rows(sold, movement_date=parse_ymd("SalesDate"), sold=F.col("SalesQuantity")),
    )
    dated = [m.where(F.col("movement_date").between(_day(first_day), _day(last_day))) for m in moves]
    opening = _item_rows(begin, movement_date=F.lit(None).cast("date"), opening=F.col("onHand"))
    days = _by_item(*dated, opening).groupBy("InventoryId", "movement_date")
    days = days.agg(_sum("received").alias("received"), _sum("sold").alias("sold"), _sum("opening").alias("opening"))
    item = Window.partitionBy("InventoryId").orderBy(F.asc_nulls_first("movement_date"))
    balance = F.sum(F.col("opening") + F.col("received") - F.col("sold")).over(item.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.lead("movement_date").over(item), F.date_add(_day(last_day), 1))
    ledger = days.withColumns({"balance": balance, "days_held": F.datediff(until, "movement_date")}).where("movement_date IS NOT NULL")
    undated = _by_item(*[m.where("movement_date IS NULL") for m in moves]).agg(F.count("*").alias("undated"))
    return ledger.select("InventoryId", "movement_date", "received", "sold", "balance", "days_held"), undated


STOCK_LEDGER_SQL = f"""
WITH m AS (
  SELECT InventoryId, {parse_ymd_sql('ReceivingDate')} AS movement_date, COALESCE(Quantity, 0) AS r, 0 AS s FROM (SELECT DISTINCT * FROM purchases)
  UNION ALL SELECT InventoryId, {parse_ymd_sql('SalesDate')}, 0, COALESCE(SalesQuantity, 0) FROM (SELECT DISTINCT * FROM items_sold)),
d AS (SELECT InventoryId, movement_date, CAST(SUM(r) AS BIGINT) AS received, CAST(SUM(s) AS BIGINT) AS sold FROM m
      WHERE InventoryId IS NOT NULL AND movement_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL),
o AS (SELECT InventoryId, SUM(onHand) AS units FROM (SELECT DISTINCT * FROM begin_inventory) GROUP BY InventoryId)
SELECT d.InventoryId, movement_date, received, sold,
       CAST(COALESCE(units, 0) + SUM(received - sold) OVER (PARTITION BY d.InventoryId ORDER BY movement_date) AS BIGINT) AS balance,
       COALESCE(LEAD(movement_date) OVER (PARTITION BY d.InventoryId ORDER BY movement_date), DATE '2025-01-01') - movement_date AS days_held
FROM d LEFT JOIN o ON d.InventoryId = o.InventoryId
"""


def reorder_plan(end: DataFrame, purchases: DataFrame, sold: DataFrame, last_day: str, days: int = 90) -> DataFrame:
    """Stock, open orders, daily sales, supply time and units short of every stocked item.

    Sales count over the last ``days`` days, and only these are moved.  The three tables are
    stacked, so one shuffle by item brings everything together.
    """
    received, ordered, today = parse_ymd("ReceivingDate"), parse_ymd("PODate"), _day(last_day)
    recent = parse_ymd("SalesDate").between(F.date_sub(today, days - 1), today)
    rows = _by_item(
        _item_rows(end, stocked=F.lit(True), stock=F.col("onHand")),
        _item_rows(purchases, coming=F.when(received <= today, None).otherwise(F.col("Quantity")), lead=F.datediff(received, ordered)),
        _item_rows(sold.where(recent), units=F.col("SalesQuantity")),
    )
    sums = rows.groupBy("InventoryId").agg(
        F.max("stocked").alias("stocked"),
        F.sum("stock").alias("on_hand"),
        _sum("coming").alias("on_order"),
        (_sum("units") / F.lit(days)).alias("daily_sales"),
        F.avg("lead").alias("lead_days"),
    )
    available = F.col("on_hand") + F.col("on_order")
    short = F.col("daily_sales") * F.col("lead_days") - available
    # greatest() skips nulls, and an unknown part must leave the result unknown.
    plan = sums.where("stocked").withColumns(
        {"cover_days": available / F.nullif(F.col("daily_sales"), F.lit(0.0)), "units_short": F.when(short.isNotNull(), F.greatest(short, F.lit(0.0)))}
    )
    return plan.drop("stocked")


REORDER_PLAN_SQL = f"""
WITH e AS (SELECT InventoryId, CAST(SUM(onHand) AS BIGINT) AS on_hand FROM (SELECT DISTINCT * FROM end_inventory)
           WHERE InventoryId IS NOT NULL GROUP BY InventoryId),
l AS (SELECT InventoryId, Quantity, {parse_ymd_sql('ReceivingDate')} AS r, {parse_ymd_sql('PODate')} AS p FROM (SELECT DISTINCT * FROM purchases)),
p AS (SELECT InventoryId, SUM(Quantity) FILTER (r IS NULL OR r > DATE '2024-12-31') AS q, AVG(r - p) AS lead_days FROM l GROUP BY InventoryId),
s AS (SELECT InventoryId, SUM(SalesQuantity) AS q FROM (SELECT DISTINCT * FROM items_sold)
      WHERE {parse_ymd_sql('SalesDate')} BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY InventoryId),
a AS (SELECT e.InventoryId, on_hand, CAST(COALESCE(p.q, 0) AS BIGINT) AS on_order, CAST(COALESCE(s.q, 0) AS DOUBLE) / 90 AS daily_sales, lead_days
      FROM e LEFT JOIN p ON e.InventoryId = p.InventoryId LEFT JOIN s ON e.InventoryId = s.InventoryId)
SELECT *, CASE WHEN daily_sales <> 0 THEN (on_hand + on_order) / daily_sales END AS cover_days,
       CASE WHEN daily_sales * lead_days - on_hand - on_order < 0 THEN 0 ELSE daily_sales * lead_days - on_hand - on_order END AS units_short
FROM a
"""


def lost_sales(ledger: DataFrame, sold: DataFrame) -> DataFrame:
    """Units and revenue that items without stock would probably have sold, at their usual pace and price.

    ``ledger`` is ``stock_ledger``'s.  Days without stock count in the pace too, so the
    loss is not overstated.  Both sides are summed per item before they meet.
    """
    held = ledger.select("InventoryId", "days_held", "sold", F.when(F.col("balance") <= 0, F.col("days_held")).alias("empty"))
    pace = held.groupBy("InventoryId").agg(_sum("empty").alias("empty_days"), (F.sum("sold") / F.sum("days_held")).alias("daily_sales"))
    priced = sold.where("SalesDollars IS NOT NULL AND SalesQuantity IS NOT NULL")
    priced = _by_item(_item_rows(priced, dollars=F.col("SalesDollars"), units=F.col("SalesQuantity")))
    price = (F.sum("dollars").cast("double") / F.nullif(F.sum("units"), F.lit(0))).alias("unit_price")
    lost = pace.where("empty_days > 0").join(priced.groupBy("InventoryId").agg(price), "InventoryId", "left")
    lost = lost.withColumn("lost_units", F.col("daily_sales") * F.col("empty_days"))
    revenue = F.when(F.col("lost_units") == 0, 0.0).otherwise(F.col("lost_units") * F.col("unit_price"))
    return lost.select("InventoryId", "empty_days", "daily_sales", "lost_units", "unit_price", revenue.alias("lost_revenue"))


LOST_SALES_SQL = f"""
WITH l AS (SELECT InventoryId, CAST(COALESCE(SUM(days_held) FILTER (balance <= 0), 0) AS BIGINT) AS empty_days,
                  CAST(SUM(sold) AS DOUBLE) / SUM(days_held) AS daily_sales FROM ({STOCK_LEDGER_SQL}) GROUP BY InventoryId),
p AS (SELECT InventoryId, CAST(SUM(SalesDollars) AS DOUBLE) / NULLIF(SUM(SalesQuantity), 0) AS unit_price
      FROM (SELECT DISTINCT * FROM items_sold) WHERE SalesDollars IS NOT NULL AND SalesQuantity IS NOT NULL GROUP BY InventoryId)
SELECT l.InventoryId, empty_days, daily_sales, daily_sales * empty_days AS lost_units, unit_price,
       CASE WHEN daily_sales * empty_days = 0 THEN 0 ELSE daily_sales * empty_days * unit_price END AS lost_revenue
FROM l LEFT JOIN p ON l.InventoryId = p.InventoryId WHERE empty_days > 0
"""


def closing_stock_at_cost(end: DataFrame, purchases: DataFrame, last_day: str) -> DataFrame:
    """Closing stock of every item at the prices last paid, as if the oldest units sold first.

    Receipts of one day and price are summed first, so an item's running total meets few
    rows however often it is bought.  Units beyond all receipts have no known cost.
    """
    on_hand = _by_item(_item_rows(end, units=F.col("onHand"))).groupBy("InventoryId").agg(F.sum("units").cast("bigint").alias("on_hand"))
    received = parse_ymd("ReceivingDate")
    lines = _item_rows(purchases, day=received, price=F.col("PurchasePrice"), units=F.col("Quantity"))
    lines = lines.where((F.col("day") <= _day(last_day)) & (F.col("units") > 0) & F.col("price").isNotNull())
    lots = _by_item(lines).groupBy("InventoryId", "day", "price").agg(F.sum("units").alias("units"))
    newest = Window.partitionBy("InventoryId").orderBy(F.desc("day"), F.desc("price"))
    newer = F.coalesce(F.sum("units").over(newest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = F.greatest(F.least(F.col("units"), F.col("on_hand") - F.col("newer")), F.lit(0))
    costed = on_hand.where("on_hand > 0").join(lots.withColumn("newer", newer), "InventoryId").withColumn("taken", taken)
    values = costed.groupBy("InventoryId").agg(F.sum("taken").alias("taken"), F.sum(F.col("taken") * F.col("price")).alias("value"))
    known = F.col("on_hand").isNotNull()
    return on_hand.join(values, "InventoryId", "left").select(
        "InventoryId",
        "on_hand",
        F.when(known, F.coalesce("taken", F.lit(0))).cast("bigint").alias("costed_units"),
        F.when(known, F.coalesce("value", F.lit(0))).cast("decimal(28,2)").alias("stock_value"),
    )


CLOSING_STOCK_AT_COST_SQL = f"""
WITH e AS (SELECT InventoryId, CAST(SUM(onHand) AS BIGINT) AS on_hand FROM (SELECT DISTINCT * FROM end_inventory)
           WHERE InventoryId IS NOT NULL GROUP BY InventoryId),
l AS (SELECT InventoryId, Quantity, PurchasePrice,
             COALESCE(SUM(Quantity) OVER (PARTITION BY InventoryId ORDER BY {parse_ymd_sql('ReceivingDate')} DESC, PurchasePrice DESC
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
      FROM (SELECT DISTINCT * FROM purchases)
      WHERE {parse_ymd_sql('ReceivingDate')} <= DATE '2024-12-31' AND Quantity > 0 AND PurchasePrice IS NOT NULL),
t AS (SELECT e.InventoryId, on_hand, GREATEST(LEAST(Quantity, on_hand - newer), 0) AS taken, PurchasePrice
      FROM e LEFT JOIN l ON e.InventoryId = l.InventoryId AND on_hand > 0)
SELECT InventoryId, ANY_VALUE(on_hand) AS on_hand,
       CAST(CASE WHEN ANY_VALUE(on_hand) IS NOT NULL THEN COALESCE(SUM(taken) FILTER (PurchasePrice IS NOT NULL), 0) END AS BIGINT) AS costed_units,
       CAST(CASE WHEN ANY_VALUE(on_hand) IS NOT NULL THEN COALESCE(SUM(taken * PurchasePrice), 0) END AS DECIMAL(28,2)) AS stock_value
FROM t GROUP BY InventoryId
"""

#: Numbers this near to a whole one count as that number.
WHOLE = 0.000001


def _whole(value: Column, rounded: Column) -> Column:
    return F.when(F.abs(value - F.round(value)) <= WHOLE, F.round(value)).otherwise(rounded).cast("bigint")


def stock_transfers(plan: DataFrame, end: DataFrame, spare_days: int = 90) -> tuple[DataFrame, DataFrame]:
    """Units to move from items with a surplus to items of the same product that are short, and what stays short.

    ``plan`` is ``reorder_plan``'s.  Within a product, needs and surpluses are laid end to
    end, each from the largest; where a need and a surplus lie side by side, units move.  So
    one sorted pass per product replaces pairing every item with every other.
    """
    brands = end.where("InventoryId IS NOT NULL").groupBy("InventoryId").agg(F.min("Brand").alias("Brand")).where("Brand IS NOT NULL")
    short, over = F.coalesce("units_short", F.lit(0.0)), F.col("on_hand") - spare_days * F.col("daily_sales")
    items = plan.join(brands, "InventoryId").withColumn("need", _whole(short, F.ceil(short)))
    spare = F.when(F.col("need") == 0, F.greatest(F.coalesce(_whole(over, F.floor(over)), F.lit(0)), F.lit(0))).otherwise(0)
    items = items.withColumn("spare", spare).where("need > 0 OR spare > 0")
    side, units = F.col("need") > 0, F.greatest("need", "spare")
    row = Window.partitionBy("Brand", "side").orderBy(F.desc("units"), "InventoryId")
    laid = items.select("Brand", "InventoryId", side.alias("side"), units.alias("units"))
    laid = laid.withColumn("upto", F.sum("units").over(row.rowsBetween(Window.unboundedPreceding, 0)))
    item = F.struct("InventoryId")
    starts = laid.groupBy("Brand", (F.col("upto") - F.col("units")).alias("start")).agg(
        F.max(F.when(F.col("side"), item)).alias("to"), F.max(F.when(~F.col("side"), item)).alias("from")
    )
    totals = laid.groupBy("Brand").agg(_sum_where("side").alias("needed"), _sum_where("NOT side").alias("spared"))
    order = Window.partitionBy("Brand").orderBy("start")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    moves = starts.join(totals, "Brand").select(
        "Brand",
        F.last("from", True).over(so_far)["InventoryId"].alias("from_item"),
        F.last("to", True).over(so_far)["InventoryId"].alias("to_item"),
        (F.least(F.coalesce(F.lead("start").over(order), "needed"), "needed", "spared") - F.col("start")).alias("units"),
    )
    still_short = totals.select("Brand", F.greatest(F.col("needed") - F.col("spared"), F.lit(0)).alias("units_short")).where("units_short > 0")
    return moves.where("units > 0"), still_short


def _sum_where(condition: str) -> Column:
    return F.coalesce(F.sum(F.when(F.expr(condition), F.col("units"))), F.lit(0)).cast("bigint")


STOCK_TRANSFERS_SQL = f"""
WITH b AS (SELECT InventoryId, MIN(Brand) AS Brand FROM end_inventory WHERE InventoryId IS NOT NULL GROUP BY InventoryId),
r AS (SELECT Brand, p.InventoryId, COALESCE(units_short, 0) AS s, on_hand - 90 * daily_sales AS o FROM ({REORDER_PLAN_SQL}) p
      JOIN b ON b.InventoryId = p.InventoryId WHERE Brand IS NOT NULL),
n AS (SELECT *, CASE WHEN ABS(s - ROUND(s)) <= 0.000001 THEN ROUND(s) ELSE CEIL(s) END AS need,
                CASE WHEN ABS(o - ROUND(o)) <= 0.000001 THEN ROUND(o) ELSE FLOOR(o) END AS spare FROM r),
a AS (SELECT Brand, InventoryId, need AS units, SUM(need) OVER (PARTITION BY Brand ORDER BY need DESC, InventoryId) AS upto FROM n WHERE need > 0),
z AS (SELECT Brand, InventoryId, spare AS units, SUM(spare) OVER (PARTITION BY Brand ORDER BY spare DESC, InventoryId) AS upto
      FROM n WHERE need = 0 AND spare > 0)
SELECT a.Brand, z.InventoryId AS from_item, a.InventoryId AS to_item,
       CAST(LEAST(a.upto, z.upto) - GREATEST(a.upto - a.units, z.upto - z.units) AS BIGINT) AS units
FROM a JOIN z ON a.Brand = z.Brand WHERE LEAST(a.upto, z.upto) > GREATEST(a.upto - a.units, z.upto - z.units)
"""
