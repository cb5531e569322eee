"""Weekly sales forecasts per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.dates import parse_ymd

#: Weeks over which recent sales may be averaged; the one that did best before is used.
SPANS = (1, 4, 8, 13, 26)


def weekly_sales(sold: DataFrame) -> DataFrame:
    """Units per product and week (from its Monday), exact copies of a row once."""
    day = parse_ymd("SalesDate")
    rows = sold.dropDuplicates().where(F.col("Brand").isNotNull() & day.isNotNull())
    week = F.date_trunc("week", day).cast("date").alias("week_start")
    return rows.groupBy("Brand", week).agg(F.coalesce(F.sum("SalesQuantity"), F.lit(0)).cast("bigint").alias("units_sold"))


def _averages(weekly: DataFrame, first_week: str) -> DataFrame:
    # Mean units a week over each span before ``first_week``, for every product sold before.
    start = F.lit(first_week).cast("date")
    means = [
        (F.coalesce(F.sum(F.when(F.col("week_start") >= F.date_sub(start, 7 * span), F.col("units_sold"))), F.lit(0)) / span).alias(f"mean_{span}")
        for span in SPANS
    ]
    return weekly.where(F.col("week_start") < start).groupBy("Brand").agg(*means)


def _with_weeks(products: DataFrame, weekly: DataFrame, first_week: str, weeks: int) -> DataFrame:
    start = F.lit(first_week).cast("date")
    each = products.withColumn("week_start", F.explode(F.sequence(start, F.date_add(start, 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS"))))
    return each.join(weekly, ["Brand", "week_start"], "left").fillna(0, ["units_sold"])


def squared_errors(weekly: DataFrame, first_week: str, weeks: int) -> dict[int, float]:
    """Mean squared error of each span's average over ``weeks`` weeks from ``first_week`` on."""
    tested = _with_weeks(_averages(weekly, first_week), weekly, first_week, weeks)
    row = tested.agg(*[F.avg(F.pow(F.col("units_sold") - F.col(f"mean_{span}"), 2)).alias(str(span)) for span in SPANS]).first()
    return {span: row[str(span)] or 0.0 for span in SPANS}


def sales_forecast(weekly: DataFrame, first_week: str, weeks: int = 13) -> DataFrame:
    """Units expected of every product in each of ``weeks`` weeks from ``first_week``, a Monday, and units sold.

    The forecast is a product's mean over its latest weeks.  Over how many is decided by
    which number did best on the ``weeks`` weeks before.  Nothing from ``first_week`` on is used.
    """
    start = F.lit(first_week).cast("date")
    known = weekly.where(F.col("week_start") < start)
    before = weekly.sparkSession.range(1).select(F.date_sub(start, 7 * weeks).cast("string")).first()[0]
    errors = squared_errors(known, before, weeks)
    span = min(SPANS, key=lambda s: (errors[s], s))
    products = _averages(known, first_week).select("Brand", F.col(f"mean_{span}").alias("forecast"))
    return _with_weeks(products, weekly, first_week, weeks).select("Brand", "week_start", "units_sold", F.greatest("forecast", F.lit(0.0)).alias("forecast"))
