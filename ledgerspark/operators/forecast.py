"""Forecast next month's spending per category, with past forecasts to judge it by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY_SUM

YEAR = 12


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.greatest(F.size(values), F.lit(1))


def _candidates(past: Column) -> dict[str, Column]:
    """Ways to forecast from the spending of up to twelve earlier months, oldest first; the earlier in this list wins a tie."""
    ordered = F.array_sort(past)
    middle = F.floor((F.size(past) - 1) / 2).cast("int")
    return {
        "year_mean": _mean(past),
        "year_median": (F.get(ordered, middle) + F.get(ordered, F.size(past) - 1 - middle)) / 2,
        "quarter_mean": _mean(F.slice(past, F.greatest(F.size(past) - 2, F.lit(1)), 3)),
        "last_month": F.get(past, F.size(past) - 1),
    }


def spending_forecast(spending: DataFrame) -> DataFrame:
    """Forecast and actual spending per category for the last twelve months and the one after.

    spending: month, category and total (negative). For every month and category, the forecast
    takes the way of forecasting that erred least over that category's earlier months, so it
    depends on nothing booked in the month itself or later. A category without earlier
    spending is expected to cost nothing. After the first aggregation there is one row per
    category and month, whatever the size of the ledger.
    """
    spent = spending.select("month", "category", (-F.col("total")).cast(MONEY_SUM).alias("actual"))
    last = spent.agg(F.max("month")).scalar()
    oldest_shown, following = F.add_months(last, 1 - YEAR), F.add_months(last, 1)
    grid = spent.groupBy("category").agg(F.min("month").alias("first")).select(
        "category", "first", F.explode(F.sequence(F.least("first", oldest_shown), following, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    actual = F.when(F.col("month") < following, F.coalesce("actual", F.lit(0).cast(MONEY_SUM)))
    months = grid.join(spent, ["category", "month"], "left").withColumn("actual", actual)

    by_month = Window.partitionBy("category").orderBy("month")
    since_first = F.when(F.col("month") >= F.col("first"), F.col("actual").cast("double"))
    months = months.withColumn("past", F.collect_list(since_first).over(by_month.rowsBetween(-YEAR, -1)))
    ways = _candidates(F.col("past"))
    months = months.select("month", "category", "actual", F.size("past").alias("known"), *(F.coalesce(way, F.lit(0.0)).alias(name) for name, way in ways.items()))
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)

    def judged(rank: int, name: str) -> Column:
        error = F.when(F.col("known") > 0, F.abs(F.col(name) - F.col("actual")))
        return F.struct(F.coalesce(F.sum(error).over(earlier), F.lit(0.0)).alias("error"), F.lit(rank).alias("rank"), F.col(name).alias("forecast"))

    best = F.array_min(F.array(*(judged(i, name) for i, name in enumerate(ways))))
    return months.withColumn("best", best).where(F.col("month") >= oldest_shown).select("month", "category", F.col("best.forecast").alias("forecast"), "actual")
