"""Reports for budgets, fixed costs, gains and holdings over time.

Histories first aggregate to one row per key and day or month, so a window or a fold over
one key sees at most one row per calendar day, however many bookings or trades it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.normalize import BUY, EXECUTED_STATUSES
from ledgerspark.operators.reports import signed_executed_quantity
from ledgerspark.schemas import MONEY, MONEY_SUM, PRICE, QUANTITY, QUANTITY_SUM


def monthly_budget_overrun(spending: DataFrame, budgets: DataFrame) -> DataFrame:
    """Months and categories whose expenses exceed the category's monthly limit.

    spending: month, category and total (negative). A category without a limit never appears.
    """
    limits = budgets.where(F.col("monthly_limit").isNotNull()).select("category", "monthly_limit")
    spent = spending.select("month", "category", (-F.col("total")).cast(MONEY_SUM).alias("spent"))
    over = spent.join(limits, "category").where(F.col("spent") > F.col("monthly_limit"))
    return over.select("month", "category", "spent", "monthly_limit", (F.col("spent") - F.col("monthly_limit")).cast(MONEY_SUM).alias("overrun"))


def recurring_payments(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_months`` months in which a counterpart got the same amount."""
    same = ["counterpart", "amount"]
    paid = ledger.where(F.col("amount") < 0).groupBy(*same, F.trunc("booking_date", "month").alias("month")).agg(F.count("*").alias("bookings"))
    number = F.year("month") * 12 + F.month("month")
    run = number - F.row_number().over(Window.partitionBy(*same).orderBy("month"))
    runs = paid.withColumn("run", run).groupBy(*same, "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("months"), F.sum("bookings").alias("bookings")
    )
    return runs.where(F.col("months") >= min_months).select(*same, "first_month", "last_month", "months", "bookings")


def _carried(rows: DataFrame, keys: list[str], period: str, last: Column, step: str) -> DataFrame:
    """Repeat each row for every period up to the key's next row, and the newest up to ``last``."""
    following = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    before_next = (following - F.expr(f"INTERVAL 1 {step}")).cast("date")
    until = rows.withColumn("_until", before_next).withColumn("_until", F.coalesce("_until", last))
    periods = F.sequence(F.col(period), F.col("_until"), F.expr(f"INTERVAL 1 {step}"))
    return until.withColumn(period, F.explode(periods)).drop("_until")


def wallet_value_history(elements: DataFrame) -> DataFrame:
    """Each wallet's EUR value on every day from its first listing to the latest sync of all.

    elements: flattened wallet elements with their sync's start; the day's last sync counts,
    and a value stands until a later sync lists the wallet again.
    """
    dated = elements.withColumn("day", F.to_date("sync_started_at"))
    newest = F.struct("sync_started_at", "sync_id", "page_no", "page_id", "pos")
    daily = dated.groupBy("id", "day").agg(F.max_by("balance_eur", newest).alias("value_eur"))
    last = dated.agg(F.max("day")).scalar()
    return _carried(daily, ["id"], "day", last, "DAY").select("id", "day", "value_eur")


def security_realised_gains(orders: DataFrame) -> DataFrame:
    """Gains from executed sales per security, each at the average cost of what is held then.

    Within a day buys come first, then sales by id. What a sale takes beyond the holding is
    uncovered: it earns nothing and leaves no debt. The quantity held is the running sum of
    all trades, lifted by its lowest point below zero, so it needs no row-by-row loop.
    """
    bought, quantity = F.col("direction") == BUY, F.col("quantity_executed")
    price = F.col("execution_price").cast("double")
    zero = F.lit(0).cast(QUANTITY_SUM)
    traded = orders.where(F.col("status").isin(EXECUTED_STATUSES) & F.col("execution_date").isNotNull() & (quantity > 0))
    days = traded.groupBy("isin", "execution_date").agg(
        F.coalesce(F.sum(F.when(bought, quantity)), zero).alias("bought"),
        F.coalesce(F.sum(F.when(~bought, quantity)), zero).alias("sold"),
        F.coalesce(F.sum(F.when(bought, quantity.cast("double") * price)), F.lit(0.0)).alias("spent"),
    )
    by_day = Window.partitionBy("isin").orderBy("execution_date")
    earlier_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("net", F.sum(F.col("bought") - F.col("sold")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    held = F.coalesce(F.last("net").over(earlier_days) - F.least(zero, F.min("net").over(earlier_days)), zero)
    days = days.withColumn("available", (held + F.col("bought")).cast(QUANTITY_SUM))

    earlier_sales = Window.partitionBy("isin", "execution_date").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    sales = traded.where(~bought).join(days.select("isin", "execution_date", "available"), ["isin", "execution_date"])
    left = F.col("available") - F.coalesce(F.sum(quantity).over(earlier_sales), zero)
    covered = sales.withColumn("covered", F.greatest(zero, F.least(quantity, left)).cast(QUANTITY_SUM))
    sold = covered.groupBy("isin").agg(
        F.sum("covered").cast(QUANTITY_SUM).alias("sold_quantity"),
        F.sum(quantity - F.col("covered")).cast(QUANTITY_SUM).alias("uncovered_quantity"),
        F.sum(F.col("covered").cast("double") * price).alias("proceeds"),
    )

    def one_day(state, day):
        cost = state["held"] + day["spent"]
        removed = F.when(day["taken"] >= day["available"], cost).otherwise(cost * day["taken"] / day["available"])
        return F.struct((cost - removed).alias("held"), (state["removed"] + removed).alias("removed"))

    day = F.struct("execution_date", "spent", F.col("available").cast("double").alias("available"),
                   F.least("sold", "available").cast("double").alias("taken"))
    start = F.struct(F.lit(0.0).alias("held"), F.lit(0.0).alias("removed"))
    costs = days.groupBy("isin").agg(F.sort_array(F.collect_list(day)).alias("days")).select(
        "isin", F.aggregate("days", start, one_day, lambda state: state["removed"]).alias("cost")
    )
    return sold.join(costs, "isin").select(
        "isin", "sold_quantity", "uncovered_quantity", "proceeds", "cost", (F.col("proceeds") - F.col("cost")).alias("realised_gain")
    )


def month_end_holdings(orders: DataFrame, elements: DataFrame) -> DataFrame:
    """Securities and crypto wallets held at each month end, with their value then.

    Securities count as in the portfolio report over the orders executed by that date, wallets
    as the syncs started by that date leave them. Later trades never change an earlier month.
    """
    executed = orders.where(F.col("status").isin(EXECUTED_STATUSES) & F.col("execution_date").isNotNull())
    wallets = elements.withColumn("month", F.trunc("sync_started_at", "month"))
    months = executed.select(F.trunc("execution_date", "month").alias("month")).union(wallets.select("month"))
    last = months.agg(F.max("month")).scalar()

    position = ["isin", "security_name"]
    upto = Window.partitionBy(*position).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    traded = executed.groupBy(*position, F.trunc("execution_date", "month").alias("month")).agg(
        F.sum(signed_executed_quantity()).alias("quantity"), F.sum("execution_price").alias("prices"), F.count("*").alias("orders")
    )
    held = traded.select(*position, "month", *(F.sum(x).over(upto).alias(x) for x in ("quantity", "prices", "orders")))
    held = _carried(held, position, "month", last, "MONTH").where(F.col("quantity") > 0)
    value = F.col("quantity").cast("double") * (F.col("prices").cast("double") / F.col("orders"))
    securities = held.select("month", F.col("isin").alias("asset_symbol"), F.lit("security").alias("asset_type"), "quantity", value.alias("value_eur"))

    order = F.struct("sync_order_at", "sync_id", "page_no", "pos").alias("at")
    known = wallets.groupBy("id", "month").agg(
        F.min(F.struct(order, "asset_symbol", "asset_type")).alias("first"), F.max(F.struct(order, "balance", "balance_eur")).alias("last")
    )
    upto = Window.partitionBy("id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = known.select("id", "month", F.min("first").over(upto).alias("first"), F.max("last").over(upto).alias("last"))
    coins = _carried(known, ["id"], "month", last, "MONTH").select(
        "month", "first.asset_symbol", "first.asset_type", F.col("last.balance").alias("quantity"), F.col("last.balance_eur").cast("double").alias("value_eur")
    ).where((F.col("quantity") > 0) & F.col("asset_symbol").isNotNull())

    return securities.unionByName(coins).groupBy(F.last_day("month").alias("snapshot_date"), "asset_symbol", "asset_type").agg(
        F.sum("quantity").cast(QUANTITY_SUM).alias("quantity"), F.sum("value_eur").alias("value_eur")
    )


def tracker_trades(orders: DataFrame, trades: DataFrame, manual: DataFrame) -> DataFrame:
    """Trades of brokers, the crypto exchange and the hand-kept list as one list."""
    executed = orders.where(F.col("status").isin(EXECUTED_STATUSES) & F.col("execution_date").isNotNull())
    sides = [
        executed.select(
            F.lit("broker").alias("origin"), F.col("id").alias("ref"), F.col("execution_date").alias("date"),
            F.when(F.col("direction") == BUY, "BUY").otherwise("SELL").alias("type"), "isin", F.col("security_name").alias("name"),
            F.col("quantity_executed").alias("shares"), F.col("execution_price").alias("price"), F.col("value").alias("total"), "currency",
        ),
        trades.select(
            F.lit("exchange").alias("origin"), F.col("id").alias("ref"), F.col("trade_date").alias("date"), F.upper("type").alias("type"),
            F.lit(None).cast("string").alias("isin"), F.col("asset_symbol").alias("name"), "shares",
            F.col("price_eur").alias("price"), F.col("total_eur").alias("total"), F.lit("EUR").alias("currency"),
        ),
        manual.where(F.col("date").isNotNull()).select(
            F.lit("manual").alias("origin"), F.concat("source_file", F.lit(":"), "line_no").alias("ref"), "date", F.upper("type").alias("type"),
            "isin", "name", F.col("shares").cast(QUANTITY), F.col("price").cast(PRICE), F.col("total").cast(MONEY), "currency",
        ),
    ]
    return sides[0].unionByName(sides[1]).unionByName(sides[2])
