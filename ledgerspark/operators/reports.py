"""Reports over the stored ledger tables.

All aggregations are hash aggregates that Spark splits into a map-side partial
and a final phase, so a very common bank, month or merchant costs no more than
a rare one. Running totals first aggregate to one row per (key, day) and only
then use a window, so a window partition holds at most one row per calendar day.
Top-k reports plan as TakeOrderedAndProject (a per-partition top-k, no full sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.categories import with_category
from ledgerspark.operators.normalize import BUY, EXECUTED_STATUS, EXECUTED_STATUSES
from ledgerspark.schemas import FEE_SUM, MONEY_SUM, QUANTITY_SUM


def _zero_money():
    return F.lit(0).cast(MONEY_SUM)


def _month(c: str = "booking_date"):
    return F.trunc(F.col(c), "month").alias("month")


def _expenses():
    return F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), _zero_money()).cast(MONEY_SUM)


def _income():
    return F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), _zero_money()).cast(MONEY_SUM)


# ---------------------------------------------------------------- summaries


def bank_summary(ledger: DataFrame) -> DataFrame:
    """Per bank: transaction count, first and last booking date, balance (no opening balance)."""
    return (
        ledger.groupBy("bank_name")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.min("booking_date").alias("earliest"),
            F.max("booking_date").alias("latest"),
            F.sum("amount").cast(MONEY_SUM).alias("balance"),
        )
        .orderBy(F.col("bank_name").asc_nulls_last())
    )


def broker_summary(orders: DataFrame) -> DataFrame:
    """Per broker: orders with an execution date, any status, and their date range."""
    return (
        orders.where(F.col("execution_date").isNotNull())
        .groupBy("broker_name")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.min("execution_date").alias("earliest"),
            F.max("execution_date").alias("latest"),
        )
        .orderBy(F.col("broker_name").asc_nulls_last())
    )


def crypto_counts(wallets: DataFrame, trades: DataFrame) -> DataFrame:
    """One row: stored wallets and stored trades (0 for empty tables)."""
    tagged = wallets.select(F.lit("w").alias("t")).unionByName(trades.select(F.lit("t").alias("t")))
    return tagged.agg(
        F.count_if(F.col("t") == "w").alias("wallet_count"),
        F.count_if(F.col("t") == "t").alias("trade_count"),
    )


def monthly_cashflow(ledger: DataFrame, months: int | None = 12) -> DataFrame:
    """Expenses (negative), income and net per month; the latest ``months`` months, newest first."""
    agg = ledger.groupBy(_month()).agg(
        _expenses().alias("expenses"), _income().alias("income"), F.sum("amount").cast(MONEY_SUM).alias("net")
    )
    ordered = agg.orderBy(F.col("month").desc_nulls_last())
    return ordered.limit(months) if months else ordered


def monthly_cashflow_by_bank(ledger: DataFrame) -> DataFrame:
    """Expenses and income per bank and month, newest month first, over all history."""
    return (
        ledger.groupBy("bank_name", _month())
        .agg(_expenses().alias("expenses"), _income().alias("income"))
        .select("bank_name", "month", "expenses", "income")
        .orderBy(F.col("month").desc_nulls_last(), F.col("bank_name").asc_nulls_last())
    )


def categorized_expenses(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    return with_category(ledger.where(F.col("amount") < 0), rules)


def spending_by_category(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Total expenses per rule category, largest spend (most negative) first."""
    return (
        categorized_expenses(ledger, rules)
        .groupBy("category")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("total"))
        .orderBy(F.col("total").asc_nulls_last(), F.col("category"))
    )


def monthly_spending_by_category(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Expenses per month and rule category: total and number of bookings."""
    return (
        categorized_expenses(ledger, rules)
        .groupBy(_month(), "category")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("total"), F.count(F.lit(1)).alias("expense_count"))
    )


def net_worth(snapshots: DataFrame) -> DataFrame:
    """Total snapshot value per date (nulls ignored; null when all are null)."""
    return snapshots.groupBy("snapshot_date").agg(F.sum("value_eur").cast(MONEY_SUM).alias("total_value_eur"))


def signed_executed_quantity():
    return F.when(F.col("direction") == BUY, F.col("quantity_executed")).otherwise(-F.col("quantity_executed"))


def securities_portfolio(orders: DataFrame) -> DataFrame:
    """Positions from executed orders per (isin, security_name).

    total_quantity: executed buys minus every other direction; avg_price: plain
    mean of the execution price (sales and zero prices included) as a double.
    Only positive positions are kept.
    """
    executed = orders.where(F.col("status").isin(EXECUTED_STATUSES))
    agg = executed.groupBy("isin", "security_name").agg(
        F.sum(signed_executed_quantity()).cast(QUANTITY_SUM).alias("total_quantity"),
        (F.sum("execution_price").cast("double") / F.count(F.lit(1))).alias("avg_price"),
    )
    return agg.where(F.col("total_quantity") > 0)


def wealth_overview(ledger: DataFrame, portfolio: DataFrame, wallets: DataFrame) -> DataFrame:
    """One row: bank, securities and crypto totals and their sum, each rounded to cents."""
    parts = (
        ledger.select(F.lit("bank").alias("part"), F.col("amount").cast("decimal(38,8)").alias("v"))
        .unionByName(
            portfolio.select(
                F.lit("depot").alias("part"),
                (F.col("total_quantity").cast("double") * F.col("avg_price")).cast("decimal(28,8)").cast("decimal(38,8)").alias("v"),
            )
        )
        .unionByName(wallets.select(F.lit("crypto").alias("part"), F.col("balance_eur").cast("decimal(38,8)").alias("v")))
    )

    def total(name):
        return F.coalesce(F.sum(F.when(F.col("part") == name, F.col("v"))), F.lit(0).cast("decimal(38,8)"))

    agg = parts.agg(total("bank").alias("b"), total("depot").alias("d"), total("crypto").alias("c"))
    return agg.select(
        F.round("b", 2).cast(MONEY_SUM).alias("bank_total"),
        F.round("d", 2).cast(MONEY_SUM).alias("depot_total"),
        F.round("c", 2).cast(MONEY_SUM).alias("crypto_total"),
        F.round(F.col("b") + F.col("d") + F.col("c"), 2).cast(MONEY_SUM).alias("total_wealth"),
    )


# ---------------------------------------------------------------- top-k


def recent_transactions(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest transactions, ties by id."""
    return ledger.orderBy(F.col("booking_date").desc_nulls_last(), F.col("id").asc()).limit(k).select(
        "id", "booking_date", "bank_name", "amount", "counterpart", "description"
    )


def top_expenses(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most negative amounts, ties by id."""
    return ledger.where(F.col("amount") < 0).orderBy(F.col("amount").asc(), F.col("id").asc()).limit(k).select(
        "id", "booking_date", "counterpart", "amount", "description"
    )


def top_expenses_this_month(ledger: DataFrame, as_of: str = "2024-12-31", k: int = 10) -> DataFrame:
    """As ``top_expenses``, booked on or after the first day of ``as_of``'s month."""
    start = F.trunc(F.lit(as_of).cast("date"), "month")
    return (
        ledger.where((F.col("amount") < 0) & (F.col("booking_date") >= start))
        .orderBy(F.col("amount").asc(), F.col("id").asc())
        .limit(k)
        .select("id", "booking_date", "counterpart", "amount", "bank_name")
    )


def top_income(ledger: DataFrame, threshold: float = 100, k: int = 5) -> DataFrame:
    """The ``k`` largest amounts strictly above ``threshold``, ties by id."""
    return (
        ledger.where(F.col("amount") > F.lit(threshold))
        .orderBy(F.col("amount").desc(), F.col("id").asc())
        .limit(k)
        .select("id", "booking_date", "counterpart", "amount")
    )


def recent_executed_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest orders whose status is exactly 'Ausgeführt'."""
    return (
        orders.where(F.col("status") == EXECUTED_STATUS)
        .orderBy(F.col("execution_date").desc_nulls_last(), F.col("id").asc())
        .limit(k)
        .select("id", "execution_date", "direction", "security_name", "quantity_executed", "execution_price", "value")
    )


def portfolio_valuation(portfolio: DataFrame) -> DataFrame:
    """Positions valued at quantity times mean execution price, largest first."""
    return portfolio.select(
        "security_name",
        "isin",
        "total_quantity",
        "avg_price",
        (F.col("total_quantity").cast("double") * F.col("avg_price")).alias("position_value"),
    ).orderBy(F.col("position_value").desc_nulls_last(), F.col("isin"), F.col("security_name"))


def crypto_holdings(wallets: DataFrame) -> DataFrame:
    """Wallets with a positive balance, by EUR value descending."""
    return (
        wallets.where(F.col("balance") > 0)
        .select("id", "asset_symbol", "balance", "balance_eur")
        .orderBy(F.col("balance_eur").desc_nulls_last(), F.col("id"))
    )


def crypto_wallet_listing(wallets: DataFrame) -> DataFrame:
    """All wallets, empty ones included, by EUR value descending."""
    return wallets.select("id", "wallet_name", "asset_symbol", "balance", "balance_eur").orderBy(
        F.col("balance_eur").desc_nulls_last(), F.col("id")
    )


# ---------------------------------------------------------------- histories


def running_bank_balance(ledger: DataFrame) -> DataFrame:
    """Per bank and booking day: that day's total and the running balance up to it."""
    daily = ledger.groupBy("bank_name", "booking_date").agg(F.sum("amount").cast(MONEY_SUM).alias("day_total"))
    w = Window.partitionBy("bank_name").orderBy("booking_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_balance", F.sum("day_total").over(w).cast(MONEY_SUM))


def securities_position_history(orders: DataFrame) -> DataFrame:
    """Net executed quantity per (isin, execution day) and the running position."""
    executed = orders.where(F.col("status").isin(EXECUTED_STATUSES) & F.col("execution_date").isNotNull())
    daily = executed.groupBy("isin", "execution_date").agg(
        F.sum(signed_executed_quantity()).cast(QUANTITY_SUM).alias("day_quantity")
    )
    w = Window.partitionBy("isin").orderBy("execution_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("position", F.sum("day_quantity").over(w).cast(QUANTITY_SUM))


def crypto_trade_volume_by_month(trades: DataFrame) -> DataFrame:
    """Trade count, fiat volume and fees per (month, asset, trade type)."""
    return trades.groupBy(_month("trade_date"), "asset_symbol", "type").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("total_eur").cast(MONEY_SUM).alias("total_eur"),
        F.sum("fee_eur").cast(FEE_SUM).alias("fee_eur"),
    )


def wallet_balance_changes(elements: DataFrame) -> DataFrame:
    """Each wallet's balance at every sync listing it and the change since its previous one.

    ``elements`` are flattened wallet elements with ``sync_started_at``.
    """
    per_sync = elements.groupBy("id", "sync_id").agg(
        F.max_by("balance", F.struct("page_no", "pos")).alias("balance"),
        F.min("sync_started_at").alias("fetched_at"),
    )
    w = Window.partitionBy("id").orderBy("fetched_at", "sync_id")
    return per_sync.select(
        "id",
        "sync_id",
        "fetched_at",
        "balance",
        (F.col("balance") - F.lag("balance").over(w)).cast("decimal(19,8)").alias("change"),
    )


# ---------------------------------------------------------------- feed accounts


def account_balances(statements: DataFrame) -> DataFrame:
    """Per (bank_name, iban): the balance of its latest statement that reports one."""
    from ledgerspark.functions.numbers import strict_amount

    reported = statements.select(
        "bank_name", "iban", "fetched_at", "statement_id", strict_amount(F.col("balance")).alias("balance")
    ).where(F.col("balance").isNotNull())
    latest = reported.groupBy("bank_name", "iban").agg(
        F.max_by(F.struct("balance", "fetched_at"), F.struct("fetched_at", "statement_id")).alias("s")
    )
    return latest.select("bank_name", "iban", "s.balance", "s.fetched_at")


def account_balance_reconciliation(balances: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Latest reported balance against the sum of distinct feed bookings up to that fetch.

    ``feed_rows`` are normalised feed bookings of all statements; each id counts
    once (its first row by fetch time, statement and position).
    """
    from ledgerspark.operators.merge import first_wins
    per_id = first_wins(feed_rows, ["id"], ["fetched_at", "statement_id", "pos"]).where(F.col("amount").isNotNull())
    accounts = (
        balances.select("bank_name", F.col("iban").alias("account_iban"), F.col("fetched_at").alias("balance_at"))
    )
    booked = (
        per_id.join(accounts, ["bank_name", "account_iban"], "inner")
        .where(F.col("booking_date") <= F.to_date("balance_at"))
        .groupBy("bank_name", "account_iban")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("booked_sum"), F.count(F.lit(1)).alias("booking_count"))
        .withColumnRenamed("account_iban", "iban")
    )
    j = balances.join(booked, ["bank_name", "iban"], "left")
    booked_sum = F.coalesce(F.col("booked_sum"), _zero_money())
    return j.select(
        "bank_name",
        "iban",
        "fetched_at",
        F.col("balance").alias("reported_balance"),
        booked_sum.alias("booked_sum"),
        F.coalesce(F.col("booking_count"), F.lit(0).cast("bigint")).alias("booking_count"),
        (F.col("balance") - booked_sum).cast("decimal(23,2)").alias("difference"),
    )


def cross_source_duplicate_payments(csv_rows: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Pairs of a CSV-export row and a feed row that look like the same payment.

    Equal bank, booking date and amount, and counterparts equal after trimming
    and lower-casing. Feed rows whose id the exports already stored are left out.
    """
    from ledgerspark.functions.text import utrim

    feed_only = feed_rows.join(csv_rows.select("id"), "id", "left_anti")

    def side(df, id_name):
        return df.select(
            F.col("id").alias(id_name), "bank_name", "booking_date", "amount",
            F.lower(utrim(F.col("counterpart"))).alias("cp_key"),
        )

    pairs = side(csv_rows, "csv_id").join(side(feed_only, "feed_id"), ["bank_name", "booking_date", "amount", "cp_key"])
    return pairs.select("csv_id", "feed_id", "bank_name", "booking_date", "amount")


# ---------------------------------------------------------------- approximate


def approx_distinct_counterparts_by_month(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct counterparts per month (relative std. error ``rsd``)."""
    return ledger.groupBy(_month()).agg(
        F.approx_count_distinct("counterpart", rsd).cast("double").alias("distinct_estimate")
    )


def approx_expense_quantiles_by_bank(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of expense size per bank."""
    spend = ledger.where(F.col("amount") < 0).select("bank_name", (-F.col("amount")).cast("double").alias("spend"))
    q = spend.groupBy("bank_name").agg(F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("bank_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def top_counterparts_by_year(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` counterparts with the most expense bookings per year, with their counts.

    Counts come from a partial-then-final aggregation, and the per-year top-k is a
    window limit that Spark applies on both sides of its shuffle.
    """
    counts = (
        ledger.where(F.col("amount") < 0)
        .groupBy(F.year("booking_date").alias("year"), "counterpart")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("counterpart").asc_nulls_last())
    return (
        counts.withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= k)
        .select("year", "counterpart", F.col("n").cast("double").alias("count_estimate"))
    )
