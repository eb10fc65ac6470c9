"""Ready-made jobs over a folder of landed-row tables.

Each job takes a SparkSession and the folder holding ``<table>.parquet`` files
(bank_export_rows, broker_export_rows, feed_statements, crypto_trade_pages,
crypto_wallet_pages, snapshot_rows, manual_trades, source_registry,
category_rules) and returns a lazy DataFrame. Jobs that load tables write to a
fresh warehouse under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import functions as LF
from ledgerspark.operators import forecast, merge, normalize as N, planning, quality, reports as R
from ledgerspark.operators.tax_lots import tax_lots
from ledgerspark.plans import ledger as L
from ledgerspark.plans.workspace import stored
from ledgerspark.sources.registry import attach_sources
from ledgerspark.sources.tables import read_table

# Reference date and window of the look-back job.
DEFAULT_AS_OF = "2024-12-31"
DEFAULT_DAYS_BACK = 90
# Landing time that splits the landed files into an earlier and a later load.
DEFAULT_CUTOFF = "2024-01-01 00:00:00"


def _t(spark, folder, name):
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- column jobs


def standardize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Bank booking-date and broker creation-date cells under both date rules."""
    def side(table, cell, kind):
        rows = L.distinct_lines(_t(spark, folder, table).select("source_file", "line_no", F.col(cell).alias("raw")))
        return rows.where(F.col("raw").isNotNull()).select(
            F.lit(kind).alias("kind"), "source_file", "line_no", "raw",
            LF.bank_date(F.col("raw")).alias("bank_date"), LF.broker_date(F.col("raw")).alias("broker_date"),
        )
    return side("bank_export_rows", "booking_date", "bank").unionByName(side("broker_export_rows", "created_date", "broker"))


def standardize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Bank amount cells under the strict and the lenient number rule."""
    rows = L.distinct_lines(_t(spark, folder, "bank_export_rows").select("source_file", "line_no", F.col("amount").alias("raw")))
    return rows.select(
        "source_file", "line_no", "raw",
        LF.strict_amount(F.col("raw")).alias("strict"), LF.lenient_number(F.col("raw"), 12, 2).alias("lenient"),
    )


def _all_bank_profiled(spark, folder):
    rows = L.distinct_lines(_t(spark, folder, "bank_export_rows"))
    return N.apply_bank_profile(attach_sources(rows, _t(spark, folder, "source_registry"), "bank_csv", enabled_only=False))


def apply_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Logical bank fields of every line of every bank_csv source, by its profile."""
    df = _all_bank_profiled(spark, folder)
    return df.select("source_file", "line_no", "profile", *[F.col(f"f_{f}").alias(f) for f in N.BANK_FIELDS])


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed counterpart (stored and hashed forms) and description with card note."""
    df = _all_bank_profiled(spark, folder)
    return df.select(
        "source_file", "line_no",
        LF.clean_counterpart(F.col("f_counterpart")).alias("counterpart"),
        LF.hash_counterpart(F.col("f_counterpart")).alias("hash_counterpart"),
        LF.with_card_note(F.col("f_description"), F.col("f_card_usage")).alias("description"),
    )


def fingerprint_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_bank_transactions(L.bank_lines_table(spark, folder)).select("source_file", "line_no", "id")


def fingerprint_orders(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_broker_orders(L.broker_lines_table(spark, folder)).select("source_file", "line_no", "id")


# ---------------------------------------------------------------- normalisation


def normalize_bank_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_bank_transactions(L.bank_lines_table(spark, folder))


def normalize_broker_orders(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_broker_orders(L.broker_lines_table(spark, folder))


def reject_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    lines = L.bank_lines_table(spark, folder)
    return lines.where(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_no", "source_id", F.col("reject_reason").alias("reason")
    )


def reject_invalid_orders(spark: SparkSession, folder: str) -> DataFrame:
    lines = L.broker_lines_table(spark, folder)
    return lines.where(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_no", "source_id", F.col("reject_reason").alias("reason")
    )


def scan_bank_feed(spark: SparkSession, folder: str) -> DataFrame:
    return N.explode_feed(_t(spark, folder, "feed_statements"))


def normalize_bank_feed(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_bank_feed(N.explode_feed(_t(spark, folder, "feed_statements"))).drop("fetched_at")


def scan_crypto_trades(spark: SparkSession, folder: str) -> DataFrame:
    return N.explode_trade_pages(_t(spark, folder, "crypto_trade_pages"))


def scan_crypto_wallets(spark: SparkSession, folder: str) -> DataFrame:
    return N.explode_wallet_pages(_t(spark, folder, "crypto_wallet_pages"))


def flatten_crypto_trades(spark: SparkSession, folder: str) -> DataFrame:
    return N.flatten_crypto_trades(N.explode_trade_pages(_t(spark, folder, "crypto_trade_pages")))


def flatten_crypto_wallets(spark: SparkSession, folder: str) -> DataFrame:
    return N.flatten_crypto_wallets(N.explode_wallet_pages(_t(spark, folder, "crypto_wallet_pages")))


def lookback_filter(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                    days_back: int | None = DEFAULT_DAYS_BACK) -> DataFrame:
    """Kept bank lines and executed-dated orders of the last ``days_back`` days before ``as_of``."""
    bank = N.lookback(N.normalize_bank_transactions(L.bank_lines_table(spark, folder)), "booking_date", as_of, days_back)
    orders = N.normalize_broker_orders(L.broker_lines_table(spark, folder)).where(F.col("execution_date").isNotNull())
    orders = N.lookback(orders, "execution_date", as_of, days_back)
    return bank.select(
        F.lit("bank").alias("kind"), "source_file", "line_no", "id", F.col("booking_date").alias("event_date")
    ).unionByName(
        orders.select(F.lit("order").alias("kind"), "source_file", "line_no", "id", F.col("execution_date").alias("event_date"))
    )


def union_bank_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised rows of every enabled bank source: CSV exports, then feeds; nothing deduplicated."""
    registry = _t(spark, folder, "source_registry")
    lines = L.bank_lines_table(spark, folder)
    csv = lines.where(F.col("reject_reason").isNull()).select(
        F.lit("csv").alias("origin"), "source_id", F.col("config_rank").alias("source_rank"),
        F.concat_ws(":", "source_file", F.col("line_no").cast("string")).alias("locator"), *N.BANK_LEDGER_COLUMNS,
    )
    from ledgerspark.sources.registry import sources_of_kind

    feeds = (sources_of_kind(registry, "bank_feed").select(
        "source_id", F.col("source_name").alias("bank_name"), F.col("config_rank").alias("source_rank")
    ))
    rows = N.normalize_bank_feed(N.explode_feed(_t(spark, folder, "feed_statements")))
    feed = rows.where(N.in_fetch_window(rows)).join(feeds, "bank_name", "inner").select(
        F.lit("feed").alias("origin"), "source_id", "source_rank",
        F.concat_ws(":", F.col("statement_id").cast("string"), F.col("pos").cast("string")).alias("locator"),
        *N.BANK_LEDGER_COLUMNS,
    )
    return csv.unionByName(feed)


def union_broker_sources(spark: SparkSession, folder: str) -> DataFrame:
    lines = L.broker_lines_table(spark, folder)
    return lines.where(F.col("reject_reason").isNull()).select(
        "source_id", F.col("config_rank").alias("source_rank"), "source_file", "line_no", "id", "isin",
        "direction", "quantity", "status", "execution_date",
    )


# ---------------------------------------------------------------- merges


def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    lines = L.bank_lines_table(spark, folder, dedupe=False)
    return merge.first_kept(lines, ["id"], L.BANK_ARRIVAL).select(
        "id", "source_file", "line_no", "booking_date", "amount", "description"
    )


def _landed_split(spark, folder, cutoff):
    raw = _t(spark, folder, "bank_export_rows")
    before = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    return raw.where(before), raw.where(~before)


def anti_join_new_rows(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lines of files landed at or after ``cutoff`` whose id the earlier files did not store."""
    registry = _t(spark, folder, "source_registry")
    early, late = _landed_split(spark, folder, cutoff)
    stored = L.bank_export_ledger(L.bank_lines_from_rows(early, registry, dedupe=False))
    batch = N.normalize_bank_transactions(L.bank_lines_from_rows(late, registry))
    return merge.anti_join_new(batch, stored, ["id"]).select("source_file", "line_no", "id", "booking_date", "amount")


def latest_page0_time(pages: DataFrame):
    """Fetch time of the newest page 0: the start of the latest wallet sync (one scalar)."""
    return pages.where(F.col("page_no") == 0).agg(F.max("fetched_at")).first()[0]


def _wallet_split(spark, folder):
    """Elements of the syncs before the latest one (stored) and of the others (batch)."""
    pages = _t(spark, folder, "crypto_wallet_pages")
    t = latest_page0_time(pages)
    syncs = L.wallet_syncs(pages)
    stored_syncs = syncs.where(F.col("sync_order_at") < F.lit(t)).select("sync_id")
    elements = L.wallet_elements(pages)
    stored = elements.join(stored_syncs, "sync_id", "left_semi")
    batch = elements.join(stored_syncs, "sync_id", "left_anti")
    return stored, batch, t


def match_existing_rows(spark: SparkSession, folder: str) -> DataFrame:
    stored, batch, _ = _wallet_split(spark, folder)
    return merge.match_existing(L.wallets_after_syncs(stored), batch)


# ---------------------------------------------------------------- reports over the ledger


def _ledger(spark, folder):
    return L.bank_ledger_table(spark, folder)


def bank_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.bank_summary(_ledger(spark, folder))


def monthly_cashflow(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    return R.monthly_cashflow(_ledger(spark, folder), months)


def monthly_cashflow_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_cashflow_by_bank(_ledger(spark, folder))


def spending_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return R.spending_by_category(_ledger(spark, folder), _t(spark, folder, "category_rules"))


def monthly_spending_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_spending_by_category(_ledger(spark, folder), _t(spark, folder, "category_rules"))


def recent_transactions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.recent_transactions(_ledger(spark, folder), k)


def top_expenses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.top_expenses(_ledger(spark, folder), k)


def top_expenses_this_month(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return R.top_expenses_this_month(_ledger(spark, folder), as_of, k)


def top_income(spark: SparkSession, folder: str, threshold: float = 100, k: int = 5) -> DataFrame:
    return R.top_income(_ledger(spark, folder), threshold, k)


def running_bank_balance(spark: SparkSession, folder: str) -> DataFrame:
    return R.running_bank_balance(_ledger(spark, folder))


def approx_distinct_counterparts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_counterparts_by_month(_ledger(spark, folder))


def approx_expense_quantiles_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_expense_quantiles_by_bank(_ledger(spark, folder))


def approx_top_counterparts(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_counterparts_by_year(_ledger(spark, folder))


def cross_source_duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    csv = L.bank_export_ledger(L.bank_lines_table(spark, folder, dedupe=False))
    return R.cross_source_duplicate_payments(csv, L.feed_ledger_table(spark, folder))


def id_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    kept = L.bank_lines_table(spark, folder).where(F.col("reject_reason").isNull())
    return quality.id_collision_report(kept)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["source_id", "source_file", "line_no", "reject_reason"]
    lines = L.bank_lines_table(spark, folder).select(*cols).unionByName(L.broker_lines_table(spark, folder).select(*cols))
    return quality.quarantine_summary(lines)


# ---------------------------------------------------------------- orders


def broker_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.broker_summary(L.orders_table(spark, folder))


def securities_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return R.securities_portfolio(L.orders_table(spark, folder))


def portfolio_valuation(spark: SparkSession, folder: str) -> DataFrame:
    return R.portfolio_valuation(R.securities_portfolio(L.orders_table(spark, folder)))


def recent_executed_orders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.recent_executed_orders(L.orders_table(spark, folder), k)


def securities_position_history(spark: SparkSession, folder: str) -> DataFrame:
    return R.securities_position_history(L.orders_table(spark, folder))


def stale_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    lines = L.broker_lines_table(spark, folder, dedupe=False)
    kept = lines.where(F.col("reject_reason").isNull())
    return quality.stale_open_orders(L.orders_ledger(lines), kept)


# ---------------------------------------------------------------- exchange, feed, snapshots


def crypto_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.crypto_counts(L.wallets_table(spark, folder), L.trades_table(spark, folder))


def crypto_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return R.crypto_holdings(L.wallets_table(spark, folder))


def crypto_wallet_listing(spark: SparkSession, folder: str) -> DataFrame:
    return R.crypto_wallet_listing(L.wallets_table(spark, folder))


def crypto_trade_volume_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.crypto_trade_volume_by_month(L.trades_table(spark, folder))


def wallet_balance_changes(spark: SparkSession, folder: str) -> DataFrame:
    return R.wallet_balance_changes(L.wallet_elements(_t(spark, folder, "crypto_wallet_pages")))


def crypto_page_chain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.crypto_page_chain(_t(spark, folder, "crypto_trade_pages"))


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    return R.account_balances(_t(spark, folder, "feed_statements"))


def account_balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    statements = _t(spark, folder, "feed_statements")
    rows = N.normalize_bank_feed(N.explode_feed(statements))
    return R.account_balance_reconciliation(R.account_balances(statements), rows)


def net_worth(spark: SparkSession, folder: str) -> DataFrame:
    return R.net_worth(L.snapshots_table(spark, folder))


def wealth_overview(spark: SparkSession, folder: str) -> DataFrame:
    portfolio = R.securities_portfolio(L.orders_table(spark, folder))
    return R.wealth_overview(_ledger(spark, folder), portfolio, L.wallets_table(spark, folder))


# ---------------------------------------------------------------- budgets, gains, holdings over time


def monthly_budget_overrun(spark: SparkSession, folder: str) -> DataFrame:
    """Months and categories in which spending exceeded the budget, and by how much."""
    return planning.monthly_budget_overrun(monthly_spending_by_category(spark, folder), _t(spark, folder, "budgets"))


def recurring_payments(spark: SparkSession, folder: str, min_months: int = 3) -> DataFrame:
    """Subscriptions and other fixed costs: the same amount to the same counterpart month after month."""
    return planning.recurring_payments(_ledger(spark, folder), min_months)


def wallet_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily EUR value of every crypto wallet, carried forward between syncs."""
    return planning.wallet_value_history(L.wallet_elements(_t(spark, folder, "crypto_wallet_pages")))


def security_realised_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Realised gain per security under average-cost accounting."""
    return planning.security_realised_gains(L.orders_table(spark, folder))


def build_portfolio_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings at each month end, also stored in portfolio_snapshots, from which net worth is read."""
    from ledgerspark.plans.loads import store_month_ends
    from ledgerspark.plans.warehouse import Warehouse, scratch_root

    elements = L.wallet_elements(_t(spark, folder, "crypto_wallet_pages"))
    holdings = stored(planning.month_end_holdings(L.orders_table(spark, folder), elements), "holdings")
    wh = Warehouse(spark, scratch_root(spark, "month-ends"))
    store_month_ends(wh, holdings)
    wh.register_views()
    return holdings


def portfolio_tracker_export(spark: SparkSession, folder: str) -> DataFrame:
    """All trades as one list, also written as CSV files for a portfolio tracker."""
    from ledgerspark.plans.warehouse import scratch_root
    from ledgerspark.sources.csv_exports import typed_manual_trades

    manual = typed_manual_trades(L.distinct_lines(_t(spark, folder, "manual_trades")))
    found = stored(planning.tracker_trades(L.orders_table(spark, folder), L.trades_table(spark, folder), manual), "trades")
    found.drop("origin", "ref").write.option("header", True).csv(scratch_root(spark, "tracker-export"))
    return found


def lookback_sync(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days_back: int | None = DEFAULT_DAYS_BACK) -> DataFrame:
    """Rows that a load of only recent bookings and executions stores."""
    from ledgerspark.plans.sync import sync_recent
    from ledgerspark.plans.warehouse import Warehouse, scratch_root

    wh = Warehouse(spark, scratch_root(spark, "recent"))
    sync_recent(wh, L.bank_lines_table(spark, folder), L.broker_lines_table(spark, folder), as_of, days_back)
    bank = wh.read("bank_transactions").select(
        F.lit("bank_transactions").alias("table_name"), "id", F.col("booking_date").alias("event_date"), F.lit(None).cast("string").alias("status")
    )
    orders = wh.read("securities_orders").select(
        F.lit("securities_orders").alias("table_name"), "id", F.col("execution_date").alias("event_date"), "status"
    )
    return bank.unionByName(orders)


def crypto_tax_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Every crypto sale matched to the purchases it uses up, first in first out, with gain and holding rule."""
    return tax_lots(L.trades_table(spark, folder))


def spending_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's expected spending per category, with a year of past forecasts beside what was spent."""
    return forecast.spending_forecast(monthly_spending_by_category(spark, folder))


def merchant_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Total spending per merchant, with all spellings of its name taken together."""
    from ledgerspark.operators.merchants import merchant_spending as by_merchant

    return by_merchant(_ledger(spark, folder))


def bank_file_import(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after loading bank files as received, whatever their column order; unreadable ones are reported and skipped."""
    from ledgerspark.plans.sync import import_received_files
    from ledgerspark.plans.warehouse import Warehouse, scratch_root

    wh = Warehouse(spark, scratch_root(spark, "received"))
    import_received_files(wh, _t(spark, folder, "landed_bank_files"), _t(spark, folder, "source_registry"))
    return wh.read("bank_transactions")


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a warehouse with tables and views, fill it from all sources, and count the rows of every object."""
    import uuid

    from ledgerspark.plans import catalog, loads
    from ledgerspark.plans.warehouse import Warehouse, scratch_root

    wh = Warehouse(spark, scratch_root(spark, "warehouse"), database=f"ledger_{uuid.uuid4().hex}")
    catalog.set_up(wh)
    loads.load_trade_rows(wh, N.trade_rows(N.explode_trade_pages(_t(spark, folder, "crypto_trade_pages"))), L.DEFAULT_SYNCED_AT)
    loads.upsert_wallets(wh, L.wallet_elements(_t(spark, folder, "crypto_wallet_pages")))
    loads.load_bank_lines(wh, L.bank_lines_table(spark, folder), L.DEFAULT_SYNCED_AT)
    loads.load_feed_rows(wh, L.feed_rows_of_enabled(_t(spark, folder, "feed_statements"), _t(spark, folder, "source_registry")), L.DEFAULT_SYNCED_AT)
    loads.load_order_lines(wh, L.broker_lines_table(spark, folder), L.DEFAULT_SYNCED_AT)
    loads.load_snapshot_rows(wh, _t(spark, folder, "snapshot_rows"))
    return catalog.list_objects(wh)


def load_all_tables(spark: SparkSession, folder: str, wh) -> None:
    """Write the five ledger tables, as the loads leave them, into warehouse ``wh``."""
    wh.write_version("bank_transactions", _ledger(spark, folder))
    wh.write_version("securities_orders", L.orders_table(spark, folder))
    wh.write_version("crypto_trades", L.trades_table(spark, folder))
    wh.write_version("crypto_wallets", L.wallets_table(spark, folder))
    wh.write_version("portfolio_snapshots", L.snapshots_table(spark, folder))


def category_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded ledger rows of c24 sources with their winning line's category cell and features."""
    lines = L.bank_lines_table(spark, folder, dedupe=False).where(F.col("profile") == "c24")
    won = merge.first_kept(lines, ["id"], L.BANK_ARRIVAL)
    return won.select("id", "counterpart", "description", "amount", "booking_date", "transaction_type", "card_usage",
                      F.col("category").alias("label"))


def learned_spending_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted bank category per c24 ledger row; rows whose id starts with 'f' are held out."""
    from ledgerspark.operators.learn import learned_spending_category as learn
    from ledgerspark.plans.warehouse import scratch_root

    predictions = learn(category_training_rows(spark, folder), F.col("id").startswith("f"))
    out = scratch_root(spark, "category-predictions")
    predictions.write.parquet(out)
    return spark.read.parquet(out)
