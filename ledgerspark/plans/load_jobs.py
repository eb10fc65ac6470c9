"""Jobs that load landed rows into a fresh warehouse, in two runs where repeats matter.

The two-run loads split the landed rows at a landing-time cutoff: the first run loads
what landed before it, the second what landed at or after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import normalize as N
from ledgerspark.plans import jobs, ledger as L
from ledgerspark.plans import loads, payments, withdrawals
from ledgerspark.plans.warehouse import Warehouse, scratch_root
from ledgerspark.sources.tables import read_table

CUTOFF = "2024-01-01 00:00:00"
FIRST_RUN_AT = "2024-01-01 00:00:00"
SECOND_RUN_AT = "2025-01-31 00:00:00"


def _wh(spark, name):
    return Warehouse(spark, scratch_root(spark, f"warehouse-{name}"))


def _registry(spark, folder):
    return read_table(spark, folder, "source_registry")


def _split_rows(spark, folder, table):
    raw = read_table(spark, folder, table)
    before = F.col("landed_at") < F.lit(CUTOFF).cast("timestamp_ntz")
    return raw.where(before), raw.where(~before)


def load_bank_transactions(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, "bank2")
    registry = _registry(spark, folder)
    early, late = _split_rows(spark, folder, "bank_export_rows")
    loads.load_bank_lines(wh, L.bank_lines_from_rows(early, registry), FIRST_RUN_AT)
    loads.load_bank_lines(wh, L.bank_lines_from_rows(late, registry), SECOND_RUN_AT)
    return wh.read("bank_transactions")


def load_securities_orders(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, "orders2")
    registry = _registry(spark, folder)
    early, late = _split_rows(spark, folder, "broker_export_rows")
    loads.load_order_lines(wh, L.broker_lines_from_rows(early, registry), FIRST_RUN_AT)
    loads.load_order_lines(wh, L.broker_lines_from_rows(late, registry), SECOND_RUN_AT)
    return wh.read("securities_orders").drop("wkn", "order_type", "currency")


def load_crypto_trades(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, "trades2")
    pages = read_table(spark, folder, "crypto_trade_pages")
    before = F.col("fetched_at") < F.lit(CUTOFF).cast("timestamp_ntz")
    loads.load_trade_rows(wh, N.trade_rows(N.explode_trade_pages(pages.where(before))), FIRST_RUN_AT)
    loads.load_trade_rows(wh, N.trade_rows(N.explode_trade_pages(pages.where(~before))), SECOND_RUN_AT)
    return wh.read("crypto_trades")


def upsert_crypto_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Stored = syncs before the latest page 0; then the remaining syncs applied as one upsert at that time."""
    wh = _wh(spark, "wallets2")
    pages = read_table(spark, folder, "crypto_wallet_pages")
    t = jobs.latest_page0_time(pages)
    elements = L.wallet_elements(pages)
    stored_syncs = L.wallet_syncs(pages).where(F.col("sync_order_at") < F.lit(t)).select("sync_id")
    loads.upsert_wallets(wh, elements.join(stored_syncs, "sync_id", "left_semi"))
    batch = elements.join(stored_syncs, "sync_id", "left_anti")
    # Within the applied batch, repeated ids are ordered by (sync_id, page_no, pos), stamped with T.
    batch = batch.withColumn("sync_order_at", F.lit(None).cast("timestamp_ntz")).withColumn(
        "applied_at", F.lit(t).cast("timestamp_ntz")
    )
    loads.upsert_wallets(wh, batch, synced_at_col="applied_at")
    return wh.read("crypto_wallets")


def load_portfolio_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, "snapshots")
    loads.load_snapshot_rows(wh, read_table(spark, folder, "snapshot_rows"))
    return wh.read("portfolio_snapshots")


def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A user's SQL over the loaded tables and views: spend per bank and month, from the views."""
    wh = _wh(spark, "adhoc")
    jobs.load_all_tables(spark, folder, wh)
    return wh.sql(
        "SELECT bank_name, date_trunc('MONTH', booking_date) AS month, count(*) AS n, sum(amount) AS total "
        "FROM bank_transactions WHERE amount < :limit GROUP BY ALL",
        args={"limit": 0},
    )


def refresh_order_executions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders after taking over executions that landed later, and whether each changed."""
    wh = _wh(spark, "executions")
    lines = L.broker_lines_from_rows(read_table(spark, folder, "broker_export_rows"), _registry(spark, folder))
    loads.load_order_lines(wh, lines, SECOND_RUN_AT)
    return loads.refresh_executions(wh, lines).select(
        "id", "broker_name", "security_name", "isin", "direction", "quantity", *loads.EXECUTION_COLUMNS, "updated"
    )


def lossless_bank_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment as often as it was made, though its ledger id is the same each time and exports overlap."""
    return payments.load_payments(_wh(spark, "payments"), L.bank_lines_table(spark, folder))


def withdraw_bank_file(spark: SparkSession, folder: str, source_file: str | None = None) -> DataFrame:
    """The ledger after the import of one file, by default the longest, was undone, and the line that supplies each row."""
    wh = _wh(spark, "withdrawal")
    loaded, _ = loads.load_bank_lines(wh, L.bank_lines_table(spark, folder), SECOND_RUN_AT, keep_origins=True)
    lines = loaded.batch
    if source_file is None:
        longest = lines.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()
        source_file = longest["source_file"] if longest else ""
    withdrawals.withdraw_file(wh, source_file, lines)
    return wh.read("bank_transactions").drop("synced_at").join(withdrawals.origins(wh), "id")
