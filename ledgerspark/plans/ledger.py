"""Lazy plans from landed-row tables to the five ledger tables.

Each function returns a DataFrame that computes, from the raw landed rows, what
the corresponding load leaves in its table. Reports compose on top of these, and
the loads in ``ledgerspark.plans.sync`` write them.

Arrival order decides which line of a repeated id wins: bank and broker lines
by (source config_rank, source_file, line_no), feed bookings by (fetched_at,
statement_id, position), exchange trades by (fetched_at, page_id, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import merge, normalize as N
from ledgerspark.sources.registry import attach_sources, sources_of_kind
from ledgerspark.sources.tables import read_table

BANK_ARRIVAL = ["config_rank", "source_file", "line_no"]
FEED_ARRIVAL = ["fetched_at", "statement_id", "pos"]
TRADE_ARRIVAL = ["fetched_at", "page_id", "pos"]

# Default load time stamped on rows that a batch load inserts.
DEFAULT_SYNCED_AT = "2025-01-31 00:00:00"


def synced_at_literal(ts: str):
    return F.lit(ts).cast("timestamp_ntz")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per landed line; identical copies of a (source_file, line_no) collapse."""
    return raw.dropDuplicates(["source_file", "line_no"])


# ---------------------------------------------------------------- bank exports


def bank_lines_from_rows(raw: DataFrame, registry: DataFrame, enabled_only: bool = True,
                         dedupe: bool = True) -> DataFrame:
    """Profiled, validated and normalised bank lines of configured bank_csv sources."""
    rows = distinct_lines(raw) if dedupe else raw
    return N.bank_lines(attach_sources(rows, registry, "bank_csv", enabled_only))


def bank_lines_table(spark: SparkSession, folder: str, dedupe: bool = True) -> DataFrame:
    return bank_lines_from_rows(
        read_table(spark, folder, "bank_export_rows"), read_table(spark, folder, "source_registry"), dedupe=dedupe
    )


def bank_export_ledger(lines: DataFrame, synced_at: str = DEFAULT_SYNCED_AT) -> DataFrame:
    """Ledger rows of a load from empty tables: the first kept line of each id."""
    won = merge.first_kept(lines, ["id"], BANK_ARRIVAL)
    return won.select(*N.BANK_LEDGER_COLUMNS, synced_at_literal(synced_at).alias("synced_at"))


# ---------------------------------------------------------------- bank feed


def feed_rows_of_enabled(statements: DataFrame, registry: DataFrame) -> DataFrame:
    """Normalised feed bookings of banks that have an enabled bank_feed source."""
    feeds = (sources_of_kind(registry, "bank_feed").select(F.col("source_name").alias("bank_name")))
    enabled = statements.join(feeds, "bank_name", "left_semi")
    return N.normalize_bank_feed(N.explode_feed(enabled))


def feed_ledger(feed_rows: DataFrame, synced_at: str = DEFAULT_SYNCED_AT) -> DataFrame:
    """Ledger rows of a feed load: in-window parsed bookings, first of each id."""
    flagged = feed_rows.withColumn("reject_reason", F.when(~N.in_fetch_window(feed_rows), F.lit("outside_window")).when(F.col("amount").isNull(), F.lit("bad_amount")))
    won = merge.first_kept(flagged, ["id"], FEED_ARRIVAL)
    return won.select(*N.BANK_LEDGER_COLUMNS, synced_at_literal(synced_at).alias("synced_at"))


def feed_ledger_table(spark: SparkSession, folder: str, synced_at: str = DEFAULT_SYNCED_AT) -> DataFrame:
    rows = feed_rows_of_enabled(read_table(spark, folder, "feed_statements"), read_table(spark, folder, "source_registry"))
    return feed_ledger(rows, synced_at)


def bank_ledger_table(spark: SparkSession, folder: str, synced_at: str = DEFAULT_SYNCED_AT) -> DataFrame:
    """The ledger after all loads: the first kept row of each id, export lines before feed bookings."""
    lines = bank_lines_table(spark, folder, dedupe=False)
    feed = feed_rows_of_enabled(read_table(spark, folder, "feed_statements"), read_table(spark, folder, "source_registry"))
    refused = F.when(~N.in_fetch_window(feed), F.lit("outside_window")).when(F.col("amount").isNull(), F.lit("bad_amount"))
    exported = lines.select(*N.BANK_LEDGER_COLUMNS, "reject_reason", F.lit(0).alias("origin"), *BANK_ARRIVAL)
    fetched = feed.select(*N.BANK_LEDGER_COLUMNS, refused.alias("reject_reason"), F.lit(1).alias("origin"), *FEED_ARRIVAL)
    won = merge.first_kept(exported.unionByName(fetched, allowMissingColumns=True), ["id"], ["origin", *BANK_ARRIVAL, *FEED_ARRIVAL])
    return won.select(*N.BANK_LEDGER_COLUMNS, synced_at_literal(synced_at).alias("synced_at"))


# ---------------------------------------------------------------- broker exports


def broker_lines_from_rows(raw: DataFrame, registry: DataFrame, enabled_only: bool = True,
                           dedupe: bool = True) -> DataFrame:
    rows = distinct_lines(raw) if dedupe else raw
    return N.broker_lines(attach_sources(rows, registry, "broker_csv", enabled_only))


def broker_lines_table(spark: SparkSession, folder: str, dedupe: bool = True) -> DataFrame:
    return broker_lines_from_rows(
        read_table(spark, folder, "broker_export_rows"), read_table(spark, folder, "source_registry"), dedupe=dedupe
    )


def orders_ledger(lines: DataFrame, synced_at: str = DEFAULT_SYNCED_AT) -> DataFrame:
    """securities_orders after a load from empty tables: the first kept line of each id."""
    won = merge.first_kept(lines, ["id"], BANK_ARRIVAL)
    return won.select(*N.ORDER_COLUMNS, synced_at_literal(synced_at).alias("synced_at"))


def orders_table(spark: SparkSession, folder: str, synced_at: str = DEFAULT_SYNCED_AT) -> DataFrame:
    return orders_ledger(broker_lines_table(spark, folder, dedupe=False), synced_at)


# ---------------------------------------------------------------- exchange


def trades_ledger(trade_rows: DataFrame, synced_at: str = DEFAULT_SYNCED_AT) -> DataFrame:
    """crypto_trades after loading pages: kept elements with an id, first of each id."""
    won = merge.first_kept(trade_rows.where(F.col("id").isNotNull()), ["id"], TRADE_ARRIVAL)
    return won.select(*N.TRADE_COLUMNS, synced_at_literal(synced_at).alias("synced_at"))


def trade_rows_table(spark: SparkSession, folder: str) -> DataFrame:
    return N.trade_rows(N.explode_trade_pages(read_table(spark, folder, "crypto_trade_pages")))


def trades_table(spark: SparkSession, folder: str, synced_at: str = DEFAULT_SYNCED_AT) -> DataFrame:
    return trades_ledger(trade_rows_table(spark, folder), synced_at)


def wallet_syncs(pages: DataFrame) -> DataFrame:
    """One row per wallet sync: its apply order key and its earliest fetch time.

    Syncs apply in order of (fetched_at of page 0, sync_id); a sync whose page 0
    is missing is placed by its earliest page.
    """
    s = pages.groupBy("sync_id").agg(
        F.min(F.when(F.col("page_no") == 0, F.col("fetched_at"))).alias("page0_at"),
        F.min("fetched_at").alias("sync_started_at"),
    )
    return s.select(
        "sync_id",
        F.coalesce("page0_at", "sync_started_at").alias("sync_order_at"),
        "sync_started_at",
    )


def wallet_elements(pages: DataFrame) -> DataFrame:
    """Flattened wallet elements with non-null ids and their sync's order key."""
    flat = N.flatten_crypto_wallets(N.explode_wallet_pages(pages)).where(F.col("id").isNotNull())
    syncs = (wallet_syncs(pages))
    return flat.join(syncs, "sync_id", "inner")


WALLET_DESCRIPTIVE = ["wallet_name", "asset_symbol", "asset_type", "is_default"]
WALLET_BALANCES = ["balance", "balance_eur"]


def _element_order():
    return F.struct("sync_order_at", "sync_id", "page_no", "pos")


def wallets_after_syncs(elements: DataFrame) -> DataFrame:
    """crypto_wallets after applying every sync in order as a partial upsert.

    Applying syncs one after another keeps, per id, the descriptive columns of its
    first element ever and the balances of its last, stamped with that last
    sync's start. That is one aggregation over all elements, so the whole
    history is applied in a single shuffle on id with map-side partial merging.
    """
    order = _element_order()
    agg = elements.groupBy("id").agg(
        F.min_by(F.struct(*WALLET_DESCRIPTIVE), order).alias("d"),
        F.max_by(F.struct(*WALLET_BALANCES, F.col("sync_started_at").alias("synced_at")), order).alias("b"),
    )
    return agg.select(
        "id", "d.wallet_name", "d.asset_symbol", "d.asset_type", "b.balance", "b.balance_eur", "d.is_default", "b.synced_at"
    )


def wallets_table(spark: SparkSession, folder: str) -> DataFrame:
    return wallets_after_syncs(wallet_elements(read_table(spark, folder, "crypto_wallet_pages")))


# ---------------------------------------------------------------- snapshots


def snapshots_loaded(rows: DataFrame) -> DataFrame:
    """portfolio_snapshots from caller rows: null keys rejected, first row per key wins."""
    keyed = rows.where(F.col("snapshot_date").isNotNull() & F.col("asset_symbol").isNotNull())
    won = merge.first_wins(keyed, ["snapshot_date", "asset_symbol"], ["supplied_at", "batch_id", "row_no"])
    return won.select(
        "snapshot_date",
        "asset_symbol",
        "asset_type",
        F.col("quantity").cast("decimal(18,8)").alias("quantity"),
        F.col("value_eur").cast("decimal(12,2)").alias("value_eur"),
    )


def snapshots_table(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots_loaded(read_table(spark, folder, "snapshot_rows"))
