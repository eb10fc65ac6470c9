"""Keyed, idempotent loads into the warehouse.

Every validated batch record is rejected (with its reason), inserted (first in
arrival order for a key not stored yet) or skipped (a later repeat, or a key
already stored). The batch is written once to the cluster's shared storage, so
the table append, the quarantine and the audit read the same records, and a lost
executor only recomputes its own part. A load moves each record once, to find the
first of its key; what became of every single record is worked out on demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerspark.operators import merge
from ledgerspark.operators.normalize import BANK_LEDGER_COLUMNS, ORDER_COLUMNS, TRADE_COLUMNS
from ledgerspark.plans import withdrawals
from ledgerspark.plans.ledger import synced_at_literal
from ledgerspark.plans.warehouse import LoadResult, Warehouse
from ledgerspark.plans.workspace import stored
from ledgerspark.schemas import TABLES

ROW_NUMBER = "_row_number"  # tells equal lines of a batch apart


def _arrival_order(arrival: list) -> Column:
    return F.struct(*[x for c in arrival for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))], ROW_NUMBER)


def classify(wh: Warehouse, table: str, records: DataFrame, arrival: list, fixed: list,
             reason_col: str = "reject_reason", known: DataFrame | None = None) -> DataFrame:
    """Add ``load_status`` (rejected / inserted / skipped) and ``collision`` to validated, numbered records.

    ``collision`` marks a skipped record whose fixed columns differ from the row
    its key stored in this batch (a payment merged by a lossy id). ``known`` has the
    stored keys, by default those of now.
    """
    _, keys = TABLES[table]
    kept = records.where(F.col(reason_col).isNull())
    # The first record of each key is found by aggregation, so repeats of a common key are merged before they move.
    winners = kept.groupBy(*keys).agg(F.min_by(F.struct(ROW_NUMBER, F.struct(*fixed).alias("row")), _arrival_order(arrival)).alias("_winner"))
    known = (wh.stored_keys_for(table, kept) if known is None else known).withColumn("_stored", F.lit(True))
    joined = kept.join(winners.join(known, keys, "left"), keys)
    first = F.col(ROW_NUMBER) == F.col("_winner")[ROW_NUMBER]
    status = F.when(first & F.col("_stored").isNull(), "inserted").otherwise("skipped")
    collision = ~first & ~F.col("_winner")["row"].eqNullSafe(F.struct(*fixed))
    kept_out = joined.select("*", status.alias("load_status"), collision.alias("collision")).drop("_winner", "_stored")
    rejected = records.where(F.col(reason_col).isNotNull()).select(
        "*", F.lit("rejected").alias("load_status"), F.lit(False).alias("collision")
    )
    return kept_out.unionByName(rejected).drop(ROW_NUMBER)


def keyed_load(wh: Warehouse, table: str, records: DataFrame, arrival: list, columns: list, synced_at: str | None,
               quarantine_cols: list, name: str) -> tuple:
    """Append the first record of each new key, quarantine the rejected ones; return counts and the classification.

    The classification is computed when it is used, against the keys stored before this load.
    """
    _, keys = TABLES[table]
    fixed = [c for c in columns if c not in keys]
    needed = list(dict.fromkeys([*columns, *arrival, *quarantine_cols, "reject_reason"]))
    rejected, keyed = F.col("reject_reason").isNotNull(), F.lit(True)
    for key in keys:
        keyed = keyed & F.col(key).isNotNull()
    read, added = Observation("read"), Observation("added")
    # Materialise the validated batch first, so later filters read computed columns and row numbers stay as they are.
    numbered = records.select(*needed).withColumn(ROW_NUMBER, F.monotonically_increasing_id())
    batch = stored(numbered.observe(read, F.count_if(rejected | keyed).alias("read"), F.count_if(rejected).alias("rejected")), "batch")
    if not wh.exists(table):
        wh.create_missing()
    kept = batch.where(~rejected & keyed)
    known = wh.stored_keys_for(table, kept)
    classified = classify(wh, table, batch, arrival, fixed, known=known)
    if wh._bucketed(table):
        classified = stored(classified, "classified")  # the catalog would show it the keys that this load adds
    first = kept.groupBy(*keys).agg(F.min_by(F.struct(*fixed), _arrival_order(arrival)).alias("_first"))
    rows = first.join(known, keys, "left_anti").select(*keys, "_first.*").select(*columns)
    if synced_at is not None:
        rows = rows.withColumn("synced_at", synced_at_literal(synced_at))
    wh._write(table, rows.observe(added, F.count(F.lit(1)).alias("inserted")), wh.current_version(table), "append")
    bad = batch.where(rejected).select(*quarantine_cols, F.col("reject_reason").alias("reason"))
    wh.append_unseen(f"_quarantine/{name}", bad, quarantine_cols)
    result = LoadResult(table, read=read.get["read"], rejected=read.get["rejected"], inserted=added.get["inserted"], batch=batch.drop(ROW_NUMBER))
    result.skipped = result.read - result.rejected - result.inserted
    return result, classified


BANK_ARRIVAL = ["config_rank", "source_file", "line_no"]


def load_bank_lines(wh: Warehouse, lines: DataFrame, synced_at: str, keep_origins: bool = False) -> tuple:
    """Load validated bank export lines into bank_transactions, except those of withdrawn files.

    With ``keep_origins``, the warehouse notes which line supplied each row, so that a file
    can be withdrawn later; use it for every load or for none.
    """
    loaded = keyed_load(
        wh, "bank_transactions", withdrawals.in_force(wh, lines), BANK_ARRIVAL, BANK_LEDGER_COLUMNS, synced_at,
        ["source_id", "source_file", "line_no"], "bank_export",
    )
    if keep_origins:
        withdrawals.keep_origins(wh, loaded[0].batch.where(F.col("reject_reason").isNull()))
    return loaded


def load_received_lines(wh: Warehouse, lines: DataFrame, synced_at: str) -> tuple:
    """Load validated lines of received bank files into bank_transactions; files that could not be read are quarantined as line 0."""
    return keyed_load(
        wh, "bank_transactions", lines, ["config_rank", "file_id", "line_no"], BANK_LEDGER_COLUMNS, synced_at,
        ["source_id", "source_file", "line_no"], "bank_files",
    )


def load_order_lines(wh: Warehouse, lines: DataFrame, synced_at: str, arrival: list | None = None) -> tuple:
    """Load validated broker order lines into securities_orders (stored orders never change)."""
    return keyed_load(
        wh, "securities_orders", lines, arrival or BANK_ARRIVAL, ORDER_COLUMNS, synced_at,
        ["source_id", "source_file", "line_no"], "broker_export",
    )


EXECUTION_COLUMNS = ["status", "quantity_executed", "value", "execution_price", "execution_date"]


def refresh_executions(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Bring stored orders up to date with their executions and write them as a new version.

    An order takes the execution columns, all together, from the line of its id that has an
    execution date; among several, or if none has, from the last one landed. Everything else
    stays as stored, and no order is added or removed. Returns the orders with ``updated``.
    """
    latest = F.struct(F.col("execution_date").isNotNull().alias("executed"), "landed_at", "source_file", "line_no")
    newest = lines.where(F.col("reject_reason").isNull()).groupBy("id").agg(F.max_by(F.struct(*EXECUTION_COLUMNS), latest).alias("newest"))
    orders = wh.read("securities_orders")
    now = F.struct(*EXECUTION_COLUMNS)
    joined = orders.join(newest, "id", "left").withColumn("newest", F.coalesce("newest", now))
    same = F.lit(True)
    for c in EXECUTION_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col("newest")[c])
    columns = [F.col("newest")[c].alias(c) if c in EXECUTION_COLUMNS else F.col(c) for c in orders.columns]
    refreshed = stored(joined.select(*columns, (~same).alias("updated")), "refreshed-orders")
    wh.write_version("securities_orders", refreshed.drop("updated"))
    return refreshed


def load_feed_rows(wh: Warehouse, feed_rows: DataFrame, synced_at: str) -> tuple:
    """Load normalised feed bookings in their fetch window into bank_transactions.

    Bookings outside the window are not considered; in-window ones whose
    amount does not parse are rejected.
    """
    from ledgerspark.operators.normalize import FEED_WINDOW_DAYS

    fetch_day = F.to_date("fetched_at")
    considered = feed_rows.where(F.col("booking_date").between(F.date_sub(fetch_day, FEED_WINDOW_DAYS), fetch_day))
    records = considered.withColumn("reject_reason", F.when(F.col("amount").isNull(), F.lit("bad_amount")))
    return keyed_load(
        wh, "bank_transactions", records, ["fetched_at", "statement_id", "pos"], BANK_LEDGER_COLUMNS, synced_at,
        ["statement_id", "pos"], "bank_feed",
    )


def load_trade_rows(wh: Warehouse, trade_rows: DataFrame, synced_at: str) -> tuple:
    """Load flattened trade elements into crypto_trades; null ids are rejected."""
    records = trade_rows.withColumn(
        "reject_reason", F.coalesce(F.col("reject_reason"), F.when(F.col("id").isNull(), F.lit("missing_id")))
    )
    return keyed_load(
        wh, "crypto_trades", records, ["fetched_at", "page_id", "pos"], TRADE_COLUMNS, synced_at,
        ["page_id", "pos"], "crypto_trades",
    )


def load_snapshot_rows(wh: Warehouse, rows: DataFrame) -> tuple:
    """Load caller-supplied snapshot rows under (snapshot_date, asset_symbol); null keys are rejected."""
    records = rows.withColumn(
        "reject_reason",
        F.when(F.col("snapshot_date").isNull(), F.lit("missing_date")).when(
            F.col("asset_symbol").isNull(), F.lit("missing_symbol")
        ),
    ).dropDuplicates(["batch_id", "row_no"])
    return keyed_load(
        wh, "portfolio_snapshots", records, ["supplied_at", "batch_id", "row_no"],
        ["snapshot_date", "asset_symbol", "asset_type", "quantity", "value_eur"], None,
        ["batch_id", "row_no"], "snapshots",
    )


def store_month_ends(wh: Warehouse, holdings: DataFrame) -> None:
    """Append month-end holdings, rounded to cents, that portfolio_snapshots does not hold yet."""
    wh.create_missing()
    rows = holdings.withColumn("value_eur", F.round("value_eur", 2))
    known = wh.read("portfolio_snapshots").select("snapshot_date", "asset_symbol", F.col("asset_type").alias("known_type"))
    same = [rows[c] == known[c] for c in ("snapshot_date", "asset_symbol")] + [rows["asset_type"].eqNullSafe(known["known_type"])]
    wh._write("portfolio_snapshots", stored(rows.join(known, same, "left_anti"), "month-ends"), wh.current_version("portfolio_snapshots"), "append")


# ---------------------------------------------------------------- wallets


def upsert_wallets(wh: Warehouse, elements: DataFrame, synced_at_col: str = "sync_started_at") -> LoadResult:
    """Apply wallet syncs to crypto_wallets as a partial upsert and write a new table version.

    New ids are inserted whole; known ids get only balance, balance_eur and
    synced_at replaced; stored wallets absent from the batch stay; nothing is
    deleted. ``elements`` carry ``sync_order_at``, ``sync_id``, ``page_no``,
    ``pos`` and the sync start time; repeated ids take descriptive columns from
    their first element and balances from their last.
    """
    from ledgerspark.plans.ledger import wallets_after_syncs

    batch = wallets_after_syncs(elements.withColumn("sync_started_at", F.col(synced_at_col)))
    stored = wh.read("crypto_wallets")
    plan = merge.match_existing(stored.select("id"), batch.select("id"))
    s = stored.alias("s")
    b = batch.alias("b")
    j = s.join(b, F.col("s.id") == F.col("b.id"), "full_outer")
    in_b = F.col("b.id").isNotNull()
    in_s = F.col("s.id").isNotNull()

    def pick(c, from_batch_when_known: bool):
        if from_batch_when_known:
            return F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        return F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"b.{c}")).alias(c)

    result = j.select(
        F.coalesce(F.col("s.id"), F.col("b.id")).alias("id"),
        pick("wallet_name", False), pick("asset_symbol", False), pick("asset_type", False),
        pick("balance", True), pick("balance_eur", True), pick("is_default", False), pick("synced_at", True),
    )
    counts = plan.agg(F.count_if(F.col("action") == "insert").alias("i"), F.count_if(F.col("action") == "update").alias("u")).first()
    read = elements.count()
    wh.write_version("crypto_wallets", result)
    return LoadResult("crypto_wallets", read=read, inserted=counts["i"], updated=counts["u"],
                      skipped=read - counts["i"] - counts["u"])
