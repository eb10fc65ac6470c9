"""Raw landed records to ledger-shaped rows.

Every function here is a narrow projection (no shuffle): it maps each input row
to at most one output row with built-in expressions, so it fuses into the scan's
whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark import functions as LF
from ledgerspark.profiles import BANK_FIELDS, BANK_PROFILES, BROKER_FIELDS, BROKER_PROFILES
from ledgerspark.schemas import MONEY, QUANTITY

# Bank reject reasons, in the order they are tested.
BANK_REJECT_REASONS = ["unreadable_file", "missing_field", "bad_date", "bad_amount", "short_row", "damaged_text"]
# Broker reject reasons, in the order they are tested.
BROKER_REJECT_REASONS = ["missing_name", "missing_isin", "short_row", "damaged_text"]
# What a scan puts in place of bytes that are not valid UTF-8.
DAMAGED = "\ufffd"

# Statuses under which an order counts as executed in the portfolio.
EXECUTED_STATUSES = ["Ausgeführt", "ausgeführt"]
# The one status the executed-orders report accepts.
EXECUTED_STATUS = "Ausgeführt"
# Direction that adds to a position; every other direction subtracts.
BUY = "Kauf"
# Status of an order that is not yet executed.
OPEN_STATUS = "Offen"


def _profile_field(df: DataFrame, profiles: dict, logical: str) -> Column:
    """CASE over the row's profile: the raw cell the profile maps, or its default."""
    expr = None
    for name, prof in profiles.items():
        raw = prof.fields.get(logical)
        if raw is not None and raw in df.columns:
            value = F.col(raw)
        elif logical in prof.defaults:
            value = F.lit(prof.defaults[logical])
        else:
            value = F.lit(None).cast("string")
        cond = F.col("profile") == name
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _min_cells(profiles: dict) -> Column:
    expr = None
    for name, prof in profiles.items():
        cond = F.col("profile") == name
        expr = F.when(cond, F.lit(prof.min_cells)) if expr is None else expr.when(cond, F.lit(prof.min_cells))
    return expr.otherwise(F.lit(0))


def apply_bank_profile(lines: DataFrame) -> DataFrame:
    """Add the logical bank fields to lines that carry a ``profile`` column."""
    return lines.select("*", *[_profile_field(lines, BANK_PROFILES, f).alias(f"f_{f}") for f in BANK_FIELDS])


def apply_broker_profile(lines: DataFrame) -> DataFrame:
    """Add the logical broker fields to lines that carry a ``profile`` column."""
    return lines.select("*", *[_profile_field(lines, BROKER_PROFILES, f).alias(f"f_{f}") for f in BROKER_FIELDS])


def bank_lines(profiled: DataFrame) -> DataFrame:
    """Every profiled bank line with its reject reason and, if kept, its ledger fields.

    Input: landed bank lines joined to their sources (``source_id``,
    ``source_name``, ``config_rank``, ``profile``) with the raw cells. Parsing is
    staged (clean, then parse, then derive) so every cell is parsed once. Lines of
    received files also have a ``file_id``, and in ``needed_cells`` the least number
    of cells; a file that could not be read is one line without a cell count.
    """
    df = apply_bank_profile(profiled)
    received = "needed_cells" in df.columns
    file_id = ["file_id"] if received else []
    staged = df.select(
        "source_id", "source_file", "landed_at", "line_no", "config_rank", "profile", "cell_count", "source_name",
        "f_counterpart", "f_category", "f_transaction_type", "f_card_usage",
        LF.utrim(F.col("f_date")).alias("_date"),
        LF.utrim(F.col("f_amount")).alias("_amount_cell"),
        LF.clean_number_text(F.col("f_amount")).alias("_amount_text"),
        LF.with_card_note(F.col("f_description"), F.col("f_card_usage")).alias("description"),
        LF.utrim(F.col("f_counterpart")).alias("_counterpart"),
        (F.col("needed_cells") if received else _min_cells(BANK_PROFILES)).alias("_min_cells"), *file_id,
    ).select(
        "*",
        LF.trimmed_bank_date(F.col("_date")).alias("booking_date"),
        LF.value_of_clean(F.col("_amount_text")).alias("_value"),
    )
    reason = (
        F.when(F.col("cell_count").isNull(), F.lit("unreadable_file"))
        .when(F.col("_date").isNull() | (F.col("_date") == "") | F.col("_amount_text").isNull()
               | (F.col("_amount_cell") == ""), F.lit("missing_field"))
        .when(F.col("booking_date").isNull(), F.lit("bad_date"))
        .when(LF.rounded(F.col("_value"), 12, 2).isNull(), F.lit("bad_amount"))
        .when(F.col("cell_count") < F.col("_min_cells"), F.lit("short_row"))
        .when(F.contains("_counterpart", F.lit(DAMAGED)) | F.contains("description", F.lit(DAMAGED)), F.lit("damaged_text"))
    )
    hash_cp = F.coalesce(F.col("_counterpart"), F.lit(""))
    return staged.select(
        "source_id",
        "source_file",
        "landed_at",
        "line_no",
        "config_rank",
        "profile",
        reason.alias("reject_reason"),
        LF.transaction_id(
            F.col("source_id"),
            F.col("booking_date"),
            LF.text_of_clean(F.col("_amount_text"), F.col("_value")),
            hash_cp,
            F.col("description"),
        ).alias("id"),
        "booking_date",
        LF.rounded(F.col("_value"), 12, 2).alias("amount"),
        F.lit("EUR").alias("currency"),
        F.when(hash_cp == "", F.lit(LF.text.UNKNOWN_COUNTERPART)).otherwise(hash_cp).alias("counterpart"),
        "description",
        F.col("source_name").alias("bank_name"),
        F.col("f_category").alias("category"),
        F.col("f_transaction_type").alias("transaction_type"),
        F.col("f_card_usage").alias("card_usage"),
        *file_id,
    )


BANK_LEDGER_COLUMNS = ["id", "booking_date", "amount", "currency", "counterpart", "description", "bank_name"]


def normalize_bank_transactions(lines: DataFrame) -> DataFrame:
    """Kept bank lines in the ledger shape (``bank_lines`` output minus the rejects)."""
    return lines.where(F.col("reject_reason").isNull()).select("source_file", "line_no", *BANK_LEDGER_COLUMNS)


def broker_lines(profiled: DataFrame) -> DataFrame:
    """Every profiled broker line with its reject reason and order fields."""
    df = apply_broker_profile(profiled)
    texts = ["name", "isin", "wkn", "direction", "status", "order_type"]
    numbers = ["quantity", "quantity_executed", "value", "execution_price"]
    staged = df.select(
        "source_id", "source_file", "landed_at", "line_no", "config_rank", "profile", "cell_count", "source_name",
        *[F.coalesce(LF.utrim(F.col(f"f_{f}")), F.lit("")).alias(f"_{f}") for f in texts],
        *[LF.clean_number_text(F.col(f"f_{f}")).alias(f"_{f}_text") for f in numbers],
        LF.utrim(F.col("f_created_date")).alias("_created"),
        LF.utrim(F.col("f_execution_date")).alias("_executed"),
        _min_cells(BROKER_PROFILES).alias("_min_cells"),
    ).select(
        "*",
        *[LF.value_of_clean(F.col(f"_{f}_text")).alias(f"_{f}_value") for f in numbers],
        LF.trimmed_broker_date(F.col("_created")).alias("created_date"),
        LF.trimmed_broker_date(F.col("_executed")).alias("execution_date"),
    )
    reason = (
        F.when(F.col("_name") == "", F.lit("missing_name"))
        .when(F.col("_isin") == "", F.lit("missing_isin"))
        .when(F.col("cell_count") < F.col("_min_cells"), F.lit("short_row"))
        .when(F.contains(F.concat_ws("", *(f"_{f}" for f in texts)), F.lit(DAMAGED)), F.lit("damaged_text"))
    )

    def lenient(f, p, sc):
        return F.coalesce(LF.rounded(F.col(f"_{f}_value"), p, sc), F.lit(0).cast(f"decimal({p},{sc})"))

    quantity_text = F.coalesce(LF.text_of_clean(F.col("_quantity_text"), F.col("_quantity_value")), F.lit("0.0"))
    return staged.select(
        "source_id",
        "source_file",
        "landed_at",
        "line_no",
        "config_rank",
        "profile",
        reason.alias("reject_reason"),
        LF.order_id(F.col("source_id"), F.col("_isin"), F.col("created_date"), quantity_text, F.col("_direction")).alias("id"),
        F.col("source_name").alias("broker_name"),
        F.col("_name").alias("security_name"),
        F.col("_isin").alias("isin"),
        F.col("_wkn").alias("wkn"),
        F.col("_direction").alias("direction"),
        lenient("quantity", 18, 8).alias("quantity"),
        lenient("quantity_executed", 18, 8).alias("quantity_executed"),
        F.col("_order_type").alias("order_type"),
        F.col("_status").alias("status"),
        lenient("value", 12, 2).alias("value"),
        lenient("execution_price", 12, 4).alias("execution_price"),
        "execution_date",
        "created_date",
        F.lit("EUR").alias("currency"),
    )


ORDER_COLUMNS = [
    "id", "broker_name", "security_name", "isin", "wkn", "direction", "quantity", "quantity_executed",
    "order_type", "status", "value", "execution_price", "execution_date", "created_date", "currency",
]


def normalize_broker_orders(lines: DataFrame) -> DataFrame:
    """Kept broker lines in the order shape."""
    return lines.where(F.col("reject_reason").isNull()).select("source_file", "line_no", *ORDER_COLUMNS)


# ---------------------------------------------------------------- bank feed

# Days of bookings a feed fetch covers, ending on the fetch date.
FEED_WINDOW_DAYS = 90
# Counterpart stored when the feed names no applicant.
UNKNOWN_APPLICANT = "Unknown"


def explode_feed(statements: DataFrame) -> DataFrame:
    """One raw row per transaction element of each statement, with its position."""
    return statements.select(
        "statement_id", "bank_name", "iban", "fetched_at", F.posexplode("transactions").alias("pos", "t")
    ).select(
        "statement_id",
        F.col("pos").cast("int").alias("pos"),
        "bank_name",
        "iban",
        "fetched_at",
        F.col("t.date").alias("date"),
        F.col("t.booking_date").alias("booking_date"),
        F.col("t.amount.amount").alias("amount"),
        F.col("t.amount.currency").alias("currency"),
        F.col("t.applicant_name").alias("applicant_name"),
        F.col("t.purpose").alias("purpose"),
    )


def normalize_bank_feed(raw: DataFrame) -> DataFrame:
    """Feed elements (``explode_feed`` output) in the ledger shape, with the fetch columns kept."""
    date_text = F.when(F.col("date").isNull() | (F.col("date") == ""), F.col("booking_date")).otherwise(F.col("date"))
    staged = raw.withColumn("_amount_text", LF.clean_number_text(F.col("amount")))  # cleaned once, though read twice
    return staged.select(
        "statement_id",
        "pos",
        LF.feed_transaction_id(F.col("iban"), date_text, F.col("amount"), F.col("purpose")).alias("id"),
        LF.iso_date(date_text).alias("booking_date"),
        LF.rounded(LF.value_of_clean(F.col("_amount_text")), 12, 2).alias("amount"),
        F.col("currency"),
        F.coalesce(F.col("applicant_name"), F.lit(UNKNOWN_APPLICANT)).alias("counterpart"),
        F.coalesce(F.col("purpose"), F.lit("")).alias("description"),
        "bank_name",
        F.col("iban").alias("account_iban"),
        "fetched_at",
    )


def in_fetch_window(feed_rows: DataFrame, days: int = FEED_WINDOW_DAYS) -> Column:
    """True for a booking date within the fetch date minus ``days`` and the fetch date."""
    fetch_day = F.to_date(F.col("fetched_at"))
    return F.coalesce(F.col("booking_date").between(F.date_sub(fetch_day, days), fetch_day), F.lit(False))


# ---------------------------------------------------------------- exchange


def explode_trade_pages(pages: DataFrame) -> DataFrame:
    """One raw row per trade element of each landed page, text as landed."""
    return pages.select("page_id", "sync_id", "fetched_at", F.posexplode("data").alias("pos", "e")).select(
        "page_id",
        "sync_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.id").alias("id"),
        F.col("e.attributes.time.date_iso8601").alias("date_iso8601"),
        F.col("e.attributes.type").alias("type"),
        F.col("e.attributes.type_string").alias("type_string"),
        F.col("e.attributes.cryptocoin_symbol").alias("cryptocoin_symbol"),
        F.col("e.attributes.asset_symbol").alias("asset_symbol"),
        F.col("e.attributes.amount_cryptocoin").alias("amount_cryptocoin"),
        F.col("e.attributes.price").alias("price"),
        F.col("e.attributes.amount_fiat").alias("amount_fiat"),
        F.col("e.attributes.fee.amount").alias("fee_amount"),
    )


def trade_rows(raw: DataFrame) -> DataFrame:
    """Flattened trade elements with a ``reject_reason`` (null when kept)."""
    numbers = {"amount_cryptocoin": ("shares", 18, 8), "price": ("price_eur", 12, 4),
               "amount_fiat": ("total_eur", 12, 2), "fee_amount": ("fee_eur", 12, 4)}
    staged = raw.select(
        "*",
        LF.iso_date(F.substring(F.col("date_iso8601"), 1, 10)).alias("_trade_date"),
        *[LF.clean_number_text(F.col(c)).alias(f"_{name}_text") for c, (name, _, _) in numbers.items()],
    ).select(
        "*", *[LF.rounded(LF.value_of_clean(F.col(f"_{name}_text")), p, s).alias(f"_{name}") for name, p, s in numbers.values()]
    )
    bad_number = None
    for c, (name, _, _) in numbers.items():
        bad = F.col(c).isNotNull() & F.col(f"_{name}").isNull()
        bad_number = bad if bad_number is None else (bad_number | bad)
    reason = (
        F.when(F.col("date_iso8601").isNull(), F.lit("missing_time"))
        .when(F.col("_trade_date").isNull(), F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )
    symbol = F.when(
        F.col("cryptocoin_symbol").isNull() | (F.col("cryptocoin_symbol") == ""), F.col("asset_symbol")
    ).otherwise(F.col("cryptocoin_symbol"))
    return staged.select(
        "page_id",
        "pos",
        "sync_id",
        "fetched_at",
        reason.alias("reject_reason"),
        "id",
        F.col("_trade_date").alias("trade_date"),
        "type",
        symbol.alias("asset_symbol"),
        F.col("type_string").alias("asset_type"),
        *[F.coalesce(F.col(f"_{name}"), F.lit(0).cast(f"decimal({p},{s})")).alias(name) for name, p, s in numbers.values()],
    )


TRADE_COLUMNS = ["id", "trade_date", "type", "asset_symbol", "asset_type", "shares", "price_eur", "total_eur", "fee_eur"]


def flatten_crypto_trades(raw: DataFrame) -> DataFrame:
    """Kept trade elements in the trades-table shape, keyed by (page_id, pos)."""
    return trade_rows(raw).where(F.col("reject_reason").isNull()).select("page_id", "pos", *TRADE_COLUMNS)


def explode_wallet_pages(pages: DataFrame) -> DataFrame:
    """One raw row per wallet element of each landed page."""
    return pages.select(
        "page_id", "sync_id", "page_no", "fetched_at", F.posexplode("data").alias("pos", "e")
    ).select(
        "page_id",
        "sync_id",
        "page_no",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.id").alias("id"),
        F.col("e.attributes.name").alias("name"),
        F.col("e.attributes.type").alias("type"),
        F.col("e.attributes.cryptocoin_symbol").alias("cryptocoin_symbol"),
        F.col("e.attributes.fiat_symbol").alias("fiat_symbol"),
        F.col("e.attributes.balance").alias("balance"),
        F.col("e.attributes.balance_eur").alias("balance_eur"),
        F.col("e.attributes.is_default").alias("is_default"),
    )


def flatten_crypto_wallets(raw: DataFrame) -> DataFrame:
    """Wallet elements in the wallets-table shape; balances default to 0, the flag to false."""
    symbol = F.when(
        F.col("cryptocoin_symbol").isNull() | (F.col("cryptocoin_symbol") == ""), F.col("fiat_symbol")
    ).otherwise(F.col("cryptocoin_symbol"))
    return raw.select(
        "page_id",
        "pos",
        "sync_id",
        "page_no",
        "fetched_at",
        "id",
        F.col("name").alias("wallet_name"),
        symbol.alias("asset_symbol"),
        F.col("type").alias("asset_type"),
        F.coalesce(LF.strict_amount(F.col("balance"), 18, 8), F.lit(0).cast(QUANTITY)).alias("balance"),
        F.coalesce(LF.strict_amount(F.col("balance_eur"), 12, 2), F.lit(0).cast(MONEY)).alias("balance_eur"),
        F.coalesce(F.col("is_default"), F.lit(False)).alias("is_default"),
    )


# ---------------------------------------------------------------- look-back


def lookback(df: DataFrame, date_col: str, as_of, days_back: int | None) -> DataFrame:
    """Rows whose ``date_col`` is on or after ``as_of`` minus ``days_back`` days.

    ``days_back`` None or 0 means no filter; null dates are dropped when filtering.
    """
    if not days_back:
        return df
    return df.where(F.col(date_col) >= F.date_sub(F.lit(as_of).cast("date"), int(days_back)))

