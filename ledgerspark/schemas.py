"""Schemas of the stored ledger tables and of the landed JSON documents."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
PRICE = DecimalType(12, 4)
QUANTITY = DecimalType(18, 8)
# Wide sums of money and quantities.
MONEY_SUM = DecimalType(22, 2)
FEE_SUM = DecimalType(22, 4)
QUANTITY_SUM = DecimalType(28, 8)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in cols])


BANK_TRANSACTIONS = _schema(
    ("id", StringType(), False),
    ("booking_date", DateType(), True),
    ("amount", MONEY, True),
    ("currency", StringType(), True),
    ("counterpart", StringType(), True),
    ("description", StringType(), True),
    ("bank_name", StringType(), True),
    ("synced_at", TimestampNTZType(), True),
)

SECURITIES_ORDERS = _schema(
    ("id", StringType(), False),
    ("broker_name", StringType(), True),
    ("security_name", StringType(), True),
    ("isin", StringType(), True),
    ("wkn", StringType(), True),
    ("direction", StringType(), True),
    ("quantity", QUANTITY, True),
    ("quantity_executed", QUANTITY, True),
    ("order_type", StringType(), True),
    ("status", StringType(), True),
    ("value", MONEY, True),
    ("execution_price", PRICE, True),
    ("execution_date", DateType(), True),
    ("created_date", DateType(), True),
    ("currency", StringType(), True),
    ("synced_at", TimestampNTZType(), True),
)

CRYPTO_TRADES = _schema(
    ("id", StringType(), False),
    ("trade_date", DateType(), True),
    ("type", StringType(), True),
    ("asset_symbol", StringType(), True),
    ("asset_type", StringType(), True),
    ("shares", QUANTITY, True),
    ("price_eur", PRICE, True),
    ("total_eur", MONEY, True),
    ("fee_eur", PRICE, True),
    ("synced_at", TimestampNTZType(), True),
)

CRYPTO_WALLETS = _schema(
    ("id", StringType(), False),
    ("wallet_name", StringType(), True),
    ("asset_symbol", StringType(), True),
    ("asset_type", StringType(), True),
    ("balance", QUANTITY, True),
    ("balance_eur", MONEY, True),
    ("is_default", BooleanType(), True),
    ("synced_at", TimestampNTZType(), True),
)

PORTFOLIO_SNAPSHOTS = _schema(
    ("snapshot_date", DateType(), False),
    ("asset_symbol", StringType(), False),
    ("asset_type", StringType(), True),
    ("quantity", QUANTITY, True),
    ("value_eur", MONEY, True),
)

# Table name -> (schema, key columns).
TABLES = {
    "bank_transactions": (BANK_TRANSACTIONS, ["id"]),
    "securities_orders": (SECURITIES_ORDERS, ["id"]),
    "crypto_trades": (CRYPTO_TRADES, ["id"]),
    "crypto_wallets": (CRYPTO_WALLETS, ["id"]),
    "portfolio_snapshots": (PORTFOLIO_SNAPSHOTS, ["snapshot_date", "asset_symbol"]),
}

# Landed JSON: one page of the exchange's trade list.
TRADE_ELEMENT = StructType([
    StructField("id", StringType()),
    StructField("attributes", StructType([
        StructField("time", StructType([StructField("date_iso8601", StringType())])),
        StructField("type", StringType()),
        StructField("type_string", StringType()),
        StructField("cryptocoin_symbol", StringType()),
        StructField("asset_symbol", StringType()),
        StructField("amount_cryptocoin", StringType()),
        StructField("price", StringType()),
        StructField("amount_fiat", StringType()),
        StructField("fee", StructType([StructField("amount", StringType())])),
    ])),
])

TRADE_PAGE = StructType([
    StructField("page_id", LongType()),
    StructField("sync_id", LongType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("cursor", StringType()),
    StructField("next_cursor", StringType()),
    StructField("data", ArrayType(TRADE_ELEMENT)),
])

# Landed JSON: one page of the exchange's wallet list.
WALLET_ELEMENT = StructType([
    StructField("id", StringType()),
    StructField("attributes", StructType([
        StructField("name", StringType()),
        StructField("type", StringType()),
        StructField("cryptocoin_symbol", StringType()),
        StructField("fiat_symbol", StringType()),
        StructField("balance", StringType()),
        StructField("balance_eur", StringType()),
        StructField("is_default", BooleanType()),
    ])),
])

WALLET_PAGE = StructType([
    StructField("page_id", LongType()),
    StructField("sync_id", LongType()),
    StructField("page_no", IntegerType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("next_cursor", StringType()),
    StructField("data", ArrayType(WALLET_ELEMENT)),
])

# Landed JSON: one bank-feed statement per account and fetch.
FEED_TRANSACTION = StructType([
    StructField("date", StringType()),
    StructField("booking_date", StringType()),
    StructField("amount", StructType([StructField("amount", StringType()), StructField("currency", StringType())])),
    StructField("applicant_name", StringType()),
    StructField("purpose", StringType()),
])

FEED_STATEMENT = StructType([
    StructField("statement_id", LongType()),
    StructField("bank_name", StringType()),
    StructField("iban", StringType()),
    StructField("account_type", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("balance", StringType()),
    StructField("transactions", ArrayType(FEED_TRANSACTION)),
])
