"""What each job returns for one small set of tables, all made up for these tests.

The expected rows were worked out by hand from the tables below.
"""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import jobs, load_jobs
from ledgerspark.schemas import FEED_STATEMENT, TRADE_PAGE, WALLET_PAGE
from tests.helpers import bank_rows, broker_rows, registry, rules

SOURCES = [
    ("c24", "C24 Bank", "bank_csv", "c24", True, 1, "bank/c24/"),
    ("c24_feed", "C24 Bank", "bank_feed", None, True, 2, "feeds/"),
    ("finanzen_zero", "Finanzen Zero", "broker_csv", "finanzen_zero", True, 1, "broker/zero/"),
]
A, B = {"source_file": "a.csv"}, {"source_file": "b.csv"}  # b.csv lands a year later
GROCERIES = {"booking_date": "03.01.2023", "amount": "-20,00", "counterpart": "REWE", "purpose": "food"}
BANK = [
    A | GROCERIES, A | GROCERIES, A | {"booking_date": "10.02.2023", "amount": "100,50", "counterpart": "Job", "purpose": "wage"},
    A | {"booking_date": "soon", "amount": "1,00", "counterpart": "Job"},
    B | GROCERIES, B | {"booking_date": "15.02.2023", "amount": "-30,00", "counterpart": "Shop", "purpose": "shoes"},
]


def order(file, isin, quantity, side, executed, price="10,00", status="Ausgeführt", name="Fund"):
    done = {"execution_date": executed, "execution_price": price, "quantity_executed": quantity} if executed else {}
    return file | done | {"name": name, "isin": isin, "quantity": quantity, "direction": side, "created_date": "01.01.2023", "status": status}


BROKER = [
    order(A, "X1", "2", "Kauf", None, status="Offen"), order(A, "X2", "3", "Kauf", "02.01.2023"), order(A, "X2", "1", "Verkauf", "04.02.2023", "20,00"),
    order(A, "", "1", "Kauf", "04.02.2023"), order(B, "X1", "2", "Kauf", "05.01.2023"),
]


def booking(day, amount, name=None, purpose=None):
    return {"date": day, "booking_date": None, "amount": {"amount": amount, "currency": "EUR"}, "applicant_name": name, "purpose": purpose}


FEED = [
    {"statement_id": 1, "bank_name": "C24 Bank", "iban": "DE1", "account_type": "giro", "fetched_at": datetime(2023, 3, 1, 10), "balance": "70.50",
     "transactions": [booking("2023-02-15", "-30.00", " SHOP", "Shoes"), booking("2023-02-20", "5.00"), booking("2022-01-01", "9.00", "Old")]},
    {"statement_id": 2, "bank_name": "C24 Bank", "iban": "DE1", "account_type": "giro", "fetched_at": datetime(2023, 3, 5, 10), "balance": None, "transactions": []},
]


def trade(key, time, kind, symbol, shares, price, total, fee):
    return {"id": key, "attributes": {
        "time": {"date_iso8601": time}, "type": kind, "type_string": "coin", "cryptocoin_symbol": symbol, "asset_symbol": "ETH",
        "amount_cryptocoin": shares, "price": price, "amount_fiat": total, "fee": {"amount": fee},
    }}


FIRST_TRADE = trade("t1", "2023-01-31T23:30:00+01:00", "buy", "BTC", "0.5", "20", "10.005", "0.1")
TRADE_PAGES = [
    {"page_id": 1, "sync_id": 1, "fetched_at": datetime(2023, 2, 1), "cursor": None, "next_cursor": "x",
     "data": [FIRST_TRADE, trade("bad", "2023-02-01", "buy", "BTC", "many", "1", "1", "1")]},
    {"page_id": 2, "sync_id": 1, "fetched_at": datetime(2023, 2, 2), "cursor": "x", "next_cursor": None,
     "data": [FIRST_TRADE, trade("t2", "2023-02-01T00:00:00Z", "sell", "", "2", None, None, None)]},
]


def wallet(key, balance, eur, coin="BTC", name="My wallet"):
    return {"id": key, "attributes": {"name": name, "type": "wallet", "cryptocoin_symbol": coin, "fiat_symbol": "EUR", "balance": balance,
                                      "balance_eur": eur, "is_default": None}}


WALLET_PAGES = [
    {"page_id": 1, "sync_id": 1, "page_no": 0, "fetched_at": datetime(2023, 2, 1), "next_cursor": None, "data": [wallet("w1", "1", "10"), wallet("w2", None, "?", None)]},
    {"page_id": 2, "sync_id": 2, "page_no": 0, "fetched_at": datetime(2023, 2, 2), "next_cursor": None, "data": [wallet("w1", "3", "40", name="New name")]},
]
SNAPSHOTS = [
    (1, 1, datetime(2023, 2, 1), date(2023, 1, 31), "BTC", "coin", Decimal(1), Decimal(10)), (1, 2, datetime(2023, 2, 1), date(2023, 1, 31), "X2", "security", Decimal(1), Decimal(5)),
    (2, 1, datetime(2023, 3, 1), date(2023, 1, 31), "BTC", "coin", Decimal(1), Decimal(99)), (2, 2, datetime(2023, 3, 1), date(2023, 2, 28), "BTC", "coin", Decimal(1), None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    landed = F.when(F.col("source_file") == "a.csv", F.lit(datetime(2023, 6, 1))).otherwise(F.lit(datetime(2024, 6, 1))).cast("timestamp_ntz")
    tables = {
        "source_registry": registry(spark, SOURCES), "category_rules": rules(spark),
        "bank_export_rows": bank_rows(spark, BANK).withColumn("landed_at", landed),
        "broker_export_rows": broker_rows(spark, BROKER).withColumn("landed_at", landed),
        "feed_statements": spark.createDataFrame(FEED, FEED_STATEMENT),
        "crypto_trade_pages": spark.createDataFrame(TRADE_PAGES, TRADE_PAGE), "crypto_wallet_pages": spark.createDataFrame(WALLET_PAGES, WALLET_PAGE),
        "snapshot_rows": spark.createDataFrame(SNAPSHOTS, "batch_id long, row_no int, supplied_at timestamp_ntz, snapshot_date date, asset_symbol string, "
                                                          "asset_type string, quantity decimal(18,8), value_eur decimal(12,2)"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def plain(value):
    if isinstance(value, Decimal):
        return float(value)
    return value.isoformat() if isinstance(value, date) else value


def found(df, columns):
    return sorted((tuple(map(plain, row)) for row in df.select(*columns.split()).collect()), key=str)


BANK_NAME = "C24 Bank"
JOBS = [
    (jobs.union_bank_sources, "origin source_id locator amount", [
        ("csv", "c24", "a.csv:2", -20), ("csv", "c24", "a.csv:3", -20), ("csv", "c24", "a.csv:4", 100.5), ("csv", "c24", "b.csv:6", -20),
        ("csv", "c24", "b.csv:7", -30), ("feed", "c24_feed", "1:0", -30), ("feed", "c24_feed", "1:1", 5)]),
    (jobs.anti_join_new_rows, "source_file line_no amount", [("b.csv", 7, -30)]),
    (jobs.monthly_spending_by_category, "month category total expense_count", [("2023-01-01", "Groceries", -20, 1), ("2023-02-01", "Other", -60, 2)]),
    (jobs.monthly_cashflow_by_bank, "bank_name month expenses income", [(BANK_NAME, "2023-01-01", -20, 0), (BANK_NAME, "2023-02-01", -60, 105.5)]),
    (jobs.recent_transactions, "booking_date counterpart amount", [
        ("2023-01-03", "REWE", -20), ("2023-02-10", "Job", 100.5), ("2023-02-15", " SHOP", -30), ("2023-02-15", "Shop", -30), ("2023-02-20", "Unknown", 5)]),
    (lambda spark, folder: jobs.top_expenses_this_month(spark, folder, "2023-02-11"), "booking_date amount", [("2023-02-15", -30), ("2023-02-15", -30)]),
    (jobs.running_bank_balance, "booking_date day_total running_balance", [
        ("2023-01-03", -20, -20), ("2023-02-10", 100.5, 80.5), ("2023-02-15", -60, 20.5), ("2023-02-20", 5, 25.5)]),
    (jobs.approx_distinct_counterparts_by_month, "month distinct_estimate", [("2023-01-01", 1), ("2023-02-01", 4)]),
    (jobs.approx_expense_quantiles_by_bank, "bank_name p50 p90 p99", [(BANK_NAME, 30, 30, 30)]),
    (jobs.approx_top_counterparts, "year counterpart count_estimate", [(2023, " SHOP", 1), (2023, "REWE", 1), (2023, "Shop", 1)]),
    (jobs.cross_source_duplicate_payments, "bank_name booking_date amount", [(BANK_NAME, "2023-02-15", -30)]),
    (jobs.id_collision_report, "line_count file_count description_variants first_file first_line", [(3, 2, 1, "a.csv", 2)]),
    (jobs.quarantine_summary, "source_id reason rejected files share", [("c24", "bad_date", 1, 1, 1 / 6), ("finanzen_zero", "missing_isin", 1, 1, 1 / 5)]),
    (jobs.account_balances, "bank_name iban balance fetched_at", [(BANK_NAME, "DE1", 70.5, "2023-03-01T10:00:00")]),
    (jobs.account_balance_reconciliation, "iban reported_balance booked_sum booking_count difference", [("DE1", 70.5, -16, 3, 86.5)]),
    (jobs.union_broker_sources, "source_file isin direction status", [
        ("a.csv", "X1", "Kauf", "Offen"), ("a.csv", "X2", "Kauf", "Ausgeführt"), ("a.csv", "X2", "Verkauf", "Ausgeführt"), ("b.csv", "X1", "Kauf", "Ausgeführt")]),
    (jobs.stale_open_orders, "isin stored_status latest_status latest_file", [("X1", "Offen", "Ausgeführt", "b.csv")]),
    (jobs.securities_position_history, "isin execution_date day_quantity position", [("X2", "2023-01-02", 3, 3), ("X2", "2023-02-04", -1, 2)]),
    (jobs.scan_crypto_trades, "page_id pos id amount_cryptocoin", [(1, 0, "t1", "0.5"), (1, 1, "bad", "many"), (2, 0, "t1", "0.5"), (2, 1, "t2", "2")]),
    (jobs.flatten_crypto_trades, "page_id pos trade_date asset_symbol shares price_eur total_eur fee_eur", [
        (1, 0, "2023-01-31", "BTC", 0.5, 20, 10.01, 0.1), (2, 0, "2023-01-31", "BTC", 0.5, 20, 10.01, 0.1), (2, 1, "2023-02-01", "ETH", 2, 0, 0, 0)]),
    (jobs.crypto_trade_volume_by_month, "month asset_symbol type trade_count total_eur fee_eur", [
        ("2023-01-01", "BTC", "buy", 1, 10.01, 0.1), ("2023-02-01", "ETH", "sell", 1, 0, 0)]),
    (jobs.scan_crypto_wallets, "page_id pos id balance", [(1, 0, "w1", "1"), (1, 1, "w2", None), (2, 0, "w1", "3")]),
    (jobs.flatten_crypto_wallets, "page_id pos asset_symbol balance balance_eur is_default", [
        (1, 0, "BTC", 1, 10, False), (1, 1, "EUR", 0, 0, False), (2, 0, "BTC", 3, 40, False)]),
    (jobs.wallet_balance_changes, "id sync_id balance change", [("w1", 1, 1, None), ("w1", 2, 3, 2), ("w2", 1, 0, None)]),
    (jobs.crypto_holdings, "id asset_symbol balance balance_eur", [("w1", "BTC", 3, 40)]),
    (jobs.crypto_wallet_listing, "id wallet_name balance_eur", [("w1", "My wallet", 40), ("w2", "My wallet", 0)]),
    (jobs.crypto_counts, "wallet_count trade_count", [(2, 2)]),
    (load_jobs.adhoc_sql, "bank_name n total", [(BANK_NAME, 1, -20), (BANK_NAME, 2, -60)]),
    (jobs.net_worth, "snapshot_date total_value_eur", [("2023-01-31", 15), ("2023-02-28", None)]),
]


@pytest.mark.parametrize("job, columns, expected", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job(spark, folder, job, columns, expected):
    assert Counter(found(job(spark, folder), columns)) == Counter(expected)


def land(path, documents, key):
    path.mkdir(parents=True, exist_ok=True)
    for document in documents:
        (path / f"{document[key]}.json").write_text(json.dumps(document, default=lambda x: x.isoformat()), encoding="utf-8")
