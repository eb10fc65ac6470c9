"""Line validation: reject reasons, short and long lines, card notes, defaults."""

from pyspark.sql import functions as F

from ledgerspark.operators import normalize as N
from ledgerspark.plans import ledger as L
from tests.helpers import bank_rows, broker_rows, registry


def _reasons(df):
    return {r["line_no"]: r["reject_reason"] for r in df.collect()}


def test_bank_reject_reasons(spark):
    base = {"booking_date": "01.01.2024", "amount": "-1,00", "counterpart": "A", "purpose": "p"}
    rows = [
        dict(base),
        dict(base, booking_date=""),
        dict(base, amount="  "),
        dict(base, booking_date="31.02.2024"),
        dict(base, amount="nan"),
        dict(base, cell_count=7),
        dict(base, cell_count=8),
        dict(base, cell_count=15),
        dict(base, booking_date="01.02.68"),
    ]
    got = _reasons(L.bank_lines_from_rows(bank_rows(spark, rows), registry(spark)))
    assert got == {2: None, 3: "missing_field", 4: "missing_field", 5: "bad_date", 6: "bad_amount",
                   7: "short_row", 8: None, 9: None, 10: "bad_date"}


def test_empty_counterpart_is_stored_as_unknown_but_hashed_empty(spark):
    import hashlib

    rows = [{"booking_date": "01.01.2024", "amount": "-1,00", "counterpart": "", "purpose": "p"}]
    [r] = N.normalize_bank_transactions(L.bank_lines_from_rows(bank_rows(spark, rows), registry(spark))).collect()
    assert r["counterpart"] == "Unbekannt"
    assert r["id"] == hashlib.md5("c24_2024-01-01_-1.0__p".encode()).hexdigest()


def test_broker_reasons_and_lenient_numbers(spark):
    rows = [
        {"name": "A", "isin": " de000a ", "quantity": "abc", "direction": "Kauf", "cell_count": 17},
        {"name": " ", "isin": "X"},
        {"name": "A", "isin": None},
        {"name": "A", "isin": "X", "cell_count": 16},
    ]
    lines = L.broker_lines_from_rows(broker_rows(spark, rows), registry(spark))
    assert _reasons(lines) == {2: None, 3: "missing_name", 4: "missing_isin", 5: "short_row"}
    [kept] = N.normalize_broker_orders(lines).collect()
    assert kept["isin"] == "de000a" and str(kept["quantity"]) == "0E-8" and kept["execution_price"] == 0
    assert kept["created_date"] is None and kept["execution_date"] is None


def test_generic_profile_has_no_card_note(spark):
    reg = registry(spark, [("g", "Generic Bank", "bank_csv", "generic", True, 1, "g/")])
    rows = [{"source_id": "g", "booking_date": "2024-01-01", "amount": "5", "counterpart": "X", "purpose": "p",
             "card_usage": "ignored", "cell_count": 4}]
    [r] = N.normalize_bank_transactions(L.bank_lines_from_rows(bank_rows(spark, rows), reg)).collect()
    assert r["description"] == "p"


def test_disabled_and_unconfigured_sources_give_nothing(spark):
    reg = registry(spark, [("a", "A", "bank_csv", None, None, 1, "a/"), ("b", "B", "bank_csv", None, False, 2, "b/")])
    rows = [{"source_id": s, "booking_date": "01.01.2024", "amount": "1"} for s in ["a", "b", "c"]]
    assert L.bank_lines_from_rows(bank_rows(spark, rows), reg).count() == 0


def test_feed_normalisation_and_window(spark):
    statements = spark.createDataFrame(
        [(1, "Bank", "DE1", "giro", "2024-03-31 08:00:00", "10.00",
          [("2024-03-01", "2024-03-02", ("-5.00", "EUR"), None, None),
           (None, "2023-12-01", ("1.00", "EUR"), "A", "p"),
           ("", "2024-03-31", ("x", "EUR"), "A", "p")])],
        "statement_id long, bank_name string, iban string, account_type string, fetched_at string, balance string, "
        "transactions array<struct<date:string, booking_date:string, amount:struct<amount:string, currency:string>, "
        "applicant_name:string, purpose:string>>",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    rows = N.normalize_bank_feed(N.explode_feed(statements))
    got = {r["pos"]: r for r in rows.collect()}
    assert got[0]["counterpart"] == "Unknown" and got[0]["description"] == ""
    import hashlib

    assert got[0]["id"] == hashlib.md5(b"DE1_2024-03-01_-5.00_").hexdigest()
    assert str(got[1]["booking_date"]) == "2023-12-01" and got[2]["amount"] is None
    in_window = rows.where(N.in_fetch_window(rows)).collect()
    assert [(r["pos"], r["amount"] is None) for r in in_window] == [(0, False), (2, True)]
    assert [r["id"] for r in L.feed_ledger(rows).collect()] == [got[0]["id"]]
