"""Keyed loads: idempotence, first-wins, stored rows never change, partial upserts."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import merge
from ledgerspark.plans import ledger as L
from ledgerspark.plans import loads
from ledgerspark.plans.warehouse import Warehouse, list_dirs, scratch_root
from ledgerspark.plans.workspace import shared_folder, stored
from tests.helpers import BANK_SAMPLE, bank_rows, broker_rows, registry


def _wh(spark, name):
    return Warehouse(spark, scratch_root(spark, name))


def test_second_load_inserts_nothing(spark):
    wh = _wh(spark, "t-bank")
    lines = L.bank_lines_from_rows(bank_rows(spark, BANK_SAMPLE), registry(spark))
    first, _ = loads.load_bank_lines(wh, lines, "2024-02-01 00:00:00")
    assert (first.read, first.inserted, first.skipped, first.rejected) == (5, 5, 0, 0)
    before = sorted(tuple(r) for r in wh.read("bank_transactions").collect())
    second, _ = loads.load_bank_lines(wh, lines, "2024-03-01 00:00:00")
    assert (second.inserted, second.skipped) == (0, 5)
    assert sorted(tuple(r) for r in wh.read("bank_transactions").collect()) == before


def test_first_line_of_an_id_wins_and_counts_reconcile(spark):
    long = "x" * 50
    rows = [
        {"booking_date": "01.01.2024", "amount": "-1,00", "counterpart": "A", "purpose": long + "first"},
        {"booking_date": "01.01.2024", "amount": "-1,00", "counterpart": "A", "purpose": long + "second"},
        {"booking_date": "", "amount": "-1,00"},
    ]
    wh = _wh(spark, "t-first")
    lines = L.bank_lines_from_rows(bank_rows(spark, rows), registry(spark))
    result, classified = loads.load_bank_lines(wh, lines, "2024-02-01 00:00:00")
    [row] = wh.read("bank_transactions").collect()
    assert row["description"].endswith("first")
    assert result.read == result.inserted + result.skipped + result.rejected == 3
    assert classified.where("collision").count() == 1


def test_equal_lines_of_one_batch_are_stored_once(spark):
    wh = _wh(spark, "t-copies")
    lines = L.bank_lines_from_rows(bank_rows(spark, BANK_SAMPLE), registry(spark))
    result, classified = loads.load_bank_lines(wh, lines.union(lines).union(lines), "2024-02-01 00:00:00")
    assert (result.read, result.inserted, result.skipped) == (15, 5, 10)
    assert wh.read("bank_transactions").count() == 5 and classified.where("collision").count() == 0


def test_open_order_stays_open(spark):
    opened = {"name": "A", "isin": "X", "quantity": "1", "direction": "Kauf", "created_date": "01.01.2024",
              "status": "Offen"}
    executed = dict(opened, status="Ausgeführt", execution_date="02.01.2024", quantity_executed="1", line_no=3)
    wh = _wh(spark, "t-orders")
    reg = registry(spark)
    loads.load_order_lines(wh, L.broker_lines_from_rows(broker_rows(spark, [opened]), reg), "2024-01-01 00:00:00")
    later = broker_rows(spark, [executed], source_file="broker/zero/b.csv")
    result, _ = loads.load_order_lines(wh, L.broker_lines_from_rows(later, reg), "2024-02-01 00:00:00")
    assert result.skipped == 1
    assert [r["status"] for r in wh.read("securities_orders").collect()] == ["Offen"]


def _wallet_elements(spark, rows):
    df = spark.createDataFrame(
        rows,
        "sync_id long, page_no int, pos int, id string, wallet_name string, asset_symbol string, asset_type string, "
        "balance decimal(18,8), balance_eur decimal(12,2), is_default boolean, started string",
    )
    return df.withColumn("sync_started_at", F.col("started").cast("timestamp_ntz")).withColumn(
        "sync_order_at", F.col("sync_started_at")).drop("started")


def test_wallet_upsert_changes_balances_only(spark):
    wh = _wh(spark, "t-wallets")
    first = _wallet_elements(spark, [(1, 0, 0, "w1", "Old name", "BTC", "wallet", Decimal("1"), Decimal("10"), False,
                                      "2024-01-01 00:00:00")])
    loads.upsert_wallets(wh, first)
    v1 = wh.current_version("crypto_wallets")
    second = _wallet_elements(spark, [
        (2, 0, 0, "w1", "New name", "ETH", "wallet", Decimal("2"), Decimal("20"), True, "2024-02-01 00:00:00"),
        (2, 0, 1, "w2", "Other", "ETH", "wallet", Decimal("3"), Decimal("30"), False, "2024-02-01 00:00:00"),
        (2, 1, 0, "w2", "Other renamed", "ETH", "wallet", Decimal("4"), Decimal("40"), False, "2024-02-01 00:00:00"),
    ])
    result = loads.upsert_wallets(wh, second)
    assert wh.current_version("crypto_wallets") == v1 + 1
    got = {r["id"]: r for r in wh.read("crypto_wallets").collect()}
    assert (got["w1"]["wallet_name"], got["w1"]["asset_symbol"], got["w1"]["is_default"]) == ("Old name", "BTC", False)
    assert (got["w1"]["balance"], str(got["w1"]["synced_at"])) == (Decimal("2.00000000"), "2024-02-01 00:00:00")
    assert (got["w2"]["wallet_name"], got["w2"]["balance"]) == ("Other", Decimal("4.00000000"))
    assert (result.inserted, result.updated) == (1, 1)


def test_applying_syncs_in_one_pass_equals_one_by_one(spark):
    rows = [
        (1, 0, 0, "a", "A1", "S", "t", Decimal("1"), Decimal("1"), None, "2024-01-01 00:00:00"),
        (2, 0, 0, "a", "A2", "S", "t", Decimal("2"), Decimal("2"), None, "2024-02-01 00:00:00"),
        (2, 0, 1, "b", "B2", "S", "t", Decimal("5"), Decimal("5"), None, "2024-02-01 00:00:00"),
        (3, 0, 0, "b", "B3", "S", "t", Decimal("6"), Decimal("6"), None, "2024-03-01 00:00:00"),
    ]
    step = _wh(spark, "t-steps")
    for s in (1, 2, 3):
        loads.upsert_wallets(step, _wallet_elements(spark, [r for r in rows if r[0] == s]))
    once = L.wallets_after_syncs(_wallet_elements(spark, rows))
    assert sorted(tuple(r) for r in step.read("crypto_wallets").collect()) == sorted(tuple(r) for r in once.collect())


def test_snapshot_first_row_per_key_and_null_keys_rejected(spark):
    rows = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00", 1, "2024-01-01", "BTC", "crypto", Decimal("1"), Decimal("10")),
         (2, "2024-02-01 00:00:00", 1, "2024-01-01", "BTC", "crypto", Decimal("1"), Decimal("99")),
         (1, "2024-01-01 00:00:00", 2, "2024-01-01", None, "crypto", Decimal("1"), Decimal("5")),
         (1, "2024-01-01 00:00:00", 1, "2024-01-01", "BTC", "crypto", Decimal("1"), Decimal("10"))],
        "batch_id long, supplied_at string, row_no int, snapshot_date string, asset_symbol string, asset_type string, "
        "quantity decimal(18,8), value_eur decimal(12,2)",
    ).withColumn("supplied_at", F.col("supplied_at").cast("timestamp_ntz")).withColumn(
        "snapshot_date", F.col("snapshot_date").cast("date"))
    wh = _wh(spark, "t-snap")
    first, _ = loads.load_snapshot_rows(wh, rows)
    again, _ = loads.load_snapshot_rows(wh, rows)
    [row] = wh.read("portfolio_snapshots").collect()
    assert row["value_eur"] == Decimal("10.00") and first.rejected == 1 and again.inserted == 0


def test_match_existing(spark):
    stored = spark.createDataFrame([("a",), ("b",)], "id string")
    batch = spark.createDataFrame([("b",), ("c",), (None,)], "id string")
    got = {r["id"]: r["action"] for r in merge.match_existing(stored, batch).collect()}
    assert got == {"a": "keep", "b": "update", "c": "insert"}


def test_a_load_stores_its_batch_once(spark):
    # What the load writes grows with the batch, so it keeps one copy, with only the columns that it uses.
    wh = Warehouse(spark, scratch_root(spark, "t-one-copy"))
    lines = L.bank_lines_from_rows(bank_rows(spark, BANK_SAMPLE), registry(spark))
    before = set(list_dirs(spark, shared_folder(spark)))
    result, classified = loads.load_bank_lines(wh, lines, "2024-02-01 00:00:00")
    new = [name for name in set(list_dirs(spark, shared_folder(spark))) - before if not name.startswith("ledgerspark-t-one-copy")]
    assert len(new) == 1 and "transaction_type" not in result.batch.columns
    # The classification holds for the time of the load, although the table has its rows by now.
    assert classified.where("load_status = 'inserted'").count() == result.inserted > 0


def test_stored_pages_have_a_folder_for_each_sync(spark):
    pages = spark.createDataFrame([(i % 3, i) for i in range(30)], "sync_id long, page_id long")
    kept = stored(pages, "t-by-sync", "sync_id")
    assert sorted(file.split("/")[-2] for file in kept.inputFiles()) == ["sync_id=0", "sync_id=1", "sync_id=2"]
    assert sorted(kept.select("sync_id", "page_id").collect()) == sorted(pages.collect())
