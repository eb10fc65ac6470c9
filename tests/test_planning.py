"""Budgets, fixed costs, gains and holdings over time, against plain versions and hand-made cases."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerspark.operators import planning
from ledgerspark.plans import loads
from ledgerspark.plans.warehouse import Warehouse

ORDERS = ("id string, isin string, security_name string, direction string, status string, quantity_executed decimal(18,8), "
          "execution_price decimal(12,4), value decimal(12,2), execution_date date, currency string")
ELEMENTS = ("id string, sync_id long, page_id long, page_no int, pos int, sync_order_at timestamp_ntz, sync_started_at timestamp_ntz, "
            "asset_symbol string, asset_type string, balance decimal(18,8), balance_eur decimal(12,2)")


def order(i, isin, day, side, quantity, price, status="Ausgeführt", name="A"):
    return (f"{i:04d}", isin, name, side, status, Decimal(quantity), Decimal(price), Decimal(1), day, "EUR")


def element(wallet, sync, at, eur, symbol="BTC", kind="coin", balance=1, pos=0):
    return (wallet, sync, sync, 0, pos, at, at, symbol, kind, Decimal(balance), Decimal(eur))


def random_orders(n, seed):
    draw = random.Random(seed)
    return [
        order(i, draw.choice("XYZ"), date(2023, 1, 28) + timedelta(draw.randrange(70)), draw.choice(["Kauf", "Verkauf"]), draw.randint(0, 9),
              draw.randint(0, 50), draw.choice(["Ausgeführt", "ausgeführt", "Offen"]), draw.choice("AB"))
        for i in range(n)
    ]


def plain_gains(orders):
    out = {}
    held = defaultdict(lambda: [0.0, 0.0])
    for key, isin, _, side, status, quantity, price, _, day, _ in sorted(orders, key=lambda x: (x[8], x[3] != "Kauf", x[0])):
        if status == "Offen" or not quantity:
            continue
        own, quantity, price = held[isin], float(quantity), float(price)
        if side == "Kauf":
            own[0] += quantity
            own[1] += quantity * price
            continue
        taken = min(own[0], quantity)
        cost = own[1] * taken / own[0] if own[0] else 0.0
        own[0] -= taken
        own[1] -= cost
        sums = out.setdefault(isin, [0.0] * 4)
        for i, x in enumerate((taken, quantity - taken, taken * price, cost)):
            sums[i] += x
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gains_equal_a_trade_by_trade_account(spark, seed):
    orders = random_orders(150, seed)
    got = {r["isin"]: [float(x) for x in r[1:5]] for r in planning.security_realised_gains(spark.createDataFrame(orders, ORDERS)).collect()}
    expected = plain_gains(orders)
    assert got.keys() == expected.keys()
    for isin, sums in expected.items():
        assert got[isin] == pytest.approx(sums, abs=1e-6)


def test_month_ends_equal_the_portfolio_of_each_date(spark):
    orders = random_orders(60, 4)
    elements = [
        element("w", 1, datetime(2023, 1, 5), 10), element("w", 2, datetime(2023, 3, 5), 30, symbol="NEW"),
        element("v", 2, datetime(2023, 3, 5), 7), element("none", 2, datetime(2023, 3, 5), 7, symbol=None),
        element("empty", 2, datetime(2023, 3, 5), 7, balance=0),
    ]
    found = planning.month_end_holdings(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(elements, ELEMENTS)).collect()
    got = {(r["snapshot_date"], r["asset_symbol"]): (float(r["quantity"]), r["value_eur"]) for r in found}
    last = max(x[8] for x in orders if x[4] != "Offen").month
    expected = {(date(2023, m, d), "BTC"): (1.0, 10.0) for m, d in ((1, 31), (2, 28))}
    expected |= {(date(2023, m, d), "BTC"): (2.0, 37.0) for m, d in ((3, 31), (4, 30)) if m <= last}
    for day in (date(2023, 1, 31), date(2023, 2, 28), date(2023, 3, 31), date(2023, 4, 30)):
        groups = defaultdict(list)
        for x in orders:
            if x[4] != "Offen" and x[8] <= day and day.month <= last:
                groups[x[1], x[2]].append((float(x[5]) * (1 if x[3] == "Kauf" else -1), float(x[6])))
        for (isin, _), rows in groups.items():
            quantity, price = sum(q for q, _ in rows), sum(p for _, p in rows) / len(rows)
            if quantity > 0:
                before = expected.get((day, isin), (0.0, 0.0))
                expected[day, isin] = (before[0] + quantity, before[1] + quantity * price)
    assert got.keys() == expected.keys()
    for key, pair in expected.items():
        assert got[key] == pytest.approx(pair)


def test_month_ends_are_stored_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [(date(2023, 1, 31), "BTC", kind, Decimal(1), 1.239) for kind in ("coin", None)]
    holdings = spark.createDataFrame(rows, "snapshot_date date, asset_symbol string, asset_type string, quantity decimal(28,8), value_eur double")
    for _ in range(2):
        loads.store_month_ends(wh, holdings)
        assert [r["value_eur"] for r in wh.read("portfolio_snapshots").collect()] == [Decimal("1.24")] * 2


def test_wallet_value_stands_until_the_next_listing(spark):
    elements = [
        element("w", 1, datetime(2023, 1, 1, 8), 10), element("w", 2, datetime(2023, 1, 1, 9), 11), element("w", 2, datetime(2023, 1, 1, 9), 12, pos=1),
        element("w", 3, datetime(2023, 1, 3), 20), element("v", 4, datetime(2023, 1, 4), 5),
    ]
    got = sorted((r["id"], r["day"].day, int(r["value_eur"])) for r in planning.wallet_value_history(spark.createDataFrame(elements, ELEMENTS)).collect())
    assert got == [("v", 4, 5), ("w", 1, 12), ("w", 2, 12), ("w", 3, 20), ("w", 4, 20)]


def test_recurring_payments_end_at_a_gap(spark):
    days = [date(2022, 11, 3), date(2022, 12, 3), date(2022, 12, 9), date(2023, 1, 3), date(2023, 3, 3), date(2023, 4, 3)]
    rows = [("Gym", Decimal(-20), d) for d in days] + [("Gym", Decimal(20), d) for d in days] + [("gym", Decimal(-20), date(2023, 2, 3))]
    ledger = spark.createDataFrame(rows, "counterpart string, amount decimal(12,2), booking_date date")
    got = [tuple(r) for r in planning.recurring_payments(ledger).collect()]
    assert got == [("Gym", Decimal(-20), date(2022, 11, 1), date(2023, 1, 1), 3, 4)]
    assert planning.recurring_payments(ledger, 2).count() == 2


def test_overrun_needs_a_limit_that_is_exceeded(spark):
    month = date(2023, 1, 1)
    spending = spark.createDataFrame([(month, c, Decimal(-100)) for c in ("Over", "Equal", "Null", "over")], "month date, category string, total decimal(22,2)")
    budgets = spark.createDataFrame([("Over", Decimal(60)), ("Equal", Decimal(100)), ("Null", None)], "category string, monthly_limit decimal(12,2)")
    assert [tuple(r) for r in planning.monthly_budget_overrun(spending, budgets).collect()] == [(month, "Over", 100, 60, 40)]


def test_tracker_list_joins_three_origins(spark):
    day = date(2023, 1, 2)
    orders = spark.createDataFrame([order(1, "X", day, "Kauf", 2, 5), order(2, "X", day, "kauf", 2, 5), order(3, "X", None, "Kauf", 2, 5)], ORDERS)
    trades = spark.createDataFrame([("t", day, "buy", "BTC", Decimal(1), Decimal(2), Decimal(3))],
                                   "id string, trade_date date, type string, asset_symbol string, shares decimal(18,8), price_eur decimal(12,4), total_eur decimal(12,2)")
    manual = spark.createDataFrame([("f.csv", 2, day, "dividend", "Y", "Why", None, None, Decimal(4), "USD"), ("f.csv", 3, None, "buy", "Y", "Why", None, None, None, None)],
                                   "source_file string, line_no int, date date, type string, isin string, name string, shares decimal(18,8), price decimal(12,4), total decimal(12,2), currency string")
    got = sorted((r["origin"], r["ref"], r["type"], r["name"], r["currency"]) for r in planning.tracker_trades(orders, trades, manual).collect())
    assert got == [("broker", "0001", "BUY", "A", "EUR"), ("broker", "0002", "SELL", "A", "EUR"), ("exchange", "t", "BUY", "BTC", "EUR"),
                   ("manual", "f.csv:2", "DIVIDEND", "Why", "USD")]
