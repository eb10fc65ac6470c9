"""Golden results for the five-booking bank sample and the five-order broker sample."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import normalize as N
from ledgerspark.operators import reports as R
from ledgerspark.plans import ledger as L
from tests.helpers import BANK_SAMPLE, BANK_SAMPLE_IDS, BROKER_SAMPLE, BROKER_SAMPLE_IDS, bank_rows, broker_rows, registry, rules


def _bank_ledger(spark):
    return L.bank_export_ledger(L.bank_lines_from_rows(bank_rows(spark, BANK_SAMPLE), registry(spark)))


def _orders(spark):
    return L.orders_ledger(L.broker_lines_from_rows(broker_rows(spark, BROKER_SAMPLE), registry(spark)))


def test_bank_sample_ids(spark):
    lines = L.bank_lines_from_rows(bank_rows(spark, BANK_SAMPLE), registry(spark))
    got = [r["id"] for r in N.normalize_bank_transactions(lines).orderBy("line_no").collect()]
    assert got == BANK_SAMPLE_IDS


def test_bank_sample_reports(spark):
    ledger = _bank_ledger(spark)
    [m] = R.monthly_cashflow(ledger).collect()
    assert (str(m["month"]), m["expenses"], m["income"], m["net"]) == (
        "2023-02-01", Decimal("-336.65"), Decimal("1830.50"), Decimal("1493.85"))
    [s] = R.bank_summary(ledger).collect()
    assert (s["transaction_count"], str(s["earliest"]), str(s["latest"]), s["balance"]) == (
        5, "2023-02-03", "2023-02-14", Decimal("1493.85"))
    cats = [(r["category"], r["total"]) for r in R.spending_by_category(ledger, rules(spark)).collect()]
    # 'Amazon Muster' does not contain the upper-case 'AMAZON', so it stays Other.
    assert cats == [("Other", Decimal("-318.45")), ("Groceries", Decimal("-18.20"))]
    assert [r["amount"] for r in R.top_expenses(ledger).collect()] == [
        Decimal("-250.00"), Decimal("-61.05"), Decimal("-18.20"), Decimal("-7.40")]
    assert [r["amount"] for r in R.top_income(ledger).collect()] == [Decimal("1830.50")]


def test_broker_sample(spark):
    orders = _orders(spark)
    assert sorted(r["id"] for r in orders.collect()) == sorted(BROKER_SAMPLE_IDS)
    [b] = R.broker_summary(orders).collect()
    assert (b["order_count"], str(b["earliest"]), str(b["latest"])) == (5, "2023-03-06", "2023-03-21")
    portfolio = R.securities_portfolio(orders)
    values = [(r["isin"], round(r["position_value"], 2)) for r in R.portfolio_valuation(portfolio).collect()]
    assert values == [("DE000OPT0051", 287.0), ("DE000KRN0028", 219.0), ("DE000HLZ0017", 210.0),
                      ("LU000MHL0040", 190.0)]
    wallets = spark.createDataFrame([], "id string, balance_eur decimal(12,2)")
    [w] = R.wealth_overview(_bank_ledger(spark), portfolio, wallets).collect()
    assert (w["bank_total"], w["depot_total"], w["crypto_total"], w["total_wealth"]) == (
        Decimal("1493.85"), Decimal("906.00"), Decimal("0.00"), Decimal("2399.85"))


def test_empty_tables_give_zero_wealth(spark):
    ledger = spark.createDataFrame([], "id string, amount decimal(12,2)")
    portfolio = spark.createDataFrame([], "total_quantity decimal(28,8), avg_price double")
    wallets = spark.createDataFrame([], "balance_eur decimal(12,2)")
    [w] = R.wealth_overview(ledger, portfolio, wallets).collect()
    assert list(w) == [Decimal("0.00")] * 4


def test_portfolio_maths(spark):
    def o(q, price, d="Kauf", status="Ausgeführt"):
        return {"name": "N", "isin": "X1", "quantity": q, "quantity_executed": q, "direction": d, "status": status,
                "execution_price": price, "created_date": f"0{len(q)}.01.2024", "execution_date": "01.01.2024"}

    rows = [o("1", "10"), o("9", "20"), o("2", "60", "Verkauf"), o("5", "1", status="ausgeführt"),
            o("7", "1", status="Offen")]
    rows[3]["created_date"] = "09.01.2024"
    rows[4]["created_date"] = "10.01.2024"
    orders = L.orders_ledger(L.broker_lines_from_rows(broker_rows(spark, rows), registry(spark)))
    [p] = R.securities_portfolio(orders).collect()
    assert p["total_quantity"] == Decimal("13")
    assert abs(p["avg_price"] - 91 / 4) < 1e-9
    assert [r["quantity_executed"] for r in R.recent_executed_orders(orders).collect()].count(Decimal("5")) == 0


def test_eleven_equal_expenses_keep_smallest_ids(spark):
    rows = [(f"id{i:02d}", "2024-01-01", "-5.00", "b") for i in range(11)]
    ledger = spark.createDataFrame(rows, "id string, d string, a string, bank_name string").select(
        "id", F.col("d").cast("date").alias("booking_date"), F.col("a").cast("decimal(12,2)").alias("amount"),
        F.lit("x").alias("counterpart"), F.lit("").alias("description"), "bank_name")
    assert [r["id"] for r in R.top_expenses(ledger).collect()] == [f"id{i:02d}" for i in range(10)]
