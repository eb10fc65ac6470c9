"""Spending forecasts: what they may depend on, and how they compare with repeating last month."""

from datetime import date
from decimal import Decimal

from ledgerspark.operators.forecast import spending_forecast

SPENDING = "month date, category string, total decimal(22,2)"


def forecasts(spark, rows):
    found = spending_forecast(spark.createDataFrame([(m, c, Decimal(-x)) for m, c, x in rows], SPENDING)).collect()
    return {(r["category"], r["month"]): (r["forecast"], r["actual"]) for r in found}


def months(n, year=2022):
    return [date(year + i // 12, i % 12 + 1, 1) for i in range(n)]


def test_thirteen_months_for_each_category(spark):
    found = forecasts(spark, [(m, "Rent", 900) for m in months(20)] + [(date(2023, 8, 1), "New", 50)])
    shown = months(21)[8:]
    assert found.keys() == {(c, m) for c in ("Rent", "New") for m in shown}
    assert {found["Rent", m] for m in shown[:-1]} == {(900.0, 900)}
    assert found["Rent", shown[-1]] == (900.0, None)
    assert [found["New", m] for m in shown[-3:]] == [(0.0, 0), (0.0, 50), (50.0, None)]


def test_later_spending_does_not_change_a_forecast(spark):
    rows = [(m, "Food", 100 + 37 * i % 50) for i, m in enumerate(months(24))]
    changed = [(m, c, x if m < date(2023, 6, 1) else 5 * x) for m, c, x in rows]
    before, after = forecasts(spark, rows), forecasts(spark, changed)
    for key in before:
        if key[1] <= date(2023, 6, 1):
            assert before[key][0] == after[key][0]
    assert before["Food", date(2023, 9, 1)][0] != after["Food", date(2023, 9, 1)][0]


def test_each_category_is_forecast_in_the_way_that_suits_it(spark):
    swings = [(m, "Swings", 10 if i % 2 else 90) for i, m in enumerate(months(24))]
    grows = [(m, "Grows", 100 * i) for i, m in enumerate(months(24))]
    found = forecasts(spark, swings + grows)
    assert found["Swings", date(2024, 1, 1)][0] == 50
    assert found["Grows", date(2024, 1, 1)][0] == 2300


def test_no_spending_gives_no_forecast(spark):
    assert forecasts(spark, []) == {}
