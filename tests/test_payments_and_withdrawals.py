"""Equal payments that all count, and bank files whose import is undone."""

from collections import Counter

import pytest

from ledgerspark.plans import ledger as L
from ledgerspark.plans import loads, payments
from ledgerspark.plans.warehouse import Warehouse
from tests.helpers import bank_rows, registry

LONG = "x" * 60


def cells(name, purpose="p", **more):
    return {"booking_date": "03.02.2023", "amount": "-2,50", "counterpart": name, "purpose": purpose} | more


def lines_of(spark, files):
    """Validated lines of files given as lists of cells."""
    rows = [c | {"source_file": f"bank/c24/{f}.csv", "line_no": i + 2} for f, content in files.items() for i, c in enumerate(content)]
    return L.bank_lines_from_rows(bank_rows(spark, rows), registry(spark))


FILES = {
    "a": [cells("Coffee"), cells("Coffee"), cells("Long", LONG + "1"), cells("Only a"), cells("Bad", amount="?")],
    "b": [cells("Coffee"), cells("Coffee"), cells("Coffee"), cells("Long", LONG + "2"), cells("No text", None)],
    "c": [cells("Coffee"), cells("Long", LONG + "2"), cells("Only a", booking_date="04.02.2023")],
}


@pytest.mark.parametrize("order", [["abc"], ["a", "b", "c"], ["c", "ba"], ["b", "c", "a", "b"]])
def test_equal_payments_count_in_any_order_of_files(spark, tmp_path, order):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for files in order:
        found = payments.load_payments(wh, lines_of(spark, {f: FILES[f] for f in files})).collect()
    assert Counter(r["counterpart"] for r in found) == {"Coffee": 3, "Long": 2, "Only a": 2, "No text": 1}
    assert sorted(r["occurrence"] for r in found if r["counterpart"] == "Coffee") == [1, 2, 3]


def loaded(spark, path, files):
    wh = Warehouse(spark, str(path))
    loads.load_bank_lines(wh, lines_of(spark, files), "2023-03-01 00:00:00", keep_origins=True)
    return wh
