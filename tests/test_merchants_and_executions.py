"""Merchants under several spellings, and orders whose execution lands later."""

import datetime

from pyspark.sql import functions as F

from ledgerspark.operators.merchants import merchant_spending
from ledgerspark.plans import ledger, loads
from ledgerspark.plans.warehouse import Warehouse
from tests.helpers import broker_rows, registry

AT = "2025-01-31 00:00:00"


def test_spellings_of_a_merchant_count_together(spark):
    # Made-up bookings.
    rows = [("KORNMARKT  GMBH", -1, 3), (" KornMarkt GmbH", -2, 1), (" KornMarkt GmbH", -2, 5), ("KornMarkt", -4, 2), ("STRASSE", -8, 1), ("Straße", -8, 1),
            ("Müller", -16, 1), ("Müller ", -16, 1), ("Müller ", 99, 1), ("Muller", -32, 1)]
    table = spark.createDataFrame(rows, "counterpart string, amount int, day int")
    got = merchant_spending(table.select("counterpart", F.col("amount").cast("decimal(12,2)").alias("amount"), F.make_date(F.lit(2024), F.lit(1), "day").alias("booking_date")))
    assert {(r["merchant"], r["spellings"], r["bookings"], int(r["total"]), r["first_booking"].day, r["last_booking"].day) for r in got.collect()} == {
        (" KornMarkt GmbH", 2, 3, -5, 1, 5), ("KornMarkt", 1, 1, -4, 2, 2), ("STRASSE", 2, 2, -16, 1, 1), ("Müller", 2, 2, -32, 1, 1), ("Muller", 1, 1, -32, 1, 1)}


def test_later_executions_reach_stored_orders(spark, tmp_path):
    # Made-up orders: one is exported as open, then as executed, then as open again; one never changes.
    order = {"name": "Fonds", "isin": "DE000FND0011", "quantity": "3", "created_date": "01.02.2024", "direction": "Kauf"}
    other = order | {"isin": "DE000FND0022", "status": "Offen"}
    done = {"status": "Ausgeführt", "execution_date": "05.02.2024", "execution_price": "10,00", "quantity_executed": "3", "value": "30,00"}
    files = [("a.csv", [order | {"status": "Offen"}, other]), ("b.csv", [order | done]), ("c.csv", [order | {"status": "Offen"}])]
    parts = [broker_rows(spark, rows, source_file=name).withColumn("landed_at", F.lit(f"2024-02-0{i + 1}").cast("timestamp_ntz")) for i, (name, rows) in enumerate(files)]
    lines = ledger.broker_lines_from_rows(parts[0].union(parts[1]).union(parts[2]), registry(spark))
    wh = Warehouse(spark, str(tmp_path))
    loads.load_order_lines(wh, lines, AT)
    assert {r["status"] for r in wh.read("securities_orders").collect()} == {"Offen"}
    got = {r["isin"]: r for r in loads.refresh_executions(wh, lines).collect()}
    assert (got["DE000FND0011"]["updated"], got["DE000FND0022"]["updated"]) == (True, False)
    stored = {r["isin"]: r for r in wh.read("securities_orders").collect()}
    assert len(stored) == 2 and stored["DE000FND0011"]["execution_date"] == datetime.date(2024, 2, 5) and str(stored["DE000FND0011"]["value"]) == "30.00"
    assert loads.refresh_executions(wh, lines).where("updated").count() == 0
