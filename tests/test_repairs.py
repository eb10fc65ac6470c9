"""Ids under either session mode, page chains with strays and cycles, and loads that run twice."""

from pyspark.sql import functions as F

from ledgerspark import functions as LF
from ledgerspark.plans import ledger as L
from ledgerspark.plans import loads
from ledgerspark.plans.warehouse import Warehouse
from tests.helpers import bank_rows, registry


def test_number_text_has_no_exponent_in_either_mode(spark):
    cells = spark.createDataFrame([("0,00",), ("0,0000001",), ("-0,00",), ("-7,5",), ("2500,00",), ("7,654.32",)], "cell string")
    was = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            got = [r[0] for r in cells.select(LF.text_of_clean(LF.clean_number_text(F.col("cell")))).collect()]
            assert got == ["0.0", "0.0000001", "-0.0", "-7.5", "2500.0", "7.65432"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", was)


def test_second_load_leaves_the_quarantine_as_it_is(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [
        {"booking_date": "03.02.2023", "amount": "-1,00", "counterpart": "A", "purpose": "x"},
        {"booking_date": "bad", "amount": "-1,00", "counterpart": "A", "purpose": "x"},
        {"booking_date": "03.02.2023", "amount": "9999999999,995", "counterpart": "A", "purpose": "x"},
    ]
    lines = L.bank_lines_from_rows(bank_rows(spark, rows), registry(spark))
    for inserted in (1, 0):
        result, _ = loads.load_bank_lines(wh, lines, "2025-01-31 00:00:00")
        assert (result.inserted, result.rejected) == (inserted, 2)
    assert sorted(r["reason"] for r in wh.read_side("_quarantine/bank_export").collect()) == ["bad_amount", "bad_date"]
