from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark import functions as LF
from ledgerspark.functions.numbers import NUMBER_SHAPE
from ledgerspark.operators import normalize as N
from ledgerspark.schemas import FEED_STATEMENT, TRADE_PAGE
from tests.helpers import one_col


def test_amounts_strict_and_lenient(spark):
    raw = ["7.654,32 €", "-7,5 EUR", "-7.50", "7.654", "7,654.32", "", None, "abc", "1,2,3", "7,50-", "nan",
           "10000000000,00", "9999999999,99", "2.005", "+5", "--5,00", "12,00 €"]
    df = one_col(spark, raw).select(
        "v", LF.strict_amount(F.col("v")).alias("s"), LF.lenient_number(F.col("v"), 12, 2).alias("l"),
        LF.number_text(F.col("v")).alias("t"),
    )
    got = {r["v"]: (r["s"], r["l"], r["t"]) for r in df.collect()}
    assert got["7.654,32 €"] == (Decimal("7654.32"), Decimal("7654.32"), "7654.32")
    assert got["-7,5 EUR"] == (Decimal("-7.50"), Decimal("-7.50"), "-7.5")
    assert got["-7.50"][0] == Decimal("-7.50")
    assert got["7.654"] == (Decimal("7.65"), Decimal("7.65"), "7.654")
    assert got["7,654.32"] == (Decimal("7.65"), Decimal("7.65"), "7.65432")
    for bad in ["", "abc", "1,2,3", "7,50-", "nan", "10000000000,00", "--5,00"]:
        assert got[bad][0] is None and got[bad][1] == Decimal("0.00"), bad
    assert got["9999999999,99"][0] == Decimal("9999999999.99")
    assert got["2.005"][0] == Decimal("2.01")
    assert got["+5"] == (Decimal("5.00"), Decimal("5.00"), "5.0")
    assert got["12,00 €"][2] == "12.0"
    nulls = [r for r in df.collect() if r["v"] is None][0]
    assert nulls["s"] is None and nulls["l"] == Decimal("0.00")


def test_big_amount_text_has_no_exponent(spark):
    r = one_col(spark, ["10000000,00", "0,0001", "-0,00"]).select(LF.number_text(F.col("v")).alias("t")).collect()
    assert [x["t"] for x in r] == ["10000000.0", "0.0001", "-0.0"]


def test_dates_bank_and_broker(spark):
    raw = ["1.2.2024", "2024-2-1", "01/02/2024", "01.02.2024", " 01.02.2024\t", "01.02.68", "01.02.69",
           "31.02.2024", "gestern", "", "2024-02-30", "0000-01-01"]
    df = one_col(spark, raw).select("v", LF.bank_date(F.col("v")).alias("b"), LF.broker_date(F.col("v")).alias("k"))
    got = {r["v"]: (r["b"], r["k"]) for r in df.collect()}
    import datetime as dt

    feb1 = dt.date(2024, 2, 1)
    for v in ["1.2.2024", "2024-2-1", "01/02/2024", "01.02.2024", " 01.02.2024\t"]:
        assert got[v] == (feb1, feb1), v
    assert got["01.02.68"] == (None, dt.date(2068, 2, 1))
    assert got["01.02.69"] == (None, dt.date(1969, 2, 1))
    for v in ["31.02.2024", "gestern", "", "2024-02-30", "0000-01-01"]:
        assert got[v] == (None, None), v


def test_text_trim_and_card_note(spark):
    # The padding mixes tabs and no-break spaces, as some exports do.
    rows = [("  REWE\tMarkt \t", " Einkauf ", None), ("", "", "X"), (None, None, " Karte1 ")]
    df = spark.createDataFrame(rows, "cp string, purpose string, card string").select(
        LF.clean_counterpart(F.col("cp")).alias("c"),
        LF.hash_counterpart(F.col("cp")).alias("h"),
        LF.with_card_note(F.col("purpose"), F.col("card")).alias("d"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0] == ("REWE\tMarkt", "REWE\tMarkt", "Einkauf")
    assert got[1] == ("Unbekannt", "", "| Karte: X")
    assert got[2] == ("Unbekannt", "", "| Karte: Karte1")


def test_fingerprint_examples(spark):
    df = spark.createDataFrame([("c24", "01.01.2024", "-123,45", "REWE Markt", "Einkauf Lebensmittel")],
                               "s string, d string, a string, c string, p string")
    r = df.select(
        LF.transaction_id(F.col("s"), LF.bank_date(F.col("d")), LF.number_text(F.col("a")), F.col("c"), F.col("p")).alias("id"),
        LF.order_id(F.lit("finanzen_zero"), F.lit("US0378331005"), F.lit("2024-01-01").cast("date"),
                    LF.lenient_number_text(F.lit("10")), F.lit("Kauf")).alias("oid"),
        LF.order_id(F.lit("x"), F.lit("I"), F.lit(None).cast("date"), LF.lenient_number_text(F.lit("abc")),
                    F.lit("Kauf")).alias("none_id"),
    ).first()
    assert r["id"] == "612a423fcbc91823a3aab597fa8e2838"
    assert r["oid"] == "7239fdea13cfcd60307d1342a1ac9ac7"
    import hashlib

    assert r["none_id"] == hashlib.md5(b"x_I_None_0.0_Kauf").hexdigest()


def _times_parsed(rows):
    """How often the optimised plan tests a text for the shape of a number."""
    return rows._jdf.queryExecution().optimizedPlan().toString().count(NUMBER_SHAPE)


def test_each_number_of_a_trade_or_booking_is_parsed_once(spark, tmp_path):
    pages = spark.read.schema(TRADE_PAGE).json(str(tmp_path))
    statements = spark.read.schema(FEED_STATEMENT).json(str(tmp_path))
    assert _times_parsed(N.trade_rows(N.explode_trade_pages(pages))) == 4
    assert _times_parsed(N.normalize_bank_feed(N.explode_feed(statements))) == 1


def test_amounts_of_ten_digits_are_the_greatest(spark):
    cells = ["9999999999,99", "9999999999.9999999999999999999", "10000000000", "0010,5", "1E€UR"]
    got = spark.createDataFrame([(c,) for c in cells], "v string").select(LF.number_text(F.col("v"))).collect()
    assert [r[0] for r in got] == ["9999999999.99", None, None, "10.5", None]
