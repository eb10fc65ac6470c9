"""CSV exports are bound by each file's own header."""

import os
import tracemalloc

import pyarrow as pa

from ledgerspark.profiles import BANK_PROFILES
from ledgerspark.sources import csv_exports


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_header_per_file_bom_quotes_and_missing_path(spark, tmp_path):
    root = str(tmp_path)
    # Two made-up exports with the same columns in different orders; the first starts with a byte-order mark.
    _write(f"{root}/bank/a.csv", '﻿Buchungsdatum,Betrag,Zahlungsempfänger,Verwendungszweck\n'
                                 '01.01.2024,"-1,50",Shop A,"line one\nline two"\n'
                                 '02.01.2024,"-2,00",,"say ""hi"""\n')
    _write(f"{root}/bank/b.csv", 'Betrag,Verwendungszweck,Buchungsdatum,Zahlungsempfänger\n'
                                 '"5,00",Gift,03.01.2024,Shop B\n'
                                 '"6,00"\n')
    _write(f"{root}/bank/ignored.txt", "not,a,csv\n")
    df = csv_exports.scan_csv(spark, [f"{root}/bank", f"{root}/nowhere"], BANK_PROFILES["c24"].raw_by_header,
                              ["booking_date", "amount", "counterpart", "purpose"], ",", root=root)
    got = {(r["source_file"], r["line_no"]): r for r in df.collect()}
    assert set(got) == {("bank/a.csv", 2), ("bank/a.csv", 3), ("bank/b.csv", 2), ("bank/b.csv", 3)}
    a2 = got[("bank/a.csv", 2)]
    assert (a2["booking_date"], a2["amount"], a2["purpose"], a2["cell_count"]) == (
        "01.01.2024", "-1,50", "line one\nline two", 4)
    a3 = got[("bank/a.csv", 3)]
    assert a3["counterpart"] is None and a3["purpose"] == 'say "hi"'
    b2 = got[("bank/b.csv", 2)]
    assert (b2["booking_date"], b2["amount"], b2["counterpart"], b2["purpose"]) == ("03.01.2024", "5,00", "Shop B", "Gift")
    assert got[("bank/b.csv", 3)]["cell_count"] == 1


def test_missing_path_gives_no_rows(spark, tmp_path):
    df = csv_exports.scan_csv(spark, [str(tmp_path / "none")], {"Betrag": "amount"}, ["amount"], ",")
    assert df.count() == 0


def test_manual_trades_are_trimmed_and_typed(spark, tmp_path):
    # A made-up hand-kept list in the documented layout, with a space after each comma.
    _write(f"{tmp_path}/m/t.csv", "date, type, isin, name, shares, price, total, currency\n"
                                  " 2024-01-02, BUY, DE0001, Some Fund, 1.5, 10.25, 15.38, EUR\n"
                                  " bad, buy, DE0002, Other, x, , , EUR\n")
    rows = csv_exports.scan_manual_trades(spark, [f"{tmp_path}/m"], root=str(tmp_path)).orderBy("line_no").collect()
    assert (str(rows[0]["date"]), rows[0]["type"], str(rows[0]["shares"]), str(rows[0]["total"])) == (
        "2024-01-02", "BUY", "1.50000000", "15.38")
    assert rows[1]["date"] is None and rows[1]["shares"] is None and rows[1]["type"] == "buy"


def test_wide_header_and_very_long_quoted_cell(spark, tmp_path):
    # A made-up export: 80 columns before the known ones, and a purpose of 100,000 characters.
    extra = ",".join(f"Spalte{i}" for i in range(80))
    text = "a, ""b""\n" * 12_500
    quoted = text.replace('"', '""')
    _write(f"{tmp_path}/w/a.csv", f'{extra},Buchungsdatum,Betrag,Verwendungszweck\n{"," * 80}01.01.2024,"-1,50","{quoted}"\n')
    df = csv_exports.scan_csv(spark, [f"{tmp_path}/w"], BANK_PROFILES["c24"].raw_by_header, ["booking_date", "amount", "purpose"], ",")
    [row] = df.collect()
    assert (row["booking_date"], row["amount"], row["cell_count"]) == ("01.01.2024", "-1,50", 83)
    assert row["purpose"] == text


def test_any_line_can_be_read(spark, tmp_path):
    # A made-up export with a stray carriage return, Windows line ends, a blank line and an open quote at its end.
    _write(f"{tmp_path}/x/a.csv", "Betrag,Verwendungszweck\r\n1,a\rb\r\n\r\n2,\"c\rd\"\r\n3,e \"f\" g\r\n4,\"open, to the end\r\n")
    _write(f"{tmp_path}/x/empty.csv", "")
    _write(f"{tmp_path}/x/header.csv", "Betrag,Verwendungszweck")
    with open(f"{tmp_path}/x/damaged.csv", "wb") as fh:
        fh.write("Betrag,Verwendungszweck\n5,Bäcker\n6,".encode() + "Bäcker\n".encode("latin-1"))
    df = csv_exports.scan_csv(spark, [f"{tmp_path}/x"], {"Betrag": "amount", "Verwendungszweck": "purpose"}, ["amount", "purpose"], ",", root=str(tmp_path))
    got = [tuple(r) for r in df.orderBy("amount").select("amount", "purpose", "line_no").collect()]
    assert got == [("1", "a\rb", 2), ("2", "c\rd", 3), ("3", 'e "f" g', 4), ("4", "open, to the end\n", 5), ("5", "Bäcker", 2), ("6", "B�cker", 3)]


def test_a_large_file_gives_the_same_rows_from_many_tasks(spark, tmp_path):
    # Made-up exports whose quoted cells hold line breaks, quotes and text that looks like records; one spans several blocks.
    lines = [f'{i},"say ""{i}""\n{i},x\n",' + ('"' + "more\n,\"\"" * (i % 7) + '"' if i % 5 else f"plain {i}") for i in range(3000)]
    lines[1500] = '1500,"' + "long line\n" * 6000 + '",end'
    _write(f"{tmp_path}/l/a.csv", "﻿Betrag,Verwendungszweck,Datum\n" + "\n".join(lines) + "\n")
    _write(f"{tmp_path}/l/b.csv", "Datum,Betrag\n" + "".join(f"d{i},{i}\n" for i in range(9000)))
    _write(f"{tmp_path}/l/small.csv", "Betrag\n7\n")

    def rows():
        by_header = {"Betrag": "amount", "Verwendungszweck": "purpose", "Datum": "date"}
        df = csv_exports.scan_csv(spark, [f"{tmp_path}/l"], by_header, ["amount", "purpose", "date"], ",", root=str(tmp_path))
        return df.rdd.getNumPartitions(), sorted(map(str, df.drop("landed_at").collect()))

    few, whole = rows()
    settings = {"spark.sql.files.maxPartitionBytes": "7000b", "spark.sql.files.openCostInBytes": "1000b"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        many, split = rows()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len(whole) == 3000 + 9000 + 1 and many > 20 > few
    assert split == whole


def test_many_small_files_share_tasks(spark, tmp_path):
    # Made-up exports whose columns come in two orders; the last line of some ends in a carriage return.
    names = ["Betrag", "Verwendungszweck"]
    for i in range(200):
        order = names if i % 2 else names[::-1]
        cells = {"Betrag": str(i), "Verwendungszweck": f"p{i}"}
        _write(f"{tmp_path}/{i}.csv", ",".join(order) + "\n" + ",".join(cells[n] for n in order) + ("\r\n" if i % 3 else "\r"))
    rows = csv_exports.scan_csv(spark, [str(tmp_path)], {"Betrag": "amount", "Verwendungszweck": "purpose"}, ["amount", "purpose"], ",", root=str(tmp_path))
    assert rows.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {tuple(r) for r in rows.select("source_file", "line_no", "amount", "purpose").collect()} == {(f"{i}.csv", 2, str(i), f"p{i}") for i in range(200)}
