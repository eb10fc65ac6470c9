"""Small hand-built inputs shared by the tests."""

from hashlib import md5

from pyspark.sql import functions as F

from ledgerspark.profiles import BANK_RAW_CELLS, BROKER_RAW_CELLS

REGISTRY_SCHEMA = "source_id string, source_name string, kind string, format string, enabled boolean, config_rank int, path string"


def registry(spark, rows=None):
    rows = rows or [
        ("c24", "C24 Bank", "bank_csv", "c24", True, 1, "bank/c24/"),
        ("finanzen_zero", "Finanzen Zero", "broker_csv", "finanzen_zero", True, 1, "broker/zero/"),
    ]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def bank_rows(spark, rows, source_id="c24", source_file="bank/c24/a.csv"):
    """Raw bank lines from dicts of cells (missing cells are null); cell_count 14 unless given."""
    out = []
    for i, r in enumerate(rows):
        cells = [r.get(c) for c in BANK_RAW_CELLS]
        out.append((r.get("source_id", source_id), r.get("source_file", source_file), None, r.get("line_no", i + 2),
                    r.get("cell_count", 14), *cells))
    schema = "source_id string, source_file string, landed_at timestamp_ntz, line_no int, cell_count int, " + ", ".join(
        f"{c} string" for c in BANK_RAW_CELLS
    )
    return spark.createDataFrame(out, schema)


def broker_rows(spark, rows, source_id="finanzen_zero", source_file="broker/zero/a.csv"):
    out = []
    for i, r in enumerate(rows):
        cells = [r.get(c) for c in BROKER_RAW_CELLS]
        out.append((r.get("source_id", source_id), r.get("source_file", source_file), None, r.get("line_no", i + 2),
                    r.get("cell_count", 23), *cells))
    schema = "source_id string, source_file string, landed_at timestamp_ntz, line_no int, cell_count int, " + ", ".join(
        f"{c} string" for c in BROKER_RAW_CELLS
    )
    return spark.createDataFrame(out, schema)


# Five bookings of one month (made up for the tests).
BANK_SAMPLE = [
    {"booking_date": "03.02.2023", "amount": "-18,20", "counterpart": "EDEKA Nord", "purpose": "Wocheneinkauf"},
    {"booking_date": "04.02.2023", "amount": "-61,05", "counterpart": "Stadtwerke Auental", "purpose": "Abschlag Februar"},
    {"booking_date": "06.02.2023", "amount": "1830,50", "counterpart": "Buchbinderei Holm", "purpose": "Lohn"},
    {"booking_date": "09.02.2023", "amount": "-7,40", "counterpart": "Bäckerei Lind", "purpose": "Kuchen"},
    {"booking_date": "14.02.2023", "amount": "-250,00", "counterpart": "Amazon Muster", "purpose": "Regal"},
]

BANK_SAMPLE_IDS = [
    md5(text.encode()).hexdigest()
    for text in [
        "c24_2023-02-03_-18.2_EDEKA Nord_Wocheneinkauf",
        "c24_2023-02-04_-61.05_Stadtwerke Auental_Abschlag Februar",
        "c24_2023-02-06_1830.5_Buchbinderei Holm_Lohn",
        "c24_2023-02-09_-7.4_Bäckerei Lind_Kuchen",
        "c24_2023-02-14_-250.0_Amazon Muster_Regal",
    ]
]


def _order(name, isin, date, qty, direction, price):
    value = f"{float(qty) * price:.2f}".replace(".", ",")
    return {"name": name, "isin": isin, "quantity": qty, "status": "Ausgeführt", "order_type": "Market",
            "created_date": date, "direction": direction, "value": value, "execution_date": date,
            "execution_price": f"{price:.2f}".replace(".", ","), "quantity_executed": qty}


# Five executed orders, one a sale without an earlier purchase (made up for the tests).
BROKER_SAMPLE = [
    _order("Holzwerk Auental AG", "DE000HLZ0017", "06.03.2023", "4", "Kauf", 52.5),
    _order("Kranbau Nord SE", "DE000KRN0028", "08.03.2023", "12", "Kauf", 18.25),
    _order("Seefracht Linden KG", "DE000SEE0039", "13.03.2023", "6", "Verkauf", 33.0),
    _order("Mühlen Fonds", "LU000MHL0040", "16.03.2023", "20", "Kauf", 9.5),
    _order("Optik Holm AG", "DE000OPT0051", "21.03.2023", "7", "Kauf", 41.0),
]

BROKER_SAMPLE_IDS = [
    md5(text.encode()).hexdigest()
    for text in [
        "finanzen_zero_DE000HLZ0017_2023-03-06_4.0_Kauf",
        "finanzen_zero_DE000KRN0028_2023-03-08_12.0_Kauf",
        "finanzen_zero_DE000SEE0039_2023-03-13_6.0_Verkauf",
        "finanzen_zero_LU000MHL0040_2023-03-16_20.0_Kauf",
        "finanzen_zero_DE000OPT0051_2023-03-21_7.0_Kauf",
    ]
]


def rules(spark):
    return spark.createDataFrame(
        [(1, "REWE", "Groceries"), (2, "EDEKA", "Groceries"), (3, "AMAZON", "Shopping")],
        "rule_no int, pattern string, category string",
    )


def col_values(df, c):
    return [r[c] for r in df.select(c).collect()]


def one_col(spark, values, t="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {t}").select(F.col("v"))
