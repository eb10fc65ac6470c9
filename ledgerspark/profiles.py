"""Export format profiles and the raw-cell vocabulary.

A landed export line is carried as a row of string cells named after the
fields of the richest bank layout (``c24``) or broker layout (``finanzen_zero``).
A profile says which logical field a source's files fill, under which CSV
header, and what an absent field defaults to.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Bank export headers of the c24 layout, in file order, with the raw cell each fills.
C24_HEADERS = [
    ("Transaktionstyp", "transaction_type"),
    ("Buchungsdatum", "booking_date"),
    ("Karteneinsatz", "card_usage"),
    ("Betrag", "amount"),
    ("Zahlungsempfänger", "counterpart"),
    ("IBAN", "iban"),
    ("BIC", "bic"),
    ("Verwendungszweck", "purpose"),
    ("Beschreibung", "description"),
    ("Kontonummer", "account_number"),
    ("Kontoname", "account_name"),
    ("Kategorie", "category"),
    ("Unterkategorie", "subcategory"),
    ("Bargeldabhebung", "cash_withdrawal"),
]

# Bank export headers of the generic layout, in file order.
GENERIC_BANK_HEADERS = [
    ("Datum", "booking_date"),
    ("Betrag", "amount"),
    ("Empfänger", "counterpart"),
    ("Verwendungszweck", "purpose"),
]

# Broker order export headers of the finanzen_zero layout, in file order.
FINANZEN_ZERO_HEADERS = [
    ("Name", "name"),
    ("ISIN", "isin"),
    ("WKN", "wkn"),
    ("Anzahl", "quantity"),
    ("Anzahl storniert", "quantity_cancelled"),
    ("Status", "status"),
    ("Orderart", "order_type"),
    ("Limit", "limit_price"),
    ("Stop", "stop_price"),
    ("Erstellt Datum", "created_date"),
    ("Erstellt Zeit", "created_time"),
    ("Gültig bis", "valid_until"),
    ("Richtung", "direction"),
    ("Wert", "value"),
    ("Wert storniert", "value_cancelled"),
    ("Mindermengenzuschlag", "small_order_fee"),
    ("Ausführung Datum", "execution_date"),
    ("Ausführung Zeit", "execution_time"),
    ("Ausführung Kurs", "execution_price"),
    ("Anzahl ausgeführt", "quantity_executed"),
    ("Anzahl offen", "quantity_open"),
    ("Gestrichen Datum", "cancelled_date"),
    ("Gestrichen Zeit", "cancelled_time"),
]

# Broker order export headers of the generic layout, in file order.
GENERIC_BROKER_HEADERS = [
    ("Name", "name"),
    ("ISIN", "isin"),
    ("Anzahl", "quantity"),
    ("Richtung", "direction"),
    ("Wert", "value"),
    ("Datum", "execution_date"),
]

BANK_RAW_CELLS = [raw for _, raw in C24_HEADERS]
BROKER_RAW_CELLS = [raw for _, raw in FINANZEN_ZERO_HEADERS]


@dataclass(frozen=True)
class Profile:
    """A format profile: CSV layout plus the logical fields it fills.

    ``fields`` maps a logical field to the raw cell holding it; logical fields
    not listed take ``defaults`` (or null).
    """

    name: str
    headers: list = field(default_factory=list)
    fields: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)
    min_cells: int = 0

    @property
    def header_line(self) -> list:
        return [h for h, _ in self.headers]

    @property
    def raw_by_header(self) -> dict:
        return dict(self.headers)


# Logical bank fields, in output order of the profile mapping.
BANK_FIELDS = [
    "date", "amount", "counterpart", "description", "card_usage",
    "transaction_type", "iban", "bic", "category", "subcategory",
]

BANK_PROFILES = {
    "c24": Profile(
        name="c24",
        headers=C24_HEADERS,
        fields={
            "date": "booking_date", "amount": "amount", "counterpart": "counterpart",
            "description": "purpose", "card_usage": "card_usage", "transaction_type": "transaction_type",
            "iban": "iban", "bic": "bic", "category": "category", "subcategory": "subcategory",
        },
        # A c24 line must reach the purpose cell (8th) to be loaded.
        min_cells=8,
    ),
    "generic": Profile(
        name="generic",
        headers=GENERIC_BANK_HEADERS,
        fields={"date": "booking_date", "amount": "amount", "counterpart": "counterpart", "description": "purpose"},
        defaults={"card_usage": ""},
    ),
}

# Logical broker fields.
BROKER_FIELDS = [
    "name", "isin", "wkn", "quantity", "status", "order_type", "created_date",
    "direction", "value", "execution_date", "execution_price", "quantity_executed",
]

BROKER_PROFILES = {
    "finanzen_zero": Profile(
        name="finanzen_zero",
        headers=FINANZEN_ZERO_HEADERS,
        fields={f: f for f in BROKER_FIELDS},
        # A finanzen_zero line must reach the executed quantity (17 cells at least).
        min_cells=17,
    ),
    "generic": Profile(
        name="generic",
        headers=GENERIC_BROKER_HEADERS,
        fields={f: f for f in ["name", "isin", "quantity", "direction", "value", "execution_date"]},
    ),
}

DEFAULT_BANK_PROFILE = "c24"
DEFAULT_BROKER_PROFILE = "finanzen_zero"
