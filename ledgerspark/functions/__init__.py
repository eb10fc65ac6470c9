"""Column expressions used by the ledger jobs; all are Spark built-ins."""

from ledgerspark.functions.text import utrim, clean_counterpart, hash_counterpart, with_card_note
from ledgerspark.functions.numbers import (
    clean_number_text,
    parse_number,
    strict_amount,
    lenient_number,
    number_text,
    lenient_number_text,
)
from ledgerspark.functions.dates import bank_date, broker_date, iso_date, trimmed_bank_date, trimmed_broker_date
from ledgerspark.functions.fingerprint import transaction_id, order_id, feed_transaction_id
from ledgerspark.functions.numbers import value_of_clean, text_of_clean, rounded
from ledgerspark.functions import text

__all__ = [
    "utrim",
    "clean_counterpart",
    "hash_counterpart",
    "with_card_note",
    "clean_number_text",
    "parse_number",
    "strict_amount",
    "lenient_number",
    "number_text",
    "lenient_number_text",
    "bank_date",
    "broker_date",
    "iso_date",
    "transaction_id",
    "order_id",
    "feed_transaction_id",
]
