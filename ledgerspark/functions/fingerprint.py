"""Stable record ids: lower-case hex MD5 over '_'-joined UTF-8 text.

The ids are lossy by design: two identical payments on one day, or two lines
whose descriptions differ only after character 50, share one id. Loads keep the
first line of an id and report the others as skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of the description (or purpose) that enter an id.
ID_TEXT_PREFIX = 50


def _md5_joined(*parts: Column) -> Column:
    return F.md5(F.concat_ws("_", *[F.coalesce(p, F.lit("")) for p in parts]))


def transaction_id(source_id: Column, booking_date: Column, amount_text: Column,
                   hash_counterpart: Column, description: Column) -> Column:
    """Id of a bank export line: source, date, amount, counterpart, description head."""
    return _md5_joined(
        source_id,
        F.date_format(booking_date, "yyyy-MM-dd"),
        amount_text,
        hash_counterpart,
        F.substring(description, 1, ID_TEXT_PREFIX),
    )


def order_id(source_id: Column, isin: Column, created_date: Column, quantity_text: Column,
             direction: Column) -> Column:
    """Id of a broker order: source, ISIN, creation date ('None' if unknown), quantity, direction.

    Status is not part of it, so an order seen open and later executed keeps its id.
    """
    return _md5_joined(
        source_id,
        isin,
        F.coalesce(F.date_format(created_date, "yyyy-MM-dd"), F.lit("None")),
        quantity_text,
        direction,
    )


def feed_transaction_id(iban: Column, date_text: Column, amount_text: Column, purpose: Column) -> Column:
    """Id of a bank-feed booking: IBAN, date text, amount text as landed, purpose head."""
    return _md5_joined(iban, date_text, amount_text, F.substring(F.coalesce(purpose, F.lit("")), 1, ID_TEXT_PREFIX))
