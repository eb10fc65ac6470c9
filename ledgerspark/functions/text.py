"""Text cleaning for landed export cells.

Spark's plain ``trim`` removes only spaces; exports also pad cells with tabs and
no-break spaces, so trimming strips every Unicode white-space character with
``btrim`` (a character-set trim, much cheaper than a regular expression).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a cell: ASCII controls TAB to CR, the file,
# group, record and unit separators, space, NEL, no-break space, Ogham space mark,
# the spaces EN QUAD to HAIR SPACE, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Counterpart stored when an export leaves it empty.
UNKNOWN_COUNTERPART = "Unbekannt"

# Separator between the purpose text and the card note of a card payment.
CARD_NOTE = " | Karte: "


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; nothing inside changes."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def hash_counterpart(cell: Column) -> Column:
    """The counterpart as it enters the transaction id: trimmed, '' when null."""
    return F.coalesce(utrim(cell), F.lit(""))


def clean_counterpart(cell: Column) -> Column:
    """The stored counterpart: trimmed, 'Unbekannt' when empty or null."""
    return F.coalesce(F.nullif(utrim(cell), F.lit("")), F.lit(UNKNOWN_COUNTERPART))


def with_card_note(purpose: Column, card_usage: Column) -> Column:
    """Trimmed purpose, with ' | Karte: <card>' appended for card payments.

    The whole text is trimmed again, so an empty purpose with card X gives
    '| Karte: X'.
    """
    description = F.coalesce(utrim(purpose), F.lit(""))
    card = F.coalesce(utrim(card_usage), F.lit(""))
    return F.when(card != "", utrim(F.concat(description, F.lit(CARD_NOTE), card))).otherwise(description)
