"""German or plain number text to decimals.

Rule: remove every '€' and 'EUR' and trim; if a comma remains, drop all dots and
make the comma the decimal point. What is left must be an optional sign, digits
and an optional point followed by digits. A lone dot is therefore always a
decimal point: '7.654' is 7.654 and '7,654.32' is 7.65432.

Values are parsed straight to decimals, never through a double, and magnitudes
of 10^10 or more are refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerspark.functions.text import utrim

# Accepted shape of a cleaned number.
NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Ten digits before the point, so that no greater value fits, and enough after it to round to any stored scale.
ACCEPTED = DecimalType(28, 18)

# Type that parsed values have.
PARSE_TYPE = DecimalType(38, 18)


def clean_number_text(cell: Column) -> Column:
    """Cell text with currency marks removed and German separators resolved."""
    s = utrim(F.replace(F.replace(cell, F.lit("EUR")), F.lit("€")))
    return F.when(s.contains(","), F.translate(s, ",.", ".")).otherwise(s)


def value_of_clean(s: Column) -> Column:
    """Exact decimal(38,18) value of already cleaned number text, null when refused."""
    return F.when(s.rlike(NUMBER_SHAPE), s.try_cast(ACCEPTED).cast(PARSE_TYPE))


def parse_number(cell: Column) -> Column:
    """Exact decimal(38,18) value of a number cell, or null when it is refused."""
    return value_of_clean(clean_number_text(cell))


def rounded(v: Column, precision: int, scale: int) -> Column:
    """A parsed value rounded half up to decimal(precision, scale); null if it does not fit."""
    return F.round(v, scale).try_cast(DecimalType(precision, scale))


def strict_amount(cell: Column, precision: int = 12, scale: int = 2) -> Column:
    """Bank rule: rounded half up to the stored scale, null when unparseable."""
    return rounded(parse_number(cell), precision, scale)


def lenient_number(cell: Column, precision: int, scale: int) -> Column:
    """Broker rule: as the strict value, but 0 for empty, null or bad cells."""
    return F.coalesce(rounded(parse_number(cell), precision, scale), F.lit(0).cast(DecimalType(precision, scale)))


def number_text(cell: Column) -> Column:
    """The parsed value written as the id expects it, or null when refused.

    No exponent, no leading zeros, trailing zeros removed but at least one
    decimal, and '-' kept only as a sign: '2500,00' -> '2500.0', '-7,5' -> '-7.5',
    '7,654.32' -> '7.65432', '-0,00' -> '-0.0'.
    """
    return text_of_clean(clean_number_text(cell))


def text_of_clean(s: Column, value: Column | None = None) -> Column:
    """``number_text`` for already cleaned text (``value`` its parsed value, if known).

    The exact decimal is written in plain notation with its trailing zeros
    stripped (keeping one decimal); a negative zero keeps its sign.
    """
    v = value_of_clean(s) if value is None else value
    # Text of a decimal under 10^-6 may get an exponent, so the fraction is taken from one more than the value.
    size = F.abs(v).cast("decimal(37,18)")
    fraction = F.substring_index((size + F.lit(1)).cast("string"), ".", -1)
    plain = F.rtrim(F.concat(F.floor(size).cast("string"), F.lit("."), fraction), F.lit("0"))
    text = F.concat(
        F.when((v < 0) | (v == 0) & s.startswith("-"), F.lit("-")).otherwise(F.lit("")),
        plain,
        F.when(plain.endswith("."), F.lit("0")).otherwise(F.lit("")),
    )
    return F.when(v.isNotNull(), text)


def lenient_number_text(cell: Column) -> Column:
    """As ``number_text``, with '0.0' for values the lenient rule turns into 0."""
    return F.coalesce(number_text(cell), F.lit("0.0"))
