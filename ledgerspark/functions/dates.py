"""Mixed-format date text to dates.

Exports write dates as day.month.year, year-month-day or day/month/year, with a
four-digit year and one- or two-digit day and month. Broker exports also use
day.month.two-digit-year, where 00-68 mean 2000-2068 and 69-99 mean 1969-1999.
The first pattern that gives an existing calendar date wins; anything else is
null (31.02.2024 included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import utrim

# Accepted shapes; each is parsed with the pattern beside it. Year 0 does not exist.
DAY_MONTH_YEAR = (r"^[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}$", "d.M.yyyy")
YEAR_MONTH_DAY = (r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d")
DAY_SLASH_YEAR = (r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$", "d/M/yyyy")
DAY_MONTH_SHORT_YEAR = (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2}$", "d.M.yy")
ISO_DATE = (r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")

# Two-digit years from this one on are in the 1900s (Spark reads them as 20yy).
SHORT_YEAR_PIVOT = 2069


def _by_pattern(s: Column, shape) -> Column:
    regex, fmt = shape
    return F.when(s.rlike(regex), F.try_to_date(s, fmt))


def trimmed_bank_date(s: Column) -> Column:
    """Bank rule on already trimmed text."""
    return F.coalesce(_by_pattern(s, DAY_MONTH_YEAR), _by_pattern(s, YEAR_MONTH_DAY), _by_pattern(s, DAY_SLASH_YEAR))


def bank_date(cell: Column) -> Column:
    """Bank rule: the three four-digit-year patterns, in order."""
    return trimmed_bank_date(utrim(cell))


def trimmed_broker_date(s: Column) -> Column:
    """Broker rule on already trimmed text."""
    short = _by_pattern(s, DAY_MONTH_SHORT_YEAR)
    short = F.when(F.year(short) >= SHORT_YEAR_PIVOT, F.add_months(short, -1200)).otherwise(short)
    return F.coalesce(trimmed_bank_date(s), short)


def broker_date(cell: Column) -> Column:
    """Broker rule: the bank rule, then day.month.two-digit-year."""
    return trimmed_broker_date(utrim(cell))


def iso_date(cell: Column) -> Column:
    """Strict ISO yyyy-MM-dd text (as bank feeds and manual lists write it)."""
    return _by_pattern(utrim(cell), ISO_DATE)
