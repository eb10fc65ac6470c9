"""Spending per merchant, whatever way the banks spell its name."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY_SUM

# Ship this module's functions to Python workers by value, so tasks do not need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def merchant_key(name: str) -> str:
    """A name without differences of case, canonical Unicode form and white space."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


def merchant_spending(ledger: DataFrame) -> DataFrame:
    """Expenses per merchant: (merchant, spellings, bookings, total, first_booking, last_booking).

    The merchant goes by its most common spelling. Rows are summed for each spelling before
    names are compared, so the comparison costs as much as there are spellings.
    """
    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        return names.map(merchant_key)

    spelled = ledger.where(F.col("amount") < 0).groupBy("counterpart").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent"), F.min("booking_date").alias("first"), F.max("booking_date").alias("last")
    )
    return spelled.withColumn("key", key(F.coalesce("counterpart", F.lit("")))).groupBy("key").agg(
        F.min_by("counterpart", F.struct(-F.col("n"), "counterpart")).alias("merchant"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("bookings"),
        F.sum("spent").cast(MONEY_SUM).alias("total"),
        F.min("first").alias("first_booking"),
        F.max("last").alias("last_booking"),
    ).drop("key")
