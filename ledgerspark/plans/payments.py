"""A ledger that counts equal payments, for balances that miss none.

The ledger id merges payments that are equal or differ only late in their description. Here a
payment is an id with its whole description. Exports overlap, so a payment found in two files
is one payment, but equal lines within a file are separate ones: a payment occurs as often as
in the file that holds most of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.plans.ledger import BANK_ARRIVAL
from ledgerspark.plans.warehouse import Warehouse

TABLE = "bank_payments"
KEY = ["id", "description", "occurrence"]


def payment_occurrences(lines: DataFrame) -> DataFrame:
    """One row per payment and occurrence among validated lines, each of which must be there once.

    Lines are counted before they move, so a very common payment burdens no task.
    """
    kept = lines.where(F.col("reject_reason").isNull())
    row = F.struct("booking_date", "amount", "counterpart", "bank_name")
    in_file = kept.groupBy("id", "description", "source_file").agg(
        F.count("*").alias("times"), F.min(F.struct(*BANK_ARRIVAL, row.alias("row"))).alias("first")
    )
    payments = in_file.groupBy("id", "description").agg(F.max("times").cast("int").alias("times"), F.min("first").alias("first"))
    return payments.select("id", "description", F.explode(F.sequence(F.lit(1), "times")).alias("occurrence"), "first.row.*")


def load_payments(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Add the occurrences that the payments table does not hold yet, and return the table.

    Files may come in any order and more than once, each whole.
    """
    wh.append_unseen(TABLE, payment_occurrences(lines), KEY)
    return wh.read_side(TABLE)
