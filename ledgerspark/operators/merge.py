"""Keyed merges: first row per key, rows not yet stored, and update/insert splits.

These replace per-row key lookups with set operations: one shuffle on the key
for the first-wins choice (Spark limits each map-side partition to the winning
row per key before the exchange), and one join against the stored keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(arrival: list) -> list:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in arrival]


def rank_in_key(df: DataFrame, keys: list, arrival: list, name: str = "arrival_rank") -> DataFrame:
    """Add the 1-based position of each row among the rows of its key, in arrival order."""
    w = Window.partitionBy(*keys).orderBy(*_order(arrival))
    return df.withColumn(name, F.row_number().over(w))


def first_wins(df: DataFrame, keys: list, arrival: list) -> DataFrame:
    """One row per key: the first in arrival order. Later rows are dropped, never merged."""
    return rank_in_key(df, keys, arrival, "_rank").where(F.col("_rank") == 1).drop("_rank")


def anti_join_new(batch: DataFrame, stored_keys: DataFrame, keys: list) -> DataFrame:
    """Batch rows whose key is not among ``stored_keys``; batch duplicates all stay."""
    return batch.join(stored_keys.select(*keys), keys, "left_anti")


def match_existing(stored_ids: DataFrame, batch_ids: DataFrame, key: str = "id") -> DataFrame:
    """One row per key on either side: presence flags and the upsert action.

    'update' when the key is stored and in the batch, 'insert' when only in the
    batch, 'keep' when only stored. Null keys are dropped.
    """
    s = stored_ids.select(key).where(F.col(key).isNotNull()).distinct().withColumn("in_stored", F.lit(True))
    b = batch_ids.select(key).where(F.col(key).isNotNull()).distinct().withColumn("in_batch", F.lit(True))
    j = s.join(b, key, "full_outer")
    in_stored = F.coalesce(F.col("in_stored"), F.lit(False))
    in_batch = F.coalesce(F.col("in_batch"), F.lit(False))
    action: Column = F.when(in_stored & in_batch, "update").when(in_batch, "insert").otherwise("keep")
    return j.select(key, in_stored.alias("in_stored"), in_batch.alias("in_batch"), action.alias("action"))


def first_kept(lines: DataFrame, keys: list, arrival: list, reason: str = "reject_reason") -> DataFrame:
    """First kept line per key among validated lines (rejected lines never win).

    Kept lines are ranked ahead of rejected ones inside the key's window and
    the rejected ones are dropped after it. Filtering before the window would
    let the optimizer push the validity test below the normalising projection,
    inlining (and so repeating) every parsing expression; after the shuffle the
    test reads the computed column.
    """
    order = [F.col(reason).isNull().desc()] + _order(arrival)
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = lines.withColumn("_rank", F.row_number().over(w))
    return ranked.where((F.col("_rank") == 1) & F.col(reason).isNull()).drop("_rank")
