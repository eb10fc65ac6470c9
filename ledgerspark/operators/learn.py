"""Predict the bank's own spending category from labelled export lines.

The model is a back-off vote table learned with aggregations: for each feature
key, the label seen most often with it in training (ties go to the smaller
label). A row takes the prediction of its most specific key that was seen in
training. Keys, from specific to general:

1. the counterpart, trimmed and lower-cased;
2. the merchant type: the last capitalised word part of the counterpart's first
   word ('KornGarage GmbH' -> 'garage');
3. the same for the card note's merchant, for rows without a counterpart;
4. the transaction type with the amount's sign;
5. the overall most frequent label.

Training is a partial-then-final count per (key, label) and a per-key window
over at most one row per label, so no key is gathered whole; prediction is one
join per level against tables with one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.text import utrim

# Word part naming the kind of merchant, at the end of the first word.
MERCHANT_TYPE = r"([A-ZÄÖÜ][a-zäöüß]+)$"


def _type_word(text: Column) -> Column:
    first = F.regexp_extract(utrim(text), r"^([^\s/]+)", 1)
    return F.nullif(F.lower(F.regexp_extract(first, MERCHANT_TYPE, 1)), F.lit(""))


def feature_keys(rows: DataFrame) -> DataFrame:
    """Add the feature key of every level (null when a level has no key)."""
    cp = F.when(F.col("counterpart") != "Unbekannt", F.lower(utrim(F.col("counterpart"))))
    sign = F.when(F.col("amount") > 0, F.lit("+")).otherwise(F.lit("-"))
    return rows.select(
        "*",
        cp.alias("k1"),
        F.when(cp.isNotNull(), _type_word(F.col("counterpart"))).alias("k2"),
        _type_word(F.col("card_usage")).alias("k3"),
        F.concat_ws("|", F.coalesce(F.col("transaction_type"), F.lit("")), sign).alias("k4"),
    )


LEVELS = ["k1", "k2", "k3", "k4"]


def train(labelled: DataFrame) -> dict:
    """Vote tables per level: key -> most frequent label (and the overall label)."""
    keyed = feature_keys(labelled)
    tables = {}
    for k in LEVELS:
        counts = keyed.where(F.col(k).isNotNull()).groupBy(k, "label").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy(k).orderBy(F.col("n").desc(), F.col("label").asc())
        tables[k] = counts.withColumn("r", F.row_number().over(w)).where("r = 1").select(k, F.col("label").alias(f"p_{k}"))
    overall = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("label")).limit(1)
    tables["overall"] = overall.select(F.col("label").alias("p_overall"))
    return tables


def predict(rows: DataFrame, tables: dict) -> DataFrame:
    """Add ``predicted_category`` from the most specific level that knows the row's key."""
    out = feature_keys(rows)
    for k in LEVELS:
        out = out.join((tables[k]), k, "left")
    overall = tables["overall"].withColumn("_one", F.lit(1))
    out = out.withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one", "left").drop("_one")
    pred = F.coalesce(*[F.col(f"p_{k}") for k in LEVELS], F.col("p_overall"))
    return out.withColumn("predicted_category", pred).drop(*LEVELS, *[f"p_{k}" for k in LEVELS], "p_overall")


def learned_spending_category(rows: DataFrame, holdout: Column) -> DataFrame:
    """Predictions for every row; trained on labelled rows outside ``holdout`` only.

    ``rows`` have id, counterpart, amount, card_usage, transaction_type and
    ``label`` (the bank's category cell, null or '' when missing).
    """
    labelled = F.col("label").isNotNull() & (F.col("label") != "")
    marked = rows.withColumn("is_holdout", labelled & holdout)
    training = marked.where(labelled & ~F.col("is_holdout"))
    predicted = predict(marked, train(training))
    return predicted.select(
        "id", "predicted_category", "is_holdout", F.when(labelled, F.col("label")).alias("label")
    )
