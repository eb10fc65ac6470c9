"""Ready-made jobs over a folder of corpus tables (`<name>.parquet`): one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import decontamination, line_dedup, mixing, packing, quality_classifier, quality_rules, simhash, substring_dedup, token_store, url_filters, vector_search
from ledgerspark.llm.encoding import tokenizer_text
from ledgerspark.plans.workspace import new_folder
from ledgerspark.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def default_tokenizer() -> str:
    """JSON of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the host and path of its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(read_table(spark, folder, "pages"), rules)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines that it shares with others."""
    cleaned = line_dedup.drop_recurring_lines(read_table(spark, folder, "documents"))
    return cleaned.select("document.doc_id", "n_lines", "n_removed", "text")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of all documents in indexed shards, then find each document again by its id."""
    store = new_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), store, default_tokenizer(), end_id=2)
    return token_store.read_token_summary(spark, store)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.fit_classifier(docs, read_table(spark, folder, "labels"), ~held_out)
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), default_tokenizer())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many lie in repeated passages, and a digest of those that stay."""
    found = substring_dedup.remove_repeats(read_table(spark, folder, "documents"), summary=True)
    return found.withColumnRenamed("kept", "kept_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that brings every source near its target."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.sample_to_targets(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and wording score of every document, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    judged = quality_rules.fit_quality_rules(docs, read_table(spark, folder, "labels")).judge(docs)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.group_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a digest of the items they come from."""
    found = decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, x) -> n + x.length)")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
