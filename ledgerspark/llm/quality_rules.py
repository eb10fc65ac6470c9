"""Quality rules: counts on every document, and how much its wording is like trusted text.

The wording is judged by hashed n-grams. Two multinomials over the same hash buckets are
counted: one over the trusted documents, one over the whole corpus. A document's score is
the mean over its words and word pairs of the logarithm of trusted over corpus
probability, so length does not matter. Documents below the cut are rejected; the cut is
the one that best tells the labelled documents apart.

Defined cases: a null text counts as one without words, which fails the base rules; the
score of such a text is 0; without trusted documents all scores are 0 and only the base
rules decide; without rejected labels there is no cut; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.llm.words import Words, chunks, mix
from ledgerspark.plans.workspace import stored

BUCKETS = 1 << 14
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SCORE_STEPS = 200
MOST_LABELS = 100_000
HASH_STEPS = 1 << 30

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(SYMBOLS)] = 1


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text that each is in."""
    begin, pairs = words.windows(2)
    text = words.text_of
    both = np.concatenate([words.hash, pairs])
    return (both & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate([text, text[begin]])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's counts by bucket, in all texts and in trusted ones."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for part in chunks(batch):
            bucket, text = _grams(Words(part.column("text")))
            trusted = part.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            counts[0] += np.bincount(bucket, minlength=BUCKETS)
            counts[1] += np.bincount(bucket[trusted[text]], minlength=BUCKETS)
    if counts.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], names=["bucket", "all", "trusted"])


def fit_wording(docs: DataFrame, trusted: Column, text: str = "text") -> np.ndarray:
    """Log ratio of trusted to corpus probability for each bucket, from every document."""
    marked = docs.select(F.col(text).alias("text"), F.coalesce(trusted, F.lit(False)).alias("trusted"))
    counts = marked.mapInArrow(_count_grams, "bucket long, all long, trusted long").groupBy("bucket").agg(F.sum("all"), F.sum("trusted"))
    table = np.zeros((2, BUCKETS))
    for bucket, every, good in counts.collect():
        table[:, bucket] = every, good
    if not table[1].any():
        return np.zeros(BUCKETS)
    share = (table + 1) / (table.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(share[1] / share[0])


def _repeated_words(words: Words) -> np.ndarray:
    """For each text, its words in windows that the text holds twice or more."""
    begin, windows = words.windows(REPEAT_WINDOW)
    text = words.text_of[begin]
    own = mix(windows + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ranked = np.sort(own)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    count = len(words.first) - 1
    if not len(twice):
        return np.zeros(count, np.int64)
    at = np.minimum(np.searchsorted(twice, own), len(twice) - 1)
    hits = begin[twice[at] == own]
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, hits, 1)
    np.add.at(change, hits + REPEAT_WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return covered[words.first[1:]] - covered[words.first[:-1]]


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def _measure(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            texts = part.column("text").cast(pa.binary())
            words = Words(texts)
            solid, bounds = words.solid, words.bounds

            def total(flags: np.ndarray, bounds: np.ndarray = bounds) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
                return sums[bounds[1:]] - sums[bounds[:-1]]

            bucket, text = _grams(words)
            size = len(bounds) - 1
            score = np.bincount(text, weights[bucket], minlength=size) / np.maximum(np.bincount(text, minlength=size), 1)
            columns = [
                np.diff(words.first),
                total(solid & ((words.data & 0xC0) != 0x80)),
                total(_SYMBOL[words.data]),
                np.array([_repeated_lines(x.as_py() or b"") for x in texts], np.int64),
                _repeated_words(words),
                score,
            ]
            rest = [part.column(i) for i in range(part.num_columns) if part.schema.names[i] != "text"]
            names = [x for x in part.schema.names if x != "text"] + [x.split()[0] for x in MEASURES.split(", ")]
            yield pa.RecordBatch.from_arrays([*rest, *(pa.array(x) for x in columns)], names=names)


def _measured(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """All columns of the rows but text, with the measures and whether the base rules reject the text."""
    carried = [x for x in rows.schema if x.name != "text"]
    measured = rows.mapInArrow(lambda x: _measure(x, weights), StructType([*carried, *StructType.fromDDL(MEASURES)]))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def measure(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and wording score of every document, and whether the base rules reject it."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return _measured(rows, weights).withColumnRenamed("key", key)


@dataclass
class QualityRules:
    """What judging needs: a weight for each bucket, and the lowest score that is kept."""

    weights: np.ndarray
    cut: float | None

    @property
    def _kept(self) -> Column:
        liked = F.lit(True) if self.cut is None else F.col("score") >= F.lit(self.cut)
        return ~F.col("base_failed") & liked

    def judge(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """All measures of every document, and kept: false if a base rule or the score rejects it."""
        return measure(docs, self.weights, key, text).withColumn("kept", self._kept)

    def keep(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """The kept documents with all their columns; each row is judged where it lies, by its own text."""
        rows = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
        return _measured(rows, self.weights).filter(self._kept).select("document.*")


def fit_quality_rules(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS, key: str = "doc_id", text: str = "text") -> QualityRules:
    """Learn the wording of documents labelled 1 against the whole corpus, then the cut.

    labels: the key and quality (1: trusted, 0: bad), for some documents. The trusted wording
    comes from about most_labels of them, chosen by the hash of their key (all, if there are
    fewer). The marks are then small enough to go to every task, so no text moves. The corpus
    side of the ratio counts every document, and the cut is found from all labels.
    """
    marks = stored(sample_labels(labels, most_labels, key), "marks")
    marked = docs.select(key, text).join(F.broadcast(marks), docs[key] == marks["_of"], "left")
    weights = fit_wording(marked, F.col("_quality") == 1, text)
    return QualityRules(weights, find_cut(docs, label_of_each(labels, key), weights, key, text))


def label_of_each(labels: DataFrame, key: str) -> DataFrame:
    """(_of, _quality) of all labelled keys; a key labelled twice counts as bad if one label says so."""
    known = labels.filter(F.col("quality").isNotNull() & F.col(key).isNotNull())
    return known.groupBy(F.col(key).alias("_of")).agg(F.min("quality").alias("_quality"))


def sample_labels(labels: DataFrame, most: int, key: str) -> DataFrame:
    """As label_of_each, for about so many keys."""
    known = labels.filter(F.col("quality").isNotNull() & F.col(key).isNotNull())
    share = min(1.0, most / max(1, known.count()))
    return label_of_each(known.filter(F.pmod(F.xxhash64(key), F.lit(HASH_STEPS)) < int(share * HASH_STEPS)), key)


def find_cut(docs: DataFrame, marks: DataFrame, weights: np.ndarray, key: str, text: str) -> float | None:
    """The score that best separates the marked documents, from a histogram of their scores.

    It is the middle of the scores between which the share of good documents kept plus the
    share of bad ones rejected is highest; documents that the base rules reject have no say.
    Every document is scored where it lies, and only keys and scores meet the marks.
    """
    rows = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("text"))
    step = F.round(F.col("score") * SCORE_STEPS).cast("int")
    scored = _measured(rows, weights).filter("not base_failed").select("_key", step.alias("step"))
    scores = scored.join(marks, scored["_key"] == marks["_of"]).groupBy("step")
    rows = sorted(scores.agg(F.sum((F.col("_quality") == 1).cast("long")), F.sum((F.col("_quality") == 0).cast("long"))).collect())
    table = np.array(rows, float).reshape(-1, 3)
    good, bad = table[:, 1], table[:, 2]
    if not good.sum() or not bad.sum():
        return None
    gain = np.cumsum(bad) / bad.sum() - np.cumsum(good) / good.sum()
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    if gain.max() <= 0 or best[-1] + 1 >= len(table):
        return None
    return float((table[best[0], 0] + table[best[-1] + 1, 0]) / 2 / SCORE_STEPS)
