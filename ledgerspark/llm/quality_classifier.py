"""Quality score from compression: is a text cheaper to write with good or with bad text at hand?

Two zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad. Every whole text is compressed with each, block by block so that the
dictionary matters throughout. The difference of the compressed sizes over the text's
length is turned into a probability by a logistic curve, fitted on labelled texts that
the dictionaries were not built from.

Defined cases: a null or empty text has difference 0; if labels of one kind are missing,
every score is the share of good labels (0.5 without any); an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_SAMPLES = 1500
SAMPLE_BLOCKS = 10
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 2048
LEVEL = 3


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; samples too few to train on serve whole, as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)


def spread_blocks(text: bytes) -> bytes:
    """A text of up to SAMPLE_BLOCKS blocks as it is; of a longer one, as many blocks from all over it."""
    blocks = -(-len(text) // BLOCK_BYTES)
    if blocks <= SAMPLE_BLOCKS:
        return text
    chosen = np.linspace(0, blocks - 1, SAMPLE_BLOCKS).astype(int).tolist()
    return b"".join(text[i * BLOCK_BYTES : (i + 1) * BLOCK_BYTES] for i in chosen)


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [spread_blocks(x.as_py() or b"") for x in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["key", "sample"])


@dataclass
class CompressionClassifier:
    """Dictionaries of good and bad text, and the logistic curve over their difference."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    level: float = 0.0

    def differences(self, texts: Iterator[bytes]) -> np.ndarray:
        """Bytes that a text costs more with the bad dictionary, for each byte of it."""
        both = []
        for data in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            both.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False).compress)
        bad, good = both
        out = []
        for text in texts:
            blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
            out.append(sum(len(bad(x)) - len(good(x)) for x in blocks) / max(1, len(text)))
        return np.array(out)

    def probability(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.level, -30, 30)))

    def _differences(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = self.differences(x.as_py() or b"" for x in batch.column(1).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["key", "difference"])

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() or b"" for x in batch.column(1).cast(pa.binary()))
            scores = self.probability(self.differences(texts) if self.good and self.bad else np.zeros(batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["key", "score"])

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """(key, score) of every document; higher: more likely good."""
        rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        return rows.mapInArrow(self._score, "key long, score double").withColumnRenamed("key", key)


def fit_curve(differences: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve, by Newton steps with a slight pull to zero."""
    scale = max(float(np.std(differences)), 1e-9)
    x = np.stack([differences / scale, np.ones(len(differences))], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (good - p) - 1e-3 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_classifier(docs: DataFrame, labels: DataFrame, learn_from: Column, most_samples: int = MOST_SAMPLES, key: str = "doc_id", text: str = "text") -> CompressionClassifier:
    """Fit on a sample of labelled documents.

    labels: the key and quality (1: good, 0: bad); learn_from: which of their rows may be
    used. At most most_samples documents of each kind are used, chosen by the hash of their
    key. Every second one builds the dictionaries, from blocks spread over its whole text, of
    which SAMPLE_BLOCKS at most are fetched. The others fit the curve; tasks compare their
    whole texts and return one number each. Of rows that share a key, one counts.
    """
    usable = labels.filter(learn_from & F.col("quality").isin(0, 1)).select(key, "quality").distinct()
    chosen: dict[int, int] = {}
    for kind in (0, 1):
        rows = usable.filter(F.col("quality") == kind).orderBy(F.xxhash64(key), key).limit(most_samples).collect()
        chosen |= {row[0]: kind for row in rows}
    present = {row[0] for row in docs.filter(F.col(key).isin([*chosen])).select(key).distinct().collect()} if chosen else set()
    if not present:
        return CompressionClassifier(b"", b"")

    def texts_of(keys: list[int]) -> DataFrame:
        return docs.filter(F.col(key).isin(keys)).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    halves = [[x for kind in (0, 1) for x in sorted(k for k in present if chosen[k] == kind)[start::2]] for start in (0, 1)]
    samples = texts_of(halves[0]).mapInArrow(_samples, "key long, sample binary").groupBy("key").agg(F.min("sample")).collect()
    kinds = [[bytes(x) for k, x in sorted(samples) if x and chosen[k] == kind] for kind in (0, 1)]
    if not all(kinds):
        share = (sum(chosen[k] for k in present) + 1) / (len(present) + 2)
        return CompressionClassifier(b"", b"", 0.0, float(np.log(share / (1 - share))))
    model = CompressionClassifier(_dictionary(kinds[1]), _dictionary(kinds[0]))
    measured = texts_of(halves[1] or halves[0]).mapInArrow(model._differences, "key long, difference double").groupBy("key").agg(F.min("difference")).collect()
    model.slope, model.level = fit_curve(np.array([x for _, x in sorted(measured)]), np.array([chosen[k] for k, _ in sorted(measured)]))
    return model
