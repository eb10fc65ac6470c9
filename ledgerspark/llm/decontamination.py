"""Find passages of benchmark items in documents, by winnowed fingerprints.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. An
item's passages are its windows of 10 words; a shorter item is one passage. Of the hashes
of half as many words that lie in a window, the smallest is its fingerprint. Neighbouring
windows mostly have the same one, and equal windows always do, so every shared passage is
found wherever it stands.

Documents are read once. Their fingerprints are looked up in a table of bits of bounded
size that holds those of the benchmark, and around a hit the words themselves are joined to
the benchmark's passages. What is shuffled grows with the hits. If the benchmark is so
large that the bits fill up, more windows are compared, with the same result.

Defined cases: a null text has no words, and no hits; an item without words is in no
document; items without an id mark words but are not listed; rows that repeat are judged
alike; empty tables give no rows or no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.words import Words, chunks
from ledgerspark.plans.workspace import stored

WINDOW_WORDS = 10
BITS_EACH = 1024  # bits for each fingerprint of the benchmark
MOST_BITS = 1 << 28
BUCKET_BITS = 1 << 15  # Spark's bitmaps have so many bits

_GAP = np.ones(256, bool)
_GAP[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), _GAP)


def fingerprints(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every window of so many words that lies in one text."""
    gram = (size + 1) // 2
    begin, hashes = words.windows(gram)
    least = np.full(len(words.start), np.iinfo(np.uint64).max)
    least[begin] = hashes
    covered = 1
    while covered < size - gram + 1:
        step = min(covered, size - gram + 1 - covered)
        least[:-step] = np.minimum(least[:-step], least[step:])
        covered += step
    last = np.repeat(words.first[1:], np.diff(words.first)) - size
    begin = np.flatnonzero(np.arange(len(words.start)) <= last)
    return begin, least[begin]


def _passage(words: Words, begin: int, size: int) -> str:
    spelled = zip(words.start[begin : begin + size].tolist(), words.end[begin : begin + size].tolist(), strict=True)
    return b" ".join(words.data[a:b].tobytes() for a, b in spelled).decode()


def _item_passages(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            words = _words(part.column("text"))
            counts = np.diff(words.first)
            for size in np.unique(np.minimum(counts[counts > 0], most)).tolist():
                begin, prints = fingerprints(words, size)
                text = words.text_of[begin]
                own = (counts[text] == size) | (size == most)
                begin, prints, text = begin[own], prints[own], text[own]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item").take(pa.array(text)), pa.array(np.full(len(begin), size, np.int32)), pa.array(prints.view(np.int64)),
                     pa.array([_passage(words, x, size) for x in begin.tolist()], pa.string())],
                    names=["item", "size", "print", "passage"],
                )


def _places(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each fingerprint; bits is a power of two."""
    mask = np.uint64(bits - 1)
    return (prints & mask).astype(np.int64), (prints >> np.uint64(32) & mask).astype(np.int64)


def fingerprint_bits(passages: DataFrame) -> np.ndarray:
    """A table of bits, 32 MB at most, in which both bits of every fingerprint are set."""
    wanted = BITS_EACH * passages.agg(F.approx_count_distinct("print")).first()[0]
    bits = min(MOST_BITS, max(BUCKET_BITS, 1 << int(wanted).bit_length()))
    both = F.array(F.col("print").bitwiseAND(bits - 1), F.shiftrightunsigned("print", 32).bitwiseAND(bits - 1))
    place = passages.select(F.explode(both).alias("place"))
    rows = place.groupBy(F.floor(F.col("place") / BUCKET_BITS).alias("bucket")).agg(F.bitmap_construct_agg(F.col("place") % BUCKET_BITS))
    table = np.zeros((bits // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for bucket, bitmap in rows.collect():
        table[bucket] = np.frombuffer(bitmap, np.uint8)
    return table.ravel()


def _candidates(batches: Iterator[pa.RecordBatch], sizes: list[int], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every document's word count, and its windows whose fingerprint the benchmark may have."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int32()), ("passage", pa.string())]))
    for batch in batches:
        for part in chunks(batch):
            words = _words(part.column("text"))
            found: list[list[dict]] = [[] for _ in range(part.num_rows)]
            text_of = words.text_of
            for size in sizes:
                begin, prints = fingerprints(words, size)
                known = np.ones(len(begin), bool)
                for place in _places(prints, 8 * len(table)):
                    known &= table[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
                for at in begin[known].tolist():
                    text = text_of[at]
                    found[text].append({"start": at - words.first[text], "size": size, "passage": _passage(words, at, size)})
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(np.diff(words.first), pa.int64()), pa.array(found, kind)], names=["key", "n_words", "found"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """(key, n_words, spans, items) of every document.

    spans: start (word number from 0) and length of each stretch of words that benchmark
    passages cover; items: ids, as text, of the items with a passage in the document.
    """
    passages = stored(
        benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
        .mapInArrow(lambda x: _item_passages(x, window), "item string, size int, print long, passage string"), "passages")
    sizes = [row[0] for row in passages.select("size").distinct().collect()]
    table = fingerprint_bits(passages)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_words long, found array<struct<start: long, size: int, passage: string>>"
    scanned = stored(rows.mapInArrow(lambda x: _candidates(x, sizes, table), schema).withColumn("row", F.monotonically_increasing_id()), "candidates")

    # Each passage has a number; documents with the same passages get their items from one list of these.
    numbered = stored(passages.select("passage").distinct().withColumn("number", F.monotonically_increasing_id()), "numbered")
    owners = passages.filter("item is not null").join(numbered, "passage").select("number", "item").distinct()
    hits = scanned.select("row", F.inline("found")).join(numbered, "passage").select("row", "start", (F.col("start") + F.col("size")).alias("end"), "number")
    in_order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    hits = hits.withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1))
    hits = hits.withColumn("span", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = hits.groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("number").alias("numbers"))
    leaks = spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("numbers")))).alias("numbers"),
    )
    leaks = stored(leaks, "leaks")
    lists = leaks.select("numbers").distinct().select("numbers", F.explode("numbers").alias("number"))
    items = lists.join(owners, "number").groupBy("numbers").agg(F.array_sort(F.collect_set("item")).alias("items"))
    named = leaks.join(items, "numbers", "left").select("row", "spans", "items")
    none = F.array().cast("array<struct<start: long, length: long>>")
    return scanned.join(named, "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("spans", none).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
