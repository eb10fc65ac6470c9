"""Remove word passages that occur more than once in a corpus, found by fixed-block anchors.

Every text is a reference and a probe. As a reference it is cut into blocks of w words
that do not overlap; as a probe it offers each of its rolling windows of w words. With
w = (n + 1) // 2, any passage of n words holds a whole block of every text that it is in,
so a repeat of n words or more always has an anchor: a block equal to a window elsewhere.
Around its anchors a text is extended: all its windows of n words there are compared by
64-bit hash with those around other anchors, and the union of the repeated ones is the
text's share of the maximal repeats.

Hashes go to tasks by value, and answers back by stretch of input, as packed arrays. Of equal hashes in one stretch of the
input only one is sent, so a passage that a third of all texts share burdens no task.

Defined cases: a null text has no words; a text with fewer than n words keeps all; rows
that repeat are texts of their own, so each loses what it shares with the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import Words, chunks
from ledgerspark.plans.workspace import stored

SENT = "bucket int, stretch long, hashes binary, blocks binary, ids array<long>, sums array<long>, counts array<int>, places binary"
ANSWERED = "stretch long, ids array<long>, sums array<long>, counts array<int>, places binary"
FOUND = "id long, sum long, low int, high int, places binary"
SEND_BYTES = 8_000_000


def _planes(x: np.ndarray) -> bytes:
    """An array's bytes by significance, which compress well where high bytes repeat."""
    return x.view(np.uint8).reshape(len(x), -1).T.tobytes()


def _from_planes(data: bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def _send(batches: Iterator[pa.RecordBatch], width: int, stride: int, buckets: int, dtype: str) -> Iterator[pa.RecordBatch]:
    """Windows of so many words by bucket of their hash; every stride-th of a text is a block.

    Windows whose hash comes again in the same stretch of input are repeats already: one of
    them is sent with the mark 2, the others go along without their hash.
    """
    for batch in batches:
        for part in chunks(batch, size=SEND_BYTES):
            words = Words(part.column("text"))
            begin, hashes = words.windows(width)
            text = words.text_of[begin]
            place = begin - words.first[text]
            if "low" in part.schema.names:
                low, high = (part.column(x).to_numpy() for x in ("low", "high"))
                near = (place >= low[text]) & (place <= high[text])
                hashes, text, place = hashes[near], text[near], place[near]
            if not len(hashes):
                continue
            order = np.argsort(hashes, kind="stable")
            same = hashes[order[1:]] == hashes[order[:-1]]
            again, twin = np.zeros(len(order), bool), np.zeros(len(order), bool)
            again[order[1:]] = same
            twin[order[:-1]] = same
            bucket = np.where(again, text % buckets, (hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            mark = (place % stride == 0).astype(np.uint8) | (twin & ~again).astype(np.uint8) << 1
            ids, sums = part.column("id"), part.column("sum")
            rank = np.argsort((2 * bucket + again).astype(np.uint32), kind="stable")
            ends = np.flatnonzero(np.diff(2 * bucket[rank] + again[rank], append=-1)) + 1
            stretch = int(np.bitwise_xor.reduce(hashes).view(np.int64))
            rows, start = [], 0
            for end in ends.tolist():
                own = rank[start:end]
                start = end
                texts, counts = np.unique(text[own], return_counts=True)
                known = again[own[0]]
                rows.append((
                    int(bucket[own[0]]), stretch, b"" if known else hashes[own].astype(dtype).tobytes(), b"" if known else mark[own].tobytes(),
                    ids.take(pa.array(texts)).to_pylist(), sums.take(pa.array(texts)).to_pylist(), counts.tolist(), _planes(place[own].astype("<u4")),
                ))
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["bucket", "stretch", "hashes", "blocks", "ids", "sums", "counts", "places"])


def _match(batches: Iterator[pa.RecordBatch], dtype: str) -> Iterator[pa.RecordBatch]:
    """Windows that meet an equal block elsewhere, by text."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    sent = [row for row in rows if row["hashes"]]
    hashes = np.concatenate([np.frombuffer(row["hashes"], dtype) for row in sent] or [np.zeros(0, dtype)])
    marks = np.concatenate([np.frombuffer(row["blocks"], np.uint8) for row in sent] or [np.zeros(0, np.uint8)])
    hit = np.zeros(len(hashes), bool)
    if len(hashes):
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]]))
        size = np.diff(first, append=len(order))
        marked = np.bitwise_or.reduceat(marks[order], first)
        hit[order] = np.repeat((marked & 2 > 0) | (size > 1) & (marked & 1 > 0), size)
    at = 0
    for row in rows:
        places, counts = _from_planes(row["places"], "<u4"), np.array(row["counts"])
        keep = np.ones(len(places), bool)
        if row["hashes"]:
            keep = hit[at : at + len(places)]
            at += len(places)
        if keep.any():
            text = np.repeat(np.arange(len(counts)), counts)[keep]
            own, counts = np.unique(text, return_counts=True)
            ids, sums = ([row[x][i] for i in own.tolist()] for x in ("ids", "sums"))
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            answer = [row["stretch"], ids, sums, counts.tolist(), _planes(places[keep])]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(answer, kinds, strict=True)], names=["stretch", "ids", "sums", "counts", "places"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the answers for each text together, whatever task they came from."""
    filled = [x for x in batches if x.num_rows]
    if not filled:
        return
    table = pa.Table.from_batches(filled)
    ids, sums, counts = (pa.concat_arrays([y.flatten() for y in table.column(x).chunks]) for x in ("ids", "sums", "counts"))
    places = np.concatenate([_from_planes(x.as_py(), "<u4") for x in table.column("places")])
    parts = np.concatenate([[0], np.cumsum(counts.to_numpy())])
    order = pa.table({"id": ids, "sum": sums, "row": np.arange(len(ids))}).sort_by([("id", "ascending"), ("sum", "ascending"), ("row", "ascending")])
    rows: list[tuple] = []
    last = None
    for key in zip(order["id"].to_pylist(), order["sum"].to_pylist(), order["row"].to_pylist(), strict=True):
        own = places[parts[key[2]] : parts[key[2] + 1]]
        if key[:2] != last:
            rows.append((*key[:2], []))
            last = key[:2]
        rows[-1][2].append(own)
    joined = [np.sort(np.concatenate(x[2])) for x in rows]
    yield pa.RecordBatch.from_arrays(
        [pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.int64()),
         pa.array([int(x[0]) for x in joined], pa.int32()), pa.array([int(x[-1]) for x in joined], pa.int32()), pa.array([x.tobytes() for x in joined], pa.binary())],
        names=["id", "sum", "low", "high", "places"],
    )


def _repeats(texts: DataFrame, width: int, stride: int, dtype: str) -> DataFrame:
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = texts.mapInArrow(lambda x: _send(x, width, stride, buckets, dtype), SENT)
    answered = sent.repartitionById(buckets, F.col("bucket")).mapInArrow(lambda x: _match(x, dtype), ANSWERED)
    return answered.repartition(buckets, "stretch").mapInArrow(_gather, FOUND)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


KEPT = "id long, sum long, text string, low int, high int, n_words long, n_removed long, kept string"


def _set_aside(batches: Iterator[pa.RecordBatch], summary: bool) -> Iterator[pa.RecordBatch]:
    """Finish the texts without anchors; the others keep their text for the next step."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            words = (row["text"] or "").encode().split()
            open_ = row["low"] is not None
            kept = None if open_ else _digest(words) if summary else b" ".join(words).decode()
            out.append((row["id"], row["sum"], row["text"] if open_ else None, row["low"], row["high"], len(words), 0, kept))
        yield _kept_batch(out)


def _kept_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in KEPT.split(", ")])


def _remove(batches: Iterator[pa.RecordBatch], width: int, summary: bool) -> Iterator[pa.RecordBatch]:
    """Drop the words that repeated windows cover."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            words = row["text"].encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            for places in row["covered"] or []:
                at = np.frombuffer(places, "<u4").astype(np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + width, -1)
            stays = np.cumsum(change[:-1]) == 0
            kept = [*compress(words, stays.tolist())]
            out.append((row["id"], row["sum"], None, None, None, len(words), len(words) - len(kept), _digest(kept) if summary else b" ".join(kept).decode()))
        yield _kept_batch(out)


def remove_repeats(docs: DataFrame, width: int = 35, summary: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words of passages of at least `width` words that also start elsewhere.

    Gives (key, n_words, n_removed, kept): the kept words joined by single spaces, or their
    SHA-256 in hexadecimal if only a summary is wanted.
    """
    anchor = (width + 1) // 2
    texts = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("sum"), F.col(text).alias("text"))
    anchors = _repeats(texts, anchor, anchor, "<u4")
    around = anchors.groupBy("id", "sum").agg((F.min("low") - (width - anchor)).alias("low"), F.max("high").alias("high"))

    def with_(rows: DataFrame, more: DataFrame, how: str) -> DataFrame:
        more = more.withColumnsRenamed({"id": "of_id", "sum": "of_sum"})
        return rows.join(more, rows["id"].eqNullSafe(more["of_id"]) & (rows["sum"] == more["of_sum"]), how).drop("of_id", "of_sum")

    aside = stored(with_(texts, around, "left").mapInArrow(lambda x: _set_aside(x, summary), KEPT), "anchored")
    open_ = aside.filter("low is not null").select("id", "sum", "text", "low", "high")
    covered = _repeats(open_, width, 1, "<u8").groupBy("id", "sum").agg(F.collect_list("places").alias("covered"))
    removed = with_(open_.drop("low", "high"), covered, "left").mapInArrow(lambda x: _remove(x, width, summary), KEPT)
    done = aside.filter("low is null").unionByName(removed)
    return done.select(F.col("id").alias(key), "n_words", "n_removed", "kept")
