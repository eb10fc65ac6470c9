"""Find words that repeat with a fixed period, as in stuck or looping text, and collapse them.

A run is a longest stretch of words in which words `period` apart are equal, the period
being the smallest one; it has at least 6 words and at least 4 periods. So each of its words
occurs 4 times in it. A word that occurs less often in a segment of a text belongs to no run
there and splits the segment; the parts are counted and split again until nothing changes.
Few words survive in ordinary text.

What survives is scanned for lags. For lags from Q up to 2 Q, a run holds a position that
Q divides near its start, from where 2 Q words equal those one period later. So one hash
for each such position, compared with those of the Q lags, finds the period, at a cost of
the segment's length for each doubling of Q. The words themselves are then compared at the
lags found.

Defined cases: a null or empty text has no words and no runs; equal rows are judged alike;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import Words, chunks, mix, powers

LEAST_WORDS = 6
LEAST_PERIODS = 4
COMPARED = 1 << 20  # hashes compared at once

RUN = "struct<start: long, length: long, period: long>"


def surviving_segments(words: Words) -> list[tuple[int, int]]:
    """Stretches of words, each in one text, in which every word occurs often enough for a run."""
    at, segment = np.arange(len(words.start)), words.text_of
    done = []
    while len(at):
        _, same, counts = np.unique(words.hash[at] ^ mix(segment.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
        often = counts[same] >= LEAST_PERIODS
        split = np.zeros(segment[-1] + 1, bool)
        split[segment[~often]] = True
        stable = ~split[segment]
        if stable.any():
            own = at[stable]
            edge = np.flatnonzero(np.diff(segment[stable], prepend=-1))
            done += zip(own[edge].tolist(), (own[np.append(edge[1:], len(own)) - 1] + 1).tolist(), strict=True)
        open_ = often & ~stable
        at, segment = at[open_], segment[open_]
        if len(at):
            segment = np.cumsum(np.concatenate([[0], (np.diff(at) > 1) | (np.diff(segment) > 0)]))
            long = np.bincount(segment)[segment] >= LEAST_WORDS
            at, segment = at[long], segment[long]
    return [(begin, end) for begin, end in done if end - begin >= LEAST_WORDS]


def possible_periods(codes: np.ndarray) -> list[int]:
    """Ascending lags that include the period of every run among the word codes."""
    n, found = len(codes), set()
    up, down = powers(n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * up[:n], dtype=np.uint64)])
    least = 1
    while LEAST_PERIODS * least <= n:
        width = 2 * least
        places = n - width + 1
        hashes = np.zeros(places + width, np.uint64)
        hashes[:places] = mix((sums[width:] - sums[:places]) * down[:places]) | np.uint64(1)
        anchors = np.arange(0, places - least, least)
        for i in range(0, len(anchors), max(1, COMPARED // least)):
            own = anchors[i : i + max(1, COMPARED // least)]
            equal = hashes[np.minimum(own[:, None] + np.arange(least, width), len(hashes) - 1)] == hashes[own, None]
            found |= {*(equal.argmax(1)[equal.any(1)] + least).tolist()}
        least = width
    return sorted(found)


def runs_in(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs among the word codes."""
    found: dict[tuple[int, int], int] = {}
    for lag in possible_periods(codes):
        equal = np.concatenate([[False], codes[lag:] == codes[:-lag], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        begin, length = edges[::2], edges[1::2] - edges[::2] + lag
        long = length >= max(LEAST_WORDS, LEAST_PERIODS * lag)
        for run in zip(begin[long].tolist(), length[long].tolist(), strict=True):
            found.setdefault(run, lag)
    return [(*run, period) for run, period in found.items()]


def _collapse(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            words = Words(part.column("text"))
            text_of = words.text_of
            runs: list[list[tuple]] = [[] for _ in range(part.num_rows)]
            for begin, end in surviving_segments(words):
                spelled = [words.data[a:b].tobytes() for a, b in zip(words.start[begin:end].tolist(), words.end[begin:end].tolist(), strict=True)]
                numbers = {x: i for i, x in enumerate({*spelled})}
                text = text_of[begin]
                shift = int(begin - words.first[text])
                runs[text] += [(shift + start, length, period) for start, length, period in runs_in(np.array([numbers[x] for x in spelled]))]
            kept = []
            for text, own in zip(part.column("text"), runs, strict=True):
                left = (text.as_py() or "").encode().split()
                if own:
                    own.sort(key=lambda run: (run[0], run[2]))
                    stays = np.ones(len(left), bool)
                    for start, length, period in own:
                        stays[start + period : start + length] = False
                    left = [left[i] for i in np.flatnonzero(stays).tolist()]
                kept.append(b" ".join(left).decode())
            found = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs], kind)
            yield pa.RecordBatch.from_arrays([part.column("key"), found, pa.array(kept, pa.string())], names=["key", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, collapsed) of every document.

    runs: start (word number from 0), length and period in words of every run, by start, then
    period; collapsed: the text with only the first period of each run, words joined by single spaces.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, runs array<{RUN}>, collapsed string"
    return rows.mapInArrow(lambda x: _collapse(x, kind), schema).withColumnRenamed("key", key)
