"""Pack documents into fixed-length sequences by cutting-stock column generation.

A document's ids are cut into full sequences and a rest. The rests are packed whole, by
patterns that say how many rests of each length class share a sequence. A linear program
over the histogram of classes finds the patterns that need the fewest sequences; new
patterns are priced by a knapsack over the sequence length. The patterns that leave no
class unit free are rounded to whole numbers and filled with documents by their rank in
the order of length, so padding is under one unit for each document. What remains is laid
end to end and cut at sequence ends, the last stretch at powers of two, which need no padding.

The histogram has fewer rows than a sequence has positions, whatever the number of
documents, so the program is solved on the driver; everything else is done by tasks.

Defined cases: a null or empty text has only the end id; rows that repeat an id are packed
one by one; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.encoding import encoder
from ledgerspark.plans.workspace import stored

SPREAD = 256
UNIT = 8
GAP = 0.005
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack with repeats: the most valuable lengths that fit. values[n]: worth of length n."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = values[1 : room + 1] + best[room - 1 :: -1]
        last[room] = np.argmax(worth) + 1
        best[room] = worth[last[room] - 1]
    pattern, room = np.zeros(capacity + 1, np.int64), capacity
    while room:
        pattern[last[room]] += values[last[room]] > 0
        room -= last[room]
    return float(best[capacity]), pattern


def solve_patterns(demand: np.ndarray, capacity: int, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often each is cut in the linear program: (patterns by length, times).

    demand[n]: rests of length n. Ends once no solution can need fewer sequences by more
    than the gap.
    """
    lengths = np.flatnonzero(demand)
    fits = capacity // lengths
    patterns = np.diag(fits).astype(float)
    inverse = np.diag(1 / fits)
    times = demand[lengths] / fits
    for _ in range(50 * len(lengths)):
        price = inverse.sum(axis=0)
        values = np.zeros(capacity + 1)
        values[lengths] = np.maximum(price, 0)
        worth, found = best_pattern(values, capacity)
        if worth <= 1 + 1e-9 or values[lengths] @ demand[lengths] / worth >= times.sum() * (1 - gap):
            break
        column = inverse @ found[lengths]
        steps = np.where(column > 1e-9, times / np.where(column > 1e-9, column, 1), np.inf)
        out = int(np.argmin(steps))
        times = np.maximum(times - steps[out] * column, 0)
        times[out] = steps[out]
        inverse[out] /= column[out]
        column[out] = 0
        inverse -= np.outer(column, inverse[out])
        patterns[:, out] = found[lengths]
    whole = np.zeros((len(lengths), capacity + 1), np.int64)
    whole[:, lengths] = patterns.T.astype(np.int64)
    return whole, times


class Plan:
    """Where each rest goes, by its length and its rank among all rests of that length.

    Rests are numbered within their class in order of length, so the histogram alone tells
    the length of any of them, and with it every offset. A pattern serves a stretch of
    numbers in each class it uses; later numbers go to the stream of remains.
    """

    def __init__(self, demand: np.ndarray, capacity: int, unit: int = UNIT):
        """demand[n]: rests of length n, for n under the capacity."""
        self.capacity = capacity
        lengths = np.arange(capacity + 1)
        self.kind = -(-lengths // unit)
        room = capacity // unit
        low = np.searchsorted(self.kind, np.arange(room + 2))
        self.count = np.concatenate([[0], np.cumsum(demand)])  # rests shorter than each length
        self.total = np.concatenate([[0], np.cumsum(demand * lengths)])
        self.first = self.count[low]  # rests in smaller classes
        left = np.diff(self.first)
        self.served = np.zeros(room + 1, np.int64)
        self.uses: list[list[tuple[int, int, int]]] = []  # by pattern: class, first number, how many in each sequence
        self.stretches: list[list[tuple[int, int, int]]] = [[] for _ in range(room + 1)]  # by class: end number, pattern, place in it
        self.begin: list[int] = []  # first sequence of each pattern
        sequences = 0
        if left.any():
            patterns, times = solve_patterns(left, room)
            tight = patterns @ np.arange(room + 1) == room
            for i in np.argsort(np.floor(times) - times, kind="stable"):
                used = np.flatnonzero(patterns[i])
                each = patterns[i][used]
                often = min(int(np.ceil(times[i] - 1e-9)), int((left[used] // each).min())) if tight[i] else 0
                if often <= 0:
                    continue
                self.uses.append([(int(c), int(self.served[c]), int(n)) for c, n in zip(used, each, strict=True)])
                self.begin.append(sequences)
                self.served[used] += each * often
                left[used] -= each * often
                for place, c in enumerate(used):
                    self.stretches[c].append((int(self.served[c]), len(self.uses) - 1, place))
                sequences += often
        sizes = np.array([self._before(c, int(self.served[c]) + int(left[c])) - self._before(c, int(self.served[c])) for c in range(room + 1)])
        self.stream = np.cumsum(sizes) - sizes
        self.first_of_stream = sequences
        self.full, rest = divmod(int(sizes.sum()), capacity)
        bits = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        self.ends = self.full * capacity + np.cumsum(np.array(bits, np.int64))
        self.sequences = sequences + self.full + len(bits)

    def _before(self, kind: int, number: int) -> int:
        """Ids of the rests with smaller numbers, all smaller classes included."""
        at = int(self.first[kind]) + number
        length = min(int(np.searchsorted(self.count, at, side="right")) - 1, self.capacity)
        return int(self.total[length]) + (at - int(self.count[length])) * length

    def place(self, length: int, rank: int) -> Iterator[tuple[int, int, int]]:
        """Pieces of a rest: (length, sequence, offset)."""
        kind = int(self.kind[length])
        number = int(self.count[length] - self.first[kind]) + rank
        if number < self.served[kind]:
            _, pattern, place = next(x for x in self.stretches[kind] if number < x[0])
            _, first, each = self.uses[pattern][place]
            turn, slot = divmod(number - first, each)
            earlier = [(c, a + turn * n, n) for c, a, n in self.uses[pattern][:place]] + [(kind, first + turn * each, slot)]
            yield length, self.begin[pattern] + turn, sum(self._before(c, a + n) - self._before(c, a) for c, a, n in earlier)
            return
        at = int(self.stream[kind]) + self._before(kind, number) - self._before(kind, int(self.served[kind]))
        stop = at + length
        while at < stop:
            number, begin = divmod(at, self.capacity)
            begin, end = at - begin, at - begin + self.capacity
            if number >= self.full:
                i = int(np.searchsorted(self.ends, at, side="right"))
                number, begin, end = self.full + i, int(self.ends[i - 1]) if i else self.full * self.capacity, int(self.ends[i])
            yield min(stop, end) - at, self.first_of_stream + number, at - begin
            at = min(stop, end)


def _crc(ids: bytes, dtype: np.dtype) -> int:
    return zlib.crc32(np.frombuffer(ids, dtype).astype("<u4").tobytes())


def _cut(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Encode documents: checksums of their full sequences, and the ids of their rest."""
    encode = encoder(definition)
    end, step = np.array([end_id], encode.dtype).tobytes(), capacity * encode.width
    for batch in batches:
        tokens, sums, rests = [], [], []
        for text in batch.column(1):
            ids = encode.encode(text.as_py()) + end
            cut = len(ids) // step * step
            tokens.append(len(ids) // encode.width)
            sums.append([_crc(ids[i : i + step], encode.dtype) for i in range(0, cut, step)])
            rests.append(ids[cut:])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(tokens, pa.int64()), pa.array(sums, pa.list_(pa.int64())), pa.array(rests, pa.binary()), pa.array([encode.width] * len(tokens), pa.int32())],
            names=["id", "doc_tokens", "full", "rest", "width"],
        )


def _place(batches: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[pa.RecordBatch]:
    """All pieces of each document, its full sequences first."""
    for batch in batches:
        ids, out = [], []
        for row in batch.to_pylist():
            begin, dtype = 0, np.dtype(f"<u{row['width']}")
            for i, crc in enumerate(row["full"]):
                out.append((begin, plan.capacity, crc, row["doc_tokens"], plan.sequences + row["full_before"] + i, 0))
                begin += plan.capacity
            rest, at = row["rest"], 0
            if rest:
                for length, sequence, offset in plan.place(len(rest) // row["width"], row["rank"]):
                    size = length * row["width"]
                    out.append((begin, length, _crc(rest[at : at + size], dtype), row["doc_tokens"], sequence, offset))
                    begin, at = begin + length, at + size
            ids += [row["id"]] * (len(out) - len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(x, pa.int64()) for x in (zip(*out, strict=True) if out else [[]] * 6))], names=["id", *(x.split()[0] for x in PIECES.split(", "))])


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of every document and where each lies: its start in the document, length, sequence and offset.

    tokenizer: the tokenizer file's JSON. ids_crc32 is the CRC-32 of the piece's ids as unsigned
    32-bit integers; doc_tokens counts the document's ids with the end id.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    cut = rows.mapInArrow(lambda x: _cut(x, tokenizer, end_id, capacity), "id long, doc_tokens long, full array<long>, rest binary, width int")
    length = (F.octet_length("rest") / F.col("width")).cast("int")
    part = F.pmod(F.xxhash64("id", "rest"), F.lit(SPREAD)).cast("int")
    cut = stored(cut.withColumn("rest_length", length).withColumn("part", part), "cut")

    counts = cut.groupBy("rest_length", "part").agg(F.count("*").alias("documents"), F.sum(F.size("full")).alias("full_sequences"))
    counts = stored(counts, "lengths")
    demand, full = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for n, documents, sequences in counts.groupBy("rest_length").agg(F.sum("documents"), F.sum("full_sequences")).collect():
        demand[n], full[n] = documents, sequences
    demand[0] = 0
    plan = Plan(demand, capacity)

    earlier = Window.partitionBy("rest_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    longer = F.element_at(F.lit((np.cumsum(full) - full).tolist()), F.col("rest_length") + 1)
    before = counts.select(
        "rest_length", "part", F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("rank_before"),
        (longer + F.coalesce(F.sum("full_sequences").over(earlier), F.lit(0))).alias("sequences_before"),
    )
    here = Window.partitionBy("rest_length", "part").orderBy("id", "rest")
    ranked = cut.withColumn("rank", F.row_number().over(here) - 1)
    ranked = ranked.withColumn("full_here", F.coalesce(F.sum(F.size("full")).over(here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = ranked.join(before, ["rest_length", "part"]).select(
        "id", "doc_tokens", "full", "rest", "width", (F.col("rank") + F.col("rank_before")).alias("rank"), (F.col("full_here") + F.col("sequences_before")).alias("full_before")
    )
    return placed.mapInArrow(lambda x: _place(x, plan), f"id long, {PIECES}").withColumnRenamed("id", key)
