"""Near-duplicate documents by SimHash fingerprints, found around the words of a covering code.

A fingerprint's 64 bits are cut into three blocks. Two fingerprints that differ in at most
k bits differ in at most k // 3 bits of some block. Each block has a covering code: its
first 15 bits form a Hamming word, the others are free, so every value lies within one bit
of a code word, its anchor. A fingerprint has its home at that anchor, and visits every
anchor within one plus k // 3 bits; so the two meet where either has its home. Each anchor
compares its homes with its visitors; a task joins what is close into groups and passes on
one link for each member, never all pairs.

Defined cases: a null or empty text has fingerprint zero and is linked like any other;
equal fingerprints are one node, whatever their number; rows without an id link others like
any row, and a group of only such rows has a null component; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerspark.plans.workspace import stored

SEED = 42
BLOCKS = ((0, 21), (21, 21), (42, 22))
HAMMING_BITS = 15
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of each bit over the XXH64 hashes of the text's word shingles, repeats included."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words])
    n = max(1, len(words) - shingle + 1)
    begin = np.concatenate([[0], ends[: n - 1]]).tolist()
    end = (ends[-n:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(begin[i : i + (1 << 16)], end[i : i + (1 << 16)], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """The first column as it is, with the fingerprint of the text in the second."""
    for batch in batches:
        prints = np.array([fingerprint(x.as_py() or b"", shingle) for x in batch.column(1).cast(pa.binary())], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[batch.schema.names[0], "print"])


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Hamming syndrome of the lowest 15 bits: the exclusive or of the numbers (from 1) of the bits set."""
    out = np.zeros(len(values), np.uint64)
    for bit in range(HAMMING_BITS):
        out ^= ((values >> np.uint64(bit)) & np.uint64(1)) * np.uint64(bit + 1)
    return out


def _flips(bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All changes of up to so many bits of a block, by the syndrome they cancel."""
    masks = np.array([sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(bits), r)], np.uint64)
    return masks, _syndromes(masks)


def _anchors(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint at its home anchors and at all others within the radius."""
    radius = 1 + distance // len(BLOCKS)
    flips = {bits: _flips(bits, radius) for _, bits in BLOCKS}
    for batch in batches:
        for part in (batch.slice(i, 20_000) for i in range(0, batch.num_rows, 20_000)):
            prints = part.column(0).to_numpy().view(np.uint64)
            rows, anchors, homes = [], [], []
            for number, (low, bits) in enumerate(BLOCKS):
                value = (prints >> np.uint64(low)) & np.uint64((1 << bits) - 1)
                syndrome = _syndromes(value)
                masks, cancels = flips[bits]
                for s in range(HAMMING_BITS + 1):
                    own, near = np.flatnonzero(syndrome == s), masks[cancels == s]
                    rows.append(np.repeat(own, len(near)))
                    anchors.append((value[own][:, None] ^ near[None, :]).ravel() | np.uint64(number << 32))
                    home = np.uint64(1 << (s - 1) if s else 0)
                    homes.append(np.tile(near == home, len(own)))
            row = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(anchors).view(np.int64)), pa.array(prints[row].view(np.int64)), pa.array(np.concatenate(homes))],
                names=["anchor", "print", "home"],
            )


class Groups:
    """Union of numbered nodes; the smallest number stands for its group."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.parent[a], self.parent[b]
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.parent, b, a)
            while (up := self.parent[self.parent] != self.parent).any():
                self.parent[up] = self.parent[self.parent[up]]


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare homes with visitors at each anchor of a partition; give a link for each fingerprint that has a smaller partner."""
    filled = [x for x in batches if x.num_rows]
    if not filled:
        return
    table = pa.Table.from_batches(filled)
    anchor, seen, home = (table.column(i).to_numpy() for i in range(3))
    order = np.argsort(anchor, kind="stable")
    anchor, seen, home = anchor[order], seen[order], home[order]
    nodes, number = np.unique(seen, return_inverse=True)
    seen = seen.view(np.uint64)
    at = np.flatnonzero(home)
    low, high = np.searchsorted(anchor, anchor[at]), np.searchsorted(anchor, anchor[at], side="right")
    pairs = np.cumsum(high - low)
    groups = Groups(len(nodes))
    done = 0
    while done < len(at):
        upto = max(done + 1, int(np.searchsorted(pairs, (pairs[done - 1] if done else 0) + PAIRS_AT_ONCE)))
        part = slice(done, upto)
        size = (high - low)[part]
        left = np.repeat(at[part], size)
        right = np.arange(len(left)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low[part], size)
        near = np.bitwise_count(seen[left] ^ seen[right]) <= distance
        groups.join(number[left[near]], number[right[near]])
        done = upto
    linked = np.flatnonzero(groups.parent != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[groups.parent[linked]])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: (node, component), for links a > b.

    Each round ties every node's larger neighbours, then its smaller ones, to the smallest
    of them, until the links are stars around the smallest nodes.
    """
    links = stored(links.distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(own, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
        links = stored(smaller.filter("a > b").distinct(), "links")


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """The table of distinct fingerprints (column print) with the smallest one that each is linked to, as component."""
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = prints.select("print").mapInArrow(lambda x: _anchors(x, distance), "anchor long, print long, home boolean")
    reached = components(placed.repartition(parts, "anchor").mapInArrow(lambda x: _compare(x, distance), "a long, b long"))
    linked = prints.join(reached, prints["print"] == reached["node"], "left")
    return linked.withColumn("component", F.coalesce("component", "print")).drop("node")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every document and the smallest id in its group: (key, fingerprint, component_id).

    shingle: words in a shingle; distance: most differing bits of two linked fingerprints.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    prints = stored(rows.mapInArrow(lambda x: _fingerprints(x, shingle), "id long, print long"), "fingerprints")
    linked = link_fingerprints(prints.groupBy("print").agg(F.min("id").alias("least")), distance)
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    group = linked.join(least, "component").select("print", "component_id")
    return prints.join(group, "print").select(F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group with all its columns: the one with the smallest id, or any if no row of the group has one.

    Rows are told apart by a number of their own, so a missing or shared id costs none of them.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    schema = StructType([rows.schema["document"], StructField("print", LongType())])
    printed = rows.mapInArrow(lambda x: _fingerprints(x, shingle), schema)
    numbered = stored(printed.withColumns({"id": F.col("document")[key], "row": F.monotonically_increasing_id()}), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    linked = link_fingerprints(numbered.groupBy("print").agg(first.alias("first")), distance)
    stays = linked.groupBy("component").agg(F.min("first")["row"].alias("row"))
    return numbered.join(stays, "row", "left_semi").select("document.*")
