"""A trie of conversations: every distinct sequence of first turns is a node.

It shows how many conversations share a beginning, and how much repeated text a training
run saves if it reads shared beginnings once.

Conversations are sorted by id and cut into shards of bounded size. In a shard, 128-bit
digests of all beginnings are enumerated, and a minimal perfect hash gives each distinct one
a slot, verified by the whole digest. Counts are scattered into flat arrays by slot. Each
node belongs to its smallest member, and only the shard of that member carries the node's
own values to the slots of its parents, deepest first. Sums over all shards then give the
whole tree, so a beginning that a third of all conversations share is one row of each shard.

Defined cases: a null role or text is empty; turns come by number, null first, and equal
numbers in a fixed order of their text's hash; turns without a conversation id are left
out, as they belong to none; repeated rows are turns of their own; no conversations, no
nodes. A task holds one conversation's turns at once, as 40 bytes each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.token_store import PerfectHash
from ledgerspark.llm.words import mix, powers
from ledgerspark.plans.workspace import stored

SHARD_TURNS = 1_000_000
LOCAL = "shard long, slot long, parent long, depth long, high long, low long, members long, first long, size long, inner boolean, ends array<long>"
SUMMED = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


@dataclass
class Trie:
    """nodes: a row for each node, named by its smallest member and depth.

    (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes); the last
    two cover the node's subtree, itself included.
    ends: (conv_id, depth, first, members): ids of the conversations that end at a node,
    ascending, in pieces whose ranges do not overlap; first: a piece's first id.
    """

    nodes: DataFrame
    ends: DataFrame


def _shards(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Tables of at least so many rows that hold whole conversations."""
    held: list[pa.RecordBatch] = []
    rows = 0
    wanted = least
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= wanted:
            table = pa.Table.from_batches(held)
            ids = table["conv"].to_numpy()
            cut = int(np.searchsorted(ids, ids[-1]))
            if cut:
                yield table[:cut]
            held, rows = table[cut:].to_batches(), len(ids) - cut
            wanted = max(least, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held)


def slots_of(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A number from 0 for each 128-bit digest, the same for equal ones, without gaps."""
    salt = np.uint64(0)
    while True:
        keys = high ^ mix(low + salt)
        distinct = np.unique(keys)
        slot = PerfectHash.build(distinct)(keys)
        known = np.empty((2, len(distinct)), np.uint64)
        known[:, slot] = high, low
        if (known[0][slot] == high).all() and (known[1][slot] == low).all():
            return slot
        salt += np.uint64(1)


def _enumerate(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The distinct beginnings in each shard."""
    for table in _shards(batches, shard_turns):
        ids, of = np.unique(table["conv"].to_numpy(), return_inverse=True)
        turn = table["is_turn"].to_numpy()
        of, n = of[turn], len(ids)
        counts = np.bincount(of, minlength=n)
        first = np.cumsum(counts) - counts
        place = np.arange(len(of)) - first[of]
        up, _ = powers(int(counts.max()) + 1)
        digests = []
        for name in ("high", "low"):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[name].to_numpy()[turn].view(np.uint64) * up[place], dtype=np.uint64)])
            digests.append(np.concatenate([np.zeros(n, np.uint64), mix(sums[1:] - sums[first[of]] + place.astype(np.uint64) + np.uint64(1))]))
        slot = slots_of(*digests)
        nodes = int(slot.max()) + 1
        own = np.arange(len(of)) + n  # entries of the turns, after one entry for each root
        above = np.where(place == 0, of, own - 1)

        parent, inner = np.full(nodes, -1), np.zeros(nodes, bool)
        parent[slot[own]] = slot[above]
        inner[slot[above]] = True
        depth, size, high, low = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64), np.zeros(nodes, np.uint64), np.zeros(nodes, np.uint64)
        depth[slot[own]] = place + 1
        size[slot[own]] = table["size"].to_numpy()[turn]
        high[slot], low[slot] = digests
        smallest = np.full(nodes, np.iinfo(np.int64).max)
        np.minimum.at(smallest, slot, np.concatenate([ids, ids[of]]))
        last = slot[np.where(counts == 0, np.arange(n), n + first + counts - 1)]
        ending = np.concatenate([[0], np.cumsum(np.bincount(last, minlength=nodes))])
        ends = pa.ListArray.from_arrays(pa.array(ending, pa.int32()), pa.array(ids[np.argsort(last, kind="stable")]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(nodes, ids[0])), pa.array(np.arange(nodes)), pa.array(parent), pa.array(depth), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
             pa.array(np.bincount(slot)), pa.array(smallest), pa.array(size), pa.array(inner), ends],
            names=["shard", "slot", "parent", "depth", "high", "low", "members", "first", "size", "inner", "ends"],
        )


def _accumulate(table: pa.Table) -> pa.Table:
    """Carry a shard's own values up through the parents' slots, deepest nodes first."""
    slot = table["slot"].to_numpy()
    a = {name: np.empty_like(x := table[name].to_numpy()) for name in ("parent", "depth", "conv_id", "members", "size", "mine", "leaf")}
    for name in a:
        a[name][slot] = table[name].to_numpy()
    parent, mine = a["parent"], a["mine"]
    children = np.bincount(parent[mine & (parent >= 0)], minlength=len(slot))
    leaves = (mine & a["leaf"]).astype(np.int64)
    saved = np.where(mine, (a["members"] - 1) * a["size"], 0)
    by_depth = np.argsort(a["depth"], kind="stable")
    bounds = np.cumsum(np.bincount(a["depth"]))
    for begin, end in zip(bounds[-2::-1].tolist(), bounds[:0:-1].tolist(), strict=True):
        own = by_depth[begin:end]
        np.add.at(leaves, parent[own], leaves[own])
        np.add.at(saved, parent[own], saved[own])
    above = pa.array(a["conv_id"][parent], mask=parent < 0)
    return pa.table([a["conv_id"], a["depth"], above, a["members"], children, leaves, saved], names=[x.split()[0] for x in SUMMED.split(", ")])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS,
               conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations in a table of turns.

    conversations: ids of conversations that count even if they have no turn.
    """
    said = [F.coalesce(F.col(x).cast("string"), F.lit("")) for x in (role, text)]
    rows = turns.select(
        F.col(conv_id).cast("long").alias("conv"), F.lit(True).alias("is_turn"), F.col(turn).alias("turn"),
        F.xxhash64(*said).alias("high"), F.xxhash64(*said[::-1], F.lit(1)).alias("low"), F.octet_length(said[1]).cast("long").alias("size"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_id).cast("long").alias("conv"), F.lit(False).alias("is_turn")), allowMissingColumns=True)
    rows = stored(rows.filter("conv is not null"), "turns")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartitionByRange(parts, "conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "high", "low").drop("turn")
    local = stored(in_order.mapInArrow(lambda x: _enumerate(x, shard_turns), LOCAL), "beginnings")

    whole = local.groupBy("high", "low").agg(F.sum("members").alias("all_members"), F.min("first").alias("conv_id"), F.max("inner").alias("any_inner"))
    known = local.join(whole, ["high", "low"]).select(
        "shard", "slot", "parent", "depth", "conv_id", F.col("all_members").alias("members"), "size",
        (F.col("first") == F.col("conv_id")).alias("mine"), (~F.col("any_inner")).alias("leaf"), "ends",
    )
    known = stored(known, "nodes")
    summed = known.drop("ends").groupBy("shard").applyInArrow(_accumulate, SUMMED)
    nodes = summed.groupBy("conv_id", "depth").agg(
        *(F.max(x).alias(x) for x in ("parent_conv_id", "n_convs")), *(F.sum(x).alias(x) for x in ("n_children", "n_leaves", "saved_bytes"))
    )
    ends = known.filter(F.size("ends") > 0).select("conv_id", "depth", F.col("ends")[0].alias("first"), F.col("ends").alias("members"))
    return Trie(nodes, ends)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=["conv_id", "depth", "ends_sha256"])

    for batch in batches:
        ids = batch.column("members")
        for i, own in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("depth").to_pylist(), strict=True)):
            if own != node:
                if node:
                    yield finished()
                node, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids[i].as_py())).encode())
    if node:
        yield finished()


def end_digests(trie: Trie) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of the comma-joined ids that end at a node, read piece by piece."""
    parts = int(trie.ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = trie.ends.repartition(parts, "conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first")
    return in_order.select("conv_id", "depth", "members").mapInArrow(_digest, "conv_id long, depth long, ends_sha256 string")
