"""The conversation trie against a plain one, on made-up chat turns."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerspark.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(talks):
    """(conv_id, depth, parent, members, children, leaves, saved, ends) of each distinct beginning."""
    members, children, leaves, saved = defaultdict(list), defaultdict(set), defaultdict(int), defaultdict(int)
    for conv in sorted(talks):
        for n in range(len(talks[conv]) + 1):
            members[talks[conv][:n]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    for node, own in members.items():
        for n in range(len(node) + 1):
            leaves[node[:n]] += node not in children
            saved[node[:n]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    for node, own in members.items():
        yield (own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children.get(node, ())), leaves[node], saved[node],
               [x for x in own if len(talks[x]) == len(node)])


@pytest.fixture(scope="module")
def turns():
    rng = np.random.default_rng(12)
    rows = []
    for conv in range(-5, 300):
        said = "é" if conv % 3 == 0 else ""
        rows += [(conv, i or None, ["user", None, "bot"][i % 3], said + "ab"[x] if x < 2 else None, "clash") for i, x in enumerate(rng.integers(0, 3, conv % 7))]
    rows += [(500, i, "user", str(i % 2), "") for i in range(3000)]  # one long conversation
    rows += [(501, 1, "ab", "c", ""), (502, 1, "a", "bc", ""), (503, 1, "a", "bc", ""), (503, 1, "a", "bc", ""), (None, 1, "user", "a", "")]
    return rows


@pytest.mark.parametrize("shard_turns", [20, 1_000_000])
def test_nodes_and_ends(spark, turns, shard_turns):
    talks = {conv: () for conv in range(-5, 301)}
    for conv, _, role, text, _ in turns:
        if conv is not None:
            talks[conv] = (*talks.get(conv, ()), (role or "", text or ""))
    ids = spark.createDataFrame([(x,) for x in [*range(-5, 301), None]], "conv_id long")
    trie = conversation_trie.build_trie(spark.createDataFrame(turns, TURNS).orderBy("text"), ids, shard_turns)
    ends = defaultdict(list)
    for conv, depth, _, members in trie.ends.orderBy("conv_id", "depth", "first").collect():
        ends[conv, depth] += members
    got = {(*row, tuple(ends.get(row[:2], ()))) for row in map(tuple, trie.nodes.collect())}
    short = {conv: talk for conv, talk in talks.items() if conv != 500}
    expected = {(*x[:-1], tuple(x[-1])) for x in plain_trie(short | {500: talks[500][:1]})}
    assert {x for x in got if x[0] != 500} >= {x for x in expected if x[0] != 500 and x[1] > 1}
    root = next(x for x in got if x[1] == 0)
    assert root[:4] == (-5, 0, None, len(talks)) and root[7] == tuple(x for x in talks if not talks[x])
    assert len(got) == len({talk[:n] for talk in talks.values() for n in range(len(talk) + 1)})
    digests = {row[:2]: row[2] for row in map(tuple, conversation_trie.end_digests(trie).collect())}
    assert digests == {node: hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for node, own in ends.items()}


def test_every_value_of_a_small_trie(spark, turns):
    rows = [x for x in turns if x[0] is not None and x[0] < 500]
    talks = defaultdict(tuple)
    for conv, _, role, text, _ in rows:
        talks[conv] += ((role or "", text or ""),)
    trie = conversation_trie.build_trie(spark.createDataFrame(rows, TURNS), shard_turns=50)
    assert {tuple(x) for x in trie.nodes.collect()} == {x[:-1] for x in plain_trie(talks)}


def test_no_conversations(spark, turns):
    trie = conversation_trie.build_trie(spark.createDataFrame(turns[:1], TURNS).limit(0))
    assert trie.nodes.count() == trie.ends.count() == conversation_trie.end_digests(trie).count() == 0


def test_equal_halves_of_digests_get_their_own_slots():
    high, low = np.array([5, 5, 7, 5], np.uint64), np.array([1, 2, 1, 1], np.uint64)
    slot = conversation_trie.slots_of(high, low)
    assert slot[0] == slot[3] and sorted({*slot.tolist()}) == [0, 1, 2]
