"""Benchmark passages in documents, against a look at every window, on made-up texts."""

import re
from collections import defaultdict

import numpy as np

from ledgerspark.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ITEMS = "item_id string, text string, n_words string"
DOCS = "doc_id long, text string, item_id string, passage string"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def plainly(docs, items):
    passages = defaultdict(set)
    for item, text, _ in items:
        own = words_of(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            passages[tuple(own[i : i + size])].add(item)
    for doc, text, *_ in docs:
        own, hit, found = words_of(text), set(), set()
        for size in {*map(len, passages)}:
            for i in range(len(own) - size + 1):
                if owners := passages.get(tuple(own[i : i + size])):
                    hit |= {*range(i, i + size)}
                    found |= owners - {None}
        yield doc, len(own), hit, sorted(found)


def test_leaks_equal_those_of_all_windows(spark):
    rng = np.random.default_rng(13)

    def text(n, vocabulary=400):
        return [f"Wort{x}é" for x in rng.integers(0, vocabulary, n)]

    known = [text(n) for n in (30, 30, 10, 9, 3, 1, 60)]
    items = [(f"i{i}", ", ".join(x), "clash") for i, x in enumerate(known)]
    items += [("i0", items[1][1], ""), (None, " ".join(known[6]), ""), ("i7", items[0][1], ""), ("i8", None, ""), ("i9", "", ""), ("i10", "?!", "")]
    docs = [(i, " ".join(text(40) + known[i % 7][i % 3 : 5 + 2 * i] + text(8)).upper(), "x", "y") for i in range(40)]
    docs += [(100, None, "", ""), (101, "", "", ""), (None, items[0][1], "", ""), (None, items[0][1], "", ""), (5, " ".join(known[5]), "", ""), (102, " ".join(text(50_000) + known[0]), "", "")]
    got = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    seen = [(doc, n, {i for start, length in spans for i in range(start, start + length)}, found) for doc, n, spans, found in got]
    assert sorted(seen, key=str) == sorted(plainly(docs, items), key=str)
    assert all(a.start + a.length < b.start for *_, spans, _ in got for a, b in zip(spans, spans[1:]))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some words", "", "")], DOCS), spark.createDataFrame([("i", "some words", "")], ITEMS)
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert [tuple(x) for x in decontamination.find_leaks(docs, items.limit(0)).collect()] == [(1, 2, [], [])]
