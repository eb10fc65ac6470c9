"""Periodic runs against a search of all lags, on made-up word sequences."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.llm import periodic_runs
from ledgerspark.llm.words import Words


def all_runs(words):
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[lag:])] + [False]
        begin = None
        for i, same in enumerate(equal):
            if same and begin is None:
                begin = i
            elif not same and begin is not None:
                if i - begin + lag >= max(6, 4 * lag):
                    found.setdefault((begin, i - begin + lag), lag)
                begin = None
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up(rng):
    words = []
    for _ in range(rng.integers(0, 6)):
        block = [f"w{x}" for x in rng.integers(0, rng.integers(1, 5), rng.integers(1, 10))]
        words += (block * 8)[: rng.integers(1, 60)]
    return words


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    many = [made_up(rng) for _ in range(400)]
    long = [f"u{x}" for x in rng.integers(0, 40, 30_000)]
    long[9_000:25_000] = (long[9_000:13_000] * 4)
    return [*many, many[7], long, ["é "] * 6, ["one"] * 5, []]


def test_runs_and_collapsed_texts(spark, texts):
    rows = [(None if i % 50 == 0 else i // 2, " \n".join(words) + "\t", "a", i) for i, words in enumerate(texts)] + [(3, None, "b", -1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, row long")
    got = periodic_runs.collapse_runs(table, key="row").collect()
    assert len(got) == len(rows)
    for row, runs, collapsed in got:
        words = texts[row] if row >= 0 else []
        expected = all_runs(words) if len(words) < 10_000 else [(9_000, 16_000, 4_000)]
        assert [tuple(x) for x in runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapsed == " ".join(x for i, x in enumerate(words) if i not in gone)
    assert periodic_runs.collapse_runs(table).columns == ["doc_id", "runs", "collapsed"]
    assert periodic_runs.collapse_runs(table.limit(0)).count() == 0


def test_rare_words_split_down_to_nothing():
    words = Words(pa.array(["a b c d " * 3 + "x " + "a b c d " * 3, "a b " * 5, None]))
    assert periodic_runs.surviving_segments(words) == [(25, 35)]
