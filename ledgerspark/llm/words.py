"""Words of many texts at once, as arrays, with hashes of words and of runs of words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are sums of mixed values times powers of an odd number modulo
2**64, so the hash of any run of words comes from two entries of a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000
SPACES = b" \t\n\v\f\r"

_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, from 0 to size - 1."""
    both = []
    for base in (_BASE, pow(_BASE, -1, _MODULUS)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """As _powers, at a rounded-up size so that chunks share one table."""
    return _powers(1 << max(16, int(size).bit_length()))


class Words:
    """The words of an Arrow array of texts (null: no words), in order.

    data: the bytes of all texts, bounds: where each text begins and ends in them;
    start, end: each word's bytes; first: each text's first word, with the word count last.
    """

    def __init__(self, texts: pa.Array, gap: np.ndarray = _SPACE):
        """gap: for each byte value, whether it separates words."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.bounds = offsets - offsets[0]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        solid = ~gap[self.data]
        edge = np.zeros(len(solid) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate([[False], solid[:-1]]) & ~edge[:-1] if len(solid) else solid
        after = np.concatenate([solid[1:], [False]]) & ~edge[1:] if len(solid) else solid
        self.solid = solid
        self.start = np.flatnonzero(solid & ~before)
        self.end = np.flatnonzero(solid & ~after) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self._sums: np.ndarray | None = None
        self._hash: np.ndarray | None = None

    @property
    def text_of(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def hash(self) -> np.ndarray:
        """A hash of each word."""
        if self._hash is None:
            up, down = powers(len(self.data) + 1)
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * up[: len(self.data)], out=sums[1:])
            self._hash = mix((sums[self.end] - sums[self.start]) * down[self.start])
        return self._hash

    def spans(self, begin: np.ndarray, end: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Hashes of runs of words, from word begin up to before word end; values may replace the words' own hashes."""
        up, down = powers(len(self.start) + 1)
        if values is not None or self._sums is None:
            sums = np.zeros(len(self.start) + 1, np.uint64)
            np.cumsum((self.hash if values is None else values) * up[: len(self.start)], out=sums[1:])
            if values is None:
                self._sums = sums
        else:
            sums = self._sums
        return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of so many words that lie in one text, and the windows' hashes."""
        last = np.repeat(self.first[1:], np.diff(self.first)) - width
        begin = np.flatnonzero(np.arange(len(self.start)) <= last)
        return begin, self.spans(begin, begin + width)


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about so many bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin = held = 0
    for i, n in enumerate(lengths):
        if held and held + n > size:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += int(n)
    if begin < batch.num_rows:
        yield batch.slice(begin)
