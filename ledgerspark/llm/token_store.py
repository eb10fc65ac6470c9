"""Token ids of documents in binary shards, with constant-time access by document key.

A store is a folder. Each shard has a payload file (`.ids`: the raw little-endian ids of
its documents, in key order) and an index file (`.index`: numpy arrays). The index is a
minimal perfect hash of the shard's keys: it maps each key to its own slot, which holds a
fingerprint of the key and where the document's ids begin and how many there are. The
table `manifest` has a row for each shard, with its key range and the ids before it.

Defined cases: a null text has only the end id; rows that repeat a key are stored one
after another, and a read returns each; a null key is stored as the smallest 64-bit
integer, before all others, and read back as null; an empty table gives an empty store.
"""

from __future__ import annotations

import io
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.encoding import encoder
from ledgerspark.llm.words import mix

SHARD_BYTES = 64_000_000
NULL_KEY = -(1 << 63)
_WORD = np.uint64(63)

MANIFEST = "shard string, first_key long, last_key long, documents long, tokens long, id_bytes int"


class PerfectHash:
    """Maps n distinct 64-bit keys to 0 .. n-1 without storing them.

    Level by level, keys that meet no other in a bit table of twice their number stay
    there; the rest go to the next level. A key's number is the rank of its bit.
    """

    def __init__(self, levels: list[np.ndarray], before: list[np.ndarray]):
        self.levels, self.before = levels, before

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, before, rank = [], [], 0
        keys = keys.astype(np.uint64)
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            place = cls._place(keys, len(levels), size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.bitwise_count(bits).astype(np.int64)
            levels.append(bits)
            before.append(rank + np.cumsum(counts) - counts)
            rank += int(counts.sum())
            keys = keys[~alone[place]]
        return cls(levels, before)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; for a key that was not built in, some number or -1."""
        out = np.full(len(keys), -1, np.int64)
        open_, keys = np.arange(len(keys)), keys.astype(np.uint64)
        for level, (bits, before) in enumerate(zip(self.levels, self.before, strict=True)):
            place = self._place(keys[open_], level, 64 * len(bits))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & _WORD
            found = (bits[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[found]] = (before[word] + below)[found]
            open_ = open_[~found]
        return out


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """The index of one shard: for a key, the first of its ids and the lengths of its documents."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        n = int(arrays["levels"])
        self.slot_of = PerfectHash([arrays[f"bits{i}"] for i in range(n)], [arrays[f"before{i}"] for i in range(n)])

    @classmethod
    def build(cls, keys: np.ndarray, lengths: np.ndarray) -> ShardIndex:
        """keys: ascending, repeats side by side; lengths: ids of each document."""
        distinct, first, repeats = np.unique(keys, return_index=True, return_counts=True)
        hashed = PerfectHash.build(distinct)
        slot = hashed(distinct)
        arrays = {"levels": np.array(len(hashed.levels)), "keys": distinct, "lengths": lengths.astype(np.uint32)}
        arrays |= {f"bits{i}": x for i, x in enumerate(hashed.levels)} | {f"before{i}": x for i, x in enumerate(hashed.before)}
        begin = np.cumsum(lengths) - lengths
        for name, values in {"print": _fingerprint(distinct), "begin": begin[first], "row": first, "rows": repeats}.items():
            arrays[name] = np.empty_like(values)
            arrays[name][slot] = values
        return cls(arrays)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each key: where its ids begin, its first document's place in `lengths`, and how many documents it has (0: absent)."""
        a, slot = self.arrays, self.slot_of(keys)
        known = (slot >= 0) & (a["print"][slot] == _fingerprint(keys))
        return a["begin"][slot], a["row"][slot], np.where(known, a["rows"][slot], 0)

    def save(self) -> bytes:
        np.savez(file := io.BytesIO(), **self.arrays)
        return file.getvalue()

    @classmethod
    def load(cls, data: bytes) -> ShardIndex:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(dict(arrays))


def _write_shards(batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int, shard_bytes: int):
    """Encode documents that come in key order; give a manifest row for each shard written.

    File names are new in each attempt, and the manifest names only those of the attempt
    that counts, so a task may run again.
    """
    encode = encoder(definition)
    store, path = arrow_fs.FileSystem.from_uri(folder)
    end = np.array([end_id], encode.dtype).tobytes()
    keys: list[int] = []
    parts: list[bytes] = []
    held = 0

    def flush() -> pa.RecordBatch:
        name = uuid.uuid4().hex
        lengths = np.array([len(x) // encode.width for x in parts], np.int64)
        index = ShardIndex.build(np.array(keys, np.int64), lengths)
        for kind, data in (("ids", b"".join(parts)), ("index", index.save())):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(data)
        row = [name, keys[0], keys[-1], len(keys), int(lengths.sum()), encode.width]
        return pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in zip(row, [pa.string(), *[pa.int64()] * 4, pa.int32()], strict=True)],
            names=["shard", "first_key", "last_key", "documents", "tokens", "id_bytes"],
        )

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if held >= shard_bytes and key != keys[-1]:
                yield flush()
                keys, parts, held = [], [], 0
            keys.append(key)
            parts.append(encode.encode(text.as_py()) + end)
            held += len(parts[-1])
    if keys:
        yield flush()


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES
) -> None:
    """Encode every whole text, append end_id, and store the ids in ascending key order.

    folder: a new folder that all executors reach; tokenizer: the tokenizer file's JSON.
    """
    spark = docs.sparkSession
    store, path = arrow_fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key"), F.col(text).alias("text"))
    in_order = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "key").sortWithinPartitions("key")
    shards = in_order.mapInArrow(lambda x: _write_shards(x, folder, tokenizer, end_id, shard_bytes), MANIFEST)
    shards.write.parquet(f"{folder}/manifest")


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str):
    store, path = arrow_fs.FileSystem.from_uri(folder)
    for batch in batches:
        for shard in batch.to_pylist():
            with store.open_input_file(f"{path}/{shard['shard']}.index") as file:
                index = ShardIndex.load(file.read())
            out: list[tuple] = []
            with store.open_input_file(f"{path}/{shard['shard']}.ids") as file:
                width = shard["id_bytes"]
                keys, all_lengths = index.arrays["keys"], index.arrays["lengths"].tolist()
                for key, begin, row, rows in zip(keys.tolist(), *(x.tolist() for x in index.find(keys)), strict=True):
                    for n in all_lengths[row : row + rows]:
                        ids = np.frombuffer(file.read_at(n * width, begin * width), f"<u{width}")
                        out.append((key, shard["start"] + begin, n, zlib.crc32(ids.astype("<u4").tobytes())))
                        begin += n
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], names=["key", "start", "n_tokens", "ids_crc32"])


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The store's shards in key order; start: ids in all shards before."""
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_summary(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Look up every key of the store through its index and sum up the ids found in the payload.

    start: ids of all documents before; n_tokens: ids of this one; ids_crc32: their CRC-32 as unsigned 32-bit integers.
    """
    spread = manifest(spark, folder).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = spread.mapInArrow(lambda x: _read_shards(x, folder), "key long, start long, n_tokens long, ids_crc32 long")
    return found.select(F.nullif("key", F.lit(NULL_KEY)).alias(key), "start", "n_tokens", "ids_crc32")


class TokenStore:
    """Single documents of a store, read by key: one index lookup and one read of the payload."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store, self.path = arrow_fs.FileSystem.from_uri(folder)
        self.shards = manifest(spark, folder).orderBy("first_key").collect()  # a row for each shard file
        self.first_keys = [shard.first_key for shard in self.shards]
        self.indexes: dict[str, ShardIndex] = {}

    def __getitem__(self, key: int) -> list[np.ndarray]:
        """The ids of each document with this key; KeyError if there is none."""
        at = bisect_right(self.first_keys, key) - 1
        if at >= 0:
            shard = self.shards[at]
            if shard.shard not in self.indexes:
                with self.store.open_input_file(f"{self.path}/{shard.shard}.index") as file:
                    self.indexes[shard.shard] = ShardIndex.load(file.read())
            index = self.indexes[shard.shard]
            begin, row, rows = (int(x[0]) for x in index.find(np.array([key], np.int64)))
            if rows:
                lengths = index.arrays["lengths"][row : row + rows]
                with self.store.open_input_file(f"{self.path}/{shard.shard}.ids") as file:
                    data = file.read_at(int(lengths.sum()) * shard.id_bytes, begin * shard.id_bytes)
                return np.split(np.frombuffer(data, f"<u{shard.id_bytes}"), np.cumsum(lengths)[:-1].astype(int))
        raise KeyError(key)
