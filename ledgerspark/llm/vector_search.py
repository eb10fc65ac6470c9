"""Exact search for the vectors with the highest inner product, pruned by segment statistics.

A vector is cut into segments, coarse to fine. With the mean m and the deviation s of each
segment of n components, the inner product of two segments is at most n * (m * m' + s * s'),
the counterpart of the lower bound on their distance. A candidate stays in the race while
this bound reaches the query's lowest score so far among its best; only what survives the
finest cut gets an exact inner product.

Queries and candidates meet in blocks: each block of queries visits every block of
candidates once, and only each block's best go on.

Defined cases: vectors that are null or hold null or non-finite components take no part,
nor do rows without an id; of rows that repeat an id, the one with the smallest vector
counts; vectors of different length are not compared; ties go to the smaller id; components and
scores beyond 64 bits count as the largest or smallest 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.plans.workspace import stored

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
SEGMENTS = (1, 4, 16)
WIDEST = (1 << 63) - 1
EXACT_DOUBLE = 1 << 53  # doubles hold all integers up to here


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that a plain inner product gives the bound."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    columns = [f(x, axis=1) * np.sqrt(x.shape[1]) for x in parts for f in (np.mean, np.std)] if vectors.shape[1] else []
    return np.stack(columns, axis=1) if columns else np.zeros((len(vectors), 1))


def exact_scores(vectors: np.ndarray, query: np.ndarray, most: float) -> np.ndarray:
    """Inner products of integer vectors with one, held within 64 bits; most: a bound on their size, under which the vectors are given as doubles."""
    if most < EXACT_DOUBLE:
        return (vectors @ query).astype(np.int64)
    if most < WIDEST / 2:
        return vectors @ query
    return np.clip(vectors.astype(object) @ query.astype(object), -WIDEST - 1, WIDEST).astype(np.int64)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of each query's k best in one block; integer vectors of equal length."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    most = vectors.shape[1] * np.prod([np.abs(x.astype(float)).max(initial=0) for x in (vectors, queries)])
    if most < EXACT_DOUBLE:
        vectors, queries = vectors.astype(float), queries.astype(float)
    q, v = ([_statistics(x.astype(float, copy=False), n) for n in SEGMENTS] for x in (queries, vectors))
    least = np.full(len(queries), -np.inf)
    left = np.arange(len(ids))
    for own_q, own_v in zip(q, v, strict=True):
        # Bounds for the candidates that some query still needs; the likeliest ones raise its threshold.
        bounds = own_q @ own_v[left].T
        slack = 1e-6 * (1 + np.abs(bounds).max(initial=0))
        bounds[ids[left] == query_ids[:, None]] = -np.inf
        likely = np.argpartition(-bounds, min(2 * k, len(left) - 1), axis=1)[:, : 2 * k]
        for i, seed in enumerate(likely):
            scores = np.sort(exact_scores(vectors[left[seed[bounds[i, seed] > -np.inf]]], queries[i], most))
            if len(scores) >= k:
                least[i] = max(least[i], float(scores[-k]) - slack)
        alive = (bounds >= least[:, None]) & (bounds > -np.inf)
        needed = alive.any(axis=0)
        left, alive = left[needed], alive[:, needed]
        if not len(left):
            return []
    out = []
    for i, own in enumerate(query_ids):
        mine = left[alive[i]]
        exact = exact_scores(vectors[mine], queries[i], most)
        for j in np.lexsort((ids[mine], ~exact))[:k]:
            out.append((int(own), int(ids[mine[j]]), int(exact[j])))
    return out


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of about so many vectors of one length each, numbered from 0 within it."""
    sizes = vectors.groupBy("width").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    dealt = vectors.join(sizes, "width").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    return dealt.groupBy("width", "blocks", "block").agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias(name))


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    def rows(value: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        items = value.values
        vectors = items.field("vector")
        return items.field("id").to_numpy(), vectors.flatten().to_numpy().reshape(len(items), -1)

    for batch in batches:
        for queries, candidates in zip(batch.column("queries"), batch.column("candidates"), strict=True):
            found = best_of_block(*rows(queries)[::-1], *rows(candidates)[::-1], k)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["query_id", "id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's k best among all other vectors: (query_id, rank, key, score).

    Components become floor(scale * x), so scores are exact integers.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = vectors.filter(F.col(key).isNotNull() & good).select(F.col(key).alias("id"), whole.alias("vector"), is_query.alias("query"))
    kept = kept.groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query")).withColumn("width", F.size("vector"))
    kept = stored(kept, "vectors")
    candidates = _blocks(kept, CANDIDATE_BLOCK, "candidates")
    queries = _blocks(kept.filter("query"), QUERY_BLOCK, "queries").drop("blocks").withColumnRenamed("block", "query_block")
    visits = kept.groupBy("width").agg(F.ceil(F.count("*") / CANDIDATE_BLOCK).cast("int").alias("blocks"))
    visiting = queries.join(visits, "width").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    met = visiting.join(candidates.drop("blocks"), ["width", "block"]).select("queries", "candidates")
    found = met.mapInArrow(lambda x: _search(x, k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
