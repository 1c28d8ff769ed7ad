"""Exact search for the vectors of highest inner product with an impact-ordered index.

Components are integers. For each dimension the index keeps posting segments: the vectors whose component
lies in one quantised range. A query takes segments in order of how much they can add to a score and sums
upper bounds. It stops when the bounds prove that every vector that can still be among the best is in a
small set, and scores that set exactly. Vectors are indexed in shards; queries meet them in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per dimension, vectors in a shard, and queries in a block.
LEVELS, SHARD, BLOCK = 8, 8_192, 1_024


class ImpactIndex:
    """Index over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n, dims = vectors.shape
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        width = (high - low) // LEVELS + 1
        level = (vectors - low) // width
        self.order = np.argsort(level, axis=0, kind="stable").T.astype(np.int32)
        ends = np.stack([np.bincount(level[:, d], minlength=LEVELS).cumsum() for d in range(dims)])
        self.dim = np.repeat(np.arange(dims), LEVELS)
        self.end = ends.ravel()
        self.start = np.column_stack([np.zeros(dims, np.int64), ends[:, :-1]]).ravel()
        self.low = (low[:, None] + width[:, None] * np.arange(LEVELS)).ravel()
        self.high = np.minimum(self.low + np.repeat(width, LEVELS) - 1, np.repeat(high, LEVELS))

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all vectors that score at least as high as the k-th best."""
        n, factor = len(self.vectors), query[self.dim]
        bound = np.maximum(factor * self.low, factor * self.high)
        filled = self.end > self.start
        by_dim = np.where(filled, bound, np.iinfo(np.int64).max).reshape(-1, LEVELS)
        least = by_dim.min(axis=1)
        impact = bound - least[self.dim]
        queue = np.flatnonzero(filled & (impact > 0))
        queue = queue[np.argsort(-impact[queue], kind="stable")]
        sums = np.zeros(n, np.int64)
        done = 0
        for stop in (*(len(queue) * np.array([4, 5, 6, 7]) // 8), len(queue)):
            for s in queue[done:stop]:
                sums[self.order[self.dim[s], self.start[s]:self.end[s]]] += impact[s]
            done = stop
            # What a vector can still gain: the next segment of every dimension.
            left = np.zeros(len(query), np.int64)
            np.maximum.at(left, self.dim[queue[done:]], impact[queue[done:]])
            best = np.argpartition(-sums, min(4 * k, n) - 1)[:4 * k]
            scores = self.vectors[best] @ query
            threshold = np.partition(scores, -k)[-k] if len(scores) >= k else scores.min()
            possible = np.flatnonzero(sums + (least.sum() + left.sum()) >= threshold)
            if len(scores) == n or len(possible) <= max(8 * k, n // 16):
                break
        scores = self.vectors[possible] @ query
        threshold = np.partition(scores, -k)[-k] if len(scores) > k else scores.min()
        return possible[scores >= threshold], scores[scores >= threshold]


def _search_shard(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(vectors) and len(queries):
            ids = vectors.column("id").to_numpy()
            index = ImpactIndex(_matrix(vectors))
            for query_id, query in zip(queries.column("id").to_numpy(), _matrix(queries)):
                # The query's own row may be among the best, so one more is asked for.
                own = int((ids == query_id).sum())
                rows, scores = index.search(query, min(k + own, len(ids)))
                order = np.lexsort((ids[rows], -scores))
                order = order[ids[rows[order]] != query_id][:k]
                found.append((np.full(len(order), query_id), ids[rows[order]], scores[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))
    return run


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks()
    return values.flatten().to_numpy().reshape(len(table), -1)


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The k highest inner products of each query with all other vectors: query_id, rank, id, score.

    Components are ``floor(scale * x)``. Vectors that are null, empty or hold null or non-finite components take
    no part, and vectors meet only those of their own length. Ties go to the smaller id. Rows that
    repeat an id are equal to that id's row and are taken once. Ids are integers, not null.
    """
    x = F.col(vector_col)
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(usable).dropDuplicates([id_col]).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
        F.size(x).alias("dims"), is_query.alias("is_query"))
    totals = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = (max(1, -(-n // size)) for n, size in zip(totals, (SHARD, BLOCK)))

    def parted(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select("id", "vector", "dims", F.pmod(F.xxhash64("id"), F.lit(n_own)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    keys = ["dims", "shard", "block"]
    found = parted(rows, "shard", shards, "block", blocks).groupBy(*keys).cogroup(
        parted(rows.where("is_query"), "block", blocks, "shard", shards).groupBy(*keys)).applyInArrow(
        _search_shard(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
