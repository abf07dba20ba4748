"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a few pivots, nearest first.
Pivot by pivot, inverted files list the vectors that rank the pivot high, and at which
rank.  Vectors that see the pivots in nearly the query's order (a small footrule
distance) are compared with it exactly.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one shard of the index, and queries that visit a shard together.
SHARD_ROWS, QUERY_ROWS = 4096, 2048
#: Rows in which pivots are looked for.
PIVOT_SAMPLE = 2048


@dataclasses.dataclass(frozen=True)
class IndexOptions:
    """``pivots`` order the space; each vector keeps its ``ranks`` nearest.  ``share`` of a shard is reranked."""

    pivots: int = 128
    ranks: int = 64
    share: float = 0.12
    least: int = 256


class PermutationIndex:
    """The inverted files of one shard.  Equal vectors share one entry."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, options: IndexOptions, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        rows = vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        _, first, entry = np.unique(rows, return_index=True, return_inverse=True)
        # Entries in order of their smallest id, so that ties go to smaller ids.
        place = np.empty(len(first), np.int64)
        place[np.argsort(first)] = np.arange(len(first))
        entry, first = place[entry], np.sort(first)
        by_entry = np.argsort(entry, kind="stable")
        self._ids, self._starts = ids[by_entry], np.append(np.searchsorted(entry[by_entry], np.arange(len(first))), len(ids))
        self._vectors, self._k, self._options = vectors[first].astype(np.float64), k, options
        self._norms = np.sqrt((self._vectors**2).sum(axis=1))
        self._pivots, self._ranks = pivots, min(options.ranks, len(pivots))
        seen = self._permutation(self._vectors / self._norms[:, None])
        order = np.argsort(seen, axis=None, kind="stable")
        self._rows, self._places = order // self._ranks, (order % self._ranks).astype(np.int32)
        self._files = np.searchsorted(seen.ravel()[order], np.arange(len(pivots) + 1))

    def _permutation(self, directions: np.ndarray) -> np.ndarray:
        return np.argsort(-(directions @ self._pivots.T), axis=1, kind="stable")[:, : self._ranks]

    def search(self, query_id: int, query: np.ndarray) -> list[tuple[int, float]]:
        """The nearest found, as (id, cosine); never the query's own id."""
        norm = np.sqrt((query**2).sum())
        # What vector and query have in common: the footrule distance is a constant less twice this.
        common = np.zeros(len(self._vectors), np.int32)
        for rank, pivot in enumerate(self._permutation((query / norm)[None, :])[0]):
            file = slice(self._files[pivot], self._files[pivot + 1])
            common[self._rows[file]] += self._ranks - np.maximum(self._places[file], rank)
        wanted = max(self._options.least, int(np.ceil(self._options.share * len(common))))
        near = np.argsort(-common, kind="stable")[:wanted]
        scores = (self._vectors[near] * query).sum(axis=1) / (self._norms[near] * norm)
        found: list[tuple[int, float]] = []
        best = np.lexsort((near, -scores))[: self._k + 1]
        for entry, score in zip(near[best], scores[best]):
            same = self._ids[self._starts[entry] : self._starts[entry + 1]]
            found += [(int(i), float(score)) for i in same[same != query_id][: self._k]]
        return sorted(found, key=lambda x: (-x[1], x[0]))[: self._k]


def _usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Different unit vectors from a bounded sample."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").distinct()
    rows = sample.orderBy(F.xxhash64("vector"), "vector").limit(count).collect()
    found = np.array([r.vector for r in rows], np.float64)
    return found / np.sqrt((found**2).sum(axis=1, keepdims=True))


def nearest(
    table: DataFrame, id_column: str, vector_column: str, is_query: Column, k: int = 5, options: IndexOptions = IndexOptions()
) -> DataFrame:
    """The ``k`` nearest rows by cosine found for each query, among all rows but its own.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller id, and fewer
    rows come back where there are fewer candidates.  Vectors that are null, zero or hold
    null or non-finite components take no part, nor do those of another length than most.
    Queries with a repeated id search with one of their vectors.  Every usable row is
    indexed; only pivots come from a sample.  Both sides are dealt into bounded groups.
    """
    vectors = table.where(_usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("query")
    )
    shape = vectors.agg(
        F.mode(F.size("vector")).alias("size"), F.count("*").alias("rows"), F.count_if("query").alias("queries")
    ).first()
    if not shape.queries:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("vector") == shape.size)
    pivots = _pivots(vectors, options.pivots)
    shards, blocks = -(-shape.rows // SHARD_ROWS), -(-shape.queries // QUERY_ROWS)

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return rows.select(
            F.pmod(F.xxhash64("id"), F.lit(own_count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other), "id", "vector",
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(side: pa.Table) -> np.ndarray:
            return side["vector"].combine_chunks().flatten().to_numpy().reshape(len(side), -1)

        found = []
        if len(left) and len(right):
            index = PermutationIndex(left["id"].to_numpy(), matrix(left), pivots, options, k)
            for query_id, query in zip(right["id"].to_pylist(), matrix(right).astype(np.float64)):
                found += [(query_id, *x) for x in index.search(query_id, query)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({
            "query_id": pa.array(columns[0], pa.int64()),
            "vec_id": pa.array(columns[1], pa.int64()),
            "score": pa.array(columns[2], pa.float64()),
        })

    queries = vectors.where("query").groupBy("id").agg(F.min("vector").alias("vector"))
    indexed = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    asked = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = indexed.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
