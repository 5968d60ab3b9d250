"""Nearest vectors by a permutation index.

Near vectors see the same landmarks in the same order. Each vector is described by its nearest
pivots in order and stands in the inverted file of each of them. A query walks the files of its own
pivots, ranks what it meets by footrule distance (how far the pivots' places differ) and compares
only the best part by cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.context import ship_package

_RESULT = "query_id long, rank int, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without vectors that have no direction: null, empty, zero, or with null or non-finite parts.

    Several rows with one ``vec_id`` count as one, with the smallest of their vectors.
    """
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = vectors.select("vec_id", parts.alias("embedding")).filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return fit.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


class PermutationIndex:
    """Inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, length: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors**2).sum(1))
        self.length = min(length, len(pivots))
        self.pivots = pivots
        near = self.permutations(self.vectors)
        by_pivot = np.argsort(near.ravel(), kind="stable")
        self._rows, self._places = by_pivot // self.length, by_pivot % self.length
        self._edges = np.searchsorted(near.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        likeness = vectors @ self.pivots.T
        near = np.argpartition(-likeness, self.length - 1, axis=1)[:, : self.length]
        return np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1, kind="stable"), 1)

    def search(self, own_id: int, vector: np.ndarray, permutation: np.ndarray, k: int, reranked: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest, the vector with ``own_id`` left out."""
        # With missing pivots at place `length`, footrule distance falls by twice the smaller
        # remaining length for each shared pivot, so the largest sum is the smallest distance.
        shared = np.zeros(len(self.ids), np.int64)
        for place, pivot in enumerate(permutation):
            low, high = self._edges[pivot], self._edges[pivot + 1]
            shared[self._rows[low:high]] += np.minimum(self.length - place, self.length - self._places[low:high])
        shared = shared * len(shared) - np.arange(len(shared))  # ties to smaller ids
        best = np.argpartition(-shared, reranked - 1)[:reranked] if reranked < len(shared) else np.arange(len(shared))
        best = best[self.ids[best] != own_id]
        cosine = (self.vectors[best] * vector).sum(1) / (self.norms[best] * np.sqrt((vector**2).sum()))
        top = np.lexsort((self.ids[best], -cosine))[:k]
        return self.ids[best][top], cosine[top]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, n_pivots: int = 512, length: int = 128, reranked_share: float = 0.06, block_rows: int = 16_384
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, by cosine, ties to smaller ids.

    Both tables have ``vec_id`` and ``embedding``; vectors without a direction take no part, and a
    query does not find its own id; nor do vectors of another length than most. The pivots are ``n_pivots`` vectors drawn by a hash of their id;
    every vector is indexed. Vectors and queries form blocks of about ``block_rows``; every block of
    queries, the smaller side, visits every block of vectors, where ``reranked_share`` of it (1,000 at least) is compared exactly.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = usable_vectors(vectors)
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).toPandas()
    if not len(drawn):
        return spark.createDataFrame([], _RESULT)
    width = max(set(map(len, drawn["embedding"])), key=[*map(len, drawn["embedding"])].count)
    pivots = np.array([v for v in drawn["embedding"] if len(v) == width])
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    asked = usable_vectors(queries)
    n_blocks, n_asked = (max(1, -(-x.count() // block_rows)) for x in (usable, asked))

    def search(group_of_vectors: pa.Table, group_of_queries: pa.Table) -> pa.Table:
        def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            table = table.combine_chunks()
            flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table.column("vec_id").to_numpy(), flat.reshape(-1, width)

        found: list[tuple[np.ndarray, ...]] = []
        if group_of_vectors.num_rows and group_of_queries.num_rows:
            index = PermutationIndex(*arrays(group_of_vectors), pivots, length)
            ids, rows = arrays(group_of_queries)
            reranked = max(1000, int(reranked_share * len(index.ids)))
            for own_id, vector, permutation in zip(ids, rows, index.permutations(rows), strict=True):
                near, cosine = index.search(own_id, vector, permutation, k, reranked)
                found.append((np.full(len(near), own_id), near, cosine))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    def in_blocks(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        placed = rows.filter(F.size("embedding") == width).withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_own)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).groupBy("block", "asked")

    stored = in_blocks(usable, "block", n_blocks, "asked", n_asked)
    found = stored.cogroup(in_blocks(asked, "asked", n_asked, "block", n_blocks)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("near"))
    ranked = best.select("query_id", F.posexplode("near").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score"))
