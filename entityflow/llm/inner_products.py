"""Exact search for the largest inner products, by ball trees.

Vectors are dealt into shards, and each shard keeps its vectors in nested balls. No vector in a
ball with centre c and radius r has a larger product with a query q than ``q.c + |q| r``, so a query
walks the more promising half first and skips every ball that can't reach its k-th best score so far.
That score is shared: a query first searches the shard it belongs to, and takes what it found along
to all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityflow.context import ship_package
from entityflow.llm.tables import stored
from entityflow.llm.vectors import finite_vectors, matrix

_HIT = "query_id long, vec_id long, score long"
_LEAF = 256
_NONE = np.iinfo(np.int64).min


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, embedding`` with whole parts, ``floor(scale * part)``; of rows with one id, the smallest vector stands."""
    whole = F.transform("embedding", lambda x: F.floor(x * scale))
    known = finite_vectors(vectors).filter(F.col("vec_id").isNotNull())
    return known.select("vec_id", whole.alias("embedding")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


class BallTree:
    """Nested balls over whole-number vectors. Of equal vectors, the ``copies`` with the smallest ids stand for all."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        fresh = np.concatenate(([True], (vectors[1:] != vectors[:-1]).any(1)))[: len(ids)]
        place = np.arange(len(ids)) - np.maximum.accumulate(np.where(fresh, np.arange(len(ids)), 0))
        self.ids, self.vectors = ids[place < copies], vectors[place < copies]
        self.visited = 0
        self._balls: list[tuple[int, int, np.ndarray, float, int]] = []  # begin, end, centre, radius, second half's place
        if len(self.ids):
            self._split(0, len(self.ids))

    def _split(self, begin: int, end: int) -> None:
        rows = self.vectors[begin:end].astype(float)
        centre = rows.mean(0)
        away = ((rows - centre) ** 2).sum(1)
        here = len(self._balls)
        self._balls.append((begin, end, centre, float(np.sqrt(away.max())), 0))
        if end - begin <= _LEAF:
            return
        # Halve along the line between two vectors that lie far apart.
        one = rows[np.argmax(away)]
        other = rows[np.argmax(((rows - one) ** 2).sum(1))]
        order = np.argsort(rows @ (other - one), kind="stable")
        self.ids[begin:end], self.vectors[begin:end] = self.ids[begin:end][order], self.vectors[begin:end][order]
        half = (begin + end) // 2
        self._split(begin, half)
        self._balls[here] = (*self._balls[here][:4], len(self._balls))
        self._split(half, end)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, ids and scores of the ``k`` best vectors of each query that reach its score in ``floors``."""
        self._query_ids, self._queries, self._k = query_ids, queries, k
        self._lengths = np.sqrt((queries.astype(float) ** 2).sum(1))
        self._floors = floors.copy()
        self._best_ids = np.full((len(queries), k), -1)
        self._best = np.full((len(queries), k), _NONE)
        largest = int(np.abs(self.vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * queries.shape[1]
        self._kind = float if largest < 1 << 53 else np.int64  # floats are exact there, and faster
        if len(self.ids) and len(queries):
            self._visit(0, np.arange(len(queries)), self._bounds(0, np.arange(len(queries))))
        row, place = np.nonzero(self._best > _NONE)
        return query_ids[row], self._best_ids[row, place], self._best[row, place]

    def _bounds(self, ball: int, asked: np.ndarray) -> np.ndarray:
        _, _, centre, radius, _ = self._balls[ball]
        reach = self._lengths[asked] * radius
        # The last term covers the rounding of the others.
        return self._queries[asked] @ centre + reach + 1e-9 * (1 + reach + self._lengths[asked] * np.sqrt(centre @ centre))

    def _visit(self, ball: int, asked: np.ndarray, bounds: np.ndarray) -> None:
        asked = asked[bounds >= self._floors[asked]]
        if not len(asked):
            return
        begin, end, _, _, second = self._balls[ball]
        if not second:
            self._score(begin, end, asked)
            return
        a, b = self._bounds(ball + 1, asked), self._bounds(second, asked)
        left = a >= b
        for chosen, nearer, far, near_bound, far_bound in ((left, ball + 1, second, a, b), (~left, second, ball + 1, b, a)):
            self._visit(nearer, asked[chosen], near_bound[chosen])
            self._visit(far, asked[chosen], far_bound[chosen])

    def _score(self, begin: int, end: int, asked: np.ndarray) -> None:
        self.visited += (end - begin) * len(asked)
        scores = (self._queries[asked].astype(self._kind) @ self.vectors[begin:end].T.astype(self._kind)).astype(np.int64)
        row, column = np.nonzero((scores >= self._floors[asked][:, None]) & (self.ids[begin:end] != self._query_ids[asked][:, None]))
        if not len(row):
            return
        met = np.unique(row)
        old_row, old_place = np.nonzero(self._best[asked[met]] > _NONE)
        rows = np.concatenate([row, met[old_row]])
        ids = np.concatenate([self.ids[begin:end][column], self._best_ids[asked[met]][old_row, old_place]])
        values = np.concatenate([scores[row, column], self._best[asked[met]][old_row, old_place]])
        order = np.lexsort((ids, -values, rows))
        rows, ids, values = rows[order], ids[order], values[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = place < self._k
        self._best_ids[asked[rows[kept]], place[kept]], self._best[asked[rows[kept]], place[kept]] = ids[kept], values[kept]
        self._floors[asked[met]] = np.maximum(self._floors[asked[met]], self._best[asked[met], -1])


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block_rows: int = 16_384) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each query, exactly.

    Both tables have ``vec_id`` and ``embedding``. Each part of a vector becomes the whole number
    ``floor(scale * part)`` first, and products must fit a long. Ties go to the smaller id. A query does not find its own id. Vectors without an id and
    those that :func:`finite_vectors` leaves out take no part; of several rows with one id, the
    smallest vector does. With fewer than ``k`` others, all are returned; without any, nothing is.

    Vectors and queries form blocks of about ``block_rows`` by a hash of their id, so equal vectors
    spread over all blocks, and no task holds more than one block of each.
    """
    ship_package(vectors.sparkSession)
    usable, asked = scaled_vectors(vectors, scale), scaled_vectors(queries, scale)
    n_blocks, n_asked = (max(1, -(-x.count() // block_rows)) for x in (usable, asked))

    def search(block: pa.Table, questions: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if block.num_rows and questions.num_rows and len(block["embedding"][0]) == len(questions["embedding"][0]):
            tree = BallTree(block["vec_id"].to_numpy(), matrix(block["embedding"]), k + 1)
            found = tree.search(questions["vec_id"].to_numpy(), matrix(questions["embedding"]), questions["floor"].to_numpy(), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    def part(n: int, salt: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")

    keys = ["block", "asked"]
    blocks = usable.withColumn("block", part(n_blocks, 1))
    questions = asked.withColumn("asked", part(n_asked, 2)).withColumn("home", part(n_blocks, 3))

    def searched(asked_rows: DataFrame) -> DataFrame:
        copies = blocks.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))
        apart = asked_rows.select(*[F.col(c).alias(c) for c in (*keys, "vec_id", "embedding", "floor")])  # both may come from one table
        return copies.groupBy(*keys).cogroup(apart.groupBy(*keys)).applyInArrow(search, _HIT)

    at_home = stored(searched(questions.withColumn("block", F.col("home")).withColumn("floor", F.lit(_NONE))), "first-products")
    known = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    elsewhere = questions.join(known, "vec_id", "left").withColumn("floor", F.coalesce("kth", F.lit(_NONE)))
    others = elsewhere.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).filter("block != home")
    ranked = at_home.unionByName(searched(others)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    )
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
