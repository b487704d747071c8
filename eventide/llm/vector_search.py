"""Exact search for the vectors with the highest inner product, with ball trees.

Each task builds a ball tree over its share of the candidates and descends it
with a whole block of queries. A ball of centre ``c`` and radius ``r`` cannot
hold a product above ``q.c + |q| r``, so a query leaves a branch once that bound
is below its current k-th score, and visits the branch with the higher bound
first. Every task starts from the k-th scores that the query block reaches among
its own members, which are candidates too.

Queries travel to the tasks in blocks of bounded size; candidates are never
shuffled, and each task passes on at most ``k`` rows for a query and tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 20_000
_LEAF = 256
_TREE_VALUES = 1 << 22
_NONE = np.iinfo(np.int64).min


class BallTree:
    """Nested balls around integer vectors; leaves hold a few hundred."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order, self.nodes = np.arange(len(ids)), []
        self.floats = vectors.astype(np.float64)
        self._split(0, len(ids))
        self.ids, self.vectors, self.floats = ids[self.order], vectors[self.order], self.floats[self.order]

    def _split(self, start: int, stop: int) -> int:
        own = self.floats[self.order[start:stop]]
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        node = len(self.nodes)
        self.nodes.append((start, stop, centre, float(away.max()), -1, -1))
        if stop - start > _LEAF and away.max() > 0:
            one = own[away.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            self.order[start:stop] = self.order[start:stop][np.argsort(own @ (one - other), kind="stable")]
            middle = (start + stop) // 2
            left, right = self._split(start, middle), self._split(middle, stop)
            self.nodes[node] = (*self.nodes[node][:4], left, right)
        return node

    def search(self, top: TopScores) -> None:
        """Puts into ``top`` what this tree holds."""
        self._visit(0, np.arange(len(top.ids)), top)

    def _bounds(self, node: int, queries: np.ndarray, top: TopScores) -> np.ndarray:
        _, _, centre, radius, _, _ = self.nodes[node]
        bound = top.floats[queries] @ centre + top.norms[queries] * radius
        return bound + 1 + 1e-9 * top.norms[queries] * (radius + np.linalg.norm(centre))

    def _visit(self, node: int, queries: np.ndarray, top: TopScores) -> None:
        start, stop, _, _, left, right = self.nodes[node]
        if left < 0:
            for at in range(start, stop, _LEAF):
                part = slice(at, min(at + _LEAF, stop))
                top.add(queries, self.ids[part], self.vectors[part], self.floats[part])
            return
        bounds = [self._bounds(child, queries, top) for child in (left, right)]
        turns = [(left, bounds[0]), (right, bounds[1])]
        if bounds[1].sum() > bounds[0].sum():
            turns.reverse()
        for child, bound in turns:
            alive = queries[bound >= top.least(queries)]
            if len(alive):
                self._visit(child, alive, top)


class TopScores:
    """The ``k`` best candidates of each query so far: higher score first, then smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.ids, self.vectors, self.floats = ids, vectors, vectors.astype(np.float64)
        self.norms = np.linalg.norm(self.floats, axis=1)
        self.floor = np.full(len(ids), -np.inf) if floor is None else floor
        self.scores = np.full((len(ids), k), _NONE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def least(self, queries: np.ndarray) -> np.ndarray:
        """The score a new candidate must reach."""
        last = self.scores[queries, -1]
        return np.maximum(np.where(last == _NONE, -np.inf, last), self.floor[queries])

    def add(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, floats: np.ndarray) -> None:
        widest = float(np.abs(floats).max(initial=0)) * float(np.abs(self.floats[queries]).max(initial=0)) * floats.shape[1]
        if widest < 2**53:  # products are exact in floating point
            scores = (self.floats[queries] @ floats.T).astype(np.int64)
        else:
            scores = self.vectors[queries] @ vectors.T
        scores[self.ids[queries, None] == ids[None]] = _NONE
        better = (scores >= self.least(queries)[:, None]).any(axis=1)
        queries, scores = queries[better], scores[better]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        found = np.concatenate([self.found[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        # Flipping all bits turns the order round without overflow.
        order = np.lexsort((found, ~scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[queries], self.found[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)


def _by_length(ids: np.ndarray, vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and vectors of each vector length."""
    offsets, values = vectors.offsets.to_numpy(), vectors.values.to_numpy()
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield int(length), ids[rows], values[offsets[rows][:, None] + np.arange(length)]


def _search(block, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        tops = {length: TopScores(ids, vectors, k, floor) for length, (ids, vectors, floor) in block.value.items()}

        def grow(length: int) -> None:
            parts = held.pop(length)
            BallTree(*(np.concatenate([p[i] for p in parts]) for i in (0, 1))).search(tops[length])

        for batch in batches:
            for length, ids, vectors in _by_length(batch.column("id").to_numpy(), batch.column("vector")):
                if length in tops:
                    held.setdefault(length, []).append((ids, vectors))
                    if sum(v.size for _, v in held[length]) >= _TREE_VALUES:
                        grow(length)
        for length in list(held):
            grow(length)
        for top in tops.values():
            query, place = np.nonzero((top.scores != _NONE) & (top.scores >= top.floor[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (top.ids[query], top.found[query, place], top.scores[query, place])], ["query_id", "id", "score"])
    return run


def _query_blocks(queries: DataFrame, k: int, block_rows: int) -> Iterator[dict]:
    blocks = queries.count() // block_rows + 1
    for number in range(blocks):
        rows = (queries if blocks == 1 else queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)).toArrow().combine_chunks()
        if rows.num_rows:
            block = {}
            for length, ids, vectors in _by_length(rows.column("id").to_numpy(), rows.column("vector").chunk(0)):
                top = TopScores(ids, vectors, k)
                BallTree(ids, vectors).search(top)
                block[length] = (ids, vectors, top.least(np.arange(len(ids))))
            yield block


def top_products(candidates: DataFrame, is_query: Column, k: int = 10, *, id_column: str = "vec_id", vector_column: str = "embedding",
                 scale: int = 1024, block_rows: int = QUERY_BLOCK) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product.

    Components become ``floor(scale * x)``, so scores are exact integers. Returns
    ``query_id``, ``rank`` from 1, ``id_column`` and ``score``; ties go to the
    smaller id, and a query with fewer than ``k`` other rows gets all of them.

    Queries are the rows of ``candidates`` where ``is_query`` holds. Vectors that
    are null, empty, or hold a null or non-finite component take no part, nor do
    null ids; vectors are compared with others of their length. Rows that repeat
    the query's id are its own. An empty table gives an empty result.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = candidates.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite)
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    vectors = rows.select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"))
    queries = rows.where(is_query).select(F.col(id_column).cast("long").alias("id"), whole.alias("vector")).dropDuplicates(["id"])
    schema = "query_id long, id long, score long"
    found = candidates.sparkSession.createDataFrame([], schema)
    for block in _query_blocks(queries, k, block_rows):
        found = found.unionByName(vectors.mapInArrow(_search(candidates.sparkSession.sparkContext.broadcast(block), k), schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    embeddings = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(embeddings, F.pmod("vec_id", F.lit(100)) == 0)
