"""Hard negatives for contrastive training, from exact scores of packed products.

For an anchor, the closest rows of its own label are its positives, and rows of
other labels that score a stated share of a positive's score are hard negatives.
Scores are inner products of whole numbers, computed for several candidates at
once: components are shifted to be positive, those of a few candidates are packed
into separate fields of one wide integer, and a single multiplication for each
component of the anchor adds up the products of all of them. Fields are as wide
as the largest possible sum, so they never run into each other, and the shifts
are taken off again after unpacking.

Anchors travel to the candidates in blocks of bounded size; candidates are never
shuffled. Each block needs two passes, one for the positives and one for the
negatives, and stores what it found before the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import new_work_dir

ANCHOR_BLOCK = 4096
_CANDIDATES = 4096
_EXACT_BITS = 53  # whole numbers of so many bits are exact in floating point
_NONE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max


class Rows(NamedTuple):
    """Rows with vectors of one length, as whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of every anchor with every candidate.

    As many candidates share an integer as a double holds exactly, so that fast
    matrix products apply. Where not even one fits, Python's integers, which have
    any width, take four.
    """
    if not len(candidates) or not len(anchors):
        return np.zeros((len(anchors), len(candidates)), np.int64)
    low_a, low_c = int(anchors.min()), int(candidates.min())
    top = (int(anchors.max()) - low_a) * (int(candidates.max()) - low_c) * anchors.shape[1]
    bits = max(top.bit_length(), 1)
    fields, kind = (_EXACT_BITS // bits, np.float64) if bits <= _EXACT_BITS else (4, object)
    if kind is object:
        anchors, candidates = anchors.astype(object), candidates.astype(object)
    left, right = anchors - low_a, candidates - low_c
    each = -(-len(right) // fields)
    packed = np.zeros((each, right.shape[1]), right.dtype)
    for field in range(fields):
        part = right[field * each : (field + 1) * each]
        packed[: len(part)] += part << (bits * field)
    sums = left.astype(kind) @ packed.T.astype(kind)
    sums = sums if kind is object else sums.astype(np.int64)
    mask = (1 << bits) - 1
    products = np.concatenate([sums >> (bits * field) & mask for field in range(fields)], axis=1)[:, : len(right)]
    # (a - low_a)(c - low_c) = ac - low_a c - low_c (a - low_a)
    return (products + low_a * candidates.sum(axis=1)[None] + low_c * left.sum(axis=1)[:, None]).astype(np.int64)


class Best:
    """The ``k`` best candidates of each of some searches: higher score first, then smaller id."""

    def __init__(self, searches: int, k: int):
        self.scores, self.ids = np.full((searches, k), _NONE), np.full((searches, k), _NO_ID)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Takes up the candidates allowed for each search; ``ids`` must ascend."""
        k, size = self.scores.shape[1], len(ids)
        hopeful = np.flatnonzero((allowed & (scores >= self.scores[:, -1:])).any(axis=1))
        if not len(hopeful):
            return
        # One number orders candidates by score, then by place.
        scores = scores[hopeful]
        wide = int(np.abs(scores).max()) >= (1 << 62) // size
        keys = (scores.astype(object) if wide else scores) * size + np.arange(size)[::-1]
        keys = np.where(allowed[hopeful], keys, -(1 << 80) if wide else _NONE)
        if size > k:
            keys = np.partition(keys, size - k, axis=1)[:, size - k :]
        place = size - 1 - (keys % size).astype(np.int64)
        real = np.take_along_axis(allowed[hopeful], place, 1) & (keys > (-(1 << 80) if wide else _NONE))
        scores = np.concatenate([self.scores[hopeful], np.where(real, np.take_along_axis(scores, place, 1), _NONE)], axis=1)
        found = np.concatenate([self.ids[hopeful], np.where(real, ids[place], _NO_ID)], axis=1)
        # Flipping all bits turns the order round without overflow.
        order = np.lexsort((found, ~scores), axis=1)[:, :k]
        self.scores[hopeful], self.ids[hopeful] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)


def whole_rows(batch: pa.RecordBatch | pa.Table, scale: int) -> Iterator[tuple[int, Rows]]:
    """Rows of ``id, label, vector`` by vector length, ids ascending, with components ``floor(scale * x)``.

    Rows with a null, an empty vector, or a component that is null or not finite are left out.
    """
    ids, labels, vectors = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column for column in batch.columns)
    if not len(ids):
        return
    offsets, values = vectors.offsets.to_numpy(), vectors.values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    whole = (ids.is_valid().to_numpy(False) & labels.is_valid().to_numpy(False) & vectors.is_valid().to_numpy(False))
    ids, labels = ids.fill_null(0).to_numpy(), labels.fill_null(0).to_numpy()
    lengths = np.where(whole, np.diff(offsets), 0)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        own = values[offsets[rows][:, None] + np.arange(length)]
        finite = np.isfinite(own).all(axis=1)
        yield length, Rows(ids[rows][finite], labels[rows][finite], np.floor(scale * own[finite]).astype(np.int64))


def _candidates(batches: Iterator[pa.RecordBatch], anchors: dict, scale: int) -> Iterator[tuple[int, Rows, np.ndarray]]:
    """Candidates in blocks, with their scores for the anchors of their length."""
    for batch in batches:
        for start in range(0, batch.num_rows, _CANDIDATES):
            for length, rows in whole_rows(batch.slice(start, _CANDIDATES), scale):
                if length in anchors and len(rows.ids):
                    yield length, rows, packed_products(anchors[length].vectors, rows.vectors)


def _find_positives(shared, k: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = {length: Best(len(own.ids), k) for length, own in anchors.items()}
        for length, rows, scores in _candidates(batches, anchors, scale):
            own = anchors[length]
            best[length].add(scores, (own.labels[:, None] == rows.labels) & (own.ids[:, None] != rows.ids), rows.ids)
        for length, top in best.items():
            anchor, place = np.nonzero(top.ids != _NO_ID)
            columns = anchors[length].ids[anchor], top.ids[anchor, place], top.scores[anchor, place]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor_id", "positive_id", "positive_score"])
    return run


def _find_negatives(shared, k: int, scale: int, band: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, positives = shared.value
        best = {length: [Best(len(own.ids), k) for _ in positives[length]] for length, own in anchors.items()}
        for length, rows, scores in _candidates(batches, anchors, scale):
            own = anchors[length]
            other = (own.labels[:, None] != rows.labels) & (own.ids[:, None] != rows.ids)
            for top, (ids, goal) in zip(best[length], positives[length], strict=True):
                low, high = -(-band[0] * goal // 100), band[1] * goal // 100
                top.add(scores, other & (ids != _NO_ID)[:, None] & (scores >= low[:, None]) & (scores <= high[:, None]), rows.ids)
        for length, tops in best.items():
            for number, (top, (ids, goal)) in enumerate(zip(tops, positives[length], strict=True)):
                anchor, place = np.nonzero(top.ids != _NO_ID)
                columns = (anchors[length].ids[anchor], ids[anchor], goal[anchor], np.full(len(anchor), number + 1),
                           top.ids[anchor, place], top.scores[anchor, place])
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], _FOUND)
    return run


_FOUND = ["anchor_id", "positive_id", "positive_score", "positive_rank", "negative_id", "negative_score"]


def _first(found: DataFrame, keys: list[str], score: str, tie: str, k: int, rank: str) -> DataFrame:
    """The ``k`` best rows for each of ``keys``, numbered from 1."""
    return found.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))).where(F.col(rank) <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, *, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), block_rows: int = ANCHOR_BLOCK) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a band below the positive.

    Anchors are the rows where ``is_anchor`` holds. Their positives are the first
    ``positives`` other rows of the same label; a negative's score lies between
    ``band[0]`` and ``band[1]`` percent of the positive's. Higher scores come
    first, ties by smaller id, and searches that find fewer rows return all of
    them. Components become ``floor(scale * x)``, and scores must fit a long.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score`` and ``positive_rank``. Rows with a null
    id, label, vector or component, an empty vector or a component that is not
    finite take no part; vectors are compared with others of their length. Rows
    that repeat an anchor's id are its own. An empty table gives an empty result.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "hard_negatives")
    slim = [F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector")]
    candidates, anchors = rows.select(*slim), rows.where(is_anchor).select(*slim).where("id is not null and label is not null")
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    blocks = anchors.count() // block_rows + 1
    anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition("block").write.partitionBy("block").parquet(f"{folder}/anchors")
    anchors = spark.read.schema(anchors.schema.add("block", "long")).parquet(f"{folder}/anchors")
    for block in range(blocks):
        own = dict(whole_rows(anchors.where(F.col("block") == block).select("id", "label", "vector").toArrow(), scale))
        shared = spark.sparkContext.broadcast(own)
        found = candidates.mapInArrow(_find_positives(shared, positives, scale), "anchor_id long, positive_id long, positive_score long")
        found = _first(found, ["anchor_id"], "positive_score", "positive_id", positives, "place").toArrow()
        goals = _goals(own, found, positives)
        shared.destroy()
        shared = spark.sparkContext.broadcast((own, goals))
        found = candidates.mapInArrow(_find_negatives(shared, negatives, scale, band), ", ".join(f"{name} long" for name in _FOUND))
        found = _first(found, ["anchor_id", "positive_rank"], "negative_score", "negative_id", negatives, "rank")
        found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", F.col("positive_rank").cast("int")).write.mode("append").parquet(f"{folder}/found")
        shared.destroy()
    return spark.read.parquet(f"{folder}/found")


def _goals(anchors: dict[int, Rows], found: pa.Table, k: int) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """For each vector length and place from 1 to ``k``: every anchor's positive there, and its score."""
    anchor, ids, scores, place = (found.column(name).to_numpy() for name in ("anchor_id", "positive_id", "positive_score", "place"))
    goals = {}
    for length, own in anchors.items():
        goals[length] = [(np.full(len(own.ids), _NO_ID), np.zeros(len(own.ids), np.int64)) for _ in range(k)]
        at = np.minimum(np.searchsorted(own.ids, anchor), max(len(own.ids) - 1, 0))
        mine = own.ids[at] == anchor if len(own.ids) else np.zeros(len(anchor), bool)
        for number, (own_ids, own_scores) in enumerate(goals[length]):
            chosen = mine & (place == number + 1)
            own_ids[at[chosen]], own_scores[at[chosen]] = ids[chosen], scores[chosen]
    return goals
