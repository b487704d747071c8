"""Packs documents into training sequences of fixed length, as few as it can.

Only a document's token count matters for packing, and there are at most as many
counts as a sequence has places. So the search runs on a histogram of lengths,
whose size is fixed however many documents there are, and finds *fillings*: sets
of lengths that share a sequence, each with the number of times it is used.

The search completes one sequence after another. It takes the longest document
left, lists the fillings of the remaining room that no other filling dominates,
and tries those with the least waste first. A branch ends when its waste rules
out fewer sequences than the best solution so far; the first of these comes from
best-fit packing. Documents then find their place by joining this plan on their
length and their number among the documents of that length, so no task handles
all documents of one length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from eventide.session import new_work_dir

from .byte_pairs import PATTERN, RANK_FILE, read_ranks

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SEARCH_STEPS = 8_000
_CHOICES = 4
_LONG_TEXT = 100_000


class Filling(NamedTuple):
    """Lengths that share a sequence, longest first, and the number of sequences filled this way."""

    lengths: tuple[int, ...]
    times: int


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Longest documents first, each into the fullest sequence that has room for it."""
    capacity, found = len(counts) - 1, []
    open_: dict[int, list[Filling]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((room for room in open_ if room >= length), default=None)
            if room is None:
                each = capacity // length
                whole, rest = divmod(left, each)
                for lengths, times in (((length,) * each, whole), ((length,) * rest, 1 if rest else 0)):
                    if times:
                        open_.setdefault(capacity - sum(lengths), []).append(Filling(lengths, times))
                break
            filling = open_[room].pop()
            if not open_[room]:
                del open_[room]
            times = min(left, filling.times)
            if times < filling.times:
                open_.setdefault(room, []).append(Filling(filling.lengths, filling.times - times))
            open_.setdefault(room - length, []).append(Filling((*filling.lengths, length), times))
            left -= times
        found += open_.pop(0, [])
    return found + [filling for fillings in open_.values() for filling in fillings]


def undominated_fillings(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Fillings of ``room`` that no other filling dominates, those with the least waste first.

    One length dominates any set that fits into its place, and of sets that share
    their other lengths, the one with the longest last length dominates. A set of
    more documents therefore counts only if it leaves less waste than smaller sets.
    Where more than three documents fit, the longest ones come first.
    """
    lengths = np.flatnonzero(counts[: room + 1])
    if not len(lengths):
        return [()]
    longest = int(lengths[-1])
    if room > 3 * longest:
        times = min(int(counts[longest]), room // longest - 2)
        counts = counts.copy()
        counts[longest] -= times
        return [(longest,) * times + rest for rest in undominated_fillings(counts, room - times * longest)]
    # The longest document that fits into each room; 0 if there is none.
    fits = np.maximum.accumulate(np.where(counts[: room + 1] > 0, np.arange(room + 1), 0))
    found = [(longest,)]

    def offer(sets: np.ndarray) -> None:
        """Keeps the best sets; of equal ones, those of lengths that many documents have, so that a choice remains later."""
        sums = sets.sum(axis=1)
        for place in np.lexsort((-counts[sets].min(axis=1), -sums))[: 4 * _CHOICES]:
            lengths = tuple(sorted(sets[place].tolist(), reverse=True))
            enough = all(counts[length] >= lengths.count(length) for length in lengths)
            if sums[place] > longest and enough and lengths not in found:
                found.append(lengths)

    if longest < room:
        second = fits[room - lengths]
        offer(np.stack([lengths, second], axis=1)[second > 0])
    if max(map(sum, found)) < room:
        some = lengths[:: -(-len(lengths) // 128)]
        one, two = (side.ravel() for side in np.meshgrid(some, some))
        one, two = one[one + two < room], two[one + two < room]
        third = fits[room - one - two]
        offer(np.stack([one, two, third], axis=1)[third > 0])
    return sorted(found, key=lambda lengths: (room - sum(lengths), -min(counts[length] for length in lengths)))[:_CHOICES]


def plan_fillings(counts: np.ndarray, steps: int = SEARCH_STEPS) -> list[Filling]:
    """Fillings for ``counts[length]`` documents of each length; a sequence has ``len(counts) - 1`` places.

    Searches until the number of sequences equals its lower bound, or for ``steps``
    steps, and returns the best solution found. Every document is in exactly one.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64)
    total = int((left * np.arange(capacity + 1)).sum())
    best = best_fit(left)
    sequences, bound = sum(filling.times for filling in best), -(-total // capacity)
    path: list[tuple[Filling, list, int]] = []
    waste = 0

    def choices() -> list[tuple[int, ...]]:
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        found = [(longest, *rest) for rest in undominated_fillings(left, capacity - longest)]
        left[longest] += 1
        return found

    open_ = choices() if total else []
    for _ in range(steps):
        if sequences <= bound:
            break
        spare = (sequences - 1) * capacity - total - waste
        step = None
        while spare >= 0 and open_ and step is None:
            lengths = open_.pop(0)
            lost = capacity - sum(lengths)
            times = min(int(left[length]) // number for length, number in Counter(lengths).items())
            times = min(times, spare // lost) if lost else times
            if times > 0:
                step = Filling(lengths, times)
        if step is None:
            if not path:
                break
            step, open_, lost = path.pop()
            waste -= lost * step.times
            for length in step.lengths:
                left[length] += step.times
            continue
        for length in step.lengths:
            left[length] -= step.times
        path.append((step, open_, lost))
        waste += lost * step.times
        if left.any():
            open_ = choices()
            continue
        used = sum(filling.times for filling, _, _ in path)
        if used < sequences:
            best, sequences = [filling for filling, _, _ in path], used
        open_ = []
    return best


def _runs(plan: list[Filling]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length of each filling: length, first and last rank, first sequence, number of sequences, offset."""
    used, sequence, runs = Counter(), 0, []
    for lengths, times in plan:
        offset = 0
        for length, number in sorted(Counter(lengths).items(), reverse=True):
            runs.append((length, used[length], used[length] + times * number, sequence, times, offset))
            used[length] += times * number
            offset += length * number
        sequence += times
    return runs


def _number_rows(length_column: str, capacity: int):
    """Adds the task's number and each row's number among the task's rows of its length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column(length_column).cast(pa.int64()).fill_null(0).to_numpy()
            lengths = np.where((lengths > 0) & (lengths <= capacity), lengths, 0)
            order, counts = np.argsort(lengths, kind="stable"), np.bincount(lengths, minlength=capacity + 1)
            place = np.empty(len(lengths), np.int64)
            place[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
            columns = [pa.array(np.full(len(lengths), task)), pa.array(lengths), pa.array(seen[lengths] + place)]
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "_task", "_length", "_place"])
    return run


def pack(rows: DataFrame, *, length_column: str = "length", capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS) -> DataFrame:
    """``rows`` with ``sequence_id`` and ``offset``: each row's sequence of ``capacity`` places and its first place there.

    Sequences are numbered from 0 and filled without gaps from offset 0. Rows of
    one length are interchangeable. A row whose length is null or not from 1 to
    ``capacity`` gets nulls. Existing columns of these names are replaced; an
    empty table stays empty.
    """
    spark, rows = rows.sparkSession, rows.drop("sequence_id", "offset")
    folder = new_work_dir(spark, "packing")
    schema = StructType(list(rows.schema)).add("_task", "long").add("_length", "long").add("_place", "long")
    # Stored once, so that a lost task cannot number its rows differently later.
    rows.mapInArrow(_number_rows(length_column, capacity), schema).write.parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)
    counts = stored.where("_length > 0").groupBy("_task", "_length").count()
    before = F.sum("count").over(Window.partitionBy("_length").orderBy("_task")) - F.col("count")
    before = counts.select(F.col("_task").alias("_t"), F.col("_length").alias("_l"), before.alias("_before"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, number in counts.groupBy("_length").agg(F.sum("count")).collect():
        histogram[length] = number
    runs = _runs(plan_fillings(histogram, steps))
    runs = spark.createDataFrame(runs, "_of long, _first long, _last long, _sequence long, _times long, _offset long")
    ranked = stored.join(before, (F.col("_task") == F.col("_t")) & (F.col("_length") == F.col("_l")), "left")
    ranked = ranked.withColumn("_rank", F.col("_place") + F.col("_before"))
    # The plan's size depends on the capacity only.
    placed = ranked.join(F.broadcast(runs), (F.col("_length") == F.col("_of")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last")), "left")
    return placed.select(
        *(stored[name] for name in rows.columns),
        F.expr("_sequence + (_rank - _first) % _times").alias("sequence_id"),
        F.expr("_offset + _length * ((_rank - _first) div _times)").alias("offset"),
    )


class _Encoder:
    """Token ids of texts. White space in very long texts can overflow the faster library, so those go to the other."""

    def __init__(self, ranks: dict[bytes, int], definition: str):
        self.fast = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.steady = Tokenizer.from_str(definition)
        self.steady.encode_special_tokens = True

    def __call__(self, text: str) -> np.ndarray:
        if len(text) > _LONG_TEXT:
            return np.array(self.steady.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


def cut_documents(documents: DataFrame, *, text_column: str = "text", capacity: int = SEQUENCE_TOKENS, end_token: int = END_OF_DOCUMENT,
                  tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each piece of at most ``capacity`` tokens of each document, ``end_token`` included.

    Adds ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length`` and ``tokens`` (little-endian unsigned 32-bit integers) in place of
    the text and of columns with these names. Only the first piece of a longer
    document can be shorter than ``capacity``. A null or empty text has the end
    token only. ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as definition:
        files = documents.sparkSession.sparkContext.broadcast((read_ranks(os.path.join(folder, RANK_FILE)), definition.read()))
    documents = documents.drop(*{"piece", "start", "length", "tokens"} - {text_column})
    kept = [field for field in documents.schema if field.name != text_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _Encoder(*files.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                origin, pieces = [], []
                for row, text in enumerate(part.column(text_column)):
                    tokens = np.append(encode(text.as_py() or ""), np.uint32(end_token))
                    ends = range(len(tokens) - (len(tokens) - 1) // capacity * capacity, len(tokens) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = ends[piece - 1] if piece else 0
                        origin.append(row)
                        pieces.append((piece, start, end - start, tokens[start:end].tobytes()))
                rest = part.select([field.name for field in kept]).take(pa.array(origin))
                added = [pa.array(column, kind) for column, kind in zip(zip(*pieces), (pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([*rest.columns, *added], [*rest.schema.names, "piece", "start", "length", "tokens"])

    return documents.mapInArrow(run, StructType([*kept]).add("piece", "integer").add("start", "long").add("length", "long").add("tokens", "binary"))


def join_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence: the ``tokens`` of its pieces in the order of their offsets."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(pieces, F.lit(b""), lambda tokens, piece: F.concat(tokens, piece["tokens"]))
    return packed.where("sequence_id is not null").groupBy("sequence_id").agg(joined.alias("tokens"))


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens, with a checksum of the token ids of each piece."""
    pieces = cut_documents(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return pack(pieces)
