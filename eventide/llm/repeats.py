"""Removal of long repeated byte strings across a corpus, with a difference cover.

Sorting every suffix of a corpus takes many times its size. A difference cover
needs a seventh of them: it is a set of places modulo 57 such that any two
positions, moved on together by some number below 57, both stand on such a
place. So of two equal strings of 100 bytes, some pair of covered suffixes
inside must begin with the same 44 bytes.

1. Each block of documents names its covered suffixes by their first 44 bytes.
   Names are sorted by bucket, and equal neighbours mark suffixes that repeat.
2. The remaining suffixes matter only next to a marked one. Those get a name for
   their first 100 bytes; sorted with their document, all but the first of equal
   names are repeats.
3. Blocks get one bit back for each name they sent, and cut the bytes that
   repeats cover.

The usual recursion on names is not needed, since only 100 bytes of a suffix
count. A block sends each name once, however often it holds the string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import shared_root

from .text_arrays import hash_ranges, prefix_sums, text_blocks

LENGTH = 100
BLOCK_BYTES = 8 << 20
PERIOD = 57
# Every difference modulo 57 occurs between two of these places.
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
_NAMED = "kind string, bucket int, block int, names binary, owners binary"


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Lets Spark delete shuffle files as soon as the query that wrote them has ended."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class _Block:
    """One block of documents in order of their ids, with the bits that came back for its names."""

    def __init__(self, documents: pa.Table, notes: pa.Table, length: int, buckets: int):
        documents = documents.sort_by("id")
        self.length, self.buckets = length, buckets
        self.ids = documents.column("id").to_numpy()
        self.bits: dict[str, dict[int, bytes]] = {"cover": {}, "whole": {}}
        copies = []
        for kind, bucket, names in zip(*(notes.column(c).to_pylist() for c in ("kind", "bucket", "names")), strict=True):
            if kind == "copy":
                copies.append(int(names))
            else:
                self.bits[kind][bucket] = names
        self.text = documents.column("text").combine_chunks()
        self.copy = np.isin(self.ids, np.array(copies, np.int64))
        self.parts = list(text_blocks(pc.if_else(pa.array(self.copy), pa.scalar(None, self.text.type), self.text)))

    def _answers(self, kind: str, sizes: np.ndarray) -> np.ndarray:
        """The bits of all buckets in order; ``sizes`` has the number of names sent to each."""
        parts = [np.unpackbits(np.frombuffer(self.bits[kind][bucket], np.uint8), count=size) for bucket, size in enumerate(sizes) if size]
        return np.concatenate([np.zeros(0, np.uint8), *parts]).astype(bool)

    def cover(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Distinct names of the covered suffixes, which of them each suffix has, and where the suffixes begin."""
        need, names, places = self.length - PERIOD + 1, [], []
        on_cover = np.zeros(PERIOD, bool)
        on_cover[list(COVER)] = True
        for part in self.parts:
            sizes = np.diff(part.offsets)
            local = np.arange(len(part.data)) - np.repeat(part.offsets[:-1], sizes)
            at = np.flatnonzero(on_cover[local % PERIOD] & (local + need <= np.repeat(sizes, sizes)) & (np.repeat(sizes, sizes) >= self.length))
            hashes = hash_ranges(prefix_sums(part.data), at, at + need)
            # A bucket and 32 more bits are enough here: a false mark costs time, not correctness.
            names.append((hashes >> np.uint64(32)) % np.uint64(self.buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF))
            places.append(at)
        distinct, inverse = np.unique(np.concatenate([np.zeros(0, np.uint64), *names]), return_inverse=True)
        return distinct, inverse, places

    def whole(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Names of all suffixes near a marked one, their documents' rows, and where they begin."""
        distinct, inverse, places = self.cover()
        marked = np.bincount(inverse, minlength=len(distinct)) > 1
        marked |= self._answers("cover", np.bincount((distinct >> np.uint64(32)).astype(np.int64), minlength=self.buckets))
        names, rows, starts, used = [], [], [], 0
        for part, at in zip(self.parts, places, strict=True):
            hits = np.zeros(len(part.data) + PERIOD + 1, np.int32)
            hits[at[marked[inverse[used : used + len(at)]]] + 1] = 1
            used += len(at)
            seen = np.cumsum(hits)
            sizes = np.diff(part.offsets)
            fits = np.arange(len(part.data)) + self.length <= np.repeat(part.offsets[1:], sizes)
            start = np.flatnonzero(fits & (seen[PERIOD : PERIOD + len(part.data)] > seen[: len(part.data)]))
            names.append(hash_ranges(prefix_sums(part.data), start, start + self.length))
            rows.append(np.searchsorted(part.offsets, start, "right") - 1 + part.first)
            starts.append(start)
        return np.concatenate([np.zeros(0, np.uint64), *names]), np.concatenate([np.zeros(0, np.int64), *rows]), starts

    def first_places(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first suffix of each distinct name, by bucket, and the number of names in each bucket."""
        distinct, first = np.unique(names, return_index=True)
        bucket = (distinct >> np.uint64(32)) % np.uint64(self.buckets)
        order = np.lexsort((first, bucket))
        return first[order], np.bincount(bucket.astype(np.int64), minlength=self.buckets)

    def repeats(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each part: its number, and the starts of the suffixes whose first bytes occur earlier."""
        names, _, starts = self.whole()
        first, sizes = self.first_places(names)
        repeated = np.ones(len(names), bool)
        repeated[first] = self._answers("whole", sizes)
        used = 0
        for number, start in enumerate(starts):
            yield number, start[repeated[used : used + len(start)]]
            used += len(start)


def _rows(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = (pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["kind", "bucket", "block", "names", "owners"])


def _name_cover(length: int, buckets: int):
    def run(key: tuple[pa.Scalar, ...], documents: pa.Table, notes: pa.Table) -> pa.Table:
        distinct, _, _ = _Block(documents, notes, length, buckets).cover()
        cuts = np.searchsorted(distinct, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        short = distinct.astype("<u4")
        return _rows([("cover", bucket, key[0].as_py(), short[a:b].tobytes(), None) for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a])
    return run


def _name_whole(length: int, buckets: int):
    def run(key: tuple[pa.Scalar, ...], documents: pa.Table, notes: pa.Table) -> pa.Table:
        block = _Block(documents, notes, length, buckets)
        names, rows, _ = block.whole()
        first, sizes = block.first_places(names)
        result, ends = [], np.cumsum(sizes)
        for bucket in np.flatnonzero(sizes):
            own = first[ends[bucket] - sizes[bucket] : ends[bucket]]
            documents_of, counts = np.unique(rows[own], return_counts=True)
            owners = np.stack([block.ids[documents_of], counts]).astype("<i8").tobytes()
            result.append(("whole", int(bucket), key[0].as_py(), names[own].tobytes(), owners))
        return _rows(result)
    return run


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Sorts a bucket's names and answers each block with a bit for each name: it occurs elsewhere, or in an earlier document."""
    kind, bucket = key[0].as_py(), key[1].as_py()
    parts = [np.frombuffer(x.as_buffer(), "<u4" if kind == "cover" else np.uint64) for x in table.column("names")]
    names = np.concatenate(parts)
    if kind == "cover":
        order = np.argsort(names)
    else:
        owners = [np.frombuffer(x.as_buffer(), "<i8").reshape(2, -1) for x in table.column("owners")]
        order = np.lexsort((np.concatenate([np.repeat(*owner) for owner in owners]), names))
    ordered = names[order]
    equal = np.zeros(len(names), bool)
    equal[1:] = ordered[1:] == ordered[:-1]
    if kind == "cover":
        equal[:-1] |= equal[1:]
    answer = np.zeros(len(names), bool)
    answer[order] = equal
    ends = np.cumsum([len(part) for part in parts])
    return _rows([(kind, bucket, block.as_py(), np.packbits(answer[end - len(part) : end]).tobytes(), None) for block, part, end in zip(table.column("block"), parts, ends, strict=True)])


def _cut(length: int, buckets: int, digest: bool):
    def run(key: tuple[pa.Scalar, ...], documents: pa.Table, notes: pa.Table) -> pa.Table:
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256" if digest else "kept"]
        block = _Block(documents, notes, length, buckets)
        size = pc.fill_null(pc.binary_length(block.text), 0).to_numpy().astype(np.int64)
        removed, spans, kept = np.where(block.copy, size, 0), block.copy.astype(np.int64), [b""] * len(size)
        for number, start in block.repeats():
            part = block.parts[number]
            change = np.zeros(len(part.data) + 1, np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            for row, a, b in zip(range(part.first, part.last), part.offsets[:-1], part.offsets[1:], strict=True):
                if not block.copy[row]:
                    own = gone[a:b]
                    removed[row], spans[row] = own.sum(), np.count_nonzero(np.diff(own, prepend=False) & own)
                    kept[row] = part.data[a:b][~own].tobytes() if removed[row] else part.data[a:b].tobytes()
        last = pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()) if digest else pa.array(kept, pa.binary())
        return pa.table([*(pa.array(x) for x in (block.ids, size, removed, spans)), last], names)
    return run


def remove_repeats(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
                   block_bytes: int = BLOCK_BYTES, digest: bool = False) -> DataFrame:
    """Each text without the bytes that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one; overlaps count, and strings never cross documents. Returns ``id_column``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the
    remaining bytes in UTF-8, or ``kept_sha256``, their SHA-256, if ``digest``.

    Null and empty texts have no bytes, and texts shorter than ``length`` stay
    whole. Of equal texts the one with the smallest id stays. Ids must be integers
    that identify rows; other columns are ignored. An empty table gives an empty
    result. ``length`` must be over 57.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be over {PERIOD}")
    spark = documents.sparkSession
    shared_root(spark)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size // block_bytes) + 1
    buckets = -(-blocks // 4)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    texts = rows.withColumn("block", block)
    keys = rows.where(F.octet_length("text") >= length).select("id", F.md5("text").alias("key"))
    copies = keys.join(keys.groupBy("key").agg(F.min("id").alias("first")), "key").where("id > first")
    with _short_lived_shuffles(spark):
        notes = copies.select(F.lit("copy").alias("kind"), F.lit(-1).alias("bucket"), block.alias("block"), F.encode(F.col("id").cast("string"), "utf-8").alias("names")).checkpoint()
        for name in (_name_cover, _name_whole):
            named = texts.groupBy("block").cogroup(notes.groupBy("block")).applyInArrow(name(length, buckets), _NAMED)
            answers = named.groupBy("kind", "bucket").applyInArrow(_compare, _NAMED).drop("owners").checkpoint()
            notes = notes.unionByName(answers)
    kept = "kept_sha256 string" if digest else "kept binary"
    cut = texts.groupBy("block").cogroup(notes.groupBy("block")).applyInArrow(
        _cut(length, buckets, digest), f"id long, n_bytes long, n_removed long, n_spans long, {kept}")
    return cut.withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document once strings of 100 bytes that occur earlier are removed, as counts and a checksum."""
    return remove_repeats(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"), digest=True)
