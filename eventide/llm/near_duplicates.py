"""Near-duplicate texts by weighted MinHash over bags of five-word shingles.

A shingle that occurs ``c`` times has weight ``c``. Every shingle runs a random
process in time for each dyadic range of weights: [0, 1), [1, 2), [2, 4) and so
on, wider ranges ticking faster. A tick carries a level within its range and one
of the signature's places; it counts if the level is below ``c``. The first tick
at each place makes the signature, so two texts agree at a place with exactly
their weighted Jaccard similarity. A text stops once every place has been hit,
which takes time in proportion to its shingles plus the signature's length.

Signatures are cut into bands. Texts that share a band are compared by their
whole bags of shingles, in groups of bounded size, and links make the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import shared_root

from .components import connected_components
from .text_arrays import byte_class, find_words, hash_ranges, hash_windows, lower_ascii, mix, prefix_sums, text_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_PLACES = 5
GROUP_TEXTS = 128
_PLACES = BANDS * BAND_PLACES
_IS_WORD = byte_class("0123456789abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)


def shingle_bags(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: rows covered, distinct shingles, their counts, and where each text's bag begins."""
    for block in text_blocks(texts):
        block = block._replace(data=lower_ascii()[block.data])
        words = find_words(block, _IS_WORD)
        shingles, begins = hash_windows(hash_ranges(prefix_sums(block.data), words.starts, words.ends), words.first, SHINGLE_WORDS)
        text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        order = np.lexsort((shingles, text))
        shingles, text = shingles[order], text[order]
        fresh = np.flatnonzero(np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])])[: len(shingles)])
        counts = np.diff(np.append(fresh, len(shingles)))
        yield block.first, block.last, shingles[fresh], counts, np.searchsorted(text[fresh], np.arange(len(begins)))


def _uniform(values: np.ndarray) -> np.ndarray:
    return ((mix(values) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(shingles: np.ndarray, counts: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """First tick at each place for each text, as 64 bits; texts without shingles have infinity everywhere."""
    texts = len(begins) - 1
    first = np.full((texts, _PLACES), np.inf)
    text = np.repeat(np.arange(texts), np.diff(begins))
    weight = np.bincount(text, counts, texts)
    # One process for each shingle and dyadic range below its count.
    shingle, low = [np.arange(len(shingles))], [np.zeros(len(shingles))]
    bottom = 1
    while len(wide := np.flatnonzero(counts > bottom)):
        shingle.append(wide)
        low.append(np.full(len(wide), float(bottom)))
        bottom *= 2
    shingle, low = np.concatenate(shingle), np.concatenate(low)
    width = np.maximum(low, 1)
    seed = mix(shingles[shingle] + low.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    owner, count = text[shingle], counts[shingle]
    todo = np.flatnonzero(weight > 0)
    patience = np.log(_PLACES) + 4
    while len(todo):
        until = np.zeros(texts)
        until[todo] = _PLACES * patience / weight[todo]
        alive = np.flatnonzero(until[owner] > 0)
        time, tick = np.zeros(len(alive)), 0
        while len(alive):
            tick += 1
            drawn = seed[alive] + np.uint64(tick * 0xD1342543DE82EF95 % 2**64)
            time = time - np.log(_uniform(drawn)) / width[alive]
            live = time <= until[owner[alive]]
            alive, time, drawn = alive[live], time[live], drawn[live]
            place = mix(drawn ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            level = low[alive] + np.floor(_uniform(place) * width[alive])
            counted = level < count[alive]
            np.minimum.at(first.reshape(-1), owner[alive[counted]] * _PLACES + (place[counted] % np.uint64(_PLACES)).astype(np.int64), time[counted])
        todo = todo[np.isinf(first[todo]).any(axis=1)]
        patience *= 2
    return first.view(np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's bag as two checksums, and its band keys; nulls for texts without words."""
    steps = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for first, last, shingles, counts, begins in shingle_bags(batch.column("text")):
            full = np.flatnonzero(np.diff(begins))
            own = batch.slice(first, last - first).select(["id", "key"])
            if not len(full):
                yield _sketched(own, [None] * 3)
                continue
            sums = [np.add.reduceat(mix(shingles + np.uint64(salt)) * counts.astype(np.uint64), begins[full]) for salt in (1, 2)]
            places = signatures(shingles, counts, begins)[full].reshape(len(full), BANDS, BAND_PLACES)
            keys = np.broadcast_to(steps, (len(full), BANDS))
            for place in range(BAND_PLACES):
                keys = mix(keys + places[:, :, place])
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * BANDS, pa.int32()), pa.array(keys.astype(np.int64).ravel()))
            # Rows without words take nothing.
            at = np.full(last - first, -1)
            at[full] = np.arange(len(full))
            at = pa.array(at, mask=at < 0)
            yield _sketched(own, [*(pa.array(x.astype(np.int64)).take(at) for x in sums), bands.take(at)])


def _sketched(rows: pa.RecordBatch, found: list) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
    found = [pa.nulls(rows.num_rows, kind) if column is None else column for column, kind in zip(found, kinds, strict=True)]
    return pa.RecordBatch.from_arrays([*rows.columns, *found], ["id", "key", "bag", "bag2", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, shingles, counts, begins in shingle_bags(batch.column("text")):
            short = (shingles >> np.uint64(24)).astype(np.uint64) << np.uint64(24) | np.minimum(counts, 2**24 - 1).astype(np.uint64)
            packed = [short[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(first, last - first), pa.array(packed, pa.binary())], ["node", "shingles"])


def _verify(similarity: float):
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        """Links that join all similar texts of a group: each text found is compared with those not found yet."""
        bags = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
        sizes = np.array([len(bag) for bag in bags])
        packed = np.concatenate(bags)
        counts = (packed & np.uint64(2**24 - 1)).astype(np.int64)
        shingle = np.unique(packed >> np.uint64(24), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        begins, weight = ends - sizes, np.add.reduceat(counts, ends - sizes)
        own = np.zeros(shingle.max() + 1, np.int64)
        rest, queue, links = np.arange(len(bags)), [], []
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            text = queue.pop()
            if not len(rest):
                break
            inside = slice(begins[text], ends[text])
            own[shingle[inside]] = counts[inside]
            at = np.repeat(begins[rest] - np.cumsum(sizes[rest]) + sizes[rest], sizes[rest]) + np.arange(sizes[rest].sum())
            shared = np.add.reduceat(np.minimum(own[shingle[at]], counts[at]), np.cumsum(sizes[rest]) - sizes[rest])
            own[shingle[inside]] = 0
            near = shared >= similarity * (weight[text] + weight[rest] - shared) - 1e-9
            links += [(text, other) for other in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
        ids = group.column("node")
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table([ids.take(pa.array(pairs[:, side])) for side in (0, 1)], ["a", "b"])
    return run


def _classes(documents: DataFrame, id_column: str, text_column: str, similarity: float) -> DataFrame:
    """Each row's id, a checksum of its text as ``key``, and its class as ``root``; null for a text without words.

    Neither ids nor checksums identify rows here: bags of shingles do, each of
    which gets a number of its own.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("key"))
    shared_root(documents.sparkSession)
    sketched = rows.mapInArrow(_sketch, "id long, key long, bag long, bag2 long, bands array<long>").checkpoint()
    # Equal bags are one text from here on, so a thousand copies cost as much as one.
    texts = sketched.where("bag is not null").groupBy("bag", "bag2").agg(F.min(F.struct("key", "id")).alias("one"), F.first("bands").alias("bands"))
    texts = texts.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    found = texts.select("node", F.explode("bands").alias("band"))
    bucket = Window.partitionBy("band")
    checksum = lambda salt: F.sum(F.xxhash64("node", F.lit(salt)) % (1 << 40)).over(bucket)
    members = found.select(
        "node", F.count("*").over(bucket).alias("n"), F.struct(checksum(1).alias("a"), checksum(2).alias("b")).alias("set"),
        F.row_number().over(bucket.orderBy("node")).alias("place")).where("n > 1")
    # Bands with the same members need one comparison.
    members = members.dropDuplicates(["set", "n", "place"]).select(
        "node", "set", "n", F.floor((F.col("place") - 1) / GROUP_TEXTS).cast("int").alias("part"), F.ceil(F.col("n") / GROUP_TEXTS).cast("int").alias("parts"))
    shared = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", "set", "n", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).where((F.col("n") <= GROUP_TEXTS) | (F.col("low") < F.col("high")))
    wanted = texts.join(members.select("node").distinct(), "node").select("node", F.col("one.key").alias("_key"), F.col("one.id").alias("_id"))
    own = rows.join(wanted.hint("shuffle_hash"), (F.col("key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id"))).select("node", "text")
    bags = own.mapInArrow(_bags, "node long, shingles binary")
    links = shared.join(bags, "node").groupBy("set", "n", "low", "high").applyInArrow(_verify(similarity), "a long, b long")
    named = texts.select("bag", "bag2", "node").join(connected_components(links), "node", "left")
    named = named.select("bag", "bag2", F.coalesce("root", "node").alias("root"))
    return sketched.select("id", "key", "bag", "bag2").join(named, ["bag", "bag2"], "left").select("id", "key", "root")


def duplicate_classes(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``id_column``, ``class_id`` and ``class_size`` for every row.

    Texts are linked if their bags of five-word shingles have a weighted Jaccard
    similarity of ``similarity`` or more; links reach on to whole classes, which
    are named after their smallest id. Words are compared without the case of A-Z
    and without punctuation; a text of fewer than five words is one shingle.

    Null texts and texts without words are alone in their class. Equal texts
    always share one. Ids are integers; rows with a null or repeated id are rows
    like any other, and a class of rows without ids has none either. Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = _classes(documents, id_column, text_column, similarity)
    sizes = rows.where("root is not null").groupBy("root").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(sizes, "root", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size"))


def keep_one_of_each(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with one row of each class of :func:`duplicate_classes`: that with the smallest id, a null id coming last.

    Rows whose text is null or has no words all stay, and so do all columns.
    """
    rows = _classes(documents, id_column, text_column, similarity).where("root is not null")
    order = F.struct(F.col("id").isNull(), "id", "key")
    counted = rows.groupBy("root", "id", "key").agg(F.count("*").alias("n"))
    chosen = counted.groupBy("root").agg(F.min_by(F.struct("id", "key", "n"), order).alias("one")).select("root", "one.*")
    marked = counted.join(chosen.select("root", F.col("id").alias("_id"), F.col("key").alias("_key")), "root")
    is_chosen = F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    # Most rows are alone in their class. Only rows that go, or that are there more than once, need to be known.
    special = marked.where(~is_chosen | (F.col("n") > 1)).select(F.col("id").alias("_id"), F.col("key").alias("_key"), is_chosen.alias("_stays")).checkpoint()
    same = (F.xxhash64(text_column) == F.col("_key")) & F.col(id_column).cast("long").eqNullSafe(F.col("_id"))
    repeated = documents.join(special.where("_stays"), same).dropDuplicates(["_id", "_key"]).select(*documents.columns)
    return documents.join(special, same, "left_anti").unionByName(repeated)


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return duplicate_classes(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
