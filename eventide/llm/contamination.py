"""Benchmark decontamination with suffix arrays over the training text.

Each task sorts the word suffixes of its share of the training text into a
suffix array and binary-searches every suffix of the test items in it. Test
suffixes that match in a row extend each other to the longest verbatim match.
Suffixes that start with a word sequence no test item holds are left out of the
array, since no search can end on them.

The test items travel to the tasks in blocks of bounded size, so a test set of
any length works; the training text is read once a block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text_arrays import byte_class, find_words, hash_ranges, lower_ascii, prefix_sums, text_blocks

WINDOW_WORDS = 10
ITEM_BLOCK_BYTES = 16 << 20
MATCH_TYPE = "array<struct<item_id:string,item_word:int,doc_word:int,words:int>>"
# Words are runs of digits, ASCII letters and non-ASCII characters.
_IS_WORD = byte_class("0123456789abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)


class TestItems:
    """Words of a block of test items as codes, with the window that starts at each word."""

    __test__ = False

    def __init__(self, ids: list, texts: list, window: int):
        codes, first = [], [0]
        for block in text_blocks(pa.array(texts, pa.string())):
            hashes, words = _word_hashes(block)
            codes.append(hashes)
            first.extend(words.first[1:] + first[-1] - words.first[0])
        hashes = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        first = np.array(first)
        counts = np.diff(first)
        width = np.minimum(counts, window)
        windows = np.where(counts > 0, counts - width + 1, 0)
        begins = np.cumsum(windows) - windows
        item = np.repeat(np.arange(len(ids)), windows)
        self.ids = [None if i is None else str(i) for i in ids]
        self.item = item
        self.item_word = np.arange(len(item)) - begins[item]
        self.width = width[item]
        self.window = window
        self.shortest = int(self.width.min()) if len(item) else 0
        at = first[:-1][item] + self.item_word
        padded = np.concatenate([codes + 1, np.zeros(window, np.int64)])
        keys = np.zeros((len(item), window), ">u4")
        for step in range(window):
            keys[:, step] = np.where(step < self.width, padded[at + step], 0)
        self.low = _as_keys(keys).copy()
        last = np.maximum(self.width - 1, 0)
        if len(item):
            keys[np.arange(len(item)), last] += 1
        self.high = _as_keys(keys)
        self.openings = np.unique(_opening(padded, at, self.shortest))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """1 and up for words that occur in the items, 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _as_keys(codes: np.ndarray) -> np.ndarray:
    """Rows of big-endian codes as byte strings, which sort as the rows do."""
    width = codes.shape[1] * 4
    return np.ascontiguousarray(codes).view(f"S{width}").ravel() if width else np.zeros(len(codes), "S1")


def _opening(codes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """One number for the first ``size`` words of each suffix; equal words give equal numbers."""
    total = np.zeros(len(at), np.uint64)
    for step in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[at + step].astype(np.uint64)
    return total


def _word_hashes(block):
    data = lower_ascii()[block.data]
    block = block._replace(data=data)
    words = find_words(block, _IS_WORD)
    return hash_ranges(prefix_sums(data), words.starts, words.ends), words


def _matches(items: TestItems, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Longest verbatim matches: text, item, first word in the item, first word in the text, words."""
    codes = items.codes(hashes)
    # A zero between texts keeps a suffix from running into the next text.
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    spread = np.zeros(len(codes) + len(counts) + items.window, np.int64)
    place = np.arange(len(codes)) + text
    spread[place] = codes
    alive = codes > 0
    for step in range(1, items.shortest):
        alive &= spread[place + step] > 0
    at = np.flatnonzero(alive)
    if len(at):
        opening = _opening(spread, place[at], items.shortest)
        near = np.minimum(np.searchsorted(items.openings, opening), len(items.openings) - 1)
        at = at[items.openings[near] == opening]
    if not len(at):
        return (np.zeros(0, np.int64),) * 5
    keys = np.empty((len(at), items.window), ">u4")
    for step in range(items.window):
        keys[:, step] = spread[place[at] + step]
    keys = _as_keys(keys)
    order = np.argsort(keys, kind="stable")
    suffixes = keys[order]
    low, high = np.searchsorted(suffixes, items.low), np.searchsorted(suffixes, items.high)
    found = high - low
    test = np.repeat(np.arange(len(found)), found)
    rank = np.arange(len(test)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
    word = at[order[rank]]
    # Matches one word further in both texts belong to one longer match.
    item, item_word, width = items.item[test], items.item_word[test], items.width[test]
    order = np.lexsort((word, word - item_word, item))
    word, item, item_word, width = word[order], item[order], item_word[order], width[order]
    opens = np.ones(len(word), bool)
    opens[1:] = (item[1:] != item[:-1]) | (word[1:] != word[:-1] + 1) | (item_word[1:] != item_word[:-1] + 1) | (text[word[1:]] != text[word[:-1]])
    begin = np.flatnonzero(opens)
    length = np.diff(np.append(begin, len(word))) + width[begin] - 1
    return text[word[begin]], item[begin], item_word[begin], word[begin] - first[text[word[begin]]], length


def _search(items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = items.value
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, words = _word_hashes(block)
                text, item, item_word, doc_word, length = _matches(held, hashes, words.first)
                order = np.lexsort((item_word, doc_word, text))
                text, item = text[order], item[order]
                structs = pa.StructArray.from_arrays(
                    [pa.array([held.ids[i] for i in item], pa.string())] + [pa.array(x[order], pa.int32()) for x in (item_word, doc_word, length)],
                    ["item_id", "item_word", "doc_word", "words"])
                begins = pa.array(np.searchsorted(text, np.arange(len(block.offsets))), pa.int32())
                rows = batch.slice(block.first, block.last - block.first).drop_columns("text")
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.diff(words.first)), pa.ListArray.from_arrays(begins, structs)],
                    [*rows.schema.names, "n_words", "matches"])
    return run


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[tuple[list, list]]:
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size // block_bytes) + 1
    for block in range(blocks):
        chosen = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = chosen.select("item_id", "text").where("text is not null").collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def verbatim_matches(documents: DataFrame, items: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                     window: int = WINDOW_WORDS, block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """For each document its word count and its longest verbatim matches with ``items``.

    ``items`` has ``item_id`` and ``text``. A match is at least ``window`` words
    long, or a whole item if that is shorter. Returns ``id_column``, ``n_words``
    and ``matches``, an array of ``(item_id, item_word, doc_word, words)``. Words
    are compared without the case of A-Z.

    Null and empty texts have no words and no matches, and an empty item matches
    nothing. Equal documents and equal items are all reported. An empty table of
    items leaves every document without matches. Other columns are ignored. With
    more items than one block holds, ``id_column`` must identify documents.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {dict(texts.dtypes)['id']}, n_words long, matches {MATCH_TYPE}"
    context, found = documents.sparkSession.sparkContext, None
    parts = 0
    for ids, block in _item_blocks(items, block_bytes):
        part = texts.mapInArrow(_search(context.broadcast(TestItems(ids, block, window))), schema)
        found, parts = part if found is None else found.unionByName(part), parts + 1
    if parts > 1:
        found = found.groupBy("id").agg(F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found.withColumnRenamed("id", id_column)


def remove_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``documents`` without those that share a verbatim match with ``items``; all columns stay.

    Documents with null or empty text stay. Options are those of :func:`verbatim_matches`.
    """
    key = options.get("id_column", "doc_id")
    hits = verbatim_matches(documents, items, **options).where(F.size("matches") > 0).select(F.col(key).alias("_hit")).distinct()
    return documents.join(hits, documents[key] == hits["_hit"], "left_anti")


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Each document's words that benchmark items hold verbatim, and the items found in it."""
    found = verbatim_matches(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
    hit = F.flatten(F.transform("matches", lambda m: F.sequence(m["doc_word"], m["doc_word"] + m["words"] - 1)))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(hit)).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"), "matches")
