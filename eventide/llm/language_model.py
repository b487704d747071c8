"""Language-model scores from exact counts of words and word pairs.

Texts are grouped into blocks. Each block sends its distinct words and pairs (as
packed hashes) to the buckets that add up their counts, and gets the sums back
in the same order, so the hashes travel once. So no table of all words or pairs
has to fit anywhere, none is left out however large the input is, and a frequent
word costs one entry for each block, not one for each occurrence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import shared_root

from .text_arrays import byte_class, find_words, hash_ranges, lower_ascii, mix, prefix_sums, text_blocks

TEXT_BLOCK_BYTES = 24 << 20
PAIR_WEIGHT = 0.7
PAIR_PRIOR = 30
_IS_WORD = byte_class(" \t\n\v\f\r", inverted=True)
_END = np.uint64(0x5851F42D4C957F2D)
_PACKED = "kind string, bucket int, block int, hashes binary, counts binary, large binary"


def token_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, the hashes of all tokens, and where each text's tokens begin.

    Tokens are runs without white space in lower-cased A-Z, and one end after each text.
    """
    for block in text_blocks(texts):
        block = block._replace(data=lower_ascii()[block.data])
        words = find_words(block, _IS_WORD)
        hashes = hash_ranges(prefix_sums(block.data), words.starts, words.ends)
        yield block.first, np.insert(hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


def pair_hashes(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash for each token together with the one before it; a text starts after an end."""
    before = np.roll(tokens, 1)
    before[first[:-1]] = _END
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[starts], np.diff(starts, append=len(values))


def _places(values: np.ndarray) -> np.ndarray:
    """Each value's place among the distinct values in ascending order."""
    order = np.argsort(values)
    values, places = values[order], np.empty(len(order), np.int64)
    places[order] = np.cumsum(np.append(False, values[1:] != values[:-1])[: len(values)])
    return places


def _edges(buckets: int) -> np.ndarray:
    """First hash of each bucket but the first."""
    return np.array([(number << 64) // buckets for number in range(1, buckets)], np.uint64)


def _rows(rows: list[tuple]) -> pa.Table:
    kinds = (pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    names = ["kind", "bucket", "block", "hashes", "counts", "large"]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _pack_hashes(hashes: np.ndarray) -> bytes:
    """Ascending hashes as their differences, whose high bytes are mostly zero and stand together."""
    return zlib.compress(np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_hashes(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _pack_counts(counts: np.ndarray) -> tuple[bytes, bytes]:
    """One byte for each count, and those from 255 on in full."""
    return zlib.compress(np.minimum(counts, 255).astype(np.uint8).tobytes(), 1), counts[counts >= 255].astype("<i8").tobytes()


def _unpack_counts(packed: bytes, large: bytes) -> np.ndarray:
    counts = np.frombuffer(zlib.decompress(packed), np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, "<i8")
    return counts


def _count_block(buckets: int):
    """Distinct words and pairs of a block's texts, with their counts in its learning texts."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        learn = table.column("learn").to_numpy()
        blocks = list(token_hashes(table.column("text").combine_chunks()))
        use = np.concatenate([np.repeat(learn[row : row + len(first) - 1], np.diff(first)) for row, _, first in blocks])
        rows = []
        for kind in ("word", "pair"):
            found = np.concatenate([tokens if kind == "word" else pair_hashes(tokens, first) for _, tokens, first in blocks])
            hashes, _ = _distinct(found)
            counts = np.zeros(len(hashes), np.int64)
            learned, times = _distinct(found[use])
            counts[np.searchsorted(hashes, learned)] = times
            cuts = [0, *np.searchsorted(hashes, _edges(buckets)), len(hashes)]
            rows += [(kind, bucket, key[0].as_py(), _pack_hashes(hashes[a:b]), *_pack_counts(counts[a:b]))
                     for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return _rows(rows)
    return run


def _merge_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Adds up a bucket and sends the sums back to each block, in the order of its hashes."""
    kind, bucket = key[0].as_py(), key[1].as_py()
    parts = [_unpack_hashes(packed) for packed in table.column("hashes").to_pylist()]
    distinct, _ = _distinct(np.concatenate(parts))
    sums = np.zeros(len(distinct), np.int64)
    for part, packed, large in zip(parts, table.column("counts").to_pylist(), table.column("large").to_pylist(), strict=True):
        sums[np.searchsorted(distinct, part)] += _unpack_counts(packed, large)
    rows = [(kind, bucket, block, None, *_pack_counts(sums[np.searchsorted(distinct, part)]))
            for block, part in zip(table.column("block").to_pylist(), parts, strict=True)]
    if kind == "word":
        rows.append(("total", bucket, None, None, None, np.array([sums.sum(), (sums > 0).sum()], "<i8").tobytes()))
    return _rows(rows)


def _score_block(total: int, distinct: int):
    def run(key: tuple[pa.Scalar, ...], texts: pa.Table, sums: pa.Table) -> pa.Table:
        blocks = list(token_hashes(texts.column("text").combine_chunks()))
        words = _places(np.concatenate([tokens for _, tokens, _ in blocks]))
        pairs = _places(np.concatenate([pair_hashes(tokens, first) for _, tokens, first in blocks]))
        counts: dict[str, list] = {"word": [], "pair": []}
        for row in sums.sort_by("bucket").to_pylist():
            counts[row["kind"]].append(_unpack_counts(row["counts"], row["large"]))
        word_counts, pair_counts = (np.concatenate(counts[kind]).astype(np.float64) for kind in ("word", "pair"))
        results, start = [], 0
        ends = word_counts[words[blocks[0][2][1] - 1]]  # the first text's last token is an end
        for _, tokens, first in blocks:
            own = slice(start, start + len(tokens))
            seen, together, start = word_counts[words[own]], pair_counts[pairs[own]], own.stop
            single = (seen + 0.5) / (total + 0.5 * (distinct + 1))
            before = np.roll(seen, 1)
            before[first[:-1]] = ends
            # A word seen often tells more about what follows it.
            weight = PAIR_WEIGHT * before / (before + PAIR_PRIOR)
            mixed = weight * together / np.maximum(before, 1) + (1 - weight) * single
            results.append([np.diff(first), *(np.add.reduceat(x, first[:-1]) for x in ((seen > 0).astype(np.int64), np.log10(single), np.log10(mixed)))])
        columns = [pa.array(np.concatenate(column)) for column in zip(*results, strict=True)]
        return pa.table([texts.column("id"), *columns], ["id", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(documents: DataFrame, learn: Column, *, id_column: str = "doc_id", text_column: str = "text",
                block_bytes: int = TEXT_BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``learn`` holds.

    Returns ``id_column``, ``n_tokens`` (with the end), ``n_known`` (tokens that
    learning texts hold), ``train_tokens``, ``base_score`` from exact counts of
    single tokens with half a count added to each, and ``score``, which mixes in
    how often a token follows the one before it, also from exact counts.

    Null and empty texts consist of an end. Without learning texts no token is
    known. An empty table gives an empty result; other columns are ignored.
    """
    shared_root(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size // block_bytes) + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int"))
    counted = rows.groupBy("block").applyInArrow(_count_block(blocks), _PACKED)
    merged = counted.groupBy("kind", "bucket").applyInArrow(_merge_bucket, _PACKED).checkpoint()
    totals = [np.frombuffer(row[0], "<i8") for row in merged.where("kind = 'total'").select("large").collect()]
    total, distinct = (int(x) for x in np.sum(totals, axis=0)) if totals else (0, 0)
    kind = dict(rows.dtypes)["id"]
    sums = merged.where("kind <> 'total'").select("kind", "bucket", "block", "counts", "large")
    scored = rows.drop("learn").groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        _score_block(total, distinct), f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """The log10 probability of every document under a model of four fifths of them; the rest tests it."""
    def held_out() -> Column:
        return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1

    scored = score_texts(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
