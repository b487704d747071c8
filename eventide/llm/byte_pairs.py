"""Byte-level BPE with a public vocabulary, by recursive DuckDB queries inside each task.

A task splits its texts into words and keeps the words it has not seen yet. One
recursive query holds them as rows of (word, position, token). Each step joins
neighbouring tokens with the merge table and contracts the leftmost pair of
minimum rank in every word, until no word has a pair left. Decoding joins token
ids with the vocabulary and puts the pieces together in order.

Texts never leave their task, and a task holds one block of texts at a time.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .text_arrays import text_blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
_POSITIONS = 4096
_LONG_WORD = 512
_KEPT_WORDS = 800_000

# A row's key is its word's number times 4096 plus its position. `best` packs the
# merged token with the positions of the pair's left and right token.
CONTRACT_SQL = f"""
WITH RECURSIVE state(key, token, done) AS (
  SELECT key, token, false FROM letters
  UNION ALL
  SELECT key, CASE WHEN key % {_POSITIONS} = best // {_POSITIONS} % {_POSITIONS} THEN best // {_POSITIONS**2} ELSE token END, best IS NULL
  FROM (
    WITH pairs AS (
      SELECT key, token, next_key, merged
      FROM (SELECT key, token, lead(key) OVER w AS next_key, lead(token) OVER w AS next_token FROM state WHERE NOT done WINDOW w AS (ORDER BY key)) p
      LEFT JOIN merges m ON m.pair = p.token * 4294967296 + p.next_token AND p.next_key // {_POSITIONS} = p.key // {_POSITIONS}),
    firsts AS (
      SELECT key // {_POSITIONS} AS word, min(merged * {_POSITIONS**2} + key % {_POSITIONS} * {_POSITIONS} + next_key % {_POSITIONS}) AS best
      FROM pairs GROUP BY word)
    SELECT key, token, best FROM pairs JOIN firsts ON word = key // {_POSITIONS})
  WHERE best IS NULL OR key % {_POSITIONS} <> best % {_POSITIONS})
SELECT key // {_POSITIONS} AS word, token FROM state WHERE done ORDER BY key
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file: one token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairCoder:
    """Encodes and decodes texts with one vocabulary. Holds a DuckDB connection, so it stays in its process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known, self.split = ranks, {}, regex.compile(PATTERN).findall
        self.letters = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        self.tables = duckdb.connect(config={"threads": 1})
        self._fill("merges", pair=pa.array(pairs, pa.int64()), merged=pa.array(merged, pa.int64()))
        self._fill("vocabulary", token=pa.array(ranks.values(), pa.int64()), hex=pa.array([token.hex() for token in ranks]))

    def _fill(self, name: str, **columns: pa.Array) -> None:
        self.tables.register("given", pa.table(columns))
        self.tables.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.tables.unregister("given")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self.tables.register(name, pa.table(columns))
        found = self.tables.sql(sql).to_arrow_table()
        self.tables.unregister(name)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        words = [self.split(text) for text in texts]
        if len(self.known) > _KEPT_WORDS:
            self.known.clear()
        self._learn({word for row in words for word in row if word not in self.known})
        return [b"".join(map(self.known.__getitem__, row)) for row in words]

    def _learn(self, words: set[str]) -> None:
        rest = []
        for word in words:
            letters = word.encode()
            if letters in self.ranks:
                self.known[word] = self.ranks[letters].to_bytes(4, "little")
            elif len(letters) > _LONG_WORD:
                self.known[word] = np.array(self._contract_long(letters), "<u4").tobytes()
            else:
                rest.append((word, letters))
        if not rest:
            return
        sizes = np.array([len(letters) for _, letters in rest])
        number = np.repeat(np.arange(len(rest)), sizes)
        place = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tokens = self.letters[np.frombuffer(b"".join(letters for _, letters in rest), np.uint8)]
        found = self._query(CONTRACT_SQL, "letters", key=number * _POSITIONS + place, token=tokens)
        ids = found.column("token").to_numpy().astype("<u4").tobytes()
        ends = (np.searchsorted(found.column("word").to_numpy(), np.arange(len(rest) + 1)) * 4).tolist()
        for (word, _), start, end in zip(rest, ends[:-1], ends[1:], strict=True):
            self.known[word] = ids[start:end]

    def _contract_long(self, letters: bytes) -> list[int]:
        """The same contraction for a very long word, where one query step for each merge would take too long."""
        ends = list(range(1, len(letters) + 1))
        before = list(range(-1, len(letters) - 1))
        waiting: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            if start >= 0 and ends[start] < len(letters):
                end = ends[ends[start]]
                if (rank := self.ranks.get(letters[start:end])) is not None:
                    heapq.heappush(waiting, (rank, start, end))

        for start in range(len(letters)):
            offer(start)
        while waiting:
            _, start, end = heapq.heappop(waiting)
            middle = ends[start]
            if middle < end and middle > 0 and ends[middle] == end:
                ends[start], ends[middle] = end, 0
                if end < len(letters):
                    before[end] = start
                offer(start)
                offer(before[start])
        tokens, start = [], 0
        while start < len(letters):
            tokens.append(self.ranks[letters[start : ends[start]]])
            start = ends[start]
        return tokens

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes of each text from its token ids."""
        sizes = np.array([len(ids) // 4 for ids in encoded], np.int64)
        tokens = np.frombuffer(b"".join(encoded), "<u4").astype(np.int64)
        found = self._query(DECODE_SQL, "tokens", text=np.repeat(np.arange(len(encoded)), sizes), place=np.arange(len(tokens)), token=tokens)
        texts = dict(zip(found.column("text").to_pylist(), found.column("bytes").to_pylist(), strict=True))
        return [texts.get(row, b"") for row in range(len(encoded))]


_coders: dict[int, BytePairCoder] = {}


def _coder(ranks) -> BytePairCoder:
    """One coder for each process and vocabulary."""
    if ranks.value["key"] not in _coders:
        _coders.clear()
        _coders[ranks.value["key"]] = BytePairCoder(ranks.value["ranks"])
    return _coders[ranks.value["key"]]


def _shared_ranks(spark: SparkSession, path: str | None):
    ranks = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return spark.sparkContext.broadcast({"key": hash(frozenset(ranks.items())), "ranks": ranks})


def _encoded(coder: BytePairCoder, batch: pa.RecordBatch, texts: pa.Array):
    for block in text_blocks(texts):
        rows = slice(block.first, block.last)
        yield batch.slice(block.first, block.last - block.first), coder.encode([text or "" for text in texts[rows].to_pylist()])


def _decoded(coder: BytePairCoder, batch: pa.RecordBatch, tokens: pa.Array):
    for start in range(0, batch.num_rows, 256):
        yield batch.slice(start, 256), coder.decode([ids or b"" for ids in tokens.slice(start, 256).to_pylist()])


def encode(documents: DataFrame, *, text_column: str = "text", tokens_column: str = "tokens", check_column: str | None = None,
           rank_file: str | None = None) -> DataFrame:
    """``documents`` with the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    ``rank_file`` defaults to the 50k vocabulary in the folder that TOKENIZER_DIR
    names. Strings of special tokens in a text are ordinary text. Null and empty
    texts have no tokens. With ``check_column`` the ids are decoded at once, and
    that column says whether they give the text again. Existing columns of these
    names are replaced.
    """
    ranks = _shared_ranks(documents.sparkSession, rank_file)
    added = [name for name in (tokens_column, check_column) if name]
    kept = documents.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Encoding is often one step of many, so its tables and words go when the task ends.
        coder = BytePairCoder(ranks.value["ranks"])
        for batch in batches:
            for part, tokens in _encoded(coder, batch, batch.column(text_column)):
                columns = [*part.columns, pa.array(tokens, pa.binary())]
                if check_column:
                    texts = part.column(text_column).to_pylist()
                    columns.append(pa.array([(text or "").encode() == back for text, back in zip(texts, coder.decode(tokens), strict=True)]))
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, *added])

    schema = StructType(list(kept.schema)).add(tokens_column, "binary")
    return kept.mapInArrow(run, schema.add(check_column, "boolean") if check_column else schema)


def decode(encoded: DataFrame, *, tokens_column: str = "tokens", bytes_column: str = "bytes", rank_file: str | None = None) -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for; no ids (or null) give no bytes."""
    ranks = _shared_ranks(encoded.sparkSession, rank_file)
    kept = encoded.drop(bytes_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _decoded(_coder(ranks), batch, batch.column(tokens_column)):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, bytes_column])

    return kept.mapInArrow(run, StructType(list(kept.schema)).add(bytes_column, "binary"))


def round_trip(documents: DataFrame, *, text_column: str = "text", rank_file: str | None = None) -> DataFrame:
    """``documents`` without their text, but with counts and SHA-256 of its token ids and of the bytes decoded from them.

    Adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``. Both directions run
    in one pass, so neither ids nor bytes are stored. Null texts count as empty.
    """
    ranks = _shared_ranks(documents.sparkSession, rank_file)
    kept = documents.drop("n_tokens", "ids_sha256", "decoded_sha256")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            for part, tokens in _encoded(coder, batch, batch.column(text_column)):
                part = part.drop_columns(text_column)
                digests = [[hashlib.sha256(value).hexdigest() for value in values] for values in (tokens, coder.decode(tokens))]
                counts = pa.array([len(ids) // 4 for ids in tokens], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, counts, *map(pa.array, digests)], [*part.schema.names, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = StructType([field for field in kept.schema if field.name != text_column])
    return kept.mapInArrow(run, schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with checksums of its tokens and of the text decoded from them."""
    return round_trip(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
