"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of signs. Three letters in a row are bound
into one vector by multiplying their vectors, each rotated by its place, and a
text is the sum of its bound vectors. A language's prototype is the sum over its
texts. A text gets the language whose prototype has the highest cosine with it.

Summing is linear, so prototypes come from letter-triple counts that Spark adds
up over all learning texts; only those counts, whose number is fixed, reach the
driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .text_arrays import text_blocks

UNKNOWN = "und"
DIMENSIONS = 512
_CODES = 32
_TRIPLES = _CODES**3


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """0 for characters between words, 1 to 31 for letters: a to z share none, other letters are spread."""
    codes = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        character = chr(point)
        if character.isalpha():
            small = ord(character.lower()[0])
            codes[point] = small - 96 if 97 <= small <= 122 else 27 + small % 5
    return codes


@lru_cache(maxsize=1)
def triple_vectors(dimensions: int = DIMENSIONS) -> np.ndarray:
    """The bound vector of every triple of letter codes."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (_CODES, dimensions))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(_TRIPLES, dimensions)


def letter_triples(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: rows covered, the triples' texts and codes, and how many letters each text has.

    A run of characters other than letters counts as one gap, and triples
    around a gap show how words begin and end.
    """
    for block in text_blocks(column):
        codes = _letter_codes()[np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        begins = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
        text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        letters = np.bincount(text[codes > 0], minlength=len(begins) - 1)
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (text[1:] != text[:-1])
        codes, text = codes[keep].astype(np.int32), text[keep]
        triples = codes[:-2] * _CODES**2 + codes[1:-1] * _CODES + codes[2:]
        inside = text[:-2] == text[2:]
        yield block.first, block.last, text[:-2][inside], triples[inside], letters


class LanguageProfiles:
    """Prototype vectors of the languages, and the weight of each letter triple."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        # Triples that are common everywhere tell little; the weight evens them out.
        self.weights = 1 / np.sqrt(shares.mean(axis=0) + 1e-5) if len(languages) else np.ones(_TRIPLES)
        bundled = (shares * self.weights).astype(np.float32) @ triple_vectors().astype(np.float32)
        self.prototypes = bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)

    def similarities(self, text: np.ndarray, triples: np.ndarray, texts: int) -> np.ndarray:
        """Cosine of each text with each prototype; 0 for a text without triples."""
        pairs, counts = np.unique(text.astype(np.int64) * _TRIPLES + triples, return_counts=True)
        begins = np.searchsorted(pairs, np.arange(texts + 1) * _TRIPLES)
        triples = pairs % _TRIPLES
        amounts = (counts * self.weights[triples]).astype(np.float32)
        bundles = np.zeros((texts, self.prototypes.shape[1]), np.float32)
        vectors = triple_vectors()
        for row in np.flatnonzero(np.diff(begins)):
            own = slice(begins[row], begins[row + 1])
            bundles[row] = amounts[own] @ vectors[triples[own]].astype(np.float32)
        return bundles @ self.prototypes.T / np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1e-9)


def learn_profiles(texts: DataFrame, *, text_column: str = "text", language_column: str = "lang") -> LanguageProfiles:
    """Profiles from all rows of ``texts``; rows whose text or language is null teach nothing."""
    rows = texts.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = pc.dictionary_encode(batch.column("lang"))
            codes, names = names.indices.to_numpy(), names.dictionary.to_pylist()
            for first, last, text, triples, _ in letter_triples(batch.column("text")):
                found = np.bincount(codes[first:last][text] * np.int64(_TRIPLES) + triples, minlength=len(names) * _TRIPLES)
                for name, row in zip(names, found.reshape(len(names), _TRIPLES), strict=True):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(row[seen])], ["lang", "triple", "n"])

    counted = rows.mapInArrow(count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted.column("lang").to_pylist()))
    counts = np.zeros((len(languages), _TRIPLES))
    if languages:
        at = pc.index_in(counted.column("lang"), pa.array(languages)).to_numpy()
        counts[at, counted.column("triple").to_numpy()] = counted.column("n").to_numpy()
    return LanguageProfiles(languages, counts)


def identify(documents: DataFrame, profiles: LanguageProfiles, *, text_column: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the cosine with that language's prototype (0 to 1).

    A text that is null or has no letter gets ``und`` and 0, as does every text
    when no language was learned. Ties go to the language first by name. Columns
    already named ``lang_pred`` or ``score`` are replaced; all others stay.
    """
    held = documents.sparkSession.sparkContext.broadcast(profiles)
    kept = documents.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*held.value.languages, UNKNOWN], object)
        for batch in batches:
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if len(names) > 1:
                for first, last, text, triples, letters in letter_triples(batch.column(text_column)):
                    near = held.value.similarities(text, triples, last - first)
                    best[first:last] = np.where(letters > 0, near.argmax(axis=1), len(names) - 1)
                    score[first:last] = np.where(letters > 0, np.clip(near.max(axis=1), 0, 1), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, StructType(list(kept.schema)).add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest tests it."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    found = identify(documents.select("doc_id", "text"), learn_profiles(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
