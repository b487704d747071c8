"""Toxicity scores from a small convolutional text classifier trained in numpy.

Every word is looked up by hash in a table of embeddings, together with its
first letters, so unseen endings of a known stem still count. Filters one, two
and three words wide run over the whole text, each keeps its largest response,
and a logistic layer turns those into a score. A second head guesses the
text's language from the same hashed words; the decision threshold is chosen
for each language on labelled texts kept out of the training.

The model is fitted on a bounded sample of labelled documents and then scores
every document in one pass without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .text_arrays import byte_class, find_words, hash_ranges, lower_ascii, prefix_sums, text_blocks

SAMPLE_PER_LABEL = 4000
DECISION = 0.7
_BUCKETS = 1 << 16
_DIMENSIONS = 8
_FILTERS = 8
_WIDTHS = (1, 2, 3)
_STEM_BYTES = 4
_IS_WORD = byte_class("0123456789abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)


def hashed_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, word and stem buckets, and where each text's words begin."""
    for block in text_blocks(column):
        block = block._replace(data=lower_ascii()[block.data])
        words = find_words(block, _IS_WORD)
        sums = prefix_sums(block.data)
        whole = hash_ranges(sums, words.starts, words.ends) % np.uint64(_BUCKETS)
        stem = hash_ranges(sums, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)) % np.uint64(_BUCKETS)
        yield block.first, whole.astype(np.int32), stem.astype(np.int32), words.first


class ConvolutionalClassifier:
    """Hashed embeddings, max-pooled filters of several widths, and a logistic layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.05, (2, _BUCKETS, _DIMENSIONS)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (width, _DIMENSIONS, _FILTERS)).astype(np.float32) for width in _WIDTHS]
        self.bias = np.zeros(len(_WIDTHS) * _FILTERS, np.float32)
        self.out = np.full(len(self.bias), 0.1, np.float32)
        self.out_bias = np.float32(-1)
        self.languages: list[str] = []
        self.language_weights = np.zeros((_BUCKETS, 0), np.float32)
        self.thresholds = np.zeros(1, np.float32)
        self.slope = 1.0

    def _pool(self, whole, stem, first):
        """Largest response of each filter in each text, and the word where it stands (-1: none is positive)."""
        texts = len(first) - 1
        vectors = self.words[0][whole] + self.words[1][stem]
        counts = np.diff(first)
        pooled = np.zeros((texts, len(self.bias)), np.float32)
        place = np.full((texts, len(self.bias)), -1, np.int64)
        for slot, (width, weights) in enumerate(zip(_WIDTHS, self.filters, strict=True)):
            full = np.flatnonzero(counts >= width)
            if not len(full):
                continue
            size = len(vectors) - width + 1
            response = sum(vectors[step : step + size] @ weights[step] for step in range(width))
            columns = slice(slot * _FILTERS, (slot + 1) * _FILTERS)
            response += self.bias[columns]
            if width > 1:  # windows that run into the next text
                crossing = (first[1:-1, None] - np.arange(1, width)).ravel()
                response[crossing[(crossing >= 0) & (crossing < size)]] = -np.inf
            bounds = first[full]
            best = np.maximum.reduceat(response, bounds, axis=0)
            pooled[full, columns] = np.maximum(best, 0)
            place[full, columns] = np.where(best > 0, 0, -1)
            self._response = response if self._keep else None
            if self._keep:
                for text, start in zip(full, bounds, strict=True):
                    stop = min(first[text + 1], size)
                    at = response[start:stop].argmax(axis=0) + start
                    place[text, columns] = np.where(place[text, columns] == 0, at, -1)
        return pooled, place

    _keep = False

    def logits(self, whole, stem, first) -> np.ndarray:
        pooled, _ = self._pool(whole, stem, first)
        return pooled @ self.out + self.out_bias

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, epochs: int = 6, rate: float = 0.02, seed: int = 7) -> None:
        """Trains with Adagrad. The first embedding component starts at how far a word is tied to either label."""
        rng = np.random.default_rng(seed)
        for slot in (0, 1):
            seen, bad = np.zeros(_BUCKETS), np.zeros(_BUCKETS)
            for text, label in zip(texts, toxic, strict=True):
                buckets = np.unique(text[slot])
                seen[buckets] += 1
                bad[buckets] += label
            share = toxic.mean()
            tie = (bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
            self.words[slot][:, 0] = np.sign(tie) * np.log1p(np.abs(tie)) / 2
        for weights in self.filters:
            weights[:, 0, : _FILTERS // 2] = np.abs(weights[:, 0, : _FILTERS // 2]) + 0.5 / len(weights)
        grads = {"words": np.full_like(self.words[:, :, :1], 1e-2), "out": np.full_like(self.out, 1e-2), "bias": np.full_like(self.bias, 1e-2)}
        filter_grads = [np.full_like(w, 1e-2) for w in self.filters]
        self._keep = True
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), 64):
                chosen = order[start : start + 64]
                whole, stem = (np.concatenate([texts[i][slot] for i in chosen]) for slot in (0, 1))
                first = np.concatenate([[0], np.cumsum([len(texts[i][0]) for i in chosen])])
                if not len(whole):
                    continue
                pooled, place = self._pool(whole, stem, first)
                error = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.out_bias, -30, 30))) - toxic[chosen]
                error = (error / len(chosen)).astype(np.float32)
                back = error[:, None] * self.out * (place >= 0)
                for slot, (width, weights) in enumerate(zip(_WIDTHS, self.filters, strict=True)):
                    columns = slice(slot * _FILTERS, (slot + 1) * _FILTERS)
                    text, column = np.nonzero(back[:, columns])
                    at, gradient = place[:, columns][text, column], back[:, columns][text, column]
                    change = np.zeros_like(weights)
                    for step in range(width):
                        a, b = whole[at + step], stem[at + step]
                        vectors = self.words[0][a] + self.words[1][b]
                        np.add.at(change[step].T, column, vectors * gradient[:, None])
                        pull = weights[step].T[column] * gradient[:, None]
                        for table, buckets in ((0, a), (1, b)):
                            np.add.at(grads["words"][table], buckets, (pull**2).mean(axis=1, keepdims=True))
                            np.add.at(self.words[table], buckets, -rate * pull / np.sqrt(grads["words"][table][buckets]))
                    filter_grads[slot] += change**2
                    weights -= rate * change / np.sqrt(filter_grads[slot])
                change = pooled.T @ error
                grads["out"] += change**2
                self.out -= rate * change / np.sqrt(grads["out"])
                self.out_bias -= np.float32(rate * error.sum() * 5)
        self._keep = False
        self._response = None

    def fit_languages(self, texts, languages: list) -> None:
        """Word frequencies of each language, for guessing a text's language from its words."""
        self.languages = sorted({x for x in languages if x})
        counts = np.full((_BUCKETS, len(self.languages)), 0.1)
        for (whole, _), language in zip(texts, languages, strict=True):
            if language:
                np.add.at(counts[:, self.languages.index(language)], whole, 1)
        weights = np.log(counts / counts.sum(axis=0)) if self.languages else counts
        self.language_weights = weights.astype(np.float32)

    def guess_languages(self, whole, first) -> np.ndarray:
        """Index of each text's likeliest language, 0 if there is nothing to tell by."""
        guess = np.zeros(len(first) - 1, np.int64)
        full = np.flatnonzero(np.diff(first))
        if len(full) and self.languages:
            guess[full] = np.add.reduceat(self.language_weights[whole], first[full], axis=0).argmax(axis=1)
        return guess

    def learn(self, texts: list, toxic: np.ndarray, languages: list[str | None]) -> None:
        """Fits everything to ``texts``, of which a fifth only sets the thresholds."""
        held = np.arange(len(texts)) % 5 == 0
        use = np.flatnonzero(~held)
        self.fit_languages([texts[i] for i in use], [languages[i] for i in use])
        if 0 < toxic[use].sum() < len(use):
            self.fit([texts[i] for i in use], toxic[use])
        logits, guesses = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for i, (whole, stem) in enumerate(texts):
            first = np.array([0, len(whole)])
            logits[i], guesses[i] = self.logits(whole, stem, first)[0], self.guess_languages(whole, first)[0]
        self.calibrate(logits[held], toxic[held], guesses[held])

    def calibrate(self, logits: np.ndarray, toxic: np.ndarray, languages: np.ndarray, least: int = 15) -> None:
        """The best threshold for each guessed language; a language with few toxic texts gets the common one."""
        common = best_threshold(logits, toxic)
        self.thresholds = np.full(max(1, len(self.languages)), common)
        for language in range(len(self.languages)):
            own = languages == language
            if toxic[own].sum() >= least and (1 - toxic[own]).sum() >= least:
                self.thresholds[language] = best_threshold(logits[own], toxic[own])
        self.slope = 4 / max(1e-3, float(logits.std()))

    def scores(self, whole, stem, first) -> np.ndarray:
        """Scores from 0 to 1 that reach :data:`DECISION` exactly at the threshold of the text's language."""
        over = self.logits(whole, stem, first) - self.thresholds[self.guess_languages(whole, first)]
        return 1 / (1 + np.exp(-np.clip(self.slope * over + np.log(DECISION / (1 - DECISION)), -30, 30)))


def best_threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the highest F1, in the middle of the gap around it."""
    if not len(logits) or not toxic.any():
        return float(logits.max(initial=0)) + 1
    order = np.argsort(-logits, kind="stable")
    found = np.cumsum(toxic[order])
    f1 = 2 * found / (np.arange(1, len(order) + 1) + toxic.sum())
    ends = np.append(logits[order][1:] != logits[order][:-1], True)
    at = int(np.where(ends, f1, -1).argmax())
    below = logits[order][at + 1] if at + 1 < len(order) else logits[order][at] - 1
    return float((logits[order][at] + below) / 2)


def labelled_sample(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", label_column: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``documents`` with their label, for at most ``per_label`` ids of each label, chosen by the hash of the id.

    The choice is made among the labels, so that only chosen texts move.
    """
    known = labels.where(F.col(id_column).isNotNull()).select(id_column, label_column)
    chosen = [known.where(F.col(label_column) == label).orderBy(F.xxhash64(id_column), id_column).limit(per_label) for label in (0, 1)]
    return documents.join(F.broadcast(chosen[0].unionByName(chosen[1])), id_column)


def _pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, whole, stem, first in hashed_words(batch.column("text")):
            packed = [pa.array([words[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary()) for words in (whole, stem)]
            part = batch.slice(row, len(first) - 1)
            yield pa.RecordBatch.from_arrays([*packed, *(part.column(name) for name in ("toxic", "lang", "place"))], ["whole", "stem", "toxic", "lang", "place"])


def _fit(per_label: int):
    """Fits a classifier on all rows of the task and returns it in one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, batches = ConvolutionalClassifier(), list(batches)
        sample = pa.Table.from_batches(batches).sort_by([("toxic", "ascending"), ("place", "ascending")]) if batches else None
        if sample is not None and sample.num_rows:
            toxic = sample.column("toxic").to_numpy()
            sample = sample.take(np.concatenate([np.flatnonzero(toxic == label)[:per_label] for label in (0, 1)]))
        if sample is None or not sample.num_rows:
            model.thresholds += 1
        else:
            packed = (([np.frombuffer(x.as_buffer(), np.int32) for x in sample.column(name)]) for name in ("whole", "stem"))
            model.learn(list(zip(*packed, strict=True)), sample.column("toxic").to_numpy(), sample.column("lang").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])
    return run


def train(labelled: DataFrame, *, text_column: str = "text", label_column: str = "toxic", language_column: str | None = "lang",
          per_label: int = SAMPLE_PER_LABEL) -> ConvolutionalClassifier:
    """Fits the classifier on ``labelled``, a sample of bounded size such as :func:`labelled_sample` gives.

    Tasks turn the texts into word numbers, and one task fits the model, on at most
    ``per_label`` texts of each label, chosen by text hash. A fifth of them sets
    the thresholds. Rows with a null label are left out. Without any row the
    classifier gives every text the same low score.
    """
    text = F.coalesce(text_column, F.lit(""))
    language = F.col(language_column) if language_column else F.lit(None).cast("string")
    rows = labelled.select(text.alias("text"), F.col(label_column).cast("int").alias("toxic"), language.alias("lang"), F.xxhash64(text).alias("place"))
    packed = rows.where("toxic in (0, 1)").mapInArrow(_pack_words, "whole binary, stem binary, toxic int, lang string, place long")
    fitted = packed.repartition(1).mapInArrow(_fit(per_label), "model binary").collect()
    return pickle.loads(fitted[0]["model"])


def score(documents: DataFrame, model: ConvolutionalClassifier, *, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``documents`` with the toxicity of each whole text as ``score_column``.

    Null and empty texts get the score of a text without words. A column already
    named ``score_column`` is replaced; all other columns and rows stay.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(score_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, whole, stem, first in hashed_words(batch.column(text_column)):
                scores[row : row + len(first) - 1] = held.value.scores(whole, stem, first)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_column])

    schema = StructType(list(kept.schema)).add(score_column, "double")
    return kept.mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the rest tests it."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out)
    model = train(labelled_sample(documents, labels))
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))
