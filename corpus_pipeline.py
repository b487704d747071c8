"""Prepares a document table for training: filter, deduplicate, decontaminate, mask and tokenise.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last adds token ids. :func:`run` stores every stage's
result in the cluster's shared folder, so a lost executor repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_pairs, contamination, near_duplicates, secrets, toxicity
from eventide.session import new_work_dir


TEXT_KEY = "_text_key"


def _by_text(docs: DataFrame) -> DataFrame:
    """Names documents by a checksum of their text, on which alone the next stages decide; ids may be null or repeated."""
    return docs.withColumn(TEXT_KEY, F.xxhash64("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that score as toxic. The classifier learns from the labelled documents of the original table."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    known = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    scored = toxicity.score(docs, toxicity.train(toxicity.labelled_sample(known, labels)), score_column="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.DECISION).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold a passage of a benchmark item verbatim."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contamination.remove_contaminated(_by_text(docs), items, id_column=TEXT_KEY).drop(TEXT_KEY)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks passwords, tokens and keys in the texts; every document stays."""
    docs = _by_text(docs)
    return secrets.mask_secrets(docs, secrets.scan(docs, id_column=TEXT_KEY), id_column=TEXT_KEY).drop(TEXT_KEY)


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token ids as ``tokens`` and checks that they decode to the text, as ``lossless``."""
    return byte_pairs.encode(docs, check_column="lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
