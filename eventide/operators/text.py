"""Splitting lines into words with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words_of(line: Column, pattern: str = " ") -> Column:
    """Non-empty pieces of ``line`` split on regex ``pattern`` (a single space by default)."""
    return F.filter(F.split(line, pattern, -1), lambda w: w != "")


def tokenize(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """One row per non-empty space-separated token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return df.select(*keep, F.posexplode(words_of(F.col(col))).alias("pos", "word"))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of every exact word; counted partially per task before the shuffle."""
    words = df.select(F.explode(words_of(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
