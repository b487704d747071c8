"""Text-line jobs: tokens, word counts, lateral table functions and per-source word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.udfs import lateral_words
from eventide.operators import text
from eventide.operators.scan import plan_chunks
from eventide.sources.tables import read_table

BLOCKED = "redacted"


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Count of every word over all lines (split on single spaces, exact text)."""
    return text.word_count(read_table(spark, base, "text_lines"), "line")


WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> '' GROUP BY word
"""


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per word of each line with its 0-based position among the line's words."""
    return text.tokenize(read_table(spark, base, "text_lines"), "line", ["seq"])


TOKENIZE_LINES_SQL = """
SELECT seq, unnest(range(len(l)))::INT AS pos, unnest(l) AS word
FROM (SELECT seq, list_filter(string_split(line, ' '), lambda x: x <> '') AS l FROM text_lines)
"""


def lateral_split_words(spark: SparkSession, base: str) -> DataFrame:
    """Each line's words with their lengths; lines holding the blocked token vanish."""
    lines = read_table(spark, base, "text_lines").select("seq", "line")
    return lateral_words(lines, "line", BLOCKED, outer=False, names=("word", "len"))


LATERAL_SPLIT_WORDS_SQL = """
SELECT seq, word, length(word)::INT AS len FROM (
  SELECT seq, unnest(list_filter(regexp_split_to_array(line, ' +'), lambda x: x <> '')) AS word
  FROM text_lines WHERE NOT contains(line, 'redacted'))
"""


def left_lateral_split_words(spark: SparkSession, base: str) -> DataFrame:
    """As the lateral split, but a line with no words stays once with nulls."""
    lines = read_table(spark, base, "text_lines").select("seq", "line")
    return lateral_words(lines, "line", BLOCKED, outer=True, names=("w", "l"))


LEFT_LATERAL_SPLIT_WORDS_SQL = """
WITH p AS (SELECT seq, CASE WHEN contains(line, 'redacted') THEN [] ELSE
                  list_filter(regexp_split_to_array(line, ' +'), lambda x: x <> '') END AS l FROM text_lines)
SELECT seq, unnest(l) AS w, length(unnest(l))::INT AS l FROM p WHERE len(l) > 0
UNION ALL SELECT seq, NULL, NULL FROM p WHERE len(l) = 0
"""


def accumulate_words_from(lines: DataFrame, *, target_rows: int | None = None) -> DataFrame:
    """Per source, every word in line order then position: ``source``, ``words``, ``n_words``.

    The result row per source holds all of its words, so its size is the
    source's text. The sorting happens in parallel: each source's lines are
    cut into chunks of line numbers, each chunk's words are sorted on their
    own, and the per-source row only concatenates the sorted chunks.
    """
    plan = plan_chunks(lines, "seq", target_rows, keys=["source"])
    tokens = lines.select(
        "source", F.col("seq"), plan.expr().alias("_chunk"),
        F.posexplode_outer(text.words_of(F.col("line"))).alias("pos", "word"),
    )
    per_chunk = tokens.groupBy("source", "_chunk").agg(
        F.array_sort(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("seq", "pos", "word")))).alias("_part")
    )
    per_source = per_chunk.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("_chunk", "_part"))).alias("_parts"))
    words = F.flatten(F.transform(F.col("_parts"), lambda p: F.transform(p["_part"], lambda t: t["word"])))
    return per_source.select("source", words.alias("words")).withColumn("n_words", F.size("words").cast("long"))


def accumulate_words(spark: SparkSession, base: str) -> DataFrame:
    """Per text source, the ordered list of all words seen."""
    return accumulate_words_from(read_table(spark, base, "text_lines"))


ACCUMULATE_WORDS_SQL = """
WITH t AS (SELECT source, seq, l FROM (SELECT source, seq, list_filter(string_split(line, ' '), lambda x: x <> '') AS l FROM text_lines)),
w AS (SELECT source, seq, unnest(range(len(l))) AS pos, unnest(l) AS word FROM t)
SELECT s.source, coalesce((SELECT list(word ORDER BY seq, pos) FROM w WHERE w.source = s.source), []) AS words,
       coalesce((SELECT count(*) FROM w WHERE w.source = s.source), 0) AS n_words
FROM (SELECT DISTINCT source FROM text_lines) s
"""
