"""User functions: scalar, table, aggregate and table-aggregate, plus per-task resources.

User aggregates run in two phases like Spark's own aggregates: a partial
state is built per key inside each Arrow batch of each task (no shuffle),
only the partial states are shuffled, and they are merged per key. A key
holding a third of the rows therefore ships one small state per batch, not
its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# ---------------------------------------------------------------- scalar

def label_values(ids: pd.Series, levels: pd.Series) -> pd.Series:
    """``ID`` upper-cased (full Unicode) followed by the level, or ``null`` text for a null level."""
    text = levels.map(lambda v: "null" if pd.isna(v) else str(int(v)))
    out = ids.str.upper() + text
    return out.where(ids.notna(), None)


def register_label_function(spark: SparkSession, name: str = "sensor_label"):
    """Register the label function for SQL use; returns the callable for DataFrame use."""
    fn = F.pandas_udf(label_values, "string")
    spark.udf.register(name, fn)
    return fn


# ---------------------------------------------------------------- aggregate

@dataclass(frozen=True)
class UserAggregate:
    """A user aggregate defined by partial, merge and finish steps over pandas.

    ``partial(values) -> state`` turns one batch's values of a key into a
    state (a tuple of numbers); ``merge(states) -> state`` folds a list of
    states; ``finish(state) -> value`` gives the result. ``state_schema`` is
    the DDL of the state fields and ``result_type`` the DDL type of the result.
    """

    partial: Callable[[pd.Series], tuple]
    merge: Callable[[list[tuple]], tuple]
    finish: Callable[[tuple], object]
    state_schema: str
    result_type: str


def _mean_partial(values: pd.Series) -> tuple:
    present = values.dropna()
    return (int(present.astype("int64").sum()), int(present.size))


def _mean_merge(states: list[tuple]) -> tuple:
    return (sum(int(s[0]) for s in states), sum(int(s[1]) for s in states))


def _mean_finish(state: tuple) -> float | None:
    total, count = state
    return None if count == 0 else total / count


MEAN = UserAggregate(_mean_partial, _mean_merge, _mean_finish, "total long, n long", "double")


def aggregate_udf(df: DataFrame, keys: Sequence[str], value: str, agg: UserAggregate, name: str) -> DataFrame:
    """Apply user aggregate ``agg`` to ``value`` per key, with map-side partial states."""
    keys = list(keys)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    state_fields = [f.name for f in StructType.fromDDL(agg.state_schema).fields]
    partial_schema = f"{key_schema}, {agg.state_schema}"

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for k, part in pdf.groupby(keys, dropna=False, sort=False):
                k = k if isinstance(k, tuple) else (k,)
                rows.append((*[None if pd.isna(x) else x for x in k], *agg.partial(part[value])))
            if rows:
                yield pd.DataFrame.from_records(rows, columns=[*keys, *state_fields])

    out_schema = f"{key_schema}, `{name}` {agg.result_type}"

    def merged(pdf: pd.DataFrame) -> pd.DataFrame:
        state = agg.merge(list(pdf[state_fields].itertuples(index=False, name=None)))
        return pd.DataFrame([[*pdf[keys].iloc[0].tolist(), agg.finish(state)]], columns=[*keys, name])

    states = df.select(*keys, value).mapInPandas(partials, partial_schema)
    return states.groupBy(*keys).applyInPandas(merged, out_schema)


def mean_udaf():
    """The mean as a grouped-aggregate pandas UDF, for ``spark.udf.register`` and SQL.

    Spark gives such a UDF all of a group's rows at once, so prefer
    :func:`aggregate_udf` for large groups.
    """

    @F.pandas_udf("double")
    def mean(values: pd.Series) -> float | None:
        present = values.dropna()
        return None if present.empty else float(present.astype("int64").sum()) / present.size

    return mean


# ---------------------------------------------------------------- table aggregate

def table_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """A user function returning several rows per group, applied in two phases.

    ``fn`` maps one key's rows (a pandas frame with the input columns) to its
    output rows with the same columns as its input plus any extra ones in
    ``schema``. It must be *re-applicable*: applying it to the union of its
    outputs over parts of a group must give its output over the whole group
    (true for top-k style functions). It first runs inside every batch, then
    once per key over the partial outputs.
    """
    keys = list(keys)
    in_schema = df.schema.simpleString()[len("struct<"):-1]
    in_cols = df.columns

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            parts = [fn(part)[in_cols] for _, part in pdf.groupby(keys, dropna=False, sort=False)]
            if parts:
                yield pd.concat(parts, ignore_index=True)

    reduced = df.mapInPandas(partials, in_schema)
    return reduced.groupBy(*keys).applyInPandas(lambda pdf: fn(pdf), schema)


def top_two(pdf: pd.DataFrame) -> pd.DataFrame:
    """The two largest non-null ``vc`` of a sensor with labels ``first`` and ``second``; duplicates kept."""
    present = pdf[pdf["vc"].notna()].sort_values("vc", ascending=False, kind="stable").head(2).copy()
    present["rank_label"] = ["first", "second"][: len(present)]
    return present


# ---------------------------------------------------------------- per-task resources

def map_with_resource(
    df: DataFrame,
    opener: Callable[[], object],
    fn: Callable[[object, pd.DataFrame], pd.DataFrame],
    schema: str,
    closer: Callable[[object], None] = lambda r: None,
) -> DataFrame:
    """Map Arrow batches through a resource opened once per task and always closed.

    ``opener()`` runs on the executor when the task starts, ``fn(resource,
    batch)`` per batch, and ``closer(resource)`` when the task ends or fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = opener()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            closer(resource)

    return df.mapInPandas(run, schema)


def lateral_words(lines: DataFrame, col: str, blocked: str, outer: bool = False, names: tuple[str, str] = ("word", "len")) -> DataFrame:
    """Table function joined laterally: ``(word, length)`` per piece of ``col`` split on runs of spaces.

    Rows whose text contains ``blocked`` produce nothing (or, with ``outer``,
    one row of nulls, as do rows with no pieces). Written with built-in
    generator expressions so it runs inside whole-stage code generation.
    """
    word, length = names
    pieces = F.filter(F.split(F.col(col), " +"), lambda p: p != "")
    pieces = F.when(F.col(col).contains(blocked), F.array().cast("array<string>")).otherwise(pieces)
    pairs = F.transform(pieces, lambda p: F.struct(p.alias(word), F.char_length(p).alias(length)))
    gen = F.inline_outer(pairs) if outer else F.inline(pairs)
    keep = [c for c in lines.columns if c != col]
    return lines.select(*keep, gen)


def register_split_words(spark: SparkSession, name: str = "split_words", blocked: str = "redacted"):
    """Register a Python table function ``name(text)`` yielding ``(word, len)`` for SQL ``LATERAL`` joins.

    Text containing ``blocked`` yields nothing. It runs row by row in Python,
    so the built-in :func:`lateral_words` is the faster choice in DataFrame
    code; this form serves SQL users who call a table function by name.
    """
    import re

    from pyspark.sql.functions import udtf

    spaces = re.compile(" +")

    @udtf(returnType="word: string, len: int")
    class SplitWords:
        def eval(self, text: str):
            if text is None or blocked in text:
                return
            for piece in spaces.split(text):
                if piece:
                    yield piece, len(piece)

    spark.udtf.register(name, SplitWords)
    return SplitWords
