"""Event-sequence matching on DataFrames.

A pattern is a chain of stage predicates (``Column`` conditions) matched per
key along an order such as ``(ts, seq)``. Instead of an automaton running row
by row, each pattern shape maps to a few set-oriented steps:

* fixed-distance shapes (``next``, ``A A``, ``A B A B``) read neighbours at
  fixed offsets (:func:`eventide.operators.scan.with_neighbors`);
* "followed by" looks up the first later row meeting a condition, a reverse
  running "last value" (:func:`first_after`);
* loops and skip strategies cut each key's rows into segments with a running
  count and aggregate or pair within segments.

All of these are chunked, so a key holding a large share of the rows is still
spread across tasks. Shapes whose *output* is all pairs of a key's events
(``followed by any``, combinations, every loop run) are keyed self-joins whose
cost is proportional to the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import ChunkPlan, Running, plan_chunks, running, with_neighbors, with_position


def first_after(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cond: Column,
    cols: Sequence[str],
    name: str,
    *,
    target_rows: int | None = None,
) -> DataFrame:
    """Add struct ``name`` with ``order`` and ``cols`` of the first later row of the key meeting ``cond``.

    Null when there is none. The struct's leading fields are the order
    columns, so two such structs compare by position.
    """
    packed = F.when(cond, F.struct(*[F.col(c) for c in [*order, *[c for c in cols if c not in order]]]))
    return running(
        df, keys, order, [Running(name, "last", packed)], inclusive=False, descending=True, target_rows=target_rows
    )


def later_pairs(
    firsts: DataFrame,
    seconds: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first_name: str,
    second_name: str,
    *,
    inclusive: bool = False,
    target_rows: int | None = None,
    plan: ChunkPlan | None = None,
) -> DataFrame:
    """Every pair of a row of ``firsts`` and a later row of ``seconds`` with equal keys.

    "Later" compares ``order`` (at-or-after with ``inclusive``). Returns keys
    plus structs ``first_name`` and ``second_name`` holding each side's
    columns. The work is proportional to the number of pairs. The rows
    of busy keys in ``seconds`` are cut into chunks of ``order[0]`` and each first
    row is sent only to its own chunk and the later non-empty chunks of its
    key, so the pairs of one busy key are produced by many tasks.
    """
    keys, order = list(keys), list(order)
    # Keys travel as one struct so rows with null keys pair among themselves, as in a grouping.
    gk = F.struct(*[F.col(k) for k in keys]).alias("_gk")
    a = firsts.select(gk, F.struct(*[F.col(c) for c in firsts.columns if c not in keys]).alias(first_name))
    b = seconds.select(gk, F.struct(*[F.col(c) for c in seconds.columns if c not in keys]).alias(second_name))
    pos_a = F.struct(*[F.col(f"{first_name}.{c}") for c in order])
    pos_b = F.struct(*[F.col(f"{second_name}.{c}") for c in order])
    later = (pos_a <= pos_b) if inclusive else (pos_a < pos_b)
    unpack = [F.col(f"_gk.{k}").alias(k) for k in keys]
    plan = plan or plan_chunks(seconds, order[0], target_rows, keys=keys)
    if plan.single:
        return a.join(b, "_gk").where(later).select(*unpack, first_name, second_name)
    a = a.withColumn("_ac", plan.expr(f"{first_name}.{order[0]}", "_gk."))
    b = b.withColumn("_c", plan.expr(f"{second_name}.{order[0]}", "_gk."))
    # Each first row goes only to the non-empty chunks of its key at or after its own
    # chunk, so the copies never outnumber the pairs they produce. The chunks are
    # matched first, among themselves, so a busy key's rows never meet in one task.
    reached = a.select("_gk", "_ac").distinct().join(b.select("_gk", "_c").distinct(), "_gk").where(F.col("_c") >= F.col("_ac"))
    a = a.join(reached, ["_gk", "_ac"]).drop("_ac")
    return a.join(b, ["_gk", "_c"]).where(later).select(*unpack, first_name, second_name)


def segment_ids(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundary: Column,
    name: str,
    *,
    inclusive: bool = True,
    target_rows: int | None = None,
    plan: ChunkPlan | None = None,
) -> DataFrame:
    """Add ``name``: the number of ``boundary`` rows of the key so far (including this row if ``inclusive``)."""
    out = running(
        df, keys, order, [Running(name, "count", F.when(boundary, F.lit(1)))], inclusive=inclusive,
        target_rows=target_rows, plan=plan,
    )
    return out.withColumn(name, F.col(name).cast("long"))


def runs_within_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stage: Column,
    stop: Column,
    *,
    target_rows: int | None = None,
) -> DataFrame:
    """Every run of one or more ``stage`` rows not crossing a ``stop`` row (other rows skipped).

    Returns keys, ``first`` and ``last`` structs of the run's ends and ``n``,
    the number of stage rows in it.
    """
    keys = list(keys)
    plan = plan_chunks(df, order[0], target_rows, keys=keys)
    seg = segment_ids(df, keys, order, stop, "_seg", plan=plan)
    # Segments are parts of their key: if no key is busy, no segment is.
    plan = plan if plan.single else None
    numbered = with_position(seg.where(stage), [*keys, "_seg"], order, "_k", target_rows=target_rows, plan=plan)
    pairs = later_pairs(numbered, numbered, [*keys, "_seg"], ["_k"], "first", "last", inclusive=True, target_rows=target_rows, plan=plan)
    n = (F.col("last._k") - F.col("first._k") + 1).cast("int").alias("n")
    return pairs.select(*keys, F.col("first").dropFields("_k").alias("first"), F.col("last").dropFields("_k").alias("last"), n)


def skip_past_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Column,
    second: Column,
    *,
    target_rows: int | None = None,
) -> DataFrame:
    """Non-overlapping ``first ... second`` matches, each search resuming after the last match.

    The earliest ``first`` row starts a match that ends at the next
    ``second`` row. Every match therefore ends at a ``second`` row whose
    stretch since the previous ``second`` row holds a ``first`` row, and
    starts at the earliest such ``first`` row: one aggregate per stretch.
    Returns keys and structs ``first``/``second`` of the matched rows.
    """
    keys = list(keys)
    seg = segment_ids(df, keys, order, second, "_seg", inclusive=False, target_rows=target_rows)
    own = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in [*order, *[c for c in own if c not in order]]])
    per = seg.groupBy(*keys, "_seg").agg(
        F.min(F.when(first, packed)).alias("first"),
        F.max(F.when(second, packed)).alias("second"),
    )
    return per.where(F.col("first").isNotNull() & F.col("second").isNotNull()).select(*keys, "first", "second")


def adjacent(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    offsets: Sequence[int],
    cols: Sequence[str],
    *,
    descending: bool = False,
    target_rows: int | None = None,
) -> DataFrame:
    """Rows with their neighbours at ``offsets`` (``next1``, ``prev2`` ... structs of ``cols``).

    ``descending`` shares the sort of a :func:`first_after` on the same rows.
    """
    return with_neighbors(df, keys, order, offsets, cols, descending=descending, target_rows=target_rows)
