"""Time windows and count windows.

Time windows are ``[start, end)``, aligned to the epoch, and emit nothing when
empty. They group on Spark's ``window`` / ``session_window`` structs, so the
aggregation is partial before the shuffle and works the same on streams.
Count windows number each key's rows with the chunked position helper so a
hot key does not serialise onto one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, plan_chunks, running, with_neighbors, with_position


def _flatten(grouped: DataFrame, keys: Sequence[str], start: str = "window_start", end: str = "window_end") -> DataFrame:
    rest = [c for c in grouped.columns if c not in keys and c not in ("_w", "_no_aggregate")]
    return grouped.select(*keys, F.col("_w.start").alias(start), F.col("_w.end").alias(end), *rest)


def tumble(df: DataFrame, keys: Sequence[str], time_col: str, size: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and fixed window of length ``size`` (e.g. ``"5 seconds"``).

    With no aggregates it returns the distinct ``(keys, window)`` pairs.
    """
    aggs = list(aggs) or [F.count(F.lit(1)).alias("_no_aggregate")]
    return _flatten(df.groupBy(*keys, F.window(time_col, size).alias("_w")).agg(*aggs), keys)


def hop(
    df: DataFrame, keys: Sequence[str], time_col: str, size: str, slide: str, aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate per key and overlapping window of length ``size`` starting every ``slide``.

    ``size`` need not be a multiple of ``slide``; each row joins every window
    that covers its time.
    """
    return _flatten(df.groupBy(*keys, F.window(time_col, size, slide).alias("_w")).agg(*aggs), keys)


def session(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: float,
    aggs: Sequence[Column],
    *,
    target_rows: int | None = None,
) -> DataFrame:
    """Aggregate per key and burst of rows separated by more than ``gap_seconds``.

    A session starts at its first row and ends at its last row plus the gap;
    rows exactly one gap apart stay together. Streams, and batches without
    a busy key, use Spark's ``session_window``. Other batches find
    session starts on the distinct
    ``(key, time)`` pairs with the chunked neighbour and running helpers, then
    join the start back and aggregate per ``(key, session)``, so a key with a
    large share of the rows is not sent to a single task.
    """
    keys = list(keys)
    if df.isStreaming or plan_chunks(df, time_col, target_rows, keys=keys).single:
        grouped = df.groupBy(*keys, F.session_window(time_col, f"{gap_seconds} seconds").alias("_w")).agg(*aggs)
        return _flatten(grouped, keys, "session_start", "session_end")
    gap_us = int(round(gap_seconds * 1_000_000))
    times = df.select(*keys, F.unix_micros(F.col(time_col)).alias("_t")).distinct()
    prev = with_neighbors(times, keys, ["_t"], [-1], ["_t"], target_rows=target_rows)
    starts = prev.withColumn("_new", F.col("prev1").isNull() | (F.col("_t") - F.col("prev1._t") > gap_us))
    starts = running(starts, keys, ["_t"], [Running("_start", "last", F.when(F.col("_new"), F.col("_t")))], target_rows=target_rows)
    # Join on one struct of key and time: struct equality treats null keys as equal.
    join_key = F.struct(F.struct(*[F.col(k) for k in keys]), F.col("_t"))
    rows = df.withColumn("_t", F.unix_micros(F.col(time_col))).withColumn("_kt", join_key)
    rows = rows.join(starts.select(join_key.alias("_kt"), "_start"), "_kt").drop("_kt")
    grouped = rows.groupBy(*keys, "_start").agg(*aggs, F.max("_t").alias("_last"))
    rest = [c for c in grouped.columns if c not in keys and c not in ("_start", "_last")]
    return grouped.select(
        *keys,
        F.timestamp_micros(F.col("_start")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"),
        *rest,
    )


def cumulate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_ms: int,
    size_ms: int,
    value_aggs: Sequence[Column],
) -> DataFrame:
    """Windows that share a start and grow by ``step_ms`` up to ``size_ms``.

    For each key and base window ``[s, s + size)`` holding a row, one row per
    cumulative window ``[s, s + k*step)`` from the first one holding a row up to
    the full size, even when a later step adds nothing. Each row is expanded
    into the (at most ``size / step``) windows that contain it before the
    partial aggregation, so the shuffle carries one row per window.
    """
    if size_ms % step_ms:
        raise ValueError("size must be a multiple of step")
    steps = size_ms // step_ms
    t_ms = F.unix_millis(F.col(time_col))
    base = F.floor(t_ms / F.lit(size_ms)).cast("long") * F.lit(size_ms)
    first_step = F.floor((t_ms - base) / F.lit(step_ms)).cast("int") + F.lit(1)
    expanded = df.select(
        "*",
        base.alias("_base"),
        F.explode(F.sequence(first_step, F.lit(steps))).alias("_k"),
    )
    grouped = expanded.groupBy(*keys, "_base", "_k").agg(*value_aggs)
    rest = [c for c in grouped.columns if c not in keys and c not in ("_base", "_k")]
    return grouped.select(
        *keys,
        F.timestamp_millis(F.col("_base")).alias("window_start"),
        F.timestamp_millis(F.col("_base") + F.col("_k") * F.lit(step_ms)).alias("window_end"),
        *rest,
    )


def window_all(df: DataFrame, time_col: str, size: str, aggs: Sequence[Column]) -> DataFrame:
    """One aggregate per window across all keys; partial aggregation stays parallel."""
    return tumble(df, [], time_col, size, aggs)


def count_tumble(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    aggs: Sequence[Column],
    *,
    target_rows: int | None = None,
) -> DataFrame:
    """Aggregate every ``n`` consecutive rows of a key; an incomplete tail emits nothing.

    Adds ``first_seq``/``last_seq``-style bounds through the aggregates the caller
    passes; the group number is ``(position - 1) / n``.
    """
    pos = with_position(df, keys, order, "_pos", target_rows=target_rows)
    grouped = pos.groupBy(*keys, F.floor((F.col("_pos") - 1) / n).alias("_grp")).agg(
        F.count(F.lit(1)).alias("_rows"), *aggs
    )
    return grouped.where(F.col("_rows") == n).drop("_grp", "_rows")


def count_slide(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    step: int,
    value_col: str,
    id_col: str,
    *,
    target_rows: int | None = None,
) -> DataFrame:
    """On every ``step``-th row of a key, aggregate it and the ``size - 1`` rows before it.

    Each row is sent to the (at most ``size``) windows that contain it and the
    windows are regrouped on ``(key, end position)``: every group is small,
    whatever the key's size. Returns keys, ``id_col`` of the closing row,
    ``readings`` and ``vc_sum`` of ``value_col``.
    """
    pos = with_position(df, keys, order, "_pos", target_rows=target_rows)
    ends = pos.select(
        *keys,
        "_pos",
        id_col,
        value_col,
        F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_back"),
    ).withColumn("_end", F.col("_pos") + F.col("_back"))
    ends = ends.where(F.col("_end") % step == 0)
    grouped = ends.groupBy(*keys, "_end").agg(
        F.max(F.when(F.col("_back") == 0, F.col(id_col))).alias(id_col),
        F.count(F.lit(1)).cast("int").alias("readings"),
        F.sum(value_col).cast("long").alias("vc_sum"),
    )
    return grouped.where(F.col(id_col).isNotNull()).drop("_end")
