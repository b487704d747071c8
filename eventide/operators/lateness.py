"""Late data against an arrival-order watermark.

The watermark seen by a row is the largest event time among rows that
arrived before it (all keys), minus the allowed disorder. It is a global
running maximum in arrival order, computed with the chunked scan so it stays
parallel. A row is *on time* while its window is still open
(``window_end > watermark``), a *late update* while the window is closed but
within the grace period, and *too late* after that. This deterministic rule
replaces a periodic watermark clock, whose answer would depend on timing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running


def with_arrival_watermark(
    df: DataFrame,
    time_col: str,
    order_col: str,
    delay: int,
    name: str = "watermark",
    *,
    seen: int | None = None,
    target_rows: int | None = None,
) -> DataFrame:
    """Add ``name``: max ``time_col`` over earlier arrivals minus ``delay`` (null for the first).

    ``seen`` is the largest time among rows that arrived before all of ``df``.
    """
    out = running(df, [], [order_col], [Running("_seen", "max", F.col(time_col))], inclusive=False, target_rows=target_rows)
    return out.withColumn(name, F.greatest("_seen", F.lit(seen).cast("long")) - F.lit(delay)).drop("_seen")


def drop_late(df: DataFrame, time_col: str, order_col: str, allowed: int, *, seen: int | None = None) -> DataFrame:
    """Rows at most ``allowed`` below the largest ``time_col`` of earlier arrivals; ``seen`` is that of rows before ``df``."""
    marked = with_arrival_watermark(df, time_col, order_col, allowed, "_watermark", seen=seen)
    return marked.where(F.col("_watermark").isNull() | (F.col(time_col) >= F.col("_watermark"))).drop("_watermark")


def classify_lateness(
    df: DataFrame,
    time_col: str,
    order_col: str,
    size: int,
    delay: int,
    grace: int = 0,
    *,
    seen: int | None = None,
    target_rows: int | None = None,
) -> DataFrame:
    """Add ``window_start``/``window_end`` (epoch units of ``time_col``), ``watermark`` and ``lateness``.

    ``lateness`` is ``on_time``, ``late_update`` (closed less than ``grace``
    ago) or ``too_late``.
    """
    start = F.floor(F.col(time_col) / F.lit(size)).cast("long") * F.lit(size)
    marked = with_arrival_watermark(df, time_col, order_col, delay, seen=seen, target_rows=target_rows)
    marked = marked.withColumn("window_start", start).withColumn("window_end", start + F.lit(size))
    wm, end = F.col("watermark"), F.col("window_end")
    kind = (
        F.when(wm.isNull() | (end > wm), F.lit("on_time"))
        .when(wm < end + F.lit(grace), F.lit("late_update"))
        .otherwise(F.lit("too_late"))
    )
    return marked.withColumn("lateness", kind)


def firing_parts(classified: DataFrame, keys: list[str], value_col: str, order_col: str) -> DataFrame:
    """Counts and sums per key, window and ``trigger_seq``: null for all on-time rows, else that of one late update.

    Takes the output of :func:`classify_lateness`. Parts of one log made from
    several batches may be put together with ``unionByName``.
    """
    trigger = F.when(F.col("lateness") == "late_update", F.col(order_col))
    kept = classified.where(F.col("lateness") != "too_late").withColumn("trigger_seq", trigger)
    return kept.groupBy(*keys, "window_start", "window_end", "trigger_seq").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(value_col).cast("long").alias("vc_sum")
    )


def late_firings(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Window results that fire when a window closes and again for each late update.

    One ``on_time`` firing per key and window with on-time rows, and one
    ``late`` firing per late update, which covers the on-time rows and the late
    updates that arrived up to it. Takes the output of :func:`firing_parts`, in
    which a window has one row and one more for each late update.
    """
    group = [*keys, "window_start", "window_end"]
    merged = parts.groupBy(*group, "trigger_seq").agg(F.sum("readings").alias("readings"), F.sum("vc_sum").alias("vc_sum"))
    so_far = Window.partitionBy(*group).orderBy(F.col("trigger_seq").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return merged.select(
        *group,
        F.when(F.col("trigger_seq").isNull(), "on_time").otherwise("late").alias("kind"),
        "trigger_seq",
        F.sum("readings").over(so_far).alias("readings"),
        F.sum("vc_sum").over(so_far).alias("vc_sum"),
    )
