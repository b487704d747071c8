"""Stream-style joins expressed on DataFrames.

* window join: pairs sharing a key and a tumbling window;
* interval (band) join: pairs whose times lie within a bound of each other,
  bucketed on time so a busy key is split across many join keys;
* as-of lookup: for each row, the latest row of a second table at or before
  its time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running

BROADCAST_ROW_LIMIT = 10_000


def window_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str, size_s: int
) -> DataFrame:
    """Inner join of rows sharing ``keys`` and a tumbling window of ``size_s`` seconds.

    Adds ``window_start``. Both sides are bucketed by window, so the join key
    is ``keys + window`` and a busy key spreads over its windows.
    """
    def bucket(df, col):
        return df.withColumn("_wb", F.floor(F.unix_seconds(F.col(col)) / F.lit(size_s)).cast("long"))

    joined = bucket(left, left_time).join(bucket(right, right_time), [*keys, "_wb"])
    return joined.withColumn("window_start", F.timestamp_seconds(F.col("_wb") * F.lit(size_s))).drop("_wb")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower: int,
    upper: int,
    bucket: int | None = None,
) -> DataFrame:
    """Inner join where ``left_time + lower <= right_time <= left_time + upper`` (both ends included).

    Times are numbers in one unit. The right side is bucketed on
    ``floor(t / bucket)`` and each left row probes the few buckets its band
    covers, so the equi-join key is ``keys + bucket``: a key with many rows is
    split by time instead of forming one huge join group. Column names of the
    two sides must not clash except for ``keys``.
    """
    width = upper - lower
    bucket = bucket or max(1, width * 8)
    lo = F.floor((F.col(left_time) + F.lit(lower)) / F.lit(bucket)).cast("long")
    hi = F.floor((F.col(left_time) + F.lit(upper)) / F.lit(bucket)).cast("long")
    probes = left.withColumn("_b", F.explode(F.sequence(lo, hi)))
    buckets = right.withColumn("_b", F.floor(F.col(right_time) / F.lit(bucket)).cast("long"))
    cond = [probes[k] == buckets[k] for k in keys] + [probes["_b"] == buckets["_b"]]
    joined = probes.join(buckets, cond)
    band = (buckets[right_time] >= probes[left_time] + F.lit(lower)) & (buckets[right_time] <= probes[left_time] + F.lit(upper))
    cols = [probes[k] for k in keys] + [probes[c] for c in left.columns if c not in keys] + [
        buckets[c] for c in right.columns if c not in keys
    ]
    return joined.where(band).select(*cols)


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    right_rank: str,
    value: str,
    name: str,
    *,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    target_rows: int | None = None,
) -> DataFrame:
    """Add ``name``: ``right.value`` of the latest right row with ``right_time <= left_time``.

    Among right rows at one time the greatest ``right_rank`` wins; rows before
    any right row get null. A right side of at most ``broadcast_limit``
    distinct times (counted first) becomes validity ranges, broadcast and
    joined on a time bucket so each left row checks only the ranges that
    overlap its bucket. A larger one is merged with the left rows in time
    order and carried forward by a chunked running "last value", which needs
    no broadcast.
    """
    latest = right.groupBy(right_time).agg(F.max_by(F.col(value), F.col(right_rank)).alias("_v"))
    n = latest.count()
    if n <= broadcast_limit:
        return _bucketed_range_lookup(left, latest, left_time, right_time, name, n)

    # The value travels inside a struct so a rule whose value is null still counts as the latest rule.
    boxed = latest.select(right_time, F.struct(F.col("_v").alias("v")).alias("_v"))
    marks = boxed.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields],
        F.col(right_time).cast(left.schema[left_time].dataType).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("_v"),
    )
    rows = left.select(
        "*", F.col(left_time).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast(boxed.schema["_v"].dataType).alias("_v")
    )
    merged = running(marks.unionByName(rows), [], ["_t", "_kind"], [Running("_found", "last", F.col("_v"))], target_rows=target_rows)
    return merged.where(F.col("_kind") == 1).withColumn(name, F.col("_found.v")).drop("_t", "_kind", "_v", "_found")


def _bucketed_range_lookup(left: DataFrame, latest: DataFrame, left_time: str, right_time: str, name: str, n: int) -> DataFrame:
    """Broadcast equi-join of left rows with validity ranges ``[from, to)`` on a coarse time bucket.

    The bucket width is the time span of the ranges divided by their number,
    so the ranges expand into about ``2 n`` (bucket, range) rows. Left times
    outside the span are clamped to the first or last bucket; the exact
    containment test then decides.
    """
    w = Window.orderBy(right_time)
    ranges = latest.select(F.col(right_time).alias("_from"), F.lead(right_time).over(w).alias("_to"), F.col("_v"))
    bounds = latest.agg(F.min(right_time).alias("lo"), F.max(right_time).alias("hi")).first()
    if bounds["lo"] is None:
        return left.withColumn(name, F.lit(None).cast(latest.schema["_v"].dataType))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, -(-(hi - lo + 1) // max(1, n)))
    last_bucket = (hi - lo) // width
    bucket = lambda c: F.floor((c - F.lit(lo)) / F.lit(width)).cast("long")
    upto = F.when(F.col("_to").isNull(), F.lit(last_bucket)).otherwise(bucket(F.col("_to") - F.lit(1)))
    expanded = ranges.withColumn("_b", F.explode(F.sequence(bucket(F.col("_from")), F.greatest(upto, bucket(F.col("_from"))))))
    t = F.col(left_time)
    probe = left.withColumn("_b", F.least(F.greatest(bucket(t), F.lit(0)), F.lit(last_bucket)))
    cond = (probe["_b"] == expanded["_b"]) & (t >= F.col("_from")) & (F.col("_to").isNull() | (t < F.col("_to")))
    joined = probe.join(F.broadcast(expanded), cond, "left")
    return joined.drop("_b", "_from", "_to").withColumnRenamed("_v", name)
