"""Water-level sensor jobs over the sensor log.

``ts`` is epoch milliseconds; ``vc`` is the level and may be null. Sums are
64-bit and null when every input is null. Arrival order is ``seq``; event-time
order is ``(ts, seq)``. Per-sensor sequential work goes through the chunked
helpers in :mod:`eventide.operators.scan` so the busiest sensor is spread
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_to_timestamp
from eventide.operators import windows
from eventide.operators.scan import Running, running, trailing_range, with_neighbors
from eventide.sources.tables import read_table



def vc_sum():
    """64-bit sum of the non-null levels, null when all are null."""
    return F.sum("vc").cast("long").alias("vc_sum")


def readings():
    """Row count, repeated rows included."""
    return F.count(F.lit(1)).cast("long").alias("readings")


def sensors(spark: SparkSession, base: str) -> DataFrame:
    """The sensor log with event time ``et``."""
    return read_table(spark, base, "sensor_log").withColumn("et", epoch_to_timestamp("ts", "ms"))


# ---------------------------------------------------------------- whole-log and time windows

def group_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Readings and level sum per sensor over the whole log."""
    return read_table(spark, base, "sensor_log").groupBy("id").agg(readings(), vc_sum())


GROUP_AGGREGATE_SQL = "SELECT id, count(*) AS readings, sum(vc)::BIGINT AS vc_sum FROM sensor_log GROUP BY id"


def tumble_sums(spark: SparkSession, base: str) -> DataFrame:
    """Readings and level sum per sensor and five-second window."""
    return windows.tumble(sensors(spark, base), ["id"], "et", "5 seconds", [readings(), vc_sum()])


TUMBLE_SUMS_SQL = """
SELECT id, make_timestamp((ts // 5000) * 5000 * 1000) AS window_start,
       make_timestamp((ts // 5000 + 1) * 5000 * 1000) AS window_end, count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM sensor_log GROUP BY id, ts // 5000
"""


def hop_sums(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor in five-second windows starting every two seconds."""
    return windows.hop(sensors(spark, base), ["id"], "et", "5 seconds", "2 seconds", [vc_sum()])


HOP_SUMS_SQL = """
WITH starts AS (
  SELECT id, vc, (ts // 2000) * 2000 - k * 2000 AS s, ts FROM sensor_log, range(0, 3) AS r(k)
)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       sum(vc)::BIGINT AS vc_sum
FROM starts WHERE ts >= s AND ts < s + 5000 GROUP BY id, s
"""


def session_sums(spark: SparkSession, base: str, gap_seconds: float = 2) -> DataFrame:
    """Readings and level sum per sensor and burst separated by more than ``gap_seconds``."""
    return windows.session(sensors(spark, base), ["id"], "et", gap_seconds, [readings(), vc_sum()])


SESSION_SUMS_SQL = """
WITH o AS (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS prev FROM sensor_log),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 2000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY id ORDER BY ts, seq) AS sid FROM o)
SELECT id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp((max(ts) + 2000) * 1000) AS session_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM s GROUP BY id, sid
"""


def cumulate_sums(spark: SparkSession, base: str) -> DataFrame:
    """Level sums over windows sharing a 20 s base start, growing by 5 s."""
    return windows.cumulate(sensors(spark, base), ["id"], "et", 5000, 20000, [vc_sum()])


CUMULATE_SUMS_SQL = """
WITH r AS (SELECT id, vc, (ts // 20000) * 20000 AS b, (ts - (ts // 20000) * 20000) // 5000 + 1 AS k0 FROM sensor_log),
e AS (SELECT id, vc, b, k FROM r, range(1, 5) AS t(k) WHERE k >= k0)
SELECT id, make_timestamp(b * 1000) AS window_start, make_timestamp((b + k * 5000) * 1000) AS window_end,
       sum(vc)::BIGINT AS vc_sum
FROM e GROUP BY id, b, k
"""


def window_all_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings and level sum per five-second window across all sensors."""
    return windows.window_all(sensors(spark, base), "et", "5 seconds", [readings(), vc_sum()])


WINDOW_ALL_COUNTS_SQL = """
SELECT make_timestamp((ts // 5000) * 5000 * 1000) AS window_start,
       make_timestamp((ts // 5000 + 1) * 5000 * 1000) AS window_end, count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM sensor_log GROUP BY ts // 5000
"""


def union_distinct_window_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor and all-sensor five-second sums as one distinct set."""
    rows = sensors(spark, base)
    per_id = windows.tumble(rows, ["id"], "et", "5 seconds", [vc_sum()]).select("window_start", "id", "vc_sum")
    total = windows.window_all(rows, "et", "5 seconds", [vc_sum()]).select(
        "window_start", F.lit(None).cast("string").alias("id"), "vc_sum"
    )
    return per_id.unionByName(total).distinct()


UNION_DISTINCT_WINDOW_SUMS_SQL = """
SELECT make_timestamp((ts // 5000) * 5000 * 1000) AS window_start, id, sum(vc)::BIGINT AS vc_sum
FROM sensor_log GROUP BY ts // 5000, id
UNION
SELECT make_timestamp((ts // 5000) * 5000 * 1000), NULL, sum(vc)::BIGINT FROM sensor_log GROUP BY ts // 5000
"""


# ---------------------------------------------------------------- per-window details

def window_collect(spark: SparkSession, base: str) -> DataFrame:
    """Every reading of each sensor's five-second window, in arrival order."""
    collected = windows.tumble(
        sensors(spark, base), ["id"], "et", "5 seconds",
        [F.array_sort(F.collect_list(F.struct("seq", "vc"))).alias("_rows")],
    )
    return collected.select(
        "id", "window_start", "window_end",
        F.col("_rows.seq").alias("seqs"), F.col("_rows.vc").alias("vcs"),
    )


WINDOW_COLLECT_SQL = """
SELECT id, make_timestamp((ts // 5000) * 5000 * 1000) AS window_start,
       make_timestamp((ts // 5000 + 1) * 5000 * 1000) AS window_end,
       list(seq ORDER BY seq) AS seqs, list(vc ORDER BY seq) AS vcs
FROM sensor_log GROUP BY id, ts // 5000
"""


def window_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and window: level sum, plus seq and ts of the first-arrived reading."""
    first = F.min_by(F.struct("seq", "ts"), F.col("seq"))
    out = windows.tumble(sensors(spark, base), ["id"], "et", "5 seconds", [first.alias("_first"), vc_sum()])
    return out.select(
        "id", "window_start", "window_end",
        F.col("_first.seq").alias("first_seq"), F.col("_first.ts").alias("first_ts"), "vc_sum",
    )


WINDOW_REDUCE_SQL = """
SELECT id, make_timestamp((ts // 5000) * 5000 * 1000) AS window_start,
       make_timestamp((ts // 5000 + 1) * 5000 * 1000) AS window_end,
       min(seq) AS first_seq, arg_min(ts, seq) AS first_ts, sum(vc)::BIGINT AS vc_sum
FROM sensor_log GROUP BY id, ts // 5000
"""


def window_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean level per sensor and five-second window."""
    return windows.tumble(sensors(spark, base), ["id"], "et", "5 seconds", [F.avg("vc").alias("vc_avg")])


WINDOW_AVG_SQL = """
SELECT id, make_timestamp((ts // 5000) * 5000 * 1000) AS window_start,
       make_timestamp((ts // 5000 + 1) * 5000 * 1000) AS window_end, avg(vc)::DOUBLE AS vc_avg
FROM sensor_log GROUP BY id, ts // 5000
"""


def window_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest level per sensor and window, with the earliest reading holding each."""
    rows = sensors(spark, base).where(F.col("vc").isNotNull())
    return windows.tumble(
        rows, ["id"], "et", "5 seconds",
        [
            F.min("vc").alias("vc_min"),
            F.max("vc").alias("vc_max"),
            F.min_by("seq", F.struct("vc", "seq")).alias("min_seq"),
            F.min_by("seq", F.struct(-F.col("vc"), F.col("seq"))).alias("max_seq"),
        ],
    )


WINDOW_EXTREMES_SQL = """
SELECT id, make_timestamp((ts // 5000) * 5000 * 1000) AS window_start,
       make_timestamp((ts // 5000 + 1) * 5000 * 1000) AS window_end, min(vc) AS vc_min, max(vc) AS vc_max,
       arg_min(seq, (vc, seq)) AS min_seq, arg_min(seq, (-vc, seq)) AS max_seq
FROM sensor_log WHERE vc IS NOT NULL GROUP BY id, ts // 5000
"""


# ---------------------------------------------------------------- count windows

def count_tumble(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Level sum over every ``n`` readings of a sensor in arrival order; incomplete tails emit nothing."""
    out = windows.count_tumble(
        read_table(spark, base, "sensor_log"), ["id"], ["seq"], n,
        [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), vc_sum()],
    )
    return out.select("id", "first_seq", "last_seq", "vc_sum")


COUNT_TUMBLE_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_log)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, sum(vc)::BIGINT AS vc_sum
FROM p GROUP BY id, (rn - 1) // 3 HAVING count(*) = 3
"""


def count_slide(spark: SparkSession, base: str, size: int = 3, step: int = 2) -> DataFrame:
    """On every ``step``-th reading of a sensor, the level sum of its last ``size`` readings."""
    out = windows.count_slide(read_table(spark, base, "sensor_log"), ["id"], ["seq"], size, step, "vc", "seq")
    return out.select("id", "seq", "readings", "vc_sum")


COUNT_SLIDE_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
                  sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s
           FROM sensor_log)
SELECT id, seq, least(rn, 3)::INT AS readings, s::BIGINT AS vc_sum FROM p WHERE rn % 2 = 0
"""


# ---------------------------------------------------------------- analytic frames

def over_rows_unbounded(spark: SparkSession, base: str) -> DataFrame:
    """Running level sum and maximum per sensor in (ts, seq) order; tied times differ."""
    out = running(
        read_table(spark, base, "sensor_log"), ["id"], ["ts", "seq"],
        [Running("vc_sum", "sum", F.col("vc").cast("long")), Running("vc_max", "max", F.col("vc"))],
    )
    return out.select("seq", "id", "vc_sum", "vc_max")


OVER_ROWS_UNBOUNDED_SQL = """
SELECT seq, id, (sum(vc) OVER w)::BIGINT AS vc_sum, max(vc) OVER w AS vc_max FROM sensor_log
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def over_rows_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Level sum of each reading and the one before it in (ts, seq) order."""
    out = with_neighbors(read_table(spark, base, "sensor_log"), ["id"], ["ts", "seq"], [-1], ["vc"])
    prev = F.col("prev1.vc").cast("long")
    both_null = F.col("vc").isNull() & prev.isNull()
    total = F.when(both_null, F.lit(None)).otherwise(F.coalesce(F.col("vc").cast("long"), F.lit(0)) + F.coalesce(prev, F.lit(0)))
    return out.select("seq", "id", total.alias("vc_sum"))


OVER_ROWS_BOUNDED_SQL = """
SELECT seq, id, sum(vc) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)::BIGINT AS vc_sum
FROM sensor_log
"""


def over_range_unbounded(spark: SparkSession, base: str) -> DataFrame:
    """Running level sum per sensor by event time; readings at one time share a result.

    Sums each ``(id, ts)`` first, runs over the distinct times, and joins back.
    """
    rows = read_table(spark, base, "sensor_log")
    per_time = rows.groupBy("id", "ts").agg(F.sum("vc").cast("long").alias("_s"))
    run = running(per_time, ["id"], ["ts"], [Running("vc_sum", "sum", F.col("_s"))]).drop("_s")
    return rows.join(run, ["id", "ts"]).select("seq", "id", "vc_sum")


OVER_RANGE_UNBOUNDED_SQL = """
SELECT seq, id, sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS vc_sum
FROM sensor_log
"""


def over_range_interval(spark: SparkSession, base: str, span_ms: int = 1000) -> DataFrame:
    """Level sum per sensor over the trailing ``span_ms`` of event time, both ends included."""
    out = trailing_range(
        read_table(spark, base, "sensor_log"), ["id"], "ts", span_ms,
        [Running("vc_sum", "sum", F.col("vc").cast("long"))],
    )
    return out.select("seq", "id", "vc_sum")


OVER_RANGE_INTERVAL_SQL = """
SELECT seq, id, sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN 1000 PRECEDING AND CURRENT ROW)::BIGINT AS vc_sum
FROM sensor_log
"""


# ---------------------------------------------------------------- keyed running results (arrival order)

def running_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean level so far per sensor in arrival order."""
    out = running(
        read_table(spark, base, "sensor_log"), ["id"], ["seq"],
        [Running("_s", "sum", F.col("vc").cast("long")), Running("_n", "count", F.col("vc"))],
    )
    return out.select("seq", "id", (F.col("_s") / F.col("_n")).cast("double").alias("vc_avg"))


RUNNING_AVG_SQL = """
SELECT seq, id, avg(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS vc_avg
FROM sensor_log
"""


def running_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Ascending distinct levels seen so far per sensor in arrival order."""
    out = running(read_table(spark, base, "sensor_log"), ["id"], ["seq"], [Running("levels", "set", F.col("vc"))])
    return out.select("seq", "id", "levels")


RUNNING_DISTINCT_SQL = """
SELECT seq, id, list_sort(list_distinct(list(vc) OVER (PARTITION BY id ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) AS levels
FROM sensor_log
"""


def aggregate_changelog(spark: SparkSession, base: str) -> DataFrame:
    """A sensor's running level sum as retract-old / add-new change rows."""
    rows = read_table(spark, base, "sensor_log").where(F.col("vc").isNotNull())
    out = running(
        rows, ["id"], ["seq"],
        [Running("_sum", "sum", F.col("vc").cast("long")), Running("_pos", "count", F.lit(1))],
    )
    changes = F.when(
        F.col("_pos") == 1, F.array(F.struct(F.lit(True).alias("is_add"), F.col("_sum").alias("vc_sum")))
    ).otherwise(
        F.array(
            F.struct(F.lit(False).alias("is_add"), (F.col("_sum") - F.col("vc")).alias("vc_sum")),
            F.struct(F.lit(True).alias("is_add"), F.col("_sum").alias("vc_sum")),
        )
    )
    return out.select("seq", "id", F.inline(changes))


AGGREGATE_CHANGELOG_SQL = """
WITH r AS (SELECT seq, id, vc, sum(vc) OVER (PARTITION BY id ORDER BY seq)::BIGINT AS s,
                  row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
           FROM sensor_log WHERE vc IS NOT NULL)
SELECT seq, id, true AS is_add, s AS vc_sum FROM r
UNION ALL SELECT seq, id, false, s - vc FROM r WHERE rn > 1
"""


# ---------------------------------------------------------------- alerts

def consecutive_high(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """A reading above ``limit`` whose previous reading (arrival order) was also above it."""
    out = with_neighbors(read_table(spark, base, "sensor_log"), ["id"], ["seq"], [-1], ["seq", "vc"])
    return out.where((F.col("vc") > limit) & (F.col("prev1.vc") > limit)).select(
        "id", "seq", F.col("prev1.seq").alias("prev_seq"), "vc", F.col("prev1.vc").alias("prev_vc")
    )


CONSECUTIVE_HIGH_SQL = """
WITH p AS (SELECT *, lag(seq) OVER w AS prev_seq, lag(vc) OVER w AS prev_vc FROM sensor_log
           WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, seq, prev_seq, vc, prev_vc FROM p WHERE vc > 10 AND prev_vc > 10
"""


def delayed_alert_from(rows: DataFrame, time_col: str = "ts", limit: int = 10, delay_ms: int = 5000) -> DataFrame:
    """Alerts due ``delay_ms`` after a reading above ``limit`` unless the next reading cancels it.

    Readings with a null level or exactly ``limit`` are dropped first; the next
    remaining reading cancels when it is below ``limit`` and not after the due
    time. ``time_col`` holds epoch milliseconds.
    """
    kept = rows.where(F.col("vc").isNotNull() & (F.col("vc") != limit))
    out = with_neighbors(kept, ["id"], [time_col, "seq"], [1], ["vc", time_col])
    due = F.col(time_col) + F.lit(delay_ms)
    cancelled = F.col("next1").isNotNull() & (F.col("next1.vc") < limit) & (F.col(f"next1.{time_col}") <= due)
    return out.where((F.col("vc") > limit) & ~cancelled).select("id", "seq", F.timestamp_millis(due).alias("due"))


def delayed_alert(spark: SparkSession, base: str) -> DataFrame:
    """A level above 10 alerts five seconds later in event time unless a reading below 10 cancels it."""
    return delayed_alert_from(read_table(spark, base, "sensor_log"))


DELAYED_ALERT_SQL = """
WITH k AS (SELECT * FROM sensor_log WHERE vc IS NOT NULL AND vc <> 10),
n AS (SELECT *, lead(vc) OVER w AS nvc, lead(ts) OVER w AS nts FROM k WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, seq, make_timestamp((ts + 5000) * 1000) AS due FROM n
WHERE vc > 10 AND NOT (nvc IS NOT NULL AND nvc < 10 AND nts <= ts + 5000)
"""
