"""Window sums on the sensor stream that lose no reading.

A window's sum is emitted when the watermark passes its end. A reading that comes
up to two seconds later corrects it: the window is emitted again with the new sum.
Readings after that go to a table of their own. The watermark is that of the
stored log: the largest event time of all earlier arrivals minus three seconds.
Open windows, and those that can still be corrected, are carried from batch to
batch; all others are forgotten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.lateness import classify_lateness
from eventide.plans.sensor_flows import DELAY_MS, GRACE_MS, WINDOW_MS
from eventide.session import new_work_dir
from eventide.streaming.carried import BatchTables, latest_time
from eventide.streaming.jobs import staged_stream
from eventide.streaming.replay import run_to_end

_SUMS = "id string, window_start long, on_time long, corrections long, vc_sum long"
TABLES = {
    "emitted": _SUMS,
    "windows": f"{_SUMS}, closed boolean",
    "set_aside": "seq long, id string, ts long, vc int, window_start long",
}


def correct_windows(tables: BatchTables) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that emits closed and corrected windows and sets later readings aside."""

    def body(batch: DataFrame, batch_id: int) -> None:
        seen = tables.seen(batch_id - 1)
        judged = classify_lateness(batch, "ts", "seq", WINDOW_MS, DELAY_MS, GRACE_MS, seen=seen).persist()
        now = latest_time(judged, seen)
        watermark = F.lit(now - DELAY_MS if now is not None else None).cast("long")
        tables.store(judged.where("lateness = 'too_late'").select("seq", "id", "ts", "vc", "window_start"), "set_aside", batch_id)

        # What adds to a window, in order: what was carried, all on-time readings, then each correction.
        zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
        carried = tables.read("windows", batch_id - 1).select("*", F.lit(None).cast("long").alias("seq"), F.lit(False).alias("corrects"))
        on_time = judged.where("lateness = 'on_time'").groupBy("id", "window_start").agg(
            F.count(one).alias("on_time"), F.sum("vc").alias("vc_sum"), F.max("seq").alias("seq")
        ).select("*", zero.alias("corrections"), F.lit(False).alias("closed"), F.lit(False).alias("corrects"))
        late = judged.where("lateness = 'late_update'").select(
            "id", "window_start", "seq", zero.alias("on_time"), one.alias("corrections"), F.col("vc").cast("long").alias("vc_sum"),
            F.lit(False).alias("closed"), F.lit(True).alias("corrects"),
        )
        group = Window.partitionBy("id", "window_start")
        order = group.orderBy(F.col("seq").asc_nulls_first())
        so_far = order.rowsBetween(Window.unboundedPreceding, 0)
        steps = carried.unionByName(on_time).unionByName(late).select(
            "id", "window_start", "corrects",
            *(F.sum(name).over(so_far).alias(name) for name in ("on_time", "corrections", "vc_sum")),
            F.max("closed").over(group).alias("was_closed"),
            F.lead("corrects").over(order).alias("corrected_next"),
            (F.col("window_start") + WINDOW_MS <= watermark).alias("closed"),
        ).persist()
        closes = F.col("closed") & ~F.col("was_closed") & ~F.col("corrects") & F.coalesce("corrected_next", F.lit(True))
        tables.store(steps.where(F.col("corrects") | closes).select("id", "window_start", "on_time", "corrections", "vc_sum"), "emitted", batch_id)
        kept = F.col("corrected_next").isNull() & (F.col("window_start") + WINDOW_MS + GRACE_MS > watermark)
        tables.store(steps.where(kept).select("id", "window_start", "on_time", "corrections", "vc_sum", "closed"), "windows", batch_id)
        tables.store_clock(now, batch_id)
        steps.unpersist()
        judged.unpersist()

    return body


def corrected_windows(tables: BatchTables) -> DataFrame:
    """Every window with its latest sum and its numbers of readings of each kind; the end of the input closes open windows."""
    sums = ["on_time", "corrections", "vc_sum"]
    latest = F.max_by(F.struct(*sums), F.col("on_time") + F.col("corrections"))
    emitted = tables.read_all("emitted").groupBy("id", "window_start").agg(latest.alias("latest")).select("id", "window_start", "latest.*")
    still_open = tables.read("windows", tables.last_batch()).where("not closed").drop("closed")
    aside = tables.read_all("set_aside").groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("set_aside"))
    rows = emitted.unionByName(still_open).unionByName(aside, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0).cast("long")).alias(name)
    merged = rows.groupBy("id", "window_start").agg(total("on_time"), total("corrections"), total("set_aside"), F.sum("vc_sum").alias("vc_sum"))
    return merged.select(
        "id", F.timestamp_millis("window_start").alias("window_start"), F.timestamp_millis(F.col("window_start") + WINDOW_MS).alias("window_end"),
        "on_time", "corrections", "set_aside", "vc_sum",
    )


def streaming_window_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Five-second level sums per sensor on the stream; late readings correct their window, later ones are set aside."""
    work = new_work_dir(spark, "stream_corrections")
    tables = BatchTables(spark, work, TABLES)
    readings = staged_stream(spark, base, "sensor_log", "seq", f"{work}/in", files=1)
    run_to_end(readings.writeStream.foreachBatch(correct_windows(tables)), f"{work}/checkpoint")
    return corrected_windows(tables)


WINDOW_CORRECTIONS_SQL = """
WITH m AS (SELECT *, ts // 5000 * 5000 AS ws, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm FROM sensor_log),
c AS (SELECT *, CASE WHEN wm IS NULL OR ws + 5000 > wm THEN 0 WHEN wm < ws + 7000 THEN 1 ELSE 2 END AS kind FROM m)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) FILTER (kind = 0) AS on_time, count(*) FILTER (kind = 1) AS corrections, count(*) FILTER (kind = 2) AS set_aside,
       (sum(vc) FILTER (kind < 2))::BIGINT AS vc_sum
FROM c GROUP BY id, ws
"""
