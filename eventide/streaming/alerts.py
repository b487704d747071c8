"""Delayed level alerts on the sensor stream, with timers on event time or on the wall clock.

A reading above the limit schedules an alert, which the sensor's next reading
cancels if it is below the limit and comes before the alert is due. Readings
at the limit or without a level change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from eventide.functions.time import with_disorder
from eventide.session import new_work_dir
from eventide.sources.tables import read_table
from eventide.streaming.jobs import FEW_BATCHES, staged_stream
from eventide.streaming.replay import ROCKSDB, run_to_end

ALERT_SCHEMA = "id string, seq long, due timestamp"
_STATE_SCHEMA = (
    "waiting array<struct<ts: long, seq: long, vc: int>>, alerts array<struct<due: long, seq: long>>, open boolean"
)


def _alert_timers(limit: int, wait_ms: int, wall_clock: bool):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs() if wall_clock else state.getCurrentWatermarkMs()
        waiting, alerts, last_is_open = state.get if state.exists else ([], [], False)
        waiting, alerts = [tuple(r) for r in waiting], [tuple(a) for a in alerts]
        for rows in batches if not state.hasTimedOut else ():
            times = [now] * len(rows) if wall_clock else rows["ts"].tolist()
            waiting += zip(times, rows["seq"].tolist(), rows["vc"].tolist())
        waiting.sort()
        # On event time, readings wait until no earlier one can arrive.
        for ts, seq, vc in (r for r in waiting if r[0] <= now):
            if last_is_open and vc < limit and ts <= alerts[-1][0]:
                alerts.pop()
            last_is_open = vc > limit
            if last_is_open:
                alerts.append((ts + wait_ms, seq))
        waiting = [r for r in waiting if r[0] > now]
        fired = [(key[0], seq, pd.Timestamp(due, unit="ms", tz="UTC")) for due, seq in alerts if due <= now]
        alerts = alerts[len(fired):]
        last_is_open = last_is_open and bool(alerts)
        if waiting or alerts:
            state.update((waiting, alerts, last_is_open))
            following = min(t[0][0] for t in (waiting, alerts) if t)
            if wall_clock:
                state.setTimeoutDuration(max(1, following - now))
            else:
                state.setTimeoutTimestamp(max(following, now + 1))
        elif state.exists:
            state.remove()
        if fired:
            yield pd.DataFrame(fired, columns=["id", "seq", "due"])

    return fn


def delayed_alerts_stream(
    readings: DataFrame, limit: int = 10, wait_ms: int = 5000, delay: str = "3 seconds", wall_clock: bool = False
) -> DataFrame:
    """Alerts ``wait_ms`` after a level above ``limit`` unless cancelled, each given once when it is due.

    Time is event time, with ``delay`` allowed for disorder, or with
    ``wall_clock`` the time at which a reading reaches the stream. A sensor
    without scheduled alerts or waiting readings keeps no state.
    """
    rows = readings.where(F.col("vc") != limit).select("id", "seq", "ts", "vc", F.timestamp_millis("ts").alias("et"))
    if not wall_clock:
        rows = with_disorder(rows, "et", delay)
    return rows.groupBy("id").applyInPandasWithState(
        _alert_timers(limit, wait_ms, wall_clock), ALERT_SCHEMA, _STATE_SCHEMA, "append",
        "ProcessingTimeTimeout" if wall_clock else "EventTimeTimeout",
    )


def streaming_delayed_alert(spark: SparkSession, base: str) -> DataFrame:
    """Delayed level alerts on the sensor stream by event time; those not yet due when the input ends stay pending."""
    work = new_work_dir(spark, "stream_delayed_alert")
    readings = staged_stream(spark, base, "sensor_log", "seq", f"{work}/in", files=1, most_batches=FEW_BATCHES)
    alerts = delayed_alerts_stream(readings)
    run_to_end(alerts.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint", state_store=ROCKSDB)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/out")


def delayed_alert_proctime(spark: SparkSession, base: str) -> DataFrame:
    """Delayed level alerts on the wall clock: five seconds after a reading reaches the stream, unless cancelled.

    The stream runs until it has read the log and no alert is pending.
    """
    work = new_work_dir(spark, "stream_delayed_alert_proctime")
    if read_table(spark, base, "sensor_log").isEmpty():
        return spark.createDataFrame([], ALERT_SCHEMA)
    readings = staged_stream(spark, base, "sensor_log", "seq", f"{work}/in", files=1)
    writer = delayed_alerts_stream(readings, wall_clock=True).writeStream.format("parquet").option("path", f"{work}/out")
    query = writer.option("checkpointLocation", f"{work}/checkpoint").trigger(processingTime="1 second").start()
    try:
        while not query.awaitTermination(0.5):
            done = query.lastProgress
            if done and not done["numInputRows"] and not sum(s["numRowsTotal"] for s in done["stateOperators"]):
                break
    finally:
        query.stop()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/out")
