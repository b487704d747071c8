"""Timed level alerts on the sensor stream: levels that stay high, and levels that do not fall.

A reading above the limit is due an alert five seconds later unless the sensor's
next reading is below the limit by then. And a sensor whose level has not fallen
for five seconds gets an alert, after which the next reading starts a new period.

Readings wait until no earlier one can arrive, which the largest event time of
all sensors tells; readings that come later than the disorder allowance are
ignored. Each sensor's final readings are then gone through in time order. What
is waiting, open or not yet due is carried to the next micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import with_arrival_watermark
from eventide.plans.sensor_flows import DELAY_MS
from eventide.session import new_work_dir
from eventide.streaming.carried import BatchTables, latest_time
from eventide.streaming.jobs import staged_stream
from eventide.streaming.replay import run_to_end

HIGH, NOT_FALLING = "high", "not_falling"
# An open alert can still change: the next reading may cancel it or start its period again.
_ALERTS = "id string, kind string, seq long, due long, level int, open boolean"
_ALERT_TYPES = pa.schema([("id", pa.string()), ("kind", pa.string()), ("seq", pa.int64()), ("due", pa.int64()), ("level", pa.int32()), ("open", pa.bool_())])
TABLES = {"waiting": "id string, seq long, ts long, vc int", "alerts": _ALERTS, "raised": _ALERTS}


def _follow_levels(limit: int, span: int, clock: int | None):
    """Goes through each sensor's open alerts and then its readings, and returns all alerts they lead to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        sensor = high = rise = None

        def leave() -> None:
            """Open alerts stay open while a reading could still come before they are due."""
            for kind, alert in ((HIGH, high), (NOT_FALLING, rise)):
                if alert:
                    found.append((sensor, kind, *alert, clock is not None and alert[1] >= clock))

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("id", "kind", "seq", "due", "level", "ts")]
            for own, kind, seq, due, level, ts in zip(*columns, strict=True):
                if own != sensor:
                    leave()
                    sensor, high, rise = own, None, None
                if kind == HIGH:
                    high = (seq, due, level)
                elif kind == NOT_FALLING:
                    rise = (seq, due, level)
                else:
                    if rise and rise[1] <= ts:
                        found.append((sensor, NOT_FALLING, *rise, False))
                        rise = None
                    falls = not rise or level < rise[2]
                    rise = (seq, ts + span, level) if falls else (*rise[:2], level)
                    if level != limit:
                        if high and not (level < limit and ts <= high[1]):
                            found.append((sensor, HIGH, *high, False))
                        high = (seq, ts + span, level) if level > limit else None
            yield _as_batch(found)
            found.clear()
        leave()
        yield _as_batch(found)

    return run


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_ALERT_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, _ALERT_TYPES.types, strict=True)], schema=_ALERT_TYPES)


def follow_levels(readings: DataFrame, alerts: DataFrame, clock: int | None, limit: int = 10, span: int = 5000) -> DataFrame:
    """Alerts after ``readings`` with a level, which must be final, given the ``alerts`` carried so far.

    ``clock`` is the time up to which readings are final; None after the last one.
    """
    events = alerts.where("open").drop("open").unionByName(
        readings.where("vc is not null").select("id", "seq", "ts", F.col("vc").alias("level")), allowMissingColumns=True)
    ordered = events.repartition("id").sortWithinPartitions("id", F.col("ts").asc_nulls_first(), "seq")
    return ordered.mapInArrow(_follow_levels(limit, span, clock), _ALERTS).unionByName(alerts.where("not open"))


def raise_alerts(tables: BatchTables) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that raises the alerts that event time has passed."""

    def body(batch: DataFrame, batch_id: int) -> None:
        seen = tables.seen(batch_id - 1)
        marked = with_arrival_watermark(batch, "ts", "seq", DELAY_MS, seen=seen).persist()
        now = latest_time(marked, seen)
        clock = now - DELAY_MS
        on_time = marked.where("watermark is null or ts >= watermark").select("id", "seq", "ts", "vc")
        waiting = tables.read("waiting", batch_id - 1).unionByName(on_time)
        tables.store(waiting.where(F.col("ts") > clock), "waiting", batch_id)
        alerts = follow_levels(waiting.where(F.col("ts") <= clock), tables.read("alerts", batch_id - 1), clock).persist()
        is_due = ~F.col("open") & (F.col("due") <= clock)
        tables.store(alerts.where(is_due), "raised", batch_id)
        tables.store(alerts.where(~is_due), "alerts", batch_id)
        tables.store_clock(now, batch_id)
        alerts.unpersist()
        marked.unpersist()

    return body


def all_alerts(tables: BatchTables) -> DataFrame:
    """The alerts raised by the stream, and those that the end of the input leaves standing."""
    last = tables.last_batch()
    rest = follow_levels(tables.read("waiting", last), tables.read("alerts", last), None)
    alerts = tables.read_all("raised").drop("batch").unionByName(rest)
    return alerts.select("kind", "seq", "id", F.timestamp_millis("due").alias("alert_time"))


def streaming_level_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for levels that stay above 10 and for levels that do not fall for five seconds, on the sensor stream."""
    work = new_work_dir(spark, "stream_levels")
    tables = BatchTables(spark, work, TABLES)
    readings = staged_stream(spark, base, "sensor_log", "seq", f"{work}/in", files=1)
    run_to_end(readings.writeStream.foreachBatch(raise_alerts(tables)), f"{work}/checkpoint")
    return all_alerts(tables)
