"""Late readings and delayed alerts on streams."""

from __future__ import annotations

import os
import time

import pytest

from eventide.plans import sensor_flows
from eventide.plans.sensors import delayed_alert_from
from eventide.session import new_work_dir
from eventide.sources.tables import schema_of
from eventide.streaming import alerts, jobs, lateness
from eventide.streaming.replay import read_staged, run_to_end
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (lateness.streaming_split_late, sensor_flows.split_late),
        (lateness.streaming_allowed_lateness, sensor_flows.allowed_lateness),
    ],
)
def test_late_readings_are_those_of_the_stored_log(spark, monkeypatch, stream_job, batch_job):
    monkeypatch.setattr(jobs, "ROWS_PER_RANGE", 2000)
    base = os.path.join(data_root(), "sf0.01")
    want = sorted(rows_of_spark(batch_job(spark, base)), key=repr)
    assert want and sorted(rows_of_spark(stream_job(spark, base)), key=repr) == want


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, schema_of("sensor_log")).coalesce(1).write.mode("append").parquet(folder)


def test_event_time_alerts_fire_once(spark):
    # Made-up readings, out of order by up to two seconds, in four batches; the last one moves the clock past every alert.
    batches = [
        [(1, "a", 1000, 12), (2, "a", 3000, 5), (3, "b", 2000, 20), (4, "a", 2000, None), (5, "c", 1000, 11)],
        [(6, "b", 7001, 3), (7, "a", 9000, 15), (8, "a", 8000, 4), (9, "c", 4000, 10)],
        [(10, "a", 12000, 30), (11, "a", 11000, 16), (12, "b", 12500, 40), (13, "a", 13000, 1)],
        [(14, "z", 90000, 1)],
    ]
    folder = new_work_dir(spark, "event_alerts")
    for rows in batches:
        _arrive(spark, f"{folder}/in", rows)
    out = alerts.delayed_alerts_stream(read_staged(spark, f"{folder}/in", schema_of("sensor_log")))
    run_to_end(out.writeStream.format("parquet").option("path", f"{folder}/out"), f"{folder}/cp")
    got = sorted(rows_of_spark(spark.read.parquet(f"{folder}/out")))
    want = delayed_alert_from(spark.createDataFrame([r for b in batches for r in b], schema_of("sensor_log")))
    assert got == sorted(rows_of_spark(want)) and len(got) == 5


def test_wall_clock_alerts_fire_unless_cancelled(spark):
    # Made-up readings: both sensors rise, and one falls again before its alert is due.
    folder = new_work_dir(spark, "clock_alerts")
    _arrive(spark, f"{folder}/in", [(1, "stays", 0, 20), (2, "falls", 0, 20)])
    out = alerts.delayed_alerts_stream(read_staged(spark, f"{folder}/in", schema_of("sensor_log")), wait_ms=15_000, wall_clock=True)
    writer = out.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/cp")
    query = writer.trigger(processingTime="500 milliseconds").start()
    fired = lambda: [r["id"] for r in spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{folder}/out").collect()]
    try:
        while not query.lastProgress:
            time.sleep(0.2)
        assert fired() == []
        _arrive(spark, f"{folder}/in", [(3, "falls", 0, 5)])
        end = time.monotonic() + 60
        while not fired() and time.monotonic() < end:
            time.sleep(0.5)
        query.awaitTermination(3)
        assert fired() == ["stays"]
    finally:
        query.stop()


def test_wall_clock_job_ends_with_no_alert_pending(spark):
    got = alerts.delayed_alert_proctime(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert got and len({r["seq"] for r in got}) == len(got)
