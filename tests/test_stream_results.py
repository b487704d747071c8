"""Streams whose results are corrected, timed or carried on: right however they are cut, and after a restart."""

from __future__ import annotations

import os
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators.lateness import with_arrival_watermark
from eventide.plans.sensor_flows import rising_alert_from
from eventide.plans.sensors import delayed_alert_from
from eventide.session import new_work_dir
from eventide.sources.files import read_csv_stream, write_delivery
from eventide.sources.tables import SCHEMAS, read_table, schema_of
from eventide.streaming import archive, carts, corrections, levels, profiles
from eventide.streaming.carried import BatchTables
from eventide.streaming.replay import ROCKSDB, read_staged, run_to_end, stage_log
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root, duckdb_views

FOLDERS = ["sf0.01", "odd"]


def in_two_sittings(spark, base, table, parts, start):
    """Runs ``start(stream, folder)`` when half of a log has arrived, and again on the same checkpoint when the rest has."""
    work, rows = new_work_dir(spark, "sittings"), read_table(spark, base, table)
    for first, last in ((0, parts // 2), (parts // 2, None)):
        stage_log(rows, f"{work}/in", "seq", parts=parts, first=first, last=last, files_per_range=1)
        start(read_staged(spark, f"{work}/in", schema_of(table)), work)
    return work


def run_batches(make_body, tables):
    return lambda stream, work: run_to_end(
        stream.writeStream.foreachBatch(make_body(BatchTables(stream.sparkSession, work, tables))), f"{work}/checkpoint")


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_corrections(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(corrections.streaming_window_corrections(spark, base), duckdb_views(base), corrections.WINDOW_CORRECTIONS_SQL)
    work = in_two_sittings(spark, base, "sensor_log", 7, run_batches(corrections.correct_windows, corrections.TABLES))
    tables = BatchTables(spark, work, corrections.TABLES)
    assert_same_rows(corrections.corrected_windows(tables), duckdb_views(base), corrections.WINDOW_CORRECTIONS_SQL)
    # Windows came out while the stream ran, and once more for each correction.
    emitted = tables.read_all("emitted").groupBy("id", "window_start").agg(F.count("*").alias("n"), F.max("corrections").alias("c"), F.max("on_time").alias("o"))
    assert emitted.where(F.col("n") != F.col("c") + (F.col("o") > 0).cast("int")).count() == 0
    assert emitted.where("c > 0").count() and tables.read("windows", tables.last_batch()).count() < emitted.count() / 10


@pytest.mark.parametrize("folder", FOLDERS)
def test_cart_outcomes(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(carts.streaming_cart_outcomes(spark, base), duckdb_views(base), carts.CART_OUTCOMES_SQL)
    work = in_two_sittings(spark, base, "user_behavior", 6, run_batches(carts.report_carts, carts.TABLES))
    tables = BatchTables(spark, work, carts.TABLES)
    assert_same_rows(carts.cart_outcomes(tables), duckdb_views(base), carts.CART_OUTCOMES_SQL)
    reports = tables.read_all("reports")
    assert reports.where("status = 'abandoned'").count()


def test_a_late_purchase_replaces_an_abandoned_cart(spark):
    # Made-up events: the second purchase arrives hours late, and a third one after it is earlier still.
    events = [[(1, 7, 0, "cart"), (2, 8, 10, "cart")], [(3, 9, 20_000, "pv")], [(4, 7, 900, "buy")], [(5, 7, 800, "buy"), (6, 8, 1810, "buy")]]
    work = new_work_dir(spark, "late_purchase")
    tables = BatchTables(spark, work, carts.TABLES)
    body = carts.report_carts(tables)
    for number, rows in enumerate(events):
        body(spark.createDataFrame(rows, "seq long, user_id long, ts long, behavior string"), number)
        body(spark.createDataFrame(rows, "seq long, user_id long, ts long, behavior string"), number)  # as after a failure
    reports = tables.read_all("reports").orderBy("batch", "cart_seq").select("batch", "cart_seq", "status", "buy_seq").collect()
    assert [tuple(row) for row in reports] == [(1, 1, "abandoned", None), (1, 2, "abandoned", None), (2, 1, "bought", 4), (3, 1, "bought", 5)]
    assert {(row["cart_seq"], row["buy_seq"]) for row in carts.cart_outcomes(tables).collect()} == {(1, 5), (2, None)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_level_alerts(spark, folder):
    base = os.path.join(data_root(), folder)
    marked = with_arrival_watermark(read_table(spark, base, "sensor_log"), "ts", "seq", 3000)
    kept = marked.where("watermark is null or ts >= watermark").drop("watermark").persist()
    high = {("high", row["seq"], row["id"], row["due"]) for row in delayed_alert_from(kept).collect()}
    rising = sorted((row["id"], row["alert_time"]) for row in rising_alert_from(kept).collect())
    starts = {(row["seq"], row["id"], row["due"]) for row in kept.select("seq", "id", F.timestamp_millis(F.col("ts") + 5000).alias("due")).collect()}
    work = in_two_sittings(spark, base, "sensor_log", 7, run_batches(levels.raise_alerts, levels.TABLES))
    tables = BatchTables(spark, work, levels.TABLES)
    for alerts in (levels.streaming_level_alerts(spark, base), levels.all_alerts(tables)):
        rows = [tuple(row) for row in alerts.collect()]
        assert {row for row in rows if row[0] == "high"} == high
        others = [row[1:] for row in rows if row[0] == "not_falling"]
        assert sorted(row[1:] for row in others) == rising and set(others) <= starts
        assert len(rows) == len(high) + len(rising) == len({row[:2] for row in rows})
    assert tables.read_all("raised").count() > 0.9 * len(rows)


def test_sensor_profiles(spark):
    base = os.path.join(data_root(), "odd")

    def start(stream, work):
        out = profiles.sensor_profiles(stream).writeStream.format("parquet").option("path", f"{work}/out")
        run_to_end(out, f"{work}/checkpoint", state_store=ROCKSDB)

    work = in_two_sittings(spark, base, "sensor_log", 4, start)
    assert_same_rows(spark.read.parquet(f"{work}/out"), duckdb_views(base), profiles.SENSOR_PROFILE_SQL)


class _Memory(dict):
    """A sensor's state, kept in a dictionary."""

    getValueState = getMapState = lambda self, *names: _Memory()
    exists, get, containsKey, updateValue = dict.__len__, lambda self: self["value"], dict.__contains__, dict.__setitem__

    def update(self, value):
        self["value"] = value


def test_sensor_profiles_are_worked_out_by_column():
    def calls(count):
        """Function calls for so many made-up readings, some without a level and some that come twice."""
        sensor, made = profiles.SensorProfile(), []
        sensor.init(_Memory())
        readings = pd.DataFrame({"seq": [i // 2 for i in range(count)], "vc": [None if i % 5 == 0 else i % 7 for i in range(count)]})
        sys.setprofile(lambda frame, event, value: made.append(event) if event in ("call", "c_call") else None)
        try:
            (out,) = sensor.handleInputRows(("s",), iter([readings]), None)
        finally:
            sys.setprofile(None)
        assert len(out) == count and out["levels"].iloc[-1] == 7
        return len(made)

    calls(100)  # some modules are loaded at first use
    assert calls(10_000) < 2 * calls(100)


def test_daily_archive_keeps_every_value(spark):
    # Made-up sensor ids that are awkward in CSV files.
    ids = ["", " ", "a,b", 'say "x"', '"', '""', "two\nlines", "cr\r\nlf", "\rend", "\\", '\\"', "#no", "Äé水", "null", "\t tab ", "'", ",", "a" * 5000]
    rows = [(i, name, 1_740_960_000_000 + i * 7_000_000, None if i % 3 else i) for i, name in enumerate(ids * 2)]
    table, work = spark.createDataFrame(rows, SCHEMAS["sensor_log"]), new_work_dir(spark, "archive")
    for part in (table.where("seq < 20"), table.where("seq >= 20")):
        write_delivery(part.repartition(3), f"{work}/in")
        run_to_end(archive.archive_by_day(read_csv_stream(spark, f"{work}/in", SCHEMAS["sensor_log"]), f"{work}/out"), f"{work}/checkpoint")
    got = archive.read_archive(spark, f"{work}/out").orderBy("seq").collect()
    assert [tuple(row)[:4] for row in got] == rows
    assert all(row["day"].isoformat() == f"2025-03-{3 + (row['seq'] * 7_000_000) // 86_400_000:02d}" for row in got)


def test_daily_archive_of_a_log(spark, sf001):
    assert_same_rows(archive.streaming_daily_archive(spark, sf001), duckdb_views(sf001), archive.DAILY_ARCHIVE_SQL)
