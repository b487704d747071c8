"""Intake of arriving CSV files into an archive of JSON files by day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.functions.time import utc_date
from eventide.session import new_work_dir
from eventide.sources.files import read_csv_stream, write_delivery
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming.replay import run_to_end

ARCHIVE_SCHEMA = f"{SCHEMAS['sensor_log']}, day DATE"
ROWS_PER_FILE = 1_000_000


def archive_by_day(readings: DataFrame, folder: str) -> DataStreamWriter:
    """Appends a stream of readings to JSON files under ``folder``, one subfolder for each UTC day of ``ts``.

    The file sink keeps a log of the files that belong to finished batches, and
    readers of the folder follow it, so a batch that runs again adds nothing.
    """
    dated = readings.withColumn("id", F.coalesce("id", F.lit(""))).withColumn("day", utc_date(F.timestamp_millis("ts")))
    return dated.writeStream.format("json").partitionBy("day").option("path", folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All archived readings with their day."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(folder)


def streaming_daily_archive(spark: SparkSession, base: str) -> DataFrame:
    """Sensor readings delivered as CSV files, picked up by a stream and archived as JSON by day."""
    work = new_work_dir(spark, "stream_archive")
    rows = read_table(spark, base, "sensor_log")
    write_delivery(rows.repartition(max(4, math.ceil(rows.count() / ROWS_PER_FILE))), f"{work}/in")
    files = spark.sparkContext.defaultParallelism
    run_to_end(archive_by_day(read_csv_stream(spark, f"{work}/in", SCHEMAS["sensor_log"], files), f"{work}/out"), f"{work}/checkpoint")
    return read_archive(spark, f"{work}/out")


DAILY_ARCHIVE_SQL = "SELECT seq, id, ts, vc, make_timestamp(ts * 1000)::DATE AS day FROM sensor_log"
