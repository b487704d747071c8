"""Late readings on the sensor stream, judged by the same arrival-order watermark as in a stored log.

The largest event time seen so far is stored after each micro-batch and read
by the next one. A reading is thus judged by all readings before it, wherever
the stream was cut into batches, stopped or restarted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import classify_lateness, firing_parts
from eventide.plans.sensor_flows import DELAY_MS, GRACE_MS, WINDOW_MS, late_readings, lateness_firings
from eventide.session import new_work_dir
from eventide.streaming.jobs import staged_stream
from eventide.streaming.replay import run_to_end


def judge_batches(folder: str, grace: int = 0) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that stores each batch's late readings and window parts under ``folder``.

    ``grace`` is the time in milliseconds for which a closed window takes late
    updates. A batch that runs again replaces what it stored.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = spark.read.parquet(f"{folder}/clock/batch={batch_id - 1}").first()["seen"] if batch_id else None
        judged = classify_lateness(batch, "ts", "seq", WINDOW_MS, DELAY_MS, grace, seen=seen).persist()
        store = lambda rows, name: rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")
        store(late_readings(judged), "late")
        store(firing_parts(judged, ["id"], "vc", "seq"), "parts")
        store(judged.agg(F.greatest(F.max("ts"), F.lit(seen).cast("long")).alias("seen")), "clock")
        judged.unpersist()

    return body


def _judged(spark: SparkSession, base: str, job: str, grace: int) -> str:
    work = new_work_dir(spark, job)
    readings = staged_stream(spark, base, "sensor_log", "seq", f"{work}/in", files=1)
    run_to_end(readings.writeStream.foreachBatch(judge_batches(work, grace)), f"{work}/checkpoint")
    return work


def streaming_split_late(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose five-second window had closed when the stream delivered them; window sums are stored alongside."""
    return spark.read.parquet(f"{_judged(spark, base, 'stream_split_late', 0)}/late").drop("batch")


def streaming_allowed_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Firings of five-second windows on the stream: at their close, and for each reading in the two seconds after it."""
    return lateness_firings(spark.read.parquet(f"{_judged(spark, base, 'stream_allowed_lateness', GRACE_MS)}/parts"))
