"""Water-level alarms against limits that change while the stream runs.

Readings and limits are two streams of one query, and either may run ahead. New
readings are held against all limits known so far. A new limit is also held against
the stored readings of its sensor from its effective time on: alarms that it changes
are replaced or withdrawn. Readings are stored by day, so a limit reads only the days
it can change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running
from eventide.session import new_work_dir
from eventide.streaming.carried import BatchTables
from eventide.streaming.jobs import staged_stream
from eventide.streaming.replay import run_to_end

_DAY_MS = 86_400_000
TABLES = {
    "readings": "seq long, id string, ts long, level int, day long",
    "limits": "seq long, id string, ts long, level int",
    "alarms": "seq long, id string, limit_seq long, excess long",  # without a limit: withdraws the alarm
}


def readings_and_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Both streams as one; the level of a limit is the highest one without an alarm."""
    limits = limits.select(F.lit(True).alias("is_limit"), "seq", "id", F.col("effective_from").alias("ts"), F.col("max_vc").alias("level"))
    return readings.select(F.lit(False).alias("is_limit"), "seq", "id", "ts", F.col("vc").alias("level")).unionByName(limits)


def with_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds each reading's ``limit``: the latest row of ``limits`` for its id at or before its time, as a struct."""
    content = F.struct("seq", "level", "is_new").alias("_limit")
    marks = limits.select("id", "ts", "seq", F.lit(0).alias("_kind"), content)
    rows = marks.unionByName(readings.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    found = running(rows, ["id"], ["ts", "_kind", "seq"], [Running("limit", "last", F.col("_limit"))])
    return found.where("_kind = 1").drop("_kind", "_limit")


def raise_limit_alarms(tables: BatchTables) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that stores the alarms that new readings and new limits raise, replace or withdraw."""

    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        readings = batch.where("not is_limit and level is not null").drop("is_limit").withColumn("day", F.floor(F.col("ts") / _DAY_MS))
        limits = batch.where("is_limit").drop("is_limit")
        tables.store(readings, "readings", batch_id, partition_by="day")
        tables.store(limits, "limits", batch_id)

        earlier = lambda name: tables.read_all(name).where(F.col("batch") < batch_id).drop("batch").withColumn("is_new", F.lit(False))
        judged = readings.withColumn("is_new", F.lit(True))
        since = limits.groupBy("id").agg(F.min("ts").alias("since"))
        first = since.agg(F.min("since")).first()[0]
        if first is not None:
            stored = earlier("readings").where(F.col("day") >= first // _DAY_MS)
            judged = judged.unionByName(stored.join(since, "id").where("ts >= since").drop("since"))
        known = earlier("limits").unionByName(limits.withColumn("is_new", F.lit(True)))
        found = with_limits(judged, known).where("is_new or limit.is_new")
        excess = F.col("level").cast("long") - F.col("limit.level")
        alarm = F.when(excess > 0, F.struct(F.col("limit.seq").alias("limit_seq"), excess.alias("excess")))
        found = found.select("seq", "id", "is_new", alarm.alias("alarm"))
        tables.store(found.where("not is_new or alarm is not null").select("seq", "id", "alarm.*"), "alarms", batch_id)
        tables.store_clock(None, batch_id)
        batch.unpersist()

    return body


def limit_alarms(tables: BatchTables) -> DataFrame:
    """The alarms that stand."""
    latest = F.max_by(F.struct("id", "limit_seq", "excess"), "batch")
    return tables.read_all("alarms").groupBy("seq").agg(latest.alias("latest")).select("seq", "latest.*").where("limit_seq is not null")


def streaming_limit_alarms(spark: SparkSession, base: str) -> DataFrame:
    """Readings above the limit in effect for their sensor, with readings and limits both read as streams."""
    work = new_work_dir(spark, "stream_limits")
    tables = BatchTables(spark, work, TABLES)
    readings = staged_stream(spark, base, "sensor_log", "seq", f"{work}/readings")
    limits = staged_stream(spark, base, "sensor_limits", "seq", f"{work}/limits")
    run_to_end(readings_and_limits(readings, limits).writeStream.foreachBatch(raise_limit_alarms(tables)), f"{work}/checkpoint")
    return limit_alarms(tables)


LIMIT_ALARMS_SQL = """
WITH r AS (SELECT id, ts, 1 AS kind, seq, vc, NULL AS l FROM sensor_log
           UNION ALL SELECT id, effective_from, 0, seq, NULL, {'seq': seq, 'max_vc': max_vc} FROM sensor_limits),
f AS (SELECT *, last_value(l IGNORE NULLS) OVER (PARTITION BY id ORDER BY ts, kind, seq) AS found FROM r)
SELECT seq, id, found.seq AS limit_seq, vc::BIGINT - found.max_vc AS excess FROM f WHERE kind = 1 AND vc > found.max_vc
"""
