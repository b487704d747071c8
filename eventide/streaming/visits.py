"""Shop visits on the behaviour stream: each user's activity up to a 30-minute pause.

A visit is reported once event time is 30 minutes past its last row. A late row can
extend a reported visit or join it to another; the old report is then replaced or
withdrawn. Rows more than a day late are ignored, so a visit is forgotten when no row
can reach it any more.

Rows of one user in the same half hour always belong to one visit. So activity is kept
as one row for each user, half hour and item, and pauses are looked for between half
hours, of which even the busiest user has few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.lateness import drop_late
from eventide.session import new_work_dir
from eventide.streaming.carried import BatchTables, latest_time
from eventide.streaming.jobs import FEW_BATCHES, staged_stream
from eventide.streaming.replay import run_to_end

PAUSE_S = 1800
LATE_S = 86_400
_OUTCOMES = ("browsed", "carted", "bought")
_VISITS = "user_id long, visit_start long, visit_end long, events long, items long, outcome int"
TABLES = {
    "activity": "user_id long, half_hour long, item_id long, first long, last long, events long, outcome int",
    "standing": _VISITS,  # reports that a late row could still change
    "reports": _VISITS,  # a report without an end withdraws the one before it
}


def half_hourly(behavior: DataFrame) -> DataFrame:
    """Rows of the behaviour log as activity, one row for each user, half hour and item."""
    outcome = F.when(F.col("behavior") == "buy", 2).when(F.col("behavior") == "cart", 1).otherwise(0)
    return behavior.groupBy("user_id", F.floor(F.col("ts") / PAUSE_S).alias("half_hour"), "item_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"), F.max(outcome).alias("outcome"))


def with_visits(activity: DataFrame) -> DataFrame:
    """Adds the start and the end of the visit to every row of activity."""
    user = Window.partitionBy("user_id").orderBy("half_hour")
    spans = activity.groupBy("user_id", "half_hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    paused = F.coalesce(F.col("first") - F.lag("last").over(user) > PAUSE_S, F.lit(True))
    numbered = spans.withColumn("paused", paused).withColumn("visit", F.sum(F.col("paused").cast("int")).over(user))
    visit = Window.partitionBy("user_id", "visit")
    spans = numbered.select("user_id", "half_hour", F.min("first").over(visit).alias("visit_start"), F.max("last").over(visit).alias("visit_end"))
    return activity.join(spans, ["user_id", "half_hour"])


def summarise(placed: DataFrame) -> DataFrame:
    """One row for each visit of the output of :func:`with_visits`."""
    return placed.groupBy("user_id", "visit_start", "visit_end").agg(
        F.sum("events").alias("events"), F.count_distinct("item_id").alias("items"), F.max("outcome").alias("outcome"))


def report_visits(tables: BatchTables) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that reports visits that are over, and corrects earlier reports."""

    def body(batch: DataFrame, batch_id: int) -> None:
        seen = tables.seen(batch_id - 1)
        batch = batch.select("user_id", "item_id", "behavior", "ts", "seq").persist()
        now = latest_time(batch, seen)
        new = half_hourly(drop_late(batch, "ts", "seq", LATE_S, seen=seen))
        # with_visits() takes activity twice. Kept, it is worked out once; partitioned like this, it is not shuffled again.
        known = tables.read("activity", batch_id - 1).unionByName(new).repartition("user_id", "half_hour")
        activity = known.groupBy("user_id", "half_hour", "item_id").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.max("outcome").alias("outcome")).persist()
        placed = with_visits(activity)
        reachable = F.col("visit_end") + PAUSE_S >= F.lit(now).cast("long") - LATE_S
        tables.store(placed.where(reachable).drop("visit_start", "visit_end"), "activity", batch_id)

        over = summarise(placed.where(F.col("visit_end") + PAUSE_S <= now)).persist()
        tables.store(over.where(reachable), "standing", batch_id)
        report = F.struct("visit_end", "events", "items", "outcome")
        before = tables.read("standing", batch_id - 1).select("user_id", "visit_start", report.alias("before"))
        both = over.select("user_id", "visit_start", report.alias("report")).join(before, ["user_id", "visit_start"], "full")
        tables.store(both.where(~F.col("report").eqNullSafe(F.col("before"))).select("user_id", "visit_start", "report.*"), "reports", batch_id)
        tables.store_clock(now, batch_id)
        for frame in (over, activity, batch):
            frame.unpersist()

    return body


def shop_visits(tables: BatchTables) -> DataFrame:
    """Every visit as last reported, and those that only the end of the input ends."""
    last = tables.last_batch()
    latest = F.max_by(F.struct("visit_end", "events", "items", "outcome"), "batch")
    reported = tables.read_all("reports").groupBy("user_id", "visit_start").agg(latest.alias("latest")).select("user_id", "visit_start", "latest.*")
    running = summarise(with_visits(tables.read("activity", last))).where(F.col("visit_end") + PAUSE_S > tables.seen(last))
    return reported.where("visit_end is not null").unionByName(running).select(
        "user_id", F.timestamp_seconds("visit_start").alias("visit_start"), F.timestamp_seconds("visit_end").alias("visit_end"),
        "events", "items", F.element_at(F.array(*map(F.lit, _OUTCOMES)), F.col("outcome") + 1).alias("outcome"))


def streaming_shop_visits(spark: SparkSession, base: str) -> DataFrame:
    """Each user's shop visits on the behaviour stream, with what was looked at and whether it led to a cart or a purchase."""
    work = new_work_dir(spark, "stream_visits")
    tables = BatchTables(spark, work, TABLES)
    behavior = staged_stream(spark, base, "user_behavior", "seq", f"{work}/in", files=1, most_batches=FEW_BATCHES)
    run_to_end(behavior.writeStream.foreachBatch(report_visits(tables)), f"{work}/checkpoint")
    return shop_visits(tables)


SHOP_VISITS_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM user_behavior),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= 1800 THEN 0 ELSE 1 END AS starts
      FROM m WHERE seen IS NULL OR ts >= seen - 86400),
v AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS visit_start, make_timestamp(max(ts) * 1000000) AS visit_end, count(*) AS events,
       count(DISTINCT item_id) AS items,
       CASE WHEN bool_or(behavior = 'buy') THEN 'bought' WHEN bool_or(behavior = 'cart') THEN 'carted' ELSE 'browsed' END AS outcome
FROM v GROUP BY user_id, visit
"""
