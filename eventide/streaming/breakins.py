"""Login attacks that got in: rapid failures of a user directly followed by a success, on the login stream.

Logins wait until no earlier one can arrive; those that come more than three seconds
late are ignored. A user's final logins are then cut into runs, in which each login
follows a failure by at most two seconds. What a run of failures adds up to is carried
on as a single row while a next login could still belong to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.lateness import drop_late
from eventide.session import new_work_dir
from eventide.streaming.carried import BatchTables, latest_time
from eventide.streaming.jobs import staged_stream
from eventide.streaming.replay import run_to_end

DELAY_S = 3
GAP_S = 2
MIN_FAILURES = 2
_LOGINS = "user_id long, ts long, seq long, event_type string, ip string, first_fail_seq long, failures long"
TABLES = {
    "waiting": _LOGINS,
    "open_runs": _LOGINS,  # a run of failures, as its last failure with the first one's seq and their number
    "breakins": "success_seq long, user_id long, first_fail_seq long, failures long, ts long, ip string",
}


def login_runs(logins: DataFrame) -> DataFrame:
    """One row per run of final ``logins``: its failures, and its last login as ``last``."""
    order = Window.partitionBy("user_id").orderBy("ts", "seq")
    follows = (F.lag("event_type").over(order) == "fail") & (F.col("ts") - F.lag("ts").over(order) <= GAP_S)
    marked = logins.withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("is_latest", F.lead("seq").over(order).isNull())
    place = F.struct("ts", "seq")
    return marked.withColumn("run", F.sum("starts").over(order)).groupBy("user_id", "run").agg(
        F.min_by("first_fail_seq", place).alias("first_fail_seq"), F.sum("failures").alias("failures"),
        F.max_by(F.struct("ts", "seq", "event_type", "ip"), place).alias("last"), F.max("is_latest").alias("is_latest"))


def breakins_of(runs: DataFrame) -> DataFrame:
    """The runs that a success ends after enough failures."""
    return runs.where((F.col("last.event_type") == "success") & (F.col("failures") >= MIN_FAILURES)).select(
        F.col("last.seq").alias("success_seq"), "user_id", "first_fail_seq", "failures", F.col("last.ts").alias("ts"), F.col("last.ip").alias("ip"))


def report_breakins(tables: BatchTables) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that reports break-ins as soon as no earlier login can arrive."""

    def body(batch: DataFrame, batch_id: int) -> None:
        seen = tables.seen(batch_id - 1)
        is_fail = F.col("event_type") == "fail"
        logins = batch.select("user_id", "ts", "seq", "event_type", "ip", F.when(is_fail, F.col("seq")).alias("first_fail_seq"),
                              is_fail.cast("long").alias("failures")).persist()
        now = latest_time(logins, seen)
        final = F.col("ts") <= F.lit(now).cast("long") - DELAY_S
        waiting = tables.read("waiting", batch_id - 1).unionByName(drop_late(logins, "ts", "seq", DELAY_S, seen=seen)).persist()
        tables.store(waiting.where(~final), "waiting", batch_id)
        runs = login_runs(tables.read("open_runs", batch_id - 1).unionByName(waiting.where(final))).persist()
        tables.store(breakins_of(runs), "breakins", batch_id)
        is_open = F.col("is_latest") & (F.col("last.event_type") == "fail") & (F.col("last.ts") + GAP_S >= F.lit(now).cast("long") - DELAY_S)
        tables.store(runs.where(is_open).select("user_id", "last.*", "first_fail_seq", "failures"), "open_runs", batch_id)
        tables.store_clock(now, batch_id)
        for frame in (runs, waiting, logins):
            frame.unpersist()

    return body


def all_breakins(tables: BatchTables) -> DataFrame:
    """The break-ins reported by the stream, and those among the logins still waiting when the input ends."""
    last = tables.last_batch()
    rest = breakins_of(login_runs(tables.read("open_runs", last).unionByName(tables.read("waiting", last))))
    return tables.read_all("breakins").drop("batch").unionByName(rest).select(
        "success_seq", "user_id", "first_fail_seq", "failures", F.timestamp_seconds("ts").alias("success_time"), "ip")


def streaming_login_breakins(spark: SparkSession, base: str) -> DataFrame:
    """Successful logins directly after two or more rapid failures of the same user, on the login stream."""
    work = new_work_dir(spark, "stream_breakins")
    tables = BatchTables(spark, work, TABLES)
    logins = staged_stream(spark, base, "login_log", "seq", f"{work}/in", files=1)
    run_to_end(logins.writeStream.foreachBatch(report_breakins(tables)), f"{work}/checkpoint")
    return all_breakins(tables)


LOGIN_BREAKINS_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM login_log),
g AS (SELECT *, CASE WHEN lag(event_type) OVER u = 'fail' AND ts - lag(ts) OVER u <= 2 THEN 0 ELSE 1 END AS starts
      FROM m WHERE seen IS NULL OR ts >= seen - 3 WINDOW u AS (PARTITION BY user_id ORDER BY ts, seq)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS run FROM g)
SELECT max(seq) FILTER (event_type = 'success') AS success_seq, user_id, arg_min(seq, (ts, seq)) AS first_fail_seq,
       count(*) FILTER (event_type = 'fail') AS failures,
       make_timestamp(max(ts) * 1000000) AS success_time, max(ip) FILTER (event_type = 'success') AS ip
FROM r GROUP BY user_id, run HAVING count(*) FILTER (event_type = 'success') = 1 AND count(*) FILTER (event_type = 'fail') >= 2
"""
