"""Login-attack jobs over the login log; ``ts`` is epoch seconds, days are UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_to_timestamp, time_columns, utc_date
from eventide.operators.scan import with_neighbors
from eventide.plans.ads import ad_blacklist_from
from eventide.sources.tables import read_table

FAIL = "fail"


def _pairs(logins: DataFrame, order: list[str], span: int, either_direction: bool) -> DataFrame:
    out = with_neighbors(logins, ["user_id"], order, [-1], ["seq", "ts", "event_type"])
    gap = F.col("ts") - F.col("prev1.ts")
    close = (F.abs(gap) if either_direction else gap) <= span
    hit = (F.col("event_type") == FAIL) & (F.col("prev1.event_type") == FAIL) & close
    return out.where(hit).select(
        "user_id",
        F.col("prev1.seq").alias("first_seq"),
        F.col("seq").alias("second_seq"),
        epoch_to_timestamp(F.col("prev1.ts"), "s").alias("first_ts"),
        epoch_to_timestamp("ts", "s").alias("second_ts"),
    )


def login_failures_by_arrival_from(logins: DataFrame, span: int = 2) -> DataFrame:
    """Two failures adjacent in arrival order and at most ``span`` seconds apart either way."""
    return _pairs(logins, ["seq"], span, either_direction=True)


def login_failures_by_time_from(logins: DataFrame, span: int = 2) -> DataFrame:
    """Two failures adjacent in event-time order ``(ts, seq)`` at most ``span`` seconds apart."""
    return _pairs(logins, ["ts", "seq"], span, either_direction=False)


def login_failures_by_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Login attack alert: adjacent failures in arrival order within two seconds."""
    return login_failures_by_arrival_from(read_table(spark, base, "login_log"))


def login_failures_by_time(spark: SparkSession, base: str) -> DataFrame:
    """Login attack alert: adjacent failures in event time within two seconds."""
    return login_failures_by_time_from(read_table(spark, base, "login_log"))


def _pairs_sql(order: str, cond: str) -> str:
    return f"""
WITH p AS (SELECT *, lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts, lag(event_type) OVER w AS ptype
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY {order}))
SELECT user_id, pseq AS first_seq, seq AS second_seq, make_timestamp(pts * 1000000) AS first_ts,
       make_timestamp(ts * 1000000) AS second_ts
FROM p WHERE event_type = 'fail' AND ptype = 'fail' AND {cond}
"""


LOGIN_FAILURES_BY_ARRIVAL_SQL = _pairs_sql("seq", "abs(ts - pts) <= 2")
LOGIN_FAILURES_BY_TIME_SQL = _pairs_sql("ts, seq", "ts - pts <= 2")


def event_time_format(spark: SparkSession, base: str, zone: str = "Asia/Singapore") -> DataFrame:
    """Login times as instants plus date-time and date text in ``zone``."""
    out = time_columns(read_table(spark, base, "login_log"), "ts", "s", zone)
    return out.select("seq", "event_time", "local_text", "local_date")


EVENT_TIME_FORMAT_SQL = """
SELECT seq, make_timestamp(ts * 1000000) AS event_time,
       strftime(timezone('Asia/Singapore', to_timestamp(ts)), '%Y-%m-%d %H:%M:%S') AS local_text,
       strftime(timezone('Asia/Singapore', to_timestamp(ts)), '%Y-%m-%d') AS local_date
FROM login_log
"""


def daily_risk_users(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, users flagged by click fraud or by login attacks, with both counts."""
    ads = ad_blacklist_from(read_table(spark, base, "ad_click_log")).groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("ad_alerts")
    )
    logins = login_failures_by_time_from(read_table(spark, base, "login_log"))
    pairs = logins.groupBy("user_id", utc_date(F.col("second_ts")).alias("day")).agg(F.count(F.lit(1)).alias("login_pairs"))
    both = ads.join(pairs, ["user_id", "day"], "full_outer")
    return both.select(
        "day", "user_id",
        F.coalesce("ad_alerts", F.lit(0)).cast("long").alias("ad_alerts"),
        F.coalesce("login_pairs", F.lit(0)).cast("long").alias("login_pairs"),
    )


DAILY_RISK_USERS_SQL = f"""
WITH a AS (SELECT user_id, day, count(*) AS ad_alerts FROM (
  SELECT user_id, (make_timestamp(ts * 1000000))::DATE AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, (make_timestamp(ts * 1000000))::DATE ORDER BY seq) AS rn
  FROM ad_click_log) WHERE rn = 100 GROUP BY user_id, day),
l AS (SELECT user_id, second_ts::DATE AS day, count(*) AS login_pairs FROM ({LOGIN_FAILURES_BY_TIME_SQL}) GROUP BY 1, 2)
SELECT coalesce(a.day, l.day) AS day, coalesce(a.user_id, l.user_id) AS user_id,
       coalesce(ad_alerts, 0) AS ad_alerts, coalesce(login_pairs, 0) AS login_pairs
FROM a FULL OUTER JOIN l ON a.user_id = l.user_id AND a.day = l.day
"""
