"""How many users of each install day come back to the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_date
from eventide.sources.tables import read_table


def install_retention_from(marketing: DataFrame, behavior: DataFrame) -> DataFrame:
    """Per day of first install and number of days later: users installed, and how many of them were active."""
    installs = marketing.where("behavior = 'install'").groupBy("user_id").agg(utc_date(F.timestamp_millis(F.min("ts"))).alias("install_day"))
    days = behavior.select("user_id", utc_date(F.timestamp_seconds("ts")).alias("active_day")).distinct()
    later = F.date_diff("active_day", "install_day")
    seen = installs.join(days, "user_id").select("install_day", later.alias("days_later")).where("days_later >= 0")
    active = seen.groupBy("install_day", "days_later").agg(F.count(F.lit(1)).alias("active"))
    installed = installs.groupBy("install_day").agg(F.count(F.lit(1)).alias("installed"))
    return active.join(installed, "install_day").select("install_day", "days_later", "installed", "active")


def install_retention(spark: SparkSession, base: str) -> DataFrame:
    """Users active in the shop on each day after their first install, by install day."""
    return install_retention_from(read_table(spark, base, "marketing_log"), read_table(spark, base, "user_behavior"))


INSTALL_RETENTION_SQL = """
WITH i AS (SELECT user_id, make_timestamp(min(ts) * 1000)::DATE AS install_day FROM marketing_log WHERE behavior = 'install' GROUP BY user_id),
n AS (SELECT install_day, count(*) AS installed FROM i GROUP BY install_day),
d AS (SELECT DISTINCT user_id, make_timestamp(ts * 1000000)::DATE AS day FROM user_behavior)
SELECT install_day, (day - install_day)::INTEGER AS days_later, any_value(installed) AS installed, count(*) AS active
FROM i JOIN d USING (user_id) JOIN n USING (install_day) WHERE day >= install_day GROUP BY install_day, day
"""
