"""Ad-click jobs: click-fraud blacklist, hourly subtotals, activity merge and joins with purchases.

``ts`` is epoch seconds; days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_to_timestamp, utc_date
from eventide.operators.joins import interval_join, window_join
from eventide.operators.ranking import top_n
from eventide.operators.routing import co_map
from eventide.sources.tables import read_table


def ad_blacklist_from(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """One alert per (user, ad, UTC day) at the click that brings the count to ``limit``.

    Each task forwards at most ``limit`` clicks of a group, so a very busy
    (user, ad) pair stays harmless.
    """
    keys = ["user_id", "ad_id", "day"]
    dated = clicks.select("seq", "user_id", "ad_id", "ts", utc_date(epoch_to_timestamp("ts", "s")).alias("day"))
    return top_n(dated, keys, [F.col("seq")], limit, "_n").where(F.col("_n") == limit).select(
        *keys, "seq", epoch_to_timestamp("ts", "s").alias("click_time")
    )


def ad_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """Flag a user for an ad on the UTC day their click count reaches 100."""
    return ad_blacklist_from(read_table(spark, base, "ad_click_log"))


AD_BLACKLIST_SQL = """
WITH n AS (SELECT *, (make_timestamp(ts * 1000000))::DATE AS day,
                  row_number() OVER (PARTITION BY user_id, ad_id, (make_timestamp(ts * 1000000))::DATE ORDER BY seq) AS rn
           FROM ad_click_log)
SELECT user_id, ad_id, day, seq, make_timestamp(ts * 1000000) AS click_time FROM n WHERE rn = 100
"""


def _hourly_clicks(spark: SparkSession, base: str) -> DataFrame:
    clicks = read_table(spark, base, "ad_click_log")
    return clicks.select(
        "province", "city",
        F.window(epoch_to_timestamp("ts", "s"), "1 hour").alias("w"),
    )


def _subtotals(rows: DataFrame, sets: list[list[str]], dims: list[str]) -> DataFrame:
    grouped = rows.groupingSets([["w", *s] for s in sets], "w", *dims).agg(
        F.count(F.lit(1)).alias("clicks"), *[F.grouping(d).cast("boolean").alias(f"{d}_all") for d in dims]
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *dims, *[f"{d}_all" for d in dims], "clicks",
    )


def window_cube(spark: SparkSession, base: str) -> DataFrame:
    """Hourly clicks with every subtotal over province and city; the hour is never rolled up."""
    sets = [["province", "city"], ["province"], ["city"], []]
    return _subtotals(_hourly_clicks(spark, base), sets, ["province", "city"])


def window_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hourly clicks with prefix subtotals: province and city, province, all."""
    sets = [["province", "city"], ["province"], []]
    return _subtotals(_hourly_clicks(spark, base), sets, ["province", "city"])


def window_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    """Hourly clicks per province plus the hourly total."""
    return _subtotals(_hourly_clicks(spark, base), [["province"], []], ["province"])


_HOURS = "SELECT (ts // 3600) * 3600 AS s, province, city FROM ad_click_log"

WINDOW_CUBE_SQL = f"""
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end,
       province, city, grouping(province) = 1 AS province_all, grouping(city) = 1 AS city_all, count(*) AS clicks
FROM ({_HOURS}) GROUP BY GROUPING SETS ((s, province, city), (s, province), (s, city), (s))
"""

WINDOW_ROLLUP_SQL = f"""
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end,
       province, city, grouping(province) = 1 AS province_all, grouping(city) = 1 AS city_all, count(*) AS clicks
FROM ({_HOURS}) GROUP BY GROUPING SETS ((s, province, city), (s, province), (s))
"""

WINDOW_GROUPING_SETS_SQL = f"""
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end,
       province, grouping(province) = 1 AS province_all, count(*) AS clicks
FROM ({_HOURS}) GROUP BY GROUPING SETS ((s, province), (s))
"""


def merged_user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Ad clicks and marketing events merged into one activity stream, duplicates kept."""
    clicks = read_table(spark, base, "ad_click_log")
    marketing = read_table(spark, base, "marketing_log")
    return co_map(
        clicks,
        marketing,
        lambda d: d.select(F.lit("ad_click").alias("source"), "user_id", (F.col("ts") * 1000).alias("event_ms"), F.lit("click").alias("kind")),
        lambda d: d.select(F.lit("marketing").alias("source"), "user_id", F.col("ts").alias("event_ms"), F.col("behavior").alias("kind")),
    )


MERGED_USER_ACTIVITY_SQL = """
SELECT 'ad_click' AS source, user_id, ts * 1000 AS event_ms, 'click' AS kind FROM ad_click_log
UNION ALL SELECT 'marketing', user_id, ts, behavior FROM marketing_log
"""


def _buys(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_behavior").where(F.col("behavior") == "buy")


def interval_join_clicks_buys(spark: SparkSession, base: str, lower: int = -5, upper: int = 2) -> DataFrame:
    """Each ad click paired with the same user's purchases from 5 s before to 2 s after it."""
    clicks = read_table(spark, base, "ad_click_log").select("user_id", F.col("seq").alias("click_seq"), F.col("ts").alias("click_ts"))
    buys = _buys(spark, base).select("user_id", F.col("seq").alias("buy_seq"), F.col("ts").alias("buy_ts"))
    pairs = interval_join(clicks, buys, ["user_id"], "click_ts", "buy_ts", lower, upper)
    return pairs.select(
        "user_id", "click_seq", "buy_seq",
        epoch_to_timestamp("click_ts", "s").alias("click_time"), epoch_to_timestamp("buy_ts", "s").alias("buy_time"),
    )


INTERVAL_JOIN_SQL = """
SELECT c.user_id, c.seq AS click_seq, b.seq AS buy_seq, make_timestamp(c.ts * 1000000) AS click_time,
       make_timestamp(b.ts * 1000000) AS buy_time
FROM ad_click_log c JOIN user_behavior b ON b.user_id = c.user_id AND b.behavior = 'buy'
 AND b.ts BETWEEN c.ts - 5 AND c.ts + 2
"""


def window_join_buys_clicks(spark: SparkSession, base: str, size_s: int = 5) -> DataFrame:
    """Each user's purchases paired with their ad clicks in the same five-second window."""
    buys = _buys(spark, base).select("user_id", F.col("seq").alias("buy_seq"), epoch_to_timestamp("ts", "s").alias("buy_t"))
    clicks = read_table(spark, base, "ad_click_log").select(
        "user_id", F.col("seq").alias("click_seq"), epoch_to_timestamp("ts", "s").alias("click_t")
    )
    pairs = window_join(buys, clicks, ["user_id"], "buy_t", "click_t", size_s)
    return pairs.select("user_id", "window_start", "buy_seq", "click_seq")


WINDOW_JOIN_SQL = """
SELECT b.user_id, make_timestamp((b.ts // 5) * 5 * 1000000) AS window_start, b.seq AS buy_seq, c.seq AS click_seq
FROM user_behavior b JOIN ad_click_log c ON b.user_id = c.user_id AND b.ts // 5 = c.ts // 5
WHERE b.behavior = 'buy'
"""


def channel_stats(spark: SparkSession, base: str) -> DataFrame:
    """Marketing event counts per channel and behaviour (a null channel is its own group)."""
    return read_table(spark, base, "marketing_log").groupBy("channel", "behavior").agg(
        F.count(F.lit(1)).alias("event_count")
    )


CHANNEL_STATS_SQL = "SELECT channel, behavior, count(*) AS event_count FROM marketing_log GROUP BY channel, behavior"
