"""The ad report, kept up to date from the click stream and the shop stream.

For each ad and day it gives the clicks, the users reached and the purchases won. A
purchase is credited to the user's latest click in the day before it. Each micro-batch
stores what it adds to or takes from the report, so late rows correct it and reading
it is a sum.

Rows more than a day behind their own stream are ignored. That bounds what has to be
kept, whichever stream runs ahead: purchases until no click can come between them and
the one they are credited to, clicks until no kept or coming purchase can be theirs,
and the users of a day until the day can get no more clicks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import drop_late
from eventide.operators.scan import Running, running
from eventide.session import new_work_dir
from eventide.streaming.carried import BatchTables, latest_time
from eventide.streaming.jobs import FEW_BATCHES, staged_stream
from eventide.streaming.replay import run_to_end

DAY_S = 86_400
TABLES = {
    "clocks": "clicks long, shop long",
    "clicks": "user_id long, ts long, seq long, ad_id long",
    "purchases": "user_id long, ts long, seq long, credit struct<ad_id: long, day: long>",
    "reached": "ad_id long, day long, user_id long",
    "changes": "ad_id long, day long, clicks long, users long, purchases long",
}


def clicks_and_shop(clicks: DataFrame, behavior: DataFrame) -> DataFrame:
    """Both streams as one; rows of the shop have no ad."""
    shop = behavior.select("user_id", "ts", "seq", F.lit(None).cast("long").alias("ad_id"), (F.col("behavior") == "buy").alias("is_buy"))
    return clicks.select("user_id", "ts", "seq", "ad_id", F.lit(False).alias("is_buy")).unionByName(shop)


def _day(ts: str) -> Column:
    return F.floor(F.col(ts) / DAY_S)


def with_credit(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """Adds ``now``: ad and day of the user's latest click at or before the purchase and less than a day earlier."""
    marks = clicks.select("user_id", "ts", "seq", F.lit(0).alias("_kind"), F.struct("ad_id", "ts").alias("_click"))
    rows = marks.unionByName(purchases.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    found = running(rows, ["user_id"], ["ts", "_kind", "seq"], [Running("_latest", "last", F.col("_click"))]).where("_kind = 1")
    credit = F.struct(F.col("_latest.ad_id").alias("ad_id"), _day("_latest.ts").alias("day"))
    return found.withColumn("now", F.when(F.col("ts") - F.col("_latest.ts") < DAY_S, credit)).drop("_kind", "_click", "_latest")


def update_report(tables: BatchTables) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that stores the changes that new clicks and purchases make to the report."""

    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        is_click = F.col("ad_id").isNotNull()
        clocks = tables.read("clocks", batch_id - 1).first()
        seen = clocks.asDict() if clocks else {"clicks": None, "shop": None}
        now = {"clicks": latest_time(batch.where(is_click), seen["clicks"]), "shop": latest_time(batch.where(~is_click), seen["shop"])}
        clicks = drop_late(batch.where(is_click), "ts", "seq", DAY_S, seen=seen["clicks"]).drop("is_buy").persist()
        bought = drop_late(batch.where(~is_click), "ts", "seq", DAY_S, seen=seen["shop"]).where("is_buy").select("user_id", "ts", "seq")

        # The earliest times that clicks and purchases still to come can have; a stream that has not begun can bring any.
        next_click, next_buy = (now[name] - DAY_S if now[name] is not None else None for name in ("clicks", "shop"))
        from_then = lambda column, least: column >= least if least is not None else F.lit(True)

        dated = clicks.select("ad_id", _day("ts").alias("day"), "user_id")
        reached = tables.read("reached", batch_id - 1)
        users = dated.distinct().join(reached, ["ad_id", "day", "user_id"], "left_anti").persist()
        tables.store(reached.unionByName(users).where(from_then((F.col("day") + 1) * DAY_S - 1, next_click)), "reached", batch_id)

        known = tables.read("clicks", batch_id - 1).unionByName(clicks).persist()
        # Kept, since with_credit() counts them before it goes through them.
        purchases = tables.read("purchases", batch_id - 1).unionByName(bought, allowMissingColumns=True).persist()
        credited = with_credit(purchases, known).persist()
        still_open = credited.where(from_then(F.col("ts"), next_click))
        tables.store(still_open.select("user_id", "ts", "seq", F.col("now").alias("credit")), "purchases", batch_id)
        least = None if next_click is None or next_buy is None else min(next_click, next_buy) - DAY_S + 1
        tables.store(known.where(from_then(F.col("ts"), least)), "clicks", batch_id)

        one = F.lit(1).cast("long")
        moved = credited.where(~F.col("now").eqNullSafe(F.col("credit"))).select(F.explode(F.array(
            F.struct(F.col("now").alias("to"), one.alias("purchases")), F.struct(F.col("credit").alias("to"), (-one).alias("purchases")))).alias("move"))
        parts = [dated.groupBy("ad_id", "day").agg(F.count(one).alias("clicks")), users.groupBy("ad_id", "day").agg(F.count(one).alias("users")),
                 moved.where("move.to is not null").select("move.to.*", "move.purchases")]
        changes = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
        tables.store(_totals(changes), "changes", batch_id)
        tables.store(tables.spark.createDataFrame([(now["clicks"], now["shop"])], TABLES["clocks"]).coalesce(1), "clocks", batch_id)
        tables.store_clock(None, batch_id)
        for frame in (credited, purchases, known, users, clicks, batch):
            frame.unpersist()

    return body


def _totals(changes: DataFrame) -> DataFrame:
    total = lambda name: F.coalesce(F.sum(name), F.lit(0).cast("long")).alias(name)
    return changes.groupBy("ad_id", "day").agg(total("clicks"), total("users"), total("purchases"))


def ad_report(tables: BatchTables) -> DataFrame:
    """The report as it stands after the last micro-batch."""
    return _totals(tables.read_all("changes")).withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def streaming_ad_report(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, users reached and purchases won per ad and day, from the click stream and the shop stream."""
    work = new_work_dir(spark, "stream_ad_report")
    tables = BatchTables(spark, work, TABLES)
    clicks = staged_stream(spark, base, "ad_click_log", "seq", f"{work}/clicks", files=1, most_batches=FEW_BATCHES)
    behavior = staged_stream(spark, base, "user_behavior", "seq", f"{work}/behavior", files=1, most_batches=FEW_BATCHES)
    run_to_end(clicks_and_shop(clicks, behavior).writeStream.foreachBatch(update_report(tables)), f"{work}/checkpoint")
    return ad_report(tables)


AD_REPORT_SQL = """
WITH mc AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM ad_click_log),
mb AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM user_behavior),
c AS (SELECT user_id, ts, 0 AS kind, seq, {'ad': ad_id, 'ts': ts} AS click FROM mc WHERE seen IS NULL OR ts >= seen - 86400),
b AS (SELECT user_id, ts, 1 AS kind, seq, NULL AS click FROM mb WHERE behavior = 'buy' AND (seen IS NULL OR ts >= seen - 86400)),
f AS (SELECT *, last_value(click IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts, kind, seq) AS latest
      FROM (FROM c UNION ALL FROM b)),
p AS (SELECT latest.ad AS ad_id, latest.ts // 86400 AS day, count(*) AS purchases FROM f WHERE kind = 1 AND ts - latest.ts < 86400 GROUP BY ALL),
r AS (SELECT click.ad AS ad_id, ts // 86400 AS day, count(*) AS clicks, count(DISTINCT user_id) AS users FROM c GROUP BY ALL)
SELECT ad_id, make_timestamp(day * 86400000000)::DATE AS day, clicks, users, coalesce(purchases, 0) AS purchases
FROM r LEFT JOIN p USING (ad_id, day)
"""
