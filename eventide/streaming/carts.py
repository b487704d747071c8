"""What became of each add-to-cart on the behaviour stream: bought within 30 minutes, or abandoned.

A cart is reported as bought when the user's next purchase arrives, and as
abandoned when event time passes its deadline. A row that arrives late can change
a report, and the cart is then reported again, however old it is. So add-to-carts
and purchases are kept by hour, and a micro-batch reads only the hours around its
own rows and around the deadlines that it passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import new_work_dir
from eventide.streaming.carried import BatchTables, latest_time
from eventide.streaming.jobs import FEW_BATCHES, staged_stream
from eventide.streaming.replay import run_to_end

SPAN_S = 1800
_HOUR = 3600
TABLES = {
    "events": "user_id long, ts long, seq long, is_buy boolean, hour long",
    "reports": "cart_seq long, user_id long, status string, buy_seq long, deadline timestamp",
}


def next_purchases(events: DataFrame) -> DataFrame:
    """Each add-to-cart with the user's next purchase as ``buy``, if it comes within the span.

    A purchase is copied into the span before its own, so a user's rows are
    compared span by span and never all at once.
    """
    span = F.floor(F.col("ts") / SPAN_S)
    placed = events.withColumn("_span", F.explode(F.when(F.col("is_buy"), F.array(span, span - 1)).otherwise(F.array(span))))
    backwards = Window.partitionBy("user_id", "_span").orderBy(F.desc("ts"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    buy = F.last(F.when(F.col("is_buy"), F.struct("ts", "seq", "is_new")), ignorenulls=True).over(backwards)
    carts = placed.withColumn("buy", buy).where("not is_buy").drop("_span")
    return carts.withColumn("buy", F.when(F.col("buy.ts") - F.col("ts") < SPAN_S, F.col("buy")))


def _as_reports(carts: DataFrame) -> DataFrame:
    return carts.select(
        F.col("seq").alias("cart_seq"), "user_id", F.when(F.col("buy").isNull(), "abandoned").otherwise("bought").alias("status"),
        F.col("buy.seq").alias("buy_seq"), F.timestamp_seconds(F.col("ts") + SPAN_S).alias("deadline"),
    )


def report_carts(tables: BatchTables) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that reports every cart whose outcome is new or has changed."""

    def body(batch: DataFrame, batch_id: int) -> None:
        before = tables.seen(batch_id - 1)
        batch = batch.select("user_id", "ts", "seq", "behavior").persist()
        now = latest_time(batch, before)
        own = batch.where("behavior in ('cart', 'buy')").select(
            "user_id", "ts", "seq", (F.col("behavior") == "buy").alias("is_buy"), F.floor(F.col("ts") / _HOUR).alias("hour"))
        tables.store(own, "events", batch_id, partition_by="hour")

        hours = {row["hour"] + near for row in own.select("hour").distinct().collect() for near in (-1, 0, 1)}
        if before is not None:
            hours |= set(range((before - SPAN_S) // _HOUR, now // _HOUR + 1))
        earlier = tables.read_all("events").where((F.col("batch") < batch_id) & F.col("hour").isin(sorted(hours))).drop("batch")
        events = earlier.withColumn("is_new", F.lit(False)).unionByName(own.withColumn("is_new", F.lit(True)))
        deadline = F.col("ts") + SPAN_S
        passed = (deadline <= now) & (F.col("is_new") | (deadline > F.lit(before).cast("long")))
        changed = F.when(F.col("buy").isNull(), passed).otherwise(F.col("is_new") | F.col("buy.is_new"))
        tables.store(_as_reports(next_purchases(events).where(changed)), "reports", batch_id)
        tables.store_clock(now, batch_id)
        batch.unpersist()

    return body


def cart_outcomes(tables: BatchTables) -> DataFrame:
    """The latest report of every cart; at the end of the input, carts without one are abandoned."""
    carts = tables.read_all("events").where("not is_buy").withColumn("buy", F.lit(None).cast("struct<seq: long>"))
    reports = tables.read_all("reports").unionByName(_as_reports(carts).withColumn("batch", F.lit(-1).cast("long")))
    latest = F.max_by(F.struct("user_id", "status", "buy_seq", "deadline"), "batch")
    return reports.groupBy("cart_seq").agg(latest.alias("latest")).select("cart_seq", "latest.*")


def streaming_cart_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each add-to-cart of the behaviour stream with the purchase that followed within 30 minutes, or as abandoned."""
    work = new_work_dir(spark, "stream_carts")
    tables = BatchTables(spark, work, TABLES)
    behavior = staged_stream(spark, base, "user_behavior", "seq", f"{work}/in", files=1, most_batches=FEW_BATCHES)
    run_to_end(behavior.writeStream.foreachBatch(report_carts(tables)), f"{work}/checkpoint")
    return cart_outcomes(tables)


CART_OUTCOMES_SQL = """
WITH b AS (SELECT seq, user_id, ts, behavior, last_value(CASE WHEN behavior = 'buy' THEN {'seq': seq, 'ts': ts} END IGNORE NULLS) OVER (
             PARTITION BY user_id ORDER BY ts DESC, seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n
           FROM user_behavior WHERE behavior IN ('cart', 'buy'))
SELECT seq AS cart_seq, user_id, CASE WHEN n.ts - ts < 1800 THEN 'bought' ELSE 'abandoned' END AS status,
       CASE WHEN n.ts - ts < 1800 THEN n.seq END AS buy_seq, make_timestamp((ts + 1800) * 1000000) AS deadline
FROM b WHERE behavior = 'cart'
"""
