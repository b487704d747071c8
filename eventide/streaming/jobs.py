"""Structured Streaming jobs.

Each job has a ``*_stream`` form that turns streaming DataFrames into a
streaming result, and a ``(spark, base)`` form that replays the stored logs under ``base`` through it: the logs are
staged as arrival-order files in the shared folder, the query runs to the
end of the available input with its checkpoint there, and the sink is read
back. Sinks are exactly-once file sinks or ``foreachBatch`` writes that
replace a batch's output when the batch is replayed, so a query stopped at
any point and restarted from its checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_to_timestamp, utc_date, with_disorder
from eventide.operators import text, windows
from eventide.operators.ranking import top_n
from eventide.operators.scan import Running, running
from eventide.plans.ads import _subtotals
from eventide.plans.logins import login_failures_by_time_from
from eventide.plans.shop import hot_items_from
from eventide.session import new_work_dir
from eventide.sources.tables import read_table, schema_of
from eventide.streaming.carried import BatchTables, latest_time
from eventide.streaming.replay import ROCKSDB, idempotent_batches, read_staged, run_to_end, stage_log

# The column each log is partitioned by on the bus, which keeps each key's rows in order.
STREAM_KEYS = {
    "user_behavior": "user_id",
    "ad_click_log": "user_id",
    "login_log": "user_id",
    "order_log": "order_id",
    "receipt_log": "tx_id",
    "sensor_log": "id",
    "sensor_limits": "id",
    "text_lines": "source",
    "message_log": "partition",
}


# A replayed log is cut into ranges of about this many rows, and into four at least.
ROWS_PER_RANGE = 1_000_000
# The most micro-batches for jobs of which each one costs something besides its rows, such as what is carried on from the last.
FEW_BATCHES = 12


def staged_stream(
    spark: SparkSession, base: str, table: str, order: str, folder: str, files: int | None = None, most_batches: int | None = None
) -> DataFrame:
    """Log ``table`` as a stream in ranges of ``order``; with one file per range, a micro-batch is exactly one range.

    With ``most_batches``, a long log's micro-batches take several neighbouring ranges each.
    """
    files = files or spark.sparkContext.defaultParallelism
    rows = read_table(spark, base, table)
    parts = max(4, math.ceil(rows.count() / ROWS_PER_RANGE))
    stage_log(rows, folder, order, parts, key=STREAM_KEYS[table], files_per_range=files)
    return read_staged(spark, folder, schema_of(table), files_per_batch=files * math.ceil(parts / (most_batches or parts)))


# ---------------------------------------------------------------- payment reconciliation

def reconcile_stream(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Stream-stream inner join of pays and receipts on ``tx_id``; each side waits for its partner forever.

    Without a time bound both sides keep their rows in state; add watermarks
    and a time condition to bound it when late partners may be given up.
    """
    pays = orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
    left = pays.select("order_id", "tx_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"))
    right = receipts.select(F.col("tx_id").alias("r_tx_id"), F.col("ts").alias("receipt_ts"), "pay_channel")
    joined = left.join(right, F.col("tx_id") == F.col("r_tx_id"))
    return joined.select(
        "order_id", "tx_id", "pay_seq",
        epoch_to_timestamp("pay_ts", "s").alias("pay_time"),
        epoch_to_timestamp("receipt_ts", "s").alias("receipt_time"),
        "pay_channel",
    )


def streaming_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Payment reconciliation with both logs read as streams."""
    work = new_work_dir(spark, "stream_reconcile")
    orders = staged_stream(spark, base, "order_log", "seq", f"{work}/orders")
    receipts = staged_stream(spark, base, "receipt_log", "ts", f"{work}/receipts")
    out = reconcile_stream(orders, receipts)
    run_to_end(out.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


# ---------------------------------------------------------------- click-fraud blacklist

def first_clicks(limit: int = 100):
    """What a micro-batch of clicks stores: the first ``limit`` clicks of each user, ad and UTC day, in arrival order.

    No later click of the batch can be the group's ``limit``-th, so no more are needed.
    """
    def fn(batch: DataFrame, batch_id: int) -> DataFrame:
        click_time = epoch_to_timestamp("ts", "s")
        dated = batch.select("user_id", "ad_id", utc_date(click_time).alias("day"), "seq", click_time.alias("click_time"))
        return top_n(dated, ["user_id", "ad_id", "day"], [F.col("seq")], limit, "_place").drop("_place")

    return fn


def limit_reached(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit``-th click of each user, ad and day that has so many, from the clicks that micro-batches stored."""
    ranked = top_n(clicks, ["user_id", "ad_id", "day"], [F.col("seq")], limit, "_place")
    return ranked.where(F.col("_place") == limit).select("user_id", "ad_id", "day", "seq", "click_time")


def streaming_ad_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """Click-fraud blacklist on the click stream."""
    work = new_work_dir(spark, "stream_blacklist")
    clicks = staged_stream(spark, base, "ad_click_log", "seq", f"{work}/clicks")
    run_to_end(clicks.writeStream.foreachBatch(idempotent_batches(f"{work}/first", first_clicks())), f"{work}/checkpoint")
    return limit_reached(spark.read.parquet(f"{work}/first"))


# ---------------------------------------------------------------- unique visitors

def first_page_views_stream(behavior: DataFrame) -> DataFrame:
    """The page views that can be a user's first; :func:`number_new_visitors` keeps those of users not seen before."""
    return behavior.where(F.col("behavior") == "pv").select("user_id", F.col("seq").alias("first_seq"))


def number_new_visitors(folder: str):
    """foreachBatch body storing the first page view of each new user and the visitor total after the batch.

    The total after a batch is a count, right in whatever order users arrive;
    it is stored next to the output so the next batch can add to it. A
    replayed batch rewrites its own folders.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = 0
        firsts = batch.groupBy("user_id").agg(F.min("first_seq").alias("first_seq"))
        if batch_id > 0:
            before = spark.read.parquet(f"{folder}/totals/batch={batch_id - 1}").first()["total"]
            known = spark.read.schema("user_id long, batch long").parquet(f"{folder}/out").where(F.col("batch") < batch_id)
            firsts = firsts.join(known.select(F.col("user_id").alias("_known")), F.col("user_id").eqNullSafe(F.col("_known")), "left_anti")
        firsts.write.mode("overwrite").parquet(f"{folder}/out/batch={batch_id}")
        total = spark.read.parquet(f"{folder}/out/batch={batch_id}").count() + before
        spark.createDataFrame([(total,)], "total long").write.mode("overwrite").parquet(f"{folder}/totals/batch={batch_id}")

    return body


def visitor_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor with the number of visitors whose first page view came no later (a chunked global rank)."""
    firsts = spark.read.parquet(f"{folder}/out").select("user_id", "first_seq")
    numbered = running(firsts, [], ["first_seq"], [Running("uv_so_far", "count", F.lit(1))])
    return numbered.select("user_id", "first_seq", F.col("uv_so_far").cast("long"))


def streaming_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Visitor counter emitting a new total for each user's first page view."""
    work = new_work_dir(spark, "stream_visitors")
    behavior = staged_stream(spark, base, "user_behavior", "seq", f"{work}/behavior", files=1, most_batches=FEW_BATCHES)
    firsts = first_page_views_stream(behavior)
    run_to_end(firsts.writeStream.foreachBatch(number_new_visitors(work)), f"{work}/checkpoint")
    return visitor_numbers(spark, work)


# ---------------------------------------------------------------- restartable word count

def word_count_stream(records: DataFrame, topic: str = "text-lines") -> DataFrame:
    """Updating word counts over one topic's values (null values add nothing)."""
    lines = records.where(F.col("topic") == topic).select(F.col("value").alias("line"))
    words = lines.select(F.explode(text.words_of(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def counts_as_messages(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.select(
        F.col("word").alias("key"),
        F.to_json(F.struct("word", "cnt")).alias("value"),
        F.lit(batch_id).cast("long").alias("batch"),
    )


def latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published count per word in a keyed output topic folder."""
    msgs = spark.read.parquet(folder)
    latest = msgs.groupBy("key").agg(F.max_by("value", "batch").alias("value"))
    body = F.from_json("value", "word STRING, cnt BIGINT")
    return latest.select(body["word"].alias("word"), body["cnt"].alias("cnt"))


def restartable_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word counts from the message log published as keyed messages, correct across restarts.

    The stream reads the topic from its earliest record; each micro-batch
    publishes the changed counts keyed by word, replacing that batch's
    messages if it is replayed, so the latest message per key converges.
    """
    work = new_work_dir(spark, "stream_words")
    records = staged_stream(spark, base, "message_log", "offset", f"{work}/records")
    counts = word_count_stream(records)
    sink = idempotent_batches(f"{work}/topic", counts_as_messages)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(sink), f"{work}/checkpoint")
    return latest_counts(spark, f"{work}/topic")


# ---------------------------------------------------------------- hot items

def hot_items_stream(behavior: DataFrame, delay: str = "2 seconds", size: str = "1 hour") -> DataFrame:
    """Page-view counts per item and window, each window emitted once after the watermark passes it."""
    pv = behavior.where(F.col("behavior") == "pv").withColumn("et", epoch_to_timestamp("ts", "s"))
    counted = with_disorder(pv, "et", delay).groupBy(F.window("et", size).alias("w"), "item_id").agg(
        F.count(F.lit(1)).alias("item_count")
    )
    return counted.select(F.col("w.end").alias("window_end"), "item_id", "item_count")


def _rank_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    ranked = top_n(batch, ["window_end"], [F.col("item_count").desc(), F.col("item_id").asc()], 3)
    return ranked.select("window_end", "item_id", "item_count", "rk")


def streaming_hot_items(spark: SparkSession, base: str) -> DataFrame:
    """Hourly top three items on the behaviour stream with a two-second disorder allowance.

    Closed windows are ranked as they are emitted. Windows still open when
    the input ends are closed at the end of input, as a bounded source does,
    and ranked from the same log.
    """
    work = new_work_dir(spark, "stream_hot_items")
    behavior = staged_stream(spark, base, "user_behavior", "seq", f"{work}/behavior")
    sink = idempotent_batches(f"{work}/out", _rank_batch)
    run_to_end(hot_items_stream(behavior).writeStream.outputMode("append").foreachBatch(sink), f"{work}/checkpoint")
    emitted = spark.read.parquet(f"{work}/out").select("window_end", "item_id", "item_count", "rk")
    remaining = hot_items_from(spark.read.parquet(f"{work}/behavior"))
    still_open = remaining.join(emitted.select("window_end").distinct(), "window_end", "left_anti")
    return emitted.unionByName(still_open)


# ---------------------------------------------------------------- login alerts

LOGIN_TABLES = {
    "recent": "user_id long, ts long, seq long, is_fail boolean",  # logins that a coming one can still be next to
    "alerts": "user_id long, first_seq long, second_seq long, first_ts long, second_ts long",
}


def failure_pairs(logins: DataFrame, after: int, until: int, span_s: int) -> DataFrame:
    """Adjacent failures of a user at most ``span_s`` apart, the second of them later than ``after`` and no later than ``until``."""
    order = Window.partitionBy("user_id").orderBy("ts", "seq")
    paired = logins.withColumn("last", F.lag(F.struct("ts", "seq", "is_fail")).over(order))
    close = F.col("is_fail") & F.col("last.is_fail") & (F.col("ts") - F.col("last.ts") <= span_s)
    return paired.where(close & (F.col("ts") > after) & (F.col("ts") <= until)).select(
        "user_id", F.col("last.seq").alias("first_seq"), F.col("seq").alias("second_seq"), F.col("last.ts").alias("first_ts"), F.col("ts").alias("second_ts"))


def report_failures(tables: BatchTables, delay_s: int = 3, span_s: int = 2) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that reports adjacent failures in event time at most ``span_s`` apart.

    Logins are final, in ``(ts, seq)`` order, once the watermark with a disorder
    allowance of ``delay_s`` passes them; later ones are dropped. Carried to the
    next batch are only those that wait, and final ones less than ``span_s`` behind the watermark.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        logins = batch.select("user_id", "ts", "seq", (F.col("event_type") == "fail").alias("is_fail")).persist()
        before, watermark = tables.watermark(batch_id - 1, delay_s), tables.watermark(batch_id, delay_s)
        recent = tables.read("recent", batch_id - 1).unionByName(logins.where(F.col("ts") > before)).persist()
        tables.store(failure_pairs(recent, before, watermark, span_s), "alerts", batch_id)
        tables.store(recent.where(F.col("ts") > watermark - span_s), "recent", batch_id)
        tables.store_clock(latest_time(logins, tables.seen(batch_id - 1)), batch_id)
        for frame in (recent, logins):
            frame.unpersist()

    return body


def failure_alerts(tables: BatchTables, delay_s: int = 3, span_s: int = 2) -> DataFrame:
    """The alerts reported so far, and those that the last batch makes final."""
    last = tables.last_batch()
    final = failure_pairs(tables.read("recent", last), tables.watermark(last, delay_s), tables.watermark(last + 1, delay_s), span_s)
    return tables.read_all("alerts").drop("batch").unionByName(final).select(
        "user_id", "first_seq", "second_seq", F.timestamp_seconds("first_ts").alias("first_ts"), F.timestamp_seconds("second_ts").alias("second_ts"))


def streaming_login_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Login attack alerts on the login stream with a three-second disorder allowance.

    Returns the alerts the stream has made final when the available input
    ends; failures within the allowance of the latest event stay pending, as
    in a running stream.
    """
    work = new_work_dir(spark, "stream_logins")
    tables = BatchTables(spark, work, LOGIN_TABLES)
    logins = staged_stream(spark, base, "login_log", "seq", f"{work}/in", files=1, most_batches=FEW_BATCHES)
    run_to_end(logins.writeStream.foreachBatch(report_failures(tables)), f"{work}/checkpoint")
    return failure_alerts(tables)


def login_alerts_batch(spark: SparkSession, base: str) -> DataFrame:
    """The batch answer the login stream converges to when nothing arrives late."""
    return login_failures_by_time_from(read_table(spark, base, "login_log"))


# ---------------------------------------------------------------- order timeouts

ORDER_TABLES = {
    "open": "order_id long, create_ts long, pay_ts long, due long",
    "outcomes": "order_id long, status string, event_ts long",
}


def _timed_out(orders: DataFrame, timeout_s: int) -> DataFrame:
    """Outcomes of orders whose timer ran out."""
    unpaid = F.col("pay_ts").isNull()
    return orders.select(
        "order_id", F.when(unpaid, "unpaid").otherwise("pay_without_create").alias("status"),
        F.when(unpaid, F.col("create_ts") + timeout_s).otherwise(F.col("pay_ts")).alias("event_ts"))


def report_orders(tables: BatchTables, delay_s: int = 3600, timeout_s: int = 1800) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that reports one outcome for each order, from its first create and its first pay.

    Pays report ``normal`` (within the timeout) or ``paid_late`` when they
    arrive. A timer at create + ``timeout_s`` reports ``unpaid`` if no pay came
    first; a pay alone waits until its create can no longer arrive, and is then a
    ``pay_without_create``. Re-sent events change nothing. ``delay_s`` is the
    disorder allowance of the watermark that drives the timers. Only orders
    without an outcome are carried from batch to batch.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("order_id", "event_type", "ts").persist()
        watermark = tables.watermark(batch_id, delay_s)
        first = lambda kind: F.min(F.when(F.col("event_type") == kind, F.col("ts")))
        new = batch.where(F.col("ts") > tables.watermark(batch_id - 1, delay_s)).groupBy("order_id").agg(
            first("create").alias("create_ts"), first("pay").alias("pay_ts")).where("create_ts is not null or pay_ts is not null")
        told = tables.read_all("outcomes").where(F.col("batch") < batch_id).select(F.col("order_id").alias("_told"))
        new = new.join(told, F.col("order_id").eqNullSafe(F.col("_told")), "left_anti")

        orders = tables.read("open", batch_id - 1).unionByName(new.withColumn("is_new", F.lit(True)), allowMissingColumns=True)
        orders = orders.groupBy("order_id").agg(
            F.min("create_ts").alias("create_ts"), F.min("pay_ts").alias("pay_ts"), F.max("due").alias("due"), F.max("is_new").alias("is_new"))
        paid = F.coalesce(F.col("pay_ts") >= F.col("create_ts"), F.lit(False))
        over = ~paid & F.col("is_new").isNull() & (F.col("due") < watermark)
        orders = orders.withColumn("state", F.when(paid, "paid").when(over, "over").otherwise("open")).persist()
        in_time = F.col("pay_ts") - F.col("create_ts") < timeout_s
        pays = orders.where("state = 'paid'").select("order_id", F.when(in_time, "normal").otherwise("paid_late").alias("status"), F.col("pay_ts").alias("event_ts"))
        tables.store(pays.unionByName(_timed_out(orders.where("state = 'over'"), timeout_s)), "outcomes", batch_id)
        # New events set the timer again. It runs out in a later batch, when the watermark has passed it.
        timer = F.greatest(F.coalesce("pay_ts", F.col("create_ts") + timeout_s), F.lit(watermark))
        due = F.when(F.col("is_new"), timer).otherwise(F.col("due"))
        tables.store(orders.where("state = 'open'").select("order_id", "create_ts", "pay_ts", due.alias("due")), "open", batch_id)
        tables.store_clock(latest_time(batch, tables.seen(batch_id - 1)), batch_id)
        for frame in (orders, batch):
            frame.unpersist()

    return body


def order_outcomes(tables: BatchTables, delay_s: int = 3600, timeout_s: int = 1800) -> DataFrame:
    """The outcomes reported so far, and those of the timers that the last batch lets run out."""
    last = tables.last_batch()
    over = tables.read("open", last).where(F.col("due") < tables.watermark(last + 1, delay_s))
    outcomes = tables.read_all("outcomes").drop("batch").unionByName(_timed_out(over, timeout_s))
    return outcomes.select("order_id", "status", F.timestamp_seconds("event_ts").alias("event_time"))


def streaming_order_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Order timeout check on the order stream with event-time timers."""
    work = new_work_dir(spark, "stream_orders")
    tables = BatchTables(spark, work, ORDER_TABLES)
    orders = staged_stream(spark, base, "order_log", "seq", f"{work}/in", files=1, most_batches=FEW_BATCHES)
    run_to_end(orders.writeStream.foreachBatch(report_orders(tables)), f"{work}/checkpoint")
    return order_outcomes(tables)


# ---------------------------------------------------------------- accumulated words

def words_of_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """A micro-batch's own words with their line and position; a line without words leaves one row without a word."""
    return batch.select("source", "seq", F.posexplode_outer(text.words_of(F.col("line"))).alias("pos", "word"))


def words_per_source(words: DataFrame) -> DataFrame:
    """Each source's words in order, from the words that all micro-batches added."""
    found = F.collect_list(F.when(F.col("word").isNotNull(), F.struct("seq", "pos", "word")))
    listed = words.groupBy("source").agg(F.transform(F.array_sort(found), lambda token: token["word"]).alias("words"))
    return listed.withColumn("n_words", F.size("words").cast("long"))


def streaming_accumulate_words(spark: SparkSession, base: str) -> DataFrame:
    """Per text source, the ordered list of all words seen, kept across restarts.

    Each micro-batch adds its own words to a table, so its cost does not grow with
    what a source has shown before; the list is put together when it is read.
    """
    work = new_work_dir(spark, "stream_accumulate")
    lines = staged_stream(spark, base, "text_lines", "seq", f"{work}/lines")
    run_to_end(lines.writeStream.foreachBatch(idempotent_batches(f"{work}/words", words_of_batch)), f"{work}/checkpoint")
    return words_per_source(spark.read.parquet(f"{work}/words"))


# ---------------------------------------------------------------- updating aggregates

def _tag_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.withColumn("_batch", F.lit(batch_id).cast("long"))


def latest_per_key(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The newest version of every key in a folder of update-mode batches."""
    updates = spark.read.parquet(folder)
    rest = [c for c in updates.columns if c not in keys and c not in ("_batch", "batch")]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*rest), "_batch").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def run_updating(
    spark: SparkSession, base: str, table: str, order: str, job: str, build, keys: list[str]
) -> DataFrame:
    """Replay ``table`` through the updating aggregate ``build(stream)`` and return the latest row per key.

    Each micro-batch writes the rows that changed, tagged with the batch id
    (replacing the batch's earlier attempt); the newest version of every key
    is the aggregate's current value.
    """
    work = new_work_dir(spark, job)
    rows = staged_stream(spark, base, table, order, f"{work}/in")
    sink = idempotent_batches(f"{work}/out", _tag_batch)
    run_to_end(build(rows).writeStream.outputMode("update").foreachBatch(sink), f"{work}/checkpoint")
    return latest_per_key(spark, f"{work}/out", keys)


def streaming_group_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Readings and level sum per sensor, kept up to date as the log streams in (update mode)."""
    build = lambda rows: rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vc").cast("long").alias("vc_sum")
    )
    return run_updating(spark, base, "sensor_log", "seq", "stream_group_aggregate", build, ["id"])


def run_window_sums(
    spark: SparkSession, base: str, table: str, order: str, job: str, build, keys: list[str], sums: list[str]
) -> DataFrame:
    """Replay ``table`` and return the columns ``sums`` of the aggregate ``build(rows)`` per ``keys``.

    Each micro-batch stores the counts and sums of its own rows (replacing the
    batch's earlier attempt); reading adds them up. The stream keeps no state,
    so no watermark is needed and a row counts however late it comes.
    """
    work = new_work_dir(spark, job)
    rows = staged_stream(spark, base, table, order, f"{work}/in")
    sink = idempotent_batches(f"{work}/parts", lambda batch, batch_id: build(batch))
    run_to_end(rows.writeStream.foreachBatch(sink), f"{work}/checkpoint")
    parts = spark.read.parquet(f"{work}/parts")
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in sums])


def _sensor_window_sums(spark: SparkSession, base: str, job: str, build, keys: list[str], sums: list[str]) -> DataFrame:
    timed = lambda rows: build(rows.withColumn("et", F.timestamp_millis("ts")))
    return run_window_sums(spark, base, "sensor_log", "seq", job, timed, [*keys, "window_start", "window_end"], sums)


def streaming_tumble_sums(spark: SparkSession, base: str) -> DataFrame:
    """Five-second level sums per sensor, added up from the stream's micro-batches."""
    aggs = [F.count(F.lit(1)).alias("readings"), F.sum("vc").alias("vc_sum")]
    build = lambda rows: windows.tumble(rows, ["id"], "et", "5 seconds", aggs)
    return _sensor_window_sums(spark, base, "stream_tumble_sums", build, ["id"], ["readings", "vc_sum"])


def streaming_hop_sums(spark: SparkSession, base: str) -> DataFrame:
    """Level sums per sensor in five-second windows sliding by two seconds, added up from micro-batches."""
    build = lambda rows: windows.hop(rows, ["id"], "et", "5 seconds", "2 seconds", [F.sum("vc").alias("vc_sum")])
    return _sensor_window_sums(spark, base, "stream_hop_sums", build, ["id"], ["vc_sum"])


def streaming_cumulate_sums(spark: SparkSession, base: str) -> DataFrame:
    """Level sums over windows growing by five seconds up to twenty, added up from micro-batches."""
    build = lambda rows: windows.cumulate(rows, ["id"], "et", 5000, 20000, [F.sum("vc").alias("vc_sum")])
    return _sensor_window_sums(spark, base, "stream_cumulate_sums", build, ["id"], ["vc_sum"])


def streaming_window_all_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings and level sum per five-second window across all sensors, added up from micro-batches."""
    aggs = [F.count(F.lit(1)).alias("readings"), F.sum("vc").alias("vc_sum")]
    build = lambda rows: windows.window_all(rows, "et", "5 seconds", aggs)
    return _sensor_window_sums(spark, base, "stream_window_all", build, [], ["readings", "vc_sum"])


def streaming_window_cube(spark: SparkSession, base: str) -> DataFrame:
    """Hourly ad clicks with every subtotal over province and city, added up from the click stream's micro-batches."""

    def build(clicks: DataFrame) -> DataFrame:
        rows = clicks.select("province", "city", F.window(epoch_to_timestamp("ts", "s"), "1 hour").alias("w"))
        return _subtotals(rows, [["province", "city"], ["province"], ["city"], []], ["province", "city"])

    keys = ["window_start", "window_end", "province", "city", "province_all", "city_all"]
    return run_window_sums(spark, base, "ad_click_log", "seq", "stream_window_cube", build, keys, ["clicks"])


# ---------------------------------------------------------------- per-reading sensor state

def _clean(v):
    return None if v is None or pd.isna(v) else int(v)


def running_avg_stream(readings: DataFrame) -> DataFrame:
    """After each reading, the sensor's mean level so far, with sum and count kept in state."""
    from eventide.streaming.keyed import keyed_stream_scan

    def step(st, row):
        vc = _clean(row["vc"])
        if vc is not None:
            st["sum"] += vc
            st["n"] += 1
        avg = st["sum"] / st["n"] if st["n"] else None
        return st, [(int(row["seq"]), row["id"], avg)]

    return keyed_stream_scan(
        readings.select("seq", "id", "vc"), ["id"], ["seq"], lambda k: {"sum": 0, "n": 0}, step,
        "seq long, id string, vc_avg double",
    )


def consecutive_high_stream(readings: DataFrame, limit: int = 10) -> DataFrame:
    """A reading above ``limit`` whose previous reading was also above it, with the previous reading in state."""
    from eventide.streaming.keyed import keyed_stream_scan

    def step(st, row):
        vc, out = _clean(row["vc"]), []
        prev = st.get("prev")
        if prev is not None and vc is not None and vc > limit and prev[1] is not None and prev[1] > limit:
            out.append((row["id"], int(row["seq"]), prev[0], vc, prev[1]))
        st["prev"] = [int(row["seq"]), vc]
        return st, out

    return keyed_stream_scan(
        readings.select("seq", "id", "vc"), ["id"], ["seq"], lambda k: {"prev": None}, step,
        "id string, seq long, prev_seq long, vc int, prev_vc int",
    )


def _run_append(spark: SparkSession, base: str, job: str, build) -> DataFrame:
    work = new_work_dir(spark, job)
    rows = staged_stream(spark, base, "sensor_log", "seq", f"{work}/in")
    run_to_end(build(rows).writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint", state_store=ROCKSDB)
    return spark.read.parquet(f"{work}/out")


def streaming_running_avg(spark: SparkSession, base: str) -> DataFrame:
    """Per-reading running mean level per sensor on the sensor stream."""
    return _run_append(spark, base, "stream_running_avg", running_avg_stream)


def streaming_consecutive_high(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive-high alerts on the sensor stream, surviving restarts."""
    return _run_append(spark, base, "stream_consecutive_high", consecutive_high_stream)
