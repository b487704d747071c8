"""Streaming jobs: final results equal the batch answers, also across a stop and restart."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import text as text_ops
from eventide.plans import ads, sensors
from eventide.session import new_work_dir
from eventide.sources.tables import read_table, schema_of
from eventide.streaming import jobs
from eventide.streaming.carried import BatchTables
from eventide.streaming.replay import idempotent_batches, read_staged, run_to_end, stage_log
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def multiset(df):
    return sorted(rows_of_spark(df), key=repr)


def test_window_sums_count_rows_however_late(spark, tmp_path):
    # Made-up readings; every seventh one arrives three days late.
    late = F.when(F.col("id") % 7 == 0, F.lit(3 * 86_400_000)).otherwise(F.lit(0))
    rows = spark.range(0, 2000).select(
        F.col("id").alias("seq"), (F.col("id") % 5).cast("string").alias("id"),
        (F.lit(1_740_960_000_000) + F.col("id") * 900 - late).alias("ts"), (F.col("id") % 50).cast("int").alias("vc"),
    )
    rows.write.parquet(str(tmp_path / "sensor_log.parquet"))
    assert multiset(jobs.streaming_tumble_sums(spark, str(tmp_path))) == multiset(sensors.tumble_sums(spark, str(tmp_path)))


def test_blacklist_survives_restart(spark, base):
    clicks = read_table(spark, base, "ad_click_log")
    work = new_work_dir(spark, "restart_blacklist")
    # Each range is four files partitioned by user, read three files per micro-batch,
    # so batches mix files of neighbouring ranges.
    def start():
        rows = read_staged(spark, f"{work}/in", schema_of("ad_click_log"), files_per_batch=3)
        run_to_end(rows.writeStream.foreachBatch(idempotent_batches(f"{work}/first", jobs.first_clicks())), f"{work}/cp")

    # First sitting: only the first half of the log has arrived.
    stage_log(clicks, f"{work}/in", "seq", parts=8, first=0, last=4, key="user_id", files_per_range=4)
    start()
    # The rest arrives; the query resumes from its checkpoint.
    stage_log(clicks, f"{work}/in", "seq", parts=8, first=4, key="user_id", files_per_range=4)
    start()
    assert multiset(jobs.limit_reached(spark.read.parquet(f"{work}/first"))) == multiset(ads.ad_blacklist(spark, base))


def test_unique_visitors_stream(spark, base):
    got = {r["user_id"]: (r["first_seq"], r["uv_so_far"]) for r in jobs.streaming_unique_visitors(spark, base).collect()}
    pv = read_table(spark, base, "user_behavior").where("behavior = 'pv'").toPandas()
    firsts = pv.groupby("user_id")["seq"].min().sort_values()
    want = {int(u): (int(s), i + 1) for i, (u, s) in enumerate(firsts.items())}
    assert got == want


def test_word_count_stream(spark, base):
    records = read_table(spark, base, "message_log").where("topic = 'text-lines'").withColumnRenamed("value", "line")
    assert multiset(jobs.restartable_word_count(spark, base)) == multiset(text_ops.word_count(records, "line"))


def test_login_stream_alerts_are_batch_alerts(spark, base):
    got = set(rows_of_spark(jobs.streaming_login_alerts(spark, base)))
    want = set(rows_of_spark(jobs.login_alerts_batch(spark, base)))
    assert got <= want and len(got) > 0


def test_a_stream_cut_short_raises(spark, base):
    work = new_work_dir(spark, "cut_short")
    read_table(spark, base, "login_log").write.parquet(f"{work}/in")
    rows = read_staged(spark, f"{work}/in", schema_of("login_log"))
    with pytest.raises(TimeoutError):
        run_to_end(rows.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/cp", timeout_s=0.001)


def test_accumulate_words_stream(spark, base):
    from eventide.plans import text

    assert multiset(jobs.streaming_accumulate_words(spark, base)) == multiset(text.accumulate_words(spark, base))


def test_updating_aggregates_converge(spark, base):
    from eventide.plans import sensors

    assert multiset(jobs.streaming_group_aggregate(spark, base)) == multiset(sensors.group_aggregate(spark, base))
    assert multiset(jobs.streaming_tumble_sums(spark, base)) == multiset(sensors.tumble_sums(spark, base))


def _two_sittings(spark, base, table, order, work, start_query):
    """Stage the first half of a log, run, stage the rest, run again on the same checkpoint."""
    rows = read_table(spark, base, table)
    stage_log(rows, f"{work}/{table}", order, parts=6, first=0, last=3)
    start_query()
    stage_log(rows, f"{work}/{table}", order, parts=6, first=3)
    start_query()


def test_word_count_survives_restart(spark, base):
    work = new_work_dir(spark, "restart_words")

    def start():
        counts = jobs.word_count_stream(read_staged(spark, f"{work}/message_log", schema_of("message_log")))
        sink = idempotent_batches(f"{work}/topic", jobs.counts_as_messages)
        run_to_end(counts.writeStream.outputMode("update").foreachBatch(sink), f"{work}/cp")

    _two_sittings(spark, base, "message_log", "offset", work, start)
    records = read_table(spark, base, "message_log").where("topic = 'text-lines'").withColumnRenamed("value", "line")
    assert multiset(jobs.latest_counts(spark, f"{work}/topic")) == multiset(text_ops.word_count(records, "line"))


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        ("streaming_hop_sums", "hop_sums"),
        ("streaming_cumulate_sums", "cumulate_sums"),
        ("streaming_window_all_counts", "window_all_counts"),
    ],
)
def test_updating_windows_converge(spark, base, stream_job, batch_job):
    from eventide.plans import sensors

    assert multiset(getattr(jobs, stream_job)(spark, base)) == multiset(getattr(sensors, batch_job)(spark, base))


def test_updating_cube_converges(spark, base):
    assert multiset(jobs.streaming_window_cube(spark, base)) == multiset(ads.window_cube(spark, base))


def test_keyed_stream_scans_equal_batch(spark, base):
    from eventide.plans import sensors

    assert multiset(jobs.streaming_running_avg(spark, base)) == multiset(sensors.running_avg(spark, base))
    assert multiset(jobs.streaming_consecutive_high(spark, base)) == multiset(sensors.consecutive_high(spark, base))


def test_order_timers_run_out_once_and_late_pays_change_nothing(spark):
    # Made-up events. Order 1 is paid in time, 2 late, 3 never, 4 has a pay only; the last create drives the timers.
    batches = [
        [(1, "create", 10_000), (2, "create", 10_000), (3, "create", 10_000), (4, "pay", 10_100)],
        [(1, "pay", 10_500), (2, "pay", 12_000), (1, "pay", 10_500)], [(5, "create", 20_000)], [(6, "create", 20_001)], [(3, "pay", 19_000)],
    ]
    tables = BatchTables(spark, new_work_dir(spark, "timers"), jobs.ORDER_TABLES)
    for number, rows in enumerate(batches):
        for _ in range(2):  # the second time as after a failure
            jobs.report_orders(tables)(spark.createDataFrame(rows, "order_id long, event_type string, ts long"), number)
    found = sorted(tuple(row) for row in tables.read_all("outcomes").collect())
    assert found == [(1, "normal", 10_500, 1), (2, "paid_late", 12_000, 1), (3, "unpaid", 11_800, 3), (4, "pay_without_create", 10_100, 3)]


def test_failures_next_to_each_other_across_batches(spark):
    # Made-up logins, one batch each; the success of user 8 arrives last but lies between the failures.
    rows = [(7, "fail", 100, 1), (8, "fail", 100, 2), (7, "fail", 102, 3), (8, "fail", 102, 4), (8, "success", 101, 5), (9, "fail", 200, 6)]
    tables = BatchTables(spark, new_work_dir(spark, "pairs"), jobs.LOGIN_TABLES)
    for number, row in enumerate(rows):
        jobs.report_failures(tables)(spark.createDataFrame([row], "user_id long, event_type string, ts long, seq long"), number)
    assert [tuple(row)[:3] for row in jobs.failure_alerts(tables).collect()] == [(7, 1, 3)]


def test_long_logs_take_few_batches(spark, tmp_path, monkeypatch):
    # A made-up log, cut into more ranges than there may be micro-batches.
    monkeypatch.setattr(jobs, "ROWS_PER_RANGE", 10)
    spark.range(0, 60).select(F.col("id").alias("seq"), F.lit("a").alias("id"), F.col("id").alias("ts"), F.lit(1).alias("vc")).write.parquet(
        str(tmp_path / "sensor_log.parquet"))
    rows = jobs.staged_stream(spark, str(tmp_path), "sensor_log", "seq", f"{tmp_path}/in", files=1, most_batches=2)
    run_to_end(rows.writeStream.foreachBatch(idempotent_batches(f"{tmp_path}/out", lambda batch, _: batch)), f"{tmp_path}/cp")
    got = spark.read.parquet(f"{tmp_path}/out").groupBy("batch").agg(F.min("seq"), F.max("seq"), F.count("*")).orderBy("batch").collect()
    assert len(got) == 2 and got[0][2] < got[1][1] and got[0][3] + got[1][3] == 60
