"""The chunked (hot-key) paths of the scan helpers agree with plain windows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.scan import Running, keyed_scan, plan_chunks, running, trailing_range, with_neighbors, with_position
from eventide.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.fixture(scope="module")
def readings(spark):
    base = os.path.join(data_root(), "sf0.01")
    rows = read_table(spark, base, "sensor_log")
    # Made-up extra rows: one key dominating, ties on time, nulls.
    hot = spark.range(0, 3000).select(
        (F.col("id") * 7 + 10_000_000).alias("seq"),
        F.lit("hot").alias("id"),
        (F.lit(1_740_960_000_000) + (F.col("id") / 3).cast("long") * 400).alias("ts"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") * 37) % 60).cast("int").alias("vc"),
    )
    return rows.unionByName(hot).cache()


def same(a, b):
    key = lambda r: repr(r)
    assert sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b), key=key)


def test_plan_splits_when_large(readings):
    assert plan_chunks(readings, "seq", 1000).chunks > 1
    assert plan_chunks(readings, "seq").single


def test_only_busy_keys_are_split(readings):
    plan = plan_chunks(readings, "seq", 1000, keys=["id"])
    busy = {row["id"] for row in readings.groupBy("id").count().where("count > 1000").collect()}
    chunks = {row["id"]: row["n"] for row in readings.groupBy("id").agg(F.countDistinct(plan.expr()).alias("n")).collect()}
    assert "hot" in busy and {key for key, n in chunks.items() if n > 1} == busy
    largest = readings.groupBy("id", plan.expr().alias("c")).count().agg(F.max("count")).first()[0]
    assert largest <= 2 * 1000


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_chunked_matches_window(readings, inclusive, descending):
    aggs = [
        Running("s", "sum", F.col("vc").cast("long")),
        Running("n", "count", F.col("vc")),
        Running("mx", "max", F.col("vc")),
        Running("mn", "min", F.col("vc")),
        Running("last", "last", F.col("vc")),
        Running("lv", "set", F.col("vc")),
    ]
    chunked = running(readings, ["id"], ["seq"], aggs, inclusive=inclusive, descending=descending, target_rows=700)
    plain = running(readings, ["id"], ["seq"], aggs, inclusive=inclusive, descending=descending)
    cols = ["seq", "s", "n", "mx", "mn", "last", "lv"]
    same(chunked.select(*cols), plain.select(*cols))


def test_global_running_chunked(readings):
    aggs = [Running("m", "max", F.col("ts")), Running("c", "count", F.lit(1))]
    chunked = running(readings, [], ["seq"], aggs, inclusive=False, target_rows=500)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    plain = readings.select("seq", F.max("ts").over(w).alias("m"), F.count(F.lit(1)).over(w).alias("c"))
    same(chunked.select("seq", "m", "c"), plain)


def test_position_and_neighbors_chunked(readings):
    pos = with_position(readings, ["id"], ["ts", "seq"], target_rows=600)
    w = Window.partitionBy("id").orderBy("ts", "seq")
    plain = readings.select("seq", F.row_number().over(w).cast("long").alias("pos"))
    same(pos.select("seq", "pos"), plain)

    chunked = with_neighbors(readings, ["id"], ["ts", "seq"], [-2, -1, 1, 3], ["seq", "vc"], target_rows=600)
    simple = with_neighbors(readings, ["id"], ["ts", "seq"], [-2, -1, 1, 3], ["seq", "vc"])
    cols = ["seq", "id", "ts", "vc", "prev2", "prev1", "next1", "next3"]
    same(chunked.select(*cols), simple.select(*cols))


def test_trailing_range_chunked(readings):
    aggs = [Running("s", "sum", F.col("vc").cast("long")), Running("n", "count", F.lit(1))]
    chunked = trailing_range(readings, ["id"], "ts", 1000, aggs, target_rows=500)
    plain = trailing_range(readings, ["id"], "ts", 1000, aggs)
    same(chunked.select("seq", "s", "n"), plain.select("seq", "s", "n"))


def test_keyed_scan_carries_state_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, 3), ("b", 1, 7), ("a", 3, 4), ("b", 2, 1)], "k string, o int, v int"
    )
    out = keyed_scan(
        df, ["k"], ["o"],
        start=lambda key: 0,
        step=lambda total, row: (total + row["v"], [(row["k"], row["o"], total + row["v"])]),
        finish=lambda total: [],
        schema="k string, o int, total int",
    )
    assert sorted(map(tuple, out.collect())) == [("a", 1, 5), ("a", 2, 8), ("a", 3, 12), ("b", 1, 7), ("b", 2, 8)]


def test_batch_sessions_chunked_match_session_window(spark, readings):
    from eventide.operators.windows import session

    rows = readings.withColumn("et", F.timestamp_millis("ts"))
    aggs = lambda: [F.count(F.lit(1)).alias("n"), F.sum("vc").alias("s")]
    chunked = session(rows, ["id"], "et", 2, aggs(), target_rows=700)
    native = rows.groupBy("id", F.session_window("et", "2 seconds").alias("w")).agg(*aggs()).select(
        "id", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"), "n", "s"
    )
    same(chunked, native)


def test_chunks_split_a_concentrated_key(spark):
    # Made-up log: one key sends half of all rows within a sixteenth of the span, others spread evenly.
    spread = spark.range(0, 4000).select(
        F.col("id").alias("seq"), (F.col("id") % 50).cast("string").alias("k"), (F.col("id") * 21_600).alias("ts")
    )
    burst = spark.range(0, 4000).select(
        (F.col("id") + 10_000).alias("seq"), F.lit("hot").alias("k"), (F.lit(40_000_000) + F.col("id") * 1_300).alias("ts")
    )
    rows = spread.unionByName(burst)
    plan = plan_chunks(rows, "ts", 500, keys=["k"])
    per_chunk = rows.groupBy("k", plan.expr().alias("c")).count().agg(F.max("count")).first()[0]
    assert per_chunk <= 2 * 500
    out = running(rows, ["k"], ["ts", "seq"], [Running("n", "count", F.lit(1))], target_rows=500)
    plain = running(rows, ["k"], ["ts", "seq"], [Running("n", "count", F.lit(1))])
    same(out.select("seq", "n"), plain.select("seq", "n"))


def test_chunks_split_a_sharp_burst(spark):
    # Made-up log: one key sends half of all rows within four seconds, others spread over a day.
    spread = spark.range(0, 4000).select(
        F.col("id").alias("seq"), (F.col("id") % 50).cast("string").alias("k"), (F.col("id") * 21_600).alias("ts")
    )
    burst = spark.range(0, 4000).select(
        (F.col("id") + 10_000).alias("seq"), F.lit("hot").alias("k"), (F.lit(40_000_000) + F.col("id")).alias("ts")
    )
    rows = spread.unionByName(burst)
    plan = plan_chunks(rows, "ts", 500, keys=["k"])
    per_chunk = rows.groupBy("k", plan.expr().alias("c")).count().agg(F.max("count")).first()[0]
    assert per_chunk <= 2 * 500
    out = running(rows, ["k"], ["ts", "seq"], [Running("n", "count", F.lit(1))], target_rows=500)
    plain = running(rows, ["k"], ["ts", "seq"], [Running("n", "count", F.lit(1))])
    same(out.select("seq", "n"), plain.select("seq", "n"))


def test_running_sets_are_made_where_values_are_new(spark):
    # Made-up readings: one key, three levels, many rows.
    rows = spark.range(0, 1000).select(F.lit("a").alias("k"), F.col("id").alias("o"), F.when(F.col("id") > 0, F.col("id") % 3).alias("v"))
    out = running(rows, ["k"], ["o"], [Running("s", "set", F.col("v"))])
    assert [row["s"] for row in out.orderBy("o").limit(5).collect()] == [[], [1], [1, 2], [0, 1, 2], [0, 1, 2]]
    assert "collect_set" not in out._jdf.queryExecution().optimizedPlan().toString()
