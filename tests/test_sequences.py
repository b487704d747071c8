"""Sequence helpers give the same matches on their chunked (hot-key) paths, and on small made-up cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.operators.sequences import first_after, later_pairs, runs_within_segments, skip_past_last
from eventide.plans import patterns
from eventide.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_root

ORDER = ["ts", "seq"]


@pytest.fixture(scope="module")
def behavior(spark):
    rows = read_table(spark, os.path.join(data_root(), "sf0.01"), "user_behavior").select("seq", "user_id", "behavior", "ts")
    return rows.cache()


def same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_first_after_chunked(behavior):
    cond = F.col("behavior") == "buy"
    a = first_after(behavior, ["user_id"], ORDER, cond, ["seq"], "nb", target_rows=3000)
    b = first_after(behavior, ["user_id"], ORDER, cond, ["seq"], "nb")
    same(a.select("seq", "nb"), b.select("seq", "nb"))


def test_runs_and_skip_chunked(behavior):
    cart, buy = F.col("behavior") == "cart", F.col("behavior") == "buy"
    a = runs_within_segments(behavior, ["user_id"], ORDER, cart, buy, target_rows=3000)
    b = runs_within_segments(behavior, ["user_id"], ORDER, cart, buy)
    same(a.select("first.seq", "last.seq", "n"), b.select("first.seq", "last.seq", "n"))
    a = skip_past_last(behavior, ["user_id"], ORDER, cart, buy, target_rows=3000)
    b = skip_past_last(behavior, ["user_id"], ORDER, cart, buy)
    same(a.select("first.seq", "second.seq"), b.select("first.seq", "second.seq"))


def test_skip_past_last_small_case(spark):
    # Made-up event string per user: A A B B A C B A
    events = list(enumerate("AABBACBA"))
    df = spark.createDataFrame([(i, 1, s, i) for i, s in events], "seq long, user_id long, behavior string, ts long")
    out = skip_past_last(df, ["user_id"], ORDER, F.col("behavior") == "A", F.col("behavior") == "B")
    got = sorted((r["first"]["seq"], r["second"]["seq"]) for r in out.collect())
    assert got == [(0, 2), (4, 6)]


def test_runs_small_case(spark):
    # Made-up: A A C A B A  -> runs in [A A C A] and [A]
    events = list(enumerate("AACABA"))
    df = spark.createDataFrame([(i, 1, s, i) for i, s in events], "seq long, user_id long, behavior string, ts long")
    out = runs_within_segments(df, ["user_id"], ORDER, F.col("behavior") == "A", F.col("behavior") == "B")
    got = sorted((r["first"]["seq"], r["last"]["seq"], r["n"]) for r in out.collect())
    assert got == [(0, 0, 1), (0, 1, 2), (0, 3, 3), (1, 1, 1), (1, 3, 2), (3, 3, 1), (5, 5, 1)]


def test_later_pairs_chunked(behavior):
    carts = behavior.where("behavior = 'cart'").select("user_id", "ts", "seq")
    buys = behavior.where("behavior = 'buy'").select("user_id", "ts", "seq")
    a = later_pairs(carts, buys, ["user_id"], ORDER, "a", "b", target_rows=300)
    b = later_pairs(carts, buys, ["user_id"], ORDER, "a", "b")
    same(a.select("a.seq", "b.seq"), b.select("a.seq", "b.seq"))
    a = later_pairs(buys, buys, ["user_id"], ORDER, "a", "b", inclusive=True, target_rows=300)
    b = later_pairs(buys, buys, ["user_id"], ORDER, "a", "b", inclusive=True)
    same(a.select("a.seq", "b.seq"), b.select("a.seq", "b.seq"))


@pytest.mark.parametrize("job", [patterns.match_next_followed_by, patterns.match_not_next])
def test_one_sort_finds_the_next_event_and_the_next_purchase(spark, job):
    plan = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
