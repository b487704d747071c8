"""Library pieces without a job of their own: record parsing, SQL helpers, table functions, catalogs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventide.functions.udfs import lateral_words, register_split_words
from eventide.operators.routing import redistribute, sql_query
from eventide.plans import sensor_flows
from eventide.sources.files import insert_by_position, parse_delimited
from tests.compare import rows_of_spark
from tests.conftest import data_root


def test_parse_delimited_rejects_bad_lines(spark):
    # Made-up sensor lines: good, short, bad integer, empty.
    lines = spark.createDataFrame([("s1,1000,5",), ("s1,1000",), ("s2,abc,5",), ("",), ("s3,-7,0",)], "value string")
    parsed, rejected = parse_delimited(lines, "value", "id string, ts bigint, vc int")
    assert sorted(map(tuple, parsed.collect())) == [("s1", 1000, 5), ("s3", -7, 0)]
    assert rejected.count() == 3


def test_insert_by_position_ignores_names(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    out = insert_by_position(df, "n bigint, s string")
    assert out.schema.simpleString() == "struct<n:bigint,s:string>"


def test_sql_query_and_redistribute(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int")
    out = sql_query(spark, "SELECT k, sum(v) AS s FROM t GROUP BY k", t=redistribute(df, 4, "k"))
    assert sorted(map(tuple, out.collect())) == [("a", 3), ("b", 5)]


def test_python_table_function_matches_builtin(spark):
    base = os.path.join(data_root(), "odd")
    lines = spark.read.parquet(os.path.join(base, "text_lines.parquet")).select("seq", "line")
    register_split_words(spark)
    lines.createOrReplaceTempView("lines_for_udtf")
    via_sql = spark.sql("SELECT seq, w.word, w.len FROM lines_for_udtf, LATERAL split_words(line) w")
    builtin = lateral_words(lines, "line", "redacted")
    assert sorted(rows_of_spark(via_sql), key=repr) == sorted(rows_of_spark(builtin), key=repr)


def test_catalog_table_read_sees_both(spark):
    base = os.path.join(data_root(), "sf0.001")
    out = sensor_flows.catalog_table_read(spark, base)
    counts = {r["catalog"]: r["count"] for r in out.groupBy("catalog").count().collect()}
    assert counts["eventide_metastore"] == counts["default"] > 0


def test_asof_lookup_paths_agree(spark):
    from eventide.operators.joins import asof_lookup
    from eventide.sources.tables import read_table

    base = os.path.join(data_root(), "sf0.01")
    readings = read_table(spark, base, "sensor_log").select("seq", "ts")
    rules = read_table(spark, base, "rule_changes")
    small = asof_lookup(readings, rules, "ts", "effective_from", "seq", "value", "rule")
    merged = asof_lookup(readings, rules, "ts", "effective_from", "seq", "value", "rule", broadcast_limit=0, target_rows=2000)
    assert sorted(rows_of_spark(small), key=repr) == sorted(rows_of_spark(merged), key=repr)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan
