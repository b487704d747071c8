"""Streams that correct what they reported: right however they are cut, whichever runs ahead, and after a restart."""

from __future__ import annotations

import os

import pytest

from eventide.session import new_work_dir
from eventide.sources.tables import read_table, schema_of
from eventide.streaming import ad_report, breakins, limits, visits
from eventide.streaming.carried import BatchTables
from eventide.streaming.replay import read_staged, run_to_end, stage_log
from tests.compare import assert_same_rows
from tests.conftest import data_root, duckdb_views

FOLDERS = ["sf0.01", "odd"]


def in_sittings(spark, base, sittings, combine, make_body, schemas):
    """Runs one job on one checkpoint, each time when the given ranges of its logs (of 5) have arrived."""
    work = new_work_dir(spark, "sittings")
    tables = BatchTables(spark, work, schemas)
    for arrived in sittings:
        for name, (first, last) in arrived.items():
            stage_log(read_table(spark, base, name), f"{work}/{name}", "seq", parts=5, first=first, last=last)
        streams = [read_staged(spark, f"{work}/{name}", schema_of(name)) for name in arrived]
        run_to_end(combine(*streams).writeStream.foreachBatch(make_body(tables)), f"{work}/checkpoint")
    return tables


@pytest.mark.parametrize("folder", FOLDERS)
def test_shop_visits(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(visits.streaming_shop_visits(spark, base), duckdb_views(base), visits.SHOP_VISITS_SQL)
    sittings = [{"user_behavior": (0, 2)}, {"user_behavior": (2, 5)}]
    tables = in_sittings(spark, base, sittings, lambda behavior: behavior, visits.report_visits, visits.TABLES)
    assert_same_rows(visits.shop_visits(tables), duckdb_views(base), visits.SHOP_VISITS_SQL)
    assert tables.read_all("reports").count()


def test_a_late_row_joins_two_reported_visits(spark):
    # Made-up rows: user 1 pauses for 3,000 s, and a row from the middle of the pause arrives when both visits are reported.
    batches = [[(1, 1, 5, "pv", 0), (2, 1, 6, "cart", 3000)], [(3, 2, 5, "pv", 9000)], [(4, 1, 5, "buy", 1500)], [(5, 1, 7, "pv", 4800)]]
    tables = BatchTables(spark, new_work_dir(spark, "late_row"), visits.TABLES)
    body = visits.report_visits(tables)
    for number, rows in enumerate(batches):
        for _ in range(2):  # the second time as after a failure
            body(spark.createDataFrame(rows, "seq long, user_id long, item_id long, behavior string, ts long"), number)
    reports = tables.read_all("reports").orderBy("batch", "visit_start").select("batch", "visit_start", "visit_end", "events", "items").collect()
    assert [tuple(row) for row in reports] == [
        (0, 0, 0, 1, 1), (1, 3000, 3000, 1, 1), (2, 0, 3000, 3, 2), (2, 3000, None, None, None), (3, 0, 4800, 4, 3)]
    found = {(row["user_id"], row["events"], row["items"], row["outcome"]) for row in visits.shop_visits(tables).collect()}
    assert found == {(1, 4, 3, "bought"), (2, 1, 1, "browsed")}


def counted_tables(spark, schemas, counted):
    """Tables of batches, and a counter of the rows of table ``counted`` that are read."""
    rows_read = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            rows_read.add(part.num_rows)
            yield part

    class CountedTables(BatchTables):
        def read(self, name, batch_id):
            rows = super().read(name, batch_id)
            return rows.mapInArrow(count, rows.schema) if name == counted else rows

    return CountedTables(spark, new_work_dir(spark, "read_once"), schemas), rows_read


def test_known_activity_is_read_once_in_a_batch(spark):
    # Made-up rows: some come twice, some have no user, item, behaviour or time, and one batch is empty.
    batches = [
        [(1, 1, 5, "pv", 0), (1, 1, 5, "pv", 0), (2, None, 6, "buy", 10), (3, 1, None, None, 20), (4, 2, 5, "cart", 1800)],
        [],
        [(5, 1, 6, "buy", 1820), (6, 2, None, "pv", 3601), (7, 3, 7, "pv", None), (7, 3, 7, "pv", 9000)],
    ]
    tables, rows_read = counted_tables(spark, visits.TABLES, "activity")
    for number, rows in enumerate(batches):
        visits.report_visits(tables)(spark.createDataFrame(rows, "seq long, user_id long, item_id long, behavior string, ts long"), number)
    assert rows_read.value == sum(BatchTables.read(tables, "activity", number).count() for number in (0, 1)) == 6
    found = visits.shop_visits(tables).selectExpr("user_id", "unix_seconds(visit_start)", "unix_seconds(visit_end)", "events", "items", "outcome")
    assert sorted(tuple(row) for row in found.collect()) == [
        (1, 0, 1820, 4, 2, "bought"), (2, 1800, 1800, 1, 1, "carted"), (2, 3601, 3601, 1, 0, "browsed"), (3, 9000, 9000, 1, 1, "browsed")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_login_breakins(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(breakins.streaming_login_breakins(spark, base), duckdb_views(base), breakins.LOGIN_BREAKINS_SQL)
    sittings = [{"login_log": (0, 2)}, {"login_log": (2, 5)}]
    tables = in_sittings(spark, base, sittings, lambda logins: logins, breakins.report_breakins, breakins.TABLES)
    assert_same_rows(breakins.all_breakins(tables), duckdb_views(base), breakins.LOGIN_BREAKINS_SQL)


def test_a_run_of_failures_goes_on_across_batches(spark):
    # Made-up logins of two users, one row a batch; that of user 8 is broken by a row that is no exact failure.
    rows = [(1, 7, "fail", 10), (2, 8, "fail", 10), (3, 7, "fail", 12), (4, 8, "FAIL", 11), (5, 7, "fail", 12), (6, 8, "fail", 12), (7, 7, "success", 14),
            (8, 8, "success", 13), (9, 9, "success", 30)]
    tables = BatchTables(spark, new_work_dir(spark, "failures"), breakins.TABLES)
    for number, (seq, user, kind, ts) in enumerate(rows):
        breakins.report_breakins(tables)(spark.createDataFrame([(seq, user, kind, ts, None)], "seq long, user_id long, event_type string, ts long, ip string"), number)
    assert [tuple(row)[:5] for row in tables.read_all("breakins").collect()] == [(7, 7, 1, 3, 14)]
    assert breakins.all_breakins(tables).count() == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_limit_alarms(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(limits.streaming_limit_alarms(spark, base), duckdb_views(base), limits.LIMIT_ALARMS_SQL)
    # Readings run ahead at first, then limits do.
    sittings = [{"sensor_log": (0, 3), "sensor_limits": (0, 1)}, {"sensor_log": (3, 4), "sensor_limits": (1, 5)}, {"sensor_log": (4, 5), "sensor_limits": (5, 5)}]
    tables = in_sittings(spark, base, sittings, limits.readings_and_limits, limits.raise_limit_alarms, limits.TABLES)
    assert_same_rows(limits.limit_alarms(tables), duckdb_views(base), limits.LIMIT_ALARMS_SQL)
    alarms = tables.read_all("alarms")
    assert alarms.where("limit_seq is null").count() and alarms.count() > alarms.select("seq").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_ad_report(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(ad_report.streaming_ad_report(spark, base), duckdb_views(base), ad_report.AD_REPORT_SQL)
    # The shop runs ahead at first, then the clicks do.
    sittings = [{"ad_click_log": (0, 1), "user_behavior": (0, 4)}, {"ad_click_log": (1, 5), "user_behavior": (4, 5)}]
    tables = in_sittings(spark, base, sittings, ad_report.clicks_and_shop, ad_report.update_report, ad_report.TABLES)
    assert_same_rows(ad_report.ad_report(tables), duckdb_views(base), ad_report.AD_REPORT_SQL)
    kept = tables.read("clicks", tables.last_batch()).count()
    assert folder == "odd" or 0 < kept < read_table(spark, base, "ad_click_log").count() / 2


def test_known_purchases_are_read_once_in_a_batch(spark):
    # Made-up clicks (with an ad) and purchases: some come twice, some have no user or time, and one batch is empty.
    batches = [
        [(1, 0, 1, 7, False), (1, 0, 1, 7, False), (1, 50, 1, None, True), (1, 50, 1, None, True), (None, 60, 2, None, True), (2, 70, 3, None, True)],
        [],
        [(2, 65, 2, 8, False), (None, 55, 3, 8, False), (1, None, 4, None, True), (1, 90, 5, None, False)],
    ]
    tables, rows_read = counted_tables(spark, ad_report.TABLES, "purchases")
    for number, rows in enumerate(batches):
        ad_report.update_report(tables)(spark.createDataFrame(rows, "user_id long, ts long, seq long, ad_id long, is_buy boolean"), number)
    assert rows_read.value == sum(BatchTables.read(tables, "purchases", number).count() for number in (0, 1)) == 8
    found = ad_report.ad_report(tables).select("ad_id", "clicks", "users", "purchases").collect()
    assert sorted(tuple(row) for row in found) == [(7, 2, 1, 2), (8, 2, 2, 2)]
