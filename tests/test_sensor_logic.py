"""Sensor jobs without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.plans import sensor_flows
from eventide.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_root


def rising_alerts_by_hand(pdf: pd.DataFrame, span: int = 5000) -> list[tuple]:
    out = []
    rows = pdf[pdf["vc"].notna()].sort_values(["id", "ts", "seq"])
    for sensor, g in rows.groupby("id", sort=False):
        due, last = None, None
        for ts, vc in zip(g["ts"], g["vc"]):
            if due is not None and due <= ts:
                out.append((sensor, due))
                due = None
            if due is None or (last is not None and vc < last):
                due = ts + span
            last = vc
        if due is not None:
            out.append((sensor, due))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rising_alert_matches_hand_scan(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = read_table(spark, base, "sensor_log")
    got = sorted((r["id"], int(r["alert_time"].timestamp() * 1000 + 0.5)) for r in sensor_flows.rising_alert(spark, base).collect())
    assert got == rising_alerts_by_hand(rows.toPandas())


def test_rising_alert_small_case(spark):
    # Made-up readings: a rise, a plateau, a fall, a gap past the deadline.
    df = spark.createDataFrame(
        [(1, "a", 0, 5), (2, "a", 2000, 6), (3, "a", 4000, 6), (4, "a", 5000, 7), (5, "a", 6000, 3),
         (6, "a", 20000, 9), (7, "b", 0, None), (8, "b", 100, 1)],
        "seq long, id string, ts long, vc int",
    )
    got = sorted((r["id"], int(r["alert_time"].timestamp() * 1000 + 0.5)) for r in sensor_flows.rising_alert_from(df).collect())
    assert got == [("a", 5000), ("a", 11000), ("a", 25000), ("b", 5100)]


def test_enrich_with_lookup_agrees_with_apply_rules(spark):
    base = os.path.join(data_root(), "sf0.01")
    a = sorted(rows_of_spark(sensor_flows.enrich_with_lookup(spark, base).select("seq", "id", "logic")))
    b = sorted(rows_of_spark(sensor_flows.apply_rules(spark, base)))
    assert a == b


def test_lookup_files_are_sent_as_a_cluster_takes_them(spark, monkeypatch):
    send = spark.sparkContext.addFile

    def send_file(path, recursive=False):
        assert not recursive, "a cluster takes no local folders"
        send(path)

    monkeypatch.setattr(spark.sparkContext, "addFile", send_file)
    tagged = sensor_flows.enrich_with_lookup(spark, os.path.join(data_root(), "sf0.001"))
    assert tagged.where("logic != 'default'").count()


def test_rule_reader_reads_only_what_is_asked_for(tmp_path):
    # Made-up rules, one every ten time units.
    rules = pa.table({"starts": range(0, 1000, 10), "ends": range(10, 1010, 10), "value": [str(i) for i in range(100)]})
    pq.write_table(rules, tmp_path / "rules.parquet", row_group_size=10)
    reader = sensor_flows.RuleReader(str(tmp_path))
    assert reader.between(95, 110)["value"].tolist() == ["9", "10", "11"]
    assert reader.between(-5, -1).empty
    reader.close()
    assert reader.files[0].closed


def test_keyed_process_matches_hand_scan(spark):
    base = os.path.join(data_root(), "odd")
    pdf = read_table(spark, base, "sensor_log").toPandas().sort_values("seq")
    want = []
    for sensor, g in pdf.groupby("id", sort=False):
        total, best = None, None
        for seq, vc in zip(g["seq"], g["vc"]):
            if pd.notna(vc):
                total = int(vc) if total is None else total + int(vc)
            want.append((sensor, int(seq), "running_sum", total))
            if pd.notna(vc) and (best is None or vc > best):
                best = int(vc)
                want.append((sensor, int(seq), "new_max", best))
    got = [(r["id"], r["seq"], r["kind"], r["value"]) for r in sensor_flows.keyed_process(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_running_top_n_chunked_matches_single(spark):
    base = os.path.join(data_root(), "sf0.01")
    rows = read_table(spark, base, "sensor_log")
    a = sorted(rows_of_spark(sensor_flows.running_top_n_from(rows, target_rows=800)))
    b = sorted(rows_of_spark(sensor_flows.running_top_n_from(rows)))
    assert a == b


def test_file_sink_refuses_updating_stream(spark, tmp_path):
    from eventide.sources import files

    stream = spark.readStream.format("rate").load()
    with pytest.raises(ValueError):
        files.write_snapshot_csv(stream, str(tmp_path / "out"))


def test_processing_time_stamp_marks_every_row(spark):
    import datetime as dt

    base = os.path.join(data_root(), "odd")
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    out = sensor_flows.processing_time_stamp(spark, base).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert len(out) == read_table(spark, base, "sensor_log").count()
    stamps = {r["proc_time"] for r in out}
    assert len(stamps) == 1 and before <= next(iter(stamps)) <= after
