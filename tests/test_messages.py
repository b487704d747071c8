"""Payload parsing edge cases, quarantine completeness, and the chunked word-list path."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventide.plans import text
from eventide.sources import messages
from eventide.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_root


def _records(spark, values):
    rows = [("t", 0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")


def test_json_payload_rules(spark):
    # Made-up payloads covering each validity rule.
    values = [
        '{"id": "a", "ts": 5, "vc": 3}',          # valid
        '{"id": "a", "ts": 5}',                   # valid, vc missing
        '{"id": "a", "ts": 5, "vc": null, "x": 1}',  # valid, vc null, extra field
        '{"id": "a", "ts": 5, "vc": "3"}',        # vc as text
        '{"id": "a", "ts": 5.5, "vc": 1}',        # ts not integer
        '{"id": "", "ts": 5}',                    # empty id
        '{"id": 7, "ts": 5}',                     # id not text
        '{"ts": 5}',                              # id missing
        '{"id": "a", "ts": 5, "vc": 3000000000}',  # vc beyond 32 bits
        '{"id": "a", "ts": 5',                    # truncated
        '{"id": "a", "ts": 92233720368547758070}',  # ts beyond 64 bits
        None,
        "",
        '{"id": "a", "ts": 5}{"x": 1}',           # more than one object
        '{"id": "a", "ts": 5} junk}',             # text after the object
        '{"id": "a", "ts": 5}]}',                 # brackets after the object
        '{"id": "a", "ts": 5}, {"x": 1}',         # a list without its brackets
    ]
    valid, invalid = messages.parse_json_values(_records(spark, values))
    got = sorted((r["offset"], r["id"], r["ts"], r["vc"]) for r in valid.collect())
    assert got == [(0, "a", 5, 3), (1, "a", 5, None), (2, "a", 5, None)]
    assert sorted(r["offset"] for r in invalid.collect()) == list(range(3, len(values)))


def test_csv_payload_rules(spark):
    # Made-up payloads covering each validity rule.
    values = ["s1,10,3", "s1,-10,-3", "s1,10", "s1,10,3,4", ",10,3", "s1,1.5,3", "s1,10, 3", "s1,10,99999999999", None, "", "s1,0010,+3"]
    valid, invalid = messages.parse_csv_values(_records(spark, values))
    assert sorted((r["offset"], r["ts"], r["vc"]) for r in valid.collect()) == [(0, 10, 3), (1, -10, -3)]
    assert sorted(r["offset"] for r in invalid.collect()) == list(range(2, 11))


def test_quarantine_and_valid_cover_topic(spark):
    base = os.path.join(data_root(), "sf0.01")
    log = read_table(spark, base, "message_log")
    for topic, parse in (("sensor-csv", messages.parse_csv_values), ("sensor-json", messages.parse_json_values)):
        records = log.where(F.col("topic") == topic)
        valid, invalid = parse(records)
        assert valid.count() + invalid.count() == records.count()
        assert invalid.count() > 0


def test_accumulate_words_chunked(spark):
    lines = read_table(spark, os.path.join(data_root(), "sf0.01"), "text_lines")
    a = sorted(rows_of_spark(text.accumulate_words_from(lines, target_rows=60)))
    b = sorted(rows_of_spark(text.accumulate_words_from(lines)))
    assert a == b


def test_line_break_after_a_payload(spark):
    # Made-up payloads: white space belongs to a JSON text, but not to a number.
    assert messages.parse_json_values(_records(spark, ['{"id": "a", "ts": 5}\n']))[0].count() == 1
    assert messages.parse_csv_values(_records(spark, ["a,1,2\n", "a,1,2"]))[0].count() == 1
