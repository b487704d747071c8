"""Message-log records: parsing payloads, keyed tables and publishing.

A record has ``topic``, ``partition``, ``offset``, ``key``, ``value`` and
``msg_ts``, the shape a message-bus source delivers. Parsing splits a batch
of records into valid rows and a quarantine of invalid ones, entirely with
built-in expressions. Publishing writes ``key``/``value`` messages either to a
message bus (through Spark's ``kafka`` format when its package is on the
classpath) or to a folder-backed topic that keeps the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# \z, unlike $, does not match before a line break at the end.
_INT = r"\A-?[0-9]+\z"
_LONG_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Epoch milliseconds whose microsecond value still fits in 64 bits.
_MAX_MS = 9_223_372_036_854_775


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp, null when out of the representable range."""
    return F.when(F.abs(ms) <= F.lit(_MAX_MS), F.timestamp_millis(ms))


def read_message_bus(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", streaming: bool = True) -> DataFrame:
    """Records of ``topic`` from a Kafka-compatible bus, in the message-log shape.

    Needs Spark's Kafka connector package on the classpath. ``starting`` is
    ``earliest`` or ``latest``; only committed records are read.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
        .option("startingOffsets", starting).option("kafka.isolation.level", "read_committed").load()
    )
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_ts"),
    )


def parse_csv_values(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``id,ts,vc`` payloads into (valid rows, quarantined records).

    Valid: exactly three fields, non-empty ``id``, base-10 integers for ``ts``
    (64-bit) and ``vc`` (32-bit) with an optional leading minus and nothing
    else. Valid rows: partition, offset, id, ts, vc, event_time (ts as epoch
    ms). Quarantine: partition, offset, value.
    """
    parts = F.split(F.col("value"), ",", -1)
    id_, ts_t, vc_t = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    ts = F.when(ts_t.rlike(_INT), ts_t.try_cast("bigint"))
    vc = F.when(vc_t.rlike(_INT), vc_t.try_cast("int"))
    staged = records.select(
        "partition", "offset", "value",
        (F.col("value").isNotNull() & (F.size(parts) == 3) & (F.length(id_) > 0) & ts.isNotNull() & vc.isNotNull()).alias("_ok"),
        id_.alias("id"), ts.alias("ts"), vc.alias("vc"),
    )
    valid = staged.where(F.col("_ok")).select(
        "partition", "offset", "id", "ts", "vc", millis_to_timestamp(F.col("ts")).alias("event_time")
    )
    invalid = staged.where(~F.col("_ok")).select("partition", "offset", "value")
    return valid, invalid


def parse_json_values(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split JSON payloads into (valid rows, quarantined records).

    Valid: one complete JSON object, ``id`` a non-empty string, ``ts`` an
    integer within 64 bits, ``vc`` an integer within 32 bits or missing or
    null. Other fields are ignored. Types are checked exactly on the parsed
    variant, so ``"3"`` or ``3.0`` is not an integer.
    """
    # The parser ignores what follows a complete value. Inside an array whose last
    # element is the payload's checksum, anything extra moves or breaks that element.
    boxed = F.try_parse_json(F.concat(F.lit("["), "value", F.lit(',"'), F.md5("value"), F.lit('"]')))
    whole = F.try_variant_get(boxed, "$[1]", "string") == F.md5("value")
    staged = records.select("partition", "offset", "value", F.when(whole, F.variant_get(boxed, "$[0]", "variant")).alias("_v"))
    doc = F.col("_v")
    kind = F.expr("schema_of_variant(_v)")
    id_t = F.expr("schema_of_variant(variant_get(_v, '$.id'))")
    ts_t = F.expr("schema_of_variant(variant_get(_v, '$.ts'))")
    vc_raw = F.expr("variant_get(_v, '$.vc')")
    vc_t = F.expr("schema_of_variant(variant_get(_v, '$.vc'))")
    id_ = F.expr("try_variant_get(_v, '$.id', 'string')")
    ts = F.expr("try_variant_get(_v, '$.ts', 'bigint')")
    vc = F.expr("try_variant_get(_v, '$.vc', 'int')")
    vc_ok = vc_raw.isNull() | (vc_t == "VOID") | (vc_t.isin(*_LONG_TYPES) & vc.isNotNull())
    ok = (
        doc.isNotNull() & kind.startswith("OBJECT")
        & (id_t == "STRING") & (F.length(id_) > 0)
        & ts_t.isin(*_LONG_TYPES) & ts.isNotNull()
        & vc_ok
    )
    staged = staged.select("partition", "offset", "value", F.coalesce(ok, F.lit(False)).alias("_ok"), id_.alias("id"), ts.alias("ts"), vc.alias("vc"))
    valid = staged.where(F.col("_ok")).select(
        "partition", "offset", "id", "ts", "vc", millis_to_timestamp(F.col("ts")).alias("event_time")
    )
    invalid = staged.where(~F.col("_ok")).select("partition", "offset", "value")
    return valid, invalid


def latest_per_key(records: DataFrame, key: Column, order: Sequence[str]) -> DataFrame:
    """Read a keyed log as a table: per key the record with the greatest ``order`` wins.

    Returns ``_key`` and the winning record's ``value`` (null for a deletion).
    Records with a null key are ignored. ``max_by`` aggregates partially
    before the shuffle, so a busy key costs one row per task.
    """
    keyed = records.select(key.alias("_key"), F.struct(*[F.col(c) for c in order]).alias("_o"), "value")
    return keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.max_by("value", "_o").alias("value"))


def publish(messages: DataFrame, topic: str, target: str | dict) -> None:
    """Append ``key``/``value`` messages to ``topic``.

    ``target`` is either a dict of ``kafka.*`` options (delivered at least
    once through Spark's Kafka sink) or a folder for a folder-backed topic.
    Batch results carry a ``batch`` column so repeated publishing keeps order.
    """
    cols = [c for c in ("key", "value", "batch") if c in messages.columns]
    if isinstance(target, dict):
        (
            messages.select(*[c for c in cols if c != "batch"]).write.format("kafka")
            .options(**target).option("topic", topic).save()
        )
        return
    messages.select(F.lit(topic).alias("topic"), *cols).write.mode("append").parquet(f"{target}/{topic}")


def read_topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """All messages of a folder-backed topic."""
    return spark.read.parquet(f"{folder}/{topic}")
