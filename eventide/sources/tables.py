"""Declared schemas of the event logs and a reader that applies them.

Schemas are fixed, never inferred: each log is read with its declared
``StructType`` so a drifting file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schema of every log, as DDL.
SCHEMAS: dict[str, str] = {
    "user_behavior": "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT",
    "sensor_log": "seq BIGINT, id STRING, ts BIGINT, vc INT",
    "sensor_limits": "seq BIGINT, id STRING, effective_from BIGINT, max_vc INT",
    "ad_click_log": "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts BIGINT",
    "login_log": "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, ts BIGINT",
    "order_log": "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, ts BIGINT",
    "receipt_log": "tx_id STRING, pay_channel STRING, ts BIGINT",
    "marketing_log": "user_id BIGINT, behavior STRING, channel STRING, ts BIGINT",
    "text_lines": "seq BIGINT, source STRING, line STRING",
    "message_log": "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, msg_ts TIMESTAMP",
    "txn_log": "seq BIGINT, producer_id BIGINT, kind STRING, value STRING, ts BIGINT",
    "rule_changes": "seq BIGINT, effective_from BIGINT, value STRING",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read log ``name`` stored as Parquet under folder ``base`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))
