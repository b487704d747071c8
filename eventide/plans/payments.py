"""Payments that do not reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table


def payment_exceptions_from(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pays without a provider receipt (``no_receipt``) and receipts without a pay (``no_payment``).

    An empty or missing ``tx_id`` matches nothing. Such rows, which can be many,
    are spread over the join by their order instead of meeting in one task.
    """
    usable = F.coalesce(F.col("tx_id") != "", F.lit(False))
    pays = orders.where("event_type = 'pay'").groupBy("order_id", "tx_id").agg(F.min("ts").alias("pay_ts")).select(
        "order_id", F.col("tx_id").alias("pay_tx"), "pay_ts", F.when(usable, 0).otherwise(1 + F.pmod(F.hash("order_id"), F.lit(1000))).alias("pay_part"))
    known = receipts.groupBy("tx_id").agg(F.min("ts").alias("ts"), F.min("pay_channel").alias("pay_channel")).withColumn("part", F.when(usable, 0).otherwise(-1))
    both = pays.join(known, (F.col("pay_tx") == F.col("tx_id")) & (F.col("pay_part") == F.col("part")), "full")
    paid = F.col("pay_ts").isNotNull()
    return both.where(F.col("pay_ts").isNull() | F.col("ts").isNull()).select(
        F.when(paid, "no_receipt").otherwise("no_payment").alias("problem"), "order_id", F.when(paid, F.col("pay_tx")).otherwise(F.col("tx_id")).alias("tx_id"),
        F.timestamp_seconds(F.coalesce("pay_ts", "ts")).alias("first_time"), "pay_channel")


def payment_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """Pays without a receipt and receipts without a pay."""
    return payment_exceptions_from(read_table(spark, base, "order_log"), read_table(spark, base, "receipt_log"))


PAYMENT_EXCEPTIONS_SQL = """
SELECT 'no_receipt' AS problem, order_id, tx_id, make_timestamp(min(ts) * 1000000) AS first_time, NULL AS pay_channel
FROM order_log o WHERE event_type = 'pay' AND NOT EXISTS (FROM receipt_log r WHERE r.tx_id = o.tx_id AND r.tx_id <> '') GROUP BY order_id, tx_id
UNION ALL
SELECT 'no_payment', NULL, tx_id, make_timestamp(min(ts) * 1000000), min(pay_channel)
FROM receipt_log r WHERE NOT EXISTS (FROM order_log o WHERE o.event_type = 'pay' AND r.tx_id = o.tx_id AND r.tx_id <> '') GROUP BY tx_id
"""
