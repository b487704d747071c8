"""Running Structured Streaming jobs over logs kept as files.

A production stream reads the message bus. For backfills, tests and
re-processing, :func:`stage_log` lays a stored log out as files in
arrival-order ranges whose files are as old as their place in the log, so a
file stream replays it in arrival order (on a file system that keeps the
modification times it is given, such as HDFS or a local disk).
:func:`run_to_end` runs a query over everything available and stops; rerunning
it with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def range_bounds(df: DataFrame, order_col: str, parts: int) -> list[float]:
    """Approximate split points of ``order_col`` into ``parts`` ranges (a tiny aggregate)."""
    if parts <= 1:
        return []
    probs = [i / parts for i in range(1, parts)]
    return sorted(set(df.approxQuantile(order_col, probs, 0.001)))


def stage_log(
    df: DataFrame,
    folder: str,
    order_col: str,
    parts: int = 8,
    first: int = 0,
    last: int | None = None,
    key: str | None = None,
    files_per_range: int | None = None,
) -> None:
    """Write ``df`` to ``folder`` as ``parts`` arrival-order ranges, in one pass.

    ``first``/``last`` stage only ranges ``first..last-1`` (to replay a log
    in several sittings, as a stream that stops and resumes would see it).
    Each range is one file. With ``key``, it is hash-partitioned on it into at
    most ``files_per_range`` files (default: the cluster's parallelism), as a
    message bus partitions by key: all rows of one key in one range sit in
    one file, so each key's rows reach the stream in arrival order however
    the files are batched.
    """
    bounds = range_bounds(df, order_col, parts)
    stop = len(bounds) + 1 if last is None else min(last, len(bounds) + 1)
    files = (files_per_range or df.sparkSession.sparkContext.defaultParallelism) if key else 1
    number = F.col("_range").cast("int")
    rows = _with_range(df, order_col, bounds).where((number >= first) & (number < stop))
    place = (number - first) * files + (F.pmod(F.hash(key), F.lit(files)) if key else 0)
    before = {status.getPath().getName() for status in _files(df.sparkSession, folder)}
    placed = rows.repartitionById(max(stop - first, 1) * files, place).drop("_range")
    placed.sortWithinPartitions(order_col).write.mode("append").parquet(folder)
    _age_in_order(df.sparkSession, folder, before)


def _with_range(df: DataFrame, order_col: str, bounds: list[float]) -> DataFrame:
    """Add ``_range``, the number of ``bounds`` below ``order_col``, found by binary search; rows without a value come first."""
    if not bounds:
        return df.withColumn("_range", F.lit(0))
    splits = [-math.inf, *(math.nextafter(bound, math.inf) for bound in bounds), math.inf]
    placed = df.withColumn("_order", F.coalesce(F.col(order_col).cast("double"), F.lit(-math.inf)))
    return Bucketizer(splits=splits, inputCol="_order", outputCol="_range").transform(placed).drop("_order")


def _files(spark: SparkSession, folder: str) -> list:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status for status in system.listStatus(path) if status.isFile()] if system.exists(path) else []


def _age_in_order(spark: SparkSession, folder: str, before: set[str]) -> None:
    """Give the files that were not there ``before`` rising modification times, since a file stream reads the oldest first."""
    files = {status.getPath().getName(): status for status in _files(spark, folder)}
    latest = max((files[name].getModificationTime() for name in before), default=0)
    start = max(latest + 1, int(time.time() * 1000))
    for number, name in enumerate(sorted(files.keys() - before)):
        path = files[name].getPath()
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).setTimes(path, start + number, -1)


def read_staged(spark: SparkSession, folder: str, schema: str | StructType, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over a staged log, ``files_per_batch`` files per micro-batch."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(
    writer: DataStreamWriter,
    checkpoint: str,
    timeout_s: float | None = None,
    state_partitions: int | None = None,
    state_store: str | None = None,
) -> None:
    """Start ``writer`` with ``checkpoint``, process everything available, and stop.

    Waits as long as that takes. If ``timeout_s`` is given and passes first, the
    query is stopped and :class:`TimeoutError` is raised, since its output is
    incomplete; a later start with the same checkpoint goes on from there.

    A new query's shuffle and state-store partition count, and its state
    store, are fixed when it first starts and kept in its checkpoint. The
    count is set to ``state_partitions`` (by default the cluster's default
    parallelism) and the store to ``state_store`` (a provider class, e.g.
    :data:`ROCKSDB` for state larger than memory). A query takes them over from
    the session some time after it starts, so the session has them until the
    query ends and then gets its own settings back.
    """
    spark = writer._spark  # the active session can be that of an earlier micro-batch
    temporary = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism)}
    if state_store:
        temporary["spark.sql.streaming.stateStore.providerClass"] = state_store
    before = {k: spark.conf.get(k, None) for k in temporary}
    for k, v in temporary.items():
        spark.conf.set(k, v)
    query = None
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        ended = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination() or True
    finally:
        if query is not None and query.isActive:
            query.stop()
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    if query.exception() is not None:
        raise query.exception()
    if not ended:
        raise TimeoutError(f"the stream had not processed all available input after {timeout_s} seconds")


def idempotent_batches(folder: str, fn: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body writing ``fn(batch, id)`` to ``folder/batch=<id>``, replacing any earlier attempt.

    A micro-batch replayed after a failure rewrites the same folder, so the
    sink holds each batch once.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        fn(batch, batch_id).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return body
