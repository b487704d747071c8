"""Tables that a stream's micro-batches hand on to each other.

A ``foreachBatch`` job that needs to remember something stores it as a table of
the batch, and the next batch reads it. Every table has one folder per batch, and
a batch that runs again after a failure replaces its own folders only. So results
and memory always belong to the same batches, and a stream that starts again from
its checkpoint finds exactly what it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



class BatchTables:
    """Tables under ``folder`` with one part for each micro-batch; ``schemas`` gives their columns by name."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, str]):
        self.spark, self.folder, self.schemas = spark, folder, {"clock": "seen long", **schemas}

    def store(self, rows: DataFrame, name: str, batch_id: int, partition_by: str | None = None) -> None:
        """Writes the batch's part of table ``name``, in place of an earlier attempt."""
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{self.folder}/{name}/batch={batch_id}")

    def read(self, name: str, batch_id: int) -> DataFrame:
        """The part that one batch stored; empty before the first batch."""
        if batch_id < 0:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.folder}/{name}/batch={batch_id}")

    def read_all(self, name: str) -> DataFrame:
        """All parts with the number of their ``batch``."""
        schema = f"{self.schemas[name]}, batch long"
        if self.last_batch() < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def last_batch(self) -> int:
        """The number of the last batch that ended, or -1. A batch stores its clock last."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/clock")
        system = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in system.listStatus(path)] if system.exists(path) else []
        return max((int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")), default=-1)

    def seen(self, batch_id: int) -> int | None:
        """The largest event time up to and including a batch."""
        row = self.read("clock", batch_id).first()
        return row and row["seen"]

    def watermark(self, batch_id: int, delay: int) -> int:
        """The largest event time before a batch, less ``delay``; 0 before there is any. Rows behind the previous batch's are late."""
        return max((self.seen(batch_id - 1) or 0) - delay, 0)

    def store_clock(self, seen: int | None, batch_id: int) -> None:
        self.store(self.spark.createDataFrame([(seen,)], self.schemas["clock"]).coalesce(1), "clock", batch_id)


def latest_time(rows: DataFrame, seen: int | None, time_column: str = "ts") -> int | None:
    """The largest event time of ``rows`` and of what was ``seen`` before them."""
    return rows.agg(F.greatest(F.max(time_column), F.lit(seen).cast("long"))).first()[0]
