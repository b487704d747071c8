"""A user-supplied database for the custom-sink example: a SQLite table file.

Writes go through :func:`eventide.sources.stores.write_custom` with a
connection per task; reads go through a Spark Python data source that splits
the table into rowid ranges, one per partition, read on the executors. The
file must sit on a folder every executor can reach, and SQLite serialises
concurrent writers with file locks, so this suits small keyed tables only;
larger deployments plug their own database client into the same writer.
"""

from __future__ import annotations

import sqlite3

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class _RowidRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo, self.hi = lo, hi


class SqliteTableSource(DataSource):
    """Options: ``path`` (database file), ``table``, ``numPartitions``; the schema is given by the caller."""

    @classmethod
    def name(cls) -> str:
        return "eventide_sqlite"

    def reader(self, schema):
        return _SqliteReader(self.options, schema)


class _SqliteReader(DataSourceReader):
    def __init__(self, options, schema):
        self.path = options["path"]
        self.table = options["table"]
        self.parts = int(options.get("numPartitions", "4"))
        self.columns = [f.name for f in schema.fields]

    def partitions(self):
        with sqlite3.connect(self.path) as conn:
            lo, hi = conn.execute(f'SELECT min(rowid), max(rowid) FROM "{self.table}"').fetchone()
        if lo is None:
            return [_RowidRange(0, 0)]
        step = max(1, -(-(hi - lo + 1) // self.parts))
        return [_RowidRange(s, min(s + step, hi + 1)) for s in range(lo, hi + 1, step)]

    def read(self, partition):
        cols = ", ".join(f'"{c}"' for c in self.columns)
        with sqlite3.connect(self.path) as conn:
            cur = conn.execute(
                f'SELECT {cols} FROM "{self.table}" WHERE rowid >= ? AND rowid < ?', (partition.lo, partition.hi)
            )
            yield from cur


def read_sqlite_table(spark: SparkSession, path: str, table: str, schema: str, partitions: int = 4) -> DataFrame:
    spark.dataSource.register(SqliteTableSource)
    return (
        spark.read.format("eventide_sqlite").schema(schema)
        .option("path", path).option("table", table).option("numPartitions", str(partitions)).load()
    )


def replacing_writer(path: str, table: str, columns: list[str], keys: list[str], batch_rows: int = 1000):
    """``(opener, writer, closer)`` that replace rows of ``table`` by primary key ``keys``.

    Rows are buffered and written ``batch_rows`` at a time, each batch in one
    short transaction, so parallel tasks hold the file lock only briefly.
    """
    names = ", ".join(f'"{c}"' for c in columns)
    marks = ", ".join("?" for _ in columns)
    key_list = ", ".join(f'"{k}"' for k in keys)
    insert = f'INSERT OR REPLACE INTO "{table}" ({names}) VALUES ({marks})'

    def flush(handle):
        conn, buf = handle
        if buf:
            with conn:
                conn.executemany(insert, buf)
            buf.clear()

    def opener(partition_id: int):
        conn = sqlite3.connect(path, timeout=120)
        with conn:
            conn.execute(f'CREATE TABLE IF NOT EXISTS "{table}" ({names}, PRIMARY KEY ({key_list}))')
        return conn, []

    def writer(handle, row):
        handle[1].append(tuple(row[c] for c in columns))
        if len(handle[1]) >= batch_rows:
            flush(handle)

    def closer(handle, error):
        try:
            if error is None:
                flush(handle)
        finally:
            handle[0].close()

    return opener, writer, closer
