"""Line, CSV and JSON-lines files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.text(path)


def compact_lines(spark: SparkSession, source: str, target: str, files: int) -> DataFrame:
    """Writes the lines of all text files under ``source`` as ``files`` files of even length, and reads them back with their ``file_no``.

    Every input task deals its lines out in turn, so lengths differ by at most one
    line for each task, however uneven the input files are.
    """
    read_lines(spark, source).repartition(files).write.text(target)
    number = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    return read_lines(spark, target).select(number.alias("file_no"), F.col("value").alias("line"))


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Headerless comma-separated files with a declared schema; a bad line fails the read."""
    return spark.read.schema(_schema(schema)).option("header", "false").option("mode", "FAILFAST").csv(path)


# Text fields are quoted, with quotes doubled, and keep their white space and line breaks.
_EXACT_CSV = {
    "header": "false", "escape": '"', "multiLine": "true", "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_csv_stream(spark: SparkSession, path: str, schema: str | StructType, files_per_batch: int = 1) -> DataFrame:
    """Headerless comma-separated files as a stream that picks up each file as it arrives.

    An empty field is null, also in text columns. A line that does not match the
    declared schema stops the stream.
    """
    reader = spark.readStream.schema(_schema(schema)).options(**_EXACT_CSV, mode="FAILFAST", maxFilesPerTrigger=files_per_batch)
    return reader.csv(path)


def write_delivery(df: DataFrame, path: str) -> None:
    """Adds headerless comma-separated files that :func:`read_csv_stream` reads back unchanged."""
    df.write.mode("append").options(**_EXACT_CSV, quoteAll="true").csv(path)


def read_json(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """JSON-lines files with a declared schema."""
    return spark.read.schema(_schema(schema)).json(path)


_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}


def parse_delimited(df: DataFrame, col: str, schema: str | StructType, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Split text column ``col`` on ``sep`` and cast to ``schema``: (parsed rows, rejected rows).

    A line is rejected when it has a different number of fields, or a field
    fails its cast (integral fields must be plain base-10 integers in range).
    Rejects keep every input column. Both outputs come from one pass.
    """
    schema = _schema(schema)
    parts = F.split(F.col(col), sep, -1)
    casts, oks = [], [F.size(parts) == len(schema.fields)]
    for i, f in enumerate(schema.fields):
        raw = parts.getItem(i)
        if f.dataType.simpleString() in _INTEGRAL:
            val = F.when(raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast(f.dataType))
        elif f.dataType.simpleString() == "string":
            val = raw
        else:
            val = raw.try_cast(f.dataType)
        casts.append(val.alias(f.name))
        oks.append(val.isNotNull())
    ok = F.lit(True)
    for o in oks:
        ok = ok & o
    staged = df.select("*", F.coalesce(ok, F.lit(False)).alias("_ok"), F.struct(*casts).alias("_rec"))
    parsed = staged.where("_ok").select("_rec.*")
    rejected = staged.where(~F.col("_ok")).drop("_ok", "_rec")
    return parsed, rejected


def _refuse_updating(df: DataFrame) -> None:
    if df.isStreaming:
        raise ValueError(
            "file sinks accept append-only batches; write a snapshot of an updating result instead"
        )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headerless CSV; a null field is written empty."""
    _refuse_updating(df)
    df.write.mode(mode).option("header", "false").csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines; null fields are left out."""
    _refuse_updating(df)
    df.write.mode(mode).json(path)


def write_snapshot_csv(df: DataFrame, path: str) -> None:
    """Write a small final result as one headerless CSV file.

    Only for results of bounded size (one row per key of a small key set);
    streams are refused because an updating result cannot be appended.
    """
    _refuse_updating(df)
    df.coalesce(1).write.option("header", "false").csv(path)


def insert_by_position(df: DataFrame, target: str | StructType) -> DataFrame:
    """Rename and cast ``df``'s columns to the target schema by position, ignoring names."""
    schema = _schema(target)
    if len(schema.fields) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns cannot fill {len(schema.fields)} target columns")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
