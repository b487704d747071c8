"""Routing rows to named outputs, and merging streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, name: str = "output") -> DataFrame:
    """Tag each row with the output of the first rule whose condition holds, else ``default``.

    A null condition counts as not matching.
    """
    tag = F.lit(default)
    for output, cond in reversed(list(rules)):
        tag = F.when(F.coalesce(cond, F.lit(False)), F.lit(output)).otherwise(tag)
    return df.withColumn(name, tag)


def outputs(tagged: DataFrame, names: Sequence[str], name: str = "output") -> dict[str, DataFrame]:
    """One DataFrame per output name."""
    return {n: tagged.where(F.col(name) == n) for n in names}


def write_outputs(tagged: DataFrame, path: str, name: str = "output", fmt: str = "parquet") -> None:
    """Write every output as its own dataset (``path/output=<name>``) in one pass."""
    tagged.write.partitionBy(name).format(fmt).save(path)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge same-shaped inputs by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Merge same-shaped inputs and keep each distinct row once."""
    return union_all(*dfs).distinct()


def co_map(a: DataFrame, b: DataFrame, fa: Callable[[DataFrame], DataFrame], fb: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge two differently shaped inputs, mapping each with its own projection first."""
    return fa(a).unionByName(fb(b))


def redistribute(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Spread rows over ``n`` partitions, by hash of ``keys`` when given, else evenly; contents unchanged."""
    return df.repartition(n, *keys) if keys else df.repartition(n)


def sql_query(spark, text: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL ``text`` over DataFrames registered as temporary views under the given names."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text)
