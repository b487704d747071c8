"""Tables by name from the session's metastore catalog and from temporary views.

A session built with Hive support resolves ``db.table`` in the external
metastore; otherwise in Spark's built-in catalog. A bare name resolves to a
temporary view first, so a view can shadow a catalog table of the same name
in the default database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_external_table(spark: SparkSession, db: str, name: str, path: str, fmt: str = "parquet") -> None:
    """Declare ``db.name`` as an external table over files at ``path``.

    An earlier declaration of the same name is replaced; being external,
    dropping it leaves its files in place.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    spark.sql(f"CREATE TABLE `{db}`.`{name}` USING {fmt} LOCATION '{path}'")


def catalog_table(spark: SparkSession, db: str, name: str) -> DataFrame:
    """The table ``db.name`` from the metastore catalog."""
    return spark.table(f"`{db}`.`{name}`")


def same_named_tables(spark: SparkSession, db: str, name: str) -> DataFrame:
    """Rows of ``db.name`` and of the bare name ``name`` together, tagged with where each came from."""
    return catalog_table(spark, db, name).withColumn("catalog", F.lit(db)).unionByName(
        spark.table(f"`{name}`").withColumn("catalog", F.lit("default"))
    )
