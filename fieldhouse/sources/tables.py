"""Reading landed tables.

Every landed table is one Parquet dataset named after the table inside a
folder. Reads are lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read the landed table ``name`` under ``root``."""
    return spark.read.parquet(table_location(root, name))


def read_responses(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The raw HTTP responses landed for one feed."""
    return read_table(spark, root, f"{feed}_responses")


def read_drives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "drives")
