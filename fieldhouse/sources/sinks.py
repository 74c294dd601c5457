"""Stored tables: whole-table replacement in Parquet (or any installed
format) plus a header-less CSV copy.

A Parquet table is one partition, ``load=current``, that Spark replaces when the
new files are complete: a load that is stopped leaves the old rows in place, and
a table may be written from its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ..session import table_path

# Stored-table format; a deployment with a table format installed (for
# example Delta) sets fieldhouse.table.format to use it.
FORMAT_CONF = "fieldhouse.table.format"

# Rows per output file; keeps files large enough to read efficiently and
# small enough to parallelise on read.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = lambda rows: rows.write.mode("overwrite").format(fmt).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if fmt != "parquet":
        writer(df).save(path)
        return
    # Rows are counted as they are written, so that the frame is computed once.
    written = Observation()
    counted = df.observe(written, F.count(F.lit(1)).alias("rows")).withColumn("load", F.lit("current"))
    writer(counted).option("partitionOverwriteMode", "dynamic").partitionBy("load").save(path)
    if not written.get["rows"]:  # no rows replace no partition
        writer(df.limit(0)).save(f"{path}/load=current")


def read_stored(spark: SparkSession, name: str) -> DataFrame:
    """The stored table ``name``, read lazily."""
    fmt = spark.conf.get(FORMAT_CONF, "parquet")
    path = table_path(spark, name)
    return spark.read.parquet(f"{path}/load=current") if fmt == "parquet" else spark.read.format(fmt).load(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path``; no header line, Spark's defaults."""
    # CSV cannot hold maps or arrays; callers pass flat frames.
    df.write.mode("overwrite").option("header", False).csv(path)


def store(spark: SparkSession, df: DataFrame, name: str, csv: bool = False) -> DataFrame:
    """Write ``df`` as the stored table ``name`` (and its CSV copy when asked)
    and return the stored table, read back lazily."""
    write_table(df, table_path(spark, name), fmt=spark.conf.get(FORMAT_CONF, "parquet"))
    stored = read_stored(spark, name)
    if csv:
        write_csv(stored, table_path(spark, name + "_csv"))
    return stored
