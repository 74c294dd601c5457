"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from fieldhouse.session import checkpoint_root


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that later steps neither repeat
    its computation nor depend on the executors that made it."""
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/staged/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def staged_for(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """As staged, for a large table that is removed after the block."""
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/staged/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)
