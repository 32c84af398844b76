"""Where jobs put intermediate tables that every executor must reach."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster names it in ``spark.checkpoint.dir`` and fails without it.  On a
    single machine, a temporary folder is made and used instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current is None:
        if not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set: name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        current = context.getCheckpointDir()
    return current


def keep(table: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared checkpoint folder afterwards."""
    spark = table.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(spark))
    return table.checkpoint()


def written(table: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read back, so that Spark knows their size when it plans a join."""
    spark = table.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def values(column: pa.Array) -> Iterator:
    """A column's values one at a time, so that a batch of long texts isn't held twice."""
    return (value.as_py() for value in column)
