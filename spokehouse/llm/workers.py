"""Running this library's Python code inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_HOME = str(Path(__file__).resolve().parents[2])


def share_library(spark: SparkSession) -> None:
    """Let Python workers import this library from the folder where the driver has it.

    Workers inherit neither ``sys.path`` nor the working folder on a cluster.  The
    folder must exist on every machine, or the package be shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _HOME not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(p for p in (*paths, _HOME) if p)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``df.mapInArrow(function, schema)`` with the library importable in the workers."""
    share_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch of the named columns, each given as an Arrow array or a list."""
    arrays = [pa.array(columns[f.name], f.type) if not isinstance(columns[f.name], pa.Array) else columns[f.name]
              for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
