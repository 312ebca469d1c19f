"""Run functions of this package over Arrow batches on the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import quarry

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@cache
def _archive(application: str) -> str:
    """The library's modules as an archive that Spark can hand to its executors."""
    root = os.path.dirname(quarry.__file__)
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="quarry-")), "quarry-modules.zip")
    with zipfile.ZipFile(path, "w") as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    out.write(full, os.path.join("quarry", os.path.relpath(full, root)))
    return path


def ship(df: DataFrame) -> None:
    """Make sure the executors' Python can import this library."""
    context = df.sparkSession.sparkContext
    if (path := _archive(context.applicationId)) not in context.listFiles:
        context.addPyFile(path)


def map_batches(df: DataFrame, run: BatchFunction, schema: str | StructType) -> DataFrame:
    ship(df)
    return df.mapInArrow(run, schema)
