"""User Python code on DataFrames: scalar Python functions and RDD transforms.

These are the slow path. Prefer ``quarry.functions.columns``; use these only for logic that has
no built-in expression. Scalar functions run Arrow-batched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_udf(df: DataFrame, fn: Callable, cols: Sequence[str], return_type: T.DataType | str,
              name: str) -> DataFrame:
    """Add column ``name`` computed by the Python function ``fn(*cols)`` (Arrow-batched)."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def rdd_transform(spark: SparkSession, df: DataFrame, fn: Callable, schema: T.StructType | str,
                  kind: str = "map") -> DataFrame:
    """Run a user ``map``, ``flatMap`` or ``filter`` over the rows and return a DataFrame."""
    rdd = df.rdd
    if kind == "map":
        out = rdd.map(fn)
    elif kind == "flatMap":
        out = rdd.flatMap(fn)
    elif kind == "filter":
        out = rdd.filter(fn)
    else:
        raise ValueError(f"unknown transform kind {kind!r}")
    return spark.createDataFrame(out, schema)
