"""Named tables: load a table of a data folder with its declared schema, build inline tables,
and run SQL over registered views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with the declared schema when quarry knows the table.

    Columns are read lazily: Catalyst prunes the ones a job never uses and pushes filters into
    the Parquet scan.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def inline_table(spark: SparkSession, rows_or_range, schema: T.StructType | str | None = None,
                 column: str = "id") -> DataFrame:
    """A table from literal rows, or from a half-open integer range ``(start, end)``.

    A range is generated by the executors (``spark.range``), never materialised on the driver.
    """
    if isinstance(rows_or_range, range):
        df = spark.range(rows_or_range.start, rows_or_range.stop, rows_or_range.step)
        return df.withColumnRenamed("id", column) if column != "id" else df
    if isinstance(rows_or_range, tuple) and len(rows_or_range) == 2 and all(
            isinstance(v, int) for v in rows_or_range):
        df = spark.range(rows_or_range[0], rows_or_range[1])
        return df.withColumnRenamed("id", column) if column != "id" else df
    return spark.createDataFrame(list(rows_or_range), schema)


def sql_over_views(spark: SparkSession, query: str, tables: Mapping[str, DataFrame],
                   global_: bool = False) -> DataFrame:
    """Register each DataFrame as a session (or global) temporary view and run ``query``.

    Global views live in the ``global_temp`` database, so queries name them
    ``global_temp.<name>``.
    """
    for name, df in tables.items():
        if global_:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return spark.sql(query)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table as one DataFrame ``(table_name, rows)``, one aggregate per table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
