"""Versioned tables as numbered Parquet snapshots plus a history table.

Layout under a table folder: ``v<N>/`` holds version N as a full snapshot and ``_history/``
holds one row per version (version, time, operation, rows). A version becomes visible only
when its history row is written, after its data, so a failed write stays invisible. Each
version is immutable, which makes time travel a plain read of an older folder. This suits a
single writer; concurrent writers need a transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY = "_history"


class VersionNotFound(LookupError):
    """The requested version was never written."""


def _history_path(path: str) -> str:
    return f"{path.rstrip('/')}/{HISTORY}"


def _versions(spark: SparkSession, path: str) -> list[int]:
    try:
        rows = spark.read.parquet(_history_path(path)).select("version").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted(r["version"] for r in rows)


def write_snapshot(df: DataFrame, path: str, operation: str) -> int:
    """Write ``df`` as the table's next version (numbered from 0), then record it in the
    history. Returns the version number."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    version = (versions[-1] + 1) if versions else 0
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v{version}")
    written = spark.read.parquet(f"{path.rstrip('/')}/v{version}").count()
    hist = spark.createDataFrame(
        [(version, operation, written)], "version bigint, operation string, rows bigint"
    ).withColumn("timestamp", F.current_timestamp())
    hist.coalesce(1).write.mode("append").parquet(_history_path(path))
    return version


def read_snapshot(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read the latest version, or the given one; a version never written raises
    :class:`VersionNotFound`."""
    versions = _versions(spark, path)
    if not versions:
        raise VersionNotFound(f"no versions at {path}")
    v = versions[-1] if version is None else version
    if v not in versions:
        raise VersionNotFound(f"version {v} of {path} was never written")
    return spark.read.parquet(f"{path.rstrip('/')}/v{v}")


def read_latest_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of a versioned table, or None when nothing was written yet."""
    try:
        return read_snapshot(spark, path)
    except VersionNotFound:
        return None


def table_history(spark: SparkSession, path: str) -> DataFrame:
    """Version, time, operation and row count of each change, newest first."""
    return (spark.read.parquet(_history_path(path))
            .select("version", "timestamp", "operation", "rows").orderBy(F.col("version").desc()))


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the latest written version."""
    versions = _versions(spark, path)
    if not versions:
        raise VersionNotFound(f"no versions at {path}")
    return versions[-1]


def table_detail(spark: SparkSession, path: str) -> DataFrame:
    """Location, version, data-file count and total size of the latest version. Files without
    rows count too; only names and sizes are read."""
    v = latest_version(spark, path)
    location = f"{path.rstrip('/')}/v{v}"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(location)
             .select(F.col("length").alias("s")))
    return files.agg(F.lit(location).alias("location"), F.lit(v).cast("bigint").alias("version"),
                     F.count(F.lit(1)).alias("num_files"),
                     F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("size_bytes"))
