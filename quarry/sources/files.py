"""File sources and sinks: text lines, delimited text, CSV, JSON and Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per line, in a single ``value`` column."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path)


def parse_delimited(lines: DataFrame, names: Sequence[str], sep: str = ",",
                    column: str = "value") -> DataFrame:
    """Split each line on a literal separator into named string columns (no quote handling).

    Missing trailing fields become null. This is the DataFrame form of splitting lines in an
    RDD ``map``: the split stays a JVM expression inside whole-stage code generation.
    """
    parts = F.split(F.col(column), _regex_literal(sep), -1)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def _regex_literal(sep: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\/" else c for c in sep)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   header: bool = False, sep: str = ",", null_value: str | None = "NULL",
                   date_format: str | None = None) -> DataFrame:
    """CSV with an enforced schema. Quoted commas are honoured; fields that do not parse as
    their declared type become null (``PERMISSIVE`` mode) instead of failing the job."""
    reader = (spark.read.schema(schema).option("header", header).option("sep", sep)
              .option("mode", "PERMISSIVE"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)


#: Keep every character of a value: quotes are doubled, nothing is trimmed, line breaks may occur
#: within quotes, and only an unquoted control character stands for null.
_EXACT_CSV = {"quoteAll": True, "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "\x01",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n",
              "multiLine": True, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_exact_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV from which ``read_exact_csv`` gets back every value as it was."""
    df.write.mode(mode).options(**_EXACT_CSV).csv(path)
    return path


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV with quoted values, as ``write_exact_csv`` writes it. A value that does not fit its type
    fails the job, so nothing is lost silently."""
    return spark.read.schema(schema).options(**_EXACT_CSV, mode="FAILFAST").csv(path)


def read_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV whose header names the columns; every value is read as a string."""
    return spark.read.option("header", True).option("sep", sep).csv(path)


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType | str,
                        date_format: str | None = None) -> DataFrame:
    """A JSON array (or objects spread over many lines) read with a declared schema."""
    reader = spark.read.schema(schema).option("multiLine", True)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema (costs one extra pass over the input)."""
    return spark.read.json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Typed columnar scan; filters and projections are pushed into it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite",
              header: bool = True) -> str:
    """Write CSV with a header. ``single_file`` funnels the rows through one task and is
    meant only for small exports."""
    out = df.coalesce(1) if single_file else df
    # Spark trims spaces around values when writing CSV unless told not to; keep them, since
    # a trailing space can be part of a key.
    (out.write.mode(mode).option("header", header).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> str:
    """Write Parquet (optionally partitioned by columns); a round trip keeps types."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
