"""Readers and writers: named Parquet tables, text, CSV, JSON, Parquet and JDBC."""

from quarry.sources.catalog import inline_table, load_table, row_counts, sql_over_views
from quarry.sources.files import (
    parse_delimited,
    read_csv_header,
    read_csv_typed,
    read_json_inferred,
    read_json_multiline,
    read_parquet,
    read_text,
    write_csv,
    write_parquet,
)

__all__ = [
    "inline_table", "load_table", "parse_delimited", "read_csv_header",
    "read_csv_typed", "read_json_inferred",
    "read_json_multiline", "read_parquet", "read_text", "row_counts", "sql_over_views",
    "write_csv", "write_parquet",
]
