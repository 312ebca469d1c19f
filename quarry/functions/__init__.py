"""Column-level helpers."""

from quarry.functions.columns import (
    date_and_hour,
    days_between,
    explode_map,
    pack_map,
    pack_struct,
    parse_timestamp,
    round_value,
    rows_to_json,
    string_length,
    to_array,
    to_sorted_set,
    to_text,
    tokens,
    whitespace_words,
    with_uuid,
)
from quarry.functions.python import apply_udf, rdd_transform

__all__ = [
    "apply_udf", "date_and_hour", "days_between", "explode_map", "pack_map", "pack_struct",
    "parse_timestamp", "rdd_transform", "round_value", "rows_to_json", "string_length",
    "to_array", "to_sorted_set", "to_text", "tokens", "whitespace_words", "with_uuid",
]
