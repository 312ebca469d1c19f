"""Column helpers built only from ``pyspark.sql.functions``.

Each helper returns a ``Column`` (or a DataFrame for the two that reshape rows), so it stays
a JVM expression inside whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word token: a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Separator of whitespace-delimited words: any run of Unicode white space.
WHITESPACE_PATTERN = r"(?U)\s+"
# Month/day/year text with optional zero padding, such as 8/6/2024 9:05 or 08/06/2024 09:05.
MDY_HM_FORMAT = "M/d/yyyy H:mm"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_length(c) -> Column:
    """Length in Unicode characters (not bytes)."""
    return F.char_length(_col(c))


def to_array(c, pattern: str | None = None) -> Column:
    """Split text on a regular expression, or wrap a single value in a one-element array."""
    return F.split(_col(c), pattern) if pattern is not None else F.array(_col(c))


def to_text(c) -> Column:
    """Render any value as text: arrays as ``[a, b]``, numbers in decimal, bytes as UTF-8."""
    return _col(c).cast("string")


def to_sorted_set(c) -> Column:
    """A set-valued column: nulls removed, distinct, ascending; null input gives ``[]``."""
    cleaned = F.filter(F.coalesce(_col(c), F.array().cast("array<string>")),
                       lambda x: x.isNotNull())
    return F.array_sort(F.array_distinct(cleaned))


def parse_timestamp(c, fmt: str = MDY_HM_FORMAT) -> Column:
    """Parse text as a timestamp in the session time zone; unparsable text gives null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def date_and_hour(c) -> tuple[Column, Column]:
    """Calendar day and hour of day (0-23) of a timestamp."""
    return F.to_date(_col(c)), F.hour(_col(c))


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end``; null if either is null."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def round_value(c, scale: int = 0) -> Column:
    """Round half up (away from zero) to ``scale`` decimals."""
    return F.round(_col(c), scale)


def pack_struct(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Pack columns into one struct column, read back as ``name.field``."""
    rest = [c for c in df.columns if c not in cols]
    return df.select(*rest, F.struct(*cols).alias(name))


def pack_map(key, value) -> Column:
    """A one-entry map from ``key`` to ``value`` (null when the key is null)."""
    return F.when(_col(key).isNotNull(), F.create_map(_col(key), _col(value)))


def explode_map(df: DataFrame, c: str, names: tuple[str, str] = ("key", "value")) -> DataFrame:
    """One row per map entry with the map's key and value as two columns."""
    rest = [x for x in df.columns if x != c]
    return df.select(*rest, F.explode(c).alias(*names))


def rows_to_json(cols: Sequence[str] | Mapping[str, Column], ts_format: str | None = None) -> Column:
    """One JSON object per row. Timestamps are rendered with ``ts_format`` when given, since
    ``to_json`` otherwise cuts them to milliseconds with a zone suffix."""
    if isinstance(cols, Mapping):
        fields = [v.alias(k) for k, v in cols.items()]
    else:
        fields = [F.col(c) for c in cols]
    if ts_format:
        return F.to_json(F.struct(*fields), {"timestampFormat": ts_format})
    return F.to_json(F.struct(*fields))


def with_uuid(df: DataFrame, name: str = "uuid") -> DataFrame:
    """Add a random surrogate key. ``uuid()`` is non-deterministic, so write the result out
    before joining on it: a recomputed task would draw new keys."""
    return df.withColumn(name, F.expr("uuid()"))


def tokens(c, pattern: str = TOKEN_PATTERN) -> Column:
    """Word tokens of a text column in order, each lower-cased after it is cut out (so a
    letter whose lower-case form is not a letter cannot split a token); null gives ``[]``.

    Every letter is lower-cased by itself: sigma is the same at a word's end as within it, and
    the dotted capital I becomes a plain i."""
    found = F.regexp_extract_all(_col(c), F.lit(pattern), 0)
    return F.coalesce(F.transform(found, lambda t: F.lower(F.translate(t, "Σİ", "σi"))), F.array().cast("array<string>"))


def whitespace_words(c) -> Column:
    """Maximal runs of non-whitespace characters, kept exactly; null or blank text gives ``[]``."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), WHITESPACE_PATTERN)
    return F.filter(parts, lambda w: w != "")
