"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the k smallest 64-bit hashes of a text's distinct five-word shingles. It can
be merged across the parts of a document, and two of them estimate the resemblance and
containment of their texts. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import GAP

SHINGLE = 5
K = 128
_SPAN = float(1 << 64)


def with_sketch(df: DataFrame, text: str, name: str, k: int = K) -> DataFrame:
    """Add the sketch of column ``text`` as a sorted array of at most ``k`` hashes.

    Words are lower-cased and split at ASCII white space. A text under five words is one
    shingle; an empty or null text has an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), GAP), "")
    # A column of its own: the lambda below then reads the split words instead of splitting.
    df = df.withColumn("__words", words)
    w = F.col("__words")
    starts = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(SHINGLE)]))
    sketch = F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)
    empty = F.array().cast("array<bigint>")
    return df.withColumn(name, F.when(F.size(w) > 0, sketch).otherwise(empty)).drop("__words")


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from the k-th hash."""
    share = (F.element_at(sketch, -1).cast("double") + _SPAN / 2) / _SPAN
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard likeness, 0 to 1; two empty texts are alike."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    union = distinct_shingles(merge(a, b, k), k)
    first = distinct_shingles(a, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, k) * union / first))


def as_text(sketch: Column) -> Column:
    """The fingerprint as a string: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
