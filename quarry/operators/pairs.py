"""Counting time-ordered pairs without materialising them.

Several trip questions count pairs of events (e1, e2) that share a key and satisfy
``e1.time < e2.time`` (or ``<=``): a ride out followed by a ride back on the same day, or a bike
arriving at a station and later leaving it. A self-join would emit every pair, which is
quadratic in the size of a key group and explodes on a hot key. Instead both sides are first
collapsed to (key, time) counts, then one window per key accumulates the first side's count in
time order and multiplies it into each second-side row. The window partition holds at most one
row per distinct time value per side, so its size is bounded by the time resolution (for minute
timestamps within a day, at most 1,440 rows per side), independent of how many events the key
has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_pair_counts(events: DataFrame, keys: Sequence[str], time: str, side: str,
                        strict: bool = True, extra: Sequence[str] = (), weight: str | None = None,
                        name: str = "pairs") -> DataFrame:
    """Pairs counted from one table of events: ``side`` is 0 for a first-side event and 1 for
    a second-side event; ``extra`` columns label second-side events (null on first-side ones).
    With ``weight`` each event row stands for that many events. Returns, per ``keys`` +
    ``extra``, the number of (first, second) pairs with equal keys and first ``time`` before
    (or, when not ``strict``, not after) second ``time``."""
    keys, extra = list(keys), list(extra)
    n = F.col(weight) if weight else F.lit(1)
    # At equal times a second-side row must sort before first-side rows when the comparison is
    # strict (so they do not count), and after them when it is not.
    order = F.when(F.col(side) == 0, F.lit(1 if strict else 0)).otherwise(F.lit(0 if strict else 1))
    w = (Window.partitionBy(*keys).orderBy(F.col(time), order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.sum(F.when(F.col(side) == 0, n).otherwise(F.lit(0))).over(w)
    running = events.where(F.col(time).isNotNull()).withColumn("__before", before)
    return (running.where((F.col(side) == 1) & (F.col("__before") > 0))
            .groupBy(*keys, *extra)
            .agg(F.sum(n * F.col("__before")).cast("bigint").alias(name)))


def count_ordered_pairs(first: DataFrame, second: DataFrame, keys: Sequence[str],
                        first_time: str, second_time: str, strict: bool = True,
                        second_extra: Sequence[str] = (), name: str = "pairs") -> DataFrame:
    """For each ``keys`` (+ ``second_extra``) group, the number of pairs (e1 from ``first``,
    e2 from ``second``) with equal keys and ``e1.first_time < e2.second_time`` (``<=`` when
    ``strict`` is false). Groups with no pair are left out; null times never pair.
    """
    keys = list(keys)
    extra = list(second_extra)
    f = (first.where(F.col(first_time).isNotNull())
         .groupBy(*keys, F.col(first_time).alias("__t")).agg(F.count(F.lit(1)).alias("__n")))
    s = (second.where(F.col(second_time).isNotNull())
         .groupBy(*keys, *extra, F.col(second_time).alias("__t"))
         .agg(F.count(F.lit(1)).alias("__n")))
    extra_nulls = [F.lit(None).cast(second.schema[e].dataType).alias(e) for e in extra]
    events = (f.select(*keys, *extra_nulls, "__t", F.lit(0).alias("__side"), "__n")
              .unionByName(s.select(*keys, *extra, "__t", F.lit(1).alias("__side"), "__n")))
    return ordered_pair_counts(events, keys, "__t", "__side", strict, extra, "__n", name)
