"""Turn time-stamped rows into longer stretches: sessions of activity, and periods of validity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str, time: str, gap_seconds: int,
             counts: Mapping[str, Column]) -> DataFrame:
    """Group the events of each ``key`` into sessions that end where more than ``gap_seconds``
    pass without one: ``key, session_start, session_end`` and a sum per entry of ``counts``.

    Sessions are first formed within days, so that a key with very many events is spread over
    tasks. What is left per key and day is bounded by the gap, and is joined across midnight.
    """
    gap = F.expr(f"interval {gap_seconds} seconds")
    daily = (events.groupBy(key, F.to_date(time), F.session_window(time, f"{gap_seconds} seconds"))
             .agg(F.min(time).alias("session_start"), F.max(time).alias("session_end"),
                  *[F.sum(c).alias(name) for name, c in counts.items()]))
    by_start = Window.partitionBy(key).orderBy("session_start")
    after_gap = F.col("session_start") > F.lag("session_end").over(by_start) + gap
    return (daily.withColumn("__new", after_gap.cast("int"))
            .withColumn("__session", F.coalesce(F.sum("__new").over(by_start), F.lit(0)))
            .groupBy(key, "__session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 *[F.sum(name).alias(name) for name in counts])
            .drop("__session"))


def validity_periods(changes: DataFrame, key: str, value: str, time: str) -> DataFrame:
    """For each ``key``, the periods in which ``value`` stayed the same: ``key, value, valid_from,
    valid_to`` (null for the last) and the number of ``versions`` in it.

    Each distinct ``time`` of a key is one version. If its rows disagree, the greatest value
    counts, null being lowest.
    """
    versions = changes.groupBy(key, time).agg(F.max(value).alias(value))
    by_time = Window.partitionBy(key).orderBy(time)
    numbered = versions.select(
        "*", F.row_number().over(by_time).alias("__n"),
        F.count(F.lit(1)).over(Window.partitionBy(key)).alias("__all"),
        F.lag(value).over(by_time).eqNullSafe(F.col(value)).alias("__same"))
    starts = numbered.where((F.col("__n") == 1) | ~F.col("__same"))
    following = F.coalesce(F.lead("__n").over(by_time), F.col("__all") + 1)
    return starts.select(key, value, F.col(time).alias("valid_from"),
                         F.lead(time).over(by_time).alias("valid_to"),
                         (following - F.col("__n")).cast("bigint").alias("versions"))


def row_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows that only one of two versions of a table has, or whose ``columns`` differ.

    Returns ``key, change`` (``insert``, ``update`` or ``delete``), ``old`` and ``new`` (structs of
    the columns, null where the row is missing) and ``changed_columns`` (sorted; empty unless the
    row was updated). Null equals null.
    """
    both = old.select(key, F.struct(*columns).alias("old")).join(
        new.select(key, F.struct(*columns).alias("new")), key, "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .otherwise("update"))
    changed = both.withColumn("change", change).withColumn(
        "changed_columns", F.when(F.col("change") == "update", differing)
        .otherwise(F.array().cast("array<string>")))
    return (changed.where((F.col("change") != "update") | (F.size("changed_columns") > 0))
            .select(key, "change", "old", "new", "changed_columns"))
