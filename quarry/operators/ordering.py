"""Global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task. Here the rows are
range-partitioned on the order instead, so partition i holds only rows that sort before those
of partition i + 1. Each partition's totals (one small row per partition) give the offset to
add to a window computed *within* the partition. The per-partition totals are the only thing
collected, and their number is the partition count, not the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph.iterate import materialize


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id()))
    # Partition ids must not change between the totals pass and the final pass.
    return materialize(ranged)


def running_totals(df: DataFrame, order: Sequence[Column], sums: Sequence[str],
                   rank: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``<c>_cum`` (sum of ``c`` over all rows up to and including this one in ``order``)
    for each column in ``sums``, and optionally ``rank`` (1-based row number in ``order``).
    ``order`` must be a total order (break ties with a unique column)."""
    ranged = _ranged(df, order, partitions)
    aggs = [F.sum(c).alias(c) for c in sums] + [F.count(F.lit(1)).alias("__n")]
    totals = sorted(ranged.groupBy("__pid").agg(*aggs).collect(), key=lambda r: r["__pid"])
    offsets, acc = [], {c: 0 for c in [*sums, "__n"]}
    for row in totals:
        offsets.append((row["__pid"], *[acc[c] for c in [*sums, "__n"]]))
        for c in [*sums, "__n"]:
            acc[c] += row[c] or 0
    spark = df.sparkSession
    schema = "__pid int, " + ", ".join(f"`__o_{c}` {ranged.schema[c].dataType.simpleString()}"
                                       for c in sums) + (", " if sums else "") + "`__o___n` bigint"
    off = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    out = ranged.join(F.broadcast(off), "__pid")
    cols = [F.col(c) for c in df.columns]
    cols += [(F.sum(c).over(w) + F.col(f"__o_{c}")).alias(f"{c}_cum") for c in sums]
    if rank:
        cols.append((F.row_number().over(w) + F.col("__o___n")).cast("bigint").alias(rank))
    return out.select(*cols)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total ``order``, computed without one big task."""
    return running_totals(df, order, [], rank=name, partitions=partitions)
