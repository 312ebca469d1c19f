"""Assign records to weighted shards by rendezvous hashing.

Every (record key, shard) pair draws an exponential number scaled by the shard's weight, and the
record goes to the shard with the smallest. A shard's draw depends on nothing but the key and
that shard, so adding a shard moves only the records that the new shard wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import read_documents, text_of, unit_interval
from quarry.operators.ordering import global_rank


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number (from 0) of a key; a shard gets keys in proportion to its weight."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])
    draws = F.transform(shards, lambda s: F.struct(
        (-F.log(unit_interval(F.xxhash64(key, s["shard"]))) / s["weight"]).alias("draw"),
        s["shard"].alias("shard")))
    return F.array_min(draws)["shard"]


def number_within(df: DataFrame, group: str, spread: Sequence[Column], name: str) -> DataFrame:
    """Add a gapless number from 0 within each ``group``, in the order of ``spread``.

    The rows are ranked over range partitions of (group, spread), so a large group is numbered
    by many tasks; the first rank of each group, one row per group, is subtracted.
    """
    ranked = global_rank(df, [F.col(group), *spread], "__rank")
    first = ranked.groupBy(F.col(group).alias("__group")).agg(F.min("__rank").alias("__first"))
    return (ranked.join(F.broadcast(first), F.col(group) == F.col("__group"))
            .withColumn(name, F.col("__rank") - F.col("__first"))
            .drop("__group", "__first", "__rank"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """The shard of every document, its place there, and its shard if there were one more.

    ``size`` is the text's length in bytes plus one; places follow a hash of the record, so a
    shard is read in shuffled order. A null text has no bytes, a null id is a key like others,
    and rows that repeat an id share its shard.
    """
    text = text_of()
    docs = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    order = [F.xxhash64("doc_id", "text_crc32"), F.col("doc_id")]
    return (number_within(docs, "shard", order, "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
