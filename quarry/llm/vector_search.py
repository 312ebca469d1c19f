"""Exact top-k search by inner product over integer vectors.

Queries are scored against every candidate, term at a time: for each component that any query
uses, the candidates' weights (the term's postings) are scattered into a dense table of scores.
Queries and candidates are packed into blocks, each pair of blocks is scored by one task, and the
best of each block are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches

QUERIES = 512
CANDIDATES = 8192


def quantized(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is missing or
    not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < F.lit(float("inf"))))
    return F.when(F.coalesce(sound, F.lit(False)), whole)


def _blocks(df: DataFrame, size: int, prefix: str) -> DataFrame:
    """Pack ``vec_id, vector`` rows into blocks of at most ``size`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, size):
                part = batch.slice(a, size)
                vectors = part.column("vector")
                lengths = vectors.value_lengths().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in (
                        part.column("vec_id").to_numpy().astype(np.int64),
                        lengths.astype(np.int32),
                        vectors.flatten().to_numpy().astype(np.int64))],
                    [f"{prefix}_ids", f"{prefix}_lengths", f"{prefix}_values"])

    return map_batches(df, run, ", ".join(
        f"{prefix}_{x} binary" for x in ("ids", "lengths", "values")))


def _matrix(lengths: bytes, values: bytes) -> np.ndarray:
    """Rows of a block, shorter ones filled up with zeros."""
    n = np.frombuffer(lengths, np.int32)
    out = np.zeros((len(n), int(n.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < n[:, None]] = np.frombuffer(values, np.int64)
    return out


def block_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows, accumulated one component at a time."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        rows = np.flatnonzero(queries[:, term])
        postings = np.flatnonzero(candidates[:, term])
        if len(postings) == len(candidates):
            scores[rows] += queries[rows, term, None] * candidates[:, term]
        elif len(postings):
            scores[np.ix_(rows, postings)] += queries[rows, term, None] * candidates[postings, term]
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and an integer array ``vector``; rows without a vector or id take
    no part, and a candidate with the query's own id is left out. Components that one of two
    vectors lacks count as 0. Rows that repeat an id are one query, and one candidate each.
    """
    queries = queries.where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])
    candidates = candidates.where("vec_id is not null and vector is not null")
    pairs = (_blocks(candidates.select("vec_id", "vector"), CANDIDATES, "c")
             .crossJoin(_blocks(queries.select("vec_id", "vector"), QUERIES, "q")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                q_ids = np.frombuffer(row["q_ids"], np.int64)
                c_ids = np.frombuffer(row["c_ids"], np.int64)
                scores = block_scores(_matrix(row["q_lengths"], row["q_values"]),
                                      _matrix(row["c_lengths"], row["c_values"]))
                found = []
                for q, own in zip(q_ids, scores, strict=True):
                    others = np.flatnonzero(c_ids != q)
                    at = others[best(own[others], c_ids[others], k)]
                    found.append((np.full(len(at), q), c_ids[at], own[at]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                    ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (map_batches(pairs, run, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by exact integer score."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)
