"""Text operators: phrase line counts, word tokens, corpus statistics, rank-frequency tables,
word-vector training, and cosine-similarity queries over a ``(word, vector)`` table.

Tokenisation is a JVM regular expression (Unicode letters and digits), so it runs inside
whole-stage code generation. Similarity searches compute cosines per partition with numpy on
Arrow batches (``mapInPandas``) and keep only each partition's best ``k`` per query before a
small final ranking, so no task ever holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import tokens as token_array
from quarry.operators.ordering import global_rank


def phrase_line_counts(lines: DataFrame, phrases: Sequence[str], column: str = "value") -> DataFrame:
    """For each phrase, the number of lines containing it (case-sensitive substring; several
    occurrences in a line count once; null lines contain nothing). One scan for all phrases."""
    aggs = [F.count_if(F.col(column).contains(F.lit(p))).alias(f"p{i}") for i, p in enumerate(phrases)]
    wide = lines.agg(*aggs)
    found = F.array(*[F.struct(F.lit(p).alias("phrase"), F.col(f"p{i}").alias("lines"))
                      for i, p in enumerate(phrases)])
    return (wide.select(F.posexplode(found).alias("pos", "found")).orderBy("pos")
            .select("found.phrase", F.col("found.lines").cast("bigint").alias("lines")))


def tokenize(df: DataFrame, column: str = "value", key: str = "line_id") -> DataFrame:
    """One row per token occurrence: ``key``, ``position`` (0-based) and lower-case ``token``."""
    return df.select(key, F.posexplode(token_array(column)).alias("position", "token")) \
        .select(key, F.col("position").cast("int").alias("position"), "token")


def corpus_stats(tokens: DataFrame) -> DataFrame:
    """Total token occurrences and distinct tokens. Distinct tokens are counted after a
    per-token pre-aggregation, so the count never gathers raw occurrences."""
    per = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
                   F.count(F.lit(1)).alias("distinct_tokens"))


def token_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct token."""
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def word_frequencies(tokens: DataFrame, k: int | None = None) -> DataFrame:
    """Distinct tokens with count, rank (count descending, then token ascending; no shared
    ranks), ln(rank) and ln(count); with ``k``, only ranks up to k."""
    counts = token_counts(tokens)
    if k is not None:
        top = counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(
            Window.orderBy(F.col("count").desc(), F.col("token").asc())).cast("bigint"))
    else:
        ranked = global_rank(counts, [F.col("count").desc(), F.col("token").asc()])
    return ranked.select("token", "count", "rank", F.log("rank").alias("log_rank"),
                         F.log("count").alias("log_count"))


def train_word_vectors(sentences: DataFrame, column: str = "tokens", size: int = 100,
                       min_count: int = 5, window: int = 5, seed: int = 42,
                       partitions: int | None = None, max_iter: int = 1) -> DataFrame:
    """Word2Vec (skip-gram) vectors for every token occurring at least ``min_count`` times:
    ``(word, vector array<double>)``. Long sentences are cut into chunks of MLlib's maximum
    sentence length, never truncated."""
    n = partitions or max(1, int(sentences.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    w2v = Word2Vec(vectorSize=size, minCount=min_count, windowSize=window, seed=seed,
                   inputCol=column, outputCol="__vec", numPartitions=n, maxIter=max_iter)
    model = w2v.fit(sentences)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def stand_in_vectors(counts: DataFrame, embeddings: DataFrame, vec_col: str = "embedding",
                     id_col: str = "vec_id") -> DataFrame:
    """Pair tokens (ordered by count descending, then token) with embedding rows (ordered by
    id): the n-th token gets the n-th embedding, as doubles. Unpaired tokens, and tokens paired
    with a missing embedding, get none. Ids are ranked alone first: only as many embeddings as
    there are tokens are read in full."""
    by_id = [F.col(id_col).asc()]
    t = global_rank(counts, [F.col("count").desc(), F.col("token").asc()], "__r")
    last = global_rank(embeddings.select(id_col), by_id, "__r").where(F.col("__r") == t.count()).first()
    if last is not None:
        embeddings = embeddings.where(F.coalesce(F.col(id_col) <= last[id_col], F.lit(True)))
    e = global_rank(embeddings.select(id_col, vec_col), by_id, "__r")
    return (t.join(e, "__r").where(F.col(vec_col).isNotNull())
            .select(F.col("token").alias("word"),
                    F.transform(vec_col, lambda x: x.cast("double")).alias("vector")))


def lookup_vectors(vectors: DataFrame, words: Sequence[str]) -> dict[str, np.ndarray]:
    """The vectors of a few given words (bounded by the list), as numpy arrays."""
    rows = vectors.where(F.col("word").isin(list(words))).collect()
    return {r["word"]: np.asarray(r["vector"], dtype=np.float64) for r in rows
            if r["vector"] is not None and all(x is not None for x in r["vector"])}


def _cosine_expr(target: np.ndarray):
    t = [float(x) for x in target]
    tnorm = float(np.sqrt(np.dot(target, target)))
    lit = F.array(*[F.lit(x) for x in t])
    dot = F.aggregate(F.zip_with("vector", lit, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when((norm == 0) | F.lit(tnorm == 0.0), F.lit(0.0)).otherwise(dot / (norm * F.lit(tnorm)))


def similar_above(vectors: DataFrame, target: np.ndarray, threshold: float,
                  exclude: Sequence[str] = ()) -> DataFrame:
    """Words whose cosine similarity to ``target`` is strictly above ``threshold``. The target
    is a literal in the plan, so this is a single filtered scan."""
    sims = vectors.where(~F.col("word").isin(list(exclude))) if exclude else vectors
    return (sims.select("word", _cosine_expr(target).alias("similarity"))
            .where(F.col("similarity") > threshold))


def top_similar(vectors: DataFrame, targets: Mapping[str, np.ndarray], k: int,
                exclude: Mapping[str, Sequence[str]] | None = None,
                word_pattern: str | None = None) -> DataFrame:
    """For each named target vector, the ``k`` words with the highest cosine similarity (ties
    by word ascending), as ``(query, word, similarity, rank)``.

    Each partition computes the similarities of its words to all targets with one matrix
    product and keeps its own best ``k`` per target; the final ranking sees at most
    ``k x partitions`` rows per target.
    """
    names = list(targets)
    if not names:
        return vectors.sparkSession.createDataFrame([], "query string, word string, similarity double, rank int")
    mat = np.stack([targets[n] for n in names]).astype(np.float64)
    tnorm = np.linalg.norm(mat, axis=1)
    skip = {n: set((exclude or {}).get(n, ())) for n in names}
    src = vectors.where(F.col("word").rlike(word_pattern)) if word_pattern else vectors
    # Only vectors of the targets' dimension without missing components can be compared.
    src = src.where((F.size("vector") == mat.shape[1]) & F.forall("vector", lambda x: x.isNotNull()))

    def local_top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            words = pdf["word"].to_numpy()
            vec = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
            vnorm = np.linalg.norm(vec, axis=1)
            dots = vec @ mat.T
            denom = np.outer(vnorm, tnorm)
            with np.errstate(divide="ignore", invalid="ignore"):
                sims = np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), 0.0)
            out = []
            for j, name in enumerate(names):
                keep = np.array([w not in skip[name] for w in words], dtype=bool)
                idx = np.nonzero(keep)[0]
                if idx.size == 0:
                    continue
                order = np.lexsort((words[idx], -sims[idx, j]))[:k]
                sel = idx[order]
                out.append(pd.DataFrame({"query": name, "word": words[sel], "similarity": sims[sel, j]}))
            if out:
                yield pd.concat(out, ignore_index=True)

    partial = src.select("word", "vector").mapInPandas(
        local_top, "query string, word string, similarity double")
    w = Window.partitionBy("query").orderBy(F.col("similarity").desc(), F.col("word").asc())
    return (partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query", "word", "similarity", F.col("rank").cast("int").alias("rank")))
