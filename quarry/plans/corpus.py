"""Text corpus jobs over the received text lines: phrase line counts, tokens, corpus
statistics, a rank-frequency (Zipf) table, word vectors, and similarity queries.

Similarity queries use stand-in vectors: tokens ranked by frequency are paired with the rows
of an embeddings table ranked by id (see ``stand_in_vectors``), so the jobs run on any
``(word, vector)`` table, whether trained here or supplied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.columns import tokens
from quarry.operators import text
from quarry.session import scratch_path, stage_table
from quarry.sources.catalog import load_table

DEFAULT_PHRASES = ("data", "more", "the")
DEFAULT_QUERIES = ("data", "the", "more")
ALPHABETIC = "^[a-z]+$"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "text_lines")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every line with their positions."""
    return text.tokenize(_lines(spark, data_dir))


def phrase_line_counts(spark: SparkSession, data_dir: str,
                       phrases: Sequence[str] = DEFAULT_PHRASES) -> DataFrame:
    """Lines containing each phrase, reading the input as plain lines of text."""
    lines = _lines(spark, data_dir).select("value")
    return text.phrase_line_counts(lines, list(phrases))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and distinct token counts of the whole corpus."""
    return text.corpus_stats(line_tokens(spark, data_dir))


def word_frequencies(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Rank-frequency table of corpus tokens (all tokens, or ranks up to ``k``)."""
    return text.word_frequencies(line_tokens(spark, data_dir), k)


def word_vector_training(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         size: int = 100, min_count: int = 5, window: int = 5,
                         seed: int = 42) -> DataFrame:
    """Word2Vec vectors learned from the lines' token sequences, saved as a (word, vector)
    table and returned (read back)."""
    out_dir = out_dir or scratch_path(spark, "word_vectors")
    lines = _lines(spark, data_dir)
    sentences = lines.select(tokens("value").alias("tokens"))
    vecs = text.train_word_vectors(sentences, "tokens", size=size, min_count=min_count,
                                   window=window, seed=seed)
    vecs.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def stand_in_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus tokens paired with the embeddings table by rank, written once for several reads."""
    counts = text.token_counts(line_tokens(spark, data_dir))
    return stage_table(text.stand_in_vectors(counts, load_table(spark, data_dir, "embeddings")), "word-vectors")


def nearest_words(spark: SparkSession, data_dir: str, queries: Sequence[str] = DEFAULT_QUERIES,
                  k: int = 40) -> DataFrame:
    """For each query word with a vector, its ``k`` most similar other words."""
    vecs = stand_in_vectors(spark, data_dir)
    targets = text.lookup_vectors(vecs, queries)
    return text.top_similar(vecs, targets, k, exclude={q: [q] for q in targets})


def similar_tokens(spark: SparkSession, data_dir: str, query: str = "data",
                   threshold: float = 0.4) -> DataFrame:
    """Corpus words whose vector's similarity to ``query`` is above ``threshold``."""
    vecs = stand_in_vectors(spark, data_dir)
    target = text.lookup_vectors(vecs, [query]).get(query)
    if target is None:
        return spark.createDataFrame([], "word string, similarity double")
    return text.similar_above(vecs, target, threshold, exclude=[query])


def word_analogy(spark: SparkSession, data_dir: str, a: str = "data", b: str = "the",
                 c: str = "more", k: int = 5) -> DataFrame:
    """The ``k`` lower-case alphabetic words nearest to vec(a) - vec(b) + vec(c)."""
    vecs = stand_in_vectors(spark, data_dir)
    found = text.lookup_vectors(vecs, [a, b, c])
    if not all(w in found for w in (a, b, c)):
        return spark.createDataFrame([], "word string, similarity double, rank int")
    target = found[a] - found[b] + found[c]
    top = text.top_similar(vecs, {"analogy": target}, k, exclude={"analogy": [a, b, c]},
                           word_pattern=ALPHABETIC)
    return top.select("word", "similarity", "rank")
