"""Prepare a text corpus for training: from raw documents to token ids.

``run`` applies the stages to a ``documents`` table in order; each stage's result is written as
Parquet and read again by the next, so a stage can be inspected or resumed on its own. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import VOCABULARY, encode_texts
from quarry.llm.columns import read_documents, text_of, tokenizer_path
from quarry.llm.language_id import documents_in_known_languages
from quarry.llm.mixing import mixed_documents
from quarry.llm.near_duplicates import documents_without_near_duplicates
from quarry.llm.repeated_text import documents_without_repeats
from quarry.session import stage_table

#: Percent of their shingles that near copies share at least.
NEAR_COPY = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no language of the corpus."""
    return documents_in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return documents_without_near_duplicates(docs, NEAR_COPY)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has."""
    return documents_without_repeats(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents source by source to the mix's word budgets, some twice."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs.select("doc_id", "lang", "source", text_of().alias("text")),
                        tokenizer_path(VOCABULARY)).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-text removal", cut_repeats),
    ("source mixing", mix_by_source),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
