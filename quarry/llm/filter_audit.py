"""Show how the filters of a cleaning job interact: what each step removes in every order.

Each document fails some set of the filters; counting documents by that set is all that has to be
known about them. With n filters there are 2^n subsets that may be switched on, and the survivors
of each are found by a Gray-code walk: from one subset to the next a single filter is toggled,
each failure set keeps the number of its filters that are on, and documents join or leave the
survivors as that number reaches or leaves zero. Every step of every order is then the difference
between two stored states.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches
from quarry.llm.columns import GAP, read_documents, text_of
from quarry.session import stage_table

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")
_COUNTS = ("n", "good", "toxic")


def surviving(cells: np.ndarray) -> np.ndarray:
    """Sums of ``cells`` over the documents that pass each subset of the filters.

    Row f of ``cells`` holds counts of the documents that fail exactly the filters in the bits of
    f; row s of the result holds those of documents that fail none of the filters in s.
    """
    failure_sets = np.arange(len(cells))
    failing = np.zeros(len(cells), int)
    states = np.empty_like(cells)
    running, on = cells.sum(axis=0), 0
    states[0] = running
    for i in range(1, len(cells)):
        toggled = i & -i
        on ^= toggled
        fail = (failure_sets & toggled) > 0
        if on & toggled:
            running = running - cells[fail & (failing == 0)].sum(axis=0)
            failing[fail] += 1
        else:
            failing[fail] -= 1
            running = running + cells[fail & (failing == 0)].sum(axis=0)
        states[on] = running
    return states


def _steps(letters: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All orders of the filters; for each of their steps the filter's number and those before it."""
    orders = list(permutations(range(len(letters))))
    applied = np.array(orders)
    before = np.cumsum(1 << applied, axis=1) - (1 << applied)
    return ["".join(letters[f] for f in order) for order in orders], applied.ravel(), before.ravel()


def filter_steps(cells: DataFrame, letters: str) -> DataFrame:
    """What each step removes in every order of the filters, for each part of the documents.

    ``cells`` has ``part``, ``failed`` (bit i is set if filter ``letters[i]`` fails), and the
    counts ``n``, ``good`` and ``toxic`` of such documents, one row or more for each pair.
    """
    sums = cells.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    parts = sums.groupBy("part").agg(F.collect_list(F.struct("failed", *_COUNTS)).alias("cells"))
    orders, applied, before = _steps(letters)
    after, every = before | (1 << applied), (1 << len(letters)) - 1
    names = [name for name in orders for _ in letters]
    step = np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(orders))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.zeros((every + 1, len(_COUNTS)), np.int64)
                for cell in found:
                    counts[cell["failed"]] = [cell[c] for c in _COUNTS]
                states = surviving(counts)
                lost = states[before] - states[after]
                failing = states[0, 0] - states[1 << applied, 0]
                shapley = np.zeros(len(letters), np.int64)
                np.add.at(shapley, applied, lost[:, 0])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (
                    [part] * len(names), names, step, states[after, 0], lost[:, 0],
                    failing - lost[:, 0], states[every ^ (1 << applied), 0] - states[every, 0],
                    lost[:, 1], lost[:, 2], shapley[applied]))),
                    [c.split()[0] for c in STEPS.split(", ")])

    return map_batches(parts, run, STEPS)


def failure_cells(docs: DataFrame, filters: Mapping[str, Column], copies_of: Column) -> DataFrame:
    """Count documents by part and by the set of filters they fail, for ``filter_steps``.

    ``docs`` has ``doc_id``, ``part``, ``good`` and ``toxic`` (0 or 1), and what the filters read.
    The filters' columns are true for documents that fail. One more filter, the last, fails
    documents whose ``copies_of`` value a document with a smaller id has too. One document of
    each group of copies passes it, so copies are counted without being brought together: all
    documents, less one of each group. A null id is the smallest; of rows that repeat an id and
    its value, one passes.
    """
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())),
                 F.lit(0))
    marked = stage_table(docs.select("doc_id", "part", "good", "toxic", failed.alias("failed"),
                                     copies_of.alias("content")), "failed-filters")
    counts = [F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    copy = 1 << len(filters)
    every = marked.groupBy("part", "failed").agg(*counts)
    first = (marked.groupBy("content")
             .agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first"))
             .groupBy("first.part", "first.failed")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("first.good").alias("good"),
                  F.sum("first.toxic").alias("toxic")))
    as_copies = F.col("failed") + copy
    return (every.withColumn("failed", as_copies).unionByName(first).unionByName(
        first.select("part", as_copies.alias("failed"), *[(-F.col(c)).alias(c) for c in _COUNTS])))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters interact, by language: A few words, B few distinct words, C many capitals,
    D signs of markup or code, E a copy of an earlier document.

    ``good_lost`` and ``toxic_lost`` count removed documents with these labels; a document without
    a label, or with a null one, has neither.
    """
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id")
              .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                   F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    words = F.array_remove(F.split("text", GAP), "")
    docs = (read_documents(spark, data_dir)
            .select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_of().alias("text"))
            .select("doc_id", "part", F.size(words).alias("words"),
                    F.size(F.array_distinct(words)).alias("distinct"),
                    F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"),
                    F.length("text").alias("length"), F.rlike("text", F.lit("[#$%&*|]")).alias("signs"),
                    F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("content"))
            .join(labels, "doc_id", "left").na.fill(0, ["good", "toxic"]))
    filters = {"A": F.col("words") < 200, "B": 100 * F.col("distinct") < 50 * F.col("words"),
               "C": 100 * F.col("capitals").cast("long") > 3 * F.col("length").cast("long"),
               "D": F.col("signs")}
    return filter_steps(failure_cells(docs, filters, F.col("content")), "".join([*filters, "E"]))
