"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors, searched for by exact cosine in two ways. Over the words that mark toxic
examples, a text's nearest examples lie in an inverted index of blocks that know each term's largest
weight, so blocks that cannot hold a nearer example are skipped. Over all words, every example that
the text is nearly a copy of counts too, be it toxic or not. (The nearest by all words that are no
copies share a text's subject, which says nothing of its tone.)

The examples found vote, each with the square of its similarity, and are returned as evidence. What
share of votes means what chance of being toxic is learned from the examples themselves, each
scored by the others.

A word marks toxic examples only if its likelihood ratio makes chance an unlikely reason, since such
a word would find just the examples it was chosen for. The more words there are, the higher a ratio
chance reaches, so the limit rises with their number. It must also make toxic texts much likelier:
among many examples, common words with next to no bearing on tone pass the ratio too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches
from quarry.llm.chunks import text_slices
from quarry.llm.columns import in_training_part, read_documents
from quarry.llm.example_copies import CopyIndex, Vocabulary, hashes
from quarry.session import stage_table

#: Labelled rows the classifier is fitted on at most, those with the smallest hash of the id.
EXAMPLES = 40_000
#: Words that mark toxic examples, at most.
TERMS = 5_000
#: How many times likelier a marking word makes a toxic text, at least.
LIFT = 1.5
NEIGHBOURS = 15
#: Weight of the overall toxic share beside the votes.
PRIOR = 0.2
THRESHOLD = 0.7
BLOCK = 64
#: ASCII characters other than letters separate words.
_GAPS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words, in UTF-8."""
    return (text or "").lower().encode().translate(_GAPS).split()


def _count_words(examples: DataFrame) -> DataFrame:
    """``word, toxic, n``: documents with the word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic")),
                                   strict=True):
                found.update((w, toxic) for w in set(words_of(text)))
            yield from _rows(found, flush=len(found) > 500_000)
        yield from _rows(found, flush=True)

    def _rows(found: Counter, flush: bool) -> Iterator[pa.RecordBatch]:
        if flush and found:
            words, toxic = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode() for w in words], pa.string()), pa.array(toxic, pa.int32()),
                 pa.array(found.values(), pa.int64())], ["word", "toxic", "n"])
            found.clear()

    return (map_batches(examples.select("text", F.col("toxic").cast("int").alias("toxic")), run,
                        "word string, toxic int, n long")
            .groupBy("word").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
                                 F.sum("n").alias("n")))


def marking_words(total: Mapping[str, int], counts: DataFrame) -> dict[bytes, float]:
    """Words over-represented in toxic examples, by likelihood ratio, with their IDF.

    ``total``: the number of examples ``n`` and of ``toxic`` ones; ``counts``: both for each word.
    """
    if not total["toxic"] or total["toxic"] == total["n"]:
        return {}
    share = total["toxic"] / total["n"]
    a, b = F.col("toxic"), F.col("n") - F.col("toxic")
    part = lambda seen, p: F.when(seen > 0, seen * F.log(seen / (F.col("n") * p))).otherwise(0.0)
    ratio = 2 * (part(a, share) + part(b, 1 - share))
    # Of so many words, chance lifts about one above this ratio.
    least = 2 * float(np.log(max(counts.count(), 2)))
    # Where most examples are toxic, no share can reach the lift; half of the way to 1 will do.
    high = min(LIFT * share, (1 + share) / 2)
    rows = (counts.where((a >= F.col("n") * high) & (ratio >= least))
            .orderBy(ratio.desc(), "word").limit(TERMS).collect())
    return {r["word"].encode(): float(np.log(1 + total["n"] / r["n"])) for r in rows}


def marks(counts: Mapping[bytes, int], idf: dict[bytes, float],
          place: dict[bytes, int]) -> dict[int, float]:
    """Unit TF-IDF vector over the marking words; empty if the text has none."""
    weights = {place[w]: (1 + np.log(counts[w])) * idf[w] for w in counts if w in idf}
    length = np.sqrt(sum(x * x for x in weights.values()))
    return {t: x / length for t, x in weights.items()}


def rising_rates(scores: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and the toxic share at each: the non-decreasing function nearest to the labels."""
    levels, at = np.unique(scores, return_inverse=True)
    blocks: list[tuple[float, float, float, float]] = []
    for level, hits, n in zip(levels, np.bincount(at, toxic), np.bincount(at), strict=True):
        first = level
        while blocks and blocks[-1][2] * n >= hits * blocks[-1][3]:
            first, _, more, others = blocks.pop()
            hits, n = hits + more, n + others
        blocks.append((first, level, hits, n))
    return (np.array([x for a, b, _, _ in blocks for x in (a, b)]),
            np.array([hits / n for _, _, hits, n in blocks for _ in range(2)]))


class ExampleIndex:
    """Examples in blocks, with each term's postings and its largest weight per block."""

    def __init__(self, idf: dict[bytes, float], examples: list[tuple[int, int, dict[int, float]]],
                 copies: CopyIndex | None = None):
        """``examples``: id, label and vector over the marking words ``idf`` of each; ``copies``
        holds them in the same order. Scores are shares of votes until ``calibrate`` is called."""
        self.copies = copies
        self.every = np.array([x[:2] for x in examples], np.int64).reshape(-1, 2)
        self.idf, self.place = idf, {w: i for i, w in enumerate(idf)}
        labels = np.array([toxic for _, toxic, v in examples])
        self.base = float(labels.mean()) if len(labels) else 0.0
        without = np.array([toxic for _, toxic, v in examples if not v])
        #: Votes for texts with no marking word: the toxic share among such examples.
        self.unmarked = float((without.sum() + PRIOR * self.base) / (len(without) + PRIOR))
        # Examples with the same strongest term lie together, which keeps block bounds tight.
        marked = sorted((x for x in examples if x[2]),
                        key=lambda x: (max(x[2], key=lambda t: (x[2][t], t)), x[0]))
        self.ids = np.array([x[0] for x in marked], np.int64)
        self.toxic = np.array([x[1] for x in marked], np.float64)
        self.blocks = -(-len(marked) // BLOCK)
        at: dict[int, list] = {}
        for i, (_, _, weights) in enumerate(marked):
            for term, x in weights.items():
                at.setdefault(term, []).append((i, x))
        self.postings = {}
        for term, found in at.items():
            docs, weights = (np.array(x) for x in zip(*found, strict=True))
            bounds = np.zeros(self.blocks)
            np.maximum.at(bounds, docs // BLOCK, weights)
            edges = np.searchsorted(docs, np.arange(self.blocks + 1) * BLOCK)
            self.postings[term] = docs % BLOCK, weights, bounds, edges
        self.votes = self.rates = np.array([0.0, 1.0])
        self._sent: tuple[str, Broadcast] | None = None

    def send(self, context: SparkContext) -> Broadcast:
        """The index as the executors have it, sent once per application. It gives shares of votes;
        what ``calibrate`` learns later is not in it."""
        if self._sent is None or self._sent[0] != context.applicationId:
            self._sent = None
            self._sent = context.applicationId, context.broadcast(self)
        return self._sent[1]

    def calibrate(self, votes: np.ndarray, toxic: np.ndarray) -> None:
        """Learn what share of votes means what chance, from texts with known labels."""
        if len(votes):
            self.votes, self.rates = rising_rates(votes, toxic)

    def judge(self, text: str | None, own: int | None = None) -> tuple[float, list[int]]:
        """Toxic share of the votes, and the ids of the three nearest examples, copies first.
        The example with the id ``own`` takes no part."""
        counts = Counter(words_of(text))
        marked, near = self.nearest(marks(counts, self.idf, self.place),
                                    NEIGHBOURS + (own is not None))
        prior = self.base if len(marked) else self.unmarked
        found = [(-1, i, toxic, x) for i, toxic, x in
                 zip(self.ids[marked].tolist(), self.toxic[marked], near, strict=True)
                 if i != own][:NEIGHBOURS]
        if self.copies:
            at, near = self.copies.copies(counts)
            found += [(-2 - x, i, toxic, x) for (i, toxic), x in
                      zip(self.every[at].tolist(), near.tolist(), strict=True) if i != own]
        votes = sum(x * x for *_, x in found)
        hits = sum(x * x * toxic for *_, toxic, x in found)
        nearest = dict.fromkeys(i for _, i, *_ in sorted(found, key=lambda x: (x[0], -x[3], x[1])))
        return float((hits + PRIOR * prior) / (votes + PRIOR)), list(nearest)[:3]

    def nearest(self, query: dict[int, float], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples that share a term, ties to the
        earlier position."""
        terms = [(x, *self.postings[t]) for t, x in query.items() if t in self.postings]
        if not terms:
            return np.zeros(0, np.int64), np.zeros(0)
        bounds = sum(x * most for x, _, _, most, _ in terms)
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.lexsort((np.arange(self.blocks), -bounds)):
            if bounds[block] <= 0 or len(found) == k and bounds[block] < scores[-1] - 1e-9:
                break
            dense = np.zeros(BLOCK)
            for x, docs, weights, _, edges in terms:
                a, b = edges[block], edges[block + 1]
                dense[docs[a:b]] += x * weights[a:b]
            near = np.flatnonzero(dense)
            found = np.concatenate([found, block * BLOCK + near])
            scores = np.concatenate([scores, dense[near]])
            order = np.lexsort((found, -scores.round(9)))[:k]
            found, scores = found[order], scores[order]
        return found, scores

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Chance that the text is toxic, and the ids of the three nearest examples."""
        votes, found = self.judge(text)
        return float(np.interp(votes, self.votes, self.rates)), found


def _example_vectors(examples: DataFrame, idf: dict[bytes, float], words: Vocabulary) -> pa.Table:
    """Id, label and both vectors of each example, made by the executors."""
    shared = examples.sparkSession.sparkContext.broadcast(
        (idf, {w: i for i, w in enumerate(idf)}, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, place, words = shared.value
        for batch in batches:
            for part in text_slices(batch):
                counts = [Counter(words_of(t)) for t in part.column("text").to_pylist()]
                marked = [marks(c, idf, place) for c in counts]
                whole = [words.vector(c) for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("toxic"),
                     pa.array([list(v) for v in marked], pa.list_(pa.int32())),
                     pa.array([list(v.values()) for v in marked], pa.list_(pa.float64())),
                     pa.array([t for t, _ in whole], pa.list_(pa.int32())),
                     pa.array([w for _, w in whole], pa.list_(pa.float32()))],
                    ["doc_id", "toxic", "marks", "mark_weights", "terms", "weights"])

    found = map_batches(examples, run, "doc_id long, toxic int, marks array<int>, "
                        "mark_weights array<double>, terms array<int>, weights array<float>").toArrow()
    shared.destroy()
    return found


def _vocabulary(counts: DataFrame, examples: int) -> Vocabulary:
    """The words of ``counts``; the executors hash them, so only numbers reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes(words).view(np.int64)), batch.column("n")], ["hash", "n"])

    found = map_batches(counts.select("word", "n"), run, "hash long, n long").toArrow()
    return Vocabulary(found["hash"].to_numpy().view(np.uint64), found["n"].to_numpy(), examples)


def _index_examples(examples: DataFrame, idf: dict[bytes, float], words: Vocabulary) -> ExampleIndex:
    found = _example_vectors(examples, idf, words)
    marked = [dict(zip(*x, strict=True)) for x in
              zip(found["marks"].to_pylist(), found["mark_weights"].to_pylist(), strict=True)]
    labelled = list(zip(found["doc_id"].to_pylist(), found["toxic"].to_pylist(), marked, strict=True))
    terms, weights = found["terms"].combine_chunks(), found["weights"].combine_chunks()
    del found  # The vectors are large; one copy of them is enough.
    return ExampleIndex(idf, labelled, CopyIndex(
        words, terms.flatten().to_numpy(), weights.flatten().to_numpy(),
        terms.value_lengths().to_numpy().astype("int64")))


def _left_out_votes(examples: DataFrame, index: ExampleIndex) -> tuple[np.ndarray, np.ndarray]:
    """Each example's share of votes from the others, and its label."""
    shared = index.send(examples.sparkSession.sparkContext)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                votes = [shared.value.judge(t, i)[0] for i, t in
                         zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(),
                             strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(votes, pa.float64()), part.column("toxic")], ["votes", "toxic"])

    found = map_batches(examples, run, "votes double, toxic int").toArrow()
    return found["votes"].to_numpy(), found["toxic"].to_numpy()


def learn_toxicity(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> ExampleIndex:
    """Fit on at most ``limit`` rows of ``labels`` (``doc_id, toxic``) and their texts.

    Labels that are null or lack a document are left out; of repeated ones the largest counts.
    Equal texts are one example, so copies make no word seem to mark toxic texts.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(limit))
    # At most ``limit`` pairs of numbers, so they go to every task and no text is shuffled.
    examples = stage_table(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").cast("int").alias("toxic")), "examples")
    total = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    counts = stage_table(_count_words(examples), "word-counts")
    idf = marking_words(total, counts)
    index = _index_examples(examples, idf, _vocabulary(counts, total["n"]))
    index.calibrate(*_left_out_votes(examples, index))
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id, score, evidence`` of every row of ``doc_id, text``.

    A null or empty text, like any without a marking word that copies no example, gets the toxic
    share of such examples and no evidence. Without examples every score is 0.
    """
    shared, votes, rates = index.send(docs.sparkSession.sparkContext), index.votes, index.rates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [shared.value.judge(t) for t in part.column("text").to_pylist()]
                scores = np.interp([share for share, _ in found], votes, rates)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores, pa.float64()),
                     pa.array([e for _, e in found], pa.list_(pa.int64()))],
                    ["doc_id", "score", "evidence"])

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, score double, evidence array<long>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    index = learn_toxicity(docs, labels.where(in_training_part(F.col("doc_id"))))
    return score_toxicity(docs, index).select(
        "doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
