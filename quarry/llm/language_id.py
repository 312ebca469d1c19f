"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of character 4-grams, learned from labelled
documents. A text gets the language whose model has the lowest cross-entropy per character; it
is rejected if even that is far above what the language's own texts show.

Text is lower-cased and every run of other characters than letters becomes one space. A 4-gram
is one 64-bit number (16 bits a character). Each order of the model is a sorted array of grams
with one column of log probabilities per language, looked up by binary search. The models hold
every gram of the labelled texts, so they grow with these and must fit the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from quarry.llm.batches import map_batches
from quarry.llm.chunks import text_slices
from quarry.llm.columns import in_training_part, read_documents

ORDER = 4
DISCOUNT = 0.75
#: Nats per character above a language's usual cross-entropy at which a text is rejected.
MARGIN = 1.0
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and single spaces (0) of all texts in one array, and each one's text number."""
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    letter = _letters()[codes]
    after = np.zeros_like(letter)
    after[1:] = letter[:-1] & (owner[1:] == owner[:-1])
    keep = letter | after
    return np.where(letter, codes & 0xFFFF, 0)[keep].astype(np.uint64), owner[keep]


def grams(chars: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The 4-gram that ends at each character; before a text's start there are spaces."""
    out = chars.copy()
    for back in range(1, ORDER):
        same = owner[back:] == owner[:-back]
        out[back:] |= np.where(same, chars[:-back], 0).astype(np.uint64) << np.uint64(16 * back)
    return out


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all texts of ``text, lang``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            for part in text_slices(batch):
                chars, owner = characters(part.column("text").to_pylist())
                found = grams(chars, owner)
                names = part.column("lang").dictionary_encode()
                language = names.indices.to_numpy()[owner]
                for i, name in enumerate(names.dictionary.to_pylist()):
                    parts = held.setdefault(name, [])
                    parts.append(np.unique(found[language == i], return_counts=True))
                    if len(parts) > 8:
                        parts[:] = [merged(parts)]
        for name, parts in held.items():
            keys, n = merged(parts)
            for a in range(0, len(keys), 1 << 16):
                part = keys[a:a + (1 << 16)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(part), pa.string()), pa.array(part),
                     pa.array(n[a:a + (1 << 16)])], ["lang", "gram", "n"])

    return (map_batches(docs.select("text", "lang"), run, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class LanguageModels:
    """Kneser-Ney models of several languages over shared, sorted gram tables."""

    def __init__(self, languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        """``lang`` (position in ``languages``), ``gram`` and ``n``: counts of 4-grams."""
        self.languages = languages
        size = len(languages)
        keys, at = np.unique(gram, return_inverse=True)
        counts = np.zeros((len(keys), size))
        counts[at, lang] = n
        orders = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):
            # Lower orders count the distinct characters seen before a gram.
            mask = np.uint64((1 << 16 * order) - 1)
            keys, at = np.unique(orders[-1][0] & mask, return_inverse=True)
            types = np.zeros((len(keys), size))
            np.add.at(types, at, orders[-1][1] > 0)
            orders.append((keys, types))
        self.tables, self.contexts = [], []
        base = np.full(size, 1.0 / max(1, len(orders[-1][0])))
        for order, (keys, counts) in enumerate(orders[::-1], 1):
            context, at = np.unique(keys >> np.uint64(16), return_inverse=True)
            total, types = np.zeros((2, len(context), size))
            np.add.at(total, at, counts)
            np.add.at(types, at, counts > 0)
            some = np.maximum(total, 1)
            back = np.where(total > 0, DISCOUNT * types / some, 1.0)
            lower = (np.exp(self.log_probability(keys & np.uint64((1 << 16 * (order - 1)) - 1),
                                                 order - 1)) if order > 1 else base)
            p = np.maximum(counts - DISCOUNT, 0) / some[at] + back[at] * lower
            self.tables.append((keys, np.log(p).astype(np.float32)))
            self.contexts.append((context, np.log(back).astype(np.float32)))
            self.base = np.log(base).astype(np.float32)
        weight = orders[0][1]
        every, logs = weight.sum(0).clip(1), self.tables[-1][1]
        self.usual = -(weight * logs).sum(0) / every
        self.spread = np.sqrt((weight * (logs + self.usual) ** 2).sum(0) / every)

    def log_probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each gram's last character, one column per language."""
        if order == 0:
            return np.broadcast_to(self.base, (len(keys), len(self.languages)))
        known, logs = self.tables[order - 1]
        at = np.searchsorted(known, keys).clip(max=max(len(known) - 1, 0))
        out = logs[at] if len(known) else np.zeros((len(keys), len(self.languages)), np.float32)
        new = np.flatnonzero(known[at] != keys) if len(known) else np.arange(len(keys))
        if len(new):
            rest = keys[new]
            out[new] = self.log_probability(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            contexts, back = self.contexts[order - 1]
            context = rest >> np.uint64(16)
            at = np.searchsorted(contexts, context).clip(max=max(len(contexts) - 1, 0))
            seen = contexts[at] == context if len(contexts) else np.zeros(len(new), bool)
            out[new[seen]] += back[at[seen]]
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and rejection of each text."""
        chars, owner = characters(texts)
        size = np.bincount(owner, minlength=len(texts))
        total = np.zeros((len(texts), len(self.languages)))
        if len(chars):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            total[owner[starts]] = np.add.reduceat(
                self.log_probability(grams(chars, owner)), starts, dtype=np.float64)
        best = total.argmax(1)
        rows, some = np.arange(len(texts)), size > 0
        score = np.where(some, 1 / np.exp(total - total[rows, best][:, None]).sum(1), 0.0)
        entropy = -total[rows, best] / size.clip(1)
        limit = self.usual[best] + MARGIN + 4 * self.spread[best] / np.sqrt(size.clip(1))
        names = [self.languages[b] if s else UNKNOWN for b, s in zip(best, some, strict=True)]
        return names, score, ~some | (entropy > limit)


def learn_languages(docs: DataFrame) -> LanguageModels | None:
    """Models of every language in ``text, lang``; None if no row has both a letter and a name."""
    counts = count_grams(docs.where("text is not null and lang is not null"))
    table = counts.toPandas()
    if table.empty:
        return None
    names = table["lang"].astype("category").cat
    return LanguageModels(names.categories.tolist(), names.codes.to_numpy(np.int64),
                          table["gram"].to_numpy(np.int64).view(np.uint64), table["n"].to_numpy())


def identify_languages(docs: DataFrame, models: LanguageModels | None,
                       prefix: str = "") -> DataFrame:
    """Add ``lang_pred, lang_score, rejected`` to ``docs``, replacing columns of these names.

    A text that is null or has no letter is ``und``, with score 0, and rejected; so is every text
    if no language was learned. ``lang_score`` is the probability of the language among those
    known; of equally likely ones the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    added = [prefix + c for c in ("lang_pred", "lang_score", "rejected")]
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text").to_pylist()
                n = len(texts)
                found = (shared.value.predict(texts) if shared.value
                         else ([UNKNOWN] * n, np.zeros(n), np.ones(n, bool)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *map(pa.array, found)], [*part.schema.names, *added])

    kinds = StringType(), DoubleType(), BooleanType()
    return map_batches(docs, run, StructType([
        *docs.schema, *map(StructField, added, kinds)]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models learned from two thirds of the labelled ones."""
    docs = read_documents(spark, data_dir)
    models = learn_languages(docs.where(in_training_part(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), models).select(
        "doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"), "rejected")


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in no language that their labels teach."""
    own = "_" * max(map(len, docs.columns))  # a prefix that no column has
    return identify_languages(docs, learn_languages(docs), own).where(
        ~F.col(f"{own}rejected")).select(*[F.col(f"`{c}`") for c in docs.columns])
