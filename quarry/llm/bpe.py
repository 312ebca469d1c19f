"""Byte-pair encoding and decoding with a public word-level vocabulary.

Merges are applied in rank order: a priority queue holds the mergeable pairs of a word's symbols,
which form a doubly linked list; entries whose symbols have changed since are skipped when they
are popped. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from quarry.llm.batches import map_batches
from quarry.llm.chunks import ENCODED_SLICE, PieceEncoder, text_slices
from quarry.llm.columns import read_documents, text_of, tokenizer_path

VOCABULARY = "word_bpe_49k.json"
BITS = 24
LOW = (1 << BITS) - 1
GONE = -1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """A vocabulary file's tokenizer: lower case, words split by its pattern, byte symbols."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        # Pair of ids to rank and merged id, both packed into one number.
        self.merges = {self.vocab[a] << BITS | self.vocab[b]: rank << BITS | self.vocab[a + b]
                       for rank, (a, b) in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = regex.compile(pattern)
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Unicode versions differ in what is a letter, so the library itself normalizes and splits
        # what goes beyond Latin-1; its words come as byte symbols.
        self.library = Tokenizer.from_file(path)
        symbols = byte_symbols()
        self.byte = {c: b for b, c in enumerate(symbols)}
        self.inner = [self.vocab[c] for c in symbols]
        self.last = [self.vocab[c + (model["end_of_word_suffix"] or "")] for c in symbols]
        strings: list[str | None] = [None] * (max([*self.vocab.values(), *self.special.values()]) + 1)
        for token, i in [*self.vocab.items(), *self.special.items()]:
            strings[i] = token
        self.strings = pa.array(strings, pa.string())

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbouring symbols, lowest rank first and leftmost among equals."""
        rank_of, n = self.merges.get, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []
        for i in range(n - 1):
            pair = symbols[i] << BITS | symbols[i + 1]
            if (merge := rank_of(pair)) is not None:
                queue.append((merge, i, pair))
        heapify(queue)
        while queue:
            merge, i, pair = heappop(queue)
            j = after[i]
            if j >= n or symbols[i] << BITS | symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merge & LOW, GONE
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                pair = symbols[i] << BITS | symbols[k]
                if (merge := rank_of(pair)) is not None:
                    heappush(queue, (merge, i, pair))
            if (h := before[i]) >= 0:
                pair = symbols[h] << BITS | symbols[i]
                if (merge := rank_of(pair)) is not None:
                    heappush(queue, (merge, h, pair))
        return [s for s in symbols if s != GONE]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a text without white space."""
        ids: list[int] = []
        for part in self.apart.split(piece):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for raw in self.words_of(part):
                ids += self.merge([*map(self.inner.__getitem__, raw[:-1]), self.last[raw[-1]]])
        return ids

    def words_of(self, part: str) -> list[bytes]:
        if part and max(part) > "\xff":
            text = self.library.normalizer.normalize_str(part)
            return [bytes(map(self.byte.__getitem__, word))
                    for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return [word.encode() for word in self.word.findall(part.lower())]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids."""
        words = pa.ListArray.from_arrays(ids.offsets, self.strings.take(ids.values))
        return pc.binary_join(words, " ")


@cache
def _bpe(path: str) -> tuple[WordBpe, PieceEncoder]:
    bpe = WordBpe(path)
    return bpe, PieceEncoder(lambda found: [array("i", bpe.encode_piece(x)).tobytes() for x in found])


def encode_texts(df: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by its token ids; a null or empty text has none.

    ``path`` names a vocabulary file that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encode = _bpe(path)
        for batch in batches:
            for part in text_slices(batch, text, ENCODED_SLICE):
                found, edges = encode(part.column(text))
                lists = pa.ListArray.from_arrays(edges.astype(np.int32), found)
                yield pa.RecordBatch.from_arrays(
                    [lists if c == text else part.column(c) for c in part.schema.names],
                    [ids if c == text else c for c in part.schema.names])

    schema = StructType([StructField(ids, ArrayType(IntegerType())) if f.name == text else f
                         for f in df.schema])
    return map_batches(df, run, schema)


def decode_texts(df: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``: the vocabulary's strings for ``ids``, joined by spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, _ = _bpe(path)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                yield part.append_column(text, bpe.decode(part.column(ids)))

    return map_batches(df, run, StructType([*df.schema, StructField(text, StringType())]))


def document_tokens(spark: SparkSession, data_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = tokenizer_path(VOCABULARY, tokenizer_dir)
    docs = read_documents(spark, data_dir).select("doc_id", text_of().alias("text"))
    coded = decode_texts(encode_texts(docs, path), path)
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
