"""Token files: blocks of documents' token ids, entropy-coded with shared frequencies.

A static range asymmetric numeral system (rANS) codes the ids. All blocks use one table of
frequencies, counted over the whole corpus, and are otherwise independent: each holds whole
documents, its own coder states and a checksum, so any block can be decoded alone and in parallel.
Within a block the ids are dealt out to interleaved lanes that numpy codes side by side.

Files are Parquet, one row per block, written by Spark's own committer; rows and files are in
ascending ``doc_id`` order. ``part`` and ``first`` are the checkpoints: where in the token
stream a block starts. The frequencies lie beside the blocks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.llm.batches import map_batches
from quarry.llm.chunks import ENCODED_SLICE, PieceEncoder, text_slices
from quarry.llm.columns import read_documents, text_of, tokenizer_path
from quarry.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
END = 1
#: Pieces of ASCII and Latin-1 characters without apostrophes or the signs of special tokens, and
#: their words once lower-cased: letters, single digits, runs of other signs.
LATIN = re.compile("[!-&(-;=-{}~À-ÖØ-öø-ÿ]+")
LATIN_WORD = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
PRECISION = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
MASK = np.uint64((1 << PRECISION) - 1)
BITS = np.uint64(PRECISION)
BLOCK_TOKENS = 1 << 18
_DOCUMENTS = ("part int, seq int, first long, doc_ids binary, missing binary, lengths binary, "
              "n_tokens long, checksum long, ")
PACKED = _DOCUMENTS + "ids binary"
BLOCK = _DOCUMENTS + "lanes int, states binary, words binary"


class Frequencies:
    """Counts scaled to a power of two, every counted id keeping at least 1."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        total, size = int(counts.sum()), 1 << PRECISION
        if len(ids) > size:
            raise ValueError(f"more than {size} distinct token ids")
        scaled = np.maximum(1, counts * (size - len(ids)) // max(total, 1)).astype(np.int64)
        if len(ids):
            scaled[np.argmax(scaled)] += size - scaled.sum()
        self.ids = ids
        self.freq = scaled.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(scaled)[:-1]]).astype(np.uint64)
        self.place = np.zeros(int(ids.max(initial=-1)) + 1, np.int64)
        self.place[ids] = np.arange(len(ids))
        self.slot = np.repeat(np.arange(len(ids)), scaled)


def lanes_for(n: int) -> int:
    return int(min(2048, max(1, n // 128)))


def encode_ids(ids: np.ndarray, f: Frequencies) -> tuple[int, np.ndarray, np.ndarray]:
    """Lane count, final state of each lane, and the words that the lanes gave off."""
    at, lanes = f.place[ids], lanes_for(len(ids))
    freq, start = f.freq[at], f.start[at]
    state, words = np.full(lanes, LOW, np.uint64), []
    for a in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        fr, st = freq[a:a + lanes], start[a:a + lanes]
        x = state[:len(fr)]
        full = x >= fr << np.uint64(63 - PRECISION)
        if full.any():
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> WORD, x)
        whole = x // fr
        state[:len(fr)] = (whole << BITS) + (x - whole * fr) + st
    return lanes, state, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)


def decode_ids(n: int, lanes: int, states: np.ndarray, words: np.ndarray,
               f: Frequencies) -> np.ndarray:
    out, state, used = np.empty(n, np.int64), states.copy(), 0
    for a in range(0, n, lanes):
        x = state[:min(lanes, n - a)]
        low = x & MASK
        at = f.slot[low]
        out[a:a + lanes] = at
        x = f.freq[at] * (x >> BITS) + low - f.start[at]
        empty = np.flatnonzero(x < LOW)
        x[empty] = x[empty] << WORD | words[used:used + len(empty)]
        used += len(empty)
        state[:len(x)] = x
    return f.ids[out].astype(np.uint32)


@cache
def _encoder(path: str) -> PieceEncoder:
    """The library's encoding, with a short way for pieces of plain Latin characters.

    Those need none of the library's normalizing and splitting by patterns, which take most of
    its time: their words are told apart here, and each word's last token is marked as its end.
    """
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    library, words = Tokenizer.from_file(path), Tokenizer.from_file(path)
    words.normalizer = normalizers.Sequence([])
    words.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    ends = np.zeros(library.get_vocab_size(), bool)
    ends[[i for token, i in library.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(found: list[str]) -> list[bytes]:
        split = [" ".join(LATIN_WORD.findall(x.lower())) if LATIN.fullmatch(x) else ""
                 for x in found]
        text = " ".join(filter(None, split))
        ids = np.array(words.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        after = np.cumsum([x.count(" ") + 1 for x in split if x], dtype=np.int64)
        stops = iter(((np.flatnonzero(ends[ids]) + 1) * 4)[after - 1].tolist())
        others = iter(library.encode_batch_fast(
            [x for x, plain in zip(found, split, strict=True) if not plain],
            add_special_tokens=False))
        raw, start, out = ids.tobytes(), 0, []
        for plain in split:
            if plain:
                stop = next(stops)
                out.append(raw[start:stop])
                start = stop
            else:
                out.append(np.array(next(others).ids, np.int32).tobytes())
        return out

    return PieceEncoder(encode)


def tokenized_blocks(docs: DataFrame, path: str, partitions: int) -> DataFrame:
    """Blocks of whole documents in ascending ``doc_id`` order, their ids only packed so far."""
    ordered = (docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id")
               .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(path), np.array([END], np.int32)
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        place = {"part": 0, "seq": 0, "first": 0}

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = place | {
                "doc_ids": np.array([d or 0 for d in doc_ids], np.int64).tobytes(),
                "missing": np.array([d is None for d in doc_ids]).tobytes(),
                "lengths": np.array(lengths, np.int64).tobytes(),
                "n_tokens": len(ids), "checksum": zlib.crc32(ids.astype("<u4").tobytes()),
                "ids": pack(ids)}
            place["seq"] += 1
            place["first"] += len(ids)
            for x in (doc_ids, lengths, held):
                x.clear()
            return pa.RecordBatch.from_pylist([row], _arrow_schema(PACKED))

        tokens = 0
        for batch in batches:
            for part in text_slices(batch, size=ENCODED_SLICE):
                place["part"] = part.column("part")[0].as_py()
                ids, edges = encode(part.column("text"))
                edges = edges.tolist()
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), edges[:-1], edges[1:],
                                        strict=True):
                    doc_ids.append(doc_id)
                    lengths.append(b - a + 1)
                    held += ids[a:b], end
                    tokens += b - a + 1
                    if tokens >= BLOCK_TOKENS:
                        tokens = 0
                        yield block()
        if held:
            yield block()

    return map_batches(ordered, run, PACKED)


def pack(ids: np.ndarray) -> bytes:
    """Ids in two bytes each if they fit, else four, compressed."""
    width = np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32
    return pa.compress(ids.astype(width).tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(packed), "zstd") as stream:
        raw = stream.read()
    return np.frombuffer(raw, f"u{len(raw) // n}")


def count_tokens(blocks: DataFrame) -> DataFrame:
    """``token, n`` over all blocks, end tokens included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, packed in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                found = np.bincount(unpack(packed, n), minlength=len(total))
                found[:len(total)] += total
                total = found
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["token", "n"])

    return (map_batches(blocks.select("n_tokens", "ids"), run, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def write_token_blocks(docs: DataFrame, path: str, out: str, partitions: int | None = None) -> None:
    """Encode ``doc_id, text`` and write ``out``/blocks and ``out``/frequencies.

    Each document's ids end with id 1; a null or empty text has only that. Null ids come first,
    and rows that repeat an id stay separate documents. Texts are tokenized once: their packed
    ids stay on the executors' disks until the frequencies are known, and are made again where an
    executor is lost. The frequency table has a row per token of the vocabulary at most, so it
    goes to every task.
    """
    spark = docs.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = tokenized_blocks(docs, path, n).persist(StorageLevel.DISK_ONLY)
    count_tokens(packed).write.parquet(f"{out}/frequencies")
    table = _frequencies(spark, out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = Frequencies(*table.value)
        for batch in batches:
            for row in batch.to_pylist():
                lanes, states, words = encode_ids(unpack(row.pop("ids"), row["n_tokens"]), f)
                row |= {"lanes": lanes, "states": states.tobytes(), "words": words.tobytes()}
                yield pa.RecordBatch.from_pylist([row], _arrow_schema(BLOCK))

    (map_batches(packed, run, BLOCK).write.option("compression", "none")
     .parquet(f"{out}/blocks"))
    packed.unpersist()


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


def _frequencies(spark: SparkSession, out: str):
    rows = spark.read.parquet(f"{out}/frequencies").orderBy("token").toPandas()
    return spark.sparkContext.broadcast((rows["token"].to_numpy(np.int64),
                                         rows["n"].to_numpy(np.int64)))


def read_token_blocks(spark: SparkSession, out: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` (little-endian unsigned 32-bit) of every document."""
    table = _frequencies(spark, out)
    blocks = spark.read.parquet(f"{out}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = Frequencies(*table.value)
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1).to_pylist()[0]
                ids = decode_ids(b["n_tokens"], b["lanes"], np.frombuffer(b["states"], np.uint64),
                                 np.frombuffer(b["words"], np.uint32), f)
                raw = ids.astype("<u4").tobytes()
                if zlib.crc32(raw) != b["checksum"]:
                    raise ValueError(f"damaged block {b['seq']} of part {b['part']}")
                lengths = np.frombuffer(b["lengths"], np.int64)
                ends = np.cumsum(lengths)
                docs = pa.array(np.frombuffer(b["doc_ids"], np.int64),
                                mask=np.frombuffer(b["missing"], bool))
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(b["offset"] + b["first"] + ends - lengths), pa.array(lengths),
                     pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends, lengths, strict=True)],
                              pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return map_batches(blocks.join(F.broadcast(offsets), "part"), run,
                       "doc_id long, start long, n_tokens long, ids binary")


def document_token_blocks(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token blocks, read them back, and digest each document's ids."""
    out = scratch_path(spark, "token-blocks")
    docs = read_documents(spark, data_dir).select("doc_id", text_of().alias("text"))
    write_token_blocks(docs, tokenizer_path(VOCABULARY, tokenizer_dir), out)
    return read_token_blocks(spark, out).select("doc_id", "start", "n_tokens",
                                                F.crc32("ids").alias("ids_crc32"))
