"""Remove text that repeats a 50-byte string of an earlier document.

Equal strings are found by sorting suffixes, as in a suffix array, of which only the first 50
bytes matter. Suffixes are partitioned by a leading token that equal strings are sure to share:
the 16 bytes with the smallest hash among those within the 50. Neighbouring suffixes mostly have
the same token, so they travel together, as one stretch of text. Tokens are hashes and thus
spread evenly; evenly spaced splitters deal them out. A partition sorts its suffixes by multikey
quicksort, eight bytes at a time, and every run of equal ones names its smallest document.

Little text is moved. A first pass compares only hashes of the stretches: one that an earlier
document has too is repeated as a whole, and one whose token no other stretch has repeats nothing.
The rest, one copy of each, is sorted. A suffix never crosses the end of its document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from quarry.llm.batches import map_batches
from quarry.llm.chunks import text_slices
from quarry.llm.columns import read_documents, text_of
from quarry.llm.shingles import mix, span_hashes, text_bytes

LENGTH = 50
TOKEN = 16
_WORDS = (0, 8, 16, 24, 32, 40, 42)


def _word_at(raw: np.ndarray, offset: int, n: int) -> np.ndarray:
    """The eight bytes from each position, as one big-endian number."""
    return np.ndarray((n,), ">u8", raw, offset, (1,))


def stretches(raw: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one token: token, hash of the run's text, text number, and where the
    run's text starts and stops.

    ``edges`` are the texts' bounds in ``raw``; a suffix needs 50 bytes within its text.
    """
    n = len(raw) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    count = n + LENGTH - TOKEN
    padded = np.r_[raw, np.zeros(8, np.uint8)]
    least = mix(_word_at(padded, 0, count).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                + _word_at(padded, 8, count).astype(np.uint64))
    covered = 1
    while covered < LENGTH - TOKEN + 1:  # the smallest of so many hashes from each position
        step = min(covered, LENGTH - TOKEN + 1 - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    whole = owner[:n] == owner[LENGTH - 1:]
    new = np.r_[True, (least[1:] != least[:-1]) | (owner[1:n] != owner[:n - 1])] & whole
    first = np.flatnonzero(new)
    sizes = np.add.reduceat(whole, first) if len(first) else first
    stop = first + sizes + LENGTH - 1
    # Forty bits of the token and 48 of the text: short numbers make a smaller shuffle, and texts
    # are only taken for equal if both agree.
    return ((least[first] >> np.uint64(24)).astype(np.int64),
            (span_hashes(raw, first, stop) >> np.uint64(16)).astype(np.int64),
            owner[first], first, stop)


def _compared_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id, whole, part``: hashes of each document's stretches that an earlier document has,
    and of those that have to be compared with others of the same token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                token, content, owner, _, _ = stretches(*text_bytes(part.column("text")))
                ids = part.column("doc_id").to_numpy()[owner]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (ids, token, content))),
                                                 ["doc_id", "token", "content"])

    token, same = Window.partitionBy("token"), Window.partitionBy("token", "content")
    found = (map_batches(docs, run, "doc_id long, token long, content long")
             .repartition("token").withColumn("first", F.min("doc_id").over(same))
             .withColumn("low", F.min("content").over(token))
             .withColumn("high", F.max("content").over(token)))
    whole = F.col("first") < F.col("doc_id")
    return (found.where(whole | (F.col("low") < F.col("high"))).groupBy("doc_id")
            .agg(F.collect_list(F.when(whole, F.col("content"))).alias("whole"),
                 F.collect_list(F.when(~whole, F.col("content"))).alias("part")))


def _chosen(content: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Positions of the stretches whose hash is in their text's list."""
    bounds = np.searchsorted(owner, np.arange(len(lists) + 1))
    return np.concatenate([np.zeros(0, np.int64), *(
        a + np.flatnonzero(np.isin(content[a:b], x.values.to_numpy()))
        for a, b, x in zip(bounds[:-1], bounds[1:], lists, strict=True)
        if x.is_valid and len(x.values))])


def _stretches_to_sort(docs: DataFrame) -> DataFrame:
    """``token, doc_id, start, text`` of the stretches in each document's list ``__part``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                raw, edges = text_bytes(part.column("text"))
                token, content, owner, first, stop = stretches(raw, edges)
                at = _chosen(content, owner, part.column("__part"))
                data = raw.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token[at]), pa.array(part.column("doc_id").to_numpy()[owner[at]]),
                     pa.array((first[at] - edges[owner[at]]).astype(np.int32)),
                     pa.array([data[a:b] for a, b in zip(first[at], stop[at], strict=True)],
                              pa.binary())], ["token", "doc_id", "start", "text"])

    return map_batches(docs, run, "token long, doc_id long, start int, text binary")


def equal_suffixes(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number the suffixes of ``raw`` at positions ``at``: equal first 50 bytes, equal number.

    Multikey quicksort: suffixes are sorted by eight bytes, and only runs that are equal there
    but differ later are sorted by the next eight.
    """
    words = [_word_at(raw, o, len(raw) - o - 7)[at].astype(np.uint64) for o in _WORDS]
    group = np.zeros(len(at), np.int64)
    todo, named = np.arange(len(at)), 0
    for depth, word in enumerate(words):
        order = todo[np.lexsort((word[todo], group[todo])) if depth else np.argsort(word[todo])]
        new = np.r_[True, (word[order][1:] != word[order][:-1])
                    | (group[order][1:] != group[order][:-1])]
        run = np.cumsum(new) - 1
        group[order] = named + run
        named += int(run[-1]) + 1
        differs = np.zeros(len(order), bool)
        for later in words[depth + 1:]:
            differs[1:] |= later[order][1:] != later[order][:-1]
        mixed = np.zeros(int(run[-1]) + 1, bool)
        mixed[run[differs & ~new]] = True
        todo = order[mixed[run]]
        if not len(todo):
            break
    return group


def _repeats(stretched: DataFrame) -> DataFrame:
    """``doc_id, spans``: the byte ranges that repeat an earlier document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Distinct suffixes of the last token so far, and the smallest document of each.
        last, seen, seen_docs = None, np.zeros(0, np.uint8), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens, docs = batch.column("token").to_numpy(), batch.column("doc_id").to_numpy()
            if tokens[0] != last:
                seen, seen_docs = seen[:0], seen_docs[:0]
            raw, edges = text_bytes(batch.column("text"))
            sizes = np.diff(edges) - LENGTH + 1
            row = np.repeat(np.arange(len(sizes)), sizes)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            old = len(seen_docs)
            at = np.r_[np.arange(old) * LENGTH, len(seen) + edges[row] + nth]
            every = np.r_[seen, raw, np.zeros(8, np.uint8)]
            doc = np.r_[seen_docs, docs[row]]
            group = equal_suffixes(every, at)
            least = np.full(int(group.max()) + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, group, doc)
            found = np.flatnonzero(least[group[old:]] < doc[old:])
            if len(found):
                r, p = row[found], batch.column("start").to_numpy()[row[found]] + nth[found]
                new = np.r_[True, (r[1:] != r[:-1]) | (p[1:] != p[:-1] + 1)]
                stop = np.r_[np.flatnonzero(new)[1:], len(p)] - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[r[new]]), pa.array(p[new].astype(np.int32)),
                     pa.array((p[stop] + LENGTH).astype(np.int32))], ["doc_id", "start", "stop"])
            kept = np.r_[np.full(old, tokens[0] == tokens[-1]), tokens[row] == tokens[-1]]
            kept = np.flatnonzero(kept)
            _, one = np.unique(group[kept], return_index=True)
            one = kept[one]
            last, seen_docs = tokens[-1], least[group[one]]
            seen = every[at[one][:, None] + np.arange(LENGTH)].ravel()

    ordered = stretched.repartition("token").sortWithinPartitions("token", "doc_id")
    return (map_batches(ordered, run, "doc_id long, start int, stop int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal ranges covered by overlapping or touching ones."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.r_[True, starts[1:] > reach[:-1]] if len(starts) else np.zeros(0, bool)
    return starts[new], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(reach) - 1]] if len(
        starts) else reach


def _to_characters(raw: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Start and end of each kept piece, moved inwards where a cut has split a character."""
    inside = np.r_[(raw & 0xC0) == 0x80, False]
    for column, step in ((0, 1), (1, -1)):
        for _ in range(3):  # a character has at most three bytes after its first
            cuts[:, column] += step * inside[cuts[:, column]]
    return cuts


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes) and ``spans`` (what was removed) added.

    A byte goes if a 50-byte string that covers it also starts in a document with a smaller
    ``doc_id``. Strings are judged on the texts given, not on what is left of them. Null texts
    count as empty. Rows without an id are kept whole and compared with nothing; rows that
    repeat an id do not count as earlier than each other, and what is removed from one is
    removed from all, so their texts should be equal. With ``whole_characters``, what a cut
    leaves of a character is not kept.
    """
    texts = docs.select("doc_id", text_of().alias("text")).where("doc_id is not null")
    compared = _compared_stretches(texts)
    # Both uses of this join read the same columns, so Spark shuffles texts and lists once.
    listed = docs.join(compared.select("doc_id", F.col("whole").alias("__whole"),
                                       F.col("part").alias("__part")).hint("merge"),
                       "doc_id", "left").select(*docs.columns, "__whole", "__part")
    spans = _repeats(_stretches_to_sort(listed))
    joined = listed.join(spans.select("doc_id", F.col("spans").alias("__spans")).hint("merge"),
                         "doc_id", "left").select(*listed.columns, "__spans")
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                kept, removed = [], []
                data, edges = text_bytes(part.column("text"))
                _, content, owner, first, stop = stretches(data, edges)
                at = _chosen(content, owner, part.column("__whole"))
                bounds = np.searchsorted(owner[at], np.arange(part.num_rows + 1))
                for i, spans in enumerate(part.column("__spans")):
                    raw = data[edges[i]:edges[i + 1]].tobytes()
                    found = spans.values.flatten() if spans.is_valid else [np.zeros(0, int)] * 2
                    own = at[bounds[i]:bounds[i + 1]]
                    starts, stops = merged(*(np.r_[np.asarray(x), y[own] - edges[i]]
                                             for x, y in zip(found, (first, stop), strict=True)))
                    cuts = np.r_[0, np.c_[starts, stops].ravel(), len(raw)].reshape(-1, 2)
                    if whole_characters:
                        cuts = _to_characters(data[edges[i]:edges[i + 1]], cuts)
                    kept.append(b"".join(raw[a:b] for a, b in cuts.tolist()))
                    removed.append([{"start": int(a), "stop": int(b)}
                                    for a, b in zip(starts, stops, strict=True)])
                rest = [part.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct(
                        [("start", pa.int32()), ("stop", pa.int32())])))],
                    [*columns, "kept", "spans"])

    spans_type = joined.schema["__spans"].dataType
    return map_batches(joined, run, StructType([
        *docs.schema, StructField("kept", BinaryType()), StructField("spans", spans_type)]))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    n = F.aggregate("spans", F.lit(0).cast("long"), lambda t, s: t + s["stop"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), n.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; characters cut in half go whole, and
    ``n_chars`` is counted anew. Documents of which nothing is left go."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    plain = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    cut = remove_repeats(plain, whole_characters=True)
    cut = cut.where((F.size("spans") == 0) | (F.octet_length("kept") > 0)).withColumn(
        "text", F.when(F.size("spans") == 0, F.col("text")).otherwise(F.col("kept").cast("string")))
    if "n_chars" in names:
        cut = cut.withColumn(names["n_chars"], F.length("text").cast("long"))
    return cut.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])
