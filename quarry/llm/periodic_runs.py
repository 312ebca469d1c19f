"""Find stretches of words that repeat with a fixed period, such as loops of generated text.

A run is a stretch that holds its smallest period at least four times and cannot be extended.
Periods of fewer than eight words are found by comparing the words with themselves at each of
these lags. Longer ones are found scale by scale. At scale P, for periods from P to below 2P, every
sequence of 2P words gets a hash, and windows of P neighbouring hashes choose their least. Within
a run the choice repeats at the distance of the period: as the sequences are at least as long as
the period, equal ones lie a whole number of periods apart, and a run is long enough to hold a
window and its copy one period later. So the next place that chose the same hash gives the
period, and comparing words around it gives the run's bounds. Work grows with the number of words
times the logarithm of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from quarry.llm.batches import map_batches
from quarry.llm.chunks import text_slices
from quarry.llm.columns import text_of
from quarry.llm.shingles import mix, text_bytes

#: A run holds its period this often at least; the scales above rely on four.
TIMES = 4
#: A run has this many words at least.
LEAST = 6
#: The first scale; shorter periods are compared directly.
FIRST_SCALE = 8
RUNS = ArrayType(StructType([StructField(c, LongType()) for c in ("start", "length", "period")]))

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def word_bounds(raw: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in the bytes of texts that lie between ``edges``."""
    word = np.r_[False, ~_SPACE[raw], False]
    # A text's first byte starts a word even if the text before it ends in one.
    border = np.zeros(len(raw) + 1, bool)
    border[edges] = True
    starts = np.flatnonzero(word[1:-1] & (border[:-1] | ~word[:-2]))
    ends = np.flatnonzero(word[1:-1] & (border[1:] | ~word[2:])) + 1
    return starts, ends


def _gather(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of the given ranges, one after another."""
    at = np.cumsum(sizes) - sizes
    return raw[np.repeat(starts - at, sizes) + np.arange(int(sizes.sum()))]


def _word_numbers(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal numbers for equal words."""
    offsets = np.r_[0, np.cumsum(ends - starts)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(_gather(raw, starts, ends - starts))])
    return words.dictionary_encode().indices.to_numpy()


def _sliding(choose: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of ``width`` neighbours from each position; ``width`` is a power of two."""
    step = 1
    while step < width:
        x = choose(x[:-step], x[step:])
        step *= 2
    return x


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around the words at ``at`` and ``at + lag`` in which words ``lag``
    apart are equal. The last word equals no other."""
    stop, step = at, 64
    while True:
        equal = words[stop:stop + step][:len(words) - stop - lag] == words[stop + lag:stop + lag + step]
        if not equal.all():
            stop += int(np.argmin(equal))
            break
        stop, step = stop + len(equal), step * 2
    start, step = at, 64
    while start:
        low = max(0, start - step)
        equal = (words[low:start] == words[low + lag:start + lag])[::-1]
        if not equal.all():
            start -= int(np.argmin(equal))
            break
        start, step = low, step * 2
    return start, stop + lag


def _short_periods(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for lag in range(1, FIRST_SCALE):
        equal = np.flatnonzero(words[lag:] == words[:-lag])
        if not len(equal):
            continue
        new = np.flatnonzero(np.r_[True, np.diff(equal) != 1])
        start, stop = equal[new], equal[np.r_[new[1:], len(equal)] - 1] + 1 + lag
        long = stop - start >= max(LEAST, TIMES * lag)
        yield start[long], stop[long], lag


def _long_periods(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``sizes``: words of each text, its end mark included."""
    place = np.arange(len(words))
    hashes = mix(words.astype(np.uint64))
    length, scale = 1, FIRST_SCALE
    while True:
        # Texts too short for this scale leave; end marks keep sequences within their text unique.
        stays = sizes > TIMES * scale
        if not stays.any():
            return
        if not stays.all():
            kept = np.repeat(stays, sizes)
            place, hashes, sizes = place[kept], hashes[kept], sizes[stays]
        while length < 2 * scale:
            hashes = np.r_[mix(hashes[:-length] * np.uint64(0x9E3779B97F4A7C15) + hashes[length:]),
                           hashes[-length:]]
            length *= 2
        least = _sliding(np.minimum, hashes, scale)
        # A place was chosen if the greatest of the minima of all windows that hold it is its own.
        padded = np.r_[np.zeros(scale - 1, np.uint64), least, np.zeros(scale - 1, np.uint64)]
        chosen = np.flatnonzero(_sliding(np.maximum, padded, scale) == hashes)
        value = hashes[chosen]
        order = np.argsort(value, kind="stable")
        at, value = chosen[order], value[order]
        lag = np.diff(at)
        pair = np.flatnonzero((value[1:] == value[:-1]) & (lag >= scale) & (lag < 2 * scale))
        at, lag = at[pair], lag[pair]
        last, reach = 0, 0
        for i in np.lexsort((at, lag)).tolist():
            start, period = int(place[at[i]]), int(lag[i])
            if period == last and start < reach:
                continue  # within the stretch found last
            begin, end = _stretch(words, start, period)
            last, reach = period, end - period
            if end - begin >= TIMES * period:
                yield begin, end, period
        scale *= 2


def runs_of(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and period of every run, by start and then period.

    ``words`` are numbers from 0 of the words of texts with ``sizes`` words, each text followed by
    a negative number of its own, so that no run leaves its text.
    """
    found = [np.c_[a, b, np.full(len(a), lag)] for a, b, lag in _short_periods(words)]
    found.append(np.array(list(_long_periods(words, sizes + 1)), np.int64).reshape(-1, 3))
    start, stop, period = np.concatenate(found).T
    # A stretch also repeats at multiples of its period; the smallest counts.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])][:len(start)]
    start, stop, period = start[first], stop[first], period[first]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _runs_and_rest(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, and its words without the repetitions."""
    raw, edges = text_bytes(texts)
    starts, ends = word_bounds(raw, edges)
    bounds = np.searchsorted(starts, edges)
    sizes = np.diff(bounds)
    text_of_word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(starts)) + text_of_word
    marks = bounds[1:] + np.arange(len(sizes))
    words = np.empty(len(starts) + len(sizes), np.int64)
    words[at] = _word_numbers(raw, starts, ends)
    words[marks] = -1 - np.arange(len(sizes))

    start, stop, period = runs_of(words, sizes)
    text = np.searchsorted(marks, start)
    fields = [start - (bounds[:-1] + np.arange(len(sizes)))[text], stop - start, period]
    runs = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32()),
        pa.StructArray.from_arrays(list(map(pa.array, fields)), RUNS.elementType.names))

    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, stop, -1)
    kept = np.cumsum(repeated)[at] == 0
    # Each word that stays brings the byte after it, which becomes a space.
    sizes_kept = (ends - starts)[kept] + 1
    joined = _gather(np.r_[raw, np.uint8(32)], starts[kept], sizes_kept)
    stops = np.r_[0, np.cumsum(sizes_kept)]
    joined[stops[1:] - 1] = 32
    data = joined.tobytes()
    cuts = stops[np.searchsorted(text_of_word[kept], np.arange(len(sizes) + 1))].tolist()
    rest = [data[a:max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return runs, pa.array(rest, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with every run of ``text`` cut to its first period, and ``runs`` added: word number
    of the start, length and period of each run, by start and then period.

    Words are split at ASCII white space, compared exactly and joined by one space. A null or
    blank text becomes an empty one without runs. Rows are handled one by one, so ids may be null
    or repeat; other columns stay, except one named ``runs``, which is replaced.
    """
    docs = docs.drop("runs").withColumn("text", text_of())
    schema = StructType([*docs.schema, StructField("runs", RUNS)])
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                runs, rest = _runs_and_rest(part.column(place))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:place], rest, *part.columns[place + 1:], runs], schema.names)

    return map_batches(docs, run, schema)


def document_runs(docs: DataFrame) -> DataFrame:
    """One row per document: the number of its runs, the one that holds its period most often
    (ties: the first, then the shortest period), and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"),
        (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (collapse_runs(docs.select("doc_id", "text")).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
