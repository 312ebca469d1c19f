"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE = 5
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 1 << 64, 256, np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = _RNG.integers(1, 1 << 64, SHINGLE, np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = np.full((2, n), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    out[:, 0] = 1
    return tuple(np.cumprod(out, axis=1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte ranges, wherever they lie; A to Z may count as a to z."""
    power, inverse = _powers(1 << int(len(raw)).bit_length())
    values = (_FOLDED if fold_case else _BYTE)[raw] * power[:len(raw)]
    sums = np.r_[np.uint64(0), np.cumsum(values)]
    return mix((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each starts (and the last ends)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are split at ASCII white space, A to Z in lower case. A text of fewer than five words
    has one shingle of all of them; one without words has none.
    """
    raw, edges = text_bytes(texts)
    if not len(raw):
        return [np.zeros(0, np.uint64)] * len(texts)
    word = ~_SPACE[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[edges] = True
    starts = np.flatnonzero(word & (first[:-1] | np.r_[True, ~word[:-1]]))
    ends = np.flatnonzero(word & (first[1:] | np.r_[~word[1:], True])) + 1
    words = span_hashes(raw, starts, ends, fold_case=True)
    of_text = np.searchsorted(starts, edges)
    padded = np.r_[words, np.zeros(SHINGLE, np.uint64)]
    whole = mix(sum(padded[j:j + len(words)] * _PLACE[j] for j in range(SHINGLE)))
    out = []
    for a, b in zip(of_text[:-1], of_text[1:], strict=True):
        if b - a >= SHINGLE:
            out.append(np.unique(whole[a:b - SHINGLE + 1]))
        elif b > a:
            out.append(mix((words[a:b] * _PLACE[:b - a]).sum(keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
