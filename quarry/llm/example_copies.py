"""Finds the examples that a text is nearly a copy of, by the cosine of whole TF-IDF vectors.

A vector's rarest words carry much of its length. If two vectors have a cosine of ``NEAR`` or more,
then the rarest word they share is among the rarest of both, as the words after these are too light
to reach it. So the inverted index holds each example under its rarest words only, and a search
reads only the lists of a text's own. What these words add up to, and the length that both vectors
have left, bound the cosine. It is taken over all words only where the bound allows a copy.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

import numpy as np
from xxhash import xxh3_64_intdigest

#: Least cosine of a copy.
NEAR = 0.8
#: Words are cut into levels where the number of examples that have them grows by this factor.
LEVEL = 1.25


def hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


class Vocabulary:
    """Every word of the examples, numbered from the rarest on."""

    def __init__(self, words: np.ndarray, seen: np.ndarray, examples: int):
        """``words``: the hash of each; ``seen``: in how many of the ``examples`` it is."""
        rarest = np.lexsort((words, seen))
        term = np.empty(len(words), np.int32)
        term[rarest] = np.arange(len(words))
        order = np.argsort(words)
        # The last entry stands for words that no example has.
        self.hashes = np.r_[words[order], np.uint64(0)]
        self.terms = np.r_[term[order], np.int32(-1)]
        self.idf = np.log(1 + examples / np.r_[seen[rarest], 1]).astype(np.float32)
        levels = LEVEL ** np.arange(np.log(max(examples, 1)) / np.log(LEVEL) + 1)
        self.cuts = np.unique(np.r_[0, np.searchsorted(seen[rarest], levels, "right"), len(words)])

    def __len__(self) -> int:
        return len(self.idf) - 1

    def vector(self, counts: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and weights of a text's words, from the rarest on, as a vector of length 1.
        Words that no example has come first, as -1."""
        words = hashes(counts)
        at = np.searchsorted(self.hashes[:-1], words)
        terms = np.where(self.hashes[at] == words, self.terms[at], np.int32(-1))
        order = np.argsort(terms)
        terms = terms[order]
        often = np.fromiter(counts.values(), np.float32, len(counts))[order]
        weights = (1 + np.log(often)) * self.idf[terms]
        return terms, weights / max(np.sqrt(weights @ weights), 1e-9)


    def lengths_left(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Length of a vector without the words before each cut."""
        whole = float(len(terms) > 0)
        left = whole - np.r_[0, np.cumsum(weights.astype(np.float64) ** 2)]
        return np.sqrt(np.maximum(left[np.searchsorted(terms, self.cuts)], 0))


class CopyIndex:
    """The examples' vectors, and the examples that each word is among the rarest of."""

    def __init__(self, vocabulary: Vocabulary, terms: np.ndarray, weights: np.ndarray,
                 sizes: np.ndarray):
        """``terms, weights``: the vectors of all examples one after another, ``sizes`` words each."""
        self.vocabulary, self.terms, self.weights, self.sizes = vocabulary, terms, weights, sizes
        self.starts = np.cumsum(sizes) - sizes
        self.left = np.zeros((len(sizes), len(vocabulary.cuts)), np.float32)
        rare = np.zeros(len(sizes), np.int64)
        for i, (a, n) in enumerate(zip(self.starts, sizes, strict=True)):
            self.left[i] = vocabulary.lengths_left(terms[a:a + n], weights[a:a + n])
            rare[i] = np.searchsorted(terms[a:a + n], vocabulary.cuts[_level(self.left[i])])
        self.level = np.array([_level(x) for x in self.left], np.int64)
        at = _ranges(self.starts, rare)
        order = np.argsort(terms[at], kind="stable")
        self.listed = np.repeat(np.arange(len(sizes), dtype=np.int32), rare)[order]
        self.listed_weights = weights[at][order]
        self.lists = np.searchsorted(terms[at][order], np.arange(len(vocabulary) + 1))

    def copies(self, counts: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of all examples with a cosine of ``NEAR`` or more."""
        none = np.zeros(0, np.int64), np.zeros(0)
        if not counts or not len(self.vocabulary):
            return none
        terms, weights = self.vocabulary.vector(counts)
        left = self.vocabulary.lengths_left(terms, weights)
        level = _level(left)
        first, last = np.searchsorted(terms, [0, self.vocabulary.cuts[level]])
        starts = self.lists[terms[first:last]]
        sizes = self.lists[terms[first:last] + 1] - starts
        at = _ranges(starts, sizes)
        if not len(at):
            return none
        found, which = np.unique(self.listed[at], return_inverse=True)
        shared = np.bincount(which, self.listed_weights[at] * np.repeat(weights[first:last], sizes))
        cut = np.minimum(self.level[found], level)
        found = found[shared + left[cut] * self.left[found, cut] >= NEAR - 1e-4].astype(np.int64)
        near = np.array([self._cosine(terms, weights, i) for i in found], np.float64)
        return found[near >= NEAR], near[near >= NEAR]

    def _cosine(self, terms: np.ndarray, weights: np.ndarray, example: int) -> float:
        part = slice(self.starts[example], self.starts[example] + self.sizes[example])
        at = np.minimum(np.searchsorted(terms, self.terms[part]), len(terms) - 1)
        same = terms[at] == self.terms[part]
        return float(weights[at[same]] @ self.weights[part][same])


def _level(left: np.ndarray) -> int:
    """The first cut after which too little of a vector is left to make a copy."""
    return int((left >= NEAR - 1e-4).sum())


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
