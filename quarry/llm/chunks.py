"""Take texts a slice at a time, and encode them through a bounded cache of their pieces.

No token of the tokenizers used here spans white space, so the ids of a text are those of its
white-space separated pieces in order. Arrow splits the texts of a slice and numbers their distinct
pieces, so only these are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quarry.llm.shingles import text_bytes

#: Characters that Arrow treats as white space and the tokenizers do not.
ARROW_ONLY = range(0x1C, 0x20)
_PIECE = regex.compile(r"[^\t-\r \x85\p{Z}]+")
CACHED = 400_000
#: Text of about this many bytes is worked on at a time.
SLICE = 1 << 18
#: For encoding, where a larger slice repeats more of its pieces.
ENCODED_SLICE = 1 << 20


def split_pieces(texts: pa.Array) -> pa.ListArray:
    """White-space separated pieces of each text; empty ones may be among them."""
    raw, _ = text_bytes(texts)
    if ((raw >= ARROW_ONLY.start) & (raw < ARROW_ONLY.stop)).any():
        return pa.array([_PIECE.findall(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    return pc.utf8_split_whitespace(texts)


class PieceEncoder:
    """Ids of whole texts. ``encode`` maps new pieces to the bytes of their int32 ids; at most
    ``2 * cached`` pieces, and those of one call, are remembered, those of late use."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], cached: int = CACHED):
        self.encode, self.cached = encode, cached
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _known(self, pieces: list[str]) -> list[bytes]:
        if len(self.new) > self.cached:
            self.old, self.new = self.new, {}
        new, old, unknown = self.new, self.old, []
        for piece in pieces:
            if piece not in new:
                if (ids := old.get(piece)) is None:
                    unknown.append(piece)
                else:
                    new[piece] = ids
        if unknown:
            new.update(zip(unknown, self.encode(unknown), strict=True))
        return list(map(new.__getitem__, pieces))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The int32 ids of all texts in one array, and where each text's start (and the last end)."""
        split = split_pieces(texts.fill_null(""))
        pieces = split.flatten().dictionary_encode()
        known = self._known(pieces.dictionary.to_pylist())
        table = np.frombuffer(b"".join(known), np.int32)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(sizes) - sizes
        at = pieces.indices.to_numpy()
        sizes, starts = sizes[at], starts[at]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = table[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[split.offsets.to_numpy()]


def text_slices(batch: pa.RecordBatch, column: str = "text",
                size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold about ``size`` bytes of text each, or one longer text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    group = np.cumsum(sizes, dtype=np.int64) // size
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    for a, b in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)
