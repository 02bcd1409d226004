"""Words of whole Arrow text batches as numpy arrays: bounds, owners and 64-bit fingerprints.

A word is a maximal run of bytes other than ASCII white space (space, tab to carriage return).
UTF-8 never uses those bytes inside a character, so words can be cut on bytes. NULL texts count as
empty. Everything here is vectorised over a batch and independent of where the batch was cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer document is handled alone.
SLICE_BYTES = 2_000_000
#: Bytes hashed at once.
HASH_BYTES = 1 << 20

_rng = np.random.default_rng(20250709)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15 | 2)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of an ordered pair of fingerprints."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + mix(b + np.uint64(0x632BE59BD9B4E019)))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte spans [start, end), which are in order and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    if not len(starts):
        return out
    size = ends - starts
    powers = _powers(int(size.max()) + 1)
    cuts = np.searchsorted(ends, np.arange(ends[0], ends[-1] + HASH_BYTES, HASH_BYTES), "left")
    at = 0
    for cut in [*np.unique(cuts[cuts > 0]), len(starts)]:
        if cut <= at:
            continue
        n = size[at:cut]
        full = n > 0
        n = n[full]
        if len(n):
            first = np.cumsum(n) - n
            place = np.arange(int(n.sum())) - np.repeat(first, n)
            where = place + np.repeat(starts[at:cut][full], n)
            terms = _BYTE_CODES[data[where]] * powers[place]
            got = np.zeros(len(full), np.uint64)
            got[full] = np.add.reduceat(terms, first)
            out[at:cut] = got
        at = cut
    return mix(out + size.astype(np.uint64))


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """With A-Z in lower case, other letters unchanged."""
        return Texts(_LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Bounds of every word and, per text, the index of its first word (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, text_col: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batch in consecutive slices of about ``most`` text bytes, each with its texts."""
    texts = texts_of(batch.column(text_col))
    at, n = 0, len(texts)
    while at < n:
        to = int(np.searchsorted(texts.offsets, texts.offsets[at] + most, "right")) - 1
        to = min(max(to, at + 1), n)
        o = texts.offsets[at : to + 1]
        yield batch.slice(at, to - at), Texts(texts.data[o[0] : o[-1]], o - o[0])
        at = to


def split_words(texts: Texts) -> Words:
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> np.ndarray:
    """Index of the first word of each window of ``size`` consecutive words of one text."""
    n = len(words.starts)
    if n < size:
        return np.zeros(0, np.int64)
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.arange(n)
    return at[at + size <= last]


def hash_windows(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of windows of ``size`` word fingerprints."""
    out = np.full(len(at), size, np.uint64)
    for k in range(size):
        out = combine(out, hashes[at + k])
    return out
