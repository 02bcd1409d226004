"""Word n-grams in little space: a numbered vocabulary, packed blocks for the shuffle, and lookup tables.

Most n-grams of a corpus occur once, so they take about as much room as the corpus itself, several times
over. Words are therefore sent as numbers, frequent words having small ones, and tables keep six bytes
of a key and each different row of counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumbung.llm.shared_tables import BUFFER_BYTES, Blocks, Table, map_file, shard_of, write_file
from lumbung.llm.words import combine

PACKED = "shard int, packed binary"


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value once, in no order, and the place of every value among these."""
    found = pa.array(values).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def sums_by_key(key: np.ndarray, same: int, *columns: np.ndarray) -> list[np.ndarray]:
    """Each key once, in order, with the first ``same`` columns, which follow from it, and sums of the others."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    one = order[first]
    sums = (np.add.reduceat(c[order], first, dtype=c.dtype) if len(first) else c for c in columns[same:])
    return [key[first], *(c[one] for c in columns[:same]), *sums]


class PackedBlocks(Blocks):
    """Blocks of 64-bit columns, of which the first ``same`` follow from the key and the others are summed.

    The key itself is not sent.
    """

    def __init__(self, same: int, shards: int, most: int = BUFFER_BYTES):
        super().__init__({"packed": "binary"}, shards, lambda key, *columns: sums_by_key(key, same, *columns), most)

    def pack(self, _, *columns: np.ndarray) -> list[bytes]:
        """Rows are sorted, the first column holds differences, and alike bytes stand together."""
        first, second, *_ = columns = [c.view(np.uint64) for c in columns]
        order = np.argsort(first * (second.max() + np.uint64(1)) + second)
        columns = [c[order] for c in columns]
        columns[0][1:] -= columns[0][:-1].copy()
        columns = [c.astype(np.min_scalar_type(c.max())) for c in columns]
        raw = b"".join(c.view(np.uint8).reshape(len(order), -1).T.tobytes() for c in columns)
        head = [len(raw).to_bytes(8, "little"), bytes(c.itemsize for c in columns)]
        return [b"".join([*head, pa.compress(raw, "zstd", asbytes=True)])]


def unpack_blocks(table: pa.Table, columns: int) -> list[np.ndarray]:
    """The columns of all packed rows of one shard."""
    parts = []
    for data in table.column("packed").to_pylist():
        widths = np.frombuffer(data, np.uint8, columns, 8).astype(np.int64)
        raw = np.frombuffer(pa.decompress(data[8 + columns :], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
        planes = np.split(raw.reshape(widths.sum(), -1), np.cumsum(widths)[:-1])
        part = [np.ascontiguousarray(c.T).view(f"u{len(c)}").ravel().astype(np.int64) for c in planes]
        part[0] = np.cumsum(part[0])
        parts.append(part)
    return [np.concatenate(c) for c in zip(*parts, strict=True)]


class Vocabulary:
    """Numbers of words, which are known by fingerprints of 48 bits; frequent words have small numbers.

    A number is a word's rank in its shard, times the number of shards, plus the shard.
    """

    def __init__(self, folder: str, shards: int, size: int):
        self.shards, self.folder, self.size = shards, folder, size
        self.ranks = Table(folder, shards, {"rank": "u4"})
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    @classmethod
    def build(cls, words: DataFrame, folder: str, shards: int) -> Vocabulary:
        """Number the words of ``word_blocks``; ``size`` is how many were counted, repeats included."""

        def write(table: pa.Table) -> pa.Table:
            shard = table.column("shard")[0].as_py()
            word, count = unpack_blocks(table, 2)
            key, count = sums_by_key(_word_key(word.view(np.uint64)), 0, count)
            order = np.argsort(-count, kind="stable").astype(np.uint32)
            rank = np.empty(len(key), np.uint32)
            rank[order] = np.arange(len(key), dtype=np.uint32)
            write_file(f"{folder}/{shard}.keys", key)
            write_file(f"{folder}/{shard}.rank", rank)
            write_file(f"{folder}/{shard}.order", order)
            return pa.table({"n": pa.array([int(count.sum())], pa.int64())})

        size = words.groupBy("shard").applyInArrow(write, "n long").groupBy().sum("n").first()[0]
        return cls(folder, shards, size or 0)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        different, place = distinct(words)
        keys = _word_key(different)
        rank = self.ranks.find(keys)[1].astype(np.uint64)
        return (rank * np.uint64(self.shards) + shard_of(keys, self.shards))[place]

    def words(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """The words that have the numbers in each column."""
        asked, place = distinct(np.concatenate(columns))
        rank, shard = np.divmod(asked, self.shards)
        order = np.argsort(shard)
        ends = np.searchsorted(shard[order], np.arange(self.shards + 1))
        found = np.zeros(len(asked), np.uint64)
        for s in np.flatnonzero(np.diff(ends)).tolist():
            if s not in self.open:
                self.open[s] = tuple(map_file(f"{self.folder}/{s}.{name}", t) for name, t in (("keys", np.uint64), ("order", np.uint32)))
            keys, by_rank = self.open[s]
            part = order[ends[s] : ends[s + 1]]
            found[part] = keys[by_rank[rank[part]]] >> np.uint64(16)
        return np.split(found[place], np.cumsum([len(c) for c in columns])[:-1])


def _word_key(words: np.ndarray) -> np.ndarray:
    return words << np.uint64(16)


def word_blocks(words: Iterator[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Count the words of a task for ``Vocabulary.build``."""
    blocks = PackedBlocks(1, shards)
    for found in words:
        found, count = np.unique(found, return_counts=True)
        yield from blocks.add(_word_key(found), found, count)
    yield from blocks.flush()


class GramTable(Table):
    """A table that keeps each different row of values once, and 48 bits of a key's place in its shard.

    Keys with the commonest row stand apart, without its number. A key that the table does not hold is taken
    for another about once in the number of a shard's keys over 2^48.
    """

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = keys * np.uint64(self.shards)
        return (place >> np.uint64(32)).astype(np.uint32), (place >> np.uint64(16)).astype(np.uint16)

    def write(self, s: int, keys: np.ndarray, *values: np.ndarray) -> None:
        named = np.zeros(len(keys), np.uint64)
        for v in values:
            named = combine(named, v.astype(np.uint64))
        _, row = distinct(named)
        often = np.bincount(row)
        first, rank = np.empty(len(often), np.int64), np.empty(len(often), np.int64)
        first[row[::-1]] = np.arange(len(row))[::-1]
        common = np.argsort(-often)
        rank[common] = np.arange(len(often))
        row, first = rank[row], first[common]
        high, low = self._place(keys)
        order = np.argsort(keys * np.uint64(self.shards))
        order = np.r_[order[row[order] == 0], order[row[order] > 0]]
        alike = int((row == 0).sum())
        write_file(
            f"{self.folder}/{s}.grams",
            np.array([len(keys), alike, len(first)], np.int64),
            *(v[first].astype(np.int64) for v in values),
            high[order],
            row[order[alike:]].astype(self._row_type(len(first))),
            low[order],
        )

    @staticmethod
    def _row_type(rows: int) -> type:
        return np.uint16 if rows <= 1 << 16 else np.uint32

    def _shard(self, s: int) -> tuple:
        if s not in self.open:
            data = map_file(f"{self.folder}/{s}.grams", np.uint8)
            size, alike, rows = data[:24].view(np.int64).tolist() if len(data) else (0, 0, 0)
            kind = np.dtype(self._row_type(rows))
            cuts = np.cumsum([24 * (len(data) > 0), 8 * rows * len(self.values), 4 * size, kind.itemsize * (size - alike), 2 * size])
            values, high, row, low = (data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
            values = np.array(values).view(np.int64).reshape(len(self.values), rows)
            high, row, low = high.view(np.uint32), row.view(kind), low.view(np.uint16)
            self.open[s] = values, (high[:alike], low[:alike], None), (high[alike:], low[alike:], row)
        return self.open[s]

    def look_up(self, s: int, asked: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        values, *parts = self._shard(s)
        high, low = self._place(asked)
        hit, found = np.zeros(len(asked), bool), np.zeros(len(asked), np.int64)
        for held, rest, row in parts:
            left = np.flatnonzero(~hit)
            at = np.searchsorted(held, high[left])
            while len(left):
                # Few keys share their upper half; those stand side by side.
                inside = at < len(held)
                left, at = left[inside], at[inside]
                inside = held[at] == high[left]
                left, at = left[inside], at[inside]
                same = rest[at] == low[left]
                hit[left[same]] = True
                if row is not None:
                    found[left[same]] = row[at[same]]
                left, at = left[~same], at[~same] + 1
        return hit, list(values[:, found[hit]])
