"""Sorted hash tables in a shared folder: counted by Spark, memory-mapped by the workers.

Keys are 64-bit fingerprints. A table is cut into shards by key range; each shard is one sorted array
of keys and one array for each value, written by the task that merged the shard. Workers map the
arrays, sort the keys of a batch and look them up shard by shard, so neither the table nor an index of
it is ever read into a worker's or the driver's memory.

Tasks may run more than once: a shard is written under a passing name and then moved into place, and
every run of a task writes the same content.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import checkpoint_root

#: Key and value bytes that a task gathers before it sends them to the shards.
BUFFER_BYTES = 96 << 20
#: Text for which a task can hold one shard of what is known of it.
SHARD_TEXT_BYTES = 24 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder that no earlier run has used."""
    return f"{checkpoint_root(spark)}/lumbung/llm/{name}-{uuid.uuid4().hex}"


def shard_count(spark: SparkSession, docs: DataFrame | None = None) -> int:
    """Shards follow the session's shuffle partitions, which a cluster sets to suit its data.

    With ``docs`` there are more if their texts ask for it, so that a shard, which one task merges in memory,
    does not grow with the corpus. That takes one scan of the texts.
    """
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if docs is None:
        return shards
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shards, -(-size // SHARD_TEXT_BYTES))


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, *arrays: np.ndarray) -> None:
    """Write the arrays one after the other; the file appears whole or not at all."""
    store, path = _store(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    passing = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(passing) as out:
        for a in arrays:
            out.write(memoryview(np.ascontiguousarray(a)).cast("B") if a.size else b"")
    store.move(passing, path)


def map_file(uri: str, dtype: np.dtype | type | str) -> np.ndarray:
    """The file as a read-only array; empty if there is none.

    A file on a store without a local mount is copied to this worker's own folder for its lifetime.
    """
    store, path = _store(uri)
    if not isinstance(store, fs.LocalFileSystem):
        path = _copy(store, path)
    if not os.path.exists(path) or not os.path.getsize(path):
        return np.zeros(0, dtype)
    return np.asarray(np.memmap(path, dtype, "r"))


def read_file(uri: str, dtype: np.dtype | type | str) -> np.ndarray:
    """The file's content in memory; empty if there is none. For small files that are read once."""
    store, path = _store(uri)
    if store.get_file_info(path).type != fs.FileType.File:
        return np.zeros(0, dtype)
    with store.open_input_stream(path) as src:
        return np.frombuffer(src.read(), dtype)


def _copy(store: fs.FileSystem, path: str) -> str:
    if not hasattr(_copy, "folder"):
        _copy.folder = tempfile.mkdtemp(prefix="lumbung-tables-")
        atexit.register(shutil.rmtree, _copy.folder, ignore_errors=True)
    to = os.path.join(_copy.folder, path.replace("/", "_"))
    if not os.path.exists(to) and store.get_file_info(path).type == fs.FileType.File:
        with store.open_input_stream(path) as src, open(f"{to}.part", "wb") as dst:
            shutil.copyfileobj(src, dst)
        os.replace(f"{to}.part", to)
    return to


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard follows from the top 24 bits, so keys can be built to share one."""
    return ((keys >> np.uint64(40)) * np.uint64(shards)) >> np.uint64(24)


class Blocks:
    """Columns gathered in a task, sent as one packed row for each shard.

    ``reduce`` merges equal keys of what was gathered, so that a frequent key leaves a task once
    however often it occurs there. The arrays are the keys, in the order of their shards, and the values;
    keys that follow from the values need not be sent and then have no entry in ``columns``.
    """

    def __init__(self, columns: dict[str, str], shards: int, reduce: Callable, most: int = BUFFER_BYTES):
        self.columns, self.shards, self.reduce, self.most = columns, shards, reduce, most
        self.held: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    @staticmethod
    def schema(columns: dict[str, str]) -> str:
        return "shard int, " + ", ".join(f"{c} binary" for c in columns)

    def add(self, *arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append(arrays)
        self.size += sum(a.nbytes for a in arrays)
        if self.size > self.most:
            self.held = [self.reduce(*map(np.concatenate, zip(*self.held, strict=True)))]
            self.size = sum(a.nbytes for a in self.held[0])
            if self.size > self.most // 2:
                yield from self.flush(reduced=True)

    def flush(self, reduced: bool = False) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        arrays = self.held[0] if reduced else self.reduce(*map(np.concatenate, zip(*self.held, strict=True)))
        self.held, self.size = [], 0
        ends = np.searchsorted(shard_of(arrays[0], self.shards), np.arange(self.shards + 1))
        full = np.flatnonzero(np.diff(ends))
        for part in np.array_split(full, max(1, len(full) // 64)):
            if len(part):
                packed = zip(*(self.pack(*(a[ends[s] : ends[s + 1]] for a in arrays)) for s in part), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), *(pa.array(c, pa.binary()) for c in packed)], ["shard", *self.columns]
                )

    def pack(self, *arrays: np.ndarray) -> list[bytes]:
        """What is sent of one shard's keys and values: one item for each column."""
        return [
            a.astype(t, copy=False).tobytes()
            for a, t in zip(arrays[-len(self.columns) :], self.columns.values(), strict=True)
        ]


def unpack(table: pa.Table, columns: dict[str, str]) -> list[np.ndarray]:
    """The columns of all packed rows of one shard."""
    return [np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in columns.items()]


def build_table(
    blocks: DataFrame, columns: dict[str, str], values: dict[str, str], merge: Callable, folder: str
) -> int:
    """Merge packed blocks by shard and write the table; returns its number of keys.

    ``merge`` gets the columns of a shard, unsorted, and returns sorted unique keys and the values.
    """

    def write(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, *rest = merge(*unpack(table, columns))
        if len(keys):
            write_file(f"{folder}/{shard}.keys", keys.astype(np.uint64, copy=False))
            for (name, dtype), a in zip(values.items(), rest, strict=True):
                write_file(f"{folder}/{shard}.{name}", a.astype(dtype, copy=False))
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    return blocks.groupBy("shard").applyInArrow(write, "n long").groupBy().sum("n").first()[0] or 0


class Table:
    """A worker's view of a table; opened on first use in each worker."""

    def __init__(self, folder: str, shards: int, values: dict[str, str] | None = None):
        self.folder, self.shards, self.values = folder, shards, values or {}
        self.open: dict[int, tuple[np.ndarray, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def _shard(self, s: int) -> tuple[np.ndarray, ...]:
        if s not in self.open:
            self.open[s] = (
                map_file(f"{self.folder}/{s}.keys", np.uint64),
                *(map_file(f"{self.folder}/{s}.{name}", t) for name, t in self.values.items()),
            )
        return self.open[s]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Which keys the table holds, and their values (0 where it does not)."""
        hit = np.zeros(len(keys), bool)
        out = [np.zeros(len(keys), t) for t in self.values.values()]
        order = np.argsort(keys)
        asked = keys[order]
        ends = np.searchsorted(shard_of(asked, self.shards), np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(ends)):
            same, columns = self.look_up(int(s), asked[ends[s] : ends[s + 1]])
            where = order[ends[s] : ends[s + 1]][same]
            hit[where] = True
            for o, c in zip(out, columns, strict=True):
                o[where] = c
        return hit, *out

    def look_up(self, s: int, asked: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Which of the keys shard ``s`` holds, and the values of those."""
        held, *columns = self._shard(s)
        if not len(held):
            return np.zeros(len(asked), bool), [c[:0] for c in columns]
        at = np.minimum(np.searchsorted(held, asked), len(held) - 1)
        same = held[at] == asked
        return same, [c[at[same]] for c in columns]
