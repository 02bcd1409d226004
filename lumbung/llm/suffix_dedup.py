"""Removal of byte strings that an earlier document already has, by a distributed suffix sort.

Sorting the suffixes at every byte of a corpus would move it many times over, so suffixes are taken at
anchors: in every string of the wanted length, the position whose next bytes have the smallest
fingerprint. Equal strings have the same anchor wherever they stand. The strings with one anchor form
one stretch of text, and three passes settle them:

1. Stretches are fingerprinted and counted. One that an earlier document also has is settled whole.
2. Where different stretches share an anchor, the edges of a repeat may lie inside. Tasks sort the
   suffixes at these anchors and send them as front-coded runs; a loser tree merges the runs and
   compares only bytes after the prefixes it knows to be shared. The common prefixes that come out
   with the order, and the bytes left of the anchors, say which strings are equal.
3. Documents drop the bytes of all strings found to start in a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumbung.llm.shared_tables import Blocks, Table, build_table, new_folder, shard_count, shard_of, write_file
from lumbung.llm.words import Texts, combine, mix, slices

#: Bytes of a string, and of the fingerprints that choose its anchor.
STRING_BYTES, ANCHOR_BYTES = 50, 16
#: Suffixes sorted into one run.
RUN_SUFFIXES = 200_000
_STEP = 0x5851F42D4C957F2D
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_ROUTE = np.uint64(0xFFFFFF << 40)
_STRETCH = {"key": "u8", "anchor": "u4", "doc": "i8", "many": "u1"}


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for step in (_STEP, pow(_STEP, -1, 1 << 64)):
        p = np.full(size, step, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Sums:
    """Fingerprints of any byte spans of a text buffer, from running sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(21, int(len(data)).bit_length())
        power, self.back = _powers(size)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * power[: len(data)], out=self.total[1:])

    def name(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.back[starts])


@dataclass
class Stretches:
    """Runs of string starts [first, last] that share an anchor, with their text and fingerprints."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    anchor_name: np.ndarray
    key: np.ndarray


def stretches(texts: Texts, sums: Sums, size: int, anchor: int) -> Stretches:
    data, n = texts.data, len(texts.data)
    none = np.zeros(0, np.int64)
    if n < size:
        return Stretches(none, none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    grams, width = (_CODES[data] >> np.uint64(32)).astype(np.uint32), 1
    while width < anchor:
        step = min(width, anchor - width)
        grams = grams[: len(grams) - step] * np.uint32(0x9E3779B1) ^ (grams[step:] + np.uint32(0x7F4A7C15))
        width += step
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x85EBCA6B)
    least = (grams.astype(np.uint64) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, size - anchor + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    least = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings that would run over the end of their text do not count.
    room = np.ones(len(least), bool)
    ends = texts.offsets[1:-1]
    spill = (ends[:, None] - np.arange(1, size)).ravel()
    room[spill[(spill >= 0) & (spill < len(least))]] = False
    edge = np.ones(len(least) + 1, bool)
    edge[1:-1] = (least[1:] != least[:-1]) | (room[1:] != room[:-1])
    edge[ends[ends < len(least)]] = True
    cuts = np.flatnonzero(edge)
    first, last = cuts[:-1], cuts[1:] - 1
    first, last = first[room[first]], last[room[first]]
    at = least[first]
    name = sums.name(at, at + anchor)
    key = (name & _ROUTE) | (combine(sums.name(first, last + size), (last - first).astype(np.uint64)) >> np.uint64(24))
    return Stretches(first, last, at, np.searchsorted(texts.offsets, first, "right") - 1, name, key)


def _first_docs(key, anchor, doc, many):
    """Each stretch once, with its smallest document and whether it has several."""
    if not len(key):
        return key, anchor, doc, many
    order = np.argsort(key)
    key, doc = key[order], doc[order]
    at = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    low, high = np.minimum.reduceat(doc, at), np.maximum.reduceat(doc, at)
    return key[at], anchor[order][at], low, np.maximum.reduceat(many[order], at) | (low != high)


def _repeats(key, anchor, doc, many):
    """Stretches in several documents, and those whose anchor other stretches share."""
    key, anchor, doc, many = _first_docs(key, anchor, doc, many)
    if not len(key):
        return key, doc, many
    full = (key & _ROUTE) | anchor
    order = np.argsort(full)
    same = full[order][1:] == full[order][:-1]
    shared = np.zeros(len(key), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    keep = shared | (many > 0)
    return key[keep], doc[keep], shared[keep]


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    most = min(len(a), len(b))
    while known < most:
        x, y = a[known : known + 8], b[known : known + 8]
        if x != y:
            size = min(len(x), len(y))
            differ = int.from_bytes(x[:size]) ^ int.from_bytes(y[:size])
            return known + (8 * size - differ.bit_length()) // 8
        known += 8
    return most


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings with a loser tree that never compares a known prefix again.

    A run is its strings and, for each, the length of the prefix it shares with the one before. Yields
    the run, the place in it and the prefix shared with the string before in the merged order.
    """
    count = len(runs)
    place, shared = [0] * count, [0] * count
    heads: list[bytes | None] = [r[0][0] if r[0] else None for r in runs]
    losers = [-1] * count

    def climb(winner: int) -> int:
        node = (winner + count) // 2
        while node:
            other = losers[node]
            if other < 0:
                losers[node] = winner
                return -1
            a, b = heads[winner], heads[other]
            if a is None or b is not None and shared[other] > shared[winner]:
                winner, losers[node] = other, winner
            elif b is not None and shared[other] == shared[winner]:
                n = _common(a, b, shared[winner])
                if a[n : n + 1] > b[n : n + 1]:
                    winner, losers[node] = other, winner
                shared[losers[node]] = n
            node //= 2
        return winner

    winner = -1
    for i in range(count):
        winner = climb(i)
    while winner >= 0 and heads[winner] is not None:
        at = place[winner]
        yield winner, at, shared[winner]
        strings, prefixes = runs[winner]
        place[winner] = at = at + 1
        if at < len(strings):
            heads[winner], shared[winner] = strings[at], prefixes[at]
        else:
            heads[winner] = None
        winner = climb(winner)


def _front_code(suffixes: list[tuple[bytes, bytes, int]], shards: int) -> pa.RecordBatch:
    """Sort suffixes and pack them as one front-coded run for each shard."""
    suffixes.sort()
    routes = np.frombuffer(b"".join(s[0][:8] for s in suffixes), ">u8").astype(np.uint64)
    ends = np.searchsorted(shard_of(routes, shards), np.arange(shards + 1))
    rows: dict[str, list] = {c: [] for c in ("shard", "shared", "sizes", "tails", "left_sizes", "lefts", "docs")}
    for shard in np.flatnonzero(np.diff(ends)):
        run, before, shared = suffixes[ends[shard] : ends[shard + 1]], b"", []
        for right, _, _ in run:
            shared.append(_common(before, right, 0))
            before = right
        rows["shard"].append(int(shard))
        rows["shared"].append(np.array(shared, "<u2").tobytes())
        rows["sizes"].append(np.array([len(s[0]) for s in run], "<u2").tobytes())
        rows["tails"].append(b"".join(s[0][n:] for s, n in zip(run, shared, strict=True)))
        rows["left_sizes"].append(np.array([len(s[1]) for s in run], "<u2").tobytes())
        rows["lefts"].append(b"".join(s[1] for s in run))
        rows["docs"].append(np.array([s[2] for s in run], "<i8").tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(v, pa.int32() if c == "shard" else pa.binary()) for c, v in rows.items()], list(rows)
    )


_RUN_SCHEMA = "shard int, shared binary, sizes binary, tails binary, left_sizes binary, lefts binary, docs binary"


def _cut(data: bytes, sizes: np.ndarray) -> list[bytes]:
    ends = np.cumsum(sizes.astype(np.int64)).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _rows(strings: list[bytes], width: int) -> np.ndarray:
    """The strings as rows of bytes, filled up with zeros."""
    return np.frombuffer(b"".join(s[:width].ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)


def equal_strings(table: pa.Table, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs of a shard; keys of the strings that several documents have, and the first of these."""
    runs, lefts, docs = [], [], []
    for row in table.to_pylist():
        shared = np.frombuffer(row["shared"], "<u2")
        tails = _cut(row["tails"], np.frombuffer(row["sizes"], "<u2") - shared)
        strings, before = [], b""
        for n, tail in zip(shared.tolist(), tails, strict=True):
            before = before[:n] + tail
            strings.append(before)
        runs.append((strings, shared.tolist()))
        lefts.append(_cut(row["lefts"], np.frombuffer(row["left_sizes"], "<u2")))
        docs.append(np.frombuffer(row["docs"], "<i8").tolist())
    merged = [(runs[r][0][i], lefts[r][i], docs[r][i], n) for r, i, n in merge_runs(runs)]
    right, left, doc, shared = (list(c) for c in zip(*merged, strict=True))
    doc, shared = np.array(doc), np.array(shared) - 8
    right_size, left_size = np.array([len(s) for s in right]) - 8, np.array([len(s) for s in left])
    route = np.frombuffer(b"".join(s[:8] for s in right), ">u8").astype(np.uint64) & _ROUTE
    power, _ = _powers(1 << 21)
    after = np.cumsum(_CODES[_rows([s[8:] for s in right], size)] * power[:size], axis=1, dtype=np.uint64)
    before = _CODES[_rows([s[::-1] for s in left], size - anchor + 1)]
    left_name = np.zeros(len(doc), np.uint64)
    keys, firsts = [], []
    for n in range(size - anchor + 1):
        if n:
            left_name = left_name * np.uint64(_STEP) + before[:, n - 1]
        # Suffixes in a row that share at least the string's part from the anchor on.
        group = np.cumsum(shared < size - n)
        at = np.flatnonzero((left_size >= n) & (right_size >= size - n))
        same = combine(group[at].astype(np.uint64), left_name[at])
        order = np.argsort(same)
        at, same = at[order], same[order]
        if not len(at):
            continue
        first = np.flatnonzero(np.r_[True, same[1:] != same[:-1]])
        low, high = np.minimum.reduceat(doc[at], first), np.maximum.reduceat(doc[at], first)
        many = low != high
        one = at[first[many]]
        name = mix(left_name[one] + power[n] * after[one, size - n - 1])
        keys.append(route[one] | (name >> np.uint64(24)))
        firsts.append(low[many])
    keys, firsts = np.concatenate(keys or [np.zeros(0, np.uint64)]), np.concatenate(firsts or [np.zeros(0, np.int64)])
    order = np.lexsort((firsts, keys))
    keys, firsts = keys[order], firsts[order]
    once = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
    return keys[once], firsts[once]


def _ids(part: pa.RecordBatch) -> np.ndarray:
    """Document ids; texts without an id neither remove nor lose anything."""
    return part.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


_NO_ID = np.iinfo(np.int64).min


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the ranges [first, last], and the range it belongs to."""
    n = last - first + 1
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + first[owner], owner


def remove_earlier_strings(docs: DataFrame, size: int = STRING_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    A byte goes if a string of ``size`` bytes around it also starts in a document with a smaller id;
    strings are judged on the input and may overlap. n_spans counts the maximal removed runs. Cuts may
    fall inside a character, so ``kept`` is binary. NULL and empty texts are empty; a document without
    an id is kept whole and removes nothing; rows with one id never remove each other's bytes.
    """
    spark = docs.sparkSession
    shards = shard_count(spark, docs)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(_STRETCH, shards, _first_docs)
        for batch in batches:
            for part, texts in slices(batch, "text"):
                s = stretches(texts, Sums(texts.data), size, anchor)
                doc = _ids(part)[s.text]
                own = doc != _NO_ID
                anchors = ((s.anchor_name >> np.uint64(8)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                yield from blocks.add(s.key[own], anchors[own], doc[own], np.zeros(own.sum(), np.uint8))
        yield from blocks.flush()

    folder = new_folder(spark, "stretches")
    values = {"doc": "i8", "shared": "u1"}
    build_table(docs.mapInArrow(count, Blocks.schema(_STRETCH)), _STRETCH, values, _repeats, folder)
    seen = Table(folder, shards, values)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, bytes, int]] = []
        for batch in batches:
            for part, texts in slices(batch, "text"):
                s = stretches(texts, Sums(texts.data), size, anchor)
                doc = _ids(part)[s.text]
                _, first, shared = seen.find(s.key)
                data = texts.data.tobytes()
                for i in np.flatnonzero((shared > 0) & (first == doc)).tolist():
                    a, at, b = int(s.first[i]), int(s.anchor[i]), int(s.last[i]) + size
                    held.append((int(s.anchor_name[i]).to_bytes(8) + data[at:b], data[a:at], int(doc[i])))
                if len(held) >= RUN_SUFFIXES:
                    yield _front_code(held, shards)
                    held = []
        if held:
            yield _front_code(held, shards)

    edges = new_folder(spark, "strings")

    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, firsts = equal_strings(table, size, anchor)
        write_file(f"{edges}/{shard}.keys", keys)
        write_file(f"{edges}/{shard}.doc", firsts)
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    docs.mapInArrow(sort, _RUN_SCHEMA).groupBy("shard").applyInArrow(merge, "n long").groupBy().sum("n").collect()
    equal = Table(edges, shards, {"doc": "i8"})

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                sums = Sums(texts.data)
                s = stretches(texts, sums, size, anchor)
                doc = _ids(part)[s.text]
                hit, first, shared = seen.find(s.key)
                marks = np.zeros(len(texts.data) + 1, np.int32)
                whole = hit & (first < doc)
                np.add.at(marks, s.first[whole], 1)
                np.add.at(marks, s.last[whole] + size, -1)
                at = np.flatnonzero((shared > 0) & ~whole)
                starts, owner = _expand(s.first[at], s.last[at])
                key = (s.anchor_name[at[owner]] & _ROUTE) | (sums.name(starts, starts + size) >> np.uint64(24))
                hit, first = equal.find(key)
                starts = starts[hit & (first < doc[at[owner]])]
                marks[starts] += 1
                marks[starts + size] -= 1
                gone = np.cumsum(marks)[:-1] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = texts.offsets[:-1][texts.offsets[:-1] < len(gone)]
                opens[inner] = gone[inner]

                def of(flag: np.ndarray, offsets: np.ndarray = texts.offsets) -> pa.Array:
                    return pa.array(np.diff(np.searchsorted(np.flatnonzero(flag), offsets)), pa.int64())

                removed = of(gone)
                ends = texts.offsets - np.r_[0, np.cumsum(removed.to_numpy())]
                kept = texts.data[~gone].tobytes()
                kept = [kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(texts.offsets)), removed, of(opens), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return docs.mapInArrow(clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
