"""Removal of long passages that a corpus holds more than once, by recompression.

Each text starts as the names of its words. A round first names every run of one symbol, then every
pair whose left symbol is in one half of the alphabet and whose right symbol is in the other. Names and
halves follow from the symbols alone, so equal passages anywhere in the corpus get the same symbols
inside, whatever surrounds them, and no round needs a shuffle. After a few rounds one symbol stands for
several words, and every symbol knows the stretch of words that decides it.

Spark counts these high-level symbols over the corpus. A passage can only be repeated if all symbols
decided inside it are, so only windows that pass this are named and counted, and the windows found
twice are removed. Names are 64-bit fingerprints of word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumbung.llm.shared_tables import Blocks, Table, build_table, new_folder, shard_count
from lumbung.llm.words import Texts, Words, combine, hash_spans, mix, slices, split_words, windows

#: Words of a passage, and rounds of naming.
PASSAGE_WORDS, ROUNDS = 35, 5
_STEP = 0x5851F42D4C957F2D
_COLUMNS = {"key": "u8", "twice": "u1"}


@dataclass
class Symbols:
    """Symbols of consecutive texts; ``low`` to ``high`` are the words that decide a symbol."""

    name: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merged(self, first: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> Symbols:
        return Symbols(
            name[first], self.text[first], np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
        )


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whether a symbol has one before and after it in its text, and how far those are decided.

    At the edge of a text the surroundings are not words, so nothing decides such a symbol.
    """
    inner = s.text[1:] == s.text[:-1]
    before, after = np.r_[False, inner], np.r_[inner, False]
    far = np.iinfo(np.int64).max // 4
    low, high = np.roll(s.low, 1), np.roll(s.high, -1)
    return before, after, np.where(before, low, -far), np.where(after, high, far)


def name_runs(s: Symbols) -> Symbols:
    before, _, low, high = _neighbours(s)
    first = np.flatnonzero(~(before & (s.name == np.roll(s.name, 1))))
    size = np.diff(np.r_[first, len(s.name)])
    name = s.name.copy()
    many = first[size > 1]
    name[many] = combine(s.name[many], size[size > 1].astype(np.uint64))
    return s.merged(first, name, low, high)


def name_pairs(s: Symbols, turn: int) -> Symbols:
    before, after, low, high = _neighbours(s)
    left = (mix(s.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    opens = left & after & ~np.roll(left, -1)
    closes = np.roll(opens, 1)
    # A left symbol looks at the one after it, a right symbol at the one before it.
    low, high = np.where(left, s.low, np.minimum(low, s.low)), np.where(left, np.maximum(high, s.high), s.high)
    pair = opens | closes
    low[pair], high[pair] = s.low[pair], s.high[pair]
    name = s.name.copy()
    at = np.flatnonzero(opens)
    name[at] = combine(s.name[at], s.name[at + 1])
    return s.merged(np.flatnonzero(~closes), name, low, high)


def high_symbols(names: np.ndarray, words: Words, rounds: int, size: int) -> Symbols:
    """Symbols after all rounds that are decided within ``size`` words."""
    at = np.arange(len(names))
    s = Symbols(names, words.owner(), at, at + 1)
    for turn in range(rounds if len(names) else 0):
        s = name_pairs(name_runs(s), turn)
    near = s.high - s.low <= size
    return Symbols(s.name[near], s.text[near], s.low[near], s.high[near])


def name_windows(names: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Names of the word windows that start at ``at``, from running sums."""
    power = np.full(len(names) + 1, _STEP, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    back = np.full(len(names) + 1, pow(_STEP, -1, 1 << 64), np.uint64)
    back[0] = 1
    back = np.multiply.accumulate(back)
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(names * power[:-1], dtype=np.uint64)]
    return mix((total[at + size] - total[at]) * back[at])


def _once_or_more(keys: np.ndarray, twice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, marked if it came more than once or was marked."""
    order = np.argsort(keys)
    keys, twice = keys[order], twice[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    if not len(first):
        return keys, twice
    many = np.diff(np.r_[first, len(keys)]) > 1
    return keys[first], (np.maximum.reduceat(twice, first) | many).astype(np.uint8)


def _repeated(keys: np.ndarray, twice: np.ndarray) -> tuple[np.ndarray]:
    keys, twice = _once_or_more(keys, twice)
    return (keys[twice > 0],)


def _count(docs: DataFrame, keys_of, name: str) -> Table:
    """A table of the keys that ``keys_of`` finds more than once in all texts."""
    shards, folder = shard_count(docs.sparkSession), new_folder(docs.sparkSession, name)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(_COLUMNS, shards, _once_or_more)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                keys = keys_of(texts)
                yield from blocks.add(keys, np.zeros(len(keys), np.uint8))
        yield from blocks.flush()

    build_table(docs.select("text").mapInArrow(gather, Blocks.schema(_COLUMNS)), _COLUMNS, {}, _repeated, folder)
    return Table(folder, shards)


def _named(texts: Texts) -> tuple[np.ndarray, Words]:
    words = split_words(texts)
    return hash_spans(texts.data, words.starts, words.ends), words


def candidates(names: np.ndarray, words: Words, seen: Table, size: int, rounds: int) -> np.ndarray:
    """Starts of the windows in which every decided symbol is repeated."""
    symbols = high_symbols(names, words, rounds, size)
    alone = ~seen.find(symbols.name)[0]
    # A symbol found once rules out every window that holds all words that decide it.
    marks = np.zeros(len(names) + 2, np.int64)
    np.add.at(marks, np.maximum(symbols.high[alone] - size, 0), 1)
    np.add.at(marks, symbols.low[alone] + 1, -1)
    at = windows(words, size)
    return at[np.cumsum(marks)[at] == 0]


def keep_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """Texts of the kept words, joined by single blanks."""
    size = (words.ends - words.starts)[kept] + 1
    owner = words.owner()[kept]
    first = np.cumsum(size) - size
    out = np.full(int(size.sum()), 32, np.uint8)
    n = size - 1
    place = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    out[place + np.repeat(first, n)] = texts.data[place + np.repeat(words.starts[kept], n)]
    ends = np.cumsum(np.bincount(owner, size, len(texts)).astype(np.int64))
    starts = np.r_[0, ends[:-1]]
    return pa.array([out[a : max(a, b - 1)].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()).cast(pa.string())


def cut_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """Texts without the words that are not kept; all else stays as it is, byte for byte.

    Of the white space around a cut one side stays: the one after it if that holds a line break, else the
    one before it.
    """
    owner, gone = words.owner(), ~kept
    inner = np.r_[False, owner[1:] == owner[:-1]]
    first = np.flatnonzero(gone & ~(np.r_[False, gone[:-1]] & inner))
    last = np.flatnonzero(gone & ~(np.r_[gone[1:], False] & np.r_[inner[1:], False]))
    before = np.where(inner[first], words.ends[first - 1], texts.offsets[owner[first]])
    ends = np.r_[words.starts, len(texts.data)]
    after = np.where(np.r_[inner[1:], False][last], ends[last + 1], texts.offsets[owner[last] + 1])
    feeds = np.flatnonzero(texts.data == 10)
    breaks = np.searchsorted(feeds, after) > np.searchsorted(feeds, words.ends[last])
    marks = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(marks, np.where(breaks, before, words.starts[first]), 1)
    np.add.at(marks, np.where(breaks, words.ends[last], after), -1)
    stays = np.cumsum(marks)[:-1] == 0
    ends = np.r_[0, np.cumsum(stays)][texts.offsets]
    out = texts.data[stays]
    return pa.array([out[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary()).cast(pa.string())


def _places(names: np.ndarray, words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows start: a fingerprint of the text, which puts texts in order, and the word in it."""
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(names), dtype=np.uint64)]
    text = mix(total[words.first[1:]] - total[words.first[:-1]])
    owner = np.searchsorted(words.first, at, "right") - 1
    return text[owner], (at - words.first[owner]).astype(np.uint32)


def _earliest(keys: np.ndarray, text: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((word, text, keys))
    keys, text, word = keys[order], text[order], word[order]
    one = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
    return keys[one], text[one], word[one]


def _first_places(docs: DataFrame, found_in, name: str) -> Table:
    """A table of the first place of each repeated passage; ``found_in`` gives names and starts in texts."""
    shards, folder = shard_count(docs.sparkSession), new_folder(docs.sparkSession, name)
    columns = {"key": "u8", "text": "u8", "word": "u4"}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(columns, shards, _earliest)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                names, words = _named(texts)
                keys, at = found_in(names, words)
                yield from blocks.add(keys, *_places(names, words, at))
        yield from blocks.flush()

    values = {"text": "u8", "word": "u4"}
    build_table(docs.select("text").mapInArrow(gather, Blocks.schema(columns)), columns, values, _earliest, folder)
    return Table(folder, shards, values)


def remove_repeats(
    docs: DataFrame, size: int = PASSAGE_WORDS, rounds: int = ROUNDS, first_stays: bool = False
) -> DataFrame:
    """The documents with two columns more, n_words and n_removed, and ``text`` without repeated passages.

    A word goes if some window of ``size`` words around it also starts anywhere else in the corpus, the
    same document included; so of two copies, both go. Windows are judged on the input. The words that
    stay are joined by single blanks. NULL and empty texts become empty; other columns stay as they are.
    Repeated rows are copies of each other.

    With ``first_stays`` one copy of every passage stays where it is, in the text that comes first in an
    order of fingerprints, and what is left of a text keeps its white space. Texts that are equal as a
    whole then keep their passages.
    """
    symbols = _count(docs, lambda t: high_symbols(*_named(t), rounds, size).name, "symbols")

    def passages(texts: Texts) -> np.ndarray:
        names, words = _named(texts)
        return name_windows(names, candidates(names, words, symbols, size, rounds), size)

    repeated = _count(docs, passages, "passages")

    def found_in(names: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        at = candidates(names, words, symbols, size, rounds)
        keys = name_windows(names, at, size)
        found = repeated.find(keys)[0]
        return keys[found], at[found]

    firsts = _first_places(docs, found_in, "first-places") if first_stays else None

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                names, words = _named(texts)
                keys, found = found_in(names, words)
                if firsts:
                    own, first = _places(names, words, found), firsts.find(keys)[1:]
                    found = found[(own[0] != first[0]) | (own[1] != first[1])]
                marks = np.zeros(len(names) + 1, np.int64)
                marks[found] += 1
                marks[found + size] -= 1
                kept = np.cumsum(marks)[:-1] == 0
                removed = np.bincount(words.owner()[~kept], minlength=len(texts))
                columns = {n: c for n, c in zip(part.schema.names, part.columns, strict=True)}
                columns["text"] = (cut_words if first_stays else keep_words)(texts, words, kept)
                columns["n_words"] = pa.array(np.diff(words.first), pa.int64())
                columns["n_removed"] = pa.array(removed, pa.int64())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rest = docs.drop("n_words", "n_removed")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(clean, f"{schema}, n_words long, n_removed long")
