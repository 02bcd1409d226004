"""The best documents for each item by shared terms, found in trees over the grid of terms and documents.

A block of documents is a grid: a row for each term that some item asks for, a column for each document
and, where the document holds the term, the term's impact on its score. A tree of squares covers the grid.
Each square is cut into four by four, only squares that hold something are stored, and every square knows
the largest impact inside. An item follows the rows of all its terms down the tree together, over the same
range of documents. The weighted sum of their largest impacts bounds every score in the range, so ranges
are opened from the highest bound down until none can hold a better document than those found.

Spark counts in how many documents each term occurs, builds one tree for each block of documents where
they are read, and ranks what the blocks found. Items lie in files of the shared folder and are taken a
block at a time, so neither items nor documents are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.shared_tables import Blocks, Table, build_table, new_folder, read_file, shard_count, write_file
from lumbung.llm.words import Texts, hash_spans, slices, split_words

#: Documents and entries of a tree at most; entries are exceeded by no more than those of one slice of texts.
DOCUMENTS, ENTRIES = 4**7, 2_000_000
#: Items of a file, and ranges that are opened together.
ITEMS, OPENED = 1_024, 64
_COUNTED = {"key": "u8", "count": "i8"}
#: Keys of the totals among the counts of terms: documents that hold a term, and terms of all documents.
_TOTALS = np.array([0, 1], np.uint64)
#: Terms are runs of digits, letters and bytes of other characters, with A-Z in lower case.
_TERM = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _TERM[_first : _last + 1] = np.arange(_first, _last + 1)
_TERM[65:91] = np.arange(97, 123)


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all terms, the text of each, and the number of terms of each text."""
    texts = Texts(_TERM[texts.data], texts.offsets)
    words = split_words(texts)
    return hash_spans(texts.data, words.starts, words.ends), words.owner(), np.diff(words.first)


def entries(texts: Texts, asked: Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; and text, term and occurrences of each asked term in each text."""
    names, owner, size = terms_of(texts)
    seen, place = np.unique(names, return_inverse=True)
    at = np.flatnonzero(asked.find(seen)[0][place])
    pair, times = np.unique(owner[at] * len(seen) + place[at], return_counts=True)
    return size, pair // max(len(seen), 1), seen[pair % max(len(seen), 1)], times


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, place, counts)
    return keys, total


class ImpactTree:
    """Squares over the grid of terms and documents, the whole grid first; square 0 stands for an empty one.

    ``inside`` has a bit for each of the 16 parts of a square that is stored, and ``first`` the place of the
    first of them. Parts follow in order of their row and column.
    """

    def __init__(self, term: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.terms, row = np.unique(term, return_inverse=True)
        widest = max(len(self.terms), int(column.max()) + 1) - 1
        self.depth = max(1, (int(widest).bit_length() + 1) // 2)
        code = np.zeros(len(row), np.uint64)
        for d in range(self.depth):
            part = (row >> 2 * d & 3) << 2 | (column >> 2 * d & 3)
            code |= part.astype(np.uint64) << np.uint64(4 * d)
        order = np.argsort(code)
        code, peaks, inside, first = code[order], [impact[order]], [], []
        for _ in range(self.depth):
            part, code = np.left_shift(1, (code & np.uint64(15)).astype(np.int64)), code >> np.uint64(4)
            start = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
            inside.append(np.bitwise_or.reduceat(part, start))
            peaks.append(np.maximum.reduceat(peaks[-1], start))
            first.append(start)
            code = code[start]
        size = np.cumsum([1, *(len(p) for p in peaks[::-1])])
        self.peak = np.concatenate([[0], *peaks[::-1]])
        self.inside = np.concatenate([[0], *inside[::-1]])
        self.first = np.concatenate([[0], *(f + s for f, s in zip(first[::-1], size[1:], strict=False))])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``k`` best documents with a score above 0, ties to the first columns."""
        row = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = (self.terms[row] == terms) & (weights > 0)
        row, weights = row[held], weights[held]
        column, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(row):
            return column, score
        path = row >> 2 * np.arange(self.depth - 1, -1, -1)[:, None] & 3
        level, range_, squares = np.zeros(1, np.int64), np.zeros(1, np.int64), np.ones((1, len(row)), np.int64)
        bound = self.peak[squares] @ weights
        while len(bound):
            order = np.argpartition(-bound, OPENED) if len(bound) > OPENED else np.arange(len(bound))
            now, later = order[:OPENED], order[OPENED:]
            own, deeper = squares[now][:, None], level[now] + 1
            # The parts of each square that lie in the term's row, one for each quarter of the documents.
            part = path[level[now]][:, None] * 4 + np.arange(4)[:, None]
            inside = self.inside[own]
            before = np.bitwise_count(inside & (1 << part) - 1)
            below = np.where(inside >> part & 1, self.first[own] + before, 0).reshape(-1, len(row))
            reached, where = self.peak[below] @ weights, (range_[now][:, None] * 4 + np.arange(4)).ravel()
            deeper = np.repeat(deeper, 4)
            single = (deeper == self.depth) & (reached > 0)
            if single.any():
                column, score = np.r_[column, where[single]], np.r_[score, reached[single]]
                top = np.lexsort((column, -score))[:k]
                column, score = column[top], score[top]
            wide = deeper < self.depth
            level, range_ = np.r_[level[later], deeper[wide]], np.r_[range_[later], where[wide]]
            squares, bound = np.r_[squares[later], below[wide]], np.r_[bound[later], reached[wide]]
            least, last = (score[-1], column[-1]) if len(score) == k else (0, -1)
            start = range_ << 2 * (self.depth - level)
            open_ = (bound > least) | (bound == least) & (start < last)
            level, range_, squares, bound = level[open_], range_[open_], squares[open_], bound[open_]
        return column, score


def _write_items(items: DataFrame, folder: str) -> list[str]:
    """Files of item ids and the distinct terms of each item; returns their names."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        for batch in (b.slice(i, ITEMS) for b in batches for i in range(0, b.num_rows, ITEMS)):
            for part, texts in slices(batch, "text"):
                names, owner, _ = terms_of(texts)
                pairs = np.unique(np.array([owner.astype(np.uint64), names]), axis=1)
                first = np.searchsorted(pairs[0], np.arange(len(texts) + 1))
                name = f"{folder}/{task}-{made}"
                write_file(name, np.array([len(texts)]), part.column("item_id").to_numpy(), first, pairs[1])
                yield pa.RecordBatch.from_arrays([pa.array([name])], ["name"])
                made += 1

    return sorted(r["name"] for r in items.mapInArrow(write, "name string").collect())


def _read_items(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = read_file(name, np.int64)
    n = int(data[0])
    return data[1 : n + 1], data[n + 1 : 2 * n + 2], data[2 * n + 2 :].view(np.uint64)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank from 1, doc_id and score.

    ``docs`` has doc_id and text, ``items`` has item_id and text. N documents hold a term, and L terms with
    repeats in all; a term in df of them weighs w = floor(1000 * ln((2N + 2) / (2df + 1))). A document of n
    terms that holds a term tf times scores w * (10^9 * tf div (1000 * tf + 20 * m)) for it, where m is
    50 + 50 * n * N div L. Each term of an item counts once. Only scores above 0 are returned, ties go to the
    smaller doc_id. NULL and empty texts hold no terms, and rows without an id take no part. Repeated
    documents are ranked each on their own, as are repeated items.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    shards, folder = shard_count(spark), new_folder(spark, "ranked-search")
    files = _write_items(items, f"{folder}/items")

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(_COUNTED, shards, _summed)
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            terms = _read_items(name)[2]
            yield from blocks.add(terms, np.ones(len(terms), np.int64))
        yield from blocks.flush()

    named = spark.createDataFrame([(f,) for f in files], "name string")
    build_table(named.mapInArrow(vocabulary, Blocks.schema(_COUNTED)), _COUNTED, {"count": "i8"}, _summed, f"{folder}/asked")
    asked = Table(f"{folder}/asked", shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(_COUNTED, shards, _summed)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                size, _, term, _ = entries(texts, asked)
                yield from blocks.add(np.r_[_TOTALS, term], np.r_[(size > 0).sum(), size.sum(), np.ones(len(term), np.int64)])
        yield from blocks.flush()

    build_table(docs.mapInArrow(count, Blocks.schema(_COUNTED)), _COUNTED, {"count": "i8"}, _summed, f"{folder}/counts")
    counts = Table(f"{folder}/counts", shards, {"count": "i8"})
    n_docs, n_terms = map(int, counts.find(_TOTALS)[1])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, size = TaskContext.get().partitionId(), [], 0
        for batch in batches:
            for part, texts in slices(batch, "text"):
                length, text, term, times = entries(texts, asked)
                m = 50 + 50 * length * n_docs // max(n_terms, 1)
                impact = 1_000_000_000 * times // (1000 * times + 20 * m[text])
                for at in range(0, len(length), DOCUMENTS):
                    ids, own = part.column("doc_id").to_numpy()[at : at + DOCUMENTS], (text >= at) & (text < at + DOCUMENTS)
                    if held and (size > ENTRIES or sum(len(h[0]) for h in held) + len(ids) > DOCUMENTS):
                        yield from answer(task, held)
                        held, size = [], 0
                    held.append((ids, text[own] - at, term[own], impact[own]))
                    size += len(held[-1][1])
        yield from answer(task, held)

    def answer(task: int, held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        """What one block of documents has for every item."""
        if not sum(len(h[1]) for h in held):
            return
        ids = np.concatenate([h[0] for h in held])
        start = np.cumsum([0, *(len(h[0]) for h in held)])
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        column = place[np.concatenate([h[1] + s for h, s in zip(held, start, strict=False)])]
        tree = ImpactTree(np.concatenate([h[2] for h in held]), column, np.concatenate([h[3] for h in held]))
        for number, name in enumerate(files):
            items, first, terms = _read_items(name)
            own, back = np.unique(terms, return_inverse=True)
            weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in counts.find(own)[1]], np.int64)[back]
            found = [tree.best(terms[a:b], weights[a:b], k) for a, b in zip(first, first[1:], strict=False)]
            row = np.repeat(np.arange(len(items)), [len(c) for c, _ in found])
            doc, score = (np.concatenate(x) for x in zip(*found, strict=True))
            columns = [(number << 32) + row, np.full(len(row), task >> 8), items[row], ids[order][doc], score]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "part", "item_id", "doc_id", "score"])

    best = docs.mapInArrow(search, "item long, part long, item_id long, doc_id long, score long")
    # First among some hundred tasks each, so that no task gets an item's documents from all of them.
    for group in (["item", "part"], ["item"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
