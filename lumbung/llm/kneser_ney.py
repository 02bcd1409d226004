"""Language model of word n-grams with interpolated modified Kneser-Ney smoothing.

Spark counts the distinct n-grams of the training texts. Everything else follows from them, one word
less at a time: after how many different words a shorter gram occurs, and what follows it once, twice
or more often. Grams of each length are kept as sorted hash tables in the shared folder, which workers
map into memory to score texts.

A text's tokens are its words, with A-Z in lower case, and one end. Words are known by 48-bit
fingerprints. Words that training never saw share one place in the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumbung.llm.gram_tables import PACKED, GramTable, PackedBlocks, Vocabulary, sums_by_key, unpack_blocks, word_blocks
from lumbung.llm.shared_tables import Table, map_file, new_folder, shard_count, write_file
from lumbung.llm.words import Texts, combine, hash_spans, mix, slices, split_words

START, END = np.uint64(1), np.uint64(2)
#: Tokens for which a task can merge one shard of grams in memory.
SHARD_TOKENS = 1_000_000
#: Text scored at once. Each time, all shards are asked, so small pieces would cost more the larger the model.
SCORED_BYTES = 6_000_000
#: Of a gram shorter than the longest: occurrences, different words before it, what it is followed by
#: in all, and the grams one word longer that it begins and that count once, twice and more often.
_SHORTER = ("count", "before", "after", "n1", "n2", "n3")
_KEPT = ("n", "after", "n1", "n2", "n3")
#: The same as it is sent: ``again`` is count less before and ``more`` is after less n1, 2 n2 and 3 n3. Both
#: are nearly always 0, which takes next to no room.
_SENT = ("again", "before", "more", "n1", "n2", "n3")


def tokens(texts: Texts, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The gram of ``order`` words that ends with each token, word by word, and where each text's tokens begin."""
    texts = texts.lower()
    words = split_words(texts)
    names = np.maximum(hash_spans(texts.data, words.starts, words.ends) >> np.uint64(16), np.uint64(3))
    first = words.first + np.arange(len(words.first))
    return _with_context(np.insert(names, words.first[1:], END), first, order, START), first


def _with_context(last: np.ndarray, first: np.ndarray, order: int, start: np.uint64) -> list[np.ndarray]:
    """The tokens before each one, as many as a gram takes, and the tokens themselves."""
    gram = [last]
    while len(gram) < order:
        before = np.r_[start, gram[0][:-1]]
        before[first[:-1]] = start
        gram.insert(0, before)
    return gram


def gram_key(gram: list[np.ndarray]) -> np.ndarray:
    return reduce(combine, gram) if len(gram) > 1 else mix(gram[0])


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and more, from the number of entries that count 1 to 4."""
    n1, n2, n3, n4 = np.maximum(n.astype(float), 1)
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


@dataclass
class LanguageModel:
    """Tables of grams by their number of words, from one up, and how many of each count 1, 2, 3, 4 and at all."""

    grams: list[Table]
    sizes: list[np.ndarray]
    stats: dict[str, int]

    def __post_init__(self):
        self.discounts = [_discounts(n[:4]) for n in self.sizes]

    def token_scores(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each token: log10 probability, that of the word alone, whether training saw it; and where texts begin."""
        order = len(self.grams)
        gram, first = tokens(texts, order)
        # What comes before a token is the gram that ends with the token before it, or starts alone.
        before = np.arange(len(gram[0])) - 1
        before[first[:-1]] = len(gram[0])
        starts = [np.array([START])] * order
        _, count, follows, *context = self.grams[0].find(np.append(mix(gram[-1]), mix(starts[0])))
        count, follows = count[:-1], follows[:-1]
        total, size, pairs = self.stats["tokens"], self.stats["words"] + 1, self.sizes[1][4]
        d, (n1, n2, _, _, n) = self.discounts[0], self.sizes[0]
        spared = (d[1] * n1 + d[2] * n2 + d[3] * (n - n1 - n2)) / pairs if pairs else 1.0
        chance = (follows - d[np.minimum(follows, 3)]) / max(pairs, 1) + spared / size
        for length in range(2, order + 1):
            d = self.discounts[length - 1]
            after, n1, n2, n3 = (c[before] for c in context)
            rest = np.where(after > 0, (d[1] * n1 + d[2] * n2 + d[3] * n3) / np.maximum(after, 1), 1.0)
            _, times, *context = self.grams[length - 1].find(np.append(gram_key(gram[-length:]), gram_key(starts[:length])))
            times = times[:-1]
            chance = (times - d[np.minimum(times, 3)]) / np.maximum(after, 1) + rest * chance
        return np.log10(chance), np.log10((count + 1) / (total + size)), count > 0, first

    def score(self, texts: Texts) -> dict[str, np.ndarray]:
        """For each text: n_tokens, n_known, base_score and score, both log10 probabilities."""
        score, base, known, first = self.token_scores(texts)
        return {
            "n_tokens": np.diff(first),
            "n_known": np.add.reduceat(known.astype(np.int64), first[:-1]),
            "base_score": np.add.reduceat(base, first[:-1]),
            "score": np.add.reduceat(score, first[:-1]),
        }


def train(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Count a model of grams of up to ``order`` words, at least two, from all texts.

    NULL and empty texts are an end alone.
    """
    if order < 2:
        raise ValueError("a model needs grams of two words or more")
    spark = docs.sparkSession
    texts, folder, word_shards = docs.select("text"), new_folder(spark, "language-model"), shard_count(spark)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (tokens(texts, 1)[0][0] for batch in batches for _, texts in slices(batch, "text"))
        yield from word_blocks((np.append(words, START) for words in found), word_shards)

    vocabulary = Vocabulary.build(texts.mapInArrow(words, PACKED), f"{folder}/words", word_shards)
    shards = max(1, -(-vocabulary.size // SHARD_TOKENS))
    kept = [_SHORTER, *[_KEPT] * (order - 2), ("n",)]
    tables = [GramTable(f"{folder}/{size}", shards, dict.fromkeys(names, "i8")) for size, names in enumerate(kept, 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = PackedBlocks(order, shards)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                gram, first = tokens(texts, order)
                numbers = vocabulary.numbers(np.append(gram[-1], START))
                numbers = _with_context(numbers[:-1], first, order, numbers[-1])
                yield from blocks.add(gram_key(gram), *numbers, np.ones(len(gram[0]), np.int64))
        yield from blocks.flush()

    def gathered(size: int, table: pa.Table) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """All grams of one shard, each once: keys, words by number and by name, counts."""
        columns = unpack_blocks(table, size + (1 if size == order else len(_SENT)))
        words = vocabulary.words(columns[:size])
        key, *columns = sums_by_key(gram_key(words), 2 * size, *columns[:size], *words, *columns[size:])
        counts = columns[2 * size :]
        if size < order:
            again, before, more, n1, n2, n3 = counts
            counts = [again + before, before, more + n1 + 2 * n2 + 3 * n3, n1, n2, n3]
        return key, columns[:size], columns[size : 2 * size], counts

    def merge(size: int):
        def write(table: pa.Table) -> pa.Table:
            """Write a shard's grams; returns what they tell of grams one word shorter."""
            shard = table.column("shard")[0].as_py()
            key, gram, words, (times, *rest) = gathered(size, table)
            # Only a start comes before a start, so there occurrences count.
            n = times if size == order else np.where(words[0] == START, times, rest[0])
            tables[size - 1].write(shard, key, n, *rest[1:])
            write_file(f"{folder}/{size}/{shard}.sizes", np.array([*((n == k).sum() for k in range(1, 5)), (n > 0).sum()], np.int64))
            del key, rest
            # Starts alone are a context, but never follow one.
            real = n > 0
            gram, words, n, times = [w[real] for w in gram], [w[real] for w in words], n[real], times[real]
            none = np.zeros(len(n), np.int64)
            blocks = PackedBlocks(size - 1, shards, most=1 << 62)
            begun = (none, none, np.maximum(n - 3, 0), *(x.astype(np.int64) for x in (n == 1, n == 2, n > 2)))
            list(blocks.add(gram_key(words[:-1]), *gram[:-1], *begun))
            list(blocks.add(gram_key(words[1:]), *gram[1:], times - 1, none + 1, none, none, none, none))
            return pa.Table.from_batches(blocks.flush(), pa.schema([("shard", pa.int32()), ("packed", pa.binary())]))

        return write

    def finish(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        key, _, _, counts = gathered(1, table)
        tables[0].write(shard, key, *counts)
        times, before = counts[:2]
        write_file(f"{folder}/1/{shard}.sizes", np.array([*((before == k).sum() for k in range(1, 5)), (before > 0).sum()], np.int64))
        return pa.table({"tokens": pa.array([int(times.sum())], pa.int64()), "words": pa.array([int((times > 0).sum())], pa.int64())})

    grams = texts.mapInArrow(count, PACKED)
    for size in range(order, 1, -1):
        grams = grams.groupBy("shard").applyInArrow(merge(size), PACKED)
    found = grams.groupBy("shard").applyInArrow(finish, "tokens long, words long").groupBy().sum().first()
    stats = {"tokens": found[0] or 0, "words": found[1] or 0}
    sizes = [np.zeros(5, np.int64) for _ in range(order)]
    for size, total in enumerate(sizes, 1):
        for shard in range(shards):
            total += map_file(f"{folder}/{size}/{shard}.sizes", np.int64).reshape(-1, 5).sum(0)
    return LanguageModel(tables, sizes, stats)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, base_score, score and perplexity.

    n_known counts tokens that training saw. base_score is that of single words with one added to every
    count. NULL and empty texts are scored as an end alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text", SCORED_BYTES):
                found = model.score(texts)
                found["perplexity"] = 10 ** np.minimum(-found["score"] / found["n_tokens"], 300)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    picked = docs.select("doc_id", "text")
    schema = f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, perplexity double"
    return picked.mapInArrow(score, schema)
