"""Statistics of whole texts, computed for an Arrow batch at a time.

Words are runs of bytes other than ASCII white space. A NULL or empty text has zeros everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.words import Texts, combine, hash_spans, hash_windows, mix, slices, split_words, windows

#: Counts that a report shows, each a long.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the quality models learn from.
FEATURES = [
    "log_words",
    "word_length",
    "symbol_share",
    "capital_share",
    "digit_share",
    "exclamation_share",
    "punctuation_share",
    "distinct_share",
    "stutter_share",
    "repeat_share",
    "dup_line_share",
    "line_words",
    "marked_word_share",
    "high_byte_share",
]


def _lookup(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_SYMBOL = _lookup(b"[#*$%&|<>]".strip(b"[]"))
_CAPITAL = _lookup(bytes(range(65, 91)))
_LETTER = _lookup(bytes([*range(65, 91), *range(97, 123)]))
_DIGIT = _lookup(b"0123456789")
_EXCLAMATION = _lookup(b"!?")
_PUNCTUATION = _lookup(b".,;:")
_MORE = _lookup(bytes(range(128, 192)))  # continues a character
_HIGH = _lookup(bytes(range(192, 256)))
_PLAIN_END = _LETTER | _DIGIT | _PUNCTUATION | _lookup(bytes(range(128, 256))) | _lookup(b"'\")")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """COUNTS and FEATURES of each text."""
    data, offsets, n = texts.data, texts.offsets, len(texts)

    def count(of: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(of[data]), offsets))

    words = split_words(texts)
    n_words = np.diff(words.first)
    owner = words.owner()
    names = hash_spans(data, words.starts, words.ends)

    def words_with(flag: np.ndarray) -> np.ndarray:
        return np.bincount(owner[flag], minlength=n)

    # Lines: cut at line feeds and between texts; only lines with a word count.
    feeds = np.flatnonzero(data == 10)
    starts = np.union1d(feeds + 1, offsets[:-1])
    starts = starts[starts < len(data)]
    stops = np.r_[starts[1:], len(data)][: len(starts)]
    stops = stops - (data[stops - 1] == 10)
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    lines = np.searchsorted(offsets, starts[filled], "right") - 1
    text_key = mix(np.arange(n, dtype=np.uint64))
    line_keys = hash_spans(data, starts[filled], stops[filled]) ^ text_key[lines]
    _, first_lines = np.unique(line_keys, return_index=True)
    n_lines = np.bincount(lines, minlength=n)
    n_dup_lines = n_lines - np.bincount(lines[first_lines], minlength=n)

    # Words inside a 3-word window that its text holds more than once.
    at = windows(words, 3)
    again = at[_repeated(hash_windows(names, at, 3) ^ text_key[owner[at]])]
    covered = np.zeros(len(names), bool)
    for k in range(3):
        covered[again + k] = True
    n_repeat_words = words_with(covered)

    _, first_words = np.unique(combine(names, text_key[owner]), return_index=True)
    stutter = np.zeros(len(names), bool)
    stutter[1:] = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
    spaces = np.diff(offsets) - np.bincount(owner, words.ends - words.starts, n).astype(np.int64)
    more = count(_MORE)
    word_chars = np.diff(offsets) - spaces - more
    symbols, letters = count(_SYMBOL), count(_LETTER)

    def share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a / np.maximum(b, 1)

    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(n_words),
        "word_length": share(word_chars, n_words),
        "symbol_share": share(symbols, word_chars),
        "capital_share": share(count(_CAPITAL), letters),
        "digit_share": share(count(_DIGIT), word_chars),
        "exclamation_share": share(count(_EXCLAMATION), word_chars),
        "punctuation_share": share(count(_PUNCTUATION), word_chars),
        "distinct_share": share(np.bincount(owner[first_words], minlength=n), n_words),
        "stutter_share": share(words_with(stutter), n_words),
        "repeat_share": share(n_repeat_words, n_words),
        "dup_line_share": share(n_dup_lines, n_lines),
        "line_words": np.log1p(share(n_words, n_lines)),
        "marked_word_share": share(words_with(~_PLAIN_END[data[words.ends - 1]] if len(names) else covered), n_words),
        "high_byte_share": share(count(_HIGH), word_chars),
    }


def feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([stats[f] for f in FEATURES], 1).astype(np.float64)


def text_udf(make: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]], schema: str):
    """A column function of a text column: ``make`` turns statistics into the fields of ``schema``."""

    def compute(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        parts = [make(statistics(texts)) for _, texts in slices(batch, "text")] or [make(statistics(Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))))]
        names = list(parts[0])
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[c] for p in parts])) for c in names], names)

    compute.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, schema)


def training_sample(
    docs: DataFrame, labels: DataFrame, most: int, held_out: F.Column | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Features and quality labels of at most ``most`` labelled documents, chosen by a hash of their id.

    Documents with contradicting labels, NULL ids or a true ``held_out`` (an expression over doc_id)
    take no part; of a repeated id, every row does.
    """
    known = labels.where("doc_id is not null and quality is not null")
    if held_out is not None:
        known = known.where(~held_out)
    known = known.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    known = known.where("label = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    stats = text_udf(lambda s: {f: s[f].astype(np.float64) for f in FEATURES}, ", ".join(f"{f} double" for f in FEATURES))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", stats("text").alias("s")).select("label", "s.*")
    data = rows.toPandas()
    return data[FEATURES].to_numpy(np.float64), data["label"].to_numpy(np.float64)
