"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that ends it in the prefix's BPE encoding. An
automaton lists the tokens that end at a position; a token is the right one if it and the token that
ends the prefix before it are a pair that BPE would leave apart. Following the stored tokens back from
the end of the word gives the ids, in time linear in the length of the word and without merging.

Vocabulary files are those of the ``tokenizers`` library, for BPE models over byte characters with an
end-of-word suffix; NULL texts count as empty.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Encoded words that a worker remembers; it forgets all of them when there are more.
REMEMBERED_WORDS = 200_000
#: Documents handled at once in a worker.
ROWS = 256
#: Private characters for the last character of a word, which has symbols of its own.
_LAST = 0xF0000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Ids of single words (strings of byte characters)."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str):
        self.suffix = suffix
        own = {self._symbols(t): i for t, i in vocab.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            a, b = self._symbols(a), self._symbols(b)
            left, right, whole = own[a], own[b], own[a + b]
            self.ranks.setdefault((left, right), rank)
            self.halves.setdefault(whole, (left, right, rank))
        self.found = ahocorasick.Automaton()
        for token, i in own.items():
            if len(token) == 1 or i in self.halves:
                self.found.add_word(token, (len(token), i))
        self.found.make_automaton()
        self.apart = cache(self._apart)

    def _symbols(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix):
            token = token.removesuffix(self.suffix)
            return token[:-1] + chr(_LAST + ord(token[-1]))
        return token

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts of a token at one end, and the merge that takes each into a larger part."""
        out, until = [(token, float("inf"))], self.halves.get(token)
        while until:
            token = until[side]
            out.append((token, until[2]))
            until = self.halves.get(token)
        return out

    def _apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves the pair apart: no merge across the border comes before those inside.

        Equal merges go from left to right, so the border loses a tie with the left token and wins
        one with the right token.
        """
        starts = self._border(right, 0)
        for a, a_until in self._border(left, 1):
            for b, b_until in starts:
                rank = self.ranks.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode(self, word: str) -> list[int]:
        word = word[:-1] + chr(_LAST + ord(word[-1])) if self.suffix else word
        last, back = [-1] * len(word), [0] * len(word)
        for end, (size, token) in self.found.iter(word):
            before = end - size
            if last[end] < 0 and (before < 0 or last[before] >= 0 and self.apart(last[before], token)):
                last[end], back[end] = token, before
        out, at = [], len(word) - 1
        while at >= 0:
            out.append(last[at])
            at = back[at]
        return out[::-1]


class BpeTokenizer:
    """Encodes and decodes texts as the tokenizer file says."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        steps = spec["pre_tokenizer"].get("pretokenizers", [])
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or not steps or steps[0]["type"] != "Split":
            raise ValueError(f"{path}: a BPE vocabulary with an end-of-word suffix and a split pattern is needed")
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.words = WordEncoder(model["vocab"], merges, model["end_of_word_suffix"])
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.bytes = byte_characters()
        self.tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.known: dict[str, bytes] = _Remembered(self._word)

    def _word(self, word: str) -> bytes:
        return array("I", self.words.encode("".join(map(self.bytes.__getitem__, word.encode())))).tobytes()

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # Lower case is taken letter by letter, without the final form of sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.known.__getitem__, self.pattern.findall(text.lower())))

    def encode(self, text: str) -> bytes:
        """Ids as packed little-endian unsigned 32-bit integers."""
        if not self.special or not any(t in text for t in self.special):
            return self._plain(text)
        return b"".join(
            array("I", [self.special[part]]).tobytes() if part in self.special else self._plain(part)
            for part in self.cut.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """Tokens separated by blanks: the vocabulary has no decoder that would join them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Remembered(dict):
    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[key] = value = self.make(key)
        return value


@cache
def _tokenizer(path: str) -> BpeTokenizer:
    return BpeTokenizer(path)


def encode_documents(
    docs: DataFrame, tokenizer: str, decoded: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and ``ids``, packed little-endian unsigned 32-bit token ids.

    ``tokenizer`` is the path of the vocabulary file on every worker. With ``decoded``, a column of that
    name holds the text that the ids decode to. NULL and empty texts give no ids; repeated rows are
    encoded each on their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(tokenizer)
        for part in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            ids = [own.encode(t) if t else b"" for t in part.column(1).to_pylist()]
            columns = [part.column(0), pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array(map(own.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", *["decoded"] * decoded])

    picked = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    schema = f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids binary"
    return picked.mapInArrow(encode, schema + ", decoded string" * decoded)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Stored rows of ``encode_documents`` as doc_id and ``decoded``, the text of their ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(tokenizer)
        for part in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            texts = [own.decode(i) for i in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "decoded"])

    picked = encoded.select("doc_id", "ids")
    return picked.mapInArrow(decode, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, decoded string")
