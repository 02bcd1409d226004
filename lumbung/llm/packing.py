"""Packing of tokenized documents into training sequences of a fixed length.

Bounded-space online best fit: each task keeps a fixed number of open sequences and a bitset of their
free places. A piece goes to the fullest sequence that still takes it, found as the lowest bit at or
above its length; when a new sequence would be one too many, the fullest open one closes. Sequences
never span tasks, so packing needs no shuffle, and a task's loss is at most its last open sequences.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tiktoken import Encoding

from lumbung.llm.bpe import byte_characters

#: Sequences a task keeps open.
OPEN_SEQUENCES = 1024
#: Documents handled at once in a worker.
ROWS = 256
#: How byte-level BPE splits a text before it merges.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class OpenSequences:
    """Open sequences by free places; ``put`` says where a piece goes."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free: dict[int, list[int]] = {}
        self.bits = self.count = self.made = 0

    def _take(self, room: int) -> int:
        held = self.free[room]
        sequence = held.pop()
        if not held:
            self.bits ^= 1 << room
        self.count -= 1
        return sequence

    def put(self, length: int) -> tuple[int, int]:
        """The sequence and the place in it of a piece of 1 to ``size`` tokens."""
        fitting = self.bits >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.made
            self.made += 1
            if length < self.size and self.count == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
        left = room - length
        if left:
            self.free.setdefault(left, []).append(sequence)
            self.bits |= 1 << left
            self.count += 1
        return sequence, self.size - room


class ByteEncoder:
    """Packed ids of texts by a byte-level BPE vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        own = {c: b for b, c in byte_characters().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {bytes(map(own.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        made = [vocab[bytes(own[c] for c in "".join(m.split(" ") if isinstance(m, str) else m))] for m in spec["model"]["merges"]]
        if made != sorted(made):
            raise ValueError(f"{path}: ids must follow the order of the merges")
        self.model = Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=vocab, special_tokens={})
        self.special = {t: array("I", [i]).tobytes() for t, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def encode(self, text: str) -> bytes:
        if not any(t in text for t in self.special):
            return self.model.encode_to_numpy(text, disallowed_special=()).tobytes()
        return b"".join(
            self.special[p] if p in self.special else self.model.encode_to_numpy(p, disallowed_special=()).tobytes()
            for p in self.cut.split(text)
        )


@cache
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    size: int = 2048,
    end_id: int = 0,
    open_sequences: int = OPEN_SEQUENCES,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids.

    A document is its byte-level BPE ids and one end id; NULL and empty texts are the end id alone. Only
    a document of more than ``size`` tokens is cut, into full pieces after a first one that takes the
    rest. ``ids`` holds packed little-endian unsigned 32-bit ids (left out without ``with_ids``) and
    ids_crc32 their checksum. Repeated rows are packed each on their own.
    """
    end = array("I", [end_id]).tobytes()
    names = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences = byte_encoder(tokenizer), OpenSequences(size, open_sequences)
        task = TaskContext.get().partitionId() << 36
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            owner, rows, pieces = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = (encoder.encode(text) if text else b"") + end
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    own = ids[4 * a : 4 * b]
                    sequence, offset = sequences.put(b - a)
                    owner.append(i)
                    rows.append((n, a, b - a, zlib.crc32(own), task + sequence, offset))
                    if with_ids:
                        pieces.append(own)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], t) for t in kinds]
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), *columns]
            if with_ids:
                columns.append(pa.array(pieces, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, *["ids"] * with_ids])

    picked = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    schema = f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return picked.mapInArrow(pack, schema + ", ids binary" * with_ids)
