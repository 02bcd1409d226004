"""Training sequences whose lengths are powers of two, none of which crosses documents.

A document of n tokens is cut as n is written in binary: into as many of the longest sequences as it
fills, then into one piece for each binary digit of the rest, longest first. Every piece is a sequence of
its own, so there is no padding and no attention between documents. Sequences of one length share a
bucket, from which batches of equally many tokens are drawn.

Each document is cut on its own, so nothing is shuffled and hot sources or very long texts make no task
wait for another.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lumbung.llm.packing import byte_encoder

#: Tokens of a training batch.
BATCH_TOKENS = 1 << 16
#: Documents handled at once in a worker.
ROWS = 256


def binary_lengths(total: int, longest: int) -> list[int]:
    """Powers of two that add up to ``total``, longest first; only ``longest`` may repeat."""
    full, rest = divmod(total, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def decompose_documents(
    docs: DataFrame,
    tokenizer: str,
    longest: int = 2048,
    end_id: int = 1,
    batch_tokens: int = BATCH_TOKENS,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, bucket, batch_id, ids.

    A document is its byte-level BPE ids and one end id; NULL and empty texts are the end id alone.
    ``longest`` is a power of two. A sequence is one piece, so its offset is 0. ``bucket`` is the binary
    logarithm of the length. ``batch_id`` names a batch of ``batch_tokens`` tokens from one bucket; the
    last batch that a task makes of a bucket may be smaller. ``ids`` holds packed little-endian unsigned
    32-bit ids (left out without ``with_ids``). Repeated rows are cut each on their own.
    """
    if longest < 1 or longest & (longest - 1) or batch_tokens < longest:
        raise ValueError("the longest sequence must be a power of two that fits into a batch")
    end = array("I", [end_id]).tobytes()
    kinds = {n: pa.int64() for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")}
    kinds |= {"bucket": pa.int32(), "batch_id": pa.int64()} | ({"ids": pa.binary()} if with_ids else {})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, made, task = byte_encoder(tokenizer), Counter(), TaskContext.get().partitionId() << 36
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            owner, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = (encoder.encode(text) if text else b"") + end
                total, start = len(ids) // 4, 0
                for length in binary_lengths(total, longest):
                    own, bucket = ids[4 * start : 4 * (start + length)], length.bit_length() - 1
                    # Buckets take turns in numbering sequences and batches, so numbers never meet.
                    sequence = task + (made[bucket] << 5) + bucket
                    group = task + (made[bucket] * length // batch_tokens << 5) + bucket
                    made[bucket] += 1
                    owner.append(i)
                    rows.append((start, length, zlib.crc32(own), total, sequence, 0, bucket, group, own)[: len(kinds)])
                    start += length
            columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
            made_of = [pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner, pa.int64())), *made_of], ["doc_id", *kinds])

    picked = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}
    schema = ", ".join(f"{n} {names[t]}" for n, t in kinds.items())
    return picked.mapInArrow(cut, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, {schema}")
