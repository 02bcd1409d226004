"""Sequences of binary lengths against the tokenizer's ids."""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from lumbung.llm import jobs
from lumbung.llm.binary_packing import binary_lengths, decompose_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("total, lengths", [(1, [1]), (13, [8, 4, 1]), (16, [16]), (49, [16, 16, 16, 1])])
def test_lengths_are_the_binary_digits(total, lengths):
    assert binary_lengths(total, 16) == lengths


def test_every_document_is_cut_into_its_ids(docs, rows, no_docs, path):
    model = Tokenizer.from_file(path)
    pieces = decompose_documents(docs, path, longest=64, batch_tokens=128).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces) and {p.offset for p in pieces} == {0}
    want = Counter()
    for i, text, *_ in rows:
        ids, start = [*model.encode(text or "", add_special_tokens=False).ids, 1], 0
        for n in binary_lengths(len(ids), 64):
            want[i, start, struct.pack(f"<{n}I", *ids[start : start + n]), len(ids)] += 1
            start += n
    assert Counter((p.doc_id, p.start, bytes(p.ids), p.doc_tokens) for p in pieces) == want
    batches = defaultdict(list)
    for p in pieces:
        assert p.length == 1 << p.bucket and zlib.crc32(p.ids) == p.ids_crc32
        batches[p.batch_id].append(p.length)
    assert all(len(set(b)) == 1 and sum(b) <= 128 for b in batches.values())
    assert decompose_documents(no_docs, path).count() == 0


def test_job_covers_every_document(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    made = jobs.sequences_of_binary_length(spark, sf0001)
    total = made.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).toPandas()
    assert len(total) == docs.count() and (total["sum(length)"] == total["max(doc_tokens)"]).all()
