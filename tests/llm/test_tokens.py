"""Token ids, packing and the language model against plain versions."""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lumbung.llm.bpe import BpeTokenizer, decode_documents, encode_documents
from lumbung.llm.gram_tables import PackedBlocks, unpack_blocks
from lumbung.llm.kneser_ney import END, score_documents, train
from lumbung.llm.packing import OpenSequences, pack_documents
from lumbung.llm.words import Texts, combine, mix


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_ids_equal_merging(docs, rows, no_docs):
    path = vocabulary("word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    encoded = encode_documents(docs, path, decoded=True)
    got = Counter((r.doc_id, bytes(r.ids), r.decoded) for r in encoded.collect())
    ids = [(i, model.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows]
    assert got == Counter((i, struct.pack(f"<{len(x)}I", *x), model.decode(x, skip_special_tokens=False)) for i, x in ids)
    again = Counter((r.doc_id, r.decoded) for r in decode_documents(encoded, path).collect())
    assert again == Counter((i, d) for i, _, d in got.elements())
    assert encode_documents(no_docs, path).count() == 0


@pytest.mark.parametrize("text", ["<|endoftext|> a<|startoftext|>", "ΑΣ Σς İI", "a" * 501, "hahahaha!!!!???", "it's we'll\x85x", "漢字🙂é"])
def test_bpe_special_texts(text):
    path = vocabulary("word_bpe_49k.json")
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(BpeTokenizer(path).encode(text), "<u4").tolist() == want


def test_packing_keeps_every_token(docs, rows, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, size=64).collect()
    held: dict[int, list] = {}
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        held.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in held.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(len(model.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    assert sum(p.length for p in pieces) == total
    assert all(p.length == 64 for p in pieces if p.piece > 0)
    assert pack_documents(no_docs, path).count() == 0


def test_fullest_sequence_takes_a_piece_and_closes_first():
    open_ones = OpenSequences(10, most=2)
    assert [open_ones.put(n) for n in (6, 7, 3)] == [(0, 0), (1, 0), (1, 7)]
    assert open_ones.put(8) == (2, 0)
    assert open_ones.put(9) == (3, 0)  # closes sequence 2, which has the least room
    assert open_ones.put(2) == (0, 6)


def test_language_model(docs, rows, no_docs):
    model = train(docs)
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")), None] for _, t, *_ in rows]
    count = Counter(w for t in tokens for w in t)
    total, words = sum(count.values()), len(count)
    assert (model.stats["tokens"], model.stats["words"]) == (total, words)
    base = sorted(round(sum(math.log10((count[w] + 1) / (total + words + 1)) for w in t), 6) for t in tokens)
    scored = score_documents(docs, model).collect()
    assert sorted(round(r.base_score, 6) for r in scored) == base
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    assert score_documents(no_docs, model).count() == 0
    empty = score_documents(docs.where("text = ''"), train(no_docs)).first()
    assert (empty.n_tokens, empty.n_known, empty.score) == (1, 0, 0.0)


def test_probabilities_sum_to_one(docs, rows):
    """After any word, all known words and the place of unknown ones share a probability of one."""
    model = train(docs, order=2)
    known = sorted({w for _, t, *_ in rows for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))})
    for before in ("a", "the", "nowhere-seen"):
        texts = [f"{before} {w}".encode() for w in [*known, "never-seen-before"]]
        first = model.score(Texts(np.frombuffer(before.encode(), np.uint8), np.array([0, len(before)])))["score"]
        both = model.score(Texts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])))["score"]
        # Take the ends off: each text is before, word, end.
        ends = np.array([_end_after(model, w) for w in [*known, "never-seen-before"]])
        start = first[0] - _end_after(model, before)
        assert abs((10 ** (both - ends - start)).sum() + 10 ** _end_after(model, before) - 1) < 1e-6


@pytest.mark.parametrize("order", [2, 3, 4])
def test_probabilities_sum_to_one_after_several_words(docs, rows, order):
    model = train(docs, order)
    known = sorted({w for _, t, *_ in rows for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))})
    for before in ("", "a", "a a", "a a a a", "two words", "nowhere-seen a"):
        texts = [before.encode(), *(f"{before} {w}".encode() for w in [*known, "never-seen-before"])]
        score, *_, first = model.token_scores(Texts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])))
        # The end of the first text, and the last word of each other.
        assert abs((10 ** score[np.r_[first[1] - 1, first[2:] - 2]]).sum() - 1) < 1e-6


def test_context_beyond_one_word_counts(spark):
    """What follows "b" depends on the word before it."""
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["a b c", "x b y"] * 20)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b c"), (2, "a b y")], "doc_id long, text string")
    seen, other = (r.score for r in score_documents(asked, train(docs)).orderBy("doc_id").collect())
    assert seen > other + 0.5


def test_stored_triples_take_few_bytes(spark):
    """Nearly all triples of a corpus occur once, so what each takes decides how much disk a model needs."""
    # Made-up words, for this test alone.
    words = np.random.default_rng(5).integers(0, 3000, (40, 1000))
    docs = spark.createDataFrame([(i, " ".join(f"w{w}" for w in row)) for i, row in enumerate(words.tolist())], "doc_id long, text string")
    model = train(docs)
    files = [f for f in os.scandir(model.grams[2].folder.removeprefix("file:")) if not f.name.startswith(".")]
    assert sum(f.stat().st_size for f in files) < 7 * model.sizes[2][4]


def test_packed_blocks_keep_sums():
    rng = np.random.default_rng(6)
    word = rng.integers(0, 500, 5000).astype(np.uint64)
    count = rng.choice([0, 1, 300, 2**40], 5000)
    blocks = PackedBlocks(1, 4)
    sent = pa.Table.from_batches([*blocks.add(mix(word), word, count), *blocks.flush()])
    assert sent.num_rows == 4
    got = dict(zip(*(c.tolist() for c in unpack_blocks(sent, 2)), strict=True))
    assert got == {int(w): int(count[word == w].sum()) for w in np.unique(word)}


def _end_after(model, word: str) -> float:
    """log10 probability of an end after a word: two texts differ by it alone."""
    found = np.maximum(_name(word), np.uint64(3))
    pair = model.grams[1].find(combine(found, np.array([END])))[1].astype(int)
    hit, count, before, after, n1, n2, n3 = model.grams[0].find(mix(np.r_[found, END]))
    u, d = model.discounts
    words_1, words_2, *_ = model.sizes[0]
    spared = u[1] * words_1 + u[2] * words_2
    spared += u[3] * (model.stats["words"] - words_1 - words_2)
    low = (before[1] - u[min(before[1], 3)] + spared / (model.stats["words"] + 1)) / model.sizes[1][4]
    rest = (d[1] * n1[0] + d[2] * n2[0] + d[3] * n3[0]) / after[0] if after[0] else 1.0
    return float(np.log10((pair[0] - d[min(pair[0], 3)]) / max(after[0], 1) + rest * low))


def _name(word: str) -> np.ndarray:
    from lumbung.llm.words import hash_spans

    data = np.frombuffer(word.encode(), np.uint8)
    return hash_spans(data, np.array([0]), np.array([len(data)])) >> np.uint64(16)
