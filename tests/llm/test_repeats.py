"""Removal of repeats and the similarity join against brute force."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

from lumbung.llm import jaccard_join, shared_tables
from lumbung.llm.jaccard_join import first_of_similar, similar_documents
from lumbung.llm.recompression import remove_repeats
from lumbung.llm.suffix_dedup import merge_runs, remove_earlier_strings


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, rows, no_docs):
    size = 12
    words = [words_of(t) for _, t, *_ in rows]
    count = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    want = Counter()
    for (doc, *_), w in zip(rows, words, strict=True):
        gone = {k for i in range(len(w) - size + 1) if count[tuple(w[i : i + size])] > 1 for k in range(i, i + size)}
        want[doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    cleaned = remove_repeats(docs, size, rounds=3)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in cleaned.collect()) == want
    assert remove_repeats(no_docs).count() == 0


def test_earlier_strings(docs, rows, no_docs):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    first: dict[bytes, int] = {}
    for i, b in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        for k in range(len(b) - 49):
            first.setdefault(b[k : k + 50], i)
    want = Counter()
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - 49) if i is not None else ():
            if first[b[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        spans = sum(map(bool, bytes(gone).split(b"\0")))
        want[i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g)] += 1
    found = remove_earlier_strings(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want
    assert remove_earlier_strings(no_docs).count() == 0


def test_more_text_means_more_shards_and_the_same_result(spark, docs, monkeypatch):
    def cleaned():
        return Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in remove_earlier_strings(docs).collect())

    partitions, before = shared_tables.shard_count(spark), cleaned()
    assert shared_tables.shard_count(spark, docs) == partitions
    monkeypatch.setattr(shared_tables, "SHARD_TEXT_BYTES", 64)
    assert shared_tables.shard_count(spark, docs) > partitions
    assert cleaned() == before


def test_merging_runs_keeps_order_and_prefixes():
    runs = [[b"", b"ab", b"abc", b"b"], [b"ab", b"ab\0", b"abcdefghijk"], [], [b"abcdefghij", b"zz"]]

    def shared(a: bytes, b: bytes) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

    coded = [(r, [shared(a, b) for a, b in zip([b"", *r], r, strict=False)]) for r in runs]
    merged = [(runs[r][i], n) for r, i, n in merge_runs(coded)]
    order = [s for s, _ in merged]
    assert order == sorted(s for r in runs for s in r)
    assert [n for _, n in merged] == [shared(a, b) for a, b in zip([b"", *order], order, strict=False)]


def _components(rows, size: int, percent: int) -> Counter:
    sets = []
    for _, text, *_ in rows:
        w = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            root = [root[a] if r == root[b] else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return Counter((row[0], len(s), least[r]) for row, s, r in zip(rows, sets, root, strict=True))


def test_similar_documents(docs, rows, no_docs):
    found = similar_documents(docs, gram=4, percent=85)
    assert Counter(map(tuple, found.collect())) == _components(rows, 4, 85)
    assert similar_documents(no_docs).count() == 0


def test_one_of_each_group_stays(docs, rows):
    kept = Counter((r.doc_id, r.text) for r in first_of_similar(docs).collect())
    want = {i for i, _, least in _components(rows, 5, 80) if i is not None and i == least}
    # Equal rows count once, different texts with one id each for themselves.
    assert kept == Counter({(r[0], r[1]) for r in rows if r[0] in want}) + Counter((None, r[1]) for r in rows if r[0] is None)


def test_large_groups_meet_in_small_trees(spark, monkeypatch):
    """Near copies with an edit each, and texts that grow, link as in one tree, though no tree holds them all."""
    link = jaccard_join.link_group

    def small(sets, *rest):
        assert len(sets) <= 8
        return link(sets, *rest)

    monkeypatch.setattr(jaccard_join, "PROBES", 4)
    monkeypatch.setattr(jaccard_join, "link_group", small)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join([*base[: 3 * k], f"own{k}", *base[3 * k + 1 :]]) for k in range(30)]
    texts += [" ".join(f"v{i}" for i in range(n)) for n in (10, 12, 20, 23, 26, 30, 34, 50, 57, 65, 75, 100, 101)]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 4, 85).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter({(i, c): 1 for i, c in _linked(texts)})


def _linked(texts: list[str]) -> list[tuple[int, int]]:
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return list(enumerate(root))
