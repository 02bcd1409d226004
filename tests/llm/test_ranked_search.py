"""Ranked documents against scoring every document for every item."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from lumbung.llm import jobs, ranked_search
from lumbung.llm.ranked_search import ImpactTree, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    held = [c for _, c in counts if c]
    n, total, df = len(held), sum(sum(c.values()) for c in held), Counter(t for c in held for t in c)
    out: Counter = Counter()
    for item, text in items:
        if item is None:
            continue
        weight = {t: floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) for t in set(terms(text))}
        found = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(total, 1)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if c[t])
            if score > 0:
                found.append((-score, i))
        out.update((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1))
    return out


@pytest.mark.parametrize("k", [1, 5, 1000])
def test_ranking_equals_scoring_everything(spark, monkeypatch, docs, rows, no_docs, k):
    monkeypatch.setattr(ranked_search, "DOCUMENTS", 16)
    monkeypatch.setattr(ranked_search, "OPENED", 3)
    items = [(1, rows[3][1]), (2, "The a, A!"), (3, None), (4, ""), (5, "nowhere-seen"), (None, "a"), (1, "one two"), (6, rows[0][1][:200])]
    asked = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, doc_id string").repartition(2)
    found = Counter(map(tuple, rank_documents(docs, asked, k).collect()))
    assert found == plain([r[:2] for r in rows], items, k) and found
    assert rank_documents(no_docs, asked).count() == 0 == rank_documents(docs, asked.limit(0)).count()


def test_tree_leaves_most_ranges_closed():
    """One document stands out, so its path is nearly all that is looked at."""
    draw = np.random.default_rng(3)
    term, column = np.divmod(draw.choice(64 * 4096, 60_000, replace=False), 4096)
    impact = draw.integers(1, 50, len(term))
    term, column, impact = np.r_[term, [64] * 2], np.r_[column, 77, 900], np.r_[impact, 10_000, 9_000]
    tree = ImpactTree(term.astype(np.uint64), column, impact)
    looked = []
    tree.peak = _Counted(tree.peak, looked)
    found = tree.best(np.array([5, 9, 64], np.uint64), np.array([1, 1, 1]), 2)
    assert found[0].tolist() == [77, 900] and sum(looked) < 3 * 4096 / 4


class _Counted:
    def __init__(self, values, looked):
        self.values, self.looked = values, looked

    def __getitem__(self, at):
        self.looked.append(at.size)
        return self.values[at]


def test_job_ranks_all_documents(spark, sf0001):
    tables = [[tuple(r) for r in spark.read.parquet(f"{sf0001}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert Counter(map(tuple, jobs.benchmark_matches(spark, sf0001).collect())) == plain(*tables, 50)
