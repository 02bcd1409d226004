"""Text statistics against plain counting, and the quality models on made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from lumbung.llm import additive_model, quality_trees
from lumbung.llm.additive_model import fit_quality, quality_score
from lumbung.llm.quality_trees import fit_rules, judge


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_statistics_and_rules(spark, docs, rows, no_docs):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    model = fit_rules(docs, labels)
    found = docs.select("doc_id", judge(model, "text").alias("v")).select("doc_id", "v.*").collect()
    assert Counter(tuple(r)[:7] for r in found) == Counter((i, *_counts(t)) for i, t, *_ in rows)
    assert all(not r.kept for r in found if r.base_failed)
    assert no_docs.select(judge(model, "text")).count() == 0


def test_models_learn_junk_and_score_empty_texts(spark):
    draw = np.random.default_rng(5)
    clean = [" ".join(draw.choice(["tree", "house", "river", "walks", "and"], 80)) for _ in range(200)]
    junk = [t.replace(" ", "$$$ ").replace("tree", "TREE") for t in clean]  # made-up junk
    data = [(i, t, int(i < 200)) for i, t in enumerate([*clean, *junk])]
    docs = spark.createDataFrame(data, "doc_id long, text string, label int")
    labels = docs.selectExpr("doc_id", "label quality").where("doc_id % 4 <> 0")
    scored = docs.where("doc_id % 4 = 0").select("label", quality_score(fit_quality(docs, labels), "text").alias("score")).collect()
    assert all((r.score >= 0.7) == bool(r.label) for r in scored)
    none = fit_quality(docs, labels.limit(0))
    odd = spark.createDataFrame([("",), (None,)], "text string").select(quality_score(none, "text")).collect()
    assert [r[0] for r in odd] == [0.5, 0.5]


def test_trees_never_rise_on_a_falling_feature():
    draw = np.random.default_rng(2)
    x = draw.random((3000, 3))
    y = (np.sin(9 * x[:, 0]) + x[:, 1] + draw.normal(0, 0.3, 3000) > 0.8).astype(float)
    model = quality_trees.fit(x, y, falling=(0,))
    for row in x[:50]:
        line = np.repeat(row[None], 101, 0)
        line[:, 0] = np.linspace(0, 1, 101)
        assert (np.diff(model.score(line)) <= 1e-12).all()


def test_additive_model_finds_an_interaction():
    draw = np.random.default_rng(4)
    x = draw.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)
    model = additive_model.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
