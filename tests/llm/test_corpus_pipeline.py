"""What the preparation steps do to texts on their way to packing."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from lumbung.llm.recompression import remove_repeats

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(draw: random.Random, n: int) -> str:
    return "".join(f"w{draw.randrange(10**6)}" + draw.choice([" ", " ", "\n", "\n\n  ", "\t"]) for _ in range(n))


def test_texts_keep_their_form_and_one_copy_of_a_passage(spark):
    """Made-up texts: a passage that two share, one in which it repeats, and two with one id."""
    draw = random.Random(8)
    code = "def f(x):\n    if x:\n        return  1\n\n" + _text(draw, 60)
    shared, twice = _text(draw, 50).strip(), _text(draw, 40).strip()
    rows = [(1, code), (2, f"{_text(draw, 30)}\n{shared}\nafter it"), (3, f"before\n{shared} {_text(draw, 30)}")]
    rows += [(4, f"{twice}\nmiddle\n{twice}\nend"), (5, _text(draw, 40)), (5, _text(draw, 45)), (6, shared)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], COLUMNS).repartition(3)
    alone = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    kept = corpus_pipeline.drop_repeated_passages(spark, alone, "").collect()
    texts = [r.text for r in kept]
    assert code in texts and all(t in texts for i, t in rows if i == 5)
    assert sum(t.count(shared) for t in texts) == 1 and sum(t.count(twice) for t in texts) == 1
    assert all(r.n_chars == len(r.text) for r in kept)
    assert next(r.text for r in kept if r.doc_id == 4) in (f"{twice}\nmiddle\nend", f"middle\n{twice}\nend")


def test_cuts_leave_one_side_of_the_white_space(spark):
    passage = " ".join(f"p{i}" for i in range(5))
    rows = [(1, f"a {passage} b"), (2, f"a\n{passage}\nb"), (3, f"\n{passage}\n"), (4, f"a {passage}\n b"), (5, f"é{passage[1:]}"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r.text for r in remove_repeats(docs, size=5, first_stays=True).collect()}
    assert sum(passage in t for t in out.values()) == 1 and (out[5], out[6]) == (rows[4][1], "")
    cut = {1: "a b", 2: "a\nb", 3: "\n", 4: "a\n b"}
    assert all(passage in out[i] or out[i] == cut[i] for i in cut)


def test_all_steps_over_a_corpus(spark, sf0001):
    """Documents that reach packing are the given ones, changed only where they share passages."""
    docs = given = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == given.columns, name
    texts = {r.doc_id: r.text for r in given.collect()}
    kept = docs.collect()
    same = sum(r.text == texts[r.doc_id] for r in kept)
    assert len(kept) > len(texts) / 3 and same > 0.8 * len(kept)
    for r in kept:
        words = iter(re.split(r"[ \t-\r]+", texts[r.doc_id]))
        assert all(w in words for w in re.split(r"[ \t-\r]+", r.text.strip(" \t\n\v\f\r")))
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept}
