"""Helpers for corpus tests: small documents made up here, with odd rows among them."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, source string, n_words string"


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, NULLs, empty and long texts."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeéñß") for _ in range(draw.randint(1, 7))) for _ in range(400)] + ["The", "a", "a"]

    def text(n: int) -> str:
        return "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\n", "\t ", ". "]) for _ in range(n))

    shared = text(60)
    texts = [text(draw.randint(1, 120)) for _ in range(40)]
    texts += [shared + text(30), text(20) + shared + text(5), shared, texts[3], texts[3], texts[5].upper()]
    long = text(400).split(" ")
    texts.append(" ".join(long))
    for k in range(6):
        near = list(long)
        near[50 * k] = "changed"
        texts.append(" ".join(near))
    texts += ["a " * 90, "a " * 70 + "b", "ab" * 200, "x" * 3000, "", None, " \n\t ", "one", "one", "two words", "a\0b\0" * 40]
    out = [(i, t, "s", "clash") for i, t in enumerate(texts)]
    return [*out, out[45], out[3], (None, texts[3], None, None), (None, None, None, None), (7, texts[9], "s", None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
