"""Vector search against brute force, and derived WARC records."""

from __future__ import annotations

import gzip
import zlib

import numpy as np
import pytest

from lumbung.llm import vector_search
from lumbung.llm.vector_search import nearest_vectors
from lumbung.llm.warc import derive_records, digest, page_contents


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(1500, 12)).astype(np.float32)
    x[100:400] = x[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5001, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (None, x[3].tolist()), (5060, [1.0]), (7, x[7].tolist())]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    wide, hits = x.astype(np.float64), 0
    assert sorted(found.query_id.unique()) == list(range(0, 1500, 20))
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 21))
        score = (wide * wide[query]).sum(1)
        assert np.allclose(part.score, score[part.vec_id]) and query not in set(part.vec_id)
        assert list(zip(-part.score, part.vec_id)) == sorted(zip(-part.score, part.vec_id))
        score[query] = -np.inf
        hits += len(set(part.vec_id) & set(np.lexsort((np.arange(1500), -score))[:20]))
    assert hits >= 0.9 * 20 * 75
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_every_list_within_the_ratio_is_read(spark, monkeypatch):
    """With hundreds of lists and a ratio that takes in all, the answer is that of brute force."""
    monkeypatch.setattr(vector_search, "LIST_SIZE", 12)
    monkeypatch.setattr(vector_search, "SAMPLE", 2400)
    x = np.random.default_rng(2).normal(size=(3600, 48))
    x /= np.linalg.norm(x, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), ratio=9.0).toPandas()
    score = x[::20] @ x.T
    score[np.arange(180), np.arange(0, 3600, 20)] = -np.inf
    want = {(20 * q, int(v)) for q, row in enumerate(np.argsort(-score, axis=1)[:, :20]) for v in row}
    assert set(zip(found.query_id, found.vec_id)) == want


def test_walk_finds_the_lists_within_the_ratio_and_leaves_the_others():
    """Hundreds of centres in groups: what the walk finds is what comparing with every centre would."""
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(600, 16)) + 6 * draw.normal(size=(12, 16))[np.arange(600) % 12]
    graph = vector_search.Centroids(centres, *vector_search.link_centres(centres))
    queries = centres[::7] + 0.3 * draw.normal(size=(86, 16))
    away = np.linalg.norm(queries[:, None] - centres, axis=2)
    near = away <= 1.5 * away.min(1)[:, None]
    found = graph.within(queries, 1.5)
    assert (found & near).sum() >= 0.98 * near.sum() and found.mean() < 0.1
    assert graph.within(queries, 1e9).all()


def test_queries_that_miss_some_neighbours_still_get_enough(spark, monkeypatch):
    """With many small lists and a narrow ratio, vectors further away take the place of those not read."""
    monkeypatch.setattr(vector_search, "LIST_SIZE", 25)
    x = np.random.default_rng(9).normal(size=(4000, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), ratio=1.1).groupBy("query_id").count().toPandas()
    assert len(found) == 200 and (found["count"] == 20).all()


def test_query_in_a_small_remote_group_gets_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 12)
    x = np.random.default_rng(4).normal(size=(1200, 8))
    x[:, 0] = np.abs(x[:, 0]) + 4
    x[:6] = [-9.0, *[0.0] * 7]  # six copies, far from all others
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.where("vec_id = 0")).toPandas().sort_values("rank")
    score = x @ x[0]
    score[0] = -np.inf
    assert found.vec_id.tolist() == np.lexsort((np.arange(1200), -score))[:20].tolist()


def test_derived_records(spark):
    body = "<title>A &amp; B</title><script>x()</script><p>One<br>two</p><a href='/next'>more</a>".encode()
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Own: 1\r\n\r\n" + body
    rows = [("<urn:uuid:1>", "http://example.org/a", "2025-01-01T00:00:00Z", message), (None, None, None, None)]
    made = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, message binary")).collect()
    assert len(made) == 4 and made[0].refers_to == made[1].refers_to == "<urn:uuid:1>"
    metadata, text = (bytes(r.record).split(b"\r\n\r\n", 1) for r in made[:2])
    assert b"http-header: X-Own: 1" in metadata[1] and b"outlink: http://example.org/next" in metadata[1]
    assert text[1].decode().rstrip("\r\n") == "A & B\nOne\ntwo\nmore"
    assert made[1].source_digest == digest(body) and f"WARC-Refers-To-Payload-Digest: {digest(body)}".encode() in text[0]
    assert [made[3].content_length, made[3].refers_to] == [0, None]


PAGE = (
    "<title>Café &amp;\n bar</title><script>if (a < b) x('<p>')</script><p title='a > b'>One <b>wo</b>rd<br>é<!-- no -->t&eacute;"
    "<li><a class=x href='/n?a=1&amp;b=2&copy=3'>more</a><a name=top>top</a><a href=/n>again</a><div>&lt;b&gt;&nbsp;end"
)


def chunked(body: bytes) -> bytes:
    parts = [body[i : i + 7] for i in range(0, len(body), 7)]
    return b"".join(b"%X;x=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


@pytest.mark.parametrize(
    ("headers", "body"),
    [
        ("Content-Type: text/html", PAGE.encode()),
        ("Content-Type: text/html; charset=ISO-8859-1", PAGE.encode("cp1252")),
        ("Content-Type: text/html", b"<meta charset=windows-1252>" + PAGE.encode("cp1252")),
        ("Content-Type: text/html", PAGE.encode("utf-16")),
        ("content-encoding: gzip\r\nTransfer-Encoding: chunked", chunked(gzip.compress(PAGE.encode()))),
        ("Content-Encoding: deflate", zlib.compress(PAGE.encode())),
        ("Content-Encoding: deflate", zlib.compress(PAGE.encode(), wbits=-15)),
        ("Content-Encoding: gzip", PAGE.encode()),  # decompressed by the crawler
        ("Transfer-Encoding: chunked", PAGE.encode()),
    ],
)
def test_pages_read_alike_however_they_were_sent(headers, body):
    from lumbung.llm.warc import derive

    metadata, text = derive("<urn:uuid:1>", "http://example.org/", None, f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body)
    assert metadata["title"] == "Café & bar"
    assert metadata["links"] == ["/n?a=1&b=2&copy=3", "/n"]
    assert text["text"] == "One word été moretopagain <b>\xa0end"


def test_page_contents_of_odd_responses(spark):
    """Repeated, empty and missing messages, a clashing extra column, and no rows at all."""
    rows = [("<r1>", "u", None, b"<p>a", "x"), ("<r1>", "u", None, b"<p>a", "x"), ("<r2>", None, None, None, "y"), (None, None, None, b"b", "z")]
    sent = spark.createDataFrame(rows, "record_id string, target_uri string, date string, message binary, title string")
    records = derive_records(sent)
    assert records.count() == 8
    found = sorted(tuple(r) for r in page_contents(records).collect())
    assert found == [("<r1>", "u", None, [], "a"), ("<r2>", None, None, [], "")]
    assert derive_records(sent.limit(0)).count() == 0 and page_contents(derive_records(sent.limit(0))).count() == 0
