"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors are grouped around centroids; a vector near the border of several groups is filed in each of
them. A graph in every worker's memory links each centroid to those around it. A query walks this graph to the
closest centroid and on to every one within a ratio of that distance, and reads their lists. The ratio is learned
from sampled vectors whose neighbours are known. A query whose lists hold fewer vectors than it asks for reads
all lists as close as those of the best sampled vectors instead, so it never comes back with fewer neighbours
than there are. What scores below the best of the sample is dropped where it is read. Lists too long for one
task are cut into chunks, so one very common vector cannot hold a task up.

One component more turns the largest inner product into the smallest distance: vectors are scaled to at
most unit length and filled up to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.shared_tables import map_file, new_folder, write_file
from lumbung.sources.files import delete_own

#: Vectors that the centroids are fitted to at most, and vectors of a list that one task reads.
SAMPLE, CHUNK = 40_000, 4_000
#: Vectors per centroid, and centroids at most (they are held in every worker).
LIST_SIZE, MOST_LISTS = 400, 4_096
#: A vector is also filed with centroids up to this many times as far as its closest, at most so many.
BORDER_RATIO, COPIES = 1.04, 3
#: Share of the sample's known neighbours whose lists the learned ratio takes in, and sampled vectors to learn from.
AIM, ASKED = 0.96, 2_000
#: Centroids that each one is linked to at least, and centroids from which every walk starts.
LINKS, ENTRIES = 24, 128
#: Queries that are sent together, and pairs of a query and a vector that are scored at once.
BLOCK, PAIRS = 2_048, 1 << 16
#: Queries that walk the graph together.
WALKS = 256


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Means of balanced groups: a group's size adds to the distance from its centre."""
    draw = np.random.default_rng(7)
    centres = sample[np.sort(draw.choice(len(sample), count, replace=False))]
    penalty = np.zeros(count)
    for _ in range(rounds):
        own = np.concatenate([np.argmin(_distances(sample[i : i + 4096], centres) + penalty, 1) for i in range(0, len(sample), 4096)])
        size = np.bincount(own, minlength=count)
        total = np.zeros_like(centres)
        np.add.at(total, own, sample)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], sample[draw.choice(len(sample), count)])
        penalty += 0.01 * (np.log1p(size) - np.log1p(len(sample) / count))
    return centres


def link_centres(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links both ways between each centre and the closest others, and the closest of those before it.

    The latter make one graph of all. Returns where each centre's links begin, and the centres linked to.
    """
    pairs = []
    for i in range(0, len(centres), 512):
        away = _distances(centres[i : i + 512], centres)
        own = np.arange(i, i + len(away))
        away[own - i, own] = np.inf
        near = np.argsort(away, axis=1)[:, :LINKS]
        away[np.arange(len(centres)) >= own[:, None]] = np.inf
        near = np.c_[near, away.argmin(1)]
        pairs.append(np.stack([np.repeat(own, near.shape[1]), near.ravel()]))
    a, b = np.concatenate(pairs, axis=1)
    a, b = np.unique(np.stack([np.r_[a, b], np.r_[b, a]])[:, np.r_[a, b] != np.r_[b, a]], axis=1)
    return np.searchsorted(a, np.arange(len(centres) + 1)), b


@dataclass
class Centroids:
    """Centres of the lists, and the graph that links them."""

    centres: np.ndarray
    first: np.ndarray
    links: np.ndarray

    def within(self, queries: np.ndarray, ratio: float) -> np.ndarray:
        """Which centres each query finds within ``ratio`` times the distance of the closest one.

        Links are followed from every centre within that distance, and from the closest so far, until no
        further one turns up.
        """
        away, passed = np.full((len(queries), len(self.centres)), np.inf), np.zeros((len(queries), len(self.centres)), bool)
        start = np.unique(np.linspace(0, len(self.centres) - 1, ENTRIES).astype(int))
        away[:, start] = _distances(queries, self.centres[start])
        while True:
            near = away <= ratio * away.min(1)[:, None] + 1e-9
            who, at = np.nonzero(near & ~passed)
            if not len(who):
                return near
            passed[who, at] = True
            new = np.zeros_like(near)
            size = self.first[at + 1] - self.first[at]
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            new[np.repeat(who, size), self.links[np.repeat(self.first[at], size) + place]] = True
            who, at = np.nonzero(new & np.isinf(away))
            for i in range(0, len(who), PAIRS):
                apart = queries[who[i : i + PAIRS]] - self.centres[at[i : i + PAIRS]]
                away[who[i : i + PAIRS], at[i : i + PAIRS]] = np.sqrt(np.einsum("ij,ij->i", apart, apart))

    def nearest(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists that each vector is filed in."""
        away = _distances(vectors, self.centres)
        order = np.argsort(away, axis=1)[:, :COPIES]
        away = np.take_along_axis(away, order, 1)
        return [o[a <= BORDER_RATIO * a[0] + 1e-12] for o, a in zip(order, away, strict=True)]


@dataclass
class Sample:
    """Some of the vectors, one for each id in the order of ids, and the lists that each is filed in.

    The closest list comes first, and again where there are fewer than ``COPIES``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lists: np.ndarray

    def best(
        self, ids: np.ndarray, queries: np.ndarray, k: int, read: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """A score that ``k`` vectors other than the query reach, and the lists closest to those vectors.

        ``read`` says which lists each query reads; other vectors then do not count. The score is minus infinity
        where there are fewer vectors.
        """
        score, lists = np.full(len(ids), -np.inf), np.zeros((len(ids), k), np.int64)
        if len(self.ids) <= k:
            return score, lists
        step = max(1, (1 << 22) // len(self.ids))
        for i in range(0, len(ids), step):
            found = queries[i : i + step] @ self.vectors.T
            own = np.minimum(np.searchsorted(self.ids, ids[i : i + step]), len(self.ids) - 1)
            same = np.flatnonzero(self.ids[own] == ids[i : i + step])
            found[same, own[same]] = -np.inf
            if read is not None:
                found[~np.logical_or.reduce([read[i : i + step, c] for c in self.lists.T])] = -np.inf
            best = np.argpartition(found, -k, axis=1)[:, -k:]
            score[i : i + step] = np.take_along_axis(found, best, 1).min(1)
            lists[i : i + step] = self.lists[best, 0]
        return score, lists


def learn_ratio(sample: Sample, centroids: Centroids, k: int, total: int) -> float:
    """How far lists must be read, as a multiple of the closest one's distance, to take in enough neighbours.

    Of ``total`` vectors the k nearest to a query are about as close as the k * sample / total nearest of
    the sample, so those are the neighbours to learn from.
    """
    asked = np.linspace(0, len(sample.ids) - 1, min(ASKED, len(sample.ids))).astype(int)
    known = max(1, round(k * len(sample.ids) / max(total, 1)))
    if len(sample.ids) <= known:
        return np.inf
    needed = []
    for part in np.array_split(asked, max(1, len(asked) * len(sample.ids) >> 22)):
        found = sample.vectors[part] @ sample.vectors.T
        found[np.arange(len(part)), part] = -np.inf
        best = np.argpartition(found, -known, axis=1)[:, -known:]
        away = _distances(_asked(sample.vectors[part]), centroids.centres)
        # One of a neighbour's lists is enough to find it.
        closest = away[np.arange(len(part))[:, None, None], sample.lists[best]].min(2)
        needed.append((closest / np.maximum(away.min(1), 1e-9)[:, None]).ravel())
    return float(np.quantile(np.concatenate(needed), AIM))


def _asked(x: np.ndarray) -> np.ndarray:
    """Queries among the filled vectors: of unit length, with nothing in the component that fills up."""
    return np.c_[x / np.linalg.norm(x, axis=1)[:, None], np.zeros(len(x))]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _filled(x: np.ndarray, longest: float) -> np.ndarray:
    x = x / longest
    return np.c_[x, np.sqrt(np.maximum(1 - (x * x).sum(1), 0))]


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best ids of each query, each with its best score."""
    order = np.lexsort((-score, ids, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.ones(len(ids), bool)
    new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
    query, ids, score = query[new], ids[new], score[new]
    order = np.lexsort((ids, -score, query))
    order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return query[order], ids[order], score[order]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, ratio: float | None = None, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query, other than itself.

    Returns query_id, rank from 1, vec_id and score, the inner product in double precision; ties go to
    the smaller id. Rows without an id or vector, with a zero vector, with a missing or non-finite
    component or with another length than most vectors take no part. Of a repeated id, the best row counts.
    ``ratio`` says how many times as far as the closest centroid lists are read; it is learned if not given.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
        return rows.withColumn("square", square).where("id is not null and square > 0 and square < double('infinity')")

    rows = usable(vectors)
    lengths = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max("square").alias("most"))
    length = lengths.orderBy(F.desc("rows"), "n").first()
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if length is None:
        return none
    longest = float(np.sqrt(length["most"]))
    rows = rows.where(F.size("v") == length["n"]).select("id", "v")
    asked = usable(queries).where(F.size("v") == length["n"]).select("id", "v")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    count = max(1, min(length["rows"] // LIST_SIZE, MOST_LISTS, sample.num_rows // 8))
    drawn = _matrix(sample["v"])
    centres = fit_centroids(_filled(drawn, longest), count)
    centroids = Centroids(centres, *link_centres(centres))
    known, once = np.unique(sample["id"].to_numpy(), return_index=True)
    filed = [x for i in range(0, len(once), 2048) for x in centroids.nearest(_filled(drawn[once[i : i + 2048]], longest))]
    filed = [np.r_[x, np.full(COPIES - len(x), x[0])] for x in filed]
    known = Sample(known, drawn[once], np.array(filed))
    ratio = ratio or learn_ratio(known, centroids, k, length["rows"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 2048) for b in batches for i in range(0, b.num_rows, 2048)):
            lists = centroids.nearest(_filled(_matrix(part.column("v")), longest))
            owner = pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lists), pa.int32()), part.column("id").take(owner), part.column("v").take(owner)], ["list", "id", "v"])

    folder = new_folder(spark, "posting-lists")
    rows.mapInArrow(file, "list int, id long, v array<double>").write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    # At most one count for each centroid.
    held = np.zeros(count, np.int64)
    for row in lists.groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    chunks = np.maximum(-(-held // CHUNK), 1)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A query reads many lists, so vectors are written once and lists get places in that file.
        for part in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            ids, x = part.column("id").to_numpy(), _matrix(part.column("v"))
            unit = _asked(x)
            near = np.concatenate([centroids.within(unit[i : i + WALKS], ratio) for i in range(0, len(x), WALKS)])
            # A vector may be filed several times, and the query's own does not count.
            few = np.flatnonzero(near @ held <= COPIES * (k + 1))
            if len(few):
                away, (score, lists_of) = _distances(unit[few], centroids.centres), known.best(ids[few], x[few], k)
                reach = np.where(np.isinf(score), np.inf, np.take_along_axis(away, lists_of, 1).max(1))
                near[few] |= away <= reach[:, None] + 1e-6
            # Only what is read counts here, so that at least k vectors pass wherever the sample has them.
            floor = known.best(ids, x, k, near)[0]
            block = f"{folder}/queries/{uuid.uuid4().hex}"
            # A little less, as sums of products differ in their last digits with the order of adding.
            write_file(block, ids, floor - 1e-9 * longest * np.linalg.norm(x, axis=1), x)
            own, who = np.nonzero(near.T)
            own, first = np.unique(own, return_index=True)
            who = [w.tobytes() for w in np.split(who.astype(np.uint16), first[1:])]
            found = [(c, n, block, w) for c, w in zip(own.tolist(), who, strict=True) for n in range(chunks[c])]
            kinds = (pa.int32(), pa.int32(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(f, t) for f, t in zip(zip(*found, strict=True), kinds, strict=True)], ["list", "chunk", "block", "who"])

    wide = F.element_at(F.lit(chunks.tolist()), F.col("list") + 1)
    lists = lists.withColumn("chunk", F.pmod(F.xxhash64("id"), wide).cast("int"))

    def compare(own: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if own.num_rows and asked.num_rows:
            ids, x = own["id"].to_numpy(), _matrix(own["v"])
            step = max(1, PAIRS // len(ids))
            for block, who in zip(asked["block"].to_pylist(), asked["who"].to_pylist(), strict=True):
                data, who = map_file(block, np.float64), np.frombuffer(who, np.uint16)
                n = len(data) // (x.shape[1] + 2)
                query, floor, q = data[:n].view(np.int64)[who], data[n : 2 * n][who], data[2 * n :].reshape(n, -1)[who]
                for i in range(0, len(who), step):
                    near = (q[i : i + step] @ x.T >= floor[i : i + step, None]) & (query[i : i + step, None] != ids)
                    of, at = np.nonzero(near)
                    of += i
                    # Multiplied and added in one order for every row, so that equal vectors tie.
                    score = (x[at] * q[of]).sum(1)
                    for v, o in zip(_best(query[of], ids[at], score, k), out, strict=True):
                        o.append(v)
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({n: pa.array(np.concatenate(o) if o else [], t) for (n, t), o in zip(kinds.items(), out, strict=True)})

    wanted = asked.mapInArrow(select, "list int, chunk int, block string, who binary")
    pairs = lists.groupBy("list", "chunk").cogroup(wanted.groupBy("list", "chunk")).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    result = new_folder(spark, "neighbours")
    best.select("query_id", "rank", "vec_id", "score").write.parquet(result)
    delete_own(spark, folder)
    return spark.read.parquet(result)
