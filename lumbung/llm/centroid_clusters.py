"""Exact k-means over integer vectors, with a bounded search for the nearest centroid.

Every vector remembers its nearest and second-nearest centroid, with bounds on both distances. When the
centroids have moved, the bounds move along; most vectors then need no distance at all. For the others
the search starts at the closer of the two and takes the other centroids in order of their distance from
it. It ends at a ball around the start that no closer centroid can lie outside of, and the ball shrinks as
closer ones are found. Bounds are floating-point numbers with a margin, but what survives them is compared
in integers, so the result is that of comparing every vector with every centroid.

Vectors are written once, in blocks; what a block remembers lies in a small file of its own. A round reads
the blocks where they are and sends only sums for each centroid, so no vector is ever shuffled and copies or
large clusters burden no single task. A block whose file is missing is searched from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.shared_tables import new_folder, read_file, write_file
from lumbung.sources.files import delete_own

#: Vectors of a block.
BLOCK = 4_096
#: Components must stay below this, so that squared distances are exact.
LARGEST = 1 << 26
#: Rounding of bounds stays far below this; integer distances are compared without it.
MARGIN = 1e-3
_HELD = np.dtype([("near", "i4"), ("next", "i4"), ("upper", "f8"), ("lower", "f8")])


@dataclass
class Centroids:
    """Centroids and, for each, the others in order of their distance from it."""

    values: np.ndarray

    @cached_property
    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        away = np.stack([np.sqrt(((self.values - c) ** 2).sum(1)) for c in self.values])
        np.fill_diagonal(away, -1)
        order = np.argsort(away, axis=1, kind="stable")[:, 1:]
        return order, np.take_along_axis(away, order, 1)

    def squares(self, vectors: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Exact squared distance of each vector from its own centroid."""
        apart = vectors - self.values[own]
        return np.einsum("ij,ij->i", apart, apart)

    def search(self, vectors: np.ndarray, held: np.ndarray) -> None:
        """Bring ``held``, the bounds of the vectors, up to date; ``near`` is then the nearest centroid."""
        order, away = self.neighbours
        # Nothing is closer than a centroid within half the way to its closest neighbour.
        half = away[:, 0] / 2 if len(self.values) > 1 else np.full(1, np.inf)
        at = np.flatnonzero(held["upper"] + MARGIN >= np.maximum(held["lower"], half[held["near"]]))
        held["upper"][at] = np.sqrt(self.squares(vectors[at], held["near"][at]))
        at = at[held["upper"][at] + MARGIN >= np.maximum(held["lower"][at], half[held["near"][at]])]
        if not len(at):
            return
        x, near, other = vectors[at], held["near"][at], held["next"][at]
        first, second = self.squares(x, near), self.squares(x, other)
        swap = (second < first) | (second == first) & (other < near)
        near, other = np.where(swap, other, near), np.where(swap, near, other)
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        start, passed, reach = near.copy(), other.copy(), np.sqrt(first)
        going = np.arange(len(at))
        for step in range(order.shape[1]):
            going = going[away[start[going], step] <= reach[going] + np.sqrt(second[going]) + MARGIN]
            if not len(going):
                break
            c = order[start[going], step]
            new = c != passed[going]
            i, c = going[new], c[new]
            square = self.squares(x[i], c)
            best = (square < first[i]) | (square == first[i]) & (c < near[i])
            j, k = i[best], i[~best & (square < second[i])]
            other[j], second[j] = near[j], first[j]
            near[j], first[j] = c[best], square[best]
            other[k], second[k] = c[~best & (square < second[i])], square[~best & (square < second[i])]
        held["near"][at], held["next"][at] = near, other
        held["upper"][at], held["lower"][at] = np.sqrt(first), np.sqrt(second)


def _moved(held: np.ndarray, before: Centroids, now: Centroids) -> np.ndarray:
    """The bounds after the centroids went from ``before`` to ``now``."""
    step = np.sqrt(((now.values - before.values) ** 2).sum(1))
    held = held.copy()
    held["upper"] += step[held["near"]]
    held["lower"] -= step.max()
    return held


def _fresh(rows: int, centroids: int) -> np.ndarray:
    held = np.zeros(rows, _HELD)
    held["next"], held["upper"] = min(1, centroids - 1), np.inf
    return held


def _usable(column: Column, size: int) -> Column:
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (F.size(column) == size) & finite


def cluster_vectors(
    vectors: DataFrame,
    centroids: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Vectors of other than ``size`` components, or with a missing or non-finite one, take no part. Components
    become the integers floor(``scale`` * x), which must stay within 2^26. The centroids start as the vectors
    with the smallest SHA-256 of "seed:id" (equal ids: the smaller vector first, NULL ids last), fewer if there
    are fewer vectors. Each round assigns every vector to the nearest centroid, ties to the smaller number, and
    moves each centroid that has vectors to the floor of their mean. ``distance`` is squared and from the last
    centroids; the inertias are its sums. Repeated rows count each on their own.
    """
    spark = vectors.sparkSession
    whole = F.transform(vectors[vector_col], lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(_usable(vectors[vector_col], size)).select(vectors[id_col].alias("vec_id"), whole.alias("v"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    folder = new_folder(spark, "vector-blocks")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        for part in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            values = part.column("v").flatten().to_numpy(zero_copy_only=False)
            if np.abs(values).max(initial=0) > LARGEST:
                raise ValueError(f"components must stay within {LARGEST} after scaling")
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("vec_id"))
            yield pa.RecordBatch.from_arrays([pa.array([f"{task}-{made}"]), ids, pa.array([values.astype("<i4").tobytes()], pa.binary())], ["block", "ids", "v"])
            made += 1

    rows.mapInArrow(gather, f"block string, ids array<{kind}>, v binary").write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(f"block string, ids array<{kind}>, v binary").parquet(f"{folder}/blocks")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.orderBy(F.asc_nulls_last(drawn), "v").limit(centroids).collect()
    columns = "vec_id {}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string".format(kind)
    if not start:
        delete_own(spark, folder)
        return spark.createDataFrame([], columns)
    history = [Centroids(np.array([r["v"] for r in start], np.int64))]

    def assigned(turn: int, path: list[Centroids]):
        """Blocks in round ``turn``: their row, vectors and nearest centroids."""

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
            for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
                x = np.frombuffer(row.column("v")[0].as_buffer(), "<i4").reshape(-1, size).astype(np.int64)
                own = f"held/{row.column('block')[0].as_py()}"
                held = read_file(f"{folder}/{turn - 1}/{own}", _HELD)
                held = _moved(held, *path) if len(held) == len(x) else _fresh(len(x), len(path[-1].values))
                path[-1].search(x, held)
                write_file(f"{folder}/{turn}/{own}", held)
                yield row, x, held["near"]

        return each

    def totals(turn: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of vectors and their sums for each centroid; of the last round, their distances instead."""
        path, last = history[-2:], turn == rounds

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n = len(path[-1].values)
            count, total = np.zeros(n, np.int64), np.zeros((n, 1 if last else size), np.int64)
            for _, x, near in assigned(turn, path)(batches):
                count += np.bincount(near, minlength=n)
                np.add.at(total, near, path[-1].squares(x, near)[:, None] if last else x)
            out = np.c_[count, total]
            cluster, part = np.indices(out.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, part, out)], ["cluster", "part", "value"])

        sums = blocks.mapInArrow(add, "cluster long, part long, value long").groupBy("cluster", "part").agg(F.sum("value").alias("value"))
        # One number for each centroid and component.
        got = sums.toPandas()
        out = np.zeros((len(path[-1].values), got["part"].max() + 1), np.int64)
        out[got["cluster"], got["part"]] = got["value"]
        return out[:, 0], out[:, 1:]

    for turn in range(rounds):
        count, total = totals(turn)
        now = history[-1].values
        history.append(Centroids(np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], now)))
        if turn:
            delete_own(spark, f"{folder}/{turn - 1}")
    inertia = totals(rounds)[1][:, 0]
    final = history[-1]
    names = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.values.tolist()])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, x, near in assigned(rounds + 1, [final, final])(batches):
            found = [near, final.squares(x, near), inertia[near], np.full(len(near), inertia.sum()), names[near]]
            yield pa.RecordBatch.from_arrays([row.column("ids").flatten(), *map(pa.array, found)], ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    result = new_folder(spark, "clusters")
    blocks.mapInArrow(label, columns).write.parquet(result)
    delete_own(spark, folder)
    return spark.read.schema(columns).parquet(result)
