"""Similarity join of documents on their sets of word n-grams, with prefix trees.

Every set is put into one global order, grams that many documents share last. Two sets as similar as
asked for then share a gram in their first few, so documents meet in the groups of these grams. In a
group the sets form a prefix tree: a set walks down the tree, sharing the overlap of a common path
between all sets below it, and leaves out a subtree when the grams that remain cannot reach the wanted
overlap, or when the sets below are already linked to it.

Sets that are equal are one node of the graph of links, however many documents have them. A group's
links are sent as a star for each component, so a large group of copies never becomes pairs. A group too
large for one tree is written once and cut into blocks by size; each two blocks that can have links meet in
a tree of their own.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.components import components
from lumbung.llm.shared_tables import (
    Blocks,
    Table,
    build_table,
    map_file,
    new_folder,
    shard_count,
    shard_of,
    unpack,
    write_file,
)
from lumbung.llm.words import Texts, combine, hash_spans, hash_windows, mix, slices, split_words, windows
from lumbung.sources.files import delete_own

#: Sets of a block; a tree has at most two blocks.
PROBES = 2048
#: Groups that a task remembers.
RECENT_GROUPS = 16
_COUNTS = {"key": "u8", "n": "u4"}
_PREFIX = {"key": "u8", "set": "u8", "size": "u4"}
_NAMES = {"key": "u8"}
_FILED = {"start": "i8", "size": "i8"}
_HASH = np.uint64((1 << 56) - 1)


def gram_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of all texts, text by text and sorted in each, and where each text's begin.

    A text with fewer words than a gram has its whole word sequence as its only gram.
    """
    texts = texts.lower()
    words = split_words(texts)
    names, owner = hash_spans(texts.data, words.starts, words.ends), words.owner()
    at = windows(words, size)
    grams, of = [hash_windows(names, at, size)], [owner[at]]
    for n in range(1, size):
        short = words.first[:-1][np.diff(words.first) == n]
        grams.append(hash_windows(names, short, n))
        of.append(owner[short])
    grams, of = np.concatenate(grams), np.concatenate(of)
    order = np.argsort(grams)
    order = order[np.argsort(of[order], kind="stable")]
    grams, of = grams[order], of[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])] if len(grams) else np.zeros(0, bool)
    return grams[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def _named_sets(texts: Texts, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' sets as ``gram_sets`` gives them, and a name for each that equal sets share."""
    grams, first = gram_sets(texts, gram)
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)]
    return grams, first, combine(total[first[1:]] - total[first[:-1]], np.diff(first).astype(np.uint64))


def _write_names(docs: DataFrame, gram: int, folder: str) -> None:
    """One row per document: n grams and the name of the set."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                _, first, name = _named_sets(texts, gram)
                columns = [part.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(name.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "name"])

    docs.mapInArrow(make, "doc_id long, n long, name long").write.parquet(folder)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def _distinct(keys: np.ndarray, *rest: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair of the first two columns (or key of one) once."""
    order = np.argsort(combine(keys, rest[0]) if rest else keys)
    columns = [c[order] for c in (keys, *rest)]
    new = np.zeros(len(keys), bool)
    new[:1] = True
    for c in columns[:2]:
        new[1:] |= c[1:] != c[:-1]
    columns = [c[new] for c in columns]
    order = np.argsort(columns[0], kind="stable")
    return tuple(c[order] for c in columns)


def _sets(batch: pa.RecordBatch, gram: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Names, sizes and joined grams of the sets of a batch of texts, a slice at a time and equal sets once.

    Grams take more room than the texts they come from, so each pass makes them anew.
    """
    for _, texts in slices(batch, "text"):
        grams, first, name = _named_sets(texts, gram)
        own, index = np.unique(name, return_index=True)
        size = np.diff(first)[index]
        full = size > 0
        own, index, size = own[full], index[full], size[full]
        yield own, size, grams[np.repeat(first[index] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))]


def _in_order(grams: np.ndarray, size: np.ndarray, common: Table) -> np.ndarray:
    """Grams of each set in the global order: those that many documents share last."""
    _, n = common.find(grams)
    rank = np.ceil(np.log2(n + 1.0)).astype(np.uint64) << np.uint64(56)
    keys = rank | (grams & _HASH)
    return keys[np.lexsort((keys, np.repeat(np.arange(len(size)), size)))]


def _needed(a, b, percent: int):
    """Common grams that sets of these sizes need to be linked."""
    return -(-percent * (a + b) // (100 + percent))


class PrefixTree:
    """Sets in the order of their grams as a tree whose nodes are the stretches that sets share.

    Nodes are kept in arrays, level by level with siblings side by side, so that a set goes down all
    branches of a level at once.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes()))
        self.sets = [sets[i] for i in self.order]
        self.size = np.array([len(s) for s in self.sets])
        shared = np.zeros(len(sets) + 1, np.int64)
        for i in range(1, len(sets)):
            a, b = self.sets[i - 1], self.sets[i]
            n = min(len(a), len(b))
            differ = a[:n] != b[:n]
            shared[i] = int(differ.argmax()) if differ.any() else n
        # Each node: its range of sets, the depth where it ends, its children and its grams.
        nodes, paths, level = [], [], [(0, len(sets), 0)]
        while level:
            below = []
            for low, high, depth in level:
                until = int(shared[low + 1 : high].min()) if high - low > 1 else int(self.size[low])
                paths.append(self.sets[low][depth:until])
                first = len(below)
                if high - low > 1:
                    cuts = [low, *(low + 1 + np.flatnonzero(shared[low + 1 : high] == until)).tolist(), high]
                    below += [(a, b, until) for a, b in zip(cuts, cuts[1:], strict=False)]
                sizes = self.size[low:high]
                nodes.append((low, high, until, first, len(below), sizes.min(), sizes.max()))
            start = len(nodes)
            for i in range(start - len(level), start):
                low, high, until, first, last, least, most = nodes[i]
                nodes[i] = (low, high, until, start + first, start + last, least, most)
            level = below
        self.low, self.high, self.until, self.first, self.last, self.least, self.most = np.array(nodes, np.int64).T
        self.ends = np.cumsum([len(p) for p in paths])
        grams = np.concatenate(paths)
        self.place = np.argsort(grams)
        self.grams = grams[self.place]
        self.final = np.array([p[-1] if len(p) else 0 for p in paths], np.uint64)

    def linked(self, probe: np.ndarray, own: int, root: np.ndarray) -> np.ndarray:
        """Places of the sets similar to ``probe`` outside its own component."""
        # Grams of the probe along the tree, summed so that a node's share is one subtraction.
        at, to = np.searchsorted(self.grams, probe, "left"), np.searchsorted(self.grams, probe, "right")
        many = to - at
        hits = np.zeros(len(self.grams) + 1, np.int32)
        hits[1 + self.place[np.repeat(at - np.cumsum(many) + many, many) + np.arange(int(many.sum()))]] = 1
        hits = np.cumsum(hits)
        other = np.r_[0, np.cumsum(root != own)]
        found, node, overlap = [], np.zeros(1, np.int64), np.zeros(1, np.int64)
        while len(node):
            start = np.where(node > 0, self.ends[node - 1], 0)
            overlap = overlap + hits[self.ends[node]] - hits[start]
            # What can still follow: grams of the probe after this path, and of the longest set below.
            left = len(probe) - np.searchsorted(probe, self.final[node], "right")
            most = overlap + np.minimum(left, self.most[node] - self.until[node])
            keep = (most >= _needed(len(probe), self.least[node], self.percent)) & (other[self.high[node]] > other[self.low[node]])
            node, overlap = node[keep], overlap[keep]
            leaf = self.high[node] - self.low[node] == 1
            similar = leaf & (overlap >= _needed(len(probe), self.until[node], self.percent))
            found.append(self.low[node[similar]])
            many = self.last[node] - self.first[node]
            overlap = np.repeat(overlap, many)
            node = np.repeat(self.first[node] - np.cumsum(many) + many, many) + np.arange(int(many.sum()))
        return np.concatenate(found) if found else node


def link_group(sets: list[np.ndarray], probes: np.ndarray, percent: int, known: np.ndarray) -> np.ndarray:
    """Component labels of the sets of a group, as far as ``known`` labels and links of the probes show."""
    tree = PrefixTree(sets, percent)
    place = np.argsort(tree.order)
    root = known[tree.order]
    for own in place[probes]:
        if (root == root[own]).all():
            break
        found = tree.linked(tree.sets[own], root[own], root)
        if len(found):
            root[np.isin(root, root[found])] = root[own]
    return root[place]


def block_pairs(size: np.ndarray, percent: int, most: int) -> list[tuple[int, int]]:
    """Where blocks of up to ``most`` sets begin that can have links with each other; sizes ascend."""
    starts = np.arange(0, len(size), most)
    largest = size[np.minimum(starts + most, len(size)) - 1]
    # The first block whose largest set is large enough for the smallest of this one.
    least = np.searchsorted(100 * largest, percent * size[starts])
    return [(p, t) for i, p in enumerate(starts.tolist()) for t in starts[least[i] : i + 1].tolist()]


def similar_documents(docs: DataFrame, gram: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Two documents are linked when their sets of distinct ``gram``-word sequences, with A-Z in lower case,
    have at least ``percent`` hundredths of their union in common. component_id is the smallest id that
    links lead to, the document's own included. A document without words is linked with nothing. Rows
    without an id link others but get no component of their own unless they reach one with an id. ``docs``
    is read several times, so it should be a table rather than the result of long work.
    """
    spark = docs.sparkSession
    shards = shard_count(spark)
    folder = new_folder(spark, "gram-sets")
    _write_names(docs.selectExpr("cast(doc_id as long) doc_id", "text"), gram, f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A gram that many documents share is repeated within tasks; others keep their count of none.
        held, size = [], 0
        blocks = Blocks(_COUNTS, shards, _summed)

        def repeated() -> Iterator[pa.RecordBatch]:
            keys = np.sort(np.concatenate(held or [np.zeros(0, np.uint64)]))
            edge = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, np.int64)
            n = np.diff(edge)
            yield from blocks.add(keys[edge[:-1][n > 2]], n[n > 2].astype(np.uint32))

        for batch in batches:
            for _, _, grams in _sets(batch, gram):
                held.append(grams)
                size += len(grams)
                if size > 6_000_000:
                    yield from repeated()
                    held, size = [], 0
        yield from repeated()
        yield from blocks.flush()

    part = docs.select("text")
    build_table(part.mapInArrow(count, Blocks.schema(_COUNTS)), _COUNTS, {"n": "u4"}, _summed, f"{folder}/common")
    common = Table(f"{folder}/common", shards, {"n": "u4"})

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(_PREFIX, shards, _distinct)
        for batch in batches:
            for name, size, grams in _sets(batch, gram):
                keys = _in_order(grams, size, common)
                most = size - -(-percent * size // 100) + 1
                first = np.repeat(np.cumsum(size) - size, most)
                at = first + np.arange(int(most.sum())) - np.repeat(np.cumsum(most) - most, most)
                yield from blocks.add(mix(keys[at]), np.repeat(name, most), np.repeat(size, most).astype(np.uint32))
        yield from blocks.flush()

    def groups(table: pa.Table) -> pa.Table:
        key, name, size = _distinct(*unpack(table, _PREFIX))
        # Along a group's sizes, a step too large for any link cuts it.
        order = np.lexsort((name, size, key))
        key, name, size = key[order], name[order], size[order].astype(np.int64)
        cut = np.r_[True, (key[1:] != key[:-1]) | (100 * size[:-1] < percent * size[1:]), True]
        edge = np.flatnonzero(cut) if len(key) else np.zeros(1, np.int64)
        many = np.flatnonzero(np.diff(edge) > 1)
        start, stop = edge[many], edge[many + 1]
        total = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(name), dtype=np.uint64)]
        # Groups of the same sets are one.
        group, once = np.unique(total[stop] - total[start], return_index=True)
        spans = zip(group.view(np.int64).tolist(), start[once].tolist(), stop[once].tolist(), strict=True)
        rows = []
        for g, a, b in spans:
            least = int(name[a:b].view(np.int64).min())
            if b - a <= PROBES:
                rows.append((name[a:b].tobytes(), least, 0, 0, g))
            else:
                write_file(f"{folder}/large/{g}", name[a:b])
                rows += [(None, least, p, t, g) for p, t in block_pairs(size[a:b], percent, PROBES)]
        members, *columns = zip(*rows, strict=True) if rows else [()] * 5
        columns = zip(("least", "probe", "tree", "id"), columns, strict=True)
        return pa.table({"members": pa.array(members, pa.binary())} | {c: pa.array(v, pa.int64()) for c, v in columns})

    met = part.mapInArrow(prefixes, Blocks.schema(_PREFIX)).groupBy("shard")
    met.applyInArrow(groups, "members binary, least long, probe long, tree long, id long").dropDuplicates(["id", "probe", "tree"]).write.parquet(f"{folder}/groups")
    met = spark.read.parquet(f"{folder}/groups")

    def block(members: bytes | None, group: int, start: int) -> np.ndarray:
        if members is not None:
            return np.frombuffer(members, np.uint64)
        return np.array(map_file(f"{folder}/large/{group}", np.uint64)[start : start + PROBES])

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(_NAMES, shards, _distinct)
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("members", "id", "probe")), strict=True)
            yield from blocks.add(np.concatenate([block(*row) for row in rows] or [np.zeros(0, np.uint64)]))
        yield from blocks.flush()

    build_table(met.where("probe = tree").mapInArrow(names, Blocks.schema(_NAMES)), _NAMES, {}, _distinct, f"{folder}/names")
    wanted = Table(f"{folder}/names", shards)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size, grams in _sets(batch, gram):
                hit = wanted.find(name)[0]
                name, grams, size = name[hit], grams[np.repeat(hit, size)], size[hit]
                if not len(name):
                    continue
                keys, ends = _in_order(grams, size, common), np.r_[0, np.cumsum(size)]
                cuts = np.searchsorted(shard_of(name, shards), np.arange(shards + 1))
                full = np.flatnonzero(np.diff(cuts))
                spans = [(cuts[s], cuts[s + 1]) for s in full]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(full, pa.int32()),
                        pa.array([name[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([size[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([keys[ends[a] : ends[b]].tobytes() for a, b in spans], pa.binary()),
                    ],
                    ["shard", "name", "size", "grams"],
                )

    def file(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        name, size, grams = unpack(table, {"name": "u8", "size": "i8", "grams": "u8"})
        own, index = np.unique(name, return_index=True)
        write_file(f"{folder}/filed/{shard}.keys", own)
        write_file(f"{folder}/filed/{shard}.start", (np.cumsum(size) - size)[index])
        write_file(f"{folder}/filed/{shard}.size", size[index])
        write_file(f"{folder}/filed/{shard}.grams", grams)
        return pa.table({"n": pa.array([len(own)], pa.int64())})

    sent = part.mapInArrow(send, "shard int, name binary, size binary, grams binary")
    sent.groupBy("shard").applyInArrow(file, "n long").groupBy().sum("n").collect()
    filed = Table(f"{folder}/filed", shards, _FILED)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Links of earlier groups hold for later ones, which mostly have the same sets again; and sets
        # that were together in one of the last groups need no second look at each other.
        done: deque[np.ndarray] = deque(maxlen=RECENT_GROUPS)
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = parent.get(up, up)
                x = up
            return x

        grams: dict[int, np.ndarray] = {}
        for batch in batches:
            for packed, group, probe, tree in zip(*(batch.column(c).to_pylist() for c in ("members", "id", "probe", "tree")), strict=True):
                name = block(packed, group, probe)
                probes = np.arange(len(name))
                if tree != probe:
                    name = np.r_[name, block(packed, group, tree)]
                known = np.array([top(x) for x in name.tolist()], np.uint64)
                if (known == known[0]).all():
                    continue
                # Of two blocks, only one is compared with all sets, so there every set of it counts.
                if tree == probe:
                    if met_before := [m for m in (~np.isin(name, d) for d in done)]:
                        probes = probes[min(met_before, key=np.count_nonzero)]
                    done.append(name)
                if not len(probes):
                    continue
                _, start, size = filed.find(name)
                own = []
                for s, a, n in zip(shard_of(name, shards).tolist(), start.tolist(), size.tolist(), strict=True):
                    if s not in grams:
                        grams[s] = map_file(f"{folder}/filed/{s}.grams", np.uint64)
                    own.append(np.asarray(grams[s][a : a + n]))
                label = link_group(own, probes, percent, known)
                for a, b in zip(known[label != known].tolist(), label[label != known].tolist(), strict=True):
                    parent[top(a)] = top(b)
        pairs = np.array([(x, top(x)) for x in parent], np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    spread = met.repartition(4 * shards, "least", "probe").sortWithinPartitions(F.octet_length("members").desc_nulls_first())
    found = components(spread.select("members", "id", "probe", "tree").mapInArrow(link, "a long, b long"))

    # Each set's component, then the smallest document of each component.
    nodes = sets.where("n > 0").groupBy("name").agg({"doc_id": "min"}).toDF("name", "doc")
    nodes = nodes.join(found, nodes["name"] == found["node"], "left").selectExpr("name", "coalesce(component, name) component", "doc")
    least = nodes.groupBy("component").agg({"doc": "min"}).toDF("component", "least")
    whole = {"key": "u8", "doc": "i8"}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(whole, shards, lambda k, d: (k[o := np.argsort(k)], d[o]))
        for batch in batches:
            yield from blocks.add(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())
        yield from blocks.flush()

    rows = nodes.join(least, "component").where("least is not null").select("name", "least")
    result = new_folder(spark, "similar")
    build_table(rows.mapInArrow(pack, Blocks.schema(whole)), whole, {"doc": "i8"}, lambda k, d: (k[o := np.argsort(k)], d[o]), result)
    smallest = Table(result, shards, {"doc": "i8"})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit, doc = smallest.find(batch.column("name").to_numpy().view(np.uint64))
            hit &= batch.column("n").to_numpy() > 0
            own = np.where(hit, doc, 0)
            component = pa.array(own, pa.int64(), mask=~hit)
            component = pc.coalesce(component, batch.column("doc_id"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n"), component], ["doc_id", "n_shingles", "component_id"])

    written = f"{result}/documents"
    sets.select("doc_id", "n", "name").mapInArrow(answer, "doc_id long, n_shingles long, component_id long").write.parquet(written)
    delete_own(spark, folder)
    return spark.read.parquet(written)


def first_of_similar(docs: DataFrame, gram: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that lead to a similar one with a smaller id.

    Rows with one id and different texts are documents of their own, of which all stay if one does; of equal
    rows one stays. Documents without an id all stay. Only texts whose id repeats are shuffled: each task
    looks its ids up in a table of the ones that stay.
    """
    spark = docs.sparkSession
    shards, folder = shard_count(spark), new_folder(spark, "first-documents")
    found = similar_documents(docs, gram, percent).where("component_id = doc_id").select("doc_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(_COUNTS, shards, _summed)
        for batch in batches:
            ids = batch.column(0).to_numpy().view(np.uint64)
            yield from blocks.add(mix(ids), np.ones(len(ids), np.uint32))
        yield from blocks.flush()

    build_table(found.mapInArrow(pack, Blocks.schema(_COUNTS)), _COUNTS, {"n": "u4"}, _summed, folder)
    table = Table(folder, shards, {"n": "u4"})

    def rows(ids: pa.Array) -> pa.Array:
        n = table.find(mix(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)))[1]
        return pc.if_else(ids.is_null(), pa.scalar(1, pa.int64()), pa.array(n, pa.int64()))

    rows.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    count = F.arrow_udf(rows, "long")(F.col("doc_id").cast("long"))
    return docs.where(count == 1).unionByName(docs.where(count > 1).dropDuplicates(["doc_id", "text"]))
