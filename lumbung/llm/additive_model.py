"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees on one feature at a time are boosted in turn and summed into one lookup table per
feature; then the feature pairs with the strongest interaction get two-dimensional tables in the same
way. Scoring a text is a sum of table entries, so each feature's effect can be read off its table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.statistics import feature_matrix, text_udf, training_sample

#: Labelled documents that a model learns from at most.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 48, 10, 8
ROUNDS, PAIR_ROUNDS, RATE = 250, 80, 0.1
#: Weight that a leaf needs, and the ridge on its value.
LEAF_WEIGHT, RIDGE = 3.0, 1.0


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return np.where(h >= LEAF_WEIGHT, g * g / (h + RIDGE), -np.inf)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Value for each bin of a small tree fitted to summed gradients and weights."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gain))
        if gain[cut] > g.sum() ** 2 / (h.sum() + RIDGE) + 1e-9:
            return np.r_[_tree(g[: cut + 1], h[: cut + 1], depth - 1), _tree(g[cut + 1 :], h[cut + 1 :], depth - 1)]
    return np.full(len(g), g.sum() / (h.sum() + RIDGE))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that cuts the first feature once and the second once on each side; and its gain."""
    best, out = -np.inf, np.zeros_like(g)
    for cut in range(1, len(g)):
        sides, total = [], 0.0
        for part in (slice(0, cut), slice(cut, None)):
            gs, hs = g[part].sum(0), h[part].sum(0)
            left_g, left_h = np.cumsum(gs)[:-1], np.cumsum(hs)[:-1]
            gain = _gain(left_g, left_h) + _gain(gs.sum() - left_g, hs.sum() - left_h)
            at = int(np.argmax(gain))
            total += gain[at]
            sides.append((part, at + 1, gs, hs))
        if total > best:
            best = total
            for part, at, gs, hs in sides:
                out[part, :at] = gs[:at].sum() / (hs[:at].sum() + RIDGE)
                out[part, at:] = gs[at:].sum() / (hs[at:].sum() + RIDGE)
    return out, best


def _edges(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1]))


@dataclass
class AdditiveModel:
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total = np.full(len(x), self.base)
        for f, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, x[:, f], "right")]
        for a, b, table in self.pairs:
            i, j = (np.searchsorted(self.pair_edges[f], x[:, f], "right") for f in (a, b))
            total += table[i, j]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit to features and 0/1 labels; without rows of both labels, the score is their mean or 0.5."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(mean / (1 - mean))))
    if len(np.unique(y)) < 2:
        return model
    count = x.shape[1]
    model.edges = [_edges(x[:, f], BINS) for f in range(count)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(model.edges)]
    total = np.full(len(y), model.base)

    def push(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, y - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(ROUNDS):
        for f in range(count):
            table = model.tables[f]
            step = RATE * _tree(*push(bins[f], len(table)), depth=2)
            table += step
            total += step[bins[f]]

    model.pair_edges = [_edges(x[:, f], PAIR_BINS) for f in range(count)]
    coarse = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(model.pair_edges)]
    found = []
    for a, b in combinations(range(count), 2):
        shape = (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)
        if min(shape) > 1:
            where = coarse[a] * shape[1] + coarse[b]
            g, h = (v.reshape(shape) for v in push(where, shape[0] * shape[1]))
            found.append((_pair_tree(g, h)[1], a, b, where, np.zeros(shape)))
    found = [p for p in sorted(found, key=lambda p: -p[0])[:PAIRS] if np.isfinite(p[0])]
    for _ in range(PAIR_ROUNDS):
        for _, _, _, where, table in found:
            g, h = (v.reshape(table.shape) for v in push(where, table.size))
            step, gain = _pair_tree(g, h)
            if np.isfinite(gain):
                table += RATE * step
                total += RATE * step.ravel()[where]
    model.pairs = [(a, b, table) for _, a, b, _, table in found]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, most: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn ``labels.quality`` from the texts of at most ``most`` labelled documents."""
    return fit(*training_sample(docs, labels, most, held_out))


def quality_score(model: AdditiveModel, text: Column | str) -> Column:
    """Score of a text column, 0 to 1; NULL and empty texts get the score of a text without words."""
    return text_udf(lambda s: {"score": model.score(feature_matrix(s))}, "score double")(F.col(text) if isinstance(text, str) else text)["score"]
