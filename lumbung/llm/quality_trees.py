"""Quality rules: gradient-boosted trees over document statistics.

Trees are grown level by level on binned features and kept as flat arrays, so that a batch walks down
every tree in a few array operations. On chosen features the score may only fall as the feature grows:
a split that would break this is not made, and the values below a split stay on their side of its middle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.statistics import COUNTS, FEATURES, feature_matrix, text_udf, training_sample

#: Labelled documents that the trees learn from at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE = 120, 4, 64, 0.15
LEAF_WEIGHT, RIDGE = 2.0, 1.0
#: More of these never raises a text's score.
FALLING = ("symbol_share", "stutter_share", "repeat_share", "dup_line_share", "marked_word_share")
#: A text is kept from this probability of good quality on.
KEEP_FROM = 0.5
#: Texts with fewer words, or with a larger share of words in repeated 3-word windows, always fail.
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50


@dataclass
class Trees:
    """Node arrays, one row per tree; the children of node i are 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, falling: tuple[int, ...] = ()) -> Trees:
    """Fit to features and 0/1 labels; without rows of both labels, the score is their mean or 0.5."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(mean / (1 - mean)))
    trees = TREES if len(np.unique(y)) > 1 else 0
    inner, size = 2**DEPTH - 1, 2 ** (DEPTH + 1) - 1
    # An unsplit node sends everything to its left child, which carries the same value.
    out = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, size)))
    count = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if trees else np.zeros(0) for f in range(count)]
    bins = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)])
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(size, -np.inf), np.full(size, np.inf)
        out.value[t, 0] = np.clip(g.sum() / (h.sum() + RIDGE), -4, 4)
        for parent in range(inner):
            rows = np.flatnonzero(node == parent)
            best = (1e-6, None)
            whole = g[rows].sum() ** 2 / (h[rows].sum() + RIDGE)
            for f in range(count) if len(rows) > 1 else ():
                gs, hs = (np.cumsum(np.bincount(bins[f, rows], v[rows], len(edges[f]) + 1)) for v in (g, h))
                lg, lh, rg, rh = gs[:-1], hs[:-1], gs[-1] - gs[:-1], hs[-1] - hs[:-1]
                lv, rv = (np.clip(a / (b + RIDGE), low[parent], high[parent]) for a, b in ((lg, lh), (rg, rh)))
                gain = 2 * (lg * lv + rg * rv) - (lh + RIDGE) * lv**2 - (rh + RIDGE) * rv**2 - whole
                allowed = (lh >= LEAF_WEIGHT) & (rh >= LEAF_WEIGHT)
                if f in falling:
                    allowed &= lv >= rv
                gain = np.where(allowed, gain, -np.inf)
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (gain[at], (f, at, lv[at], rv[at]))
            left, right = 2 * parent + 1, 2 * parent + 2
            low[[left, right]], high[[left, right]] = low[parent], high[parent]
            out.value[t, [left, right]] = out.value[t, parent]
            if best[1]:
                f, at, lv, rv = best[1]
                out.feature[t, parent], out.limit[t, parent] = f, edges[f][at]
                out.value[t, left], out.value[t, right] = lv, rv
                if f in falling:
                    low[left] = high[right] = (lv + rv) / 2
                node[rows] = np.where(bins[f, rows] > at, right, left)
            else:
                node[rows] = left
        out.value[t] *= RATE
        total += out.value[t][node]
    return out


def fit_rules(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Trees:
    """Learn ``labels.quality`` from the statistics of at most ``most`` labelled documents."""
    return fit(*training_sample(docs, labels, most), tuple(FEATURES.index(f) for f in FALLING))


def judge(model: Trees, text: Column | str) -> Column:
    """A struct for each text: the COUNTS, base_failed, score and kept.

    NULL and empty texts have no words and fail.
    """

    def verdict(s: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        failed = (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > MOST_REPEATED_PERCENT * s["n_words"])
        score = model.score(feature_matrix(s))
        counts = {c: s[c].astype(np.int64) for c in COUNTS}
        return counts | {"base_failed": failed, "score": score, "kept": ~failed & (score >= KEEP_FROM)}

    schema = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"
    return text_udf(verdict, schema)(F.col(text) if isinstance(text, str) else text)
