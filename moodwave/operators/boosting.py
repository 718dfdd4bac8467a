"""Boosted decision trees for several classes, small enough for one task per model.

Every round grows one tree per class on the gradients of the weighted softmax loss, with Newton steps in the
leaves.  Trees are table rows, one a tree, so that models are stored, joined and explained
like any other table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd

TREE = ("`round` int, mood string, `left` array<int>, `right` array<int>, feature array<int>, threshold array<double>, "
        "value array<double>, cover array<double>")


@dataclass
class Tree:
    """Nodes of a tree; ``left`` is -1 for a leaf, and a value up to the threshold goes left."""
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The value of each row of x."""
        node = np.zeros(len(x), np.int64)
        while (inner := self.left[node] >= 0).any():
            goes_left = x[np.arange(len(x)), self.feature[node]] <= self.threshold[node]
            node = np.where(inner, np.where(goes_left, self.left[node], self.right[node]), node)
        return self.value[node]

    def expected(self) -> float:
        """The mean value of the training rows' leaves."""
        leaves = self.left < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[leaves].sum())


@dataclass(frozen=True)
class Boosting:
    rounds: int = 200
    depth: int = 4
    rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    penalty: float = 1.0
    least_cover: float = 1.0
    seed: int = 42


def best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, options: Boosting) -> tuple[float, int, float]:
    """Gain, column and threshold of the split that lowers the loss most; a gain of 0 means none."""
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, 0)
    s, c = np.cumsum(slope[order], axis=0)[:-1], np.cumsum(curve[order], axis=0)[:-1]
    score = lambda s, c: s * s / (c + options.penalty)
    gain = score(s, c) + score(slope.sum() - s, curve.sum() - c) - score(slope.sum(), curve.sum())
    fits = (values[1:] > values[:-1]) & (c >= options.least_cover) & (curve.sum() - c >= options.least_cover)
    gain = np.where(fits, gain, 0)
    if not gain.size or gain.max() <= 1e-12:
        return 0.0, 0, 0.0
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    return float(gain[row, column]), int(column), float((values[row, column] + values[row + 1, column]) / 2)


def grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, features: np.ndarray, options: Boosting) -> Tree:
    nodes = []

    def add(rows: np.ndarray, depth: int) -> int:
        at, total = len(nodes), curve[rows].sum()
        nodes.append([-1, -1, -1, 0.0, -options.rate * slope[rows].sum() / (total + options.penalty), total])
        gain, column, threshold = best_split(x[np.ix_(rows, features)], slope[rows], curve[rows], options) if depth else (0, 0, 0)
        if gain:
            low = x[rows, features[column]] <= threshold
            nodes[at][2:4] = features[column], threshold
            nodes[at][:2] = add(rows[low], depth - 1), add(rows[~low], depth - 1)
        return at

    add(np.arange(len(x)), options.depth)
    return Tree(*map(np.array, zip(*nodes)))


def fit(x: np.ndarray, labels: np.ndarray, weight: np.ndarray, options: Boosting) -> Iterator[dict]:
    """The trees of a model as rows of ``TREE``.  With a single class there is one tree, which says nothing."""
    draw, moods = np.random.default_rng(options.seed), np.unique(labels)
    target, margin = (labels[:, None] == moods).astype(float), np.zeros((len(x), len(moods)))
    for turn in range(options.rounds if len(moods) > 1 else 1):
        share = np.exp(margin - margin.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        rows = np.nonzero(draw.random(len(x)) < options.row_share)[0]
        rows = rows if len(rows) else np.arange(len(x))
        for k, mood in enumerate(moods):
            features = np.sort(draw.choice(x.shape[1], max(1, round(options.feature_share * x.shape[1])), replace=False))
            slope, curve = weight * (share[:, k] - target[:, k]), np.maximum(2 * weight * share[:, k] * (1 - share[:, k]), 1e-16)
            tree = grow(x[rows], slope[rows], curve[rows], features, options)
            margin[:, k] += tree.predict(x)
            yield {"round": turn, "mood": mood} | {f.name: getattr(tree, f.name).tolist() for f in fields(Tree)}


def trees_by_mood(rows: pd.DataFrame) -> dict[str, list[Tree]]:
    """A stored model's trees of each class, classes in alphabetical order."""
    out: dict[str, list[Tree]] = {}
    for r in rows.sort_values(["mood", "round"]).to_dict("records"):
        out.setdefault(r["mood"], []).append(Tree(*(np.asarray(r[f.name]) for f in fields(Tree))))
    return out


def margins(model: dict[str, list[Tree]], x: np.ndarray) -> np.ndarray:
    """Each row's score of each class, before it becomes a probability."""
    return np.stack([np.sum([t.predict(x) for t in trees], axis=0) for trees in model.values()], axis=1)
