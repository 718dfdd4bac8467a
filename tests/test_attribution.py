"""Tree attributions against brute-force Shapley values and additivity."""

import itertools
import math

import numpy as np
import pandas as pd

from moodwave.operators import boosting
from moodwave.operators.attribution import tree_shap
from moodwave.operators.boosting import Tree


def _expect(tree, x, subset, j=0):
    """E[f(x) | x_S] with cover-weighted averaging over unknown features."""
    if tree.left[j] < 0:
        return tree.value[j]
    d = tree.feature[j]
    if d in subset:
        nxt = tree.left[j] if x[d] <= tree.threshold[j] else tree.right[j]
        return _expect(tree, x, subset, nxt)
    l, r = tree.left[j], tree.right[j]
    return (tree.cover[l] * _expect(tree, x, subset, l) + tree.cover[r] * _expect(tree, x, subset, r)) / tree.cover[j]


def brute_shapley(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [k for k in range(m) if k != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (_expect(tree, x, set(s) | {i}) - _expect(tree, x, set(s)))
    return phi


def test_tree_shap_matches_brute_force():
    # A depth-3 tree that reuses feature 0 on one path.
    tree = Tree(left=np.array([1, 3, 5, -1, -1, 7, -1, -1, -1]),
                right=np.array([2, 4, 6, -1, -1, 8, -1, -1, -1]),
                feature=np.array([0, 1, 2, -1, -1, 0, -1, -1, -1]),
                threshold=np.array([0.5, 0.3, 0.7, 0, 0, 0.8, 0, 0, 0]),
                value=np.array([0, 0, 0, 1.0, -2.0, 0, 4.0, 3.0, -1.0]),
                cover=np.array([100.0, 60, 40, 25, 35, 30, 10, 12, 18]))
    rng = np.random.default_rng(3)
    x = rng.random((20, 4))
    for row, got, value in zip(x, tree_shap(tree, x), tree.predict(x)):
        assert np.allclose(got, brute_shapley(tree, row, 4), atol=1e-12)
        assert math.isclose(got.sum() + tree.expected(), value, abs_tol=1e-12)


def test_attributions_add_up_to_the_margin():
    draw = np.random.default_rng(7)
    x = np.round(draw.random((80, 5)), 1)
    labels = np.select([x[:, 0] > 0.6, x[:, 1] > 0.5], ["a", "b"], "c")
    options = boosting.Boosting(rounds=8)
    trees = pd.DataFrame(boosting.fit(x, labels, 1.0 + np.arange(80) % 3, options))
    model = boosting.trees_by_mood(trees)
    margins = boosting.margins(model, x)
    assert (np.array(list(model))[margins.argmax(axis=1)] == labels).mean() > 0.9
    for own, margin in zip(model.values(), margins.T):
        values = sum(tree_shap(t, x) for t in own)
        assert np.allclose(values.sum(axis=1) + sum(t.expected() for t in own), margin, atol=1e-9)
