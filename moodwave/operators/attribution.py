"""Attributions of the mood forecaster: how much each feature moved each score.

These are Shapley values in which a tree averages over unknown features by the training rows that went each way
(Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree Ensembles", 2018).  A leaf
is reached when each feature on its path lies in an interval; a known feature is in or out, an unknown one is
in with the share of training rows that took its turns.  So a leaf's value is a product with one factor per
feature, and its Shapley values follow from the coefficients of a small polynomial, for all rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.operators.boosting import Tree, margins, trees_by_mood
from moodwave.operators.forecast import calendar_features, correlation_importance, rank_importance
from moodwave.schemas import FORECAST_FEATURES
from moodwave.session import stored


def leaves(tree: Tree) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Each leaf's value, and per feature on its path the interval (low, high] and the share that took these turns."""
    stack = [(0, {})]
    while stack:
        node, path = stack.pop()
        if tree.left[node] < 0:
            yield float(tree.value[node]), path
            continue
        feature, threshold = int(tree.feature[node]), tree.threshold[node]
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in (tree.left[node], (low, min(high, threshold))), (tree.right[node], (max(low, threshold), high)):
            stack.append((child, path | {feature: (*bounds, share * tree.cover[child] / tree.cover[node])}))


def tree_shap(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Shapley values of every feature for every row of x."""
    out = np.zeros(x.shape)
    for value, path in leaves(tree):
        n = len(path)
        inside = {f: ((low < x[:, f]) & (x[:, f] <= high)).astype(float) for f, (low, high, _) in path.items()}
        for feature, (_, _, share) in path.items():
            # coefficients[s]: the sum over all sets of s other features that are known
            coefficients = np.zeros((n, len(x)))
            coefficients[0] = 1
            for other in path.keys() - {feature}:
                known = coefficients[:-1] * inside[other]
                coefficients *= path[other][2]
                coefficients[1:] += known
            weights = np.array([1 / (n * comb(n - 1, s)) for s in range(n)])
            out[:, feature] += value * (inside[feature] - share) * (weights @ coefficients)
    return out


def attribution_values(trees: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each training row's attribution per mood and feature, with the feature's value.

    ``base_value`` plus a row's attributions of a mood is its ``margin``, the model's score before it
    becomes a probability.  Regions with one mood give no rows.
    """
    rows = calendar_features(labelled).select("region", "week_start", *[F.col(f).cast("double") for f in FORECAST_FEATURES])

    def explain(key: tuple, rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        model = trees_by_mood(trees)
        if not len(rows) or len(model) < 2:
            return pd.DataFrame(columns=columns)
        x, n = rows[FORECAST_FEATURES].to_numpy(float), len(FORECAST_FEATURES)
        parts = []
        for (mood, own), margin in zip(model.items(), margins(model, x).T):
            values = np.sum([tree_shap(t, x) for t in own], axis=0)
            parts.append(pd.DataFrame({
                "region": key[0], "week_start": np.repeat(rows["week_start"].to_numpy(), n), "mood_archetype": mood,
                "feature": FORECAST_FEATURES * len(rows), "feature_value": x.ravel(), "attribution": values.ravel(),
                "base_value": sum(t.expected() for t in own), "margin": np.repeat(margin, n)}))
        return pd.concat(parts)

    schema = ("region string, week_start date, mood_archetype string, feature string, feature_value double, "
              "attribution double, base_value double, margin double")
    columns = [field.split()[0] for field in schema.split(", ")]
    return rows.groupBy("region").cogroup(trees.where("fold = 0").groupBy("region")).applyInPandas(explain, schema)


def feature_attribution(trees: DataFrame, labelled: DataFrame, min_signal: float = 1e-6) -> DataFrame:
    """Mean and mean absolute attribution per (region, mood, feature), densely
    ranked; the correlation fallback is used when every attribution is tiny."""
    agg = stored(attribution_values(trees, labelled).groupBy("region", "mood_archetype", "feature").agg(
        F.round(F.avg("attribution"), 6).alias("mean_shap_value"),
        F.round(F.avg(F.abs("attribution")), 6).alias("mean_abs_shap")), "attributions")
    if agg.where(F.col("mean_abs_shap") >= min_signal).isEmpty():
        return correlation_importance(labelled)
    return rank_importance(agg)
