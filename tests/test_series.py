"""Weekly moods and emotions, weekly features, correlations and forecasting rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from moodwave.operators import attribution, correlation, emotions, forecast, moods
from moodwave.schemas import SCORES, SHARES, SIGNALS

D = dt.date


def test_weekly_mood_shares_and_majority(spark):
    rows = [("2024-01-01", "Hot 100", "euphoric", 0.5, 0.5, 0.1, 120.0),
            ("2024-01-01", "Hot 100", "groovy", 0.7, float("nan"), 0.1, 100.0),
            ("2024-01-01", "Hot 100", "groovy", 0.9, 0.3, 0.1, None),
            ("2024-01-01", "Latin", "euphoric", 0.2, 0.2, 0.2, 90.0),
            ("2024-01-01", "Pop Songs", "aggressive", 0.2, 0.2, 0.2, 90.0),
            ("2024-01-01", "Pop Songs", None, 0.2, 0.2, 0.2, 90.0),
            ("bad-date", "Latin", "euphoric", 0.2, 0.2, 0.2, 90.0)]
    df = spark.createDataFrame(rows, "week_start string, chart_name string, mood_archetype string, valence double, "
                                     "energy double, danceability double, tempo double")
    weekly = {r.chart_name: r for r in moods.weekly_mood_shares(df).collect()}
    hot = weekly["Hot 100"]
    assert (hot.track_count, hot.groovy_pct, hot.euphoric_pct, hot.dominant_mood) == (3, 0.666667, 0.333333, "groovy")
    assert hot.avg_energy == 0.4 and hot.avg_tempo == 110.0
    majority = moods.majority_mood(moods.weekly_mood_shares(df)).first()
    assert (majority.actual_mood, majority.charts) == ("aggressive", 3)


def test_zscore_dominant_uses_region_history(spark):
    df = spark.createDataFrame([
        ("r1", 1, 0.5, 0.2, 0.3), ("r1", 2, 0.1, 0.6, 0.3), ("r1", 3, 0.3, 0.4, 0.3), ("r2", 1, 0.2, 0.2, 0.6)],
        "region string, w int, euphoric_pct double, melancholic_pct double, aggressive_pct double")
    got = {(r.region, r.w): r.dominant_mood for r in moods.zscore_dominant(df).collect()}
    assert got[("r1", 1)] == "euphoric" and got[("r1", 2)] == "melancholic"
    assert got[("r1", 3)] == "euphoric"          # both z are 0 and aggressive is constant: first wins
    assert got[("r2", 1)] == "euphoric"          # one week: every z is 0


def test_weekly_emotions_indices_and_label(spark):
    base = [("2024-01-03", "economy", "t1", 0.1, 0.2, 0.3, 0.0, 0.1, 0.0, 0.9),
            ("2024-01-07", "economy", "t2", 0.3, 0.2, 0.1, 0.0, 0.1, 0.0, 0.9),
            ("2024-01-08", "economy", "t3", 0.9, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            ("nope", "economy", "t4", 0.9, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(base, "date string, topic string, title string, " + ", ".join(f"{s} double" for s in SCORES))
    weekly = {r.week_start: r for r in emotions.weekly_emotions(df).collect()}
    first = weekly[D(2024, 1, 1)]
    assert (first.article_count, first.avg_fear, first.anxiety_index, first.dominant_emotion) == (2, 0.2, 0.2, "neutral")
    assert weekly[D(2024, 1, 8)].dominant_emotion == "fear" and len(weekly) == 2


def _features(spark, rows):
    cols = ", ".join(f"{c} double" for c in SIGNALS)
    shares = ", ".join(f"{c} double" for c in SHARES)
    return spark.createDataFrame(rows, f"week_start date, region string, {cols}, dominant_emotion string, {shares}, "
                                       "dominant_mood string")


def test_weekly_features_imputes_and_flags(spark):
    regional = spark.createDataFrame([(D(2024, 1, 1), "r", 0.5, 0.5, 0.0, 0.0, 0.0),
                                      (D(2024, 1, 8), "r", 0.1, 0.9, 0.0, 0.0, 0.0)],
                                     "week_start date, region string, " + ", ".join(f"{s} double" for s in SHARES))
    signals = spark.createDataFrame([(D(2024, 1, 1), *[0.4] * 10, "joy")],
                                    "week_start date, " + ", ".join(f"{s} double" for s in SIGNALS) + ", dominant_emotion string")
    rows = {r.week_start: r for r in correlation.weekly_features(regional, signals).collect()}
    gap = rows[D(2024, 1, 8)]
    assert gap.imputed and gap.avg_fear == 0.4 and gap.dominant_emotion == "neutral"
    assert not rows[D(2024, 1, 1)].imputed


def test_correlate_skips_short_and_constant_pairs(spark):
    rows = []
    for i in range(6):
        sig = [float(i)] * 10
        sig[1] = 1.0                                  # avg_anger constant
        rows.append((D(2024, 1, 1) + dt.timedelta(days=7 * i), "r", *sig, "joy",
                     0.1 * i, 0.5 - 0.05 * i, 0.2, float(i % 2), 0.0, "euphoric"))
    rows.append((D(2024, 3, 1), "short", *[1.0] * 10, "joy", 0.1, 0.2, 0.3, 0.4, 0.0, "euphoric"))
    out = correlation.correlate(_features(spark, rows))
    got = {(r.emotion, r.mood_archetype): r for r in out.collect()}
    assert ("avg_anger", "euphoric") not in got
    assert ("avg_fear", "aggressive") not in got          # constant share
    assert all(r.region == "r" for r in got.values())
    fe = got[("avg_fear", "euphoric")]
    assert fe.pearson_r == 1.0 and fe.p_value == 0.0 and fe.significant and fe.weeks_compared == 6
    assert got[("avg_fear", "melancholic")].direction == "negative"


def test_next_week_label_and_weights(spark):
    rows = []
    for i in range(7):
        rows.append((D(2024, 1, 1) + dt.timedelta(days=7 * i * (2 if i == 3 else 1)), "r", *[0.1 * i] * 10, "joy",
                     None, 0.3, 0.2, 0.1, 0.4, ["euphoric", "melancholic"][i % 2]))
    rows.append((D(2024, 1, 1), "tiny", *[0.1] * 10, "joy", 0.1, 0.1, 0.1, 0.1, 0.6, "groovy"))
    labelled = forecast.next_week_label(_features(spark, rows))
    got = labelled.orderBy("week_start").collect()
    assert len(got) == 6 and {r.region for r in got} == {"r"}
    assert got[0].target_mood == "melancholic" and got[0].euphoric_pct == 0.0
    weights = forecast.sample_weights(labelled).collect()
    assert abs(sum(r.weight for r in weights) / len(weights) - 1.0) < 1e-12
    newest = max(weights, key=lambda r: r.week_start)
    n, k, m = 6, 2, 3
    raw = [2 ** (-(n - 1 - i) / 26) * n / (k * m) for i in range(n)]
    assert abs(newest.weight - raw[-1] / (sum(raw) / n)) < 1e-12


def test_trailing_means(spark):
    rows = [(D(2024, 1, 1) + dt.timedelta(days=7 * i), "r", *[float(i)] * 10, "joy",
             None if i == 4 else float(i), 0.0, 0.0, 0.0, 0.0, "euphoric") for i in range(5)]
    got = {r.n: r for r in forecast.trailing_means(_features(spark, rows)).collect()}
    assert got[1].avg_fear == 4.0 and got[2].avg_fear == 3.5 and got[4].avg_fear == 2.5
    assert got[2].euphoric_pct == 1.5                        # null share counts as 0


def test_correlation_importance(spark):
    rows = spark.createDataFrame(
        [("r", float(i), *[0.0] * 14, "up" if i > 2 else "down") for i in range(6)],
        "region string, " + ", ".join(f"{c} double" for c in SIGNALS + SHARES) + ", target_mood string")
    rows = rows.withColumn("target_mood", F.when(F.col("avg_fear") > 2, "euphoric").otherwise("groovy"))
    out = {(r.mood_archetype, r.feature): r for r in forecast.correlation_importance(rows).collect()}
    assert set(m for m, _ in out) == {"euphoric", "groovy"}
    r = out[("euphoric", "avg_fear")]
    assert r.rank == 1 and math.isclose(r.mean_shap_value, round(r.mean_abs_shap, 6)) and r.mean_shap_value > 0.8
    assert out[("euphoric", "avg_joy")].mean_shap_value == 0.0
    assert out[("groovy", "avg_fear")].mean_shap_value == -r.mean_shap_value


def weeks_with_a_signal(spark, sizes):
    """Weeks of regions whose next mood follows from avg_fear, except for a last week of its own kind."""
    rows = []
    for region, n in sizes.items():
        for i in range(n):
            x = 9.0 if i == n - 1 else (i % 5) / 4.0
            target = "groovy" if x == 9 else "euphoric" if x > 0.5 else "melancholic"
            rows.append((D(2023, 1, 2) + dt.timedelta(days=7 * i), region, x, *[0.3] * 9, target, *[0.2] * 5, target))
    return spark.createDataFrame(rows, "week_start date, region string, " +
                                 ", ".join(f"{c} double" for c in SIGNALS) + ", dominant_mood string, " +
                                 ", ".join(f"{c} double" for c in SHARES) + ", target_mood string")


def test_every_week_trains_the_forecaster(spark):
    labelled = weeks_with_a_signal(spark, {"r": 41, "s": 1})
    trees = forecast.train_forecaster(labelled).cache()
    scored = forecast.score_history(trees, labelled).collect()
    assert len(scored) == 42 and all(r.correct for r in scored)
    assert {r.confidence for r in scored if r.region == "s"} == {1.0}
    probs = forecast.predict(trees, forecast.calendar_features(labelled)).select("probs").collect()
    assert all(abs(sum(p.probs.values()) - 1.0) < 1e-9 for p in probs)
    values = attribution.attribution_values(trees, labelled).collect()
    assert len(values) == 41 * 3 * 23 and len({(r.week_start, r.mood_archetype, r.feature) for r in values}) == len(values)
    assert {r.feature for r in values if r.attribution} >= {"avg_fear"} and not any(r.attribution for r in values if r.feature == "avg_joy")


def test_folds_of_small_and_large_regions(spark):
    labelled = weeks_with_a_signal(spark, {"r": 41, "four": 4, "three": 3})
    folds = {}
    for r in forecast.training_folds(labelled).collect():
        folds.setdefault(r.region, []).append(r.test_fold)
    assert set(folds["r"]) == {1, 2, 3} and set(folds["four"]) == {1, 2} and set(folds["three"]) == {None}
    models = {(r.region, r.fold) for r in forecast.train_forecaster(labelled, forecast.Boosting(rounds=2), 3).select("region", "fold").distinct().collect()}
    assert models == {("r", 0), ("r", 1), ("r", 2), ("r", 3), ("four", 0), ("four", 1), ("four", 2), ("three", 0)}
    found = {(r.region, r.mood_archetype): r for r in forecast.evaluate_forecaster(labelled, forecast.Boosting(rounds=20)).collect()}
    euphoric = found["r", "euphoric"]
    assert euphoric.support == 16 and euphoric.train_accuracy == 1 and euphoric.cv_accuracy > 0.8
    assert euphoric.f1 == pytest.approx(2 * euphoric.precision * euphoric.recall / (euphoric.precision + euphoric.recall))
    assert found["r", "groovy"].recall == 0  # its only week is in one fold
