"""Next-week mood forecasting: training rows, weights, models and attributions.

Training data is one row per (region, week), a few hundred rows per region,
built from already-aggregated weekly features.  Models are multiclass boosted trees,
one model per region, and a table of trees (``moodwave.operators.boosting``).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwave.functions.dates import as_date, monday
from moodwave.operators import boosting
from moodwave.operators.boosting import Boosting
from moodwave.schemas import CALENDAR_FEATURES, FORECAST_FEATURES, MOODS, SHARES, SIGNALS
from moodwave.session import stored

LABEL_FEATURES = SIGNALS + SHARES


# ---------------------------------------------------------------- training rows

def next_week_label(features: DataFrame, min_rows: int = 6) -> DataFrame:
    """Each region week with the next row's dominant mood as ``target_mood``.

    Regions with fewer than ``min_rows`` rows give nothing; the last row of a
    region is dropped; null shares become 0; rows with a null signal are dropped.
    """
    w = Window.partitionBy("region").orderBy("week_start")
    wr = Window.partitionBy("region")
    df = features.select("week_start", "region", *SIGNALS, *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in SHARES],
                         "dominant_mood",
                         F.lead("dominant_mood").over(w).alias("target_mood"),
                         F.count(F.lit(1)).over(wr).alias("_n"))
    keep = (F.col("_n") >= min_rows) & F.col("target_mood").isNotNull()
    for s in SIGNALS:
        keep = keep & F.col(s).isNotNull()
    return df.where(keep).drop("_n")


def sample_weights(rows: DataFrame, half_life: float = 26.0, by: str = "region") -> DataFrame:
    """Recency- and class-balanced weights, averaging 1 within each region."""
    w = Window.partitionBy(by).orderBy("week_start")
    wr = Window.partitionBy(by)
    wc = Window.partitionBy(by, "target_mood")
    i = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(wr)
    k = F.size(F.collect_set("target_mood").over(wr))
    m = F.count(F.lit(1)).over(wc)
    raw = rows.withColumn("_raw", F.pow(F.lit(2.0), -(n - 1 - i) / half_life) * n / (k * m))
    return raw.withColumn("weight", F.col("_raw") / F.avg("_raw").over(wr)).drop("_raw")


def trailing_means(features: DataFrame, ns=(1, 2, 4)) -> DataFrame:
    """Mean signals and shares over each region's last n rows, for each n.

    Null shares count as 0 and null results become 0; when the latest row's
    fear mean is null the latest row's own values are used for every n.
    """
    w = Window.partitionBy("region").orderBy(F.col("week_start").desc())
    cols = SIGNALS + SHARES
    base = features.select("region", "week_start", *SIGNALS, *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in SHARES])
    ranked = base.withColumn("_rn", F.row_number().over(w))
    latest_fear_null = F.first(F.when(F.col("_rn") == 1, F.col("avg_fear").isNull()), ignorenulls=True)
    expanded = ranked.select("*", F.explode(F.array(*[F.lit(n) for n in ns])).alias("n")).where(F.col("_rn") <= F.col("n"))
    agg = expanded.groupBy("region", "n").agg(
        latest_fear_null.alias("_latest_null"),
        *[F.avg(c).alias(c) for c in cols],
        *[F.first(F.when(F.col("_rn") == 1, F.col(c)), ignorenulls=True).alias(f"_l_{c}") for c in cols])
    return agg.select("region", F.col("n").cast("int").alias("n"), *[
        F.coalesce(F.when(F.col("_latest_null"), F.col(f"_l_{c}")).otherwise(F.col(c)), F.lit(0.0)).alias(c)
        for c in cols])


def calendar_features(df: DataFrame, date_col: str = "week_start") -> DataFrame:
    """Month and ISO-week cycles, season (Dec-Feb = 0) and holiday flags."""
    d = F.col(date_col).cast("date")
    month, week = F.month(d), F.weekofyear(d)
    two_pi = 2 * math.pi
    return df.select(
        "*",
        F.sin(two_pi * month / 12).alias("month_sin"), F.cos(two_pi * month / 12).alias("month_cos"),
        F.sin(two_pi * week / 52).alias("week_of_yr_sin"), F.cos(two_pi * week / 52).alias("week_of_yr_cos"),
        F.floor((month % 12) / 3).cast("double").alias("season"),
        month.isin(11, 12).cast("double").alias("is_holiday_season"),
        month.isin(6, 7, 8).cast("double").alias("is_summer"),
        ((month == 1) & (F.dayofmonth(d) <= 15)).cast("double").alias("is_new_year_period"))


# ---------------------------------------------------------------- correlation fallback

def correlation_importance(rows: DataFrame, features=LABEL_FEATURES, by: str = "region",
                           moods=MOODS, min_sd: float = 1e-9) -> DataFrame:
    """Pearson r of each feature with each present target-mood indicator.

    Every row is expanded to its (feature, mood) cells, a fixed fan-out, and
    all correlations come from one grouped aggregation; moods that never
    occur as a region's target are removed by a semi join.
    """
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(m).alias("mood_archetype"),
                               F.col(f).cast("double").alias("x"),
                               (F.col("target_mood") == m).cast("double").alias("y"))
                      for f in features for m in moods])
    long = rows.select(by, F.inline(cells))
    stats = long.groupBy(by, "mood_archetype", "feature").agg(
        F.covar_pop("x", "y").alias("cov"), F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"))
    r = F.when((F.col("sx") <= min_sd) | (F.col("sy") <= min_sd), F.lit(0.0)).otherwise(
        F.col("cov") / (F.col("sx") * F.col("sy")))
    present = rows.select(by, F.col("target_mood").alias("mood_archetype")).distinct()
    out = stats.join(present, [by, "mood_archetype"], "left_semi").select(
        by, "mood_archetype", "feature", F.round(r, 6).alias("mean_shap_value"),
        F.round(F.abs(r), 6).alias("mean_abs_shap"))
    return rank_importance(out, by)


def rank_importance(df: DataFrame, by: str = "region") -> DataFrame:
    """Dense rank by mean absolute attribution, descending, per (region, mood)."""
    w = Window.partitionBy(by, "mood_archetype").orderBy(F.col("mean_abs_shap").desc())
    return df.withColumn("rank", F.dense_rank().over(w).cast("bigint"))


# ---------------------------------------------------------------- models

def training_folds(labelled: DataFrame, most: int = 3) -> DataFrame:
    """Each row with the ``test_fold`` it is left out for: min(most, n // 2) folds per region, spread over its classes.

    Regions with fewer than two folds have a null there.
    """
    nth = F.row_number().over(Window.partitionBy("region", "target_mood").orderBy("week_start")) - 1
    size = F.count("*").over(Window.partitionBy("region", "target_mood"))
    folds = F.least(F.lit(most), F.floor(F.count("*").over(Window.partitionBy("region")) / 2))
    return labelled.withColumn("test_fold", F.when(folds >= 2, F.floor(nth * folds / size) + 1).cast("int"))


def train_forecaster(labelled: DataFrame, options: Boosting = Boosting(), folds: int = 0) -> DataFrame:
    """The trees of one weighted multiclass model per region, and with ``folds`` of one more per fold.

    Every week of a region trains the model of fold 0; the model of another fold leaves that fold's weeks out.  A region
    has one row a week, so each (region, fold) is a small group, and all are fitted in one job.
    """
    rows = training_folds(calendar_features(sample_weights(labelled)), folds)
    trained = F.array_remove(F.sequence(F.lit(0), F.lit(folds)), F.coalesce("test_fold", F.lit(-1)))
    known = F.max("test_fold").over(Window.partitionBy("region"))
    rows = (rows.withColumn("folds", F.coalesce(known, F.lit(0))).withColumn("fold", F.explode(trained)).where("fold <= folds")
            .select("region", "fold", "week_start", "target_mood", "weight", *FORECAST_FEATURES))

    return fit_models(rows, options)


def fit_models(rows: DataFrame, options: Boosting) -> DataFrame:
    """The trees of one model per (region, fold), from weighted rows with the forecast features."""
    def fit(key: tuple, weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week_start")
        trees = boosting.fit(weeks[FORECAST_FEATURES].to_numpy(float), weeks["target_mood"].to_numpy(str), weeks["weight"].to_numpy(float), options)
        return pd.DataFrame(trees).assign(region=key[0], fold=key[1])

    return rows.groupBy("region", "fold").applyInPandas(fit, f"region string, fold int, {boosting.TREE}")


def predict(trees: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the mood distribution (``probs`` map), ``predicted_mood`` and ``confidence`` to rows with a region and the forecast features.

    Rows may name the ``fold`` whose model they ask.  Those of a region without a model are left out.
    """
    rows = rows if "fold" in rows.columns else rows.withColumn("fold", F.lit(0))
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)

    def score(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(trees):
            return pd.DataFrame(columns=[*rows.columns, "moods", "shares"])
        model = boosting.trees_by_mood(trees)
        share = np.exp(boosting.margins(model, rows[FORECAST_FEATURES].to_numpy(float)))
        return rows.assign(moods=[list(model)] * len(rows), shares=list(share / share.sum(axis=1, keepdims=True)))

    key = ["region", "fold"]
    scored = rows.groupBy(*key).cogroup(trees.groupBy(*key)).applyInPandas(score, f"{schema}, moods array<string>, shares array<double>")
    best = F.array_max("shares")
    return scored.select("*", F.map_from_arrays("moods", "shares").alias("probs"),
                         F.element_at("moods", F.array_position("shares", best).cast("int")).alias("predicted_mood"),
                         F.round(best, 6).alias("confidence")).drop("moods", "shares", "fold")


def blend_json(min_p: float = 0.10, digits: int = 4) -> Column:
    """Classes above ``min_p`` with probabilities to ``digits`` places, as JSON."""
    kept = F.map_filter("probs", lambda k, v: v > min_p)
    return F.to_json(F.transform_values(kept, lambda k, v: F.round(v, digits)))


def score_history(trees: DataFrame, labelled: DataFrame) -> DataFrame:
    """In-sample predictions for every training week (period null)."""
    rows = calendar_features(labelled)
    pred = predict(trees, rows)
    return pred.select("week_start", "region", F.lit(None).cast("string").alias("period"),
                       F.col("week_start").alias("target_date"), F.col("target_mood").alias("actual_mood"),
                       "predicted_mood", (F.col("predicted_mood") == F.col("target_mood")).alias("correct"),
                       "confidence", blend_json().alias("mood_blend_json"),
                       *[F.col(c) for c in ["avg_fear", "avg_anger", "avg_joy", "avg_sadness",
                                            "anxiety_index", "tension_index", "positivity_index"]])


def forecast_periods(trees: DataFrame, features: DataFrame, as_of) -> DataFrame:
    """Three forward forecasts per region from trailing means: ``today`` (last
    row, dated as_of), ``weekly`` (last 2, this Monday), ``monthly`` (last 4,
    the 1st).  ``actual_mood`` holds the last row's mood as a placeholder."""
    day = as_date(as_of)
    means = trailing_means(features)
    period = (F.when(F.col("n") == 1, "today").when(F.col("n") == 2, "weekly").otherwise("monthly"))
    target = (F.when(F.col("n") == 1, day).when(F.col("n") == 2, monday(day)).otherwise(F.trunc(day, "month")))
    w = Window.partitionBy("region").orderBy(F.col("week_start").desc())
    last = features.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "region", F.col("dominant_mood").alias("actual_mood"))
    rows = means.withColumn("period", period).withColumn("target_date", target).join(last, "region", "left")
    rows = calendar_features(rows.withColumn("week_start", monday(day)), "target_date")
    pred = predict(trees, rows)
    return pred.select("week_start", "region", "period", "target_date", "actual_mood", "predicted_mood",
                       F.lit(None).cast("boolean").alias("correct"), "confidence",
                       blend_json().alias("mood_blend_json"),
                       "avg_fear", "avg_anger", "avg_joy", "avg_sadness", "anxiety_index", "tension_index",
                       "positivity_index")


def evaluate_forecaster(labelled: DataFrame, options: Boosting = Boosting(), folds: int = 3) -> DataFrame:
    """Cross-validated and training accuracy, and precision, recall and F1 of each mood, per region.

    All models are trained in one job.  A region has min(folds, n // 2) folds; with fewer than two it has no
    cross-validated figures and is left out.
    """
    trees = stored(train_forecaster(labelled, options, folds), "fold-models")
    rows = stored(training_folds(calendar_features(labelled), folds), "fold-weeks")
    asked = rows.withColumn("fold", F.explode(F.array(F.lit(0), "test_fold"))).where("fold is not null").withColumn("model", F.col("fold"))
    scored = stored(predict(trees, asked).select("region", "model", "target_mood", "predicted_mood"), "fold-forecasts")
    hit = (F.col("predicted_mood") == F.col("target_mood")).cast("double")
    accuracy = scored.groupBy("region").agg(F.avg(F.when(F.col("model") > 0, hit)).alias("cv_accuracy"),
                                            F.avg(F.when(F.col("model") == 0, hit)).alias("train_accuracy"))
    side = lambda mood, actual: F.struct(F.col(mood).alias("mood_archetype"), F.lit(actual).alias("actual"), F.lit(1 - actual).alias("predicted"))
    sides = F.array(side("target_mood", 1), side("predicted_mood", 0))
    counts = scored.where("model > 0").select("region", hit.alias("hit"), F.inline(sides)).groupBy("region", "mood_archetype").agg(
        F.sum(F.col("hit") * F.col("actual")).alias("hits"), F.sum("actual").alias("support"), F.sum("predicted").alias("predicted"))
    share = lambda of: F.coalesce(F.try_divide("hits", of), F.lit(0.0))
    f1 = F.try_divide(2 * F.col("hits"), F.col("support") + F.col("predicted"))
    return counts.select("region", "mood_archetype", share("predicted").alias("precision"), share("support").alias("recall"),
                         f1.alias("f1"), "support").join(accuracy, "region")


def refit_sizes(rows: int, first: int = 6) -> list[int]:
    """After how many weeks to train a new model, so that none lacks more than a tenth of the weeks before its forecasts."""
    sizes = [first]
    while sizes[-1] * 10 // 9 + 1 < rows:
        sizes.append(sizes[-1] * 10 // 9 + 1)
    return sizes


def backtest(labelled: DataFrame, options: Boosting = Boosting(), first: int = 6) -> DataFrame:
    """Forecast every week after a region's ``first`` ones from earlier weeks only, beside the forecast that nothing changes.

    A region's models grow with its history: each is trained on the first so many weeks and serves the weeks that follow,
    until a tenth more have passed.  The number of models so grows with the logarithm of the weeks, and all are trained in one job.
    """
    weeks = Window.partitionBy("region").orderBy("week_start")
    rows = stored(calendar_features(labelled).withColumn("before", F.row_number().over(weeks) - 1), "backtest-weeks")
    # One number: the weeks of the longest region.
    longest = rows.agg(F.max("before")).first()[0] or 0
    sizes = F.array(*map(F.lit, refit_sizes(longest + 1, first)))
    last = F.max("before").over(Window.partitionBy("region"))
    trained = rows.withColumn("last", last).withColumn("fold", F.explode(F.filter(
        sizes, lambda n: (n > F.col("before")) & (n <= F.col("last"))))).withColumn("model", F.struct("region", "fold"))
    trees = stored(fit_models(sample_weights(trained, by="model").select(
        "region", "fold", "week_start", "target_mood", "weight", *FORECAST_FEATURES), options), "backtest-models")
    asked = rows.where(F.col("before") >= first).withColumn(
        "fold", F.array_max(F.filter(sizes, lambda n: n <= F.col("before"))))
    return predict(trees, asked).select(
        "region", "week_start", F.col("target_mood").alias("actual_mood"), F.col("dominant_mood").alias("naive_mood"),
        (F.col("dominant_mood") == F.col("target_mood")).alias("naive_correct"), "predicted_mood", "confidence",
        (F.col("predicted_mood") == F.col("target_mood")).alias("correct"))


def backtest_accuracy(forecasts: DataFrame) -> DataFrame:
    """Per region, how often the forecasts of a backtest came true, and how often the naive ones did."""
    return forecasts.groupBy("region").agg(
        F.count("*").alias("weeks"), F.avg(F.col("correct").cast("int")).alias("accuracy"),
        F.avg(F.col("naive_correct").cast("int")).alias("naive_accuracy"))
