"""Weekly feature table and emotion-mood correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwave.functions.stats import pair_count, safe_pearson, t_test_p
from moodwave.operators.moods import zscore_dominant
from moodwave.schemas import AUDIO_MEANS, MOODS, SHARES, SIGNALS


def impute_group_mean(df: DataFrame, cols, by) -> DataFrame:
    """Fill nulls with the group mean of the column, or 0 if the group has none."""
    w = Window.partitionBy(by)
    return df.select(*[
        F.coalesce(F.col(c), F.avg(c).over(w), F.lit(0.0)).alias(c) if c in cols else F.col(c)
        for c in df.columns])


def weekly_features(regional: DataFrame, signals: DataFrame, snapshot: tuple[str, ...] = (), tie: float = 0.0) -> DataFrame:
    """One row per regional week with the week's news signals.

    News is not regional, so the weekly signals (one row per week) are
    left-joined on week; Spark broadcasts that side when its measured size is
    under the threshold and shuffles otherwise.  The dominant mood is
    recomputed from the stored shares; missing signals take the region mean
    (0 if none); a missing dominant emotion becomes ``neutral``;
    ``imputed`` marks weeks with no news.  Rows of different ``snapshot`` values have nothing to do with each other.
    """
    news = signals.select("week_start", *snapshot, *SIGNALS, "dominant_emotion", F.lit(True).alias("_news"))
    joined = regional.select("week_start", "region", *snapshot, *SHARES).join(news, ["week_start", *snapshot], "left")
    joined = zscore_dominant(joined, ["region", *snapshot], tie=tie)
    joined = impute_group_mean(joined, SIGNALS, ["region", *snapshot])
    return joined.select(
        "week_start", "region", *snapshot, *SIGNALS,
        F.coalesce("dominant_emotion", F.lit("neutral")).alias("dominant_emotion"),
        *SHARES, "dominant_mood", F.col("_news").isNull().alias("imputed"))


def _pairs(df: DataFrame, keys, xs, ys) -> DataFrame:
    """One row per (input row, x column, y column), carrying both values.

    A fixed fan-out of len(xs)·len(ys) per row, produced by one explode, so
    every pair is aggregated by a single grouped shuffle without a join.
    """
    cells = F.array(*[
        F.struct(F.lit(x).alias("emotion"), F.lit(y).alias("mood_col"),
                 F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for x in xs for y in ys])
    return df.select(*keys, F.inline(cells))


def correlate(features: DataFrame, xs=SIGNALS, ys=SHARES, by: str = "region", min_n: int = 3) -> DataFrame:
    """Pearson r and two-sided p of each x with each y, per group.

    Each row is expanded to its x-y cells and all pairs are computed by one
    grouped aggregation on (group, x, y); the t-distribution p-value is a JVM
    expression.  Pairs with fewer than ``min_n``
    complete rows or an undefined r (a constant side) are skipped.
    """
    stats = _pairs(features, [by], xs, ys).groupBy(by, "emotion", "mood_col").agg(
        safe_pearson("x", "y").alias("r"), pair_count("x", "y").alias("n"))
    stats = stats.filter((F.col("n") >= min_n) & F.col("r").isNotNull())
    return stats.select(
        by, "emotion", F.regexp_replace("mood_col", "_pct$", "").alias("mood_archetype"),
        F.round("r", 6).alias("pearson_r"),
        F.round(t_test_p(F.col("r"), F.col("n")), 6).alias("p_value"),
        (t_test_p(F.col("r"), F.col("n")) < 0.05).alias("significant"),
        F.when(F.col("r") > 0, "positive").otherwise("negative").alias("direction"),
        F.col("n").cast("bigint").alias("weeks_compared"))


def lead_lag(regional: DataFrame, signals: DataFrame, lags: int = 4, min_n: int = 3) -> DataFrame:
    """Whether news leads moods: r and p of each signal with each mood share 0 to ``lags`` weeks later, per region.

    Only weeks that both sides have are paired.  So many tests find some small p-values by chance, so ``p_adjusted``
    holds the share of false finds among all rows of the region with a p-value up to this one
    (Benjamini and Hochberg), and ``significant`` goes by it.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(lags)))
    news = signals.select("week_start", later.alias("lag_weeks"), *SIGNALS).withColumn(
        "week_start", F.date_add("week_start", 7 * F.col("lag_weeks")))
    paired = regional.select("week_start", "region", *SHARES).join(news, "week_start")
    stats = _pairs(paired, ["region", "lag_weeks"], SIGNALS, SHARES).groupBy("region", "lag_weeks", "emotion", "mood_col").agg(
        safe_pearson("x", "y").alias("pearson_r"), pair_count("x", "y").alias("weeks_compared"))
    tests = stats.where((F.col("weeks_compared") >= min_n) & F.col("pearson_r").isNotNull()).withColumn(
        "p_value", t_test_p("pearson_r", "weeks_compared"))
    region = Window.partitionBy("region")
    expected = F.count("*").over(region) * F.col("p_value") / F.count("*").over(region.orderBy("p_value"))
    tests = tests.withColumn("_share", expected).withColumn(
        "p_adjusted", F.least(F.min("_share").over(region.orderBy(F.desc("p_value"))), F.lit(1.0)))
    return tests.select("region", "emotion", F.regexp_replace("mood_col", "_pct$", "").alias("mood_archetype"), "lag_weeks",
                        "weeks_compared", "pearson_r", "p_value", "p_adjusted", (F.col("p_adjusted") < 0.05).alias("significant"))


def correlation_matrix(corr: DataFrame, region: str) -> DataFrame:
    """One region's r as an emotion-by-mood grid with title-cased labels."""
    one = corr.filter(F.col("region") == region)
    label = F.initcap(F.regexp_replace("emotion", "_", " "))
    grid = one.groupBy(label.alias("label")).pivot("mood_archetype", MOODS).agg(F.first("pearson_r"))
    return grid.select("label", *[F.col(m).cast("double").alias(m.capitalize()) for m in MOODS])


def strongest(corr: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the largest |r| (ties by region, emotion, mood) and the
    count of significant rows in the whole input."""
    order = [F.abs("pearson_r").desc(), "region", "emotion", "mood_archetype"]
    flagged = corr.select(F.count_if("significant")).scalar()
    # Top-k first (a bounded per-partition sort), then number the k rows.
    top = corr.orderBy(*order).limit(k)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select("position", "region", "emotion", "mood_archetype", "pearson_r",
                      flagged.cast("bigint").alias("flagged"))


def global_correlation(weekly_emotions: DataFrame, weekly_moods: DataFrame, xs=SIGNALS, ys=SHARES) -> DataFrame:
    """Mart correlation over all charts: average each side per week, inner join
    on week, correlate all pairs (r to 4 places), drop undefined r."""
    news = weekly_emotions.groupBy("week_start").agg(*[F.avg(c).alias(c) for c in xs])
    moods = weekly_moods.groupBy("week_start").agg(*[F.avg(c).alias(c) for c in ys])
    joined = news.join(moods, "week_start")
    weeks = joined.select(F.count(F.lit(1))).scalar()
    stats = _pairs(joined, [], xs, ys).groupBy("emotion", "mood_col").agg(safe_pearson("x", "y").alias("r"))
    stats = stats.filter(F.col("r").isNotNull()).withColumn("r", F.round("r", 4))
    return stats.withColumn("weeks_compared", weeks).select(
        "emotion", F.regexp_replace("mood_col", "_pct$", "").alias("mood_archetype"),
        F.col("r").alias("pearson_r"),
        F.when(F.col("r") > 0, "positive").when(F.col("r") < 0, "negative").otherwise("zero").alias("direction"),
        (F.abs("r") >= 0.3).alias("notable"),
        F.col("weeks_compared").cast("bigint").alias("weeks_compared"))


def timeline(features: DataFrame, regional: DataFrame, region: str | None = None) -> DataFrame:
    """Weekly signals, both dominant labels and the four audio means per region."""
    df = features.join(regional.select("week_start", "region", *AUDIO_MEANS), ["week_start", "region"], "left")
    if region not in (None, "all"):
        df = df.filter(F.col("region") == region)
    return df.select("week_start", "region", "anxiety_index", "tension_index", "positivity_index",
                     "dominant_emotion", "dominant_mood", *AUDIO_MEANS).orderBy("week_start", "region")
