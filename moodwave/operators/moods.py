"""Chart moods: weekly shares per chart and region, z-score dominant mood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwave.functions.dates import parse_date
from moodwave.functions.labels import argmax_label, finite, lookup
from moodwave.schemas import (AUDIO_MEANS, CHART_REGIONS, DEFAULT_REGION, MOODS, SHARES,
                              ZSCORE_MOODS)

_AUDIO = ["valence", "energy", "danceability", "tempo"]


def map_region(df: DataFrame, chart_col: str = "chart_name", mapping: dict = CHART_REGIONS,
               default: str = DEFAULT_REGION) -> DataFrame:
    """Add ``region`` from the chart name; unknown charts get ``default``.

    The mapping is a handful of literals, evaluated as a map lookup in the
    projection (no join, no shuffle).
    """
    return df.withColumn("region", lookup(chart_col, mapping, default))


def _week(df: DataFrame, col: str = "week_start") -> Column:
    return F.col(col) if dict(df.dtypes).get(col) == "date" else parse_date(col)


def _share_aggs(mood_col: str):
    n = F.count(F.lit(1))
    return [n.alias("track_count")] + [
        (F.count_if(F.col(mood_col) == m) / n).alias(s) for m, s in zip(MOODS, SHARES)
    ] + [F.avg(finite(a)).alias(f"avg_{a}") for a in _AUDIO]


def weekly_mood_shares(clusters: DataFrame, group: str = "chart_name",
                       mood_col: str = "mood_archetype") -> DataFrame:
    """Per (week, chart): track count, mood shares, most frequent mood
    (alphabetically first on ties) and mean audio measures, to 6 places.

    Rows without a mood or week are dropped; repeated rows count.  One
    shuffle on (week, chart) after map-side partial aggregation.
    """
    base = clusters.select(_week(clusters).alias("week_start"), F.col(group), F.col(mood_col), *_AUDIO)
    base = base.filter(F.col("week_start").isNotNull() & F.col(mood_col).isNotNull() & F.col(group).isNotNull())
    agg = base.groupBy("week_start", group).agg(*_share_aggs(mood_col),
                                                F.mode(mood_col, True).alias("dominant_mood"))
    return agg.select("week_start", group, "track_count",
                      *[F.round(s, 6).alias(s) for s in SHARES], "dominant_mood",
                      *[F.round(a, 6).alias(a) for a in AUDIO_MEANS])


def zscore_dominant(df: DataFrame, by="region", moods=ZSCORE_MOODS, min_sd: float = 1e-4,
                    out: str = "dominant_mood", tie: float = 0.0) -> DataFrame:
    """Label each row with the mood whose share has the largest z-score.

    z uses the mean and sample deviation of the share over all rows of the
    group (a region's whole history); z is 0 when the deviation is null or at
    most ``min_sd``.  The first mood wins ties, which are z-scores at most ``tie`` apart.  The window runs over
    already-aggregated weekly rows, a few hundred per region.
    """
    w = Window.partitionBy(by)
    zs = []
    for m in moods:
        share = F.col(f"{m}_pct")
        sd = F.stddev_samp(share).over(w)
        z = F.when(sd.isNull() | (sd <= min_sd), F.lit(0.0)).otherwise((share - F.avg(share).over(w)) / sd)
        zs.append(z)
    if tie:
        top = F.greatest(*zs)
        zs = [F.when(z >= top - tie, top).otherwise(z) for z in zs]
    return df.withColumn(out, argmax_label(zs, moods))


def regional_mood_shares(clusters: DataFrame, mood_col: str = "mood_archetype",
                         mapping: dict = CHART_REGIONS, default: str = DEFAULT_REGION) -> DataFrame:
    """Mood shares per (week, region); the dominant mood comes from z-scores
    of the unrounded shares over the region's history.  A track on two charts
    of a region counts twice."""
    base = map_region(clusters, "chart_name", mapping, default)
    base = base.select(_week(base).alias("week_start"), "region", F.col(mood_col), *_AUDIO)
    base = base.filter(F.col("week_start").isNotNull() & F.col(mood_col).isNotNull())
    agg = base.groupBy("week_start", "region").agg(*_share_aggs(mood_col))
    agg = zscore_dominant(agg)
    return agg.select("week_start", "region", "track_count",
                      *[F.round(s, 6).alias(s) for s in SHARES], "dominant_mood",
                      *[F.round(a, 6).alias(a) for a in AUDIO_MEANS])


def majority_mood(weekly_moods: DataFrame) -> DataFrame:
    """Per week, the dominant mood held by the most charts (alphabetically
    first on ties) and the number of charts."""
    return weekly_moods.groupBy("week_start").agg(
        F.mode("dominant_mood", True).alias("actual_mood"),
        F.count(F.lit(1)).alias("charts"))


def latest_week(df: DataFrame, col: str = "week_start") -> DataFrame:
    """Rows of the latest week overall (not per group), via a scalar subquery."""
    return df.filter(F.col(col) == df.select(F.max(col)).scalar())
