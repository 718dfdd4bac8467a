"""Marts: chart performance, social engagement and rule-based track labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.functions.dates import parse_date, parse_instant, sunday_week
from moodwave.functions.labels import finite
from moodwave.functions.text import key_form
from moodwave.operators.picks import first_per_key
from moodwave.operators.staging import fill_feature_defaults, track_hash, valence_mood


def classify_tracks(df: DataFrame) -> DataFrame:
    """Add mood, energy level, timbre and harmonic character from audio rules.

    A comparison with null is false, so missing inputs (null or NaN) fall to
    the last case.
    """
    v, e, t = F.col("valence"), finite("energy"), finite("tempo")
    m1, m2, hp = finite("mfcc_1"), finite("mfcc_2"), finite("harmonic_percussive_ratio")

    def case(*pairs, default):
        expr = None
        for cond, label in pairs:
            cond = F.coalesce(cond, F.lit(False))
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        return expr.otherwise(default)

    return df.select(
        "*",
        valence_mood(v).alias("mood"),
        case(((e >= 0.6) & (t >= 120), "high_energy"), ((e <= 0.4) & (t <= 100), "low_energy"),
             default="medium_energy").alias("energy_level"),
        case(((m1 > 0) & (m2 > 0), "bright"), ((m1 < 0) & (m2 < 0), "dark"), default="balanced").alias("timbre_profile"),
        case((hp >= 1.5, "melodic"), (hp <= 0.5, "percussive"), default="balanced").alias("harmonic_character"))


def chart_performance(chart: DataFrame) -> DataFrame:
    """Calendar parts (Sunday-based week) and a rank band for each chart entry."""
    d = parse_date("chart_date")
    r = F.col("rank")
    band = (F.when(r <= 10, "Top 10").when(r <= 25, "Top 25").when(r <= 50, "Top 50").otherwise("Top 100"))
    return chart.select(
        "rank", "title", "artist", d.alias("chart_date"), F.year(d).alias("year"), F.month(d).alias("month"),
        sunday_week(d).alias("week"), F.date_format(d, "MMMM").alias("month_name"), band.alias("rank_band"))


def social_engagement(posts: DataFrame) -> DataFrame:
    """Forum posts as engagement rows: score / (score + 1) (null at -1), UTC
    date, weekday (Sunday = 1), hour, and typed null view and like counts."""
    created = parse_instant("created_utc")
    return posts.select(
        F.col("id").alias("post_id"), "title", "score", "num_comments",
        F.try_divide(F.col("score").cast("double"), F.col("score") + 1).alias("engagement"),
        F.to_date(created).alias("post_date"), F.dayofweek(created).alias("weekday"), F.hour(created).alias("hour"),
        F.lit(None).cast("bigint").alias("view_count"), F.lit(None).cast("bigint").alias("like_count"))


def music_features(tracks: DataFrame, labelled: DataFrame) -> DataFrame:
    """The track mart: each track's newest row with filled features, rule-based labels and cluster mood.

    A track is a distinct raw (title, artist), a null artist being one value.  ``labelled`` has one
    mood per normalised title_key and artist_key.
    """
    loaded, week = parse_instant("ingested_at"), parse_date("week_start")
    newest = first_per_key(tracks, ["title", "artist"], [
        loaded.isNull(), -F.unix_micros(loaded), week.isNull(), -F.unix_date(week), "rank", "chart_name",
        F.col("itunes_track_id").isNull(), "itunes_track_id"])
    keyed = classify_tracks(fill_feature_defaults(newest)).withColumns(
        {"title_key": key_form("title"), "artist_key": key_form("artist")})
    return keyed.join(labelled.select("title_key", "artist_key", F.col("mood_archetype").alias("cluster_mood")),
                      ["title_key", "artist_key"], "left").select(
        track_hash(F.col("title_key"), F.col("artist_key")).alias("track_id"), F.col("title").alias("track_name"),
        F.col("artist").alias("artist_name"), "itunes_track_id", F.col("rank").alias("chart_rank"), "tempo", "energy",
        "valence", "mood", "energy_level", "timbre_profile", "harmonic_character", "cluster_mood")
