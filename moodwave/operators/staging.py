"""Staging views: typed, renamed and default-filled copies of raw tables.

Each ``stage_*`` function takes the raw table and ``as_of`` (the load time,
stamped as ``loaded_at``).  They are projections and, where a latest row is
wanted, one window per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.functions.dates import as_timestamp, parse_date, parse_instant
from moodwave.functions.labels import finite
from moodwave.functions.text import key_form
from moodwave.operators.picks import first_per_key
from moodwave.schemas import FEATURE_DEFAULTS, FEATURES, INTEGER_FEATURES


def sanitize_floats(df: DataFrame) -> DataFrame:
    """Turn NaN and both infinities into null in every float and double column."""
    floats = {n for n, t in df.dtypes if t in ("double", "float")}
    return df.select(*[finite(c).cast(dict(df.dtypes)[c]).alias(c) if c in floats else F.col(c) for c in df.columns])


def fill_feature_defaults(df: DataFrame, features=FEATURES) -> DataFrame:
    """Fill missing (null or NaN) audio features with their defaults; key, mode
    and time signature are then rounded half away from zero to integers."""
    cols = []
    for c in df.columns:
        if c in features:
            filled = F.coalesce(finite(c), F.lit(FEATURE_DEFAULTS.get(c, 0.5)))
            if c in INTEGER_FEATURES:
                filled = F.round(filled).cast("bigint")
            cols.append(filled.alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def track_hash(*parts) -> F.Column:
    """Lower-case hex MD5 of the parts joined by '|'; null if any part is null."""
    joined = F.concat(*[x for i, p in enumerate(parts) for x in ((F.lit("|"),) if i else ()) + (p,)])
    return F.md5(joined)


def stage_chart_history(raw: DataFrame, as_of) -> DataFrame:
    """Chart history with ``record_id`` (hash of track key and week), a parsed
    week, default-filled features and ``loaded_at``.  No deduplication."""
    rid = track_hash(key_form("title"), key_form("artist"), F.col("week_start"))
    staged = raw.select(rid.alias("record_id"), *[F.col(c) for c in raw.columns])
    staged = staged.withColumn("week_start", parse_date("week_start"))
    return fill_feature_defaults(staged).withColumn("loaded_at", as_timestamp(as_of))


def stage_forum_posts(raw: DataFrame, as_of) -> DataFrame:
    return raw.select(
        F.col("id").alias("post_id"), "title", "body", "score", "num_comments",
        parse_instant("created_utc").alias("created_at"), "author", "subreddit", "url",
        as_timestamp(as_of).alias("loaded_at"))


def latest_video_stats(raw: DataFrame, as_of) -> DataFrame:
    """Newest load per video (greatest ingestion instant, then view count)."""
    latest = first_per_key(raw, ["video_id"], [parse_instant("ingested_at"), "view_count"], latest=True)
    return latest.select(
        "video_id", "title", F.col("channel_title").alias("channel"),
        F.col("view_count").cast("bigint").alias("view_count"), F.col("like_count").cast("bigint").alias("like_count"),
        F.col("comment_count").cast("bigint").alias("comment_count"),
        parse_instant("published_at").alias("published_at"), "duration", "tags",
        as_timestamp(as_of).alias("loaded_at"))


def stage_hot100(raw: DataFrame, as_of) -> DataFrame:
    return raw.select(
        "rank", F.col("title").alias("song_title"), F.col("artist").alias("artist_name"), "chart", "source",
        "last_week", "peak_position", "weeks_on_chart", parse_date("chart_date").alias("chart_date"),
        as_timestamp(as_of).alias("loaded_at"))


def stage_generation_log(raw: DataFrame, as_of) -> DataFrame:
    """Brief log rows with an id and a mood; duration to 2 places; region kept."""
    kept = raw.where(F.col("generation_id").isNotNull() & F.col("mood_archetype").isNotNull())
    return (kept.withColumn("duration_seconds", F.round("duration_seconds", 2))
                .withColumn("loaded_at", as_timestamp(as_of)))


def stage_article_emotions(raw: DataFrame, as_of) -> DataFrame:
    """Scored articles with a title, a typed date and unrounded indices."""
    kept = raw.where(F.col("title").isNotNull())
    return kept.select(
        "*", parse_date(F.col("date").cast("string")).alias("article_date"),
        (F.col("fear_score") + F.col("sadness_score")).alias("article_anxiety_index"),
        (F.col("anger_score") + F.col("disgust_score")).alias("article_tension_index"),
        (F.col("joy_score") + F.col("surprise_score")).alias("article_positivity_index"),
        as_timestamp(as_of).alias("loaded_at"))


def stage_weekly(raw: DataFrame, as_of, count_col: str) -> DataFrame:
    """Weekly rows with a week and a positive count (weekly emotions and moods)."""
    kept = raw.where(F.col("week_start").isNotNull() & (F.col(count_col) > 0))
    return kept.withColumnRenamed("chart_name", "chart_source").withColumn("loaded_at", as_timestamp(as_of))


def stage_articles(raw: DataFrame, as_of) -> DataFrame:
    return raw.withColumn("published_at", parse_instant("published_at")).withColumn("loaded_at", as_timestamp(as_of))


def stage_tracks(history: DataFrame, as_of) -> DataFrame:
    """The newest row of each raw (title, artist), a null artist being one value, with filled features."""
    newest = first_per_key(history, ["title", "artist"], [parse_instant("ingested_at"), "week_start", -F.col("rank")], latest=True)
    track = track_hash(key_form("title"), key_form("artist")).alias("track_id")
    return fill_feature_defaults(newest).select(track, "*", as_timestamp(as_of).alias("loaded_at"))


def valence_mood(valence) -> F.Column:
    """``happy`` from 0.6 on, ``sad`` up to 0.4, else ``neutral``, also where valence is missing."""
    v = finite(valence)
    return F.when(v >= 0.6, "happy").when(v <= 0.4, "sad").otherwise("neutral")


def stage_clusters(clusters: DataFrame, as_of) -> DataFrame:
    """Clustered chart rows with a title and a mood, and a plain mood by valence beside it."""
    kept = clusters.where(F.col("title").isNotNull() & F.col("mood_archetype").isNotNull())
    return (kept.withColumnsRenamed({"chart_name": "chart_source", "rank": "chart_rank"})
            .withColumn("valence_mood", valence_mood("valence")).withColumn("loaded_at", as_timestamp(as_of)))


def stage_present(raw: DataFrame, as_of, *required: str) -> DataFrame:
    """Rows that have all ``required`` columns; a ``rank`` of features becomes ``importance_rank``."""
    kept = raw.dropna(subset=list(required)) if required else raw
    if "feature" in raw.columns:
        kept = kept.withColumnRenamed("rank", "importance_rank")
    return kept.withColumn("loaded_at", as_timestamp(as_of))
