"""Generated text briefs: log queries, neighbour profiles, as-of emotions,
templated descriptions and the index of archived media files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwave.functions.labels import finite
from moodwave.functions.text import key_form
from moodwave.operators.picks import first_per_key
from moodwave.schemas import FEATURES

SIMILAR_SCHEMA = "array<struct<title:string,artist:string,score:double>>"
PROFILE_FEATURES = ["tempo", "energy", "danceability", "valence", "acousticness", "instrumentalness",
                    "loudness", "speechiness", "spectral_centroid"]


def decode_similar(c: Column) -> Column:
    """Decoded neighbour list; an empty list when null or not decodable."""
    return F.coalesce(F.from_json(c, SIMILAR_SCHEMA), F.array().cast(SIMILAR_SCHEMA))


def query_generation_log(log: DataFrame, region: str | None = None, k: int = 20) -> DataFrame:
    """Newest k briefs (ties by id, descending) with decoded neighbour lists."""
    df = log if region in (None, "all") else log.where(F.col("region") == region)
    top = df.orderBy(F.col("generated_at").desc(), F.col("generation_id").desc()).limit(k)
    return top.select("generation_id", "generated_at", "region", "period", "mood_archetype", "prompt_text",
                      decode_similar(F.col("similar_tracks_json")).alias("similar_tracks"))


def track_profiles(history: DataFrame, features=PROFILE_FEATURES) -> DataFrame:
    """Mean features per track key (lower-trimmed title and artist); NaN counts as missing."""
    return (history.select(key_form("title").alias("title_key"), key_form("artist").alias("artist_key"),
                           *[finite(f).alias(f) for f in features])
            .groupBy("title_key", "artist_key").agg(*[F.avg(f).alias(f) for f in features]))


def neighbour_keys(log: DataFrame) -> DataFrame:
    """Distinct (generation, neighbour key) pairs; both key parts non-empty."""
    items = log.select("generation_id", F.explode(decode_similar(F.col("similar_tracks_json"))).alias("s"))
    keys = items.select("generation_id", key_form(F.col("s.title")).alias("title_key"),
                        key_form(F.col("s.artist")).alias("artist_key"))
    return keys.where((F.length("title_key") > 0) & (F.length("artist_key") > 0)).distinct()


def neighbour_profile_by_track(log: DataFrame, history: DataFrame, features=PROFILE_FEATURES) -> DataFrame:
    """Mean profile of each brief's listed neighbours, each counted once.

    Track profiles are aggregated once per key; neighbour keys join them (a
    shuffle join on the key, skew-split by adaptive execution), and the
    per-brief mean is a second aggregation.  Briefs with no match get nulls.
    """
    profiles = track_profiles(history, features)
    matched = neighbour_keys(log).join(profiles, ["title_key", "artist_key"])
    per_brief = matched.groupBy("generation_id").agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"), *[F.avg(f).alias(f) for f in features])
    ids = log.select("generation_id").distinct()
    out = ids.join(per_brief, "generation_id", "left")
    return out.select("generation_id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), *features)


def neighbour_means(keys: DataFrame, rows: DataFrame, features=FEATURES) -> DataFrame:
    """generation_id and ``means``: each feature's mean over all rows of the listed neighbours, null where none has it.

    Rows are summed per track first, so a track on many charts is joined once.
    """
    sums = rows.select(key_form("title").alias("title_key"), key_form("artist").alias("artist_key"), *[finite(f).alias(f) for f in features])
    sums = sums.groupBy("title_key", "artist_key").agg(*[F.struct(F.sum(f).alias("total"), F.count(f).alias("n")).alias(f) for f in features])
    mean = lambda f: F.try_divide(F.sum(f"{f}.total"), F.sum(f"{f}.n"))
    return keys.join(sums, ["title_key", "artist_key"]).groupBy("generation_id").agg(F.array(*[mean(f) for f in features]).alias("means"))


def audio_profiles(log: DataFrame, history: DataFrame, centroids: DataFrame) -> DataFrame:
    """The audio ``profile`` of each brief, and its ``source``.

    It is the mean of the brief's neighbours over their ``history`` rows or, if these lack all features, over the ``current`` week's
    rows; a feature without a mean comes from the centroid of the brief's mood, or is 0.5.  Where the neighbours have no tempo,
    the profile is that ``centroid``, or null.  ``centroids`` has mood_archetype and ``raw``.
    """
    newest = F.coalesce(F.col("week_number") == history.select(F.max("week_number")).scalar(), F.lit(False))
    current, past = history.where(newest), history.where(~newest)
    keys = neighbour_keys(log)
    means = lambda rows, name: neighbour_means(keys, rows).withColumnRenamed("means", name)
    rows = (log.select("generation_id", "mood_archetype").join(means(past, "_past"), "generation_id", "left")
            .join(means(current, "_now"), "generation_id", "left").join(centroids.select("mood_archetype", "raw"), "mood_archetype", "left"))
    known = F.coalesce(F.exists("_past", lambda x: x.isNotNull()), F.lit(False))
    rows = rows.withColumn("_means", F.when(known, F.col("_past")).otherwise(F.col("_now")))
    found = F.get("_means", F.lit(FEATURES.index("tempo"))).isNotNull()
    filled = F.transform("_means", lambda x, i: F.coalesce(x, F.get("raw", i), F.lit(0.5)))
    return rows.select("generation_id", "mood_archetype",
                       F.when(~found, "centroid").when(known, "history").otherwise("current").alias("source"),
                       F.when(found, filled).otherwise(F.col("raw")).alias("profile"))


def media_history_index(log: DataFrame) -> DataFrame:
    """Archived files (``date_region_period.wav``) with the newest log row of
    their (region, period), whatever its date."""
    files = log.select(F.col("audio_gcs_path").alias("path")).where("path IS NOT NULL").distinct()
    name = F.regexp_replace(F.substring_index("path", "/", -1), r"\.wav$", "")
    parts = F.split(name, "_")
    n = F.size(parts)
    files = files.select(
        "path", F.get(parts, 0).alias("date"),
        F.array_join(F.slice(parts, 2, n - 2), "_").alias("region"),
        F.element_at(parts, -1).alias("period"), n.alias("_n")).where("_n >= 3").drop("_n")
    newest = first_per_key(log.select("region", "period", "generation_id", "mood_archetype", "generated_at"),
                           ["region", "period"], ["generated_at", "generation_id"], latest=True)
    return files.join(newest, ["region", "period"], "left").select(
        "path", "date", "region", "period", "generation_id", "mood_archetype", "generated_at")


def asof_emotions(log: DataFrame, weekly: DataFrame, weeks: int = 4, signals=None) -> DataFrame:
    """Backward as-of join by region: the weekly signals of the Monday of
    ``generated_at`` or one of the ``weeks - 1`` Mondays before it (newest
    first), falling back to the row's own ``week_start``.

    Each log row expands to its candidate weeks (a bounded fan-out), is
    left-joined on (region, week), and keeps the first candidate that hit.
    ``emotion_week`` is that week and ``weeks_back`` its distance, null for the fallback.
    """
    from moodwave.schemas import SIGNALS
    signals = signals or SIGNALS
    gen = F.to_date("generated_at")
    cands = F.array(*[F.date_sub(F.trunc(gen, "week"), 7 * j) for j in range(weeks)], F.col("week_start"))
    rows = log.select("generation_id", "region", F.posexplode(cands).alias("_pos", "_week"))
    w = weekly.select("region", F.col("week_start").alias("_week"), *signals)
    hits = rows.join(w, ["region", "_week"])
    best = hits.groupBy("generation_id").agg(
        F.min_by(F.struct(F.col("_week").alias("emotion_week"),
                          F.when(F.col("_pos") < weeks, F.col("_pos")).cast("int").alias("weeks_back"), *signals),
                 F.col("_pos")).alias("e"))
    return log.join(best.select("generation_id", "e.*"), "generation_id", "left")


def neighbour_lists(similar: DataFrame) -> DataFrame:
    """Per query mood, its neighbours as an ordered list and as JSON text."""
    grouped = similar.groupBy("mood_archetype").agg(F.array_sort(F.collect_list(F.struct(
        "position", "title", "artist", "score"))).alias("_n"))
    items = F.transform("_n", lambda x: F.struct(x["title"].alias("title"), x["artist"].alias("artist"),
                                                 x["score"].alias("score")))
    return grouped.select("mood_archetype", items.alias("neighbours"),
                          F.to_json(items).alias("similar_tracks_json"))


def neighbour_mood_profiles(similar: DataFrame, history: DataFrame, features=PROFILE_FEATURES) -> DataFrame:
    """Mean features over all chart rows of each query mood's neighbours."""
    keys = similar.select("mood_archetype", key_form("title").alias("title_key"),
                          key_form("artist").alias("artist_key")).distinct()
    rows = history.select(key_form("title").alias("title_key"), key_form("artist").alias("artist_key"),
                          *[finite(f).alias(f) for f in features + ["key", "mode"]])
    joined = keys.join(rows, ["title_key", "artist_key"])
    return joined.groupBy("mood_archetype").agg(*[F.avg(f).alias(f) for f in features + ["key", "mode"]])


def build_briefs(due: DataFrame, similar: DataFrame, history: DataFrame, as_of, centroid_profiles=None,
                 phrases=None) -> DataFrame:
    """One brief-log row per due forecast: mood, blend, ten neighbours and a
    templated description.  Audio path and duration stay null."""
    from moodwave.functions.dates import as_timestamp
    from moodwave.operators.describe import DEFAULT_PHRASES, blend_map, describe
    phrases = phrases or DEFAULT_PHRASES
    lists = neighbour_lists(similar)
    profiles = neighbour_mood_profiles(similar, history)
    rows = due.withColumn("mood_archetype", F.col("predicted_mood"))
    rows = rows.join(lists, "mood_archetype", "left").join(profiles, "mood_archetype", "left")
    if centroid_profiles is not None:
        fill = centroid_profiles.select("mood_archetype", *[F.col(c).alias(f"_c_{c}") for c in centroid_profiles.columns
                                                          if c != "mood_archetype"])
        rows = rows.join(fill, "mood_archetype", "left")
        for c in centroid_profiles.columns:
            if c != "mood_archetype" and c in rows.columns:
                rows = rows.withColumn(c, F.coalesce(F.col(c), F.col(f"_c_{c}")))
    blend = blend_map(F.col("mood_blend_json"), F.col("mood_archetype"))
    profile = {c: F.col(c) for c in PROFILE_FEATURES + ["key", "mode"]}
    stamp = as_timestamp(as_of)
    return rows.select(
        F.md5(F.concat_ws("|", "region", "period", stamp.cast("string"))).alias("generation_id"),
        "week_start", "region", "period", "mood_archetype", F.to_json(blend).alias("mood_blend_json"),
        describe(F.col("mood_archetype"), F.col("week_start"), blend, profile, phrases).alias("prompt_text"),
        F.coalesce("similar_tracks_json", F.lit("[]")).alias("similar_tracks_json"),
        F.lit(None).cast("string").alias("audio_gcs_path"), F.lit(None).cast("double").alias("duration_seconds"),
        stamp.alias("generated_at"))


def describe_log(log: DataFrame, history: DataFrame, weekly: DataFrame, phrases=None) -> DataFrame:
    """Rebuild every logged brief's description from its neighbours' mean
    profile, its region, the season of its week and the as-of week's news
    emotions.  Rows without a mood keep their text."""
    from moodwave.operators.describe import DEFAULT_PHRASES, blend_map, context_parts, describe
    from moodwave.schemas import EMOTIONS
    phrases = phrases or DEFAULT_PHRASES
    prof = neighbour_profile_by_track(log, history)
    rows = asof_emotions(log, weekly).join(prof.drop("neighbours"), "generation_id", "left")
    emotions = {e: F.col(f"avg_{e}") for e in EMOTIONS}
    emotions.update({c: F.col(c) for c in ["anxiety_index", "tension_index", "positivity_index"]})
    mood = F.col("mood_archetype")
    text = describe(mood, F.col("week_start"), blend_map(F.col("mood_blend_json"), mood),
                    {c: F.col(c) for c in PROFILE_FEATURES}, phrases, context_parts(F.col("region"), emotions, phrases))
    return rows.select("generation_id", "week_start", "region", "period", "mood_archetype",
                       F.coalesce(text, F.col("prompt_text")).alias("prompt_text"),
                       F.col("prompt_text").alias("previous_prompt_text"))
