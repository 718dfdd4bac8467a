"""Scaled track vectors: standardisation, mood centroids, nearest-mood
labels, the upserted track-vector index and top-k similarity search.

Model-sized side inputs -- the scaler's 30 means and scales, at most one
vector per mood -- are computed as small aggregates, collected once (their
size is fixed by the feature list and the mood list, not by the data) and
embedded as literals, so no join or cartesian product touches the large side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwave.functions.labels import finite
from moodwave.functions.text import key_form
from moodwave.operators.history import complete_features
from moodwave.operators.picks import first_per_key
from moodwave.operators.staging import track_hash
from moodwave.schemas import FEATURES, MOODS
from moodwave.session import stored


# ---------------------------------------------------------------- scaling

def fit_scaler(rows: DataFrame, features=FEATURES) -> DataFrame:
    """One row: per-feature mean and scale (population deviation, 1 if 0),
    fitted on complete rows (every feature present and finite)."""
    complete = rows.where(complete_features(features))
    aggs = []
    for f in features:
        sd = F.stddev_pop(f)
        aggs += [F.avg(f).alias(f"m_{f}"), F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"s_{f}")]
    stats = complete.agg(*aggs)
    return stats.select(F.array(*[F.col(f"m_{f}") for f in features]).alias("mean"),
                        F.array(*[F.col(f"s_{f}") for f in features]).alias("scale"))


def scaler_values(params) -> tuple[list, list]:
    """The fitted means and scales as Python lists (one row, model-sized)."""
    if isinstance(params, tuple):
        return params
    row = params.first()
    if row is None or row["mean"] is None or any(v is None for v in row["mean"]):
        n = len(row["mean"]) if row is not None and row["mean"] is not None else len(FEATURES)
        return [0.0] * n, [1.0] * n
    return list(row["mean"]), list(row["scale"])


def scaled_vector(params, features=FEATURES) -> Column:
    """(x - mean) / scale for each feature, as an array column."""
    mean, scale = scaler_values(params)
    return F.array(*[(F.col(f) - F.lit(mean[i])) / F.lit(scale[i]) for i, f in enumerate(features)])


def standardize(rows: DataFrame, params=None, features=FEATURES, out: str = "vector") -> DataFrame:
    """Complete rows with their scaled feature vector (fitting if no params)."""
    params = fit_scaler(rows, features) if params is None else params
    return rows.where(complete_features(features)).withColumn(out, scaled_vector(params, features))


def unscale(vec: Column, params) -> Column:
    """Invert the scaling of a vector column."""
    mean, scale = scaler_values(params)
    return F.zip_with(F.zip_with(vec, F.array(*map(F.lit, scale)), lambda v, s: v * s),
                      F.array(*map(F.lit, mean)), lambda v, m: v + m)


# ---------------------------------------------------------------- vector algebra

def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column, eps: float = 1e-9) -> Column:
    """Cosine similarity with ``eps`` added to each norm."""
    return dot(a, b) / ((norm(a) + eps) * (norm(b) + eps))


def mean_vector(vec: str, n: int) -> list[Column]:
    """Aggregates giving the element-wise mean of an array column of length n."""
    return [F.avg(F.get(F.col(vec), i)) for i in range(n)]


def mood_vectors(labelled: DataFrame, vec: str = "vector", n: int = len(FEATURES)) -> DataFrame:
    """Mean vector per mood (one row per mood present)."""
    agg = labelled.groupBy("mood_archetype").agg(*[a.alias(f"_{i}") for i, a in enumerate(mean_vector(vec, n))])
    return agg.select("mood_archetype", F.array(*[F.col(f"_{i}") for i in range(n)]).alias("centroid"))


def _ordered_moods(vectors: DataFrame, moods=MOODS) -> Column:
    """All mood vectors (at most one per mood) as a literal array in mood order."""
    found = {r["mood_archetype"]: r["centroid"] for r in vectors.collect()}
    ordered = [m for m in moods if m in found] + sorted(m for m in found if m not in moods)
    return F.array(*[F.struct(F.lit(m).alias("mood_archetype"),
                              F.array(*[F.lit(float(v)) for v in found[m]]).alias("centroid"))
                     for m in ordered if found[m] is not None]).cast(
        "array<struct<mood_archetype:string,centroid:array<double>>>")


def assign_nearest_mood(unlabelled: DataFrame, labelled: DataFrame, vec: str = "vector", moods=MOODS) -> DataFrame:
    """Give each unlabelled vector the mood whose mean labelled vector has the
    highest cosine (first in mood order on ties); adds ``similarity``."""
    cands = _ordered_moods(mood_vectors(labelled, vec), moods)
    scored = F.transform(cands, lambda c: F.struct(cosine(F.col(vec), c["centroid"]).alias("sim"),
                                                   c["mood_archetype"].alias("mood")))
    best = F.aggregate(scored, F.lit(None).cast("struct<sim:double,mood:string>"),
                       lambda acc, x: F.when(acc.isNull() | (x["sim"] > acc["sim"]), x).otherwise(acc))
    return unlabelled.withColumn("_best", best).select(
        "*", F.col("_best.mood").alias("mood_archetype"), F.col("_best.sim").alias("similarity")).drop("_best")


# ---------------------------------------------------------------- centroids

def mood_centroids(labelled: DataFrame, params: DataFrame, features=FEATURES, moods=MOODS) -> DataFrame:
    """Mean raw and scaled feature vector per mood over complete labelled rows.

    A mood without rows borrows the centroid of the alphabetically first mood
    that has rows; with no rows at all raw is 0.5 and scaled 0 everywhere.
    """
    n = len(features)
    rows = standardize(labelled, params, features)
    agg = rows.groupBy("mood_archetype").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(f).alias(f"r_{i}") for i, f in enumerate(features)],
        *[a.alias(f"s_{i}") for i, a in enumerate(mean_vector("vector", n))])
    agg = agg.select("mood_archetype", "rows", F.array(*[F.col(f"r_{i}") for i in range(n)]).alias("raw"),
                     F.array(*[F.col(f"s_{i}") for i in range(n)]).alias("scaled"))
    spark = labelled.sparkSession
    names = spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in moods])).alias("mood_archetype"))
    out = names.join(agg, "mood_archetype", "left")
    # A mood without rows borrows the alphabetically first centroid found.
    donor = Window.orderBy(F.col("raw").isNull(), "mood_archetype").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return out.select(
        "mood_archetype", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("raw"), F.first("raw").over(donor), F.array_repeat(F.lit(0.5), n)).alias("raw"),
        F.coalesce(F.col("scaled"), F.first("scaled").over(donor), F.array_repeat(F.lit(0.0), n)).alias("scaled"))


# ---------------------------------------------------------------- labelled history

def label_history(history: DataFrame, clusters: DataFrame) -> DataFrame:
    """Chart rows with a tempo whose track and week have a cluster label; one
    row per track key: the latest week, then lowest rank, then chart name.

    ``clusters`` carries title, artist, week_start, chart_name, rank and
    mood_archetype, and may carry itunes_track_id.  The mood is the chosen row's own
    label; a row without one takes mood and catalog id from the first labelled row of its
    track and week.

    Both tables are read once.  Each is reduced to one row per place or week in every task before it
    is shuffled, so a track with very many rows never meets a sort of all of them in one task.
    """
    keyed = history.where(F.col("tempo").isNotNull()).withColumn("title_key", key_form("title")) \
        .withColumn("artist_key", key_form("artist"))
    linked = "itunes_track_id" in clusters.columns
    key, place = ["title_key", "artist_key"], ["rank", "chart_name", *["itunes_track_id"] * linked]
    labels = clusters.select(key_form("title").alias("title_key"), key_form("artist").alias("artist_key"),
                             "week_start", *place, "mood_archetype")
    # Null moods come first where rows are ordered, but are no label of their own place.
    moods = labels.groupBy(*key, "week_start", *place).agg(
        F.min("mood_archetype").alias("_known"), F.min(F.struct("mood_archetype")).alias("_mood"))
    # Rows tied on rank and chart prefer one linked to the catalog.
    order = F.struct("rank", "chart_name", F.col("itunes_track_id").isNull(), "itunes_track_id")
    rest = [c for c in keyed.columns if c not in (*key, "week_start")]
    weekly = keyed.groupBy(*key, "week_start").agg(F.min_by(F.struct(*rest), order).alias("_row"))
    same_place = reduce(Column.__and__, [F.col(c) == F.col(f"_row.{c}") for c in place])
    labelled = weekly.join(moods, [*key, "week_start"]).groupBy(*key, "week_start").agg(
        F.first("_row").alias("_row"), F.min(F.when(same_place, F.col("_known"))).alias("_own"),
        F.min(F.struct(*place, "_mood.mood_archetype")).alias("_first"))
    out = first_per_key(labelled, key, ["week_start"], latest=True).select(*key, "week_start", "_row.*", "_own", "_first")
    if linked:
        out = out.withColumn("itunes_track_id", F.when(F.col("_own").isNull(), F.col("_first.itunes_track_id"))
                             .otherwise(F.col("itunes_track_id")))
    return out.withColumn("mood_archetype", F.coalesce("_own", "_first.mood_archetype")).drop("_own", "_first")


# ---------------------------------------------------------------- vector index

INDEX_COLUMNS = ["id", "values", "title", "artist", "mood_archetype", "chart_name", "week_start"]


def labelled_positions(history: DataFrame, labelled_history: DataFrame) -> DataFrame:
    """Every chart row at the chosen position (track key, week, chart, rank) of
    a labelled track, with that track's mood.  Repeats of the chosen row are
    all kept, so a complete copy still indexes the track when the chosen copy
    lacks a feature."""
    pos = ["title_key", "artist_key", "week_start", "chart_name", "rank"]
    keyed = history.withColumn("title_key", key_form("title")).withColumn("artist_key", key_form("artist"))
    return keyed.join(labelled_history.select(*pos, "mood_archetype"), pos)


def labelled_rows(history: DataFrame, clusters: DataFrame) -> DataFrame:
    """The ``labelled_positions`` of the history by these clusters.

    Tracks are chosen by a few columns, so that features cross a shuffle only for the rows of chosen positions."""
    places = history.select("title", "artist", "week_start", "chart_name", "rank", "itunes_track_id", "tempo")
    return labelled_positions(history, label_history(places, clusters))


def index_rows(labelled_history: DataFrame, params: DataFrame, features=FEATURES) -> DataFrame:
    """Vector-index rows for labelled tracks: id = MD5 of the track key.

    Takes chart rows carrying a track key and mood (``labelled_positions``);
    rows lacking a feature are skipped and one row per id is kept."""
    rows = standardize(labelled_history, params, features, out="values")
    rows = rows.withColumn("id", track_hash(F.col("title_key"), F.col("artist_key")))
    w = Window.partitionBy("id").orderBy(F.col("week_start").desc(), "rank", "chart_name",
                                         F.col("itunes_track_id").asc_nulls_last())
    rows = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return rows.select("id", "values", "title", "artist",
                       F.coalesce("mood_archetype", F.lit("unknown")).alias("mood_archetype"),
                       "chart_name", F.col("week_start").cast("string").alias("week_start"))


def upsert(index: DataFrame | None, rows: DataFrame, key: str = "id") -> DataFrame:
    """Replace index rows whose key appears in ``rows`` and add the new ones."""
    if index is None:
        return rows
    kept = index.select(*rows.columns).join(rows.select(key), key, "left_anti")
    return kept.unionByName(rows)


def split_current(history: DataFrame, features=FEATURES) -> tuple[DataFrame, DataFrame]:
    """The current tracks (complete rows with an artist in the greatest week number), and all other rows."""
    newest = history.select(F.max("week_number")).scalar()
    current = F.coalesce((F.col("week_number") == newest) & F.col("artist").isNotNull() & complete_features(features), F.lit(False))
    return history.where(current), history.where(~current)


def refreshed_index(current: DataFrame, labelled: DataFrame, features=FEATURES) -> tuple[DataFrame, DataFrame]:
    """Index rows of the labelled history and the current tracks, and the scaler fitted on both.

    A current track gets the mood of the nearest centroid of the labelled rows, ``unknown`` if there are
    none, and replaces the same track's row of the history.  ``labelled`` comes from ``labelled_positions``.
    """
    columns = ["title", "artist", "chart_name", "rank", "itunes_track_id", *features]
    # Written once: the scaler and the index read both tables, the centroids the labelled tracks.
    labelled = stored(labelled.select(*columns, "mood_archetype"), "labelled-tracks")
    current = stored(current.select(*columns), "current-tracks")
    scaler = stored(fit_scaler(labelled.select(*columns).unionByName(current.select(*columns)), features), "scaler")
    params = scaler_values(scaler)
    known = standardize(labelled.select(*columns, "mood_archetype"), params, features, out="values")
    fresh = assign_nearest_mood(standardize(current.select(*columns), params, features, out="values"), known, "values")
    rows = known.withColumn("is_current", F.lit(False)).unionByName(fresh.drop("similarity").withColumn("is_current", F.lit(True)))
    rows = rows.withColumn("id", track_hash(key_form("title"), key_form("artist"))).withColumn(
        "mood_archetype", F.coalesce("mood_archetype", F.lit("unknown")))
    best = first_per_key(rows, ["id"], [~F.col("is_current"), "rank", "chart_name", F.col("itunes_track_id").isNull(), "itunes_track_id"])
    return best.select("id", "values", "title", "artist", "mood_archetype", "chart_name", "is_current"), scaler


# ---------------------------------------------------------------- similarity search

def similar_tracks(index: DataFrame, queries: DataFrame, k: int = 10, min_hits: int = 3,
                   vec: str = "values", query_vec: str = "scaled") -> DataFrame:
    """Top-k index rows per query mood by cosine (4 places; ties by id).

    Candidates are the index rows of the query's mood when it has at least
    ``min_hits`` of them, otherwise all rows.  The queries (one per mood, a
    bounded set) are embedded as one literal array; each index row yields at most one
    scored row per query, and ``row_number() <= k`` lets Spark keep only the
    top k per mood in each task before the shuffle.
    """
    counts = index.groupBy("mood_archetype").agg(F.count(F.lit(1)).alias("_hits"))
    q = queries.select("mood_archetype", F.col(query_vec).alias("qvec")).join(counts, "mood_archetype", "left")
    qs = F.array(*[F.struct(F.lit(r["mood_archetype"]).alias("qmood"),
                            F.array(*[F.lit(float(v)) for v in r["qvec"]]).alias("qvec"),
                            F.lit((r["_hits"] or 0) < min_hits).alias("use_all"))
                   for r in q.collect()])
    pairs = index.select("id", "title", "artist", "mood_archetype", vec, F.explode(qs).alias("q"))
    pairs = pairs.where(F.col("q.use_all") | (F.col("mood_archetype") == F.col("q.qmood")))
    scored = pairs.select(F.col("q.qmood").alias("query_mood"), "id", "title", "artist",
                          F.round(cosine(F.col(vec), F.col("q.qvec")), 4).alias("score"))
    w = Window.partitionBy("query_mood").orderBy(F.col("score").desc(), "id")
    top = scored.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return top.select(F.col("query_mood").alias("mood_archetype"), F.col("position").cast("int"),
                      "id", "title", "artist", "score")
