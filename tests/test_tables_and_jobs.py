"""Vectors, staging, checks, forecast settlement, briefs, streaming and stored tables."""

import datetime as dt
import math
import os
import tempfile
import uuid

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from moodwave.operators import briefs, clustering, quality, staging, validation, vectors
from moodwave.schemas import FEATURES
from moodwave.sources import store
from moodwave.streaming import topic_counts

D = dt.date


def _features_frame(spark, rows):
    return spark.createDataFrame(rows, "id long, mood_archetype string, " + ", ".join(f"{f} double" for f in FEATURES))


def _vec_rows(n=12):
    rows = []
    for i in range(n):
        vals = [float((i * (j + 3)) % 7) + 0.1 * j for j in range(len(FEATURES))]
        rows.append((i, ["euphoric", "groovy", None][i % 3], *vals))
    rows.append((99, "euphoric", *[None] * len(FEATURES)))
    return rows


def test_standardize_laws(spark):
    df = _features_frame(spark, _vec_rows())
    out = [r.vector for r in vectors.standardize(df).collect()]
    assert len(out) == 12
    for j in range(len(FEATURES)):
        col = [v[j] for v in out]
        mean = sum(col) / len(col)
        sd = math.sqrt(sum((x - mean) ** 2 for x in col) / len(col))
        assert abs(mean) < 1e-9 and (abs(sd - 1) < 1e-9 or sd == 0)


def test_assign_nearest_and_similar_tracks_brute_force(spark):
    rows = vectors.standardize(_features_frame(spark, _vec_rows()))
    labelled = rows.where(F.col("mood_archetype").isNotNull())
    unlabelled = rows.where(F.col("mood_archetype").isNull()).drop("mood_archetype")
    got = {r.id: (r.mood_archetype, r.similarity) for r in vectors.assign_nearest_mood(unlabelled, labelled).collect()}
    lab = labelled.collect()

    def cos(a, b):
        return sum(x * y for x, y in zip(a, b)) / ((math.sqrt(sum(x * x for x in a)) + 1e-9) * (math.sqrt(sum(y * y for y in b)) + 1e-9))
    cents = {m: [sum(r.vector[j] for r in lab if r.mood_archetype == m) / sum(1 for r in lab if r.mood_archetype == m)
                 for j in range(len(FEATURES))] for m in ["euphoric", "groovy"]}
    for r in unlabelled.collect():
        sims = {m: cos(r.vector, c) for m, c in cents.items()}
        best = max(["euphoric", "groovy"], key=lambda m: (sims[m], m == "euphoric"))
        assert got[r.id][0] == best and abs(got[r.id][1] - sims[best]) < 1e-9

    index = labelled.select(F.col("id").cast("string").alias("id"), F.col("vector").alias("values"),
                            F.lit("t").alias("title"), F.lit("a").alias("artist"), "mood_archetype")
    queries = spark.createDataFrame([("euphoric", cents["euphoric"]), ("peaceful", cents["groovy"])],
                                    "mood_archetype string, scaled array<double>")
    top = vectors.similar_tracks(index, queries, k=2, min_hits=3).collect()
    by = {}
    for r in top:
        by.setdefault(r.mood_archetype, []).append((r.position, r.id, r.score))
    pool = [(str(r.id), r.vector, r.mood_archetype) for r in lab]
    for mood, qv in [("euphoric", cents["euphoric"]), ("peaceful", cents["groovy"])]:
        cands = [p for p in pool if p[2] == mood]
        cands = cands if len(cands) >= 3 else pool
        expect = sorted(((round(cos(v, qv), 4), i) for i, v, _ in cands), key=lambda t: (-t[0], t[1]))[:2]
        assert [(i, s) for _, i, s in sorted(by[mood])] == [(i, s) for s, i in expect]


def test_mood_centroids_borrow(spark):
    df = _features_frame(spark, [r for r in _vec_rows() if r[1] is not None])
    params = vectors.fit_scaler(df)
    got = {r.mood_archetype: r for r in vectors.mood_centroids(df, params).collect()}
    assert got["aggressive"].rows == 0 and got["aggressive"].raw == got["euphoric"].raw
    assert got["groovy"].rows == 4


def test_upsert_is_idempotent(spark):
    rows = spark.createDataFrame([("a", [1.0]), ("b", [2.0])], "id string, values array<double>")
    new = spark.createDataFrame([("b", [3.0]), ("c", [4.0])], "id string, values array<double>")
    once = vectors.upsert(rows, new)
    twice = vectors.upsert(once, new)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("a", [1.0]), ("b", [3.0]), ("c", [4.0])]


def test_stage_chart_history_hash_and_defaults(spark):
    cols = {f: None for f in FEATURES}
    cols.update({"key": 2.5, "mode": float("nan"), "tempo": 101.0})
    df = spark.createDataFrame([(" A ", "B", "2024-01-01", *cols.values()), ("A", None, "2024-01-01", *cols.values())],
                               "title string, artist string, week_start string, " + ", ".join(f"{f} double" for f in FEATURES))
    out = staging.stage_chart_history(df, "2024-02-01T00:00:00").collect()
    import hashlib
    assert out[0].record_id == hashlib.md5("a|b|2024-01-01".encode()).hexdigest() and out[1].record_id is None
    assert (out[0].key, out[0].mode, out[0].time_signature, out[0].tempo, out[0].loudness, out[0].energy) == \
        (3, 1, 4, 101.0, -10.0, 0.5)
    assert out[0].week_start == D(2024, 1, 1)


def test_quality_checks_and_gate(spark):
    df = spark.createDataFrame([("a", "euphoric"), ("a", "sad"), (None, None)], "id string, mood string")
    checks = [quality.Check("t", "id", "not_null"), quality.Check("t", "id", "unique"),
              quality.Check("t", "mood", "accepted", ("euphoric",))]
    res = {r.check_name: r.failures for r in quality.run_checks({"t": df}, checks).collect()}
    assert res == {"not_null": 1, "unique": 1, "accepted": 1}
    with pytest.raises(quality.DataQualityError):
        quality.enforce(quality.run_checks({"t": df}, checks))


FORECASTS = "week_start date, region string, period string, target_date date, predicted_mood string, actual_mood string, correct boolean, confidence double"


def test_settle_forecasts_per_row(spark):
    rows = [(D(2024, 1, 1), "a", "weekly", D(2024, 1, 1), "euphoric", "x", None, 0.5),
            (D(2024, 1, 1), "b", "weekly", D(2024, 1, 1), "groovy", "x", None, 0.5),
            (D(2024, 1, 8), "a", "today", D(2024, 1, 20), "groovy", "x", None, 0.5),
            (D(2024, 1, 15), "a", "weekly", D(2024, 1, 15), "groovy", "x", None, 0.5),
            (D(2024, 1, 1), "a", None, D(2024, 1, 1), "groovy", "euphoric", False, 0.5)]
    preds = spark.createDataFrame(rows, FORECASTS)
    actuals = spark.createDataFrame([(D(2024, 1, 1), "euphoric"), (D(2024, 1, 8), "groovy")], "week_start date, actual_mood string")
    out = validation.settle_forecasts(preds, actuals, "2024-01-22").collect()
    got = {(r.region, r.week_start, r.period): (r.correct, r.validated) for r in out}
    assert got[("a", D(2024, 1, 1), "weekly")] == (True, True)
    assert got[("b", D(2024, 1, 1), "weekly")] == (False, True)
    assert got[("a", D(2024, 1, 8), "today")] == (None, False)       # target too recent
    assert got[("a", D(2024, 1, 15), "weekly")] == (None, False)     # no actual for the week
    acc = validation.rolling_accuracy(validation.settle_forecasts(preds, actuals, "2024-01-22"), "2024-01-22").first()
    assert (acc.n, acc.hits, acc.accuracy) == (2, 1, 0.5)


def test_media_index_and_log_queries(spark):
    t = dt.datetime
    log = spark.createDataFrame([
        ("g1", D(2024, 1, 1), "latin_america", "today", "euphoric", "{}", "p", '[{"title": "A", "artist": "B", "score": 0.5}]',
         "media/2024-01-01_latin_america_today.wav", 9.9, t(2024, 1, 1)),
        ("g2", D(2024, 1, 8), "latin_america", "today", None, "{}", "p", "[broken", "media/bad.wav", None, t(2024, 1, 8)),
        ("g3", D(2024, 1, 8), "global", "weekly", "groovy", "{}", "p", None, None, None, t(2024, 1, 9))],
        "generation_id string, week_start date, region string, period string, mood_archetype string, "
        "mood_blend_json string, prompt_text string, similar_tracks_json string, audio_gcs_path string, "
        "duration_seconds double, generated_at timestamp")
    idx = briefs.media_history_index(log).collect()
    assert [(r.date, r.region, r.period, r.generation_id) for r in idx] == [("2024-01-01", "latin_america", "today", "g2")]
    top = briefs.query_generation_log(log, "all", k=2).collect()
    assert [r.generation_id for r in top] == ["g3", "g2"] and top[1].similar_tracks == []
    history = spark.createDataFrame([(" a ", "b", 100.0), ("A", "B", 120.0)] + [("x", "y", 1.0)],
                                    "title string, artist string, tempo double")
    for f in briefs.PROFILE_FEATURES[1:]:
        history = history.withColumn(f, F.lit(0.5))
    prof = {r.generation_id: r for r in briefs.neighbour_profile_by_track(log, history).collect()}
    assert (prof["g1"].neighbours, prof["g1"].tempo) == (1, 110.0) and prof["g2"].tempo is None


def test_streaming_counts_restart_without_double_counting(spark):
    run = tempfile.mkdtemp(prefix="moodwave-stream-")
    src = os.path.join(run, "news")
    rows = [("2024-01-03", "economy", f"u{i % 3}", f"2024-0{1 + i % 2}-05T00:00:00Z") for i in range(6)]
    schema = "date string, topic string, url string, ingested_at string"
    spark.createDataFrame(rows[:4], schema).write.parquet(os.path.join(src, "part1"))
    topic_counts.run_topic_counts(spark, src + "/*", f"{run}/state", f"{run}/ckpt",
                                  schema=spark.createDataFrame(rows, schema).schema)
    first = topic_counts.topic_counts(spark, f"{run}/state").first()
    assert (first.articles, first.distinct_urls) == (4, 3)
    topic_counts.run_topic_counts(spark, src + "/*", f"{run}/state", f"{run}/ckpt",
                                  schema=spark.createDataFrame(rows, schema).schema)
    again = topic_counts.topic_counts(spark, f"{run}/state").first()
    assert again.articles == 4                                  # restart adds nothing
    spark.createDataFrame(rows[4:] + [("junk", "economy", "u9", "2024-01-01T00:00:00Z")], schema) \
        .write.parquet(os.path.join(src, "part2"))
    topic_counts.run_topic_counts(spark, src + "/*", f"{run}/state", f"{run}/ckpt",
                                  schema=spark.createDataFrame(rows, schema).schema)
    final = topic_counts.topic_counts(spark, f"{run}/state").first()
    static = topic_counts.merge_counts(topic_counts.partial_counts(spark.read.parquet(src + "/*"))).first()
    assert (final.articles, final.distinct_urls, final.last_ingested_at) == \
        (static.articles, static.distinct_urls, static.last_ingested_at) == (6, 3, dt.datetime(2024, 2, 5))


def test_versioned_table_round_trip(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="moodwave-store-"), "t")
    assert store.read_current(spark, root) is None
    store.write_version(spark.createDataFrame([(1,)], "x long"), root)
    current = store.read_current(spark, root)
    store.write_version(current.withColumn("x", F.col("x") + 1), root)
    assert store.versions(spark, root) == [0, 1] and store.read_current(spark, root).first().x == 2


def test_fits_of_all_sizes_share_their_passes_over_the_rows(spark):
    """One job per pass, not per fit; clusters as good as MLlib's, and the same silhouette."""
    draw = np.random.default_rng(7)
    x = np.concatenate([draw.normal(m, 1, (150, 3)) for m in ([0, 0, 0], [9, 0, 0], [0, 9, 0], [0, 0, 9])])
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "vector array<double>")
    tracker, group = spark.sparkContext.statusTracker(), f"fits-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "all fits")
    k, centers, silhouette = clustering.fit_kmeans(rows)
    jobs = len(tracker.getJobIdsForGroup(group))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert k == 4 and jobs < 50
    found = rows.withColumn("cluster", clustering.nearest_center("vector", centers)).withColumn("features", array_to_vector("vector"))
    assert silhouette == pytest.approx(ClusteringEvaluator(predictionCol="cluster").evaluate(found))
    cost = ((x[:, None] - centers) ** 2).sum(axis=2).min(axis=1).sum()
    assert cost <= KMeans(k=4, seed=1).fit(found).summary.trainingCost * (1 + 1e-9)


def test_clustering_takes_equal_rows_and_refuses_too_few(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 5, "vector array<double>")
    k, centers, _ = clustering.fit_kmeans(same, starts=2)
    assert k == 3 and (centers == [1.0, 2.0]).all()
    with pytest.raises(ValueError, match="too few"):
        clustering.fit_kmeans(same.limit(3))


def test_clustering_finds_planted_groups(spark):
    rows = []
    for i in range(60):
        g = i % 3
        vals = [g * 10.0 + (i % 5) * 0.01 + j * 0.001 for j in range(len(FEATURES))]
        rows.append((i, f"t{i}", "a", "2024-01-01", "Hot 100", i, *vals))
    df = spark.createDataFrame(rows, "id long, title string, artist string, week_start string, chart_name string, "
                                     "rank long, " + ", ".join(f"{f} double" for f in FEATURES))
    out, k, silhouette = clustering.cluster_tracks(df, ks=range(2, 5), starts=1)
    assert k == 3 and silhouette > 0.9
    groups = {}
    for r in out.collect():
        groups.setdefault(r.id % 3, set()).add(r.cluster_id)
    assert all(len(v) == 1 for v in groups.values()) and len({next(iter(v)) for v in groups.values()}) == 3
