"""The composed jobs on small rows that are made up for the tests."""

import datetime as dt

import os
import random
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodwave.operators import briefs, describe, emotions, validation, vectors
from moodwave.plans import loading
from moodwave.schemas import FEATURES
from moodwave.sources import landing, store

CATALOG = ("itunes_track_id long, title string, artist string, album string, preview_url string, duration_ms long, "
           "release_date string, genre string, search_term string, hit_rank long")
FEED = ("entry_id long, title string, artist string, release_date string, genre string, source string, country string, "
        "chart_rank long, listeners long, playcount long, chart_date string, duration_ms long")


def test_the_whole_article_is_scored(spark):
    def scorer():
        return lambda texts: pd.DataFrame({"fear": texts.str.contains("alarm").astype(float)})

    news = spark.createDataFrame([("t", "calm " * 200 + "alarm"), ("t", "calm")], "title string, description string")
    assert [r.fear_score for r in emotions.score_emotions(news, scorer).orderBy("fear_score").collect()] == [0.0, 1.0]


def test_unknown_emotions_are_not_described(spark):
    rows = spark.createDataFrame([(None, None), (0.2, 0.7)], "fear double, neutral double")
    parts = describe.context_parts(F.lit("nowhere"), {"fear": F.col("fear"), "neutral": F.col("neutral")})
    texts = [r[0] for r in rows.select(F.concat_ws("|", *parts)).collect()]
    assert texts[0] == "" and "neutral" in texts[1]


def test_landed_batches_come_back_unchanged(spark, tmp_path):
    rows = [("a", "2024-01-01", ' "x"\nÉ\t', None), ("a", "2024-01-02", "", 2.5), ("b c/d", "2024-01-02", None, 0.1)]
    batch = spark.createDataFrame(rows, "feed_name string, date string, text string, number double")
    with pytest.raises(FileNotFoundError):
        landing.read_latest_day(spark, f"{tmp_path}/landed", batch.schema)
    for _ in range(2):
        landing.land_batches(batch, f"{tmp_path}/landed", "feed_name", "date")
    assert sorted(map(str, landing.read_landed(spark, f"{tmp_path}/landed", batch.schema).collect())) == sorted(map(str, batch.collect()))
    assert {r.feed_name for r in landing.read_latest_day(spark, f"{tmp_path}/landed", batch.schema).collect()} == {"a", "b c/d"}


def test_late_and_undated_records_land(spark, tmp_path):
    rows = [("a", "2024-01-01", "x"), ("a", "2024-01-01", "x"), ("a", "2024-01-02", "y"), ("a", None, "z"), ("b", "2024-01-02", "late")]
    batch = lambda rows: spark.createDataFrame(rows, "feed_name string, date string, text string")
    for part in (rows[:4], rows, rows):
        landing.land_batches(batch(part), f"{tmp_path}/landed", "feed_name", "date")
    schema = batch(rows).schema
    assert sorted(map(str, landing.read_landed(spark, f"{tmp_path}/landed", schema).collect())) == sorted(map(str, batch(rows).collect()))
    assert {r.text for r in landing.read_latest_day(spark, f"{tmp_path}/landed", schema).collect()} == {"y", "late"}
    day = landing.read_days(spark, f"{tmp_path}/landed", schema, ["2024-01-01"])
    assert day.count() == 2 and {f.split("/")[-2] for f in day.inputFiles()} >= {"day=2024-01-01"}
    assert "PartitionFilters: [isnotnull(day" in day._jdf.queryExecution().toString()


def test_days_load_again_with_late_payloads(spark, tmp_path):
    """The payloads are made up for the test."""
    post = lambda i: '{"data":{"children":[{"data":{"id":"p%d","title":"t"}}]}}' % i
    news = lambda feed, title: '{"articles":[{"title":"%s","url":"u"}]}' % title if feed == "news_headlines" else '{"data":[{"title":"%s","url":"u"}]}' % title
    rows = [(1, "forum", dt.datetime(2024, 1, 1, 5), post(1)), (2, "forum", dt.datetime(2024, 1, 1, 6), "{'a': 1}"),
            (3, "news_es", dt.datetime(2024, 1, 1, 7), news("news_es", "first")), (4, "news_es", dt.datetime(2024, 1, 2, 7), news("news_es", "next day")),
            (5, "store_chart", dt.datetime(2024, 1, 1), "{}"),
            (6, "forum", dt.datetime(2024, 1, 1, 8), post(2)), (7, "news_headlines", dt.datetime(2024, 1, 1, 9), news("news_headlines", "late headline"))]
    schema = "payload_id long, feed string, fetched_at timestamp, payload string, country string, chart string, topic string, request_term string"
    batch = lambda rows: spark.createDataFrame([(*r, None, None, None, None) for r in rows], schema)
    landed, days = f"{tmp_path}/landed", ["2024-01-01", "2024-01-02"]
    logs = []
    for part, some in (rows[:5], days), (rows[:5], days), (rows, days[:1]):
        loading.land_payloads(batch(part), landed)
        log = loading.load_days(spark, landed, str(tmp_path), batch(rows).schema, some)
        logs.append({(str(r.load_date), r.table_name): (r.payloads, r.malformed, r.loaded) for r in log.collect()})
    first = {("2024-01-01", "posts"): (2, 1, 1), ("2024-01-01", "articles"): (1, 0, 1), ("2024-01-02", "articles"): (1, 0, 1)}
    assert logs == [first, first, {("2024-01-01", "posts"): (3, 1, 2), ("2024-01-01", "articles"): (2, 0, 1)}]
    table = lambda name: store.read_latest_parts(spark, f"{tmp_path}/{name}", "load_date").collect()
    assert {(str(r.load_date), r.title) for r in table("articles")} == {("2024-01-01", "late headline"), ("2024-01-02", "next day")}
    assert {r.post_id for r in table("posts")} == {"p1", "p2"} and [(r.payload_id, r.feed) for r in table("quarantine")] == [(2, "forum")]


def test_recent_accuracy_reads_the_log_first(spark, data_dir):
    table = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
    log, forecasts = table("accuracy_log"), table("forecast_log")
    found = validation.recent_accuracy(log, forecasts, 5).collect()
    assert [r.week_start for r in found] == [r.week_start for r in log.orderBy(F.desc("week_start")).limit(5).collect()]
    found = validation.recent_accuracy(log.limit(0), forecasts.withColumn("correct", F.lit(True))).collect()
    assert found and all(r.period and r.correct is not None and r.rolling_8w_n is None for r in found)


def test_audio_profiles_fall_back(spark):
    """Each brief takes its profile from another place."""
    row = lambda week, title, tempo, energy: (week, title, "a", *[{"tempo": tempo, "energy": energy}.get(f) for f in FEATURES])
    history = spark.createDataFrame([
        row(1, "Old", 100.0, 0.1), row(1, "old ", 200.0, float("nan")), row(2, "Old", 900.0, 0.9), row(1, "Other", 300.0, None),
        row(2, "New", 50.0, None), row(1, "Slow", None, 0.3), row(2, "Slow", 70.0, 0.4)],
        "week_number long, title string, artist string, " + ", ".join(f"{f} double" for f in FEATURES))
    similar = lambda *titles: "[" + ",".join('{"title":"%s","artist":"A","score":1}' % t for t in titles) + "]"
    log = spark.createDataFrame([
        ("history", "groovy", similar("OLD", "Old", "Other")), ("current", None, similar("New")), ("no tempo", "groovy", similar("Slow")),
        ("unknown", "groovy", similar("Nothing")), ("nothing", None, None)], "generation_id string, mood_archetype string, similar_tracks_json string")
    centroids = spark.createDataFrame([("groovy", [float(i) for i in range(len(FEATURES))])], "mood_archetype string, raw array<double>")
    found = {r.generation_id: (r.source, r.profile) for r in briefs.audio_profiles(log, history, centroids).collect()}
    raw = [float(i) for i in range(len(FEATURES))]
    assert found["history"] == ("history", [200.0 if f == "tempo" else 0.1 if f == "energy" else raw[i] for i, f in enumerate(FEATURES)])
    assert found["current"] == ("current", [50.0 if f == "tempo" else 0.5 for f in FEATURES])
    assert found["no tempo"] == found["unknown"] == ("centroid", raw) and found["nothing"] == ("centroid", None)


def test_parts_get_few_files_however_many_tasks_write_them(spark, tmp_path):
    rows = spark.range(400).select(F.col("id"), F.lit("forum").alias("feed"), F.concat(F.lit("2024-01-0"), F.col("id") % 3 + 1).alias("fetched_on"))
    rows = rows.repartition(6)
    landing.land_batches(rows, f"{tmp_path}/landed", "feed", "fetched_on")
    version = store.write_version(rows, f"{tmp_path}/table", "fetched_on")
    for parts, root in ((3, f"{tmp_path}/landed/feed=forum"), (3, version)):
        assert [len(list(p.glob("part-*"))) for p in Path(root).glob("*=*")] == [1] * parts
    assert spark.read.parquet(version).count() == landing.read_landed(spark, f"{tmp_path}/landed", rows.schema).count() == 400


def test_refreshed_index_reads_the_labelled_history_once(spark, tmp_path):
    """The index comes from a written copy of the labelled tracks, not from joining them again."""
    columns = "title string, artist string, chart_name string, rank long, itunes_track_id long, mood_archetype string"
    rows = spark.createDataFrame([("a", "x", "Hot 100", 1, 1, "groovy"), ("b", "x", "Hot 100", 2, 2, "peaceful")], columns)
    rows = rows.withColumns({f: F.col("rank") * 1.5 for f in FEATURES})
    rows.write.parquet(f"{tmp_path}/labelled")
    index, _ = vectors.refreshed_index(rows.where("rank = 1").drop("mood_archetype"), spark.read.parquet(f"{tmp_path}/labelled"))
    assert not [f for f in index.inputFiles() if f"{tmp_path}" in f]
    assert {(r.title, r.mood_archetype, r.is_current) for r in index.collect()} == {("a", "groovy", True), ("b", "peaceful", False)}


def test_tracks_are_labelled_in_one_pass_over_each_table(spark, tmp_path):
    """Rows with null, repeated and unlabelled places, against plain Python."""
    draw = random.Random(6)
    pick = lambda *values: draw.choice([*values, None])
    rows = [(draw.choice("ab"), pick("x", "X ", "y"), pick("w1", "w2"), pick("C", "D"), pick(1, 2), pick(7, 8), pick(1.0, 2.0), pick("groovy", "peaceful"))
            for _ in range(240)]
    columns = "title string, artist string, week_start string, chart_name string, rank long, itunes_track_id long, tempo double, mood_archetype string"
    for name, some in (("history", rows[:120] + rows[:9]), ("clusters", rows[100:])):
        spark.createDataFrame(some, columns).write.parquet(f"{tmp_path}/{name}")
    found = vectors.label_history(spark.read.parquet(f"{tmp_path}/history").drop("mood_archetype"), spark.read.parquet(f"{tmp_path}/clusters"))
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2

    nulls_first = lambda values: [(v is not None, v if v is not None else 0) for v in values]
    track = lambda r: (r[0], r[1] and r[1].strip().lower(), r[2])
    expected = {}
    for key in sorted({track(r) for r in rows[100:] if r[1] and r[2]}):
        at = [r for r in rows[:120] if track(r) == key and r[6] is not None]
        if at:
            labels = [(r[4], r[3], r[5], r[7]) for r in rows[100:] if track(r) == key]
            rank, chart, track_id = min(((r[4], r[3], r[5]) for r in at), key=lambda p: (nulls_first(p[:2]), p[2] is None, p[2] or 0))
            own = min((x[3] for x in labels if x[:3] == (rank, chart, track_id) and None not in x), default=None)
            first = min(labels, key=nulls_first)
            expected[key[:2]] = (key[2], rank, chart, track_id if own else first[2], own or first[3])
    assert {(r.title_key, r.artist_key): (r.week_start, r["rank"], r.chart_name, r.itunes_track_id, r.mood_archetype) for r in found.collect()} == expected
    assert len(expected) == 4
