"""Song identities and careers, streamed gains, and what was known when; small invented rows against plain Python."""

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from moodwave.operators import calibration, correlation, emotions, forecast, moods, songs, vintages
from moodwave.operators.boosting import Boosting
from moodwave.schemas import MOODS, SCORES, SHARES, SIGNALS
from moodwave.streaming import video_gains

D = dt.date


def test_names_are_one_song_along_chains_of_forms_and_ids(spark):
    rows = [("Blue Sky", "Ann", 7), ("BLUE SKY (Live)", " ann ", None), ("Sky Blue", "Ann", 7), ("Sky Blue", "Ann", 9),
            ("Himmel", "Ann", 9), ("Himmel", "Ann", 9), ("Himmel", "Bob", None), ("!!!", "Ann", 9), ("Himmel", None, 9),
            ("Alone", "Cy", 3), ("", "Cy", 3)]
    found = {(r.title, r.artist): r[2:] for r in songs.song_registry(
        spark.createDataFrame(rows, "title string, artist string, itunes_track_id bigint")).collect()}
    digest = lambda key: hashlib.md5(key.encode()).hexdigest()
    sky = (digest("blue sky|ann"), 7, 4)
    assert found == {("Blue Sky", "Ann"): sky, ("BLUE SKY (Live)", " ann "): sky, ("Sky Blue", "Ann"): sky, ("Himmel", "Ann"): sky,
                     ("Himmel", "Bob"): (digest("himmel|bob"), None, 1), ("Alone", "Cy"): (digest("alone|cy"), 3, 1)}


def test_registry_of_names_without_ids(spark):
    names = spark.createDataFrame([("A", "B", None), ("a", "b", None)], "title string, artist string, itunes_track_id bigint")
    assert {r.spellings for r in songs.song_registry(names).collect()} == {2}
    assert songs.song_registry(names.limit(0)).count() == 0


def test_a_week_that_the_chart_lacks_breaks_no_run(spark):
    rows = [("2024-01-01", "X", 5, "Song"), ("2024-01-03", "X", 3, "SONG "), ("2024-01-15", "X", 3, "Song"), ("2024-01-22", "X", 9, "Other"),
            ("2024-01-29", "X", 8, "Song"), ("2024-01-29", "X", 8, "Song"), ("2024-01-22", "Y", 1, "Song"), ("soon", "X", 1, "Song"), ("2024-01-08", "X", 1, "?")]
    history = spark.createDataFrame([(*r, None) for r in rows], "week_start string, chart_name string, rank bigint, title string, artist string")
    runs = [tuple(r)[3:] for r in songs.chart_runs(history).where("chart_name = 'X' and title_key = 'song'").orderBy("run").collect()]
    assert runs == [(1, D(2024, 1, 1), D(2024, 1, 15), 2, 3, 3, D(2024, 1, 1), None),
                    (2, D(2024, 1, 29), D(2024, 1, 29), 1, 8, 8, D(2024, 1, 29), 1)]


def test_calibration_is_the_closest_rising_curve(spark):
    draw = random.Random(4)
    log = [(i, draw.choice([0.2, 0.3, 0.45, 0.5, 0.7, 0.9, 1.0]), draw.random() < 0.5) for i in range(60)]
    odd = [(97, float("nan"), True), (98, float("inf"), False), log[0], log[0]]
    asked = [0.0, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.8, 0.95, 1.0, 3.0, float("nan"), None]
    forecasts = spark.createDataFrame([(c,) for c in asked], "confidence double")
    schema = "id int, confidence double, correct boolean"
    found = {r.confidence: r.calibrated_confidence for r in calibration.recalibrate(
        spark.createDataFrame(log + odd, schema), forecasts).where("not isnan(confidence)").collect()}

    levels = sorted({c for _, c, _ in log})
    mean = lambda low, high: (lambda hits: sum(hits) / len(hits))([hit for _, c, hit in log if low <= c <= high])
    curve = {x: max(min(mean(a, b) for b in levels if b >= x) for a in levels if a <= x) for x in levels}

    def expected(c):
        if c <= levels[0] or c >= levels[-1]:
            return curve[levels[0] if c <= levels[0] else levels[-1]]
        low, high = max(x for x in levels if x <= c), min(x for x in levels if x >= c)
        return curve[low] if low == high else curve[low] + (curve[high] - curve[low]) * (c - low) / (high - low)

    assert {c: v for c, v in found.items() if c is not None} == pytest.approx({c: expected(c) for c in asked[:11]})
    unusable = calibration.recalibrate(spark.createDataFrame(log + odd, schema), forecasts).where("confidence is null or isnan(confidence)")
    assert [r.calibrated_confidence for r in unusable.collect()] == [None, None]
    nothing = calibration.recalibrate(spark.createDataFrame(odd[:2], schema), forecasts)
    assert nothing.where("calibrated_confidence is not null").count() == 0 and nothing.count() == len(asked)


def _charts(spark, draw, weeks, rows):
    """Made-up chart rows with moods, some of which arrive late or at an unreadable time."""
    start = dt.datetime(2024, 1, 1)
    made = []
    for _ in range(rows):
        week = start + dt.timedelta(weeks=draw.randrange(weeks))
        arrival = week + dt.timedelta(days=draw.choice([0, 3, 6, 7, 8, 20]), hours=draw.choice([0, 23]))
        made.append((week.date().isoformat(), draw.choice(["Hot 100", "Latin"]), draw.choice(MOODS), 0.5, 0.5, 0.5, 100.0,
                     draw.choice([arrival.isoformat() + "Z"] * 9 + ["late"])))
    return spark.createDataFrame(made, "week_start string, chart_name string, mood_archetype string, valence double, energy double, "
                                       "danceability double, tempo double, ingested_at string")


def _articles(spark, draw, weeks, rows):
    """Made-up scored articles of two topics."""
    made = []
    for _ in range(rows):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=draw.randrange(7 * weeks))
        arrival = day + dt.timedelta(days=draw.choice([0, 1, 9]))
        made.append((day.date().isoformat(), draw.choice(["health", "crime"]), arrival.isoformat() + "Z", *[draw.randrange(10) / 10 for _ in SCORES]))
    return spark.createDataFrame(made, "date string, topic string, ingested_at string, " + ", ".join(f"{s} double" for s in SCORES))


def test_features_as_known_equal_those_of_the_rows_that_had_arrived(spark):
    draw = random.Random(11)
    charts, articles = _charts(spark, draw, 5, 90), _articles(spark, draw, 5, 40)
    known = vintages.features_as_known(charts, articles).collect()
    features = lambda charts, articles: correlation.weekly_features(
        moods.regional_mood_shares(charts), emotions.weekly_signals(emotions.weekly_emotions(articles)), tie=vintages.TIE)
    final = {(r.week_start, r.region): r.dominant_mood for r in features(charts, articles).collect()}
    expected = {}
    for week in sorted({week for week, _ in final}):
        arrived = F.try_to_timestamp("ingested_at") < F.lit(week + dt.timedelta(days=7)).cast("timestamp")
        rows = features(charts.where(arrived), articles.where(arrived)).where(F.col("week_start") == F.lit(week)).collect()
        expected |= {(r.week_start, r.region): r for r in rows}
    assert len(known) == len(expected) > 5 and any(r.restated for r in known)
    for row in known:
        other = expected[row.week_start, row.region]
        assert [row[c] for c in SIGNALS + SHARES] == pytest.approx([other[c] for c in SIGNALS + SHARES], abs=2e-6)
        assert (row.dominant_mood, row.imputed, row.dominant_emotion) == (other.dominant_mood, other.imputed, other.dominant_emotion)
        assert row.final_mood == final[row.week_start, row.region] and row.restated == (row.final_mood != row.dominant_mood)


def test_lead_lag_finds_a_signal_that_leads(spark):
    draw = random.Random(5)
    joy = [draw.random() for _ in range(40)]
    week = lambda i: D(2024, 1, 1) + dt.timedelta(weeks=i)
    news = spark.createDataFrame([(week(i), joy[i]) for i in range(40)], "week_start date, avg_joy double").select(
        "week_start", *[F.col("avg_joy") if s == "avg_joy" else F.lit(0.5).alias(s) for s in SIGNALS])
    share = [joy[i - 2] if i >= 2 else 0.1 for i in range(40)]
    regional = spark.createDataFrame([(week(i), region, share[i] if region == "a" else draw.random()) for i in range(40) for region in "ab"],
                                     "week_start date, region string, x double").select(
        "week_start", "region", *[F.col("x").alias(s) if s in SHARES[:2] else F.lit(0.2).alias(s) for s in SHARES])
    rows = correlation.lead_lag(regional, news).collect()
    assert len(rows) == 2 * 2 * 5 and {r.emotion for r in rows} == {"avg_joy"}
    assert {(r.region, r.lag_weeks) for r in rows if r.significant} == {("a", 2)}
    assert {r.lag_weeks: r.weeks_compared for r in rows} == {lag: 40 - lag for lag in range(5)}
    for region in "ab":
        tests = [r for r in rows if r.region == region]
        rate = lambda p: len(tests) * p / sum(r.p_value <= p for r in tests)
        assert [r.p_adjusted for r in tests] == pytest.approx(
            [min(1, *[rate(t.p_value) for t in tests if t.p_value >= r.p_value]) for r in tests])


def test_backtest_uses_earlier_weeks_only(spark):
    for rows in (7, 60, 500):
        sizes = forecast.refit_sizes(rows)
        assert all(i - max(s for s in sizes if s <= i) <= i / 10 for i in range(6, rows))
    draw = random.Random(3)
    labels = [draw.choice(MOODS[:3]) for _ in range(16)]

    def forecasts(change_from, with_b=True):
        shift = lambda i: 0.3 if i >= change_from else 0.0
        rows = [(D(2024, 1, 1) + dt.timedelta(weeks=i), region, (i * 7 % 10) / 10 + shift(i) * (i > change_from),
                 labels[i - 1], "groovy" if i >= change_from else labels[i]) for region in ("a", "b")[:1 + with_b] for i in range(16)]
        rows += [(D(2024, 1, 1) + dt.timedelta(weeks=i), "same", 0.1 * i, "peaceful", "peaceful") for i in range(8)]
        table = spark.createDataFrame(rows, "week_start date, region string, x double, dominant_mood string, target_mood string")
        table = table.select("*", *[F.col("x").alias(c) for c in SIGNALS + SHARES])
        return {(r.region, r.week_start): r for r in forecast.backtest(table, Boosting(rounds=5)).collect()}

    whole, changed = forecasts(99), forecasts(12, with_b=False)
    assert len(whole) == 10 + 10 + 2
    said = lambda r: (r.predicted_mood, r.confidence)
    limit = D(2024, 1, 1) + dt.timedelta(weeks=12)
    assert all(said(r) == said(whole[key]) for key, r in changed.items() if key[0] == "same" or key[1] <= limit)
    assert {said(r) for (region, _), r in whole.items() if region == "same"} == {("peaceful", 1.0)}
    assert min(r.confidence for r in whole.values()) >= 0.2


def test_video_gains_take_in_late_counts_and_replayed_batches(spark, tmp_path):
    """Statistics arrive in three files; the last run has a late count, and its batch is then merged once more."""
    schema = "video_id string, view_count bigint, ingested_at string"
    batches = [[("v", 10, "2024-01-02T00:00:00Z"), ("v", 40, "2024-01-23T00:00:00Z"), ("w", 5, "never")],
               [("w", 7, "2024-01-03T00:00:00Z"), ("v", 40, "2024-01-23T00:00:00Z")],
               [("v", 30, "2024-01-09T12:00:00Z"), ("v", 28, "2024-01-09T12:00:00Z"), ("v", 9, "2024-01-01T00:00:00Z")]]
    source, table, checkpoint = (str(tmp_path / name) for name in ("stats", "gains", "checkpoint"))
    seen = []
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        video_gains.run_video_gains(spark, source, table, checkpoint, max_files=1)
        seen.append(sorted(tuple(r) for r in video_gains.read_gains(spark, table).collect()))
    first = ("v", D(2024, 1, 1), 10, None, None, None)
    other = ("w", D(2024, 1, 1), 7, None, None, None)
    assert seen[0] == [first, ("v", D(2024, 1, 22), 40, D(2024, 1, 1), 30, 10.0)]
    assert seen[1] == [*seen[0], other]
    assert seen[2] == [first, ("v", D(2024, 1, 8), 30, D(2024, 1, 1), 20, 20.0), ("v", D(2024, 1, 22), 40, D(2024, 1, 8), 10, 5.0), other]
    video_gains.update_gains(spark.createDataFrame(batches[2], schema), table)
    assert sorted(tuple(r) for r in video_gains.read_gains(spark, table).collect()) == seen[2]
