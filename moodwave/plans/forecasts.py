"""Queries over the stored forecast and brief logs.  Each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.operators import briefs, calibration, validation
from moodwave.sources.tables import read_table


def forecast_run_date(forecast_log: DataFrame) -> Column:
    """Run date for forecast queries: the latest target date in the log."""
    return forecast_log.select(F.max("target_date")).scalar()


def brief_run_date(generation_log: DataFrame) -> Column:
    """Run date for brief queries: the day of the latest generation."""
    return generation_log.select(F.max(F.to_date("generated_at"))).scalar()


def rolling_accuracy(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "forecast_log")
    return validation.rolling_accuracy(log, forecast_run_date(log))


def recent_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return validation.recent_accuracy(read_table(spark, root, "accuracy_log"), read_table(spark, root, "forecast_log"))


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    return validation.prediction_summary(read_table(spark, root, "forecast_log"))


def query_predictions(spark: SparkSession, root: str, region: str = "all", forward: bool | None = None) -> DataFrame:
    return validation.query_predictions(prediction_summary(spark, root), region, forward)


def due_periods(spark: SparkSession, root: str) -> DataFrame:
    gen = read_table(spark, root, "generation_log")
    return validation.due_periods(read_table(spark, root, "forecast_log"), gen, brief_run_date(gen))


def media_history_index(spark: SparkSession, root: str) -> DataFrame:
    return briefs.media_history_index(read_table(spark, root, "generation_log"))


def query_generation_log(spark: SparkSession, root: str, region: str = "all", k: int = 20) -> DataFrame:
    return briefs.query_generation_log(read_table(spark, root, "generation_log"), region, k)


def neighbour_profile_by_track(spark: SparkSession, root: str) -> DataFrame:
    return briefs.neighbour_profile_by_track(read_table(spark, root, "generation_log"),
                                             read_table(spark, root, "chart_history"))


def recalibrate_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecasts still open, with the confidence that the accuracy log bears out."""
    pending = read_table(spark, root, "forecast_log").where("period is not null and correct is null")
    return calibration.recalibrate(read_table(spark, root, "accuracy_log"), pending).select(
        "region", "period", "week_start", "target_date", "predicted_mood", "confidence", "calibrated_confidence")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

ROLLING_ACCURACY_SQL = """
WITH settled AS (
  SELECT * FROM forecast_log
  WHERE period IS NOT NULL AND correct IS NOT NULL
    AND target_date >= (SELECT max(target_date) FROM forecast_log) - INTERVAL 56 DAY)
SELECT count(*) AS n, count(*) FILTER (WHERE correct) AS hits,
       CASE WHEN count(*) = 0 THEN NULL ELSE round(count(*) FILTER (WHERE correct) / count(*), 4) END AS accuracy
FROM settled
"""

PREDICTION_SUMMARY_SQL = """
WITH t AS (
  SELECT count(*) AS total_weeks, count(*) FILTER (WHERE correct) AS total_correct,
         CASE WHEN count(*) = 0 THEN NULL ELSE round(100.0 * count(*) FILTER (WHERE correct) / count(*), 1) END
           AS accuracy_pct,
         round(avg(confidence), 4) AS avg_confidence, min(week_start) AS first_week, max(week_start) AS last_week
  FROM forecast_log WHERE period IS NULL)
SELECT week_start, region, period, predicted_mood, actual_mood, correct, confidence, period IS NOT NULL AS is_forward,
       total_weeks, total_correct, accuracy_pct, avg_confidence, first_week, last_week
FROM forecast_log, t
"""

MEDIA_INDEX_SQL = """
WITH files AS (
  SELECT path, string_split(regexp_replace(string_split(path, '/')[-1], '\\.wav$', ''), '_') AS parts
  FROM (SELECT DISTINCT audio_gcs_path AS path FROM generation_log WHERE audio_gcs_path IS NOT NULL)),
named AS (
  SELECT path, parts[1] AS date, array_to_string(parts[2:len(parts) - 1], '_') AS region, parts[-1] AS period
  FROM files WHERE len(parts) >= 3),
newest AS (
  SELECT region, period, generation_id, mood_archetype, generated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY region, period ORDER BY generated_at DESC, generation_id DESC) AS rn
    FROM generation_log) WHERE rn = 1)
SELECT path, date, region, period, generation_id, mood_archetype, generated_at::TIMESTAMP AS generated_at
FROM named LEFT JOIN newest USING (region, period)
"""

DUE_PERIODS_SQL = """
WITH run AS (SELECT max(CAST(generated_at AS DATE)) AS d FROM generation_log),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, period
                   ORDER BY week_start DESC, target_date DESC, ingested_at DESC) AS rn
                 FROM forecast_log WHERE period IS NOT NULL) WHERE rn = 1),
seen AS (
  SELECT region, period,
         bool_or(date_trunc('week', CAST(generated_at AS DATE)) = date_trunc('week', d)) AS week_seen,
         bool_or(date_trunc('month', CAST(generated_at AS DATE)) = date_trunc('month', d)) AS month_seen
  FROM generation_log, run GROUP BY region, period)
SELECT l.region, l.period, l.week_start, l.target_date, l.predicted_mood, l.mood_blend_json
FROM latest l LEFT JOIN seen s USING (region, period), run
WHERE l.period = 'today'
   OR (l.period = 'weekly' AND (dayofweek(d) = 1 OR NOT coalesce(s.week_seen, false)))
   OR (l.period = 'monthly' AND (day(d) = 1 OR NOT coalesce(s.month_seen, false)))
"""

QUERY_PREDICTIONS_SQL = f"""
SELECT week_start, region, period, predicted_mood, actual_mood, correct, confidence, is_forward, accuracy_pct
FROM ({PREDICTION_SUMMARY_SQL})
ORDER BY week_start, region, period NULLS FIRST
"""

GENERATION_LOG_QUERY_SQL = """
SELECT generation_id, generated_at::TIMESTAMP AS generated_at, region, period, mood_archetype, prompt_text,
       coalesce(try_cast(try_cast(similar_tracks_json AS JSON)
                         AS STRUCT(title VARCHAR, artist VARCHAR, score DOUBLE)[]), []) AS similar_tracks
FROM generation_log
ORDER BY generated_at DESC, generation_id DESC
LIMIT 20
"""

_PROFILE = ["tempo", "energy", "danceability", "valence", "acousticness", "instrumentalness", "loudness",
            "speechiness", "spectral_centroid"]

NEIGHBOUR_PROFILE_SQL = f"""
WITH items AS (
  SELECT generation_id, unnest(coalesce(try_cast(try_cast(similar_tracks_json AS JSON)
                                                 AS STRUCT(title VARCHAR, artist VARCHAR, score DOUBLE)[]), [])) AS s
  FROM generation_log),
keys AS (SELECT DISTINCT generation_id, lower(trim(s.title)) AS tk, lower(trim(s.artist)) AS ak FROM items
         WHERE lower(trim(s.title)) != '' AND lower(trim(s.artist)) != ''),
profiles AS (SELECT lower(trim(title)) AS tk, lower(trim(artist)) AS ak,
                    {", ".join(f"avg(CASE WHEN isnan({f}) THEN NULL ELSE {f} END) AS {f}" for f in _PROFILE)}
             FROM chart_history GROUP BY 1, 2),
matched AS (SELECT * FROM keys JOIN profiles USING (tk, ak))
SELECT g.generation_id, count(m.tk)::INTEGER AS neighbours, {", ".join(f"avg(m.{f}) AS {f}" for f in _PROFILE)}
FROM (SELECT DISTINCT generation_id FROM generation_log) g LEFT JOIN matched m USING (generation_id)
GROUP BY g.generation_id
"""
