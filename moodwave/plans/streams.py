"""Streaming queries over the stored tables.  Each takes (spark, root)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from moodwave.session import scratch_path
from moodwave.streaming import topic_counts as tc
from moodwave.streaming import video_gains


def stream_weekly_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming topic counts over the news table into a fresh state
    folder under the shared checkpoint directory, and return the counts."""
    run = scratch_path(spark, f"topic-counts-{uuid.uuid4().hex}")
    tc.run_topic_counts(spark, f"{root.rstrip('/')}/news_history.parquet", f"{run}/state", f"{run}/checkpoint")
    return tc.topic_counts(spark, f"{run}/state")


def stream_video_gains(spark: SparkSession, root: str) -> DataFrame:
    """Run the video statistics as a stream into a fresh table of weekly gains, and return it."""
    run = scratch_path(spark, f"video-gains-{uuid.uuid4().hex}")
    video_gains.run_video_gains(spark, f"{root.rstrip('/')}/video_stats.parquet", f"{run}/gains", f"{run}/checkpoint")
    return video_gains.read_gains(spark, f"{run}/gains")


# The streamed counts equal the same aggregation over the static table.
WEEKLY_TOPIC_COUNTS_SQL = """
SELECT week_start, topic, count(*) AS articles, count(DISTINCT url) AS distinct_urls,
       max(try_cast(ingested_at AS TIMESTAMP)) AS last_ingested_at
FROM (SELECT *, date_trunc('week', try_strptime(date, '%Y-%m-%d'))::DATE AS week_start FROM news_history)
WHERE week_start IS NOT NULL
GROUP BY week_start, topic
"""

VIDEO_GAINS_SQL = """
WITH timed AS (SELECT video_id, view_count, try_cast(ingested_at AS TIMESTAMP) AS counted_at FROM video_stats),
latest AS (
  SELECT *, date_trunc('week', counted_at)::DATE AS week_start,
         row_number() OVER (PARTITION BY video_id, date_trunc('week', counted_at) ORDER BY counted_at DESC, view_count DESC) AS rn
  FROM timed WHERE counted_at IS NOT NULL),
gains AS (
  SELECT video_id, week_start, view_count, lag(week_start) OVER w AS previous_week,
         view_count - lag(view_count) OVER w AS views_gained
  FROM latest WHERE rn = 1 WINDOW w AS (PARTITION BY video_id ORDER BY week_start))
SELECT *, views_gained / ((week_start - previous_week) / 7) AS gain_per_week FROM gains
"""
