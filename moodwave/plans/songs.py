"""The song registry and chart careers.  Each query takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.operators import linkage, songs
from moodwave.plans.feeds import _FULL
from moodwave.session import stored
from moodwave.sources.tables import read_table


def build_song_registry(spark: SparkSession, root: str) -> DataFrame:
    """Write the registry of all songs that the catalog, the charts and the daily entries name.

    A daily entry also has the catalog id that the exact layer or the stricter similarity layer finds for it."""
    catalog, entries = read_table(spark, root, "catalog_tracks"), read_table(spark, root, "daily_entries")
    links = linkage.first_layer(entries, catalog, ["entry_id"], None, lambda rest, tracks: [linkage.match_fuzzy(rest, tracks, ["entry_id"])])
    linked = entries.join(links.where("match_layer <= 2").select("entry_id", "itunes_track_id"), "entry_id", "left")
    names = linked.select("title", "artist", "itunes_track_id")
    for table in (catalog, read_table(spark, root, "chart_history")):
        names = names.unionByName(table.select("title", "artist", "itunes_track_id"))
    for table in ("hot100_entries", "chart_feed"):
        names = names.unionByName(read_table(spark, root, table).select("title", "artist", F.lit(None).cast("bigint").alias("itunes_track_id")))
    return stored(songs.song_registry(names), "song-registry")


def chart_runs(spark: SparkSession, root: str) -> DataFrame:
    return songs.chart_runs(read_table(spark, root, "chart_history"))


CHART_RUNS_SQL = f"""
WITH rows AS (
  SELECT chart_name, {_FULL.format(c='title')} AS title_key, {_FULL.format(c='artist')} AS artist_key,
         date_trunc('week', try_strptime(week_start, '%Y-%m-%d'))::DATE AS week, rank FROM chart_history),
ranked AS (SELECT chart_name, title_key, artist_key, week, min(rank) AS rank FROM rows
           WHERE title_key <> '' AND week IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, dense_rank() OVER (PARTITION BY chart_name ORDER BY week) AS nth FROM ranked),
marked AS (SELECT *, nth - row_number() OVER (PARTITION BY chart_name, title_key, artist_key ORDER BY week) AS stretch FROM placed),
runs AS (
  SELECT chart_name, title_key, artist_key, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks,
         arg_min(rank, week) AS entry_rank, min(rank) AS peak_rank, min(nth) AS a, max(nth) AS b,
         first(week ORDER BY rank, week) AS peak_week
  FROM marked GROUP BY chart_name, title_key, artist_key, stretch)
SELECT chart_name, title_key, artist_key,
       row_number() OVER w AS run, first_week, last_week, weeks, entry_rank, peak_rank, peak_week,
       a - lag(b) OVER w - 1 AS weeks_away
FROM runs WINDOW w AS (PARTITION BY chart_name, title_key, artist_key ORDER BY first_week)
"""
