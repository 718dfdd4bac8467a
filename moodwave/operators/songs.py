"""Songs across all tables: one identity for every spelling, and their careers on the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwave.functions.dates import monday, parse_date
from moodwave.functions.text import full_form
from moodwave.operators.graphs import components
from moodwave.session import stored


def song_registry(names: DataFrame) -> DataFrame:
    """One row per distinct title and artist of ``names`` with the song that they belong to.

    ``names`` has title, artist and itunes_track_id, which may be null.  Names are one song if their normal forms are
    equal or they share a catalog id, and so on along any chain.  ``song_id`` is the MD5 of the song's first normal form.
    Names without letters or digits in title or artist are left out.

    Each id links its names to the first of them only, so an id with very many names costs no more than its rows.
    """
    keys = F.struct(full_form("title").alias("title"), full_form("artist").alias("artist"))
    rows = names.select("title", "artist", "itunes_track_id").distinct().withColumn("name", keys)
    rows = stored(rows.where("name.title <> '' and name.artist <> ''"), "song-names")
    known = rows.where("itunes_track_id is not null").select("itunes_track_id", F.col("name").alias("a")).distinct()
    links = known.join(known.groupBy("itunes_track_id").agg(F.min("a").alias("b")), "itunes_track_id").select("a", "b")
    songs = components(links).withColumnRenamed("node", "name")

    spelled = rows.join(songs, "name", "left").groupBy(
        "title", "artist", F.coalesce("component", "name").alias("song")).agg(F.min("itunes_track_id").alias("itunes_track_id"))
    spelled = stored(spelled, "song-spellings")
    totals = spelled.groupBy("song").agg(F.min("itunes_track_id").alias("itunes_track_id"), F.count("*").alias("spellings"))
    return spelled.drop("itunes_track_id").join(totals, "song").select(
        "title", "artist", F.md5(F.concat_ws("|", "song.title", "song.artist")).alias("song_id"), "itunes_track_id", "spellings")


def chart_runs(history: DataFrame) -> DataFrame:
    """Each unbroken run of a song on a chart: its weeks, its entry and peak ranks, and how long the song was away before.

    A chart's calendar is the weeks that it has rows of, so a week that the whole chart lacks breaks no run.  Songs go
    by normal forms, those without a title and rows without a readable week are left out, and repeated rows change nothing.
    """
    song = ["chart_name", "title_key", "artist_key"]
    rows = history.select("chart_name", full_form("title").alias("title_key"), full_form("artist").alias("artist_key"),
                          monday(parse_date("week_start")).alias("week"), "rank").where("title_key <> '' and week is not null")
    # A chart has few distinct weeks, however many rows it has.
    calendar = rows.select("chart_name", "week").distinct().withColumn(
        "nth", F.row_number().over(Window.partitionBy("chart_name").orderBy("week")))
    ranked = rows.groupBy(*song, "week").agg(F.min("rank").alias("rank")).join(calendar, ["chart_name", "week"])
    # Within a run, the chart's weeks and the song's weeks count up together.
    stretch = F.col("nth") - F.row_number().over(Window.partitionBy(*song).orderBy("week"))
    runs = ranked.withColumn("stretch", stretch).groupBy(*song, "stretch").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.count("*").alias("weeks"),
        F.min_by("rank", "week").alias("entry_rank"), F.min("rank").alias("peak_rank"),
        F.min_by("week", F.struct("rank", "week")).alias("peak_week"), F.min("nth").alias("from"), F.max("nth").alias("to"))
    career = Window.partitionBy(*song).orderBy("first_week")
    return runs.select(*song, F.row_number().over(career).alias("run"), "first_week", "last_week", "weeks", "entry_rank", "peak_rank",
                       "peak_week", (F.col("from") - F.lag("to").over(career) - 1).cast("bigint").alias("weeks_away"))
