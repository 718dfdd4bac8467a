"""Queries over landed feeds: payload parsing, chart pages, daily chart filters
and catalog linkage.  Each takes (spark, root)."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.functions.dates import parse_date
from moodwave.operators import linkage
from moodwave.operators.news import new_history_rows, tag_topic
from moodwave.operators.picks import first_per_key
from moodwave.plans import jobs
from moodwave.schemas import TOPIC_KEYWORDS
from moodwave.session import scratch_path, stored
from moodwave.sources import landing, pages, payloads, store
from moodwave.sources.tables import read_table


def feed_run_date(chart_feed: DataFrame) -> Column:
    """The run date of a daily feed: its latest chart date (scalar subquery)."""
    return chart_feed.select(F.max(parse_date("chart_date"))).scalar()


def find_malformed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.malformed_payloads(read_table(spark, root, "feed_payloads"))


def parse_store_chart(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_store_chart(read_table(spark, root, "feed_payloads"))


def parse_catalog_search(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_catalog(read_table(spark, root, "feed_payloads"))


def parse_listener_chart(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_listener_chart(read_table(spark, root, "feed_payloads"))


def parse_video_chart(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_video_chart(read_table(spark, root, "feed_payloads"))


def parse_forum_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_forum_posts(read_table(spark, root, "feed_payloads"))


def parse_news_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_news(read_table(spark, root, "feed_payloads"))


def parse_track_metadata(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_track_metadata(read_table(spark, root, "feed_payloads"))


def extract_chart_page_rows(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_chart_rows(read_table(spark, root, "chart_pages"))


def news_backfill_rows(news_history: DataFrame, feed_payloads: DataFrame, as_of) -> DataFrame:
    """News articles of missing dates, parsed for the stored history
    (descriptions cut at 300 characters, empty titles kept, one per url)."""
    rows = payloads.news_articles(feed_payloads, description_chars=300, keep_empty_titles=True)
    prec = F.array_position(F.array(*[F.lit(f) for f in payloads.NEWS_FEEDS]), F.col("feed"))
    first = first_per_key(rows.withColumn("_prec", prec), ["url"], ["_prec", "fetched_at", "payload_id", "pos"])
    return new_history_rows(news_history, first, as_of)


def news_run_date(news_history: DataFrame) -> Column:
    """Run date of the news backfill: the day after the latest loaded article date.

    Ingestion times are not used: a few articles are loaded long after their
    date and would move the run, and with it the 9-365-day window, past the
    days that still lack articles."""
    return news_history.select(F.date_add(F.max(parse_date("date")), 1)).scalar()


def backfill_news_history(spark: SparkSession, root: str) -> DataFrame:
    history = read_table(spark, root, "news_history")
    fresh = news_backfill_rows(history, read_table(spark, root, "feed_payloads"), news_run_date(history))
    folder = scratch_path(spark, f"news-history-{uuid.uuid4().hex}")
    store.append_table(history, folder)
    jobs.append_news_backfill(fresh, folder)
    return spark.read.schema(history.schema).parquet(folder)


def filter_release_age(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "chart_feed")
    out = linkage.filter_release_age(feed, feed_run_date(feed))
    return out.select("entry_id", "title", "artist", "release_date", "source", "country", "chart_rank", "chart_date")


def drop_active_artists(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "chart_feed")
    out = linkage.drop_active_artists(feed, feed_run_date(feed))
    return out.select("entry_id", "title", "artist", "release_date", "source")


def keep_cross_platform(spark: SparkSession, root: str) -> DataFrame:
    out = linkage.keep_cross_platform(read_table(spark, root, "chart_feed"))
    return out.select("entry_id", "title", "artist", "source", "country", "source_count")


def top_primary_artists(spark: SparkSession, root: str) -> DataFrame:
    return linkage.top_primary_artists(read_table(spark, root, "chart_feed"))


def first_distinct_artists(spark: SparkSession, root: str) -> DataFrame:
    return linkage.first_distinct(read_table(spark, root, "chart_feed"))


def match_catalog_exact(spark: SparkSession, root: str) -> DataFrame:
    src = linkage.prepare_source(read_table(spark, root, "chart_feed"), ["entry_id"])
    cat = linkage.prepare_catalog(read_table(spark, root, "catalog_tracks"))
    out = linkage.match_exact(src, cat, ["entry_id"])
    return out.select("entry_id", "itunes_track_id", "itunes_title", "itunes_artist", "preview_url",
                      "itunes_duration_ms", "match_layer")


def match_by_tokens(spark: SparkSession, root: str) -> DataFrame:
    # Written once, since the search and the joins after it read both.
    src = stored(linkage.prepare_source(read_table(spark, root, "chart_feed"), ["entry_id"]), "linkage-entries")
    cat = stored(linkage.prepare_catalog(read_table(spark, root, "catalog_tracks")), "linkage-catalog")
    return linkage.match_by_tokens(src, cat, ["entry_id"]).select(
        "entry_id", "itunes_track_id", "shared_words", "source_words")


def enrich_track_metadata(spark: SparkSession, root: str) -> DataFrame:
    meta = payloads.parse_track_metadata(read_table(spark, root, "feed_payloads"), keep_fetched_at=True)
    out = linkage.enrich_metadata(read_table(spark, root, "chart_feed"), meta)
    return out.select("entry_id", "title", "artist", "stream_track_id", "explicit", "duration_ms", "stream_url")


def match_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return linkage.match_diagnostics(read_table(spark, root, "chart_history"))


def tag_news_topic(spark: SparkSession, root: str) -> DataFrame:
    news = read_table(spark, root, "news_history")
    return news.select("url", "date", "topic", "title", tag_topic(F.col("title")).alias("tagged_topic"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# tests compare each query above with its statement.

FEED_RUN_DATE_SQL = "(SELECT max(try_strptime(chart_date, '%Y-%m-%d'))::DATE FROM chart_feed)"

RELEASE_AGE_FILTER_SQL = f"""
SELECT entry_id, title, artist, release_date, source, country, chart_rank, chart_date
FROM chart_feed
WHERE try_cast(release_date AS TIMESTAMP) IS NULL
   OR try_cast(release_date AS TIMESTAMP) <= ({FEED_RUN_DATE_SQL} - INTERVAL 30 DAY)
"""

ACTIVE_ARTIST_FILTER_SQL = f"""
SELECT entry_id, title, artist, release_date, source
FROM chart_feed f
WHERE f.artist IS NULL OR lower(trim(f.artist)) NOT IN (
    SELECT lower(trim(artist)) FROM chart_feed
    WHERE artist IS NOT NULL
      AND try_cast(release_date AS TIMESTAMP) >= ({FEED_RUN_DATE_SQL} - INTERVAL 14 DAY))
"""

_LIGHT = "regexp_replace(regexp_replace(lower(coalesce({c}, '')), '^\\s+|\\s+$', '', 'g'), '[^\\p{{L}}\\p{{N}}_\\s]', '', 'g')"

CROSS_PLATFORM_SQL = f"""
WITH keyed AS (
  SELECT *, {_LIGHT.format(c='title')} AS t, {_LIGHT.format(c='artist')} AS a FROM chart_feed),
counts AS (SELECT t, a, count(DISTINCT source) AS source_count FROM keyed GROUP BY t, a)
SELECT entry_id, title, artist, source, country, source_count
FROM keyed JOIN counts USING (t, a) WHERE source_count >= 2
"""

_PRIMARY = "trim(artist)"
for _sep in ["&", "Featuring", "featuring", ",", "X", "x", " and ", " And "]:
    _PRIMARY = f"trim(split_part({_PRIMARY}, '{_sep}', 1))"

PRIMARY_ARTIST_COUNTS_SQL = f"""
SELECT artist, count(*) AS entries FROM (SELECT {_PRIMARY} AS artist FROM chart_feed)
WHERE artist IS NOT NULL AND artist <> ''
GROUP BY artist ORDER BY entries DESC, artist LIMIT 100
"""

FIRST_ARTISTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_entry_id) AS INTEGER) AS position, artist, first_entry_id
FROM (SELECT artist, min(entry_id) AS first_entry_id FROM chart_feed
      WHERE artist IS NOT NULL AND artist <> '' GROUP BY artist
      ORDER BY first_entry_id LIMIT 100)
"""

# Elements of a JSON array at ``path`` of the valid payloads of one feed, with
# their index ``i`` from 0 and the element as JSON ``e``.
_ELEMENTS = """
SELECT *, json_extract(arr, '$[' || i || ']') AS e
FROM (SELECT *, json_extract(payload, '{path}') AS arr FROM feed_payloads
      WHERE feed = '{feed}' AND coalesce(json_valid(payload), false))
CROSS JOIN LATERAL (SELECT unnest(range(coalesce(json_array_length(arr), 0)::BIGINT)) AS i)
"""

STORE_CHART_SQL = f"""
WITH rows AS (
  SELECT json_extract_string(e, '$.id') AS track_id, upper(country) AS country, (i + 1)::BIGINT AS rank,
         json_extract_string(e, '$.name') AS title, json_extract_string(e, '$.artistName') AS artist,
         json_extract_string(e, '$.collectionName') AS album,
         CASE WHEN coalesce(json_array_length(e, '$.genres'), 0) > 0
              THEN json_extract_string(e, '$.genres[0].name') ELSE '' END AS genre,
         json_extract_string(e, '$.releaseDate') AS release_date, json_extract_string(e, '$.url') AS url,
         payload_id, fetched_at
  FROM ({_ELEMENTS.format(path='$.feed.results', feed='store_chart')}))
SELECT track_id, country, rank, title, artist, album, genre, release_date, url, payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id, country ORDER BY fetched_at, payload_id, rank) AS rn FROM rows)
WHERE rn = 1
"""

FORUM_POSTS_SQL = f"""
SELECT payload_id, i::BIGINT AS position, json_extract_string(e, '$.data.id') AS post_id,
       json_extract_string(e, '$.data.title') AS title, json_extract_string(e, '$.data.selftext') AS body,
       try_cast(json_extract_string(e, '$.data.score') AS BIGINT) AS score,
       try_cast(json_extract_string(e, '$.data.upvote_ratio') AS DOUBLE) AS upvote_ratio,
       coalesce(try_cast(json_extract_string(e, '$.data.num_comments') AS BIGINT), 0) AS num_comments,
       chart AS subreddit,
       to_timestamp(coalesce(try_cast(json_extract_string(e, '$.data.created_utc') AS DOUBLE), 0))::TIMESTAMP
         AS created_at
FROM ({_ELEMENTS.format(path='$.data.children', feed='forum')})
"""

TRACK_METADATA_SQL = """
SELECT payload_id, request_term, json_extract_string(payload, '$.tracks.items[0].id') AS stream_track_id,
       try_cast(json_extract_string(payload, '$.tracks.items[0].explicit') AS BOOLEAN) AS explicit,
       try_cast(json_extract_string(payload, '$.tracks.items[0].duration_ms') AS BIGINT) AS duration_ms,
       json_extract_string(payload, '$.tracks.items[0].external_urls.spotify') AS stream_url
FROM feed_payloads WHERE feed = 'track_metadata' AND coalesce(json_valid(payload), false)
"""


LISTENER_CHART_SQL = f"""
SELECT payload_id, (i + 1)::BIGINT AS rank, json_extract_string(e, '$.name') AS title,
       json_extract_string(e, '$.artist.name') AS artist,
       coalesce(try_cast(json_extract_string(e, '$.listeners') AS BIGINT), 0) AS listeners,
       coalesce(try_cast(json_extract_string(e, '$.playcount') AS BIGINT), 0) AS playcount,
       json_extract_string(e, '$.url') AS url, country
FROM ({_ELEMENTS.format(path='$.tracks.track', feed='listener_chart')})
"""

VIDEO_CHART_SQL = f"""
SELECT payload_id, (i + 1)::BIGINT AS rank, json_extract_string(e, '$.id') AS video_id,
       json_extract_string(e, '$.snippet.title') AS title, json_extract_string(e, '$.snippet.channelTitle') AS channel,
       json_extract_string(e, '$.snippet.publishedAt') AS published_at,
       coalesce(json_extract_string(e, '$.snippet.tags[*]'), []::VARCHAR[]) AS tags,
       coalesce(try_cast(json_extract_string(e, '$.statistics.viewCount') AS BIGINT), 0) AS view_count,
       coalesce(try_cast(json_extract_string(e, '$.statistics.likeCount') AS BIGINT), 0) AS like_count,
       coalesce(try_cast(json_extract_string(e, '$.statistics.commentCount') AS BIGINT), 0) AS comment_count,
       country
FROM ({_ELEMENTS.format(path='$.items', feed='video_chart')})
"""

CATALOG_SEARCH_SQL = f"""
WITH hits AS (
  SELECT try_cast(json_extract_string(e, '$.trackId') AS BIGINT) AS itunes_track_id,
         json_extract_string(e, '$.trackName') AS title, json_extract_string(e, '$.artistName') AS artist,
         json_extract_string(e, '$.collectionName') AS album, json_extract_string(e, '$.previewUrl') AS preview_url,
         try_cast(json_extract_string(e, '$.trackTimeMillis') AS BIGINT) AS duration_ms,
         json_extract_string(e, '$.releaseDate') AS release_date, json_extract_string(e, '$.primaryGenreName') AS genre,
         request_term AS search_term, fetched_at, payload_id, i
  FROM ({_ELEMENTS.format(path='$.results', feed='catalog_search')}))
SELECT itunes_track_id, title, artist, album, preview_url, duration_ms, release_date, genre, search_term FROM (
  SELECT *, row_number() OVER (PARTITION BY itunes_track_id ORDER BY fetched_at, payload_id, i) AS rn FROM hits
  WHERE itunes_track_id IS NOT NULL AND preview_url IS NOT NULL AND preview_url != '')
WHERE rn = 1
"""

ENRICHED_FEED_SQL = f"""
WITH meta AS (
  SELECT * FROM (
    SELECT m.*, row_number() OVER (PARTITION BY m.request_term ORDER BY p.fetched_at DESC, m.payload_id DESC) AS rn
    FROM ({TRACK_METADATA_SQL}) m JOIN feed_payloads p USING (payload_id))
  WHERE rn = 1)
SELECT f.entry_id, f.title, f.artist, meta.stream_track_id, meta.explicit,
       CASE WHEN meta.payload_id IS NOT NULL THEN meta.duration_ms ELSE f.duration_ms END AS duration_ms,
       meta.stream_url
FROM chart_feed f LEFT JOIN meta ON meta.request_term = f.artist || ' ' || f.title
"""


MALFORMED_PAYLOADS_SQL = """
SELECT payload_id, feed, substr(payload, 1, 200) AS head
FROM feed_payloads WHERE NOT coalesce(json_valid(payload), false)
"""

_TOPIC_CASE = "CASE WHEN title IS NULL OR title = '' THEN 'general' " + " ".join(
    "WHEN " + " OR ".join(f"contains(lower(title), '{w}')" for w in _words) + f" THEN '{_topic}'"
    for _topic, _words in TOPIC_KEYWORDS
) + " ELSE 'general' END"

def _news_rows_sql(chars: int) -> str:
    """Articles of the three news shapes with feed precedence, description cut to ``chars``."""
    return f"""
  SELECT json_extract_string(e, '$.url') AS url, json_extract_string(e, '$.title') AS title,
         substr(json_extract_string(e, '$.description'), 1, {chars}) AS description,
         json_extract_string(e, '$.publishedAt') AS published_at, json_extract_string(e, '$.source.name') AS source,
         NULL AS request_topic, 'news_headlines' AS feed, 1 AS prec, fetched_at, payload_id, i
  FROM ({_ELEMENTS.format(path='$.articles', feed='news_headlines')})
  UNION ALL
  SELECT json_extract_string(e, '$.webUrl'), json_extract_string(e, '$.webTitle'),
         substr(json_extract_string(e, '$.fields.bodyText'), 1, {chars}), json_extract_string(e, '$.webPublicationDate'),
         NULL, topic, 'news_search', 2, fetched_at, payload_id, i
  FROM ({_ELEMENTS.format(path='$.response.results', feed='news_search')})
  UNION ALL
  SELECT json_extract_string(e, '$.url'), json_extract_string(e, '$.title'),
         substr(json_extract_string(e, '$.description'), 1, {chars}), json_extract_string(e, '$.published_at'),
         json_extract_string(e, '$.source'), topic, 'news_es', 3, fetched_at, payload_id, i
  FROM ({_ELEMENTS.format(path='$.data', feed='news_es')})"""


_TAGGED = f"CASE WHEN feed = 'news_headlines' THEN {_TOPIC_CASE} ELSE request_topic END"

NEWS_ARTICLES_SQL = f"""
WITH rows AS ({_news_rows_sql(200)})
SELECT url, title, description, published_at, source, {_TAGGED} AS topic, feed
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY prec, fetched_at, payload_id, i) AS rn
      FROM rows WHERE title IS NOT NULL AND title != '')
WHERE rn = 1
"""

NEWS_BACKFILL_SQL = f"""
WITH rows AS ({_news_rows_sql(300)}),
firsts AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY prec, fetched_at, payload_id, i) AS rn FROM rows) WHERE rn = 1),
run AS (SELECT max(try_strptime(date, '%Y-%m-%d'))::DATE + 1 AS d FROM news_history),
loaded AS (SELECT DISTINCT try_strptime(date, '%Y-%m-%d')::DATE AS day FROM news_history),
fresh AS (
  SELECT substr(published_at, 1, 10) AS date, {_TAGGED} AS topic, title, description, url, published_at,
         feed AS source, strftime(run.d, '%Y-%m-%dT%H:%M:%SZ') AS ingested_at
  FROM firsts, run
  WHERE try_strptime(substr(published_at, 1, 10), '%Y-%m-%d')::DATE BETWEEN run.d - 365 AND run.d - 9
    AND try_strptime(substr(published_at, 1, 10), '%Y-%m-%d')::DATE NOT IN (SELECT day FROM loaded WHERE day IS NOT NULL))
SELECT date, topic, title, description, url, published_at, source, ingested_at FROM news_history
UNION ALL
SELECT * FROM fresh
"""


TOPIC_TAG_SQL = f"SELECT url, date, topic, title, {_TOPIC_CASE} AS tagged_topic FROM news_history"

MATCH_DIAGNOSTICS_SQL = """
WITH t AS (SELECT count(*) AS n FROM chart_history),
per AS (SELECT match_layer AS layer, count(*) AS matched FROM chart_history
        WHERE itunes_track_id IS NOT NULL GROUP BY match_layer
        UNION ALL
        SELECT NULL, count(*) FROM chart_history WHERE itunes_track_id IS NOT NULL)
SELECT layer, n AS rows, matched, CASE WHEN n = 0 THEN 0.0 ELSE matched / n END AS match_rate FROM per, t
"""

_FULL = ("trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
         "regexp_replace(lower(coalesce({c}, '')), '^\\s+|\\s+$', '', 'g'), '\\(.*?\\)', '', 'g'), "
         "'\\bfeat\\.?\\b.*$', ''), '[^\\p{{L}}\\p{{N}}_\\s]', '', 'g'), '\\s+', ' ', 'g'))")

EXACT_MATCH_SQL = f"""
WITH s AS (SELECT entry_id, duration_ms, {_FULL.format(c='title')} AS t, {_FULL.format(c='artist')} AS a FROM chart_feed),
c AS (SELECT *, {_FULL.format(c='title')} AS t, {_FULL.format(c='artist')} AS a FROM catalog_tracks),
pairs AS (
  SELECT s.entry_id, c.itunes_track_id, c.title AS itunes_title, c.artist AS itunes_artist, c.preview_url,
         c.duration_ms AS itunes_duration_ms,
         row_number() OVER (PARTITION BY s.entry_id ORDER BY
             CASE WHEN s.duration_ms IS NOT NULL AND c.duration_ms IS NOT NULL
                       AND abs(s.duration_ms - c.duration_ms) <= 10000 THEN 0 ELSE 1 END,
             c.hit_rank, c.itunes_track_id, c.search_term, c.duration_ms IS NULL, c.duration_ms) AS rn
  FROM s JOIN c ON s.t = c.t AND s.a = c.a)
SELECT entry_id, itunes_track_id, itunes_title, itunes_artist, preview_url, itunes_duration_ms,
       CAST(1 AS INTEGER) AS match_layer
FROM pairs WHERE rn = 1
"""

_WORDS = "list_distinct(list_filter(string_split({c}, ' '), lambda w: length(w) >= 4))"

TOKEN_MATCH_SQL = f"""
WITH s AS (SELECT entry_id, duration_ms, {_FULL.format(c='artist')} AS a,
                  {_WORDS.format(c=_FULL.format(c='title'))} AS words FROM chart_feed),
c AS (SELECT *, {_FULL.format(c='artist')} AS a, {_WORDS.format(c=_FULL.format(c='title'))} AS cwords
      FROM catalog_tracks),
pairs AS (
  SELECT s.entry_id, c.itunes_track_id, c.hit_rank, c.search_term,
         CAST(len(list_filter(s.words, lambda w: list_contains(c.cwords, w))) AS INTEGER) AS shared_words,
         CAST(len(s.words) AS INTEGER) AS source_words
  FROM s JOIN c ON s.a = c.a
  WHERE len(s.words) > 0 AND s.duration_ms IS NOT NULL AND c.duration_ms IS NOT NULL
    AND abs(s.duration_ms - c.duration_ms) <= 15000)
SELECT entry_id, itunes_track_id, shared_words, source_words FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY shared_words DESC, hit_rank, itunes_track_id,
                                                              search_term) AS rn
  FROM pairs WHERE shared_words * 2 >= source_words)
WHERE rn = 1
"""


def land_feed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land the daily chart batches as JSON lines, load the latest into its table, and return all that landed."""
    feed = read_table(spark, root, "chart_feed")
    folder = scratch_path(spark, f"landed-feeds-{uuid.uuid4().hex}")
    landing.land_batches(feed, f"{folder}/landed", "source", "chart_date")
    latest = store.write_version(landing.read_latest_day(spark, f"{folder}/landed", feed.schema), f"{folder}/current")
    last = spark.read.parquet(latest).select(F.max("chart_date")).scalar()
    return landing.read_landed(spark, f"{folder}/landed", feed.schema).withColumn("is_latest", F.coalesce(F.col("chart_date") == last, F.lit(False)))


LANDED_FEEDS_SQL = "SELECT *, chart_date = (SELECT max(chart_date) FROM chart_feed) IS TRUE AS is_latest FROM chart_feed"


def build_chart_feed(spark: SparkSession, root: str) -> DataFrame:
    """The entries of all four landed chart feeds in one shape; nothing is merged."""
    feeds = {
        "itunes_chart": parse_store_chart(spark, root),
        "lastfm_chart": parse_listener_chart(spark, root),
        "billboard_chart": extract_chart_page_rows(spark, root).withColumnsRenamed({"week_start": "chart_date"})
        .withColumn("country", F.lit("US")),
        "youtube_chart": parse_video_chart(spark, root).withColumnsRenamed({"channel": "artist"}).drop("rank"),
    }
    columns = {"title": "string", "artist": "string", "release_date": "string", "genre": "string", "country": "string",
               "rank": "bigint", "listeners": "bigint", "playcount": "bigint", "chart_date": "string"}
    parts = [rows.select(F.lit(source).alias("source"), *[
        (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias("chart_rank" if c == "rank" else c)
        for c, kind in columns.items()]) for source, rows in feeds.items()]
    return reduce(DataFrame.unionByName, parts)
