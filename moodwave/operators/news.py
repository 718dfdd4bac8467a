"""News articles: topic tagging and the missing-date news backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwave.functions.dates import as_date, parse_date
from moodwave.schemas import DEFAULT_TOPIC, TOPIC_KEYWORDS


def tag_topic(title: Column, lexicon=TOPIC_KEYWORDS, default: str = DEFAULT_TOPIC) -> Column:
    """First topic (in lexicon order) with a keyword that is a substring of the
    lower-cased title; ``default`` when none matches or the title is empty."""
    low = F.lower(title)
    expr = None
    for topic, words in lexicon:
        hit = None
        for w in words:
            cond = low.contains(w)
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(topic)) if expr is None else expr.when(hit, F.lit(topic))
    return F.when(title.isNull() | (title == ""), F.lit(default)).otherwise(expr.otherwise(F.lit(default)))


def missing_dates(loaded: DataFrame, as_of, first_days_back: int, last_days_back: int,
                  date_col: str = "date") -> DataFrame:
    """Calendar days ``first_days_back``..``last_days_back`` before ``as_of``
    that have no row in ``loaded`` (one row per missing day)."""
    end = F.date_sub(as_date(as_of), first_days_back)
    start = F.date_sub(as_date(as_of), last_days_back)
    spark = loaded.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(start, end)).alias("day"))
    have = loaded.select(parse_date(F.col(date_col)).alias("day")).where("day IS NOT NULL").distinct()
    return calendar.join(have, "day", "left_anti")


def new_history_rows(news_history: DataFrame, articles: DataFrame, as_of,
                     first_days_back: int = 9, last_days_back: int = 365) -> DataFrame:
    """Articles dated on missing days of the window, in the stored history shape.

    ``articles`` carries url, title, description, published_at, topic and
    feed; the date is the first 10 characters of ``published_at``, the source
    is the feed name and ``ingested_at`` is ``as_of`` at midnight UTC.
    """
    missing = missing_dates(news_history, as_of, first_days_back, last_days_back)
    dated = articles.withColumn("date", F.substring("published_at", 1, 10))
    dated = dated.withColumn("day", parse_date("date"))
    fresh = dated.join(missing, "day", "left_semi")
    stamp = F.date_format(as_date(as_of).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return fresh.select("date", "topic", "title", "description", "url", "published_at",
                        F.col("feed").alias("source"), stamp.alias("ingested_at"))
