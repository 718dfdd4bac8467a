"""Weekly features as they stood when each week was over, without what arrived later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwave.functions.dates import monday, parse_date, parse_instant, utc_day
from moodwave.operators.correlation import weekly_features
from moodwave.operators.emotions import topic_signals, weekly_signals
from moodwave.operators.moods import map_region, regional_mood_shares, zscore_dominant
from moodwave.schemas import EMOTION_MEANS, MOODS, SCORES, SHARES

#: Z-scores closer than this are ties.
TIE = 1e-9


def totals_as_known(rows: DataFrame, keys: list[str], totals: list[str], weeks: Column, days: int) -> DataFrame:
    """The sums of ``totals`` per key over what was known ``days`` days after the start of each of ``weeks`` (``as_of``).

    ``rows`` have ``known_on``, the UTC day of their arrival.  They are summed per day of arrival first; each running total then
    holds for the weeks until the next arrival.  So the work after the scan grows with the calendar, not with the rows.
    """
    daily = rows.groupBy(*keys, "known_on").agg(*[F.sum(t).alias(t) for t in totals])
    arrivals = Window.partitionBy(*keys).orderBy("known_on")
    states = daily.select(*keys, "known_on", F.lead("known_on").over(arrivals).alias("replaced_on"),
                          *[F.sum(t).over(arrivals).alias(t) for t in totals])
    holds = lambda week: (F.date_add(week, days) > F.col("known_on")) & (
        F.col("replaced_on").isNull() | (F.date_add(week, days) <= F.col("replaced_on")))
    return states.select(*keys, *totals, F.explode(F.filter(weeks, holds)).alias("as_of"))


def features_as_known(clusters: DataFrame, scored: DataFrame, days: int = 7) -> DataFrame:
    """The weekly features of each week, from the rows that had arrived ``days`` days after it began.

    ``clusters`` are chart rows with a mood and ``scored`` articles with emotion scores, both with ``ingested_at``; rows
    without a readable time of arrival are never known.  ``final_mood`` is the mood that all rows give, and ``restated``
    tells whether it differs.
    """
    arrived = utc_day(parse_instant("ingested_at")).alias("known_on")
    charts = map_region(clusters).select(parse_date(F.col("week_start").cast("string")).alias("week_start"), "region", arrived, F.lit(1).alias("tracks"),
                                         *[(F.col("mood_archetype") == m).cast("int").alias(m) for m in MOODS])
    charts = charts.where("week_start is not null and known_on is not null").where(F.col(MOODS[0]).isNotNull())
    # The calendar of the charts: its length doesn't depend on how many rows there are.
    weeks = F.lit([row.week_start for row in charts.select("week_start").distinct().collect()]).cast("array<date>")
    shares = [F.round(F.col(m) / F.col("tracks"), 6).alias(s) for m, s in zip(MOODS, SHARES)]
    regional = totals_as_known(charts, ["week_start", "region"], ["tracks", *MOODS], weeks, days).select(
        "week_start", "region", "as_of", *shares)

    # Decimal sums are exact, so emotions with equal means tie whatever the order of arrival.
    news = scored.select(monday(parse_date(F.col("date").cast("string"))).alias("week_start"), "topic", arrived, F.lit(1).alias("article_count"),
                         *[F.col(s).cast("decimal(18,6)").alias(s) for s in SCORES])
    news = totals_as_known(news.where("week_start is not null and topic is not null and known_on is not null"),
                           ["week_start", "topic"], ["article_count", *SCORES], weeks, days)
    means = news.select("week_start", "topic", "as_of", "article_count", *[
        (F.col(s).cast("double") / F.col("article_count")).alias(m) for s, m in zip(SCORES, EMOTION_MEANS)])
    signals = weekly_signals(topic_signals(means, "week_start", "topic", "as_of"), "as_of")

    known = weekly_features(regional, signals, ("as_of",), TIE).where("week_start = as_of").drop("as_of")
    final = zscore_dominant(regional_mood_shares(clusters).drop("dominant_mood"), out="final_mood", tie=TIE)
    return known.join(final.select("week_start", "region", "final_mood"), ["week_start", "region"]).withColumn(
        "restated", F.col("final_mood") != F.col("dominant_mood"))
