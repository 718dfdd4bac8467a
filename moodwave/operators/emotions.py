"""News emotions: batch scoring, weekly topic means and weekly signals."""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwave.functions.dates import monday, parse_date
from moodwave.functions.labels import argmax_label
from moodwave.schemas import EMOTION_MEANS, EMOTIONS, SCORES, SIGNALS
from moodwave.session import spread

# A scorer maps a batch of texts to a frame with one column per emotion
# (fear ... neutral) holding probabilities; it is built once per task.
ScorerFactory = Callable[[], Callable[[pd.Series], pd.DataFrame]]


def emotion_indices(df: DataFrame, prefix: str = "avg_", suffix: str = "") -> DataFrame:
    """Add anxiety (fear + sadness), tension (anger + disgust) and positivity (joy + surprise)."""
    def c(e):
        return F.col(f"{prefix}{e}{suffix}")
    return (df.withColumn("anxiety_index", c("fear") + c("sadness"))
              .withColumn("tension_index", c("anger") + c("disgust"))
              .withColumn("positivity_index", c("joy") + c("surprise")))


def article_text(title="title", description="description"):
    """Classifier input, in full: ``title. description``, or the title alone when the
    description is empty or the word ``none``."""
    t, d = F.col(title), F.col(description)
    usable = d.isNotNull() & (F.trim(d) != "") & (F.lower(F.trim(d)) != "none")
    return F.when(usable, F.concat(t, F.lit(". "), d)).otherwise(t)


def score_emotions(articles: DataFrame, scorer_factory: ScorerFactory, batch_rows: int = 64) -> DataFrame:
    """Score titled articles with a caller-supplied emotion classifier.

    The classifier runs inside an iterator pandas UDF, so it is loaded once per
    task and fed Arrow batches; Spark spreads the articles over executors.
    Adds the seven ``*_score`` columns (6 places, 0 when absent) and the dominant
    ``emotion`` (first on ties).  The classifier gets whole texts; a limit on their
    length is a matter of the model.
    """
    score_type = T.StructType([T.StructField(s, T.DoubleType()) for s in SCORES])

    @F.pandas_udf(score_type)
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = scorer_factory()
        for texts in batches:
            out = []
            for start in range(0, len(texts), batch_rows):
                part = scorer(texts.iloc[start:start + batch_rows].fillna("").reset_index(drop=True))
                out.append(part.reindex(columns=EMOTIONS).fillna(0.0))
            frame = pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=EMOTIONS)
            frame.columns = SCORES
            yield frame.astype("float64").round(6)

    titled = spread(articles.filter(F.col("title").isNotNull() & (F.trim("title") != "")))
    scored = titled.withColumn("_s", _score(article_text()))
    scored = scored.select("*", *[F.col("_s")[s].alias(s) for s in SCORES]).drop("_s")
    return scored.withColumn("emotion", argmax_label(SCORES, EMOTIONS))


def weekly_emotions(scored: DataFrame, date_col: str = "date", topic_col: str = "topic") -> DataFrame:
    """Mean emotion scores per (Monday week, topic), with indices and dominant emotion.

    Indices and the dominant label come from the unrounded means; all measures
    are then rounded to 6 places.  Rows with unreadable dates or null topic are
    dropped.  One shuffle on (week, topic) with map-side partial aggregation.
    """
    d = F.col(date_col)
    day = d if dict(scored.dtypes).get(date_col) == "date" else parse_date(d)
    base = scored.select(monday(day).alias("week_start"), F.col(topic_col).alias("topic"), *SCORES)
    base = base.filter(F.col("week_start").isNotNull() & F.col("topic").isNotNull())
    agg = base.groupBy("week_start", "topic").agg(
        F.count(F.lit(1)).alias("article_count"),
        *[F.avg(s).alias(m) for s, m in zip(SCORES, EMOTION_MEANS)])
    return topic_signals(agg, "week_start", "topic")


def topic_signals(means: DataFrame, *keys: str) -> DataFrame:
    """The ten signals and the dominant emotion of unrounded mean scores, one row each."""
    labelled = emotion_indices(means).withColumn("dominant_emotion", argmax_label(EMOTION_MEANS, EMOTIONS))
    return labelled.select(*keys, "article_count", *[F.round(c, 6).alias(c) for c in SIGNALS], "dominant_emotion")


def weekly_signals(weekly: DataFrame, *snapshot: str) -> DataFrame:
    """Collapse topics to one row per week: unweighted topic means of the ten
    signals and the most common dominant emotion (alphabetically first on ties).

    Columns named as ``snapshot`` tell apart several states of the same week."""
    return weekly.groupBy("week_start", *snapshot).agg(
        *[F.avg(c).alias(c) for c in SIGNALS],
        F.mode("dominant_emotion", True).alias("dominant_emotion"))


def label_counts(df: DataFrame, label: str, by=()) -> DataFrame:
    """Frequencies of a label, overall or per group."""
    keys = list(by) + [label]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("weeks"))


def topic_week_matrix(weekly: DataFrame, topics=None, value: str = "avg_joy", n_topics: int = 5) -> DataFrame:
    """Long form of the topic-by-week grid of one weekly mean.

    Topics default to the first ``n_topics`` distinct topics in sorted order;
    weeks are all weeks of the input.  Missing cells are null.  The topic list
    is bounded by ``n_topics``; each distinct week expands to that many cells,
    which are then left-joined to the weekly rows.
    """
    if topics is None:
        rows = weekly.select("topic").distinct().orderBy("topic").limit(n_topics).collect()
        topics = [r["topic"] for r in rows]
    weeks = weekly.select("week_start").distinct()
    grid = weeks.select(F.explode(F.array(*[F.lit(t) for t in topics]).cast("array<string>")).alias("topic"),
                        "week_start")
    cells = weekly.select("topic", "week_start", F.col(value).cast("double").alias("value"))
    return grid.join(cells, ["topic", "week_start"], "left").select("topic", "week_start", "value")


def score_new_dates(articles: DataFrame, scored: DataFrame, scorer_factory: ScorerFactory,
                    key: str = "date") -> DataFrame:
    """Score only articles whose ``key`` (the article date) has no scored row.

    A late article for an already-scored date is never scored: the unit of
    incremental work is the date, found by one anti join on distinct dates.
    """
    done = scored.select(F.col(key).cast("string").alias(key)).distinct()
    fresh = articles.join(done, articles[key].cast("string") == done[key], "left_anti")
    return score_emotions(fresh, scorer_factory)
