"""Forecast outcomes: settling pending forecasts, rolling accuracy, summaries
and the selection of forecasts still due a text brief."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwave.functions.dates import as_date, as_timestamp, monday
from moodwave.operators.picks import first_per_key

ACCURACY_LOG_COLUMNS = ["week_start", "region", "period", "predicted_mood", "actual_mood", "correct", "confidence",
                        "rolling_8w_acc", "rolling_8w_n", "validated_at"]


def settled(predictions: DataFrame, as_of, weeks: int = 8) -> DataFrame:
    """Forecast rows with an outcome whose target date lies in the last ``weeks`` weeks."""
    since = F.date_sub(as_date(as_of), 7 * weeks)
    return predictions.where(F.col("period").isNotNull() & F.col("correct").isNotNull()
                             & (F.col("target_date") >= since))


def rolling_accuracy(predictions: DataFrame, as_of, weeks: int = 8) -> DataFrame:
    """One row: settled forecasts, hits and accuracy (4 places; null if none)."""
    rows = settled(predictions, as_of, weeks)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("correct").alias("hits"))
    return agg.select(F.col("n").cast("bigint"), F.col("hits").cast("bigint"),
                      F.round(F.try_divide(F.col("hits").cast("double"), F.col("n")), 4).alias("accuracy"))


def settle_forecasts(predictions: DataFrame, actuals: DataFrame, as_of, lag_days: int = 7) -> DataFrame:
    """Judge pending forecasts whose target date is at least ``lag_days`` old.

    ``actuals`` has one row per week (week_start, actual_mood).  Each pending
    row is judged by its own prediction at its own week; rows without an
    actual stay pending.  Adds ``validated`` for rows settled now.
    """
    due = (F.col("period").isNotNull() & F.col("correct").isNull()
           & (F.col("target_date") <= F.date_sub(as_date(as_of), lag_days)))
    acts = actuals.select("week_start", F.col("actual_mood").alias("_actual"))
    joined = predictions.join(acts, "week_start", "left")
    settle = due & F.col("_actual").isNotNull()
    out = (joined.withColumn("validated", F.coalesce(settle, F.lit(False)))
                 .withColumn("actual_mood", F.when(settle, F.col("_actual")).otherwise(F.col("actual_mood")))
                 .withColumn("correct", F.when(settle, F.col("predicted_mood") == F.col("_actual"))
                             .otherwise(F.col("correct"))))
    return out.drop("_actual")


def accuracy_log_rows(updated: DataFrame, as_of, weeks: int = 8) -> DataFrame:
    """Rows settled in this run, stamped with the rolling accuracy after the update."""
    stats = rolling_accuracy(updated, as_of, weeks).select(F.struct("n", "accuracy")).scalar()
    rows = updated.where("validated")
    return rows.select("week_start", "region", "period", "predicted_mood", "actual_mood", "correct", "confidence",
                       stats["accuracy"].alias("rolling_8w_acc"), stats["n"].alias("rolling_8w_n"),
                       as_timestamp(as_of).alias("validated_at"))


def recent_accuracy(log: DataFrame, predictions: DataFrame, k: int = 100) -> DataFrame:
    """The k accuracy-log rows of the latest weeks; if the log is empty, settled forecasts with null rolling
    columns.  Logs without a region have a null there."""
    fallback = predictions.where(F.col("period").isNotNull() & F.col("correct").isNotNull()).select(
        *ACCURACY_LOG_COLUMNS[:7], F.lit(None).cast("double").alias("rolling_8w_acc"),
        F.lit(None).cast("bigint").alias("rolling_8w_n"), F.col("ingested_at").cast("timestamp").alias("validated_at"))
    if "region" not in log.columns:
        log = log.withColumn("region", F.lit(None).cast("string"))
    log_empty = log.select(F.count(F.lit(1)) == 0).scalar()
    rows = log.select(*ACCURACY_LOG_COLUMNS).unionByName(fallback.where(log_empty))
    return rows.orderBy(F.desc("week_start"), F.col("validated_at").desc_nulls_last(), *ACCURACY_LOG_COLUMNS[1:7]).limit(k)


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Every row with pooled totals of the history rows of all regions."""
    hist = predictions.where(F.col("period").isNull())
    n = F.count(F.lit(1))
    totals = hist.select(F.struct(
        n.alias("total_weeks"), F.count_if("correct").alias("total_correct"),
        F.round(F.try_divide(100.0 * F.count_if("correct"), n), 1).alias("accuracy_pct"),
        F.round(F.avg("confidence"), 4).alias("avg_confidence"),
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"))).scalar()
    return predictions.select(
        "week_start", "region", "period", "predicted_mood", "actual_mood", "correct", "confidence",
        F.col("period").isNotNull().alias("is_forward"),
        totals["total_weeks"].cast("bigint").alias("total_weeks"),
        totals["total_correct"].cast("bigint").alias("total_correct"),
        totals["accuracy_pct"].alias("accuracy_pct"), totals["avg_confidence"].alias("avg_confidence"),
        totals["first_week"].alias("first_week"), totals["last_week"].alias("last_week"))


def query_predictions(summary: DataFrame, region: str | None = None, forward: bool | None = None) -> DataFrame:
    df = summary
    if region not in (None, "all"):
        df = df.where(F.col("region") == region)
    if forward is not None:
        df = df.where(F.col("is_forward") == F.lit(forward))
    return df.select("week_start", "region", "period", "predicted_mood", "actual_mood", "correct", "confidence",
                     "is_forward", "accuracy_pct").orderBy("week_start", "region", F.col("period").asc_nulls_first())


def latest_forecasts(predictions: DataFrame) -> DataFrame:
    """Latest forecast per (region, period) by week, target date, then ingestion."""
    fc = predictions.where(F.col("period").isNotNull())
    return first_per_key(fc, ["region", "period"], ["week_start", "target_date", "ingested_at"], latest=True)


def due_periods(predictions: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Latest forecasts that still need a brief: ``today`` always; ``weekly``
    on Mondays or when none was logged this Monday week; ``monthly`` on the
    1st or when none was logged this month."""
    day = as_date(as_of)
    gen_day = F.to_date("generated_at")
    logged = log.select("region", "period",
                        (monday(gen_day) == monday(day)).alias("_this_week"),
                        (F.trunc(gen_day, "month") == F.trunc(day, "month")).alias("_this_month"))
    seen = logged.groupBy("region", "period").agg(F.max("_this_week").alias("_week_seen"),
                                                  F.max("_this_month").alias("_month_seen"))
    latest = latest_forecasts(predictions).join(seen, ["region", "period"], "left")
    week_seen = F.coalesce(F.col("_week_seen"), F.lit(False))
    month_seen = F.coalesce(F.col("_month_seen"), F.lit(False))
    due = (F.when(F.col("period") == "today", F.lit(True))
            .when(F.col("period") == "weekly", (F.dayofweek(day) == 2) | ~week_seen)
            .when(F.col("period") == "monthly", (F.dayofmonth(day) == 1) | ~month_seen)
            .otherwise(F.lit(False)))
    return latest.where(due).select("region", "period", "week_start", "target_date", "predicted_mood",
                                    "mood_blend_json")
