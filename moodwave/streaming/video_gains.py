"""Weekly gains in views of music videos, kept up to date while statistics arrive.

The table holds one row per video and week.  It is stored in buckets of videos, and each micro-batch writes
new versions of the buckets that it touches: their latest counts are merged with those of the batch, and the gains follow from
them.  So a late row corrects its own week and the next one of its video.  Merging takes the latest count of a week, so
a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwave.functions.dates import monday, parse_instant, utc_day
from moodwave.session import stored
from moodwave.sources import store
from moodwave.streaming.topic_counts import table_stream

GAINS = "video_id string, week_start date, view_count bigint, previous_week date, views_gained bigint, gain_per_week double"
COUNTS = ["bucket", "video_id", "week_start", "counted_at", "view_count"]


def latest_counts(counts: DataFrame) -> DataFrame:
    """The latest count of each video and week; of several at the same time, the greatest."""
    latest = F.max(F.struct("counted_at", "view_count")).alias("latest")
    return counts.groupBy("bucket", "video_id", "week_start").agg(latest).select("bucket", "video_id", "week_start", "latest.*")


def weekly_gains(latest: DataFrame) -> DataFrame:
    """Add each video's previous week with a count and the views gained since, in all and per week."""
    weeks = Window.partitionBy("bucket", "video_id").orderBy("week_start")
    gained = latest.withColumn("previous_week", F.lag("week_start").over(weeks)).withColumn(
        "views_gained", F.col("view_count") - F.lag("view_count").over(weeks))
    return gained.withColumn("gain_per_week", F.col("views_gained") / (F.datediff("week_start", "previous_week") / 7))


def update_gains(statistics: DataFrame, table: str, buckets: int = 64) -> None:
    """Merge video statistics into the table of gains; rows without a readable time are left out."""
    at = parse_instant("ingested_at")
    counts = statistics.select(F.pmod(F.xxhash64("video_id"), F.lit(buckets)).cast("int").alias("bucket"), "video_id",
                               monday(utc_day(at)).alias("week_start"), at.alias("counted_at"), F.col("view_count").cast("bigint").alias("view_count"))
    counts = stored(latest_counts(counts.where("counted_at is not null")), "video-counts")
    # At most one number per bucket.
    touched = [row.bucket for row in counts.select("bucket").distinct().collect()]
    if not touched:
        return
    known = store.read_latest_parts(counts.sparkSession, table, "bucket")
    if known is not None:
        counts = counts.unionByName(known.where(F.col("bucket").isin(touched)).select(*COUNTS))
    # Merging, gains and files all go by bucket, so this is the only shuffle.
    store.write_version(weekly_gains(latest_counts(counts.repartition("bucket"))), table, "bucket")


def run_video_gains(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Process all statistics that are new in ``source`` and stop; a later run goes on from the checkpoint."""
    stream = table_stream(spark, source, spark.read.parquet(source).schema, max_files)
    query = (stream.writeStream.foreachBatch(lambda batch, _: update_gains(batch, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_gains(spark: SparkSession, table: str) -> DataFrame:
    """The gains after all batches so far."""
    rows = store.read_latest_parts(spark, table, "bucket")
    rows = spark.createDataFrame([], GAINS) if rows is None else rows
    return rows.select("video_id", "week_start", "view_count", "previous_week", "views_gained", "gain_per_week")
