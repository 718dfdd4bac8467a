"""Streaming article counts per Monday week and topic.

The news table is read as a file stream.  Each micro-batch is reduced to
partial counts per (week, topic, url) and written under its own batch id, so
a batch replayed after a failure overwrites its own output and a restart from
the checkpoint never counts a row twice.  Late rows simply land in their
(old) week's partials: nothing is dropped by a watermark, and the final
counts equal the same aggregation over the static table.  The final result
merges the partials with two grouped aggregations.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.functions.dates import monday, parse_date, parse_instant
from moodwave.sources.store import is_file


def partial_counts(batch: DataFrame) -> DataFrame:
    """Per (week, topic, url): rows and the latest ingestion time."""
    rows = batch.select(monday(parse_date("date")).alias("week_start"), "topic", "url",
                        parse_instant("ingested_at").alias("ingested_at"))
    rows = rows.where(F.col("week_start").isNotNull())
    return rows.groupBy("week_start", "topic", "url").agg(
        F.count(F.lit(1)).alias("articles"), F.max("ingested_at").alias("last_ingested_at"))


def merge_counts(partials: DataFrame) -> DataFrame:
    """Final counts per (week, topic) from the partials of all batches."""
    per_url = partials.groupBy("week_start", "topic", "url").agg(
        F.sum("articles").alias("articles"), F.max("last_ingested_at").alias("last_ingested_at"))
    return per_url.groupBy("week_start", "topic").agg(
        F.sum("articles").cast("bigint").alias("articles"),
        F.count("url").cast("bigint").alias("distinct_urls"),
        F.max("last_ingested_at").alias("last_ingested_at"))


def table_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """The table at ``path`` (a folder, or one Parquet file) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_topic_counts(spark: SparkSession, source: str, state: str, checkpoint: str, schema=None) -> None:
    """Process everything available in ``source`` and stop (restartable)."""
    schema = schema or spark.read.parquet(source).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial_counts(batch).write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")

    query = (table_stream(spark, source, schema).writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def topic_counts(spark: SparkSession, state: str) -> DataFrame:
    """Counts per (week, topic) over every processed batch."""
    return merge_counts(spark.read.parquet(state).drop("batch_id"))
