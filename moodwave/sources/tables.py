"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "chart_history", "news_history", "chart_feed", "catalog_tracks",
    "chart_pages", "feed_payloads", "forum_posts", "video_stats",
    "hot100_entries", "forecast_log", "generation_log",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``.

    A table is a Parquet file or a folder of Parquet files named
    ``<name>.parquet``; columns are pruned and filters pushed down by the scan.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names=TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
