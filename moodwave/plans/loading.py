"""Loading landed payloads into the warehouse, day by day."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.session import scratch_path, stored
from moodwave.sources import landing, payloads, store
from moodwave.sources.tables import read_table

#: The feeds of each warehouse table, and how their payloads become its rows.
TABLES = {
    "posts": (["forum"], payloads.parse_forum_posts),
    "videos": (["video_chart"], payloads.parse_video_chart),
    "articles": (payloads.NEWS_FEEDS, lambda rows: payloads.parse_news(rows, per_day=True)),
    "tracks": (["track_metadata"], payloads.parse_track_metadata),
}


def land_payloads(rows: DataFrame, root: str) -> None:
    """File payloads as JSON lines by feed and by the day on which they were fetched."""
    landing.land_batches(rows.withColumn("fetched_on", F.to_date("fetched_at").cast("string")), root, "feed", "fetched_on")


def load_days(spark: SparkSession, landed: str, warehouse: str, schema, days: list[str]) -> DataFrame:
    """Load the payloads of some days into the warehouse tables and return the log of these loads.

    Only the folders of these days are read.  Bodies that are not JSON go to the table ``quarantine`` with their feed and day.  Loading
    writes the days anew, in a version of their own that takes the place of earlier ones, so a day can
    be loaded again at any time: nothing doubles, and late payloads count as if all had come at once.
    """
    rows = stored(landing.read_days(spark, landed, schema, days).withColumn("load_date", F.to_date("fetched_at")), "landed-days")
    rows = rows.withColumn("table_name", F.coalesce(*[F.when(F.col("feed").isin(feeds), name) for name, (feeds, _) in TABLES.items()]))
    rows = rows.where("table_name is not null").withColumn("malformed", ~payloads.valid_json("payload"))
    store.write_version(rows.where("malformed").drop("malformed"), f"{warehouse}/quarantine", "load_date")
    loaded = []
    for name, (_, parse) in TABLES.items():
        table = parse(rows.where(F.col("table_name") == name))
        if "load_date" not in table.columns:
            table = table.join(rows.select("payload_id", "load_date"), "payload_id")
        written = spark.read.schema(table.schema).parquet(store.write_version(table, f"{warehouse}/{name}", "load_date"))
        loaded.append(written.groupBy("load_date").agg(F.count("*").alias("loaded")).withColumn("table_name", F.lit(name)))
    log = rows.groupBy("load_date", "table_name").agg(F.count("*").alias("payloads"), F.count_if("malformed").alias("malformed"))
    log = log.join(reduce(DataFrame.unionByName, loaded), ["load_date", "table_name"], "left").fillna(0, "loaded")
    store.write_version(log, f"{warehouse}/loads", "load_date")
    return store.read_latest_parts(spark, f"{warehouse}/loads", "load_date").where(F.col("load_date").isin(days))


def load_landed_days(spark: SparkSession, root: str) -> DataFrame:
    """Land all payloads and load every day: payloads, malformed ones and loaded rows per day and table."""
    folder, rows = scratch_path(spark, f"warehouse-{uuid.uuid4().hex}"), read_table(spark, root, "feed_payloads")
    land_payloads(rows, f"{folder}/landed")
    log = load_days(spark, f"{folder}/landed", folder, rows.schema, landing.landed_days(spark, f"{folder}/landed"))
    return log.select("load_date", "table_name", "payloads", "malformed", "loaded")
