"""Landing batches as JSON lines, filed by feed and day, and reading them back."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwave.sources.store import by_part, folders


def landed_days(spark: SparkSession, root: str) -> list[str]:
    """The days of which anything has landed, in order.  Records without a day don't count."""
    days = {unquote(path.rpartition("/day=")[2]) for path in folders(spark, f"{root}/feed=*/day=*")}
    return sorted(days - {"__HIVE_DEFAULT_PARTITION__"})


def land_batches(rows: DataFrame, root: str, feed: str, day: str) -> None:
    """Write rows under their ``feed`` and ``day`` (names of text columns), one JSON record a line.

    Records that have landed before don't land again, so a repeated run doubles nothing, and what a run
    left out or what comes late still arrives.  Equal records count as often as a batch holds them.
    """
    spark = rows.sparkSession
    if folders(spark, f"{root}/feed=*"):
        days = rows.select(F.col(day).alias("_day")).distinct()
        landed = _landed(spark, root, rows.schema).join(days, F.col("day").eqNullSafe(F.col("_day")), "left_semi")
        rows = rows.exceptAll(landed.select(*rows.columns))
    fresh = rows.withColumns({"feed": F.col(feed), "day": F.col(day)})
    by_part(fresh, "feed", "day").write.mode("append").partitionBy("feed", "day").option("ignoreNullFields", "false").json(root)


def _landed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    whole = StructType([f for f in schema.fields if f.name not in ("feed", "day")]).add("feed", "string").add("day", "string")
    return spark.read.schema(whole).option("mode", "FAILFAST").json(root)


def read_landed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All landed records.  Fields that the schema lacks are dropped; absent ones are null."""
    return _landed(spark, root, schema).select(*schema.names)


def read_days(spark: SparkSession, root: str, schema: StructType, days: list[str]) -> DataFrame:
    """The records that landed on these days, of all feeds; no other day's folder is read."""
    return _landed(spark, root, schema).where(F.col("day").isin(days)).select(*schema.names)


def read_latest_day(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The records of the last landed day over all feeds; an error if nothing has landed."""
    days = landed_days(spark, root)
    if not days:
        raise FileNotFoundError(f"no snapshot has landed in {root}")
    return read_days(spark, root, schema, days[-1:])


def arrays_to_lines(spark: SparkSession, source: str, target: str, schema: StructType) -> DataFrame:
    """Turn files that hold one JSON array each into JSON lines; returns the records.

    An array has no places to split it at, so each file is read by one task.
    """
    arrays = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(source)
    arrays.write.option("ignoreNullFields", "false").json(target)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(target)
