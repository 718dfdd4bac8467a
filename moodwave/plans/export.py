"""Snapshot export: named, typed, ordered JSON result sets and a manifest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def export_snapshots(spark: SparkSession, result_sets: dict[str, DataFrame], out_root: str,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Write each result set as JSON under ``out_root/<name>`` and a manifest
    of row counts under ``out_root/manifest``; returns the manifest.

    Dates and timestamps are written as ISO strings and nulls are kept.  Row
    counts are observed while each set is written, so nothing is read twice.
    """
    counts = []
    for name, df in result_sets.items():
        obs = Observation(name)
        typed = df.select(*[F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss").alias(c) if t == "timestamp"
                            else (F.col(c).cast("string").alias(c) if t == "date" else F.col(c))
                            for c, t in df.dtypes])
        typed.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
            .option("ignoreNullFields", "false").json(f"{out_root}/{name}")
        counts.append((name, int(obs.get["rows"])))
    stamp = (as_of or dt.datetime.now(dt.timezone.utc)).isoformat()
    manifest = spark.createDataFrame([(n, c, stamp) for n, c in counts], "result_set string, rows long, exported_at string")
    manifest.write.mode("overwrite").json(f"{out_root}/manifest")
    return spark.read.json(f"{out_root}/manifest").select("result_set", "rows", "exported_at")
