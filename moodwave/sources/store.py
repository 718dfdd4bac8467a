"""Writing tables: appends, versioned replacements and path inspection.

A table that a job both reads and replaces (the forecast table, the vector
index) is stored as numbered versions ``<root>/version=<n>``; a job writes
version n+1 from a plan that reads version n and readers take the highest
complete version, so a path is never overwritten while a plan reads it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders that match a pattern, in order."""
    p, fs = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [] if s.isDirectory())


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root`` (those holding a _SUCCESS marker)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _VERSION.search(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete version of a versioned table, or None."""
    vs = versions(spark, root)
    return spark.read.parquet(f"{root}/version={vs[-1]}") if vs else None


def by_part(df: DataFrame, *parts: str) -> DataFrame:
    """The rows gathered by part, so that a part's folder gets few files and not one from every task; large parts stay split."""
    return df.hint("rebalance", *parts) if parts else df


def write_version(df: DataFrame, root: str, *parts: str) -> str:
    """Write ``df`` as the next version of the table at ``root``, partitioned by ``parts``; returns its path."""
    # The folder of a run that failed keeps its number.
    begun = [int(m.group(1)) for path in folders(df.sparkSession, f"{root}/version=*") if (m := _VERSION.search(path))]
    path = f"{root}/version={max(begun, default=-1) + 1}"
    by_part(df, *parts).write.mode("errorifexists").partitionBy(*parts).parquet(path)
    return path


def read_latest_parts(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    """Each part of a versioned table that is partitioned by ``part``, as the latest complete version that holds it has it."""
    latest = {}
    for version in versions(spark, root):
        latest |= {path.rpartition("/")[2]: path for path in folders(spark, f"{root}/version={version}/{part}=*")}
    return spark.read.option("basePath", root).parquet(*latest.values()).drop("version") if latest else None


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it when absent.

    Rows may have columns that the table lacks; ``read_widened`` then gives nulls for older rows."""
    df.write.mode("append").parquet(path)


def read_widened(spark: SparkSession, path: str) -> DataFrame:
    """A table whose later parts have more columns than its earlier ones."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a table that the plan of ``df`` does not read."""
    df.write.mode("overwrite").parquet(path)
