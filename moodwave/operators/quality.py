"""Data-quality checks: not-null, unique and accepted values.

Row checks on one table are computed in one aggregation pass (unique checks add
a grouped count per column); results are one row per check and the gate fails
the run when any check has failures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # not_null, unique or accepted
    values: tuple = ()


class DataQualityError(RuntimeError):
    """Raised when a check reports failures."""


def _failure_count(check: Check) -> F.Column:
    """Aggregate counting a row-level check's failures (not-null or accepted values)."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "accepted":
        return F.count_if(c.isNotNull() & ~c.isin(list(check.values)))
    raise ValueError(f"unknown row check {check.kind}")


def _repeated_values(df: DataFrame, check: Check) -> DataFrame:
    """Distinct non-null values of the column appearing more than once (one count)."""
    c = F.col(check.column)
    repeats = df.where(c.isNotNull()).groupBy(c).count().where("count > 1")
    return repeats.select(F.count(F.lit(1)).alias("failures"))


def _labelled(df: DataFrame, check: Check, failures: str = "failures") -> F.Column:
    return F.struct(F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
                    F.lit(check.kind).alias("check_name"), F.col(failures).cast("bigint").alias("failures"))


def run_checks(tables: dict[str, DataFrame], checks) -> DataFrame:
    """One row per check: table, column, check, failures and passed.

    All not-null and accepted-value checks of a table are counted in one
    aggregation over one scan; each unique check is a grouped count (partial
    counts before the shuffle) over the checked column only.
    """
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    parts = []
    for table, table_checks in by_table.items():
        df = tables[table]
        row_checks = [c for c in table_checks if c.kind != "unique"]
        if row_checks:
            counts = df.agg(*[_failure_count(c).alias(f"_f{i}") for i, c in enumerate(row_checks)])
            parts.append(counts.select(F.inline(F.array(*[
                _labelled(counts, c, f"_f{i}") for i, c in enumerate(row_checks)]))))
        for c in table_checks:
            if c.kind == "unique":
                parts.append(_repeated_values(df, c).select(F.inline(F.array(_labelled(df, c)))))
            elif c.kind not in ("not_null", "accepted"):
                raise ValueError(f"unknown check {c.kind}")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.withColumn("passed", F.col("failures") == 0)


def enforce(results: DataFrame) -> DataFrame:
    """Fail the run when any check has failures; returns the results otherwise.

    Only the failed check rows (bounded by the number of checks) reach the driver.
    """
    failed = results.where(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name}: {r.failures}" for r in failed)
        raise DataQualityError(f"{len(failed)} data-quality checks failed: {detail}")
    return results
