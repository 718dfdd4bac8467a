"""Choosing one row per key.

A ``row_number`` window sorts every row of a key inside one task, so a key
holding a large share of the rows becomes one long task.  ``min_by`` and
``max_by`` are aggregates: each task first reduces its own rows of a key to
one, and only those candidates cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_per_key(df: DataFrame, keys, order, latest: bool = False) -> DataFrame:
    """One row per distinct ``keys`` value: the row smallest by ``order`` (all
    ascending, nulls first), or with ``latest`` the greatest (nulls last).
    Rows equal on the whole order are interchangeable.  Keeps ``df``'s columns."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    rank = F.struct(*[_as_col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    pick = F.max_by if latest else F.min_by
    best = df.groupBy(*keys).agg(pick(F.struct(*[F.col(c) for c in rest]), rank).alias("_row"))
    return best.select(*keys, "_row.*").select(*df.columns)
