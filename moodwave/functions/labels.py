"""Row-wise labelling: argmax over columns, lookups, float sanitising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_label(cols, labels) -> Column:
    """Label of the largest of ``cols``; the first wins ties, nulls never win."""
    values = F.array(*[F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(float("-inf"))) for c in cols])
    names = F.array(*[F.lit(x) for x in labels])
    pos = F.array_position(values, F.array_max(values))
    return F.element_at(names, pos.cast("int"))


def lookup(c, mapping: dict, default=None) -> Column:
    """Map a column through a small literal dictionary, with a default."""
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    value = F.try_element_at(m, F.col(c) if isinstance(c, str) else c)
    return value if default is None else F.coalesce(value, F.lit(default))


def finite(c) -> Column:
    """A double with NaN and both infinities turned into null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)
