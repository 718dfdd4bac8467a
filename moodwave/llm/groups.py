"""Cutting batches of rows for numpy code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Recut batches sorted by ``key`` so that no group is split between two of them."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows[key].searchsorted(rows[key].iloc[-1])
        if last:
            yield rows.iloc[:last].reset_index(drop=True)
        rest = rows.iloc[last:].reset_index(drop=True)
    if rest is not None:
        yield rest


def slices_of_text(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice's ``text`` has at most so many bytes, unless it is a single one."""
    ends, start = np.cumsum(pc.binary_length(batch["text"]).to_numpy()), 0
    while start < len(batch):
        end = max(start + 1, int(ends.searchsorted((ends[start - 1] if start else 0) + most, "right")))
        yield batch.slice(start, end - start)
        start = end
