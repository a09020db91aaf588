"""Vectors as whole numbers, and exact totals over all of them.

Entries become floor(256 * entry), so that sums, products and distances are
exact and no order of rows or tasks changes a result. A vector is usable if it
is neither null nor holds entries that are null, not finite or 2^17 and more in
size. Shorter vectors than the longest one count as ending in zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, LIMIT = 256, 1 << 17
_MERGERS = 16


def usable(vector: Column) -> Column:
    """Whether a vector takes part; false for a null."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < LIMIT, F.lit(False))),
                      F.lit(False))


def widest(vectors: DataFrame, column: str) -> int:
    """The length of the longest vector; 0 without any."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def whole(vector: Column, width: int) -> Column:
    """A usable vector's entries as whole numbers, with zeros up to the width."""
    entries = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector))
    return F.when(F.size(vector) < width, F.concat(entries, zeros)).otherwise(entries)


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def add_up(totals: DataFrame) -> np.ndarray | None:
    """Sums the int64 arrays in a table's only column, one for each task; None without rows.

    Some tasks merge the arrays first, so that the driver gets a fixed number of them.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for one in batch.column(0):
                one = np.frombuffer(one.as_buffer(), np.int64)
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    merged = totals.repartition(_MERGERS).mapInArrow(merge, "total binary").collect()
    return sum(np.frombuffer(row.total, np.int64) for row in merged) if merged else None
