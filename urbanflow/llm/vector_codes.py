"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Vectors are cut into equal parts. Codebooks start as the parts of the first
vectors and move to the mean of what they stand for, round by round. Which entry
is nearest is found by pivots, a few fixed points: how far each part is from each
pivot is computed once. By the triangle inequality, a part is at least as far
from an entry as their distances to a pivot differ. Entries are tried from the
lowest such bound on, with exact whole numbers, until all bounds left are higher
than the best distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .vectors import add_up, matrix, usable, whole, widest

PARTS, ENTRIES, ROUNDS, PIVOTS = 16, 64, 2, 5
_SLICE = 2048


class Codebooks(NamedTuple):
    """entries: part position, entry, place within the part. pivots: likewise."""

    entries: np.ndarray
    pivots: np.ndarray


def _distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """From each part (row, position, place) to each point (position, point, place)."""
    out = np.empty((*parts.shape[:2], points.shape[1]), np.float32)
    for i in range(points.shape[1]):
        out[:, :, i] = np.sqrt(((parts - points[:, i]) ** 2).sum(2))
    return out


def far_points(points: np.ndarray, count: int) -> np.ndarray:
    """Per position, the first point and then always the one farthest from those taken."""
    taken = [np.zeros(len(points), np.int64)]
    each = np.arange(len(points))
    least = ((points - points[:, :1]) ** 2).sum(2)
    while len(taken) < min(count, points.shape[1]):
        taken.append(least.argmax(1))
        least = np.minimum(least, ((points - points[each, taken[-1]][:, None]) ** 2).sum(2))
    return np.stack([points[each, i] for i in taken], axis=1)


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            entry_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) for each part of one position; the lower entry at ties."""
    bounds = np.abs(to_pivots[:, :1] - entry_to_pivots[:, 0])
    for i in range(1, to_pivots.shape[1]):
        np.maximum(bounds, np.abs(to_pivots[:, i, None] - entry_to_pivots[:, i]), out=bounds)
    # Distances are rounded to 24 bits.
    bounds -= (to_pivots.max(1, keepdims=True) + entry_to_pivots.max()) * np.float32(2.0**-22)
    rows, left = np.arange(len(parts)), parts
    best, found = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    while len(rows):
        each, at = np.arange(len(rows)), bounds.argmin(1)
        distance = ((left - entries[at]) ** 2).sum(1)
        known = best[rows]
        closer = (distance < known) | (distance == known) & (at < found[rows])
        best[rows[closer]], found[rows[closer]] = distance[closer], at[closer]
        bounds[each, at] = np.inf
        going = bounds.min(1) <= np.sqrt(best[rows])
        rows, left, bounds = rows[going], left[going], bounds[going]
    return found, best


def _assigned(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple]:
    """(parts, entries, squared distances) of the batch's vectors, some at a time."""
    positions, _, width = books.entries.shape
    entry_to_pivots = _distances(books.entries.transpose(1, 0, 2), books.pivots)
    for low in range(0, len(batch), _SLICE):
        some = batch.slice(low, _SLICE)
        parts = matrix(some["x"], positions * width).reshape(-1, positions, width)
        to_pivots = np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in some["to_pivots"]])
        to_pivots = to_pivots.reshape(len(parts), positions, -1)
        pairs = [nearest(parts[:, i], to_pivots[:, i], books.entries[i], entry_to_pivots[:, i])
                 for i in range(positions)]
        yield parts, np.stack([i for i, _ in pairs], 1), np.stack([d for _, d in pairs], 1)


def _measured(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Column x with its parts' distances to all pivots beside it."""
    positions, _, width = pivots.shape

    @F.arrow_udf("binary")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            out = []
            for low in range(0, len(rows), _SLICE):
                parts = matrix(rows.slice(low, _SLICE), positions * width)
                found = _distances(parts.reshape(-1, positions, width), pivots)
                out += (one.tobytes() for one in found)
            yield pa.array(out, pa.binary())

    return vectors.withColumn("to_pivots", measure("x"))


def _moved(measured: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry becomes the mean, rounded down, of the parts that it is nearest to."""
    positions, count, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions, count, width + 1), np.int64)
        for batch in batches:
            for parts, found, _ in _assigned(batch, books):
                for i in range(positions):
                    total[i, :, width] += np.bincount(found[:, i], minlength=count)
                    for j in range(width):  # sums of a slice are exact as fractions, too
                        total[i, :, j] += np.bincount(
                            found[:, i], parts[:, i, j], minlength=count).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    total = add_up(measured.select("x", "to_pivots").mapInArrow(add, "total binary"))
    if total is None:
        return books
    total = total.reshape(positions, count, width + 1)
    used = total[:, :, width:]
    return books._replace(entries=np.where(
        used > 0, total[:, :, :width] // np.maximum(used, 1), books.entries))


def encode(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
           ) -> tuple[DataFrame, Codebooks]:
    """All usable vectors as codes, and the codebooks that read them.

    The table has all columns but the vector, then code (one byte per part) and
    error (the squared distance between vector and code); columns of these names
    are replaced. Codebooks start from the smallest ids, nulls last and ties by
    vector; with fewer vectors than ``entries``, they are smaller. Vectors whose
    length ``parts`` does not divide count as ending in further zeros. Repeated
    rows each count. Without usable vectors, table and codebooks are empty.
    """
    spark, path = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector-codes")
    others = [c for c in vectors.columns if c not in (vector_column, "code", "error")]
    vectors = vectors.where(usable(F.col(vector_column)))
    width = -(-widest(vectors, vector_column) // parts)
    rows = vectors.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"),
                          whole(F.col(vector_column), parts * width).alias("x"))
    first = rows.orderBy(F.col(f"row.`{id_column}`").asc_nulls_last(), "x").limit(entries)
    first = [r.x for r in first.select("x").collect()] if width else []
    start = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    books = Codebooks(start, far_points(start, PIVOTS) if first else start)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for _, found, distances in _assigned(batch, books):
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(low, len(found)),
                     pa.array([one.tobytes() for one in found.astype(np.uint8)], pa.binary()),
                     pa.array(distances.sum(1))], ["row", "code", "error"])
                low += len(found)

    schema = rows.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    if first:
        _measured(rows, books.pivots).write.parquet(f"{path}/measured")
        measured = spark.read.parquet(f"{path}/measured")
        for _ in range(rounds):
            books = _moved(measured, books)
        measured.mapInArrow(name, schema).write.parquet(f"{path}/codes")
        coded = spark.read.parquet(f"{path}/codes")
    else:
        coded = spark.createDataFrame([], schema)
    return coded.select("row.*", "code", "error"), books


def decode(codes: np.ndarray, books: Codebooks) -> np.ndarray:
    """The vectors that codes (rows of entry numbers) stand for, as whole numbers."""
    return books.entries[np.arange(codes.shape[1]), codes].reshape(len(codes), -1)
