"""Whitens vectors: turns and scales them so that their coordinates are uncorrelated.

The scatter of the vectors (the sums of products of every two dimensions) is
counted in bits. Each dimension is shifted to start at zero, and each bit of it
is packed across rows into words. The bits that two such planes share, weighted
by the places of both, add up to the exact product sum. It is centred in whole
numbers; only then does it become a covariance with fractions, whose
eigenvectors are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vectors import add_up, matrix, usable, whole, widest

COMPONENTS = 4
_SLICE = 4096


class Whitening(NamedTuple):
    """n vectors with ``sums`` by dimension; components as rows, with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def scatter(x: np.ndarray) -> np.ndarray:
    """The product sums of every two columns, as whole numbers of any size."""
    low = x.min(0)
    shifted = (x - low).T.astype(np.uint64)
    places = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((places, len(shifted), -(-len(x) // 64) * 8), np.uint8)
    for i in range(places):
        packed = np.packbits((shifted >> np.uint64(i) & np.uint64(1)).astype(np.uint8), axis=1)
        planes[i, :, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    flat = planes.reshape(-1, planes.shape[2])
    shared = np.zeros((len(flat), len(flat)), np.int64)
    for i, plane in enumerate(flat):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(flat[i:] & plane).sum(1, np.int64)
    shared = shared.reshape(places, len(low), places, len(low))
    # With few places, no sum can leave 64 bits.
    total = np.zeros((len(low),) * 2, np.int64 if 2 * places + len(x).bit_length() < 62 else object)
    for place in reversed(range(2 * places - 1)):
        total *= 2
        for i in range(max(0, place - places + 1), min(places, place + 1)):
            total += shared[i, :, place - i]
    sums = sum(shared[i, :, i].diagonal().astype(object) << i for i in range(places))
    low = low.astype(object)
    moved = np.outer(low, sums)
    return total + moved + moved.T + len(x) * np.outer(low, low)


def _total_scatter(vectors: DataFrame, width: int) -> np.ndarray | None:
    """The scatter of column x of all rows, with a last dimension that is always 1."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for low in range(0, len(batch), _SLICE):
                x = matrix(batch.column(0).slice(low, _SLICE), width)
                total = total + scatter(np.hstack([x, np.ones((len(x), 1), np.int64)]))
        if isinstance(total, np.ndarray):  # high and low halves, so that sums of many tasks fit
            halves = np.array([total >> 32, total & 0xFFFFFFFF]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([halves.tobytes()])], ["total"])

    total = add_up(vectors.select("x").mapInArrow(add, "total binary"))
    if total is None:
        return None
    high, low = total.reshape(2, width + 1, width + 1).astype(object)
    return (high << 32) + low


def fit(vectors: DataFrame, vector_column: str = "embedding",
        components: int = COMPONENTS) -> Whitening:
    """Learns from all distinct usable vectors. Without any, there are no components."""
    vectors = vectors.where(usable(F.col(vector_column)))
    width = widest(vectors, vector_column)
    x = vectors.select(whole(F.col(vector_column), width).alias("x"))
    total = _total_scatter(x.distinct(), width) if width else None
    if total is None:
        return Whitening(0, np.zeros(width, object), np.zeros((0, width)), *np.zeros((2, 0)), None)
    n, sums = total[-1, -1], total[-1, :-1]
    covariance = ((n * total[:-1, :-1] - np.outer(sums, sums)) / n**2).astype(np.float64)
    values, turned = np.linalg.eigh(covariance)
    values, turned = values[::-1][:components], turned.T[::-1][:components]
    turned = turned * np.sign(turned[np.arange(len(turned)), np.abs(turned).argmax(1)])[:, None]
    trace = covariance.trace()
    flat = values <= max(trace, 1) * width * np.finfo(float).eps
    values = np.where(flat, 0.0, values)
    scaled = turned[~flat] / np.sqrt(values[~flat])[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(scaled))).max(initial=0.0)
    return Whitening(n, sums, turned, values, values / trace if trace else values, float(error))


def whitened(vector: Column, model: Whitening) -> Column:
    """A usable vector's deviation and coordinates.

    The deviation is the exact sum over dimensions of (n * x - sum)^2, null if it
    leaves 64 bits. A coordinate along which the vectors do not vary is null.
    """
    n, sums, width = model.n, model.sums, len(model.sums)
    varies = model.variances > 0
    turn = model.components[varies].T / np.sqrt(model.variances[varies]) if n else None
    most = max((abs(x) for x in sums), default=0)

    @F.arrow_udf("struct<deviation:bigint,coordinates:array<double>>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            deviations, coordinates = [], []
            for low in range(0, len(rows), _SLICE):
                x = matrix(rows.slice(low, _SLICE), width)
                fits = (n * int(np.abs(x).max(initial=0)) + most) ** 2 * width < 1 << 63
                away = n * x.astype(np.int64 if fits else object) - (
                    sums.astype(np.int64) if fits else sums)
                deviations += (d if d < 1 << 63 else None for d in (away * away).sum(1).tolist())
                found = np.full((len(x), len(varies)), None, object)
                found[:, varies] = (away / n).astype(np.float64) @ turn
                coordinates += found.tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(deviations, pa.int64()), pa.array(coordinates, pa.list_(pa.float64()))],
                ["deviation", "coordinates"])

    return place(vector)


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Columns: the id, component, n (distinct vectors learnt from), deviation and
    whitened (see ``whitened``), explained (the component's share of all
    variance) and identity_error (how far the covariance of the whitened vectors
    is from the identity, at most). Unusable vectors are left out; repeated rows
    each get their result, but are learnt from once. Other columns are ignored.
    """
    model = fit(vectors, vector_column, components)
    shares = F.array(*(F.lit(float(x)) for x in model.explained)).cast("array<double>")
    placed = vectors.where(usable(F.col(vector_column))).select(
        F.col(id_column), whitened(whole(F.col(vector_column), len(model.sums)), model).alias("at"))
    rows = placed.select(id_column, F.col("at.deviation").alias("deviation"),
                         F.posexplode("at.coordinates").alias("place", "whitened"))
    return rows.select(
        id_column, (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"))
