"""Whiten embeddings: uncorrelated components of unit variance, largest first.

Entries become whole numbers, so that sums and deviations are exact. Centred rows are
reduced block by block to one triangular matrix, as wide as an embedding, whose
singular vectors are the components. The squared matrix of covariances, which loses half
of the digits, is never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.bidiagonal import singular_vectors

STEPS = 64  # whole steps to one unit of an embedding's entry
OFFSET = 1_000_000
# Larger entries have no exact whole number here.
LARGEST = float(1 << 40)
_BLOCK = 4096
_LARGEST_LONG = float(2**63 - 2**40)


class Fit(NamedTuple):
    """What whitening has learnt from all vectors of one dimension."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column for each component, over its deviation
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the difference from the mean, exact."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.directions


def usable(vector: str) -> Column:
    """Whether a vector has entries, all of them there, finite and below ``LARGEST``."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole numbers of vectors of one dimension, a bounded number at a time."""
    for batch in batches:
        sizes = pc.list_value_length(batch["embedding"])
        for size in pc.unique(sizes).to_pylist():
            part = batch.filter(pc.equal(sizes, size))
            for start in range(0, part.num_rows, _BLOCK):
                rows = part.slice(start, _BLOCK)
                entries = rows["embedding"].flatten().to_numpy().reshape(-1, size)
                yield rows["vec_id"], np.floor(STEPS * entries).astype(np.int64) + OFFSET


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Sums over all vectors of what ``measure`` gives for a block, by dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, x in _blocks(batches):
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + measure(x)
        for size, total in totals.items():
            yield pa.record_batch({"dimension": np.full(len(total), size), "place": np.arange(len(total)), "total": total})

    sums = vectors.mapInArrow(run, f"dimension long, place long, total {kind}").groupBy("dimension", "place").agg(
        F.sum("total").alias("total")).toPandas().sort_values("place")
    return {int(size): part["total"].to_numpy() for size, part in sums.groupby("dimension")}


def _triangles(vectors: DataFrame, fits: dict[int, Fit]) -> dict[int, np.ndarray]:
    """Triangular matrix that all centred vectors reduce to, by dimension."""
    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for _, x in _blocks(batches):
            fit = fits[x.shape[1]]
            rows = fit.centred(x) / fit.n
            held[x.shape[1]] = np.linalg.qr(np.vstack([held.get(x.shape[1], rows[:0]), rows]), mode="r")
        for size, triangle in held.items():
            yield pa.record_batch({"dimension": [size], "triangle": pa.array([triangle.ravel()], pa.list_(pa.float64()))})

    def merge(table: pa.Table) -> pa.Table:
        size = table["dimension"][0].as_py()
        held = np.zeros((0, size))
        for triangle in table["triangle"]:
            held = np.linalg.qr(np.vstack([held, triangle.values.to_numpy().reshape(-1, size)]), mode="r")
        return pa.table({"dimension": [size], "triangle": pa.array([held.ravel()], pa.list_(pa.float64()))})

    schema = "dimension long, triangle array<double>"
    # Many partitions merge in about as many groups as each group then has members.
    room = F.floor(F.sqrt(F.spark_partition_id()))
    parts = vectors.mapInArrow(reduce_rows, schema).withColumn("room", room)
    merged = parts.groupBy("dimension", "room").applyInArrow(merge, schema).groupBy("dimension").applyInArrow(merge, schema)
    found = {}
    for size, triangle in merged.collect():
        found[size] = np.zeros((size, size))
        found[size].reshape(-1)[:len(triangle)] = triangle
    return found


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened components of every usable vector, one row for each component.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. An entry c
    counts as floor(64 c) + 1,000,000. The result has ``vec_id``, ``component`` (from 1,
    by falling variance), ``n`` (vectors learnt from), ``deviation`` (exact sum of squares
    of n times the distance from the mean; null if too large for a long), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far
    the covariance of all whitened vectors is from the identity at most).

    Vectors that are null, empty, or hold entries that are null, not finite or of 2^40
    and more are left out. Vectors of each dimension are whitened among themselves.
    Repeated rows count as often as they occur. Directions without variance have no
    component, so equal vectors, a single one, or an empty table give no rows.
    """
    vectors = vectors.where(usable("embedding")).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    fits = {}
    for size, total in _summed(vectors, lambda x: np.append(len(x), x.sum(axis=0)), "long").items():
        fits[size] = Fit(int(total[0]), total[1:], np.zeros((size, 0)), np.zeros(0))
    for size, triangle in _triangles(vectors, fits).items():
        squares, directions = singular_vectors(triangle)
        kept = np.flatnonzero(squares > squares[0] * (size * np.finfo(float).eps) ** 2)[:components]
        n = fits[size].n
        fits[size] = fits[size]._replace(directions=directions[:, kept] / np.sqrt(squares[kept] / n),
                                         explained=squares[kept] / squares.sum())

    def moments(x: np.ndarray) -> np.ndarray:
        rows = np.column_stack([np.ones(len(x)), fits[x.shape[1]].whitened(x)])
        return (rows.T @ rows).ravel()

    errors = {}
    for size, total in _summed(vectors, moments, "double").items():
        wide = total.reshape(int(np.sqrt(len(total))), -1) / fits[size].n
        covariance = wide[1:, 1:] - np.outer(wide[0, 1:], wide[0, 1:])
        errors[size] = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _blocks(batches):
            fit, size = fits[x.shape[1]], x.shape[1]
            count = len(fit.explained)
            far = fit.centred(x)
            too_large = (far.astype(float) ** 2).sum(axis=1) > _LARGEST_LONG
            deviation = (far ** 2).sum(axis=1)
            yield pa.record_batch({
                "vec_id": ids.take(pa.array(np.repeat(np.arange(len(x)), count))),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                "n": np.full(len(x) * count, fit.n),
                "deviation": pa.array(np.repeat(deviation, count), mask=np.repeat(too_large, count)),
                "whitened": fit.whitened(x).ravel(),
                "explained": np.tile(fit.explained, len(x)),
                "identity_error": np.full(len(x) * count, errors[size])})

    return vectors.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, "
                                       "explained double, identity_error double")
