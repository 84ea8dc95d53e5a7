"""Whiten embeddings: project them on the main directions of their spread, each scaled to variance one.

Entries are rounded down to 256ths, so that counts and sums are exact.  Statistics cover each
different vector once, so no group of copies can bend them.  Only sums leave the tasks; the
directions are a small matrix that every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.llm.spectral import leading_eigenvectors
from triagelake.workspace import write_and_read

STEPS = 256
COMPONENTS = 4
#: Directions with a smaller share of the variance are rounding noise and can't be scaled to one.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """How many different vectors there are, their sums by dimension, and what each direction is worth."""
    n: int
    sums: list[int]
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])


def in_steps(vector: Column) -> Column:
    """The entries in whole steps; null if the vector is null or empty, or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when((F.size(vector) > 0) & finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _rows(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return np.asarray(batch.columns[-1].flatten(), np.int64).reshape(-1, dimensions)


def _products(vectors: DataFrame, dimensions: int, values) -> np.ndarray:
    """The sum over all vectors of the products of each pair of ``values``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            own = values(_rows(batch, dimensions))
            total = total + own.T @ own
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["slot", "value"])

    slots = vectors.select("x").mapInArrow(run, "slot int, value double").groupBy("slot").agg(F.sum("value").alias("value"))
    total = np.array([r.value for r in slots.orderBy("slot").collect()])
    return total.reshape(int(len(total) ** 0.5), -1)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the vectors ``x``, in whole steps; None if there are none.

    Vectors of another length than most are left out.
    """
    different = write_and_read(vectors.where(F.col("x").isNotNull()).select("x").distinct(), "different_vectors")
    length = different.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return None
    n, dimensions = length["count"], length["length"]
    different = different.where(F.size("x") == dimensions)
    sums = different.agg(*[F.sum(F.get("x", F.lit(k)).cast("decimal(38,0)")) for k in range(dimensions)]).first()
    found = Whitening(n, [int(s) for s in sums], np.zeros((dimensions, 0)), np.zeros(0))
    spread = _products(different, dimensions, found.centred) / n
    variance, directions = leading_eigenvectors(spread, components)
    total = np.trace(spread)
    useful = variance > LEAST_SHARE * total
    found.explained = variance[useful] / total
    found.scaled = directions[:, useful] / np.sqrt(variance[useful])
    if useful.any():
        white = _products(different, dimensions, lambda x: found.centred(x) @ found.scaled) / n
        found.identity_error = float(np.abs(white - np.eye(len(white))).max())
    return found


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """A row per vector and component: ``vec_id``, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained``
    and ``identity_error``.

    ``deviation`` is the exact squared distance of n times the vector from the sum of all; null if it
    exceeds a long.  Vectors that are null or hold null or non-finite entries, and those of another
    length than most, have no rows.  Repeated rows get a row each.  If all vectors are equal, none has a direction.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions, k = model.scaled.shape
    sums = np.array([(s + 2**63) % 2**64 - 2**63 for s in model.sums], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch, dimensions)
            centred = model.centred(x)
            too_large = ((model.n * centred) ** 2).sum(axis=1) > 2.0**63 * 0.999999
            deviation = ((model.n * x - sums) ** 2).sum(axis=1)  # exact in 64 bits wherever the result fits
            of, rows = np.repeat(np.arange(len(x)), k), len(x) * k
            yield pa.RecordBatch.from_arrays([
                batch.columns[0].take(pa.array(of)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(rows, model.n)), pa.array(deviation[of], mask=too_large[of]),
                pa.array((centred @ model.scaled).ravel()), pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(rows, model.identity_error))], names=names)

    names = [part.split()[0] for part in schema.split(", ")]
    usable = vectors.where(F.size("x") == dimensions).select(F.col("vec_id").cast("long").alias("vec_id"), "x")
    return usable.mapInArrow(run, schema)
