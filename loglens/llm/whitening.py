"""Whitening of embeddings: directions of greatest variance, each scaled to variance one.

Entries are rounded to whole numbers (``whole_numbers``), so that all sums are exact.
Every different vector counts once, however many rows repeat it. The covariance
matrix comes from variances alone: the variance of a sum of two dimensions exceeds
the sum of their variances by twice their covariance. So tasks only add up squares
of centred values, one sum for each dimension and each pair of dimensions, and the
driver gets these few sums. Values are centred on the whole part of the mean, and the
rest is settled exactly once the sums are complete.

Vectors that are NULL or hold a NULL or non-finite entry are left out, as are vectors of
another length than most (the greater length if equally many). Components without variance, as in
a table of equal vectors, have NULL instead of a whitened value. A table without vectors
gives no rows. An entry too large for a long stops the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

COMPONENTS = 16
SCALE = 64
OFFSET = 1_000_000
#: Sums of squares up to this size are added in 64-bit numbers.
LARGEST_SUM = 1 << 62

RESULT = "vec_id bigint, component int, deviation bigint, whitened double"


def finite(vector: Column) -> Column:
    """True for a vector without NULL, NaN or infinite entries."""
    return vector.isNotNull() & ~F.exists(vector, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))


def whole_numbers(vector: Column, scale: int = SCALE, offset: int = OFFSET) -> Column:
    """Each entry times ``scale``, rounded down, plus ``offset``."""
    return F.transform(vector, lambda e: F.floor(e.cast("double") * scale) + F.lit(offset).cast("bigint"))


@dataclass(frozen=True)
class Whitening:
    """What the vectors' distribution gives: their number, sum by dimension, and the
    components (columns of ``axes``) by falling variance."""

    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean by dimension as a whole part and what is left of the sum."""
        parts = [divmod(s, self.count) for s in self.sums]
        return np.array([p[0] for p in parts], np.int64), np.array([p[1] for p in parts], np.int64)

    def directions(self) -> np.ndarray:
        """``axes`` over the root of their variance; zero where there is none but rounding."""
        least = max(self.variances[0], 0) * len(self.sums) * np.finfo(float).eps
        return self.axes * np.where(self.variances > least, 1 / np.sqrt(np.maximum(self.variances, 1e-300)), 0)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """One row of whitened values for each vector."""
        whole, rest = self.centre()
        return ((vectors - whole) - rest / self.count) @ self.directions()


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed_squares(values: np.ndarray) -> list[int]:
    """The exact sum of squares of every column."""
    most = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0)))) ** 2
    rows = LARGEST_SUM // most if most else len(values)
    if not rows:
        return [sum(int(v) ** 2 for v in column) for column in values.T]
    sums = [np.square(values[k:k + rows]).sum(axis=0) for k in range(0, len(values), rows)]
    return [sum(map(int, column)) for column in zip(*sums)]


def squares(different: DataFrame, whole: np.ndarray) -> dict[tuple[int, int], int]:
    """For each dimension (i, i) and pair of dimensions (i, j), the sum over all vectors of the
    squared centred value, or squared sum of the two centred values."""
    size = len(whole)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = [[0] * (size - i) for i in range(size)], False
        for batch in batches:
            if batch.num_rows:
                seen, centred = True, matrix(batch["vector"]) - whole
                for i in range(size):
                    pairs = centred[:, i:] + centred[:, i:i + 1]
                    pairs[:, 0] = centred[:, i]
                    totals[i] = [a + b for a, b in zip(totals[i], summed_squares(pairs))]
        keys = [(i, j) for i in range(size) for j in range(i, size)] if seen else []
        yield pa.record_batch([pa.array([i for i, _ in keys], pa.int32()), pa.array([j for _, j in keys], pa.int32()),
                               pa.array([Decimal(totals[i][j - i]) for i, j in keys], pa.decimal128(38, 0))], ["i", "j", "total"])

    sums = different.select("vector").mapInArrow(partial, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(
        F.sum("total").alias("total"))
    return {(row.i, row.j): int(row.total) for row in sums.collect()}


def fitted(different: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of vectors (column ``vector``, whole numbers, equally long), each
    counted as often as it stands there; None without any."""
    sums = different.select(F.posexplode("vector")).groupBy("pos").agg(
        F.count("*").alias("count"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()
    if not sums:
        return None
    count, totals = sums[0]["count"], tuple(int(row.total) for row in sums)
    whole = np.array([t // count for t in totals], np.int64)
    left = [t % count for t in totals]
    found = squares(different, whole)
    # count**2 times the variance of a dimension, or of the sum of two, as whole numbers.
    spread = {(i, j): count * total - (left[i] + (left[j] if i != j else 0)) ** 2 for (i, j), total in found.items()}
    covariance = np.empty((len(totals), len(totals)))
    for (i, j), value in spread.items():
        if i == j:
            covariance[i, i] = value / count ** 2
        else:
            covariance[i, j] = covariance[j, i] = (value - spread[i, i] - spread[j, j]) / (2 * count ** 2)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    return Whitening(count, totals, variances[order], axes[:, order], float(np.trace(covariance)))


def identity_error(different: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from one for each component and
    zero between them, at most."""
    size = len(fit.variances)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = fit.whitened(matrix(batch["vector"]))
                products = np.append(values.T @ values, [values.sum(axis=0)], axis=0).ravel()
                yield pa.record_batch({"place": np.arange(len(products), dtype=np.int32), "total": products})

    sums = different.select("vector").mapInArrow(partial, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.array([row.total for row in sums.orderBy("place").collect()]).reshape(size + 1, size) / fit.count
    varied = np.diag(fit.directions().any(axis=0).astype(float))
    return float(np.abs(found[:size] - np.outer(found[size], found[size]) - varied).max())


def exact_deviations(vectors: np.ndarray, fit: Whitening) -> list[int | None]:
    """For each vector, the sum over dimensions of (count * value - sum)**2; None beyond a long."""
    whole, rest = fit.centre()
    centred = vectors - whole
    most = (fit.count * (int(np.abs(centred).max(initial=0)) + 1)) ** 2 * len(whole)
    scaled = centred.astype(np.int64 if most < LARGEST_SUM else object) * fit.count - rest
    return [value if value < 1 << 63 else None for value in map(int, (scaled * scaled).sum(axis=1))]


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each of ``vectors`` (vec_id, embedding) and component: vec_id,
    component (from 1), n (different vectors), deviation (n**2 times the squared distance
    from the mean; NULL beyond a long), whitened, explained (the component's share
    of all variance) and identity_error (see there)."""
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    rows = materialize(vectors.select("vec_id", "embedding").where(finite(F.col("embedding")) & (F.size("embedding") > 0))
                       .select("vec_id", whole_numbers(F.col("embedding")).alias("vector")), "whole-vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == lengths[0].length)
    different = materialize(rows.select("vector").distinct(), "different-vectors")
    fit = fitted(different, components)
    error = identity_error(different, fit)
    number, varied = len(fit.variances), fit.directions().any(axis=0)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 4096) for k in range(0, batch.num_rows, 4096)):
                found = matrix(part["vector"])
                each = np.repeat(np.arange(len(found)), number)
                yield pa.record_batch([
                    part["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(found))),
                    pa.array(exact_deviations(found, fit), pa.int64()).take(pa.array(each)),
                    pa.array(fit.whitened(found).ravel(), mask=np.tile(~varied, len(found)))],
                    ["vec_id", "component", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(v / fit.total_variance) if fit.total_variance else 0.0) for v in fit.variances])
    return rows.mapInArrow(projected, RESULT).select(
        "vec_id", "component", F.lit(fit.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))
