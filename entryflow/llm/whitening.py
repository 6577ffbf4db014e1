"""Whitening of embeddings, with covariances found by polarisation.

The variance of a sum of two dimensions is the sum of their variances and twice
their covariance. So one pass that adds up the squared centred values of every
dimension and of every pair's sum gives the whole covariance matrix. All totals
are whole numbers and exact, however many vectors there are. Only totals for
each pair of dimensions reach the driver, which takes the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.llm.common import prepare, stored
from entryflow.llm.vector_search import integer_vector
from entryflow.sources.tables import read_table

COMPONENTS = 4
#: Entries below this size have squares whose total over a batch fits 64 bits.
SMALL = 1 << 24
#: Totals travel as two numbers in this base, since a decimal holds 38 digits only.
BASE = 1 << 60
#: An eigenvalue below this share of the greatest counts as no spread.
LEAST_SPREAD = 1e-12


@dataclass
class Whitening:
    """How vectors of one length are centred and projected."""

    count: int
    sums: list[int]
    #: One column per component: a unit eigenvector over the root of its eigenvalue.
    weights: np.ndarray
    explained: np.ndarray

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """The exact sum of (n x - S)^2 over the dimensions of each vector."""
        centred = self.count * vectors.astype(object) - np.array(self.sums, object)
        return (centred * centred).sum(axis=1).tolist()

    def project(self, vectors: np.ndarray) -> np.ndarray:
        middle = nearest_means(self.count, self.sums)
        rest = [(s - self.count * m) / self.count for s, m in zip(self.sums, middle, strict=True)]
        return (around(vectors, middle).astype(float) - rest) @ self.weights


def nearest_means(count: int, sums: list[int]) -> list[int]:
    """The whole number nearest to each dimension's mean."""
    return [(2 * s + count) // (2 * count) for s in sums]


def around(vectors: np.ndarray, middle: list[int]) -> np.ndarray:
    """``vectors`` less ``middle``; in Python's unbounded numbers if any is large."""
    if min(vectors.min(), *middle) <= -SMALL or max(vectors.max(), *middle) >= SMALL:
        vectors = vectors.astype(object)
    return vectors - np.array(middle, vectors.dtype)


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of all vectors of one length, and these vectors as a matrix; empty ones are left out."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(lengths == size)
        yield places, column.take(pa.array(places)).flatten().to_numpy().reshape(-1, size)


def totals(vectors: DataFrame, measure: Callable[[np.ndarray], list[int]]) -> dict[int, list[int]]:
    """For each length of vector, the exact totals of what ``measure`` gives for blocks of vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[int]] = {}
        for batch in batches:
            for _, matrix in by_length(batch.column("vector")):
                own, size = measure(matrix), matrix.shape[1]
                found[size] = [a + b for a, b in zip(found.get(size, [0] * len(own)), own, strict=True)]
        for size, own in found.items():
            high, low = zip(*(divmod(total, BASE) for total in own), strict=True)
            whole = pa.decimal128(38, 0)
            yield pa.record_batch(
                [pa.array([size] * len(own), pa.int32()), pa.array(range(len(own)), pa.int32()), pa.array(high, whole), pa.array(low, whole)],
                names=["size", "place", "high", "low"],
            )

    parts = vectors.select("vector").mapInArrow(partial, "size int, place int, high decimal(38,0), low decimal(38,0)")
    summed = parts.groupBy("size", "place").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    result: dict[int, list[int]] = {}
    for row in summed.orderBy("size", "place").collect():
        result.setdefault(row["size"], []).append(int(row["high"]) * BASE + int(row["low"]))
    return result


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Learn how to whiten from every row of ``vectors``, a frame with a column ``vector`` of longs.

    Vectors of each length have a model of their own; null and empty ones take
    no part. A direction without spread is no component, so there are fewer
    than ``components`` if few vectors differ, and none if all are equal.
    """

    def sums(matrix: np.ndarray) -> list[int]:
        return [len(matrix), *map(int, around(matrix, [0]).sum(axis=0))]

    counted = totals(vectors, sums)
    middles = {size: nearest_means(count, own) for size, (count, *own) in counted.items()}

    def squares(matrix: np.ndarray) -> list[int]:
        near = around(matrix, middles[matrix.shape[1]])
        pairs = [near[:, i : i + 1] + near[:, i + 1 :] for i in range(near.shape[1])]
        return [int(total) for part in (near, *pairs) for total in (part * part).sum(axis=0)]

    return {size: model_of(*counted[size], squares=own, components=components) for size, own in totals(vectors, squares).items()}


def model_of(count: int, *sums: int, squares: list[int], components: int) -> Whitening:
    """The model behind sums of squares, of each dimension and then of each pair's sum.

    They were taken around whole numbers; what these are off the means is taken
    off here, so that each variance is exact until its last division.
    """
    size, sums = len(sums), list(sums)
    rest = [s - count * m for s, m in zip(sums, nearest_means(count, sums), strict=True)]
    single = [count * q - r * r for q, r in zip(squares, rest, strict=False)]
    covariance = np.diag([float(Fraction(v, count**2)) for v in single])
    later = iter(squares[size:])
    for i in range(size):
        for j in range(i + 1, size):
            both = count * next(later) - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = Fraction(both - single[i] - single[j], 2 * count**2)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > LEAST_SPREAD * values.max()]
    whole = float(Fraction(sum(single), count**2)) or 1.0
    return Whitening(count, sums, vectors[:, order] / np.sqrt(values[order]), values[order] / whole)


WHITENED = "n long, deviation decimal(38,0), components array<struct<whitened: double, explained: double>>"


def whiten(models: dict[int, Whitening], column: str = "vector") -> Column:
    """Each vector's place among those that its model was learnt from.

    A struct of n, the number of vectors learnt from; deviation, the exact sum
    of (n x - S)^2 over all dimensions with their sums S, null beyond 38 digits;
    and for each component the whitened value and the share of all variance that
    it explains. Null for null and empty vectors and for lengths without a model.
    """

    @F.arrow_udf(WHITENED)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows: list[dict | None] = [None] * len(batch)
            for places, matrix in by_length(batch):
                if (model := models.get(matrix.shape[1])) is None:
                    continue
                explained = model.explained.tolist()
                for place, deviation, values in zip(places.tolist(), model.deviations(matrix), model.project(matrix).tolist(), strict=True):
                    parts = [{"whitened": v, "explained": e} for v, e in zip(values, explained, strict=True)]
                    rows[place] = {"n": model.count, "deviation": deviation if deviation < 10**38 else None, "components": parts}
            yield pa.array(rows, pa.struct([
                ("n", pa.int64()), ("deviation", pa.decimal128(38, 0)),
                ("components", pa.list_(pa.struct([("whitened", pa.float64()), ("explained", pa.float64())]))),
            ]))

    return apply(F.col(column))


def identity_error(whitened: DataFrame, components: int = COMPONENTS) -> float:
    """How far the covariance of whitened values is from the identity, at most, in any entry.

    ``whitened`` has the column ``components`` of ``whiten``. 0 without any component.
    """
    value = [F.get("components", F.lit(i))["whitened"] for i in range(components)]
    size = F.size("components").alias("size")
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    means = whitened.groupBy(size).agg(*[F.covar_pop(value[i], value[j]).alias(f"c{i}_{j}") for i, j in pairs])
    found = [abs(row[f"c{i}_{j}"] - (i == j)) for row in means.collect() for i, j in pairs if row[f"c{i}_{j}"] is not None]
    return max(found, default=0.0)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` in whole steps of 1/256, whitened as learnt from each different vector once.

    One row per vector and component: vec_id, component (from 1), n, deviation,
    whitened, explained and identity_error. Vectors that are null or hold a null
    or a value that is not finite are left out. ``deviation`` is null where 64
    bits can't hold it.
    """
    prepare(spark)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", integer_vector("embedding").alias("vector"))
    vectors = vectors.where("vector is not null")
    different = stored(vectors.select("vector").distinct(), "different-vectors")
    models = fit_whitening(different)
    error = identity_error(different.select(whiten(models).alias("w")).select("w.components"))
    return vectors.select("vec_id", whiten(models).alias("w")).select(
        "vec_id", "w.n", F.expr("try_cast(w.deviation as bigint)").alias("deviation"), F.posexplode("w.components").alias("place", "c")
    ).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "c.whitened", "c.explained",
        F.lit(error).alias("identity_error"),
    )
