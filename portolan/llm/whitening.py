"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors become whole numbers first, so that their sums and their distance
from the mean are exact.  The centred vectors are rows of a distributed block
matrix; multiplied with its own transpose it gives the scatter matrix, whose
eigenvectors are found on the driver, as it only has a row per dimension.
Multiplied with the whitening matrix, it gives the whitened vectors.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.positions import row_positions
from portolan.llm.text import written
from portolan.sources.tables import read_source

COMPONENTS = 8
SCALE = 1024  # steps per unit of an entry's whole number
SHIFT = 100_000
LARGEST = 2.0**50  # entries from here on have no whole number and count as not finite
BLOCK_ROWS = 4096
BLOCKS_PER_TASK = 4  # of those that are multiplied with their transposes

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


class Fit(NamedTuple):
    """The number of vectors and, per dimension, the sum of their whole numbers."""

    n: int
    sums: list[int]


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, whole numbers for the entries, of every vector that is complete and finite.

    Where vectors differ in length, those of the most frequent length stay.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)) & (F.size("embedding") > 0)
    kept = embeddings.where(F.coalesce(sound, F.lit(False)))
    x = F.transform(entries, lambda c: F.floor(c * SCALE) + SHIFT)
    kept = written(kept.select(F.col("vec_id").cast("long"), x.alias("x")), "whitening-numbers")
    lengths = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).take(2)
    if len(lengths) < 2:
        return kept
    return written(kept.where(F.size("x") == lengths[0]["length"]), "whitening-numbers")


def fitted(numbers: DataFrame) -> Fit:
    """Count and exact sums of the vectors' whole numbers; one row per dimension reaches the driver."""
    sums = numbers.select(F.posexplode("x")).groupBy("pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("total")
    )
    rows = sums.orderBy("pos").collect()
    return Fit(rows[0]["n"] if rows else 0, [int(r["total"]) for r in rows])


def _numbers(values: list) -> Column:
    return F.array(*map(F.lit, values))


def deviation(fit: Fit) -> Column:
    """The exact sum over dimensions of ``(n * x - sum)`` squared; NULL if it exceeds a long.

    With the sum as ``n * q + r`` the difference is ``n * (x - q) - r``, which
    stays small.
    """
    parts = [divmod(s, fit.n) for s in fit.sums]
    q, r = _numbers([p[0] for p in parts]), _numbers([p[1] for p in parts])
    away = F.zip_with("x", q, lambda a, b: a - b)

    def total(kind: str) -> Column:
        apart = F.zip_with(away, r, lambda a, b: F.lit(fit.n).cast(kind) * a.cast(kind) - b.cast(kind))
        return F.aggregate(apart, F.lit(0).cast(kind), lambda s, a: s + a * a)

    return F.when(total("double") < 9.2e18, total("long"))


def centred_matrix(placed: DataFrame, fit: Fit) -> BlockMatrix:
    """The vectors less their mean as rows of a distributed matrix, at their ``position``."""
    parts = [divmod(s, fit.n) for s in fit.sums]
    near = F.zip_with("x", _numbers([p[0] for p in parts]), lambda a, b: (a - b).cast("double"))
    centred = F.zip_with(near, _numbers([float(Fraction(p[1], fit.n)) for p in parts]), lambda a, b: a - b)
    rows = placed.select("position", array_to_vector(centred).alias("row"))
    rows = MLUtils.convertVectorColumnsFromML(rows, "row")
    return IndexedRowMatrix(rows, fit.n, len(fit.sums)).toBlockMatrix(BLOCK_ROWS, len(fit.sums))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times ``matrix``, which has a row and a column per dimension.

    The product is a single block.  Its terms are summed by as many tasks as
    there are groups of blocks; Python's own ``multiply`` has no such
    parameter and would send all blocks to one task.
    """
    tasks = -(-matrix.numRows() // (BLOCK_ROWS * BLOCKS_PER_TASK))
    flipped, own = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper
    product = flipped._java_model.multiply(own._java_model, int(tasks))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """One column per component, by falling variance, and the variances' shares of the total.

    Components without variance have a column of zeros.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    real = values > max(total, 0.0) * len(covariance) * np.finfo(float).eps
    scaled = np.where(real, vectors / np.sqrt(np.where(real, values, 1.0)), 0.0)
    return scaled, np.where(real, values / (total or 1.0), 0.0)


def identity_error(projected: DataFrame, with_variance: list[int]) -> float:
    """How far the covariance of the whitened components is from the identity at most."""
    pairs = [(i, j) for i in with_variance for j in with_variance if i <= j]
    if not pairs:
        return 0.0
    found = projected.agg(*[F.covar_pop(F.col("row")[i], F.col("row")[j]) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True))


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the ``whitened`` value, and how well the fit holds.

    Vectors that are missing, empty, incomplete or not finite are left out,
    and all others take part in the fit.  ``deviation`` is the vector's exact
    squared distance from the mean, times the square of ``n``; ``explained``
    is the component's share of the variance.  There are as many components as
    dimensions if those are fewer.  A component without variance, as in a
    table of equal vectors, is 0 in all rows and doesn't count in
    ``identity_error``.  Rows that repeat a ``vec_id`` all count.
    """
    spark = embeddings.sparkSession
    numbers = whole_numbers(embeddings)
    fit = fitted(numbers)
    if not fit.n:
        return spark.createDataFrame([], WHITENED)
    placed = row_positions(numbers)
    matrix = centred_matrix(placed, fit)
    to_white, explained = whitening_matrix(scatter(matrix) / fit.n, components)
    d, k = to_white.shape
    factor = spark.sparkContext.parallelize([((0, 0), Matrices.dense(d, k, to_white.ravel(order="F")))], 1)
    product = matrix.multiply(BlockMatrix(factor, d, k)).toIndexedRowMatrix()
    projected = written(
        product.rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("position long, row array<double>"),
        "whitening-projected",
    )
    error = identity_error(projected, [c for c in range(k) if explained[c] > 0])
    return (
        placed.select("position", "vec_id", deviation(fit).alias("deviation"))
        .join(projected, "position")
        .select("vec_id", "deviation", F.posexplode("row").alias("c", "whitened"))
        .select(
            "vec_id",
            (F.col("c") + 1).alias("component"),
            F.lit(fit.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(_numbers([float(e) for e in explained]), F.col("c")).alias("explained"),
            F.lit(float(error)).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ``embeddings`` table under ``root``, whitened."""
    return whitened(read_source(spark, root, "embeddings", ["vec_id", "embedding"]))
