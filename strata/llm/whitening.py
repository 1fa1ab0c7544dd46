"""Whitened coordinates of vectors along their strongest directions.

The leading eigenvectors of the covariance are found by subspace iteration. The
covariance itself is never formed: it acts on a small block of directions through
a pass over the centred vectors, each task adding up its own part. Between two
orthogonalisations a Chebyshev polynomial of the covariance is applied to the
block, which damps the part of the spectrum below the block. The iteration ends
when the residuals certify the wanted directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored

#: Vectors are rounded down to multiples of 1 / SCALE, so sums are exact.
SCALE = 256
#: Directions returned, and further ones that the iteration carries along.
COMPONENTS, SPARE = 4, 20
#: Residual, as a share of the largest variance, that certifies a direction.
CERTIFIED = 1e-13
#: Most that one polynomial may stretch the block, so that it keeps its rank.
STRETCH = 1e8
#: Highest degree of a polynomial, and most polynomials applied.
DEGREE, ROUNDS = 12, 60


def complete(vector: str) -> Column:
    """True for vectors whose entries are all there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists of integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class Covariance:
    """The covariance of a table of integer vectors ``x``, as an operator.

    ``sums`` are the exact sums of each entry over ``n`` vectors.
    """

    def __init__(self, vectors: DataFrame, width: int):
        wide = "decimal(38,0)"
        # One row for each dimension
        parts = (vectors.select(F.posexplode("x").alias("at", "x"))
                 .groupBy("at").agg(
                     F.count("*").alias("n"),
                     F.sum(F.col("x").cast(wide)).alias("sum"),
                     F.sum(F.col("x").cast(wide) * F.col("x")).alias("square"))
                 .orderBy("at").collect())
        self.vectors, self.width = vectors, width
        self.n = parts[0]["n"]
        self.sums = [int(p["sum"]) for p in parts]
        self.mean = np.array([s / self.n for s in self.sums])
        self.trace = sum(self.n * int(p["square"]) - int(p["sum"]) ** 2
                         for p in parts) / self.n ** 2

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        """Covariance times a block of column vectors: one pass."""
        mean, width = self.mean, self.width

        def run(batches: Iterator[pa.RecordBatch]
                ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                centred = matrix(batch.column(0), width) - mean
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(width), pa.int32()), *map(pa.array, total.T)],
                ["at", *names])

        names = [f"v{j}" for j in range(block.shape[1])]
        rows = (self.vectors.mapInArrow(run, ", ".join(
                    ["at int", *(f"{v} double" for v in names)]))
                .groupBy("at").agg(*(F.sum(v).alias(v) for v in names))
                .orderBy("at").toArrow())
        return np.column_stack([rows[v].to_numpy() for v in names]) / self.n


def leading(covariance: Covariance, k: int = COMPONENTS, spare: int = SPARE,
            seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest variances, falling, and their unit directions.

    Directions without variance are left out.
    """
    width = covariance.width
    size = min(width, k + spare)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(
        size=(width, size)))[0]
    best = np.inf
    for _ in range(ROUNDS):
        # Rayleigh-Ritz: the best directions within the block.
        image = covariance @ basis
        value, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        value, turn = value[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        top = value[0]
        if top <= 1e-12 * (1 + np.abs(covariance.mean).max()) ** 2:
            return value[:0], basis[:, :0]
        miss = np.linalg.norm(image - basis * value, axis=0)[:k].max() / top
        # Certified, or as close as the rounding of the sums allows.
        if miss <= CERTIFIED or best <= 1e-11 and miss > best / 2:
            break
        best = min(best, miss)
        cut = value[-1]
        if cut <= 1e-9 * top:
            # The block spans all directions with variance.
            basis = np.linalg.qr(image)[0]
            continue
        # Chebyshev polynomial that stays within 1 on variances 0 to ``cut``.
        half = cut / 2
        degree = max(1, min(DEGREE, int(math.log(STRETCH)
                                        / math.acosh(top / half - 1 + 1e-9))))
        before, now = basis, image / half - basis
        for _ in range(degree - 1):
            before, now = now, 2 * ((covariance @ now) / half - now) - before
        basis = np.linalg.qr(now)[0]
    else:
        raise RuntimeError(f"directions not certified: residual {miss:.1e}")
    kept = np.flatnonzero(value[:k] > 1e-12 * top)
    return value[kept], basis[:, kept]


def whiten(vectors: DataFrame, id_col: str = "vec_id",
           vector_col: str = "embedding", k: int = COMPONENTS,
           scale: int = SCALE) -> DataFrame:
    """Coordinates of every vector along the ``k`` strongest directions.

    Covariance and mean are those of the distinct vectors, after rounding each
    entry down to a multiple of ``1 / scale``; along each direction their
    coordinates have mean 0 and variance 1, and no two are correlated. Returns
    a row for each vector and direction: ``vec_id, component`` (from 1)
    ``, n`` (distinct vectors) ``, deviation`` (exact squared distance from the
    mean, times the squares of ``n`` and ``scale``; NULL beyond 64 bits)
    ``, whitened, explained`` (share of all variance) and ``identity_error``,
    the largest deviation of the coordinates' covariance from the identity.

    Vectors that are NULL, or hold NULL or non-finite entries, give no rows, nor
    do vectors of another length than most. There are fewer directions if the
    vectors vary in fewer, and none if all are equal. Repeated rows all stay;
    other columns are ignored; an empty table gives no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.col(vector_col).cast("array<double>").alias("v"))
            .where(complete("v") & (F.size("v") > 0))
            .select("vec_id", F.transform("v", lambda c: F.floor(c * scale))
                    .alias("x")))
    width = (rows.groupBy(F.size("x").alias("n")).count()
             .orderBy(F.desc("count"), "n").first())
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = width["n"]
    rows = stored(rows.where(F.size("x") == width), "vectors")
    distinct = stored(rows.select("x").distinct(), "distinct").persist()
    covariance = Covariance(distinct, width)
    variance, basis = leading(covariance, k)
    to_unit = basis / np.sqrt(variance)
    error = float(np.abs(to_unit.T @ (covariance @ to_unit)
                         - np.eye(len(variance))).max()) if len(variance) else 0
    distinct.unpersist()
    n, mean, found = covariance.n, covariance.mean, len(variance)
    sums = np.array(covariance.sums, float)
    share = variance / covariance.trace if found else variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if found else ():
            x = matrix(batch.column(1), width)
            large = ((n * x.astype(float) - sums) ** 2).sum(axis=1) >= 2.0 ** 63
            apart = n * np.where(large[:, None], 0, x) - sums.astype(np.int64)
            far = pa.array((apart ** 2).sum(axis=1), mask=large)
            each = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32),
                                 len(x))),
                pa.array(np.full(len(each), n)), far.take(pa.array(each)),
                pa.array(((x - mean) @ to_unit).ravel()),
                pa.array(np.tile(share, len(x))),
                pa.array(np.full(len(each), error))],
                [f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings along four directions."""
    return whiten(spark.read.parquet(
        f"{data_dir.rstrip('/')}/embeddings.parquet"))
