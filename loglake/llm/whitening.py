"""Whitening: principal components of a table of vectors, scaled to variance one.

The components come from a QR decomposition of the centred rows that never
holds them in one place.  Each pass over the rows sums up their Gram matrix
where they lie; its Cholesky factor turns the rows into nearly orthogonal ones
by a triangular solve, and the next pass does the same with these.  The first
factor is shifted, so that nearly dependent columns don't break it.  The
product of the factors is the R of the whole table, and its singular values
and vectors are those of the rows.  Only the square matrices reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import read_table
from loglake.session import checkpoint_root

#: Orthogonalising passes: one shifted, two that bring the error down to rounding.
PASSES = 3

#: A component needs this share of the variance; less is rounding error.
LEAST_SHARE = 1e-12

#: Vectors of a batch that are worked on at once.
ROWS_AT_ONCE = 2048


@dataclass
class Whitening:
    """``components`` has a column for each component, ``variances`` their variance, ``explained`` its share of all."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return rows - np.array([total / self.rows for total in self.sums])

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Exact sums of (rows * x - sums)^2, null where a 64-bit number can't hold one."""
        most = self.rows * int(np.abs(rows).max(initial=0)) + max(map(abs, self.sums), default=0)
        if len(self.sums) * most * most < 1 << 63:
            return ((self.rows * rows - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.rows * rows.astype(object) - np.array(self.sums, object)) ** 2).sum(axis=1)
        return [value if value < 1 << 63 else None for value in exact]


def on_grid(vector: Column, steps: int) -> Column:
    """Whole numbers of ``steps`` to the unit, rounded down; null for a vector that is null or not all finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of a small array that ``part`` makes of each block of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                found = part(matrix(batch.column(0).slice(start, ROWS_AT_ONCE))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total, pa.float64())], ["at", "value"])

    sums = vectors.select("x").mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


def orthogonalised(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The rows times the inverse of each upper triangular factor in turn."""
    for factor in factors:
        solved = np.empty_like(rows)
        for i in range(len(factor)):
            solved[:, i] = (rows[:, i] - solved[:, :i] @ factor[:i, i]) / factor[i, i]
        rows = solved
    return rows


def shifted_cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of a Gram matrix, its diagonal raised as far as rounding calls for."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def learn_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The first components of the distinct vectors in column ``x``, arrays of whole numbers of one length.

    There are fewer if the vectors vary in fewer directions, and the result is
    None if they don't vary at all.  Copies of a vector count once.
    """
    checkpoint_root(vectors.sparkSession)
    distinct = vectors.where("x is not null").select("x").distinct().checkpoint()
    rows = distinct.count()
    totals = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    sums = [int(r["total"]) for r in totals.orderBy("pos").collect()]
    size = len(sums)
    found = Whitening(rows, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))

    factors: list[np.ndarray] = []
    for turn in range(PASSES if rows > 1 else 0):
        def gram(part: np.ndarray) -> np.ndarray:
            part = orthogonalised(found.centred(part), factors)
            return part.T @ part

        total = summed(distinct, gram).reshape(size, size)
        if not total.any():
            return None
        rounding = 11 * size * (rows + size + 1) * np.finfo(float).eps / 2
        factors = [*factors, shifted_cholesky(total, 0.0 if turn else min(rounding, 1e-6) * np.trace(total))]
    if not factors:
        return None
    composed = np.linalg.multi_dot(factors[::-1])
    _, lengths, directions = np.linalg.svd(composed)
    variances = lengths**2 / rows
    kept = min(components, int(np.count_nonzero(variances > LEAST_SHARE * variances.sum())))
    found.components, found.variances = directions[:kept].T, variances[:kept]
    found.explained = found.variances / variances.sum()

    def second_moments(part: np.ndarray) -> np.ndarray:
        white = np.c_[found.whitened(part), np.ones(len(part))]
        return white.T @ white

    moments = summed(distinct, second_moments).reshape(kept + 1, kept + 1) / rows
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    found.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return found


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Add ``deviation`` and ``whitened`` (one number a component) for the whole numbers in column ``x``.

    Replaces columns of these names.
    """

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def project(x: pa.Array) -> pa.Array:
        rows = matrix(x)
        white = whitening.whitened(rows)
        offsets = pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
        return pa.StructArray.from_arrays([pa.array(whitening.deviations(rows), pa.int64()), lists], ["deviation", "whitened"])

    kept = [F.col(f"`{c}`") for c in vectors.columns if c not in ("deviation", "whitened")]
    return vectors.select(*kept, project("x").alias("_")).select(*kept, "_.*")


def whitened_components(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null or
    hold a null or non-finite number are left out, as are vectors of another
    length than the most common one (of equally common ones, the longest).
    Repeated rows stay.  Vectors that are all equal have no components, so
    they give no rows.
    """
    x = vectors.select("vec_id", on_grid(F.col("embedding"), steps).alias("x")).where("x is not null")
    common = x.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    x = x.where(F.size("x") == (common["size"] if common else 0))
    whitening = learn_whitening(x, components) if common else None
    if whitening is None:
        return vectors.sparkSession.createDataFrame([], schema.format(vectors.schema["vec_id"].dataType.simpleString()))
    shares = F.array(*[F.lit(float(share)) for share in whitening.explained])
    return whiten(x, whitening).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(whitening.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(whitening.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitened_components(read_table(spark, tables_dir, "embeddings"))
