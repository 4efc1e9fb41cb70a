"""Whitening of vectors by their principal components.

Golub-Kahan-Lanczos bidiagonalisation of the centred rows X: one pass over the
rows multiplies a direction v by X and the result by X transposed, and the
lengths that come out fill a small bidiagonal matrix.  Its singular value
decomposition gives the components and their deviations.  Every direction is
made orthogonal to all earlier ones, on both sides, so rounding doesn't bring
back components that were already found."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from reviewlake.llm.columns import append_columns
from reviewlake.session import new_output_dir

COMPONENTS = 32
# Lengths below this share of the first one are rounding errors, not variance.
NOTHING = 1e-10


@dataclass(frozen=True)
class Whitening:
    """``components`` holds unit directions in its rows, ``variances`` the
    variance along each, falling.  ``sums`` are the columns' sums over ``n``."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.n, self.sums)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; whole numbers lose nothing before the division."""
    return (rows * n - sums) / n


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column that has no nulls, one in each row."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1 if len(values) else 0)


def usable(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there, has entries, and has only finite ones."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return df.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~bad)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``measure`` over blocks of rows; null without rows.  Each
    task sends one array, whose length does not depend on the rows."""
    def sums(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def add(batches):
        total = None
        for batch in batches:
            for part in batch.column(0).to_pylist():
                found = np.frombuffer(part, dtype)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    whole = vectors.schema[0].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    dtype = np.dtype(np.int64 if whole and measure is _column_sums else np.float64)
    found = vectors.mapInArrow(sums, "total binary").repartition(1).mapInArrow(add, "total binary").collect()
    return np.frombuffer(found[0][0], dtype) if found else None


def _column_sums(rows: np.ndarray) -> np.ndarray:
    """Number of rows, then the sum of each column."""
    kind = np.int64 if rows.dtype.kind == "i" else np.float64
    return np.concatenate([np.array([len(rows)], kind), rows.sum(axis=0, dtype=kind)])


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of ``column``, an array of numbers of one length in
    every row; rows without usable numbers take no part.  Null without rows.

    Each step reads the rows once and there are as many steps as a vector has
    entries, so the components are exact to rounding.  Directions without
    variance are left out."""
    rows = usable(vectors, column).select(column)
    first = _total(rows, _column_sums)
    if first is None:
        return None
    n, sums = int(first[0]), first[1:]
    size = len(sums)
    rng = np.random.default_rng(7)
    # Row k of ``right`` is the direction v, and X times row k of ``left`` is the
    # unit vector u; X transposed times u is row k of ``image``.
    right, left, image = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, size))
    diagonal, above, largest, trace = [], [], 0.0, None

    def fresh() -> np.ndarray | None:
        """A random direction orthogonal to all of ``right``."""
        v = rng.standard_normal(size)
        for _ in range(3):
            v -= right.T @ (right @ v)
        length = np.linalg.norm(v)
        return v / length if length > 1e-8 else None

    v, beta = fresh(), 0.0
    while v is not None and len(right) < size:
        right = np.vstack([right, v])
        z = v - beta * left[-1] if len(left) else v.copy()
        for _ in range(2):  # keeps X z orthogonal to every u
            z -= left.T @ (image @ z)

        def products(block: np.ndarray, z: np.ndarray = z) -> np.ndarray:
            x = _centred(block, n, sums)
            u = x @ z
            return np.concatenate([u @ x, [u @ u, np.square(x).sum()]])

        *product, length, trace = _total(rows, products)
        alpha = float(np.sqrt(length))
        largest = max(largest, alpha)
        if alpha <= NOTHING * max(largest, np.sqrt(trace)):  # no variance this way
            alpha, made, seen = 0.0, np.zeros(size), np.zeros(size)
        else:
            made, seen = z / alpha, np.array(product) / alpha
        left, image = np.vstack([left, made]), np.vstack([image, seen])
        diagonal.append(alpha)
        rest = seen - alpha * v
        for _ in range(2):
            rest -= right.T @ (right @ rest)
        beta = float(np.linalg.norm(rest))
        if beta <= NOTHING * max(largest, np.sqrt(trace)):  # all that v leads to is found
            v, beta = fresh(), 0.0
        else:
            v = rest / beta
        above.append(beta)

    bidiagonal = np.diag(diagonal) + np.diag(above[:-1], 1)
    _, lengths, turned = np.linalg.svd(bidiagonal)
    kept = [i for i in range(min(components, size)) if lengths[i] > NOTHING * max(lengths[0], np.sqrt(trace))]
    return Whitening(n, sums, (turned @ right)[kept], np.square(lengths[kept]) / n, trace / n)


def with_whitened(df: DataFrame, column: str, model: Whitening | None) -> DataFrame:
    """The usable rows of ``df`` with ``whitened``: their coordinates along the
    components, each of mean 0 and variance 1 over the rows of the fit."""
    count = 0 if model is None else len(model.variances)

    def make(vectors: pa.Array) -> list[pa.Array]:
        values = np.zeros(0)
        if count and len(vectors):
            values = (model.centred(_matrix(vectors)) @ (model.components / np.sqrt(model.variances)[:, None]).T).ravel()
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * np.int32(count)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.float64()))]

    return append_columns(usable(df, column), column, [StructField("whitened", ArrayType(DoubleType()))], make)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float | None:
    """Largest absolute entry of the covariance of ``column`` less the identity;
    null without rows or components."""
    def products(block: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(block)], block.sum(axis=0), (block.T @ block).ravel()])

    total = _total(whitened.where(F.size(column) > 0).select(column), products)
    if total is None:
        return None
    size = round((np.sqrt(4 * len(total) - 3) - 1) / 2)
    mean = total[1:size + 1] / total[0]
    covariance = total[size + 1:].reshape(size, size) / total[0] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along its 32 strongest components, with how far it lies
    from the mean."""
    path = new_output_dir(spark, "whole-embeddings")
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    usable(spark.read.parquet(f"{root}/embeddings.parquet"), "embedding").select(
        "vec_id", whole.alias("x")).write.parquet(path)
    vectors = spark.read.parquet(path)
    model = fit_whitening(vectors, "x")
    n, sums = (model.n, model.sums) if model else (0, np.zeros(0, np.int64))
    # Decimals hold the squares exactly at any number of rows.
    deviation = F.aggregate(
        F.zip_with("x", F.array(*(F.lit(int(s)) for s in sums)).cast("array<bigint>"),
                   lambda x, s: (x * F.lit(n).cast("bigint") - s).cast("decimal(19,0)")),
        F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    rows = with_whitened(vectors, "x", model)
    error = identity_error(rows)
    explained = [float(v / model.total_variance) for v in model.variances] if model else []
    return (rows.withColumn("deviation", deviation.try_cast("bigint"))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(F.array(*map(F.lit, explained)).cast("array<double>"), "at").alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
