"""Whitens embeddings: projects them on their strongest directions and divides by the spread there.

The directions come from Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X. Each step
is one job over the rows that multiplies X by a direction v, and its transpose by the result u; every v
and u is made orthogonal to all earlier ones. The driver holds only the directions and
a small bidiagonal matrix, whose singular values give the deviations. An earlier u is as long as the
table, so it is not stored: it equals X times a short vector w, and tasks compute it again.

There are as many steps as dimensions, so also directions of equal deviation are all found. When the
products stop giving new directions, a seeded random one goes on.

Vectors hold whole numbers, so that sums are exact and vectors are equal or differ clearly; scale and
round others first. The fit counts each distinct vector once. Rows whose vector is NULL or has a NULL entry
are left out. Shorter vectors are filled up with zeros. Directions without spread are left out, so a table
of equal vectors, or an empty one, gives no rows. Rows with a NULL or repeated key are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.vectors import is_finite, matrix

# Against the size of all vectors together, shorter products are rounding errors.
ROUNDING = 1e-11
BYTES_IN_TASK = 32 << 20


@dataclass
class Whitening:
    n: int
    sums: np.ndarray
    """Per dimension, the sum over the distinct vectors."""
    components: np.ndarray
    """Unit vectors in columns, by falling variance."""
    variances: np.ndarray
    total_variance: float
    identity_error: float
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""


def _summed(blocks: RDD, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `values(block)`, a list of numbers, over all blocks of rows. Each task sends one short list to
    the driver; a shuffle that adds them up first would take longer than the products."""

    def add(a, b):
        return b if a is None else a if b is None else a + b

    return blocks.aggregate(None, lambda total, block: add(total, values(block)), add)


def _sums(vectors: DataFrame, width: int) -> np.ndarray:
    """The exact sum of each dimension."""

    def partial(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += matrix(batch["x"], width).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(width, dtype=np.int32), "value": total})

    sums = vectors.mapInArrow(partial, "place int, value long").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(sums.collect())], np.int64)


def _centred(vectors: DataFrame, n: int, sums: np.ndarray) -> RDD:
    """The vectors less their mean, in blocks of rows. n * x - sum is exact. Every later step is a job over the
    blocks, so there are as many tasks as the size asks for, not as many as files."""
    width = len(sums)

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [((n * matrix(batch["x"], width) - sums) / n).tobytes()]})

    blocks = vectors.mapInArrow(pack, "rows binary").rdd.map(lambda row: np.frombuffer(row[0]).reshape(-1, width))
    return blocks.coalesce(max(blocks.context.defaultParallelism, 8 * n * width // BYTES_IN_TASK))


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def bidiagonalise(blocks: RDD, width: int, size: float) -> tuple[np.ndarray, np.ndarray]:
    """Directions V in columns and the upper bidiagonal B with X V = U B, where U has orthonormal
    columns. `size` is the root of all squared entries of X."""
    random = np.random.default_rng(0)
    v_all, w_all, xtu_all = (np.zeros((width, width)) for _ in range(3))
    b = np.zeros((width, width))
    v = random.standard_normal(width)
    v /= np.linalg.norm(v)
    for j in range(width):
        v_all[:, j] = v
        earlier, xtu = w_all[:, :j].copy(), xtu_all[:, :j]
        # The products of X v with each earlier u are those of v with X'u.
        w = v - earlier @ (xtu.T @ v)

        def products(x, w=w, earlier=earlier):
            u = x @ w
            return np.concatenate([[u @ u], x.T @ u, (x @ earlier).T @ u])

        found = _summed(blocks, products)
        # What rounding has left of the earlier ones.
        again = found[1 + width :]
        w, xt_u = w - earlier @ again, found[1 : 1 + width] - xtu @ again
        length = np.sqrt(max(found[0] - again @ again, 0.0))
        rest = np.zeros(width)
        if length > ROUNDING * size:
            b[j, j], w_all[:, j], xtu_all[:, j] = length, w / length, xt_u / length
            rest = _orthogonal(xtu_all[:, j] - length * v, v_all[:, : j + 1])
        if j + 1 < width:
            beta = np.linalg.norm(rest)
            if beta > ROUNDING * size:
                b[j, j + 1] = beta
            else:
                rest = _orthogonal(random.standard_normal(width), v_all[:, : j + 1])
            v = rest / np.linalg.norm(rest)
    return v_all, b


def fit_whitening(vectors: DataFrame, most_components: int = 16) -> Whitening | None:
    """Learns from column `x` of `vectors`; None where the vectors don't differ."""
    rows = saved(vectors.select("x").distinct(), "fit-vectors")
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not n or not width:
        return None
    sums = _sums(rows, width)
    blocks = _centred(rows, n, sums).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        squares = _summed(blocks, lambda x: np.array([np.einsum("ij,ij->", x, x)]))[0]
        if squares == 0:
            return None
        v, b = bidiagonalise(blocks, width, np.sqrt(squares))
        _, deviations, turned = np.linalg.svd(b)
        kept = min(most_components, int((deviations > ROUNDING * np.sqrt(squares)).sum()))
        components, variances = v @ turned.T[:, :kept], deviations[:kept] ** 2 / n
        # One sign of the two: the largest entry is positive.
        components = components * np.sign(components[np.abs(components).argmax(axis=0), np.arange(kept)])
        scaled = components / np.sqrt(variances)
        covariance = _summed(blocks, lambda x: ((x @ scaled).T @ (x @ scaled)).ravel()) / n
    finally:
        blocks.unpersist()
    error = float(np.abs(covariance.reshape(kept, kept) - np.eye(kept)).max())
    return Whitening(n, sums, components, variances, squares / n, error)


def whiten(vectors: DataFrame, key: str, model: Whitening) -> DataFrame:
    """(key, deviation, whitened) of each row: the whitened vector, and how far the row lies from the mean,
    as the exact sum of (n * x - sum)^2, or NULL where that has more than 63 bits."""
    n, sums, scaled = model.n, model.sums, model.components / np.sqrt(model.variances)

    def project(batches):
        for batch in batches:
            from_mean = n * matrix(batch["x"], len(sums))[:, : len(sums)] - sums
            exact = np.einsum("ij,ij->i", from_mean, from_mean)
            rough = (from_mean.astype(np.float64) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_pydict({
                key: batch[key],
                "deviation": pa.array(exact, mask=rough > 9.2e18),
                "whitened": pa.array(list((from_mean / n) @ scaled), pa.list_(pa.float64())),
            })

    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, deviation long, whitened array<double>"
    return vectors.select(key, "x").mapInArrow(project, schema)


def whitened_components(rows: DataFrame, key: str = "vec_id", vector: str = "x", most_components: int = 16) -> DataFrame:
    """One row for each row of `rows` and component: the whitened value, with the share of all variance that
    the component explains and figures of the fit."""
    valid = rows.where(is_finite(vector)).select(key, F.col(vector).cast("array<long>").alias("x"))
    model = fit_whitening(valid, most_components)
    if model is None:
        model = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 1.0, 0.0)
        valid = valid.limit(0)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    each = whiten(valid, key, model).select(key, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        key, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
