"""Whiten embeddings: principal components and the deviation along each, found by Golub-Kahan-Lanczos.

The vectors, centred on their mean, form a tall matrix. Multiplying it by a short vector gives a long one (a number
for each row), and multiplying its transpose by the long one gives a short one again. Alternating the two turns the
matrix into a small one with two diagonals, whose singular vectors and values give the components and deviations.

Every step makes new directions orthogonal to all earlier ones, on both sides. A long vector is always the matrix
times a known short one, so it lives only inside the tasks that read the rows, and both products of a step take one
pass. There are as many passes as the vectors have entries, so equal deviations are all found. A multiple of the
identity matrix stands below the rows: it adds the same to every variance and leaves the components as they are, but
no direction is then so short that rounding would spoil the next.

Entries are fixed-point numbers: 256 times the value, rounded down. Vectors that are null or hold a null, infinite or
undefined entry are left out. A repeated vector counts once for the fit and gets a result for each row. Shorter
vectors count as ending in zeros. Components without any deviation are left out, so a table of equal vectors gives an
empty result, as an empty one does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.storage import saved
from skyfold.sources.tables import read_table

SCALE = 256
COMPONENTS = 4

_BLOCK = 4096
_ROUNDING = 1e-12  # of the total variance or of a length; less counts as nothing


def fixed_point(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, x): the usable vectors as whole numbers."""
    c = F.col("embedding").cast("array<double>")
    usable = c.isNotNull() & F.forall(c, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return embeddings.filter(usable).select("vec_id", F.transform(c, lambda v: F.floor(v * scale).cast("long")).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; short ones are filled up with zeros."""
    lengths, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(lengths), width), "i8")
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """(kind, rows): the vectors in blocks of raw numbers, in the smallest type that holds them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _BLOCK):
                x = _matrix(batch.column(0).slice(first, _BLOCK), width)
                kind = next(k for k in ("i1", "i2", "i4", "i8") if np.array_equal(x.astype(k), x))
                yield pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([x.astype(kind).tobytes()])], ["kind", "rows"])

    return vectors.select("x").mapInArrow(pack, "kind string, rows binary")


def _total(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the short vector that `work` makes of each; tasks add up their own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for k, rows in zip(*(batch.column(i).to_pylist() for i in range(2))):
                total = total + work(np.frombuffer(rows, k).reshape(-1, width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "value"])

    found = blocks.mapInArrow(run, f"i long, value {kind}").groupBy("i").agg(F.sum("value").alias("value")).collect()
    return np.array([value for _, value in sorted(found)])


@dataclass
class Whitening:
    """What a fit gives: vectors fitted, sums, components as columns, variance along each, and in total."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _orthogonal(v: np.ndarray, to: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - to @ (to.T @ v)
    return v


def bidiagonalize(products: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(V, B): right directions as columns, and the upper bidiagonal matrix that the tall matrix X becomes.

    products(z) gives X'Xz and the squared length of Xz. The left directions are X @ W[:, j]. X must have full rank.
    """
    random = np.random.default_rng(0)
    V, W, P = (np.zeros((width, width)) for _ in range(3))  # P: the transposed products of the left directions
    B = np.zeros((width, width))
    v, beta = random.standard_normal(width), 0.0
    v /= np.linalg.norm(v)
    for k in range(width):
        V[:, k] = v
        # Xv without its parts along earlier left directions; P tells these parts before the rows are read.
        z = v - W[:, :k] @ (P[:, :k].T @ v)
        product, square = products(z)
        rest = W[:, :k].T @ product  # what rounding left along earlier ones
        z, product, alpha = z - W[:, :k] @ rest, product - P[:, :k] @ rest, np.sqrt(square - rest @ rest)
        B[k, k], W[:, k], P[:, k] = alpha, z / alpha, product / alpha
        if k + 1 == width:
            break
        r = _orthogonal(P[:, k] - alpha * v, V[:, :k + 1])
        beta = np.linalg.norm(r)
        if beta <= _ROUNDING * alpha:  # nothing new from here: go on in any direction not yet seen
            beta, r = 0.0, _orthogonal(random.standard_normal(width), V[:, :k + 1])
        B[k, k + 1], v = beta, r / np.linalg.norm(r)
    return V, B


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the distinct vectors of a table (vec_id, x); None if it has none, or only empty ones."""
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    blocks = saved(_blocks(vectors.select("x").distinct(), width), "whitening")
    *sums, n = _total(blocks, width, lambda x: np.append(x.sum(0, dtype="i8"), len(x)), "long").tolist()
    mean = np.array(sums) / n
    square = float(_total(blocks, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    below = square / width  # the mean squared deviation

    def both(z: np.ndarray) -> tuple[np.ndarray, float]:
        def work(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            long = centred @ z
            return np.append(long @ centred, long @ long)

        *product, length = _total(blocks, width, work)
        return np.array(product) + below * z, length + below * (z @ z)

    V, B = bidiagonalize(both, width) if square else (np.eye(width), np.zeros((width, width)))
    _, deviations, right = np.linalg.svd(B)
    variances = (deviations[:components] ** 2 - below) / n
    kept = int((variances > _ROUNDING * square / n).sum())
    directions, variances = V @ right[:kept].T, variances[:kept]

    def check(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        white = centred @ directions / np.sqrt(variances)
        return np.concatenate((white.sum(0), (white.T @ white).ravel()))

    found = _total(blocks, width, check) / n if kept else np.zeros(0)
    means, products = found[:kept], found[kept:].reshape(kept, kept)
    error = np.abs(products - np.outer(means, means) - np.eye(kept)).max(initial=0.0)
    return Whitening(n, np.array(sums), directions, variances, square / n, float(error))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """(vec_id, component, deviation, whitened): each vector along each component, in units of its deviation.

    `deviation` is the sum of squares of n times the vector less the sums, exact; null if no long can hold it.
    """
    width, kept = fit.components.shape
    scaled = fit.components / np.sqrt(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            reach = fit.n * int(np.abs(x).max(initial=0)) + int(np.abs(fit.sums).max())
            exact = "i8" if width * reach**2 < 2**63 else object
            deviation = ((x.astype(exact) * fit.n - fit.sums.astype(exact)) ** 2).sum(1).tolist()
            deviation = pa.array([d if d < 2**63 else None for d in deviation], pa.int64())
            rows = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, kept + 1, dtype="i4"), len(x))),
                 deviation.take(pa.array(rows)), pa.array(((x - fit.sums / fit.n) @ scaled).ravel())],
                ["vec_id", "component", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        run, "vec_id long, component int, deviation long, whitened double")


def run_embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable embedding along the four leading components, with figures of the fit."""
    vectors = fixed_point(read_table(spark, data_dir, "embeddings"))
    fit = fit_whitening(vectors)
    if fit is None:
        fit = Whitening(1, np.zeros(0, "i8"), np.zeros((0, 0)), np.zeros(0), 1.0, 0.0)
    explained = F.get(F.lit([float(e / fit.total_variance) for e in fit.variances] or [0.0]), F.col("component") - 1)
    return whiten(vectors, fit).select("vec_id", "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                                       explained.alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
