"""Whiten embeddings with the leading principal components, found by Jacobi-Davidson.

The covariance matrix is never built.  A search space of a few directions grows until
it holds the leading eigenvectors: Rayleigh-Ritz takes the best approximations from it,
and for each of them a correction is sought that is orthogonal to it and to what is
already found, by a few steps of MINRES on the projected equation.  Approximations whose
residual has reached double precision are locked.  All products with the covariance
matrix are one pass over the vectors, centred before they are multiplied, for all open
approximations at once; the driver holds a few vectors of the embedding's length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.batches import map_batches, settle

#: Vectors in one row of the blocked table.
BLOCK = 4096
PARTITION_BLOCKS = 64

WHITENED = {"vec_id": "bigint", "component": "int", "deviation": "string", "whitened": "double"}

Product = Callable[[np.ndarray], np.ndarray]


def quantized(embeddings: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``x``, the entries times ``scale`` rounded down; rows with no usable vector go.

    Usable are vectors without null, infinite or NaN entries that have the most common
    length (the larger of equally common ones).
    """
    entry = F.col(vector_column)
    usable = entry.isNotNull() & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    rows = embeddings.where(usable & (F.size(entry) > 0))
    common = rows.groupBy(F.size(entry).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform(entry, lambda c: F.floor(c.cast("double") * scale).cast("bigint"))
    return rows.where(F.size(entry) == (common["length"] if common else 0)).select(F.col(id_column).cast("bigint").alias("vec_id"), x.alias("x"))


def blocks_of(vectors: DataFrame) -> DataFrame:
    """The vectors ``x`` as matrices of up to ``BLOCK`` rows, packed into one binary value each.

    Every product reads all of them, so they lie in few partitions: one for each core, or
    more where they would exceed ``PARTITION_BLOCKS`` blocks.
    """

    def pack(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            for at in range(0, len(batch["x"]), BLOCK):
                yield {"block": [np.array(batch["x"][at : at + BLOCK], dtype=np.int64).tobytes()]}

    vectors = settle(vectors)
    partitions = max(vectors.sparkSession.sparkContext.defaultParallelism, vectors.count() // (BLOCK * PARTITION_BLOCKS))
    return settle(map_batches(vectors.repartition(partitions), pack, {"block": "binary"}))


def summed(blocks: DataFrame, length: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | int:
    """Sum of ``function``'s arrays over all blocks, added up in a tree of tasks; 0 without blocks."""

    def add(total: np.ndarray | int, row) -> np.ndarray:
        return total + function(np.frombuffer(row["block"], dtype=np.int64).reshape(-1, length))

    rows = blocks.rdd
    levels = 1 + int(math.log(rows.getNumPartitions(), 100))  # about a hundred partial sums meet in one place
    return rows.treeAggregate(0, add, lambda a, b: a + b, levels)


def orthonormal(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns that add what ``directions`` have beyond ``basis``; twice, against rounding."""
    found = basis
    for direction in directions.T:
        size = np.linalg.norm(direction)
        for _ in range(2):
            direction = direction - found @ (found.T @ direction)
        left = np.linalg.norm(direction)
        if left > 1e-10 * size:
            direction = direction / left
            direction = direction - found @ (found.T @ direction)
            found = np.column_stack([found, direction / np.linalg.norm(direction)])
    return found[:, basis.shape[1] :]


def corrections(product: Product, values: np.ndarray, residuals: np.ndarray, known: list[np.ndarray], steps: int) -> np.ndarray:
    """Approximate solutions of the projected correction equations, by MINRES for all of them side by side.

    Equation i asks for t orthogonal to the columns of ``known[i]`` with
    (I - QQ')(V - value I)t = -residual.  Each step costs one product for all.
    """
    # Lanczos vectors of each equation; the small least-squares problems are solved at the end.
    many = residuals.shape[1]

    def project(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([v - q @ (q.T @ v) for v, q in zip(vectors.T, known)])

    start = project(-residuals)
    sizes = np.linalg.norm(start, axis=0)
    current, before, beta = start / sizes, np.zeros_like(start), np.zeros(many)
    bases, diagonals, sides = [current], [], []
    for _ in range(steps):
        ahead = project(product(current) - values * current) - beta * before
        alpha = np.einsum("ij,ij->j", ahead, current)
        ahead = project(ahead - alpha * current)
        beta = np.linalg.norm(ahead, axis=0)
        diagonals.append(alpha)
        sides.append(beta)
        before, current = current, ahead / np.where(beta > 0, beta, 1)
        bases.append(current)
    found = []
    for i in range(many):
        band = np.zeros((steps + 1, steps))
        for k in range(steps):
            band[k, k], band[k + 1, k] = diagonals[k][i], sides[k][i]
            if k:
                band[k - 1, k] = sides[k - 1][i]
        goal = np.zeros(steps + 1)
        goal[0] = sizes[i]
        weights = np.linalg.lstsq(band, goal, rcond=None)[0]
        found.append(sum(w * basis[:, i] for w, basis in zip(weights, bases)))
    return np.column_stack(found)


def leading_eigenpairs(
    product: Product, length: int, wanted: int, size: float, sought: int = 16, steps: int = 3, largest: int = 60
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix and their unit vectors, largest first.

    ``product`` multiplies the matrix with columns, ``size`` is its trace, which bounds the
    rounding errors of a product.  A product with many columns costs one pass like any
    other, so up to ``sought`` approximations are improved together; that helps where
    eigenvalues lie close.  The search space restarts from its best directions when it
    would exceed ``largest`` columns.
    """
    wanted = min(wanted, length)
    sought = max(wanted, min(sought, length))
    enough = 4 * np.finfo(float).eps * size
    space = orthonormal(np.random.default_rng(0).standard_normal((length, sought)), np.zeros((length, 0)))
    image = product(space)
    while True:
        values, turns = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        values, turns = values[::-1][:sought], turns[:, ::-1][:, :sought]
        vectors, images = space @ turns, image @ turns
        residuals = images - values * vectors
        open_ = np.linalg.norm(residuals, axis=0) > enough
        if not open_[:wanted].any() or space.shape[1] == length:
            return values[:wanted], vectors[:, :wanted]
        if space.shape[1] + sought > max(largest, 3 * sought):
            space, image = vectors, images
        # Locked vectors stay in every projection; an open one is kept out of its own correction only.
        locked = vectors[:, ~open_]
        known = [np.column_stack([locked, vector]) for vector in vectors[:, open_].T]
        added = orthonormal(corrections(product, values[open_], residuals[:, open_], known, steps), space)
        if not added.shape[1]:
            added = orthonormal(np.random.default_rng(space.shape[1]).standard_normal((length, 1)), space)
        space, image = np.column_stack([space, added]), np.column_stack([image, product(added)])


def whiten(
    embeddings: DataFrame,
    components: int = 4,
    *,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """One row per usable vector and component: the whitened coordinate and what the component explains.

    Vectors are rounded down to multiples of ``1 / scale`` and fitted on each distinct one once
    (``n`` of them), so copies don't pull the components.  ``deviation`` is the squared
    distance from the mean times n squared, exact.  ``identity_error`` is the largest
    difference between the whitened vectors' covariance and the identity.

    Rows without a usable vector are left out (see ``quantized``).  Components along which
    the vectors don't vary have no row, so a table of equal vectors or none gives no rows.
    """
    vectors = quantized(embeddings, scale, id_column, vector_column)
    blocks = blocks_of(vectors.select("x").distinct())
    first = vectors.select(F.size("x").alias("length")).first()
    length = first["length"] if first else 1
    counted = summed(blocks, length, lambda x: np.append(x.sum(axis=0), len(x)))
    sums, n = (counted[:-1], int(counted[-1])) if first else (np.zeros(length, dtype=np.int64), 1)
    mean = sums / n

    def product(columns: np.ndarray) -> np.ndarray:
        return summed(blocks, length, lambda x: (x - mean).T @ ((x - mean) @ columns)) / n

    trace = float(summed(blocks, length, lambda x: ((x - mean) ** 2).sum())) / n
    values, axes = (np.zeros(0), np.zeros((length, 0))) if not trace else leading_eigenpairs(product, length, components, trace)
    varied = values > 1e-12 * trace
    values, axes = values[varied], axes[:, varied]
    scaled = axes / np.sqrt(values)
    spread = scaled.T @ product(scaled) if len(values) else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0))

    square, furthest = sum(int(s) ** 2 for s in sums), int(np.abs(sums).max(initial=1))

    def project(batches: Iterable[dict]) -> Iterator[dict]:
        many = len(values)
        for batch in batches:
            if not batch["x"] or not many:
                continue
            x = np.array(batch["x"], dtype=np.int64)
            # Whole numbers of any size where 64 bits could overflow.
            exact = x if int(np.abs(x).max()) * length * max(furthest, int(np.abs(x).max())) < 2**63 else x.astype(object)
            squares, across = (exact**2).sum(axis=1).tolist(), (exact @ sums.astype(exact.dtype)).tolist()
            deviations = [str(n * n * s - 2 * n * a + square) for s, a in zip(squares, across)]
            yield {
                "vec_id": np.repeat(batch["vec_id"], many),
                "component": np.tile(np.arange(1, many + 1), len(x)),
                "deviation": np.repeat(deviations, many),
                "whitened": ((x - mean) @ scaled).ravel(),
            }

    explained = F.element_at(F.array(*map(F.lit, (values / trace).tolist() or [0.0])), F.col("component"))
    return map_batches(vectors, project, WHITENED).select(
        "vec_id",
        "component",
        F.lit(n).cast("bigint").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
