"""Whitening of embeddings by spectral divide and conquer.

The covariance of all vectors is summed up where they lie; only that matrix, whose
size is the square of the dimension, comes to the driver. There it is taken apart
with polar decompositions: the polar factor of the matrix less a shift has the
eigenvalues 1 and -1, so half of it plus the identity projects on the directions with
more variance than the shift. The matrix is split into the two invariant subspaces,
and so on until single components are left. The components then go to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors turned into one array at a time.
BLOCK_ROWS = 4096
# Entries are counted in steps of 1/64, from an offset that keeps them positive.
STEPS, OFFSET = 64, 1_000_000


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: the sign of its eigenvalues.

    Dynamically weighted Halley steps, each by a QR decomposition, pull all singular
    values to 1; the weights follow from a lower bound of the smallest one.
    """
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least = np.finfo(float).eps
    for _ in range(30):
        root = (4 * (1 - least ** 2) / least ** 4) ** (1 / 3) if least < 1 else 0.0
        a = np.sqrt(1 + root) + 0.5 * np.sqrt(
            8 - 4 * root + 8 * (2 - least ** 2) / (least ** 2 * np.sqrt(1 + root)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        following = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        following = (following + following.T) / 2
        least = min(1.0, least * (a + b * least ** 2) / (1 + c * least ** 2))
        moved, x = np.linalg.norm(following - x), following
        if moved < 1e-14 * size or (least > 1 - 1e-15 and moved < 1e-10):
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the directions of more variance
    than a shift near the middle, or nothing if all variances are the same."""
    size = len(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size))
    if spread <= 4 * np.finfo(float).eps * size * np.linalg.norm(matrix):
        return None
    random = np.random.default_rng(size)
    # The mean lies strictly between the eigenvalues; a shift that meets one of them
    # leaves the projector undefined and is moved a little.
    for step in (0.0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
        shift = middle + step * spread / np.sqrt(size)
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(np.trace(projector)))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            # The projector's image of random directions spans its subspace; a second
            # turn removes what rounding left of the other one.
            basis, _ = np.linalg.qr(projector @ random.normal(size=(size, rank)))
            whole, _ = np.linalg.qr(projector @ basis, mode="complete")
            return whole, rank
    raise ArithmeticError("no shift separates the spectrum")


def spectral_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as
    columns."""
    values, vectors = [], []
    # Parts still to be split, as bases of their subspaces.
    parts = [np.eye(len(matrix))]
    while parts:
        basis = parts.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        found = _split(inner) if len(inner) > 1 else None
        if found is None:
            values.extend(np.diag(inner))
            vectors.extend(basis.T)
        else:
            whole, rank = found
            parts += [basis @ whole[:, :rank], basis @ whole[:, rank:]]
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.array(vectors)[order].T


@dataclass
class Whitening:
    """What turns a vector into uncorrelated components of variance 1."""

    rows: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray


def _blocks(batches, length: int | None = None):
    """``(keys, entries)`` of the usable vectors, those of each length together.

    Entries are whole steps. A vector that is null or holds null or non-finite
    entries is left out.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            block = block.filter(pc.is_valid(block.column("vector")))
            sizes = pc.list_value_length(block.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                if size == 0 or length not in (None, size):
                    continue
                rows = block.filter(pc.equal(sizes, size))
                entries = rows.column("vector").flatten().cast(pa.float64())
                entries = entries.to_numpy(zero_copy_only=False).reshape(-1, size)
                usable = np.isfinite(entries).all(axis=1)
                limit = 2.0 ** 40
                steps = np.floor(np.clip(entries[usable] * STEPS, -limit, limit))
                yield rows.column("key").filter(pa.array(usable)), steps.astype(np.int64) + OFFSET


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and exact sums of the vectors of the most frequent length."""
    def run(batches):
        totals = {}
        for _, entries in _blocks(batches):
            count, sums = totals.get(entries.shape[1], (0, 0))
            totals[entries.shape[1]] = count + len(entries), sums + entries.sum(axis=0)
        for size, (count, sums) in totals.items():
            if count:
                yield pa.record_batch([pa.array([size], pa.int32()), pa.array([count], pa.int64()),
                                       pa.array([sums.tolist()], pa.list_(pa.int64()))],
                                      names=["size", "count", "sums"])

    parts = vectors.mapInArrow(run, "size int, count long, sums array<long>")
    length = parts.groupBy("size").agg(F.sum("count").alias("count")) \
        .orderBy(F.col("count").desc(), F.col("size").desc()).first()
    if length is None:
        return 0, np.zeros(0, np.int64)
    sums = parts.where(F.col("size") == length["size"]).select(F.posexplode("sums")) \
        .groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    return length["count"], np.array([row["sum"] for row in sums], np.int64)


def _covariance(vectors: DataFrame, rows: int, sums: np.ndarray, weights: np.ndarray
                ) -> np.ndarray:
    """Covariance of the centred vectors times ``weights``."""
    centre, length = sums / rows, len(sums)

    def run(batches):
        total = np.zeros((weights.shape[1] + 1, weights.shape[1]))
        for _, entries in _blocks(batches, length):
            projected = (entries - centre) @ weights
            total[:-1] += projected.T @ projected
            total[-1] += projected.sum(axis=0)
        yield pa.record_batch([pa.array(total.ravel())], names=["sum"]).append_column(
            "place", pa.array(np.arange(total.size, dtype=np.int32)))

    found = vectors.mapInArrow(run, "sum double, place int").groupBy("place") \
        .agg(F.sum("sum").alias("sum")).orderBy("place").toPandas()["sum"].to_numpy()
    found = found.reshape(-1, weights.shape[1]) / rows
    return found[:-1] - np.outer(found[-1], found[-1])


def _named(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    return vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))


def fit_whitening(vectors: DataFrame, components: int = 32, key: str = "vec_id",
                  vector: str = "embedding") -> Whitening:
    """Learn the components of most variance from all usable vectors.

    Null vectors, those with null or non-finite entries and those of another length
    than most are left out. A component without variance has weights of zero.
    """
    used = _named(vectors, key, vector)
    rows, sums = _sums(used)
    if not rows:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0))
    covariance = _covariance(used, rows, sums, np.eye(len(sums)))
    variances, directions = spectral_components(covariance)
    variances, directions = variances[:components], directions[:, :components]
    total = max(np.trace(covariance), np.finfo(float).tiny)
    real = variances > total * 1e-14
    scale = np.where(real, 1 / np.sqrt(np.where(real, variances, 1)), 0)
    return Whitening(rows, sums, directions * scale, np.where(real, variances / total, 0))


def identity_error(vectors: DataFrame, model: Whitening, key: str = "vec_id",
                   vector: str = "embedding") -> float:
    """Largest entry by which the whitened vectors' covariance, measured over all of
    them, differs from the identity; components without variance don't count."""
    real = model.explained > 0
    if not real.any():
        return 0.0
    found = _covariance(_named(vectors, key, vector), model.rows, model.sums,
                        model.weights[:, real])
    return float(np.abs(found - np.eye(len(found))).max())


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """``key, component, deviation, whitened, explained``: a row for every usable vector
    and component, components numbered from 1.

    ``deviation`` is the vector's exact squared distance from the mean, in steps and
    times the squared number of vectors; it is null where it exceeds 64 bits.
    ``whitened`` is null for a component without variance. Repeated rows each have
    their own results.
    """
    def run(batches):
        count = len(model.explained)
        for keys, entries in _blocks(batches, len(model.sums)):
            if not len(keys):
                continue
            whitened = (entries - model.sums / model.rows) @ model.weights
            rough = ((entries - model.sums / model.rows) ** 2).sum(axis=1) * float(model.rows) ** 2
            fits = (rough < 9e18) & (np.abs(entries).max(axis=1) * float(model.rows) < 9e18)
            exact = ((np.where(fits[:, None], entries, 0) * model.rows - model.sums) ** 2).sum(axis=1)
            owner = np.repeat(np.arange(len(keys)), count)
            yield pa.record_batch(
                [keys.take(pa.array(owner)),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(keys))),
                 pa.array(exact[owner], mask=~fits[owner]),
                 pa.array(whitened.ravel(), mask=np.tile(model.explained == 0, len(keys))),
                 pa.array(np.tile(model.explained, len(keys)))],
                names=["key", "component", "deviation", "whitened", "explained"])

    used = _named(vectors, key, vector)
    kind = used.schema["key"].dataType.simpleString()
    return used.mapInArrow(run, f"key {kind}, component int, deviation long, whitened double, "
                                "explained double").withColumnRenamed("key", key)
