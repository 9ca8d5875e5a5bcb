"""Whitening of embedding vectors by their principal components.

The components are found by spectral divide and conquer (Nakatsukasa and Higham,
SIAM J. Sci. Comput. 35, 2013): the polar factor of the covariance, shifted to
its mean eigenvalue, is +1 on the eigenvectors above the shift and -1 on those
below. Half of its sum with the identity projects on the upper ones. The
covariance is split along the two subspaces, and each part in the same way, down
to single components. Polar factors come from the dynamically weighted Halley
iteration (QDWH), which needs only QR factorizations.

Sums over all vectors are made in Spark. The driver holds one matrix of the
vectors' dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.tables import read, written
from seatwise.llm.vectors import usable

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix without zero singular values."""
    size = len(a)
    x = a / np.linalg.norm(a)
    least = EPS  # a lower bound of the singular values; each step lifts it towards 1
    for _ in range(30):
        gap = np.cbrt(4 * (1 - least**2) / least**4)
        root = np.sqrt(1 + gap)
        p = root + np.sqrt(8 - 4 * gap + 8 * (2 - least**2) / (least**2 * root)) / 2
        q = (p - 1)**2 / 4
        r = p + q - 1
        above, below = np.split(np.linalg.qr(np.vstack((np.sqrt(r) * x, np.eye(size))))[0], [size])
        new = q / r * x + (p - q / r) / np.sqrt(r) * above @ below.T
        moved, x = np.linalg.norm(new - x), new
        least = min(least * (p + q * least**2) / (1 + r * least**2), 1.0)
        if moved < np.cbrt(EPS) and 1 - least < 10 * EPS:
            break
    return x


def _split(a: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors above and below a shift."""
    size = len(a)
    mean, spread = np.trace(a) / size, np.linalg.norm(a - np.trace(a) / size * np.eye(size))
    best = None
    for step in (0, 1, -1, 2, -2, 3, -3):
        # An eigenvalue that meets the shift belongs to neither side; then the shift moves.
        factor = polar_factor(a - (mean + step * spread / (8 * size)) * np.eye(size))
        projector = (factor + factor.T) / 4 + np.eye(size) / 2
        above = int(round(np.trace(projector)))
        if not 0 < above < size:
            continue
        order = np.argsort(-np.diag(projector))  # the longest columns span the range best
        basis = np.linalg.qr(projector[:, order])[0][:, :above]
        basis = np.linalg.qr(np.hstack((projector @ basis, np.eye(size)[:, order])))[0]
        sides = basis[:, :above], basis[:, above:]
        left = np.linalg.norm(sides[0].T @ a @ sides[1])
        if best is None or left < best[0]:
            best = left, sides
        if left <= noise:
            break
    return best[1]


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their
    unit eigenvectors as columns. Parts that hold none of them are not split."""
    size = len(covariance)
    noise = 10 * size * EPS * np.linalg.norm(covariance)
    parts, single = [np.eye(size)], []
    while parts and len(single) < count:
        basis = parts.pop()  # the part with the greatest eigenvalues
        inner = basis.T @ covariance @ basis
        inner = (inner + inner.T) / 2
        even = np.trace(inner) / len(inner) * np.eye(len(inner))
        if np.linalg.norm(inner - even) <= noise:
            single += list(basis.T)  # equal eigenvalues: any basis will do
        else:
            upper, lower = _split(inner, noise)
            parts += [basis @ lower, basis @ upper]
    vectors = np.array(single[:count]).T
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _summed(table: DataFrame, sums: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """The sum over all batches of ``table`` of the ``size`` numbers ``sums`` makes
    of each; added up in each task first, then by place."""
    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            total += sums(batch).ravel()
        yield pd.DataFrame({"place": np.arange(size), "part": total})

    rows = (table.mapInPandas(of_task, "place int, part double")
            .groupBy("place").agg(F.sum("part").alias("total")).toPandas())
    return rows.set_index("place")["total"].reindex(range(size), fill_value=0.0).to_numpy()


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    ``vectors`` holds ``id`` and ``vector``, an array of whole numbers. Returns one
    row per row that takes part: ``id``; ``n``, how many take part; ``deviation``, n
    squared times the squared distance from the mean, exact; ``whitened``, its
    values on the first ``count`` components by falling variance; ``explained``, the
    share of each component in the total variance; and ``identity_error``, the
    greatest difference of the covariance of ``whitened`` from the identity.

    Null and empty vectors and those with a null entry take no part, nor do vectors
    of another length than most. Repeated rows each count. A component without
    variance has null values and stays out of ``identity_error``, which is null if
    there is no other. An empty table gives an empty result.
    """
    rows = written(vectors.where(F.size("vector") > 0).where(~F.exists("vector", F.isnull))
                   .select("id", F.col("vector").cast("array<long>").alias("vector")), "vectors")
    sums = (rows.select(F.size("vector").alias("length"), F.posexplode("vector").alias("place", "x"))
            .groupBy("length", "place").agg(F.count("*").alias("n"), F.sum("x").alias("total"))
            .toPandas().sort_values(["n", "length", "place"]))
    schema = ("id {}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, "
              "identity_error double").format(rows.schema["id"].dataType.simpleString())
    if sums.empty:
        return rows.sparkSession.createDataFrame([], schema)
    length = int(sums["length"].iloc[-1])
    sums = sums[sums["length"] == length]
    n, total = int(sums["n"].iloc[0]), sums["total"].to_numpy(np.int64)
    rows, count = rows.where(F.size("vector") == length), min(count, length)

    def from_mean(batch: pd.DataFrame) -> np.ndarray:
        return n * np.stack(batch["vector"]).astype(np.int64) - total

    def products(batch: pd.DataFrame) -> np.ndarray:
        apart = from_mean(batch) / n
        return apart.T @ apart

    covariance = _summed(rows, products, length**2).reshape(length, length) / n
    values, axes = principal_components((covariance + covariance.T) / 2, count)
    flat = values <= length * EPS * max(values[0], 0)
    scaled = axes / np.sqrt(np.where(flat, np.nan, values))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = from_mean(batch)
            exact = (apart.astype(object)**2).sum(axis=1)
            yield pd.DataFrame({"id": batch["id"], "deviation": [Decimal(int(d)) for d in exact],
                                "whitened": list(apart / n @ scaled)})

    kind = schema.split(",")[0]
    white = written(rows.mapInPandas(project, f"{kind}, deviation decimal(38,0), whitened array<double>"),
                    "whitened")
    alive = np.flatnonzero(~flat)

    def own(batch: pd.DataFrame) -> np.ndarray:
        return np.stack(batch["whitened"])[:, alive]

    means = _summed(white, lambda batch: own(batch).sum(axis=0), len(alive)) / n

    def white_products(batch: pd.DataFrame) -> np.ndarray:
        apart = own(batch) - means
        return apart.T @ apart

    spread = _summed(white, white_products, len(alive)**2).reshape(len(alive), -1) / n if len(alive) else None
    error = None if spread is None else float(np.abs(spread - np.eye(len(alive))).max())
    shares = values / np.trace(covariance) if len(alive) else np.zeros(count)
    return white.select(
        "id", F.lit(n).cast("long").alias("n"), "deviation",
        F.transform("whitened", lambda x: F.nanvl(x, F.lit(None))).alias("whitened"),
        F.lit([float(s) for s in shares]).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def whitened_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first eight principal components, one row each, with
    vectors in units of 1/1024 and shifted to positive numbers."""
    vectors = read(spark, folder, "embeddings").where(usable("embedding")).select(
        F.col("vec_id").alias("id"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * SCALE) + SHIFT).alias("vector"))
    white = whiten(vectors)
    return white.select("*", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), "n",
        F.col("deviation").cast("long").alias("deviation"), F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"), "identity_error")
