"""Whitening of vectors along their principal components, found by spectral divide and conquer.

Spark adds up the covariance. The small matrix is then split on the driver: the
polar factor of the matrix minus a shift, from QR-based dynamically weighted
Halley steps, is the matrix's sign. It gives a projector on all components with
more variance than the shift, and both halves are split again until each holds
one component. The components are sent to the tasks, which whiten every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.layout import materialize

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by dynamically weighted Halley steps."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # Lower bound of the smallest singular value, from the triangular factor.
    r = np.linalg.qr(x, mode="r")
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(r))
    except np.linalg.LinAlgError:
        low = EPS
    low = min(max(low, EPS), 1.0)
    for _ in range(40):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a_ = np.sqrt(1 + d) + 0.5 * np.sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)), 0))
        b_ = (a_ - 1) ** 2 / 4
        c_ = a_ + b_ - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c_) * x, np.eye(n)]))
        new = b_ / c_ * x + (a_ - b_ / c_) / np.sqrt(c_) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, low = new, min(low * (a_ + b_ * low**2) / (1 + c_ * low**2), 1.0)
        if moved < 1e-9 and 1 - low < 1e-9:
            break
    return x


def split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the components above and below a shift; None if all are alike."""
    n, size = len(a), np.linalg.norm(a)
    diagonal = np.diag(a)
    spread = np.linalg.norm(a - diagonal.mean() * np.eye(n))
    if spread <= 4 * n * EPS * size:
        return None
    best = None
    # The mean of the variances always has some on both sides; the others share the work more evenly.
    for shift in [np.median(diagonal), diagonal.mean(), *(diagonal.mean() + spread / n * rng.uniform(-0.5, 0.5, 6))]:
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < n:
            continue
        basis = rng.standard_normal((n, rank))
        for _ in range(3):
            basis = np.linalg.qr(projector @ basis)[0]
        full = np.linalg.qr(basis, mode="complete")[0]
        above, below = full[:, :rank], full[:, rank:]
        left = np.linalg.norm(below.T @ a @ above)
        if best is None or left < best[0]:
            best = left, above, below
        if left <= 16 * n * EPS * size:
            break
    return best[1:] if best else None


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances of a covariance matrix in falling order, and the unit components as columns."""
    rng = np.random.default_rng(11)
    todo, done = [(a, np.eye(len(a)))], []
    while todo:
        part, basis = todo.pop()
        halves = split(part, rng) if len(part) > 1 else None
        if halves is None:
            done += [(part[i, i], basis[:, i]) for i in range(len(part))]
        else:
            todo += [((s := h.T @ part @ h) / 2 + s.T / 2, basis @ h) for h in halves]
    order = np.argsort([-e for e, _ in done], kind="stable")
    return np.array([done[i][0] for i in order]), np.array([done[i][1] for i in order]).T.reshape(len(a), -1)


@dataclass
class Whitening:
    """Where vectors are centred, and the directions that they are projected on."""

    n: int
    sums: list[int]
    variances: np.ndarray
    total_variance: float
    directions: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of whole-number vectors, one row each."""
        return centred(x, self.n, self.sums) @ self.directions


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Rows minus the mean, exact up to the last rounding where the numbers allow."""
    whole = np.array([s // n for s in sums])
    return (x - whole) - np.array([s % n / n for s in sums])


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``x``, each component times ``scale`` and rounded down; only vectors that are whole and finite."""
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(F.col("v").isNotNull() & (F.size("v") > 0)).where(finite)
        .select("id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))
    )


def added_products(rows: DataFrame, of) -> np.ndarray:
    """Sum over all rows of the products of ``of(x)`` with itself; every task adds up its own."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            for first in range(0, len(batch), 4096):
                y = of(np.stack(batch["x"].to_numpy()[first : first + 4096]))
                held = y.T @ y if held is None else held + y.T @ y
        if held is not None:
            yield pd.DataFrame({"i": range(len(held)), "row": list(held)})

    parts = rows.select("x").mapInPandas(add, "i int, row array<double>")
    sums = parts.select("i", F.posexplode("row").alias("j", "p")).groupBy("i", "j").agg(F.sum("p").alias("p")).toPandas()
    out = np.zeros((int(sums["i"].max()) + 1,) * 2)
    out[sums["i"], sums["j"]] = sums["p"]
    return out


def fit_whitening(spark: SparkSession, points: DataFrame, components: int) -> Whitening | None:
    """Fit on the distinct ``x`` of ``points``, each counted once; None without points.

    Components without variance are left out, as they can't be scaled to 1.
    """
    distinct, _ = materialize(spark, points.select("x").distinct(), "distinct-vectors")
    sums = (
        distinct.select(F.posexplode("x").alias("i", "c")).groupBy("i")
        .agg(F.sum(F.col("c").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    )
    if not sums:
        return None
    n, totals = sums[0]["n"], [int(r["s"]) for r in sums]
    covariance = added_products(distinct, lambda x: centred(x, n, totals)) / n
    variances, directions = principal_components(covariance)
    kept = int((variances[:components] > len(totals) * EPS * max(variances[0], 0)).sum())
    model = Whitening(n, totals, variances[:kept], float(np.trace(covariance)), directions[:, :kept] / np.sqrt(variances[:kept]))
    if kept:
        model.identity_error = float(np.abs(added_products(distinct, model.apply) / n - np.eye(kept)).max())
    return model


def whiten(
    spark: SparkSession,
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = 4,
    scale: int = 256,
) -> tuple[DataFrame, Whitening | None]:
    """Project every vector on the strongest components, each scaled to variance 1.

    Returns a table with the id column, ``x`` (the vector times ``scale``,
    rounded down to whole numbers, which is what gets whitened) and
    ``whitened`` (array<double>, strongest component first), and the fitted
    model. Equal vectors count once in the fit, so copies don't pull it.

    Vectors that are NULL, empty, or hold NULL or non-finite components are
    left out, as are those whose length is not the most frequent one (of
    equals the smaller). Repeated rows and NULL ids stay. Other columns are
    ignored. An empty table gives an empty table and no model.
    """
    points = whole_vectors(vectors, id_col, vector_col, scale)
    usual = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    points = points.where(F.size("x") == (usual["size"] if usual else 0))
    model = fit_whitening(spark, points, components)

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(x.to_numpy()))) if len(x) else [], dtype=object)

    whitened = project("x") if model else F.expr("cast(array() as array<double>)")
    return points.select(F.col("id").alias(id_col), "x", whitened.alias("whitened")), model
