"""Tabular models: least squares, L2 logistic regression and k-means.

Fitting is distributed: least squares runs MLlib's normal-equation solver (one pass of
cross-product sums), logistic regression is Newton's method whose gradient and Hessian
are summed per partition on the executors, and k-means is Lloyd's algorithm written as
one grouped aggregation per round.  Only the fitted
parameters, a few numbers per feature, reach the driver.  Models score rows with plain
column expressions, so prediction is a narrow projection inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.functions import require_columns
from sparkfit.session import ship_package


def _features_array(cols: Sequence[str | Column]) -> Column:
    return F.array(*[F.col(c).cast("double") if isinstance(c, str) else c.cast("double") for c in cols])


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Σ weights[i] · values[i] for an array column, as one built-in expression."""
    terms = [F.element_at(values, i + 1) * F.lit(float(w)) for i, w in enumerate(weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


# ---------------------------------------------------------------- linear models
@dataclass
class LinearModel:
    """intercept + Σ coefficient · feature; ``terms`` names the features in order."""

    terms: list[str]
    intercept: float
    coefficients: list[float]

    def margin(self, features: Column) -> Column:
        return F.lit(self.intercept) + dot(features, self.coefficients)

    def table(self, spark) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + [
            (t, float(c)) for t, c in zip(self.terms, self.coefficients)
        ]
        return spark.createDataFrame(rows, "term string, coefficient double")


def linear_regression_fit(df: DataFrame, features: Column, label: str, terms: Sequence[str]) -> LinearModel:
    """Ordinary least squares with an intercept and no penalty.

    ``features`` is an array<double> column.  One pass finds the means and one sums the
    centred cross-products on the executors; the driver solves the small system.  Of
    several minimisers, the coefficients with the least norm are returned.
    """
    k = len(terms)
    data = df.select(*[features[i].alias(f"x{i}") for i in range(k)], F.col(label).cast("double").alias(f"x{k}"))
    means = [v or 0.0 for v in data.agg(*[F.avg(f"x{i}") for i in range(k + 1)]).first()]
    centred = [F.col(f"x{i}") - F.lit(m) for i, m in enumerate(means)]
    places = [(i, j) for i in range(k) for j in range(i, k + 1)]
    sums = data.agg(*[F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i, j in places]).first()
    products = np.zeros((k, k + 1))
    for (i, j), v in zip(places, sums):
        products[i, j] = v or 0.0
        if j < k:
            products[j, i] = v or 0.0
    left, right = products[:, :k], products[:, k]
    scale = np.sqrt(np.where(np.diag(left) > 0, np.diag(left), 1.0))
    scaled = left / scale[:, None] / scale
    if np.linalg.matrix_rank(scaled, tol=1e-10, hermitian=True) == k:
        coefficients = np.linalg.solve(scaled, right / scale) / scale
    else:
        coefficients = np.linalg.pinv(left, rcond=1e-12, hermitian=True) @ right
    intercept = means[k] - float(coefficients @ np.array(means[:k]))
    return LinearModel(list(terms), intercept, [float(c) for c in coefficients])


def _logistic_partials(beta: np.ndarray, c: float, dim: int):
    """A mapInArrow function: per partition, C·(loss, gradient, Hessian) at ``beta``.

    Emits one (i, v) row per entry: i = 0 is the loss, 1..d+1 the gradient, then the
    (d+1)² Hessian entries; the intercept is coordinate 0.
    """

    def run(batches):
        import pyarrow as pa

        size = 1 + (dim + 1) + (dim + 1) ** 2
        acc = np.zeros(size)
        for b in batches:
            if b.num_rows == 0:
                continue
            x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            y = b.column("y").to_numpy(zero_copy_only=False).astype(float)
            xa = np.hstack([np.ones((x.shape[0], 1)), x])
            m = xa @ beta
            s = 2.0 * y - 1.0
            z = -s * m
            loss = np.where(z > 0, z + np.log1p(np.exp(-z)), np.log1p(np.exp(z))).sum()
            p = 0.5 * (1.0 + np.tanh(0.5 * m))
            grad = xa.T @ (p - y)
            hess = (xa * (p * (1.0 - p))[:, None]).T @ xa
            acc += c * np.concatenate([[loss], grad, hess.ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size, dtype=np.int32)), pa.array(acc)], names=["i", "v"]
        )

    return run


def logistic_regression_fit(
    df: DataFrame, features: Column, label: str, terms: Sequence[str], c: float = 1.0,
    max_iter: int = 100, tol: float = 1e-12,
) -> LinearModel:
    """Binary logistic regression minimising ½‖w‖² + C·Σ log-loss, intercept unpenalised.

    Newton's method with a backtracking line search.  Each evaluation is one pass: every
    partition sums the loss, gradient and Hessian of its rows with NumPy on Arrow
    batches, and a grouped sum over the (d+1)² + d + 2 entries combines the partitions.
    Only those sums reach the driver, which solves the (d+1)-sized Newton system.  The
    objective is strictly convex, so the optimum is unique; features are used unscaled.
    """
    ship_package(df.sparkSession)
    data = df.select(features.cast("array<double>").alias("x"), F.col(label).cast("double").alias("y"))
    data = data.persist()
    try:
        dim = data.select(F.max(F.size("x"))).first()[0]
        if dim is None:
            raise ValueError("no training rows")
        k = dim + 1
        penalty = np.eye(k)
        penalty[0, 0] = 0.0

        def evaluate(beta):
            parts = data.mapInArrow(_logistic_partials(beta, c, dim), "i int, v double")
            got = parts.groupBy("i").agg(F.sum("v").alias("v")).collect()
            v = np.zeros(1 + k + k * k)
            for r in got:
                v[r["i"]] = r["v"]
            w = beta.copy()
            w[0] = 0.0
            f = v[0] + 0.5 * float(w @ w)
            g = v[1:1 + k] + w
            h = v[1 + k:].reshape(k, k) + penalty
            return f, g, h

        beta = np.zeros(k)
        f, g, h = evaluate(beta)
        for _ in range(max_iter):
            step = np.linalg.solve(h, g)
            if float(g @ step) <= 1e-12 * (1.0 + abs(f)):  # rounding noise exceeds what is left to gain
                beta = beta - step
                break
            t = 1.0
            while True:
                cand = beta - t * step
                f2, g2, h2 = evaluate(cand)
                if f2 <= f - 1e-4 * t * float(g @ step) or t < 1e-12:
                    break
                t *= 0.5
            moved = np.max(np.abs(cand - beta))
            beta, f, g, h = cand, f2, g2, h2
            if moved <= tol * (1.0 + np.max(np.abs(beta))):
                break
        return LinearModel(list(terms), float(beta[0]), [float(v) for v in beta[1:]])
    finally:
        data.unpersist()


def logistic_scores(model: LinearModel, features: Column) -> tuple[Column, Column]:
    """(probability of class 1, predicted class) for rows with the given feature array."""
    margin = model.margin(features)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return prob, F.when(margin > 0, 1).otherwise(0).cast("int")


# ---------------------------------------------------------------- k-means
@dataclass
class KMeansModel:
    centres: list[list[float]]
    sizes: list[int]
    rounds: int

    def assign(self, features: Column) -> tuple[Column, Column]:
        """(cluster, distance): the nearest centre, the lower number winning a tie."""
        return nearest_centre(features, self.centres)

    def table(self, spark) -> DataFrame:
        rows = [(i, [float(v) for v in c], int(n)) for i, (c, n) in enumerate(zip(self.centres, self.sizes))]
        return spark.createDataFrame(rows, "cluster int, centre array<double>, n_members bigint")


def _sq_dist(features: Column, centre: Sequence[float]) -> Column:
    terms = [(F.element_at(features, i + 1) - F.lit(float(v))) ** 2 for i, v in enumerate(centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(cluster, distance) of the nearest centre; the lower cluster number wins a tie.

    The centres enter as one array literal, so successive rounds of k-means differ only
    in that value and reuse the same compiled expression.
    """
    lit = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    d2 = F.transform(
        lit,
        lambda c: F.aggregate(F.zip_with(features, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v),
    )
    best = F.array_min(d2)
    return (F.array_position(d2, best) - 1).cast("int"), F.sqrt(best)


def _unit_hash(seed: int, salt: int, cols: Sequence[Column]) -> Column:
    """A number in (0, 1) fixed by the row's values, the seed and a salt."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def kmeans_fit(
    df: DataFrame, features: Column, k: int, seed: int = 42, max_rounds: int = 300,
    row_id: Sequence[Column] = (),
) -> KMeansModel:
    """Lloyd's k-means with Euclidean distance, started by k-means++ seeding.

    Seeding picks each next centre with probability proportional to the squared distance
    to the chosen ones, using the weighted-sampling key u^(1/w) where u is a hash of the
    row, the seed and the round.  The pick is the row with the largest key, found by one
    aggregation, so the start (and hence the result) depends on the data and the seed,
    not on partitioning.  Each Lloyd round is one grouped aggregation of coordinate sums
    per cluster; rounds stop when no centre moves, which is a fixed point: every row's
    nearest centre is the mean of the rows assigned to it.
    """
    pts = df.select(features.alias("x"), *[c.alias(f"_id{i}") for i, c in enumerate(row_id)]).persist()
    try:
        ids = [F.col(f"_id{i}") for i in range(len(row_id))] + [F.col("x")]
        dim = pts.select(F.max(F.size("x"))).first()[0]
        if dim is None:
            raise ValueError("no rows to cluster")
        first = pts.select(F.max_by("x", _unit_hash(seed, 0, ids))).first()[0]
        centres = [list(first)]
        for r in range(1, k):
            w = F.least(*[_sq_dist(F.col("x"), c) for c in centres]) if len(centres) > 1 else _sq_dist(F.col("x"), centres[0])
            key = F.when(w > 0, F.log(_unit_hash(seed, r, ids)) / w)
            nxt = pts.select(F.max_by("x", key)).first()[0]
            if nxt is None:
                break  # fewer distinct points than clusters
            centres.append(list(nxt))
        sizes: list[int] = []
        for rnd in range(1, max_rounds + 1):
            cluster, _ = nearest_centre(F.col("x"), centres)
            agg = (
                pts.select(cluster.alias("c"), "x")
                .groupBy("c")
                .agg(
                    F.count(F.lit(1)).alias("n"),
                    *[F.sum(F.element_at("x", j + 1)).alias(f"s{j}") for j in range(dim)],
                )
                .collect()
            )
            new = [list(c) for c in centres]
            sizes = [0] * len(centres)
            for row in agg:
                sizes[row["c"]] = row["n"]
                new[row["c"]] = [row[f"s{j}"] / row["n"] for j in range(dim)]
            moved = any(
                abs(a - b) > 1e-12 * (1.0 + abs(b)) for c0, c1 in zip(centres, new) for a, b in zip(c0, c1)
            )
            centres = new
            if not moved:
                return KMeansModel(centres, sizes, rnd)
        return KMeansModel(centres, sizes, max_rounds)
    finally:
        pts.unpersist()


def feature_array(df: DataFrame, cols: Sequence[str]) -> Column:
    """An array<double> of the named columns, after checking they exist."""
    require_columns(df, cols)
    return _features_array(cols)
