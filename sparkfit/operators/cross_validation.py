"""Cross-validation of the logistic model's penalty strength.

One model per (fold, strength) is needed.  They are fitted side by side: each Newton step
is one pass over the rows that sums the loss, gradient and Hessian for every model still
moving, so the number of passes is that of the slowest model and not of all together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.session import ship_package

SUMS = "m int, i int, v double"


def _rows(batch, dim: int):
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    y = batch.column("y").to_numpy(zero_copy_only=False)
    return np.hstack([np.ones((len(y), 1)), x]), y, batch.column("fold").to_numpy(zero_copy_only=False)


def _sums(models: dict[int, tuple[int, np.ndarray]], dim: int, held_out: bool):
    """A mapInArrow function: per partition and model, sums over the model's rows.

    On the other folds' rows (fitting): loss, gradient and Hessian.  On the model's own
    fold (``held_out``): loss, correct predictions and rows.
    """

    def run(batches):
        import pyarrow as pa

        k = dim + 1
        size = 3 if held_out else 1 + k + k * k
        total = {m: np.zeros(size) for m in models}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, y, folds = _rows(batch, dim)
            for m, (fold, beta) in models.items():
                mine = (folds == fold) == held_out
                xm, ym = x[mine], y[mine]
                margin = xm @ beta
                loss = np.logaddexp(0.0, (1.0 - 2.0 * ym) * margin).sum()
                if held_out:
                    total[m] += [loss, ((margin > 0) == (ym == 1)).sum(), len(ym)]
                else:
                    p = 0.5 * (1.0 + np.tanh(0.5 * margin))
                    hessian = (xm * (p * (1.0 - p))[:, None]).T @ xm
                    total[m] += np.concatenate([[loss], xm.T @ (p - ym), hessian.ravel()])
        for m, sums in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, m, np.int32)), pa.array(np.arange(size, dtype=np.int32)), pa.array(sums)],
                names=["m", "i", "v"],
            )

    return run


def _gather(data: DataFrame, models: dict, dim: int, held_out: bool = False) -> dict[int, np.ndarray]:
    size = 3 if held_out else 1 + (dim + 1) + (dim + 1) ** 2
    out = {m: np.zeros(size) for m in models}
    sums = data.mapInArrow(_sums(models, dim, held_out), SUMS).groupBy("m", "i").agg(F.sum("v").alias("v"))
    for r in sums.collect():
        out[r["m"]][r["i"]] = r["v"]
    return out


def cross_validate_penalties(
    df: DataFrame, features: Column, label: str, fold: str, strengths: Sequence[float], max_iter: int = 100
) -> list[tuple[float, int, float | None, float | None]]:
    """(C, rows scored, mean log-loss, accuracy) of each strength C over the held-out folds.

    Each model minimises ½‖w‖² + C·Σ log-loss, intercept unpenalised, on the other folds'
    rows and is scored on its own fold.  A fold is left out if the others lack a class; with
    no fold left, both scores are None.  Features and labels must not be NULL.
    """
    ship_package(df.sparkSession)
    data = df.select(
        features.cast("array<double>").alias("x"), F.col(label).cast("double").alias("y"), F.col(fold).alias("fold")
    ).persist()
    try:
        counts = {r["fold"]: (r["n"], r["pos"], r["dim"]) for r in data.groupBy("fold").agg(
            F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"), F.max(F.size("x")).alias("dim")).collect()}
        n, positive = sum(c[0] for c in counts.values()), sum(c[1] for c in counts.values())
        folds = [f for f, (size, pos, _) in sorted(counts.items()) if 0 < positive - pos < n - size]
        if not folds:
            return [(float(c), 0, None, None) for c in strengths]
        dim = max(c[2] for c in counts.values())
        setups = [(f, float(c)) for c in strengths for f in folds]
        betas = _fit_all(data, setups, dim, max_iter)
        scores = _gather(data, {m: (setups[m][0], b) for m, b in enumerate(betas)}, dim, held_out=True)
        out = []
        for c in strengths:
            loss, correct, rows = sum(scores[m] for m, s in enumerate(setups) if s[1] == float(c))
            out.append((float(c), int(rows), float(loss / rows), float(correct / rows)))
        return out
    finally:
        data.unpersist()


def _fit_all(data: DataFrame, setups: list[tuple[int, float]], dim: int, max_iter: int) -> list[np.ndarray]:
    """Newton's method with a halving line search for every (left-out fold, C) at once."""
    k = dim + 1
    penalty = np.diag([0.0] + [1.0] * dim)
    best = [np.zeros(k) for _ in setups]
    trial = {m: np.zeros(k) for m in range(len(setups))}
    state: dict[int, tuple[float, np.ndarray, float, float]] = {}  # value, step, decrement, step length
    for _ in range(max_iter):
        if not trial:
            break
        sums = _gather(data, {m: (setups[m][0], b) for m, b in trial.items()}, dim)
        following = {}
        for m, beta in trial.items():
            c, v = setups[m][1], sums[m]
            value = c * v[0] + 0.5 * float(beta[1:] @ beta[1:])
            if m in state:
                old, step, decrement, length = state[m]
                if value > old - 1e-4 * length * decrement and length > 1e-10:
                    state[m] = (old, step, decrement, length / 2)
                    following[m] = best[m] - length / 2 * step
                    continue
            gradient = c * v[1:1 + k] + penalty @ beta
            step = np.linalg.solve(c * v[1 + k:].reshape(k, k) + penalty, gradient)
            decrement = float(gradient @ step)
            best[m] = beta
            if decrement <= 1e-12 * (1.0 + abs(value)):  # rounding noise exceeds what is left to gain
                best[m] = beta - step
                continue
            state[m] = (value, step, decrement, 1.0)
            following[m] = beta - step
        trial = following
    return best
