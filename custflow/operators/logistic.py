"""L2-penalised logistic regression by Newton's method on Spark.

Objective: sum_i logloss_i + (penalty / 2) * ||w||^2, intercept unpenalised,
features unscaled. Every Newton step is one Spark job whose tasks reduce
their rows to the log-loss, gradient and Hessian partial sums (NumPy on Arrow
batches); only (d+1)^2 + d + 2 numbers per batch leave the executors, and they
are added up by a grouped sum. The objective is strictly convex, so a few
damped Newton steps reach the optimum to machine precision even when the
classes are nearly separable and the columns differ by orders of magnitude.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custflow.session import right_sized, ship_with_tasks, sum_partial_vectors

ship_with_tasks(sys.modules[__name__])


@dataclass
class LogisticFit:
    intercept: float
    weights: np.ndarray
    objective: float
    iterations: int
    gradient_norm: float


def _batch_sums(betas: list[np.ndarray], scale: np.ndarray, batch: pd.DataFrame, at: int) -> np.ndarray:
    """The log-loss of every candidate, then gradient and Hessian of candidate ``at``."""
    x = np.vstack(batch["x"].to_numpy()) / scale if len(batch) else np.zeros((0, len(scale)))
    y = batch["y"].to_numpy(float)
    design = np.hstack([np.ones((len(y), 1)), x])
    all_z = design @ np.stack(betas, axis=1)
    # Taken from the margin, a sure case adds its tiny loss itself, not the rounding of two large numbers.
    losses = np.sum(np.logaddexp(0.0, np.where(y[:, None] > 0, -all_z, all_z)), axis=0)
    z = all_z[:, at]
    # Both probabilities come from their own exponential: 1 - p would round to 0 for sure cases.
    e = np.exp(-np.abs(z))
    small, large = e / (1.0 + e), 1.0 / (1.0 + e)
    p, q = np.where(z > 0, large, small), np.where(z > 0, small, large)
    grad = design.T @ np.where(y > 0, -q, p)
    hess = (design * (p * q)[:, None]).T @ design
    return np.concatenate([losses, grad, hess.ravel()])


def _totals(data: DataFrame, betas: list[np.ndarray], scale: np.ndarray, at: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-losses of all candidates, gradient and Hessian of candidate ``at``, summed in one job.

    Each task adds up its Arrow batches into one vector of partial sums, whose
    length does not depend on the number of customers.
    """
    d, k = len(scale) + 1, len(betas)
    width = k + d + d * d

    def reduce(batches):
        acc = np.zeros(width)
        for batch in batches:
            acc += _batch_sums(betas, scale, batch, at)
        yield pd.DataFrame({"v": [acc.tolist()]})

    total = np.asarray(sum_partial_vectors(data.mapInPandas(reduce, "v array<double>"), width))
    return total[:k], total[k:k + d], total[k + d:].reshape(d, d)


def _newton_step(hess: np.ndarray, grad: np.ndarray) -> np.ndarray:
    """Minus the inverse Hessian times the gradient, solved with every column scaled to curvature 1.

    One very large customer makes all others tiny beside the column's maximum,
    so curvatures differ by many orders of magnitude. Rounding and the small
    ridge then have to be relative to each column, or the step falls short in
    the flat ones and the fit never ends.
    """
    curvature = np.diag(hess)
    unit = 1.0 / np.sqrt(np.where(curvature > 0, curvature, 1.0))
    scaled = hess * np.outer(unit, unit) + 1e-15 * np.eye(len(grad))
    return -unit * np.linalg.solve(scaled, unit * grad)


# Step lengths tried per job. Longer steps help in the exponential-tailed phase
# of nearly separable data, where plain Newton steps grow only linearly.
_STEPS = (16.0, 4.0, 2.0, 1.0, 0.5, 0.25)
# A very large customer that the curvature does not show yet, since it is a sure case,
# may allow only a minute part of a step. Each further try is 20 times shorter.
_SHORTENINGS = 12


def fit_logistic(df: DataFrame, features: str = "features", label: str = "label", penalty: float = 1.0,
                 max_iter: int = 100, tol: float = 1e-12) -> LogisticFit:
    """Minimise sum of log-loss + penalty/2 * ||w||^2 over intercept and weights.

    Damped Newton: each job evaluates the objective at several step lengths
    along the Newton direction; of the steps that pass the sufficient-decrease
    test the one with the lowest objective is taken. The costly Hessian is
    computed in the same job for the length that won last time only, and in a
    job of its own when another length wins.
    """
    data = df.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"))
    stats = data.select(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"),
                        F.max(F.size("x")).alias("d")).first()
    if not stats["n"]:
        raise ValueError("no training rows")
    data = right_sized(data, stats["n"]).persist()
    try:
        d = int(stats["d"])
        col_max = data.select(*[F.max(F.abs(F.col("x")[j])).alias(f"m{j}") for j in range(d)]).first()
        scale = np.array([col_max[f"m{j}"] or 1.0 for j in range(d)], dtype=float)
        scale[scale == 0] = 1.0
        # Penalty on scaled weights w' = w * scale: (penalty/2) * sum (w'_j / scale_j)^2.
        reg = np.concatenate([[0.0], penalty / scale ** 2])
        rate = min(max(stats["pos"] / stats["n"], 1e-6), 1 - 1e-6)
        beta = np.zeros(d + 1)
        beta[0] = np.log(rate / (1 - rate))

        def objective(loss, b):
            return float(loss) + 0.5 * float(np.sum(reg * b * b))

        losses, loss_grad, loss_hess = _totals(data, [beta], scale)
        f = objective(losses[0], beta)
        likely = _STEPS.index(1.0)
        it, gnorm, converged = 0, float("inf"), False
        for it in range(1, max_iter + 1):
            grad = loss_grad + reg * beta
            hess = loss_hess + np.diag(reg)
            gnorm = float(np.max(np.abs(grad)))
            step = _newton_step(hess, grad)
            decrement = float(-grad @ step)
            if decrement / 2.0 <= tol * max(1.0, abs(f)):
                # Inside the quadratic region: one more full step reaches machine precision.
                beta, converged = beta + step, True
                break
            steps, chosen = _STEPS, None
            for _ in range(_SHORTENINGS):
                cands = [beta + t * step for t in steps]
                losses, loss_grad, loss_hess = _totals(data, cands, scale, likely)
                vals = [objective(v, c) for v, c in zip(losses, cands)]
                ok = [k for k, (t, fv) in enumerate(zip(steps, vals)) if fv <= f - 1e-4 * t * decrement]
                if ok:
                    chosen = min(ok, key=lambda i: vals[i])
                    break
                steps = tuple(t * 0.05 for t in steps)
            if chosen is None:
                break
            beta, f = cands[chosen], vals[chosen]
            if chosen != likely:
                _, loss_grad, loss_hess = _totals(data, [beta], scale)
                likely = chosen
        if not converged:
            raise RuntimeError(f"logistic regression did not converge in {it} steps (gradient {gnorm:.3g})")
        weights = beta[1:] / scale
        return LogisticFit(float(beta[0]), weights, f, it, gnorm)
    finally:
        data.unpersist()
