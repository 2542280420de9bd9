"""Logistic regression of mortality on binary features, with an L2 penalty except on the intercept.

MLlib's solver divides features by their standard deviation, which inflates the penalty on rare
ones: it needs hundreds of passes here, and more as the patient count grows. Preconditioned with
the Hessian diagonal instead, the same optimizer converges in a few dozen passes at any size.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, lit, nanvl

from carekin.operators.features import explode_features
from carekin.operators.joins import lookup_join

MAX_PASSES = 500
_LBFGS_HISTORY_SIZE = 8


class Model(NamedTuple):
    weights: np.ndarray
    intercept: float


def fit(
    rows: DataFrame, features: int, penalty: float, accuracy: float = 1e-3
) -> Model:
    """Fit a model that minimizes mean log loss plus ``penalty`` times the sum of squared weights.

    ``rows`` has each patient's feature ``indices`` and the label ``dead``. With a single class the
    intercept is infinite, so that class is always predicted; with no rows it is NaN, and
    predictions are null. Optimization stops when the gradient norm shows that the weights are
    within about ``accuracy`` of the optimum.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, not {penalty}")
    patients, deaths = rows.selectExpr("count(*)", "count_if(dead = 1)").first()
    if not patients:
        return Model(np.zeros(features), math.nan)
    if deaths in (0, patients):
        return Model(np.zeros(features), math.inf if deaths else -math.inf)

    # Model the intercept as the weight of an extra constant feature.
    rows = rows.selectExpr(f"array_append(indices, {features}) AS indices", "dead")
    ridge = np.append(np.full(features, 2 * penalty), 0)
    base_rate = deaths / patients
    initial_weights = np.append(
        np.zeros(features), math.log(base_rate / (1 - base_rate))
    )
    feature_counts = _sum_by_index(
        rows.selectExpr("explode(indices) AS index", "1D AS value"), features + 1
    )
    hessian_diag = base_rate * (1 - base_rate) * feature_counts / patients + ridge
    loss_fn = partial(_loss_and_gradient, rows, patients, ridge)
    solution = _minimize(
        loss_fn, initial_weights, hessian_diag, slope=2 * penalty * accuracy
    )
    return Model(solution[:-1], float(solution[-1]))


def predict(sets: DataFrame, weights: DataFrame, intercept: float) -> DataFrame:
    """Replace ``features`` with a ``probability``. Features not in ``weights`` have weight 0."""
    group_cols = [name for name in sets.columns if name != "features"]
    terms = lookup_join(
        explode_features(sets), weights.select("feature", "weight"), "feature", "left"
    )
    margin = expr("coalesce(sum(weight), 0)") + lit(intercept)
    return terms.groupBy(*group_cols).agg(probability(margin).alias("probability"))


def probability(margin: Column) -> Column:
    return nanvl(1 / (1 + exp(-margin)), lit(None))


def _loss_and_gradient(
    rows: DataFrame, patients: int, ridge: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient in a single pass over the rows."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights) + 1)
        for batch in batches:
            feature_idx = batch["indices"].flatten().to_numpy()
            labels = batch["dead"].to_numpy()
            row_idx = batch["indices"].value_parent_indices().to_numpy()
            margins = np.bincount(row_idx, weights[feature_idx])
            np.add.at(
                sums, feature_idx, (0.5 + 0.5 * np.tanh(margins / 2) - labels)[row_idx]
            )
            sums[-1] += (np.logaddexp(0, margins) - labels * margins).sum()
        # Round to fixed point so that the total doesn't depend on the order partitions are added.
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch(
            {"index": nonzero, "value": np.rint(sums[nonzero] * 2**30) / 2**30}
        )

    partials = rows.mapInArrow(aggregate_partition, "index BIGINT, value DOUBLE")
    means = _sum_by_index(partials, len(weights) + 1) / patients
    return means[-1] + weights @ (ridge * weights) / 2, means[:-1] + ridge * weights


def _sum_by_index(df: DataFrame, length: int) -> np.ndarray:
    indices, sums = df.groupBy("index").sum("value").toArrow().columns
    return np.bincount(indices.to_numpy(), sums.to_numpy(), length)


def _minimize(
    loss_fn: Callable, x: np.ndarray, hessian_diag: np.ndarray, slope: float
) -> np.ndarray:
    """Run L-BFGS from ``x`` until the gradient norm is at most ``slope``."""
    (loss, gradient), history, step_size = (
        loss_fn(x),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(MAX_PASSES):
        if np.linalg.norm(gradient) <= slope:
            return x
        step = -step_size * _lbfgs_direction(gradient, list(history), hessian_diag)
        new_loss, new_gradient = loss_fn(x + step)
        if new_loss > loss + 1e-4 * gradient @ step:
            step_size /= 4
        else:
            grad_diff = new_gradient - gradient
            history.append((step, grad_diff))
            hessian_diag = (
                hessian_diag
                * (grad_diff @ (grad_diff / hessian_diag))
                / (step @ grad_diff)
            )
            x = x + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
    raise RuntimeError(f"the logistic model didn't converge in {MAX_PASSES} passes")


def _lbfgs_direction(
    gradient: np.ndarray, history: list, hessian_diag: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the L-BFGS inverse Hessian approximation (two-loop recursion)."""
    if not history:
        return gradient / hessian_diag
    step, grad_diff = history[-1]
    alpha = step @ gradient / (step @ grad_diff)
    direction = _lbfgs_direction(
        gradient - alpha * grad_diff, history[:-1], hessian_diag
    )
    return direction + step * (alpha - grad_diff @ direction / (step @ grad_diff))
