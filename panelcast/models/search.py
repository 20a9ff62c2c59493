"""Penalty grid search and refitting from one model's per-fold moments, run inside a single task."""

import operator
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import cloudpickle

from panelcast.models.linear import ALL_FOLDS
from panelcast.models.moments import Moments
from panelcast.models.solver import build_normal_equations, solve_paths

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Default L1/L2 mixing ratios for the grid search.
L1_RATIOS = (0.01, 0.05, 0.1, 0.3, 0.5, 0.7, 0.9, 0.99)
MIN_PENALTY_UPPER_BOUND = 1e-15

FoldMoments = dict[int, Moments]


def _sum_moments(partials: Iterable[Moments]) -> Moments:
    return reduce(operator.add, partials)


def _leave_one_fold_out_moments(folds: FoldMoments) -> FoldMoments:
    """Return the training moments for each held-out fold. Summing only the other folds prevents label leakage."""
    if len(folds) < 2:
        return {}
    return {
        held_out: _sum_moments(part for fold, part in folds.items() if fold != held_out)
        for held_out in folds
    }


def _compute_prediction_moments(
    moments: Moments, intercept: float, weights: np.ndarray
) -> Moments:
    """Project feature and label moments to the joint moments of a linear model's predictions and the label."""
    projection = np.array([[*weights, 0.0], [*np.zeros_like(weights), 1.0]])
    return Moments(
        moments.n,
        projection @ moments.mean + [intercept, 0.0],
        projection @ moments.scatter @ projection.T,
    )


def _sums_of_squares(prediction_moments: Moments) -> dict[str, float]:
    (f_ss, cross), (_, y_ss) = prediction_moments.scatter
    bias = prediction_moments.mean[0] - prediction_moments.mean[1]
    sse = max(f_ss - 2 * cross + y_ss, 0.0) + prediction_moments.n * bias**2
    return {"sse": sse, "y_ss": y_ss, "f_ss": max(f_ss, 0.0), "cross": cross}


def mean_squared_error(moments: Moments, fit: dict) -> float:
    """Return the MSE of a model from ``ElasticNet.refits`` on the sample summarised by ``moments``."""
    weights = np.array([coef for _, coef in fit["coef"]])
    return (
        _sums_of_squares(
            _compute_prediction_moments(moments, fit["intercept"], weights)
        )["sse"]
        / moments.n
    )


def summarize_forecasts(moments: Moments | None, coef: np.ndarray | None) -> dict:
    """Summarise a model's forecasts on a labelled sample, in the format used by ``operators.scoring``.

    ``coef`` has the intercept first; if it is ``None``, every forecast is treated as 0. An empty sample returns only
    the counts.
    """
    n = moments.n if moments else 0
    counts = {
        "n_seen": n,
        "n_rows": n,
        "n_forecast": 0 if coef is None else n,
        "weight": float(n),
    }
    if not moments:
        return counts
    coef = np.zeros_like(moments.mean) if coef is None else coef
    prediction_moments = _compute_prediction_moments(moments, coef[0], coef[1:])
    return (
        counts
        | dict(zip(("f_mean", "y_mean"), prediction_moments.mean))
        | _sums_of_squares(prediction_moments)
    )


@dataclass(frozen=True)
class ElasticNet:
    """Model constraints and hyperparameter grid for an elastic net.

    For each L1 ratio, the grid has ``n_penalties`` log-spaced penalties that decrease over ``decades``
    powers of ten, starting at the smallest penalty that sets every coefficient to zero.
    """

    l1_ratios: Sequence[float] = L1_RATIOS
    n_penalties: int = 100
    decades: float = 3.0
    intercept: bool = True
    positive: bool = False

    def penalties(self, xty: np.ndarray) -> np.ndarray:
        """Return the penalty grid, indexed by L1 ratio and step. ``xty`` holds the mean feature-label products."""
        max_penalties = np.maximum(
            np.abs(xty).max(initial=0) / np.array(self.l1_ratios),
            MIN_PENALTY_UPPER_BOUND,
        )
        return np.outer(max_penalties, np.logspace(0, -self.decades, self.n_penalties))

    def surface(
        self, folds: FoldMoments, train_sets: FoldMoments | None = None
    ) -> Iterator[dict]:
        """Yield each grid point with ``cv_mse``, the unweighted mean of the per-fold validation errors.

        ``train_sets`` maps each validation fold to its training moments, and defaults to leave-one-fold-out.
        Nothing is yielded with fewer than two validation folds.
        """
        train_sets = (
            _leave_one_fold_out_moments(folds) if train_sets is None else train_sets
        )
        if len(train_sets) < 2:
            return
        ratios = np.array(self.l1_ratios)
        _, xty = build_normal_equations(_sum_moments(folds.values()), self.intercept)
        penalties = self.penalties(xty)
        paths = solve_paths(
            list(train_sets.values()), ratios, penalties, self.intercept, self.positive
        )

        fold_errors = []
        for held_out, intercepts, weights in zip(map(folds.get, train_sets), *paths):
            residual_coef = np.concatenate(
                [-weights, np.ones((*penalties.shape, 1))], axis=-1
            )
            variance = ((residual_coef @ held_out.scatter) * residual_coef).sum(
                axis=-1
            ) / held_out.n
            fold_errors.append(
                np.maximum(variance, 0.0)
                + (residual_coef @ held_out.mean - intercepts) ** 2
            )
        for (ratio, step), cv_mse in np.ndenumerate(np.mean(fold_errors, axis=0)):
            yield {
                "l1_ratio": ratios[ratio],
                "grid_step": step,
                "penalty": penalties[ratio, step],
                "cv_mse": cv_mse,
            }

    def refits(
        self,
        features: list[str],
        folds: FoldMoments,
        params: dict,
        train_sets: FoldMoments | None = None,
    ) -> Iterator[dict]:
        """Yield fits at one ``l1_ratio`` and ``penalty``: the full-data model with metrics, then one per held-out fold."""
        train_sets = (
            _leave_one_fold_out_moments(folds) if train_sets is None else train_sets
        )
        samples = {ALL_FOLDS: _sum_moments(folds.values())} | train_sets
        grid = np.array([params["l1_ratio"]]), np.array([[params["penalty"]]])
        intercepts, weights = solve_paths(
            list(samples.values()), *grid, self.intercept, self.positive
        )
        models = dict(zip(samples, zip(intercepts[:, 0, 0], weights[:, 0, 0])))

        metrics = {
            "train": _sums_of_squares(
                _compute_prediction_moments(samples[ALL_FOLDS], *models[ALL_FOLDS])
            )
        }
        if train_sets:
            metrics["cv"] = _sums_of_squares(
                _sum_moments(
                    _compute_prediction_moments(folds[fold], *models[fold])
                    for fold in train_sets
                )
            )
        for fold, (intercept, coef) in models.items():
            model = {
                "fold": fold,
                "n_rows": samples[fold].n,
                "intercept": intercept,
                "coef": list(zip(features, coef)),
            }
            yield params | model | (metrics if fold == ALL_FOLDS else {})
