"""Dense NumPy elastic-net solvers that run inside a task on one model's moments."""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

from panelcast.models.moments import Moments

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A feature enters the active set only if its gradient exceeds the L1 penalty by this fraction of max(|xty|).
ENTRY_TOLERANCE = 1e-11
# Minimum ridge penalty, as a fraction of a feature's variance. Keeps the system solvable with collinear features.
RIDGE_FLOOR = 1e-13
MAX_STEPS_PER_FEATURE = 100
MAX_SWEEPS = 5000


def _minimize_active_set(
    hessian: np.ndarray,
    xty: np.ndarray,
    l1: np.ndarray,
    warm_start: np.ndarray,
    positive: bool,
) -> np.ndarray:
    """Minimise ``w'Hw/2 - xty'w + l1*|w|`` exactly, for a batch of problems.

    This is an active-set method (Osborne, Presnell and Turlach, 2000). With the signs of the weights
    fixed, the problem is a linear system. Each iteration steps towards its solution and drops the first
    weight that reaches zero. After a full step, the inactive feature with the largest KKT violation
    enters the active set, until no violations remain.
    """
    weights = warm_start.copy()
    signs = np.sign(warm_start)
    identity = np.eye(xty.shape[1])
    threshold = l1 + ENTRY_TOLERANCE * np.abs(xty).max(axis=1)
    pending = np.arange(len(xty))
    for _ in range(MAX_STEPS_PER_FEATURE * len(identity)):
        h = hessian[pending]
        w = weights[pending]
        s = signs[pending]
        batch_idx = np.arange(len(pending))
        active = s != 0
        system = np.where(active[:, :, None] & active[:, None, :], h, identity)
        target = np.linalg.solve(
            system,
            np.where(active, xty[pending] - l1[pending, None] * s, 0.0)[..., None],
        )[..., 0]

        step_to_zero = np.divide(
            w, w - target, out=np.full_like(w, np.inf), where=target * s < 0
        )
        leaving = step_to_zero.argmin(axis=1)
        blocked = np.isfinite(step_to_zero[batch_idx, leaving])
        w += np.minimum(step_to_zero[batch_idx, leaving], 1.0)[:, None] * (target - w)
        w[blocked, leaving[blocked]] = s[blocked, leaving[blocked]] = 0.0

        neg_gradient = xty[pending] - (h @ w[..., None])[..., 0]
        entry_scores = np.where(
            active, 0.0, neg_gradient if positive else np.abs(neg_gradient)
        )
        entering = entry_scores.argmax(axis=1)
        can_enter = ~blocked & (entry_scores[batch_idx, entering] > threshold[pending])
        s[can_enter, entering[can_enter]] = np.sign(
            neg_gradient[can_enter, entering[can_enter]]
        )

        weights[pending], signs[pending] = w, s
        pending = pending[blocked | can_enter]
        if not len(pending):
            return weights
    raise ArithmeticError("the elastic net did not converge")


def build_normal_equations(
    moments: Moments, intercept: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix ``X'X / n`` and the vector ``X'y / n``, centred if there is an intercept."""
    products = moments.scatter / moments.n
    if not intercept:
        products = products + np.outer(moments.mean, moments.mean)
    return products[:-1, :-1], products[:-1, -1]


def solve_paths(
    samples: Sequence[Moments],
    l1_ratios: np.ndarray,
    penalties: np.ndarray,
    intercept: bool,
    positive: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit every sample at every ``penalties[ratio, step]``, warm-starting each step from the previous one.

    Returns the intercepts and the weights, both indexed by sample, ratio and step.
    """
    n_ratios, n_steps = penalties.shape
    equations = [build_normal_equations(sample, intercept) for sample in samples]
    gram, xty = (
        np.repeat(np.array(part), n_ratios, axis=0) for part in zip(*equations)
    )
    ratio = np.tile(l1_ratios, len(samples))
    penalty = np.tile(penalties, (len(samples), 1))
    identity = np.eye(xty.shape[1])

    path = [np.zeros_like(xty)]
    for step in range(n_steps):
        ridge = (
            np.maximum(
                (penalty[:, step] * (1 - ratio))[:, None, None], RIDGE_FLOOR * gram
            )
            * identity
        )
        path.append(
            _minimize_active_set(
                gram + ridge, xty, penalty[:, step] * ratio, path[-1], positive
            )
        )
    weights = np.stack(path[1:], axis=1).reshape(len(samples), n_ratios, n_steps, -1)

    intercepts = np.array(
        [sample.mean[-1] - w @ sample.mean[:-1] for sample, w in zip(samples, weights)]
    )
    return (intercepts if intercept else np.zeros_like(intercepts)), weights


def compute_kkt_violations(
    neg_gradient: np.ndarray, weights: np.ndarray, l1: np.ndarray | float
) -> np.ndarray:
    """Return each weight's KKT violation, given the negative gradient of the objective without its L1 term."""
    return np.where(
        weights == 0,
        np.abs(neg_gradient) - l1,
        np.abs(neg_gradient - l1 * np.sign(weights)),
    )


def minimize_coordinate_descent(
    hessian: np.ndarray,
    xty: np.ndarray,
    l1: float,
    warm_start: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise ``w'Hw/2 - xty'w + l1*|w|`` for one problem with too many features for the active-set method.

    A sweep of coordinate descent determines most signs. Solving the linear system for those signs gives a Newton
    direction, and a line search picks the best step along it, clipping weights that would change sign to zero.
    """
    weights = warm_start.copy()
    curvatures = hessian.diagonal()
    for _ in range(MAX_SWEEPS):
        neg_gradient = xty - hessian @ weights
        if (
            compute_kkt_violations(neg_gradient, weights, l1).max(initial=0)
            <= tolerance
        ):
            return weights
        for feature, curvature in enumerate(curvatures):
            partial_xty = neg_gradient[feature] + curvature * weights[feature]
            new_weight = (
                max(partial_xty - l1, 0.0) + min(partial_xty + l1, 0.0)
            ) / curvature
            if new_weight != weights[feature]:
                neg_gradient -= (new_weight - weights[feature]) * hessian[feature]
                weights[feature] = new_weight

        active = np.flatnonzero(weights)
        system = hessian[np.ix_(active, active)]
        signs = np.sign(weights[active])
        descent = neg_gradient[active] - l1 * signs
        direction = np.linalg.solve(system, descent)
        shrinking = direction * signs < 0
        step_sizes = np.append(
            0.5 ** np.arange(10),
            (-weights[active][shrinking] / direction[shrinking]).min(initial=1),
        )
        candidates = weights[active] + np.outer(step_sizes, direction)
        candidates[candidates * signs <= 0] = 0.0
        deltas = candidates - weights[active]
        weights[active] = candidates[
            ((deltas @ system / 2 - descent) * deltas).sum(axis=1).argmin()
        ]
    raise ArithmeticError("the elastic net did not converge")
