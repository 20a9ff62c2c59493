"""Incremental eigendecomposition of a scatter matrix using rank-one updates, without forming the matrix.

Updates follow Bunch, Nielsen and Sorensen (1978): unaffected eigenpairs are removed by *deflation*, and the
remaining eigenvalues are the roots of a secular equation. Eigenvectors are computed following Gu and Eisenstat
(1994), so they stay orthogonal even when the roots are tightly clustered.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 200
# Solve for roots in batches of about this many pole-to-root gaps, so each batch fits in the CPU cache.
_GAP_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Spectrum:
    """The ``mean`` of ``n`` rows and their scatter matrix's eigenpairs: ascending ``values``, column ``vectors``."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> "Spectrum":
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    @property
    def directions(self) -> np.ndarray:
        """Row vectors whose outer products sum to the scatter matrix."""
        return (self.vectors * np.sqrt(self.values)).T

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        """Return the spectrum updated with a block of rows."""
        return self.with_blocks([rows])

    def with_blocks(self, blocks: Iterable[np.ndarray]) -> "Spectrum":
        """Return the spectrum updated with one or more blocks of rows, holding one block in memory at a time.

        The centred rows are first reduced by QR decomposition, which preserves their scatter matrix and leaves at most
        one row per dimension. The number of rank-one updates is therefore bounded regardless of the input size.
        """
        n = 0
        mean = np.zeros_like(self.mean)
        directions = np.zeros((0, len(self.mean)))
        for rows in blocks:
            # Shift by the first row so that identical rows have a scatter of exactly 0.
            centred = rows - rows[0]
            offset = centred.mean(axis=0)
            centred -= offset
            n, mean, mean_correction = merge_means(n, mean, len(rows), rows[0] + offset)
            directions = np.linalg.qr(
                np.vstack(
                    [directions, np.linalg.qr(centred, mode="r"), mean_correction]
                ),
                mode="r",
            )
        return self._joined(n, mean, directions)

    def __add__(self, other: "Spectrum") -> "Spectrum":
        """Merge two spectra by applying one rank-one update per eigenpair of ``other``."""
        return self._joined(other.n, other.mean, other.directions) if self.n else other

    def _joined(self, n: int, mean: np.ndarray, directions: np.ndarray) -> "Spectrum":
        n, mean, mean_correction = merge_means(self.n, self.mean, n, mean)
        values, vectors = self.values, self.vectors
        for direction in (*directions, mean_correction):
            values, vectors = rank_one_update(values, vectors, direction)
        return Spectrum(n, mean, values, vectors)


def merge_means(
    n: int, mean: np.ndarray, other_n: int, other_mean: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return two groups' combined count and mean, and the vector whose outer product is the between-group scatter."""
    total, delta = n + other_n, other_mean - mean
    return total, mean + delta * (other_n / total), delta * np.sqrt(n * other_n / total)


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs after adding the outer product of ``direction``. Values are ascending and non-negative."""
    values, vectors, z = values.copy(), vectors.copy(order="F"), direction @ vectors
    active = _deflate(values, vectors, z)
    if not len(active):
        return values, vectors
    scale = max(values[-1], z @ z)
    poles, z = values[active], z[active]
    pole_diffs = poles - poles[:, None]
    pole_diffs /= scale
    gaps = np.empty_like(pole_diffs)
    batch_size = max(_GAP_BATCH_SIZE // len(poles), 1)
    for root_indices in np.split(
        np.arange(len(poles)), range(batch_size, len(poles), batch_size)
    ):
        gaps[root_indices] = _solve_secular_equation(
            pole_diffs, z * z / scale, root_indices
        )
    values[active] = poles - scale * gaps.diagonal()

    # Recompute the weights so that the computed roots are exact (Gu and Eisenstat).
    np.fill_diagonal(pole_diffs, 1)
    z_hat = np.copysign(
        np.sqrt(np.abs(np.divide(gaps, pole_diffs, out=pole_diffs).prod(axis=0))), z
    )
    rotation = np.divide(z_hat, gaps, out=gaps)
    rotation /= np.sqrt(np.einsum("ij,ij->i", rotation, rotation))[:, None]
    vectors.T[active] = rotation @ vectors.T[active]
    order = values.argsort(kind="stable")
    return values[order], vectors.T[order].T


def _deflate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the indices of non-deflated eigenpairs. In-place Givens rotations zero all but one ``z`` entry per tie."""
    tolerance = 8 * _EPSILON * max(values[-1], z @ z)
    active = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tolerance)
    ties = np.flatnonzero(np.diff(values[active]) <= tolerance)
    for lower, upper in zip(active[ties], active[ties + 1]):
        norm = np.hypot(z[lower], z[upper])
        sine, cosine = z[lower] / norm, z[upper] / norm
        vectors[:, [lower, upper]] = vectors[:, [lower, upper]] @ [
            [cosine, sine],
            [-sine, cosine],
        ]
        z[lower], z[upper] = 0, norm
    return np.delete(active, ties)


def _solve_secular_equation(
    pole_diffs: np.ndarray, weights: np.ndarray, root_indices: np.ndarray
) -> np.ndarray:
    """Solve ``1 + sum(weights / (poles - root)) = 0`` and return a row of ``poles - root`` for each requested root.

    ``pole_diffs[j, i]`` is pole ``i`` minus pole ``j``, and root ``j`` lies between poles ``j`` and ``j + 1``. Each
    root is computed as an offset from the nearer pole to preserve precision for tiny gaps. Each iteration solves a
    two-pole approximation and falls back to bisection if the result leaves the bracket. Converged roots are skipped.
    """
    widths = np.append(pole_diffs.diagonal(1), 4 * weights.sum())[root_indices]
    sums = _secular_sums_by_sign(
        pole_diffs[root_indices] - widths[:, None] / 2, weights
    )
    is_nearer_upper = 1 + sums[0] + sums[1] < 0
    poles = pole_diffs[root_indices + is_nearer_upper]
    lower_pole = np.where(is_nearer_upper, -widths, 0)
    upper_pole = np.where(is_nearer_upper, 0, widths)
    low = lower_pole
    high = upper_pole
    offset = (lower_pole + upper_pole) / 2

    for _ in range(_MAX_ITERATIONS):
        lower_sum, upper_sum, lower_slope, upper_slope = sums
        residual = 1 + lower_sum + upper_sum
        converged = np.abs(residual) <= 8 * _EPSILON * (1 - lower_sum + upper_sum)
        converged |= high - low <= 4 * _EPSILON * np.abs(offset)
        if converged.all():
            return poles - offset[:, None]
        low = np.where(residual < 0, offset, low)
        high = np.where(residual < 0, high, offset)

        lower_term = lower_slope * (lower_pole - offset)
        upper_term = upper_slope * (upper_pole - offset)
        lower_weight = lower_term * (lower_pole - offset)
        upper_weight = upper_term * (upper_pole - offset)
        quadratic = residual - lower_term - upper_term
        linear = quadratic * (lower_pole + upper_pole) + lower_weight + upper_weight
        constant = lower_weight * upper_pole + upper_weight * lower_pole
        sqrt_disc = np.sqrt(np.abs(linear * linear - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            candidate = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_disc),
                (linear - sqrt_disc) / (2 * quadratic),
            )
        offset = np.where(
            converged,
            offset,
            np.where(
                (low < candidate) & (candidate < high), candidate, (low + high) / 2
            ),
        )
        gaps = poles[~converged]
        gaps -= offset[~converged, None]
        sums[:, ~converged] = _secular_sums_by_sign(gaps, weights)
    raise ArithmeticError("the secular equation did not converge")


def _secular_sums_by_sign(gaps: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's ``sum(weights / gaps)`` over negative and over positive gaps, followed by both derivatives.

    Overwrites ``gaps``.
    """
    upper = np.reciprocal(gaps, out=gaps)
    lower = np.minimum(upper, 0)
    upper -= lower
    sums = [lower @ weights, upper @ weights]
    return np.array(
        sums + [np.square(side, out=side) @ weights for side in (lower, upper)]
    )
