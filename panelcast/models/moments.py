"""Aggregate rows into the sufficient statistics for a least-squares fit.

Under squared loss, a set of rows is fully described by its count, column means and centred
cross-products. A single scan computes these per model and fold. All candidate penalties, refits on
subsets of folds and validation errors can then be evaluated without rescanning the data.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from panelcast.columns import FOLD, POOLED, SEGMENT
from panelcast.functions.text import quoted
from panelcast.operators.blocks import Blocks, RowsOrBlocks
from panelcast.operators.computed import (
    Batch,
    Computed,
    DerivedColumn,
    group_row_indices,
    map_batches,
)

# Pickle this module by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tables with many files use tree aggregation, so that no single task has to merge all partial moments.
FILES_PER_MERGER = 500
# A column is treated as constant if centring leaves less than this fraction of its sum of squares.
_ROUNDING = 1e-13

PARTIAL_SCHEMA = (
    "stage string, segment string, fold bigint, features array<string>, "
    "n bigint, mean array<double>, scatter array<double>"
)


@dataclass(frozen=True)
class RegressionProblem:
    """One stage's regression of ``label`` on ``features``, either pooled or fitted separately per ``segment``.

    A row counts as labelled if the label and all features are present. ``fold`` names the
    cross-validation fold column, or is ``None`` if there are no folds. If ``rows`` is a ``Blocks``,
    the features, label and folds must all be ``Computed``.
    """

    stage: str
    rows: RowsOrBlocks
    features: Sequence[str] | Computed
    label: str | Computed
    fold: str | Computed | None = FOLD
    by_segment: bool = False


@dataclass(frozen=True)
class Moments:
    """The count, column means and centred cross-products of a set of rows. The label is the last column."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        # Shift by the first row so that a constant column has a scatter of exactly 0.
        centered = matrix - matrix[0]
        offset = centered.mean(axis=0)
        centered -= offset
        return cls(len(matrix), matrix[0] + offset, centered.T @ centered)

    @classmethod
    def from_sums(cls, gram_matrix: np.ndarray, origin: np.ndarray) -> "Moments | None":
        """Build moments from the Gram matrix of the columns minus ``origin``, with a column of ones appended.

        Return ``None`` if there are no rows.
        """
        n = round(gram_matrix[-1, -1])
        column_sums = gram_matrix[-1, :-1]
        cross_products = gram_matrix[:-1, :-1]
        if not n:
            return None
        scatter = cross_products - np.outer(column_sums, column_sums) / n
        has_variance = scatter.diagonal() > _ROUNDING * cross_products.diagonal()
        return cls(
            n, origin + column_sums / n, scatter * np.outer(has_variance, has_variance)
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )


def sum_moments_by_key(keyed_moments: Iterable[tuple[object, Moments]]) -> dict:
    """Sum a stream of moments by key, holding only one running total per key in memory."""
    totals = {}
    for key, moments in keyed_moments:
        totals[key] = totals[key] + moments if key in totals else moments
    return totals


def _compute_batch_moments(
    features: np.ndarray, labels: pa.Array, segments: pa.Array | None, folds: pa.Array
) -> Iterator[tuple[tuple[str, int], Moments]]:
    """Yield the moments of a batch's labelled rows by segment and fold, pooling them if ``segments`` is ``None``."""
    matrix = np.vstack([features, labels.to_numpy(zero_copy_only=False)])
    is_labelled = np.isfinite(matrix).all(axis=0) & folds.is_valid().to_numpy(
        zero_copy_only=False
    )
    sort_order, group_starts = group_row_indices(
        [folds] if segments is None else [segments, folds]
    )
    for group_indices in np.split(sort_order, group_starts[1:]):
        segment = POOLED if segments is None else segments[group_indices[0]].as_py()
        if segment is not None and len(
            labelled_indices := group_indices[is_labelled[group_indices]]
        ):
            yield (segment, int(folds[labelled_indices[0]].as_py())), Moments.of(
                matrix.take(labelled_indices, axis=1).T
            )


def _values(column: str | Computed | None, data_type: str) -> DerivedColumn:
    if isinstance(column, Computed):
        return column.derived()
    cast_sql = f"{data_type}({quoted(column) if column else 0})"
    return DerivedColumn([cast_sql], lambda batch: batch[cast_sql])


def _scan_partial_moments(problems: Sequence[RegressionProblem]) -> DataFrame:
    """Compute partial moments for problems with the same rows and features. A model and fold may have several partials."""
    first = problems[0]
    rows = first.rows
    features = Computed.of(first.features)
    by_segment = first.by_segment
    segment_sql = quoted(SEGMENT)
    stages = [
        (
            problem.stage,
            _values(problem.label, "double"),
            _values(problem.fold, "bigint"),
        )
        for problem in problems
    ]

    def aggregate_batch(batch: Batch) -> Iterator[tuple[tuple, Moments]]:
        feature_values = features.compute(batch)
        segments = batch[segment_sql] if by_segment else None
        for stage, label, fold in stages:
            for key, moments in _compute_batch_moments(
                feature_values, label.compute(batch), segments, fold.compute(batch)
            ):
                yield (stage, *key), moments

    def aggregate_partition(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
        totals = sum_moments_by_key(
            partial for batch in batches for partial in aggregate_batch(batch)
        )
        return (
            _moments_to_record_batch(*key, list(features), total)
            for key, total in totals.items()
        )

    sources = [
        *features.sources,
        *(
            source
            for _, *columns in stages
            for column in columns
            for source in column.sources
        ),
    ]
    if by_segment:
        sources.append(segment_sql)
        rows = (
            rows
            if isinstance(rows, Blocks)
            else rows.filter(f"{segment_sql} IS NOT NULL")
        )
    partials_df = map_batches(rows, sources, aggregate_partition, PARTIAL_SCHEMA)
    n_salt_buckets = len(partials_df.inputFiles()) // FILES_PER_MERGER
    if n_salt_buckets < 2:
        return partials_df
    salted_df = partials_df.withColumn(
        "merger", pmod(xxhash64("mean"), lit(n_salt_buckets))
    )
    return salted_df.groupBy("stage", "segment", "merger").applyInArrow(
        _merge_partial_group, PARTIAL_SCHEMA
    )


def _moments_to_record_batch(
    stage: str, segment: str, fold: int, features: list[str], total: Moments
) -> pa.RecordBatch:
    model_fields = {
        "stage": stage,
        "segment": segment,
        "fold": fold,
        "features": features,
    }
    return pa.RecordBatch.from_pylist(
        [
            model_fields
            | {"n": total.n, "mean": total.mean, "scatter": total.scatter.ravel()}
        ]
    )


def _merge_partial_group(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    features, fold_moments = merge_partials(batches)
    return (
        _moments_to_record_batch(key[0].as_py(), key[1].as_py(), fold, features, total)
        for fold, total in fold_moments.items()
    )


def compute_partial_moments(problems: Sequence[RegressionProblem]) -> DataFrame:
    """Compute partial moments for all problems. Problems that differ only in label and folds share one scan.

    Cross-products are computed with NumPy on Arrow batches: 34 features need 630 sums, and one matrix
    multiplication is far faster than that many aggregate expressions.
    """
    problems_by_scan = defaultdict(list)
    for problem in problems:
        problems_by_scan[
            id(problem.rows), tuple(problem.features), problem.by_segment
        ].append(problem)
    return reduce(
        DataFrame.union, map(_scan_partial_moments, problems_by_scan.values())
    )


def compute_total_moments(problems: Sequence[RegressionProblem]) -> DataFrame:
    """Like ``compute_partial_moments``, but return one row per model and fold. Folds are merged in parallel."""
    return (
        compute_partial_moments(problems)
        .groupBy("stage", "segment", "fold")
        .applyInArrow(_merge_partial_group, PARTIAL_SCHEMA)
    )


def merge_partials(
    batches: Iterable[pa.RecordBatch],
) -> tuple[list[str], dict[int, Moments]]:
    """Merge one model's rows from ``compute_partial_moments`` and return its feature names and per-fold moments."""
    features = []

    def iter_partials() -> Iterator[tuple[int, Moments]]:
        for batch in batches:
            features[:] = batch["features"][0].as_py()
            n_columns = len(features) + 1
            means = batch["mean"].flatten().to_numpy().reshape(-1, n_columns)
            scatters = (
                batch["scatter"].flatten().to_numpy().reshape(-1, n_columns, n_columns)
            )
            yield from zip(
                batch["fold"].to_pylist(),
                map(Moments, batch["n"].to_pylist(), means, scatters),
            )

    fold_moments = sum_moments_by_key(iter_partials())
    return features, {fold: fold_moments[fold] for fold in sorted(fold_moments)}
