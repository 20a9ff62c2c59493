"""Purged cross-validation for labels computed over a forward-looking window of an entity's history.

Two labels with overlapping windows share some of the same returns, so training on one and testing on the other
leaks information and overstates accuracy. *Purging* (Lopez de Prado, 2018) removes from each fold's training set
every label whose window overlaps that of one of the fold's test labels.

Label windows have equal length, so overlapping labels are adjacent in their entity's history and a window function
finds them without a join. Each label gets a bitmask of the folds it overlaps. Moments grouped by fold and bitmask can
then be summed into every fold's test set, purged training set and unpurged training set, so only one scan is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    expr,
    lit,
    raise_error,
    when,
)

from panelcast.columns import ENTITY, FOLD, SEGMENT
from panelcast.functions.text import quoted
from panelcast.models.elastic_net import FIT_SCHEMA, Fits, apply_per_model
from panelcast.models.linear import ALL_FOLDS
from panelcast.models.moments import RegressionProblem, sum_moments_by_key
from panelcast.models.search import ElasticNet, FoldMoments, mean_squared_error
from panelcast.operators.entity_series import BETA_HORIZON, entity_row_number
from panelcast.operators.lookup import materialize_summary

MAX_FOLDS = 32

_COUNT_COLUMNS = ("n_test", "n_purged", "n_fit")
_ERROR_COLUMNS = ("purged_mse", "plain_mse")


def with_overlapping_folds(
    problem: RegressionProblem, horizon: int = BETA_HORIZON
) -> DataFrame:
    """Return the labelled rows with a ``touched`` bitmask: bit k is set if the label window overlaps one in fold k.

    A label window covers a row and its entity's next ``horizon - 1`` rows, so ``problem.rows`` must contain complete
    histories, including unlabelled rows. For a per-segment problem, only labels in the same segment count as overlapping.
    """
    segment_cols = [SEGMENT] if problem.by_segment else []
    required_cols = [*segment_cols, problem.fold, problem.label, *problem.features]
    is_labelled = expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in required_cols)
    )
    overlap_window = (
        Window.partitionBy(ENTITY, *segment_cols)
        .orderBy("_row")
        .rangeBetween(1 - horizon, horizon - 1)
    )
    labelled_df = problem.rows.withColumn("_row", entity_row_number()).filter(
        is_labelled
    )
    return labelled_df.withColumn(
        "touched", bit_or(_fold_bitmask(col(problem.fold))).over(overlap_window)
    ).drop("_row")


def _fold_bitmask(fold: Column) -> Column:
    range_error = raise_error(f"folds must be numbered from 0 to {MAX_FOLDS - 1}")
    fold_bit = call_function("shiftleft", lit(1).cast("bigint"), fold.cast("int"))
    return when(fold.between(0, MAX_FOLDS - 1), fold_bit).otherwise(range_error)


@dataclass(frozen=True)
class PurgedTuning:
    """The tuned ``fits``, whose per-fold refits use purged training sets, and a ``report`` by segment and fold.

    The report counts each fold's test labels (``n_test``), purged labels (``n_purged``) and remaining training labels
    (``n_fit``). ``purged_mse`` and ``plain_mse`` are the fold's test errors with and without purging, both at the tuned
    hyperparameters. A fold whose purged training set is empty is skipped, and a segment with fewer than two remaining
    folds has no model; in both cases the errors and penalties are null.
    """

    fits: Fits
    report: DataFrame

    @classmethod
    def run(
        cls,
        problem: RegressionProblem,
        horizon: int = BETA_HORIZON,
        net: ElasticNet = ElasticNet(),
    ) -> "PurgedTuning":
        """Tune with purged cross-validation. Folds must be numbered from 0 but need not be blocks of time."""

        def tune_model(
            features: list[str], moments_by_key: FoldMoments
        ) -> Iterator[dict]:
            groups = [
                (*divmod(key, MAX_FOLDS), moments)
                for key, moments in moments_by_key.items()
            ]
            fold_moments = sum_moments_by_key(
                (fold, moments) for _, fold, moments in groups
            )
            purged_train = sum_moments_by_key(
                (k, moments)
                for k in fold_moments
                for mask, _, moments in groups
                if not mask >> k & 1
            )
            best_params = min(
                net.surface(fold_moments, purged_train),
                key=lambda params: params["cv_mse"],
                default=None,
            )
            purged_fits, unpurged_fits = (
                (
                    {
                        fit[FOLD]: fit
                        for fit in net.refits(
                            features, fold_moments, best_params, train_moments
                        )
                    }
                    if best_params
                    else {}
                )
                for train_moments in (purged_train, None)
            )
            n_labelled = sum(moments.n for moments in fold_moments.values())
            for fold, test_moments in fold_moments.items():
                n_fit = purged_train[fold].n if fold in purged_train else 0
                row = {FOLD: fold} | dict(
                    zip(
                        _COUNT_COLUMNS,
                        (test_moments.n, n_labelled - test_moments.n - n_fit, n_fit),
                    )
                )
                if fold in purged_fits:
                    errors = (
                        mean_squared_error(test_moments, fits[fold])
                        for fits in (purged_fits, unpurged_fits)
                    )
                    row |= purged_fits[fold] | dict(zip(_ERROR_COLUMNS, errors))
                yield row
            if best_params:
                yield purged_fits[ALL_FOLDS]

        composite_key = col("touched") * MAX_FOLDS + col(problem.fold)
        keyed_df = with_overlapping_folds(problem, horizon).withColumn(
            "_mark", composite_key
        )
        result_ddl = ", ".join(
            [
                FIT_SCHEMA,
                *(f"{n} bigint" for n in _COUNT_COLUMNS),
                *(f"{e} double" for e in _ERROR_COLUMNS),
            ]
        )
        results_df = materialize_summary(
            apply_per_model(
                [replace(problem, rows=keyed_df, fold="_mark")], tune_model, result_ddl
            )
        )
        return cls(
            Fits(
                results_df.dropna(subset="penalty").drop(
                    *_COUNT_COLUMNS, *_ERROR_COLUMNS
                )
            ),
            results_df.filter(col(FOLD) != ALL_FOLDS).select(
                SEGMENT, FOLD, *_COUNT_COLUMNS, "l1_ratio", "penalty", *_ERROR_COLUMNS
            ),
        )
