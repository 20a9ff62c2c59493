"""Fit cross-validated elastic nets for many stages and segments in one Spark job.

Each model minimises ``SSE/(2n) + penalty*l1_ratio*|w| + penalty*(1 - l1_ratio)*w'w/2``. The intercept is
not penalised, and neither the features nor the label are rescaled. A single scan aggregates the rows into
moments, which are shuffled by model so that each model's grid search runs within one task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_concat,
    map_values,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.columns import PERIOD, POOLED, SEGMENT, TARGET
from panelcast.functions.scores import correlation, r_score
from panelcast.functions.text import quoted
from panelcast.models.linear import ALL_FOLDS, INTERCEPT, LinearModels
from panelcast.models.moments import (
    RegressionProblem,
    merge_partials,
    compute_partial_moments,
)
from panelcast.models.search import ElasticNet, FoldMoments
from panelcast.operators.computed import Computed
from panelcast.operators.folds import N_FOLDS, fold_column_name, with_balanced_folds
from panelcast.operators.lookup import collect_parameters
from panelcast.workspace import materialize, temporary_tables

# Use a fixed partition count: the moments are so small that AQE would coalesce all models into one task.
SOLVER_TASKS = 32

_SUMS_SCHEMA = "struct<sse: double, y_ss: double, f_ss: double, `cross`: double>"
FIT_SCHEMA = (
    "fold int, l1_ratio double, penalty double, cv_mse double, n_rows bigint, "
    f"intercept double, coef map<string, double>, train {_SUMS_SCHEMA}, cv {_SUMS_SCHEMA}"
)
_SURFACE_SCHEMA = "l1_ratio double, grid_step int, penalty double, cv_mse double"


def apply_per_model(
    problems: Sequence[RegressionProblem],
    func: Callable[[list[str], FoldMoments], Iterable[dict]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to the feature names and per-fold moments of each stage and segment that has labelled rows."""
    schema = StructType.fromDDL(f"stage string, segment string, {result_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        model_key = {"stage": key[0].as_py(), "segment": key[1].as_py()}
        yield pa.RecordBatch.from_pylist(
            [model_key | row for row in func(*merge_partials(batches))], arrow_schema
        )

    partials_df = compute_partial_moments(problems).repartition(
        SOLVER_TASKS, "stage", SEGMENT
    )
    return partials_df.groupBy("stage", SEGMENT).applyInArrow(process_group, schema)


def fit_elastic_net(
    problem: RegressionProblem,
    penalties: Sequence[float],
    l1_ratio: float,
    net: ElasticNet = ElasticNet(),
) -> "Fits":
    """For each penalty, fit on all labelled rows and refit with each fold held out."""

    def fit_model(features: list[str], fold_moments: FoldMoments) -> Iterator[dict]:
        for penalty in penalties:
            yield from net.refits(
                features, fold_moments, {"l1_ratio": l1_ratio, "penalty": penalty}
            )

    return Fits(apply_per_model([problem], fit_model, FIT_SCHEMA))


def tune_elastic_nets(
    *problems: RegressionProblem, net: ElasticNet = ElasticNet()
) -> "Fits":
    """Fit each model at the grid point with the lowest CV error. Models with fewer than two folds are skipped."""

    def tune_model(features: list[str], fold_moments: FoldMoments) -> Iterable[dict]:
        best_params = min(
            net.surface(fold_moments), key=lambda params: params["cv_mse"], default=None
        )
        return net.refits(features, fold_moments, best_params) if best_params else ()

    return Fits(apply_per_model(problems, tune_model, FIT_SCHEMA))


def compute_cv_surface(
    *problems: RegressionProblem, net: ElasticNet = ElasticNet()
) -> DataFrame:
    """Compute the cross-validation error ``cv_mse`` for each stage and segment at every grid point."""
    return apply_per_model(
        problems,
        lambda features, fold_moments: net.surface(fold_moments),
        _SURFACE_SCHEMA,
    )


def fit_blend(
    rows: DataFrame,
    forecasts: Sequence[str],
    label: str = TARGET,
    n_folds: int = N_FOLDS,
) -> "Fits":
    """Tune the ``blend`` stage, which combines forecasts with non-negative weights and no intercept.

    The weights need not sum to 1, so the blend also shrinks forecasts whose magnitude is too large.
    """
    with temporary_tables():
        # Materialize before filtering; otherwise Spark would compute every forecast twice.
        inputs_df = materialize(
            rows.select(PERIOD, *map(quoted, (label, *forecasts))), "blend-inputs"
        )
        complete_df = inputs_df.dropna(subset=[label, *forecasts])
        problem = RegressionProblem(
            "blend",
            with_balanced_folds(complete_df, [label], (), n_folds),
            forecasts,
            label,
            fold_column_name(label),
        )
        return tune_elastic_nets(
            problem, net=ElasticNet(intercept=False, positive=True)
        )


class Fits:
    """Fitted models for each stage and segment: a full fit on all labelled rows and one refit per held-out fold."""

    def __init__(self, table: DataFrame):
        arrow_table = collect_parameters(table, "the table of fitted models")
        self.table = table.sparkSession.createDataFrame(arrow_table, table.schema)
        self._rows = arrow_table.to_pylist()

    def __add__(self, other: "Fits") -> "Fits":
        return Fits(self.table.unionByName(other.table))

    @cached_property
    def models(self) -> LinearModels:
        """The fitted coefficients as ``LinearModels``, for scoring."""
        models = {
            (fit["stage"], fit[SEGMENT], fit["fold"]): dict(fit["coef"])
            | {INTERCEPT: fit["intercept"]}
            for fit in self._rows
        }
        if len(models) < len(self._rows):
            raise ValueError(
                "predicting needs one penalty per model, but several were fitted"
            )
        return LinearModels(models)

    def row_counts(self, stage: str) -> dict[str, int]:
        """Return the labelled row count of each segment that has a model for ``stage``."""
        return {fit[SEGMENT]: fit["n_rows"] for fit in self._full_fits_of(stage)}

    def pooled_figure(self, stage: str, field: str) -> float | None:
        """Return a field of the stage's pooled model, such as ``penalty``, or ``None`` if there is no such model."""
        return next(
            (fit[field] for fit in self._full_fits_of(stage) if fit[SEGMENT] == POOLED),
            None,
        )

    def predict(
        self, problem: RegressionProblem, output_col: str, rows: DataFrame | None = None
    ) -> DataFrame:
        """Add the full fit's prediction to ``rows``, which defaults to ``problem.rows``."""
        rows = problem.rows if rows is None else rows
        return self.models.predict(
            rows, problem.stage, problem.features, output_col, problem.by_segment
        )

    def cross_fit(
        self, problem: RegressionProblem, output_col: str, rows: DataFrame | None = None
    ) -> DataFrame:
        """Add an out-of-fold prediction, from a model that was not trained on the row's label.

        Labelled rows use the refit that held out their fold; unlabelled rows use the full fit.
        """
        held_out_fold = when(col(problem.label).isNull(), ALL_FOLDS).otherwise(
            col(problem.fold)
        )
        with_fold_df = (problem.rows if rows is None else rows).withColumn(
            "_unseen", held_out_fold
        )
        scored_df = self.models.predict(
            with_fold_df,
            problem.stage,
            problem.features,
            output_col,
            problem.by_segment,
            "_unseen",
        )
        return scored_df.drop("_unseen")

    def predicted(self, problem: RegressionProblem) -> Computed:
        """Like ``predict``, for a problem whose features are ``Computed``."""
        return self.models.prediction(
            problem.stage, problem.features, problem.by_segment
        ).computed(problem.stage)

    def cross_fitted(self, problem: RegressionProblem) -> Computed:
        """Like ``cross_fit``, for a problem whose features, label and folds are ``Computed``."""
        held_out_fold = problem.label.then(
            lambda labels, folds: np.where(np.isnan(labels), ALL_FOLDS, folds),
            problem.fold,
        )
        prediction = self.models.prediction(
            problem.stage, problem.features, problem.by_segment, held_out_fold
        )
        return prediction.computed(problem.stage)

    def with_penalties(self, problem: RegressionProblem, rows: DataFrame) -> DataFrame:
        """Add the ``l1_ratio`` and ``penalty`` of each row's model, or nulls if the row has no model."""
        full_fits = self._full_fits_of(problem.stage)
        segment = col(SEGMENT) if problem.by_segment else lit(POOLED)

        def lookup_hyperparameter(field: str) -> Column:
            branches = (when(segment == fit[SEGMENT], fit[field]) for fit in full_fits)
            return coalesce(*branches, lit(None).cast("double"))

        return rows.withColumns(
            {field: lookup_hyperparameter(field) for field in ("l1_ratio", "penalty")}
        )

    def terms(self) -> DataFrame:
        """Return one row per model and term, including the intercept and zero coefficients, with the model's penalties."""
        coefs_with_intercept = map_concat(
            create_map(lit(INTERCEPT), "intercept"), "coef"
        )
        terms = explode(coefs_with_intercept).alias("term", "coef")
        return self._full_fits().select(
            "stage", SEGMENT, terms, "l1_ratio", "penalty", "cv_mse", "n_rows"
        )

    def report(self) -> DataFrame:
        """Return one row per model, with in-sample (``train_``) and out-of-fold (``cv_``) accuracy metrics.

        A model with no non-zero coefficients is flagged as ``rejected`` and has null training scores.
        """
        n_nonzero = size(F.filter(map_values("coef"), lambda coef: coef != 0)).cast(
            "bigint"
        )

        def build_score_columns(prefix: str, sums: Column) -> list[Column]:
            return [
                r_score(sums["sse"], sums["y_ss"]).alias(f"{prefix}_r"),
                correlation(sums["cross"], sums["y_ss"], sums["f_ss"]).alias(
                    f"{prefix}_corr"
                ),
            ]

        return self._full_fits().select(
            "stage",
            SEGMENT,
            "n_rows",
            size("coef").cast("bigint").alias("n_features"),
            "l1_ratio",
            "penalty",
            "intercept",
            n_nonzero.alias("n_nonzero"),
            (n_nonzero == 0).alias("rejected"),
            *build_score_columns("train", when(n_nonzero > 0, col("train"))),
            *build_score_columns("cv", col("cv")),
        )

    def _full_fits_of(self, stage: str) -> list[dict]:
        return [
            fit
            for fit in self._rows
            if fit["stage"] == stage and fit["fold"] == ALL_FOLDS
        ]

    def _full_fits(self) -> DataFrame:
        return self.table.where(col("fold") == ALL_FOLDS)
