"""Score rows with fitted linear models, using a single expression instead of a join."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnan, lit, row_number, when

from panelcast.columns import POOLED, SEGMENT
from panelcast.functions.text import array_literal, quoted, string_literal
from panelcast.operators.computed import Batch, Computed, DerivedColumn
from panelcast.operators.lookup import collect_parameters

INTERCEPT = "intercept"

# Sentinel fold number for the model fitted on all folds.
ALL_FOLDS = -1


class LinearModels:
    """Per-term coefficients of linear models, keyed by stage, segment and held-out fold.

    Terms missing from a model default to 0, and terms that are not among the inputs are ignored.
    """

    def __init__(
        self, coefficients: Mapping[tuple[str, str, int], Mapping[str, float]]
    ):
        self._coefficients = coefficients

    @classmethod
    def from_terms(
        cls, terms_df: DataFrame, expected_models: Iterable[tuple[str, str]]
    ) -> "LinearModels":
        """Load models from a DataFrame with columns ``stage``, ``segment``, ``term`` and ``coef``.

        A stage and segment in ``expected_models`` that has no rows gets all-zero coefficients. A null
        coefficient marks a model that could not be fitted, and that model is omitted.
        """
        models = defaultdict(
            dict,
            {(stage, segment, ALL_FOLDS): {} for stage, segment in expected_models},
        )
        for row in collect_parameters(
            terms_df, "the table of coefficients"
        ).to_pylist():
            models[row["stage"], row[SEGMENT], ALL_FOLDS][row["term"]] = row["coef"]
        return cls(
            {key: model for key, model in models.items() if None not in model.values()}
        )

    def coefficient(self, stage: str, term: str, segment: str = POOLED) -> float | None:
        """Return a coefficient of the model fitted on all folds, or ``None`` if there is no such model."""
        model = self._coefficients.get((stage, segment, ALL_FOLDS))
        return None if model is None else model.get(term, 0.0)

    def predict(
        self,
        df: DataFrame,
        stage: str,
        inputs: Sequence[str] | Computed,
        output_col: str,
        by_segment: bool = False,
        fold_col: str | None = None,
    ) -> DataFrame:
        """Add a stage's prediction, using either the pooled model or the model for each row's ``segment``.

        If ``fold_col`` is given, each row is scored by the model that held out the fold in that column. The
        prediction is null if and only if an input or the model is missing.
        """
        segment_sql = quoted(SEGMENT) if by_segment else string_literal(POOLED)
        fold_sql = quoted(fold_col) if fold_col else ALL_FOLDS
        models = {
            f"{segment_sql} = {string_literal(model_segment)} AND {fold_sql} = {model_fold}": model
            for (model_segment, model_fold), model in self._of_stage(
                stage, by_segment, bool(fold_col)
            ).items()
        }
        if not models:
            return df.withColumn(output_col, lit(None).cast("double"))
        when_clauses = " ".join(
            f"WHEN {condition} THEN {index}" for index, condition in enumerate(models)
        )
        if isinstance(inputs, Computed):
            index_sql = f"CASE {when_clauses} ELSE {len(models)} END"
            model_index = DerivedColumn(
                [index_sql], lambda batch: batch[index_sql]
            ).computed("model")
            return df.withColumn(
                output_col,
                _computed_prediction(
                    list(models.values()), model_index, inputs
                ).column(),
            )
        if by_segment and not fold_col:
            # Inline the coefficients to avoid a lookup per row and term. With folds there are too many models to inline.
            branches = (
                f"WHEN {condition} THEN {_prediction_sql(model, inputs)}"
                for condition, model in models.items()
            )
            return df.withColumn(output_col, expr(f"CASE {' '.join(branches)} END"))

        def build_coef_sql(term: str) -> str:
            values = [model.get(term, 0.0) for model in models.values()]
            # Always look up the intercept, so that rows without a model get a null prediction.
            is_shared = term != INTERCEPT and len(set(values)) == 1
            return (
                f"{values[0]!r}D"
                if is_shared
                else f"get({array_literal(values)}, _model)"
            )

        sum_sql = " + ".join(
            [
                build_coef_sql(INTERCEPT),
                *(f"{build_coef_sql(name)} * {quoted(name)}" for name in inputs),
            ]
        )
        return (
            df.withColumn("_model", expr(f"CASE {when_clauses} END"))
            .withColumn(output_col, expr(sum_sql))
            .drop("_model")
        )

    def prediction(
        self,
        stage: str,
        inputs: Computed,
        by_segment: bool = False,
        fold: Computed | None = None,
    ) -> DerivedColumn:
        """Like ``predict``, but return a ``DerivedColumn`` for further processing in the same task."""
        models, inputs = (
            self._of_stage(stage, by_segment, fold is not None),
            inputs.shared(),
        )
        segments = sorted({segment for segment, _ in models})
        model_keys = [
            (segments.index(segment), held_out_fold)
            for segment, held_out_fold in models
        ]

        def build_constant(value: int) -> Computed:
            return inputs.then(lambda values: np.full((1, values.shape[1]), value))

        def lookup_model_indices(
            segment_indices: np.ndarray, folds: np.ndarray
        ) -> np.ndarray:
            model_indices = np.full(segment_indices.shape, len(model_keys))
            for model_index, (segment_index, held_out_fold) in enumerate(model_keys):
                np.putmask(
                    model_indices,
                    (segment_indices == segment_index) & (folds == held_out_fold),
                    model_index,
                )
            return model_indices

        encoded_segment = (
            Computed.place(SEGMENT, segments) if by_segment else build_constant(0)
        )
        return _computed_prediction(
            list(models.values()),
            encoded_segment.then(
                lookup_model_indices, fold or build_constant(ALL_FOLDS)
            ),
            inputs,
        )

    def _of_stage(
        self, stage: str, by_segment: bool, by_fold: bool
    ) -> dict[tuple[str, int], Mapping[str, float]]:
        return {
            (segment, fold): model
            for (model_stage, segment, fold), model in sorted(
                self._coefficients.items()
            )
            if model_stage == stage
            and (by_segment or segment == POOLED)
            and (by_fold or fold == ALL_FOLDS)
        }


def _prediction_sql(model: Mapping[str, float], inputs: Sequence[str]) -> str:
    """Build the SQL for one model's prediction. Coefficients are cast from strings to support NaN and infinity."""
    intercept, *weights = (
        f"double('{model.get(term, 0.0)}')" for term in (INTERCEPT, *inputs)
    )
    return " + ".join(
        [
            intercept,
            *(f"{weight} * {quoted(name)}" for weight, name in zip(weights, inputs)),
        ]
    )


def _computed_prediction(
    models: Sequence[Mapping[str, float]], model_index: Computed, inputs: Computed
) -> DerivedColumn:
    """Score each row with the model at ``model_index``. An index of ``len(models)`` means no model and yields null."""
    coefs_by_term = [
        [*(model.get(term, 0.0) for model in models), 0.0]
        for term in (INTERCEPT, *inputs)
    ]
    (intercepts, *weights), n_models = np.array(coefs_by_term, float), len(models)

    def predict_batch(batch: Batch) -> pa.Array:
        model_indices = model_index.compute(batch)[0].astype(np.intp)
        values = inputs.compute(batch)
        predictions = intercepts.take(model_indices)
        for weight, value in zip(weights, values):
            predictions += (
                weight.take(model_indices) if n_models > 1 else weight[0]
            ) * value
        return pa.array(
            predictions, mask=(model_indices == n_models) | np.isnan(values).any(axis=0)
        )

    return DerivedColumn([*model_index.sources, *inputs.sources], predict_batch)


def get_nonzero_coefficients(
    terms_df: DataFrame,
    model_keys: Sequence[str] = ("bundle", SEGMENT, "stage"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each model's non-zero coefficients, ranked by ascending magnitude, with its intercept and ``keep`` columns."""
    model_window = Window.partitionBy(*model_keys)
    is_intercept = col("term") == INTERCEPT
    intercept = coalesce(
        F.max(when(is_intercept, col("coef"))).over(model_window), lit(0.0)
    )
    ordinal = row_number().over(
        model_window.orderBy(isnan("coef").desc(), F.abs("coef"), "term")
    )
    return (
        terms_df.withColumn(INTERCEPT, intercept)
        .filter(~is_intercept & (col("coef") != 0))
        .select(*model_keys, "term", "coef", ordinal.alias("ordinal"), INTERCEPT, *keep)
    )
