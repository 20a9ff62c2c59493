"""Jobs that train one stage of the regime forecaster and return its cross-fitted predictions.

Each job saves the stage's refitted models and returns the training rows with their label,
out-of-fold prediction and selected regularization parameters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.columns import FOLD, KEYS, PERIOD, REGIME_MODEL_FACTORS, SEGMENT
from panelcast.models.moments import RegressionProblem
from panelcast.models.regime import RegimeTraining
from panelcast.operators.scoring import compare_forecasts
from panelcast.operators.split import time_split
from panelcast.plans.regression import save_terms
from panelcast.sources.tables import read_panel


def _build_regime_training(spark: SparkSession, source: str) -> RegimeTraining:
    return RegimeTraining(
        time_split(read_panel(spark, source, REGIME_MODEL_FACTORS))[0]
    )


def _run_stage(
    training: RegimeTraining,
    problem: RegressionProblem,
    output_columns: list[str],
    prediction: str,
    output: str | None,
) -> DataFrame:
    fits = training.tune(problem)
    save_terms(fits, output)
    predictions_df = fits.with_penalties(
        problem, fits.cross_fit(problem, prediction)
    ).withColumn(FOLD, col(problem.fold))
    return predictions_df.select(
        *output_columns, problem.label, prediction, "l1_ratio", "penalty"
    )


def market_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Regress each period's market return on its mean factor scores."""
    training = _build_regime_training(spark, source)
    return _run_stage(training, training.market, [PERIOD, FOLD], "market_hat", output)


def dispersion_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Regress each period's residual return dispersion on its mean factor scores."""
    training = _build_regime_training(spark, source)
    return _run_stage(
        training, training.dispersion, [PERIOD, FOLD], "dispersion_hat", output
    )


def beta_models(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Regress forward beta on the factors and their squares, with one model per regime."""
    training = _build_regime_training(spark, source)
    return _run_stage(
        training, training.beta, [*KEYS, SEGMENT, FOLD], "beta_hat", output
    )


def volatility_models(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Regress relative volatility on the factors and their squares, with one model per regime."""
    training = _build_regime_training(spark, source)
    return _run_stage(
        training, training.volatility, [*KEYS, SEGMENT, FOLD], "rel_vol", output
    )


def alpha_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Regress the residual return, normalized by its expected volatility, on the factors."""
    training = _build_regime_training(spark, source)
    problem = training.alpha(training.tune(training.volatility))
    return _run_stage(
        training,
        problem,
        [*KEYS, FOLD, "alpha", "dispersion", "rel_vol"],
        "rel_alpha_hat",
        output,
    )


def training_variant_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score six combinations of the cross-fitted stages, so a variant can be selected without the holdout set."""
    return compare_forecasts(*_build_regime_training(spark, source).variants())
