"""Jobs that regress returns directly on rank-normalised factors and assign cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelcast.columns import (
    BLENDED_MODEL_FACTORS,
    FOLD,
    FORECAST,
    KEYS,
    PERIOD,
    REGIME,
    SEGMENT,
    TARGET,
)
from panelcast.functions.regimes import regime_by_sign
from panelcast.models.blended import BLEND_INPUTS
from panelcast.models.elastic_net import (
    Fits,
    compute_cv_surface,
    fit_blend,
    fit_elastic_net,
    tune_elastic_nets,
)
from panelcast.models.linear import get_nonzero_coefficients
from panelcast.models.moments import RegressionProblem
from panelcast.operators.folds import (
    assign_balanced_folds,
    fold_column_name,
    with_time_blocks,
)
from panelcast.operators.lookup import Lookup
from panelcast.operators.panel import (
    prepare_model_input,
    get_factor_names,
    select_factors,
)
from panelcast.operators.quantile_map import QuantileMap
from panelcast.operators.scoring import score
from panelcast.operators.split import time_split
from panelcast.operators.submissions import align_forecasts
from panelcast.operators.wide import cross_join_factors
from panelcast.sources.sinks import write_table, write_tables
from panelcast.sources.tables import read_panel, read_submissions, read_full_panel
from panelcast.workspace import resolve_output_path

DEFAULT_PENALTY = 0.0005
DEFAULT_L1_RATIO = 0.5
REPORT_PENALTIES = (0.00005, 0.0005, 0.005, 0.05)


def _build_factor_regression(
    spark: SparkSession, source: str, per_regime: bool = False
) -> RegressionProblem:
    """Build the regression of training returns on normal scores, with time-block folds.

    Missing scores are filled with 0. Ranks are always computed across all regimes.
    """
    train, _ = time_split(read_panel(spark, source, BLENDED_MODEL_FACTORS))
    train_with_folds = with_time_blocks(
        train.withColumn(SEGMENT, regime_by_sign(REGIME)),
        [SEGMENT] if per_regime else [],
    )
    features = (
        QuantileMap.fit(train, BLENDED_MODEL_FACTORS)
        .normal_scores(train_with_folds)
        .fillna(0.0, BLENDED_MODEL_FACTORS)
    )
    return RegressionProblem(
        "returns", features, BLENDED_MODEL_FACTORS, TARGET, by_segment=per_regime
    )


def save_terms(fits: Fits, output: str | None) -> DataFrame:
    """Write the coefficients and penalties of the fitted models to ``model_terms`` and return them."""
    return write_table(
        fits.terms().coalesce(1),
        resolve_output_path(fits.table.sparkSession, output),
        "model_terms",
    )


def time_block_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign each training row to one of five contiguous time-block folds."""
    train, _ = time_split(read_panel(spark, source))
    return with_time_blocks(train).select(
        *KEYS, FOLD, col(TARGET).isNotNull().alias("is_labelled")
    )


def period_group_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign the training periods to five folds, balanced by labelled row count."""
    train, _ = time_split(read_panel(spark, source))
    folds = assign_balanced_folds(train.dropna(subset=TARGET), [TARGET])
    return folds.select(
        PERIOD, col(TARGET).alias("n_rows"), col(fold_column_name(TARGET)).alias(FOLD)
    )


def elastic_net_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    penalty: float = DEFAULT_PENALTY,
    l1_ratio: float = DEFAULT_L1_RATIO,
) -> DataFrame:
    """Fit an elastic net to the training returns with the given penalty and L1 ratio, and save the model."""
    fits = fit_elastic_net(_build_factor_regression(spark, source), [penalty], l1_ratio)
    return save_terms(fits, output).select("term", "coef")


def elastic_net_cv_surface(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cross-validation error at each of the 800 points in the hyperparameter grid."""
    return compute_cv_surface(_build_factor_regression(spark, source)).drop(
        "stage", SEGMENT
    )


def elastic_net_tune(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune the penalties by time-block cross-validation, refit on the full training set and save the model."""
    return save_terms(
        tune_elastic_nets(_build_factor_regression(spark, source)), output
    ).drop("stage", SEGMENT)


def regime_elastic_nets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune and save one model per regime to compare factor effects across regimes."""
    return save_terms(
        tune_elastic_nets(_build_factor_regression(spark, source, per_regime=True)),
        output,
    ).drop("stage")


def out_of_fold_predictions(
    spark: SparkSession,
    source: str,
    penalty: float = DEFAULT_PENALTY,
    l1_ratio: float = DEFAULT_L1_RATIO,
) -> DataFrame:
    """Return the out-of-fold and full-model predictions for each training row."""
    problem = _build_factor_regression(spark, source)
    fits = fit_elastic_net(problem, [penalty], l1_ratio)
    predictions = fits.predict(
        problem, "full_prediction", fits.cross_fit(problem, "prediction")
    )
    return predictions.select(*KEYS, FOLD, TARGET, "prediction", "full_prediction")


def fit_report(
    spark: SparkSession, source: str, l1_ratio: float = DEFAULT_L1_RATIO
) -> DataFrame:
    """Report in-sample and out-of-fold metrics at four penalties, flagging models with no non-zero coefficients."""
    report = fit_elastic_net(
        _build_factor_regression(spark, source), REPORT_PENALTIES, l1_ratio
    ).report()
    metric_columns = ("train_r", "train_corr", "cv_r", "cv_corr")
    return report.select(
        "penalty",
        "l1_ratio",
        "n_rows",
        "intercept",
        "n_nonzero",
        "rejected",
        *metric_columns
    )


def forecast_blend_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit and save non-negative blend weights for the 'pooled' and 'grouped' submissions."""
    aligned = align_forecasts(
        read_panel(spark, source), read_submissions(spark, source), BLEND_INPUTS
    )
    terms = save_terms(
        fit_blend(aligned.select(PERIOD, TARGET, *BLEND_INPUTS), BLEND_INPUTS), output
    )
    return (
        terms.filter(col("term").isin(*BLEND_INPUTS))
        .drop("stage", SEGMENT)
        .withColumnRenamed("coef", "weight")
    )


def factor_selection(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Select factors by tuning an elastic net on every factor in the panel, and evaluate it on the holdout set.

    Writes ``quantile_maps``, ``model_terms`` and ``selected_factors``, which lists the non-zero coefficients
    in ascending order of magnitude.
    """
    train, holdout = time_split(read_full_panel(spark, source))
    factors = get_factor_names(train)
    quantile_map = QuantileMap.fit(train, factors)

    def build_features(df: DataFrame, factor_names: list[str]) -> DataFrame:
        model_input = prepare_model_input(select_factors(df, factor_names), ())
        return (
            quantile_map.only(factor_names)
            .normal_scores(model_input)
            .fillna(0.0, factor_names)
            if factor_names
            else model_input
        )

    folds = Lookup.of(
        assign_balanced_folds(train, [TARGET]).toDF(PERIOD, "n_rows", FOLD)
    )
    fits = tune_elastic_nets(
        RegressionProblem(
            "returns",
            folds.attach(build_features(train, factors), [PERIOD]),
            factors,
            TARGET,
        )
    )
    selected = [
        factor for factor in factors if fits.models.coefficient("returns", factor)
    ]
    holdout_metrics = score(
        fits.models.predict(
            build_features(holdout, selected), "returns", selected, FORECAST
        )
    ).first()

    output = resolve_output_path(spark, output)
    terms = save_terms(fits, output)
    ranked_factors = (
        get_nonzero_coefficients(terms, ["stage"])
        .selectExpr("ordinal", "term AS factor", "coef")
        .coalesce(1)
    )
    write_tables(
        {
            "quantile_maps": quantile_map.bins,
            "selected_factors": ranked_factors.orderBy("ordinal"),
        },
        output,
    )

    non_null_counts = quantile_map.bins.groupBy("factor").agg(
        F.sum("n_values").alias("n_present")
    )
    model_stats = {
        name: fits.pooled_figure("returns", name)
        for name in ("intercept", "l1_ratio", "penalty", "cv_mse")
    }
    model_stats["holdout_r_score"] = holdout_metrics.r_score
    return (
        cross_join_factors(folds.frame.agg(F.sum("n_rows").alias("n_rows")), factors)
        .join(non_null_counts, "factor", "left")
        .join(terms.selectExpr("term AS factor", "coef"), "factor", "left")
        .select(
            "factor",
            "n_present",
            "coef",
            (col("coef") != 0).alias("selected"),
            "n_rows",
        )
        .fillna({"n_present": 0, "selected": False, "n_rows": 0})
        .withColumns(
            {name: lit(value).cast("double") for name, value in model_stats.items()}
        )
    )
