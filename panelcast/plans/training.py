"""Jobs that train forecasters end to end and evaluate them on the holdout periods.

Under ``output`` they write the ``forecaster`` model store, the ``forecasts`` table (partitioned by period),
and the ``period_scores`` and ``overall_scores`` tables. A rerun fully overwrites all three tables.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from panelcast.columns import FORECAST, KEYS, MODEL, PERIOD, SEGMENT, TARGET
from panelcast.concurrency import run_concurrently
from panelcast.functions.regimes import regime_by_value
from panelcast.models.backtest import ConstantModel, Scorecard
from panelcast.models.blended import BLEND_INPUTS, BlendedForecaster, BlendedModel
from panelcast.models.linear import get_nonzero_coefficients
from panelcast.models.regime import RegimeForecaster
from panelcast.operators.panel import select_factors, validate_keys
from panelcast.operators.split import time_split
from panelcast.sources.sinks import overwrite_all_periods, write_tables
from panelcast.sources.tables import read_panel
from panelcast.workspace import resolve_output_path, temporary_tables


def _read_train_holdout(
    spark: SparkSession, source: str, factors: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    return time_split(validate_keys(read_panel(spark, source, factors)))


def _train_and_save(forecaster: Estimator, train: DataFrame, output: str) -> Model:
    model = forecaster.fit(train)
    model.save(f"{output}/forecaster")
    return model


def _write_and_score(
    forecast: Callable[[], DataFrame], name: str, output: str
) -> DataFrame:
    """Materialize the forecasts once, overwriting the whole table, then score and return the written rows."""
    with temporary_tables():
        forecasts_df = overwrite_all_periods(forecast(), output, "forecasts")
        write_tables(
            Scorecard.from_forecasts(
                forecasts_df.withColumn(MODEL, lit(name))
            ).tables(),
            output,
        )
    return forecasts_df


def _train_both(spark: SparkSession, source: str) -> tuple[dict[str, Model], DataFrame]:
    """Train both forecasters concurrently on the same data and return the models by name and the holdout set."""
    forecasters = {"regime": RegimeForecaster(), "blended": BlendedForecaster()}
    train, holdout = _read_train_holdout(
        spark,
        source,
        sorted({name for f in forecasters.values() for name in f.factors}),
    )
    return (
        dict(
            zip(
                forecasters,
                run_concurrently(
                    spark, *(partial(f.fit, train) for f in forecasters.values())
                ),
            )
        ),
        holdout,
    )


def _write_model_scores(
    models: Mapping[str, Transformer], holdout: DataFrame, output: str
) -> dict[str, DataFrame]:
    def forecast(name: str, model: Transformer) -> DataFrame:
        return model.transform(select_factors(holdout, model.inputs)).select(
            lit(name), PERIOD, TARGET, FORECAST
        )

    with temporary_tables():
        forecasts = run_concurrently(
            holdout.sparkSession, *(partial(forecast, *item) for item in models.items())
        )
        combined_df = reduce(DataFrame.union, forecasts).toDF(
            MODEL, PERIOD, TARGET, FORECAST
        )
        return write_tables(Scorecard.from_forecasts(combined_df).tables(), output)


def regime_forecaster_train(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and publish the regime forecaster, and return a fit report for its nine models."""
    forecaster = RegimeForecaster()
    train, _ = _read_train_holdout(spark, source, forecaster.factors)
    return _train_and_save(
        forecaster, train, resolve_output_path(spark, output)
    ).fits.report()


def blended_forecaster_train(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and publish the blended forecaster, and return a fit report for its 21 models."""
    forecaster = BlendedForecaster()
    train, _ = _read_train_holdout(spark, source, forecaster.factors)
    return _train_and_save(
        forecaster, train, resolve_output_path(spark, output)
    ).fits.report()


def regime_forecaster_holdout(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and publish the regime forecaster, then write and score its forecasts for the holdout set."""
    output = resolve_output_path(spark, output)
    forecaster = RegimeForecaster()
    train, holdout = _read_train_holdout(spark, source, forecaster.factors)
    model = _train_and_save(forecaster, train, output)
    output_columns = (
        *KEYS,
        TARGET,
        col(FORECAST).isNotNull().alias("scored"),
        FORECAST,
    )
    return _write_and_score(
        lambda: model.transform(holdout).select(*output_columns), "regime", output
    )


def _run_blended_holdout(
    forecaster: BlendedForecaster, spark: SparkSession, source: str, output: str | None
) -> tuple[BlendedModel, DataFrame]:
    output = resolve_output_path(spark, output)
    train, holdout = _read_train_holdout(spark, source, forecaster.factors)
    model = _train_and_save(forecaster, train, output)
    segmented_df = holdout.withColumn("regime", regime_by_value(forecaster.regime))
    output_columns = (
        *KEYS,
        col("regime").alias(SEGMENT),
        TARGET,
        *BLEND_INPUTS,
        FORECAST,
    )
    return model, _write_and_score(
        lambda: model.transform(segmented_df).select(*output_columns), "blended", output
    )


def blended_forecaster_holdout(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and publish the blended forecaster, then write and score its forecasts for the holdout set."""
    _, forecasts = _run_blended_holdout(BlendedForecaster(), spark, source, output)
    return forecasts


def blended_expected_dispersion_holdout(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Like ``blended_forecaster_holdout``, but fit the blend on predicted dispersion, as required at inference.

    Each row also includes the blend's training row count, two weights and selected regularization parameters.
    """
    model, forecasts = _run_blended_holdout(
        BlendedForecaster(realised_dispersion=False), spark, source, output
    )
    blend_params = {
        f"w_{name}": model.models.coefficient("blend", name) for name in BLEND_INPUTS
    }
    blend_params |= {
        name: model.fits.pooled_figure("blend", name)
        for name in ("l1_ratio", "penalty")
    }
    with_count_df = forecasts.withColumn(
        "n_blend_rows", lit(model.n_blend_rows).cast("bigint")
    )
    return with_count_df.withColumns(
        {name: lit(value).cast("double") for name, value in blend_params.items()}
    )


def constant_baseline_holdout(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score a constant baseline on the holdout set, per period and overall, and write the scores."""
    train, holdout = time_split(read_panel(spark, source))
    scorecard = Scorecard.from_forecasts(
        ConstantModel().transform(holdout).withColumn(MODEL, lit("constant"))
    )
    score_tables = write_tables(scorecard.tables(), resolve_output_path(spark, output))
    return score_tables["period_scores"].select(
        PERIOD,
        col("n_seen").alias("n_rows"),
        col("n_rows").alias("n_scored"),
        "r_score",
        score_tables["overall_scores"]
        .select("r_score")
        .scalar()
        .alias("overall_r_score"),
        train.select(count("*")).scalar().alias("n_train_rows"),
    )


def forecaster_comparison(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train both forecasters on the same data, and write holdout scores for them and the baseline."""
    trained_models, holdout = _train_both(spark, source)
    models = trained_models | {"constant": ConstantModel()}
    overall_df = _write_model_scores(
        models, holdout, resolve_output_path(spark, output)
    )["overall_scores"]
    model_names_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(models))).alias(MODEL)
    )
    return (
        model_names_df.join(overall_df, MODEL, "left")
        .fillna(0, ["n_rows", "n_periods"])
        .select(
            col(MODEL).alias("forecaster"),
            "n_rows",
            "n_periods",
            "r_score",
            "correlation",
        )
    )


def trained_period_rewards(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train both forecasters, then write and return their per-period and overall holdout scores."""
    score_tables = _write_model_scores(
        *_train_both(spark, source), resolve_output_path(spark, output)
    )
    overall_df = score_tables["overall_scores"].select(
        MODEL, col("r_score").alias("overall_r_score")
    )
    return (
        score_tables["period_scores"]
        .join(overall_df, MODEL)
        .select(
            col(MODEL).alias("forecaster"),
            PERIOD,
            col("n_seen").alias("n_rows"),
            col("n_rows").alias("n_scored"),
            "n_forecast",
            "r_score",
            "overall_r_score",
        )
    )


def trained_coefficient_report(spark: SparkSession, source: str) -> DataFrame:
    """Train both forecasters and return each model's non-zero coefficients, ranked by ascending absolute value."""
    models, _ = _train_both(spark, source)
    terms = (
        model.fits.terms().withColumn("bundle", lit(name))
        for name, model in models.items()
    )
    return get_nonzero_coefficients(
        reduce(DataFrame.union, terms), keep=("n_rows", "l1_ratio", "penalty")
    )
