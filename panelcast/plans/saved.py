"""Batch inference jobs that apply a saved forecaster to the full panel without refitting.

``forecaster`` is the directory of saved model tables, e.g. from ``model_store.get_current_version_path``.
It defaults to ``source``.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import TARGET
from panelcast.models.blended import BlendedModel
from panelcast.models.linear import get_nonzero_coefficients
from panelcast.models.regime import RegimeModel
from panelcast.operators.scoring import compare_forecasts
from panelcast.session import fixed_width_batches
from panelcast.sources import schemas
from panelcast.sources.sinks import read_stored, write_by_period
from panelcast.sources.tables import read_with_schema, read_panel, table_path
from panelcast.workspace import resolve_output_path, temporary_tables


def _forecast_panel(
    spark: SparkSession,
    source: str,
    model: RegimeModel | BlendedModel,
    output: str | None,
) -> DataFrame:
    path = table_path(resolve_output_path(spark, output), "forecasts")
    with temporary_tables():
        forecasts = model.transform(
            read_panel(spark, source, model.inputs).drop(TARGET)
        )
        write_by_period(forecasts, path)
    return read_stored(spark, path, forecasts.schema)


def regime_saved_components(
    spark: SparkSession, source: str, forecaster: str | None = None
) -> DataFrame:
    """Predict market, dispersion, alpha, beta and volatility for each row with the saved regime forecaster."""
    model = RegimeModel.load(spark, forecaster or source)
    return model.components(read_panel(spark, source, model.inputs).drop(TARGET))


def blended_saved_components(
    spark: SparkSession, source: str, forecaster: str | None = None
) -> DataFrame:
    """Predict the saved blended forecaster's five stages for each row, both pooled and within the row's regime."""
    model = BlendedModel.load(spark, forecaster or source)
    return model.components(read_panel(spark, source, model.inputs).drop(TARGET))


def regime_saved_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forecaster: str | None = None,
) -> DataFrame:
    """Forecast every row with the saved regime forecaster and write ``forecasts``, partitioned by period."""
    return _forecast_panel(
        spark, source, RegimeModel.load(spark, forecaster or source), output
    )


def blended_saved_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forecaster: str | None = None,
) -> DataFrame:
    """Forecast every row with the saved blended forecaster and write ``forecasts``, partitioned by period."""
    return _forecast_panel(
        spark, source, BlendedModel.load(spark, forecaster or source), output
    )


def forecast_variants(
    spark: SparkSession, source: str, forecaster: str | None = None
) -> DataFrame:
    """Build six return forecast variants per row from the saved regime forecaster's components."""
    model = RegimeModel.load(spark, forecaster or source)
    with fixed_width_batches(spark, len(model.inputs)):
        variants_df, _ = model.variants(
            read_panel(spark, source, model.inputs).drop(TARGET)
        )
    return variants_df


def forecast_variant_scores(
    spark: SparkSession, source: str, forecaster: str | None = None
) -> DataFrame:
    """Compute the R score of each of the six variants to show which components contribute to it."""
    model = RegimeModel.load(spark, forecaster or source)
    return compare_forecasts(*model.variants(read_panel(spark, source, model.inputs)))


def coefficient_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the non-zero coefficients of every saved model, ranked by ascending absolute value."""
    return get_nonzero_coefficients(
        read_with_schema(spark, table_path(source, "saved_terms"), schemas.TERMS)
    )
