"""Feature engineering jobs that impute, rank and standardise raw factors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    BLENDED_MODEL_FACTORS,
    KEYS,
    PERIOD,
    REGIME,
    REGIME_MODEL_FACTORS,
    REGIME_PAIR,
    SEGMENT,
    TARGET,
)
from panelcast.functions.regimes import regime_by_value
from panelcast.models.blended import SegmentScores
from panelcast.models.regime import RegimeTraining
from panelcast.operators.cross_section import period_stats_report, standardize_by_period
from panelcast.operators.impute import GroupImputer, compute_group_medians
from panelcast.operators.panel import (
    get_factor_names,
    quadratic_names,
    with_pooled_segment,
)
from panelcast.operators.quantile_map import (
    QuantileMap,
    approx_cut_points,
    compute_quantile_bins,
)
from panelcast.operators.split import time_split
from panelcast.operators.wide import cross_join_factors
from panelcast.sources.sinks import write_table
from panelcast.sources.tables import read_panel, read_full_panel
from panelcast.workspace import resolve_output_path


def _exclude_regime_columns(factors: Sequence[str]) -> list[str]:
    return [factor for factor in factors if factor not in REGIME_PAIR]


def regime_medians(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the imputation lookup table of exact training medians per model factor and regime pair."""
    train, _ = time_split(read_panel(spark, source, REGIME_MODEL_FACTORS))
    factors = _exclude_regime_columns(REGIME_MODEL_FACTORS)
    lookup_keys = cross_join_factors(
        train.select(*REGIME_PAIR).dropna().distinct(), factors
    )
    medians = lookup_keys.join(
        compute_group_medians(train, REGIME_PAIR, factors),
        [*REGIME_PAIR, "factor"],
        "left",
    )
    fill_values = medians.fillna(0, "n_values").withColumnRenamed(
        "median", "fill_value"
    )
    saved_fills = write_table(
        fill_values, resolve_output_path(spark, output), "saved_fills"
    )
    return saved_fills.withColumnRenamed("fill_value", "median_value")


def approx_regime_medians(
    spark: SparkSession, source: str, rank_error: float = 0.004
) -> DataFrame:
    """Estimate the training median of every factor per regime pair, within a relative rank error of ``rank_error``."""
    train, _ = time_split(read_full_panel(spark, source, REGIME_PAIR))
    medians = compute_group_medians(
        train, REGIME_PAIR, _exclude_regime_columns(get_factor_names(train)), rank_error
    )
    return medians.withColumnRenamed("median", "median_estimate")


def regime_impute(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing model factors across the full panel using the training medians of each regime pair."""
    panel = read_panel(spark, source, REGIME_MODEL_FACTORS)
    imputer = GroupImputer.fit(time_split(panel)[0], REGIME_PAIR, REGIME_MODEL_FACTORS)
    return imputer.fill(panel.drop(TARGET), count_as="n_filled")


def rank_gaussianize(spark: SparkSession, source: str) -> DataFrame:
    """Compute each training row's percentile bucket and normal score for every model factor, using exact ranks."""
    train, _ = time_split(read_panel(spark, source, REGIME_MODEL_FACTORS))
    quantile_map = QuantileMap.fit(train, REGIME_MODEL_FACTORS)
    bucketed = quantile_map.read(quantile_map.locate(train), "bucket", suffix="_bucket")
    columns = (
        f"{factor}_{field}"
        for factor in REGIME_MODEL_FACTORS
        for field in ("bucket", "z")
    )
    return quantile_map.read(bucketed, "z", suffix="_z").select(*KEYS, *columns)


def segment_quantile_maps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write every factor's exact quantile map (value to normal score), both pooled and per regime."""
    train, _ = time_split(read_full_panel(spark, source, [REGIME]))
    bins = compute_quantile_bins(
        with_pooled_segment(train, regime_by_value(REGIME)),
        get_factor_names(train),
        by_segment=True,
    )
    return write_table(bins, resolve_output_path(spark, output), "quantile_maps")


def approx_quantile_map(
    spark: SparkSession, source: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate every factor's percentile cut points on the training set in one pass, using quantile sketches."""
    train, _ = time_split(read_full_panel(spark, source))
    return approx_cut_points(train, get_factor_names(train), rank_error)


def quantile_map_apply(spark: SparkSession, source: str) -> DataFrame:
    """Normalise the holdout model factors using the quantile map fitted on the training set."""
    train, holdout = time_split(read_panel(spark, source, REGIME_MODEL_FACTORS))
    return QuantileMap.fit(train, REGIME_MODEL_FACTORS).normal_scores(
        holdout.drop(TARGET)
    )


def quantile_map_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare training and holdout distributions over the training buckets to detect drift from the fitted map."""
    train, holdout = time_split(read_panel(spark, source, REGIME_MODEL_FACTORS))
    return QuantileMap.fit(train, REGIME_MODEL_FACTORS).drift(holdout)


def period_factor_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the per-period count, mean and scale of the return and of each model factor."""
    return period_stats_report(
        read_panel(spark, source, REGIME_MODEL_FACTORS), [TARGET, *REGIME_MODEL_FACTORS]
    )


def period_standardize(spark: SparkSession, source: str) -> DataFrame:
    """Standardise each raw model factor within its period, across the full panel."""
    return standardize_by_period(
        read_panel(spark, source, REGIME_MODEL_FACTORS), REGIME_MODEL_FACTORS
    )


def regime_design_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the regime model's training features: imputed, ranked and standardised factors plus quadratic terms."""
    train, _ = time_split(read_panel(spark, source, REGIME_MODEL_FACTORS))
    design_matrix = RegimeTraining(train).design_matrix()
    return design_matrix.select(
        *KEYS, SEGMENT, *REGIME_MODEL_FACTORS, *quadratic_names(REGIME_MODEL_FACTORS)
    )


def segment_design_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the blended model's training features: pooled and per-regime normal scores."""
    train, _ = time_split(read_panel(spark, source, BLENDED_MODEL_FACTORS))
    return (
        SegmentScores(train)
        .design_matrix()
        .select(SEGMENT, *KEYS, *BLENDED_MODEL_FACTORS, TARGET)
    )


def segment_market_series(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean normal scores and mean return per segment and training period."""
    train, _ = time_split(read_panel(spark, source, BLENDED_MODEL_FACTORS))
    return (
        SegmentScores(train)
        .market_series()
        .select(SEGMENT, PERIOD, "n_rows", *BLENDED_MODEL_FACTORS, "market")
    )
