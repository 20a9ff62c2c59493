"""Jobs that load, sample and profile the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from panelcast.columns import (
    ALL_FACTORS,
    KEYS,
    POOLED,
    REGIME,
    REGIME_MODEL_FACTORS,
    REGIME_VALUES,
    SEGMENT,
    TARGET,
)
from panelcast.concurrency import run_concurrently
from panelcast.functions.regimes import regime_by_sign, regime_by_value
from panelcast.operators.panel import (
    build_forecast_inputs,
    get_factor_names,
    validate_keys,
)
from panelcast.operators.profile import (
    approx_coverage_by_segment,
    compute_factor_coverage,
    count_row_nulls,
    profile_overlapping_groups,
    profile_panel,
    screen_factors,
)
from panelcast.operators.sampling import sample_panel
from panelcast.operators.split import split_label_column, time_split
from panelcast.operators.wide import stack_factors
from panelcast.sources.sinks import overwrite_all_periods, write_table, write_tables
from panelcast.sources.tables import read_panel, read_full_panel
from panelcast.workspace import resolve_output_path

DEVELOPMENT_ROWS = 200_000


def panel_load_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the panel, write the ``train`` and ``holdout`` tables, and profile the written data.

    All standard factors are required; additional factors are allowed.
    """
    train, holdout = time_split(
        validate_keys(read_full_panel(spark, source, ALL_FACTORS))
    )
    saved_splits = write_tables(
        {"train": train, "holdout": holdout}, resolve_output_path(spark, output)
    )
    combined = DataFrame.union(
        *(
            split_df.withColumn("split", lit(name))
            for name, split_df in saved_splits.items()
        )
    )
    return profile_panel(
        combined,
        ["split"],
        n_missing_y=count_row_nulls([TARGET]),
        n_missing_factors=count_row_nulls(get_factor_names(train)),
    )


def holdout_templates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the holdout inputs for external forecasters, partitioned by period, and return the templates.

    ``features`` contains every factor but excludes the return. ``templates`` lists the keys to forecast, each
    with a placeholder return of 0. Both tables overwrite the output of any previous run.
    """
    output = resolve_output_path(spark, output)
    features, templates = build_forecast_inputs(
        time_split(read_full_panel(spark, source))[1]
    )
    overwrite_all_periods(features, output, "features")
    return overwrite_all_periods(templates, output, "templates")


def panel_sample(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Write two development samples of the training set and return their keys.

    ``fixed`` targets 200,000 rows and ``quarter`` targets 25% of the training rows.
    """
    output = resolve_output_path(spark, output)
    train, _ = time_split(read_full_panel(spark, source))

    def write_sample(name: str, target_rows: float) -> DataFrame:
        sample = sample_panel(train, target_rows, seed)
        count_fields = (
            "n_picked_periods",
            "n_stage_rows",
            "n_stage_ids",
            "n_picked_ids",
        )
        return write_table(sample.rows.hint("rebalance"), output, name).select(
            lit(name).alias("sample_name"),
            *KEYS,
            *(
                lit(getattr(sample, field)).cast("bigint").alias(field)
                for field in count_fields
            ),
        )

    samples = run_concurrently(
        spark,
        lambda: write_sample("fixed", DEVELOPMENT_ROWS),
        lambda: write_sample("quarter", train.count() / 4),
    )
    return DataFrame.union(*samples)


def factor_stack(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the model factors to long format, with one row per observation and non-null factor."""
    stacked = stack_factors(
        read_panel(spark, source, REGIME_MODEL_FACTORS),
        REGIME_MODEL_FACTORS,
        [*KEYS, TARGET],
    )
    return stacked.select(*KEYS, "factor", col("value").alias("factor_value"), TARGET)


def factor_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report each factor's non-null coverage in the training and holdout sets to identify usable factors."""
    panel = read_full_panel(spark, source)
    return compute_factor_coverage(
        panel.withColumn("split", split_label_column(panel)),
        get_factor_names(panel),
        ["split"],
    )


def approx_panel_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct entity count per factor and regime without shuffling entity IDs."""
    panel = read_full_panel(spark, source, [REGIME])
    coverage = approx_coverage_by_segment(
        panel, get_factor_names(panel), regime_by_value(REGIME)
    )
    return coverage.select(SEGMENT, "factor", "n_rows", "n_entities_estimate")


def segment_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report the size of each regime and of the full panel, assigning regimes both by sign and by exact value."""
    segment_filters = {
        (rule, segment): (
            lit(True) if segment == POOLED else coalesce(regime, lit("none")) == segment
        )
        for rule, regime in (
            ("sign", regime_by_sign(REGIME)),
            ("value", regime_by_value(REGIME)),
        )
        for segment in (POOLED, *REGIME_VALUES, "none")
    }
    profiles = profile_overlapping_groups(
        read_panel(spark, source, [REGIME]), list(segment_filters.values())
    )
    rule, segment = (
        get(lit(list(names)), col("position")) for names in zip(*segment_filters)
    )
    return profiles.select(rule.alias("assigned_by"), segment.alias(SEGMENT), "*").drop(
        "position"
    )


def factor_return_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Screen every factor by correlating its raw and rank-normalised values with training returns."""
    train, _ = time_split(read_full_panel(spark, source))
    return screen_factors(train, get_factor_names(train))
