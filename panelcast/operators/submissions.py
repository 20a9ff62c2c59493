"""Deduplicate, validate and score forecasts submitted by external forecasters, one full period at a time.

A *submission* is the set of rows that share a model, period and revision. Only the latest revision
for a model and period is used, and it fully replaces earlier revisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode_outer,
    expr,
    lit,
    row_number,
    when,
    xxhash64,
)

from panelcast.columns import ENTITY, FORECAST, KEYS, MODEL, PERIOD, TARGET
from panelcast.operators.lookup import Lookup, materialize_summary
from panelcast.operators.scoring import (
    fill_missing_forecasts_with_zero,
    select_label_totals,
    summarize,
    summarize_weighted,
)
from panelcast.workspace import materialize_and_cleanup, materialize

SUBMISSION_KEYS = (MODEL, PERIOD, "revision")

# All duplicates of a row are shuffled to one task. To limit skew, a model's rows for a period are pre-aggregated, at
# the cost of an extra scan, if their count exceeds this multiple of the distinct count by more than the tolerance.
MAX_DUPLICATION_RATIO = 1.5
MAX_TOLERATED_DUPLICATES = 10_000


def _get_latest_revisions(submissions: DataFrame, *aggregates: Column) -> Lookup:
    return Lookup.of(
        submissions.groupBy(MODEL, PERIOD).agg(
            F.max("revision").alias("revision"), *aggregates
        )
    )


def current_forecasts(submissions: DataFrame) -> DataFrame:
    """Return the latest revision's forecasts, deduplicated to one row per model, period and entity.

    If duplicates conflict, the largest forecast is kept. The output is partitioned and sorted by period and entity, so
    a join with a panel does not shuffle or sort it again.
    """
    # The approximate count only decides whether to pre-aggregate; the result is the same either way.
    n_distinct = approx_count_distinct(xxhash64("revision", ENTITY), rsd=0.1)
    has_excess_duplicates = (
        count("*") > MAX_DUPLICATION_RATIO * n_distinct + MAX_TOLERATED_DUPLICATES
    )
    latest_revisions = _get_latest_revisions(
        submissions, when(has_excess_duplicates, True).alias("_repeated")
    )
    latest_df = latest_revisions.attach(
        submissions.select(*SUBMISSION_KEYS, FORECAST, ENTITY), SUBMISSION_KEYS, "inner"
    )
    if latest_revisions.count("_repeated"):
        preaggregated_df = (
            latest_df.filter("_repeated")
            .groupBy(*SUBMISSION_KEYS, ENTITY, "_repeated")
            .agg(F.max(FORECAST).alias(FORECAST))
        )
        latest_df = latest_df.filter("_repeated IS NULL").unionByName(preaggregated_df)
    # A window shares its sort with the downstream join, whereas an aggregation would also need a hash table.
    dedup_window = Window.partitionBy(*KEYS, MODEL).orderBy(desc_nulls_last(FORECAST))
    ranked_df = latest_df.repartition(*KEYS).withColumn(
        "_copy", row_number().over(dedup_window)
    )
    return ranked_df.filter("_copy = 1").select(MODEL, *KEYS, "revision", FORECAST)


def align_forecasts(
    actuals: DataFrame, submissions: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Add one column per model to ``actuals``, holding its current forecast or null."""
    model_submissions = submissions.filter(col(MODEL).isin(*models))
    latest_df = _get_latest_revisions(model_submissions).attach(
        model_submissions, SUBMISSION_KEYS, "left_semi"
    )
    forecast_cols = (
        F.max(when(col(MODEL) == name, col(FORECAST))).alias(name) for name in models
    )
    return actuals.join(
        latest_df.groupBy(*KEYS).agg(*forecast_cols), list(KEYS), "left"
    )


def validate_submissions(forecasts: DataFrame, template: DataFrame) -> DataFrame:
    """Validate each submission against the keys that ``template`` expects for its period."""
    expected_keys = template.select(*KEYS, lit(True).alias("expected"))
    counts = (
        forecasts.join(expected_keys, list(KEYS), "left")
        .groupBy(*SUBMISSION_KEYS)
        .agg(
            expr(f"count_if(expected AND {FORECAST} IS NOT NULL) AS n_usable"),
            expr(f"count_if(expected AND {FORECAST} IS NULL) AS n_unusable"),
            expr("count_if(expected IS NULL) AS n_unknown"),
        )
    )
    expected_counts = template.groupBy(PERIOD).agg(count("*").alias("n_expected"))
    return (
        counts.join(expected_counts, PERIOD, "left")
        .fillna(0, "n_expected")
        .selectExpr(
            *SUBMISSION_KEYS,
            "n_expected",
            "n_usable",
            "n_unusable",
            "n_expected - n_usable - n_unusable AS n_absent",
            "n_unknown",
            "n_usable = n_expected AND n_unknown = 0 AS is_valid",
        )
    )


def _summarize_matched_forecasts(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    return summarize(
        forecasts.join(actuals.select(*KEYS, TARGET), list(KEYS), "left"),
        SUBMISSION_KEYS,
    )


def _compute_period_label_totals(actuals: DataFrame) -> DataFrame:
    return select_label_totals(
        summarize(actuals.dropna(subset=TARGET), [PERIOD], forecast=TARGET), [PERIOD]
    )


def summarize_submissions(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute one summary per submission over all returns in its period, treating missing forecasts as 0.

    Submissions for periods without returns are omitted.
    """
    return fill_missing_forecasts_with_zero(
        _summarize_matched_forecasts(forecasts, actuals).join(
            _compute_period_label_totals(actuals), PERIOD
        )
    )


def summarize_all_periods(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Like ``summarize_submissions``, but also scores each model on the periods that it skipped.

    If no period has returns, each model gets one empty summary with a null period.
    """
    matched_summaries = materialize_summary(
        _summarize_matched_forecasts(forecasts, actuals)
    )
    label_totals = materialize_summary(_compute_period_label_totals(actuals))
    all_periods = label_totals.agg(collect_list(PERIOD)).scalar()
    model_periods = (
        matched_summaries.select(MODEL)
        .distinct()
        .withColumn(PERIOD, all_periods)
        .withColumn(PERIOD, explode_outer(PERIOD))
    )
    joined_df = model_periods.join(matched_summaries, [MODEL, PERIOD], "left").join(
        label_totals, PERIOD, "left"
    )
    return fill_missing_forecasts_with_zero(
        joined_df.fillna(0, ["all_n_rows", "all_weight"])
    )


def summarize_by_weight(
    forecasts: DataFrame, actuals: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute one weighted summary per model over all returns of entities with a positive ``weight``.

    Missing forecasts are treated as 0.
    """
    labelled_df = actuals.select(*KEYS, TARGET).dropna()

    def summarize_models() -> DataFrame:
        weighted_df = materialize(
            labelled_df.join(weights.filter(col("weight") > 0), ENTITY),
            "weighted-returns",
        )
        joined_df = forecasts.join(weighted_df, list(KEYS), "left").select(
            MODEL, TARGET, FORECAST, "weight"
        )
        summaries = summarize_weighted(
            materialize(joined_df, "weighted-forecasts"), "weight", [MODEL]
        )
        label_totals = Lookup.of(
            select_label_totals(
                summarize_weighted(weighted_df, "weight", forecast=TARGET)
            )
        )
        return fill_missing_forecasts_with_zero(label_totals.attach(summaries, ()))

    return materialize_and_cleanup(summarize_models, "weighted-summaries")
