"""Jobs that validate, post-process and score forecasts submitted by external models.

Only the latest revision for each model and period is used. Unless a job states otherwise, a missing
or invalid forecast for a holdout return is scored as 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, signum, struct

from panelcast.columns import FORECAST, KEYS, MODEL, PERIOD, REGIME, SEGMENT, TARGET
from panelcast.functions.regimes import regime_by_sign
from panelcast.models.backtest import Scorecard
from panelcast.models.blended import BLEND_INPUTS
from panelcast.operators.cross_section import winsorize_and_center
from panelcast.operators.lookup import materialize_summary
from panelcast.operators.panel import with_pooled_segment
from panelcast.operators.scoring import merge_summaries_to_date, score, with_scores
from panelcast.operators.split import time_split
from panelcast.operators.submissions import (
    align_forecasts,
    current_forecasts,
    summarize_by_weight,
    summarize_all_periods,
    summarize_submissions,
    validate_submissions,
)
from panelcast.sources.sinks import write_by_period, write_tables
from panelcast.sources.tables import (
    read_entity_weights,
    read_panel,
    read_submissions,
    table_path,
)
from panelcast.workspace import materialize, resolve_output_path


def _read_holdout(spark: SparkSession, source: str, *factors: str) -> DataFrame:
    return time_split(read_panel(spark, source, factors))[1]


def _read_current_forecasts(spark: SparkSession, source: str) -> DataFrame:
    return current_forecasts(read_submissions(spark, source))


def submission_validation(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing entities, invalid forecasts and unexpected entities in each submission."""
    return validate_submissions(
        _read_current_forecasts(spark, source), _read_holdout(spark, source)
    )


def forecast_alignment(spark: SparkSession, source: str) -> DataFrame:
    """Join holdout returns to the 'pooled' and 'grouped' forecasts, flagging rows where all three are non-null."""
    aligned = align_forecasts(
        _read_holdout(spark, source), read_submissions(spark, source), BLEND_INPUTS
    )
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (TARGET, *BLEND_INPUTS))
    )
    return aligned.withColumn("is_complete", is_complete).fillna(0.0, BLEND_INPUTS)


def forecast_winsorize_center(spark: SparkSession, source: str) -> DataFrame:
    """Winsorise each submission's forecasts, then centre them on a market return of zero."""
    forecasts = materialize(
        _read_current_forecasts(spark, source).drop("revision"), "current-forecasts"
    )
    return winsorize_and_center(forecasts, FORECAST, [MODEL]).drop(FORECAST)


def period_rewards(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute per-period and cumulative scores for submitted periods, and write ``rewards`` partitioned by period."""
    period_scores = with_scores(
        summarize_submissions(
            _read_current_forecasts(spark, source), _read_holdout(spark, source)
        )
    )
    running_scores = with_scores(
        merge_summaries_to_date(
            period_scores.withColumn("own", struct("n_rows", "r_score", "correlation")),
            [MODEL],
        )
    )
    rewards = materialize_summary(
        running_scores.select(
            MODEL, PERIOD, "own.*", col("r_score").alias("running_r_score")
        )
    )
    write_by_period(rewards, table_path(resolve_output_path(spark, output), "rewards"))
    return rewards


def holdout_evaluation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score each model on all holdout periods, including those with no submission, and write the scores."""
    scorecard = Scorecard.from_summaries(
        summarize_all_periods(
            _read_current_forecasts(spark, source), _read_holdout(spark, source)
        )
    )
    return write_tables(scorecard.tables(), resolve_output_path(spark, output))[
        "overall_scores"
    ].drop("n_periods")


def weighted_r_score(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's entity-weighted R score on the holdout set."""
    weights = read_entity_weights(spark, source)
    summaries = summarize_by_weight(
        _read_current_forecasts(spark, source), _read_holdout(spark, source), weights
    )
    return with_scores(summaries).select(
        MODEL, "n_rows", col("weight").alias("total_weight"), "r_score"
    )


def regime_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each model overall and by regime, using only the holdout rows it has a forecast for."""
    # Drop null returns and reduce the regime column to its sign to keep the shuffle small.
    labelled = _read_holdout(spark, source, REGIME).dropna(subset=TARGET)
    returns = labelled.select(
        *KEYS, TARGET, signum(REGIME).cast("tinyint").alias(REGIME)
    )
    joined = (
        _read_current_forecasts(spark, source)
        .dropna(subset=FORECAST)
        .join(returns, list(KEYS))
    )
    return score(
        with_pooled_segment(joined, coalesce(regime_by_sign(REGIME), lit("none"))),
        [MODEL, SEGMENT],
    )
