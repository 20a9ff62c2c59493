"""Live tables that are updated incrementally as messages arrive.

Each ``maintain_*`` function takes streams and an ``output`` directory and returns an unstarted writer, so
the caller chooses the trigger. Most tables are partitioned by period. The two that are rewritten in full,
``regime_curves`` and ``overall_scores``, are published as versions under ``output/published``, so
readers never see a partial write; see ``model_store.get_current_version_path``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from panelcast.columns import KEYS, MODEL, PERIOD, TARGET
from panelcast.functions.periods import is_in_periods
from panelcast.models.blended import BlendedModel
from panelcast.models.regime import RegimeModel
from panelcast.operators.lookup import materialize_summary
from panelcast.operators.regime_returns import (
    compute_regime_returns,
    compute_regime_totals,
    with_cumulative_return,
)
from panelcast.operators.scoring import merge_summaries, summarize, with_scores
from panelcast.operators.submissions import current_forecasts, summarize_submissions
from panelcast.sources import model_store, schemas
from panelcast.sources.sinks import read_stored, write_by_period, write_empty_periods
from panelcast.sources.tables import table_path
from panelcast.streaming.messages import current_messages, current_pairs, union_feeds
from panelcast.streaming.winners import BUCKET, ChangeSet, DeduplicatedTable

# Number of hash buckets per period for mergeable aggregates. Only affected buckets are recomputed.
BUCKETS = 8


def published_store_path(output: str) -> str:
    """Return the path of the versioned store for a streaming job's ``regime_curves`` or ``overall_scores``."""
    return f"{output}/published"


def _collect_periods(rows: DataFrame) -> list[int]:
    return sorted(row[PERIOD] for row in rows.select(PERIOD).distinct().collect())


def _overwrite_affected_periods(rows: DataFrame, path: str, touched: list[int]) -> None:
    """Overwrite the affected period partitions, clearing any that a correction has left without rows."""
    write_by_period(rows, path)
    write_empty_periods(
        rows.sparkSession, path, rows.schema, set(touched) - set(_collect_periods(rows))
    )


def maintain_forecasts(
    features: DataFrame, model: RegimeModel | BlendedModel, output: str
) -> DataStreamWriter:
    """Maintain ``forecasts``, a fitted model's forecast per row. A late row or correction recomputes its period."""

    def refresh(changes: ChangeSet) -> None:
        write_by_period(
            model.transform(changes.winners.drop(BUCKET)),
            table_path(output, "forecasts"),
        )

    return DeduplicatedTable(output, current_messages).follow(features, refresh)


def maintain_forecast_rewards(
    features: DataFrame,
    returns: DataFrame,
    model: RegimeModel | BlendedModel,
    output: str,
) -> DataStreamWriter:
    """Maintain ``forecasts``, written without waiting for returns, and ``rewards``, their score for each period."""
    forecasts_path = table_path(output, "forecasts")

    def refresh(changes: ChangeSet) -> None:
        pairs = changes.winners.drop(BUCKET)
        # Returns do not affect forecasts, so only recompute forecasts for periods with new features.
        if stale_periods := _collect_periods(
            changes.batch.dropna(subset="feature_message_id")
        ):
            feature_rows = pairs.filter(is_in_periods(stale_periods)).dropna(
                subset="feature_message_id"
            )
            write_by_period(
                model.transform(feature_rows.drop("return_message_id", TARGET)),
                forecasts_path,
            )
        schema = schemas.with_stored_key_type(schemas.FORECASTS, pairs.schema)
        forecasts = read_stored(
            pairs.sparkSession, forecasts_path, schema, changes.periods
        )
        joined_df = (
            pairs.select(*KEYS, TARGET).dropna().join(forecasts, list(KEYS), "left")
        )
        rewards = with_scores(
            materialize_summary(summarize(joined_df, [PERIOD], null_as_zero=True))
        )
        output_df = rewards.select(
            PERIOD, "n_rows", "n_forecast", "r_score", "correlation"
        )
        _overwrite_affected_periods(
            output_df, table_path(output, "rewards"), changes.periods
        )

    return DeduplicatedTable(
        output, partial(current_pairs, factors=model.inputs)
    ).follow(union_feeds(features, returns), refresh)


def maintain_labelled_rows(
    features: DataFrame, returns: DataFrame, factors: Sequence[str], output: str
) -> DataStreamWriter:
    """Maintain ``labelled_rows``, features joined to returns for training. Setting a return to null deletes its row."""

    def refresh(changes: ChangeSet) -> None:
        labelled_df = changes.winners.drop(BUCKET).dropna(
            subset=["feature_message_id", TARGET]
        )
        _overwrite_affected_periods(
            labelled_df, table_path(output, "labelled_rows"), changes.periods
        )

    return DeduplicatedTable(output, partial(current_pairs, factors=factors)).follow(
        union_feeds(features, returns), refresh
    )


def maintain_market_series(returns: DataFrame, output: str) -> DataStreamWriter:
    """Maintain ``market_series``, each period's mean return and standard deviation, merged from bucket summaries."""
    summaries_path = table_path(output, "return_summaries")

    def refresh(changes: ChangeSet) -> None:
        summaries = summarize(changes.winners, [PERIOD, BUCKET], forecast=TARGET)
        write_by_period(summaries, summaries_path, [BUCKET])
        period_summaries = merge_summaries(
            read_stored(
                summaries.sparkSession,
                summaries_path,
                summaries.schema,
                changes.periods,
            ),
            [PERIOD],
        )
        series = period_summaries.selectExpr(
            PERIOD,
            "n_seen AS n_rows",
            "n_forecast AS n_returns",
            "coalesce(y_mean, 0) AS market",
            "sqrt(try_divide(if(y_ss < 0, 0, y_ss), n_forecast - 1)) AS y_stddev",
        )
        write_by_period(series, table_path(output, "market_series"))

    return DeduplicatedTable(output, current_messages, BUCKETS).follow(returns, refresh)


def maintain_regime_curves(
    features: DataFrame, returns: DataFrame, regime: str, output: str
) -> DataStreamWriter:
    """Maintain ``regime_curves``, each regime's mean and cumulative return per period.

    A correction changes all later cumulative values, so the curves are rebuilt after every batch from the
    ``regime_totals`` table, which has only one row per period, bucket and regime.
    """
    totals_path = table_path(output, "regime_totals")

    def refresh(changes: ChangeSet) -> None:
        matched_df = changes.winners.dropna(
            subset=["feature_message_id", "return_message_id"]
        )
        totals = compute_regime_totals(matched_df, [regime, BUCKET])
        write_by_period(totals, totals_path, [BUCKET])
        all_totals = read_stored(totals.sparkSession, totals_path, totals.schema)
        curves = with_cumulative_return(
            compute_regime_returns(all_totals, {regime: [regime]})
        )
        _publish(curves.drop("split_by"), "regime_curves", output)

    dedup_table = DeduplicatedTable(
        output, partial(current_pairs, factors=[regime]), BUCKETS
    )
    return dedup_table.follow(union_feeds(features, returns), refresh)


def maintain_submission_scores(
    submissions: DataFrame, actuals: DataFrame, output: str, overall: bool = True
) -> DataStreamWriter:
    """Maintain ``period_scores``, each submission's score against ``actuals``, treating missing forecasts as 0.

    Models are hashed into buckets, and a submission only causes its own bucket to be rescored. If ``overall`` is
    set, also publish ``overall_scores``, aggregated over the periods each model has submitted. These are computed
    from the stored period summaries, so rows from earlier periods are never reread.
    """
    scores_path = table_path(output, "period_scores")

    def refresh(changes: ChangeSet) -> None:
        returns = actuals.filter(is_in_periods(changes.periods))
        scores = with_scores(
            summarize_submissions(changes.winners, returns)
        ).withColumn(BUCKET, dedup_table.bucket())
        write_by_period(scores, scores_path, [BUCKET])
        if overall:
            _publish_overall_scores(
                read_stored(scores.sparkSession, scores_path, scores.schema), output
            )

    dedup_table = DeduplicatedTable(output, current_forecasts, BUCKETS, bucket_by=MODEL)
    return dedup_table.follow(submissions, refresh)


def _publish_overall_scores(period_scores: DataFrame, output: str) -> None:
    _publish(
        with_scores(merge_summaries(period_scores, [MODEL], n_periods=count("*"))),
        "overall_scores",
        output,
    )


def _publish(rows: DataFrame, name: str, output: str) -> None:
    model_store.publish(
        rows.sparkSession,
        published_store_path(output),
        {name: rows},
        model_store.LIVE_VERSIONS,
    )
