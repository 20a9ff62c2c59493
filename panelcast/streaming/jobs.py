"""Streaming jobs that process all available data in the ``source`` feeds, then stop and return the result table.

Rerunning a job with the same ``output`` resumes from its checkpoint. Each micro-batch reads at most
``files`` files per feed. ``forecaster`` is the directory that contains the saved model tables.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelcast.columns import ENTITY, KEYS, REGIME, REGIME_MODEL_FACTORS
from panelcast.models.blended import BlendedModel
from panelcast.models.regime import RegimeModel
from panelcast.operators.split import time_split
from panelcast.sources.model_store import read_published
from panelcast.sources.schemas import feed_schema
from panelcast.sources.sinks import read_stored
from panelcast.sources.tables import (
    read_with_schema,
    read_panel,
    read_submissions,
    table_path,
)
from panelcast.streaming import live
from panelcast.streaming.beta_labels import BetaLabels
from panelcast.streaming.deadlines import compute_deadline_costs
from panelcast.streaming.feeds import DEFAULT_FILES_PER_BATCH, FeedBacklog
from panelcast.streaming.ledger import SubmissionLedger
from panelcast.streaming.settlement import FEEDS, OPEN_HOURS, Settlement
from panelcast.workspace import resolve_output_path


def _keys(feed_df: DataFrame) -> str:
    return feed_df.select(*KEYS).schema.toDDL()


class _BacklogRun:
    """A single ``availableNow`` run that updates a live table from the feed backlog."""

    def __init__(
        self, spark: SparkSession, source: str, output: str | None, files: int
    ):
        self._spark = spark
        self.output = resolve_output_path(spark, output)
        self.feeds = FeedBacklog(spark, source, self.output, files)

    def finish(
        self,
        writer: DataStreamWriter,
        table: str,
        columns: str,
        published: bool = False,
    ) -> DataFrame:
        writer.trigger(availableNow=True).start().awaitTermination()
        if published:
            return read_published(
                self._spark,
                live.published_store_path(self.output),
                table,
                StructType.fromDDL(columns),
            )
        return read_stored(
            self._spark, table_path(self.output, table), StructType.fromDDL(columns)
        )


def stream_regime_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forecaster: str | None = None,
    files: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Generate forecasts for incoming feature rows with the saved regime model."""
    run = _BacklogRun(spark, source, output, files)
    model = RegimeModel.load(spark, forecaster or source)
    features = run.feeds.features(model.inputs)
    schema_ddl = f"{_keys(features)}, message_id bigint, y_hat double"
    return run.finish(
        live.maintain_forecasts(features, model, run.output), "forecasts", schema_ddl
    )


def stream_blended_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forecaster: str | None = None,
    files: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Generate forecasts for incoming feature rows with the saved blended model."""
    run = _BacklogRun(spark, source, output, files)
    model = BlendedModel.load(spark, forecaster or source)
    features = run.feeds.features(model.inputs)
    schema_ddl = f"{_keys(features)}, message_id bigint, pooled double, grouped double, y_hat double"
    return run.finish(
        live.maintain_forecasts(features, model, run.output), "forecasts", schema_ddl
    )


def stream_forecast_rewards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forecaster: str | None = None,
    files: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Run the end-to-end streaming pipeline: forecast each incoming period and score it as its returns arrive."""
    run = _BacklogRun(spark, source, output, files)
    model = RegimeModel.load(spark, forecaster or source)
    writer = live.maintain_forecast_rewards(
        run.feeds.features(model.inputs), run.feeds.returns(), model, run.output
    )
    return run.finish(
        writer,
        "rewards",
        "timestamp bigint, n_rows bigint, n_forecast bigint, r_score double",
    )


def stream_labelled_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Join incoming feature rows to their subsequent returns to produce labelled training data."""
    run = _BacklogRun(spark, source, output, files)
    factors = REGIME_MODEL_FACTORS
    features = run.feeds.features(factors)
    writer = live.maintain_labelled_rows(
        features, run.feeds.returns(), factors, run.output
    )
    values_ddl = ", ".join(f"{name} double" for name in (*factors, "y"))
    schema_ddl = f"{_keys(features)}, feature_message_id bigint, return_message_id bigint, {values_ddl}"
    return run.finish(writer, "labelled_rows", schema_ddl)


def stream_market_series(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Update each period's market return and standard deviation of returns as returns arrive."""
    run = _BacklogRun(spark, source, output, files)
    schema_ddl = "timestamp bigint, n_rows bigint, n_returns bigint, market double, y_stddev double"
    return run.finish(
        live.maintain_market_series(run.feeds.returns(), run.output),
        "market_series",
        schema_ddl,
    )


def stream_regime_curves(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Update each regime's mean and cumulative return from the feature and return feeds."""
    run = _BacklogRun(spark, source, output, files)
    writer = live.maintain_regime_curves(
        run.feeds.features([REGIME]), run.feeds.returns(), REGIME, run.output
    )
    schema_ddl = "regime string, timestamp bigint, n_rows bigint, mean_return double, cum_return double"
    return run.finish(writer, "regime_curves", schema_ddl, published=True)


def stream_period_rewards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Update each model's score per holdout period as its submissions and revisions arrive."""
    run = _BacklogRun(spark, source, output, files)
    _, holdout = time_split(read_panel(spark, source))
    writer = live.maintain_submission_scores(
        run.feeds.submissions(), holdout, run.output, overall=False
    )
    schema_ddl = "model string, timestamp bigint, revision int, n_rows bigint, n_forecast bigint, r_score double"
    return run.finish(writer, "period_scores", schema_ddl)


def stream_overall_score(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Update each model's overall score across the holdout periods it has submitted so far."""
    run = _BacklogRun(spark, source, output, files)
    _, holdout = time_split(read_panel(spark, source))
    writer = live.maintain_submission_scores(
        run.feeds.submissions(), holdout, run.output
    )
    schema_ddl = "model string, n_periods bigint, n_rows bigint, r_score double, correlation double"
    return run.finish(writer, "overall_scores", schema_ddl, published=True)


def stream_settlement_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forecaster: str | None = None,
    files: int = DEFAULT_FILES_PER_BATCH,
    open_hours: float = OPEN_HOURS,
    disorder_hours: float = 0.0,
    market_return: float = 0.0,
    more_to_come: bool = False,
) -> DataFrame:
    """Settle each period once, ``open_hours`` after its first message, and report final scores and late message counts.

    Forecasts are the saved regime model's predictions plus ``market_return``. Periods still open at the end of the
    input are also closed, unless ``more_to_come`` is set. Files within a run may be in any order. Files in a later
    run may contain messages up to ``disorder_hours`` older than the latest message from previous runs.
    """
    output = resolve_output_path(spark, output)
    model = RegimeModel.load(spark, forecaster or source).with_market_return(
        market_return
    )
    feeds = FeedBacklog(spark, source, output, files, timed=True)
    durations = timedelta(hours=open_hours), timedelta(hours=disorder_hours)
    settlement = Settlement(
        feeds.features(model.inputs), feeds.returns(), output, model, *durations
    )
    settlement.writer().trigger(availableNow=True).start().awaitTermination()
    if not more_to_come:
        settlement.close_all()
    return settlement.report()


def settlement_deadline_costs(spark: SparkSession, source: str) -> DataFrame:
    """Report the data each period would miss under deadlines from six hours to a week, to help tune ``open_hours``."""
    return compute_deadline_costs(
        {
            name: read_with_schema(spark, table_path(source, name), feed_schema(()))
            for name in FEEDS
        }
    )


def stream_beta_labels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Initialize the forward beta labels from the panel, then extend and correct them as returns arrive."""
    output = resolve_output_path(spark, output)
    labels = BetaLabels(spark, output)
    labels.start(read_panel(spark, source))
    labels.follow(FeedBacklog(spark, source, output, files).returns()).trigger(
        availableNow=True
    ).start().awaitTermination()
    return labels.read()


def forecast_ledger_upsert(
    spark: SparkSession, source: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Split all submissions by hash into ``loads`` batches, upsert each into the ledger, and return the ledger."""
    submissions = read_submissions(spark, source)
    ledger = SubmissionLedger(
        spark, resolve_output_path(spark, output), submissions.schema[ENTITY].dataType
    )
    for batch_index in range(loads):
        ledger.merge(
            submissions.filter(
                pmod(xxhash64(*KEYS, "revision"), lit(loads)) == batch_index
            )
        )
    return ledger.read()
