"""Settle each period once at its deadline, then evict its state.

A period opens with its earliest message in either feed and closes a fixed time later. The *watermark* is the time up
to which both feeds have been read. Once it passes a period's close time, the on-time messages are deduplicated and
forecasts are generated, joined to the returns and scored. The output directory contains:

==================  ===========================================================================================
``aligned``         one row per key of each closed period, with its latest message ids, return and forecast
``period_scores``   each closed period's scores, summary statistics and close time
``late_messages``   deduplicated messages that missed their period's deadline, tagged with their ``feed``
``published``       a versioned store whose ``overall_scores`` aggregate all closed periods
``open_messages``   the working state, containing only the messages of open periods
==================  ===========================================================================================

The first two are written once per period. A batch appends its own messages and reads only the periods that it closes
or has late data for, so neither batch cost nor state size grows over the lifetime of the job.

State is kept in a table rather than Spark's state store, because the stateful operators would silently drop late
messages and would have to hold a large period in a single task.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import timedelta

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelcast.columns import ENTITY, FORECAST, KEYS, PERIOD, TARGET
from panelcast.functions.periods import is_in_periods
from panelcast.operators.lookup import Lookup
from panelcast.operators.scoring import (
    SUMMARY_FIELDS,
    SUMMARY_SCHEMA,
    merge_summaries,
    summarize,
    with_scores,
)
from panelcast.sources import model_store, schemas
from panelcast.sources.manifest import Manifest
from panelcast.sources.sinks import (
    append_by_period,
    read_stored,
    write_by_period,
    write_empty_periods,
)
from panelcast.sources.tables import table_path
from panelcast.streaming.feeds import COMPLETE_BEFORE
from panelcast.streaming.live import published_store_path
from panelcast.streaming.messages import current_pairs
from panelcast.workspace import temporary_tables

FEATURES, RETURNS = FEEDS = ("feature_feed", "return_feed")
OPEN_HOURS = 72.0

_WINNER_OF = {FEATURES: "feature_message_id", RETURNS: "return_message_id"}
_SCORES = f"{SUMMARY_SCHEMA}, r_score double, correlation double"
_ALIGNED = "timestamp bigint, id bigint, feature_message_id bigint, return_message_id bigint, y double, y_hat double"


@dataclass
class _SettlementState:
    """State persisted between batches. Times are microseconds since the Unix epoch.

    A *step* is one micro-batch or one ``close_all`` call. Its output is tagged with the step number and is only
    considered committed once the state has advanced past that step, so an interrupted step can be retried safely.
    """

    step: int = 0
    last_batch: int = -1
    read_up_to: dict[str, int] = field(default_factory=dict)
    closes_at: dict[int, int] = field(default_factory=dict)
    pooled_summary: list | None = None
    to_release: list[int] = field(default_factory=list)
    closing_all: bool = False


class Settlement:
    """Settles two message streams, both with a ``sent_at`` column, into the tables under ``output``.

    ``model`` forecasts a period from its deduplicated features. Without a model, the first stream must provide
    forecasts in ``y_hat``. A period stays open for ``open_for``; a message sent exactly at the close time is on time.

    A feed's watermark is its latest ``sent_at``, or ``COMPLETE_BEFORE`` if it has that column, minus the out-of-order
    tolerance ``disorder``. Within that tolerance, results do not depend on batch boundaries, restarts or which feed
    is ahead. A message that was sent on time but arrives after its period was settled is recorded as late, unless it
    is a duplicate or already superseded. Messages with a null key are ignored.
    """

    def __init__(
        self,
        features: DataFrame,
        returns: DataFrame,
        output: str,
        model: Transformer | None = None,
        open_for: timedelta = timedelta(hours=OPEN_HOURS),
        disorder: timedelta = timedelta(0),
    ):
        self._spark = features.sparkSession
        self._output = output
        self._model = model
        self._open_for, self._disorder = (
            duration // timedelta(microseconds=1) for duration in (open_for, disorder)
        )
        self._inputs = list(model.inputs) if model else [FORECAST]
        self._stream = _tag_feed(features, FEATURES, self._inputs).unionByName(
            _tag_feed(returns, RETURNS, [TARGET]), True
        )
        self._manifest = Manifest(self._spark, self._path("open_messages"))
        message_schema = self._stream.drop(COMPLETE_BEFORE).schema.toNullable()
        self._schemas = {
            "open_messages": message_schema,
            "late_messages": StructType(
                [*message_schema, *StructType.fromDDL("step bigint")]
            ),
            "aligned": schemas.with_stored_key_type(
                StructType.fromDDL(_ALIGNED), message_schema
            ),
            "period_scores": StructType.fromDDL(
                f"timestamp bigint, {_SCORES}, closes_at timestamp, step bigint"
            ),
        }

    def writer(self) -> DataStreamWriter:
        """Return an unstarted stream writer. Restarting with the same ``output`` resumes from the checkpoint."""
        writer = self._stream.writeStream.foreachBatch(self._take_batch)
        return writer.option("checkpointLocation", f"{self._output}/checkpoint")

    def close_all(self) -> None:
        """Settle all remaining open periods at the end of the input. The streaming query must not be running."""
        state = self._open_books()
        if state.closes_at:
            state.closing_all = True
            self._manifest.commit(asdict(state))
            self._finish_step(state, list(state.closes_at))

    def table(self, name: str, periods: Iterable[int] | None = None) -> DataFrame:
        """Read one of the period-partitioned tables, optionally restricted to ``periods``."""
        return read_stored(self._spark, self._path(name), self._schemas[name], periods)

    def report(self) -> DataFrame:
        """Return one row per closed period with its scores, late message counts by feed, and the overall scores."""
        feed_by_alias = {"n_late_features": FEATURES, "n_late_returns": RETURNS}
        count_exprs = (
            count_if(col("feed") == feed).alias(name)
            for name, feed in feed_by_alias.items()
        )
        late_counts = self.table("late_messages").groupBy(PERIOD).agg(*count_exprs)
        store_path = published_store_path(self._output)
        score_columns = ("r_score", "correlation")
        overall_row = model_store.read_published(
            self._spark, store_path, "overall_scores", StructType.fromDDL(_SCORES)
        ).first()
        overall_exprs = (
            lit(overall_row and overall_row[name])
            .cast("double")
            .alias(f"overall_{name}")
            for name in score_columns
        )
        report_df = (
            self.table("period_scores")
            .join(late_counts, PERIOD, "left")
            .fillna(0, list(feed_by_alias))
        )
        return report_df.select(
            PERIOD,
            "n_rows",
            "n_forecast",
            *feed_by_alias,
            *score_columns,
            *overall_exprs,
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._open_books().closing_all:
            self.close_all()
        state = self._open_books()
        if batch_id == state.last_batch:
            return
        messages = batch_df.dropna(subset=KEYS)
        time_aggs = F.min(unix_micros("sent_at")), F.max(unix_micros(COMPLETE_BEFORE))
        batch_stats = messages.groupBy("feed", PERIOD).agg(*time_aggs).collect()
        periods = {row[PERIOD] for row in batch_stats}
        closed_periods = self._settled(periods - state.closes_at.keys(), state.step)
        for feed, period, min_sent_at, read_up_to in batch_stats:
            state.read_up_to[feed] = max(
                state.read_up_to.get(feed, -math.inf), read_up_to
            )
            if period not in closed_periods:
                state.closes_at[period] = min(
                    state.closes_at.get(period, math.inf), min_sent_at + self._open_for
                )

        messages, state.last_batch = messages.drop(COMPLETE_BEFORE), batch_id
        if periods - closed_periods.keys():
            # A retried batch appends duplicates, which are deduplicated later like any redelivered message.
            append_by_period(
                messages.filter(~is_in_periods(closed_periods)),
                self._path("open_messages"),
            )
        watermark = (
            min(state.read_up_to.get(feed, -math.inf) for feed in FEEDS)
            - self._disorder
        )
        due_periods = [
            period
            for period, closes_at in state.closes_at.items()
            if closes_at < watermark
        ]
        if closed_periods:
            delayed_periods = {
                period
                for _, period, min_sent_at, _ in batch_stats
                if min_sent_at <= closed_periods.get(period, -math.inf)
            }
            self._set_aside(
                self._uncounted(
                    self._with_close(messages, closed_periods), delayed_periods
                ),
                closed_periods,
                state.step,
            )
        self._finish_step(state, due_periods)

    def _finish_step(self, state: _SettlementState, due_periods: list[int]) -> None:
        """Settle the due periods and commit the state. Their messages are evicted only after the commit."""
        if due_periods:
            closes_at = {period: state.closes_at.pop(period) for period in due_periods}
            messages = self._with_close(
                self.table("open_messages", due_periods), closes_at
            )
            self._set_aside(
                messages.filter(col("sent_at") > col("closes_at")),
                due_periods,
                state.step,
            )
            if (
                unsettled_periods := closes_at.keys()
                - self._settled(due_periods, state.step + 1).keys()
            ):
                self._align(
                    messages.filter(
                        (col("sent_at") <= col("closes_at"))
                        & is_in_periods(unsettled_periods)
                    )
                )
                scores = with_scores(
                    summarize(
                        self.table("aligned", unsettled_periods),
                        [PERIOD],
                        null_as_zero=True,
                    )
                )
                scores = self._with_close(scores, closes_at).withColumn(
                    "step", lit(state.step).cast("bigint")
                )
                write_by_period(scores, self._path("period_scores"))
            state.pooled_summary = self._publish_overall(
                state.pooled_summary, due_periods
            )
        state.step, state.to_release, state.closing_all = (
            state.step + 1,
            due_periods,
            False,
        )
        self._manifest.commit(asdict(state))
        self._release(state)

    def _align(self, on_time_df: DataFrame) -> None:
        """Write each key's forecast and latest return. A single aggregation deduplicates and joins the two feeds."""
        message_id_exprs = {
            name: when(col("feed") == feed, col("message_id"))
            for feed, name in _WINNER_OF.items()
        }
        pairs = current_pairs(on_time_df.withColumns(message_id_exprs), self._inputs)
        with temporary_tables():
            if self._model:
                has_features = col(_WINNER_OF[FEATURES]).isNotNull()
                forecasts = self._model.transform(pairs.filter(has_features))
                pairs = forecasts.unionByName(
                    pairs.filter(~has_features), allowMissingColumns=True
                )
            write_by_period(
                pairs.select(*self._schemas["aligned"].names), self._path("aligned")
            )

    def _publish_overall(
        self, previous_summary: list | None, periods: list[int]
    ) -> list:
        """Merge the summaries of ``periods`` into the running summary, publish its scores and return the summary."""
        summaries = self.table("period_scores", periods).select(*SUMMARY_FIELDS)
        if previous_summary:
            summaries = summaries.union(self._summary_row(previous_summary))
        merged_summary = list(merge_summaries(summaries, []).first())
        tables = {"overall_scores": with_scores(self._summary_row(merged_summary))}
        model_store.publish(
            self._spark,
            published_store_path(self._output),
            tables,
            model_store.LIVE_VERSIONS,
        )
        return merged_summary

    def _summary_row(self, summary_values: list) -> DataFrame:
        value_field_pairs = zip(summary_values, StructType.fromDDL(SUMMARY_SCHEMA))
        return self._spark.range(0, 1, 1, 1).select(
            *(lit(x).cast(f.dataType).alias(f.name) for x, f in value_field_pairs)
        )

    def _uncounted(self, messages: DataFrame, delayed_periods: set[int]) -> DataFrame:
        """Return the messages for closed periods, excluding on-time messages that are duplicates or superseded.

        Only ``delayed_periods`` have on-time messages in this batch, so only their ``aligned`` partitions are read.
        """
        settled_df = self.table("aligned", delayed_periods).select(
            *KEYS, *_WINNER_OF.values()
        )
        settled_id = coalesce(
            *(when(col("feed") == feed, col(name)) for feed, name in _WINNER_OF.items())
        )
        is_late = col("sent_at") > col("closes_at")
        on_time_df = (
            messages.filter(~is_late).distinct().join(settled_df, list(KEYS), "left")
        )
        missed_df = on_time_df.filter(
            settled_id.isNull() | (col("message_id") > settled_id)
        )
        return (
            messages.filter(is_late).unionByName(missed_df.drop(*_WINNER_OF.values()))
            if delayed_periods
            else messages
        )

    def _set_aside(self, late_df: DataFrame, periods: Iterable[int], step: int) -> None:
        existing_df = (
            self.table("late_messages", periods)
            .filter(col("step") < step)
            .select("feed", "message_id")
        )
        new_df = (
            late_df.drop("closes_at")
            .dropDuplicates(existing_df.columns)
            .join(existing_df, existing_df.columns, "left_anti")
        )
        write_by_period(
            new_df.withColumn("step", lit(step)), self._path("late_messages"), ["step"]
        )

    def _settled(self, periods: Iterable[int], before_step: int) -> dict[int, int]:
        """Return the close time of each of ``periods`` that was scored by a step earlier than ``before_step``."""
        scores = self.table("period_scores", periods).filter(col("step") < before_step)
        return dict(scores.select(PERIOD, unix_micros("closes_at")).collect())

    def _with_close(self, rows: DataFrame, closes_at: Mapping[int, int]) -> DataFrame:
        """Filter ``rows`` to the given periods and add their ``closes_at`` column."""
        close_times = pa.array(closes_at.values(), pa.timestamp("us", "UTC"))
        close_times_df = self._spark.createDataFrame(
            pa.table({PERIOD: list(closes_at), "closes_at": close_times})
        )
        return Lookup.of(close_times_df).attach(rows, [PERIOD], "inner")

    def _open_books(self) -> _SettlementState:
        state = _SettlementState(**self._manifest.read())
        state.closes_at = {
            int(period): close_time for period, close_time in state.closes_at.items()
        }
        self._release(state)
        return state

    def _release(self, state: _SettlementState) -> None:
        if state.to_release:
            table_name = "open_messages"
            write_empty_periods(
                self._spark,
                self._path(table_name),
                self._schemas[table_name],
                state.to_release,
            )
            state.to_release = []
            self._manifest.commit(asdict(state))

    def _path(self, name: str) -> str:
        return table_path(self._output, name)


def _tag_feed(stream: DataFrame, feed: str, values: list[str]) -> DataFrame:
    watermark_col = COMPLETE_BEFORE if COMPLETE_BEFORE in stream.columns else "sent_at"
    metadata_columns = (
        lit(feed).alias("feed"),
        "message_id",
        "sent_at",
        col(watermark_col).alias(COMPLETE_BEFORE),
    )
    return stream.select(*metadata_columns, PERIOD, ENTITY, *values)
