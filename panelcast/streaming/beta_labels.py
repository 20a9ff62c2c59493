"""Forward beta labels, updated incrementally as new and corrected returns arrive.

A row's label depends on its window *frame*: the row itself and its entity's following rows, up to the period
``frame_end``. The table is partitioned by ``cell``. Each partition covers a few periods and is one of three kinds:

==========  ===============================================================  ================
``open``    rows with incomplete frames, buffered for each entity            by their period
``first``   each entity's first row, which may get a label from a late row   by ``frame_end``
``filled``  all other rows                                                   by ``frame_end``
==========  ===============================================================  ================

The manifest records the period range spanned by each partition's frames. A batch looks up its entities in the keys of
the ``open`` and ``first`` partitions, and otherwise reads only the partitions around its own periods, however old they
are. It rewrites only partitions with affected frames, so old labels and the buffered rows of inactive entities are not
rewritten. Each partition is double-buffered in two directories, and the manifest commit switches them all atomically.
"""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    max_by,
    nvl2,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelcast.columns import ENTITY, KEYS, PERIOD, TARGET
from panelcast.functions.periods import is_in_periods, spans_any_period
from panelcast.operators.decomposition import compute_mean_returns, with_market
from panelcast.operators.entity_series import (
    BETA_HORIZON,
    entity_row_number,
    with_forward_beta,
    with_forward_ols_beta,
    with_frame_end,
)
from panelcast.operators.panel import validate_keys
from panelcast.sources.manifest import Manifest
from panelcast.sources.sinks import read_folders, overwrite_partitions
from panelcast.sources.tables import table_path
from panelcast.streaming.messages import current_messages
from panelcast.workspace import materialize, temporary_tables

CELL_PERIODS = 8
COLUMNS = (*KEYS, "message_id", TARGET, "market", "frame_end", "beta", "ols_beta")

_OPEN, _FIRST, _FILLED = "open", "first", "filled"


class _PartitionState(NamedTuple):
    side: int
    first_period: int
    last_period: int


class BetaLabels:
    """The ``beta_labels`` table under ``output``, with one row of ``COLUMNS`` per key in the history.

    The history is the initial panel with return messages upserted into it. For each key, the message with the highest
    id overwrites the return, even with null. The result does not depend on arrival order, batch boundaries or replays.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        self._path = table_path(output, "beta_labels")
        self._manifest = Manifest(spark, self._path)

    def start(self, panel: DataFrame, horizon: int = BETA_HORIZON) -> None:
        """Initialize the table by labelling ``panel`` with frames of ``horizon`` rows. No-op if already initialized."""
        if not self._manifest.read():
            history = validate_keys(panel).selectExpr(
                *KEYS, "bigint(null) AS message_id", TARGET, "false AS follows"
            )
            with temporary_tables():
                labels = materialize(
                    _with_beta_labels(with_market(history), horizon), "labels"
                )
                self._replace(
                    {"horizon": horizon, "schema": labels.schema.toDDL(), "cells": {}},
                    (),
                    labels,
                )

    def follow(self, returns: DataFrame) -> DataStreamWriter:
        """Return a stream writer that merges each micro-batch and resumes from the checkpoint under ``output``."""
        writer = returns.writeStream.foreachBatch(
            lambda batch_df, _: self.merge(batch_df)
        )
        return writer.option("checkpointLocation", f"{self._output}/checkpoint")

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of return messages and recompute the affected labels. Messages with a null key are ignored."""
        state = self._state()
        messages = current_messages(
            batch_df.select(*KEYS, "message_id", TARGET).dropna(subset=KEYS)
        )
        affected_periods, boundary_partitions = self._locate(state, messages)
        if not affected_periods:
            return
        # A return changes its period's market return, and so the label of every frame containing that period, for all entities.
        is_frame_affected = spans_any_period(PERIOD, "frame_end", affected_periods)
        spans = [(period, period) for period in affected_periods]
        frames = (
            self._read(state, _find_overlapping_partitions(state, spans))
            .filter(is_frame_affected)
            .groupBy("cell", "frame_end")
        )
        frames = frames.agg(F.min(PERIOD).alias("start")).collect()
        partitions_to_read = boundary_partitions | _find_overlapping_partitions(
            state, spans + [(frame.start, frame.frame_end) for frame in frames]
        )

        open_partitions = {
            name for name in partitions_to_read if name.startswith(_OPEN)
        }
        is_stale = col("cell").isin(*open_partitions) | is_frame_affected.eqNullSafe(
            True
        )
        history = _winners(
            self._read(state, partitions_to_read).withColumn("is_stale", is_stale),
            messages,
        )
        with temporary_tables():
            history = with_market(
                history,
                means=compute_mean_returns(
                    history.filter(is_in_periods(affected_periods))
                ),
            )
            history = history.withColumn("market", coalesce("market", "earlier_market"))
            # Non-stale rows are only read as input to the stale frames; their own frames may have gaps.
            updated_df = materialize(
                _with_beta_labels(history, state["horizon"], "is_stale").filter(
                    "is_stale"
                ),
                "labels",
            )
            changed_partitions = open_partitions | {
                row.cell
                for row in (*frames, *updated_df.select("cell").distinct().collect())
            }
            unchanged_df = self._read(state, changed_partitions).filter(~is_stale)
            self._replace(
                state,
                changed_partitions,
                unchanged_df.unionByName(updated_df.drop("is_stale")),
            )

    def read(self) -> DataFrame:
        """Read the labels as of the last committed batch. The snapshot is valid until the batch after next starts."""
        state = self._state()
        return self._read(state, state["cells"]).select(*COLUMNS)

    def _locate(self, state: dict, messages: DataFrame) -> tuple[set[int], set[str]]:
        """Return the periods affected by ``messages`` and the ``first`` and ``open`` partitions of their entities.

        An entity's first row gets a label when an earlier row arrives, so its period also counts as affected.
        """
        earliest_periods = messages.groupBy(ENTITY).agg(F.min(PERIOD).alias("earliest"))
        boundary_df = self._read(
            state, (name for name in state["cells"] if not name.startswith(_FILLED))
        )
        is_no_longer_first = col("cell").startswith(_FIRST) & (
            col("earliest") < col(PERIOD)
        )
        matched_df = boundary_df.join(earliest_periods, ENTITY).select(
            when(is_no_longer_first, col(PERIOD)).alias(PERIOD), "cell"
        )
        affected_rows = (
            matched_df.unionByName(messages.select(PERIOD), allowMissingColumns=True)
            .distinct()
            .collect()
        )
        return {row[PERIOD] for row in affected_rows} - {None}, {
            row.cell for row in affected_rows
        } - {None}

    def _replace(self, state: dict, names: Collection[str], rows: DataFrame) -> None:
        """Replace the contents of the named partitions with ``rows`` and commit the manifest."""
        spans = (
            rows.groupBy("cell")
            .agg(F.min(PERIOD), F.max(coalesce("frame_end", PERIOD)))
            .collect()
        )
        side_one_partitions = [
            name
            for name in names
            if name in state["cells"] and state["cells"][name].side == 0
        ]
        side = col("cell").isin(side_one_partitions).cast("int")
        overwrite_partitions(
            rows.withColumn("side", side), self._path, ["cell", "side"]
        )
        partitions = {
            name: partition
            for name, partition in state["cells"].items()
            if name not in names
        }
        partitions |= {
            name: _PartitionState(int(name in side_one_partitions), first, last)
            for name, first, last in spans
        }
        self._manifest.commit(state | {"cells": partitions})

    def _state(self) -> dict:
        if not (state := self._manifest.read()):
            raise FileNotFoundError(f"{self._path} has not been started from a panel")
        return state | {
            "cells": {
                name: _PartitionState(*fields)
                for name, fields in state["cells"].items()
            }
        }

    def _read(self, state: dict, names: Iterable[str]) -> DataFrame:
        partitions = state["cells"]
        partition_dirs = [
            f"{self._path}/cell={name}/side={partitions[name].side}"
            for name in names
            if name in partitions
        ]
        return read_folders(
            self._spark, self._path, StructType.fromDDL(state["schema"]), partition_dirs
        )


def _find_overlapping_partitions(state: dict, spans: list[tuple[int, int]]) -> set[str]:
    """Return the partitions that may contain rows of a frame with one of the given ``(start, end)`` spans.

    Such a row lies within the span, and its own frame, if complete, ends at or after the end of the span.
    """
    return {
        name
        for name, partition in state["cells"].items()
        for start, end in spans
        if partition.first_period <= end
        and partition.last_period >= (start if name.startswith(_OPEN) else end)
    }


def _winners(stored_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge stored rows and messages into the latest row per key, partitioned by entity for downstream windows."""
    combined_df = stored_df.unionByName(
        messages.withColumn("is_stale", lit(True)), allowMissingColumns=True
    )
    return (
        combined_df.repartition(ENTITY)
        .groupBy(*KEYS)
        .agg(
            F.max("message_id").alias("message_id"),
            nvl2(
                F.max("message_id"), max_by(TARGET, "message_id"), F.max(TARGET)
            ).alias(TARGET),
            F.max("market").alias("earlier_market"),
            F.max("is_stale").alias("is_stale"),
            (count_if(col("cell").startswith(_FILLED)) > 0).alias("follows"),
        )
    )


def _with_beta_labels(
    history: DataFrame, horizon: int, *passthrough_cols: str
) -> DataFrame:
    """Add the beta labels and the ``cell`` partition column.

    ``follows`` flags rows known to have an earlier row for the same entity, even if it is not in ``history``.
    """

    def build_partition_key(kind: str, period_col: str) -> Column:
        return concat(
            lit(kind),
            expr(f"string({period_col} - pmod({period_col}, {CELL_PERIODS}))"),
        )

    df = with_frame_end(history, horizon).withColumn(
        "follows", col("follows") | (entity_row_number() > 1)
    )
    df = with_forward_ols_beta(
        with_forward_beta(df, (), horizon, False), (), horizon, False
    )
    df = df.withColumns(
        {name: when(col("follows"), col(name)) for name in ("beta", "ols_beta")}
    )
    partition_key = (
        when(col("frame_end").isNull(), build_partition_key(_OPEN, PERIOD))
        .when(col("follows"), build_partition_key(_FILLED, "frame_end"))
        .otherwise(build_partition_key(_FIRST, "frame_end"))
    )
    return df.select(*COLUMNS, *passthrough_cols, partition_key.alias("cell"))
