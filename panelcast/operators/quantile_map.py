"""Rank normalisation: replace each factor value with the normal score of its percentile.

Ranks are never joined back to rows. Fitting reduces a factor to at most 100 bins, and because
bucket assignment is monotonic, looking up a training value in the bins returns its exact bucket.
The same lookup is then applied to new rows.
"""

import copy
import math
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lead,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.types import BinaryType

from panelcast.columns import POOLED, SEGMENT
from panelcast.functions.normal import TOP_BUCKET, normal_score
from panelcast.functions.text import array_literal, quoted, string_literal
from panelcast.operators.blocks import Blocks
from panelcast.operators.computed import Batch, Computed, DerivedColumn, select_blocks
from panelcast.operators.lookup import collect_parameters
from panelcast.operators.percentile_bands import compute_percentile_bands
from panelcast.operators.wide import map_positions_to_names, stack_by_position

_PACKED_SLOTS_COLUMN = "_slots"


def compute_quantile_bins(
    df: DataFrame,
    factors: Sequence[str] | Computed,
    by_segment: bool = False,
    open_below: bool = True,
    and_pooled: bool = False,
) -> DataFrame:
    """Compute the exact percentile bins of each factor, over all rows or within each ``segment``.

    Returns one row per segment, factor and non-empty bucket, with ``n_values``, the half-open range
    [``lo``, ``hi``) and the normal score ``z``. The outermost bins are unbounded. If ``open_below`` is
    false, only bucket 0 is unbounded below, so when ties leave it empty a new minimum gets no score.

    ``and_pooled`` also computes the bins over all rows in the same scan as the per-segment bins. Computed factors
    can only be ranked over all rows.
    """
    group_cols = [SEGMENT] if by_segment else []
    bands = compute_percentile_bands(df, factors, group_cols, by_segment and and_pooled)
    band_window = Window.partitionBy(*group_cols, "position").orderBy("band")
    is_lowest = row_number().over(band_window) == 1 if open_below else col("band") == 0
    bins = bands.select(
        SEGMENT if by_segment else lit(POOLED).alias(SEGMENT),
        "position",
        col("band").alias("bucket"),
        col("n").alias("n_values"),
        when(is_lowest, -np.inf).otherwise(col("lo")).alias("lo"),
        lead("lo", default=np.inf).over(band_window).alias("hi"),
        normal_score("band").alias("z"),
    )
    return map_positions_to_names(bins, list(factors))


def approx_cut_points(
    df: DataFrame, factors: Sequence[str], rank_error: float
) -> DataFrame:
    """Estimate the lower cut point ``lo`` of buckets 1 to 99 for each factor, in one pass with quantile sketches.

    Each cut point is an observed value whose rank is within ``rank_error`` (a fraction of the count) of its target.
    """
    probabilities = array_literal(
        bucket / TOP_BUCKET for bucket in range(1, TOP_BUCKET + 1)
    )
    percentiles = percentile_approx(
        "value", expr(probabilities), math.ceil(1 / rank_error)
    )
    grouped = stack_by_position(df, factors).groupBy("position")
    factor_percentiles = grouped.agg(
        count("*").alias("n_values"), percentiles.alias("cuts")
    )
    cut_points = factor_percentiles.select(
        "position", "n_values", posexplode("cuts").alias("index", "lo")
    )
    buckets = map_positions_to_names(cut_points, factors).withColumn(
        "bucket", col("index") + 1
    )
    return buckets.select(
        "factor", "bucket", "n_values", "lo", normal_score("bucket").alias("z")
    )


class QuantileMap:
    """Looks up values in a table of bins with the columns ``segment``, ``factor``, ``lo`` and ``z``.

    A value falls in the bin with the greatest ``lo`` not above it. It maps to null if it is missing
    or there is no such bin. Each value costs one binary search over the edges of all segments, which
    gives its *slot* index, plus one array access for each segment that it is scored in.
    """

    def __init__(self, bins: DataFrame, factors: Sequence[str]):
        collected_bins = collect_parameters(bins, "the quantile map")
        self.bins = bins.sparkSession.createDataFrame(collected_bins, bins.schema)
        self.factors = list(factors)
        sorted_bins = collected_bins.to_pandas().sort_values("lo")
        self._segments = sorted({POOLED, *sorted_bins[SEGMENT]})
        self._bins_of = {factor: sorted_bins[:0] for factor in factors} | dict(
            iter(sorted_bins.groupby("factor"))
        )

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        factors: Sequence[str] | Computed,
        by_segment: bool = False,
        and_pooled: bool = False,
    ) -> "QuantileMap":
        """Fit the exact bins of each factor with ``compute_quantile_bins``."""
        return cls(
            compute_quantile_bins(train_df, factors, by_segment, and_pooled=and_pooled),
            list(factors),
        )

    def only(self, factors: Sequence[str]) -> "QuantileMap":
        """Return a copy of this map restricted to the given factors."""
        subset = copy.copy(self)
        subset.factors = list(factors)
        return subset

    def locate(self, df: DataFrame) -> DataFrame:
        """Add a slot index column for each factor by binary search. The result can be reused across ``read`` calls."""
        slot_cols = [_slot_name(factor) for factor in self.factors]
        edges = [self._edges(factor).tolist() for factor in self.factors]
        bucketizer = Bucketizer(
            inputCols=self.factors,
            outputCols=slot_cols,
            splitsArray=edges,
            handleInvalid="keep",
        )
        return bucketizer.transform(df)

    def read(
        self,
        bucketized_df: DataFrame,
        field: str = "z",
        by_segment: bool = False,
        suffix: str = "",
    ) -> DataFrame:
        """Replace each factor in the output of ``locate`` with its bin's ``z`` or ``bucket``.

        With ``suffix``, the result is added as a new column named after the factor plus the suffix.
        Uses the pooled bins, or with ``by_segment`` the bins of the row's ``segment``.
        """
        segments, segment_index_sql = self._maps(by_segment)
        indexed_df = bucketized_df.withColumn("_map", expr(segment_index_sql))
        output_cols = {
            factor + suffix: self._field_of(factor, field, segments)
            for factor in self.factors
        }
        return indexed_df.withColumns(output_cols).drop("_map")

    def normal_scores(
        self, df: DataFrame, by_segment: bool = False, suffix: str = ""
    ) -> DataFrame:
        """Map factor values to normal scores by applying ``locate`` and then ``read``."""
        return self.read(self.locate(df), "z", by_segment, suffix).drop(
            *map(_slot_name, self.factors)
        )

    def slots(self, values: Computed | None = None) -> Computed:
        """Compute slot indices like ``locate``, but in NumPy, for ``values`` or by default the factor columns."""
        # NumPy sorts NaN last, so it gets an extra slot, as in ``locate``.
        factor_edges = [
            np.append(self._edges(factor)[1:-1], np.nan) for factor in self.factors
        ]
        slot_type = self._slot_type()

        def find_slots(factors: np.ndarray) -> np.ndarray:
            indices = [
                np.searchsorted(edges, factor, side="right")
                for edges, factor in zip(factor_edges, factors)
            ]
            return np.array(indices, slot_type).reshape(factors.shape)

        return (values or Computed.of(self.factors)).then(find_slots)

    def pack(self, slots: Computed | None = None) -> Column:
        """Pack each row's ``slots`` into one binary column, using one or two bytes per factor."""
        return self._packed(slots or self.slots()).column().alias(_PACKED_SLOTS_COLUMN)

    def packed_blocks(
        self, df: DataFrame, keep_cols: Sequence[str], slots: Computed | None = None
    ) -> Blocks:
        """Select ``keep_cols`` and the packed slots column (see ``pack``) as blocks."""
        return select_blocks(
            df, keep_cols, **{_PACKED_SLOTS_COLUMN: self._packed(slots or self.slots())}
        )

    @staticmethod
    def _packed(slots: Computed) -> DerivedColumn:
        def pack_batch(batch: Batch) -> pa.Array:
            row_slots = slots.compute(batch).T
            offsets = np.arange(len(row_slots) + 1, dtype=np.int32) * (
                row_slots.shape[1] * row_slots.itemsize
            )
            return pa.Array.from_buffers(
                pa.binary(),
                len(row_slots),
                [None, *map(pa.py_buffer, (offsets, row_slots.tobytes()))],
            )

        return DerivedColumn(slots.sources, pack_batch, BinaryType())

    def scores(
        self,
        slots: Computed | None = None,
        by_segment: bool = False,
        missing: float = np.nan,
    ) -> Computed:
        """Look up ``z`` like ``read``, but in NumPy, from ``slots`` or by default the column produced by ``pack``."""
        slots, (segments, _) = slots or self._unpacked(), self._maps(by_segment)
        tables = (
            np.array(self._per_slot(factor, "z", segments), float)
            for factor in self.factors
        )
        # Add a fallback row for segments that have no fitted bins.
        tables = [
            np.pad(table, ((0, 1), (0, 0)), constant_values=np.nan) for table in tables
        ]
        tables = [np.where(np.isnan(table), missing, table) for table in tables]

        def lookup_scores(
            slot_indices: np.ndarray, segment_indices: np.ndarray | None = None
        ) -> np.ndarray:
            scores = np.empty(slot_indices.shape)
            for table, factor_slots, factor_scores in zip(tables, slot_indices, scores):
                # Every index is in range; "clip" only avoids the output buffering of the default mode.
                table.take(
                    (
                        factor_slots
                        if segment_indices is None
                        else segment_indices[0] * table.shape[1] + factor_slots
                    ),
                    out=factor_scores,
                    mode="clip",
                )
            return scores

        return slots.then(
            lookup_scores,
            *([Computed.place(SEGMENT, segments)] if by_segment else []),
            names=self.factors,
        )

    def drift(self, df: DataFrame) -> DataFrame:
        """Compare the training distribution with that of ``df``, as counts and shares per pooled bucket."""
        buckets = self.read(self.locate(df), "bucket")
        stacked_df = stack_by_position(buckets, self.factors).withColumnRenamed(
            "value", "bucket"
        )
        holdout_counts = map_positions_to_names(
            stacked_df.groupBy("position", "bucket").agg(count("*").alias("n_holdout")),
            self.factors,
        )
        train_counts = self.bins.where(col(SEGMENT) == POOLED).selectExpr(
            "factor", "bucket", "n_values AS n_train"
        )
        joined_df = train_counts.join(
            holdout_counts, ["factor", "bucket"], "left"
        ).fillna(0, "n_holdout")
        factor_window = Window.partitionBy("factor")
        return joined_df.withColumns(
            {
                "train_share": try_divide(
                    "n_train", F.sum("n_train").over(factor_window)
                ),
                "holdout_share": try_divide(
                    "n_holdout", F.sum("n_holdout").over(factor_window)
                ),
            }
        )

    def _maps(self, by_segment: bool) -> tuple[list[str], str]:
        """Return the segments to look up and a SQL expression for the index of a row's segment among them."""
        when_clauses = " ".join(
            f"WHEN {string_literal(segment)} THEN {n}"
            for n, segment in enumerate(self._segments)
        )
        return (
            (self._segments, f"CASE {SEGMENT} {when_clauses} END")
            if by_segment
            else ([POOLED], "0")
        )

    def _slot_type(self) -> np.dtype:
        return np.min_scalar_type(
            max((len(self._edges(factor)) for factor in self.factors), default=0)
        )

    def _unpacked(self) -> Computed:
        slot_type = self._slot_type()
        n_factors = len(self.factors)

        def unpack_batch(batch: Batch) -> np.ndarray:
            packed = batch[_PACKED_SLOTS_COLUMN].cast(pa.binary())
            _, offsets_buffer, data_buffer = packed.buffers()
            start = int(np.frombuffer(offsets_buffer, np.int32, packed.offset + 1)[-1])
            slots = np.frombuffer(
                data_buffer, slot_type, len(packed) * n_factors, start
            )
            return slots.reshape(len(packed), n_factors).T.copy()

        return Computed(self.factors, [_PACKED_SLOTS_COLUMN], unpack_batch)

    def _edges(self, factor: str) -> np.ndarray:
        # Bucketizer needs at least three edges, so zero is always included. It sorts -0.0 below 0.0, so
        # that edge is stored as -0.0 to keep both zeros in the same slot.
        edges = np.union1d(self._bins_of[factor]["lo"], [-np.inf, 0.0, np.inf])
        return np.where(edges == 0, -0.0, edges)

    def _field_of(self, factor: str, field: str, segments: Sequence[str]) -> Column:
        """Build a column that looks up ``field`` in an array literal, flattened by segment and then slot."""
        values = self._per_slot(factor, field, segments)
        lookup_array = array_literal(
            chain.from_iterable(values), self.bins.schema[field].dataType.simpleString()
        )
        return expr(
            f"get({lookup_array}, _map * {len(values[0])} + int({quoted(_slot_name(factor))}))"
        )

    def _per_slot(self, factor: str, field: str, segments: Sequence[str]) -> list[list]:
        """Return the values of ``field`` as a nested list indexed by segment and slot."""
        bins = self._bins_of[factor]
        slot_starts = self._edges(factor)[:-1]
        values = []
        for segment_bins in (bins[bins[SEGMENT] == segment] for segment in segments):
            bin_values = [None, *segment_bins[field].tolist()]
            # Bucketizer puts NaN in an extra slot at the end.
            values.append(
                [
                    *(
                        bin_values[index]
                        for index in np.searchsorted(
                            segment_bins["lo"], slot_starts, side="right"
                        )
                    ),
                    None,
                ]
            )
        return values


def _slot_name(factor: str) -> str:
    return f"_slot_{factor}"
