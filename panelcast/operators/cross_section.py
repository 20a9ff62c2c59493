"""Cross-sectional (per-period) statistics and the transformations that use them.

A large period is never shuffled to a single task. Its statistics are aggregated map-side and joined
back, so a skewed period with a third of all rows costs no more than the same rows spread evenly.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from panelcast.columns import PERIOD, POOLED, SEGMENT
from panelcast.functions.aggregates import mean_or_zero, scale_or_one
from panelcast.functions.returns import DEVIATION_TO_SIGMA, MIN_DIVISOR
from panelcast.functions.text import quoted
from panelcast.operators.blocks import RowsOrBlocks
from panelcast.operators.computed import (
    Batch,
    Computed,
    as_rows,
    group_row_indices,
    map_batches,
)
from panelcast.operators.groups import GroupStats, with_group_columns
from panelcast.operators.lookup import Lookup
from panelcast.operators.wide import aggregate_by_position, map_positions_to_names

# Tasks pre-aggregate computed columns about this many rows at a time, so few partial aggregates per period are shuffled.
ROWS_PER_SUMMARY = 1 << 17


def mean_name(column: str) -> str:
    """Return the name of the column that holds the period mean of ``column``."""
    return f"{column}_mean"


def _scale_name(column: str) -> str:
    return f"{column}_scale"


def _aggregate_by_period(
    rows: RowsOrBlocks,
    columns: Sequence[str] | Computed,
    by: Sequence[str],
    **agg_funcs: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per period with ``n_rows`` and each aggregate of each column as ``<column>_<aggregate>``."""
    if isinstance(columns, Computed):
        stats_df = _compute_group_stats(rows, columns, [*by, PERIOD])
    else:
        stats_df = aggregate_by_position(
            rows, columns, [*by, PERIOD], n_rows=lambda _: count("*"), **agg_funcs
        )
    return _side_by_side(stats_df, list(columns), by, list(agg_funcs))


def _side_by_side(
    stats_df: DataFrame, columns: list[str], by: Sequence[str], stat_names: list[str]
) -> DataFrame:
    sorted_stats = sort_array(collect_list(struct("position", *stat_names)))
    collected_df = stats_df.groupBy(*by, PERIOD, "n_rows").agg(
        sorted_stats.alias("figures")
    )
    pivot_exprs = (
        f"figures[{i}].{name} AS {quoted(f'{c}_{name}')}"
        for name in stat_names
        for i, c in enumerate(columns)
    )
    return collected_df.selectExpr(*map(quoted, by), PERIOD, "n_rows", *pivot_exprs)


def _compute_group_stats(
    rows: RowsOrBlocks,
    columns: Computed,
    keys: Sequence[str],
    pooled: Computed | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and ``scale`` per group and ``position``.

    ``mean`` and ``scale`` match ``mean_or_zero`` and ``scale_or_one``. If ``pooled`` is given, every row is also
    aggregated into the pooled segment using those values.
    """
    key_exprs = [quoted(key) for key in keys]

    def aggregate_batch(
        key_arrays: list[pa.Array], matrix: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        order, group_starts = group_row_indices(key_arrays)
        sizes = np.diff(group_starts, append=len(order))
        group_keys = {
            key: array.take(order[group_starts]) for key, array in zip(keys, key_arrays)
        }
        for position, column in enumerate(matrix):
            values = column[order]
            is_present = ~np.isnan(values)
            n = np.add.reduceat(is_present, group_starts, dtype=np.int64)
            means = np.add.reduceat(
                np.where(is_present, values, 0.0), group_starts
            ) / np.maximum(n, 1)
            sum_sq_dev = np.add.reduceat(
                np.where(is_present, values - means.repeat(sizes), 0.0) ** 2,
                group_starts,
            )
            lo, hi = (
                pa.array(ufunc.reduceat(values, group_starts), mask=n == 0)
                for ufunc in (np.fmin, np.fmax)
            )
            counts = {"position": np.full(len(n), position), "n_rows": sizes, "n": n}
            yield pa.record_batch(
                group_keys
                | counts
                | {"centre": means, "squares": sum_sq_dev, "lo": lo, "hi": hi}
            )

    def aggregate_partition(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_arrays = [batch[expr] for expr in key_exprs]
            yield from aggregate_batch(key_arrays, columns.compute(batch))
            if pooled:
                segment_idx = keys.index(SEGMENT)
                key_arrays[segment_idx] = pa.repeat(
                    pa.scalar(POOLED, key_arrays[segment_idx].type),
                    len(key_arrays[segment_idx]),
                )
                yield from aggregate_batch(key_arrays, pooled.compute(batch))

    fields = "position bigint, n_rows bigint, n bigint, centre double, squares double, lo double, hi double"
    schema = f"{as_rows(rows).select(*key_exprs).schema.toNullable().toDDL()}, {fields}"
    sources = [*key_exprs, *columns.sources, *(pooled.sources if pooled else ())]
    partials_df = map_batches(
        rows, sources, aggregate_partition, schema, ROWS_PER_SUMMARY
    )
    group_window = Window.partitionBy(*key_exprs, "position")
    group_mean = try_divide(
        F.sum(col("n") * col("centre")).over(group_window),
        F.sum("n").over(group_window),
    )
    stddev = F.expr(
        "sqrt(try_divide(sum(squares + n * (centre - average) * (centre - average)), sum(n) - 1))"
    )
    has_variance = F.min("lo") < F.max("hi")
    return (
        partials_df.repartition(*key_exprs)
        .withColumn("average", group_mean)
        .groupBy(*key_exprs, "position")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            when(has_variance, F.max("average"))
            .otherwise(coalesce(F.min("lo"), lit(0.0)))
            .alias("mean"),
            when(has_variance & (stddev >= MIN_DIVISOR), stddev)
            .otherwise(1.0)
            .alias("scale"),
        )
    )


def compute_period_means(
    rows: RowsOrBlocks, columns: Sequence[str] | Computed, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and each column's equal-weight mean, ``<column>_mean``, per period (0 if all null)."""
    return _aggregate_by_period(rows, columns, by, mean=mean_or_zero)


def compute_segment_period_means(
    rows: RowsOrBlocks, per_segment: Computed, pooled: Computed
) -> DataFrame:
    """Compute period means of ``per_segment`` in each ``segment`` and ``pooled`` in the pooled segment, in one scan."""
    stats_df = _compute_group_stats(
        rows, per_segment, [SEGMENT, PERIOD], pooled
    ).filter(col(SEGMENT).isNotNull())
    return _side_by_side(stats_df, list(per_segment), [SEGMENT], ["mean"])


def period_stats(
    rows: RowsOrBlocks, columns: Sequence[str] | Computed, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``compute_period_means``, but also compute ``<column>_scale``.

    The scale is the sample standard deviation, or 1 where that is undefined or negligible.
    """
    return _aggregate_by_period(
        rows, columns, by, mean=mean_or_zero, scale=scale_or_one
    )


def period_stats_report(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``period_stats`` statistics with non-null counts, one row per period and column."""
    agg_funcs = {
        "n_values": count,
        "mean_value": mean_or_zero,
        "scale_value": scale_or_one,
    }
    report_df = map_positions_to_names(
        aggregate_by_position(rows, columns, [PERIOD], **agg_funcs), columns
    )
    return report_df.withColumnRenamed("factor", "column_name")


def standardize_by_period(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    stats: Lookup | None = None,
) -> DataFrame:
    """Center and scale each column within its period.

    Pass ``stats`` to reuse precomputed ``period_stats`` for these rows.
    """
    stats = stats or Lookup.of(period_stats(rows, columns, by))
    scaled_exprs = {
        c: f"({quoted(c)} - {quoted(mean_name(c))}) / {quoted(_scale_name(c))}"
        for c in columns
    }
    joined_df = stats.attach(rows, [*by, PERIOD])
    return joined_df.selectExpr(
        *(f"{scaled_exprs.get(c, quoted(c))} AS {quoted(c)}" for c in rows.columns)
    )


def standardize_computed(
    rows: RowsOrBlocks, columns: Computed, stats: Lookup
) -> tuple[RowsOrBlocks, Computed]:
    """Apply ``standardize_by_period`` to computed columns. Return the rows to evaluate them on, and the columns."""
    n = len(columns.names)
    rows, stat_columns = stats.computed(
        rows, [PERIOD], [*map(mean_name, columns), *map(_scale_name, columns)]
    )
    return rows, columns.then(
        lambda values, stat_values: (values - stat_values[:n]) / stat_values[n:],
        stat_columns,
    )


def winsorize(group: GroupStats, width: float = 3.0) -> Column:
    """Clip the group's value to ``width`` standard deviations around its median.

    The standard deviation is estimated from the mean absolute deviation about the mean. High values
    are capped first, and the lower bound is computed from the capped values.
    """
    value = group.value
    n_deviations = width * DEVIATION_TO_SIGMA
    median, mean_abs_dev = group.median_and_mean(value, F.abs(value - group.value_mean))
    capped = when(value.isNotNull(), least(value, median + n_deviations * mean_abs_dev))
    abs_dev = F.abs(capped - group.mean(capped))
    # A cap of at least one mean absolute deviation lies above both middle values, so it cannot change the median.
    median, mean_abs_dev = (
        group.median_and_mean(capped, abs_dev)
        if n_deviations < 1
        else (median, group.mean(abs_dev))
    )
    return when(
        value.isNotNull(), greatest(capped, median - n_deviations * mean_abs_dev)
    )


def centered(group: GroupStats, value: Column, offset: float = 0.0) -> Column:
    """Shift ``value`` so that its group mean equals ``offset``."""
    return value - group.mean(value) + offset


def winsorize_and_center(
    rows: DataFrame,
    column: str,
    by: Sequence[str] = (),
    width: float = 3.0,
    offset: float = 0.0,
) -> DataFrame:
    """Add ``clipped`` (the column winsorized within its period) and ``centered`` (``clipped`` with mean ``offset``).

    ``offset`` is the assumed market return. ``rows`` is scanned several times.
    """

    def build_columns(group: GroupStats) -> dict[str, Column]:
        clipped = winsorize(group, width)
        return {"clipped": clipped, "centered": centered(group, clipped, offset)}

    return with_group_columns(rows, [*by, PERIOD], col(column), build_columns)
