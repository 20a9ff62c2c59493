"""Compute exact ranks and medians without a global sort.

Percentile buckets, medians and the n-th smallest value all reduce to assigning values to a *band*
(a contiguous range) of ranks, which requires exact ranks only at band boundaries. Values are first
counted in a coarse histogram. Cells (bins) that lie within one band are resolved immediately, and only
the few cells that span a boundary are rescanned and subdivided.

Each pass is a scan with a map-side aggregation, so it shuffles counts rather than rows. No task
holds more than one histogram, regardless of group size or the number of ties.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from panelcast.functions.text import quoted
from panelcast.operators.lookup import Lookup

VALUE = "value"
# Optional input column that is summed alongside the counts, which avoids a separate pass.
CARRIED = "carried"

# The initial histogram groups values that share this many leading bits into one cell.
SIGNIFICANT_BITS = 7
# Number of equal-width subcells per unresolved cell. It starts small so that map-side aggregation
# stays effective while many rows remain, and increases in later passes.
FIRST_FAN_OUT, LATER_FAN_OUT = 32, 1024
# Once a histogram's unresolved cells contain at most this many rows, they are split by distinct value.
EXACT_ROWS = 500_000

BandFunction = Callable[[Column, Column], Column]


def _carried_columns(rows: DataFrame) -> list[str]:
    return [CARRIED] if CARRIED in rows.columns else []


def _carried_sums(rows: DataFrame) -> list[Column]:
    return [F.sum(name).alias(name) for name in _carried_columns(rows)]


def _initial_cells(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Veltkamp splitting keeps only the leading bits; clamping prevents overflow.
    clamped = f"least(greatest(double({VALUE}), -1e290), 1e290)"
    scaled = f"{clamped} * {2 ** (53 - SIGNIFICANT_BITS) + 1}D"
    return values.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in (*keys, VALUE))
    ).selectExpr(
        *map(quoted, keys),
        VALUE,
        *_carried_columns(values),
        "0L AS parent",
        "bigint(null) AS parent_total",
        f"{scaled} - ({scaled} - {clamped}) AS cell",
        f"if(false, {VALUE}, 0) AS exact",
    )


def _refine_cells(
    rows: DataFrame, histogram: Lookup, keys: Sequence[str], fan_out: int
) -> DataFrame:
    join_keys = [*keys, "parent", "cell"]
    unresolved_df = histogram.attach(
        rows,
        join_keys,
        "inner",
        lambda cells: cells.filter("band IS NULL").drop(CARRIED),
    )
    return unresolved_df.selectExpr(
        *map(quoted, keys),
        VALUE,
        *_carried_columns(rows),
        "below AS parent",
        "total AS parent_total",
        f"nvl2(width, floor((double({VALUE}) - double(lo)) / width * {fan_out}), 0) AS cell",
        f"nvl2(width, 0, {VALUE}) AS exact",
    )


def _build_histogram(
    rows: DataFrame, keys: Sequence[str], band: BandFunction, rank_error: float
) -> DataFrame:
    """Compute each cell's count and rank range. Resolved cells are merged by band; unresolved ones keep ``cell``.

    ``parent`` identifies the subdivided cell by the number of values ranked below it. Unresolved
    cells have a ``width`` if they are still too large to split by distinct value.
    """
    parent_window = Window.partitionBy(*keys, "parent").orderBy("lo")
    running_count = F.sum("n").over(
        parent_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    parent_count = F.sum("n").over(
        parent_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    total = col("total")
    is_resolved = expr(f"lo = hi OR n - 1 <= {2 * rank_error}D * total") | (
        band(expr("below + 1"), total) == band(expr("below + n"), total)
    )
    unresolved_count = expr("sum(if(band IS NULL, n, 0))").over(
        Window.partitionBy(*keys, "parent")
    )
    # Adjacent 64-bit integers can round to the same double, but at most a few thousand of them.
    width = expr("nullif(double(hi) - double(lo), 0)")
    cell_aggs = map(
        expr,
        (
            "count(*) AS n",
            "min(value) AS lo",
            "max(value) AS hi",
            "max(parent_total) AS total",
        ),
    )
    sums = _carried_sums(rows)
    return (
        rows.groupBy(*keys, "parent", "cell", "exact")
        .agg(*cell_aggs, *sums)
        .withColumns(
            {
                "below": running_count + expr("parent - n"),
                "total": coalesce("total", parent_count),
            }
        )
        .withColumn("band", when(is_resolved, band(expr("below + (n + 1) / 2"), total)))
        .groupBy(
            *keys,
            "parent",
            "total",
            "band",
            expr("if(band IS NULL, cell, null) AS cell"),
        )
        .agg(
            *map(
                expr,
                (
                    "min(below) AS below",
                    "sum(n) AS n",
                    "min(lo) AS lo",
                    "max(hi) AS hi",
                ),
            ),
            *sums,
        )
        .withColumn(
            "width", when(col("band").isNull() & (unresolved_count > EXACT_ROWS), width)
        )
    )


def _refine_histograms(
    values: DataFrame, keys: Sequence[str], band: BandFunction, rank_error: float
) -> Iterator[DataFrame]:
    """Yield progressively finer histograms until every cell is resolved."""
    rows = _initial_cells(values, keys)
    for fan_out in chain([FIRST_FAN_OUT], repeat(LATER_FAN_OUT)):
        histogram = Lookup.of(_build_histogram(rows, keys, band, rank_error))
        yield histogram.frame
        if not histogram.count("cell"):
            return
        rows = _refine_cells(rows, histogram, keys, fan_out)
        if not histogram.count("width"):
            yield _build_histogram(rows, keys, band, rank_error)
            return


def compute_rank_bands(
    values: DataFrame, keys: Sequence[str], band: BandFunction, rank_error: float = 0.0
) -> DataFrame:
    """Bucket each group's ``value`` column into rank bands.

    ``band(rank, total)`` must be non-decreasing in the 1-based rank. Ties get their average rank.
    Returns one row per group and non-empty ``band``, with its count ``n``, minimum ``lo`` and
    maximum ``hi``. Rows with a null key or value are excluded.

    ``values`` is scanned two to four times, depending on group size, so it must be deterministic.
    ``rank_error`` is the allowed rank error as a fraction of the group size; a nonzero value can
    skip the final passes.
    """
    cells = reduce(
        DataFrame.unionByName,
        (h.drop("cell") for h in _refine_histograms(values, keys, band, rank_error)),
    )
    # Adding zero normalizes -0.0 to 0.0.
    band_aggs = map(expr, ("sum(n) AS n", "min(lo) + 0 AS lo", "max(hi) + 0 AS hi"))
    return (
        cells.filter("band IS NOT NULL")
        .groupBy(*keys, "band")
        .agg(*band_aggs, *_carried_sums(values))
    )


def medians(
    values: DataFrame, keys: Sequence[str], rank_error: float = 0.0
) -> DataFrame:
    """Return each group's ``n_values`` and the ``median`` of its ``value`` column (the mean of the two middle values)."""
    return medians_from_half_bands(
        compute_rank_bands(
            values, keys, lambda rank, total: 2 * rank > total + 1, rank_error
        ),
        keys,
    )


def medians_from_half_bands(half_bands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``medians`` from ``compute_rank_bands`` output whose band is true for values ranked above the middle."""
    # Ties share a band, so the halves may differ in size; the larger half then contains both middle values.
    boundaries = half_bands.groupBy(*keys).agg(
        expr("sum(n) AS n_values"),
        expr("sum(if(band, n, -n)) AS upper_excess"),
        expr("max(if(band, null, hi)) AS lower_end"),
        expr("min(if(band, lo, null)) AS upper_start"),
        *_carried_sums(half_bands),
    )
    middle_values = boundaries.select(
        *keys,
        "n_values",
        *_carried_columns(half_bands),
        expr("if(upper_excess > 0, upper_start, lower_end) AS lower_middle"),
        expr("if(upper_excess < 0, lower_end, upper_start) AS upper_middle"),
    )
    median_expr = "if(lower_middle = upper_middle, lower_middle, lower_middle / 2 + upper_middle / 2)"
    return middle_values.select(
        *keys,
        "n_values",
        expr(f"{median_expr} AS median"),
        *_carried_columns(half_bands),
    )


def nth_smallest(distinct_values: Lookup, n: int) -> int | float:
    """Return the n-th smallest value (1-based) of a ``value`` column that has no duplicates."""
    if distinct_values.local is not None:
        return np.partition(distinct_values.local[VALUE].to_numpy(), n - 1)[
            n - 1
        ].item()
    return (
        compute_rank_bands(distinct_values.frame, (), lambda rank, total: rank >= n)
        .filter("band")
        .first()
        .lo
    )
