"""Time-based train/holdout splits, so that a model is always scored on periods after those it was trained on."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from panelcast.columns import PERIOD
from panelcast.operators.lookup import Lookup
from panelcast.operators.order_statistics import VALUE, nth_smallest


def find_first_holdout_period(panel: DataFrame, fraction: float = 0.5) -> int | None:
    """Return the period that follows the earliest ``floor(fraction * n)`` of the n distinct periods.

    Gaps between periods and row order do not affect the result. Returns ``None`` for an empty panel.
    """
    if not 0 <= fraction < 1:
        raise ValueError(f"fraction must be at least 0 and below 1, not {fraction}")
    periods = Lookup.of(panel.select(col(PERIOD).alias(VALUE)).dropna().distinct())
    n_periods = periods.count(VALUE)
    return (
        nth_smallest(periods, math.floor(fraction * n_periods) + 1)
        if n_periods
        else None
    )


def time_split(panel: DataFrame, fraction: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout rows. The cutoff is a literal, so the filter is pushed down to the file scan."""
    cutoff = lit(find_first_holdout_period(panel, fraction))
    return panel.filter(col(PERIOD) < cutoff), panel.filter(col(PERIOD) >= cutoff)


def split_label_column(panel: DataFrame, fraction: float = 0.5) -> Column:
    """Return a column that labels each row 'train' or 'holdout', for jobs that process both splits in one pass."""
    return when(
        col(PERIOD) < lit(find_first_holdout_period(panel, fraction)), "train"
    ).otherwise("holdout")
