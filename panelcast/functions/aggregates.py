"""Aggregates that are exact for constant input, so floating-point error is not mistaken for variance."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, stddev_samp, when

from panelcast.functions.returns import MIN_DIVISOR


def exact_mean(value: Column, window: WindowSpec | None = None) -> Column:
    """Return the mean over a group or window, with no rounding error if all values are equal."""
    minimum, maximum, mean = (
        agg(value).over(window) if window else agg(value) for agg in (F.min, F.max, avg)
    )
    return when(minimum == maximum, minimum).otherwise(mean)


def mean_or_zero(value: Column) -> Column:
    """Return ``exact_mean``, or 0 if there are no non-null values."""
    return coalesce(exact_mean(value), lit(0.0))


def scale_or_one(value: Column) -> Column:
    """Return the sample standard deviation, or 1 if it is undefined or negligible."""
    stddev = stddev_samp(value)
    return when(
        (F.min(value) < F.max(value)) & (stddev >= MIN_DIVISOR), stddev
    ).otherwise(1.0)
