"""Percentile buckets and their normal scores."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

from panelcast.functions.text import array_literal, quoted

TOP_BUCKET = 99

# The standard normal quantile at the midpoint of each of the 100 percentile buckets.
NORMAL_SCORES = tuple(
    NormalDist().inv_cdf(0.005 + bucket / 100) for bucket in range(TOP_BUCKET + 1)
)


def percentile_bucket(rank: Column, total: Column) -> Column:
    """Return the percentile bucket (0 to 99) for a 1-based ``rank`` among ``total`` values."""
    # Divide first: multiplying first rounds differently and changes the result at some bucket boundaries.
    return floor(TOP_BUCKET * (rank / total)).cast("int")


def normal_score(bucket_col: str) -> Column:
    """Map a column of percentile buckets to normal scores."""
    return expr(f"get({array_literal(NORMAL_SCORES)}, {quoted(bucket_col)})")


def quadratic_term(column: str) -> Column:
    """Return the squared score, standardized to mean 0 and variance 1 for standard normal input."""
    return expr(f"({quoted(column)} * {quoted(column)} - 1) * sqrt(0.5)")
