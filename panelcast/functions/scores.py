"""Evaluation metrics computed from sums of squares."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, signum, sqrt, try_divide, var_pop, when


def r_score(sse: Column, sst: Column) -> Column:
    """Return the signed square root of R squared, clipped below at -1.

    ``sse`` is the sum of squared errors and ``sst`` is the total sum of squares of the label around its mean.
    A constant label scores 1 if it is forecast exactly and 0 otherwise. Empty input returns null.
    """
    r2 = 1 - try_divide(sse, sst)
    return (
        when(sst == 0, (sse == 0).cast("double"))
        .when(r2 <= -1, -1.0)
        .otherwise(signum(r2) * sqrt(F.abs(r2)))
    )


def correlation(cross_sum: Column, left_ss: Column, right_ss: Column) -> Column:
    """Compute Pearson correlation from centred sums of products and squares; null if either variance is zero."""
    corr = try_divide(cross_sum, sqrt(left_ss) * sqrt(right_ss))
    return when(F.abs(corr) > 1, signum(corr)).otherwise(corr)


def pearson(left: str, right: str) -> Column:
    """Aggregate the correlation of two non-null columns. Unlike ``corr``, returns null for a constant column."""
    variances = (
        when(F.min(column) < F.max(column), var_pop(column)) for column in (left, right)
    )
    return correlation(covar_pop(left, right), *variances)
