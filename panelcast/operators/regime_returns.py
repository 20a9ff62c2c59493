"""Return statistics by regime. The panel is aggregated once to a mean per regime and period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from panelcast.columns import PERIOD, TARGET
from panelcast.functions.regimes import regime_label
from panelcast.operators.lookup import materialize_summary
from panelcast.operators.scoring import score


def compute_regime_totals(df: DataFrame, regime_cols: Sequence[str]) -> DataFrame:
    """Compute the count (``n_rows``) and sum (``total``) of returns per period and combination of regime values."""
    return df.groupBy(PERIOD, *regime_cols).agg(
        count(TARGET).alias("n_rows"), F.sum(TARGET).alias("total")
    )


def compute_regime_returns(
    totals: DataFrame, splits: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Roll up regime totals to ``n_rows`` and ``mean_return`` per ``split_by``, ``regime`` and period.

    ``totals`` is the output of ``compute_regime_totals``. ``splits`` maps each split name to its regime columns.
    """
    labels = (
        struct(lit(name).alias("split_by"), regime_label(*cols).alias("regime"))
        for name, cols in splits.items()
    )
    return (
        totals.filter("n_rows > 0")
        .select(PERIOD, "n_rows", "total", inline(array(*labels)))
        .groupBy("split_by", "regime", PERIOD)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("total") / F.sum("n_rows")).alias("mean_return"),
        )
    )


def with_cumulative_return(returns: DataFrame) -> DataFrame:
    """Add ``cum_return``, each regime's equity curve. Returns are summed, not compounded."""
    cumulative_window = (
        Window.partitionBy("split_by", "regime")
        .orderBy(PERIOD)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return returns.withColumn(
        "cum_return", F.sum("mean_return").over(cumulative_window)
    )


def pivot_returns(totals: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Pivot ``compute_regime_totals`` output to one row per period, with a mean return column per named condition."""
    total, n_rows = col("total"), col("n_rows")
    means = (
        try_divide(F.sum(when(cond, total)), F.sum(when(cond, n_rows))).alias(name)
        for name, cond in conditions.items()
    )
    return totals.groupBy(PERIOD).agg(*means)


def _upper_triangle(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    left, right = (
        df.withColumnsRenamed(
            {name: f"{side}_{name}" for name in df.columns if name not in join_keys}
        )
        for side in ("left", "right")
    )
    return left.join(right, list(join_keys)).filter("left_regime < right_regime")


def correlate_regimes(returns: DataFrame) -> DataFrame:
    """Compute the upper triangle of each split's correlation matrix from ``compute_regime_returns`` output.

    ``pairwise_correlation`` covers the ``n_periods`` that both regimes share. ``correlation`` is the
    same value if neither has a missing period, else null. Only per-period means are joined, never panel rows.
    """
    series = materialize_summary(
        returns.select("split_by", "regime", PERIOD, "mean_return")
    )
    pair_keys = ["split_by", "left_regime", "right_regime"]
    regime_pairs = _upper_triangle(
        series.select("split_by", "regime").distinct(), ["split_by"]
    )
    pair_scores = score(
        _upper_triangle(series, ["split_by", PERIOD]),
        pair_keys,
        "left_mean_return",
        "right_mean_return",
    )
    period_counts = series.groupBy("split_by").agg(
        count_distinct(PERIOD).alias("all_periods")
    )
    return (
        regime_pairs.join(pair_scores, pair_keys, "left")
        .join(period_counts, "split_by")
        .selectExpr(
            *pair_keys,
            "coalesce(n_rows, 0) AS n_periods",
            "if(n_rows = all_periods, correlation, null) AS correlation",
            "correlation AS pairwise_correlation",
        )
    )
