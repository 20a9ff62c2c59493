"""Jobs that compare returns across regimes to assess whether each regime needs a separate model."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.columns import REGIME_PAIR, REGIME_VALUES
from panelcast.operators.regime_returns import (
    correlate_regimes,
    pivot_returns,
    compute_regime_returns,
    compute_regime_totals,
    with_cumulative_return,
)
from panelcast.sources.sinks import write_table
from panelcast.sources.tables import read_panel
from panelcast.workspace import resolve_output_path

_SPLITS = {column: [column] for column in REGIME_PAIR} | {"both": REGIME_PAIR}


def _load_regime_totals(spark: SparkSession, source: str) -> DataFrame:
    return compute_regime_totals(read_panel(spark, source, REGIME_PAIR), REGIME_PAIR)


def regime_equity_curves(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the mean and cumulative return per regime and period, grouped by each regime column and by both."""
    curves = with_cumulative_return(
        compute_regime_returns(_load_regime_totals(spark, source), _SPLITS)
    )
    return write_table(curves, resolve_output_path(spark, output), "equity_curves")


def regime_correlations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the correlations between regimes' mean return series, grouped by each regime column and by both."""
    correlations = correlate_regimes(
        compute_regime_returns(_load_regime_totals(spark, source), _SPLITS)
    )
    return write_table(
        correlations, resolve_output_path(spark, output), "regime_correlations"
    )


def regime_return_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pivot mean returns to one row per period, with a column for each regime and each regime pair."""
    t22_filters, t34_filters = (
        {name: col(c) == value for name, value in REGIME_VALUES.items()}
        for c in REGIME_PAIR
    )
    pivot_filters = (
        {f"t22_{name}": condition for name, condition in t22_filters.items()}
        | {f"t34_{name}": condition for name, condition in t34_filters.items()}
        | {
            f"pair_{a}_{b}": t22_filters[a] & t34_filters[b]
            for a, b in product(t22_filters, t34_filters)
        }
    )
    return pivot_returns(_load_regime_totals(spark, source), pivot_filters)
