"""Jobs that compute realised beta and residual risk over each entity's time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.columns import ENTITY, KEYS, PERIOD, REGIME, SEGMENT, TARGET
from panelcast.functions.regimes import regime_by_value
from panelcast.operators.decomposition import (
    Decomposition,
    compute_period_dispersion,
    compute_mean_returns,
    with_market,
    with_residuals,
)
from panelcast.operators.entity_series import (
    BETA_HORIZON,
    with_forward_beta,
    with_forward_ols_beta,
    with_running_sums,
    with_shifted,
)
from panelcast.operators.panel import with_pooled_segment
from panelcast.sources.tables import read_panel

_PARTS = ("market", "beta", "alpha", "dispersion", "rel_dev")


def entity_running_sums(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-entity running sums of the market return, its square, the entity return and the returns' product."""
    market, y = col("market"), col(TARGET)
    sum_exprs = {
        "cum_market": market,
        "cum_market_sq": market * market,
        "cum_y": y,
        "cum_product": market * y,
    }
    return with_running_sums(with_market(read_panel(spark, source)), sum_exprs).drop(
        TARGET
    )


def entity_shifts(spark: SparkSession, source: str) -> DataFrame:
    """Add the entity's previous return (lag) and the last return in its forward beta window (lead) to each row."""
    return with_shifted(
        read_panel(spark, source),
        [PERIOD, TARGET],
        {"previous": -1, "ahead": BETA_HORIZON - 1},
    )


def forward_beta(spark: SparkSession, source: str) -> DataFrame:
    """Compute each row's realised market beta over a 20-row forward window, without an intercept."""
    return with_forward_beta(with_market(read_panel(spark, source))).drop(TARGET)


def forward_ols_beta(spark: SparkSession, source: str) -> DataFrame:
    """Compute each row's realised market beta over a 20-row forward window, using OLS with an intercept."""
    return with_forward_ols_beta(with_market(read_panel(spark, source))).drop(TARGET)


def period_dispersion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the market return and the dispersion of residual returns for each period."""
    return compute_period_dispersion(
        with_residuals(with_market(read_panel(spark, source)))
    )


def return_decomposition(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each return into a market component and a residual, scaling the residual by its period's dispersion."""
    return Decomposition(with_market(read_panel(spark, source))).rows.select(
        *KEYS, TARGET, *_PARTS
    )


def segment_return_decomposition(spark: SparkSession, source: str) -> DataFrame:
    """Compute ``return_decomposition`` for the pooled panel and for each regime, treated as a separate market."""
    panel = read_panel(spark, source, [REGIME])
    regime = regime_by_value(REGIME)
    mean_returns = compute_mean_returns(with_pooled_segment(panel, regime), [SEGMENT])
    segmented = with_pooled_segment(panel.repartition(ENTITY), regime).drop(REGIME)
    return Decomposition(
        with_market(segmented, [SEGMENT], mean_returns), [SEGMENT]
    ).rows.select(SEGMENT, *KEYS, *_PARTS)
