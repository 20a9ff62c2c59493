"""Return decomposition and recombination of component forecasts.

Both forecasters use the model::

    y = market * beta + dispersion * rel_vol * rel_alpha

``market`` and ``dispersion`` are per-period values; the other three are per-row.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

# Converts the mean absolute deviation of a normal variable to its standard deviation.
DEVIATION_TO_SIGMA = math.sqrt(math.pi / 2)

# Scales below this threshold are treated as floating-point noise and never used as divisors.
MIN_DIVISOR = 1e-12


def _safe_divisor(scale: Column) -> Column:
    return when(F.abs(scale) >= MIN_DIVISOR, scale)


def residual_alpha(y: Column, market: Column, beta: Column) -> Column:
    """Compute the residual return not explained by the market."""
    return y - market * beta


def relative_deviation(alpha: Column, dispersion: Column) -> Column:
    """Compute the absolute residual relative to its period's dispersion. The result averages 1 in each period."""
    return DEVIATION_TO_SIGMA * F.abs(alpha) / _safe_divisor(dispersion)


def relative_alpha(alpha: Column, rel_vol: Column, dispersion: Column) -> Column:
    """Normalize a residual by its expected volatility."""
    return alpha / _safe_divisor(rel_vol) / _safe_divisor(dispersion)


def alpha_forecast(dispersion: Column, rel_vol: Column, rel_alpha: Column) -> Column:
    """Combine component forecasts into a residual return forecast."""
    return dispersion * rel_vol * rel_alpha


def candidate_forecasts(
    alpha: Column, market: Column, beta: Column, constant: float | None
) -> dict[str, Column]:
    """Build six candidate return forecasts, keyed by name. ``constant`` is a substitute for the market forecast.

    All six are null if any component is null, so they are always compared on the same rows.
    """
    constant_market = lit(constant).cast("double")
    variants = {
        "alpha_only": alpha,
        "market_beta": market * beta,
        "constant_beta": constant_market * beta,
        "alpha_market_beta": alpha + market * beta,
        "alpha_constant_beta": alpha + constant_market * beta,
        "alpha_constant": alpha + constant_market,
    }
    is_complete = variants["alpha_market_beta"].isNotNull()
    return {name: when(is_complete, forecast) for name, forecast in variants.items()}
