"""Shared column names and default factor sets.

A panel has one row per entity and period. ``load_panel`` renames the source table's key and target
columns to the names below, so downstream functions do not need them as parameters.
"""

PERIOD = "timestamp"
ENTITY = "id"
TARGET = "y"
KEYS = (PERIOD, ENTITY)

FORECAST = "y_hat"
MODEL = "model"
FOLD = "fold"

# Return components predicted by the five stages of a forecaster.
COMPONENTS = ("market", "dispersion", "rel_alpha", "beta", "rel_vol")

# A segment is a set of rows with its own models: either all rows (pooled) or the rows of one regime.
SEGMENT = "segment"
POOLED = "all"

# Column and term names used internally by the forecasters. Input columns must not use them.
RESERVED_COLUMNS = frozenset(
    (
        SEGMENT,
        FOLD,
        FORECAST,
        "intercept",
        "n_rows",
        "raw_forecast",
        "clipped",
        "centered",
        "pooled",
        "grouped",
    )
    + ("market", "beta", "alpha", "dispersion", "rel_dev", "rel_vol", "rel_alpha")
)

# The two factors that classify rows into regimes, and the factor value that encodes each regime.
REGIME = "technical_22"
REGIME_PAIR = (REGIME, "technical_34")
REGIME_VALUES = {"neg": -0.5, "zero": 0.0, "pos": 0.5}


def _factor_names(**numbers_by_family) -> tuple[str, ...]:
    return tuple(
        f"{family}_{n}"
        for family, numbers in numbers_by_family.items()
        for n in numbers
    )


ALL_FACTORS = _factor_names(
    derived=range(2), fundamental=range(63), technical=range(43)
)

# Default input factors for each forecaster.
REGIME_MODEL_FACTORS = _factor_names(
    derived=(1,),
    fundamental=(0, 8, 18, 45, 50, 53, 56, 58),
    technical=(7, 20, 22, 30, 34, 35, 36, 40),
)
BLENDED_MODEL_FACTORS = _factor_names(
    fundamental=(0, 6, 8, 23, 53, 55, 60),
    technical=(7, 13, 20, 22, 29, 30, 34, 35, 40),
)
