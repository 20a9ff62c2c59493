"""Panel validation, column selection, and derived columns and segments."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from panelcast.columns import (
    ENTITY,
    KEYS,
    PERIOD,
    POOLED,
    SEGMENT,
    TARGET,
    RESERVED_COLUMNS,
)
from panelcast.functions.missing import finite_or_null
from panelcast.functions.normal import quadratic_term
from panelcast.operators.computed import Computed


def validate_keys(panel: DataFrame) -> DataFrame:
    """Return the panel unchanged, or raise ``ValueError`` if a key is null or duplicated."""
    counts = panel.groupBy(*KEYS).count()
    invalid_row = counts.filter(
        col(PERIOD).isNull() | col(ENTITY).isNull() | (col("count") > 1)
    ).first()
    if invalid_row is None:
        return panel
    key = (invalid_row[PERIOD], invalid_row[ENTITY])
    problem = "is incomplete" if None in key else f"comes {invalid_row['count']} times"
    raise ValueError(f"the panel key ({PERIOD}, {ENTITY}) = {key} {problem}")


def prepare_model_input(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Prepare input for a forecaster by replacing non-finite values in ``numeric_columns`` with null.

    Raises ``ValueError`` if a column uses a name reserved by the forecasters. A factor named 'beta', for
    example, would otherwise be silently overwritten by the label of the same name.
    """
    if conflicts := sorted(
        name for name in df.columns if name.lower() in RESERVED_COLUMNS
    ):
        raise ValueError(
            f"rename the column(s) {', '.join(conflicts)}: the forecasters use these names themselves"
        )
    return df.withColumns({name: finite_or_null(name) for name in numeric_columns})


def get_factor_names(panel: DataFrame) -> list[str]:
    """Return all column names except the keys and the target."""
    return [name for name in panel.columns if name not in (*KEYS, TARGET)]


def select_factors(
    panel: DataFrame, names: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the keys, the named factors (all by default) and the target if present."""
    if names is None:
        names = get_factor_names(panel)
    target = [TARGET] if TARGET in panel.columns else []
    return panel.select(
        *KEYS, *(name for name in dict.fromkeys(names) if name not in exclude), *target
    )


def build_forecast_inputs(
    panel: DataFrame, period: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the features and a prediction template of zero returns, for one period or for all periods."""
    df = panel if period is None else panel.filter(col(PERIOD) == period)
    return df.drop(TARGET), df.select(*KEYS, lit(0.0).alias(TARGET))


def with_pooled_segment(df: DataFrame, regime: Column) -> DataFrame:
    """Explode each row into one for the pooled segment and, unless ``regime`` is null, one for its regime."""
    segments = explode(array(lit(POOLED), regime))
    return df.withColumn(SEGMENT, segments).filter(col(SEGMENT).isNotNull())


def quadratic_names(columns: Sequence[str]) -> list[str]:
    """Return the names of the columns added by ``with_quadratic_terms``."""
    return [f"{name}_sqr" for name in columns]


def with_quadratic_terms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the centred square of each column so that a linear model can fit nonlinear effects."""
    return df.withColumns(
        dict(zip(quadratic_names(columns), map(quadratic_term, columns)))
    )


def append_quadratic_terms(columns: Computed) -> Computed:
    """Extend computed columns with the same terms that ``with_quadratic_terms`` adds."""
    names = [*columns, *quadratic_names(columns.names)]
    return columns.then(
        lambda values: np.vstack([values, (values * values - 1) * np.sqrt(0.5)]),
        names=names,
    )
