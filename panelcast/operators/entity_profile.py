"""Summary statistics over each entity's full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from panelcast.columns import ENTITY, KEYS, PERIOD, TARGET
from panelcast.operators.entity_series import (
    with_forward_beta,
    with_forward_ols_beta,
    with_shifted,
)
from panelcast.operators.profile import count_row_nulls


def profile_entities(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return each entity's coverage, total return and mean realized betas. Requires a ``market`` column.

    Every step is keyed by entity, so input already partitioned by entity needs no shuffle.
    """
    projected_df = df.select(
        *KEYS, TARGET, "market", count_row_nulls(factors).alias("n_missing")
    )
    betas_df = with_forward_ols_beta(
        with_forward_beta(with_shifted(projected_df, [PERIOD], {"previous": -1}))
    )
    return betas_df.groupBy(ENTITY).agg(
        count("*").alias("n_rows"),
        F.min(PERIOD).alias(f"first_{PERIOD}"),
        F.max(PERIOD).alias(f"last_{PERIOD}"),
        F.sum("n_missing").alias("n_missing_factors"),
        F.max(col(PERIOD) - col(f"previous_{PERIOD}")).alias("longest_gap"),
        F.sum(TARGET).alias("total_return"),
        count("beta").alias("n_beta"),
        avg("beta").alias("mean_beta"),
        avg("ols_beta").alias("mean_ols_beta"),
    )
