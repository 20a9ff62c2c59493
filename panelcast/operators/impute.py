"""Impute missing factor values with group medians."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import quoted, string_literal
from panelcast.operators.computed import Computed
from panelcast.operators.lookup import Lookup
from panelcast.operators.order_statistics import medians, medians_from_half_bands
from panelcast.operators.percentile_bands import compute_half_bands
from panelcast.operators.wide import map_positions_to_names, stack_by_position


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], factors: Sequence[str], rank_error: float = 0.0
) -> DataFrame:
    """Compute ``median`` and ``n_values`` for each group and factor with at least one non-null value.

    Rows with a null key are excluded. The median is exact unless ``rank_error`` is nonzero.
    """
    if rank_error:
        medians_df = medians(
            stack_by_position(df, factors, keys), [*keys, "position"], rank_error
        )
    else:
        medians_df = medians_from_half_bands(
            compute_half_bands(df, factors, keys), [*keys, "position"]
        )
    return map_positions_to_names(medians_df, factors).select(
        *keys, "factor", "n_values", "median"
    )


class GroupImputer:
    """Imputes missing factors from a lookup table with the ``keys``, ``factor`` and ``fill_value`` columns."""

    def __init__(
        self, fill_values_df: DataFrame, keys: Sequence[str], factors: Sequence[str]
    ):
        self._keys = list(keys)
        self._fill_columns = {
            factor: f"_fill_{factor}" for factor in factors if factor not in keys
        }
        pivot_exprs = (
            F.expr(
                f"max(if(factor = {string_literal(factor)}, fill_value, null)) AS {quoted(column)}"
            )
            for factor, column in self._fill_columns.items()
        )
        self._lookup = Lookup.of(fill_values_df.groupBy(*keys).agg(*pivot_exprs))

    @classmethod
    def fit(
        cls, train_df: DataFrame, keys: Sequence[str], factors: Sequence[str]
    ) -> "GroupImputer":
        """Fit an imputer using each group's exact medians. Key columns are never imputed."""
        medians_df = compute_group_medians(
            train_df, keys, [factor for factor in factors if factor not in keys]
        )
        return cls(medians_df.withColumnRenamed("median", "fill_value"), keys, factors)

    def fills(self) -> DataFrame:
        """Return the table of fill values from which this imputer can be rebuilt."""
        stacked_df = stack_by_position(
            self._lookup.frame, list(self._fill_columns.values()), self._keys
        )
        return map_positions_to_names(
            stacked_df, list(self._fill_columns)
        ).withColumnRenamed("value", "fill_value")

    def fill(self, df: DataFrame, count_as: str | None = None) -> DataFrame:
        """Impute missing factors. Values stay null where a key is null or the group has no fill value.

        If ``count_as`` is given, add a column of that name with the number of values imputed in each row.
        """
        column_pairs = {
            factor: (quoted(factor), quoted(column))
            for factor, column in self._fill_columns.items()
        }
        updated_exprs = {
            factor: f"coalesce({factor_col}, {fill_col})"
            for factor, (factor_col, fill_col) in column_pairs.items()
        }
        if count_as:
            imputed_flags = (
                f"bigint({factor_col} IS NULL AND {fill_col} IS NOT NULL)"
                for factor_col, fill_col in column_pairs.values()
            )
            updated_exprs[count_as] = " + ".join(imputed_flags)
        joined_df = self._lookup.attach(df, self._keys)
        passthrough_exprs = {name: quoted(name) for name in df.columns}
        return joined_df.selectExpr(
            *(
                f"{expr} AS {quoted(name)}"
                for name, expr in (passthrough_exprs | updated_exprs).items()
            )
        )

    def filled(
        self, df: DataFrame, factors: Sequence[str]
    ) -> tuple[DataFrame, Computed]:
        """Like ``fill``, but impute inside tasks. Return the DataFrame to evaluate on and the ``Computed`` factors."""
        indices = [
            i for i, factor in enumerate(factors) if factor in self._fill_columns
        ]
        df, fill_values = self._lookup.computed(
            df, self._keys, [self._fill_columns[factors[i]] for i in indices]
        )

        def impute(values: np.ndarray, defaults: np.ndarray) -> np.ndarray:
            for i, default in zip(indices, defaults):
                np.copyto(values[i], default, where=np.isnan(values[i]))
            return values

        return df, Computed.of(factors).then(impute, fill_values)
