"""Decompose realized returns into market and residual components, which are the forecasters' labels."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.types import DoubleType, StructField, StructType

from panelcast.columns import PERIOD, SEGMENT, TARGET
from panelcast.functions.aggregates import mean_or_zero
from panelcast.functions.returns import (
    DEVIATION_TO_SIGMA,
    MIN_DIVISOR,
    relative_deviation,
    residual_alpha,
)
from panelcast.functions.text import quoted
from panelcast.operators.blocks import Blocks, RowsOrBlocks
from panelcast.operators.computed import (
    Batch,
    Computed,
    as_rows,
    map_to_blocks,
    select_rows,
)
from panelcast.operators.cross_section import mean_name
from panelcast.operators.entity_series import (
    BETA_HORIZON,
    IS_FIRST,
    compute_forward_betas,
    partition_and_sort_by_entity,
    rebatch_by_entity,
    with_forward_beta,
)
from panelcast.operators.lookup import Lookup
from panelcast.workspace import materialize

RETURN_COMPONENTS = ("market", "beta", "alpha")


def market_series(
    means: DataFrame, factors: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select period means as model inputs, renaming factor means to the factor and any mean return to ``market``."""
    renames = {mean_name(factor): factor for factor in factors} | {
        mean_name(TARGET): "market"
    }
    return means.select(
        PERIOD, *keep, *(name for name in means.columns if name in renames)
    ).withColumnsRenamed(renames)


def compute_mean_returns(rows: DataFrame, by: Sequence[str] = ()) -> Lookup:
    """Compute each period's equal-weight mean return, or 0 if all its returns are null."""
    return Lookup.of(
        rows.groupBy(*by, PERIOD).agg(
            mean_or_zero(col(TARGET)).alias(mean_name(TARGET))
        )
    )


def with_market(
    rows: DataFrame, by: Sequence[str] = (), means: Lookup | None = None
) -> DataFrame:
    """Add ``market``, the mean return of the row's period.

    Pass ``means`` to reuse the result of ``compute_mean_returns``, or other period means that include the return.
    """
    join_keys = [*by, PERIOD]
    means = means or compute_mean_returns(rows, by)
    return means.attach(
        rows,
        join_keys,
        narrow=lambda df: df.select(*join_keys, col(mean_name(TARGET)).alias("market")),
    )


def with_residuals(
    rows: DataFrame, by: Sequence[str] = (), horizon: int = BETA_HORIZON
) -> DataFrame:
    """Add the realized ``beta`` and the residual return ``alpha``. Requires a ``market`` column."""
    alpha = residual_alpha(col(TARGET), col("market"), col("beta"))
    return with_forward_beta(rows, by, horizon).withColumn("alpha", alpha)


def residual_blocks(
    rows: DataFrame,
    keep_columns: Sequence[str],
    markets: Mapping[str, tuple[Computed, bool]],
    horizon: int = BETA_HORIZON,
) -> Blocks:
    """Like ``with_residuals``, but against several markets in one shuffle.

    Returns ``keep_columns`` and the ``RETURN_COMPONENTS`` for each market. ``markets`` maps an output column prefix
    to each row's market return and a flag for whether to partition entity histories by ``segment``.
    """
    keep_exprs = [quoted(name) for name in keep_columns]
    returns = Computed.column(TARGET)
    segment_expr = quoted(SEGMENT)
    component_names = [
        prefix + component for prefix in markets for component in RETURN_COMPONENTS
    ]

    def compute_components(batch: Batch) -> Iterator[pa.Array]:
        (y,), entity_ids = (
            returns.compute(batch),
            batch[IS_FIRST].to_numpy(zero_copy_only=False).cumsum(),
        )
        for means, by_segment in markets.values():
            (market,), series_ids = means.compute(batch), entity_ids
            if by_segment:
                segments = batch[segment_expr].dictionary_encode(null_encoding="encode")
                series_ids = (
                    entity_ids * len(segments.dictionary) + segments.indices.to_numpy()
                )
            beta, has_beta = compute_forward_betas(series_ids, market, y, horizon)
            yield pa.array(market, from_pandas=True)
            yield from (
                pa.array(component, mask=~has_beta)
                for component in (beta, y - market * beta)
            )

    def decompose(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_entity(batches):
            yield pa.record_batch(
                [*map(batch.get, keep_exprs), *compute_components(batch)],
                [*keep_columns, *component_names],
            )

    sources = [*keep_exprs, IS_FIRST, *returns.sources]
    for means, by_segment in markets.values():
        sources += [*means.sources, segment_expr] if by_segment else means.sources
    fields = [
        *(rows.schema[name] for name in keep_columns),
        *(StructField(name, DoubleType()) for name in component_names),
    ]
    return map_to_blocks(
        partition_and_sort_by_entity(rows),
        sources,
        decompose,
        StructType(fields).toNullable(),
    )


def _safe_divide(values: Computed, scale: Computed) -> Computed:
    return values.then(
        lambda num, denom: num / np.where(np.abs(denom) >= MIN_DIVISOR, denom, np.nan),
        scale,
    )


def compute_relative_deviations(alpha: Computed, dispersion: Computed) -> Computed:
    """Return the ``Computed`` equivalent of ``relative_deviation``."""
    return _safe_divide(
        alpha.then(lambda values: DEVIATION_TO_SIGMA * np.abs(values)), dispersion
    )


def compute_relative_alphas(
    alpha: Computed, rel_vol: Computed, dispersion: Computed
) -> Computed:
    """Return the ``Computed`` equivalent of ``relative_alpha``."""
    return _safe_divide(_safe_divide(alpha, rel_vol), dispersion)


def compute_alpha_forecasts(
    dispersion: Computed, rel_vol: Computed, rel_alpha: Computed
) -> Computed:
    """Return the ``Computed`` equivalent of ``alpha_forecast``."""
    return dispersion.then(
        lambda disp, vol, alpha: disp * vol * alpha, rel_vol, rel_alpha
    )


def _dispersion_agg() -> Column:
    return (DEVIATION_TO_SIGMA * avg(F.abs("alpha"))).alias("dispersion")


def compute_period_dispersion(
    residuals_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each period's ``dispersion``, a robust standard deviation of its residuals, along with row counts."""
    return residuals_df.groupBy(*by, PERIOD).agg(
        count("*").alias("n_rows"),
        F.max("market").alias("market"),
        count("alpha").alias("n_alpha"),
        _dispersion_agg(),
    )


class Decomposition:
    """Return decomposition for rows that have a ``market`` column.

    ``rows`` holds the input plus ``beta``, ``alpha``, ``dispersion`` and ``rel_dev``. ``periods`` holds each
    period's ``dispersion`` and any ``extra_aggs`` over its residuals, which are computed in the same pass.

    The input is shuffled by entity unless it is already partitioned that way. Callers that duplicate rows
    per segment can halve the shuffle by repartitioning first.

    Stored ``residual_blocks`` can be passed instead. ``extra_aggs`` can then reference ``alpha`` and ``segment``.
    """

    def __init__(
        self,
        rows: RowsOrBlocks,
        by: Sequence[str] = (),
        horizon: int = BETA_HORIZON,
        **extra_aggs: Column
    ):
        self._keys = [*by, PERIOD]
        if isinstance(rows, Blocks):
            required_columns = [
                name
                for name in rows.schema.names
                if name in (*self._keys, SEGMENT, "alpha")
            ]
            residuals_df = as_rows(rows)
            agg_input_df = select_rows(rows, required_columns)
        else:
            residuals_df = agg_input_df = materialize(
                with_residuals(rows, by, horizon), "residuals"
            )
        aliased_aggs = (agg.alias(name) for name, agg in extra_aggs.items())
        self.periods = Lookup.of(
            agg_input_df.groupBy(*self._keys).agg(_dispersion_agg(), *aliased_aggs)
        )
        rel_dev = relative_deviation(col("alpha"), col("dispersion"))
        self.rows = self.with_dispersion(residuals_df).withColumn("rel_dev", rel_dev)

    def with_dispersion(self, rows: DataFrame) -> DataFrame:
        """Add the ``dispersion`` of each row's period."""
        return self.periods.attach(
            rows, self._keys, narrow=lambda df: df.select(*self._keys, "dispersion")
        )
