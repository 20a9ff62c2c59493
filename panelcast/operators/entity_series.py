"""Window functions over each entity's time series.

Panel keys are unique, so an entity has at most one row per period and its window partition is bounded
by the number of periods. Offsets and frames count rows, not periods, so gaps in a series are ignored.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from panelcast.columns import ENTITY, PERIOD, TARGET
from panelcast.operators.computed import Batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of rows in the forward window used to measure realized beta, including the current row.
BETA_HORIZON = 20

IS_FIRST = "_is_first"


def _entity_window(by: Sequence[str]) -> WindowSpec:
    # Put the entity first because Spark sorts fastest when the leading key has few ties.
    return Window.partitionBy(ENTITY, *by).orderBy(PERIOD)


def entity_row_number(by: Sequence[str] = ()) -> Column:
    """Return the 1-based row number within each entity, ordered by period."""
    return row_number().over(_entity_window(by))


def with_running_sums(
    df: DataFrame, terms: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add the running sum of each term. A null term yields null for that row and is ignored in later sums."""
    running_window = _entity_window(by).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns(
        {
            name: when(term.isNotNull(), F.sum(term).over(running_window))
            for name, term in terms.items()
        }
    )


def with_shifted(
    df: DataFrame,
    columns: Sequence[str],
    offsets: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<prefix>_<column>``: each column's lead by ``offsets[prefix]`` rows, or its lag if that is negative."""
    window = _entity_window(by)
    return df.withColumns(
        {
            f"{prefix}_{c}": lead(c, offset).over(window)
            for prefix, offset in offsets.items()
            for c in columns
        }
    )


def with_frame_end(df: DataFrame, horizon: int = BETA_HORIZON) -> DataFrame:
    """Add ``frame_end``: the last period of the row's beta window frame, or null if the frame is incomplete."""
    return df.withColumn(
        "frame_end", lead(PERIOD, horizon - 1).over(_entity_window(()))
    )


def _forward_frame(
    by: Sequence[str], horizon: int, skip_first: bool
) -> tuple[WindowSpec, Column]:
    """Return the beta window frame and its validity condition: full length, with no null returns."""
    frame = _entity_window(by).rowsBetween(0, horizon - 1)
    is_valid = count(col("market") * col(TARGET)).over(frame) == horizon
    if skip_first:
        is_valid &= entity_row_number(by) > 1
    return frame, is_valid


def with_forward_beta(
    df: DataFrame,
    by: Sequence[str] = (),
    horizon: int = BETA_HORIZON,
    skip_first: bool = True,
) -> DataFrame:
    """Add ``beta``: the no-intercept regression slope of the return on ``market`` over a forward window.

    It uses future data, so it can be a label but never a feature. With ``skip_first``, it is null for
    each entity's first row.
    """
    frame, is_valid = _forward_frame(by, horizon, skip_first)
    market = col("market")
    slope = try_divide(
        F.sum(market * col(TARGET)).over(frame), F.sum(market * market).over(frame)
    )
    return df.withColumn("beta", when(is_valid, slope))


def with_forward_ols_beta(
    df: DataFrame,
    by: Sequence[str] = (),
    horizon: int = BETA_HORIZON,
    skip_first: bool = True,
) -> DataFrame:
    """Add ``ols_beta``: like ``with_forward_beta`` but with an intercept; null if the market return is constant."""
    frame, is_valid = _forward_frame(by, horizon, skip_first)
    return df.withColumn(
        "ols_beta", when(is_valid, regr_slope(TARGET, "market").over(frame))
    )


def partition_and_sort_by_entity(df: DataFrame) -> DataFrame:
    """Partition by entity, sort by entity and period, and flag each entity's first row with ``IS_FIRST``."""
    return df.withColumn(IS_FIRST, entity_row_number() == 1).sortWithinPartitions(
        ENTITY, PERIOD
    )


def rebatch_by_entity(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Rebatch the output of ``partition_and_sort_by_entity`` so that no entity is split across batches."""
    buffer = []
    for batch in batches:
        entity_starts = np.flatnonzero(batch[IS_FIRST].to_numpy(zero_copy_only=False))
        if buffer and len(entity_starts):
            yield _joined(
                [
                    *buffer,
                    {
                        source: values[: entity_starts[0]]
                        for source, values in batch.items()
                    },
                ]
            )
            buffer = [
                {source: values[entity_starts[0] :] for source, values in batch.items()}
            ]
        else:
            buffer.append(batch)
    if buffer:
        yield _joined(buffer)


def _joined(batches: Sequence[Batch]) -> Batch:
    return {
        source: pa.concat_arrays([batch[source] for batch in batches])
        for source in batches[0]
    }


def compute_forward_betas(
    series_ids: np.ndarray, market: np.ndarray, y: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``beta`` as in ``with_forward_beta`` for a batch of complete series, along with a validity mask.

    ``series_ids`` identifies each row's series. Each series must be in time order, but series may be interleaved.
    """
    order = np.argsort(series_ids, kind="stable")
    series_ids = series_ids[order]
    market = market[order]
    y = y[order]
    n_frames = max(len(order) - horizon + 1, 0)

    def rolling_sum(values: np.ndarray) -> np.ndarray:
        # Sum each frame directly: with differences of cumulative sums, one large value would corrupt all later frames.
        return sum(values[offset : offset + n_frames] for offset in range(horizon))

    with np.errstate(all="ignore"):
        sum_squares = rolling_sum(market * market)
        slopes = rolling_sum(market * y) / sum_squares
    n_missing = np.append(0, np.cumsum(np.isnan(market) | np.isnan(y)))
    is_complete = (series_ids[horizon - 1 :] == series_ids[:n_frames]) & (
        n_missing[horizon:] == n_missing[:n_frames]
    )
    is_not_first = np.append(False, series_ids[1:] == series_ids[:-1])[:n_frames]
    valid_indices = np.flatnonzero(is_complete & is_not_first & (sum_squares != 0))
    betas = np.full(len(order), np.nan)
    has_beta = np.zeros(len(order), bool)
    betas[order[valid_indices]], has_beta[order[valid_indices]] = (
        slopes[valid_indices],
        True,
    )
    return betas, has_beta
