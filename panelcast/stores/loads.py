"""Helpers for splitting a panel into incremental loads and filtering out already loaded periods."""

from collections.abc import Iterator, Mapping
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.columns import PERIOD
from panelcast.functions.periods import spans_any_period
from panelcast.operators.lookup import collect_parameters


def _count_rows_by_period(df: DataFrame) -> dict[int, int]:
    counts = collect_parameters(df.groupBy(PERIOD).count(), "the calendar")
    if counts[PERIOD].null_count:
        raise ValueError(f"a panel key is incomplete: some rows have no {PERIOD}")
    return dict(zip(counts[PERIOD].to_pylist(), counts["count"].to_pylist()))


def split_into_loads(panel: DataFrame, n_loads: int) -> Iterator[tuple[int, DataFrame]]:
    """Yield loads with roughly equal numbers of consecutive periods, numbered from 1 in time order.

    Empty loads are skipped.
    """
    if n_loads < 1:
        raise ValueError("there must be at least one load")
    periods = sorted(_count_rows_by_period(panel))
    for load_number, group in groupby(
        enumerate(periods), lambda item: n_loads * item[0] // len(periods) + 1
    ):
        load_periods = [period for _, period in group]
        yield load_number, panel.filter(
            col(PERIOD).between(load_periods[0], load_periods[-1])
        )


def filter_new_periods(
    load_df: DataFrame, loaded_counts: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the rows of periods not in ``loaded_counts`` and their row counts by period, keyed as in a manifest.

    Raises if a period is reloaded with a different row count, since one of the two loads must be incomplete.
    """
    counts = _count_rows_by_period(load_df)
    if mismatched_periods := sorted(
        period
        for period, n_rows in counts.items()
        if loaded_counts.get(str(period), n_rows) != n_rows
    ):
        raise ValueError(
            f"the period {mismatched_periods[0]} was loaded before with another number of rows"
        )
    new_counts = {
        str(period): n_rows
        for period, n_rows in counts.items()
        if str(period) not in loaded_counts
    }
    return (
        load_df
        if len(new_counts) == len(counts)
        else load_df.filter(spans_any_period(PERIOD, PERIOD, map(int, new_counts)))
    ), new_counts
