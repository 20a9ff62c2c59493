"""Period filters. They use literal values, which enables partition pruning and row group skipping."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import expr

from panelcast.columns import PERIOD
from panelcast.functions.text import quoted


def is_in_periods(periods: Iterable[int]) -> Column:
    """Return whether the row's period is in ``periods``."""
    in_list = ", ".join(map(str, periods))
    return expr(f"{PERIOD} IN ({in_list})" if in_list else "false")


def spans_any_period(start_col: str, end_col: str, periods: Iterable[int]) -> Column:
    """Return whether any of ``periods`` is between ``start_col`` and ``end_col``, inclusive."""
    indexed = enumerate(sorted(set(periods)))
    runs = (
        [period for _, period in run]
        for _, run in groupby(indexed, lambda item: item[1] - item[0])
    )
    overlaps = (
        f"{quoted(start_col)} <= {run[-1]} AND {quoted(end_col)} >= {run[0]}"
        for run in runs
    )
    return expr(" OR ".join(overlaps) or "false")
