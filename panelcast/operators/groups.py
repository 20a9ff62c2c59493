"""Row-level expressions that depend on a chain of group statistics, for groups of any size.

An expression is written once against ``GroupStats`` and evaluated with one of two strategies. Groups that fit
comfortably in a task are shuffled once and use window functions, however many there are. The few larger groups
are never shuffled to a single task: each of their statistics is aggregated and joined back.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median, when

from panelcast.functions.aggregates import exact_mean
from panelcast.functions.text import quoted
from panelcast.operators.lookup import Lookup
from panelcast.operators.order_statistics import CARRIED, VALUE, medians

MAX_WINDOW_ROWS_SETTING = "spark.panelcast.window.maxRows"
DEFAULT_MAX_WINDOW_ROWS = 50_000

_SIZE = "_group_size"
_VALUE_MEAN = "_value_mean"
_ANY_SMALL = "_any_small"


class GroupStats(ABC):
    """Provides per-group statistics as columns, which later statistics can reference.

    ``value`` is the input column for the expressions, and ``value_mean`` is its group mean.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], value: Column):
        self._rows = rows
        self._keys = list(keys)
        self._names = (f"_statistic_{i}" for i in count())
        self.value = value
        self.value_mean = col(_VALUE_MEAN)

    @abstractmethod
    def mean(self, value: Column) -> Column:
        """Return the mean of the non-null values. The result is exact if the values are constant."""

    @abstractmethod
    def median_and_mean(
        self, median_input: Column, mean_input: Column
    ) -> tuple[Column, Column]:
        """Return the exact median of one column and the mean of another. Both must be null in the same rows."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the rows with all statistics requested so far."""


class _WindowGroupStats(GroupStats):
    def __init__(self, rows: DataFrame, keys: Sequence[str], value: Column):
        super().__init__(rows, keys, value)
        self._window = Window.partitionBy(*keys)
        self.value_mean = self.mean(value)

    def mean(self, value: Column) -> Column:
        return self._add(exact_mean(value, self._window))[0]

    def median_and_mean(
        self, median_input: Column, mean_input: Column
    ) -> tuple[Column, Column]:
        return self._add(
            median(median_input).over(self._window), avg(mean_input).over(self._window)
        )

    def rows(self) -> DataFrame:
        return self._rows

    def _add(self, *statistics: Column) -> tuple[Column, ...]:
        stat_columns = {next(self._names): statistic for statistic in statistics}
        self._rows = self._rows.withColumns(stat_columns)
        return tuple(map(col, stat_columns))


class _JoinGroupStats(GroupStats):
    """Statistics for the groups in ``stats_lookup``. Each is added to the lookup, so a pass needs only one join."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], value: Column, stats_lookup: Lookup
    ):
        super().__init__(rows, keys, value)
        self._figures = stats_lookup

    def mean(self, value: Column) -> Column:
        name = next(self._names)
        self._figures = self._figures.extend(
            self._rows, self._keys, **{name: exact_mean(value)}
        )
        return col(name)

    def median_and_mean(
        self, median_input: Column, mean_input: Column
    ) -> tuple[Column, Column]:
        median_col = next(self._names)
        mean_col = next(self._names)
        medians_df = medians(
            self.rows().select(
                *self._keys, median_input.alias(VALUE), mean_input.alias(CARRIED)
            ),
            self._keys,
        )
        stats_df = medians_df.selectExpr(
            *map(quoted, self._keys),
            f"median AS {median_col}",
            f"{CARRIED} / n_values AS {mean_col}",
        )
        self._figures = Lookup.of(
            self._figures.frame.join(stats_df, self._keys, "left")
        )
        return col(median_col), col(mean_col)

    def rows(self) -> DataFrame:
        return self._figures.attach(self._rows, self._keys, "inner")


def with_group_columns(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    build_columns: Callable[[GroupStats], Mapping[str, Column]],
) -> DataFrame:
    """Add the named columns that ``build_columns`` derives from ``value``. The ``keys`` must not be null.

    ``rows`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    max_window_rows = int(
        rows.sparkSession.conf.get(
            MAX_WINDOW_ROWS_SETTING, str(DEFAULT_MAX_WINDOW_ROWS)
        )
    )
    groups_df = rows.groupBy(*keys).agg(
        F.count("*").alias(_SIZE), exact_mean(value).alias(_VALUE_MEAN)
    )
    # Small groups are deduplicated into a single row of nulls, whose flag records that at least one exists.
    masked_columns = (
        when(col(_SIZE) > max_window_rows, col(name)).alias(name)
        for name in groups_df.columns
    )
    large_groups = Lookup.of(
        groups_df.select(
            *masked_columns, when(col(_SIZE) <= max_window_rows, True).alias(_ANY_SMALL)
        ).distinct()
    )

    def evaluate(group: GroupStats) -> DataFrame:
        new_columns = dict(build_columns(group))
        return (
            group.rows()
            .withColumns(new_columns)
            .select(*dict.fromkeys([*rows.columns, *new_columns]))
        )

    if not large_groups.count(_SIZE):
        return evaluate(_WindowGroupStats(rows, keys, value))
    large_result_df = evaluate(_JoinGroupStats(rows, keys, value, large_groups))
    if not large_groups.count(_ANY_SMALL):
        return large_result_df
    return evaluate(
        _WindowGroupStats(large_groups.attach(rows, keys, "left_anti"), keys, value)
    ).union(large_result_df)
