"""Cross-validation folds. Rows within a period are correlated, so a period is never split across folds."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import IntegerType, StructField, StructType

from panelcast.columns import FOLD, PERIOD
from panelcast.operators.lookup import Lookup

N_FOLDS = 5


def with_time_blocks(
    df: DataFrame,
    by: Sequence[str] = (),
    n_folds: int = N_FOLDS,
    output_col: str = FOLD,
    periods: DataFrame | None = None,
) -> DataFrame:
    """Add a fold column that splits each group's period range into contiguous blocks of equal width.

    Blocks are based on period values, so gaps count toward the width and a block may be short or empty. Pass
    ``periods`` to compute the ranges from a smaller table with the same groups and periods.
    """
    width = expr(f"(max({PERIOD}) - min({PERIOD})) div {n_folds} + 1 AS _width")
    period_ranges = Lookup.of(
        (df if periods is None else periods)
        .groupBy(*by)
        .agg(F.min(PERIOD).alias("_first"), width)
    )
    block_index = expr(f"int(({PERIOD} - _first) div _width)")
    return (
        period_ranges.attach(df, by)
        .withColumn(output_col, block_index)
        .drop("_first", "_width")
    )


def fold_column_name(label: str) -> str:
    """Return the name of the fold column that ``with_balanced_folds`` adds for a label."""
    return f"{label}_{FOLD}"


def assign_balanced_folds(
    df: DataFrame, labels: Sequence[str], by: Sequence[str] = (), n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign each group's periods to folds of nearly equal size, separately for each label.

    Returns one row per period, with each label's non-null count under the label's name and its fold under
    ``fold_column_name`` (null if the count is 0). Periods are assigned greedily, largest first, to the
    smallest fold. This is inherently sequential, but it processes only one count per period.
    """
    return _assign_folds_from_counts(_count_labels(df, labels, by), labels, by, n_folds)


def _count_labels(df: DataFrame, labels: Sequence[str], by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by, PERIOD).agg(*(count(label).alias(label) for label in labels))


def _assign_folds_from_counts(
    counts_df: DataFrame, labels: Sequence[str], by: Sequence[str], n_folds: int
) -> DataFrame:
    fold_columns = {label: fold_column_name(label) for label in labels}

    def assign_folds(periods: pd.DataFrame) -> pd.DataFrame:
        for label, column in fold_columns.items():
            periods = periods.sort_values([label, PERIOD], ascending=[False, True])
            fold_sizes = np.zeros(n_folds, np.int64)
            folds = []
            for size in periods[label]:
                smallest_fold = fold_sizes.argmin()
                fold_sizes[smallest_fold] += size
                folds.append(smallest_fold if size else None)
            periods[column] = pd.array(folds, "Int32")
        return periods

    schema = StructType(
        [
            *counts_df.schema,
            *(StructField(name, IntegerType()) for name in fold_columns.values()),
        ]
    )
    return counts_df.groupBy(*by).applyInPandas(assign_folds, schema)


def build_fold_lookup(
    counts_df: DataFrame,
    labels: Sequence[str],
    by: Sequence[str] = (),
    n_folds: int = N_FOLDS,
) -> Lookup:
    """Build a lookup of the ``assign_balanced_folds`` folds from per-period counts, one column per label."""
    return Lookup.of(
        _assign_folds_from_counts(counts_df, labels, by, n_folds).drop(*labels)
    )


def with_balanced_folds(
    df: DataFrame, labels: Sequence[str], by: Sequence[str] = (), n_folds: int = N_FOLDS
) -> DataFrame:
    """Add a fold column for each label, assigned as in ``assign_balanced_folds``."""
    return build_fold_lookup(_count_labels(df, labels, by), labels, by, n_folds).attach(
        df, [*by, PERIOD]
    )
