"""Helpers for unpivoting and aggregating wide tables with many factor columns.

Per-factor operations read the columns in narrow blocks, one scan per block. On a columnar table this
reads the same number of bytes, but a narrow scan stays vectorised and supports whole-stage codegen,
unlike a scan of 100 columns. It is several times faster.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, get, struct

from panelcast.columns import KEYS
from panelcast.functions.text import array_literal, array_expr, quoted

MAX_COLUMNS_PER_BLOCK = 12

# Upper bound on the partition count of any DataFrame.
_MAX_PARTITIONS = 2**31 - 1


def with_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or the partition count.

    Spark fuses consecutive operators into one method, which the JVM will not JIT-compile if it exceeds 8000 bytes. Two
    operators over a model's factors can reach that limit. A no-op coalesce ends the codegen stage.
    """
    return rows.coalesce(_MAX_PARTITIONS)


def split_column_blocks(columns: Sequence[str]) -> dict[int, Sequence[str]]:
    """Split the columns into near-equal blocks of at most ``MAX_COLUMNS_PER_BLOCK``, keyed by start position."""
    block_size = math.ceil(
        len(columns) / math.ceil(len(columns) / MAX_COLUMNS_PER_BLOCK)
    )
    return {
        start: columns[start : start + block_size]
        for start in range(0, len(columns), block_size)
    }


def _pack_blocks(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and block, with the ``keep`` columns and the block's ``_start`` and ``_values``."""
    block_dfs = (
        rows.selectExpr(
            *map(quoted, keep), f"{start} AS _start", f"{array_expr(block)} AS _values"
        )
        for start, block in split_column_blocks(columns).items()
    )
    return reduce(DataFrame.union, block_dfs)


def stack_by_position(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null value, with the ``keep`` columns, the column ``position`` and the ``value``.

    An integer is a cheaper grouping key than a name; ``map_positions_to_names`` restores the names.
    """
    exploded_df = _pack_blocks(rows, columns, keep).selectExpr(
        "*", "posexplode(_values) AS (_offset, value)"
    )
    stacked_df = exploded_df.selectExpr(
        *map(quoted, keep), "_start + _offset AS position", "value"
    )
    return stacked_df.filter("value IS NOT NULL")


def aggregate_by_position(
    rows: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    **agg_funcs: Callable[[Column], Column],
) -> DataFrame:
    """Apply each named aggregate to every column, returning one row per group and column ``position``.

    Each row needs one group lookup per block, whereas unpivoting first would need one per value.
    """
    value_cols = (
        get("_values", offset) for offset in range(len(split_column_blocks(columns)[0]))
    )
    agg_structs = (
        struct(
            *(agg_func(value_col).alias(name) for name, agg_func in agg_funcs.items())
        )
        for value_col in value_cols
    )
    return (
        _pack_blocks(
            rows,
            columns,
            [
                name
                for name in rows.columns
                if name in group_cols or name not in columns
            ],
        )
        .groupBy(*group_cols, "_start")
        .agg(array(*agg_structs).alias("_figures"))
        .selectExpr("*", "posexplode(_figures) AS (_offset, _own)")
        .selectExpr(*map(quoted, group_cols), "_start + _offset AS position", "_own.*")
        .filter(col("position") < len(columns))
    )


def map_positions_to_names(stacked_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` with ``factor``, the name of the column at that position."""
    factor_name = expr(f"get({array_literal(columns, 'string')}, position)")
    return stacked_df.withColumn("position", factor_name).withColumnRenamed(
        "position", "factor"
    )


def stack_factors(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = KEYS
) -> DataFrame:
    """Unpivot to one row per non-null value, with the ``keep`` columns, the ``factor`` name and the ``value``."""
    return map_positions_to_names(stack_by_position(rows, columns, keep), columns)


def cross_join_factors(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cross join the rows with the column names as ``factor``, so that reports include factors without values."""
    return rows.withColumn("factor", explode(expr(array_literal(columns, "string"))))
