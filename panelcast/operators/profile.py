"""Profiling statistics for a panel and its factors.

Counting distinct entities per factor would normally shuffle one record per row and factor. Instead, each
row's factors are packed into a presence bitmask, so only one narrow row per entity is shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    spark_partition_id,
    when,
)

from panelcast.columns import ENTITY, PERIOD, SEGMENT, TARGET
from panelcast.functions.scores import pearson
from panelcast.functions.text import array_expr, quoted
from panelcast.operators.panel import with_pooled_segment
from panelcast.operators.quantile_map import QuantileMap
from panelcast.operators.wide import (
    aggregate_by_position,
    split_column_blocks,
    cross_join_factors,
    map_positions_to_names,
)

_WORD_BITS = 63
_MIN_MAX_COLUMNS = ("first_timestamp", "last_timestamp", "min_value", "max_value")

# Sketches with 2**14 registers have a standard error below 1%.
HLL_LG_CONFIG_K = 14
# Number of tasks that merge the sketches for each regime and factor.
SKETCH_MERGE_TASKS = 64


def profile_panel(
    df: DataFrame, by: Sequence[str] = (), **sum_exprs: Column
) -> DataFrame:
    """Return each group's row count, distinct period and entity counts, and first and last period.

    Each keyword argument adds a column with the sum of the given per-row expression.
    """
    # Project the expressions first so that the distinct counts do not replicate their source columns.
    projected_df = df.select(
        *by, PERIOD, ENTITY, *(expr.alias(name) for name, expr in sum_exprs.items())
    )
    return projected_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_distinct(PERIOD).alias("n_periods"),
        count_distinct(ENTITY).alias("n_entities"),
        F.min(PERIOD).alias("first_timestamp"),
        F.max(PERIOD).alias("last_timestamp"),
        *(F.sum(name).alias(name) for name in sum_exprs),
    )


def profile_overlapping_groups(
    df: DataFrame, conditions: Sequence[Column]
) -> DataFrame:
    """Return ``profile_panel`` statistics for each non-empty group, keyed by its ``position`` in ``conditions``.

    Groups may overlap, but input rows are not duplicated: they are pre-aggregated by period and by entity.
    """
    sizes = array(*(count_if(condition) for condition in conditions)).alias("sizes")

    def group_nonzero_counts(key: str) -> GroupedData:
        counts = (
            df.groupBy(key)
            .agg(sizes)
            .select(key, posexplode("sizes").alias("position", "n"))
        )
        return counts.filter("n > 0").groupBy("position")

    period_stats = group_nonzero_counts(PERIOD).agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_periods"),
        F.min(PERIOD).alias("first_timestamp"),
        F.max(PERIOD).alias("last_timestamp"),
    )
    profiles = period_stats.join(
        group_nonzero_counts(ENTITY).agg(count("*").alias("n_entities")), "position"
    )
    return profiles.select(
        "position",
        "n_rows",
        "n_periods",
        "n_entities",
        "first_timestamp",
        "last_timestamp",
    )


def _presence_bitmask_exprs(columns: Sequence[str]) -> list[str]:
    """Return SQL expressions for bitmasks with one bit per column, set when the column is non-null."""
    chunks = (
        columns[start : start + _WORD_BITS]
        for start in range(0, len(columns), _WORD_BITS)
    )
    return [
        " | ".join(f"nvl2({quoted(c)}, {1 << bit}L, 0L)" for bit, c in enumerate(chunk))
        for chunk in chunks
    ]


def count_row_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(
        " - ".join(
            [
                f"{len(columns)}L",
                *(
                    f"bit_count({bitmask})"
                    for bitmask in _presence_bitmask_exprs(columns)
                ),
            ]
        )
    )


def _count_entities_per_factor(
    df: DataFrame, factors: Sequence[str], by: Sequence[str]
) -> DataFrame:
    presence = array(
        *(bit_or(F.expr(bitmask)) for bitmask in _presence_bitmask_exprs(factors))
    ).alias("words")
    return (
        df.groupBy(*by, ENTITY)
        .agg(presence)
        .withColumn("position", F.expr(f"explode(sequence(0, {len(factors) - 1}))"))
        .groupBy(*by, "position")
        .agg(
            F.expr(
                f"sum(getbit(words[position div {_WORD_BITS}], position % {_WORD_BITS})) AS n_entities"
            )
        )
    )


def compute_factor_coverage(
    df: DataFrame, factors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact non-null, null, period and entity counts, plus time and value ranges, per group and factor."""
    per_period = aggregate_by_position(
        df, factors, [*by, PERIOD], n=count, lo=F.min, hi=F.max
    )
    grouped = per_period.filter("n > 0").groupBy(*by, "position")
    factor_stats = grouped.agg(
        F.sum("n").alias("n_present"),
        count("*").alias("n_periods"),
        F.min(PERIOD).alias("first_timestamp"),
        F.max(PERIOD).alias("last_timestamp"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
    )
    coverage = map_positions_to_names(
        factor_stats.join(
            _count_entities_per_factor(df, factors, by), [*by, "position"]
        ),
        factors,
    )
    return (
        cross_join_factors(df.groupBy(*by).count(), factors)
        .join(coverage, [*by, "factor"], "left")
        .fillna(0, ["n_present", "n_periods", "n_entities"])
        .withColumn("n_missing", col("count") - col("n_present"))
        .select(
            *by,
            "factor",
            "n_present",
            "n_missing",
            "n_periods",
            "n_entities",
            *_MIN_MAX_COLUMNS,
        )
    )


def _entity_sketch(factor: Column) -> Column:
    return hll_sketch_agg(when(factor.isNotNull(), col(ENTITY)), HLL_LG_CONFIG_K)


def approx_coverage_by_segment(
    df: DataFrame, factors: Sequence[str], regime: Column
) -> DataFrame:
    """Return exact ``n_rows`` and a HyperLogLog ``n_entities_estimate`` per segment and factor with non-null values.

    The panel is scanned once and only sketches are shuffled. The pooled segment is the union of the
    per-regime sketches, so no row is counted twice.
    """
    salted = df.withColumns(
        {"_regime": regime, "_merger": spark_partition_id() % SKETCH_MERGE_TASKS}
    )
    partial_sketches = aggregate_by_position(
        salted, factors, ["_regime", "_merger"], n=count, sketch=_entity_sketch
    )
    merged = (
        with_pooled_segment(partial_sketches.filter("n > 0"), col("_regime"))
        .groupBy(SEGMENT, "position")
        .agg(
            F.sum("n").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_entities_estimate"),
        )
    )
    return map_positions_to_names(merged, factors)


def screen_factors(train: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Correlate each factor's raw values and normal scores with the target return, over ``n_pairs`` non-null pairs."""
    quantile_map = QuantileMap.fit(train, factors)

    def pack_block(start: int, block: Sequence[str]) -> DataFrame:
        scored = quantile_map.only(block).normal_scores(
            train.select(TARGET, *block), suffix="_z"
        )
        scores = array_expr(f"{name}_z" for name in block)
        return scored.selectExpr(
            TARGET,
            f"{start} AS start",
            f"{array_expr(block)} AS raws",
            f"{scores} AS scores",
        )

    correlations = (
        reduce(
            DataFrame.union, starmap(pack_block, split_column_blocks(factors).items())
        )
        .selectExpr(TARGET, "start", "scores", "posexplode(raws) AS (offset, raw)")
        .selectExpr(TARGET, "start + offset AS position", "raw", "scores[offset] AS z")
        .dropna(subset=[TARGET, "raw"])
        .groupBy("position")
        .agg(
            count("*").alias("n_pairs"),
            *(pearson(c, TARGET).alias(f"{c}_correlation") for c in ("raw", "z")),
        )
    )
    all_factors = cross_join_factors(
        train.sparkSession.range(1, numPartitions=1), factors
    ).select("factor")
    return all_factors.join(
        map_positions_to_names(correlations, factors), "factor", "left"
    ).fillna(0, "n_pairs")
