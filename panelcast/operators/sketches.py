"""Persistable, mergeable quantile sketches for updating cut points and medians without rescanning historical rows.

These are Spark's KLL sketches (Karnin, Lang and Liberty, 2016). A sketch retains a few thousand of a factor's values
regardless of input size. Compaction is randomised, so estimates vary between runs within the rank error.

A sketch table has the grouping keys, the ``factor``, its exact ``n_values`` and the ``sketch``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from panelcast.columns import POOLED, SEGMENT
from panelcast.functions.normal import TOP_BUCKET, normal_score
from panelcast.operators.wide import aggregate_by_position, map_positions_to_names


def sketch_size(rank_error: float) -> int:
    """Return the KLL parameter ``k`` for ``rank_error``.

    The error stays within half of ``rank_error`` with 99% confidence, so it almost never exceeds the full bound.
    """
    if not 1e-4 <= rank_error <= 0.5:
        raise ValueError(
            f"the rank error must lie between 0.0001 and 0.5, not {rank_error}"
        )
    return math.ceil(6 / rank_error)


def sketch_factors(
    df: DataFrame, factors: Sequence[str], group_cols: Sequence[str], rank_error: float
) -> DataFrame:
    """Build partial sketches for each group and factor with non-null values. Combine them with ``merge_sketches``.

    The aggregation is salted by partition ID, so that no single task has to merge the sketches of all the others.
    """
    n_salts = math.isqrt(len(df.inputFiles())) or 1
    k = sketch_size(rank_error)
    salted_df = df.withColumn("_merger", spark_partition_id() % n_salts)
    # Adding zero normalises -0.0 to 0.0.
    agg_funcs = {
        "n_values": count,
        "sketch": lambda value: kll_sketch_agg_double(value + 0.0, k),
    }
    sketches = aggregate_by_position(
        salted_df, factors, [*group_cols, "_merger"], **agg_funcs
    ).filter(col("n_values") > 0)
    return map_positions_to_names(sketches, factors).drop("_merger")


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial sketches into one per group and factor."""
    agg_exprs = F.sum("n_values").alias("n_values"), kll_merge_agg_double(
        "sketch"
    ).alias("sketch")
    return sketches.groupBy(*group_cols, "factor").agg(*agg_exprs)


def estimate_cut_points(sketches: DataFrame) -> DataFrame:
    """Explode each sketch into one row per ``bucket`` (1 to 99), with the ``estimate`` of its lower bound."""
    probabilities = lit([bucket / TOP_BUCKET for bucket in range(1, TOP_BUCKET + 1)])
    cut_points = posexplode(
        kll_sketch_get_quantile_double("sketch", probabilities)
    ).alias("bucket", "estimate")
    return (
        sketches.select("*", cut_points)
        .withColumn("bucket", col("bucket") + 1)
        .drop("sketch")
    )


def estimate_medians(sketches: DataFrame) -> DataFrame:
    """Replace each sketch with the ``estimate`` of its median."""
    return sketches.withColumn(
        "estimate", kll_sketch_get_quantile_double("sketch", lit(0.5))
    ).drop("sketch")


def bins_from_cut_points(cut_points: DataFrame) -> DataFrame:
    """Convert cut points to pooled bins for a ``QuantileMap``.

    When several buckets share a cut point, that value maps to the middle bucket, matching average-rank tie handling.
    The last of the tied buckets then starts just above it.
    """
    bucket_ranges = cut_points.groupBy("factor", "estimate").agg(
        F.min("bucket").alias("low"), F.max("bucket").alias("high")
    )
    value = col("estimate")
    low = col("low")
    high = col("high")
    bin_starts = (
        (when(low == 1, -math.inf), lit(0)),
        (value, shiftright(low + high, 1)),
        (when(low < high, value + F.abs(value) * math.ulp(1.0) + math.ulp(0.0)), high),
    )
    bins = bucket_ranges.select(
        "factor",
        inline(
            array(
                *(
                    struct(lo.alias("lo"), bucket.alias("bucket"))
                    for lo, bucket in bin_starts
                )
            )
        ),
    )
    deduplicated_bins = (
        bins.dropna().groupBy("factor", "lo").agg(F.max("bucket").alias("bucket"))
    )
    return deduplicated_bins.select(
        lit(POOLED).alias(SEGMENT), "*", normal_score("bucket").alias("z")
    )
