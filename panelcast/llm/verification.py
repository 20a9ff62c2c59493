"""Exact Jaccard verification of sets that share a bucket, without materializing a row per candidate pair.

Each bucket selects its highest-degree member as its representative. That member in turn selects the highest-degree
representative across all of its buckets as the *leader*, and buckets with the same leader form a *group*. Sets that
share many buckets therefore end up together in roughly one group, while chains of buckets are not merged transitively.
Groups are compared in ``tiles``, so a skewed bucket holding a third of the corpus is split across as many tasks as
needed and no candidate is dropped.

Throughout this module, ``sets_df`` is a DataFrame of ``item`` and its distinct ``shingles``.
"""

from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from panelcast.llm import tiles
from panelcast.llm.components import connected_components
from panelcast.llm.tables import stored
from panelcast.llm.tiles import component_roots, meets_jaccard_threshold

# The number of pivots sampled per group is about the block size divided by this value.
_PIVOT_PARTS = 8
# Sentinel cluster ID for group members that do not belong to a large cluster.
_UNCLUSTERED = -(2**63)


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to an exact fraction, so that 4/5 meets a threshold of 0.8."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def drop_singleton_buckets(entries_df: DataFrame) -> DataFrame:
    """Keep entries whose ``bucket`` has more than one entry, and add the bucket size as ``n_in_bucket``."""
    bucket_sizes = (
        entries_df.groupBy("bucket")
        .agg(F.count("*").alias("n_in_bucket"))
        .filter(col("n_in_bucket") > 1)
    )
    return entries_df.join(stored(bucket_sizes, "buckets"), "bucket")


def build_candidate_groups(entries_df: DataFrame) -> DataFrame:
    """Build groups such that any two items that share a bucket also share a group.

    Takes the output of ``drop_singleton_buckets``, which must include ``item`` and its ``size``. Returns one row per
    group member, with ``leader``, ``item``, ``size`` and the group's ``n_blocks``.
    """
    degree = F.sum("n_in_bucket").over(Window.partitionBy("item"))
    entries_df = stored(
        entries_df.select("bucket", "item", "size", degree.alias("reach")), "entries"
    )
    representatives = stored(
        entries_df.groupBy("bucket").agg(F.max(struct("reach", "item")).alias("best")),
        "leaders",
    )
    assignments = stored(
        entries_df.join(representatives, "bucket")
        .select("best", "item", "size")
        .distinct(),
        "led",
    )
    item_leaders = assignments.groupBy(col("item").alias("deputy")).agg(
        F.max("best")["item"].alias("leader")
    )
    members = assignments.join(
        stored(item_leaders, "superiors"), col("best.item") == col("deputy")
    )
    members = stored(members.select("leader", "item", "size").distinct(), "members")
    group_sizes = members.groupBy("leader").agg(
        F.count("*").alias("n_members"), tiles.count_blocks().alias("n_blocks")
    )
    group_sizes = stored(
        group_sizes.filter(col("n_members") > 1).drop("n_members"), "groups"
    )
    return stored(members.join(group_sizes, "leader"), "grouped")


def find_spanning_edges(
    groups_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as the graph of similar candidate pairs.

    Single-block groups are compared exhaustively. Larger groups are first split into *clusters* of members that are
    already known to be connected and need no further comparison with each other. Across clusters, members are pruned
    with a similarity upper bound before being compared. Both steps are linear in the group size, so several large
    clusters of near-duplicates cost no more than one, however similar the clusters are to each other.
    """
    components = _connect_to_pivots(groups_df, sets_df, threshold)
    large_groups = groups_df.filter(col("n_blocks") > 1)
    if (
        not large_groups.isEmpty()
        and not (
            multi_cluster := _filter_multi_cluster_groups(large_groups, components)
        ).isEmpty()
    ):
        components = components.union(
            _find_tile_components(
                _build_cross_cluster_tiles(multi_cluster, sets_df, threshold),
                sets_df,
                threshold,
            )
        )
    return components.select(col("root").alias("left"), col("item").alias("right"))


def _find_tile_components(
    members_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``root`` of each item's connected component within each tile.

    If a component contains any pivots, its root is a pivot.
    """

    def find_roots(
        leader: int, items: np.ndarray, n_pivots: int, overlaps: np.ndarray
    ) -> list[np.ndarray]:
        root_idx = component_roots(meets_jaccard_threshold(overlaps, threshold))
        return [
            np.full(len(items), leader),
            items,
            items[root_idx],
            np.arange(len(items)) < n_pivots,
            root_idx < n_pivots,
        ]

    schema = (
        "leader bigint, item bigint, root bigint, is_pivot boolean, has_pivot boolean"
    )
    return stored(tiles.compare(members_df, sets_df, find_roots, schema), "compared")


def _connect_to_pivots(
    groups_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each block together with a few *pivots* sampled from its whole group.

    Members not connected to any pivot are retried with new pivots sampled from among them, as long as each iteration
    shrinks the group enough.
    """
    results = []
    for iteration in count():
        is_sampled = (
            pmod(xxhash64("item", lit(iteration)), _PIVOT_PARTS * col("n_blocks")) == 0
        )
        members = groups_df.withColumn("is_pivot", is_sampled & (col("n_blocks") > 1))
        block_ids = when(col("is_pivot"), tiles.all_block_ids("n_blocks")).otherwise(
            array(tiles.assign_block("n_blocks"))
        )
        members = members.withColumn("row", explode(block_ids)).withColumn(
            "column", col("row")
        )
        results.append(_find_tile_components(members, sets_df, threshold))

        unmatched = groups_df.filter("n_blocks > 1").join(
            results[-1].filter("NOT has_pivot"), ["leader", "item"], "left_semi"
        )
        block_counts = unmatched.groupBy("leader", col("n_blocks").alias("before")).agg(
            tiles.count_blocks().alias("n_blocks")
        )
        retry_groups = block_counts.filter(
            col("n_blocks").between(2, col("before") * (1 - 1 / _PIVOT_PARTS))
        ).drop("before")
        groups_df = stored(
            unmatched.drop("n_blocks").join(retry_groups, "leader"), "strays"
        )
        if groups_df.isEmpty():
            return reduce(DataFrame.union, results)


def _filter_multi_cluster_groups(
    large_groups_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the members of groups that do not form a single cluster, labelled with their ``cluster``."""
    pivot_components = connected_components(
        components_df.filter("is_pivot").select("root", "item").toDF("left", "right")
    )
    matched = components_df.filter("has_pivot").join(
        pivot_components.toDF("root", "component"), "root", "left"
    )
    labels = matched.groupBy("leader", "item").agg(
        F.min(coalesce("component", "root")).alias("cluster")
    )
    large_clusters = (
        labels.groupBy("leader", "cluster")
        .count()
        .filter(col("count") > tiles.BLOCK_SETS / _PIVOT_PARTS)
    )
    labelled = large_groups_df.join(
        labels.join(large_clusters, ["leader", "cluster"], "left_semi"),
        ["leader", "item"],
        "left",
    )
    cluster = coalesce("cluster", lit(_UNCLUSTERED)).alias("cluster")
    members = stored(labelled.select("leader", "item", cluster), "clusters")
    is_multi_cluster = (F.min("cluster") < F.max("cluster")) | (
        F.min("cluster") == _UNCLUSTERED
    )
    multi_cluster_groups = (
        members.groupBy("leader")
        .agg(is_multi_cluster.alias("is_divided"))
        .filter("is_divided")
    )
    return stored(members.join(multi_cluster_groups, "leader", "left_semi"), "divided")


def _build_cross_cluster_tiles(
    members_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build tiles covering every similar pair whose members are in different clusters or are both unclustered.

    Relative to another cluster, a set's shingle is *shared* if any member of that cluster contains it, and *private*
    otherwise. A pair's intersection is at most either set's shared count, and its union is at least one set's size
    plus the other's private count. A set is therefore pruned unless this upper bound meets the threshold using the
    minimum private count in the other cluster. The set in a pair with fewer private shingles, the *probe*, must also
    meet the threshold using its own private count.
    """

    def can_meet_threshold(n_private: Column) -> Column:
        return (
            col("n_shared") * threshold.denominator
            >= (col("size") + n_private) * threshold.numerator
        )

    member_sets = members_df.join(
        sets_df.select(
            "item", "shingles", size("shingles").cast("bigint").alias("size")
        ),
        "item",
    )
    exploded = member_sets.withColumn("shingle", explode("shingles")).drop("shingles")
    shingle_counts = stored(
        exploded.groupBy("leader", "shingle", col("cluster").alias("other")).count(),
        "holders",
    )
    is_shared = (col("cluster") != col("other")) | (
        (col("cluster") == _UNCLUSTERED) & (col("count") > 1)
    )
    shared_shingles = (
        exploded.join(shingle_counts, ["leader", "shingle"])
        .filter(is_shared)
        .groupBy(*members_df.columns, "size", "other")
    )
    shared_counts = stored(
        shared_shingles.agg(F.count("*").alias("n_shared")), "shares"
    )

    private_count = col("size") - col("n_shared")
    reversed_pairs = shared_counts.groupBy(
        "leader", col("other").alias("cluster"), col("cluster").alias("other")
    )
    with_min_private = shared_counts.join(
        reversed_pairs.agg(F.min(private_count).alias("fewest")),
        ["leader", "cluster", "other"],
    )
    candidates = stored(
        with_min_private.filter(can_meet_threshold(col("fewest"))), "viable"
    )

    # From here on, ``leader`` is a hashed join key that pairs one cluster's probes with another cluster's candidates.
    probes = candidates.filter(can_meet_threshold(private_count)).withColumn(
        "leader", xxhash64("leader", "cluster", "other")
    )
    targets = candidates.withColumn("leader", xxhash64("leader", "other", "cluster"))
    row_counts, column_counts = (
        df.groupBy("leader").agg(tiles.count_blocks()) for df in (probes, targets)
    )
    grid_shapes = stored(
        row_counts.join(column_counts, "leader").toDF("leader", "n_rows", "n_columns"),
        "meetings",
    )
    probe_coords = tiles.assign_block("n_rows").alias("row"), explode(
        tiles.all_block_ids("n_columns")
    ).alias("column")
    target_coords = explode(tiles.all_block_ids("n_rows")).alias(
        "row"
    ), tiles.assign_block("n_columns").alias("column")
    sides = ((probes, probe_coords), (targets, target_coords))
    return DataFrame.union(
        *(
            df.join(grid_shapes, "leader").select("leader", "item", *coords)
            for df, coords in sides
        )
    )


def verify_candidate_pairs(
    groups_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct candidate pairs that meet the threshold: ``left`` < ``right``, ``n_shared``, ``n_union``."""

    def find_similar_pairs(
        _leader: int, items: np.ndarray, _n_pivots: int, overlaps: np.ndarray
    ) -> list[np.ndarray]:
        left, right = np.nonzero(
            np.triu(meets_jaccard_threshold(overlaps, threshold), 1)
        )
        n_shared = overlaps[left, right]
        return [
            items[left],
            items[right],
            n_shared,
            overlaps[left, left] + overlaps[right, right] - n_shared,
        ]

    replicated = groups_df.withColumns(
        {
            "own": tiles.assign_block("n_blocks"),
            "other": explode(tiles.all_block_ids("n_blocks")),
        }
    )
    tiled = replicated.withColumns(
        {"row": least("own", "other"), "column": greatest("own", "other")}
    )
    return tiles.compare(
        tiled,
        sets_df,
        find_similar_pairs,
        "left bigint, right bigint, n_shared bigint, n_union bigint",
    ).distinct()
