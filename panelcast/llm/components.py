"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from panelcast.llm.tables import stored

# Duplicate clusters are stars or cliques, which contract immediately to their smallest node. Later rounds rank nodes
# by a per-round hash, so that long chains also shrink by a constant factor per round.
_NATURAL_ORDER_ROUNDS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``item``) in the ``left`` and ``right`` columns of ``edges`` to its ``component``.

    A component is identified by one of its nodes. Each round relabels every node with the lowest-ranked node among
    itself and its neighbours, then drops self-loops. The label is chosen by aggregation, so the edges of a
    high-degree node are never collected in a single task.
    """
    edges, mappings = _normalize_edges(edges), []
    while not edges.isEmpty():
        mapping = stored(_select_best_neighbours(edges, len(mappings)), "renaming")
        mappings.append(mapping)
        for endpoint in ("left", "right"):
            edges = (
                edges.join(mapping.toDF(endpoint, "name"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("name", endpoint)
            )
        edges = _normalize_edges(edges)

    labels = mappings.pop() if mappings else edges.toDF("item", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = stored(
            joined.select("item", coalesce("final", "component").alias("component")),
            "components",
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return stored(ordered.filter(col("left") != col("right")).distinct(), "links")


def _select_best_neighbours(edges: DataFrame, round_number: int) -> DataFrame:
    def rank(node: str) -> Column:
        return (
            col(node)
            if round_number < _NATURAL_ORDER_ROUNDS
            else xxhash64(lit(round_number), node)
        )

    min_endpoint = when(rank("left") <= rank("right"), col("left")).otherwise(
        col("right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("item"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("item").agg(
        min_by("offer", rank("offer")).alias("component")
    )


def with_component_min(items: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Add a ``least`` column to ``items`` with the minimum of ``column`` over each item's connected component."""
    members = stored(
        connected_components(edges).join(items.select("item", column), "item"),
        "members",
    )
    component_mins = stored(
        members.groupBy("component").agg(F.min(column).alias("least")), "least"
    )
    item_mins = members.join(component_mins, "component").select("item", "least")
    return items.join(item_mins, "item", "left").withColumn(
        "least", coalesce("least", column)
    )
