"""Deduplication of the feature and return feeds, keeping the message with the highest id for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.columns import KEYS, TARGET
from panelcast.functions.text import quoted


def _latest_value_exprs(columns: Sequence[str], message_id_col: str) -> list[str]:
    value_exprs = (
        f"max_by({quoted(column)}, {message_id_col}) AS {quoted(column)}"
        for column in columns
    )
    return [f"max({message_id_col}) AS {message_id_col}", *value_exprs]


def current_messages(messages: DataFrame) -> DataFrame:
    """Return the message with the highest ``message_id`` for each key. Its nulls overwrite earlier values.

    Implemented as an aggregation so that duplicates are combined map-side, before the shuffle.
    """
    value_columns = [
        name for name in messages.columns if name not in (*KEYS, "message_id")
    ]
    return messages.groupBy(*KEYS).agg(
        *map(expr, _latest_value_exprs(value_columns, "message_id"))
    )


def union_feeds(features: DataFrame, returns: DataFrame) -> DataFrame:
    """Union both feeds so that a single query with a single checkpoint can consume them."""
    return features.withColumnRenamed("message_id", "feature_message_id").unionByName(
        returns.withColumnRenamed("message_id", "return_message_id"),
        allowMissingColumns=True,
    )


def current_pairs(merged: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return one row per key with its latest features and latest return, given the output of ``union_feeds``.

    If a feed has no message for a key yet, its columns are null, including its message id.
    """
    agg_exprs = _latest_value_exprs(
        factors, "feature_message_id"
    ) + _latest_value_exprs([TARGET], "return_message_id")
    return merged.groupBy(*KEYS).agg(*map(expr, agg_exprs))
