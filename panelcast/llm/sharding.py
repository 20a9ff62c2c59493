"""Size-balanced sharding over a fixed set of virtual slots.

Each record is hashed to one of thousands of slots, and a small versioned map assigns each slot to a shard. The map
is planned from the bytes per slot. Rebalancing updates the map, so only records in reassigned slots move to
another shard.

The functions expect *records* with ``doc_id``, ``size`` and ``group_key``; see ``to_shard_records``. Records in the
same group share a slot, unless the group alone is larger than a shard. Null ids and keys are treated as ordinary
values, a null size counts as 0, and duplicate rows count as separate records. Other columns are preserved. Ties
between slots or shards of equal size are broken by the lowest index.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from panelcast.functions.text import array_literal
from panelcast.sources.sinks import read_stored

VIRTUAL_SLOTS = 4096
RECORD_OVERHEAD_BYTES = 16

_SLOT_MAP_SCHEMA = "version bigint, n_shards bigint, virtual_slot bigint, shard bigint, spread boolean, split array<bigint>"


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    ``spread`` holds the slots that have ever exceeded the size of a shard. Their groups are rehashed across all slots,
    keeping each group together. ``split`` holds the hashes of groups that exceeded it alone, which are salted by id.
    """

    version: int
    n_shards: int
    shards: tuple[int, ...]
    spread: frozenset[int] = frozenset()
    split: frozenset[int] = frozenset()

    def virtual_slot(self) -> Column:
        """Return a column expression for each record's virtual slot."""
        group_hash = xxhash64("group_key")
        n_slots = lit(len(self.shards))
        slot_hash = (
            when(group_hash.isin(sorted(self.split)), xxhash64(group_hash, "doc_id"))
            .when(
                pmod(group_hash, n_slots).isin(sorted(self.spread)),
                xxhash64(group_hash),
            )
            .otherwise(group_hash)
        )
        return pmod(slot_hash, n_slots).cast("int")

    def shard(self) -> Column:
        """Return a column expression for each record's shard."""
        return get(expr(array_literal(self.shards, "int")), self.virtual_slot())


def to_shard_records(documents: DataFrame) -> DataFrame:
    """Add ``size`` (the text's UTF-8 byte length plus a fixed overhead) and ``group_key`` (a hash of the text)."""
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    return documents.withColumns({"size": size, "group_key": xxhash64(text)})


def plan_slots(
    records: DataFrame, n_shards: int, n_slots: int = VIRTUAL_SLOTS
) -> SlotMap:
    """Build the initial slot map. The number of slots is fixed for all later versions."""
    return rebalance(records, SlotMap(0, 0, (n_shards,) * n_slots), n_shards)


def rebalance(
    records: DataFrame, previous: SlotMap, n_shards: int, tolerance: float = 0.01
) -> SlotMap:
    """Return the next version of a slot map after the records or the shard count have changed.

    A slot is reassigned only if its shard was removed or exceeds the least-loaded shard by more than ``tolerance``
    times the mean load. Returns ``previous`` if nothing changes.
    """
    if not 0 < n_shards <= len(previous.shards):
        raise ValueError(
            f"the number of shards must be between 1 and {len(previous.shards)}"
        )
    updated = replace(previous, n_shards=n_shards)
    sizes = _bytes_per_slot(records, updated)
    if oversized_slots := np.flatnonzero(sizes * n_shards > sizes.sum()).tolist():
        groups = records.filter(updated.virtual_slot().isin(oversized_slots)).groupBy(
            xxhash64("group_key")
        )
        # Safe to collect: fewer than n_shards groups can each be larger than a shard.
        skewed_groups = (
            groups.agg(F.sum("size").alias("size"))
            .filter(col("size") > int(sizes.sum()) // n_shards)
            .collect()
        )
        updated = replace(
            updated,
            spread=updated.spread.union(oversized_slots),
            split=updated.split.union(dict(skewed_groups)),
        )
        sizes = _bytes_per_slot(records, updated)
    shards = np.array(previous.shards)
    _place_unassigned_slots(shards, sizes, n_shards)
    _balance_shard_loads(shards, sizes, n_shards, tolerance * sizes.sum() / n_shards)
    updated = replace(updated, shards=tuple(shards.tolist()))
    return (
        previous
        if updated == previous
        else replace(updated, version=previous.version + 1)
    )


def _bytes_per_slot(records: DataFrame, slot_map: SlotMap) -> np.ndarray:
    return _sum_by_bucket(
        records, slot_map.virtual_slot(), coalesce("size", lit(0)), len(slot_map.shards)
    )


def _sum_by_bucket(
    records: DataFrame, bucket: Column, value: Column, n_buckets: int
) -> np.ndarray:
    totals = np.zeros(n_buckets, np.int64)
    for bucket_id, total in records.groupBy(bucket).agg(F.sum(value)).collect():
        totals[bucket_id] = total
    return totals


def _place_unassigned_slots(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int
) -> None:
    """Place unassigned slots on the least-loaded shard, largest first. Empty slots are balanced by slot count."""
    is_assigned = shards < n_shards
    loads = np.bincount(shards[is_assigned], sizes[is_assigned], n_shards)
    slot_counts = np.bincount(shards[is_assigned], minlength=n_shards)
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot_id: -sizes[slot_id]
    ):
        shards[slot] = (loads if sizes[slot] else slot_counts).argmin()
        loads[shards[slot]] += sizes[slot]
        slot_counts[shards[slot]] += 1


def _balance_shard_loads(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int, max_imbalance: float
) -> None:
    """Greedily move slots to the least-loaded shard, each time choosing the one that most reduces load variance."""
    while True:
        loads = np.bincount(shards, sizes, n_shards)
        imbalances = loads[shards] - loads.min()
        gains = np.where(imbalances > max_imbalance, sizes * (imbalances - sizes), 0)
        if gains.max() <= 0:
            return
        shards[gains.argmax()] = loads.argmin()


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, a contiguous zero-based index within each shard.

    Row numbers are computed in buckets salted by a hash of the id, so no single task processes a whole shard or group.
    """
    n_salts = len(slot_map.shards) // slot_map.n_shards
    bucket = (
        slot_map.shard() * n_salts + pmod(xxhash64("doc_id", "group_key"), lit(n_salts))
    ).cast("int")
    counts = _sum_by_bucket(
        records, bucket, lit(1), slot_map.n_shards * n_salts
    ).reshape(-1, n_salts)
    bucket_offsets = expr(
        array_literal((counts.cumsum(axis=1) - counts).ravel().tolist(), "bigint")
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket).orderBy("doc_id", "group_key")) - 1
    )
    position = get(bucket_offsets, bucket) + index_in_bucket
    return records.withColumns(
        {
            "virtual_slot": slot_map.virtual_slot(),
            "shard": slot_map.shard(),
            "position": position,
        }
    )


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write records to a new Parquet table partitioned by shard. Large shards are written by multiple tasks."""
    sharded_df = records.withColumns(
        {"virtual_slot": slot_map.virtual_slot(), "shard": slot_map.shard()}
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def save_slot_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Append a version to the slot map table at ``path``. It is written as a single file, so the write is atomic."""
    existing = load_slot_map(spark, path, slot_map.version)
    if existing is None:
        slots = range(len(slot_map.shards))
        split = [[] for _ in slot_map.shards]
        for group_hash in sorted(slot_map.split):
            split[group_hash % len(slots)].append(group_hash)
        columns = {
            "version": [slot_map.version] * len(slots),
            "n_shards": [slot_map.n_shards] * len(slots),
            "virtual_slot": slots,
            "shard": slot_map.shards,
            "spread": [slot in slot_map.spread for slot in slots],
            "split": pa.array(split, pa.list_(pa.int64())),
        }
        spark.createDataFrame(pa.table(columns)).coalesce(1).write.mode(
            "append"
        ).parquet(path)
    elif existing != slot_map:
        raise ValueError(f"{path} already holds a different version {slot_map.version}")


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Load the given slot map version (the latest by default), or return None if it does not exist."""
    slot_maps_df = read_stored(spark, path, StructType.fromDDL(_SLOT_MAP_SCHEMA))
    if version is None:
        version = slot_maps_df.agg(F.max("version")).first()[0]
    rows = sorted(slot_maps_df.filter(col("version") == version).distinct().collect())
    if not rows:
        return None
    spread = frozenset(row.virtual_slot for row in rows if row.spread)
    split = frozenset(group_hash for row in rows for group_hash in row.split or ())
    return SlotMap(
        version, rows[0].n_shards, tuple(row.shard for row in rows), spread, split
    )
