import zlib
from dataclasses import replace

import pytest
import xxhash

from panelcast.llm import jobs, sharding
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    make_documents,
    read_sample_texts,
    with_clashing_columns,
)

DEFAULT_TABLES = ["sf0.01"]


def make_records(spark, texts):
    return sharding.to_shard_records(make_documents(spark, texts))


def assert_balanced_and_contiguous(assignments, n_shards, position_col="position"):
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(n_shards))
    assert shard_sizes.max() - shard_sizes.min() <= 0.03 * shard_sizes.mean()
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in assignments.groupby("shard")[position_col]
    )


def test_job_balances_bytes_and_colocates_identical_texts(spark, source):
    assignments = jobs.shard_assignments(spark, source).toPandas()
    encoded_texts = {
        doc_id: (text or "").encode()
        for doc_id, text in read_sample_texts(source).items()
    }
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data))
        for doc_id, data in encoded_texts.items()
    ]
    assert sorted(
        zip(assignments.doc_id, assignments["size"], assignments.text_crc32)
    ) == sorted(expected)
    assert_balanced_and_contiguous(assignments, 40, "slot")
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1


def test_oversized_group_is_spread_across_shards(spark):
    records_df = make_records(
        spark,
        {
            n: "one text, copied" if n % 3 == 0 else f"text number {n}"
            for n in range(3000)
        },
    )
    slot_map = sharding.plan_slots(records_df, 8)
    assert len(slot_map.spread) == 1
    assert_balanced_and_contiguous(
        sharding.assign_shards(records_df, slot_map).toPandas(), 8
    )


def test_small_groups_stay_colocated_when_hot_key_is_spread(spark):
    records_df = make_records(
        spark,
        {
            n: "one text, copied" if n < 3000 else f"text number {n // 3}"
            for n in range(9000)
        },
    )
    slot_map = sharding.plan_slots(records_df, 8, n_slots=256)
    assignments = sharding.assign_shards(records_df, slot_map).toPandas()
    assert assignments.groupby("text").shard.nunique().loc[
        lambda n: n > 1
    ].to_dict() == {"one text, copied": 8}
    assert sharding.rebalance(records_df, slot_map, 8) is slot_map


def test_job_matches_saved_slot_map_and_reference_hash(spark, source, tmp_path):
    def hash_bytes(data: bytes) -> bytes:
        return xxhash.xxh64_digest(data, seed=42)[::-1]

    assignments = collect_by_id(
        jobs.shard_assignments(spark, source, str(tmp_path), shards=10),
        "virtual_slot",
        "shard",
    )
    shard_by_slot = sharding.load_slot_map(
        spark, f"{tmp_path}/slot_maps.parquet"
    ).shards
    keys = {
        doc_id: hash_bytes(hash_bytes((text or "").encode()))
        for doc_id, text in read_sample_texts(source).items()
    }
    slots = {
        doc_id: int.from_bytes(key, "little") % len(shard_by_slot)
        for doc_id, key in keys.items()
    }
    assert assignments == {
        doc_id: (slot, shard_by_slot[slot]) for doc_id, slot in slots.items()
    }


def test_rebalance_minimizes_slot_movement(spark):
    records_df = make_records(spark, {n: f"{n} " * (n % 9 + 1) for n in range(5000)})
    initial_map = sharding.plan_slots(records_df, 8)
    assert sharding.rebalance(records_df, initial_map, 8) is initial_map

    scaled_up_map = sharding.rebalance(records_df, initial_map, 9)
    assert scaled_up_map.version == 2
    assert {
        new for old, new in zip(initial_map.shards, scaled_up_map.shards) if old != new
    } == {8}
    assert_balanced_and_contiguous(
        sharding.assign_shards(records_df, scaled_up_map).toPandas(), 9
    )

    scaled_down_map = sharding.rebalance(records_df, initial_map, 7)
    assert {
        old
        for old, new in zip(initial_map.shards, scaled_down_map.shards)
        if old != new
    } == {7}
    assert_balanced_and_contiguous(
        sharding.assign_shards(records_df, scaled_down_map).toPandas(), 7
    )


def test_slot_map_versions_round_trip(spark, tmp_path):
    path = str(tmp_path / "maps")
    map_v1 = sharding.SlotMap(1, 2, (0, 1, 1, 0), frozenset({2}), frozenset({-7}))
    map_v2 = replace(map_v1, version=2, n_shards=3, shards=(0, 1, 2, 0))
    assert sharding.load_slot_map(spark, path) is None
    for slot_map in (map_v1, map_v2, map_v2):
        sharding.save_slot_map(spark, slot_map, path)
    assert (
        sharding.load_slot_map(spark, path),
        sharding.load_slot_map(spark, path, 1),
    ) == (map_v2, map_v1)
    with pytest.raises(ValueError, match="different version"):
        sharding.save_slot_map(spark, replace(map_v1, version=2), path)


def test_written_shards_match_assignments(spark, tmp_path):
    records_df = make_records(spark, {n: f"text {n}" for n in range(50)})
    slot_map = sharding.plan_slots(records_df, 3)
    sharding.write_shards(records_df, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_by_id(written_df, "text", "shard") == collect_by_id(
        sharding.assign_shards(records_df, slot_map), "text", "shard"
    )


def test_edge_case_rows_are_all_assigned(spark):
    texts = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "twice"),
        (3, "twice"),
        (4, "x" * 2_000_000),
    ]
    records_df = with_clashing_columns(make_records(spark, texts))
    assignments = sharding.assign_shards(
        records_df, sharding.plan_slots(records_df, 3)
    ).collect()
    assert sorted(row.size for row in assignments) == [16, 16, 18, 21, 21, 2_000_016]
    assert len({(row.shard, row.position) for row in assignments}) == 6
    assert_clashing_columns_preserved(assignments)


def test_empty_input_produces_uniform_slot_map(spark):
    slot_map = sharding.plan_slots(make_records(spark, {}), 4)
    assert [slot_map.shards.count(shard) for shard in range(4)] == [1024] * 4
    assert sharding.assign_shards(make_records(spark, {}), slot_map).count() == 0
