import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import jobs, tiles, verification
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_class_pairs,
    similarity_components,
)
from panelcast.llm.partenum import PartEnum
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    make_documents,
    random_text,
    read_sample_texts,
    with_clashing_columns,
    with_words_replaced,
)

DEFAULT_TABLES = ["sf0.01"]


@pytest.fixture
def crowd(monkeypatch) -> dict:
    """Return texts near the similarity threshold, and shrink the block size so larger groups span multiple tiles."""
    monkeypatch.setattr(tiles, "BLOCK_SETS", 8)
    near_duplicates = [
        with_words_replaced(random_text(1, 150), seed, seed % 4 + 1)
        for seed in range(60)
    ]
    words = random_text(2, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100])
        for start in range(0, 300, 4)
        if not 140 < start < 160
    ]
    at_threshold = [
        " ".join(random_text(3, 104).split()[:n_words]) for n_words in (104, 84, 67)
    ]
    texts = (
        near_duplicates
        + sliding_windows
        + at_threshold
        + ["a b c d e f g h", "a b c d e f g h i", "one two", "one two three"]
    )
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from(
        [
            PartEnum(Fraction(4, 5)),
            PartEnum(Fraction(1, 2), 4, 2, 1),
            PartEnum(Fraction(1), 1, 0, 2),
        ]
    ),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_more_than_n_spare_signatures(
    scheme, n_shared, left_fraction, seed
):
    n_union = int(n_shared / scheme.threshold)
    features = np.random.default_rng(seed).integers(0, 2**63, n_union)
    n_left_only = round(left_fraction * (n_union - n_shared))
    left = features[: n_left_only + n_shared]
    right = features[n_left_only:]
    offsets = np.array([0, len(left), len(left) + len(right)])
    rows = scheme.signatures(
        np.array([0, 1]), np.concatenate([left, right]), offsets
    ).to_pylist()
    band = max(row["band"] for row in rows) - 1
    left_row, right_row = (row for row in rows if row["band"] == band)
    assert (
        len(set(left_row["signatures"]) & set(right_row["signatures"]))
        > left_row["n_spare"]
        >= 0
    )


def test_job_matches_brute_force(spark, source):
    groups = collect_by_id(
        jobs.near_duplicate_groups(spark, source), "n_shingles", "component_id"
    )
    assert groups == brute_force.jaccard_components(read_sample_texts(source))


def test_multi_block_groups_match_brute_force(spark, crowd):
    groups = collect_by_id(
        similarity_components(make_documents(spark, crowd)),
        "n_shingles",
        "component_id",
    )
    assert groups == brute_force.jaccard_components(crowd)


def make_similar_sets(
    shingles: range, first_item: int, n_sets: int, n_own: int = 2
) -> dict[int, set]:
    """Build sets from the same base shingles, replacing `n_own` in each set with shingles unique to it."""
    items = range(first_item, first_item + n_sets)
    rng = random.Random(first_item)
    return {
        n: {
            *rng.sample(shingles, len(shingles) - n_own),
            *range(-100 * n - n_own, -100 * n),
        }
        for n in items
    }


def find_bucket_components(
    spark, monkeypatch, sets: dict[int, set]
) -> tuple[dict, int]:
    """Put all sets in one bucket and return each set's component and the number of sets sent to `tiles.compare`."""
    row_counts, original_compare = [], tiles.compare
    sets_df = spark.createDataFrame(
        pa.table(
            {
                "item": list(sets),
                "shingles": [list(shingles) for shingles in sets.values()],
            }
        )
    )
    members_df = sets_df.selectExpr(
        "0L AS leader",
        "item",
        "100L AS size",
        f"{len(sets) // tiles.BLOCK_SETS}L AS n_blocks",
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            tiles,
            "compare",
            lambda df, *args: row_counts.append(df.count())
            or original_compare(df, *args),
        )
        edges = verification.find_spanning_edges(
            members_df, sets_df, Fraction(4, 5)
        ).collect()
    return brute_force.components(set(sets), edges), sum(row_counts)


def test_work_is_linear_for_overlapping_clusters_and_sets_below_threshold(
    spark, monkeypatch
):
    for size in (2000, 4000):
        sets = make_similar_sets(range(100), 0, size) | make_similar_sets(
            range(14, 114), size, size
        )
        sets |= make_similar_sets(range(30, 130), 2 * size, size, n_own=14)
        components, n_compared = find_bucket_components(spark, monkeypatch, sets)
        assert components == {
            item: item - item % size if item < 2 * size else item for item in sets
        }
        assert n_compared < 2 * len(sets)


def test_finds_single_bridge_edge_between_clusters(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 40)
    sets = (
        make_similar_sets(range(100), 0, 200, 1)
        | make_similar_sets(range(25, 125), 200, 200, 1)
        | make_similar_sets(range(60, 160), 400, 100, 14)
    )
    sets |= {
        500: set(range(7, 107)),
        501: set(range(18, 118)),
        502: sets[450] - {min(sets[450])},
    }
    components, _ = find_bucket_components(spark, monkeypatch, sets)
    assert components == brute_force.components(
        set(sets), brute_force.similar_pairs(sets, 80)
    )
    assert (components[399], components[502]) == (0, 450)


def test_finds_all_similar_pairs_at_custom_threshold(spark, crowd):
    sets = {
        doc_id: set(brute_force.word_ngrams(text.split(), 3))
        for doc_id, text in crowd.items()
    }
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force.similar_pairs(sets, 60)
    ]
    assert (
        sorted(
            find_similar_class_pairs(
                make_documents(spark, crowd), threshold=0.6, width=3
            ).collect()
        )
        == expected
    )


def test_edge_case_rows(spark):
    long_text = random_text(1, 60_000)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Few words", 1, 4),
        (4, "Few words", 1, 4),
        (5, "few\tWORDS ", 1, 4),
        (None, "few words", 1, 4),
        (None, "nameless", 1, None),
        (6, long_text, 59_996, 6),
        (7, with_words_replaced(long_text, 0, 500), 59_996, 6),
    ]
    documents_df = with_clashing_columns(
        make_documents(spark, [case[:2] for case in cases])
    )
    actual = [row[:3] for row in similarity_components(documents_df).collect()]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *expected) for doc_id, _, *expected in cases), key=repr
    )

    deduplicated_rows = drop_near_duplicates(documents_df).collect()
    assert sorted((row.doc_id for row in deduplicated_rows), key=repr) == [
        1,
        2,
        3,
        4,
        6,
        None,
    ]
    assert_clashing_columns_preserved(deduplicated_rows)


def test_empty_input(spark):
    assert similarity_components(make_documents(spark, {})).collect() == []


def test_connected_components_of_path_star_and_cycle(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(500, n) for n in range(400, 600)]
        + [(-1, -2), (-2, -3), (-3, -1)]
    )
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "left bigint, right bigint")
        ).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == 3
