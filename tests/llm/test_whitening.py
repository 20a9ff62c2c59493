import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelcast.llm import jobs, whitening
from panelcast.llm.spectrum import Spectrum, rank_one_update
from panelcast.llm.whitening import Whitener
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    read_sample_rows,
    with_clashing_columns,
)

DEFAULT_TABLES = ["sf0.01"]

RNG = np.random.default_rng(0)
POINT_CLOUDS = {
    "far from the origin": RNG.normal(size=(120, 12)) + 1e5,
    "graded": RNG.normal(size=(120, 12)) * np.logspace(0, -12, 12),
    "tied": np.tile(np.vstack([np.eye(6), -np.eye(6)]), (5, 1)),
    "flat": RNG.normal(size=(60, 3)) @ RNG.normal(size=(3, 20)),
    "tiny": RNG.normal(size=(30, 4)) * 1e-100,
    "one dimension": RNG.normal(size=(9, 1)),
}


def make_embeddings(spark, vectors):
    table = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        }
    )
    return spark.createDataFrame(table)


def reference_whitening(matrix: np.ndarray, n_components: int) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)
    signs = np.sign(vt[range(len(vt)), np.abs(vt).argmax(axis=1)])
    return (u * signs)[:, :n_components] * math.sqrt(len(matrix))


def whitened_matrix(df) -> np.ndarray:
    return np.array([row.whitened for row in df.orderBy("vec_id").collect()])


@settings(max_examples=300, deadline=None)
@given(
    arrays(
        float,
        (2, 7),
        elements=st.sampled_from(
            [0, 1e-20, 1e-15, 1e-8, 1, 1 + 1e-15, 1 + 1e-9, 2, 1e6]
        ),
    )
)
def test_rank_one_update_is_accurate_with_ties_and_negligible_entries(sample):
    eigenvalues = np.sort(sample[0])
    direction = sample[1] * [1, -1, 1, 1, -1, 1, 1]
    new_eigenvalues, eigenvectors = rank_one_update(eigenvalues, np.eye(7), direction)
    expected = np.diag(eigenvalues) + np.outer(direction, direction)
    assert (
        np.abs(eigenvectors * new_eigenvalues @ eigenvectors.T - expected).max()
        <= 1e-13 * expected.max()
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(7)).max() < 1e-14


@pytest.mark.parametrize("matrix", POINT_CLOUDS.values(), ids=POINT_CLOUDS)
def test_row_block_and_merge_updates_give_same_scatter_matrix(matrix):
    empty = from_rows = Spectrum.empty(matrix.shape[1])
    for row in matrix:
        from_rows = from_rows.with_rows(row[None])
    scatter = np.atleast_2d(np.cov(matrix.T, ddof=0)) * len(matrix)
    from_blocks = empty.with_blocks(np.array_split(matrix, 4))
    for spectrum in (
        from_rows,
        from_blocks,
        empty.with_rows(matrix[:5]) + empty.with_rows(matrix[5:]),
    ):
        reconstructed = spectrum.vectors * spectrum.values @ spectrum.vectors.T
        assert np.abs(reconstructed - scatter).max() < 1e-10 * scatter.max()
        assert spectrum.n == len(matrix)


@pytest.mark.parametrize("decades", [0, 2, 14])
def test_rank_one_update_is_accurate_in_high_dimensions(decades):
    rng = np.random.default_rng(decades)
    eigenvalues = np.logspace(-decades, 0, 700)
    eigenvectors = np.linalg.qr(rng.normal(size=(700, 700)))[0]
    direction = eigenvectors @ (rng.normal(size=700) * np.sqrt(eigenvalues))
    expected = eigenvectors * eigenvalues @ eigenvectors.T + np.outer(
        direction, direction
    )
    eigenvalues, eigenvectors = rank_one_update(eigenvalues, eigenvectors, direction)
    assert (
        np.abs(eigenvectors * eigenvalues @ eigenvectors.T - expected).max()
        <= 1e-14 * eigenvalues[-1]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(700)).max() < 1e-13


def test_job_matches_svd_reference(spark, source):
    rows = sorted(read_sample_rows(source, "embeddings"), key=lambda row: row["vec_id"])
    whitened = whitened_matrix(jobs.whitened_embeddings(spark, source, components=8))
    np.testing.assert_allclose(
        whitened,
        reference_whitening(np.array([row["embedding"] for row in rows]), 8),
        atol=1e-10,
    )


@pytest.mark.parametrize(
    ("n_partitions", "block_bytes", "run_blocks"),
    [(1, 1, 1), (1, 1, 32), (3, 8 * 24 * 7, 3), (20, 1 << 20, 32)],
)
def test_result_is_independent_of_partitioning_and_block_size(
    spark, monkeypatch, n_partitions, block_bytes, run_blocks
):
    monkeypatch.setattr(whitening, "RUN_BLOCKS", run_blocks)
    matrix = (
        np.random.default_rng(1).normal(size=(150, 24)) * np.linspace(1, 4, 24) + 1e5
    )
    matrix[::3] = matrix[0]
    df = make_embeddings(spark, matrix).repartition(n_partitions)
    whitener = Whitener.fit(df, 4, block_bytes=block_bytes)
    whitened = whitener.transform(df)
    np.testing.assert_allclose(
        whitened_matrix(whitened), reference_whitening(matrix, 4), atol=1e-9
    )
    variances = np.linalg.eigvalsh(np.cov(matrix.T))[::-1]
    assert whitener.explained == pytest.approx(variances[:4] / variances.sum())
    assert whitener.identity_error(whitened) < 1e-13
    assert whitener.identity_error(
        whitener.transform(make_embeddings(spark, 2 * matrix - 1e5))
    ) == pytest.approx(3)


def test_nulls_invalid_vectors_and_drops_zero_variance_components(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = with_clashing_columns(
        make_embeddings(spark, [[1.0, 5.0], [3.0, 5.0]] * 2 + invalid_vectors)
    )
    whitener = Whitener.fit(df)
    whitened = whitener.transform(df).collect()
    assert [row.whitened for row in whitened] == [
        pytest.approx([-1]),
        pytest.approx([1]),
    ] * 2 + [None] * len(invalid_vectors)
    assert (whitener.n, whitener.explained) == (4, pytest.approx([1]))
    assert_clashing_columns_preserved(whitened)


@pytest.mark.parametrize("n_components", [3, None])
def test_extending_saved_whitener_matches_full_fit(spark, tmp_path, n_components):
    rng = np.random.default_rng(2)
    scales = np.linspace(1, 4, 16)
    # The new vectors have a shifted mean, and their variance is highest where that of the initial vectors is lowest.
    initial_vectors = rng.normal(size=(10, 16)) * scales + 1e5
    new_vectors = rng.normal(size=(90, 16)) * scales[::-1] + 1e5 + 3
    Whitener.fit(
        make_embeddings(spark, initial_vectors).coalesce(2), n_components
    ).save(spark, f"{tmp_path}/whitener")
    loaded = Whitener.load(spark, f"{tmp_path}/whitener")
    assert loaded.extend(make_embeddings(spark, [None, [1.0, 2.0]])) is loaded

    extended = loaded.extend(make_embeddings(spark, [*new_vectors, *[[0.5]] * 100]))
    matrix = np.vstack([initial_vectors, new_vectors])
    whitened = whitened_matrix(extended.transform(make_embeddings(spark, matrix)))
    np.testing.assert_allclose(
        whitened, reference_whitening(matrix, n_components), atol=1e-9
    )
    variances = np.linalg.eigvalsh(np.cov(matrix.T))[::-1]
    assert (extended.n, extended.explained) == (
        100,
        pytest.approx(variances[:n_components] / variances.sum()),
    )


def test_empty_whitener_can_be_saved_and_extended(spark, tmp_path):
    Whitener.fit(make_embeddings(spark, [])).save(spark, f"{tmp_path}/whitener")
    extended = Whitener.load(spark, f"{tmp_path}/whitener").extend(
        make_embeddings(spark, [[1.0], [5.0]])
    )
    assert extended.variances == pytest.approx([4])


def test_whitens_with_repeated_eigenvalues(spark):
    df = make_embeddings(spark, POINT_CLOUDS["tied"])
    whitener = Whitener.fit(df)
    assert whitener.explained == pytest.approx([1 / 6] * 6)
    assert whitener.identity_error(whitener.transform(df)) < 1e-13


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None], [None]), ([[0.1, 0.7]] * 3, [[]] * 3)]
)
def test_handles_empty_null_and_constant_input(spark, vectors, expected):
    df = make_embeddings(spark, vectors)
    whitener = Whitener.fit(df)
    whitened = whitener.transform(df)
    assert [row.whitened for row in whitened.collect()] == expected
    assert whitener.identity_error(whitened) == 0
