"""Tests for incrementally loaded stores: accuracy, file layout, and handling of repeated or failed loads."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, input_file_name

from panelcast.columns import REGIME_PAIR
from panelcast.operators.entity_profile import profile_entities
from panelcast.operators.entity_series import with_forward_beta, with_running_sums
from panelcast.plans import loading, risk_sql
from panelcast.sources.manifest import Manifest
from panelcast.sources.tables import read_panel
from panelcast.stores.entities import EntityStore
from panelcast.stores.loads import split_into_loads
from panelcast.stores.lookups import LookupStore
from tests import brute_force
from tests.awkward_tables import make_edge_case_tables, write_source
from tests.brute_force import KEYS, halves
from tests.compare import assert_same_rows, run_sql, to_pandas

DEFAULT_TABLES = ["awkward"]


@pytest.fixture
def fails_to_commit(monkeypatch):
    """Return a helper that runs an action and injects a failure just before its load is committed to the manifest."""
    original_commit = Manifest.commit

    def fail_on_load_commit(manifest, document):
        if document.get("periods"):
            raise OSError("storage is down")
        original_commit(manifest, document)

    def run(action, *args):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="storage is down"
        ):
            patch.setattr(Manifest, "commit", fail_on_load_commit)
            action(*args)

    return run


def assert_within_rank_errors(estimates: pd.DataFrame, pdf: pd.DataFrame) -> None:
    pdf = pdf.drop(columns=[*KEYS, "y"]) + 0.0
    by_regime = {
        f"{a:g} & {b:g}": group.drop(columns=list(REGIME_PAIR))
        for (a, b), group in pdf.groupby([*REGIME_PAIR])
    }
    populations = {"all": pdf} | by_regime
    values = {
        (name, f): np.sort(group[f].dropna())
        for name, group in populations.items()
        for f in group
        if group[f].count()
    }
    grouped_estimates = estimates.sort_values("bucket").groupby(
        ["population", "factor"]
    )
    assert grouped_estimates.groups.keys() == values.keys()
    for key, group in grouped_estimates:
        n, is_pooled = len(values[key]), key[0] == "all"
        left, right = (
            np.searchsorted(values[key], group.estimate, side)
            for side in ("left", "right")
        )
        target_rank, tolerance = (
            (group.bucket.values * n / 99, 0.001 * n + 1)
            if is_pooled
            else ((n + 1) / 2, 0.005 * n + 1)
        )
        assert group.bucket.tolist() == (list(range(1, 100)) if is_pooled else [0])
        assert group.estimate.is_monotonic_increasing and set(group.n_values) == {n}
        assert (
            (left < right)
            & (left + 1 - tolerance <= target_rank)
            & (target_rank <= right + tolerance)
        ).all()


def test_estimates_are_cumulative_across_loads(spark, source):
    pdf = pd.concat(halves(source))
    load_numbers = (
        5 * (pdf.timestamp.rank(method="dense") - 1) // pdf.timestamp.nunique() + 1
    )
    estimates = to_pandas(loading.incremental_lookup_refresh(spark, source))
    assert set(estimates.load_number) == set(load_numbers)
    assert not np.signbit(estimates.estimate[estimates.estimate == 0]).any()
    for load_number, group in estimates.groupby("load_number"):
        assert_within_rank_errors(group, pdf[load_numbers <= load_number])


def test_sketches_stay_small_and_accurate_and_loads_are_idempotent(
    spark, tmp_path, fails_to_commit
):
    base_exprs = (
        "id div 100000 AS timestamp",
        "id",
        "id % 2 / 2 AS technical_22",
        "0D AS technical_34",
        "0D AS y",
    )
    panel = spark.range(600_000).selectExpr(
        *base_exprs, "sin(id) + id / 1e5 AS drifting", "round(tan(id)) AS tied"
    )
    store, (first, second, third) = (
        LookupStore(spark, str(tmp_path)),
        dict(split_into_loads(panel, 3)).values(),
    )
    store.apply(first)
    first_estimates = to_pandas(store.estimates())
    fails_to_commit(store.apply, second)
    assert_same_rows(store.estimates(), first_estimates)
    for load in (second, first, third.limit(0), second.union(third)):
        store.apply(load)

    estimates = to_pandas(store.estimates())
    assert set(estimates.load_number) == {1, 2, 3}
    assert_same_rows(estimates[estimates.load_number == 1], first_estimates)
    assert_within_rank_errors(estimates[estimates.load_number == 3], to_pandas(panel))
    assert (
        pd.read_parquet(tmp_path / "sketches-1.parquet").sketch.map(len).max() < 150_000
    )
    with pytest.raises(ValueError, match="another number of rows"):
        store.apply(third.where("id % 2 = 0"))


def test_sliding_window_evicts_old_loads_even_after_failed_commit(
    spark, tmp_path, fails_to_commit
):
    base_exprs = (
        "id div 20000 AS timestamp",
        "id",
        "id % 2 / 2 AS technical_22",
        "0D AS technical_34",
        "0D AS y",
    )
    panel = spark.range(80_000).selectExpr(
        *base_exprs, "sin(id) + id / 1e4 AS drifting", "if(id < 9, 1D, null) AS retired"
    )
    store = LookupStore(spark, str(tmp_path), window=2)
    for load_number, load in split_into_loads(panel, 4):
        if load_number == 3:
            fails_to_commit(store.apply, load)
        store.apply(load)

    estimates = to_pandas(store.estimates())
    pdf = to_pandas(panel)
    for load_number in range(1, 5):
        window_pdf = pdf[pdf.timestamp.between(load_number - 2, load_number - 1)]
        assert_within_rank_errors(
            estimates[estimates.load_number == load_number], window_pdf
        )
    assert set(estimates.load_number[estimates.factor == "retired"]) == {1, 2}
    assert len(list(tmp_path.glob("sketches-*"))) == 2
    with pytest.raises(ValueError, match="started with the window 2"):
        LookupStore(spark, str(tmp_path)).apply(panel)


def test_published_lookups_approximate_exact_normal_scores(spark, awkward, tmp_path):
    factors = ["technical_30", "fundamental_2", *REGIME_PAIR]
    panel = read_panel(spark, awkward, factors)
    store = LookupStore(spark, str(tmp_path))
    store.apply(panel)
    scored = to_pandas(store.normalizer(factors).normal_scores(panel)).sort_values(
        KEYS, ignore_index=True
    )
    pdf = pd.concat(halves(awkward))
    has_median = pdf.groupby(list(REGIME_PAIR))[factors[:2]].transform("count") > 0
    assert scored[factors[:2]].notna().equals(pdf[factors[:2]].notna() | has_median)
    assert (
        scored[factors] - brute_force.normal_scores(pdf[factors])
    ).abs().mean().max() < 0.03


def test_entity_queries_avoid_shuffle_regardless_of_load_history(
    spark, awkward, tmp_path, capsys, fails_to_commit
):
    panel = read_panel(spark, awkward, ["derived_1"])
    store_path = str(tmp_path / "a store")
    store = EntityStore(spark, store_path, 4)
    loads = [panel.where(f"pmod(timestamp, 3) = {n}") for n in range(3)]
    store.add(loads[2])
    fails_to_commit(store.add, loads[1])
    assert store.read().count() == loads[2].count()
    for load in (loads[0], loads[2], panel):
        store.add(load)
    assert len(list(tmp_path.glob("**/part-*.parquet"))) == 3 * 4

    for table in spark.catalog.listTables(pattern="panelcast_entities_*"):
        spark.sql(f"DROP TABLE {table.name}")
    df = EntityStore(spark, store_path).read()
    betas = with_forward_beta(df).select(*KEYS, "market", "beta")
    for query in (
        betas,
        with_running_sums(df, {"cum_y": col("y")}),
        profile_entities(df, ["derived_1"]),
    ):
        query.explain()
        assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(betas, run_sql(awkward, risk_sql.FORWARD_BETA))
    assert_same_rows(df.drop("market"), panel)


@pytest.mark.parametrize(
    ("rows", "columns", "complaint"),
    [
        ([(2, "a", 1.0), (2, "a", 2.0)], "y", "comes 2 times"),
        ([(None, "a", 1.0)], "y", "incomplete"),
        ([(1, "b", 1.0), (1, "c", 1.0)], "y", "another number of rows"),
        ([(2, "a", 1.0, 1.0)], "x double, y", "columns differ"),
        ([(2, "a", 1.0, 1.0)], "market double, y", "rename"),
    ],
)
def test_invalid_load_is_rejected(spark, tmp_path, rows, columns, complaint):
    store = EntityStore(spark, str(tmp_path), 1)
    store.add(
        spark.createDataFrame([(1, "a", None)], "timestamp bigint, id string, y double")
    )
    with pytest.raises(ValueError, match=complaint):
        store.add(
            spark.createDataFrame(
                rows, f"timestamp bigint, id string, {columns} double"
            )
        )
    assert store.read().collect() == [(1, "a", None, 0)]


@pytest.mark.parametrize(
    "job", [loading.incremental_lookup_refresh, loading.entity_history_store]
)
def test_empty_panel_returns_no_rows(spark, tmp_path, job):
    assert (
        job(
            spark,
            str(
                write_source(
                    tmp_path,
                    {"factor_panel": make_edge_case_tables()["factor_panel"][:0]},
                )
            ),
        ).count()
        == 0
    )


def test_compaction_leaves_one_file_per_bucket_and_allows_later_loads(
    spark, tmp_path, fails_to_commit, capsys
):
    def list_data_files() -> list[str]:
        return [
            row[0]
            for row in store.read().select(input_file_name()).distinct().collect()
        ]

    panel = spark.range(400).selectExpr(
        "id div 50 AS timestamp", "id % 50 AS id", "sin(id) AS x", "cos(id) AS y"
    )
    store, (*initial_loads, last_load) = (
        EntityStore(spark, str(tmp_path), 3),
        dict(split_into_loads(panel, 4)).values(),
    )
    for load in initial_loads:
        store.add(load)
    pre_compaction_df = store.read()
    expected = to_pandas(store.read())
    fails_to_commit(store.compact, 7)
    assert len(list_data_files()) == 9

    superseded_dirs = store.compact()
    assert (len(superseded_dirs), len(list_data_files()), store.compact()) == (3, 3, [])
    assert not any(
        path.removeprefix("file:") in file
        for path in superseded_dirs
        for file in list_data_files()
    )
    assert_same_rows(store.read(), expected)
    assert_same_rows(pre_compaction_df, expected)

    store.add(initial_loads[0])
    store.add(last_load)
    assert (len(store.compact(n_buckets=5)), len(list_data_files())) == (2, 5)
    reopened_df = EntityStore(spark, str(tmp_path)).read()
    assert_same_rows(reopened_df.drop("market"), to_pandas(panel))
    with_forward_beta(reopened_df).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_bucket_count_is_based_on_uncompressed_size(spark, tmp_path, monkeypatch):
    n_buckets = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr("panelcast.stores.entities.BUCKET_BYTES", 1000 * 4 * 8)
    panel = spark.range(1000 * n_buckets).selectExpr(
        "id % 2 AS timestamp", "id div 2 AS id", "0D AS x", "0D AS y"
    )
    panel.write.parquet(str(tmp_path / "factor_panel.parquet"))
    profile = loading.entity_history_store(
        spark, str(tmp_path), str(tmp_path / "store")
    )
    assert profile.groupBy("n_rows").count().collect() == [(2, 500 * n_buckets)]
    assert len(list(tmp_path.glob("store/**/part-*.parquet"))) == 2 * n_buckets
