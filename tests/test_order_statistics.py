import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from panelcast.functions.normal import percentile_bucket
from panelcast.operators import order_statistics
from panelcast.operators.lookup import Lookup
from panelcast.operators.order_statistics import (
    medians,
    nth_smallest,
    compute_rank_bands,
)
from tests.compare import assert_same_rows, to_pandas


def make_edge_case_distributions() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    distributions = {
        "normal": rng.normal(size=4001),
        "one value is a third": np.where(
            rng.random(3000) < 1 / 3, 0.25, rng.random(3000)
        ),
        "narrow and far from zero": 1e9 + rng.normal(size=3000) * 1e-3,
        "clusters within clusters": 1
        + rng.random(3000) * 10.0 ** rng.integers(-14, -2, 3000),
        "every magnitude": rng.normal(size=3000)
        * 10.0 ** rng.integers(-320, 307, 3000),
        "huge": rng.uniform(1e300, 8e307, 500) * rng.choice([-1, 1], 500),
        "both zeros": rng.choice([-0.0, 0.0, 5e-324, -5e-324], 300),
        "constant": np.full(200, 0.1),
        "single": np.array([3.0]),
        "two": np.array([3.0, -1.0]),
    }
    return pd.concat(
        pd.DataFrame({"name": name, "value": values})
        for name, values in distributions.items()
    )


@pytest.fixture(
    params=[order_statistics.EXACT_ROWS, 5], ids=["two passes", "many passes"]
)
def exact_rows(request, monkeypatch):
    monkeypatch.setattr(order_statistics, "EXACT_ROWS", request.param)


def expected_buckets(pdf: pd.DataFrame) -> pd.DataFrame:
    groups = pdf.groupby("name").value
    banded = pdf.assign(
        band=np.floor(99 * (groups.rank() / groups.transform("count"))).astype(int)
    )
    return (
        banded.groupby(["name", "band"])
        .value.agg(n="count", lo="min", hi="max")
        .reset_index()
    )


def test_percentile_bands_are_exact(spark, exact_rows):
    pdf = make_edge_case_distributions().reset_index(drop=True)
    actual = compute_rank_bands(spark.createDataFrame(pdf), ["name"], percentile_bucket)
    assert_same_rows(actual, expected_buckets(pdf), atol=0, rtol=0)


def test_medians_are_exact(spark, exact_rows):
    pdf = make_edge_case_distributions()
    expected = (
        pdf.groupby("name").value.agg(n_values="count", median="median").reset_index()
    )
    assert_same_rows(
        medians(spark.createDataFrame(pdf), ["name"]), expected, atol=0, rtol=1e-15
    )


def test_bands_are_exact_with_broadcast_disabled(spark, no_broadcast):
    pdf = make_edge_case_distributions().reset_index(drop=True)
    actual = compute_rank_bands(spark.createDataFrame(pdf), ["name"], percentile_bucket)
    assert_same_rows(actual, expected_buckets(pdf), atol=0, rtol=0)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-3, 3).map(float), min_size=1), min_size=30, max_size=60
    )
)
def test_medians_of_heavily_tied_groups(spark, groups):
    df = spark.createDataFrame(
        [(i, v) for i, group in enumerate(groups) for v in group],
        "name int, value double",
    )
    actual = to_pandas(medians(df, ["name"])).sort_values("name")
    assert list(actual["median"]) == [np.median(group) for group in groups]


def test_medians_ignore_null_keys_and_values(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", None), (None, 5.0), ("b", None)], "name string, value double"
    )
    assert [tuple(row) for row in medians(df, ["name"]).collect()] == [("a", 1, 1.0)]


@pytest.mark.parametrize("n", [1, 777, 2000])
def test_nth_smallest_is_exact_for_integers_beyond_double_precision(
    spark, exact_rows, n
):
    df = spark.range(2000).select((col("id") + 2**62).alias("value"))
    assert (
        nth_smallest(Lookup.stored(df), n)
        == nth_smallest(Lookup.of(df), n)
        == 2**62 + n - 1
    )
