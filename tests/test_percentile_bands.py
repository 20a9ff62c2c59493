"""Check that percentile bands computed by bracketing match exact ranking at any quantile sketch resolution."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelcast.operators import order_statistics, percentile_bands
from panelcast.operators.impute import compute_group_medians
from panelcast.operators.panel import with_pooled_segment
from panelcast.operators.quantile_map import compute_quantile_bins
from tests.compare import assert_same_rows
from tests.test_order_statistics import expected_buckets, make_edge_case_distributions

LIMITS = {
    "default": {},
    "coarse": {
        "RUN_ROWS": 700,
        "PIECE_POINTS": 250,
        "OUTLINE_POINTS": 300,
        "VALUES_PER_PART": 200,
    },
    "many groups": {"MAX_SERIES": 3},
}


@pytest.fixture(params=LIMITS)
def values(request, spark, monkeypatch, configure):
    for name, limit in LIMITS[request.param].items():
        monkeypatch.setattr(percentile_bands, name, limit)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 900)
    null_rows = pd.DataFrame(
        {"name": [None, "normal", "empty"], "value": [1.0, np.nan, np.nan]}
    )
    pdf = pd.concat([make_edge_case_distributions(), null_rows], ignore_index=True)
    return spark.createDataFrame(pa.Table.from_pandas(pdf)).coalesce(2)


def test_percentile_bands_match_exact_ranking(values):
    actual = percentile_bands.compute_percentile_bands(
        values, ["value"], ["name"]
    ).drop("position")
    assert_same_rows(
        actual,
        expected_buckets(make_edge_case_distributions().reset_index(drop=True)),
        atol=0,
        rtol=0,
    )


def test_group_medians_match_pandas(values):
    expected = (
        make_edge_case_distributions()
        .groupby("name")
        .value.agg(n_values="count", median="median")
        .reset_index()
    )
    assert_same_rows(
        compute_group_medians(values, ["name"], ["value"]).drop("factor"),
        expected,
        atol=0,
        rtol=1e-15,
    )


def test_clustered_values_are_ranked_in_one_scan(spark, monkeypatch):
    monkeypatch.setattr(order_statistics, "EXACT_ROWS", 5)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = (
        spark.range(0, 99_000, 1, 2)
        .selectExpr("1e9 + id * 1e-3 AS x")
        .mapInArrow(count_rows, "x double")
    )
    bins = compute_quantile_bins(df, ["x"]).toPandas().sort_values("bucket")
    assert list(bins.n_values) == list(
        np.bincount((99 * (np.arange(1, 99_001) / 99_000)).astype(int))
    )
    assert rows_read.value == 99_000


def test_pooled_bins_match_duplicating_rows_into_pooled_segment(values):
    df = values.withColumnRenamed("name", "segment")
    expected = compute_quantile_bins(
        with_pooled_segment(df, df.segment), ["value"], by_segment=True
    )
    assert_same_rows(
        compute_quantile_bins(df, ["value"], by_segment=True, and_pooled=True),
        expected,
        atol=0,
        rtol=0,
    )


def test_forecaster_factors_are_ranked_in_one_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)
    factors = [f"x{i}" for i in range(17)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 200, 1, 2).selectExpr(
        *(f"double(id) AS {factor}" for factor in factors)
    )
    assert (
        compute_quantile_bins(df.mapInArrow(count_rows, df.schema), factors).count()
        == 17 * 100
    )
    assert rows_read.value == 200
