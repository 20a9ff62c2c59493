"""Check that columns computed inside tasks match the equivalent operations on regular DataFrame columns."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelcast.models.linear import ALL_FOLDS, LinearModels
from panelcast.operators.computed import Computed
from panelcast.operators.cross_section import period_stats
from panelcast.operators.impute import GroupImputer
from panelcast.operators.quantile_map import QuantileMap
from tests.compare import assert_same_rows, to_pandas

MODELS = LinearModels(
    {("s", "all", ALL_FOLDS): {"intercept": 1.0, "a": 2.0, "b": -3.0}}
)


@pytest.fixture
def rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": range(200),
            "timestamp": np.append(np.arange(199) % 4, 9),
            "a": rng.normal(size=200),
        }
    )
    pdf = pdf.assign(
        b=rng.choice([-0.0, 0.0, 2.0, np.nan], 200),
        key=rng.choice([-0.0, 0.0, 1, 7, np.nan], 200),
    )
    pdf["segment"] = rng.choice(["all", "neg", "other", None], 200)
    pdf.loc[pdf.timestamp == 1, ["a", "b"]] = 0.1, np.nan
    return spark.createDataFrame(pa.Table.from_pandas(pdf)).coalesce(3)


def collect_predictions(df, inputs):
    return to_pandas(
        MODELS.predict(df, "s", inputs, "p").selectExpr(
            "id", "p", "p IS NULL AS is_null"
        )
    )


def test_period_stats_with_constant_missing_and_single_values(rows):
    expected = to_pandas(period_stats(rows, ["a", "b"]))
    assert_same_rows(
        period_stats(rows, Computed.of(["a", "b"])), expected, atol=1e-15, rtol=1e-13
    )


@pytest.mark.parametrize("is_small", [True, False])
def test_imputation_with_null_unknown_and_negative_zero_keys(
    spark, rows, request, is_small
):
    if not is_small:
        request.getfixturevalue("no_broadcast")
    fill_values = pa.table(
        {"key": [0.0, 1.0, None], "factor": ["b"] * 3, "fill_value": [5.0, 6.0, 7.0]}
    )
    imputer = GroupImputer(spark.createDataFrame(fill_values), ["key"], ["a", "b"])
    assert_same_rows(
        collect_predictions(*imputer.filled(rows, ["a", "b"])),
        collect_predictions(imputer.fill(rows), ["a", "b"]),
    )


def test_packed_scores_with_many_bins_and_unbinned_segments(spark, rows):
    many_bins = pd.DataFrame(
        {"segment": ["all", "neg"] * 150, "factor": "a", "lo": np.linspace(-1, 1, 300)}
    )
    few_bins = pd.DataFrame(
        {"segment": ["all", "all", "neg"], "factor": "b", "lo": [-np.inf, 0.0, 0.0]}
    )
    bins = pd.concat([many_bins, few_bins], ignore_index=True).assign(
        z=np.sin(range(303))
    )
    quantile_map = QuantileMap(
        spark.createDataFrame(pa.Table.from_pandas(bins)), ["a", "b"]
    )
    actual = collect_predictions(
        rows.select("id", "segment", quantile_map.pack()),
        quantile_map.scores(by_segment=True),
    )
    assert_same_rows(
        actual,
        collect_predictions(
            quantile_map.normal_scores(rows, by_segment=True), ["a", "b"]
        ),
    )
