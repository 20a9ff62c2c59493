"""Check that block-based processing matches row-based processing and avoids repeated row scans in the forecasters."""

import datetime
import decimal
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from panelcast.models import blended
from panelcast.models.regime import RegimeForecaster, RegimeTraining
from panelcast.models.search import ElasticNet
from panelcast.operators.blocks import Blocks
from panelcast.operators.computed import as_rows, select_blocks
from panelcast.operators.decomposition import (
    compute_mean_returns,
    residual_blocks,
    with_market,
    with_residuals,
)
from tests.compare import assert_same_rows, to_pandas

SETTINGS = {
    "horizon": 3,
    "n_folds": 2,
    "net": ElasticNet(l1_ratios=[0.5], n_penalties=5),
}
REGIME = RegimeForecaster(["a", "b"], ["sector"], **SETTINGS)
BLENDED = blended.BlendedForecaster(
    ["a", "b"], "sector", realised_dispersion=False, **SETTINGS
)
N_ROWS = 240


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(0)
    pdf = pd.MultiIndex.from_product(
        [range(20), range(12)], names=["timestamp", "id"]
    ).to_frame(False)
    pdf[["a", "b", "y"]] = rng.normal(size=(N_ROWS, 3))
    pdf = pdf.assign(
        y=pdf.y + pdf.a,
        sector=rng.choice([-0.5, 0.5, np.nan], N_ROWS, p=[0.45, 0.45, 0.1]),
    )
    pdf.loc[[30, 100], "y"] = pdf.loc[[31, 150], "a"] = np.nan
    pdf.loc[pdf.timestamp.between(8, 11), "y"] = 0.0
    return spark.createDataFrame(pa.Table.from_pandas(pdf)).coalesce(2)


@pytest.fixture
def counted(spark, panel):
    """Return the panel and a callable that reports how many times it has been scanned."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return panel.mapInArrow(count_rows, panel.schema), lambda: rows_read.value / N_ROWS


def test_stored_blocks_round_trip_any_data_type(spark):
    values = [
        (
            "x",
            decimal.Decimal("1.5"),
            datetime.datetime(2020, 1, 2),
            [1, None],
            {"k": 1},
            Vectors.dense(1, 2),
        )
    ]
    df = spark.createDataFrame(
        [*values, (None,) * 6], ["a b", "c", "d", "e", "f", "g"]
    ).coalesce(1)
    blocks = select_blocks(df, df.columns).stored("blocks")
    assert blocks.frame.count() == 1
    assert as_rows(blocks).collect() == df.collect()


@pytest.mark.parametrize(
    ("by", "horizon", "batch_rows"),
    [([], 3, 7), (["segment"], 3, 50), ([], 1, 20), ([], 30, 7)],
)
def test_residual_blocks_match_window_functions_across_batch_boundaries(
    panel, configure, by, horizon, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    df = panel.selectExpr(
        "timestamp", "nullif(id, 3) AS id", "y", "string(sector) AS segment"
    )
    means = compute_mean_returns(df, by)
    _, market = means.computed(df, [*by, "timestamp"], ["y_mean"])
    actual = as_rows(residual_blocks(df, df.columns, {"": (market, bool(by))}, horizon))
    expected = with_residuals(with_market(df, by, means), by, horizon).select(
        actual.columns
    )
    assert_same_rows(actual, to_pandas(expected), atol=0, rtol=0)


@pytest.mark.parametrize("is_small", [True, False])
def test_regime_block_fits_match_per_stage_fits(panel, request, is_small):
    if not is_small:
        request.getfixturevalue("no_broadcast")
    training = RegimeTraining(panel, REGIME)
    actual = training.fits.terms()
    fits = training.tune(
        training.market, training.dispersion, training.beta, training.volatility
    )
    assert_same_rows(
        actual, to_pandas((fits + training.tune(training.alpha(fits))).terms())
    )


def test_regime_scoring_scans_input_once(panel, counted, new_tables):
    df, get_scan_count = counted
    assert REGIME.fit(panel).transform(df).count() == N_ROWS
    assert get_scan_count() == 1
    assert new_tables() == ["raw-forecasts"]


def test_blended_training_on_blocks_matches_training_on_joined_rows(
    panel, monkeypatch, request
):
    original_tune = blended.tune_elastic_nets
    block_stages = set()

    def spy_tune(*problems, **kwargs):
        block_stages.update(
            problem.stage for problem in problems if isinstance(problem.rows, Blocks)
        )
        return original_tune(*problems, **kwargs)

    monkeypatch.setattr(blended, "tune_elastic_nets", spy_tune)
    block_model = BLENDED.fit(panel)
    assert block_stages == {"beta", "volatility", "alpha"}
    request.getfixturevalue("no_broadcast")
    joined_model = BLENDED.fit(panel)
    assert block_model.n_blend_rows == joined_model.n_blend_rows > 0
    assert_same_rows(block_model.fits.terms(), joined_model.fits.terms())


def test_blended_scoring_computes_period_means_in_one_arrow_pass_without_explode(
    panel, monkeypatch, capsys
):
    model = BLENDED.fit(panel)
    original_market_series = blended.market_series

    def spy_market_series(means, *args):
        means.explain()
        return original_market_series(means, *args)

    monkeypatch.setattr(blended, "market_series", spy_market_series)
    assert model.transform(panel).count() == N_ROWS
    assert re.findall(
        "MapInArrow|ArrowEvalPython|Generate", capsys.readouterr().out
    ) == ["MapInArrow"]
