"""Tests for both forecasters on a small synthetic panel with custom column names and a known signal."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from panelcast.models.blended import BlendedForecaster
from panelcast.models.regime import RegimeForecaster
from panelcast.models.search import ElasticNet
from panelcast.operators.split import time_split
from panelcast.workspace import materialize
from tests.brute_force import KEYS, r_score
from tests.compare import assert_same_rows, to_pandas

SETTINGS = {
    "horizon": 5,
    "n_folds": 3,
    "net": ElasticNet(l1_ratios=[0.5], n_penalties=20),
}
FORECASTERS = {
    "regime": RegimeForecaster(["signal", "noise"], ["sector"], **SETTINGS),
    "blended": BlendedForecaster(
        ["signal", "noise"], "sector", realised_dispersion=False, **SETTINGS
    ),
}


@pytest.fixture(scope="module")
def halves(spark):
    """Return the train and holdout splits of a synthetic panel.

    Sector 0 appears only in the holdout split, so no model can be fitted for it.
    The data bypasses the readers, so it still contains infinities and an integer column.
    """
    rng = np.random.default_rng(0)
    pdf = pd.MultiIndex.from_product([range(60), range(40)], names=KEYS).to_frame(False)
    pdf = pdf.assign(
        signal=rng.normal(size=len(pdf)),
        noise=rng.normal(size=len(pdf)),
        sector=pdf.id % 2 - 0.5,
    )
    pdf.loc[(pdf.timestamp > 50) & (pdf.id == 0), "sector"] = 0.0
    pdf["y"] = 0.01 * (pdf.signal + rng.normal(size=len(pdf)))
    pdf["noise"] = (pdf.noise * 100).astype(int)
    pdf.loc[[200, 2000], "signal"] = pdf.loc[300, "y"] = np.inf
    return time_split(materialize(spark.createDataFrame(pdf), "panel"))


@pytest.fixture(scope="module", params=FORECASTERS)
def trained(request, halves):
    train, holdout = halves
    model = FORECASTERS[request.param].fit(train)
    return model, to_pandas(model.transform(holdout))


def test_recovers_synthetic_signal(trained):
    _, forecasts = trained
    assert r_score(forecasts.y, forecasts.y_hat.fillna(0)) > 0.6


def test_unseen_regime_has_null_segment_forecast(trained):
    _, forecasts = trained
    segment_forecasts = forecasts.get("grouped", forecasts.y_hat)
    assert (
        segment_forecasts.isna() == ((forecasts.timestamp > 50) & (forecasts.id == 0))
    ).all()


def test_save_and_load_preserves_columns_and_null_forecasts(
    spark, halves, trained, tmp_path
):
    model, forecasts = trained
    loaded = type(model).load(spark, model.save(str(tmp_path)))
    assert_same_rows(loaded.transform(halves[1]), forecasts)


def test_forecast_is_independent_of_returns_and_other_periods(halves, trained):
    model, forecasts = trained
    single_period_df = model.transform(
        halves[1].where("timestamp = 55").withColumn("y", lit(9.0)).repartition(3)
    )
    assert_same_rows(
        single_period_df.drop("y"),
        forecasts[forecasts.timestamp == 55].drop(columns="y"),
    )


def test_null_nan_and_infinity_give_same_forecast(halves, trained):
    model, _ = trained
    missing_value_expr = (
        "element_at(array(null, double('nan'), double('-inf')), int(id / 2))"
    )
    df = halves[1].where("timestamp = 40 AND id IN (2, 4, 6)")
    df = df.withColumns({"signal": expr(missing_value_expr), "noise": lit(1)})
    (distinct_row,) = model.transform(df).drop("id", "y").distinct().collect()
    assert None not in distinct_row


@pytest.mark.parametrize(
    "forecaster",
    [RegimeForecaster(["beta"], ["sector"]), BlendedForecaster(["beta"], "sector")],
)
def test_rejects_factor_name_that_collides_with_label(halves, forecaster):
    with pytest.raises(ValueError, match="rename the column.* beta"):
        forecaster.fit(halves[0].withColumnRenamed("noise", "beta"))
