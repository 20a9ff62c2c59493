"""Check the model training jobs against reference models fitted individually in pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelcast.columns import BLENDED_MODEL_FACTORS, REGIME_VALUES
from panelcast.models import moments
from panelcast.models.blended import BlendedModel
from panelcast.models.elastic_net import Fits
from panelcast.models.regime import RegimeModel
from panelcast.operators.split import time_split
from panelcast.plans import evaluation_sql, regression, stages, training
from panelcast.plans.shared_sql import PANEL_CTES
from panelcast.sources.model_store import get_current_version_path
from panelcast.sources.tables import read_panel
from tests import brute_force
from tests.awkward_tables import write_source
from tests.brute_force import KEYS, ReferenceElasticNet, halves, pearson, r_score
from tests.compare import assert_same_rows, read_output, run_sql

DEFAULT_TABLES = ["awkward"]


def assert_close(actual, expected):
    assert_same_rows(actual, expected, rtol=1e-6, atol=1e-9)


def fit_reference_returns_net(
    source, hyperparams=None, segment=None
) -> ReferenceElasticNet:
    train, _ = halves(source)
    x = brute_force.normal_scores(train[list(BLENDED_MODEL_FACTORS)]).fillna(0)
    pdf = (
        train[np.sign(train.technical_22).map(brute_force.SIGN_NAMES) == segment]
        if segment
        else train
    )
    return ReferenceElasticNet(
        x.loc[pdf.index], pdf.y, brute_force.time_blocks(pdf.timestamp), hyperparams
    )


def test_elastic_net_fit(spark, source):
    assert_close(
        regression.elastic_net_fit(spark, source),
        fit_reference_returns_net(source, (0.5, 0.0005)).terms(),
    )


def test_elastic_net_cv_surface(spark, source):
    net = fit_reference_returns_net(source)
    surface = regression.elastic_net_cv_surface(spark, source)
    assert_same_rows(
        surface,
        net.surface if net.exists else pd.DataFrame(columns=surface.columns),
        atol=1e-30,
    )


def test_elastic_net_tune(spark, source):
    assert_close(
        regression.elastic_net_tune(spark, source),
        fit_reference_returns_net(source).terms(),
    )


def test_tree_aggregation_of_moments_gives_same_model(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(moments, "FILES_PER_MERGER", 2)
    read_panel(spark, source, BLENDED_MODEL_FACTORS).repartition(6).write.parquet(
        f"{tmp_path}/factor_panel.parquet"
    )
    assert_close(
        regression.elastic_net_tune(spark, str(tmp_path)),
        fit_reference_returns_net(source).terms(),
    )


@pytest.mark.parametrize(
    "n_periods", [None, 3], ids=["all periods", "too few for a model"]
)
def test_factor_selection(spark, source, tmp_path, n_periods):
    pdf = pd.concat(halves(source))
    pdf = pdf[pdf.timestamp.isin(pdf.timestamp.unique()[:n_periods])]
    panel = pdf[[*KEYS, *BLENDED_MODEL_FACTORS[6:12], "y"]].assign(
        empty=np.nan, hint=(20 * pdf.y).round()
    )
    source = str(
        write_source(
            tmp_path / "in",
            {"factor_panel": pa.Table.from_pandas(panel, preserve_index=False)},
        )
    )

    (train, holdout), factors = halves(source), panel.columns.drop([*KEYS, "y"])
    x = brute_force.normal_scores(train[factors]).fillna(0)
    net = ReferenceElasticNet(
        x, train.y, brute_force.assign_folds(train.timestamp, train.y)
    )
    labelled = holdout.dropna(subset="y")
    forecast = net.predict(
        brute_force.out_of_sample_normal_scores(
            train[factors], labelled[factors]
        ).fillna(0)
    )
    expected = pd.DataFrame(
        {
            "factor": factors,
            "n_present": train[factors].count().values,
            "coef": net.coef,
        }
    ).assign(
        selected=np.abs(net.coef) > 0,
        n_rows=train.y.count(),
        **{
            name: getattr(net, name, np.nan)
            for name in ("intercept", "l1_ratio", "penalty", "cv_mse")
        },
        holdout_r_score=r_score(labelled.y, forecast) if net.exists else np.nan,
    )
    assert_close(regression.factor_selection(spark, source, str(tmp_path)), expected)
    ranked = expected[expected.selected].sort_values("coef", key=np.abs)
    assert (
        pd.read_parquet(tmp_path / "selected_factors.parquet").factor.tolist()
        == ranked.factor.tolist()
    )


def test_regime_elastic_nets(spark, source):
    terms = {
        segment: fit_reference_returns_net(source, segment=segment).terms()
        for segment in REGIME_VALUES
    }
    assert_close(
        regression.regime_elastic_nets(spark, source),
        pd.concat(terms, names=["segment"]).reset_index(0),
    )


def test_out_of_fold_predictions(spark, source):
    net = fit_reference_returns_net(source, (0.5, 0.0005))
    expected = halves(source)[0][KEYS].assign(
        fold=net.folds,
        y=net.y,
        prediction=net.cross_fitted,
        full_prediction=net.predict(net.x),
    )
    assert_close(regression.out_of_fold_predictions(spark, source), expected)


def test_fit_report(spark, source):
    report = regression.fit_report(spark, source)
    nets = {
        ("returns", penalty): fit_reference_returns_net(source, (0.5, penalty))
        for penalty in regression.REPORT_PENALTIES
    }
    assert_close(report, brute_force.report(nets)[report.columns])


def test_forecast_blend_fit(spark, source):
    pdf = run_sql(
        source,
        f"""WITH {PANEL_CTES}, {evaluation_sql.COUNTED}
        SELECT timestamp, y, p.y_hat AS pooled, g.y_hat AS grouped
        FROM panel JOIN counted p USING (timestamp, id) JOIN counted g USING (timestamp, id)
        WHERE p.model = 'pooled' AND g.model = 'grouped'""",
    ).dropna()
    net = ReferenceElasticNet(
        pdf[["pooled", "grouped"]],
        pdf.y,
        brute_force.assign_folds(pdf.timestamp, pdf.y),
        blend=True,
    )
    assert_close(
        regression.forecast_blend_fit(spark, source),
        net.terms()[1:].rename(columns={"coef": "weight"}),
    )


@pytest.mark.parametrize(
    ("job", "stage"),
    [
        (stages.market_model, "market"),
        (stages.dispersion_model, "dispersion"),
        (stages.beta_models, "beta"),
        (stages.volatility_models, "volatility"),
        (stages.alpha_model, "alpha"),
    ],
)
def test_stage(spark, source, job, stage, tmp_path):
    model = brute_force.regime(source)
    expected = {
        "market": model.periods.reset_index().assign(segment="all"),
        "dispersion": model.periods.reset_index().assign(segment="all"),
        "alpha": model.rows.assign(segment="all", fold=model.rows.pooled_fold),
    }.get(stage, model.rows.copy())
    nets = {
        segment: net
        for (net_stage, segment), net in model.nets.items()
        if net_stage == stage
    }
    for field in ("l1_ratio", "penalty"):
        expected[field] = expected.segment.map(
            {segment: getattr(net, field) for segment, net in nets.items()}
        )

    actual = job(spark, source, str(tmp_path))
    assert_close(actual, expected[actual.columns])
    expected_terms = pd.concat(
        {segment: net.terms() for segment, net in nets.items()}, names=["segment"]
    ).reset_index(0)
    assert_close(
        spark.read.parquet(f"{tmp_path}/model_terms.parquet").drop("stage"),
        expected_terms,
    )


def test_training_variant_scores(spark, source):
    model = brute_force.regime(source)
    pdf = model.rows.join(
        model.periods[["market_hat", "dispersion_hat"]], on="timestamp"
    )
    pdf = pdf.assign(a=pdf.dispersion_hat * pdf.rel_vol * pdf.rel_alpha_hat)
    pdf = pdf.dropna(subset=["y", "a", "market_hat", "beta_hat"])
    alpha = pdf.a
    market = pdf.market_hat
    beta = pdf.beta_hat
    intercept = model.nets["market", "all"].intercept
    variants = {
        "alpha_only": alpha,
        "market_beta": market * beta,
        "constant_beta": intercept * beta,
        "alpha_market_beta": alpha + market * beta,
        "alpha_constant_beta": alpha + intercept * beta,
        "alpha_constant": alpha + intercept,
    }
    expected = [
        {"variant": name, "n_rows": len(pdf), "r_score": r_score(pdf.y, y_hat)}
        for name, y_hat in variants.items()
    ]
    assert_close(stages.training_variant_scores(spark, source), pd.DataFrame(expected))


def test_regime_forecaster_train(spark, source):
    assert_close(
        training.regime_forecaster_train(spark, source),
        brute_force.report(brute_force.regime(source).nets),
    )


def test_blended_forecaster_train(spark, source):
    assert_close(
        training.blended_forecaster_train(spark, source),
        brute_force.report(brute_force.blended(source).nets),
    )


def test_alpha_folds_can_be_assigned_from_alpha_rows(spark, source, monkeypatch):
    monkeypatch.setattr(Fits, "row_counts", lambda fits, stage: {stage: 0})
    assert_close(
        training.blended_forecaster_train(spark, source),
        brute_force.report(brute_force.blended(source).nets),
    )


def period_scores(forecasts: pd.DataFrame) -> pd.DataFrame:
    def score_period(period: int, period_pdf: pd.DataFrame) -> dict:
        labelled = period_pdf.dropna(subset="y")
        counts = {
            "timestamp": period,
            "n_seen": len(period_pdf),
            "n_rows": len(labelled),
            "n_forecast": labelled.y_hat.count(),
        }
        return counts | {"r_score": r_score(labelled.y, labelled.y_hat.fillna(0))}

    return pd.DataFrame(
        score_period(*group) for group in forecasts.groupby("timestamp")
    )


def assert_holdout_outputs(spark, source, output_dir, model_class, expected):
    """Assert that the written forecasts and scores are correct and that the saved model reproduces the forecasts."""
    assert_close(
        read_output(spark, output_dir, "forecasts").select(*expected.columns), expected
    )

    expected_scores = period_scores(expected)
    assert_close(
        spark.read.parquet(f"{output_dir}/period_scores.parquet").select(
            *expected_scores.columns
        ),
        expected_scores,
    )
    labelled = expected.dropna(subset="y")
    overall_df = spark.read.parquet(f"{output_dir}/overall_scores.parquet").select(
        "n_rows", "r_score"
    )
    assert_close(
        overall_df,
        pd.DataFrame(
            [
                {
                    "n_rows": len(labelled),
                    "r_score": r_score(labelled.y, labelled.y_hat.fillna(0)),
                }
            ]
        ),
    )

    loaded = model_class.load(
        spark, get_current_version_path(spark, f"{output_dir}/forecaster")
    )
    _, holdout = time_split(read_panel(spark, source, loaded.inputs))
    assert_close(
        loaded.transform(holdout.drop("y")).select(*KEYS, "y_hat"),
        expected[[*KEYS, "y_hat"]],
    )


def test_regime_forecaster_holdout(spark, source, tmp_path):
    _, holdout = halves(source)
    y_hat = brute_force.regime(source).forecast(holdout)
    expected = holdout[[*KEYS, "y"]].assign(scored=y_hat.notna(), y_hat=y_hat)
    assert_close(
        training.regime_forecaster_holdout(spark, source, str(tmp_path)), expected
    )
    assert_holdout_outputs(spark, source, tmp_path, RegimeModel, expected)


def expected_blended_forecasts(source) -> pd.DataFrame:
    _, holdout = halves(source)
    segment = holdout.technical_22.map(
        {value: name for name, value in REGIME_VALUES.items()}
    )
    return (
        holdout[KEYS]
        .assign(segment=segment, y=holdout.y)
        .join(brute_force.blended(source).forecast(holdout))
    )


def test_blended_expected_dispersion_holdout(spark, source, tmp_path):
    forecasts = expected_blended_forecasts(source)
    blend = brute_force.blended(source).expected_blend
    w_pooled, w_grouped = blend.coef
    forecasts["y_hat"] = (
        w_pooled * forecasts.pooled + w_grouped * forecasts.grouped.fillna(0)
    )
    expected = forecasts.assign(
        n_blend_rows=blend.labelled.sum(), w_pooled=w_pooled, w_grouped=w_grouped
    )
    expected = expected.assign(l1_ratio=blend.l1_ratio, penalty=blend.penalty)
    assert_close(
        training.blended_expected_dispersion_holdout(spark, source, str(tmp_path)),
        expected,
    )
    assert_holdout_outputs(spark, source, tmp_path, BlendedModel, forecasts)


def test_blended_forecaster_holdout(spark, source, tmp_path, new_tables):
    expected = expected_blended_forecasts(source)
    assert_close(
        training.blended_forecaster_holdout(spark, source, str(tmp_path)), expected
    )
    assert new_tables() == []
    assert_holdout_outputs(spark, source, tmp_path, BlendedModel, expected)


def test_forecaster_comparison(spark, source):
    _, holdout = halves(source)
    forecasts = holdout[["timestamp", "y"]].assign(
        regime=brute_force.regime(source).forecast(holdout),
        blended=brute_force.blended(source).forecast(holdout).y_hat,
        constant=0.01,
    )
    labelled = forecasts.dropna(subset="y").fillna(0)
    expected = pd.DataFrame(
        {
            "forecaster": name,
            "n_rows": len(labelled),
            "n_periods": labelled.timestamp.nunique(),
        }
        | {
            "r_score": r_score(labelled.y, labelled[name]),
            "correlation": pearson(labelled.y, labelled[name]),
        }
        for name in ("regime", "blended", "constant")
    )
    assert_close(training.forecaster_comparison(spark, source), expected)


def test_trained_period_rewards(spark, source):
    _, holdout = halves(source)
    forecasts = {
        "regime": brute_force.regime(source).forecast(holdout),
        "blended": expected_blended_forecasts(source).y_hat,
    }
    labels, expected = holdout.y.dropna(), {}
    for name, y_hat in forecasts.items():
        overall_score = r_score(labels, y_hat[labels.index].fillna(0))
        expected[name] = period_scores(holdout.assign(y_hat=y_hat)).assign(
            overall_r_score=overall_score
        )
    expected = pd.concat(expected, names=["forecaster"]).reset_index(0)
    expected = expected.rename(columns={"n_seen": "n_rows", "n_rows": "n_scored"})
    assert_close(training.trained_period_rewards(spark, source), expected)


def test_trained_coefficient_report(spark, source):
    expected = [
        {
            "bundle": bundle,
            "segment": segment,
            "stage": stage,
            "term": term,
            "coef": coef,
            "ordinal": ordinal,
        }
        | {
            "intercept": net.intercept,
            "n_rows": net.labelled.sum(),
            "l1_ratio": net.l1_ratio,
            "penalty": net.penalty,
        }
        for bundle, model in (
            ("regime", brute_force.regime(source)),
            ("blended", brute_force.blended(source)),
        )
        for (stage, segment), net in model.nets.items()
        for ranked in [
            sorted(
                (abs(coef), term, coef)
                for term, coef in zip(net.x, net.coef)
                if abs(coef) > 0
            )
        ]
        for ordinal, (_, term, coef) in enumerate(ranked, 1)
    ]
    assert_close(
        training.trained_coefficient_report(spark, source), pd.DataFrame(expected)
    )
