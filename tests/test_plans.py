"""Check physical plans for shuffles, pushdown and broadcasts, and that large-table code paths return the same rows."""

import re

import pytest

from panelcast.models import blended
from panelcast.models.purging import with_overlapping_folds
from panelcast.models.regime import RegimeForecaster, RegimeTraining
from panelcast.operators.lookup import MAX_ROWS_SETTING, Lookup
from panelcast.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    risk,
    risk_sql,
    saved,
    saved_sql,
)
from panelcast.sources.tables import read_panel
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffles(plan: str) -> list[str]:
    """Return the first partitioning key of each shuffle in the plan."""
    return re.findall(
        r"Arguments: (?:hash|range)partitioning\((\w+)|Arguments: SinglePartition", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        features.regime_design_matrix,
        features.period_standardize,
        saved.forecast_variants,
    ],
)
def test_feature_preparation_and_scoring_avoid_shuffles_and_python_udfs(
    spark, awkward, plan_of, job
):
    plan = plan_of(job(spark, awkward))
    assert shuffles(plan) == []
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)


def test_split_filter_is_pushed_down_and_columns_are_pruned(spark, awkward, plan_of):
    plan = plan_of(
        features.quantile_map_apply(spark, awkward).select("id", "technical_7")
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp,", plan)
    assert "ReadSchema: struct<timestamp:bigint,id:bigint,technical_7:double>" in plan


def test_betas_shuffle_once_by_entity(spark, awkward, plan_of):
    assert shuffles(plan_of(risk.forward_beta(spark, awkward))) == ["id"]


def test_purging_reuses_beta_shuffle(spark, awkward, plan_of):
    forecaster = RegimeForecaster(["technical_7"], ["technical_22"])
    problem = RegimeTraining(
        read_panel(spark, awkward, ["technical_7", "technical_22"]), forecaster
    ).beta_by_entity()
    assert shuffles(plan_of(with_overlapping_folds(problem))) == ["id"]


def test_blended_training_shuffles_each_row_once(spark, awkward, plan_of, monkeypatch):
    panel = read_panel(spark, awkward, ["technical_7", "technical_22"])
    original_fit_blend = blended.fit_blend
    blend_plans = []
    residuals = blended.SegmentScores(panel, ["technical_7"]).residuals()
    assert shuffles(plan_of(residuals)) == ["id"] and residuals.count() == panel.count()

    def fit_and_record(df, *args, **kwargs):
        blend_plans.append(plan_of(df))
        return original_fit_blend(df, *args, **kwargs)

    monkeypatch.setattr(blended, "fit_blend", fit_and_record)
    blended.BlendedForecaster(["technical_7"]).fit(panel)
    assert list(map(shuffles, blend_plans)) == [[]]


@pytest.mark.parametrize(("n_groups", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, configure, plan_of, n_groups, is_broadcast
):
    configure(MAX_ROWS_SETTING, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = Lookup.of(
        spark.range(n_groups).selectExpr("id", "-id AS figure")
    ).attach(spark.range(20), ["id"])
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
    assert dict(joined_df.collect()) == {
        key: -key if key < n_groups else None for key in range(20)
    }
    assert joined_df.count() == 20


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(features.regime_impute, features_sql.REGIME_IMPUTE, id="impute"),
        pytest.param(
            risk.segment_return_decomposition,
            risk_sql.SEGMENT_RETURN_DECOMPOSITION,
            id="decompose",
        ),
        pytest.param(
            saved.regime_saved_components,
            saved_sql.REGIME_SAVED_COMPONENTS,
            id="forecast",
        ),
        pytest.param(
            evaluation.holdout_evaluation,
            evaluation_sql.HOLDOUT_EVALUATION,
            id="evaluate",
        ),
        pytest.param(
            evaluation.weighted_r_score, evaluation_sql.WEIGHTED_R_SCORE, id="weigh"
        ),
    ],
)
def test_job_matches_sql_with_broadcast_disabled(
    spark, awkward, no_broadcast, job, statement
):
    assert_same_rows(job(spark, awkward), run_sql(awkward, statement))
