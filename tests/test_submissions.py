"""Tests that submissions are joined to the panel with a single shuffle and that invalid or duplicate rows are handled."""

import math
import re

import pandas as pd
import pytest

from panelcast.operators.submissions import current_forecasts, validate_submissions
from panelcast.plans import evaluation
from tests.brute_force import r_score

SCHEMA = "model string, timestamp bigint, id bigint, revision int, y_hat double"
VALID_ROWS = [
    ("a", 1, None, 2, 0.7),
    ("a", 1, 1, 2, 0.1),
    ("a", 1, 2, 2, -0.2),
    ("a", 1, 3, 2, None),
    ("a", 9, 1, 1, 0.4),
    ("a ", 1, 1, 1, 0.5),
    ("b", 2, 1, 1, 0.6),
]
SUPERSEDED_ROWS = [("a", 1, entity, 1, 9.0) for entity in range(20)]
DUPLICATE_ROWS = [
    ("a", 1, 1, 2, 0.1),
    ("a", 1, 2, 2, -0.3),
    ("a", 1, 2, 2, None),
    ("a", 1, 3, 2, None),
    ("a", 1, None, 2, 0.0),
]
INCOMPLETE_ROWS = [
    (None, 1, 1, 1, 9.0),
    ("a", None, 1, 1, 9.0),
    ("a", 1, 4, None, 9.0),
    ("c", 1, 1, None, 9.0),
]
EDGE_CASE_ROWS = [*DUPLICATE_ROWS, *SUPERSEDED_ROWS, *VALID_ROWS, *INCOMPLETE_ROWS]


@pytest.fixture
def plan_of(capsys, configure):
    """Return a helper that captures the physical plan, with auto-broadcast disabled to simulate a large panel."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_operators_keyed_by_entity(operator: str, plan: str) -> int:
    """Count plan operators of the given type whose keys include the entity id, and which therefore process every row."""
    return len(re.findall(rf"- {operator}\b.*\bid#", plan))


def test_validation_shuffles_and_sorts_each_table_once(spark, awkward, plan_of):
    plan = plan_of(evaluation.submission_validation(spark, awkward))
    assert [
        count_operators_keyed_by_entity(op, plan)
        for op in ("Exchange", "Sort", "HashAggregate")
    ] == [2, 2, 0]


@pytest.mark.parametrize("times", [1, 2000])
@pytest.mark.parametrize("may_broadcast", [True, False])
def test_current_forecasts_handles_null_keys_and_conflicting_duplicates(
    spark, request, times, may_broadcast
):
    if not may_broadcast:
        request.getfixturevalue("no_broadcast")
    current_df = current_forecasts(
        spark.createDataFrame(EDGE_CASE_ROWS * times, SCHEMA)
    )
    assert current_df.orderBy("model", "timestamp", "id").collect() == VALID_ROWS


def test_hot_key_duplicates_are_partially_aggregated_before_first_shuffle(
    spark, plan_of
):
    current_df = current_forecasts(
        spark.createDataFrame(EDGE_CASE_ROWS + VALID_ROWS[-1:] * 20_000, SCHEMA)
    )
    first_shuffle = (
        plan_of(current_df).rpartition("Exchange hashpartitioning")[2].splitlines()
    )
    assert re.search(r"HashAggregate.*\bid#.*partial_max", first_shuffle[1])
    assert current_df.orderBy("model", "timestamp", "id").collect() == VALID_ROWS


def test_validation_handles_duplicate_and_null_template_keys(spark):
    submissions = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA)
    keys = [(1, 1), (1, 1), (1, 3), (1, 4), (1, None), (None, 1), (2, 1), (3, 1)]
    template = spark.createDataFrame(keys, "timestamp bigint, id bigint")
    assert validate_submissions(current_forecasts(submissions), template).orderBy(
        "model", "timestamp"
    ).collect() == [
        ("a", 1, 2, 5, 2, 1, 2, 2, False),
        ("a", 9, 1, 0, 0, 0, 0, 1, False),
        ("a ", 1, 1, 5, 2, 0, 3, 0, False),
        ("b", 2, 1, 1, 1, 0, 0, 0, True),
    ]
    assert (
        validate_submissions(
            current_forecasts(submissions.limit(0)), template
        ).collect()
        == []
    )


def test_regime_scores_filters_and_projects_panel_before_single_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(evaluation.regime_scores(spark, awkward))
    assert count_operators_keyed_by_entity("Exchange", plan) == 2
    panel_subplan = plan.rpartition("Exchange hashpartitioning")[2]
    assert (
        re.search(r"Filter .*atleastnnonnulls\(1, .*\by#", panel_subplan)
        and "SIGNUM" in panel_subplan
    )


def test_regime_scores_handles_edge_case_regimes_returns_and_keys(spark, tmp_path):
    regimes = [-1e300, -0.25, -0.0, 0.0, 5e-324, 300.0, None, math.nan, math.inf]
    holdout_rows = [
        (2, entity, regime, entity / 8) for entity, regime in enumerate(regimes)
    ]
    unscored_rows = [
        (1, 0, 0.5, 1.0),
        (2, None, 0.5, 1.0),
        (2, 10, 0.5, None),
        (2, 11, 0.5, math.nan),
        (2, 12, 0.5, 1.0),
    ]
    panel = spark.createDataFrame(
        [*holdout_rows, holdout_rows[0], *unscored_rows],
        ["timestamp", "id", "technical_22", "y"],
    )
    panel.write.parquet(f"{tmp_path}/factor_panel.parquet")
    forecasts = [("a", 2, entity, 1, entity / 9) for entity in range(12)] + [
        ("a", 2, 12, 1, None)
    ]
    submissions = spark.createDataFrame(
        [*forecasts * 2, ("a", 2, None, 1, 1.0), ("b", 2, 10, 1, 1.0)], SCHEMA
    )
    submissions.selectExpr("*", "timestamp_seconds(0) AS sent_at").write.parquet(
        f"{tmp_path}/submissions.parquet"
    )

    scores = evaluation.regime_scores(spark, str(tmp_path)).collect()
    ids_by_segment = {
        "neg": [0, 0, 1],
        "zero": [2, 3],
        "pos": [4, 5],
        "none": [6, 7, 8],
        "all": [0, *range(9)],
    }
    assert {(row.model, row.segment): (row.n_rows, row.r_score) for row in scores} == {
        ("a", segment): (
            len(ids),
            pytest.approx(r_score(pd.Series(ids) / 8, pd.Series(ids) / 9)),
        )
        for segment, ids in ids_by_segment.items()
    }
