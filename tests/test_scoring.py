import numpy as np
import pandas as pd
from pytest import approx

from panelcast.models.backtest import ConstantModel, evaluate_holdout
from panelcast.operators.scoring import (
    merge_summaries,
    merge_summaries_to_date,
    score,
    summarize,
    with_scores,
)
from tests.brute_force import pearson, r_score
from tests.compare import assert_same_rows, column


def test_r_score_and_correlation_match_known_values(spark):
    cases = {
        "exact": ([1, 2, 3], [1, 2, 3], 1, 1),
        "close": ([1, 2, 3], [1, 2, 4], 0.707107, 0.981981),
        "the mean": ([1, 2, 3], [2, 2, 2], 0, None),
        "biased": ([1, 2, 3], [2.5, 2.5, 2.5], -0.612372, None),
        "floored": ([1, 2, 3], [3, 2, 1], -1, -1),
        "constant label, exact": ([0.1] * 7, [0.1] * 7, 1, None),
        "constant label, missed": ([0.1] * 3, [0.1, 0.1, 0.2], 0, None),
    }
    rows = [
        (name, float(y), float(y_hat))
        for name, (ys, y_hats, _, _) in cases.items()
        for y, y_hat in zip(ys, y_hats)
    ]
    rows += [
        ("exact", 9.0, None),
        ("exact", None, 9.0),
        ("nothing to score", None, 1.0),
    ]
    scores = score(
        spark.createDataFrame(rows, "name string, y double, y_hat double"), ["name"]
    )
    expected = {name: approx(case[2:], abs=1e-6) for name, case in cases.items()} | {
        "nothing to score": (None, None)
    }
    assert {
        row.name: (row.r_score, row.correlation) for row in scores.collect()
    } == expected


def test_integer_weights_are_equivalent_to_repeated_rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"y": rng.normal(size=50), "w": rng.integers(1, 6, 50)})
    pdf["y_hat"] = pdf.y + rng.normal(size=50) / 2
    repeated = pdf.loc[pdf.index.repeat(pdf.w)]
    actual = score(spark.createDataFrame(pdf), weight="w").first()
    assert actual.r_score == approx(r_score(repeated.y, repeated.y_hat), rel=1e-12)
    assert actual.correlation == approx(pearson(repeated.y, repeated.y_hat), rel=1e-12)


def test_merged_summaries_are_numerically_stable_with_large_mean(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "model": "m",
            "timestamp": rng.integers(6, size=300),
            "y": 1e6 + rng.normal(size=300),
        }
    )
    pdf["y_hat"] = pdf.y + rng.normal(size=300) / 2
    summaries = summarize(spark.createDataFrame(pdf), ["model", "timestamp"])

    expanding_windows = [pdf[pdf.timestamp <= period] for period in range(6)]
    expected = pd.DataFrame(
        {
            "timestamp": period,
            "r_score": r_score(window.y, window.y_hat),
            "correlation": pearson(window.y, window.y_hat),
        }
        for period, window in enumerate(expanding_windows)
    )
    assert_same_rows(
        with_scores(merge_summaries_to_date(summaries, ["model"])).select(
            *expected.columns
        ),
        expected,
    )
    assert_same_rows(
        with_scores(merge_summaries(summaries, ["model"])).select(
            "r_score", "correlation"
        ),
        expected.iloc[-1:, 1:],
    )


def test_overall_score_pools_rows_instead_of_averaging_periods(spark):
    rows = [
        (0, 1, 50.0),
        (1, 1, 1.0),
        (1, 2, 3.0),
        (2, 1, 4.0),
        (2, 2, 6.0),
        (2, 3, None),
    ]
    panel = spark.createDataFrame(rows, "timestamp bigint, id bigint, y double")
    scorecard = evaluate_holdout(panel, ConstantModel(2.0), "two")
    assert column(scorecard.by_period, "r_score", "timestamp") == [0, -1]
    overall = scorecard.overall.first()
    assert (
        overall.model,
        overall.n_periods,
        overall.n_rows,
        overall.mean_period_score,
    ) == ("two", 2, 4, -0.5)
    assert overall.r_score == approx(-np.sqrt(22 / 13 - 1))
