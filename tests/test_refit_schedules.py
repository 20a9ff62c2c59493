"""Check that scheduled refits match independent fits on each schedule's training window."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, nanvl
from panelcast.models.walk_forward import RefitSchedule, WalkForward, refit_on_schedules
from panelcast.operators.scoring import SUMMARY_FIELDS, summarize
from tests.brute_force import r_score
from tests.compare import assert_same_rows
from tests.test_research_jobs import fit_coefficients

DEFAULT_TABLES = ["awkward"]

FEATURES = ["signal", "switch"]


def expected_training_periods(
    calendar: list[int], holdout_start: int, period: int, schedule: RefitSchedule
) -> list[int]:
    holdout_periods = calendar[calendar.index(holdout_start) :]
    last_refit = max(
        start
        for start in holdout_periods[:: schedule.every or len(holdout_periods)]
        if start <= period
    )
    available_periods = calendar[: max(calendar.index(last_refit) - schedule.delay, 0)]
    return (
        available_periods[-schedule.window :] if schedule.window else available_periods
    )


@pytest.fixture(scope="module")
def turning_panel() -> pd.DataFrame:
    """Return a panel where the coefficient of `signal` flips sign at period 40.

    `switch` is constant within each period, and period 46 has no labels.
    """
    rng = np.random.default_rng(0)
    periods = np.repeat(np.arange(0, 60, 2), 30)
    pdf = pd.DataFrame(
        {
            "timestamp": periods,
            "fold": periods // 4,
            "signal": rng.normal(size=len(periods)),
        }
    )
    y = 1e4 + np.where(periods < 40, 1, -1) * pdf.signal + rng.normal(0, 0.3, len(pdf))
    return pdf.assign(switch=0.1 + 0.7 * (periods > 30), y=y.where(periods != 46))


def split(spark, panel: pd.DataFrame):
    df = spark.createDataFrame(panel).withColumn("y", nanvl("y", lit(None)))
    return df.where("timestamp < 20"), df.where("timestamp >= 20")


def test_refits_respect_window_interval_and_delay(spark, turning_panel):
    schedules = {
        "all": RefitSchedule(),
        "last": RefitSchedule(1),
        "mixed": RefitSchedule(4, 3, 2),
        "slow": RefitSchedule(2, 1, 12),
    }
    refits = refit_on_schedules(*split(spark, turning_panel), FEATURES, schedules)
    assert (
        "SinglePartition" not in refits._jdf.queryExecution().executedPlan().toString()
    )
    actual = {row[:2]: row for row in refits.collect()}
    calendar = sorted(turning_panel.timestamp.unique())
    assert len(actual) == 20 * len(schedules)
    for (name, period), row in actual.items():
        periods = expected_training_periods(calendar, 20, period, schedules[name])
        train = turning_panel[turning_panel.timestamp.isin(periods)].dropna()
        assert row.n_fit == len(train)
        if len(train):
            assert row.coef == pytest.approx(
                fit_coefficients(train[FEATURES], train.y, row.l1_ratio, row.penalty),
                abs=1e-9,
            )
        else:
            assert (row.coef, row.n_forecast) == (None, 0)
    assert actual["last", 48].coef is actual["slow", 20].coef is None
    assert actual["last", 58].sse < actual["all", 58].sse / 5


def test_summaries_from_moments_match_row_level_summaries(spark, turning_panel):
    (train, holdout), schedule = split(spark, turning_panel), RefitSchedule(window=1)
    forecasts = WalkForward.fit(train, holdout, FEATURES, schedule=schedule).predict(
        holdout
    )
    expected = summarize(forecasts, ["timestamp"], null_as_zero=True).drop("n_seen")
    summaries = refit_on_schedules(train, holdout, FEATURES, {"last": schedule}).select(
        "timestamp", *SUMMARY_FIELDS
    )
    assert_same_rows(summaries.drop("n_seen"), expected)


@pytest.mark.parametrize("figures", [{"window": 0}, {"every": 0}, {"delay": -1}])
def test_schedule_rejects_zero_window_zero_interval_and_negative_delay(figures):
    with pytest.raises(ValueError, match="must be positive"):
        RefitSchedule(**figures)
