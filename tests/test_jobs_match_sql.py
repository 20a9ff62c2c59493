"""Check that every job with a reference SQL query returns the same rows as that query."""

import pytest

from panelcast.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    panel,
    panel_sql,
    regimes,
    regimes_sql,
    regression,
    regression_sql,
    risk,
    risk_sql,
    saved,
    saved_sql,
    training,
    training_sql,
)
from panelcast.streaming import jobs, jobs_sql
from tests.compare import assert_same_rows, run_sql

DEFAULT_TABLES = ["awkward", "sf0.001"]

STATEMENTS_BY_MODULE = {
    panel: panel_sql,
    loading: loading_sql,
    features: features_sql,
    risk: risk_sql,
    regimes: regimes_sql,
    regression: regression_sql,
    training: training_sql,
    saved: saved_sql,
    evaluation: evaluation_sql,
    jobs: jobs_sql,
}

CASES = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in STATEMENTS_BY_MODULE.items()
    for name, job in vars(module).items()
    if callable(job) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("job", "statement"), CASES)
def test_job_matches_sql(spark, source, job, statement):
    assert_same_rows(job(spark, source), run_sql(source, statement))
