import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col
from pytest import approx

from panelcast.models.elastic_net import fit_blend, fit_elastic_net, tune_elastic_nets
from panelcast.models.moments import Moments, RegressionProblem
from panelcast.models.solver import build_normal_equations, solve_paths
from tests.compare import column

FEATURES = ["a", "b", "c"]


def make_noisy_rows(n=400) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(n, 3)), columns=FEATURES).assign(
        id=range(n), fold=np.arange(n) % 4
    )
    return pdf.assign(b=pdf.b + pdf.a / 2, y=1 + 2 * pdf.a - pdf.b + rng.normal(size=n))


def coefficients(fits) -> dict[str, float]:
    return {row.term: row.coef for row in fits.terms().collect()}


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    n=st.integers(1, 40),
    intercept=st.booleans(),
    positive=st.booleans(),
)
def test_solutions_satisfy_kkt_conditions(seed, n, intercept, positive):
    """Check optimality, including with fewer rows than features and with duplicate, collinear and constant features."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6)).round(seed % 3)
    x = np.column_stack([x, x[:, 0], -x[:, 1], x[:, 2] + x[:, 3], np.ones(n)])
    moments = Moments.of(
        np.column_stack([x, x @ rng.normal(size=10) + rng.normal(size=n)])
    )
    gram, xty = build_normal_equations(moments, intercept)
    l1_ratios = np.array([0.01, 0.5, 0.99, 1.0])
    penalties = np.outer(
        max(np.abs(xty).max(), 1e-15) / l1_ratios, np.logspace(0, -5, 8)
    )

    weights = solve_paths([moments], l1_ratios, penalties, intercept, positive)[1][0]
    l1 = (penalties * l1_ratios[:, None])[..., None]
    l2 = (penalties * (1 - l1_ratios[:, None]))[..., None]
    neg_gradient = xty - weights @ gram - l2 * weights
    violation = np.where(
        weights != 0,
        np.abs(neg_gradient - l1 * np.sign(weights)),
        (neg_gradient if positive else np.abs(neg_gradient)) - l1,
    )
    assert violation.max() <= 1e-9 * np.abs(xty).max()
    assert not weights[:, 0].any()
    assert not positive or weights.min() >= 0


def test_merged_partial_moments_match_full_moments():
    matrix = np.random.default_rng(0).normal(size=(30, 2)) * [1, 0] + [1e8, 0.1]
    merged = Moments.of(matrix[:1]) + Moments.of(matrix[1:11]) + Moments.of(matrix[11:])
    assert merged.scatter[0, 0] == approx(30 * matrix[:, 0].var(), rel=1e-7)
    assert (merged.n, merged.mean[1], merged.scatter[1, 1]) == (30, 0.1, 0)


def test_single_feature_coefficients_and_model_rejection(spark):
    df = spark.createDataFrame(
        [(-1.0, -1.0), (1.0, 3.0), (None, 8.0), (8.0, None)], "x double, y double"
    )
    fits = fit_elastic_net(
        RegressionProblem("s", df, ["x"], "y", fold=None), [1.0, 5.0], 0.5
    )
    assert column(fits.terms(), "coef", "penalty", "term") == approx([1, 1, 1, 0])
    report = (
        fits.report()
        .orderBy("penalty")
        .select("rejected", "train_corr", "cv_r")
        .collect()
    )
    assert list(map(tuple, report)) == [(False, approx(1), None), (True, None, None)]
    with pytest.raises(ValueError, match="one penalty per model"):
        fits.models.coefficient("s", "x")


def test_fit_matches_mllib(spark):
    pdf = make_noisy_rows()
    penalty = 0.2
    l1_ratio = 0.3
    df = spark.createDataFrame(pdf)
    # MLlib scales the label internally, which scales its ridge term.
    l1 = penalty * l1_ratio
    l2 = penalty * (1 - l1_ratio) * pdf.y.std(ddof=0)
    mllib_model = LinearRegression(
        labelCol="y",
        regParam=l1 + l2,
        elasticNetParam=l1 / (l1 + l2),
        standardization=False,
        tol=1e-14,
    ).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df))
    expected = dict(zip(FEATURES, mllib_model.coefficients)) | {
        "intercept": mllib_model.intercept
    }
    assert coefficients(
        fit_elastic_net(RegressionProblem("s", df, FEATURES, "y"), [penalty], l1_ratio)
    ) == approx(expected)


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    def predict_out_of_fold(pdf: pd.DataFrame) -> np.ndarray:
        problem = RegressionProblem("s", spark.createDataFrame(pdf), FEATURES, "y")
        return np.array(
            column(
                fit_elastic_net(problem, [0.1], 0.5).cross_fit(problem, "p"), "p", "id"
            )
        )

    pdf = make_noisy_rows()
    is_perturbed = pdf.fold == 2
    before = predict_out_of_fold(pdf)
    after = predict_out_of_fold(pdf.assign(y=pdf.y.mask(is_perturbed, 1e9)))
    assert after[is_perturbed] == approx(before[is_perturbed], abs=1e-12)
    assert not np.isclose(after[~is_perturbed], before[~is_perturbed]).any()


def test_tunes_segments_independently_and_skips_single_fold_segments(spark):
    pdf = make_noisy_rows()
    pdf["segment"] = np.where(pdf.id < 200, "up", "down")
    pdf.loc[pdf.id >= 200, "y"] *= -1
    pdf.loc[[0, 4, 8], "segment"] = "single fold"
    pdf.loc[1, "segment"] = None
    problem = RegressionProblem(
        "s", spark.createDataFrame(pdf), FEATURES, "y", by_segment=True
    )
    fits = tune_elastic_nets(problem)
    assert (
        fits.models.coefficient("s", "a", "up") > 2
        and fits.models.coefficient("s", "a", "down") < -2
    )
    assert column(fits.cross_fit(problem, "p").where("p IS NULL"), "id", "id") == [
        0,
        1,
        4,
        8,
    ]


def test_blend_has_zero_intercept_and_non_negative_weights(spark):
    df = spark.createDataFrame(make_noisy_rows()).withColumn(
        "timestamp", col("id") % 20
    )
    forecasts = df.selectExpr("timestamp", "y", "2 * y AS bold", "-a AS wrong")
    blend_weights = coefficients(fit_blend(forecasts, ["bold", "wrong"]))
    assert blend_weights == {"intercept": 0, "bold": approx(0.5, abs=0.01), "wrong": 0}
