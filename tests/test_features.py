"""Test imputation, ranking, standardization and winsorization on cases small enough to verify by hand."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, lit
from pytest import approx

from panelcast.functions.normal import percentile_bucket
from panelcast.functions.regimes import regime_by_sign, regime_by_value, regime_label
from panelcast.operators.cross_section import (
    standardize_by_period,
    winsorize_and_center,
)
from panelcast.operators.groups import MAX_WINDOW_ROWS_SETTING
from panelcast.operators.impute import GroupImputer
from panelcast.operators.panel import with_quadratic_terms
from panelcast.operators.quantile_map import QuantileMap, compute_quantile_bins
from panelcast.operators.wide import (
    aggregate_by_position,
    split_column_blocks,
    stack_factors,
)
from tests.brute_force import K
from tests.compare import assert_same_rows, column


def values(spark, *xs):
    return spark.createDataFrame(list(enumerate(xs)), "id bigint, x double")


def test_quantile_bins_with_tied_values(spark):
    bins = (
        compute_quantile_bins(values(spark, 1.0, 2.0, 2.0, 4.0, 5.0, None), ["x"])
        .orderBy("bucket")
        .collect()
    )
    assert [(b.bucket, b.n_values, b.lo, b.hi) for b in bins] == [
        (19, 1, -np.inf, 2),
        (49, 2, 2, 4),
        (79, 1, 4, 5),
        (99, 1, 5, np.inf),
    ]
    assert [b.z for b in bins] == approx(
        [-0.859617, -0.012533, 0.823894, 2.575829], abs=1e-6
    )


@pytest.mark.parametrize(("open_below", "below_minimum"), [(True, 19), (False, None)])
def test_new_values_map_to_training_buckets(spark, open_below, below_minimum):
    bins = compute_quantile_bins(
        values(spark, 1.0, 2.0, 2.0, 4.0, 5.0), ["x"], open_below=open_below
    )
    quantile_map = QuantileMap(bins, ["x"])
    binned_df = quantile_map.locate(values(spark, 3.0, 4.0, 100.0, None, 0.0))
    assert column(quantile_map.read(binned_df, "bucket"), "x", "id") == [
        49,
        79,
        99,
        None,
        below_minimum,
    ]


def test_signed_zeros_get_same_score(spark):
    df = values(spark, -1.0, -0.0, 0.0, 1.0)
    negative, negative_zero, zero, positive = column(
        QuantileMap.fit(df, ["x"]).normal_scores(df), "x", "id"
    )
    assert negative < negative_zero == zero < positive


def test_factor_without_training_values_gets_null_score(spark):
    quantile_map = QuantileMap.fit(values(spark, None), ["x"])
    assert column(quantile_map.normal_scores(values(spark, 1.0)), "x") == [None]


def test_percentile_bucket_divides_before_multiplying(spark):
    buckets = spark.range(26, 29).select(
        "id", percentile_bucket(col("id"), lit(99)).alias("bucket")
    )
    assert column(buckets, "bucket", "id") == [26, 26, 28]


def test_imputer_fills_only_known_groups(spark):
    schema = "id bigint, regime double, x double"
    train_df = spark.createDataFrame(
        [(0, 0.0, x) for x in (1.0, 2.0, 3.0, 10.0, None)] + [(0, None, 7.0)], schema
    )
    df = spark.createDataFrame(
        [(1, -0.0, None), (2, 0.0, 9.0), (3, 0.5, None), (4, None, None)], schema
    )
    fitted_imputer = GroupImputer.fit(train_df, ["regime"], ["x"])
    for imputer in (
        fitted_imputer,
        GroupImputer(fitted_imputer.fills(), ["regime"], ["x"]),
    ):
        filled = imputer.fill(df, count_as="n").orderBy("id").collect()
        assert [(row.x, row.n) for row in filled] == [
            (2.5, 1),
            (9.0, 0),
            (None, 0),
            (None, 0),
        ]


def test_standardize_varying_constant_single_and_missing_values(spark):
    periods = [[1.0, 2.0, 3.0, None], [1e7 + 0.1] * 7, [7.0], [None]]
    records = [
        (period, entity, x)
        for period, xs in enumerate(periods)
        for entity, x in enumerate(xs)
    ]
    df = spark.createDataFrame(records, "timestamp bigint, id bigint, x double")
    assert column(standardize_by_period(df, ["x"]), "x", "timestamp", "id") == [
        -1,
        0,
        1,
        None,
        *[0] * 8,
        None,
    ]


def test_quadratic_terms(spark):
    squares = column(
        with_quadratic_terms(values(spark, 1.0, -3.0, None), ["x"]), "x_sqr", "id"
    )
    assert squares == [0, approx(8 / np.sqrt(2)), None]


def test_stacking_spans_column_blocks(spark):
    names = [f"factor {i}" for i in range(29)]
    wide_df = spark.range(1).select(
        *(
            lit(None if i == 13 else i).cast("double").alias(n)
            for i, n in enumerate(names)
        )
    )
    assert len(split_column_blocks(names)) > 1
    assert dict(stack_factors(wide_df, names, keep=()).collect()) == {
        n: i for i, n in enumerate(names) if i != 13
    }
    counts = aggregate_by_position(wide_df, names, [], n=count)
    assert column(counts, "n", "position") == [int(i != 13) for i in range(29)]


def test_regime_labels(spark):
    df = values(spark, -0.5, -0.0, 0.25, 1e-5, 1e21, None).withColumn("other", lit(0.5))
    labels_df = df.select(
        regime_by_sign("x"), regime_by_value("x"), regime_label("x", "other")
    ).orderBy("id")
    assert [tuple(row) for row in labels_df.collect()] == [
        ("neg", "neg", "-0.5 & 0.5"),
        ("zero", "zero", "0 & 0.5"),
        ("pos", None, "0.25 & 0.5"),
        ("pos", None, "0.00001 & 0.5"),
        ("pos", None, "1000000000000000000000 & 0.5"),
        (None, None, "NA & 0.5"),
    ]


def test_winsorize_computes_lower_bound_after_upper_clipping(spark):
    df = values(spark, 100.0, -50.0, None, *[0.0] * 18).withColumn("timestamp", lit(0))
    winsorized = winsorize_and_center(df, "x", offset=1.0).orderBy("id").take(4)
    assert [row.clipped for row in winsorized] == [
        approx(36.659439),
        approx(-18.548913),
        None,
        0,
    ]
    assert [row.centered for row in winsorized] == [
        approx(36.753912),
        approx(-18.454440),
        None,
        approx(0.094474, abs=1e-6),
    ]


@pytest.mark.parametrize("width", [3.0, 0.1])
@pytest.mark.parametrize(
    "window_rows", [0, 100, 10_000], ids=["all large", "one large", "none large"]
)
def test_winsorize_is_independent_of_large_period_threshold(
    spark, configure, window_rows, width
):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"timestamp": np.repeat(range(6), [1, 2, 3, 10, 51, 400]), "id": range(467)}
    )
    pdf["x"] = rng.standard_cauchy(len(pdf)).round(1)

    def clip(x: pd.Series) -> pd.Series:
        x = x.clip(upper=x.median() + width * K * (x - x.mean()).abs().mean())
        return x.clip(lower=x.median() - width * K * (x - x.mean()).abs().mean())

    expected = pdf.assign(clipped=pdf.groupby("timestamp").x.transform(clip))
    expected["centered"] = expected.clipped - expected.groupby(
        "timestamp"
    ).clipped.transform("mean")
    configure(MAX_WINDOW_ROWS_SETTING, window_rows)
    assert_same_rows(
        winsorize_and_center(spark.createDataFrame(pdf), "x", width=width), expected
    )


def test_winsorize_scans_large_periods_at_most_seven_times(spark, configure):
    configure(MAX_WINDOW_ROWS_SETTING, 10)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # Tightly clustered values force a second pass to compute the median.
    df = spark.range(3000).selectExpr("id % 3 AS timestamp", "id", "100 + tan(id) AS x")
    large_period_result = winsorize_and_center(
        df.mapInArrow(count_rows, df.schema), "x"
    ).toPandas()
    assert rows_read.value <= 7 * 3000
    configure(MAX_WINDOW_ROWS_SETTING, 10_000)
    assert_same_rows(large_period_result, winsorize_and_center(df, "x"))
