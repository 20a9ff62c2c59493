"""Tests for panel loading, validation, splitting, fold assignment, sampling and per-entity window functions."""

import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from panelcast.operators.entity_series import (
    with_forward_beta,
    with_forward_ols_beta,
    with_running_sums,
    with_shifted,
)
from panelcast.operators.folds import assign_balanced_folds, with_time_blocks
from panelcast.operators.panel import (
    build_forecast_inputs,
    select_factors,
    validate_keys,
)
from panelcast.operators.sampling import sample_panel
from panelcast.operators.split import find_first_holdout_period, time_split
from panelcast.sources.tables import load_panel
from tests.compare import column


def make_panel(spark, n_periods, n_entities=1):
    df = spark.range(n_periods * n_entities)
    return df.selectExpr(
        f"id % {n_periods} AS timestamp",
        f"id div {n_periods} AS id",
        "1D AS x",
        "2D AS y",
    )


def make_history(spark, market_returns, entity_returns):
    rows = [
        (10 * step, 1, market, y)
        for step, (market, y) in enumerate(zip(market_returns, entity_returns))
    ]
    return spark.createDataFrame(
        rows[::-1], "timestamp bigint, id bigint, market double, y double"
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_load_renames_columns_widens_types_and_nulls_non_finite_values(
    spark, tmp_path, file_format
):
    rows = [(1, 5, float("nan"), 0.5, float("inf")), (2, 5, 1.5, float("-inf"), 0.25)]
    raw_df = spark.createDataFrame(
        rows, "asset int, day int, a float, b double, gain double"
    )
    raw_df.write.save(f"{tmp_path}/panel", file_format)
    panel = load_panel(
        spark,
        f"{tmp_path}/panel",
        period="day",
        entity="asset",
        target="gain",
        file_format=file_format,
    )
    assert (
        panel.schema.simpleString()
        == "struct<timestamp:bigint,id:bigint,a:double,b:double,y:double>"
    )
    assert sorted(map(tuple, panel.collect())) == [
        (5, 1, None, 0.5, None),
        (5, 2, 1.5, None, 0.25),
    ]


@pytest.mark.parametrize("names", [("day", "asset", "gain"), ("timestamp", "id", "y")])
@pytest.mark.parametrize("partitioned_by", [0, 1], ids=["by period", "by entity"])
def test_load_resolves_partitioned_panel_columns_by_name(
    spark, tmp_path, names, partitioned_by
):
    period, entity, target = names
    raw_df = spark.createDataFrame(
        [(7, "ACME", 1.5, 2**40, 0.01)], [period, entity, "a.b", "volume", target]
    )
    raw_df.write.partitionBy(names[partitioned_by]).parquet(f"{tmp_path}/panel")
    panel = load_panel(
        spark, f"{tmp_path}/panel", period=period, entity=entity, target=target
    )
    assert (
        panel.schema.simpleString()
        == "struct<timestamp:bigint,id:string,a.b:double,volume:double,y:double>"
    )
    assert panel.collect() == [(7, "ACME", 1.5, 2.0**40, 0.01)]


def test_load_rejects_non_numeric_factor_and_target_name_collision(spark, tmp_path):
    make_panel(spark, 2).withColumn("name", lit("ACME")).write.parquet(
        f"{tmp_path}/panel"
    )
    with pytest.raises(ValueError, match="name must be numeric"):
        load_panel(spark, f"{tmp_path}/panel")
    with pytest.raises(ValueError, match="y would have the name"):
        load_panel(spark, f"{tmp_path}/panel", ["y"], target="x")


def test_load_reports_missing_column(spark, tmp_path):
    make_panel(spark, 2).write.parquet(f"{tmp_path}/panel")
    with pytest.raises(ValueError, match="lacks the column.* momentum"):
        load_panel(spark, f"{tmp_path}/panel", ["x", "momentum"])


@pytest.mark.parametrize(
    ("key", "complaint"), [((0, 0), "comes 2 times"), ((None, 0), "incomplete")]
)
def test_rejects_duplicate_and_null_keys(spark, key, complaint):
    panel = spark.createDataFrame([(0, 0), (1, 0), key], "timestamp bigint, id bigint")
    with pytest.raises(ValueError, match=complaint):
        validate_keys(panel)


def test_select_factors_keeps_keys_and_target(spark):
    panel = make_panel(spark, 1).withColumn("w", lit(0.0))
    assert select_factors(panel, exclude=["x"]).columns == ["timestamp", "id", "w", "y"]
    assert select_factors(panel.drop("y"), ["x"]).columns == ["timestamp", "id", "x"]


def test_forecast_inputs_do_not_leak_target(spark):
    features, template = build_forecast_inputs(make_panel(spark, 3, 2), period=1)
    assert sorted(map(tuple, features.collect())) == [(1, 0, 1.0), (1, 1, 1.0)]
    assert sorted(map(tuple, template.collect())) == [(1, 0, 0.0), (1, 1, 0.0)]


def test_split_uses_distinct_period_count(spark):
    panel = spark.createDataFrame(
        [(p,) for p in (900, -7, 3, 3, 3, 3, 4, 50)], "timestamp bigint"
    )
    train, holdout = time_split(panel)
    assert set(column(train, "timestamp")) == {-7, 3}
    assert set(column(holdout, "timestamp")) == {4, 50, 900}
    assert find_first_holdout_period(panel, 0.8) == 900


def test_single_period_is_held_out_and_empty_panel_has_no_cutoff(spark):
    assert [split_df.count() for split_df in time_split(make_panel(spark, 1, 3))] == [
        0,
        3,
    ]
    assert find_first_holdout_period(make_panel(spark, 1).limit(0)) is None


def test_split_with_too_many_periods_to_collect(spark, no_broadcast):
    assert find_first_holdout_period(make_panel(spark, 1001)) == 500


def test_time_blocks_start_at_first_period(spark):
    shifted_df = make_panel(spark, 13).withColumn("timestamp", col("timestamp") - 100)
    assert column(with_time_blocks(shifted_df), "fold", "timestamp") == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
    ]


def test_balanced_folds_assign_largest_period_first_to_smallest_fold(spark):
    rows = [
        (period, 1.0)
        for period, size in enumerate([2, 5, 2, 1, 3])
        for _ in range(size)
    ] + [(9, None)]
    folds_df = assign_balanced_folds(
        spark.createDataFrame(rows, "timestamp bigint, y double"), ["y"], n_folds=2
    )
    assert column(folds_df, "y_fold", "timestamp") == [1, 0, 0, 1, 1, None]


def test_sample_depends_on_seed_but_not_row_order(spark):
    panel = make_panel(spark, 40, 50)
    sample = sample_panel(panel, 500, seed=1)
    assert (
        sample.n_picked_periods,
        sample.n_stage_rows,
        sample.n_stage_ids,
        sample.n_picked_ids,
    ) == (20, 1000, 50, 25)
    sampled_rows = set(sample.rows.collect())
    assert len(sampled_rows) == 500
    assert (
        set(sample_panel(panel.repartition(3), 500, seed=1).rows.collect())
        == sampled_rows
    )
    assert set(sample_panel(panel, 500, seed=2).rows.collect()) != sampled_rows


def test_forward_betas(spark):
    df = make_history(spark, [1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 3.0, 7.0, 8.0, 11.0])
    betas_df = with_forward_ols_beta(
        with_forward_beta(df, horizon=3), horizon=3, skip_first=False
    )
    assert column(betas_df, "beta", "timestamp") == [
        None,
        approx(2.034483),
        approx(2.16),
        None,
        None,
    ]
    assert column(betas_df, "ols_beta", "timestamp") == [
        approx(2.5),
        approx(2.5),
        approx(2.0),
        None,
        None,
    ]


def test_betas_are_null_for_missing_returns_or_flat_market(spark):
    df = make_history(
        spark, [1.0, 0.0, 0.0, 0.1, 0.1, 2.0], [1.0, 1.0, 2.0, 3.0, 5.0, None]
    )
    betas_df = with_forward_ols_beta(with_forward_beta(df, horizon=2), horizon=2)
    assert column(betas_df, "beta", "timestamp") == [
        None,
        None,
        approx(30),
        approx(40),
        None,
        None,
    ]
    assert column(betas_df, "ols_beta", "timestamp") == [
        None,
        None,
        approx(10),
        None,
        None,
        None,
    ]


def test_running_sums_and_shifts_handle_null_return(spark):
    df = with_running_sums(
        make_history(spark, [0.0] * 3, [1.0, None, 4.0]), {"total": col("y")}
    )
    shifted_df = (
        with_shifted(df, ["y"], {"last": -1, "far": 2})
        .orderBy("timestamp")
        .select("total", "last_y", "far_y")
    )
    assert list(map(tuple, shifted_df.collect())) == [
        (1, None, 4),
        (None, 1, None),
        (5, None, None),
    ]
