"""Check that approximate and sampling jobs stay within their documented bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from panelcast.columns import ALL_FACTORS, REGIME_PAIR, REGIME_VALUES
from panelcast.functions.normal import NORMAL_SCORES
from panelcast.plans import features, panel
from tests.brute_force import KEYS, halves
from tests.compare import assert_same_rows, to_pandas

DEFAULT_TABLES = ["awkward", "sf0.01"]


def test_approx_entity_counts_are_within_five_percent(spark, source):
    pdf = pd.concat(halves(source))
    segments = {"all": pdf} | {
        name: pdf[pdf.technical_22 == value] for name, value in REGIME_VALUES.items()
    }
    ids = {
        (name, factor): segment.id[segment[factor].notna()]
        for name, segment in segments.items()
        for factor in ALL_FACTORS
    }
    actual = to_pandas(panel.approx_panel_profile(spark, source)).set_index(
        ["segment", "factor"]
    )
    assert sorted(actual.index) == sorted(
        key for key, entity_ids in ids.items() if len(entity_ids)
    )
    for key, row in actual.iterrows():
        assert row.n_rows == len(ids[key])
        assert row.n_entities_estimate == pytest.approx(ids[key].nunique(), rel=0.05)


def test_approx_quantile_rank_error_is_within_tenth_of_a_percent(spark, source):
    train, _ = halves(source)
    actual = to_pandas(features.approx_quantile_map(spark, source)).sort_values(
        "bucket"
    )
    assert set(actual.factor) == {
        factor for factor in ALL_FACTORS if train[factor].count()
    }
    for factor, bins in actual.groupby("factor"):
        values = np.sort(train[factor].dropna())
        min_rank = np.searchsorted(values, bins.lo, "left") + 1
        max_rank = np.searchsorted(values, bins.lo, "right")
        target_rank = bins.bucket * len(values) / 99
        tolerance = 0.001 * len(values) + 1
        assert list(bins.bucket) == list(range(1, 100))
        assert list(bins.z) == list(NORMAL_SCORES[1:])
        assert bins.lo.is_monotonic_increasing and (bins.n_values == len(values)).all()
        assert (
            (min_rank <= max_rank)
            & (min_rank - tolerance <= target_rank)
            & (target_rank <= max_rank + tolerance)
        ).all()


def test_approx_median_rank_error_is_within_half_a_percent(spark, source):
    train, _ = halves(source)
    groups = dict(iter(train.groupby(list(REGIME_PAIR))))
    factors = [factor for factor in ALL_FACTORS if factor not in REGIME_PAIR]
    actual = to_pandas(features.approx_regime_medians(spark, source))
    assert len(actual) == sum(
        (group[factors].count() > 0).sum() for group in groups.values()
    )
    for row in actual.itertuples():
        values = groups[row.technical_22, row.technical_34][row.factor].dropna()
        assert row.n_values == len(values)
        assert values.min() <= row.median_estimate <= values.max()
        assert (values < row.median_estimate).sum() <= 0.505 * len(values) + 1
        assert (values > row.median_estimate).sum() <= 0.505 * len(values) + 1


def test_samples_contain_all_rows_for_sampled_periods_and_entities(
    spark, source, tmp_path
):
    train, _ = halves(source)
    sampled_keys = to_pandas(panel.panel_sample(spark, source, str(tmp_path), seed=3))
    n_periods = train.timestamp.nunique()
    for name, target_rows in (("fixed", 200_000), ("quarter", len(train) / 4)):
        keys = sampled_keys[sampled_keys.sample_name == name]
        counts = keys.iloc[0]
        assert counts.n_picked_periods == min(
            n_periods, round(math.sqrt(target_rows / len(train)) * n_periods)
        )
        assert counts.n_picked_ids == min(
            counts.n_stage_ids,
            round(target_rows / counts.n_stage_rows * counts.n_stage_ids),
        )
        assert keys.timestamp.nunique() <= counts.n_picked_periods
        assert keys.id.nunique() == counts.n_picked_ids

        expected = train[train.timestamp.isin(keys.timestamp) & train.id.isin(keys.id)]
        assert_same_rows(keys[KEYS], expected[KEYS])
        assert_same_rows(
            pd.read_parquet(tmp_path / f"{name}.parquet")[expected.columns], expected
        )
