"""Tests that the Arrow batch byte limit is disabled only when the row limit already bounds the batch size."""

import pyarrow as pa
import pytest

from panelcast.models import regime
from panelcast.plans.saved import forecast_variants
from panelcast.session import (
    BATCH_BYTES_SETTING,
    BATCH_ROWS_SETTING,
    fixed_width_batches,
)


def batches_are_byte_limited(spark) -> bool:
    """Return whether a few rows that together exceed Spark's default byte limit are split into multiple Arrow batches."""

    def count_rows_per_batch(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)]})

    df = spark.range(70, numPartitions=1).selectExpr("rpad(id, 1 << 20, ' ') AS text")
    return df.mapInArrow(count_rows_per_batch, "n_rows bigint").count() > 1


def test_byte_limit_is_restored_after_exception(spark):
    with pytest.raises(ZeroDivisionError), fixed_width_batches(spark, 20):
        assert (
            not batches_are_byte_limited(spark)
            and spark.conf.get(BATCH_BYTES_SETTING, None) is None
        )
        raise ZeroDivisionError
    assert batches_are_byte_limited(spark)


@pytest.mark.parametrize(
    ("n_numbers", "settings"),
    [
        (1000, {}),
        (20, {BATCH_ROWS_SETTING: 0}),
        (20, {BATCH_ROWS_SETTING: 10**6}),
        (20, {BATCH_BYTES_SETTING: "8m"}),
    ],
)
def test_byte_limit_stays_enabled_when_batches_might_exceed_it(
    spark, configure, n_numbers, settings
):
    for key, value in settings.items():
        configure(key, value)
    with fixed_width_batches(spark, n_numbers):
        assert batches_are_byte_limited(spark)


def test_forecast_variants_disables_byte_limit_for_period_stats(
    spark, awkward, monkeypatch
):
    byte_limit_states = []
    original_period_stats = regime.period_stats

    def spy_period_stats(*args):
        byte_limit_states.append(batches_are_byte_limited(spark))
        return original_period_stats(*args)

    monkeypatch.setattr(regime, "period_stats", spy_period_stats)
    forecast_variants(spark, awkward)
    assert byte_limit_states == [False] and batches_are_byte_limited(spark)
