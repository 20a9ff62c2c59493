"""Check that both forecasters learn the signal in the sample panel, given enough training rows."""

from panelcast.plans import training

DEFAULT_TABLES = ["sf0.01"]


def test_both_forecasters_correlate_with_returns_and_beat_constant_baseline(
    spark, source
):
    scores = {
        row.forecaster: row
        for row in training.forecaster_comparison(spark, source).collect()
    }
    for name in ("regime", "blended"):
        assert scores[name].correlation > 0.1
        assert scores[name].r_score > max(scores["constant"].r_score, 0)
