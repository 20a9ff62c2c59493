"""Check that forecasters are scored concurrently and that intermediate tables are cleaned up."""

from threading import Barrier

from panelcast.models.backtest import ConstantModel
from panelcast.plans import training
from panelcast.workspace import materialize
from tests.compare import column


def test_comparison_scores_forecasters_concurrently(
    spark, tmp_path, monkeypatch, new_tables
):
    both_started = Barrier(2, timeout=30)

    class BlockingModel(ConstantModel):
        def _transform(self, dataset):
            both_started.wait()
            return materialize(super()._transform(dataset), "forecasts")

    holdout = spark.range(6).selectExpr("id % 2 AS timestamp", "id", "double(id) AS y")
    monkeypatch.setattr(
        training,
        "_train_both",
        lambda *_: ({"regime": BlockingModel(), "blended": BlockingModel()}, holdout),
    )
    assert column(
        training.forecaster_comparison(spark, "", str(tmp_path)), "n_rows"
    ) == [6, 6, 6]
    assert new_tables() == []
