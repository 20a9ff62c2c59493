"""Out-of-sample evaluation of a forecaster on the periods after its training window.

A trained forecaster handles each period independently and is never refitted, so all holdout periods
are forecast and scored together, without looping over periods.
"""

from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, lit

from panelcast.columns import FORECAST, MODEL, PERIOD
from panelcast.operators.lookup import materialize_summary
from panelcast.operators.scoring import merge_summaries, summarize, with_scores
from panelcast.operators.split import time_split

BASELINE_FORECAST = 0.01


class ConstantModel(Transformer):
    """Baseline model that forecasts the same return for every row."""

    inputs = ()

    def __init__(self, value: float = BASELINE_FORECAST):
        super().__init__()
        self.value = value

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(FORECAST, lit(float(self.value)))


@dataclass(frozen=True)
class Scorecard:
    """Evaluation metrics for each ``model``, both per period and pooled across all periods."""

    by_period: DataFrame
    overall: DataFrame

    @classmethod
    def from_summaries(cls, summaries_df: DataFrame) -> "Scorecard":
        """Build the per-period and overall tables from one summary row per model and period."""
        period_scores = with_scores(materialize_summary(summaries_df))
        pooled = merge_summaries(
            period_scores,
            [MODEL],
            n_periods=count_if(col("n_rows") > 0),
            mean_period_score=avg("r_score"),
        )
        metric_cols = ["n_rows", "n_forecast", "r_score", "correlation"]
        return cls(
            period_scores.dropna(subset=PERIOD).select(
                MODEL, PERIOD, "n_seen", *metric_cols
            ),
            with_scores(pooled).select(
                MODEL, "n_periods", *metric_cols, "mean_period_score"
            ),
        )

    @classmethod
    def from_forecasts(cls, forecasts_df: DataFrame) -> "Scorecard":
        """Score rows containing a ``model`` name, the actual return and its forecast. Null forecasts count as 0."""
        return cls.from_summaries(
            summarize(forecasts_df, [MODEL, PERIOD], null_as_zero=True)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return both DataFrames, keyed by the output table names that jobs use."""
        return {"period_scores": self.by_period, "overall_scores": self.overall}


def evaluate_holdout(
    panel: DataFrame,
    forecaster: Estimator | Transformer,
    model_name: str,
    train_fraction: float = 0.5,
) -> Scorecard:
    """Fit on the earliest ``train_fraction`` of periods and score the rest. A ``Transformer`` is used as is."""
    train_df, holdout_df = time_split(panel, train_fraction)
    model = (
        forecaster.fit(train_df) if isinstance(forecaster, Estimator) else forecaster
    )
    return Scorecard.from_forecasts(
        model.transform(holdout_df).withColumn(MODEL, lit(model_name))
    )
