"""Walk-forward backtests: refit a model over time, training only on rows from earlier periods.

A single scan aggregates each period to its moments. Sums of products are additive, so the inputs to any refit are a
window sum over periods, partitioned by matrix cell. That scan is therefore reused for tuning and for every refit and
score of any number of schedules, and no task holds the matrices of all periods. The features must be fixed in
advance: a row's values must not depend on when the model is fitted.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    last,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.columns import FORECAST, MODEL, PERIOD, TARGET
from panelcast.functions.text import array_literal, quoted
from panelcast.models.linear import INTERCEPT
from panelcast.models.moments import (
    Moments,
    RegressionProblem,
    merge_partials,
    compute_total_moments,
)
from panelcast.models.search import ElasticNet, summarize_forecasts
from panelcast.models.solver import solve_paths
from panelcast.operators.lookup import Lookup
from panelcast.operators.scoring import SUMMARY_SCHEMA
from panelcast.workspace import materialize

STATIC_FORECAST = f"static_{FORECAST}"

_REFIT_COLUMNS = ("n_fit", "l1_ratio", "penalty", "coef")
_REFIT_SCHEMA = "model string, timestamp bigint, n_fit bigint, l1_ratio double, penalty double, coef array<double>"


@dataclass(frozen=True)
class RefitSchedule:
    """Refit frequency and training window. All three fields count non-empty periods, labelled or not.

    The model is fitted at the first test period and then once per ``every`` periods; ``None`` disables further refits.
    Each fit skips the ``delay`` most recent periods, whose labels would not be available yet. It trains on the
    ``window`` periods before those, or on an expanding window if ``window`` is ``None``.
    """

    window: int | None = None
    every: int | None = 1
    delay: int = 0

    def __post_init__(self):
        if self.delay < 0 or any(
            count is not None and count < 1 for count in (self.window, self.every)
        ):
            raise ValueError(
                f"the window and the interval must be positive, and the delay not negative: {self}"
            )


def refit_on_schedules(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    schedules: Mapping[str, RefitSchedule],
    label: str = TARGET,
    net: ElasticNet = ElasticNet(),
) -> DataFrame:
    """Tune once on the folds of ``train_df``, then refit on each schedule over the periods of ``test_df``.

    Returns one row per schedule (named in ``model``) and test period. Each row has the fit in effect for that period
    (``n_fit``, the tuned hyperparameters, and ``coef`` with the intercept first) and a summary of its forecasts, which
    ``operators.scoring`` can pool and score. With fewer than two labelled folds, or no labels in the training window,
    ``coef`` is null and the forecasts are treated as 0.
    """
    problems = [
        RegressionProblem("folds", train_df, features, label),
        RegressionProblem("train", train_df, features, label, fold=PERIOD),
        RegressionProblem("later", test_df, features, label, fold=PERIOD),
    ]
    moments_df = materialize(compute_total_moments(problems), "period-moments")
    _, folds = merge_partials(
        filter(len, moments_df.where("stage = 'folds'").toArrow().to_batches())
    )
    best_params = min(
        net.surface(folds), key=lambda params: params["cv_mse"], default={}
    )
    origin = next(
        (moments.mean for moments in folds.values()), np.zeros(len(features) + 1)
    )

    schedule_names = list(schedules)
    schema = StructType.fromDDL(f"{_REFIT_SCHEMA}, {SUMMARY_SCHEMA}")
    n_cols = len(origin)
    arrow_schema = to_arrow_schema(schema)

    def refit_period(row: dict) -> Iterator[dict]:
        test_moments = row["n"] and Moments(
            row["n"], np.array(row["mean"]), np.reshape(row["scatter"], (n_cols, -1))
        )
        for name, sums in zip(schedule_names, np.transpose(row["totals"])):
            train_moments = Moments.from_sums(sums.reshape(n_cols + 1, -1), origin)
            coef = None
            if best_params and train_moments:
                grid = np.array([best_params["l1_ratio"]]), np.array(
                    [[best_params["penalty"]]]
                )
                coef = np.append(
                    *solve_paths([train_moments], *grid, net.intercept, net.positive)
                )
            refit = {
                MODEL: name,
                PERIOD: row[PERIOD],
                "n_fit": train_moments.n if train_moments else 0,
                "coef": coef,
            }
            yield refit | best_params | summarize_forecasts(test_moments, coef)

    def refit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return (
            pa.RecordBatch.from_pylist(list(refit_period(row)), arrow_schema)
            for row in rows
        )

    period_moments_df = moments_df.withColumnRenamed("fold", PERIOD)
    join_keys = ["stage", PERIOD]
    calendar_df = train_df.select(lit("train").alias("stage"), PERIOD).union(
        test_df.select(lit("later"), PERIOD)
    )
    totals_df = _compute_window_totals(
        calendar_df.distinct().join(period_moments_df, join_keys, "left"),
        origin,
        list(schedules.values()),
    )
    joined_df = totals_df.join(period_moments_df, join_keys, "left").select(
        PERIOD, "totals", "n", "mean", "scatter"
    )
    return joined_df.mapInArrow(refit_partition, schema)


def _compute_window_totals(
    period_df: DataFrame, origin: np.ndarray, schedules: Sequence[RefitSchedule]
) -> DataFrame:
    """Compute each test period's training-window ``totals`` by matrix cell and schedule, for ``Moments.from_sums``."""
    n_cols = len(origin)
    offsets_sql = f"concat(zip_with(mean, {array_literal(origin.tolist())}, (own, origin) -> own - origin), array(1d))"
    cells_df = period_df.withColumn(
        "gaps", expr(f"coalesce({offsets_sql}, array_repeat(0d, {n_cols + 1}))")
    )
    cells_df = cells_df.select("*", posexplode("gaps").alias("i", "gap_i"))
    cells_df = cells_df.select("*", posexplode("gaps").alias("j", "gap_j"))
    product_sql = f"n * gap_i * gap_j + if(greatest(i, j) < {n_cols}, get(scatter, i * {n_cols} + j), 0)"
    cells_df = cells_df.selectExpr(
        "stage",
        "stage = 'later' AS is_later",
        PERIOD,
        "i",
        "j",
        f"{product_sql} AS product",
    )

    cell_window = Window.partitionBy("i", "j").orderBy("is_later", PERIOD)
    cumulative_window = cell_window.rowsBetween(Window.unboundedPreceding, 0)

    def get_latest_refit_total(schedule: RefitSchedule) -> Column:
        start = (
            -schedule.delay - schedule.window
            if schedule.window
            else Window.unboundedPreceding
        )
        total = coalesce(
            F.sum("product").over(cell_window.rowsBetween(start, -schedule.delay - 1)),
            lit(0.0),
        )
        is_refit = (
            col("step") % schedule.every if schedule.every else col("step")
        ) == 0
        return last(when(is_refit, total), ignorenulls=True).over(cumulative_window)

    cells_df = cells_df.withColumn(
        "step", count_if("is_later").over(cumulative_window) - 1
    )
    cells_df = cells_df.withColumn(
        "totals", array(*map(get_latest_refit_total, schedules))
    ).where("is_later")
    matrix = sort_array(collect_list(struct("i", "j", "totals")))["totals"]
    return cells_df.groupBy("stage", PERIOD).agg(matrix.alias("totals"))


def explode_refit_terms(
    refits_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per refit and term, including the intercept and zero coefficients."""
    term_names = expr(array_literal([INTERCEPT, *features], "string"))
    terms = explode(map_from_arrays(term_names, "coef")).alias("term", "coef")
    return refits_df.select(*by, PERIOD, terms, "n_fit", "l1_ratio", "penalty")


@dataclass(frozen=True)
class WalkForward:
    """A fitted walk-forward model.

    ``refits`` has one row per test period: ``n_fit``, the tuned hyperparameters, and ``coef`` with the intercept first.
    """

    features: Sequence[str]
    refits: Lookup

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        test_df: DataFrame,
        features: Sequence[str],
        label: str = TARGET,
        net: ElasticNet = ElasticNet(),
        schedule: RefitSchedule = RefitSchedule(),
    ) -> "WalkForward":
        """Tune once on the folds of ``train_df``, then refit on ``schedule`` (by default before every test period).

        With fewer than two labelled folds no model is fitted, and only ``n_fit`` is populated.
        """
        refits_df = refit_on_schedules(
            train_df, test_df, features, {"walk_forward": schedule}, label, net
        )
        return cls(features, Lookup.of(refits_df.select(PERIOD, *_REFIT_COLUMNS)))

    def predict(self, test_df: DataFrame) -> DataFrame:
        """Add ``FORECAST`` from the fit in effect for each row's period, and ``STATIC_FORECAST`` from the first fit.

        Also adds ``n_fit``, ``l1_ratio`` and ``penalty`` from the fit in effect.
        """
        initial_coef = self.refits.frame.agg(min_by("coef", PERIOD)).first()[0]

        def build_forecast_sql(coef_sql: str) -> str:
            inputs = ["1", *map(quoted, self.features)]
            return " + ".join(
                f"get({coef_sql}, {position}) * {name}"
                for position, name in enumerate(inputs)
            )

        forecasts = {
            FORECAST: build_forecast_sql("coef"),
            STATIC_FORECAST: build_forecast_sql(array_literal(initial_coef or ())),
        }
        joined_df = self.refits.attach(test_df, [PERIOD])
        return joined_df.withColumns(
            {name: expr(sql) for name, sql in forecasts.items()}
        ).drop("coef")

    def terms(self) -> DataFrame:
        """Return one row per refitted period and term, including the intercept and zero coefficients."""
        return explode_refit_terms(self.refits.frame, self.features)
