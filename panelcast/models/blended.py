"""Blended forecaster: fits the same model pipeline on the pooled data and on each regime, then blends the forecasts.

For each of the four segments, the factors are rank-normalized, the returns are decomposed and five
elastic nets are tuned using only that segment's rows. A segment's forecast is dispersion * volatility *
alpha, and a final model blends each row's pooled forecast with the forecast for its regime.

Each training row is shuffled only once, by entity, and materialized once, in a block that holds the data for both of
its segments. Each step runs as a single Spark job covering all four segments. Factors stay packed between steps.
Normal scores, labels and folds are computed on the fly inside the tasks that use them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_filter, when

from panelcast.columns import (
    BLENDED_MODEL_FACTORS,
    COMPONENTS,
    ENTITY,
    FORECAST,
    PERIOD,
    POOLED,
    REGIME,
    REGIME_VALUES,
    SEGMENT,
    TARGET,
)
from panelcast.concurrency import run_concurrently
from panelcast.functions.regimes import regime_by_value
from panelcast.functions.returns import alpha_forecast, relative_deviation
from panelcast.functions.text import quoted
from panelcast.models.bundle import BundleSpec
from panelcast.models.elastic_net import Fits, fit_blend, tune_elastic_nets
from panelcast.models.linear import LinearModels
from panelcast.models.moments import RegressionProblem
from panelcast.models.search import ElasticNet
from panelcast.operators.blocks import Blocks, RowsOrBlocks
from panelcast.operators.computed import Computed, as_rows, select_rows
from panelcast.operators.cross_section import mean_name, compute_segment_period_means
from panelcast.operators.decomposition import (
    compute_alpha_forecasts,
    compute_period_dispersion,
    market_series,
    compute_mean_returns,
    compute_relative_alphas,
    compute_relative_deviations,
    residual_blocks,
)
from panelcast.operators.entity_series import BETA_HORIZON
from panelcast.operators.folds import (
    N_FOLDS,
    assign_balanced_folds,
    build_fold_lookup,
    fold_column_name,
)
from panelcast.operators.lookup import Lookup
from panelcast.operators.panel import (
    prepare_model_input,
    select_factors,
    with_pooled_segment,
)
from panelcast.operators.quantile_map import QuantileMap
from panelcast.sources import model_store
from panelcast.workspace import temporary_tables

_SEGMENT_PERIOD = (SEGMENT, PERIOD)
_CHAIN = ("market", "dispersion", "beta", "volatility", "alpha")
BUNDLE = BundleSpec(
    "blended",
    [(stage, segment) for stage in _CHAIN for segment in (POOLED, *REGIME_VALUES)]
    + [("blend", POOLED)],
    BLENDED_MODEL_FACTORS,
    [REGIME],
)

# The two forecast branches that are blended: one fitted on all rows and one fitted on the row's regime.
BLEND_INPUTS = ("pooled", "grouped")
# Whether each branch uses per-segment models.
_BY_SEGMENT = dict(zip(BLEND_INPUTS, (False, True)))


class SegmentScores:
    """Training data with one row per input row and segment, and factors converted to within-segment normal scores."""

    def __init__(
        self,
        train: DataFrame,
        factors: Sequence[str] = BLENDED_MODEL_FACTORS,
        regime: str = REGIME,
    ):
        self._factors = list(factors)
        self._regime = regime_by_value(regime)
        rows = prepare_model_input(
            select_factors(train, [*factors, regime]), [*factors, regime, TARGET]
        )
        self._rows, self._segmented = rows, rows.withColumn(SEGMENT, self._regime)
        self.quantile_map = QuantileMap.fit(
            self._segmented, factors, by_segment=True, and_pooled=True
        )

    def design_matrix(self) -> DataFrame:
        """Return the rows with missing scores imputed as 0, the neutral value. Returns are never imputed."""
        binned = with_pooled_segment(self.quantile_map.locate(self._rows), self._regime)
        scores = self.quantile_map.read(binned, by_segment=True)
        return scores.selectExpr(*map(quoted, self._rows.columns), SEGMENT).fillna(
            0.0, self._factors
        )

    def residuals(self, horizon: int = BETA_HORIZON) -> DataFrame:
        """Return each row once, with packed factors, its regime as ``segment`` and both segments' return components."""
        return as_rows(self.residual_blocks(horizon))

    def residual_blocks(
        self, horizon: int = BETA_HORIZON, without: Sequence[str] = ()
    ) -> Blocks:
        """Return ``residuals`` as blocks, excluding the columns listed in ``without``."""
        means = compute_mean_returns(
            with_pooled_segment(self._rows, self._regime), [SEGMENT]
        )
        packed = self._segmented.select(
            PERIOD, ENTITY, TARGET, SEGMENT, self.quantile_map.pack()
        )
        rows, market_returns = _lookup_blend_inputs(means, packed, mean_name(TARGET))
        branches = {
            f"_{branch}_": (market_returns[branch], by_segment)
            for branch, by_segment in _BY_SEGMENT.items()
        }
        return residual_blocks(
            rows,
            [name for name in packed.columns if name not in without],
            branches,
            horizon,
        )

    def market_series(self, residuals: RowsOrBlocks | None = None) -> DataFrame:
        """Build training rows from the mean scores (before imputation) and mean return per segment and period.

        Pass ``residuals`` if they are already materialized, to avoid binning the factors again.
        """
        rows, slots = residuals, None
        if residuals is None:
            rows, slots = self._segmented, self.quantile_map.slots().shared()
        grouped, pooled = (
            self.quantile_map.scores(slots, by_segment).beside(TARGET)
            for by_segment in (True, False)
        )
        means = Lookup.of(compute_segment_period_means(rows, grouped, pooled))
        return market_series(means.frame, self._factors, [SEGMENT, "n_rows"])


def _lookup_blend_inputs(
    table: Lookup, rows: RowsOrBlocks, column: str
) -> tuple[RowsOrBlocks, dict[str, Computed]]:
    """Look up ``column`` by segment and period for each of a row's ``BLEND_INPUTS``."""
    rows, pooled = table.part(SEGMENT, POOLED).computed(rows, [PERIOD], [column])
    rows, grouped = table.computed(rows, _SEGMENT_PERIOD, [column])
    return rows, dict(zip(BLEND_INPUTS, (pooled.shared(), grouped.shared())))


def _features(quantile_map: QuantileMap, by_segment: bool = True) -> Computed:
    """Return the pooled or per-``segment`` normal scores of packed rows, imputing missing scores as the neutral 0."""
    return quantile_map.scores(by_segment=by_segment, missing=0.0)


def _explode_by_segment(rows: DataFrame, *columns: str) -> DataFrame:
    """Emit one row per segment, taking each of ``columns`` from ``_pooled_<name>`` or ``_grouped_<name>`` to match."""

    def select_for_segment(name: str) -> Column:
        return when(col(SEGMENT) == POOLED, col(f"_pooled_{name}")).otherwise(
            col(f"_grouped_{name}")
        )

    return with_pooled_segment(rows, col(SEGMENT)).withColumns(
        {name: select_for_segment(name) for name in columns}
    )


class BlendedForecaster(Estimator):
    """Trains a ``BlendedModel`` on a labelled panel.

    By default, the blend is fitted on forecasts that use each period's realised dispersion. With
    ``realised_dispersion=False`` they use the predicted dispersion, as they must at inference time.
    """

    def __init__(
        self,
        factors: Sequence[str] = BLENDED_MODEL_FACTORS,
        regime: str = REGIME,
        horizon: int = BETA_HORIZON,
        n_folds: int = N_FOLDS,
        net: ElasticNet = ElasticNet(),
        realised_dispersion: bool = True,
    ):
        super().__init__()
        self.factors = factors
        self.regime = regime
        self.horizon = horizon
        self.n_folds = n_folds
        self.net = net
        self.realised_dispersion = realised_dispersion

    def _fit(self, dataset: DataFrame) -> "BlendedModel":
        with temporary_tables():
            scores = SegmentScores(dataset, self.factors, self.regime)
            fits, n_blend_rows = self._tune(scores)
        return BlendedModel(
            scores.quantile_map, self.regime, fits.models, fits, n_blend_rows
        )

    def _tune(self, scores: SegmentScores) -> tuple[Fits, int]:
        """Tune all models and return the fits with the number of rows available for training the blend."""
        residuals = scores.residual_blocks(self.horizon, without=[ENTITY]).stored(
            "residuals"
        )
        (period_stats, folds), periods = run_concurrently(
            residuals.frame.sparkSession,
            lambda: self._figures_and_folds(residuals),
            lambda: scores.market_series(residuals),
        )
        periods = folds.attach(
            period_stats.attach(periods, _SEGMENT_PERIOD, narrow=_select_dispersions),
            _SEGMENT_PERIOD,
        )
        market, dispersion = (
            RegressionProblem(
                stage,
                periods,
                self.factors,
                stage,
                fold_column_name(stage),
                by_segment=True,
            )
            for stage in ("market", "dispersion")
        )

        rows, dispersions = _lookup_blend_inputs(period_stats, residuals, "dispersion")
        rows, beta_folds = _lookup_blend_inputs(folds, rows, fold_column_name("beta"))
        rows, volatility_folds = _lookup_blend_inputs(
            folds, rows, fold_column_name("rel_dev")
        )
        beta, volatility = {}, {}
        for branch, by_segment in _BY_SEGMENT.items():
            features = _features(scores.quantile_map, by_segment).shared()
            rel_dev = compute_relative_deviations(
                Computed.column(f"_{branch}_alpha"), dispersions[branch]
            )
            beta[branch] = RegressionProblem(
                "beta",
                rows,
                features,
                Computed.column(f"_{branch}_beta"),
                beta_folds[branch],
                by_segment,
            )
            volatility[branch] = RegressionProblem(
                "volatility",
                rows,
                features,
                rel_dev,
                volatility_folds[branch],
                by_segment,
            )
        fits = tune_elastic_nets(
            market, dispersion, *beta.values(), *volatility.values(), net=self.net
        )

        rel_vol, alpha = {
            branch: fits.predicted(problem).shared()
            for branch, problem in volatility.items()
        }, {}
        for branch, problem in volatility.items():
            label = compute_relative_alphas(
                Computed.column(f"_{branch}_alpha"),
                rel_vol[branch],
                dispersions[branch],
            )
            alpha[branch] = replace(problem, stage="alpha", label=label)
        alpha_fits, rows, alpha = self._tune_alpha(rows, alpha, fits)

        if not self.realised_dispersion:
            predicted_dispersions = Lookup.of(
                _select_dispersions(fits.predict(dispersion, "dispersion"))
            )
            rows, dispersions = _lookup_blend_inputs(
                predicted_dispersions, rows, "dispersion"
            )
        forecasts = {
            branch: compute_alpha_forecasts(
                dispersions[branch], rel_vol[branch], alpha_fits.cross_fitted(problem)
            ).derived()
            for branch, problem in alpha.items()
        }
        blend_df = select_rows(rows, [PERIOD, TARGET], **forecasts)
        blend = fit_blend(blend_df, BLEND_INPUTS, n_folds=self.n_folds)
        complete_count_expr = f"count({TARGET}, {', '.join(BLEND_INPUTS)})"
        n_blend_rows = (
            blend.pooled_figure("blend", "n_rows")
            or blend_df.selectExpr(complete_count_expr).first()[0]
        )

        # The regime is constant within its own segment, so it is a feature of the pooled models only.
        filtered_coef = map_filter(
            "coef", lambda term, _: (term != self.regime) | (col(SEGMENT) == POOLED)
        )
        return (
            Fits(
                fits.table.union(alpha_fits.table)
                .union(blend.table)
                .withColumn("coef", filtered_coef)
            ),
            n_blend_rows,
        )

    def _figures_and_folds(self, residuals: Blocks) -> tuple[Lookup, Lookup]:
        components = ("market", "alpha")
        rows = select_rows(
            residuals,
            [
                *_SEGMENT_PERIOD,
                *(
                    f"_{branch}_{name}"
                    for branch in BLEND_INPUTS
                    for name in components
                ),
            ],
        )
        period_stats = Lookup.of(
            compute_period_dispersion(_explode_by_segment(rows, *components), [SEGMENT])
        )
        return period_stats, self._folds(period_stats.frame)

    def _folds(self, periods: DataFrame) -> Lookup:
        """Assign folds for the four labels whose row counts follow from period statistics, without scanning rows."""
        has_rel_dev = relative_deviation(lit(1.0), col("dispersion")).isNotNull()
        counts = {
            "market": lit(1),
            "dispersion": col("dispersion").isNotNull(),
            "beta": col("n_alpha"),
            "rel_dev": when(has_rel_dev, col("n_alpha")).otherwise(0),
        }
        counts_df = periods.select(
            *_SEGMENT_PERIOD,
            *(n.cast("bigint").alias(label) for label, n in counts.items()),
        )
        return build_fold_lookup(counts_df, list(counts), [SEGMENT], self.n_folds)

    def _tune_alpha(
        self,
        rows: RowsOrBlocks,
        alpha: Mapping[str, RegressionProblem],
        upstream_fits: Fits,
    ) -> tuple[Fits, RowsOrBlocks, Mapping[str, RegressionProblem]]:
        """Tune the alpha models and return the fits with the rows and per-branch problems used for tuning.

        Alpha has labels on the same rows as volatility, so it reuses those folds. If any predicted volatility is 0,
        the rows differ and the folds are reassigned.
        """
        fits = tune_elastic_nets(*alpha.values(), net=self.net)
        if fits.row_counts("alpha") != upstream_fits.row_counts("volatility"):
            labels = {
                f"_{branch}_rel_alpha": problem.label.derived()
                for branch, problem in alpha.items()
            }
            labelled = _explode_by_segment(
                select_rows(rows, _SEGMENT_PERIOD, **labels), "rel_alpha"
            )
            fold_lookup = Lookup.of(
                assign_balanced_folds(labelled, ["rel_alpha"], [SEGMENT], self.n_folds)
            )
            rows, folds = _lookup_blend_inputs(
                fold_lookup, rows, fold_column_name("rel_alpha")
            )
            alpha = {
                branch: replace(problem, rows=rows, fold=folds[branch])
                for branch, problem in alpha.items()
            }
            fits = tune_elastic_nets(*alpha.values(), net=self.net)
        return fits, rows, alpha


def _select_dispersions(periods: DataFrame) -> DataFrame:
    return periods.select(*_SEGMENT_PERIOD, "dispersion")


class BlendedModel(Model):
    """A trained blended forecaster. ``transform`` adds ``pooled``, ``grouped`` and ``y_hat`` and drops the factors.

    The input must contain complete periods. A row that matches no regime has a null ``grouped`` forecast,
    and its blend uses only the pooled term. Missing factors never produce a null forecast.
    """

    def __init__(
        self,
        quantile_map: QuantileMap,
        regime: str,
        models: LinearModels,
        fits: Fits | None = None,
        n_blend_rows: int | None = None,
    ):
        super().__init__()
        self.quantile_map = quantile_map
        self.regime = regime
        self.models = models
        self.fits, self.n_blend_rows = fits, n_blend_rows
        self.factors = quantile_map.factors
        self.inputs = list(dict.fromkeys([*self.factors, regime]))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BlendedModel":
        """Load a model from the tables in ``folder``."""
        models, quantile_map, (regime,) = BUNDLE.read(spark, folder)
        return cls(quantile_map, regime, models)

    def save(self, store_path: str) -> str:
        """Publish this newly trained model to a model store and return the folder to load it from."""
        tables = BUNDLE.tables(self.fits, self.quantile_map, [self.regime])
        return model_store.publish(
            self.quantile_map.bins.sparkSession, store_path, tables
        )

    def components(self, rows: DataFrame) -> DataFrame:
        """Return one row per input row and ``segment``, replacing the factors with the five stage forecasts."""
        design = with_pooled_segment(self._packed(rows), col(SEGMENT))
        features = _features(self.quantile_map)
        periods = self._period_forecasts(rows, "market", "dispersion")
        for stage, output in (
            ("alpha", "rel_alpha"),
            ("beta", "beta"),
            ("volatility", "rel_vol"),
        ):
            design = self.models.predict(
                design, stage, features, output, by_segment=True
            )
        passthrough_cols = [name for name in rows.columns if name not in self.inputs]
        return periods.attach(design, _SEGMENT_PERIOD).select(
            SEGMENT, *passthrough_cols, *COMPONENTS
        )

    def _segmented(self, rows: DataFrame) -> DataFrame:
        return prepare_model_input(rows, self.inputs).withColumn(
            SEGMENT, regime_by_value(self.regime)
        )

    def _packed(self, rows: DataFrame) -> DataFrame:
        """Replace the factors with their packed quantile map slots, and add each row's regime as ``segment``."""
        return (
            self._segmented(rows)
            .select("*", self.quantile_map.pack())
            .drop(*self.factors)
        )

    def _period_forecasts(self, rows: DataFrame, *stages: str) -> Lookup:
        slots = self.quantile_map.slots().shared()
        grouped, pooled = (
            self.quantile_map.scores(slots, by_segment) for by_segment in (True, False)
        )
        periods = market_series(
            compute_segment_period_means(self._segmented(rows), grouped, pooled),
            self.factors,
            [SEGMENT],
        )
        for stage in stages:
            periods = self.models.predict(
                periods, stage, self.factors, stage, by_segment=True
            )
        return Lookup.of(periods.select(*_SEGMENT_PERIOD, *stages))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = self._packed(dataset)
        dispersions = self._period_forecasts(dataset, "dispersion")

        # Both branches are computed on the same row, so inference needs no shuffle. With no join between them,
        # all four predictions are evaluated in one batch.
        for branch, by_segment in _BY_SEGMENT.items():
            features = _features(self.quantile_map, by_segment)
            for stage in ("volatility", "alpha"):
                rows = self.models.predict(
                    rows, stage, features, f"_{branch}_{stage}", by_segment
                )
        for branch, by_segment in _BY_SEGMENT.items():
            forecast = alpha_forecast(
                col("dispersion"), col(f"_{branch}_volatility"), col(f"_{branch}_alpha")
            )
            lookup, join_keys = (
                (dispersions, _SEGMENT_PERIOD)
                if by_segment
                else (dispersions.part(SEGMENT, POOLED), [PERIOD])
            )
            rows = (
                lookup.attach(rows, join_keys)
                .withColumn(branch, forecast)
                .drop("dispersion")
            )

        pooled, grouped = (
            col(name) * lit(self.models.coefficient("blend", name))
            for name in BLEND_INPUTS
        )
        passthrough_cols = [name for name in dataset.columns if name not in self.inputs]
        return rows.select(
            *passthrough_cols,
            *BLEND_INPUTS,
            (pooled + coalesce(grouped, lit(0.0))).alias(FORECAST),
        )
