"""The regime forecaster: shared preprocessing for all rows, with beta and volatility modelled per regime.

Factors are imputed, rank-normalised and standardised within each period. Nine elastic nets are then
fitted to the components of a return:

==============  ==========================  ===============================  ==========
stage           label                       features                         models
==============  ==========================  ===============================  ==========
``market``      period mean return          period mean normal scores        one
``dispersion``  period residual dispersion  period mean normal scores        one
``beta``        forward beta                factors and their squares        per regime
``volatility``  relative residual size      factors and their squares        per regime
``alpha``       scaled residual             factors                          one
==============  ==========================  ===============================  ==========

The forecast is dispersion times volatility times alpha, winsorised and centred in each period. The
market and beta models are used for the diagnostics in ``variants``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    expr,
    when,
)

from panelcast.columns import (
    COMPONENTS,
    FOLD,
    FORECAST,
    KEYS,
    PERIOD,
    POOLED,
    REGIME_MODEL_FACTORS,
    REGIME_PAIR,
    REGIME_VALUES,
    SEGMENT,
    TARGET,
)
from panelcast.functions.regimes import regime_by_sign
from panelcast.functions.returns import (
    alpha_forecast,
    candidate_forecasts,
    relative_alpha,
)
from panelcast.functions.text import quoted
from panelcast.models.bundle import BundleSpec
from panelcast.models.elastic_net import Fits, tune_elastic_nets
from panelcast.models.linear import INTERCEPT, LinearModels
from panelcast.models.moments import RegressionProblem
from panelcast.models.search import ElasticNet
from panelcast.operators.blocks import Blocks
from panelcast.operators.computed import Computed, select_rows
from panelcast.operators.cross_section import (
    mean_name,
    period_stats,
    standardize_by_period,
    standardize_computed,
    winsorize_and_center,
)
from panelcast.operators.decomposition import (
    Decomposition,
    market_series,
    compute_mean_returns,
    compute_relative_alphas,
    compute_relative_deviations,
    residual_blocks,
    with_market,
)
from panelcast.operators.entity_series import BETA_HORIZON, with_forward_beta
from panelcast.operators.folds import N_FOLDS, with_time_blocks
from panelcast.operators.impute import GroupImputer
from panelcast.operators.lookup import Lookup
from panelcast.operators.panel import (
    append_quadratic_terms,
    prepare_model_input,
    quadratic_names,
    select_factors,
    with_quadratic_terms,
)
from panelcast.operators.quantile_map import QuantileMap
from panelcast.operators.wide import with_codegen_barrier
from panelcast.sources import model_store, schemas
from panelcast.sources.tables import read_with_schema, table_path
from panelcast.workspace import materialize_and_cleanup, temporary_tables

BUNDLE = BundleSpec(
    "regime",
    [(stage, POOLED) for stage in ("market", "dispersion", "alpha")]
    + [
        (stage, segment)
        for stage in ("beta", "volatility")
        for segment in REGIME_VALUES
    ],
    REGIME_MODEL_FACTORS,
    REGIME_PAIR,
)


@dataclass(frozen=True)
class Normalizer:
    """Preprocessing state that is fitted on the training data and reused unchanged for scoring."""

    imputer: GroupImputer
    quantile_map: QuantileMap
    regimes: Sequence[str]

    @classmethod
    def fit(
        cls, train: DataFrame, factors: Sequence[str], regimes: Sequence[str]
    ) -> "Normalizer":
        imputer = GroupImputer.fit(train, regimes, factors)
        return cls(imputer, QuantileMap.fit(*imputer.filled(train, factors)), regimes)

    def normal_scores(self, rows: DataFrame) -> DataFrame:
        """Impute and rank-normalise the factors, and derive ``segment`` from the first regime column."""
        segmented_df = rows.withColumn(SEGMENT, regime_by_sign(self.regimes[0]))
        return self.quantile_map.normal_scores(
            with_codegen_barrier(self.imputer.fill(segmented_df))
        )

    def slots(self, rows: DataFrame) -> tuple[DataFrame, Computed]:
        """Return the rows with ``segment`` added, and the quantile map slot indices of their imputed factors."""
        segmented_df = rows.withColumn(SEGMENT, regime_by_sign(self.regimes[0]))
        rows, imputed = self.imputer.filled(segmented_df, self.quantile_map.factors)
        return rows, self.quantile_map.slots(imputed)


class RegimeForecaster(Estimator):
    """Trains a ``RegimeModel`` on a labelled panel."""

    def __init__(
        self,
        factors: Sequence[str] = REGIME_MODEL_FACTORS,
        regimes: Sequence[str] = REGIME_PAIR,
        horizon: int = BETA_HORIZON,
        n_folds: int = N_FOLDS,
        net: ElasticNet = ElasticNet(),
    ):
        super().__init__()
        self.factors = factors
        self.regimes = regimes
        self.horizon = horizon
        self.n_folds = n_folds
        self.net = net

    def _fit(self, dataset: DataFrame) -> "RegimeModel":
        training = RegimeTraining(dataset, self)
        with temporary_tables():
            return RegimeModel(training.normalizer, training.fits.models, training.fits)


class RegimeTraining:
    """A single training run that exposes each stage for separate analysis.

    Steps are evaluated lazily and cached. Rows are shuffled and stored with one byte per factor, and features are
    computed only inside the tasks that use them. ``fits`` reads the data as Arrow blocks, whereas the per-stage
    regression problems use regular DataFrames.
    """

    def __init__(self, train: DataFrame, forecaster: RegimeForecaster | None = None):
        self._settings = settings = forecaster or RegimeForecaster()
        self._factors = list(settings.factors)
        input_cols = [*settings.factors, *settings.regimes]
        input_df = prepare_model_input(
            select_factors(train, input_cols), [*input_cols, TARGET]
        )
        self.normalizer = Normalizer.fit(input_df, settings.factors, settings.regimes)
        self._inputs, (self._rows, self._slots) = input_df, self.normalizer.slots(
            input_df
        )
        self._residuals: Blocks | None = None

    def design_matrix(self) -> DataFrame:
        """Return the training rows with their segment, standardised factors and quadratic terms."""
        return with_quadratic_terms(self._standardized(), self._factors)

    def tune(self, *problems: RegressionProblem) -> Fits:
        """Tune elastic nets for the given stages."""
        return tune_elastic_nets(*problems, net=self._settings.net)

    @cached_property
    def market(self) -> RegressionProblem:
        period_df = with_time_blocks(
            market_series(self._stats.frame, self._factors),
            n_folds=self._settings.n_folds,
        )
        return RegressionProblem("market", period_df, self._factors, "market")

    @cached_property
    def dispersion(self) -> RegressionProblem:
        period_df = self._decomposition.with_dispersion(self.market.rows)
        return RegressionProblem("dispersion", period_df, self._factors, "dispersion")

    @cached_property
    def beta(self) -> RegressionProblem:
        df, factors = self._design
        return RegressionProblem(
            "beta", df, append_quadratic_terms(factors), "beta", by_segment=True
        )

    def beta_by_entity(self) -> RegressionProblem:
        """Return the ``beta`` problem with rows still partitioned by entity, for further per-entity windows."""
        df = with_market(self._standardized(), means=self._stats)
        df = with_time_blocks(
            df,
            [SEGMENT],
            self._settings.n_folds,
            periods=self._scores.select(PERIOD, SEGMENT),
        )
        labelled_df = with_quadratic_terms(
            with_forward_beta(df, horizon=self._settings.horizon), self._factors
        )
        return RegressionProblem(
            "beta", labelled_df, self._quadratic_features(), "beta", by_segment=True
        )

    @cached_property
    def volatility(self) -> RegressionProblem:
        df, factors = self._design
        return RegressionProblem(
            "volatility",
            df,
            append_quadratic_terms(factors),
            "rel_dev",
            by_segment=True,
        )

    def alpha(self, volatility_fits: Fits) -> RegressionProblem:
        """Build the ``alpha`` problem, the only stage whose label depends on another stage's predictions."""
        label = relative_alpha(col("alpha"), col("rel_vol"), col("dispersion"))
        df, factors = self._design
        fold_df = with_time_blocks(
            df, (), self._settings.n_folds, "pooled_fold", self._stats.frame
        )
        df = volatility_fits.cross_fit(self.volatility, "rel_vol", fold_df).withColumn(
            "rel_alpha", label
        )
        return RegressionProblem("alpha", df, factors, "rel_alpha", "pooled_fold")

    @cached_property
    def fits(self) -> Fits:
        """Fit all nine models in two passes over the preprocessed rows."""
        period_lookup = self._decomposition.periods
        n_folds = self._settings.n_folds
        rows, factors = standardize_computed(
            self._residuals, self.normalizer.quantile_map.scores(), self._stats
        )
        rows, dispersion = period_lookup.computed(rows, [PERIOD], ["dispersion"])
        fold_lookup = Lookup.of(
            with_time_blocks(self._segment_periods(), [SEGMENT], n_folds)
        )
        rows, folds = fold_lookup.computed(rows, [SEGMENT, PERIOD], [FOLD])
        rows, pooled_folds = Lookup.of(self.market.rows.select(PERIOD, FOLD)).computed(
            rows, [PERIOD], [FOLD]
        )

        factors = factors.shared()
        folds = folds.shared()
        alpha = Computed.column("alpha")
        quadratic = append_quadratic_terms(factors)
        rel_dev = compute_relative_deviations(alpha, dispersion)
        beta = RegressionProblem(
            "beta", rows, quadratic, Computed.column("beta"), folds, by_segment=True
        )
        volatility = RegressionProblem(
            "volatility", rows, quadratic, rel_dev, folds, by_segment=True
        )
        fits = self.tune(self.market, self.dispersion, beta, volatility)
        label = compute_relative_alphas(
            alpha, fits.cross_fitted(volatility), dispersion
        )
        return fits + self.tune(
            RegressionProblem("alpha", rows, factors, label, pooled_folds)
        )

    def variants(self) -> tuple[DataFrame, list[str]]:
        """Return the training rows with six forecast variants from the cross-fitted components, and their names."""
        period_df = self.fits.cross_fit(self.market, "market_hat", self.dispersion.rows)
        period_df = self.fits.cross_fit(self.dispersion, "dispersion_hat", period_df)
        df = self.fits.cross_fit(
            self.beta,
            "beta_hat",
            self.fits.cross_fit(self.alpha(self.fits), "rel_alpha_hat"),
        )
        df = Lookup.of(period_df.select(PERIOD, "market_hat", "dispersion_hat")).attach(
            df, [PERIOD]
        )
        alpha = alpha_forecast(
            col("dispersion_hat"), col("rel_vol"), col("rel_alpha_hat")
        )
        market_intercept = self.fits.models.coefficient("market", INTERCEPT)
        variants = candidate_forecasts(
            col("alpha_hat"), col("market_hat"), col("beta_hat"), market_intercept
        )
        return df.withColumn("alpha_hat", alpha).withColumns(variants), list(variants)

    @cached_property
    def _scores(self) -> DataFrame:
        return self.normalizer.normal_scores(self._inputs)

    def _standardized(self) -> DataFrame:
        return standardize_by_period(self._scores, self._factors, stats=self._stats)

    def _quadratic_features(self) -> list[str]:
        return [*self._factors, *quadratic_names(self._factors)]

    @cached_property
    def _stats(self) -> Lookup:
        """Compute per-period statistics, reusing any materialized residuals to avoid a second quantile lookup."""
        rows, slots = (
            (self._residuals, None) if self._residuals else (self._rows, self._slots)
        )
        return Lookup.of(
            period_stats(
                rows, self.normalizer.quantile_map.scores(slots).beside(TARGET)
            )
        )

    @cached_property
    def _decomposition(self) -> Decomposition:
        present_segments = (
            when(bool_or(col(SEGMENT) == segment), segment) for segment in REGIME_VALUES
        )
        packed_df = self._rows.select(
            *KEYS, TARGET, SEGMENT, self.normalizer.quantile_map.pack(self._slots)
        )
        df, market = compute_mean_returns(self._inputs).computed(
            packed_df, [PERIOD], [mean_name(TARGET)]
        )
        residuals = residual_blocks(
            df, packed_df.columns, {"": (market, False)}, self._settings.horizon
        )
        self._residuals = residuals.stored("residuals")
        return Decomposition(
            self._residuals, segments=array_compact(array(*present_segments))
        )

    def _segment_periods(self) -> DataFrame:
        return self._decomposition.periods.frame.select(
            PERIOD, explode("segments").alias(SEGMENT)
        )

    @cached_property
    def _design(self) -> tuple[DataFrame, Computed]:
        """Return the decomposed rows with per-regime folds assigned, and their standardised factors."""
        period_df = self._segment_periods()
        fold_df = with_time_blocks(
            self._decomposition.rows,
            [SEGMENT],
            self._settings.n_folds,
            periods=period_df,
        )
        return standardize_computed(
            fold_df, self.normalizer.quantile_map.scores(), self._stats
        )


class RegimeModel(Model):
    """A trained regime forecaster. ``transform`` adds ``raw_forecast`` and ``y_hat`` and drops the factors.

    The input must contain complete periods, since a forecast depends on the other rows of its period. It never
    depends on realised returns or on other periods. Each period's forecasts have mean ``market_return``.
    """

    def __init__(
        self,
        normalizer: Normalizer,
        models: LinearModels,
        fits: Fits | None = None,
        market_return: float = 0.0,
    ):
        super().__init__()
        self.normalizer = normalizer
        self.models = models
        self.fits = fits
        self.market_return = market_return
        self.factors = normalizer.quantile_map.factors
        self.inputs = list(dict.fromkeys([*self.factors, *normalizer.regimes]))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RegimeModel":
        """Load a saved model from the tables in ``folder``."""
        models, quantile_map, regimes = BUNDLE.read(spark, folder)
        fills_df = read_with_schema(
            spark, table_path(folder, "saved_fills"), schemas.imputation_schema(regimes)
        )
        return cls(
            Normalizer(
                GroupImputer(fills_df, regimes, quantile_map.factors),
                quantile_map,
                regimes,
            ),
            models,
        )

    def with_market_return(self, market_return: float) -> "RegimeModel":
        """Return a copy that assumes a constant market return. This is a scoring option and is not saved."""
        return RegimeModel(self.normalizer, self.models, self.fits, market_return)

    def save(self, store: str) -> str:
        """Publish this newly trained model to a model store, and return the folder to load it from."""
        tables = BUNDLE.tables(
            self.fits, self.normalizer.quantile_map, self.normalizer.regimes
        )
        fills_df = self.normalizer.imputer.fills()
        return model_store.publish(
            fills_df.sparkSession, store, tables | {"saved_fills": fills_df}
        )

    def components(self, rows: DataFrame) -> DataFrame:
        """Replace the factors with the five stage forecasts. Row-level forecasts require all factors to be non-null."""
        input_df = prepare_model_input(rows, self.inputs)
        stats = Lookup.of(period_stats(*self._scores(input_df)))
        scores_df = with_codegen_barrier(self.normalizer.normal_scores(input_df))
        predictions_df = self._with_row_forecasts(
            standardize_by_period(scores_df, self.factors, stats=stats)
        )
        return self._with_period_forecasts(predictions_df, stats).select(
            *self._kept(rows), *COMPONENTS
        )

    def variants(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Replace the factors with six forecast variants built from the components, and also return their names."""
        alpha = alpha_forecast(col("dispersion"), col("rel_vol"), col("rel_alpha"))
        variants = candidate_forecasts(
            alpha,
            col("market"),
            col("beta"),
            self.models.coefficient("market", INTERCEPT),
        )
        return self.components(rows).withColumns(variants).drop(*COMPONENTS), list(
            variants
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raw_df = materialize_and_cleanup(
            lambda: self._raw_forecasts(dataset), "raw-forecasts"
        )
        forecasts_df = winsorize_and_center(
            raw_df, "raw_forecast", offset=self.market_return
        )
        return forecasts_df.drop("clipped").withColumnRenamed("centered", FORECAST)

    def _raw_forecasts(self, dataset: DataFrame) -> DataFrame:
        """Compute raw forecasts, sharing one scan and quantile lookup between period statistics and predictions."""
        quantile_map = self.normalizer.quantile_map
        passthrough_cols = self._kept(dataset)
        rows, slots = self.normalizer.slots(prepare_model_input(dataset, self.inputs))
        packed_blocks = quantile_map.packed_blocks(
            rows, [*passthrough_cols, SEGMENT], slots
        ).stored("packed-factors")
        stats = Lookup.of(period_stats(packed_blocks, scores := quantile_map.scores()))
        rows, factors = standardize_computed(packed_blocks, scores, stats)
        factors = factors.shared()
        rel_vol = self.models.prediction(
            "volatility", append_quadratic_terms(factors), by_segment=True
        )
        df = select_rows(
            rows,
            passthrough_cols,
            rel_vol=rel_vol,
            rel_alpha=self.models.prediction("alpha", factors),
        )
        alpha = alpha_forecast(col("dispersion"), col("rel_vol"), col("rel_alpha"))
        return self._with_period_forecasts(df, stats).select(
            *passthrough_cols, alpha.alias("raw_forecast")
        )

    def _scores(self, input_df: DataFrame) -> tuple[DataFrame, Computed]:
        df, slots = self.normalizer.slots(input_df)
        return df, self.normalizer.quantile_map.scores(slots)

    def _kept(self, rows: DataFrame) -> list[str]:
        return [name for name in rows.columns if name not in self.inputs]

    def _with_row_forecasts(self, rows: DataFrame) -> DataFrame:
        """Add the row-level stage forecasts from the standardised factors. They are null if any factor is null.

        Completeness is checked once per row, and nulls are coalesced to zero before summing. Without a null check in
        every term, the generated code for the three stages is small enough to be compiled together.
        """
        is_complete = expr(
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in self.factors)
        )
        zero_filled = {
            name: expr(f"coalesce({quoted(name)}, 0D)") for name in self.factors
        }
        df = with_quadratic_terms(
            rows.withColumn("_is_complete", is_complete).withColumns(zero_filled),
            self.factors,
        )
        feature_cols = [*self.factors, *quadratic_names(self.factors)]
        df = self.models.predict(
            with_codegen_barrier(df), "beta", feature_cols, "beta", by_segment=True
        )
        df = self.models.predict(
            df, "volatility", feature_cols, "rel_vol", by_segment=True
        )
        df = self.models.predict(df, "alpha", self.factors, "rel_alpha")
        forecasts = {
            name: when(col("_is_complete"), col(name))
            for name in ("beta", "rel_vol", "rel_alpha")
        }
        return with_codegen_barrier(df).withColumns(forecasts)

    def _with_period_forecasts(self, rows: DataFrame, stats: Lookup) -> DataFrame:
        def predict_periods(stats_df: DataFrame) -> DataFrame:
            period_df = self.models.predict(
                market_series(stats_df, self.factors), "market", self.factors, "market"
            )
            period_df = self.models.predict(
                period_df, "dispersion", self.factors, "dispersion"
            )
            return period_df.select(PERIOD, "market", "dispersion")

        return stats.attach(rows, [PERIOD], narrow=predict_periods)
