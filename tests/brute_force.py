"""Pandas reference implementations of both forecasters, used to validate the Spark versions.

Only names and default settings are shared with the library. Models are fitted one at a time, the
elastic net is solved by coordinate descent, and all predictions and errors are computed from row-level data.
"""

from dataclasses import dataclass
from functools import cache, cached_property
from statistics import NormalDist

import numpy as np
import pandas as pd

from panelcast.columns import (
    BLENDED_MODEL_FACTORS,
    REGIME_MODEL_FACTORS,
    REGIME_PAIR,
    REGIME_VALUES,
)
from panelcast.models.search import L1_RATIOS

K = np.sqrt(np.pi / 2)
KEYS = ["timestamp", "id"]
PAIR = list(REGIME_PAIR)
SIGN_NAMES = {-1: "neg", 0: "zero", 1: "pos"}


@cache
def halves(source) -> tuple[pd.DataFrame, pd.DataFrame]:
    panel = pd.read_parquet(f"{source}/factor_panel.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    panel = panel.sort_values(KEYS, ignore_index=True)
    periods = np.unique(panel.timestamp)
    is_train = panel.timestamp.isin(periods[: len(periods) // 2])
    return panel[is_train], panel[~is_train]


def normal_scores(values: pd.DataFrame) -> pd.DataFrame:
    scores = {
        bucket: NormalDist().inv_cdf(0.005 + bucket / 100) for bucket in range(100)
    }
    return np.floor(99 * (values.rank() / values.count())).apply(
        lambda buckets: buckets.map(scores)
    )


def out_of_sample_normal_scores(
    train: pd.DataFrame, test: pd.DataFrame
) -> pd.DataFrame:
    """Give each test value the score of the nearest training value at or below it, or of the minimum if none exists."""
    train_scores = normal_scores(train)
    result = pd.DataFrame(np.nan, test.index, test.columns)
    for name in train.columns[train.count() > 0]:
        sorted_train = train[name].dropna().sort_values()
        nearest = np.maximum(
            np.searchsorted(sorted_train, test[name], side="right") - 1, 0
        )
        result[name] = np.where(
            test[name].isna(),
            np.nan,
            train_scores[name][sorted_train.index].to_numpy()[nearest],
        )
    return result


def time_blocks(periods: pd.Series) -> pd.Series:
    return (periods - periods.min()) // np.ceil((periods.max() - periods.min() + 1) / 5)


def assign_folds(periods: pd.Series, label: pd.Series) -> pd.Series:
    fold_sizes, fold_by_period = [0] * 5, {}
    for period, size in sorted(
        periods[label.notna()].value_counts().items(),
        key=lambda item: (-item[1], item[0]),
    ):
        fold_by_period[period] = fold_sizes.index(min(fold_sizes))
        fold_sizes[fold_by_period[period]] += size
    return periods.map(fold_by_period)


def r_score(y: pd.Series, forecast: pd.Series) -> float:
    if y.empty:
        return np.nan
    sse = ((y - forecast) ** 2).sum()
    r2 = float(sse == 0) if y.nunique() == 1 else 1 - sse / ((y - y.mean()) ** 2).sum()
    return max(-1, np.sign(r2) * np.sqrt(abs(r2)))


def pearson(y: pd.Series, forecast: pd.Series) -> float:
    return y.corr(forecast) if y.nunique() > 1 and forecast.nunique() > 1 else np.nan


def coordinate_descent(
    x, y, penalties, l1_ratios, blend=False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the elastic net intercepts and weights for each (penalty, L1 ratio) pair."""
    x_mean, y_mean = (0 * x[0], 0.0) if blend else (x.mean(axis=0), y.mean())
    gram = (x - x_mean).T @ (x - x_mean) / len(y)
    xty = (x - x_mean).T @ (y - y_mean) / len(y)
    weights = np.zeros((len(xty), len(penalties)))
    unconverged = np.arange(len(penalties))
    for _ in range(100_000):
        w = weights[:, unconverged]
        l1 = (penalties * l1_ratios)[unconverged]
        l2 = (penalties * (1 - l1_ratios))[unconverged]
        for j in range(len(xty)):
            rho = xty[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = (
                np.maximum(rho - l1, 0) + (0 if blend else np.minimum(rho + l1, 0))
            ) / (gram[j, j] + l2)
        max_delta = np.abs(w - weights[:, unconverged]).max(axis=0)
        weights[:, unconverged] = w
        unconverged = unconverged[
            max_delta > (1e-13 if len(penalties) == 1 else 1e-9) * np.abs(w).max(axis=0)
        ]
        if not len(unconverged):
            break
    # The largest grid penalty zeroes every weight by definition, but is subject to floating-point rounding.
    weights[
        :, np.isclose(penalties * l1_ratios, np.abs(xty).max(), rtol=1e-13, atol=0)
    ] = 0
    return y_mean - x_mean @ weights, weights


@dataclass
class ReferenceElasticNet:
    """Elastic net fitted on the labelled rows, using the ``given`` (L1 ratio, penalty) or a cross-validated grid search."""

    x: pd.DataFrame
    y: pd.Series
    folds: pd.Series
    given: tuple[float, float] | None = None
    blend: bool = False

    def __post_init__(self):
        self.labelled = self.y.notna() & self.x.notna().all(axis=1)
        self.held_out = [
            self.labelled & (self.folds == fold)
            for fold in self.folds[self.labelled].unique()
        ]
        self.exists = len(self.held_out) >= (1 if self.given else 2)
        self.l1_ratio, self.penalty = self.given or (np.nan, np.nan)
        self.intercept, self.coef = np.nan, np.full(self.x.shape[1], np.nan)
        if self.exists and not self.given:
            self.l1_ratio, _, self.penalty, self.cv_mse = self.surface.loc[
                self.surface.cv_mse.idxmin()
            ]
        if self.exists:
            self.intercept, self.coef = self._fit(self.labelled)

    def _descend(self, mask, penalties, l1_ratios):
        return coordinate_descent(
            self.x[mask].to_numpy(),
            self.y[mask].to_numpy(),
            penalties,
            l1_ratios,
            self.blend,
        )

    def _fit(self, mask):
        intercepts, weights = self._descend(
            mask, np.array([self.penalty]), np.array([self.l1_ratio])
        )
        return intercepts[0], weights[:, 0]

    @cached_property
    def surface(self) -> pd.DataFrame:
        x = self.x[self.labelled]
        y = self.y[self.labelled]
        max_l1 = (
            (
                x.mul(y, axis=0)
                if self.blend
                else (x - x.mean()).mul(y - y.mean(), axis=0)
            )
            .mean()
            .abs()
            .max()
        )
        grid = pd.MultiIndex.from_product(
            [L1_RATIOS, range(100)], names=["l1_ratio", "grid_step"]
        ).to_frame(False)
        grid["penalty"] = np.maximum(max_l1 / grid.l1_ratio, 1e-15) * 10 ** (
            -3 * grid.grid_step / 99
        )
        fold_mses = []
        for mask in self.held_out:
            intercepts, weights = self._descend(
                self.labelled & ~mask, grid.penalty.values, grid.l1_ratio.values
            )
            residuals = (
                self.y[mask].to_numpy()[:, None]
                - self.x[mask].to_numpy() @ weights
                - intercepts
            )
            fold_mses.append((residuals**2).mean(axis=0))
        return grid.assign(cv_mse=np.mean(fold_mses, axis=0))

    def predict(self, x: pd.DataFrame) -> pd.Series:
        return x[self.x.columns] @ self.coef + self.intercept

    @cached_property
    def cross_fitted(self) -> pd.Series:
        predictions = self.predict(self.x).mask(self.labelled)
        for mask in self.held_out if len(self.held_out) > 1 else []:
            intercept, coef = self._fit(self.labelled & ~mask)
            predictions[mask] = self.x[mask] @ coef + intercept
        return predictions

    def terms(self) -> pd.DataFrame:
        terms = pd.DataFrame(
            {
                "term": ["intercept", *self.x.columns],
                "coef": [self.intercept, *self.coef],
            }
        )
        if not self.given:
            search_result = {
                name: getattr(self, name, np.nan)
                for name in ("l1_ratio", "penalty", "cv_mse")
            }
            terms = terms.assign(**search_result, n_rows=self.labelled.sum())
        return terms if self.exists else terms[:0]

    def report(self) -> dict:
        y, train_pred, cv_pred = (
            values[self.labelled]
            for values in (self.y, self.predict(self.x), self.cross_fitted)
        )
        n_nonzero = np.count_nonzero(self.coef)
        return {
            "n_rows": len(y),
            "n_features": len(self.coef),
            "l1_ratio": self.l1_ratio,
            "penalty": self.penalty,
            "intercept": self.intercept,
            "n_nonzero": n_nonzero,
            "rejected": n_nonzero == 0,
            "train_r": r_score(y, train_pred) if n_nonzero else np.nan,
            "train_corr": pearson(y, train_pred),
            "cv_r": r_score(y, cv_pred) if len(self.held_out) > 1 else np.nan,
            "cv_corr": pearson(y, cv_pred),
        }


def report(models: dict[tuple[str, str], ReferenceElasticNet]) -> pd.DataFrame:
    report_df = pd.DataFrame(
        {"stage": stage, "segment": segment} | model.report()
        for (stage, segment), model in models.items()
    )
    return report_df[[model.exists for model in models.values()]]


def decompose(df: pd.DataFrame) -> pd.DataFrame:
    components = df[[*KEYS, "y"]].assign(
        market=df.groupby("timestamp").y.transform("mean").fillna(0), beta=np.nan
    )
    for _, history in components.groupby("id"):
        m, y = history.market.to_numpy(), history.y.to_numpy()
        windows = [slice(start, start + 20) for start in range(1, len(history) - 19)]
        if windows:
            betas = [
                m[window] @ y[window] / (m[window] @ m[window] or np.nan)
                for window in windows
            ]
            components.loc[history.index[1 : len(windows) + 1], "beta"] = betas
    components["alpha"] = components.y - components.market * components.beta
    components["dispersion"] = K * components.alpha.abs().groupby(
        components.timestamp
    ).transform("mean")
    components["rel_dev"] = (
        K * components.alpha.abs() / _safe_divisor(components.dispersion)
    )
    return components


def _safe_divisor(values: pd.Series) -> pd.Series:
    return values.where(values.abs() >= 1e-12)


def _winsorize_and_center(values: pd.Series) -> pd.Series:
    values = values.clip(
        upper=values.median() + 3 * K * (values - values.mean()).abs().mean()
    )
    values = values.clip(
        lower=values.median() - 3 * K * (values - values.mean()).abs().mean()
    )
    return values - values.mean()


class ReferenceRegimeForecaster:
    factors = list(REGIME_MODEL_FACTORS)

    def __init__(self, train: pd.DataFrame):
        self.medians = train[self.factors].groupby(PAIR).median()
        self.filled = self._fill(train)
        means, x = self._features(train, normal_scores(self.filled))
        self.rows = df = decompose(train).assign(
            segment=np.sign(train.technical_22).map(SIGN_NAMES)
        )
        self.periods = df.groupby("timestamp")[["market", "dispersion"]].max()
        self.periods["fold"] = time_blocks(self.periods.index.to_series())
        df["fold"] = df.groupby("segment").timestamp.transform(time_blocks)
        df["pooled_fold"] = time_blocks(df.timestamp)

        self.nets = {}
        for stage in ("market", "dispersion"):
            model = self.nets[stage, "all"] = ReferenceElasticNet(
                means, self.periods[stage], self.periods.fold
            )
            self.periods[f"{stage}_hat"] = model.cross_fitted
        for stage, label_col, output_col in (
            ("beta", "beta", "beta_hat"),
            ("volatility", "rel_dev", "rel_vol"),
        ):
            df[output_col] = np.nan
            for segment in REGIME_VALUES:
                in_segment = df.segment == segment
                model = self.nets[stage, segment] = ReferenceElasticNet(
                    x[in_segment], df[label_col][in_segment], df.fold[in_segment]
                )
                df.loc[in_segment, output_col] = model.cross_fitted
        df["rel_alpha"] = (
            df.alpha / _safe_divisor(df.rel_vol) / _safe_divisor(df.dispersion)
        )
        model = self.nets["alpha", "all"] = ReferenceElasticNet(
            x[self.factors], df.rel_alpha, df.pooled_fold
        )
        df["rel_alpha_hat"] = model.cross_fitted

    def _fill(self, df: pd.DataFrame) -> pd.DataFrame:
        return df[self.factors].fillna(df[PAIR].dropna().join(self.medians, on=PAIR))

    @staticmethod
    def _features(
        df: pd.DataFrame, z: pd.DataFrame
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        by_period = z.groupby(df.timestamp)
        x = (z - by_period.transform("mean")) / _safe_divisor(
            by_period.transform("std")
        ).fillna(1)
        return by_period.mean().fillna(0), x.join(
            ((x**2 - 1) / np.sqrt(2)).add_suffix("_sqr")
        )

    def forecast(self, df: pd.DataFrame) -> pd.Series:
        means, x = self._features(
            df, out_of_sample_normal_scores(self.filled, self._fill(df))
        )
        volatility = pd.concat(
            self.nets["volatility", name].predict(x[np.sign(df.technical_22) == sign])
            for sign, name in SIGN_NAMES.items()
        )
        dispersion = df.timestamp.map(self.nets["dispersion", "all"].predict(means))
        raw_forecast = (
            dispersion * volatility * self.nets["alpha", "all"].predict(x)
        ).dropna()
        return (
            raw_forecast.groupby(df.timestamp)
            .transform(_winsorize_and_center)
            .reindex(df.index)
        )


class ReferenceBlendedForecaster:
    """Reference blended forecaster. ``expected_blend`` is fitted using predicted rather than realised dispersion."""

    def __init__(self, train: pd.DataFrame):
        self.nets = {}
        self.raw = {}
        realised = {}
        expected = {}
        for segment, segment_df in self._segments(train):
            factors = [
                name
                for name in BLENDED_MODEL_FACTORS
                if segment == "all" or name != "technical_22"
            ]
            self.raw[segment] = segment_df[factors]
            z = normal_scores(segment_df[factors])
            means = z.groupby(segment_df.timestamp).mean().fillna(0)
            x = z.fillna(0)
            components = decompose(segment_df)
            for stage in ("market", "dispersion"):
                label = components.groupby("timestamp")[stage].max()
                self.nets[stage, segment] = ReferenceElasticNet(
                    means, label, assign_folds(means.index.to_series(), label)
                )
            for stage, label in (
                ("beta", components.beta),
                ("volatility", components.rel_dev),
            ):
                self.nets[stage, segment] = ReferenceElasticNet(
                    x, label, assign_folds(segment_df.timestamp, label)
                )
            volatility = self.nets["volatility", segment].predict(x)
            label = (
                components.alpha
                / _safe_divisor(volatility)
                / _safe_divisor(components.dispersion)
            )
            alpha_model = self.nets["alpha", segment] = ReferenceElasticNet(
                x, label, assign_folds(segment_df.timestamp, label)
            )
            realised[segment] = (
                components.dispersion * volatility * alpha_model.cross_fitted
            )
            dispersion = segment_df.timestamp.map(
                self.nets["dispersion", segment].predict(means)
            )
            expected[segment] = dispersion * volatility * alpha_model.cross_fitted
        self.nets["blend", "all"], self.expected_blend = self._blend(
            train, realised
        ), self._blend(train, expected)

    def _blend(
        self, train: pd.DataFrame, forecasts: dict[str, pd.Series]
    ) -> ReferenceElasticNet:
        forecast_df = self._side_by_side(forecasts).dropna()
        y = train.y[forecast_df.index]
        return ReferenceElasticNet(
            forecast_df,
            y,
            assign_folds(train.timestamp[forecast_df.index], y),
            blend=True,
        )

    @staticmethod
    def _segments(df: pd.DataFrame):
        return [
            ("all", df),
            *(
                (name, df[df.technical_22 == value])
                for name, value in REGIME_VALUES.items()
            ),
        ]

    @staticmethod
    def _side_by_side(forecasts: dict[str, pd.Series]) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "pooled": forecasts["all"],
                "grouped": pd.concat(forecasts[n] for n in REGIME_VALUES),
            }
        )

    def forecast(self, df: pd.DataFrame) -> pd.DataFrame:
        forecasts = {}
        for segment, segment_df in self._segments(df):
            z = out_of_sample_normal_scores(
                self.raw[segment], segment_df[self.raw[segment].columns]
            )
            dispersion = self.nets["dispersion", segment].predict(
                z.groupby(segment_df.timestamp).mean().fillna(0)
            )
            volatility, alpha = (
                self.nets[stage, segment].predict(z.fillna(0))
                for stage in ("volatility", "alpha")
            )
            forecasts[segment] = (
                segment_df.timestamp.map(dispersion) * volatility * alpha
            )
        forecast_df, (pooled_weight, grouped_weight) = (
            self._side_by_side(forecasts),
            self.nets["blend", "all"].coef,
        )
        return forecast_df.assign(
            y_hat=pooled_weight * forecast_df.pooled
            + grouped_weight * forecast_df.grouped.fillna(0)
        )


@cache
def regime(source) -> ReferenceRegimeForecaster:
    return ReferenceRegimeForecaster(halves(source)[0])


@cache
def blended(source) -> ReferenceBlendedForecaster:
    return ReferenceBlendedForecaster(halves(source)[0])
